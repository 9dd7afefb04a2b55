"""Track which files of a growing table a job has processed, so that reruns can skip them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.operators.lookup import semi_join
from valence.scratch import ScratchTable
from valence.sources.store import BatchLog

_FILE_METADATA_SCHEMA = (
    "file_path string, file_size long, file_modification_time timestamp"
)
_PATH_COLUMN = "_file_path"


class FileManifest:
    """Compares the input files of the table scan ``source_df`` with the manifest at ``path``.

    Files are identified by path, size and modification time, so a rewritten file counts as new.
    This metadata comes from the scan's own file listing, so no data columns are read. Jobs update
    the manifest only after processing, so an interrupted job sees the same files again.
    """

    def __init__(self, source_df: DataFrame, path: str):
        self._rows = source_df
        self._records = BatchLog(source_df.sparkSession, path, _FILE_METADATA_SCHEMA)
        metadata_cols = (f"_metadata.{name}" for name in self._records.schema.names)
        self._files = source_df.select(*metadata_cols).distinct()

    def record(self, batch_id: int) -> None:
        """Record the current files as fully processed by the batches up to ``batch_id``."""
        self._records.append(batch_id, self._files)

    def last_batch(self) -> int | None:
        """Return the latest recorded batch ID, or None if there is none."""
        return max(self._records.batches(), default=None)

    def has_only_grown(self) -> bool:
        """Return whether all recorded files are unchanged, meaning no row can have moved."""
        return self._records.read_latest().subtract(self._files).isEmpty()

    def new_rows(self) -> DataFrame:
        """Return rows from new files. Files older than the oldest new file are not scanned."""
        if self.last_batch() is None:
            return self._rows
        new_files_df = self._files.subtract(self._records.read_latest())
        min_mtime = F.min(F.unix_micros("file_modification_time"))
        new_files = ScratchTable(new_files_df, "new-files", oldest=min_mtime)
        if not new_files.count:
            return self._rows.limit(0)
        cutoff = F.timestamp_micros(F.lit(new_files.metrics["oldest"]))
        recent_df = self._rows.filter(
            F.col("_metadata.file_modification_time") >= cutoff
        )
        with_path_df = recent_df.withColumn(_PATH_COLUMN, F.col("_metadata.file_path"))
        paths_df = new_files.rows.select(F.col("file_path").alias(_PATH_COLUMN))
        return semi_join(with_path_df, paths_df, new_files.count).select(
            self._rows.columns
        )
