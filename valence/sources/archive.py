"""Restore crawled text files from an archive table with one row per line."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, Window
from pyspark.sql import functions as F

from valence.scratch import new_scratch_path

_BYTE_ORDER_MARK = "\ufeff"


def _starts_with_bom() -> Column:
    return F.col("line").startswith(_BYTE_ORDER_MARK).eqNullSafe(True)


def _get_partition_columns(lines_df: DataFrame) -> list[str]:
    return [column for column in lines_df.columns if column == "file_name"]


def file_writer(lines_df: DataFrame) -> DataFrameWriter:
    """Return a writer that restores lines unchanged, partitioned by ``file_name`` if present.

    Each file becomes a directory of part files, so a large file is not written by a single task.
    Readers strip a leading byte-order mark (BOM) from each part file, so lines that start with a
    BOM are written to separate part files prefixed with an extra BOM.
    """
    partition_cols = _get_partition_columns(lines_df)
    row_number = F.row_number().over(
        Window.partitionBy("part", *partition_cols).orderBy("line")
    )
    escaped_line = F.when(
        F.col("place") == 1, F.concat(F.lit(_BYTE_ORDER_MARK), "line")
    )
    bom_df = lines_df.filter(_starts_with_bom()).withColumn(
        "part", F.spark_partition_id() + 1
    )
    no_bom_df = lines_df.filter(~_starts_with_bom()).selectExpr(
        "*", "0 AS part", "0 AS place"
    )
    return (
        no_bom_df.unionByName(bom_df.withColumn("place", row_number))
        .sortWithinPartitions("part", *partition_cols, "place")
        .select("part", *partition_cols, F.coalesce(escaped_line, "line").alias("line"))
        .write.format("text")
        .option("maxRecordsPerFile", 0)
        .partitionBy("part", *partition_cols)
    )


def unpack(lines_df: DataFrame) -> str:
    """Restore archived lines as text files in a new scratch directory and return its path.

    Requires one scan, plus a second only if any line starts with a byte-order mark.
    """
    path = new_scratch_path(lines_df.sparkSession, "unpacked")
    partition_cols = _get_partition_columns(lines_df)
    observation = Observation()
    no_bom_df = lines_df.observe(
        observation, F.bool_or(_starts_with_bom()).alias("marks")
    ).filter(~_starts_with_bom())
    no_bom_df.select(*partition_cols, "line").write.partitionBy(partition_cols).text(
        f"{path}/plain"
    )
    if observation.get["marks"]:
        file_writer(lines_df.filter(_starts_with_bom())).save(f"{path}/marked")
    return path
