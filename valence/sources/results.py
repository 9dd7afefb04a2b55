"""Read and write results as headerless two-column CSV, with one single-file folder per result."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.session import run_concurrently


def write_results(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each two-column DataFrame under its name, sorted ascending by its first column.

    Output from earlier or interrupted runs is overwritten, and an empty DataFrame produces an
    empty file. A single task writes each file, which suits scalars and histograms but not
    per-vertex tables. Materialize expensive inputs first so a failure does not destroy old output.
    """

    def write_csv(name: str, df: DataFrame) -> None:
        sorted_df = df.coalesce(1).sortWithinPartitions(df.columns[0])
        sorted_df.write.mode("overwrite").csv(f"{folder}/{name}")

    run_concurrently(
        spark, *(partial(write_csv, name, df) for name, df in results.items())
    )


def read_results(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    schema: str = "label string, value double",
) -> DataFrame:
    """Read the named results as a ``result`` column followed by the two columns of ``schema``."""
    df = spark.read.csv([f"{folder}/{name}" for name in names], schema, mode="FAILFAST")
    result_name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return df.select(result_name.alias("result"), "*")
