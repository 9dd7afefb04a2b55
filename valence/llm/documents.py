"""Shared column expressions and helpers for operators on ``doc_id, text`` tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased as ``text``. Nulls are treated as empty."""
    return text_or_empty().cast("binary").alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key(*extra_columns: str) -> Column:
    """Build a key that distinguishes rows with null or repeated ids. Duplicate rows share a key."""
    return F.struct(
        doc_id(), F.xxhash64("text").alias("text_hash"), *extra_columns
    ).alias("row_key")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``row_key``, with all columns of ``docs`` nested in a ``row`` struct.

    Nesting avoids column name collisions. Duplicates are dropped map-side before the shuffle.
    """
    return docs.select(key, F.struct("*").alias("row")).dropDuplicates(["row_key"])


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per ``row_key`` in ``selected_keys``, matching on ``key``.

    The keys in ``selected_keys`` must be distinct.
    """
    return (
        deduplicate_by_key(docs, key)
        .join(selected_keys.select("row_key"), "row_key")
        .select("row.*")
    )
