"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the columns of ``docs``.
Null texts are treated as empty, texts are never truncated, and empty input yields empty output.
The second stage deduplicates identical rows, and keeps a row with a null id unless a duplicate of
its text has a non-null id.
"""

from pyspark.sql import DataFrame, SparkSession

from valence.llm import queries
from valence.llm.exact_dedup import drop_exact_duplicates
from valence.llm.mixing import mix_sources
from valence.llm.near_dedup import drop_near_duplicates
from valence.llm.packing import pack_documents
from valence.llm.tokenizing import tokenizer_file
from valence.llm.toxicity import drop_toxic
from valence.scratch import ScratchTable


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop rows that score 0.3 or higher."""
    return drop_toxic(
        docs,
        queries.train_toxicity_model(spark, docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of texts that differ only in the case of A to Z, keep one row: that with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by sharing 80% of their five-word shingles, keep the smallest id.

    Five words is the operator's default. It links less readily than four, which suits a stage that
    deletes documents rather than reporting them.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each row appears zero, one or two times."""
    return mix_sources(docs, **queries.MIX)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, duplicates included, and pack its chunks and their ids into sequences."""
    return pack_documents(
        docs, tokenizer_file(queries.WORD_TOKENIZER), **queries.SEQUENCES
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in PIPELINE_STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir), name)
        checkpoint = (
            checkpoint.replace_with(stage_output) if checkpoint else stage_output
        )
        docs = checkpoint.rows
    return docs
