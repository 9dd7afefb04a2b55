"""Small test corpora. All texts are synthetic."""

import random
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valence.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string"
LARGEST_ID = 2**63 - 1

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row row_key key id size kept score start length part split shard block host path spans chars "
    "vector space template segments epoch item _range a.b model evidence found rank fault shape"
).split()


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(_CONFLICTING_COLUMNS, F.create_map(F.lit("k"), F.lit("v")))
    )


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def edge_case_documents():
    """Return rows covering nulls, blanks, a very long text and word, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "One"),
        (5, "Ünï ÇODE\u00a0語 😀 \0 <|endoftext|> it's 12,5.\n\n  end "),
        (6, generate_text(6, 30_000)),
        (7, "x" * 20_000),
        (8, generate_text(8, 40)),
        (8, generate_text(8, 40)),
        (9, generate_text(9, 30)),
        (9, generate_text(10, 30)),
        (None, generate_text(11, 30)),
        (None, None),
        (-LARGEST_ID - 1, "the smallest id"),
        (LARGEST_ID, "the largest id"),
    ]


def min_reachable_ids(ids, links):
    adjacency = defaultdict(list)
    for src, dst in links:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    min_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (vertex := stack.pop()) not in min_ids:
                min_ids[vertex] = root
                stack += adjacency[vertex]
    return min_ids


def run_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "pages", "conversations"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
