"""Read and write a tokenized corpus as compressed, checksummed blocks in ascending ``doc_id`` order.

Each block holds whole documents and can be decoded independently (see
:mod:`valence.llm.range_coder`). Blocks are stored as Parquet rows, which lets Spark commit them
safely on any file system and read the index without the payload:

- ``shard, block``: the block's position in the corpus;
- ``shard_start, token_count``: its token offset within the shard, and its number of tokens;
- ``doc_ids, lengths``: the id and token count of each of its documents;
- ``payload``: the range-coded token ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valence.llm import tokenizing
from valence.llm.documents import doc_id, text_bytes
from valence.llm.range_coder import decode_block, encode_block
from valence.llm.tasks import Batches, lengths_to_offsets, iter_chunks, map_batches

BLOCK_SCHEMA = (
    "shard long, block long, shard_start long, token_count long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)

# Rows are megabytes in size and already compressed, so flush a row group every few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _gather_blocks(
    definition: Broadcast, end_id: int, block_tokens: int, batches: Batches
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches and yield one list of ``doc_ids, lengths, token_ids`` chunks per block."""
    pending, token_count = [], 0
    for chunk in iter_chunks(
        batches, "text", min(tokenizing.CHUNK_BYTES, block_tokens)
    ):
        token_ids, offsets = tokenizing.document_encoder(definition.value).encode(
            chunk["text"], end_id
        )
        pending.append((chunk["doc_id"], np.diff(offsets), token_ids))
        token_count += len(token_ids)
        if token_count >= block_tokens:
            yield pending
            pending, token_count = [], 0
    if pending:
        yield pending


def _encode_shard(
    definition: Broadcast, end_id: int, block_tokens: int, batches: Batches
) -> Batches:
    tokens_written = 0
    for block_index, chunks in enumerate(
        _gather_blocks(definition, end_id, block_tokens, batches)
    ):
        doc_id_chunks, lengths, token_ids = zip(*chunks)
        token_ids = np.concatenate(token_ids)
        doc_ids = pa.concat_arrays(doc_id_chunks)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId()],
                "block": [block_index],
                "shard_start": [tokens_written],
                "token_count": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [np.concatenate(lengths)],
                "payload": [encode_block(token_ids)],
            }
        )
        tokens_written += len(token_ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 3_000_000,
) -> None:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each and write them to ``path``.

    ``path`` must not exist yet. A block is flushed shortly after it reaches ``block_tokens``.

    A null or empty text encodes to just ``end_id``, and a very long text produces an oversized
    block. Rows with duplicate ids are all written, ordered by text hash; null ids sort last. Other
    columns are ignored, and empty input produces files with no blocks.
    """
    definition = tokenizing.broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    # The text hash and input partition id spread skewed ids and duplicate rows across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "split"]
    texts_df = docs.select(
        doc_id(), text_bytes(), F.spark_partition_id().alias("split")
    )
    sharded_df = texts_df.withColumn(
        "text_hash", F.xxhash64("text")
    ).repartitionByRange(*sort_keys)
    sorted_df = sharded_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    encode = partial(_encode_shard, definition, end_id, block_tokens)
    blocks_df = map_batches(sorted_df, encode, BLOCK_SCHEMA)
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def _decode_blocks(with_ids: bool, batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            token_ids = decode_block(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": tokenizing.compute_checksums(token_ids, offsets),
            }
            if with_ids:
                columns["ids"] = tokenizing.to_arrow_lists(token_ids, offsets)
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read and decode the token files at ``path``. A corrupt block fails the job.

    Returns one row per document with ``doc_id, start`` (its token offset in the corpus),
    ``n_tokens, ids_crc32`` and, if ``with_ids`` is set, the token ``ids``.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shard_sizes_df = blocks_df.groupBy("shard").agg(
        F.sum("token_count").alias("tokens")
    )
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    # Broadcast the offsets (only one row per write task) to avoid shuffling the payload.
    offsets_df = F.broadcast(
        shard_sizes_df.select("shard", shard_offset.alias("before"))
    )
    blocks_with_offsets_df = blocks_df.join(offsets_df, "shard").selectExpr(
        "before + shard_start AS start", "doc_ids", "lengths", "payload"
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema = f"{schema}, ids array<int>" if with_ids else schema
    return map_batches(
        blocks_with_offsets_df, partial(_decode_blocks, with_ids), schema
    )
