"""Tests for tokenization, sequence packing and token files against the reference tokenizer."""

import json
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, batched
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    run_query,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries
from valence.llm.packing import assemble_sequences, best_fit, pack_documents
from valence.llm.range_coder import CorruptBlockError, decode_block, encode_block
from valence.llm.token_files import read_token_files, write_token_files
from valence.llm.tokenizing import DocumentEncoder, tokenizer_file
from valence.session import derive_session
from valence.sources.tables import write_table

WORDS, BYTES = map(tokenizer_file, (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER))
FRAGMENTS = [
    *"aZ7 .,'!<\n\t\0\x1c\x85\u00a0\u2003\u0301éΣ語😀",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]


@cache
def _tokenizer(path):
    return Tokenizer.from_file(path)


@cache
def _encoder(path):
    return DocumentEncoder(_tokenizer(path))


def _ids(path, text, eos_id):
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, eos_id]


def _checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["words", "bytes"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
    )
)
def test_cached_word_encoding_matches_full_text_encoding(path, texts):
    ids, offsets = _encoder(path).encode(pa.array(texts, pa.string()), 2)
    assert _encoder(path).cuts_texts
    expected = [_ids(path, text, 2) for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]
    ] == expected


def test_context_dependent_tokenizer_falls_back_to_full_text():
    config = json.loads(Path(BYTES).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    ids, _ = DocumentEncoder(tokenizer).encode(pa.array(["two words"]), 2)
    assert ids.tolist() == [*tokenizer.encode("two words").ids, 2]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 250_000), min_size=1),
    st.integers(1, 40),
)
def test_blocks_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_range_coder_uses_two_token_context():
    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 16, (100_000, 2))
    # The third ID is determined by the previous two together, but by neither alone.
    patterned = np.column_stack([pairs + [0, 16], 32 + pairs.sum(axis=1) % 16]).ravel()
    shuffled = rng.permutation(patterned)
    blocks = [encode_block(ids) for ids in (patterned, shuffled)]
    assert np.array_equal(
        [decode_block(block) for block in blocks], [patterned, shuffled]
    )
    assert len(blocks[0]) < 0.75 * len(blocks[1])
    assert len(blocks[1]) * 8 < 1.05 * np.log2(48) * len(shuffled)


def test_detects_corruption_at_every_byte():
    block = encode_block(np.arange(20))
    for offset in range(len(block)):
        # Deliberately corrupted for the test.
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (block[:offset], flipped):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_token_files_round_trip_edge_case_documents_in_order(strained, tmp_path):
    spark = derive_session(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = edge_case_documents() + [
        (n, generate_text(n, n % 90)) for n in range(300, 100, -1)
    ]
    path = f"{tmp_path}/tokens"
    write_token_files(
        with_conflicting_columns(table(spark, rows)), path, BYTES, 2, block_tokens=1_000
    )
    stored = read_token_files(spark, path).orderBy("start").collect()

    expected = [(doc_id, _ids(BYTES, text, 2)) for doc_id, text in rows]
    assert_rows_equal([(r.doc_id, r.ids) for r in stored], expected)
    assert [r.doc_id for r in stored] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [r.start for r in stored] == [
        0,
        *accumulate(r.n_tokens for r in stored[:-1]),
    ]
    assert all(
        (r.n_tokens, r.ids_crc32) == (len(r.ids), _checksum(r.ids)) for r in stored
    )
    assert not spark.read.parquet(path).filter("shard > 0 AND block > 0").isEmpty()


def test_token_file_index_lists_every_document(spark, data_dirs):
    docs = collect_sorted_rows(
        run_query(data_dirs["sf0.001"], "SELECT doc_id, text FROM documents")
    )
    encoded = [_ids(BYTES, text, 2) for _, text in docs]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], start, len(ids), _checksum(ids))
        for doc, start, ids in zip(docs, starts, encoded)
    ]
    assert_rows_equal(queries.token_file_index(spark, data_dirs["sf0.001"]), expected)


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit([6, 7, 3, 4, 10, 1], 10) == ([0, 1, 1, 0, 4, 5], [0, 0, 7, 6, 0, 0])


def _check_packing(chunks, rows, capacity):
    """Validate chunks and offsets, and return the number of sequences above the lower bound."""
    expected = [
        (doc_id, chunk_index, chunk_index * capacity, len(ids), _checksum(ids))
        for doc_id, text in rows
        for chunk_index, ids in enumerate(batched(_ids(WORDS, text, 0), capacity))
    ]
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) - ceil(sum(sequence_lengths.values()) / capacity)


def test_packs_and_assembles_edge_case_documents(spark):
    rows = edge_case_documents() + [(20, "a " * 63), (21, "a " * 64)]
    packed_df = pack_documents(
        with_conflicting_columns(table(spark, rows)), WORDS, capacity=64
    )
    chunks = packed_df.collect()
    assert _check_packing(chunks, rows, 64) <= 1
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        token_ids = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert _checksum(token_ids) == chunk.ids_crc32


def test_merges_underfilled_bins_across_groups(strained):
    rows = [(n, "a " * (n % 5)) for n in range(1_600)]
    chunks = pack_documents(
        table(strained, rows), WORDS, capacity=2_048, group_size=16
    ).collect()
    assert _check_packing(chunks, rows, 2_048) == 0


def test_packing_query_is_near_optimal(spark, data_dirs):
    rows = collect_sorted_rows(
        run_query(data_dirs["sf0.001"], "SELECT doc_id, text FROM documents")
    )
    chunks = queries.packed_sequences(spark, data_dirs["sf0.001"]).collect()
    assert _check_packing(chunks, rows, 2_048) <= 2


def test_empty_input(spark, tmp_path):
    write_token_files(table(spark, []), f"{tmp_path}/tokens", BYTES, 2)
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    assert pack_documents(table(spark, []), WORDS).isEmpty()


def _reference_sequence_lengths(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def _packed_sequence_lengths(spark, lengths, **pack_options):
    docs_df = table(
        spark, [(n, " ".join("a" * (length - 1))) for n, length in enumerate(lengths)]
    )
    packed_df = pack_documents(
        docs_df, WORDS, capacity=100, with_ids=False, **pack_options
    )
    return sorted(
        total
        for _, total in collect_sorted_rows(
            packed_df.groupBy("sequence_id").sum("length")
        )
    )


def test_packing_matches_best_fit_for_one_group_and_approximates_it_for_many(spark):
    lengths = random.Random(1).choices(range(1, 80), k=1_500)
    expected = _reference_sequence_lengths(lengths, 100)
    assert _packed_sequence_lengths(spark, lengths) == expected
    assert len(_packed_sequence_lengths(spark, lengths, group_size=300)) <= 1.02 * len(
        expected
    )


def test_packing_leaves_no_mergeable_sequences(spark):
    lengths = [54] * 600 + [70] * 100 + [45] * 25 + [48] * 30
    sequence_lengths = _packed_sequence_lengths(spark, lengths, group_size=4)
    assert (
        sum(sequence_lengths) == sum(lengths)
        and sequence_lengths[-1] <= 100 < sequence_lengths[0] + sequence_lengths[1]
    )


def test_token_file_index_can_rerun_with_same_output_directory(spark, tmp_path):
    for text in ("first run", "the second run"):
        write_table(table(spark, [(1, text)]), str(tmp_path), "documents")
        index_df = queries.token_file_index(spark, str(tmp_path), f"{tmp_path}/output")
    assert index_df.first().n_tokens == 4
    assert read_token_files(spark, f"{tmp_path}/output/tokens/1").first().n_tokens == 3
