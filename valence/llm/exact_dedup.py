"""Exact deduplication using Patricia tries over the full text bytes.

Texts are partitioned by a *routing prefix* made of their content hash and length. The prefix only
co-locates identical texts; equality is checked byte by byte in the reducer's trie.

Tries have a memory budget and spill by subtree. Each map task pre-aggregates duplicates and spills
its largest subtrees to the shuffle, so even a text that makes up a third of the corpus is shuffled
only a few times per task. Each reducer receives its keys sorted by routing prefix and spills only
subtrees whose groups are complete.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.documents import select_rows_by_key, doc_id, row_key, text_bytes
from valence.llm.groups import GroupTable
from valence.llm.tasks import Batches, iter_chunks, map_batches

_ROUTING_PREFIX_BYTES = 12
_NODE_BYTES = 400
_CHUNK_BYTES = 2 << 20
_KEEP_STRATEGIES = {"smallest": min, "largest": max}

KeepStrategy = Callable[[int, int], int]
Terminal = tuple[bytes, int | None, int]


class _TrieNode:
    """A trie node and the label of its incoming edge. It is terminal if ``count`` is nonzero."""

    __slots__ = ("children", "count", "label", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _TrieNode] = {}
        self.owner: int | None = None
        self.count = 0


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    length = min(len(label), len(key) - start)
    differs = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, start
    )
    first_mismatch = int(differs.argmax())
    return first_mismatch if differs[first_mismatch] else length


class PatriciaTrie:
    """A compressed radix trie that stores a row count and the id to keep for each key."""

    def __init__(self, choose: KeepStrategy = min):
        self._choose = choose
        self._root = _TrieNode(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.held_bytes = 0

    def insert(self, key: bytes, row_id: int | None, count: int = 1) -> None:
        """Add ``count`` rows under a non-empty key. Non-null ids take precedence over null ids."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _TrieNode(key[depth:])
                self._subtree_bytes[key[0]] += len(child.label) + _NODE_BYTES
                self.held_bytes += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                split_node = node.children[key[depth]] = _TrieNode(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
        node.count += count
        if row_id is not None:
            node.owner = (
                row_id if node.owner is None else self._choose(node.owner, row_id)
            )

    def spill(self, down_to_bytes: int = 0) -> Iterator[Terminal]:
        """Evict the largest subtrees and yield ``(key, keep_id, count)`` for each of their keys."""
        for first_byte, subtree_bytes in self._subtree_bytes.most_common():
            if self.held_bytes <= down_to_bytes:
                return
            self.held_bytes -= subtree_bytes
            del self._subtree_bytes[first_byte]
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.count:
                    yield key, node.owner, node.count
                stack.extend((key, child) for child in node.children.values())


def _to_record_batch(terminals: Iterable[Terminal]) -> pa.RecordBatch:
    fields = pa.struct(
        [("key", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(terminals), fields))


def _rows(batches: Batches, column: str) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, column, _CHUNK_BYTES):
        yield from zip(*chunk.to_pydict().values())


def _partial_aggregate(
    choose: KeepStrategy, trie_bytes: int, batches: Batches
) -> Batches:
    trie = PatriciaTrie(choose)
    for row_id, text in _rows(batches, "text"):
        text = text.lower()
        trie.insert(xxhash.xxh3_64_digest(text) + len(text).to_bytes(4) + text, row_id)
        if trie.held_bytes > trie_bytes:
            yield _to_record_batch(trie.spill(trie_bytes // 2))
    yield _to_record_batch(trie.spill())


def _final_aggregate(
    choose: KeepStrategy, trie_bytes: int, batches: Batches
) -> Batches:
    trie = PatriciaTrie(choose)

    def flush_groups() -> pa.RecordBatch:
        return _to_record_batch(
            (hashlib.sha256(key[_ROUTING_PREFIX_BYTES:]).digest(), *group)
            for key, *group in trie.spill()
        )

    routing_prefix = b""
    for key, keep_id, count in _rows(batches, "key"):
        if trie.held_bytes > trie_bytes and not key.startswith(routing_prefix):
            yield flush_groups()
        routing_prefix = key[:_ROUTING_PREFIX_BYTES]
        trie.insert(key, keep_id, count)
    yield flush_groups()


def _text_digest() -> Column:
    @F.arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(t.as_py().lower()).digest() for t in texts], pa.binary()
        )

    return hash_texts(text_bytes())


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", trie_bytes: int = 16 << 20
) -> DataFrame:
    """Group ``doc_id, text`` rows whose texts are identical after ASCII lowercasing.

    ``keep`` selects the ``"smallest"`` or ``"largest"`` id of each group. For each input row,
    returns ``doc_id, keep_id, group_size, kept, text_sha256`` (of the lowercased text) and
    ``row_key``.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows each
    count towards ``group_size`` and get the same ``kept`` value. A null id is kept only if its
    group has no non-null id. Other columns are ignored, and empty input gives empty output.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(
            f"keep must be one of {', '.join(_KEEP_STRATEGIES)}, not {keep!r}."
        )
    schema = "key binary, keep_id long, group_size long"
    agg_args = _KEEP_STRATEGIES[keep], trie_bytes
    texts_df = docs.select(doc_id(), text_bytes())
    partial_df = map_batches(texts_df, partial(_partial_aggregate, *agg_args), schema)
    routing_prefix = F.substring("key", 1, _ROUTING_PREFIX_BYTES)
    partitioned_df = partial_df.repartition(routing_prefix).sortWithinPartitions(
        routing_prefix
    )
    aggregated_df = map_batches(
        partitioned_df, partial(_final_aggregate, *agg_args), schema
    )
    groups = GroupTable(aggregated_df, "owners", ["key"], "group_size")
    # Join rows back to their group by digest, so no task has to collect all ids of a large group.
    members_df = docs.select(doc_id(), row_key(), _text_digest().alias("key"))
    return groups.join(members_df, groups.rows, "left").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(key)) AS text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one row of ``docs`` for each group from :func:`find_exact_duplicates`.

    All columns are preserved, whatever their names. Texts are compared in full, and null text is
    treated as empty. Duplicate rows collapse to one, and a null id is kept only if its group has no
    non-null id. Empty input gives empty output.
    """
    kept_df = find_exact_duplicates(docs, keep).filter("kept")
    row_keys_df = kept_df.groupBy("text_sha256").agg(F.min("row_key").alias("row_key"))
    return select_rows_by_key(docs, row_key(), row_keys_df)
