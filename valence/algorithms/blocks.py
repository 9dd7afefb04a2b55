"""Block-partitioned arcs for algorithms in which most vertices send numeric messages every step.

Vertices are hash-partitioned into blocks. In each superstep, messages from one block to another are
pre-aggregated and shuffled as a single array. Both blocks know its layout, so no ids are shuffled.
Zeros are omitted, and small numbers compress to a few bits.

An arc is stored in its source's block unless the source is a hub. Hub arcs are stored with their
destination, and the hub sends one copy of its value to that block. This avoids skew: no block
stores all of a hub's arcs or receives a message for each. Arcs and vertices are shuffled to their
block in compressed *chunks*, so Spark does not have to sort a row per arc.
"""

import struct
import sys
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from valence.operators.skew import HotKeys, get_slice_rows
from valence.scratch import ScratchTable
from valence.session import create_iterative_session, estimate_partition_count

# Serialize these functions with each task so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger blocks pre-aggregate more, but each task holds a block's arcs in memory along with about
# as many values per column.
_ARCS_PER_BLOCK = 2_000_000
_VALUES_PER_BLOCK = 8_000_000
# Number of rows a task buffers before encoding them as one chunk per block.
_GATHERED_ROWS = 1_000_000

# Below this many slices of arcs, row-based processing is cheaper than the Python stages.
_FEWEST_SLICES = 10
_STEPS_PER_QUERY = 8
# Setting up steps that read only around the frontier costs about as much as this many rounds.
_MOST_ROUNDS = 120

# Chunk schema. Vertex chunks have only ``near``, the delta-encoded ids. Arc chunks add the remote
# endpoint (``far``) and ``bundle``: twice the remote block id, plus one if the source is a hub.
_PARCELS = "block int, near binary, far binary, bundle binary, weight binary"
# A row with ``ids`` lists vertices of its block: all of them if ``peer`` is null, otherwise those
# with a slot in the array exchanged with that peer. The other rows store arcs, each as its local
# endpoint index, its slot in that array and its weight.
_LAYOUT = (
    "block int, peer int, of_hubs boolean, at_source boolean, size int, "
    "ids binary, ends binary, places binary, weights binary"
)
# Message schema. A row with a null ``peer`` holds the block's retained state.
_MAIL = (
    "block int, peer int, of_hubs boolean, backwards boolean, width int, data binary"
)
# Payload header: the value count and the uncompressed size in bytes.
_SIZES = "<II"


class Superstep(NamedTuple):
    """One message-passing step. All arrays have one row per value and one column per vertex.

    Attributes:
        send: Maps the state to the outgoing values and the retained values.
        receive: Maps the aggregated messages and the retained values to the next state.
        backwards: Whether messages are sent from ``dst`` to ``src``.
        along: Maps the values on a set of arcs and their weights to the delivered messages.
        combine: Aggregates messages, with zero as its identity. If None, each vertex sends one
            positive long, and messages arrive as a frequency table with rows vertex, value, count.
        both_ways: Whether messages are sent in both directions. Aggregated messages then have the
            forward rows followed by the backward rows.
    """

    send: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    receive: Callable[[np.ndarray, np.ndarray], np.ndarray]
    backwards: bool = False
    along: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.multiply
    combine: np.ufunc | None = np.add
    both_ways: bool = False

    def directions(self) -> tuple[bool, ...]:
        """Return one flag per message direction: False for forward, True for backward."""
        return (False, True) if self.both_ways else (self.backwards,)


def exceeds_packing_threshold(spark: SparkSession, arc_count: int) -> bool:
    """Return whether blocks outperform rows at this arc count, even if most frontiers are small."""
    return arc_count > _FEWEST_SLICES * get_slice_rows(spark)


def should_pack_arcs(arcs: ScratchTable) -> bool:
    """Apply :func:`exceeds_packing_threshold` to a scratch table of arcs."""
    return exceeds_packing_threshold(arcs.rows.sparkSession, arcs.count)


def _table(rows: list[dict], schema: str) -> pa.Table:
    arrow_types = {"int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _compress_array(values: np.ndarray, kind: type) -> bytes:
    """Encode an array as a nonzero bitmap followed by byte planes, and compress it with zstd."""
    words = np.ascontiguousarray(values, kind).ravel().view(np.uint64)
    nonzero = words != 0
    value_bytes = words[nonzero].view(np.uint8).reshape(-1, 8)
    used_planes = np.bitwise_or.reduce(words, keepdims=True).view(np.uint8) != 0
    planes = [value_bytes[:, index] for index in np.flatnonzero(used_planes)]
    raw = np.concatenate([np.packbits(used_planes), np.packbits(nonzero), *planes])
    return struct.pack(_SIZES, len(words), len(raw)) + pa.compress(
        raw, "zstd", asbytes=True
    )


def _decompress_array(data: pa.Buffer, kind: type) -> np.ndarray:
    size, nbytes = struct.unpack_from(_SIZES, data)
    raw = np.frombuffer(
        pa.decompress(data[struct.calcsize(_SIZES) :], nbytes, "zstd"), np.uint8
    )
    plane_ids = np.flatnonzero(np.unpackbits(raw[:1]))
    nonzero = np.unpackbits(raw[1:], count=size).view(bool)
    value_bytes = np.zeros((np.count_nonzero(nonzero), 8), np.uint8)
    for index, plane in zip(
        plane_ids, raw[1 + ceil(size / 8) :].reshape(len(plane_ids), len(value_bytes))
    ):
        value_bytes[:, index] = plane
    values = np.zeros(size, kind)
    values[nonzero] = value_bytes.ravel().view(kind)
    return values


def _group_indices_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Return the indices of each distinct key, in ascending order."""
    order = np.argsort(keys, kind="stable")
    return filter(len, np.split(order, np.flatnonzero(np.diff(keys[order])) + 1))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _GATHERED_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _get_column_dtype(name: str) -> type:
    return np.float64 if name == "weight" else np.int64


def _encode_block_chunks(df: DataFrame, distinct: bool) -> DataFrame:
    """Compress rows into columnar chunks by ``block``, deduplicating each chunk if ``distinct``."""

    def encode_batches(batches):
        for table in _coalesce_batches(batches):
            if distinct:
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    []
                )
            table = table.take(np.argsort(table["near"].to_numpy()))
            columns = {name: table[name].to_numpy() for name in table.column_names}
            block_ids, chunks = columns.pop("block"), []
            for indices in _group_indices_by_key(block_ids):
                arrays = {name: values[indices] for name, values in columns.items()}
                arrays["near"] = np.diff(arrays["near"].astype(np.int64), prepend=0)
                payload = {
                    name: _compress_array(array, _get_column_dtype(name))
                    for name, array in arrays.items()
                }
                chunks.append({"block": int(block_ids[indices[0]])} | payload)
            yield from _table(chunks, _PARCELS).to_batches()

    return df.mapInArrow(encode_batches, _PARCELS)


def _decode_column(chunks: pa.Table, name: str) -> np.ndarray:
    arrays = [
        _decompress_array(data.as_buffer(), _get_column_dtype(name))
        for data in chunks[name].drop_null()
    ]
    decoded = map(np.cumsum, arrays) if name == "near" else arrays
    return np.concatenate([np.zeros(0, _get_column_dtype(name)), *decoded])


def _build_block_layout(chunks: pa.Table, distinct: bool) -> pa.Table:
    """Build one block's layout from its arc and vertex chunks."""
    block = chunks["block"][0].as_py()
    arcs = chunks.filter(chunks["far"].is_valid())
    ids = np.sort(_decode_column(chunks, "near"))
    ids = ids[np.append(True, ids[1:] != ids[:-1])]
    columns = {name: _decode_column(arcs, name) for name in arcs.column_names[1:]}
    local_indices = np.searchsorted(ids, columns["near"]).astype(np.int32)
    layout = [{"block": block, "ids": ids.tobytes()}]
    for arc_indices in _group_indices_by_key(columns["bundle"]):
        bundle = int(columns["bundle"][arc_indices[0]])
        peer, from_hub = bundle // 2, bundle % 2 == 1
        remote_ids, slots = np.unique(columns["far"][arc_indices], return_inverse=True)
        # Sort the arcs so that sums are deterministic.
        arc_keys = slots * len(ids) + local_indices[arc_indices]
        order = np.argsort(arc_keys)
        if distinct:
            order = order[np.diff(arc_keys[order], prepend=-1) > 0]
        arc_arrays = {
            "ends": local_indices[arc_indices[order]],
            "places": slots[order].astype(np.int32),
        }
        if len(columns["weight"]):
            arc_arrays["weights"] = columns["weight"][arc_indices[order]]
        for owner, other, arrays in (
            (block, peer, arc_arrays),
            (peer, block, {"ids": remote_ids}),
        ):
            metadata = {
                "of_hubs": from_hub,
                "at_source": (arrays is arc_arrays) != from_hub,
                "size": len(remote_ids),
            }
            packed = {name: array.tobytes() for name, array in arrays.items()}
            layout.append({"block": owner, "peer": other} | metadata | packed)
    return _table(layout, _LAYOUT)


class _Block:
    """In-memory layout of a single block within a task."""

    def __init__(self, layout: pa.Table, kind: type):
        self.kind = kind
        self.bundles = {
            (r["peer"], r["of_hubs"], r["at_source"]): r for r in layout.to_pylist()
        }
        vertex_row = self.bundles.pop((None, None, None), {"block": None, "ids": b""})
        self.number = vertex_row["block"]
        self.ids = np.frombuffer(vertex_row["ids"], np.int64)

    def _route(self, bundle: dict) -> list[np.ndarray]:
        """Return local vertex indices and their matching slots in the bundle's message array."""
        if "route" not in bundle:
            if bundle["ids"]:
                local_indices = np.searchsorted(
                    self.ids, np.frombuffer(bundle["ids"], np.int64)
                )
                bundle["route"] = [local_indices, np.arange(bundle["size"])]
            else:
                bundle["route"] = [
                    np.frombuffer(bundle[n], np.int32) for n in ("ends", "places")
                ]
        return bundle["route"]

    def _carry(
        self,
        bundle: dict,
        step: Superstep,
        values: np.ndarray,
        out: np.ndarray,
        sends: bool,
    ) -> None:
        """Aggregate values into ``out``: vertices to bundle slots if ``sends``, else vice versa."""
        local_indices, slots = self._route(bundle)
        in_indices, out_indices = (
            (local_indices, slots) if sends else (slots, local_indices)
        )
        gathered = values.take(in_indices, axis=1)
        if bundle["weights"]:
            gathered = step.along(gathered, np.frombuffer(bundle["weights"]))
        for acc, row, mask in zip(out, gathered, gathered != 0):
            selection = (
                mask.nonzero() if 2 * np.count_nonzero(mask) < len(row) else slice(None)
            )
            step.combine.at(acc, out_indices[selection], row[selection])

    def _message(
        self, bundle: dict, step: Superstep, outgoing: np.ndarray
    ) -> np.ndarray:
        if step.combine:
            values = np.zeros((len(outgoing), bundle["size"]), self.kind)
            self._carry(bundle, step, outgoing, values, sends=True)
            return values
        local_indices, slots = self._route(bundle)
        values = outgoing[0].take(local_indices)
        if bundle["ids"]:
            return values
        # Send each (slot, value) pair once. Slot deltas and duplicate counts are usually small.
        bits = int(values.max()).bit_length()
        keys, counts = np.unique(
            slots.astype(np.int64) << bits | values, return_counts=True
        )
        return np.vstack(
            [np.diff(keys >> bits, prepend=0), keys & (2**bits - 1), counts - 1]
        )

    def _tally(self, bundle: dict, message: np.ndarray) -> np.ndarray:
        local_indices, slots = self._route(bundle)
        if not bundle["ids"]:
            return np.vstack(
                [local_indices, message.take(slots), np.ones_like(local_indices)]
            )
        slot_deltas, values, duplicate_counts = message.reshape(3, -1)
        return np.vstack(
            [local_indices.take(slot_deltas.cumsum()), values, duplicate_counts + 1]
        )

    def load(self, rows: pa.Table, layer_count: int) -> np.ndarray:
        value_cols = rows.column_names[3:]
        ids = rows["id"].to_numpy()
        state = np.zeros((layer_count * len(value_cols), len(self.ids)), self.kind)
        if len(self.ids):
            indices = np.searchsorted(self.ids, ids).clip(max=len(self.ids) - 1)
            matched = self.ids[indices] == ids
            offsets = rows["layer"].to_numpy()[matched] * len(value_cols)
            indices = indices[matched]
            for col_index, name in enumerate(value_cols):
                state[offsets + col_index, indices] = rows[name].to_numpy()[matched]
        return state

    def send(self, state: np.ndarray, step: Superstep) -> pa.Table:
        outgoing, retained = step.send(state)
        messages = [
            {
                "block": self.number,
                "width": len(outgoing),
                "data": _compress_array(retained, self.kind),
            }
        ]
        for (peer, from_hub, at_source), bundle in self.bundles.items():
            if (not at_source) in step.directions():
                values = self._message(bundle, step, outgoing)
                if values.any():
                    header = {"block": peer, "peer": self.number, "of_hubs": from_hub}
                    payload = {
                        "backwards": not at_source,
                        "data": _compress_array(values, self.kind),
                    }
                    messages.append(header | payload)
        return _table(messages if len(self.ids) else [], _MAIL)

    def receive(self, incoming: pa.Table, step: Superstep) -> np.ndarray:
        senders = zip(
            *(incoming[name].to_pylist() for name in ("peer", "of_hubs", "backwards"))
        )
        data = dict(zip(senders, (message.as_buffer() for message in incoming["data"])))
        retained = _decompress_array(data.pop((None, None, None)), self.kind)
        messages = (
            (self.bundles[key], _decompress_array(data[key], self.kind))
            for key in sorted(data)
        )
        if step.combine:
            width = incoming["width"].drop_null()[0].as_py()
            directions = step.directions()
            received = np.zeros((len(directions) * width, len(self.ids)), self.kind)
            by_direction = dict(zip(directions, np.split(received, len(directions))))
            for bundle, message in messages:
                out = by_direction[bundle["at_source"]]
                self._carry(bundle, step, message.reshape(width, -1), out, sends=False)
        else:
            received = np.hstack(
                [np.zeros((3, 0), self.kind), *(self._tally(*m) for m in messages)]
            )
        return step.receive(received, retained.reshape(-1, len(self.ids)))


def _make_stage_function(
    ending: Superstep | None,
    starting: Superstep | None,
    layer_count: int,
    output_cols: Sequence[str],
    kind: type,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the UDF run between shuffles. The first stage reads state rows; the last emits them."""

    def run_stage(layout, rows):
        block = _Block(layout, kind)
        state = block.receive(rows, ending) if ending else block.load(rows, layer_count)
        if starting:
            return block.send(state, starting)
        return pa.table([block.ids, *state], ["id", *output_cols]).filter(
            state.any(axis=0)
        )

    return run_stage


class ArcBlocks:
    """Materialized ``src, dst`` rows with an optional double ``weight``, cached as array blocks.

    The ``id`` column of ``vertices`` must include both endpoints of every arc. Use it as a context
    manager and materialize any results before exiting. The cache is backed by the input tables.

    Attributes:
        width: Maximum number of values a vertex may send per step; at least the requested width.
    """

    def __init__(self, arcs: ScratchTable, vertices: DataFrame, width: int = 1):
        session = self._divide(
            arcs.rows.sparkSession, arcs.count + vertices.count(), width
        )
        self._lay_out(arcs.read_in(session), vertices, HotKeys.of_table(arcs, "src"))

    def _divide(self, spark: SparkSession, size: int, width: int) -> SparkSession:
        """Set the block count for ``size`` arcs and vertices, and return a session sized to fit."""
        size = max(1, size)
        session = create_iterative_session(spark, size)
        cores = min(
            session.sparkContext.defaultParallelism,
            estimate_partition_count(session, size),
        )
        self._count = max(
            cores, ceil(size / min(_ARCS_PER_BLOCK, _VALUES_PER_BLOCK / width))
        )
        self.width = max(width, _VALUES_PER_BLOCK * self._count // size)
        return session

    def _lay_out(
        self,
        arcs: DataFrame,
        vertices: DataFrame,
        hubs: HotKeys,
        distinct: bool = False,
    ) -> None:
        def assign_blocks(df: DataFrame, local_col: str, remote_col: str) -> DataFrame:
            return df.select(
                self._block(local_col).alias("block"),
                F.col(local_col).alias("near"),
                F.col(remote_col).alias("far"),
                (2 * self._block(remote_col) + int(local_col == "dst")).alias("bundle"),
                *(["weight"] if "weight" in df.columns else []),
            )

        if hubs:
            non_hub_arcs, hub_arcs = hubs.split(arcs, ["src"])
            arc_rows = assign_blocks(non_hub_arcs, "src", "dst").union(
                assign_blocks(hub_arcs, "dst", "src")
            )
        else:
            arc_rows = assign_blocks(arcs, "src", "dst")
        vertex_rows = vertices.select(
            self._block("id").alias("block"), F.col("id").alias("near")
        )
        chunks = _encode_block_chunks(arc_rows, distinct).union(
            _encode_block_chunks(vertex_rows, distinct)
        )
        layout = self._grouped(chunks).applyInArrow(
            lambda rows: _build_block_layout(rows, distinct), _LAYOUT
        )
        self._layout = layout.repartitionById(self._count, F.col("block")).persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Unpersist the cached layout."""
        self._layout.unpersist()

    def _block(self, vertex: str) -> Column:
        return F.expr(f"int(pmod(xxhash64(bigint({vertex})), {self._count}))")

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._count, F.col("block")).groupBy(F.col("block"))

    def spread(
        self,
        layers: Sequence[DataFrame],
        steps: Sequence[Superstep],
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Run ``steps`` and return ``id`` and the state as ``output_cols``, omitting all-zero rows.

        The initial state concatenates the values of all ``layers``. Each has ``id`` followed by the
        same number of columns, all doubles or all longs. Missing vertices are initialized to zero.
        """
        sql_type = layers[0].dtypes[1][1]
        output_schema = ", ".join(
            ["id long", *(f"{name} {sql_type}" for name in output_cols)]
        )
        dtype = {"double": np.float64, "bigint": np.int64}[sql_type]
        rows = None
        block = self._block("id").alias("block")
        for index, layer in enumerate(layers):
            indexed_layer = layer.select(block, F.lit(index).alias("layer"), "*")
            rows = indexed_layer if rows is None else rows.union(indexed_layer)
        for ending, starting in zip([None, *steps], [*steps, None]):
            # Re-alias the layout columns to avoid ambiguous references to earlier stages.
            layout = self._layout.toDF(*self._layout.columns).groupBy(F.col("block"))
            stage = _make_stage_function(
                ending, starting, len(layers), list(output_cols), dtype
            )
            cogrouped = layout.cogroup(self._grouped(rows))
            rows = cogrouped.applyInArrow(stage, _MAIL if starting else output_schema)
        return rows

    def repeat(self, start: DataFrame, steps: Sequence[Superstep]) -> ScratchTable:
        """Repeat ``steps`` until the ``news`` column is all zero, and return the state.

        Long paths may hit the round limit before converging. The ``news`` metric then counts the
        vertices that are still active, and the caller continues with steps that read less data.
        """
        rounds = ceil(_STEPS_PER_QUERY / len(steps))
        checkpoint = None
        for _ in range(0, _MOST_ROUNDS, rounds):
            state = self.spread(
                [checkpoint.rows if checkpoint else start],
                steps * rounds,
                start.columns[1:],
            )
            latest = ScratchTable(state, "rounds", news=F.expr("count_if(news <> 0)"))
            checkpoint = checkpoint.replace_with(latest) if checkpoint else latest
            if not checkpoint.metrics["news"]:
                break
        return checkpoint


class EdgeBlocks(ArcBlocks):
    """Distinct arcs packed directly from ``count`` rows of ``src, dst``.

    Arcs and vertices are deduplicated within each block. This avoids both a materialized copy of
    the arcs and aggregations grouped by arc or vertex, which spill on large inputs.
    """

    def __init__(
        self, edges: DataFrame, count: int, vertices: DataFrame, width: int = 1
    ):
        (vertex_count,) = vertices.agg(F.approx_count_distinct("id")).first()
        self._nobody = self._divide(
            edges.sparkSession, count + vertex_count, width
        ).range(0)
        # A union runs in the session of its left operand.
        arcs = self._nobody.selectExpr("id AS src", "id AS dst").union(
            edges.select("src", "dst")
        )
        self._lay_out(
            arcs,
            vertices,
            HotKeys.of_groups(edges, "src", at_most=count),
            distinct=True,
        )

    def degrees(self) -> DataFrame:
        """Return ``id, in_degree, out_degree`` for all vertices, including isolated ones."""
        step = Superstep(
            lambda zeros: (zeros + 1, zeros + 1),
            lambda received, retained: np.vstack([received, retained]),
            both_ways=True,
        )
        initial_state = self._nobody.selectExpr("id", "0L AS zero")
        return self.spread(
            [initial_state], [step], ["in_degree", "out_degree", "one"]
        ).drop("one")
