"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once, exactly as the model will see it. Turns
and tokens are then two sorted lists of character spans, so binary search finds each turn's tokens.

Every turn starts with a special token, and tokenizers never merge across special tokens. A
conversation too long for one task can therefore be tokenized in parts: concatenated by offset,
they are identical to the encoding of the full conversation.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Tokenizer

from valence.llm.documents import text_or_empty
from valence.llm.tasks import Batches, iter_chunks, map_batches
from valence.llm.tokenizing import broadcast_tokenizer, load_tokenizer
from valence.llm.totals import running_total
from valence.scratch import ScratchTable, materialize

_ESCAPE = "\\"
_CHUNK_CHARS = 1 << 19
_CHARS_PER_TURN = 32
_FORMATTED_SCHEMA = "conv_id long, part long, text string, input_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = (
    "conv_id long, part long, roles array<string>, texts array<string>, loss_text string, "
    "formatted_chars long"
)
_DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

Turn = tuple[str, str]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three markers are special tokens. To prevent turn injection, roles and texts are escaped:
    backslashes are doubled, and a backslash is inserted after the first character of each marker
    and ``reserved`` string.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(text) < 2 or _ESCAPE in text for text in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The special tokens that delimit a turn."""
        return self.turn_start, self.text_start, self.turn_end

    @cached_property
    def _to_break(self) -> re.Pattern:
        return re.compile(
            f"(?=({'|'.join(map(re.escape, self.markers + self.reserved))})).", re.S
        )

    def escape(self, text: str) -> str:
        """Escape backslashes, markers and reserved strings in ``text``."""
        escaped = text.replace(_ESCAPE, _ESCAPE * 2)
        return self._to_break.sub(lambda match: match[0] + _ESCAPE, escaped)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.S)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the character spans of the texts to train on."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            segments.append(header + body + self.turn_end)
            offset += len(segments[-1])
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by :meth:`render` back into turns."""
        pattern = "{}(.*?){}(.*?){}".format(*map(re.escape, self.markers))
        matches = re.findall(pattern, formatted, re.S)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]


def loss_mask(token_spans: np.ndarray, trained_spans: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap a trained span. Both inputs must be sorted ``start, end`` rows."""
    starts = np.searchsorted(token_spans[:, 1], trained_spans[:, 0], side="right")
    stops = np.searchsorted(token_spans[:, 0], trained_spans[:, 1], side="left")
    mask = np.zeros(len(token_spans), bool)
    for start, stop in zip(starts, stops):
        mask[start:stop] = True
    return mask


@lru_cache(maxsize=1)
def _prepare_tokenizer_and_template(
    definition: bytes, template: ChatTemplate
) -> tuple[Tokenizer, ChatTemplate]:
    """Return the tokenizer with markers added and a template that escapes its special tokens."""
    tokenizer = load_tokenizer(definition)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    special_tokens = [token.content for token in added_tokens if token.special]
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer, replace(template, reserved=(*template.reserved, *special_tokens))


def _batch_by_size(rows: Iterator[tuple[int, dict]]) -> Batches:
    """Group ``(character count, row)`` pairs into record batches of bounded size."""
    buffer, buffered_chars = [], 0
    for size, row in rows:
        buffer.append(row)
        buffered_chars += size
        if buffered_chars >= _CHUNK_CHARS:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _format_parts(
    definition: Broadcast, template: ChatTemplate, batches: Batches
) -> Batches:
    def iter_encoded_parts() -> Iterator[tuple[int, dict]]:
        chunks = iter_chunks(batches, "text", _CHUNK_CHARS)
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        for (conv_id, part), turns in groupby(rows, itemgetter(0, 1)):
            tokenizer, safe_template = _prepare_tokenizer_and_template(
                definition.value, template
            )
            text, spans = safe_template.render(turn[2:] for turn in turns)
            encoding = tokenizer.encode(text, add_special_tokens=False)
            mask = loss_mask(
                np.array(encoding.offsets), np.array(spans, int).reshape(-1, 2)
            )
            ids = np.array(encoding.ids, np.int32)
            row = dict(
                conv_id=conv_id, part=part, text=text, input_ids=ids, loss_mask=mask
            )
            yield len(text), row

    return map(_cast_conv_id, _batch_by_size(iter_encoded_parts()))


def _cast_conv_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _split_into_parts(
    turns: DataFrame, order_by: list, part_chars: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each turn a ``part``, splitting conversations longer than ``part_chars``.

    Returns the unsplit turns and the split turns, the latter ``None`` if nothing was split.
    """
    sized = turns.withColumn(
        "chars", F.length("text") + F.length("role") + _CHARS_PER_TURN
    )
    totals = sized.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("chars").alias("total")
    )
    oversized = ScratchTable(totals.where(F.col("total") > part_chars), "overlong")
    if not oversized.count:
        oversized.discard()
        return turns.withColumn("part", F.lit(0)), None
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    long_turns = sized.join(oversized.rows, join_condition, "left_semi")
    long_turns = long_turns.withColumn("split", F.spark_partition_id())
    with running_total(
        long_turns, ["conv_id"], [*order_by, "split"], "chars", "end"
    ) as cumulative:
        split_df = cumulative.selectExpr(
            *turns.columns, f"(end - chars) DIV {part_chars} AS part"
        )
        split_df = materialize(split_df, "parts")
    unsplit_df = turns.join(oversized.rows, join_condition, "left_anti").withColumn(
        "part", F.lit(0)
    )
    return unsplit_df, split_df


def _with_offsets(parts: DataFrame) -> DataFrame:
    """Add ``first_token`` and ``n_tokens`` to each part. The window shuffles only part sizes."""
    keyed = materialize(parts, "encoded").withColumn("key", F.struct("conv_id", "part"))
    conv_window = Window.partitionBy("conv_id")
    size = F.col("size")
    offsets = keyed.select("key", "conv_id", F.size("input_ids").alias("size")).select(
        "key",
        (F.sum(size).over(conv_window.orderBy("key")) - size).alias("first_token"),
        F.sum(size).over(conv_window).alias("n_tokens"),
    )
    return keyed.join(offsets, "key").drop("key")


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 500_000,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into one token sequence per conversation.

    Returns ``conv_id, part, text, input_ids, loss_mask, first_token, n_tokens``. The mask covers
    only the texts of the trained roles, and ``n_tokens`` is the length of the full sequence. Each
    conversation is one row unless it exceeds ``part_chars`` characters, in which case it is split
    into parts, each starting at token offset ``first_token``. A part is a slice of the sequence,
    not a standalone training example.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and then text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    num_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(df: DataFrame) -> DataFrame:
        rows = df.repartition(num_partitions, "conv_id", "part")
        rows = rows.sortWithinPartitions("conv_id", "part", *order_by)
        rows = rows.select("conv_id", "part", "role", "text")
        return map_batches(
            rows, partial(_format_parts, definition, template), _FORMATTED_SCHEMA
        )

    unsplit_df, split_df = _split_into_parts(turns, order_by, part_chars)
    rows = encode(unsplit_df).selectExpr(
        "*", "0L AS first_token", "bigint(size(input_ids)) n_tokens"
    )
    return rows if split_df is None else rows.union(_with_offsets(encode(split_df)))


def _decode_parts(
    definition: Broadcast, template: ChatTemplate, batches: Batches
) -> Batches:
    def iter_decoded_parts() -> Iterator[tuple[int, dict]]:
        for batch in batches:
            tokenizer, _ = _prepare_tokenizer_and_template(definition.value, template)
            for conv_id, part, ids, mask in zip(*batch.columns):
                text, loss_text = (
                    tokenizer.decode(
                        token_ids.to_numpy().tolist(), skip_special_tokens=False
                    )
                    for token_ids in (ids.values, ids.values.filter(mask.values))
                )
                roles, texts = zip(*template.parse(text))
                row = dict(
                    conv_id=conv_id.as_py(), part=part.as_py(), roles=roles, texts=texts
                )
                row |= dict(
                    loss_text=template.unescape(loss_text), formatted_chars=len(text)
                )
                yield len(text), row

    return map(_cast_conv_id, _batch_by_size(iter_decoded_parts()))


def decode_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode the model input using only token ids and loss masks. Requires a lossless tokenizer.

    Returns ``conv_id, part, roles, texts, loss_text`` (the unescaped text selected by the loss
    mask) and ``formatted_chars``.
    """
    definition = broadcast_tokenizer(formatted.sparkSession, tokenizer_path)
    encoded = formatted.select("conv_id", "part", "input_ids", "loss_mask")
    return map_batches(
        encoded, partial(_decode_parts, definition, template), _DECODED_SCHEMA
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in zip(part["roles"], part["texts"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        num_turns += len(part["roles"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Batches) -> Batches:
    parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
    digests = (
        _digest_conversation(*group) for group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _DIGEST_TYPE))


def digest_conversations(decoded: DataFrame) -> DataFrame:
    """Summarize the output of :func:`decode_conversations` for auditing against the source turns.

    Returns one row per ``conv_id``, including null, with ``n_turns``; ``turns_sha256``, the digest
    of all roles and texts, each followed by a newline; ``loss_chars`` and ``loss_sha256``, the
    length and digest of the possibly empty text selected by the loss mask; and
    ``formatted_chars``. Empty input produces empty output.

    A digest must be computed sequentially, so a long conversation's parts stream through one task.
    """
    ordered = decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(ordered, _digest_batches, from_arrow_type(_DIGEST_TYPE).toDDL())
