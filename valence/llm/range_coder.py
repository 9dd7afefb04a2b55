"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into *lanes*, runs of consecutive ids that are coded in parallel, so one vectorized
numpy call advances thousands of range coders. The lanes share a model that is reset for each block:

- order 0 tracks the running frequency of every symbol;
- orders 1 and 2 each predict the next symbol from the last one or two symbols, with a confidence;
- the mixer weights the three by their past hit rates at the same confidence levels.

Layout, little-endian: magic, number of ids, size of the alphabet field, the alphabet (the block's
distinct ids, as a deflated bitmap), the code words, and a CRC-32 of all preceding bytes. The model
uses only integer arithmetic, so decoding is deterministic across platforms.
"""

import struct
import zlib

import numpy as np

_MAGIC = b"VRC1"
_HEADER = struct.Struct("<4sII")
_CHECKSUM = struct.Struct("<I")

_LANE_LENGTH = 512
_WORD_BITS = 32
# A coder renormalizes by one word when its range falls below this, so a range has at most 62 bits.
_MIN_RANGE = 1 << 30
_WEIGHT_BITS = 7
_MAX_SLOT_BITS = 23
_HASH_BITS = 18
_HASH_FACTOR = 40_503
_MAX_CONFIDENCE = 3
_MIXER_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or has an unrecognized format."""


class _ContextMixingModel:
    """The next-symbol distribution of every lane, as intervals of ``[0, 2 ** total_bits)``.

    A symbol's interval is its order-0 share, widened by the weight of each order that predicts it.
    Prediction table entries are packed as ``symbol << 2 | confidence``.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._slot_bits = min(max(16, alphabet_size.bit_length() + 4), _MAX_SLOT_BITS)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._tables = np.zeros(alphabet_size, np.int32), np.zeros(
            1 << _HASH_BITS, np.int32
        )
        self._contexts = np.zeros(n_lanes, np.int64), np.zeros(n_lanes, np.int64)
        self._outcomes = np.tile([4, 0, 0, 0], _MIXER_STATES)
        self._steps = 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Recompute the order-0 slots and mixer weights from the running counts."""
        free_slots = (1 << self._slot_bits) - len(self._counts)
        self._widths = (1 + self._counts * free_slots // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._symbol_at = None
        neither, order1_only, order2_only, both = self._outcomes.reshape(-1, 4).T
        scale = (1 << _WEIGHT_BITS) - 1
        total = neither + order1_only + order2_only + both
        self._mixer = [
            ((hits * scale // total) << self._slot_bits).astype(np.int32)
            for hits in (order1_only, order2_only + both)
        ]

    def _predict(self) -> None:
        self._entries = [
            table.take(ctx) for table, ctx in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> 2 for entry in self._entries]
        self._confidences = [entry & _MAX_CONFIDENCE for entry in self._entries]
        agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidences[0] * 8 + self._confidences[1] * 2 + agree
        ).astype(np.int64)
        self._bonuses = [weights.take(self._state) for weights in self._mixer]
        context_weight = (self._bonuses[0] + self._bonuses[1]) >> self._slot_bits
        self._base_weight = (1 << _WEIGHT_BITS) - context_weight

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        (pred1, pred2), (bonus1, bonus2) = self._guesses, self._bonuses
        offset1 = (
            points
            - self._base_weight * self._starts.take(pred1)
            - bonus2 * (pred2 <= pred1)
        )
        offset2 = (
            points
            - self._base_weight * self._starts.take(pred2)
            - bonus1 * (pred1 < pred2)
        )
        for offset, bonus in ((offset1, bonus1), (offset2, bonus2)):
            points = points - np.minimum(np.maximum(offset, 0), bonus)
        return self._symbol_at.take(points // self._base_weight)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return the symbols' pre-update interval starts and widths."""
        index = symbols.astype(np.int64)
        start = self._base_weight * self._starts.take(index)
        width = self._base_weight * self._widths.take(index)
        outcome = self._state * 4
        for order, (pred, bonus) in enumerate(zip(self._guesses, self._bonuses)):
            hit = pred == symbols
            start += bonus * (pred < symbols)
            width += bonus * hit
            outcome += hit.view(np.int8) * np.int8(1 + order)
            self._vote(order, symbols, hit)
        self._outcomes += np.bincount(outcome, minlength=len(self._outcomes))
        self._counts += np.bincount(index, minlength=len(self._counts))
        self._contexts = index, (self._contexts[0] * _HASH_FACTOR + index) & (
            (1 << _HASH_BITS) - 1
        )
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._refresh()
        self._predict()
        return start, width

    def _vote(self, order: int, symbols: np.ndarray, hit: np.ndarray) -> None:
        """Raise confidence on a hit and lower it on a miss; a miss at 0 replaces the prediction."""
        entry = self._entries[order]
        confidence = self._confidences[order]
        updated = entry + (hit & (confidence < _MAX_CONFIDENCE)) - ~hit
        updated += (~hit & (confidence == 0)) * ((symbols << 2) - updated)
        self._tables[order].put(self._contexts[order], updated)


def _get_lane_shape(count: int) -> tuple[int, int]:
    n_lanes = max(1, -(-count // _LANE_LENGTH))
    return n_lanes, -(-count // n_lanes)


def _encode_symbols(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Encode all lanes and return their code words in the order the decoder reads them."""
    n_lanes, n_steps = _get_lane_shape(len(symbols))
    model = _ContextMixingModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, 1 << _WORD_BITS)
    shifted_out = []
    for column in np.ascontiguousarray(np.resize(symbols, (n_lanes, n_steps)).T):
        start, width = model.advance(column)
        range_size >>= model.total_bits
        low += range_size * start
        range_size *= width
        renorm_idx = np.flatnonzero(range_size < _MIN_RANGE)
        shifted_out.append((renorm_idx, low[renorm_idx]))
        low[renorm_idx] = 0
        range_size[renorm_idx] <<= _WORD_BITS
    # Propagate carries from each lane's last word to its first.
    words = []
    for renorm_idx, prev_low in reversed(shifted_out):
        words.append(low[renorm_idx])
        low[renorm_idx] = prev_low + (words[-1] >> _WORD_BITS)
    return np.concatenate([low, *reversed(words)]).astype("<u4")


def _decode_symbols(words: np.ndarray, count: int, alphabet_size: int) -> np.ndarray:
    n_lanes, n_steps = _get_lane_shape(count)
    model = _ContextMixingModel(alphabet_size, n_lanes)
    code = words[:n_lanes].astype(np.int64)
    range_size = np.full(n_lanes, 1 << _WORD_BITS)
    pos = n_lanes
    columns = np.empty((n_steps, n_lanes), np.int32)
    for column in columns:
        range_size >>= model.total_bits
        column[:] = model.symbols_at((code // range_size).astype(np.int32))
        start, width = model.advance(column)
        code -= range_size * start
        range_size *= width
        renorm_idx = np.flatnonzero(range_size < _MIN_RANGE)
        code[renorm_idx] = (code[renorm_idx] << _WORD_BITS) | words[
            pos : pos + len(renorm_idx)
        ]
        range_size[renorm_idx] <<= _WORD_BITS
        pos += len(renorm_idx)
    return columns.T.ravel()[:count]


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more token ids into a block. Vocabulary size must be below four million."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    words = _encode_symbols(id_to_symbol[ids], int(is_present.sum()))
    body = _HEADER.pack(_MAGIC, len(ids), len(alphabet)) + alphabet + words.tobytes()
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("A block of token ids fails its checksum.")
    _, count, alphabet_bytes = _HEADER.unpack_from(body)
    data_start = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(zlib.decompress(body[_HEADER.size : data_start]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    return alphabet[
        _decode_symbols(np.frombuffer(body[data_start:], "<u4"), count, len(alphabet))
    ]
