"""Batch tokenization with a word-level cache to avoid re-tokenizing repeated words."""

import os
import zlib
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from valence.llm.tasks import (
    lengths_to_offsets,
    concatenated_ranges,
    flatten_binary_array,
)

CHUNK_BYTES = 2 << 20

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 64

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Combined in every order to check whether a tokenizer encodes words independently.
_PROBE_TEXTS = (
    "of",
    "The,",
    "it's.",
    "a.b",
    "12",
    "?!",
    "é",
    "\u0301",
    "語",
    "",
    "\n\n",
    "\u00a0",
)

# The concatenated token ids of several texts, and the offsets that delimit each text.
RaggedArray = tuple[np.ndarray, np.ndarray]


def _concat_ragged(parts: list[RaggedArray]) -> RaggedArray:
    lengths = [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)]
    ids = [np.zeros(0, "<u4"), *(ids for ids, _ in parts)]
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _take_ragged(ragged: RaggedArray, indices: np.ndarray) -> RaggedArray:
    ids, offsets = ragged
    lengths = offsets[indices + 1] - offsets[indices]
    return ids.take(concatenated_ranges(offsets[indices], lengths)), lengths_to_offsets(
        lengths
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its saved settings."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache:
    """Size-bounded cache of token ids per word, stored in flat arrays.

    Entries are never evicted, since common words are seen early.
    """

    def __init__(self, tokenize: Callable[[list[bytes]], RaggedArray]):
        self._tokenize = tokenize
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the token sequences for distinct ``words`` and each word's index into them."""
        # Probing a small hash table of the requested words is cheaper than indexing the whole cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        sequence_indices = np.full(len(words), -1)
        sequence_indices[request_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(sequence_indices < 0)
        sequence_indices[misses] = np.arange(len(hits), len(words))
        new_words = words.take(misses)
        new_sequences = self._tokenize(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        sequences = _concat_ragged(
            [_take_ragged((self._ids, self._bounds), hits), new_sequences]
        )
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays(
                [self._words, new_words], pa.system_memory_pool()
            )
            self._ids, self._bounds = _concat_ragged(
                [(self._ids, self._bounds), new_sequences]
            )
        return sequences, sequence_indices


class DocumentEncoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, but several times faster.

    Texts are split before a space that precedes a word and before a period or comma that follows
    one, and each piece is looked up in a size-bounded cache. If probe texts show that the
    tokenizer's tokens span these split points, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cache = _WordCache(self._tokenize_words)
        added_tokens = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._separator_id, self._separator = min(
            added_tokens.items(), default=(None, "")
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [text.encode()[0] for text in added_tokens.values()]
        ] = False
        self.cuts_texts = not set("".join(added_tokens.values())) & set(" .,")
        probes = [" ".join(words).encode() for words in product(_PROBE_TEXTS, repeat=3)]
        actual = self._encode_cut(pa.array(probes))
        expected = self._tokenize_each(probes)
        self.cuts_texts &= all(map(np.array_equal, actual, expected))

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids and offsets of UTF-8 ``texts``, with ``end_id`` appended to each."""
        if self.cuts_texts:
            ids, offsets = self._encode_cut(texts)
        else:
            ids, offsets = self._tokenize_each(
                texts.cast(pa.large_binary()).to_pylist()
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_cut(self, texts: pa.Array) -> RaggedArray:
        words, first_word_indices = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        sequences, sequence_indices = self._cache.look_up(dict_encoded.dictionary)
        ids, offsets = _take_ragged(
            sequences, sequence_indices[dict_encoded.indices.to_numpy()]
        )
        return ids, offsets[first_word_indices]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all pieces, plus the index of each text's first piece."""
        data, offsets = flatten_binary_array(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_split_point[space_indices] = self._opens_word[data[space_indices + 1]]
        is_split_point[offsets - 1] = False
        punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_split_point[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(split_points) - 1, buffers)
        return words, np.searchsorted(split_points, offsets)

    def _tokenize_words(self, words: list[bytes]) -> RaggedArray:
        return _concat_ragged(
            [
                self._tokenize_together(batch)
                for batch in batched(words, _WORDS_PER_CALL)
            ]
        )

    def _tokenize_together(self, words: Sequence[bytes]) -> RaggedArray:
        """Tokenize ``words`` in a single call, using a special token as the separator.

        Falls back to one call per word if any word contains the separator.
        """
        ids = self._ids(self._separator.encode().join(words))
        is_separator = ids == self._separator_id
        separator_indices = np.flatnonzero(is_separator)
        if len(separator_indices) != len(words) - 1:
            return self._tokenize_each(words)
        return ids[~is_separator], np.concatenate(
            [[-1], separator_indices, [len(ids)]]
        ) - np.arange(-1, len(words))

    def _tokenize_each(self, texts: Sequence[bytes]) -> RaggedArray:
        return _concat_ragged(
            [(ids, np.array([0, len(ids)])) for ids in map(self._ids, texts)]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def document_encoder(definition: bytes) -> DocumentEncoder:
    """Return the encoder for a tokenizer. Each Python worker reuses it and its cache across tasks."""
    return DocumentEncoder(load_tokenizer(definition))


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each token sequence, serialized as little-endian uint32."""
    ids = ids.astype("<u4", copy=False)
    return np.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
        np.int64,
    )


def to_arrow_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert token sequences to an Arrow column of type ``array<int>``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
