"""Test lossless compression of the arrays exchanged between blocks."""

import numpy as np
import pyarrow as pa
import pytest

from valence.algorithms import blocks


@pytest.mark.parametrize(
    "values",
    [
        [],
        [0, 0, 0],
        [-(2**63), 2**63 - 1, 0, -1, 256],
        [0.0, -0.0, np.inf, np.nan, 5e-324, 0.1],
    ],
)
def test_compression_round_trip_is_lossless(values):
    values = np.array(values)
    compressed = pa.py_buffer(blocks._compress_array(values, values.dtype.type))
    assert (
        blocks._decompress_array(compressed, values.dtype.type).tobytes()
        == values.tobytes()
    )


def test_integer_valued_scores_compress_to_under_one_byte_each():
    scores = np.random.default_rng(1).integers(20, size=10_000).astype(float)
    assert len(blocks._compress_array(scores, np.float64)) < scores.nbytes / 8
