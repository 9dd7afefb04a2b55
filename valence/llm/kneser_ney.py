"""A pair of Kneser-Ney language models, for ordinary and for toxic text, with a shared backoff.

The models predict each byte of a word from up to four preceding bytes, so they generalise over
inflections and compounds and need no vocabulary. Each is an interpolated Kneser-Ney model. Both
start from the *shared* counts of all examples, which below the top order are continuation counts.

Toxic examples are scarce, and sampling noise in thousands of rare or harmless n-grams would
outweigh the informative ones. At every order, each class therefore scales a shared count towards
its own rate only to the extent that the n-gram is *distinctive*: more than twice as frequent in
toxic text, with statistical significance.

All counts stay in Spark, and no n-gram is pruned. Each window partition has at most 256 rows, one
per byte that can follow a context.
"""

from contextlib import ExitStack
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valence.scratch import ScratchTable

ORDER = 5
CLASSES = ("ordinary", "toxic")

_DISCOUNT = 0.75
# An n-gram is distinctive if its toxic rate exceeds this multiple of its ordinary rate. Its weight
# ramps from 0 to 1 as the likelihood-ratio test statistic rises through this range.
_TOLERATED_RATIO = 2.0
_EVIDENCE_RANGE = (4.0, 16.0)
# Unigrams and bigrams indicate the language rather than a specific expression.
_MIN_DISTINCTIVE_ORDER = 3

# A key packs the bytes of an n-gram or context into an integer, with a 4-bit type and order tag.
_KINDS_OF_KEY, _CONTEXT = 16, 8
_SPACE = ord(" ")
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into lowercased words, treating ASCII punctuation as whitespace."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_WORD_TRANSLATION_TABLE)
        .split()
    )


def extract_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-word marker, with their word indices."""
    padding = b" " * 7
    padded = padding + padding.join(words) + padding
    windows = (
        np.ndarray(len(padded) - len(padding), ">i8", padded, strides=1) % 256**ORDER
    )
    # Windows ending in two spaces are padding; a single trailing space marks the end of a word.
    ngrams = windows[windows & 0xFFFF != _SPACE * 0x101]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return ngrams, np.repeat(np.arange(len(words)), lengths + 1)


def get_weight_keys[T: (np.ndarray, Column)](ngram: T, context: T) -> list[T]:
    """Return the n-gram and context keys whose weights sum to the n-gram's log ratio."""
    return [
        key
        for order in range(1, ORDER + 1)
        for key in (
            ngram % 256**order * _KINDS_OF_KEY + order,
            context % 256 ** (order - 1) * _KINDS_OF_KEY + _CONTEXT + order,
        )
    ]


def _sum_over_context(value: Column) -> Column:
    context_window = Window.partitionBy("model", F.shiftright("ngram", 8)).orderBy(
        "ngram"
    )
    full_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(full_window)


def _significance_weight() -> Column:
    """Return a weight in [0, 1] from a one-sided G-test against the tolerated class rate ratio."""
    ordinary, toxic = map(F.col, CLASSES)
    exposure = F.col("toxic_share") * _TOLERATED_RATIO
    expected = (ordinary + toxic) * exposure / (exposure + F.col("ordinary_share"))
    ordinary_ratio = F.when(
        ordinary > 0, ordinary / (ordinary + toxic - expected)
    ).otherwise(1)
    log_ratio = toxic * F.log(toxic / expected) + ordinary * F.log(ordinary_ratio)
    g_min, g_max = _EVIDENCE_RANGE
    weight = F.least(
        F.greatest((2 * log_ratio - g_min) / (g_max - g_min), F.lit(0.0)), F.lit(1.0)
    )
    return F.when(toxic > expected, weight).otherwise(0.0)


def _estimate_probabilities(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate per-class probabilities at one order from counts and lower-order probabilities."""
    weighted_df = counts_df.withColumn(
        "trust",
        _significance_weight() if order >= _MIN_DISTINCTIVE_ORDER else F.lit(0.0),
    )
    scaled_counts, estimates = {}, {}
    for label in CLASSES:
        lift = f"IF(trust > 0, {label} / (ordinary + toxic) / {label}_share, 1)"
        scaled_counts[f"{label}_count"] = F.expr(
            f"shared * (1 - trust + trust * {lift})"
        )
        count = F.col(f"{label}_count")
        discount = F.least(count, F.lit(_DISCOUNT))
        total = _sum_over_context(count)
        backoff = F.coalesce(
            F.try_divide(_sum_over_context(discount), total), F.lit(1.0)
        )
        discounted_prob = F.coalesce(F.try_divide(count - discount, total), F.lit(0.0))
        estimates |= {
            label: discounted_prob + backoff * F.col(f"{label}_lower"),
            f"{label}_backoff": backoff,
        }
    probs_df = weighted_df.withColumns(scaled_counts).withColumns(estimates)
    return probs_df.selectExpr(
        "model",
        "ngram",
        *CLASSES,
        "ln(toxic_lower / ordinary_lower) AS lower_ratio",
        "ln(toxic_backoff / ordinary_backoff) AS context_ratio",
    )


def _compute_order_weights(probs_df: DataFrame, order: int) -> DataFrame:
    """Compute the log-ratio increments over the previous order, per context and observed n-gram."""
    ngram_key, context_key = get_weight_keys(F.col("ngram"), F.shiftright("ngram", 8))[
        2 * order - 2 : 2 * order
    ]
    delta = F.expr("ln(toxic / ordinary) - lower_ratio - context_ratio")
    contexts_df = probs_df.select("model", context_key, "context_ratio").distinct()
    return (
        probs_df.select("model", ngram_key, delta)
        .union(contexts_df)
        .toDF("model", "key", "weight")
    )


def fit_log_ratios(counts_df: DataFrame, **metrics: Column) -> ScratchTable:
    """Fit a model pair per ``model`` value from ``model, ngram, ordinary, toxic`` counts.

    ``model`` is assumed to have low cardinality. Returns ``model, key, weight``. For any n-gram,
    seen or unseen, the weights of its keys from :func:`get_weight_keys` sum to its toxic log
    probability minus its ordinary log probability. Missing weights are 0.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(df, "ngrams")).rows

        counts_by_order = [
            materialize(
                counts_df.selectExpr("*", "ordinary + toxic shared").filter(
                    "shared > 0"
                )
            )
        ]
        count_aggs = [
            *(F.sum(c).alias(c) for c in CLASSES),
            F.count("*").alias("shared"),
        ]
        for order in range(ORDER - 1, 0, -1):
            suffix = (F.col("ngram") % 256**order).alias("ngram")
            counts_by_order.insert(
                0,
                materialize(
                    counts_by_order[0].groupBy("model", suffix).agg(*count_aggs)
                ),
            )
        share_aggs = (
            F.expr(f"sum({c}) / sum(ordinary + toxic) AS {c}_share") for c in CLASSES
        )
        shares_df = F.broadcast(
            materialize(counts_by_order[0].groupBy("model").agg(*share_aggs))
        )

        probs_df = shares_df.selectExpr(
            "model", "0L AS ngram", *(f"1 / 256 AS {c}" for c in CLASSES)
        )
        weight_dfs = []
        for order, order_df in enumerate(counts_by_order, 1):
            probs_df = probs_df.selectExpr(
                "model", "ngram suffix", *(f"{c} {c}_lower" for c in CLASSES)
            )
            order_df = order_df.withColumn(
                "suffix", F.col("ngram") % 256 ** (order - 1)
            )
            order_df = order_df.join(probs_df, ["model", "suffix"]).join(
                shares_df, "model"
            )
            probs_df = materialize(_estimate_probabilities(order_df, order))
            weight_dfs.append(
                _compute_order_weights(probs_df, order).filter("weight <> 0")
            )
        return ScratchTable(reduce(DataFrame.union, weight_dfs), "ratios", **metrics)


def compute_word_log_ratios(
    keys: np.ndarray, weights: np.ndarray, words: list[bytes]
) -> np.ndarray:
    """Return each word's toxic minus ordinary log-likelihood, given one model's sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(words))
    ngrams, word_idx = extract_ngrams(words)
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    log_ratios = np.zeros(len(unique_ngrams))
    for lookup_keys in get_weight_keys(unique_ngrams, unique_ngrams >> 8):
        positions = np.searchsorted(keys[:-1], lookup_keys)
        log_ratios += np.where(keys[positions] == lookup_keys, weights[positions], 0.0)
    return np.bincount(word_idx, log_ratios[inverse], len(words))
