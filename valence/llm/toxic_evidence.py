"""Compute toxicity evidence: a text's length-normalized toxic vs. non-toxic log-likelihood ratio.

Toxic texts usually contain a few toxic words among many benign ones, so only the part of a word's
log-likelihood ratio above a floor is counted. Benign words therefore neither accumulate evidence
nor cancel it out. A ceiling keeps a very long word, such as encoded data, from dominating the score.

If the weights table is known to be small, it is broadcast and the texts are scored without a
shuffle. Otherwise it is joined to the texts' words, with the same result.
"""

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.groups import GroupTable
from valence.llm.kneser_ney import (
    get_weight_keys,
    extract_ngrams,
    compute_word_log_ratios,
    split_words,
)
from valence.llm.tasks import Batches, iter_chunks, map_batches, ship_library
from valence.operators.lookup import can_broadcast
from valence.scratch import ScratchTable, materialize

_CHUNK_BYTES = 2 << 20
_WORD_FLOOR, _WORD_CEILING = 1.0, 12.0
# Smoothing term added to each word count so that one outlier word cannot dominate a short text.
_LENGTH_PRIOR = 300


def _build_output_schema(df: DataFrame, dropped_column: str, added_ddl: str) -> str:
    return f"{df.drop(dropped_column).schema.toNullable().toDDL()}, {added_ddl}"


def explode_distinct_words(df: DataFrame) -> DataFrame:
    """Explode the binary ``text`` into one row per distinct ``word``, with its count in ``uses``."""

    def explode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            word_counters = [
                Counter(split_words(text)) for text in chunk["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(chunk)), list(map(len, word_counters))
            )
            words = pa.array(chain.from_iterable(word_counters), pa.binary())
            counts = pa.array(
                chain.from_iterable(map(Counter.values, word_counters)), pa.int64()
            )
            exploded = chunk.drop_columns("text").take(row_indices)
            yield exploded.append_column("word", words).append_column("uses", counts)

    return map_batches(
        df, explode_batches, _build_output_schema(df, "text", "word binary, uses long")
    )


def explode_word_ngrams(df: DataFrame) -> DataFrame:
    """Explode the binary ``word`` into one row per ``ngram``."""

    def explode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "word", _CHUNK_BYTES // 16):
            ngrams, row_indices = extract_ngrams(chunk["word"].to_pylist())
            yield chunk.drop_columns("word").take(row_indices).append_column(
                "ngram", pa.array(ngrams)
            )

    return map_batches(
        df, explode_batches, _build_output_schema(df, "word", "ngram long")
    )


def _score_texts(keys: np.ndarray, weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    scores = []
    for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES):
        documents = [split_words(text) for text in chunk["text"].to_pylist()]
        word_counts = np.fromiter(map(len, documents), np.int64)
        words = pa.array(
            list(chain.from_iterable(documents)), pa.binary()
        ).dictionary_encode()
        log_ratios = compute_word_log_ratios(
            keys, weights, words.dictionary.to_numpy(False).tolist()
        )
        word_scores = (log_ratios.clip(_WORD_FLOOR, _WORD_CEILING) - _WORD_FLOOR)[
            words.indices.to_numpy()
        ]
        sums = np.bincount(
            np.repeat(np.arange(len(word_counts)), word_counts),
            word_scores,
            len(word_counts),
        )
        scores.append(
            np.where(word_counts > 0, sums / (word_counts + _LENGTH_PRIOR), np.nan)
        )
    return np.concatenate(scores)


def _score_with_broadcast(df: DataFrame, weights_df: DataFrame) -> DataFrame:
    table = weights_df.toArrow().sort_by([("model", "ascending"), ("key", "ascending")])
    columns = [table[name].to_numpy() for name in ("model", "key", "weight")]
    broadcast_weights = df.sparkSession.sparkContext.broadcast(columns)
    ship_library(df.sparkSession)

    @F.arrow_udf("double")
    def compute_evidence(models: pa.Array, texts: pa.Array) -> pa.Array:
        model_ids, keys, weights = broadcast_weights.value
        scores = np.zeros(len(texts))
        for model in np.unique(models):
            model_slice = slice(*np.searchsorted(model_ids, [model, model + 1]))
            mask = np.equal(models, model)
            model_texts = texts if mask.all() else texts.filter(mask)
            scores[mask] = _score_texts(
                keys[model_slice], weights[model_slice], model_texts
            )
        return pa.array(scores, from_pandas=True)

    # Mark the UDF nondeterministic, or Spark may evaluate it twice: for a filter and for the output.
    return df.withColumn(
        "evidence", compute_evidence.asNondeterministic()("model", "text")
    )


def _sum_weights(
    df: DataFrame, join_key: str, weights_df: DataFrame, group_key: str
) -> DataFrame:
    """Join the weights on ``join_key`` and sum ``weight * uses`` per model and ``group_key``."""
    keys = ["model", join_key]
    with ScratchTable(df, "parts") as materialized:
        with GroupTable(
            materialized.rows.groupBy(keys).count(), "sizes", keys, "count"
        ) as key_counts:
            grouped = key_counts.join(materialized.rows, weights_df, "left").groupBy(
                "model", group_key
            )
        weighted_sum = F.expr("coalesce(sum(weight * uses), 0) AS weight")
        return materialize(
            grouped.agg(weighted_sum, F.sum("uses").alias("size")), "sums"
        )


def _score_with_joins(df: DataFrame, weights_df: DataFrame) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    words_df = explode_distinct_words(
        hashed_df.select("model", "digest", "text").distinct()
    )
    words_df = materialize(
        words_df.withColumn("spelling", F.unhex(F.sha2("word", 256))), "words"
    )
    ngrams_df = explode_word_ngrams(
        words_df.select("model", "spelling", "word").distinct()
    )
    ngrams_df = ngrams_df.withColumn("uses", F.lit(1))
    weight_key = F.explode(
        F.array(get_weight_keys(F.col("ngram"), F.shiftright("ngram", 8)))
    )
    keys_df = ngrams_df.drop("spelling").distinct().withColumn("key", weight_key)

    ngram_weights_df = _sum_weights(keys_df, "key", weights_df, "ngram")
    word_weights_df = _sum_weights(ngrams_df, "ngram", ngram_weights_df, "spelling")
    word_scores_df = word_weights_df.where(F.col("weight") > _WORD_FLOOR)
    word_scores_df = word_scores_df.withColumn(
        "weight", F.least("weight", F.lit(_WORD_CEILING)) - _WORD_FLOOR
    )
    text_weights_df = _sum_weights(
        words_df.drop("word"), "spelling", word_scores_df, "digest"
    )
    evidence_df = text_weights_df.selectExpr(
        "model", "digest", f"weight / (size + {_LENGTH_PRIOR}) AS evidence"
    )
    join_keys = ["model", "digest"]
    with GroupTable(
        hashed_df.groupBy(join_keys).count(), "copies", join_keys, "count"
    ) as key_counts:
        return key_counts.join(hashed_df, evidence_df, "left").drop("digest")


def with_evidence(df: DataFrame, weights_df: DataFrame, weight_count: int) -> DataFrame:
    """Add the ``evidence`` score of each binary ``text`` under its ``model``; null if it has no words.

    ``weights_df`` has ``weight_count`` rows with columns ``model, key, weight``.
    """
    use_broadcast = can_broadcast(df.sparkSession, weight_count)
    return (
        _score_with_broadcast(df, weights_df)
        if use_broadcast
        else _score_with_joins(df, weights_df)
    )
