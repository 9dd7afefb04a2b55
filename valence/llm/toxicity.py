"""Toxicity scoring with class-conditional Kneser-Ney models.

Spark counts the n-grams of the labelled texts by class and fold, then fits one pair of models on
all folds and one pair per held-out fold. A text's evidence is its toxic minus its non-toxic
log-likelihood, normalized by word count. A logistic regression fitted on out-of-fold scores
calibrates the evidence into a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.documents import doc_id, text_bytes
from valence.llm.kneser_ney import fit_log_ratios
from valence.llm.shingles import shingle_set
from valence.llm.tasks import ship_library
from valence.llm.toxic_evidence import (
    explode_distinct_words,
    with_evidence,
    explode_word_ngrams,
)
from valence.scratch import ScratchTable

# A model's id is the index of its held-out fold, so the last model is trained on all folds.
_FOLDS = _FULL_MODEL = 4
_CALIBRATION_DIGITS = 3
_NEWTON_STEPS = 60
_RIDGE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio weights and a linear calibration from ``sqrt(evidence)`` to log odds."""

    weights: DataFrame
    weight_count: int
    intercept: float
    slope: float

    def scored(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the binary ``text`` is toxic; 0 if it has no words."""
        with_model_df = df.withColumn("model", F.lit(_FULL_MODEL))
        log_odds = self.intercept + self.slope * F.sqrt("evidence")
        score = F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        return with_evidence(with_model_df, self.weights, self.weight_count).withColumn(
            "score", score
        )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``fold, toxic, text`` rows, deduplicated by text.

    Folds are assigned by minimum shingle to keep near-duplicates in the same fold.
    """

    @F.arrow_udf("binary")
    def get_min_shingle(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), 5)[:1].tobytes() for text in texts], pa.binary()
        )

    valid_labels_df = labels.select(
        doc_id(), F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.bool_or("toxic").alias("toxic")
    )
    sample_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    return (
        docs.select(doc_id(), text_bytes())
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.bool_or("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.hash(get_min_shingle("text")), F.lit(_FOLDS)))
    )


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Count n-grams by model and class, returning ``model, ngram, ordinary, toxic``.

    Each word is counted once per text, so a line repeated within a text does not inflate the counts.
    """
    models = range(_FULL_MODEL + 1)
    count_conditions = {
        f"count_{model}_{toxic:d}": (F.col("fold") != model) & (F.col("toxic") == toxic)
        for model in models
        for toxic in (False, True)
    }
    words = explode_distinct_words(examples_df).groupBy("word")
    words = words.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    ngrams_df = (
        explode_word_ngrams(words)
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    stack_args = ", ".join(
        f"{model}, count_{model}_0, count_{model}_1" for model in models
    )
    return ngrams_df.selectExpr(
        "ngram", f"stack({len(models)}, {stack_args}) AS (model, ordinary, toxic)"
    )


def _calibrate(out_of_fold_df: DataFrame) -> tuple[float, float]:
    """Fit a ridge logistic regression to binned out-of-fold evidence; return intercept and slope."""
    sqrt_evidence = F.round(
        F.sqrt(F.coalesce("evidence", F.lit(0.0))), _CALIBRATION_DIGITS
    )
    bins = (
        out_of_fold_df.groupBy(sqrt_evidence)
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    bin_values, toxic_counts, bin_counts = (
        np.array(sorted(bins), float).reshape(-1, 3).T
    )
    if not 0 < toxic_counts.sum() < bin_counts.sum():
        return -np.inf, 0.0
    scale = np.sqrt(np.average(bin_values**2, weights=bin_counts)) or 1.0
    design = np.stack([np.ones(len(bins)), bin_values / scale])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -coefs @ design))
        hessian = (
            design * bin_counts * probs * (1 - probs)
        ) @ design.T + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, design @ (toxic_counts - bin_counts * probs) - _RIDGE * coefs
        )
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(max(coefs[1], 0.0) / scale)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000
) -> ToxicityModel:
    """Train a model on the ``doc_id, text`` rows that have a match in ``labels`` (``doc_id, toxic``).

    Training samples at most ``max_labelled`` labels by a hash of their ids, and uses every n-gram
    of the matching texts without truncation.

    Labels with a null in either column are ignored. Identical texts are deduplicated, and
    conflicting labels resolve to toxic. If either class has no examples, as with empty input, all
    texts score 0.
    """
    ship_library(docs.sparkSession)
    is_full_model = F.col("model") == _FULL_MODEL
    with ScratchTable(
        _build_training_examples(docs, labels, max_labelled), "examples"
    ) as examples:
        ratios = fit_log_ratios(
            _count_ngrams(examples.rows), full=F.count_if(is_full_model)
        )
        full_weight_count = ratios.metrics["full"]
        held_out_df = examples.rows.withColumnRenamed("fold", "model")
        coefs = _calibrate(
            with_evidence(
                held_out_df,
                ratios.rows.filter(~is_full_model),
                ratios.count - full_weight_count,
            )
        )
    return ToxicityModel(ratios.rows.filter(is_full_model), full_weight_count, *coefs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each ``doc_id, text`` row.

    ``predicted`` is 1 when ``score >= threshold``. The score depends only on the text, which is never
    truncated. Null and empty texts score 0. Rows with null or duplicate ids are scored individually.
    Other columns are ignored, and empty input produces empty output.
    """
    scored_df = model.scored(docs.select(doc_id(), text_bytes())).select(
        "doc_id", "score"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``.

    All columns are preserved, regardless of name. Texts are scored without truncation, and null and
    empty texts are kept. Rows with null or duplicate ids are scored individually, and empty input
    produces empty output.
    """
    scored_df = model.scored(docs.select(F.struct("*").alias("row"), text_bytes()))
    return scored_df.filter(F.col("score") < threshold).select("row.*")
