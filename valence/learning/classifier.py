"""Logistic regression over feature columns, with a deterministic holdout split."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.scratch import ScratchTable

_NUM_FOLDS = 5
_L2_REG_PARAM = 1e-3


def is_held_out(*id_cols: str) -> Column:
    """Return whether a row is in the holdout set, i.e. its ids sum to a multiple of five.

    Sums the remainders instead of the raw ids to avoid overflow.
    """
    return sum(F.pmod(name, F.lit(_NUM_FOLDS)) for name in id_cols) % _NUM_FOLDS == 0


def log_odds(positives: Column, negatives: Column) -> Column:
    """Return the log odds of two counts with add-one (Laplace) smoothing."""
    return F.log1p(positives) - F.log1p(negatives)


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights by feature column. Scoring is a column expression and needs no vectors."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: list[str], label_col: str
    ) -> "LogisticModel":
        """Fit a model on the rows where the Boolean ``label_col`` is not null.

        If either class is missing, return an intercept-only model for the smoothed base rate.
        """
        df = df.filter(F.isnotnull(label_col))
        positives, negatives = df.agg(
            F.count_if(label_col), F.count_if(~F.col(label_col))
        ).first()
        if not positives or not negatives:
            return cls(log((positives + 1) / (negatives + 1)), {})
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(df)
        training = vectors.select(
            "features", F.col(label_col).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-7).fit(training)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def train_and_score(
    df: DataFrame,
    keep_cols: list[str],
    features: Mapping[str, Column],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns ``keep_cols`` and the predicted probability as ``output_col``.
    """
    feature_exprs = [
        value.cast("double").alias(feature) for feature, value in features.items()
    ]
    features_df = ScratchTable(df.select(*keep_cols, *feature_exprs), "features").rows
    model = LogisticModel.fit(
        features_df.filter(~F.col("held_out")), list(features), label_col
    )
    return features_df.select(*keep_cols, model.probability().alias(output_col))
