"""Sentiment model trained on scored support transcripts and applied to unscored cases."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.training import assign_split, warn_if_not_converged
from holdfast.operators.features import NEUTRAL_SENTIMENT
from holdfast.operators.materialize import cached
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Snapshots

log = logging.getLogger(__name__)

# Number of hashed unigram and bigram features. Feature hashing avoids a growing vocabulary.
HASHED_INPUTS = 2**15


@dataclass(frozen=True)
class HeldOutError:
    """Test set mean absolute error of the model and of a training-mean baseline."""

    cases: int
    model_error: float | None
    guess_error: float | None


def with_train_test_split(cases: DataFrame) -> DataFrame:
    """Add ``role``: unscored, train or test. All scored rows of a case share the same split."""
    return cases.withColumn(
        "role", assign_split("case_id", "sentiment_score", "unscored")
    )


def train_sentiment_model(cases: DataFrame, model_dir: Folder) -> HeldOutError:
    """Fit a ridge regression on the training cases and publish it with its held-out error."""
    cases = with_train_test_split(cases)
    # A neutral example with near-zero weight keeps the fit defined when no case has a score.
    prior = cases.sparkSession.sql(f"SELECT '', {NEUTRAL_SENTIMENT}D, 1e-6D")
    examples = cases.where("role = 'train'").selectExpr(
        "transcript_text", "sentiment_score AS label", "1D AS weight"
    )
    with cached(
        _with_features(examples.union(prior)).drop("transcript_text")
    ) as train_df:
        lr = LinearRegression(weightCol="weight", regParam=0.05, maxIter=25, tol=1e-4)
        model = lr.fit(train_df)
        warn_if_not_converged(
            "the sentiment fit", model.summary.totalIterations, lr.getMaxIter()
        )
        baseline = train_df.agg(F.expr("sum(label * weight) / sum(weight)")).first()[0]
    metrics_df = _predict(cases.where("role = 'test'"), model).selectExpr(
        "count(*)",
        "avg(abs(predicted_sentiment - sentiment_score))",
        f"avg(abs({baseline}D - sentiment_score))",
    )
    metrics = HeldOutError(*metrics_df.first())
    with Snapshots(model_dir).publishing() as staging:
        model.save((staging / "model").path)
        staging.write_note("quality", asdict(metrics))
    log.info("sentiment model: %s", metrics)
    return metrics


def predict_sentiment(df: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``predicted_sentiment`` in [0, 1] using the model published in ``model_dir``."""
    return _predict(
        df, LinearRegressionModel.load((Snapshots(model_dir).current() / "model").path)
    )


def _with_features(cases: DataFrame) -> DataFrame:
    """Add ``features``, a binary vector of the full transcript's hashed unigrams and bigrams."""
    normalized = (
        r"regexp_replace(lower(coalesce(transcript_text, '')), r'[^\p{L}\p{Nd}]+', ' ')"
    )
    # Use a lookahead to match overlapping bigrams.
    bigrams = r"regexp_extract_all(concat(' ', plain), r' (?=(\S+ \S+))', 1)"
    tokenized = cases.withColumn("plain", F.expr(f"trim({normalized})")).withColumn(
        "terms", F.expr(f"concat(split(plain, ' '), {bigrams})")
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_INPUTS, binary=True
    )
    return hasher.transform(tokenized).select(*cases.columns, "features")


def _predict(cases: DataFrame, model: LinearRegressionModel) -> DataFrame:
    predictions = model.transform(_with_features(cases))
    return predictions.selectExpr(
        *cases.columns, "least(1D, greatest(0D, prediction)) AS predicted_sentiment"
    )
