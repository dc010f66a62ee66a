"""Predict the probability of a late arrival or cancellation from timetable features only.

The model is a logistic regression on airline, origin, destination, departure hour, weekday and month. Flights
with identical features and label are pre-aggregated into one weighted row, so each iteration of Newton's method
scans a table that scales with the timetable rather than with the flight history.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import LATE_THRESHOLD_MINUTES, is_cancelled, known
from aerostrata.functions.times import hour_of_day
from aerostrata.schema import FLIGHT_KEY
from aerostrata.sources.publishing import new_version, publish
from aerostrata.sources.scratch import Staged

logger = logging.getLogger(__name__)

# Maximum number of features Spark's solver supports, about seven times what a national network needs. Rarer
# categories beyond this limit are treated as average, like unseen ones.
_MAX_EFFECTS = 4096

# Inverse variance of the prior on each coefficient. Shrinks rare airports towards the average.
_PRIOR_PRECISION = 10.0

# Number of probability bins for the ROC curve.
_ROC_STEPS = 100_000


@dataclass(frozen=True)
class Outcome:
    """A binary prediction target. ``happened`` returns the boolean label column, null where it is unknown."""

    label: str
    probability: str
    happened: Callable[[], Column]


LATE_ARRIVAL = Outcome(
    "is_late", "late_probability", lambda: known("arr_delay") >= LATE_THRESHOLD_MINUTES
)
CANCELLATION = Outcome("is_cancelled", "cancel_probability", is_cancelled)


@dataclass(frozen=True)
class FitSummary:
    """The number of training iterations and whether the solver converged."""

    passes: int
    converged: bool


def train(
    flights: DataFrame,
    outcome: Outcome,
    path: str,
    tolerance: float = 1e-7,
    max_passes: int = 100,
) -> FitSummary:
    """Fit a model on flights with a known outcome and save it under ``path``.

    Training stops when no coefficient changes by more than ``tolerance``, or with a warning at ``max_passes``.
    Use ``load_model`` for scoring: the fitted object references the SparkSession and cannot be sent to executors.
    """
    weighted_samples = (
        _with_features(flights)
        .groupBy("traits", outcome.happened().cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
        .dropna(subset="label")
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when either or both classes are absent.
    pseudocounts = flights.sparkSession.range(2, numPartitions=1).selectExpr(
        "array('prior')", "double(id)", "0.5D"
    )
    metric_exprs = {
        "flights": F.sum("weight"),
        "hits": F.sum(F.col("weight") * F.col("label")),
    }
    with Staged(weighted_samples.union(pseudocounts), metric_exprs) as training:
        # The solver scales the regularization penalty by the total label variance.
        variance = training.metrics["hits"] * (
            1 - training.metrics["hits"] / training.metrics["flights"]
        )
        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_EFFECTS
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=_PRIOR_PRECISION / variance,
            tol=tolerance,
        )
        model = Pipeline(stages=[encoder, regression.setMaxIter(max_passes)]).fit(
            training.rows
        )
    with new_version(flights.sparkSession, f"{path}/model") as staging_path:
        model.save(staging_path)
    if len(model.stages[0].vocabulary) == _MAX_EFFECTS:
        logger.warning(
            "the fit of %s is full at %d effects; rarer ones count as average",
            outcome.label,
            _MAX_EFFECTS,
        )
    iterations = model.stages[-1].summary.numIterations
    if iterations >= max_passes:
        logger.warning(
            "the fit of %s stopped after %d passes without converging",
            outcome.probability,
            iterations,
        )
    return FitSummary(iterations, iterations < max_passes)


def score(model: PipelineModel, flights: DataFrame, outcome: Outcome) -> DataFrame:
    """Add the outcome's predicted probability to each flight. Unseen airlines and airports are treated as average."""
    probability = F.col("prediction").alias(outcome.probability)
    return model.transform(_with_features(flights)).select(
        *flights.columns, probability
    )


def quality(scored: DataFrame, outcome: Outcome) -> DataFrame:
    """Return one row of evaluation metrics: flight count, positive rate, mean probability and ROC AUC.

    AUC is approximated with bins of width 1/100,000; probabilities in the same bin are treated as ties.
    """
    positives = F.sum("hits")
    negatives = F.sum("misses")
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    return (
        scored.groupBy(F.floor(F.col(outcome.probability) * _ROC_STEPS).alias("step"))
        .agg(
            F.count_if(outcome.label).alias("hits"),
            F.count_if(~F.col(outcome.label)).alias("misses"),
            F.sum(outcome.probability).alias("expected"),
        )
        .withColumn("ordered_pairs", F.col("hits") * negatives_below)
        .agg(
            F.coalesce(positives + negatives, F.lit(0)).alias("flights"),
            (positives / (positives + negatives)).alias("observed_share"),
            (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
            F.try_divide(
                F.sum("ordered_pairs"), positives.cast("double") * negatives
            ).alias("area_under_roc"),
        )
    )


def train_and_test(
    silver: DataFrame, outcome: Outcome, cutoff: date, path: str
) -> DataFrame:
    """Train on flights before ``cutoff`` and return the held-out flights with their label and probability.

    Writes three outputs under ``path``: ``model`` (read by ``load_model``), the returned ``scores``, and
    ``quality`` (the evaluation metrics and ``FitSummary``).
    """
    fit = train(silver.filter(F.col("fl_date") < cutoff), outcome, path)
    test_df = silver.filter(F.col("fl_date") >= cutoff).withColumn(
        outcome.label, outcome.happened()
    )
    scores = score(load_model(path), test_df.dropna(subset=outcome.label), outcome)
    scores = publish(
        scores.select(*FLIGHT_KEY, outcome.label, outcome.probability), f"{path}/scores"
    )
    report = quality(scores, outcome).withColumns(
        {"passes": F.lit(fit.passes), "converged": F.lit(fit.converged)}
    )
    metrics = publish(report, f"{path}/quality").first()
    logger.info(
        "%s on flights from %s: %s", outcome.probability, cutoff, metrics.asDict()
    )
    return scores


def load_model(path: str) -> PipelineModel:
    """Load the model that ``train`` saved under ``path``."""
    return PipelineModel.load(f"{path}/model")


def _with_features(flights: DataFrame) -> DataFrame:
    features = {
        **{name: F.col(name) for name in ("airline", "origin", "dest")},
        "dep_hour": hour_of_day("crs_dep_time"),
        "weekday": F.weekday("fl_date"),
        "month": F.month("fl_date"),
    }
    return flights.withColumn(
        "traits",
        F.array(*(F.concat_ws("=", F.lit(name), v) for name, v in features.items())),
    )
