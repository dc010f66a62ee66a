"""Least-squares regression of arrival delay, fitted for all airlines at once."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import is_completed, known
from aerostrata.sources.scratch import materialize

MIN_FLIGHTS = 30

# A feature is treated as collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_arrival_delay_models(
    silver: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance (in thousands of miles) per airline.

    RMSE is computed in a second scan: deriving it from the moments would be numerically unstable for close fits.
    """
    feature_cols = ["dep_delay", "taxi_out", "distance"]
    flights = (
        silver.filter(is_completed())
        .select(
            "airline",
            *(known(name).alias(name) for name in (*feature_cols, "arr_delay")),
        )
        .dropna()
        .withColumn("distance", F.col("distance") / 1000)
    )
    models = fit_least_squares(
        flights, ["airline"], feature_cols, "arr_delay"
    ).withColumnRenamed("rows", "flights")
    models = materialize(models.filter(F.col("flights") >= min_flights))
    prediction = reduce(
        add,
        (F.col(f"{name}_coef") * F.col(name) for name in feature_cols),
        F.col("intercept"),
    )
    residual = F.col("arr_delay") - prediction
    rmse_df = (
        flights.join(models, "airline")
        .groupBy("airline")
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )
    return models.join(rmse_df, "airline")


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit an ordinary least-squares model per group.

    Returns the row count (``rows``), the ``intercept`` and a ``NAME_coef`` per feature. The intercept and
    coefficients are null if the solution is not unique.

    A single aggregation computes each group's covariance matrix. Gauss-Jordan elimination then solves the normal
    equations with column expressions on that row, so the solve is independent of group size.
    """
    columns = [*feature_cols, target_col]
    num_features = len(feature_cols)

    def get_entry(row: int, column: int) -> Column:
        return F.col("matrix")[row][column]

    def build_matrix(entry_fn) -> Column:
        return F.array(
            *(
                F.array(*(entry_fn(i, j) for j in range(num_features + 1)))
                for i in range(num_features)
            )
        )

    index_pairs = combinations_with_replacement(range(num_features + 1), 2)
    covariances = {(i, j): F.covar_pop(columns[i], columns[j]) for i, j in index_pairs}
    normal_equations = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(covariances[i, i] for i in range(num_features))).alias("variances"),
        build_matrix(
            lambda row, column: covariances[min(row, column), max(row, column)]
        ).alias("matrix"),
    )

    def eliminate_column(k: int) -> Column:
        pivot = F.when(
            get_entry(k, k) > _COLLINEARITY_TOLERANCE * F.col("variances")[k],
            get_entry(k, k),
        )

        def reduce_entry(row: int, column: int) -> Column:
            scaled = get_entry(k, column) / pivot
            return (
                scaled
                if row == k
                else get_entry(row, column) - get_entry(row, k) * scaled
            )

        return build_matrix(reduce_entry)

    for k in range(num_features):
        normal_equations = normal_equations.withColumn("matrix", eliminate_column(k))
    slopes = [get_entry(row, num_features) for row in range(num_features)]
    means = F.col("means")
    intercept = means[num_features] - reduce(
        add, (slope * means[row] for row, slope in enumerate(slopes))
    )
    coefficients = (
        slope.alias(f"{name}_coef") for name, slope in zip(feature_cols, slopes)
    )
    return normal_equations.select(
        *keys, "rows", intercept.alias("intercept"), *coefficients
    )
