"""Predict trip duration from the pickup and dropoff locations and the pickup time.

The model is a ridge regression on log duration. On a log scale, rush hours and weekends act as multipliers
on the typical duration for a distance, and a few very slow trips do not skew the fit.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import seconds_between
from tilewright.functions.geometry import Box
from tilewright.operators.versions import current_trips
from tilewright.sources.store import TableStore

SHORTEST_SECONDS = 60
LONGEST_SECONDS = 3 * 60 * 60

_KM_PER_DEGREE = 111.2
_FEATURES = {
    "log_km": "ln(km)",
    "log_km_squared": "ln(km) * ln(km)",
    "north_share": "north_km / km",
    "east_share": "east_km / km",
    "weekend": "IF(weekday(pickup_ts) >= 5, 1D, 0D)",
    **{f"hour_{hour}": f"IF(hour = {hour}, 1D, 0D)" for hour in range(1, 24)},
}


def prepare_trip_durations(trips: DataFrame, area: Box) -> DataFrame:
    """Return current trips that start and end in ``area`` and have a plausible duration, added as ``actual_seconds``."""
    return (
        current_trips(trips)
        .filter(
            area.holds_point("pickup_lat", "pickup_lon")
            & area.holds_point("dropoff_lat", "dropoff_lon")
        )
        .withColumn("actual_seconds", seconds_between("pickup_ts", "dropoff_ts"))
        .filter(F.col("actual_seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS))
        .select(
            "trip_id",
            "pickup_ts",
            "pickup_lat",
            "pickup_lon",
            "dropoff_lat",
            "dropoff_lon",
            "actual_seconds",
        )
    )


def train_duration_model(training_trips: DataFrame, model_path: str) -> None:
    """Fit the model and commit its weights, along with the median training duration as a baseline.

    If the training set is empty, the model predicts the geometric mean of the minimum and maximum plausible durations.
    """
    median = training_trips.agg(F.median("actual_seconds")).first()[0]
    intercept = math.log(SHORTEST_SECONDS * LONGEST_SECONDS) / 2
    weights = {}
    if median is not None:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            _build_training_examples(training_trips)
        )
        intercept = model.intercept
        weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
    with TableStore(training_trips.sparkSession, model_path).commit() as txn:
        txn.properties["duration_model"] = {
            "intercept": intercept,
            "weights": weights,
            "median_seconds": median,
        }


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` and ``baseline_seconds`` columns using the stored model."""
    model = TableStore(trips.sparkSession, model_path).properties.get("duration_model")
    if model is None:
        raise FileNotFoundError(f"no duration model has been published in {model_path}")
    terms = [
        f"{model['intercept']!r}D",
        *(f"{w!r}D * ({_FEATURES[name]})" for name, w in model["weights"].items()),
    ]
    predicted = F.expr(
        f"least(greatest(exp({' + '.join(terms)}), {SHORTEST_SECONDS}), {LONGEST_SECONDS})"
    )
    baseline = F.lit(model["median_seconds"]).cast("double").alias("baseline_seconds")
    return _with_route_distances(trips).select(
        *trips.columns, predicted.alias("predicted_seconds"), baseline
    )


def _build_training_examples(trips: DataFrame) -> DataFrame:
    """Return ``features`` and ``label`` per trip. The solver builds the normal equations in one distributed pass."""
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES.values())})"))
    return _with_route_distances(trips).select(
        features.alias("features"), F.ln("actual_seconds").alias("label")
    )


def _with_route_distances(trips: DataFrame) -> DataFrame:
    route_columns = {
        "north_km": F.expr(f"abs(dropoff_lat - pickup_lat) * {_KM_PER_DEGREE}D"),
        "east_km": F.expr(
            f"abs(dropoff_lon - pickup_lon) * {_KM_PER_DEGREE}D * cos(radians(pickup_lat))"
        ),
        "hour": F.hour("pickup_ts"),
    }
    # The 0.5 km offset accounts for pickup and dropoff overhead, and avoids log(0).
    return trips.withColumns(route_columns).withColumn(
        "km", F.hypot("north_km", "east_km") + 0.5
    )
