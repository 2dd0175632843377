"""One-week-ahead demand forecasts per product.

Most products have too few sales for their own model, so a single global regression is used. It is
trained on a rolling origin, predicting each week before the cutoff from all preceding weeks.
Features and labels are log-transformed so that best sellers do not dominate the fit.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import WEEK, floor_div, to_micros, since_epoch
from rowtide.functions.totals import sum_counts
from rowtide.operators.frames import union_by_name
from rowtide.schema import STOCK_MOVEMENTS
from rowtide.sinks.generations import new_generation, write_and_reload
from rowtide.sinks.scratch import checkpoint_eagerly
from rowtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The regression predicts the residual from a product's mean level. Regularization shrinks it
# towards zero with the weight of this many examples, so a short history gives a conservative model.
_PRIOR_EXAMPLES = 10

_PRIOR_WEEKS_WINDOW = (
    "PARTITION BY product_id ORDER BY week ROWS BETWEEN 1 FOLLOWING AND {} FOLLOWING"
)
_PAST, _RECENT, _LAST = (
    _PRIOR_WEEKS_WINDOW.format(weeks) for weeks in ("UNBOUNDED", 3, 1)
)

# Window expressions over a product's weeks before `week`. `known` is the history length in weeks.
_FEATURES = {
    "last_week": f"log1p(sum(units) OVER ({_LAST}))",
    "recent_level": f"sum(log1p(units)) OVER ({_RECENT}) / least(known, 3)",
    "level": f"sum(log1p(units)) OVER ({_PAST}) / known",
    "volume": f"log1p(sum(units) OVER ({_PAST}) / known)",
    "regularity": f"sum(sign(units)) OVER ({_PAST}) / known",
}


def compute_weekly_sales(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return zero-filled weekly `units` since the first sale of each product sold before `cutoff`.

    Week 0 starts at the cutoff, and `week` increases going back in time.
    """
    week = -floor_div(
        F.unix_micros("created_at") - to_micros(since_epoch(cutoff)), to_micros(WEEK)
    )
    columns = ("product_id", "movement_type", "quantity_delta", "created_at")
    return (
        warehouse.live(STOCK_MOVEMENTS, *columns)
        .withColumn("week", week)
        .where("movement_type = 'SALE' AND quantity_delta < 0 AND week >= 0")
        .groupBy("product_id", "week")
        .agg((-sum_counts("quantity_delta")).alias("units"))
        .groupBy("product_id")
        .agg(F.expr("map_from_entries(collect_list(struct(week, units))) AS sold"))
        .withColumn("age", F.array_max(F.map_keys("sold")))
        .where("age >= 1")
        .selectExpr("product_id", "sold", "explode(sequence(0L, age)) AS week")
        .selectExpr("product_id", "week", "coalesce(sold[week], 0) AS units")
    )


def build_training_examples(sales: DataFrame) -> DataFrame:
    """Build an example for each week after a product's first, with `features` from prior weeks."""
    history_weeks = sales.agg(F.max("week")).first()[0] or 1
    features_df = sales.selectExpr(
        "*", f"nullif({history_weeks} - week, 0) AS known"
    ).selectExpr(
        "*",
        f"sum(units) OVER ({_LAST}) AS last_week_units",
        *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
    )
    labelled_df = features_df.selectExpr("*", "log1p(units) - level AS label")
    return _assemble_features(labelled_df.where("last_week_units IS NOT NULL"))


def train_and_forecast(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Return each product's forecast for the week from `cutoff`, with actual and prior-week units.

    The model, forecasts and evaluation metrics are saved as the next generation of `model_dir`.
    """
    examples = checkpoint_eagerly(
        build_training_examples(
            checkpoint_eagerly(compute_weekly_sales(warehouse, cutoff))
        )
    )
    # Add an all-zero example (no past sales, no demand) so the training set is never empty.
    zero_example = spark.range(1).selectExpr(
        *(f"0d AS {name}" for name in [*_FEATURES, "label"])
    )
    train_df = union_by_name(
        [examples.where("week > 0"), _assemble_features(zero_example)]
    )
    estimator = LinearRegression(
        solver="normal", regParam=_PRIOR_EXAMPLES / train_df.count()
    )

    with new_generation(spark, model_dir) as path:
        regression = estimator.fit(train_df)
        regression.save(f"{path}/regression")
        predictions = regression.transform(examples.where("week = 0")).selectExpr(
            "product_id",
            "last_week_units",
            "units AS actual_units",
            "round(expm1(greatest(level + prediction, 0)), 4) AS forecast_units",
        )
        forecasts = write_and_reload(predictions, f"{path}/forecasts")
        metrics = write_and_reload(evaluate_forecasts(forecasts), f"{path}/quality")
    log.info("Mean squared log error: %s", metrics.first().asDict())
    return forecasts


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute mean squared log error for the model and the last-week and always-zero baselines."""
    forecast_exprs = {
        "model": "forecast_units",
        "last_week": "last_week_units",
        "always_zero": "0",
    }
    return forecasts.selectExpr(
        *(
            f"avg(pow(log1p({expression}) - log1p(actual_units), 2)) AS {name}"
            for name, expression in forecast_exprs.items()
        )
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        df
    )
