"""Cancellation probability model for new orders.

A logistic regression uses the order total and target encodings of the payment method, seller and
customer. Each encoding is a category's cancellation log-odds relative to the base rate, shrunk
towards zero for rare categories. The encodings are stored in a table (`track_records`) outside the
fitted model, so they scale to any number of sellers and customers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import oldest
from rowtide.operators.ordered import OrderedRows, running_sum
from rowtide.schema import ORDERS, PAYMENTS
from rowtide.sinks.generations import (
    get_current_generation_path,
    new_generation,
    write_and_reload,
)
from rowtide.sinks.scratch import checkpoint_eagerly, materialized
from rowtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TARGET_ENCODED_COLUMNS = ("first_method", "seller_id", "customer_id")
_FEATURES = ("log_total", *(f"{name}_record" for name in _TARGET_ENCODED_COLUMNS))

# Smoothing prior: each category gets this many pseudo-observations at the base rate.
_PRIOR_ORDERS = 30
# Training rows use out-of-fold encodings to prevent target leakage.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class CancellationModel:
    regression: LogisticRegressionModel
    track_records: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, base_rate: float, path: str) -> CancellationModel:
        """Fit the model on labelled orders and save it to `path`."""
        encodings = write_and_reload(
            _fit_target_encodings(train_df, base_rate), f"{path}/track_records"
        )
        examples = _with_features(train_df, encodings, "out_of_fold[fold]").select(
            "features", F.col("cancelled").cast("double").alias("label")
        )
        estimator = LogisticRegression(
            regParam=1e-3, standardization=False, tol=1e-4, maxIter=50
        )
        regression = estimator.fit(checkpoint_eagerly(examples))
        regression.save(f"{path}/regression")
        return cls(regression, encodings)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CancellationModel:
        path = get_current_generation_path(spark, model_dir)
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/track_records"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Return the orders with a `cancel_probability` column added."""
        scored = self.regression.transform(
            _with_features(orders, self.track_records, "overall")
        )
        # Round off floating-point noise from nondeterministic aggregation order during training.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
        return scored.select(*orders.columns, probability.alias("cancel_probability"))


def build_labelled_orders(warehouse: Warehouse) -> DataFrame:
    """Return visible orders with the attributes known at order time and a `cancelled` label."""
    payments = warehouse.live(PAYMENTS, "order_id", "payment_method", "created_at")
    first_payments = oldest(
        payments.selectExpr("*", "created_at IS NULL AS undated"),
        ["order_id"],
        ["undated", "created_at", "payment_id"],
        ["order_id", "payment_method"],
    )
    order_columns = ("seller_id", "customer_id", "order_total", "created_at")
    return (
        warehouse.visible(ORDERS, *order_columns, "order_status")
        .join(first_payments, "order_id", "left")
        .selectExpr(
            "order_id",
            *order_columns,
            "coalesce(payment_method, '') AS first_method",
            "order_status <=> 'CANCELLED' AS cancelled",
        )
    )


def train_and_score(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime, model_dir: str
) -> DataFrame:
    """Train on orders created before `cutoff` and score those created at or after it.

    The model, scores and evaluation metrics are saved as the next generation of `model_dir`.
    """
    orders = materialized(build_labelled_orders(warehouse))
    is_train = F.col("created_at") < timestamp_literal(cutoff)
    fold = F.pmod(F.xxhash64("order_id"), F.lit(_NUM_FOLDS)).cast("int")
    train_df = orders.where(is_train).withColumn("fold", fold)
    test_df = orders.where(~is_train)
    base_rate = train_df.agg(F.expr("avg(CAST(cancelled AS int))")).first()[0] or 0.0

    with new_generation(spark, model_dir) as path:
        if 0 < base_rate < 1:
            scored = CancellationModel.fit(train_df, base_rate, path).score(test_df)
        else:
            log.warning(
                "The earlier orders do not show both outcomes; all get the same score."
            )
            scored = test_df.withColumn("cancel_probability", F.lit(base_rate))
        columns = ("order_id", "first_method", "cancelled", "cancel_probability")
        scores = write_and_reload(scored.select(*columns), f"{path}/scores")
        metrics = write_and_reload(
            _evaluate_model(scores, train_df, base_rate), f"{path}/quality"
        )
    for scorer, auc in metrics.collect():
        log.info("Area under the ROC curve on the later orders, %s: %s", scorer, auc)
    return scores


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of `score` against the `cancelled` label for each `scorer`."""
    counts_by_score = scores.groupBy("scorer", "score").agg(
        F.expr("CAST(count_if(cancelled) AS double) AS hits"),
        F.expr("CAST(count_if(NOT cancelled) AS double) AS misses"),
    )
    mann_whitney_u = "sum(hits * (coalesce(misses_below, 0) + misses / 2))"
    return (
        OrderedRows.of(counts_by_score, ["scorer"], ["score"])
        .over_earlier(misses_below=running_sum("misses"))
        .rows.groupBy("scorer")
        .agg(
            F.expr(
                f"try_divide({mann_whitney_u}, sum(hits) * sum(misses)) AS area_under_roc"
            )
        )
    )


def _evaluate_model(
    scores: DataFrame, train_df: DataFrame, base_rate: float
) -> DataFrame:
    """Compute ROC AUC for the model and a baseline of cancellation rate per payment method."""
    rates = train_df.groupBy("first_method").agg(
        F.expr("avg(CAST(cancelled AS int)) AS rate")
    )
    scorers = (
        f"'model', cancel_probability, 'method_rate', coalesce(rate, {base_rate}d)"
    )
    joined = lookup_join(scores, rates, "first_method")
    return compute_roc_auc(
        joined.selectExpr("cancelled", f"stack(2, {scorers}) AS (scorer, score)")
    )


def _fit_target_encodings(train_df: DataFrame, base_rate: float) -> DataFrame:
    def encoding_sql(condition: str) -> str:
        positives = f"count_if({condition} AND cancelled) / {base_rate}d"
        negatives = f"count_if({condition} AND NOT cancelled) / {1 - base_rate}d"
        return f"ln(({positives} + {_PRIOR_ORDERS}) / ({negatives} + {_PRIOR_ORDERS}))"

    oof_sql = ", ".join(encoding_sql(f"fold != {fold}") for fold in range(_NUM_FOLDS))
    return (
        train_df.unpivot(
            ["fold", "cancelled"], list(_TARGET_ENCODED_COLUMNS), "attribute", "value"
        )
        .groupBy("attribute", "value")
        .agg(
            F.expr(f"{encoding_sql('true')} AS overall"),
            F.expr(f"array({oof_sql}) AS out_of_fold"),
        )
    )


def _with_features(
    orders: DataFrame, encodings: DataFrame, encoding_expr: str
) -> DataFrame:
    for name in _TARGET_ENCODED_COLUMNS:
        column_encodings = encodings.where(F.col("attribute") == name).selectExpr(
            f"value AS {name}", "overall", "out_of_fold"
        )
        orders = lookup_join(orders, column_encodings, name).selectExpr(
            *orders.columns, f"coalesce({encoding_expr}, 0) AS {name}_record"
        )
    features_df = orders.withColumn(
        "log_total", F.expr("log1p(greatest(order_total, 0))")
    )
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )
