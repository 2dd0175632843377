"""Entry points for the model jobs. `data_dir` contains the version tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rowtide.models import cancellation, demand, volume
from rowtide.sinks.scratch import resolve_output_dir
from rowtide.sources.warehouse import Warehouse

CANCELLATION_CUTOFF = datetime(2025, 2, 24, tzinfo=timezone.utc)
DEMAND_CUTOFF = datetime(2025, 3, 10, tzinfo=timezone.utc)


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CANCELLATION_CUTOFF,
) -> DataFrame:
    """Train on orders before `cutoff` and predict the cancellation probability of later orders."""
    model_dir = resolve_output_dir(spark, output_dir, "cancellation_model")
    return cancellation.train_and_score(
        spark, Warehouse.open(spark, data_dir), cutoff, model_dir
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEMAND_CUTOFF,
) -> DataFrame:
    """Forecast unit sales per product for the week starting at `cutoff`."""
    model_dir = resolve_output_dir(spark, output_dir, "demand_model")
    return demand.train_and_forecast(
        spark, Warehouse.open(spark, data_dir), cutoff, model_dir
    )


def change_volume_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each table's hourly write volume against its baseline and flag spikes and drops."""
    return volume.detect_anomalies(
        volume.compute_hourly_volume(Warehouse.open(spark, data_dir)), threshold
    )
