"""Detect anomalies in each table's hourly write volume.

The baseline is the median for the same hour of day, computed separately for weekdays and weekends.
Counts are square-root transformed to stabilize their variance, and deviations are scaled by the
table's median absolute deviation (MAD). Medians keep spikes from distorting the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import HOUR, to_micros, period_number, utc_date
from rowtide.monitoring.writes import get_all_writes
from rowtide.sinks.scratch import checkpoint_eagerly
from rowtide.sources.warehouse import Warehouse

# Scale factor from median absolute deviation to standard deviation.
_MAD_TO_SIGMA = 1.4826


def compute_hourly_volume(warehouse: Warehouse) -> DataFrame:
    """Count rows written per table and hour, including empty hours, up to the last warehouse write.

    A gap of more than a day is collapsed into a single row, with its length in `hours`.
    """
    hour = period_number("ingested_at", HOUR).alias("hour")
    counts = checkpoint_eagerly(
        get_all_writes(warehouse).groupBy("source_table", hour).count()
    )
    end_hour = (counts.agg(F.max("hour")).first()[0] or 0) + 1
    next_active_hour = F.lead("hour", default=end_hour).over(
        Window.partitionBy("source_table").orderBy("hour")
    )
    return (
        counts.withColumn("silence", next_active_hour - F.col("hour") - 1)
        .selectExpr("*", "explode(sequence(0, if(silence > 24, 1, silence))) AS later")
        .selectExpr(
            "source_table",
            f"timestamp_micros((hour + later) * {to_micros(HOUR)}) AS hour_start",
            "if(later > 0 AND silence > 24, silence, 1) AS hours",
            "if(later = 0, count, 0) AS change_count",
        )
    )


def detect_anomalies(volume: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add an expected count and score, labelling rows beyond the threshold 'flood' or 'stall'.

    Long gaps are excluded from the baseline and compared against the average hourly baseline.
    """
    table_window = Window.partitionBy("source_table")
    is_single_hour = F.col("hours") == 1
    seasonal_window = Window.partitionBy(
        "source_table",
        F.pmod(period_number("hour_start", HOUR), F.lit(24)),
        F.weekday(utc_date("hour_start")) >= 5,
    )
    baseline = F.median(F.when(is_single_hour, F.col("change_count"))).over(
        seasonal_window
    )
    avg_baseline = F.avg("usual").over(table_window)
    deviation = F.expr(
        "2 * (sqrt(change_count + 3 / 8) - sqrt(expected_count + 3 / 8))"
    )
    mad = F.median(F.when(is_single_hour, F.abs("deviation"))).over(table_window)
    # Poisson noise alone has a standard deviation of 1 on this scale, so use that as the floor.
    sigma = F.greatest(mad * _MAD_TO_SIGMA, F.lit(1.0))
    return (
        volume.withColumn("usual", F.when(is_single_hour, baseline))
        .withColumn("expected_count", F.nvl("usual", avg_baseline * F.col("hours")))
        .withColumn("deviation", deviation)
        .withColumn("score", F.col("deviation") / sigma)
        .selectExpr(
            *volume.columns,
            "expected_count",
            "score",
            f"""CASE WHEN score > {threshold} THEN 'flood' WHEN score < -{threshold} THEN 'stall'
                END AS anomaly""",
        )
    )
