"""Streaming view of payment totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.totals import MONEY_TOTAL, sum_counts, sum_money
from rowtide.ingest.envelope import get_processed_changes, values
from rowtide.operators.frames import union_by_name
from rowtide.schema import CHANGE_ORDER, INTEGER, LONG, MONEY, PAYMENTS, TEXT, TIME
from rowtide.sinks.scratch import cached
from rowtide.streaming.views import RANK_COLUMNS, TableBackedView

_PAYMENT_COLUMNS = {
    "payment_id": TEXT,
    "payment_status": TEXT,
    "amount": MONEY,
    "updated_at": TIME,
    "is_deleted": INTEGER,
    **RANK_COLUMNS,
}
_TOTAL_COLUMNS = {
    "payment_status": TEXT,
    "payment_count": LONG,
    "payment_amount": MONEY_TOTAL,
    "latest_status_update": TIME,
}


class PaymentTotals(TableBackedView):
    """Payment count, total amount and latest update time per status.

    A changed payment is retracted from its previous status. Counts and amounts are updated
    incrementally from the batch alone. A maximum cannot be retracted, so it is recomputed, but only
    when the payment with a status's latest update is retracted and none as recent replaces it.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.payments = self.table("payments", _PAYMENT_COLUMNS, "payment_id")
        self.totals = self.table("totals", _TOTAL_COLUMNS, "payment_status")

    def select(self, messages_df: DataFrame) -> DataFrame:
        payment_exprs = values("payment_id", "payment_status", "amount", "updated_at")
        changes_df = get_processed_changes(messages_df, PAYMENTS).selectExpr(
            *payment_exprs, "is_deleted", *CHANGE_ORDER
        )
        return changes_df.fillna("", "payment_status")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changelog_df = self.payments.merge(batch_id, batch_df, CHANGE_ORDER)
        delta_df = changelog_df.where("is_deleted = 0").selectExpr(
            "payment_status",
            "sign AS payment_count",
            "sign * amount AS payment_amount",
            "if(sign > 0, updated_at, NULL) AS entered",
            "if(sign < 0, updated_at, NULL) AS departed",
        )
        existing_df = self.totals.after(batch_id - 1)
        adjusted_df = (
            union_by_name([existing_df, delta_df])
            .groupBy("payment_status")
            .agg(
                sum_counts("payment_count").alias("payment_count"),
                sum_money("payment_amount").alias("payment_amount"),
                F.expr("greatest(max(latest_status_update), max(entered)) AS latest"),
                F.expr("""max(departed) = max(latest_status_update)
                    AND (max(entered) >= max(departed)) IS NOT TRUE AS in_doubt"""),
            )
            .where("payment_count > 0")
        )
        with cached(adjusted_df) as totals_df:
            recomputed_df = (
                self.payments.after(
                    batch_id, totals_df.where("in_doubt").select("payment_status")
                )
                .where("is_deleted = 0")
                .groupBy("payment_status")
                .agg(F.max("updated_at").alias("recounted"))
            )
            result_df = totals_df.join(
                recomputed_df, "payment_status", "left"
            ).selectExpr("*", "if(in_doubt, recounted, latest) AS latest_status_update")
            self.totals.write(batch_id, result_df, replacing=existing_df)

    def read(self) -> DataFrame:
        return self.totals.read()
