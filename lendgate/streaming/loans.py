"""Streaming job for loan snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import aliased_columns
from lendgate.sources.schemas import SCHEMAS
from lendgate.sources.stored import KeyedTable
from lendgate.streaming.job import StreamJob

LATEST_VALUE_COLUMNS = (
    "snapshot_date",
    "urn",
    "account_status",
    "overdue_days",
    "emi_paid",
    "outstanding",
)
LOAN_STATE_SCHEMA = {
    **{
        name: SCHEMAS["loan_snapshots"][name]
        for name in ("loan_id", *LATEST_VALUE_COLUMNS)
    },
    "first_seen": "date",
    "worst_overdue_days": "int",
}


class LoanState(StreamJob):
    """Maintains each loan's latest record in ``loan_state``, tolerating late or duplicate snapshots.

    The state uses only min and max aggregates, so arrival order and duplicates don't affect it.
    """

    source = "loan_snapshots"
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str | None = None):
        super().__init__(spark, inbox, out_dir)
        self.table = KeyedTable(self.out / "loan_state", LOAN_STATE_SCHEMA, ["loan_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        loans = stream.groupBy("loan_id").agg(
            *aliased_columns(
                latest=f"max_by(({', '.join(LATEST_VALUE_COLUMNS)}), snapshot_date)",
                first_seen="min(snapshot_date)",
                worst_overdue_days="max(overdue_days)",
            )
        )
        return loans.select("loan_id", "latest.*", "first_seen", "worst_overdue_days")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        self.table.upsert(batch_df, batch)
