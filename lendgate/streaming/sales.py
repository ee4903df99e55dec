"""Streaming jobs for agent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.amounts import MONEY_TOTAL, total
from lendgate.functions.expressions import literal, aliased_columns, is_in
from lendgate.operators.joins import union_by_name
from lendgate.operators.sales import SALE_COLUMNS, filter_to_window
from lendgate.policy import EligibilityPolicy
from lendgate.session import run_concurrently
from lendgate.sources.folders import scratch_table
from lendgate.sources.schemas import SCHEMAS
from lendgate.sources.stored import BatchTable, KeyedTable
from lendgate.sources.tables import Data, Tables
from lendgate.streaming.job import StreamJob, batch_name

DISTINCT_SALES_SCHEMA = {
    **{name: SCHEMAS["agent_sales"][name] for name in SALE_COLUMNS},
    "sale_date": "date",
}
DAILY_SALES_SCHEMA = {
    "sale_date": "date",
    "branch_code": "string",
    "sales_count": "bigint",
    "reversals": "bigint",
    "gtv": MONEY_TOTAL,
    "first_batch": "bigint",
}
RUNNING_TOTALS_SCHEMA = {
    "user_key": "bigint",
    "gtv": MONEY_TOTAL,
    "sale_rows": "bigint",
    "alerted": "boolean",
}
ALERTS_SCHEMA = {
    "user_key": "bigint",
    "reached_at": "timestamp_ntz",
    "running_gtv": MONEY_TOTAL,
    "sale_rows": "bigint",
}
SALES_SESSION_SCHEMA = {
    "first_sold_at": "timestamp_ntz",
    "last_sold_at": "timestamp_ntz",
    "sale_rows": "bigint",
    "gtv": MONEY_TOTAL,
}


class DailyBranchSales(StreamJob):
    """Maintains ``daily_sales`` per day and branch, deduplicating sales however late they arrive.

    Deduplication uses the ``distinct_sales`` table rather than streaming state, which could never
    be evicted. Duplicates share a sale date and id, so the lookup skips batches written before the
    current batch's dates first appeared. The remaining batches are sorted so the scan can skip
    other dates and ids, and only stored sales with an id in the current batch are shuffled.
    Rows without a sale timestamp go to ``undated_sales``.
    """

    source = "agent_sales"

    def __init__(
        self, spark: SparkSession, inbox: str, data: Data, out_dir: str | None = None
    ):
        super().__init__(spark, inbox, out_dir)
        self.branches = Tables.of(spark, data)["agents"].select(
            "user_key", "branch_code"
        )
        self.undated = BatchTable(self.out / "undated_sales", SCHEMAS[self.source])
        self.distinct_sales = BatchTable(
            self.out / "distinct_sales", DISTINCT_SALES_SCHEMA
        )
        self.table = KeyedTable(
            self.out / "daily_sales", DAILY_SALES_SCHEMA, ["sale_date", "branch_code"]
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.undated.append(batch_df.filter("sold_at IS NULL"), batch),
            lambda: self.distinct_sales.append(
                self._first_deliveries(batch_df, batch), batch
            ),
        )
        # Pre-aggregate per seller to avoid join skew: a high-volume distributor becomes one row per day.
        increments = (
            self.distinct_sales.read([batch])
            .groupBy("user_key", "sale_date")
            .agg(
                *aliased_columns(
                    sales_count="count(*)",
                    reversals="count_if(amount < 0)",
                    gtv=total("amount"),
                )
            )
            .join(self.branches, "user_key", "left")
            .drop("user_key")
        )
        sums = aliased_columns(
            sales_count="sum(sales_count)", reversals="sum(reversals)", gtv="sum(gtv)"
        )
        branch_totals = increments.groupBy(*self.table.keys).agg(
            *sums, *aliased_columns(first_batch=literal(int(batch)))
        )
        self.table.accumulate(
            branch_totals,
            [*sums, *aliased_columns(first_batch="min(first_batch)")],
            batch,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("first_batch")

    def _seen_before(self, sales: DataFrame, batch: str) -> DataFrame:
        """Return stored sales from earlier batches that rows in ``sales`` may duplicate."""
        batch_stats = sales.selectExpr(
            "collect_set(sale_date)", "min(sale_id)", "max(sale_id)"
        )
        dates, min_id, max_id = batch_stats.first()
        date_filter = is_in("sale_date", dates)
        (first_batch_id,) = (
            self.table.read().filter(date_filter).selectExpr("min(first_batch)").first()
        )
        batch_ids = range(
            int(batch) if first_batch_id is None else first_batch_id, int(batch)
        )
        stored_sales = self.distinct_sales.read(
            [batch_name(batch_id) for batch_id in batch_ids]
        )
        candidates = stored_sales.filter(
            f"{date_filter} AND sale_id BETWEEN {literal(min_id)} AND {literal(max_id)}"
        )
        return candidates.join(sales.select("sale_id"), "sale_id", "left_semi")

    def _first_deliveries(self, batch_df: DataFrame, batch: str) -> DataFrame:
        sales = batch_df.filter("sold_at IS NOT NULL").selectExpr(
            *SALE_COLUMNS, "date(sold_at) AS sale_date"
        )
        return (
            union_by_name(
                [self._seen_before(sales, batch).selectExpr("*", "true AS seen"), sales]
            )
            .groupBy(*DISTINCT_SALES_SCHEMA)
            .agg(*aliased_columns(sightings="count(seen)"))
            .filter("sightings = 0")
            .sortWithinPartitions("sale_date", "sale_id")
        )


class ThresholdAlerts(StreamJob):
    """Appends one row to ``alerts`` when a seller's running GTV first reaches the window threshold.

    Loads must arrive complete and in order. An alert is never retracted or repeated. Running
    totals are stored in a table because a per-key stateful function would send all of a high-volume
    distributor's rows to one task; here they are pre-aggregated per load before the shuffle.
    """

    source = "agent_sales"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        policy: EligibilityPolicy = EligibilityPolicy(),
        out_dir: str | None = None,
    ):
        super().__init__(spark, inbox, out_dir, settings=policy)
        self.policy = policy
        self.alerts = BatchTable(self.out / "alerts", ALERTS_SCHEMA)
        self.table = KeyedTable(
            self.out / "running_totals", RUNNING_TOTALS_SCHEMA, ["user_key"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_to_window(stream, self.policy.periods).select(
            "user_key", "loaded_at", "amount"
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        load_totals = batch_df.groupBy("user_key", "loaded_at").agg(
            *aliased_columns(gtv=total("amount"), sale_rows="count(*)")
        )
        # A seller's stored total has a null loaded_at, so it sorts before all of this batch's loads.
        running_window = "OVER (PARTITION BY user_key ORDER BY loaded_at NULLS FIRST)"
        running_totals = union_by_name(
            [load_totals, self.table.rows_for(load_totals)]
        ).select(
            "*",
            *aliased_columns(
                gtv_so_far=f"sum(gtv) {running_window}",
                rows_so_far=f"sum(sale_rows) {running_window}",
            ),
        )
        threshold_filter = (
            f"FILTER (WHERE gtv_so_far >= {literal(self.policy.min_window_gtv)})"
        )
        seller_totals = running_totals.groupBy("user_key").agg(
            *aliased_columns(
                gtv="sum(gtv)",
                sale_rows="sum(sale_rows)",
                alerted_before="count_if(alerted) > 0",
                reached_at=f"min(loaded_at) {threshold_filter}",
                running_gtv=f"min_by(gtv_so_far, loaded_at) {threshold_filter}",
                rows_then=f"min_by(rows_so_far, loaded_at) {threshold_filter}",
            )
        )
        with scratch_table(seller_totals) as staged_totals:
            alerts = staged_totals.filter(
                "reached_at IS NOT NULL AND NOT alerted_before"
            )
            self.alerts.append(alerts.withColumn("sale_rows", alerts.rows_then), batch)
            alerted_flag = aliased_columns(
                alerted="alerted_before OR reached_at IS NOT NULL"
            )
            self.table.upsert(staged_totals.select("*", *alerted_flag), batch)

    def read(self) -> DataFrame:
        return self.alerts.read()


class ActivitySpells(StreamJob):
    """Sessionizes each seller's sales and maintains the sessions in ``activity_spells``.

    A gap of at least ``pause_days`` full days ends a session. A late row can bridge two sessions,
    so a seller's stored sessions are re-merged with that seller's rows in each batch.
    """

    source = "agent_sales"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        pause_days: int = 30,
        out_dir: str | None = None,
    ):
        super().__init__(spark, inbox, out_dir, settings={"pause_days": pause_days})
        self.pause_days = pause_days
        # Sessions are at least pause_days apart, so the date range bounds the size of a seller's array.
        sessions_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in SALES_SESSION_SCHEMA.items())}>>"
        schema = {"user_key": "bigint", "spells": sessions_type}
        self.table = KeyedTable(self.out / "activity_spells", schema, ["user_key"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_key", "sold_at", "amount").dropna(
            subset=["user_key", "sold_at"]
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        # A bucket of pause_days days can't contain a session gap, so it can be aggregated without sorting.
        time_bucket = f"floor(unix_date(date(sold_at)) / {self.pause_days})"
        partial_sessions = batch_df.groupBy(
            "user_key", *aliased_columns(block=time_bucket)
        ).agg(
            *aliased_columns(
                first_sold_at="min(sold_at)",
                last_sold_at="max(sold_at)",
                sale_rows="count(*)",
                gtv=total("amount"),
            )
        )
        stored_sessions = self.table.rows_for(partial_sessions).selectExpr(
            "user_key", "inline(spells)"
        )
        sessions = self._joined_up(
            union_by_name([partial_sessions.drop("block"), stored_sessions])
        )
        seller_sessions = sessions.groupBy("user_key").agg(
            *aliased_columns(
                spells=f"collect_list(({', '.join(SALES_SESSION_SCHEMA)}))"
            )
        )
        self.table.upsert(seller_sessions, batch)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr("user_key", "inline(spells)")

    def _joined_up(self, intervals: DataFrame) -> DataFrame:
        """Merge each seller's possibly overlapping intervals into sessions, splitting on inactivity gaps."""
        window_spec = "PARTITION BY user_key ORDER BY first_sold_at"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        previous_end = f"max(last_sold_at) OVER ({window_spec} {preceding_frame})"
        is_new_session = (
            f"first_sold_at >= {previous_end} + INTERVAL {24 * self.pause_days} HOURS"
        )
        return (
            intervals.selectExpr("*", f"{is_new_session} AS after_pause")
            .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS spell")
            .groupBy("user_key", "spell")
            .agg(
                *aliased_columns(
                    first_sold_at="min(first_sold_at)",
                    last_sold_at="max(last_sold_at)",
                    sale_rows="sum(sale_rows)",
                    gtv="sum(gtv)",
                )
            )
        )
