"""Sales tables: a deduplicated sales ledger and monthly totals updated incrementally per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.amounts import MONEY_TOTAL
from lendgate.functions.dates import is_month_label, parse_flexible_month
from lendgate.functions.expressions import case_when, aliased_columns
from lendgate.operators.joins import lookup
from lendgate.operators.sales import HAS_SELLER_AND_MONTH, SALE_COLUMNS, monthly_totals
from lendgate.session import run_concurrently
from lendgate.sources.folders import Folder, resolve_output_folder, scratch_table
from lendgate.sources.schemas import SCHEMAS
from lendgate.sources.stored import BatchTable, DatedTotals
from lendgate.sources.tables import Data, Tables

MONTHLY_SALES_SCHEMA = {
    "user_key": "bigint",
    "sales_month": "date",
    "gtv": MONEY_TOTAL,
    "sale_rows": "bigint",
    "last_loaded_at": "timestamp_ntz",
}


class SalesLedger:
    """Manages the ``monthly_sales`` table, and ``set_aside`` for rows missing a seller or a valid month label."""

    def __init__(self, folder: Folder):
        keys = ["user_key", "sales_month"]
        self.months = DatedTotals(
            folder / "monthly_sales", MONTHLY_SALES_SCHEMA, keys, day="sales_month"
        )
        self.set_aside = BatchTable(folder / "set_aside", SCHEMAS["agent_sales"])

    def merge(self, sales: DataFrame, batch: str) -> bool:
        """Idempotently merge a batch of sales, including late-arriving rows, into the monthly totals.

        Earlier batches are not reprocessed, and only the months affected by this batch are read.
        Returns True if the batch was merged, or False if it had already been applied.
        """
        if self.months.holds(batch):
            return False
        self.set_aside.append(sales.filter(f"NOT {HAS_SELLER_AND_MONTH}"), batch)
        merge_aggs = aliased_columns(
            gtv="sum(gtv)",
            sale_rows="sum(sale_rows)",
            last_loaded_at="max(last_loaded_at)",
        )
        self.months.accumulate(monthly_totals(sales), merge_aggs, batch)
        return True


def merge_sales_load(
    spark: SparkSession, data: Data, batch: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the sales in ``data`` into the monthly table as one named batch and return the table."""
    ledger = SalesLedger(resolve_output_folder(spark, out_dir))
    ledger.merge(Tables.of(spark, data)["agent_sales"], batch)
    return ledger.months.read()


def sales_ledger_build(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the raw feed, returning every sale with its month and ``status``.

    ``recovered`` marks months parsed from a non-standard label or, as a fallback, derived from the
    sale timestamp. Valid sales overwrite ``sales_ledger``, partitioned by month. Sales with a
    conflicting id, an unknown seller, or a missing amount or month go to ``sales_quarantine``.
    """
    tables = Tables.of(spark, data)
    output_folder = resolve_output_folder(spark, out_dir)
    delivery_aggs = aliased_columns(
        deliveries="count(*)", first_loaded_at="min(loaded_at)"
    )
    sales_df = tables["agent_sales"].groupBy(*SALE_COLUMNS).agg(*delivery_aggs)
    sellers_df = tables["agents"].selectExpr("user_key", "true AS is_agent")
    error_conditions = {
        "conflict": "claims > 1",
        "unknown_seller": "is_agent IS NULL",
        "no_amount": "amount IS NULL",
        "no_month": "sales_month IS NULL",
    }
    validation_columns = aliased_columns(
        sales_month=f"coalesce({parse_flexible_month()}, trunc(date(sold_at), 'month'))",
        recovered=f"sales_month IS NOT NULL AND NOT {is_month_label()}",
        status=case_when(error_conditions, otherwise="ok"),
    )
    ledger = output_folder / "sales_ledger"
    quarantine = output_folder / "sales_quarantine"
    with scratch_table(sales_df) as sales_df:
        conflicting_ids_df = (
            sales_df.groupBy("sale_id")
            .agg(*aliased_columns(claims="count(*)"))
            .filter("claims > 1")
        )
        enriched_df = lookup(
            lookup(sales_df, conflicting_ids_df, "sale_id"), sellers_df, "user_key"
        )
        with scratch_table(
            enriched_df.select(*sales_df.columns, *validation_columns)
        ) as classified_df:
            valid_df = classified_df.filter("status = 'ok'").hint(
                "rebalance", "sales_month"
            )
            run_concurrently(
                spark,
                lambda: ledger.write(valid_df, partition_by="sales_month"),
                lambda: quarantine.write(classified_df.filter("status != 'ok'")),
            )
    return quarantine.read(classified_df.schema).unionByName(
        ledger.read(classified_df.schema)
    )
