"""Profile large tables using sketches and sampling instead of sorting or storing all keys."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.expressions import (
    array_of,
    literal,
    aliased_columns,
    map_lookup,
)
from lendgate.operators.joins import union_by_name
from lendgate.operators.sales import monthly_totals
from lendgate.sources.folders import materialize, resolve_output_folder
from lendgate.sources.tables import Data, Tables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Each HyperLogLog sketch has 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

# Grouping or join key for each large source.
GROUPING_KEYS = {
    "agent_sales": "user_key",
    "loan_snapshots": "urn",
    "bureau_extract": "applicant_id",
}

# Expected sample count for a key exactly at the minimum share. A key becomes a candidate at half
# this count, so the probability of missing a dominant key is below one in a billion.
EXPECTED_SAMPLE_HITS = 200


def approx_gtv_quantiles(
    spark: SparkSession, data: Data, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of seller GTV for comparison with the eligibility threshold."""
    probabilities = array_of(literal(percent / 100) for percent in percents)
    by_month = monthly_totals(Tables.of(spark, data)["agent_sales"]).groupBy(
        "sales_month"
    )
    quantiles = by_month.agg(
        *aliased_columns(
            sellers="count(*)",
            percent=array_of(map(literal, percents)),
            gtv=f"percentile_approx(double(gtv), {probabilities}, {QUANTILE_ACCURACY})",
        )
    )
    return quantiles.selectExpr(
        "sales_month", "sellers", "inline(arrays_zip(percent, gtv))"
    ).select("sales_month", "percent", "sellers", "gtv")


def approx_active_agents(
    spark: SparkSession, data: Data, window_months: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Estimate each branch's distinct selling agents per month and per trailing window.

    Writes one HyperLogLog sketch per branch and month to ``seller_sketches``. ``active_agents``
    can merge these for a window of any length without rescanning the sales.
    """
    tables = Tables.of(spark, data)
    monthly_sales = monthly_totals(tables["agent_sales"]).join(
        tables["agents"], "user_key"
    )
    sketches = monthly_sales.groupBy("branch_code", "sales_month").agg(
        *aliased_columns(sellers=f"hll_sketch_agg(user_key, {SKETCH_BITS})")
    )
    stored_sketches = (resolve_output_folder(spark, out_dir) / "seller_sketches").save(
        sketches
    )
    return active_agents(stored_sketches, window_months)


def active_agents(sketches: DataFrame, window_months: int) -> DataFrame:
    """Estimate ``month_agents`` and ``window_agents`` for each branch and month that has a sketch."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {window_months - 1})) AS age")
        .selectExpr(
            "branch_code",
            "add_months(sales_month, age) AS sales_month",
            "age",
            "sellers",
        )
        .groupBy("branch_code", "sales_month")
        .agg(
            *aliased_columns(
                month_agents="max(hll_sketch_estimate(sellers)) FILTER (WHERE age = 0)",
                window_agents="hll_sketch_estimate(hll_union_agg(sellers))",
            )
        )
        .filter("month_agents IS NOT NULL")
    )


def approx_dominant_keys(
    spark: SparkSession,
    data: Data,
    min_share: Decimal = Decimal("0.0005"),
    seed: int = 0,
) -> DataFrame:
    """Find hot keys: sellers, pooled accounts and placeholders with a large share of a source's rows.

    A fixed-size sample identifies candidate keys, and only those are counted over the full data.
    The long tail of keys is never shuffled, and the reported counts are exact.
    """
    tables = Tables.of(spark, data)
    keys = union_by_name(
        tables[name]
        .filter(f"{key} IS NOT NULL")
        .select(
            *aliased_columns(source_table=literal(name), key_value=f"string({key})")
        )
        for name, key in GROUPING_KEYS.items()
    )
    row_counts = dict.fromkeys(GROUPING_KEYS, 0) | dict(
        keys.groupBy("source_table").count().collect()
    )
    keyed_rows = f"bigint({map_lookup('source_table', row_counts)})"
    row_threshold = map_lookup(
        "source_table", {name: min_share * n for name, n in row_counts.items()}
    )

    # At most about 2 / min_share keys per source can reach the cutoff, regardless of source size.
    candidate_keys = (
        keys.filter(f"rand({seed}) * {row_threshold} < {EXPECTED_SAMPLE_HITS}")
        .groupBy(*keys.columns)
        .count()
        .filter(f"2 * count >= least({row_threshold}, {EXPECTED_SAMPLE_HITS})")
    )
    # Materialize the candidates so Spark knows their size and can broadcast them if small enough.
    return (
        keys.join(materialize(candidate_keys.drop("count")), keys.columns)
        .groupBy(*keys.columns)
        .agg(*aliased_columns(estimated_rows="count(*)", keyed_rows=keyed_rows))
        .filter(f"estimated_rows >= {row_threshold}")
    )
