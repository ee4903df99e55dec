"""Data quality, history and credit exposure reports on the append-only offer table.

The table contains duplicates, so each report first aggregates it to one row per customer and upload
or validity period. Downstream window partitions are then bounded by the number of calendar dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendgate.functions.accounts import BAD_DPD
from lendgate.functions.amounts import grand_total, safe_divide, total
from lendgate.functions.expressions import (
    case_when,
    literal,
    aliased_columns,
    inline_rows,
)
from lendgate.operators import loans
from lendgate.operators.customers import with_facts
from lendgate.operators.exclusions import (
    EXCLUSION_LISTS,
    get_exclusion_entries,
    build_exclusion_source,
)
from lendgate.operators.features import require_inputs
from lendgate.operators.joins import (
    as_of_join,
    create_literal_df,
    lookup,
    union_by_name,
)
from lendgate.periods import Period
from lendgate.policy import AS_OF
from lendgate.sources.folders import resolve_output_folder
from lendgate.sources.tables import Data, Tables

# Offers are compared within blocks of this many days to bound the number of overlapping intervals.
BLOCK_DAYS = 64


def repeated_offer_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count duplicate rows and reissued or changed offer ids for each upload."""
    offers = Tables.of(spark, data)["offer_history"]
    per_id = (
        offers.groupBy(*offers.columns)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("id", "time_stamp")
        .agg(
            *aliased_columns(
                copies="sum(copies)",
                variants="count(*)",
                amount="max(max_amount_approved)",
            )
        )
    )
    upload_window = "OVER (PARTITION BY id ORDER BY time_stamp)"
    flagged = per_id.select(
        "*",
        *aliased_columns(
            reissued=f"id IS NOT NULL AND row_number() {upload_window} > 1",
            differs=f"amount IS DISTINCT FROM lag(amount) {upload_window}",
        ),
    )
    return flagged.groupBy("time_stamp").agg(
        *aliased_columns(
            offer_rows="sum(copies)",
            exact_copies="sum(copies - variants)",
            null_id_rows=total("copies", where="id IS NULL"),
            ids="count(id)",
            reissued_ids="count_if(reissued)",
            changed_ids="count_if(reissued AND differs)",
        )
    )


def offer_limit_history(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's credit limit. Writes ``limit_history``.

    A version is valid until the limit changes; the current version has a null ``valid_to``.
    """
    upload_window = "OVER (PARTITION BY urn ORDER BY time_stamp)"
    versions = (
        Tables.of(spark, data)["offer_history"]
        .filter("urn IS NOT NULL AND max_amount_approved IS NOT NULL")
        .groupBy("urn", "time_stamp")
        .agg(*aliased_columns(credit_limit="max(max_amount_approved)"))
        .selectExpr("*", f"lag(credit_limit) {upload_window} AS limit_before")
        .filter("credit_limit IS DISTINCT FROM limit_before")
        .selectExpr(
            "urn",
            f"row_number() {upload_window} AS version_no",
            "credit_limit",
            "time_stamp AS valid_from",
            f"lead(time_stamp) {upload_window} AS valid_to",
        )
    )
    return (resolve_output_folder(spark, out_dir) / "limit_history").save(versions)


def offer_takeup(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the loans disbursed to each offer's customer during its validity period.

    To avoid a range join, both bounds are looked up in a reverse running total per customer. An
    offer's loans are those on or after its start date minus those after its end date.
    """
    tables = Tables.of(spark, data)
    reverse_window = "OVER (PARTITION BY urn ORDER BY disbursed_date DESC)"
    running_totals = (
        tables["loan_history"]
        .filter("urn IS NOT NULL AND disbursed_date IS NOT NULL")
        .groupBy("urn", "disbursed_date")
        .agg(
            *aliased_columns(
                taken="count(*)",
                amount=total("sanctioned_amount"),
                loan_id="min(loan_id)",
            )
        )
        .select(
            *("urn", "disbursed_date", "loan_id"),
            *aliased_columns(
                taken=f"sum(taken) {reverse_window}",
                amount=f"sum(amount) {reverse_window}",
            ),
        )
    )
    offer_keys = ["urn", "start_date", "end_date"]
    # An offer that ends before it starts gets equal bounds, so it matches no loans.
    bounds = [
        {"day": "start_date", "opens": "true"},
        {"day": "greatest(date_add(end_date, 1), start_date)", "opens": "false"},
    ]
    offer_bounds = (
        tables["offer_history"]
        .select(*offer_keys)
        .dropna()
        .distinct()
        .selectExpr("*", inline_rows(bounds))
    )
    first_loan_filter = "FILTER (WHERE opens AND disbursed_date <= end_date)"
    return (
        as_of_join(
            offer_bounds, running_totals, "urn", "day", "disbursed_date", later=True
        )
        .groupBy(*offer_keys)
        .agg(
            *aliased_columns(
                loans=total("if(opens, taken, -taken)"),
                sanctioned_total=grand_total("if(opens, amount, -amount)"),
                first_loan_id=f"min(loan_id) {first_loan_filter}",
                days_to_takeup=f"min(datediff(disbursed_date, start_date)) {first_loan_filter}",
            )
        )
    )


def preapproved_loan_performance(spark: SparkSession, data: Data) -> DataFrame:
    """Compare repayment performance of pre-approved and other loans by disbursal month.

    A loan's limit is the maximum across offers valid on its disbursal date. Offers are joined to one
    array of distinct disbursal dates per customer, bounded by the date range regardless of loan count.
    """
    tables = Tables.of(spark, data)
    disbursed_loans = tables["loan_history"].filter("disbursed_date IS NOT NULL")
    disbursal_dates = disbursed_loans.groupBy("urn").agg(
        *aliased_columns(days="collect_set(disbursed_date)")
    )
    offers = tables["offer_history"].groupBy("urn", "start_date", "end_date")
    valid_days = "filter(days, day -> day >= start_date AND day <= end_date)"
    limits = (
        lookup(
            offers.agg(*aliased_columns(offered="max(max_amount_approved)")),
            disbursal_dates,
            "urn",
            "inner",
        )
        .selectExpr("*", f"explode({valid_days}) AS disbursed_date")
        .groupBy("urn", "disbursed_date")
        .agg(*aliased_columns(offers="count(*)", credit_limit="max(offered)"))
    )
    active_writeoffs = (
        tables["writeoffs"]
        .filter("written_back_status = 0")
        .selectExpr("loan_id", "true AS lost")
    )
    loan_outcomes = (
        union_by_name(
            [
                tables["loan_snapshots"].select("loan_id", "overdue_days"),
                active_writeoffs,
            ]
        )
        .groupBy("loan_id")
        .agg(*aliased_columns(worst_dpd="max(overdue_days)", lost="bool_or(lost)"))
    )
    return (
        lookup(disbursed_loans, limits, ["urn", "disbursed_date"])
        .join(loan_outcomes, "loan_id", "left")
        .groupBy(
            *aliased_columns(
                disbursal_month="trunc(disbursed_date, 'month')",
                pre_approved="offers IS NOT NULL",
            )
        )
        .agg(
            *aliased_columns(
                loans="count(*)",
                sanctioned_total=total("sanctioned_amount"),
                above_limit="count_if(sanctioned_amount > credit_limit)",
                observed="count(worst_dpd)",
                went_bad=f"count_if(worst_dpd > {BAD_DPD})",
                bad_rate=safe_divide("went_bad", "observed"),
                written_off="count_if(lost)",
            )
        )
    )


def offer_asof_dpd(spark: SparkSession, data: Data) -> DataFrame:
    """Look up the customer's days past due (DPD) in the latest snapshot as of each offer's start date."""
    tables = Tables.of(spark, data)
    offer_starts = (
        tables["offer_history"].select("urn", "start_date").dropna().distinct()
    )
    timeline = loans.dpd_timeline(tables["loan_snapshots"])
    dpd_at_start = as_of_join(
        offer_starts, timeline, "urn", "start_date", "snapshot_date"
    )
    return dpd_at_start.select(
        "*", *aliased_columns(offered_while_overdue="coalesce(dpd > 0, false)")
    )


def offer_withdrawals(
    spark: SparkSession, data: Data, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """List customers with a valid offer who are on an exclusion list or overdue. Writes ``withdrawals``."""
    tables = Tables.of(spark, data)
    periods = [Period(as_of)]
    require_inputs(
        tables, ("offer_history", "loan_snapshots", *EXCLUSION_LISTS.values()), periods
    )
    offer_holders = (
        tables["offer_history"]
        .filter(
            f"urn IS NOT NULL AND start_date <= {literal(as_of)} AND end_date >= {literal(as_of)}"
        )
        .groupBy("urn")
        .agg(
            *aliased_columns(
                offers="count(DISTINCT id)", largest_limit="max(max_amount_approved)"
            )
        )
    )
    enriched = with_facts(
        offer_holders,
        loans.snapshot_facts(tables["loan_snapshots"], periods),
        build_exclusion_source(get_exclusion_entries(tables)),
    )
    reasons = {
        **{name: f"{name} = 'Yes'" for name in EXCLUSION_LISTS},
        "overdue": "dpd_m0 > 0",
    }
    withdrawals = enriched.select(
        "urn",
        *aliased_columns(reason=case_when(reasons), dpd="dpd_m0"),
        "offers",
        "largest_limit",
    )
    return (resolve_output_folder(spark, out_dir) / "withdrawals").save(
        withdrawals.filter("reason IS NOT NULL")
    )


def offer_exposure(
    spark: SparkSession,
    data: Data,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 10, 31),
) -> DataFrame:
    """Compute daily offer exposure, counting each customer once at their maximum limit.

    Offers are not exploded to daily rows. Only the days on which a customer's limit changes are
    computed, and each day's totals are the cumulative sum of those changes.
    """
    # Offsets start at the day before the report so new customers on its first day can be identified.
    base_date = literal(first_day - timedelta(days=1))
    num_days = (last_day - first_day).days + 1
    if num_days < 1:
        raise ValueError("the last day must not lie before the first")
    spans = (
        Tables.of(spark, data)["offer_history"]
        .dropna(subset=["urn", "start_date", "end_date", "max_amount_approved"])
        .select(
            "urn",
            *aliased_columns(
                opens=f"greatest(datediff(start_date, {base_date}), 0)",
                closes=f"least(datediff(end_date, {base_date}), {num_days}) + 1",
                amount="max_amount_approved",
            ),
        )
        .filter("opens < closes")
    )
    daily_changes = (
        _limit_changes(spans)
        .filter(f"day <= {num_days}")
        .groupBy("day")
        .agg(
            *aliased_columns(
                joined="count_if(before IS NULL)",
                gone="count_if(after IS NULL)",
                added="sum(coalesce(after, 0) - coalesce(before, 0))",
            )
        )
    )
    return (
        union_by_name([daily_changes, create_literal_df(spark, [{"day": 0}])])
        .selectExpr("*", f"explode(sequence(greatest(day, 1), {num_days})) AS today")
        .groupBy(*aliased_columns(exposure_date=f"date_add({base_date}, today)"))
        .agg(
            *aliased_columns(
                customers=total("joined - gone"),
                exposure=grand_total("added"),
                new_customers=total("joined", where="day = today"),
            )
        )
    )


def _limit_changes(spans: DataFrame) -> DataFrame:
    """Return ``day``, ``before`` and ``after`` for each change in a customer's maximum active limit.

    Each span is a half-open interval of day offsets, ``[opens, closes)``. It is clipped to each
    block it touches, plus the preceding day, and segments with equal bounds are merged. This
    bounds the array of segments per customer and block, regardless of the number of offers.
    """
    block_segments = (
        spans.selectExpr(
            "*",
            f"explode(sequence(opens - opens % {BLOCK_DAYS}, closes, {BLOCK_DAYS})) AS block",
        )
        .selectExpr(
            *("urn", "block", "amount"),
            "greatest(opens, block - 1) AS opens",
            f"least(closes, block + {BLOCK_DAYS}) AS closes",
        )
        .groupBy("urn", "block", "opens", "closes")
        .agg(*aliased_columns(amount="max(amount)"))
        .groupBy("urn", "block")
        .agg(*aliased_columns(pieces="collect_list((opens, closes, amount))"))
    )

    def build_limit_expr(day: str) -> str:
        return f"array_max(filter(pieces, p -> p.opens <= {day} AND {day} < p.closes).amount)"

    return (
        block_segments.selectExpr(
            "*", "explode(array_union(pieces.opens, pieces.closes)) AS day"
        )
        .filter(f"day >= block AND day < block + {BLOCK_DAYS}")
        .select(
            "day",
            *aliased_columns(
                before=build_limit_expr("day - 1"), after=build_limit_expr("day")
            ),
        )
        .filter("before IS DISTINCT FROM after")
    )
