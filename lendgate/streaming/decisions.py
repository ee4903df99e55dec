"""Streaming jobs for the three campaign stages: eligibility, bureau screening and offer publication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendgate.functions.amounts import MONEY_TOTAL
from lendgate.functions.expressions import columns, case_when, literal, aliased_columns
from lendgate.operators import bureau
from lendgate.operators.features import build_credit_features
from lendgate.operators.joins import lookup, union_by_name
from lendgate.operators.offers import with_offer_columns
from lendgate.operators.rules import eligibility_rules, filter_by_rules
from lendgate.operators.sales import window_totals
from lendgate.policy import BureauPolicy, EligibilityPolicy, OfferTerms
from lendgate.sources.delimited import (
    BUREAU_DIALECT,
    BUREAU_HEADERS,
    require_closed_quotes,
    stream_delimited,
)
from lendgate.sources.folders import scratch_table
from lendgate.sources.schemas import (
    REQUIRED_COLUMNS,
    OFFERS_SCHEMA,
    SCHEMAS,
    require_columns,
)
from lendgate.sources.stored import BatchTable, KeyedTable
from lendgate.sources.tables import Data, Tables
from lendgate.streaming.job import StreamJob

LISTED_AGENT_SCHEMA = {"user_key": "bigint", "urn": "string", "branch_code": "string"}
ELIGIBLE_LIST_SCHEMA = {**LISTED_AGENT_SCHEMA, "window_gtv": MONEY_TOTAL}
BUREAU_DECISIONS_SCHEMA = {
    "row_no": "bigint",
    "mobile_number": "string",
    "bureau_lines": "bigint",
    "passed": "boolean",
}


class LiveEligibility(StreamJob):
    """Updates ``eligible_list`` as sales arrive. A reversal can remove an agent from the list.

    Rules that don't depend on sales are evaluated once, when the job first starts, and passing
    agents are saved to ``otherwise_eligible``. Later changes to those rules' input tables are ignored.
    """

    source = "agent_sales"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        data: Data,
        policy: EligibilityPolicy = EligibilityPolicy(),
        out_dir: str | None = None,
    ):
        super().__init__(spark, inbox, out_dir, settings=policy)
        self.policy = policy
        self.inputs = Tables.of(spark, data)
        self.agents = BatchTable(self.out / "otherwise_eligible", LISTED_AGENT_SCHEMA)
        self.table = KeyedTable(
            self.out / "eligible_list", ELIGIBLE_LIST_SCHEMA, ["user_key"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.agents.batches():
            self.agents.append(
                _filter_by_non_sales_rules(self.inputs, self.policy),
                str(self.policy.as_of),
            )
        return window_totals(stream, self.policy.periods)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        delete_flag = aliased_columns(
            deleted=f"window_gtv < {literal(self.policy.min_window_gtv)}"
        )
        with scratch_table(batch_df) as totals:
            self.table.upsert(
                self.agents.read().join(totals, "user_key").select("*", *delete_flag),
                batch,
            )


class LiveBureauScreen(StreamJob):
    """Updates ``bureau_decisions`` as bureau files arrive. New debt can overturn an earlier pass.

    The files are pipe-delimited, and ``headers`` declares their header line. A file that can't be
    fully parsed fails the query before any decision from its micro-batch is written.
    """

    source = "bureau_extract"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        data: Data,
        policy: BureauPolicy = BureauPolicy(),
        headers: Sequence[str] = tuple(BUREAU_HEADERS),
        out_dir: str | None = None,
    ):
        super().__init__(spark, inbox, out_dir, settings=policy)
        self.policy = policy
        self.headers = headers
        self.candidates = Tables.of(spark, data)["candidates"]
        self.table = KeyedTable(
            self.out / "bureau_decisions", BUREAU_DECISIONS_SCHEMA, ["row_no"]
        )

    def open(self, reader: DataStreamReader) -> DataFrame:
        lines = stream_delimited(reader, self.inbox, BUREAU_DIALECT, self.headers)
        require_columns(lines.columns, REQUIRED_COLUMNS[self.source], self.inbox)
        return lines

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Also aggregate each line into a per-file marker row (receipt), so a batch can list its source files.
        lines = stream.selectExpr("*", "explode(array(NULL, source_file)) AS receipt")
        keyed = lines.withColumns(
            columns(applicant_id="coalesce(receipt, applicant_id)")
        )
        return bureau.evaluate_applicants(keyed, self.policy, "receipt")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        with scratch_table(batch_df) as outcomes:
            files = [file for (file,) in outcomes.select("receipt").dropna().collect()]
            require_closed_quotes(self.spark, files, BUREAU_DIALECT)
            affected_candidates = lookup(
                self.candidates,
                outcomes.filter("receipt IS NULL"),
                "mobile_number",
                "inner",
            )
            self.table.upsert(
                affected_candidates.selectExpr("*", "outcome = 'pass' AS passed"), batch
            )


class OfferPublisher(StreamJob):
    """Appends an offer to ``offers`` for each incoming approval, unless its id already exists.

    Approvals must arrive in sheet order. Rejected rows go to ``set_aside`` with a ``reason``:
    ``no_id``, ``already_issued`` (in the offer history) or ``repeated`` (duplicated in the sheet).
    """

    source = "approvals"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        data: Data,
        terms: OfferTerms = OfferTerms(),
        out_dir: str | None = None,
    ):
        super().__init__(spark, inbox, out_dir)
        self.terms = terms
        history = Tables.of(spark, data)["offer_history"]
        self.issued = history.filter(
            f"endswith(id, {literal('_' + terms.run_month)})"
        ).select("id")
        self.set_aside = BatchTable(
            self.out / "set_aside", {**SCHEMAS[self.source], "reason": "string"}
        )
        self.table = BatchTable(
            self.out / "offers", {**OFFERS_SCHEMA, "row_no": "bigint"}
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_offer_columns(stream, self.terms)

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        existing_ids = union_by_name(
            [
                self.issued.selectExpr("id", "true AS issued"),
                self.table.read().selectExpr("id", "true AS published"),
            ]
        )
        # The semi join drops ids absent from this batch as they are read, so they are never shuffled.
        id_occurrences = union_by_name(
            [
                batch_df.select("id", "row_no"),
                existing_ids.join(batch_df.select("id"), "id", "left_semi"),
            ]
        )
        id_status = id_occurrences.groupBy("id").agg(
            *aliased_columns(
                first_row="min(row_no)",
                issued="bool_or(issued)",
                published="bool_or(published)",
            )
        )
        reject_reasons = {
            "no_id": "id IS NULL",
            "already_issued": "issued",
            "repeated": "published OR row_no > first_row",
        }
        decisions = lookup(batch_df, id_status, "id").select(
            "*", *aliased_columns(reason=case_when(reject_reasons))
        )
        with scratch_table(decisions) as staged_decisions:
            self.set_aside.append(staged_decisions.filter("reason IS NOT NULL"), batch)
            self.table.append(staged_decisions.filter("reason IS NULL"), batch)


def _filter_by_non_sales_rules(tables: Tables, policy: EligibilityPolicy) -> DataFrame:
    rules = {
        name: rule for name, rule in eligibility_rules(policy).items() if name != "gtv"
    }
    return filter_by_rules(build_credit_features(tables, policy), rules)
