"""Schemas for all input tables. URNs, mobile numbers and branch codes are strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from lendgate.errors import MissingColumnsError
from lendgate.functions.amounts import MONEY, is_missing, format_plain_number

Schema = Mapping[str, str]

BUREAU_AMOUNT_COLUMNS = (
    "writeoff_old",
    "writeoff_recent",
    "overdue_amount",
    "installment",
    "outstanding",
)

OFFERS_SCHEMA: Schema = {
    "id": "string",
    "urn": "string",
    "branch_code": "string",
    "pre_approved": "string",
    "product": "string",
    "start_date": "date",
    "end_date": "date",
    "risk_score": "int",
    "top_up_roi": "string",
    "max_amount_approved": MONEY,
    "min_amount_approved": MONEY,
    "time_stamp": "string",
}

SCHEMAS: Mapping[str, Schema] = {
    "agents": {
        "user_key": "bigint",
        "branch_name": "string",
        "branch_code": "string",
        "user_mob": "string",
        "approved_on": "timestamp_ntz",
        "urn": "string",
    },
    "agent_sales": {
        "sale_id": "bigint",
        "user_key": "bigint",
        "month_label": "string",
        "amount": MONEY,
        "service": "string",
        "sold_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "loan_snapshots": {
        "loan_id": "bigint",
        "snapshot_date": "date",
        "urn": "string",
        "branch_code": "string",
        "account_status": "string",
        "overdue_days": "int",
        "emi_paid": "int",
        "max_overdue_days": "int",
        "outstanding": MONEY,
    },
    "loan_history": {
        "loan_id": "bigint",
        "urn": "string",
        "branch_code": "string",
        "product": "string",
        "disbursed_date": "date",
        "sanctioned_amount": MONEY,
        "account_closed": "int",
        "closed_date": "date",
    },
    "writeoffs": {
        "loan_id": "bigint",
        "urn": "string",
        "listed_on": "date",
        "amount": MONEY,
        "written_back_status": "int",
    },
    "otr_list": {"urn": "string", "loan_id": "bigint", "listed_on": "date"},
    "dls_list": {"urn": "string", "listed_on": "date", "remarks": "string"},
    "bureau_extract": {
        "record_no": "bigint",
        "file_name": "string",
        "applicant_id": "string",
        "lender": "string",
        **dict.fromkeys(BUREAU_AMOUNT_COLUMNS, "string"),
        "remarks": "string",
    },
    "candidates": {
        "row_no": "bigint",
        "user_key": "bigint",
        "urn": "string",
        "mobile_number": "string",
        "branch_code": "string",
    },
    "approvals": {
        "row_no": "bigint",
        "urn": "string",
        "branch_code": "string",
        "max_amount_approved": MONEY,
        "min_amount_approved": MONEY,
    },
    "topup_loans": {
        "loan_id": "bigint",
        "urn": "string",
        "mobile_number": "string",
        "risk_grade": "string",
        "sanctioned_amount": MONEY,
        "maturity_date": "date",
    },
    "offer_history": OFFERS_SCHEMA,
}

# Columns used by campaigns and pricing. A source missing any of them is rejected.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "agents": tuple(SCHEMAS["agents"]),
    "agent_sales": ("user_key", "month_label", "amount"),
    "loan_snapshots": (
        "snapshot_date",
        "urn",
        "account_status",
        "overdue_days",
        "emi_paid",
        "max_overdue_days",
    ),
    "loan_history": ("urn", "account_closed", "closed_date"),
    "writeoffs": ("urn", "written_back_status"),
    "otr_list": ("urn",),
    "dls_list": ("urn",),
    "bureau_extract": ("applicant_id", *BUREAU_AMOUNT_COLUMNS),
    "candidates": ("mobile_number", "urn"),
    "approvals": ("urn", "branch_code", "max_amount_approved", "min_amount_approved"),
    "topup_loans": ("loan_id", "risk_grade", "sanctioned_amount", "maturity_date"),
    "offer_history": tuple(OFFERS_SCHEMA),
}

# Columns filled with null when missing from a source. Other missing columns are omitted, so a
# report that depends on one fails instead of silently computing with nulls.
NULL_IF_MISSING_COLUMNS = ("record_no", "listed_on")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise if any required column is missing. Names are case-insensitive, as in Spark."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def available_columns(columns: Iterable[str], table: str, source: str) -> list[str]:
    """Validate required columns and return the schema columns that are present or default to null."""
    present = {name.lower() for name in columns}
    require_columns(present, REQUIRED_COLUMNS[table], source)
    return [
        name
        for name in SCHEMAS[table]
        if name in present or name in NULL_IF_MISSING_COLUMNS
    ]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the names, order and types in a table's schema."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    schema = SCHEMAS[table]
    return df.selectExpr(
        *(
            f"cast({_source_column_expr(name, source_types.get(name), schema[name])} AS {schema[name]}) AS {name}"
            for name in available_columns(source_types, table, source=table)
        )
    )


def _source_column_expr(name: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return "NULL"
    if source_type == "string" and target_type != "string":
        return f"if({is_missing(name)}, NULL, {name})"
    if source_type not in ("float", "double"):
        return name
    # Spreadsheet tools convert columns with missing values to floats. NaN would pass every ">="
    # comparison in Spark, and a key cast directly to string would become "9.000000001E9".
    numeric_expr = f"nanvl({name}, NULL)"
    return (
        format_plain_number(numeric_expr) if target_type == "string" else numeric_expr
    )
