"""Factories for small test tables. All IDs, numbers and corrupt values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendgate import Tables
from lendgate.periods import Period, month_end
from lendgate.sources.schemas import BUREAU_AMOUNT_COLUMNS, SCHEMAS

Rows = list[dict]

OCTOBER = date(2023, 10, 24)
SEPTEMBER = date(2023, 9, 30)
AUGUST = date(2023, 8, 31)
DUMP_DATES = sorted(
    [
        *(month_end(SEPTEMBER, -offset) for offset in range(11)),
        date(2023, 9, 25),
        OCTOBER,
    ]
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""

    def build_column(field: str, data_type: str) -> pa.Array:
        values = [row.get(field) for row in rows]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {
            field: build_column(field, data_type)
            for field, data_type in SCHEMAS[table_name].items()
        }
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def make_tables(spark: SparkSession, **extra_rows: Rows) -> Tables:
    """Build the input tables by appending the given rows to ``minimal_tables``."""
    rows_by_table = {
        name: base_rows + extra_rows.get(name, [])
        for name, base_rows in minimal_tables().items()
    }
    return Tables(
        spark,
        **{
            name: make_dataframe(spark, name, rows)
            for name, rows in rows_by_table.items()
        },
    )


def write_tables(folder: Path, rows_by_table: dict[str, Rows]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_documents(folder: Path) -> None:
    """Write a corpus of null, empty and non-ASCII texts, some of which differ only in case."""
    texts = [None, "", " ", "one two", "ONE two", "É", "é"]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )


def minimal_tables() -> dict[str, Rows]:
    """Return empty tables, except for a placeholder account that ensures every snapshot date exists."""
    placeholder_rows = [{"loan_id": 0, "snapshot_date": day} for day in DUMP_DATES]
    return {name: [] for name in SCHEMAS} | {"loan_snapshots": placeholder_rows}


def agent(user_key: int, **changes) -> dict:
    """Build an agent row that meets the cohort and tenure rules, using ``user_key`` as the URN."""
    approved_on = datetime(2022, 1, 1, 12)
    identifiers = {
        "urn": str(user_key),
        "user_mob": f"{user_key:010d}",
        "branch_code": "0007",
    }
    return {"user_key": user_key, "approved_on": approved_on, **identifiers, **changes}


def sale(user_key: int | None, amount: int | str | None = 75_000, **changes) -> dict:
    """Build an October sale row. The default amount just meets the threshold for the whole sales window."""
    time_fields = {
        "month_label": "Oct-23",
        "sold_at": datetime(2023, 10, 2),
        "loaded_at": datetime(2023, 10, 2, 1),
    }
    return {
        "sale_id": 1,
        "user_key": user_key,
        "amount": amount,
        **time_fields,
        **changes,
    }


def account(urn: int | str | None, day: date = OCTOBER, **changes) -> dict:
    """Build a loan snapshot row that passes every rule by default."""
    defaults = {
        "account_status": "Open",
        "overdue_days": 0,
        "emi_paid": 12,
        "max_overdue_days": 0,
    }
    return {
        "loan_id": 1,
        "snapshot_date": day,
        "urn": urn and str(urn),
        **defaults,
        **changes,
    }


def bureau_line(applicant_id: str | None, **amounts: str | None) -> dict:
    default_amounts = dict.fromkeys(BUREAU_AMOUNT_COLUMNS, "0")
    return {
        "record_no": 1,
        "file_name": "one.csv",
        "applicant_id": applicant_id,
        **default_amounts,
        **amounts,
    }


def approval(row_no: int, urn: int | str | None, **changes) -> dict:
    limits = {"max_amount_approved": 20_000, "min_amount_approved": 5000}
    return {
        "row_no": row_no,
        "urn": urn and str(urn),
        "branch_code": "0007",
        **limits,
        **changes,
    }


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate tables from low-cardinality values to cover ties, boundary values, nulls and duplicates."""
    generator = _RandomRowGenerator(seed)
    user_keys = range(3030, 3330)
    loan_ids = range(1, 260)
    return {
        "agents": [generator.agent(key) for key in user_keys],
        "agent_sales": generator.with_resends(
            [generator.sale(user_keys) for _ in range(4000)]
        ),
        "loan_snapshots": generator.with_copies(
            [row for key in loan_ids[10:] for row in generator.dumps(key)]
        ),
        "loan_history": [generator.loan(key) for key in loan_ids[:-10]],
        "writeoffs": generator.with_copies(
            [generator.listing(loan_ids) for _ in range(40)]
        ),
        "otr_list": generator.with_copies(
            [generator.listing(loan_ids) for _ in range(14)]
        ),
        "dls_list": generator.with_copies(
            [generator.listing(loan_ids) for _ in range(14)]
        ),
        "bureau_extract": [
            generator.bureau_line(record_no) for record_no in range(700)
        ],
        "candidates": [generator.candidate(row_no, user_keys) for row_no in range(250)],
        "approvals": [generator.approval(row_no) for row_no in range(400)],
        "topup_loans": [generator.topup(key) for key in loan_ids],
        "offer_history": generator.with_copies([generator.offer() for _ in range(900)]),
    }


class _RandomRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, *values):
        """Return a random choice from ``values``, or None with 5% probability."""
        return None if self.random.random() < 0.05 else self.random.choice(values)

    def usually(self, value, *alternatives):
        return (
            value
            if self.random.random() < 0.8
            else self.random.choice([None, *alternatives])
        )

    def day(self) -> date | None:
        boundary_dates = (
            date(2022, 12, 31),
            date(2023, 1, 1),
            date(2023, 6, 30),
            OCTOBER,
            date(2023, 11, 1),
        )
        return self.usually(
            date(2022, 11, 1) + timedelta(self.random.randrange(380)), *boundary_dates
        )

    def urn(self) -> str | None:
        urn = str(self.random.randrange(1, 260))
        malformed = (f" {urn}", f"{urn} ", f"{urn}.0", f"0{urn}", f"{urn}\n")
        return self.usually(urn, "7", "7", *malformed, "", "nan", "0")

    def mobile(self) -> str | None:
        number = f"{self.random.randrange(1, 300):010d}"
        malformed = (f"{number} ", f"{number}.0", f"{number}\n")
        return self.usually(number, "0000000000", *malformed, "", "nan", "१" * 10)

    def branch(self) -> str | None:
        return self.usually(self.random.choice(["0007", "0010"]), "7", "0007 ", "", "Ω")

    def amount(self) -> str | None:
        return self.one(
            "0",
            "-5000",
            "0.01",
            "12500",
            "25000",
            "25000",
            "24999.99",
            "50000",
            "20000.50",
        )

    def with_copies(self, rows: Rows) -> Rows:
        return self.random.sample(
            rows + rows[::7] + rows[:1] * 20, len(rows) + len(rows[::7]) + 20
        )

    def with_resends(self, sales: Rows) -> Rows:
        late_duplicates = [
            {**row, "loaded_at": row["loaded_at"] + timedelta(days=40)}
            for row in sales[::9]
        ]
        return self.with_copies(sales + late_duplicates)

    def agent(self, user_key: int) -> dict:
        tenure_dates = (OCTOBER - timedelta(days) for days in (-1, 0, 91, 92, 182, 183))
        boundary_dates = [date(2021, 3, 31), date(2021, 4, 1), *tenure_dates]
        approved_on = self.usually(
            date(2022, 6, 1) + timedelta(self.random.randrange(400)), *boundary_dates
        )
        return {
            "user_key": user_key,
            "branch_name": self.one("Mill Road", 'Élan, "East"', " ", ""),
            "branch_code": self.branch(),
            "user_mob": self.mobile(),
            "approved_on": approved_on
            and datetime(
                approved_on.year,
                approved_on.month,
                approved_on.day,
                23,
                59,
                59,
                999_999,
            ),
            "urn": self.urn(),
        }

    def sale(self, sellers: range) -> dict:
        sold_at = datetime(2023, 11, 7, 2, 30) - timedelta(
            days=10 * int(self.random.expovariate(1 / 12))
        )
        label = Period(sold_at.date()).month_label
        return {
            "sale_id": self.random.randrange(500),
            "user_key": self.usually(
                self.random.choice(sellers), 3037, 3037, 3037, 9999
            ),
            "month_label": self.usually(
                label,
                label.upper(),
                label.swapcase(),
                f"{label} ",
                f"{label}\n",
                "Okt-23",
            ),
            "amount": self.amount(),
            "service": self.one("recharge"),
            "sold_at": self.usually(sold_at, sold_at + timedelta(microseconds=1)),
            "loaded_at": sold_at
            + timedelta(days=self.random.choice([0, 0, 0, 20, 70])),
        }

    def dumps(self, loan_id: int) -> Rows:
        urn = self.urn()
        branch = self.branch()
        is_delinquent = self.random.random() < 0.3
        overdue_days = (-1, 0, 0, 1, 30, 31, 60, 61, 90, 91) if is_delinquent else (0,)
        return [
            {
                "loan_id": loan_id,
                "snapshot_date": day,
                "urn": self.one(urn),
                "branch_code": self.one(branch),
                "account_status": self.usually(
                    "Open", "Closed", "PRE-CLOSED", "Foreclosure", "x\nclose", ""
                ),
                "overdue_days": self.one(*overdue_days),
                "emi_paid": self.usually(12, 5, 6, 9, 11, 40),
                "max_overdue_days": self.one(*overdue_days),
                "outstanding": self.amount(),
            }
            for day in DUMP_DATES
            if self.random.random() < 0.85
        ]

    def loan(self, loan_id: int) -> dict:
        dates = {"disbursed_date": self.day(), "closed_date": self.day()}
        terms = {
            "sanctioned_amount": self.amount(),
            "account_closed": self.one(0, 1, 1, 2),
        }
        return {
            "loan_id": loan_id,
            "urn": self.urn(),
            "branch_code": self.branch(),
            **dates,
            **terms,
        }

    def listing(self, loan_ids: range) -> dict:
        entry = {
            "urn": self.urn(),
            "loan_id": self.one(*loan_ids),
            "listed_on": self.day(),
        }
        return {**entry, "amount": self.amount(), "written_back_status": self.one(0, 1)}

    def bureau_line(self, record_no: int) -> dict:
        edge_cases = (
            "0.99",
            "0.60",
            "-1",
            "-0.99",
            "5000.99",
            "5001",
            " 12 ",
            "007",
            "n/a",
            " NULL ",
            "",
            "0.00",
        )
        malformed = (
            "1,250",
            "1e3",
            "1.",
            ".5",
            "1.234",
            "+1",
            "1\n",
            "\t1",
            "1" * 13,
            "१",
        )
        amounts = {
            name: self.usually("0", *edge_cases, self.random.choice(malformed))
            for name in BUREAU_AMOUNT_COLUMNS
        }
        return {
            "record_no": record_no,
            "file_name": f"part_{self.random.randrange(5)}.csv",
            "applicant_id": self.mobile(),
            **amounts,
            "remarks": self.one(
                'a|b "c"',
                "two\nlines",
                "back\\",
                '\\"',
                "\r\n",
                "#",
                "REFERENCE_NO|x",
                "日本",
            ),
        }

    def candidate(self, row_no: int, user_keys: range) -> dict:
        keys = {
            "user_key": self.one(*user_keys),
            "urn": self.urn(),
            "mobile_number": self.mobile(),
        }
        return {"row_no": row_no, **keys, "branch_code": self.branch()}

    def approval(self, row_no: int) -> dict:
        max_amount = self.usually(
            self.amount(), "20001.50", "-0.50", "-1.50", "14999.50"
        )
        limits = {
            "max_amount_approved": max_amount,
            "min_amount_approved": self.one("5000", "25000", "0"),
        }
        return {
            "row_no": row_no,
            "urn": self.urn(),
            "branch_code": self.branch(),
            **limits,
        }

    def topup(self, loan_id: int) -> dict:
        sanctioned = Decimal(self.random.randrange(2_000_000, 5_500_000, 2)) / 100
        return {
            "loan_id": loan_id,
            "mobile_number": self.mobile(),
            "risk_grade": self.one(
                "Low Risk", "Medium Risk", "High Risk", "low risk", "High Risk "
            ),
            "sanctioned_amount": self.usually(
                sanctioned, "0", "25000", "50000", "9" * 15, "-" + "9" * 13
            ),
            "maturity_date": self.day(),
        }

    def offer(self) -> dict:
        row = self.approval(0)
        start = self.day()
        default_end = start and start + timedelta(
            self.random.choice([-3, 0, 1, 30, 63, 64, 200])
        )
        end = self.usually(default_end, OCTOBER)
        return {
            **row,
            "id": self.one(
                f"{row['urn']}_{row['branch_code']}_{self.random.choice(['202310', '202311'])}"
            ),
            "product": self.one("pay_later", "top_up"),
            "start_date": start,
            "end_date": end,
            "time_stamp": self.random.choice(
                [f"2023-{month:02d}-02 09:30:00" for month in range(6, 13)]
            ),
        }
