"""JDBC reads and writes using caller-supplied connection settings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendgate.operators.joins import union_by_name

DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# Query placeholders for the zero-based partition index and the number of partitions.
PART, PARTS = "{part}", "{parts}"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. They are passed to Spark and never printed or persisted.

    Attributes:
        url: JDBC URL.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        max_connections: Maximum number of concurrent read or write tasks.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def table(
        self,
        spark: SparkSession,
        name: str,
        split_on: str | None = None,
        uneven: bool = False,
    ) -> DataFrame:
        """Read a table, with predicate pushdown and column pruning.

        Args:
            split_on: Numeric or date column used to range-partition the read across connections.
                If omitted, a single task reads the table, which is only suitable for small tables.
            uneven: Whether ``split_on`` is a skewed numeric column, such as an amount. If so, value
                counts are queried first to build partitions with roughly equal row counts.
        """
        options = self._options(name)
        if split_on is not None and uneven:
            predicates = self._equal_ranges(spark, name, split_on)
            return spark.read.jdbc(
                self.url, name, predicates=predicates, properties=options
            )
        if split_on is not None:
            options |= self._split_options(spark, name, split_on)
        return spark.read.format("jdbc").options(**options).load()

    def query(
        self, spark: SparkSession, sql: str, split_on: str | None = None
    ) -> DataFrame:
        """Read the result of a query written in the database's SQL dialect.

        With ``split_on``, every connection runs the query and keeps one range of the result, so use
        it only for filter queries. An aggregate query should partition on its grouping key, as in
        ``WHERE MOD(customer_no, {parts}) = {part}``, so that no row is aggregated twice.
        """
        if PART not in sql:
            return self.table(spark, f"({sql}) query_result", split_on)
        sql_template = sql.replace(PARTS, str(self.max_connections))
        return union_by_name(
            self.query(spark, sql_template.replace(PART, str(n)))
            for n in range(self.max_connections)
        )

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to a table, creating it if it does not exist.

        Each task commits independently, so a failed job can leave a partial write, and a task lost
        just after committing inserts duplicate rows when retried.
        """
        df.write.format("jdbc").options(**self._options(name)).save(mode="append")

    def _options(self, table: str) -> dict[str, str]:
        return {
            **DEFAULT_OPTIONS,
            **self.options,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.max_connections),
        }

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        return dialect.quoteIdentifier(column)

    def _equal_ranges(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Build range predicates that split the table into partitions of roughly equal size.

        Values are rounded to three significant digits to bound the histogram collected to the driver.
        """
        quoted_column = self._quoted(spark, column)
        counts_sql = f"SELECT {quoted_column}, COUNT(*) AS copies FROM {table} GROUP BY {quoted_column}"
        counts_df = self.query(spark, counts_sql).toDF("amount", "copies")
        rounded_amount = expr(
            "try_cast(format_string('%.2e', double(amount)) AS double) AS amount"
        )
        histogram = (
            counts_df.groupBy(rounded_amount).sum("copies").orderBy("amount").collect()
        )
        total_rows = sum(count for _, count in histogram)
        cumulative_rows = 0
        boundaries = []
        for amount, count in histogram:
            if cumulative_rows and (
                cumulative_rows + count / 2
            ) * self.max_connections >= total_rows * (len(boundaries) + 1):
                boundaries.append(amount)
            cumulative_rows += count
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = (
            f"{quoted_column} >= {low} AND {quoted_column} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{quoted_column} < {boundaries[0]} OR {quoted_column} IS NULL",
            *inner_predicates,
            f"{quoted_column} >= {boundaries[-1]}",
        ]

    def _split_options(
        self, spark: SparkSession, table: str, column: str
    ) -> dict[str, str]:
        quoted_column = self._quoted(spark, column)
        bounds_sql = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
        lower_bound, upper_bound = self.query(spark, bounds_sql).first()
        if lower_bound is None:
            return {}
        if not isinstance(lower_bound, date):
            lower_bound = math.floor(lower_bound)
            upper_bound = math.ceil(upper_bound)
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC input table, described by its source table and column names.

    Attributes:
        columns: Mapping from source to target column name, for columns that need renaming.
        split_on: Source name of the column used to partition the read.
    """

    database: Database = field(repr=False)
    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    split_on: str | None = field(default=None, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table and rename its columns to their target names.

        Numeric and date filters are pushed down. String filters are not, because the database may
        ignore case and trailing spaces, and Spark does not re-evaluate pushed-down filters.
        """
        source_df = self.database.table(spark, self.name, self.split_on)
        column_mapping = {
            source.lower(): target for source, target in self.columns.items()
        }
        conflicting_columns = {
            target.lower() for target in column_mapping.values()
        } - column_mapping.keys()
        pruned_df = source_df.drop(*conflicting_columns)
        renamed_df = pruned_df.toDF(
            *(column_mapping.get(name.lower(), name) for name in pruned_df.columns)
        )
        string_columns = [
            name for name, dtype in renamed_df.dtypes if dtype == "string"
        ]
        return renamed_df.withColumns(
            {name: expr(f"concat(`{name}`, '')") for name in string_columns}
        )
