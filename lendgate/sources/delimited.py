"""Read and write delimited text files with a header row, resolving columns by name.

Spark applies a CSV schema by position and uses one file's header for all files. Column order varies
between input files, so they are grouped by layout and each layout is scanned separately.

A file that cannot be fully parsed is rejected. A record that is truncated, misaligned or merged by
a stray quote may contain a debt that can no longer be attributed to a customer.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendgate.errors import InputError, MalformedFileError
from lendgate.functions.expressions import literal, aliased_columns
from lendgate.operators.joins import union_by_name
from lendgate.sources.folders import Folder, materialize
from lendgate.sources.schemas import to_ddl, require_columns

# RFC 4180 quoting. Whitespace is preserved because it is significant in keys.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disable column pruning: Spark only validates a record's field count when it parses every field.
STRICT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Patterns that extract the failed file from a Spark error and identify malformed-content errors.
FAILED_FILE_PATTERN = re.compile(r"while reading file (\S+)\.\s")
PARSE_ERROR_PATTERN = re.compile("MALFORMED_RECORD_IN_PARSING|TextParsingException")

# Small enough to open in a spreadsheet and for a single task to read back in seconds.
MAX_ROWS_PER_FILE = 1_000_000

# Maps the bureau's headers, in their original spelling, to internal column names.
BUREAU_HEADERS = {
    "REFERENCE_NO": "applicant_id",
    "WOF_Amt_Before_2Years": "writeoff_old",
    "WOF_Amt_InLast_2Years": "writeoff_recent",
    "Overdue_Amt_Non_CLSDLoans": "overdue_amount",
    "Monthly_EMI_AMT_Non_CLSDLoans": "installment",
    "Oustanding_AMT_Non_CLSDLoans": "outstanding",
}


@dataclass(frozen=True)
class Dialect:
    """A source's file format: its separator and a mapping of headers to internal column names."""

    separator: str = ","
    headers: Mapping[str, str] = field(default_factory=dict)

    def working_name(self, header: str) -> str:
        """Return the internal column name for a header, ignoring case and surrounding whitespace."""
        header_map = {
            raw_header.lower(): column for raw_header, column in self.headers.items()
        }
        name = header.strip().lower()
        return header_map.get(name, name)

    def spellings(self, name: str) -> list[str]:
        """Return all accepted headers for a column."""
        return [
            name,
            *(
                raw_header
                for raw_header, column in self.headers.items()
                if column == name
            ),
        ]


DEFAULT_DIALECT = Dialect()
BUREAU_DIALECT = Dialect("|", BUREAU_HEADERS)


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the given columns from all files under a path as strings. Empty strings become null.

    An ``optional`` column is included only if every file has it. The result is materialized in the
    shared scratch directory, so reusing it does not parse the files again.

    Raises:
        MissingColumnsError: A file is missing a required header. Raised before records are parsed.
        MalformedFileError: A file has a stray or unclosed quote or a record with the wrong field
            count. A quote inside an unquoted field is allowed.
    """
    layouts = _group_files_by_layout(spark, path, dialect, landmark=required[0])
    if not layouts:
        raise InputError(f"{path} holds no file with a header")
    for layout, files in layouts.items():
        require_columns(layout.names, required, files[0])
    columns = [
        *required,
        *(name for name in optional if all(name in layout.names for layout in layouts)),
    ]
    layout_dfs = (
        _read_csv_files(spark, layout, files, dialect, columns)
        for layout, files in layouts.items()
    )
    try:
        return materialize(union_by_name(layout_dfs))
    except Py4JJavaError as error:
        if not (
            PARSE_ERROR_PATTERN.search(trace := str(error))
            and (file_match := FAILED_FILE_PATTERN.search(trace))
        ):
            raise
        raise MalformedFileError(
            f"{file_match[1]} has a stray quote or a record of the wrong length"
        ) from error


def stream_delimited(
    reader: DataStreamReader, path: str, dialect: Dialect, headers: Sequence[str]
) -> DataFrame:
    """Stream the files under a path as string columns, renamed to their internal names.

    The stream has a fixed schema, so a file with different headers fails the query instead of being
    misread, as does a malformed record. The parser only misses an unclosed quote in a record's last
    field: pass the added ``source_file`` values to ``require_closed_quotes`` before using a batch.
    """
    reader = reader.schema(to_ddl(dict.fromkeys(headers, "string")))
    reader = reader.options(
        **STRICT_CSV_OPTIONS, sep=dialect.separator, multiLine=True, enforceSchema=False
    )
    stream_df = reader.csv(path, recursiveFileLookup=True).select(
        "*", "_metadata.file_path"
    )
    return stream_df.toDF(*map(dialect.working_name, headers), "source_file")


def require_closed_quotes(
    spark: SparkSession, file_uris: Sequence[str], dialect: Dialect
) -> None:
    """Raise ``MalformedFileError`` if any of the files ends inside a quoted field."""
    if file_uris:
        _inspect_files(
            spark.read.text([_escape_glob_path(uri) for uri in file_uris]),
            dialect,
            is_header="false",
        )


def save_delimited(
    df: DataFrame, folder: Folder, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Write delimited files with headers, overwriting existing output, and read them back."""
    options = {**CSV_OPTIONS, "sep": dialect.separator}
    df.write.options(**options, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
        folder.path, mode="overwrite"
    )
    return (
        folder.spark.read.schema(df.schema)
        .options(**options, multiLine=True)
        .csv(folder.path)
    )


class _FileLayout(NamedTuple):
    names: tuple[str, ...]
    multi_line: bool


def _group_files_by_layout(
    spark: SparkSession, path: str, dialect: Dialect, landmark: str
) -> dict[_FileLayout, list[str]]:
    """Group the files under a path by their columns and whether they have multiline records.

    Only lines containing an accepted header for the ``landmark`` column are header candidates.
    """
    header_pattern = literal(
        "(?i)" + "|".join(map(re.escape, dialect.spellings(landmark)))
    )
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    layouts = defaultdict(list)
    for file, header, multi_line in _inspect_files(
        lines_df, dialect, is_header=f"value RLIKE {header_pattern}"
    ):
        headers = next(csv.reader([header or ""], delimiter=dialect.separator))
        names = tuple(map(dialect.working_name, headers))
        require_columns(names, [landmark], file)
        layouts[_FileLayout(names, multi_line)].append(file)
    return layouts


def _inspect_files(
    lines_df: DataFrame, dialect: Dialect, is_header: str
) -> list[tuple[str, str | None, bool]]:
    """Check for unclosed quotes and return ``(file, header, multi_line)`` for each file.

    ``header`` is the first line if it satisfies the SQL predicate ``is_header``, otherwise None.

    Escaped (doubled) quotes are ignored. Any other quote in the middle or at the end of a field
    resets the quote state to closed, while one at the start of a field toggles it. A file therefore
    ends inside a quoted field if an odd number of toggles follow the last reset. Only headers and
    lines that toggle the quote state are shuffled individually, and one row per file is collected.
    """
    closed_prefix_pattern = literal(rf'(?s)^.*[^\Q{dialect.separator}\E]"')
    line_info_df = lines_df.select(
        *aliased_columns(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            position="monotonically_increasing_id()",
            header=f"if({is_header}, value, NULL)",
            quoted="""if(contains(value, '"'), replace(value, '""'), '')""",
            rest=f"regexp_replace(quoted, {closed_prefix_pattern}, '')",
            closes="rest != quoted",
            toggles="""(octet_length(rest) - octet_length(replace(rest, '"'))) % 2 = 1""",
        )
    )
    last_closing_position = (
        "max(if(closing IS NULL, NULL, (block, closing))) OVER (PARTITION BY file)"
    )
    file_summaries = (
        line_info_df.groupBy(
            "file",
            "block",
            "header",
            *aliased_columns(toggling="if(toggles, position, NULL)"),
        )
        .agg(
            *aliased_columns(
                position="min(position)", closing="max(if(closes, position, NULL))"
            )
        )
        .select(
            "*",
            *aliased_columns(
                is_settled=f"coalesce((block, toggling) < {last_closing_position}, false)"
            ),
        )
        .groupBy("file")
        .agg(
            *aliased_columns(
                header="min_by(header, (block, position))",
                multi_line="count(toggling) > 0",
                left_open="count(toggling) FILTER (WHERE NOT is_settled) % 2 = 1",
            )
        )
        .collect()
    )
    if malformed_files := [row.file for row in file_summaries if row.left_open]:
        raise MalformedFileError(
            f"{min(malformed_files)} has a quote that is never closed"
        )
    return sorted(row[:3] for row in file_summaries)


def _read_csv_files(
    spark: SparkSession,
    layout: _FileLayout,
    files: Sequence[str],
    dialect: Dialect,
    columns: Sequence[str],
) -> DataFrame:
    names = layout.names
    if duplicate_columns := [name for name in columns if names.count(name) > 1]:
        raise InputError(
            f"{files[0]} repeats the columns: {', '.join(duplicate_columns)}"
        )

    reader = spark.read.schema(
        ", ".join(f"field_{index} string" for index in range(len(names)))
    )
    reader = reader.options(
        **STRICT_CSV_OPTIONS, sep=dialect.separator, multiLine=layout.multi_line
    )
    fields = {name: f"field_{names.index(name)}" for name in columns}
    return reader.csv([_escape_glob_path(uri) for uri in files]).select(
        *aliased_columns(**fields)
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(uri))
