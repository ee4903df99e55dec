"""Load a job's input tables from files, databases or DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendgate.errors import InputError
from lendgate.sources.database import DatabaseTable
from lendgate.sources.delimited import BUREAU_DIALECT, DEFAULT_DIALECT, read_delimited
from lendgate.sources.folders import Folder
from lendgate.sources.schemas import (
    REQUIRED_COLUMNS,
    SCHEMAS,
    available_columns,
    conform_to_schema,
    to_ddl,
)

DIALECTS = {"bureau_extract": BUREAU_DIALECT}

Source = str | DatabaseTable | DataFrame


class Tables:
    """Input tables, accessed by name and conformed to their declared schemas.

    By default ``tables["agents"]`` reads the Parquet table ``<root>/agents.parquet``. A keyword
    argument overrides a table's source with a Parquet path, a path to delimited files with
    headers, a ``DatabaseTable`` or a DataFrame::

        Tables(spark, "/lake", agents=DatabaseTable(master, "agents"), bureau_extract="/inbox/nov")

    Required columns are validated on load. Otherwise a missing column would be read as nulls,
    letting every applicant pass an exclusion list or bureau check.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **sources: Source):
        if unknown_tables := sorted(set(sources) - set(SCHEMAS)):
            raise InputError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._root = root
        self._sources = sources
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Tables:
        """Return ``data`` if it is already a ``Tables`` instance, otherwise use it as the root path."""
        return data if isinstance(data, Tables) else cls(spark, str(data))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def with_sources(self, **sources: Source | None) -> Tables:
        """Return these tables with the given source overrides. None values are ignored."""
        overrides = {
            name: source for name, source in sources.items() if source is not None
        }
        return (
            Tables(self.spark, self._root, **{**self._sources, **overrides})
            if overrides
            else self
        )

    def location(self, name: str) -> str | None:
        """Return a table's source location for run metadata, or None if no source is configured."""
        source = self._sources.get(name)
        if source is None:
            return self._root and self._default_folder(name).path
        return "a DataFrame" if isinstance(source, DataFrame) else str(source)

    def _open(self, name: str) -> DataFrame:
        match source := self._sources.get(name):
            case None:
                folder = self._default_folder(name)
                columns = available_columns(folder.read().columns, name, folder.path)
                return folder.read(
                    to_ddl({column: SCHEMAS[name][column] for column in columns})
                )
            case DataFrame():
                df = source
            case DatabaseTable():
                df = source.read(self.spark)
            case _:
                df = self._read_files(name, str(source))
        if name in DIALECTS:
            df = df.withColumnsRenamed(dict(DIALECTS[name].headers))
        return conform_to_schema(df, name)

    def _read_files(self, name: str, path: str) -> DataFrame:
        folder = Folder(self.spark, path)
        if not folder.exists():
            raise InputError(f"{path}, given for {name}, does not exist")
        if path.rstrip("/").endswith(".parquet") or str(folder.first_file()).endswith(
            ".parquet"
        ):
            return folder.read()
        required = REQUIRED_COLUMNS[name]
        optional = [column for column in SCHEMAS[name] if column not in required]
        return read_delimited(
            self.spark, path, DIALECTS.get(name, DEFAULT_DIALECT), required, optional
        )

    def _default_folder(self, name: str) -> Folder:
        if self._root is None:
            raise InputError(f"no source was given for {name}")
        return Folder(self.spark, self._root) / f"{name}.parquet"


# Job input: a root folder of Parquet tables, or a Tables instance with per-table sources.
Data = str | Tables
