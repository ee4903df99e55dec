"""Folder utilities for Hadoop-compatible file systems, and scratch storage shared by executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

# Marker file that Spark creates in an output folder after a write is committed.
COMMIT_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """A path containing a Parquet table or subfolders. ``folder / name`` returns a child path."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Write a DataFrame as Parquet, overwriting existing output."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_by)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table. Passing a schema avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back, so the result survives executor loss."""
        self.write(rows)
        return self.read(rows.schema)

    def replace_dates(
        self, rows: DataFrame, partition_column: str, dates: Iterable[date]
    ) -> DataFrame:
        """Overwrite the given date partitions and return the full table.

        ``rows`` must contain only those dates. The partition for a date with no rows is emptied.
        """
        observation = Observation()
        writer = rows.observe(
            observation, collect_set(partition_column).alias("dates")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite", partitionBy=partition_column
        )
        for partition_date in set(dates) - set(observation.get["dates"]):
            (self / f"{partition_column}={partition_date}").write(
                rows.drop(partition_column).limit(0)
            )
        return self.read(rows.schema).select(*rows.columns)

    def exists(self) -> bool:
        return self._file_system.exists(self._location(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        matches = self._file_system.globStatus(self._location((self / pattern).path))
        return sorted(match.getPath().toString() for match in matches or ())

    def first_file(self) -> str | None:
        """Return the name of the first data file found at or under this path, for format detection."""
        files = self._file_system.listFiles(self._location(self.path), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def move_to(self, target: Folder) -> None:
        """Move this path with a single rename. The target must not exist."""
        destination = self._location(target.path)
        self._file_system.mkdirs(destination.getParent())
        if target.exists() or not self._file_system.rename(
            self._location(self.path), destination
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(self._location(temp_file.path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        text_file = self / name
        if not text_file.exists():
            return None
        stream = self._file_system.open(self._location(text_file.path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _file_system(self):
        return self._location(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _location(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The working space that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one; it is given a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lendgate-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a uniquely named folder in the shared scratch directory."""
    return get_checkpoint_folder(spark) / f"lendgate-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder for ``out_dir``, or a new scratch folder if it is None."""
    return new_scratch_folder(spark) if out_dir is None else Folder(spark, str(out_dir))


def materialize(rows: DataFrame) -> DataFrame:
    """Save a DataFrame to scratch storage to avoid recomputation and truncate its lineage."""
    return new_scratch_folder(rows.sparkSession).save(rows)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new folder for intermediate tables and delete it on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._location(folder.path), True)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of a DataFrame for repeated reads and delete it on exit."""
    with scratch_folder(rows.sparkSession) as folder:
        yield folder.save(rows)
