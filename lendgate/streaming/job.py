"""Base class for streaming jobs: file source, checkpointing and idempotent replay handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lendgate.errors import RunConflictError
from lendgate.sources.folders import resolve_output_folder
from lendgate.sources.schemas import SCHEMAS, to_ddl
from lendgate.sources.stored import BatchTable, KeyedTable

SETTINGS_FILE = "settings.txt"


def batch_name(batch_id: int) -> str:
    """Return the zero-padded name under which tables record a micro-batch."""
    return f"{batch_id:09d}"


class StreamJob(ABC):
    """Monitors an input directory and applies each micro-batch to a stored table exactly once.

    After a restart, Spark may replay the last micro-batch with the same batch id. Tables record
    batches by that id, and ``apply`` writes ``table`` last. A batch committed to ``table`` is
    therefore complete and is skipped; any other batch is reapplied to the same prior state.

    Attributes:
        source: Name of the input table that defines the files' schema.
        output_mode: ``update`` if ``prepare`` aggregates, so that a batch contains the changed keys.
        settings: The parameters that the stored state depends on. They can't change on a restart.
    """

    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    table: BatchTable | KeyedTable

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        out_dir: str | None = None,
        settings: object = None,
    ):
        self.spark = spark
        self.settings = settings
        self.inbox = inbox
        self.out = resolve_output_folder(spark, out_dir)

    def open(self, reader: DataStreamReader) -> DataFrame:
        """Return a streaming DataFrame over the files in ``inbox`` and its subdirectories."""
        return reader.schema(to_ddl(SCHEMAS[self.source])).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Apply one micro-batch of prepared rows to the stored tables.

        If ``prepare`` aggregates, the batch must be fully evaluated for Spark's state to advance.
        Materialize it before joining, since Spark skips a join when the other side is empty.
        """

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint.

        Args:
            interval: Trigger interval, such as ``5 minutes``. If omitted, the query stops after
                processing all available files.
            max_files: Maximum number of files per micro-batch, oldest first. If the job requires
                ordered input, the file modification times must follow that order.

        Raises:
            RunConflictError: The output folder was written with different settings.
        """
        saved_settings = self.out.read_note(SETTINGS_FILE)
        if saved_settings not in (None, repr(self.settings)):
            raise RunConflictError(
                f"{self.out.path} was built up with other settings: {saved_settings}"
            )
        reader_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        stream = self.prepare(
            self.open(self.spark.readStream.options(**reader_options))
        )
        if saved_settings is None:
            self.out.write_note(SETTINGS_FILE, repr(self.settings))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.out / "checkpoint").path)
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(batch_id)
        if self.table.holds(batch):
            # Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").save(mode="overwrite")
        else:
            self.apply(batch_df, batch)
