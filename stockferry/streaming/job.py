"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockferry.runtime import Workspace
from stockferry.sources.folders import NO_MAX_FILE_AGE_OPTIONS
from stockferry.sources.tables import FileTable


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .options(**NO_MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .parquet(path)
    )


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch's writes."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `job_dir`. Reuse the directory to resume the job.

    Spark replays the last micro-batch after a failure, so `handle` must be idempotent, even when the previous attempt
    only partially completed.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, job_dir: str):
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.job_dir = job_dir.rstrip("/")

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, polling at `trigger_interval` (e.g. '1 minute'). By default, stop after available files."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.job_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle_and_tidy_up)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _handle_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark):
            self.handle(batch_df, batch_id)

    def _table(self, name: str, schema: StructType) -> FileTable:
        return FileTable(self.spark, f"{self.job_dir}/{name}", schema)
