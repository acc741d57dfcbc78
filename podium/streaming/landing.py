"""Read landing folders as streams and populate them from archived tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from podium.session import scratch_location, temporary_stages
from podium.sources.tables import glob_paths


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream.

    Without an `interval`, such as '1 minute', the stream processes all available files and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(
        self,
        spark: SparkSession,
        landing: str,
        schema: str,
        file_format: str = "parquet",
    ) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.load(landing, file_format, schema, **options)

    def run(
        self,
        stream: DataFrame,
        checkpoint: str,
        batch_handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> None:
        """Run the stream, calling `batch_handler` with each micro-batch and its 1-based number.

        On restart, an unfinished batch is replayed with the same number.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(stream.sparkSession):
                batch_handler(batch_df, batch_id + 1)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        (
            stream.writeStream.foreachBatch(handle_batch)
            .trigger(**trigger)
            .start(outputMode=output_mode, checkpointLocation=checkpoint)
            .awaitTermination()
        )


def replay(archive: DataFrame, num_batches: int = 3) -> tuple[str, int]:
    """Write an archived table to a scratch landing folder to backfill a stream.

    Returns the folder and the number of files per batch that yields about `num_batches` batches.
    """
    landing = scratch_location(archive.sparkSession, "landing")
    archive.write.option(
        "maxRecordsPerFile", math.ceil(archive.count() / num_batches)
    ).parquet(landing)
    files = glob_paths(archive.sparkSession, f"{landing}/*.parquet")
    return landing, max(1, len(files) // num_batches)


def replay_table(
    spark: SparkSession, location: str, num_batches: int = 3
) -> tuple[str, int]:
    """Replay a Parquet table as in `replay`, using it in place if it has a file for every batch."""
    files = glob_paths(spark, f"{location}/*.parquet")
    if len(files) < num_batches:
        return replay(spark.read.parquet(location), num_batches)
    return location, len(files) // num_batches
