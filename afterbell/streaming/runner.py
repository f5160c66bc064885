"""Helpers for running file streams over a landing zone and replaying tables through them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from afterbell.execution import new_scratch_path
from afterbell.files import Folder
from afterbell.sources.tables import validate_parquet_schema
from afterbell.store.seen_files import FileTracker, collect_paths
from afterbell.store.warehouse import Warehouse


def checkpoint_name(stream_name: str) -> str:
    """Return a stream's checkpoint location, relative to the warehouse root."""
    return f"_checkpoints/{stream_name}"


@dataclass(frozen=True)
class Landing:
    """A source folder of fully written files, with its batch size and trigger settings.

    Without an ``interval``, a stream processes the available files and stops, which suits scheduled
    runs. With one, such as '30 minutes', it keeps running on a processing-time trigger.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, schema: StructType, warehouse: Warehouse, name: str) -> DataFrame:
        """Return the source for stream ``name``, checking new Parquet files for schema drift."""
        spark = warehouse.spark
        if self.file_format == "parquet":
            tracker = FileTracker(warehouse, f"_checked_files/{name}", self.path)
            if paths := collect_paths(tracker.new()):
                validate_parquet_schema(spark, paths, schema)
                tracker.remember(tracker.new())
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        reader = spark.readStream.schema(schema).options(mode="FAILFAST", **options)
        return reader.load(self.path, self.file_format)

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        warehouse: Warehouse,
        name: str,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
            .outputMode("update")
            .option("checkpointLocation", warehouse.root / checkpoint_name(name))
            .trigger(**trigger)
            .start()
        )


def replay(
    df: DataFrame,
    start_stream: Callable[[Landing], StreamingQuery],
    n_deliveries: int = 3,
) -> None:
    """Backfill a stream from a table by randomly splitting its rows into file deliveries.

    The stream is started after each delivery and stops when it has caught up, as it would under a
    scheduler, so every run but the first resumes from the checkpoint.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    split_df = df.withColumn("delivery", floor(rand(seed=0) * n_deliveries))
    split_df.write.partitionBy("delivery").parquet(folder / "waiting")
    for index, delivery in enumerate(folder.glob("waiting/delivery=*")):
        folder.move(delivery, f"landed/{index}")
        start_stream(Landing(folder / "landed")).awaitTermination()
