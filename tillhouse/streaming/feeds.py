"""Streaming ingestion of a raw table's incoming files."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources import files
from tillhouse.sources.raw import SCHEMAS, raw_path, read_raw
from tillhouse.sources.records import add_record, read_latest_record
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table

# Builds a writer from a stream of raw rows. The caller sets the checkpoint location and trigger.
Consumer = Callable[[DataFrame], DataStreamWriter]

REPLAY_DELIVERIES = 3
_BYTES_PER_STATE_PARTITION = 256 * 1024**2

# State without a watermark outgrows the heap, so it is kept in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Feed:
    """A stream of one raw table's Parquet files. Its checkpoint and output tables share one folder."""

    def __init__(self, spark: SparkSession, raw_table: str, folder: str | None = None):
        self.spark = spark
        self.raw_table = raw_table
        self.folder = folder or create_scratch_folder(spark, "stream")

    def table(self, name: str) -> Table:
        """Return the named output table of this stream."""
        return Table(self.spark, f"{self.folder}/{name}")

    def consume(self, consumer: Consumer, source: str, inbox: str | None) -> None:
        """Process new files in `inbox`, or replay the raw table in `source` if no inbox is given."""
        if inbox:
            self.catch_up(consumer, inbox)
        else:
            self.replay(consumer, source)

    def catch_up(
        self,
        consumer: Consumer,
        inbox: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process all unprocessed files under `inbox`, then stop.

        `state_partitions` defaults to the session's shuffle partitions and cannot change after the first run.
        """
        reader = self._session(state_partitions).readStream.schema(
            SCHEMAS[self.raw_table]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = consumer(reader.option("recursiveFileLookup", True).parquet(inbox))
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()

    def replay(
        self, consumer: Consumer, source: str, num_deliveries: int = REPLAY_DELIVERIES
    ) -> None:
        """Backfill a new stream from a full raw table, exercising checkpoint recovery in the process.

        Rows are hash-partitioned into deliveries regardless of order or export, which simulates the
        worst-case arrival order. The stream is restarted before the last delivery. Rerunning a
        backfill resumes with the pending deliveries.
        """
        spark, inbox = self.spark, f"{self.folder}/inbox"
        manifest = read_latest_record(spark, f"{self.folder}/_dealt") or self._deal(
            source, num_deliveries
        )
        outbox = f"{self.folder}/{manifest['outbox']}"
        pending_deliveries = self._deliveries(outbox)
        source_bytes = files.size_in_bytes(spark, raw_path(source, self.raw_table))
        state_partitions = max(
            spark.sparkContext.defaultParallelism,
            source_bytes // _BYTES_PER_STATE_PARTITION,
        )
        files.make_folder(spark, inbox)
        for deliveries in (pending_deliveries[:-1], pending_deliveries[-1:]):
            for name in deliveries:
                files.move(spark, f"{outbox}/{name}", f"{inbox}/{name}")
            self.catch_up(
                consumer, inbox, manifest["files_per_batch"], state_partitions
            )

    def _deal(self, source: str, num_deliveries: int) -> dict:
        """Hash-partition the raw table into a new outbox, saving its manifest only after the write completes."""
        outbox_name = f"outbox-{uuid.uuid4().hex}"
        # Allow one concurrent writer per delivery plus a spare, so tasks skip sorting by the partition column.
        session = self._session(None)
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", num_deliveries + 1)
        outbox = f"{self.folder}/{outbox_name}"
        raw_df = read_raw(session, source, self.raw_table)
        deliveries_df = raw_df.withColumn(
            "delivery", F.pmod(F.xxhash64(*raw_df.columns), F.lit(num_deliveries))
        )
        deliveries_df.write.partitionBy("delivery").parquet(outbox)
        max_files = max(
            (
                self._count_files(f"{outbox}/{name}")
                for name in self._deliveries(outbox)
            ),
            default=1,
        )
        manifest = {"number": 1, "outbox": outbox_name, "files_per_batch": max_files}
        add_record(self.spark, f"{self.folder}/_dealt", manifest)
        return manifest

    def _deliveries(self, outbox: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, outbox)
            if name.startswith("delivery=")
        ]

    def _count_files(self, folder: str) -> int:
        return sum(
            name.endswith(".parquet") for name in files.list_names(self.spark, folder)
        )

    def _session(self, state_partitions: int | None) -> SparkSession:
        """Create an isolated session so the stream's settings do not leak into the caller's session."""
        settings = {**_STATE_SETTINGS, **self.spark.conf.getAll}
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        session = self.spark.newSession()
        for key, value in settings.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        return session


def upsert_updates(
    aggregates_df: DataFrame, table: Table, key: Sequence[str]
) -> DataStreamWriter:
    """Upsert each micro-batch's updated aggregates into a table. Batch retries are idempotent."""
    table.create_if_absent(aggregates_df.schema)
    return aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, key)
    )
