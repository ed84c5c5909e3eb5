"""Continuous game-log chain: land -> raw -> enriched -> curated, one micro-batch at a time.

A file stream picks up landed record files (fixed schema, no inference). Each
micro-batch runs the same DataFrame steps as the batch pipeline:

1. ingest: keep log files not registered by an earlier batch, from their earliest
   landing, and parse the records;
2. enrich against the static IP ranges and dayparts (a stream-static join with no
   state) and store the result, which the merge reads several times;
3. insert-only merge into the curated table, whose committed rows are the merge state.

Exactly-once without deletes: a batch writes into `<table>/batch_id=N/attempt=A/`
and records `(N, A)` in `commits/` last. Readers only see committed attempts; a
replayed batch whose commit exists is skipped, and an attempt that crashed before
its commit is never read. There is no watermark: late records are merged when they
arrive, as the merge key has no time bound.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans import gamelog
from tallyhouse.sources.tables import try_read

# Columns of a landed record file: file lineage plus the raw JSON text.
LANDED_RECORD_SCHEMA = T.StructType([
    T.StructField("log_file_name", T.StringType()),
    T.StructField("log_file_row_id", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("raw_log", T.StringType()),
])

FIVE_MINUTES = {"processingTime": "5 minutes"}
ON_DEMAND = {"availableNow": True}


class LogStream:
    """Stored layers and the streaming query that feeds them; only the raw one if no locations are given."""

    def __init__(self, spark: SparkSession, root: str, ip_locations: DataFrame | None = None, daypart_hours: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ip_locations = ip_locations
        self.daypart_hours = daypart_hours
        self.raw_path = f"{self.root}/raw_logs"
        self.registry_path = f"{self.root}/loaded_files"
        self.enriched_path = f"{self.root}/enhanced_logs"
        self.curated_path = f"{self.root}/curated_events"
        self.commits_path = f"{self.root}/commits"
        self.checkpoint = f"{self.root}/_checkpoint"

    # ------------------------------------------------------------ committed views

    def _commits(self) -> DataFrame | None:
        return try_read(self.spark, self.commits_path)

    def last_batch(self) -> int:
        """The newest committed batch, -1 if there is none."""
        commits = self._commits()
        return -1 if commits is None else commits.agg(F.max("batch_id")).first()[0]

    def added(self, after_batch: int, up_to_batch: int) -> DataFrame:
        """Raw rows of the committed batches after one batch, up to and including another."""
        return self._committed(self.raw_path, up_to_batch + 1, after_batch)

    def _committed(self, path: str, before_batch: int | None = None, after_batch: int = -1,
                   dates: list | None = None) -> DataFrame | None:
        data, commits = try_read(self.spark, path), self._commits()
        if data is None or commits is None:
            return None
        data = data.where(F.col("batch_id") > after_batch)
        if dates is not None:
            data = data.where(F.col("event_date").isin(dates))
        if before_batch is not None:
            data, commits = data.where(F.col("batch_id") < before_batch), commits.where(F.col("batch_id") < before_batch)
        return data.join(commits.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi") \
            .drop("batch_id", "attempt", "event_date")

    def raw(self) -> DataFrame | None:
        return self._committed(self.raw_path)

    def curated(self) -> DataFrame | None:
        return self._committed(self.curated_path)

    # ------------------------------------------------------------ one micro-batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        commits = self._commits()
        if commits is not None and not commits.where(F.col("batch_id") == batch_id).isEmpty():
            return  # a replay of a batch that already committed
        attempt = "a" + uuid.uuid4().hex[:12]  # never all digits, so it reads back as text

        def out(path: str) -> str:
            return f"{path}/batch_id={batch_id}/attempt={attempt}"

        registered = self._committed(self.registry_path, before_batch=batch_id)
        raw = gamelog.ingest_game_logs(batch, registered)
        raw.write.parquet(out(self.raw_path))
        raw_written = self.spark.read.parquet(out(self.raw_path))
        gamelog.loaded_file_entries(raw_written).write.parquet(out(self.registry_path))

        if self.ip_locations is not None:
            gamelog.enrich_game_logs(raw_written, self.ip_locations, self.daypart_hours).write.parquet(out(self.enriched_path))
            self._curate(self.spark.read.parquet(out(self.enriched_path)), batch_id, out(self.curated_path))

        self.spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string") \
            .write.mode("append").parquet(self.commits_path)

    def _curate(self, enriched: DataFrame, batch_id: int, path: str) -> None:
        """Merge a batch into the curated table, of which only the batch's own dates are read."""
        days = [row[0] for row in enriched.select(F.col("game_event_utc").cast("date")).distinct().collect()]
        target = self._committed(self.curated_path, before_batch=batch_id, dates=days)
        if target is None:
            target = enriched.select(*gamelog.CURATED_COLUMNS).where(F.lit(False))
        new = gamelog.curate_inserts(target, enriched).withColumn("event_date", F.col("game_event_utc").cast("date"))
        new.repartition("event_date", F.hour("game_event_utc")).write.partitionBy("event_date").parquet(path)

    # ------------------------------------------------------------ the streaming query

    def start(self, landing_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Start the chain on `landing_dir`; restarting on the same root resumes from the checkpoint."""
        reader = self.spark.readStream.schema(LANDED_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing_dir)
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**(trigger or FIVE_MINUTES))
                .start())

    def run_once(self, landing_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything landed so far (on demand), then stop."""
        query = self.start(landing_dir, trigger=ON_DEMAND, max_files_per_trigger=max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
