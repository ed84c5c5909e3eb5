"""Game-log pipeline: landed JSON records to raw, enriched and curated event tables.

Layers
- raw: one typed row per landed record, with file lineage; a file that lands twice is
  taken once (its earliest landing).
- enriched: raw rows geolocated by IP range, with local wall time, weekday and part of
  day. Rows without a usable address, range, zone or time drop out.
- curated: an insert-only merge of enriched rows keyed on (gamer, UTC time, event).

Every step is a DataFrame function; `LogPipeline` adds the stored tables and the load
registry. Reports (session lengths, heat grid, event lists, tallies) read the layers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.ip import ipv4_to_long
from tallyhouse.functions.timefmt import compact_wall_time, local_wall_time, minute_boundaries, parse_wall_time
from tallyhouse.operators.existence import broadcast_if_small
from tallyhouse.operators.merge import delete_where, first_per_key, merge_insert, merge_update
from tallyhouse.operators.ordered import with_next
from tallyhouse.operators.range_join import range_join
from tallyhouse.session import even_reads, new_work_dir, read_table, shared_root, table_path
from tallyhouse.sources.tables import append_table, snapshot_table, try_read, write_table

# Keys of one JSON log record, old and new shapes together; all read as text.
LOG_RECORD_SCHEMA = T.StructType([
    T.StructField("datetime_iso8601", T.StringType()),
    T.StructField("user_event", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("agent", T.StringType()),
])

RAW_COLUMNS = ["log_file_name", "log_file_row_id", "landed_at", "datetime_iso8601", "user_event",
               "user_login", "ip_address", "agent"]
LINEAGE = ["log_file_name", "log_file_row_id"]
CURATED_COLUMNS = ["ip_address", "gamer_name", "game_event_name", "game_event_utc", "city", "region",
                   "country", "gamer_ltz_name", "game_event_ltz", "dow_name", "tod_name"]
ENRICHED_COLUMNS = LINEAGE + CURATED_COLUMNS
PLACE_COLUMNS = ["city", "region", "country", "gamer_ltz_name", "game_event_ltz", "dow_name", "tod_name"]
MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]

# Upper bounds, in session-length minutes, of the heat-grid bands, with their labels.
SESSION_BANDS = [(10, "< 10 mins"), (20, "10 to 19 mins"), (30, "20 to 29 mins"), (40, "30 to 39 mins")]
LONGEST_BAND = "> 40 mins"

# Gamers with more events than this are not ordered in one task.
BUSY_GAMER = 100_000


# ---------------------------------------------------------------- raw layer

def first_landings(records: DataFrame) -> DataFrame:
    """Rows of each log file's earliest landing; later landings of a name are dropped."""
    landed = records.where(F.col("log_file_name").isNotNull() & F.col("landed_at").isNotNull())
    # Few files land again; against a list of these the records are filtered where they are read.
    again = landed.groupBy("log_file_name").agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")) \
        .where(F.col("_first") < F.col("_last")).select(F.col("log_file_name").alias("_name"), "_first")
    return landed.join(broadcast_if_small(again), (F.col("log_file_name") == F.col("_name")) & (F.col("landed_at") > F.col("_first")), "left_anti")


def parse_log_records(records: DataFrame) -> DataFrame:
    """Typed columns from the JSON text of each record, keys matched in exact case.

    Text that is not a JSON object gives NULL in every parsed column; a time that is
    missing or not ISO-like gives a NULL time.
    """
    # Read as the only element of an array, a record with more text after it is not valid.
    listed = F.from_json(F.concat(F.lit("["), "raw_log", F.lit("]")), T.ArrayType(LOG_RECORD_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Parsed in a step of its own: written into each column below, the text would be parsed once per use.
    parsed = records.select("log_file_name", "log_file_row_id", "landed_at", listed.alias("_listed"))
    rec = F.when(F.size("_listed") == 1, F.get("_listed", F.lit(0)))
    return parsed.select(
        "log_file_name", "log_file_row_id", "landed_at",
        parse_wall_time(rec["datetime_iso8601"]).alias("datetime_iso8601"),
        rec["user_event"].alias("user_event"),
        rec["user_login"].alias("user_login"),
        rec["ip_address"].alias("ip_address"),
        rec["agent"].alias("agent"),
    )


def ingest_game_logs(records: DataFrame, loaded_files: DataFrame | None = None) -> DataFrame:
    """Raw log rows of files not loaded before, each file from its earliest landing."""
    fresh = first_landings(records)
    if loaded_files is not None:
        known = records.select("log_file_name").distinct().join(loaded_files.select("log_file_name"), "log_file_name", "left_semi")
        fresh = fresh.join(broadcast_if_small(known), "log_file_name", "left_anti")
    return parse_log_records(fresh)


def loaded_file_entries(raw: DataFrame, loaded_at: F.Column | None = None) -> DataFrame:
    """Registry rows for a load: one per file with its landing and row count."""
    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    return raw.groupBy("log_file_name", "landed_at").agg(F.count(F.lit(1)).alias("row_count")) \
        .withColumn("loaded_at", stamp)


# ---------------------------------------------------------------- enriched layer

def enrich_game_logs(raw: DataFrame, ip_locations: DataFrame, daypart_hours: DataFrame) -> DataFrame:
    """Geolocate rows by IP range and add local time, weekday and part of day."""
    # As rows of a one-element list, time and address are worked out once; a filter on plain columns would repeat
    # their parsing, and that of the records, for each of its terms.
    checked = F.array(F.struct(F.col("datetime_iso8601").alias("_utc"), ipv4_to_long(F.col("ip_address")).alias("_ip")))
    usable = raw.select(*LINEAGE, "ip_address", "user_login", "user_event", F.inline(checked)).where(F.col("_utc").isNotNull())
    ranges = ip_locations.where(F.col("timezone").isNotNull()).select(
        F.col("start_ip_int").alias("_start"), F.col("end_ip_int").alias("_end"),
        F.col("city"), F.col("region"), F.col("country"), F.col("timezone"))
    located = range_join(usable.where(F.col("_ip").isNotNull()), "_ip", ranges, "_start", "_end")
    local = local_wall_time(F.col("_utc"), F.col("timezone"))
    shaped = located.select(
        "log_file_name", "log_file_row_id", "ip_address",
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("_utc").alias("game_event_utc"),
        "city", "region", "country",
        F.col("timezone").alias("gamer_ltz_name"),
        local.alias("game_event_ltz"),
    ).withColumn("dow_name", F.date_format("game_event_ltz", "EEE")) \
     .withColumn("_hour", F.hour("game_event_ltz"))
    parts = daypart_hours.select(F.col("hour").alias("_hour"), F.col("daypart").alias("tod_name"))
    return shaped.join(parts, "_hour", "left").select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- curated layer

def curate_inserts(curated: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rows an insert-only merge of `enriched` adds to `curated`.

    Among source rows sharing a complete key the one from the smallest (file, row)
    is inserted; rows with a NULL key part are always inserted.
    """
    return merge_insert(curated, enriched, MERGE_KEY, prefer=LINEAGE).select(*CURATED_COLUMNS)


def curated_from_scratch(enriched: DataFrame) -> DataFrame:
    """The curated table produced by merging `enriched` into an empty table."""
    empty = enriched.select(*CURATED_COLUMNS).where(F.lit(False))
    return curate_inserts(empty, enriched)


def located_corrections(corrections: DataFrame, ip_locations: DataFrame, daypart_hours: DataFrame) -> DataFrame:
    """Corrected addresses as logged events, with place and local time where the address lies in a known range.

    Of several corrections for one event the latest comes first in lineage; one without an address is left out.
    """
    logged = corrections.where(F.col("ip_address").isNotNull()).select(
        F.lit("corrections").alias("log_file_name"), (-F.col("correction_id")).alias("log_file_row_id"),
        F.col("game_event_utc").alias("datetime_iso8601"), F.col("game_event_name").alias("user_event"),
        F.col("gamer_name").alias("user_login"), "ip_address")
    located = enrich_game_logs(logged, ip_locations, daypart_hours).select(*LINEAGE, *PLACE_COLUMNS)
    return logged.withColumnsRenamed({"datetime_iso8601": "game_event_utc", "user_event": "game_event_name",
                                      "user_login": "gamer_name"}).join(located, LINEAGE, "left")


def refresh_curated_places(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """MERGE ... WHEN MATCHED UPDATE: take the address, and place and local time if known, from `updates`.

    Target rows with no matching (gamer, UTC time, event) stay as they are, and so do place and
    local time where the new address lies in no known range.
    """
    known = F.col("src_gamer_ltz_name").isNotNull()
    return merge_update(curated, updates, MERGE_KEY, prefer=LINEAGE, assignments={
        "ip_address": F.col("src_ip_address"), **{c: F.when(known, F.col(f"src_{c}")).otherwise(F.col(c)) for c in PLACE_COLUMNS}})


# ---------------------------------------------------------------- reports

def session_lengths(curated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Minutes from each event to the same gamer's next event, 0 for the last.

    Events of a gamer are ordered by local wall time, then event name (NULLs first).
    For gamers with very many events the successor is found hour by hour, so none of them is one task.
    """
    busy = F.broadcast(curated.groupBy("gamer_name").count().where(F.col("count") > BUSY_GAMER).select(F.col("gamer_name").alias("_busy")))
    is_busy = F.col("gamer_name").eqNullSafe(F.col("_busy"))
    successor = dict(group=["gamer_name"], order=["game_event_ltz", "game_event_name"], values=["game_event_ltz"])
    needed = curated.select("gamer_name", "game_event_name", "game_event_ltz", *keep)
    nxt = with_next(needed.join(busy, is_busy, "left_anti"), bucket=[], **successor).unionByName(
        with_next(needed.join(busy, is_busy, "left_semi"), bucket=[F.date_trunc("hour", F.col("game_event_ltz"))], **successor))
    return nxt.select(
        "gamer_name", "game_event_name",
        F.col("game_event_ltz").alias("login"),
        F.col("next_game_event_ltz").alias("logout"),
        F.coalesce(minute_boundaries(F.col("game_event_ltz"), F.col("next_game_event_ltz")), F.lit(0))
        .cast("bigint").alias("game_session_length"),
        *keep,
    )


def session_band(minutes: F.Column) -> F.Column:
    """Heat-grid band label of a session length in minutes."""
    expr = None
    for upper, label in SESSION_BANDS:
        expr = F.when(minutes < upper, label) if expr is None else expr.when(minutes < upper, label)
    return expr.otherwise(LONGEST_BAND)


def session_heatgrid(curated: DataFrame) -> DataFrame:
    """Banded session lengths beside the event's part of day; last events dropped."""
    sessions = session_lengths(curated, keep=("tod_name",))
    return sessions.where(F.col("logout").isNotNull()).select(
        "gamer_name", "login", session_band(F.col("game_session_length")).alias("session_length"), "tod_name")


def event_times_list(curated: DataFrame, separator: str = " / ") -> DataFrame:
    """Per gamer, every local event time ascending as one text, and the event count.

    Times are first joined per gamer-day, then the days are joined in order, so no
    single list holds more than one day of one gamer until the final concatenation.
    """
    text = compact_wall_time(F.col("game_event_ltz"))
    daily = curated.groupBy("gamer_name", F.to_date("game_event_ltz").alias("_day")).agg(
        F.array_join(F.array_sort(F.collect_list(text)), separator).alias("_times"),
        F.count(F.lit(1)).alias("_n"))
    return daily.groupBy("gamer_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_day", "_times"))), lambda s: s["_times"]),
                     separator).alias("login_and_logout"),
        F.sum("_n").cast("bigint").alias("n_events"))


def layer_tallies(records: DataFrame, raw: DataFrame, enriched: DataFrame, curated: DataFrame) -> DataFrame:
    """Row counts from landed records to the curated table, with rows lost per step."""
    layers = [("landed", records), ("raw", raw), ("enriched", enriched), ("curated", curated)]
    counts = None
    for step, (name, df) in enumerate(layers, start=1):
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), F.lit(step).cast("int").alias("step_order"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    # Four rows only: a window without partitions is fine here.
    from pyspark.sql import Window
    prev = F.lag("row_count").over(Window.orderBy("step_order"))
    return counts.select("layer", "step_order", "row_count",
                         F.coalesce(prev - F.col("row_count"), F.lit(0)).cast("bigint").alias("dropped"))


def pending_rows(raw: DataFrame, consumer_mark: dt.datetime) -> DataFrame:
    """Raw rows landed after the consumer's mark; reading them moves no mark."""
    return raw.where(F.col("landed_at") > F.lit(consumer_mark).cast("timestamp_ntz")).select(
        "log_file_name", "log_file_row_id", "landed_at", F.lit(True).alias("has_pending"))


def file_row_counts(records: DataFrame) -> DataFrame:
    """Rows and largest row id per landed file and landing."""
    return records.groupBy("log_file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("log_file_row_id").alias("max_row_id"))


# ---------------------------------------------------------------- stored pipeline

class LogPipeline:
    """The stored layers of the pipeline under one folder.

    Each load writes its rows into a folder of its own and registers its files last.
    Only registered loads are read, so what a crashed load has left is never seen, and
    its files are loaded again. Each enrichment writes a fresh folder as well.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw_logs"
        self.registry = f"{self.root}/loaded_files"
        self.enriched = None
        self.curated = f"{self.root}/curated_events"

    def ingest(self, records: DataFrame) -> int:
        """Load files not registered yet; returns the number of rows appended."""
        loaded = try_read(self.spark, self.registry)
        load = f"load-{uuid.uuid4().hex}"
        with even_reads(self.spark):
            path = write_table(ingest_game_logs(records, loaded), f"{self.raw}/load={load}")
        written = self.spark.read.parquet(path)
        append_table(loaded_file_entries(written).withColumn("load", F.lit(load)), self.registry)
        return written.count()

    def raw_logs(self) -> DataFrame:
        """Raw rows of all registered loads."""
        loads = self.spark.read.parquet(self.registry).select("load")
        return self.spark.read.parquet(self.raw).join(loads, "load", "left_semi").select(*RAW_COLUMNS)

    def enrich(self, ip_locations: DataFrame, daypart_hours: DataFrame, path: str | None = None) -> None:
        with even_reads(self.spark):
            self.enriched = write_table(enrich_game_logs(self.raw_logs(), ip_locations, daypart_hours),
                                        path or f"{self.root}/enhanced_logs/{uuid.uuid4().hex}")

    def create_curated(self, like: DataFrame) -> None:
        write_table(like.select(*CURATED_COLUMNS).where(F.lit(False)), self.curated)

    def backup_curated(self, backup_path: str) -> str:
        return snapshot_table(self.spark, self.curated, backup_path)

    def merge_curated(self) -> None:
        # The target's files are listed when the plan is made, so appending to the same
        # folder adds new files without the merge seeing its own output.
        target = self.spark.read.parquet(self.curated)
        with even_reads(self.spark):
            append_table(curate_inserts(target, self.spark.read.parquet(self.enriched)), self.curated)


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "game_log_records"), read_table(spark, tables_dir, "ip_locations"),
            read_table(spark, tables_dir, "daypart_hours"))


def stored_layers(spark: SparkSession, tables_dir: str) -> LogPipeline:
    """The raw, enriched and curated layers of the landed records, loaded by the first report that needs them.

    They are kept in the shared folder under a mark of the input files (paths, sizes, times), so all later
    reports read them, and changed inputs are loaded anew. A load counts once its record is written.
    """
    names = ["game_log_records", "ip_locations", "daypart_hours"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(tables_dir, name) for name in names])
    mark = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    root = f"{shared_root(spark)}/tallyhouse/log-layers/{mark}"
    ready = try_read(spark, f"{root}/ready")
    build = ready.agg(F.min("build")).first()[0] if ready is not None else None
    if build is None:
        build = f"load-{uuid.uuid4().hex}"
        records, ranges, parts = _inputs(spark, tables_dir)
        pipeline = LogPipeline(spark, f"{root}/{build}")
        pipeline.ingest(records)
        pipeline.enrich(ranges, parts, f"{pipeline.root}/enhanced_logs/first")
        pipeline.create_curated(spark.read.parquet(pipeline.enriched))
        pipeline.merge_curated()
        spark.range(1).select(F.lit(build).alias("build")).coalesce(1).write.mode("append").parquet(f"{root}/ready")
    pipeline = LogPipeline(spark, f"{root}/{build}")
    pipeline.enriched = f"{pipeline.root}/enhanced_logs/first"
    return pipeline


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(stored_layers(spark, tables_dir).curated)


def game_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed records into the raw table (each file once) and read it back."""
    pipeline = LogPipeline(spark, new_work_dir(spark, "game-log-ingest"))
    pipeline.ingest(read_table(spark, tables_dir, "game_log_records"))
    return pipeline.raw_logs()


def game_log_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enhanced log table from the raw layer and read it back."""
    records, ranges, parts = _inputs(spark, tables_dir)
    path = f"{new_work_dir(spark, 'game-log-enrich')}/enhanced_logs"
    write_table(enrich_game_logs(ingest_game_logs(records), ranges, parts), path)
    return spark.read.parquet(path)


def game_log_curate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the (empty) curated table, merge the enriched rows in, read it back."""
    records, ranges, parts = _inputs(spark, tables_dir)
    pipeline = LogPipeline(spark, new_work_dir(spark, "game-log-curate"))
    pipeline.ingest(records)
    pipeline.enrich(ranges, parts)
    pipeline.create_curated(spark.read.parquet(pipeline.enriched))
    pipeline.backup_curated(f"{pipeline.root}/curated_events_backup")
    pipeline.merge_curated()
    return spark.read.parquet(pipeline.curated)


def stream_pending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows landed after 2025-03-01 that a consumer at that mark has not read."""
    return pending_rows(ingest_game_logs(read_table(spark, tables_dir, "game_log_records")), dt.datetime(2025, 3, 1))


def gamer_session_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_lengths(_curated(spark, tables_dir))


def session_heatgrid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_heatgrid(_curated(spark, tables_dir))


def gamer_event_times_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_times_list(_curated(spark, tables_dir))


def log_layer_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = stored_layers(spark, tables_dir)
    return layer_tallies(read_table(spark, tables_dir, "game_log_records"), layers.raw_logs(),
                         spark.read.parquet(layers.enriched), spark.read.parquet(layers.curated))


def forget_gamer_records(spark: SparkSession, tables_dir: str, gamer: str = "hotshot_kestrel") -> DataFrame:
    """Erase one gamer: delete raw records that mention the name and curated rows of it.

    Both tables are rewritten as new versions; the remaining raw records are returned.
    """
    work = new_work_dir(spark, "forget-gamer")
    kept_raw = delete_where(read_table(spark, tables_dir, "game_log_records"), F.col("raw_log").contains(gamer))
    write_table(kept_raw, f"{work}/game_log_records")
    write_table(delete_where(_curated(spark, tables_dir), F.col("gamer_name") == F.lit(gamer)), f"{work}/curated_events")
    return spark.read.parquet(f"{work}/game_log_records").select("log_file_name", "log_file_row_id", "landed_at")


def log_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_row_counts(read_table(spark, tables_dir, "game_log_records"))


def curated_log_merge_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events after their corrected addresses are merged in; events without a correction stay."""
    _, ranges, parts = _inputs(spark, tables_dir)
    updates = located_corrections(read_table(spark, tables_dir, "event_corrections"), ranges, parts)
    return refresh_curated_places(_curated(spark, tables_dir), updates)


# ---------------------------------------------------------------- the same results in SQL
# Written for DuckDB over the stored tables, as an independent check of the plans above.

RAW_LOGS_CTE = r"""
first_landing AS (
    SELECT r.* FROM game_log_records r
    JOIN (SELECT log_file_name, min(landed_at) AS landed_at FROM game_log_records GROUP BY 1) f
      USING (log_file_name, landed_at)
),
parsed AS (
    SELECT log_file_name, log_file_row_id, landed_at,
           CASE WHEN json_valid(raw_log) THEN json_extract_string(raw_log, '$.datetime_iso8601') END AS dt_text,
           CASE WHEN json_valid(raw_log) THEN json_extract_string(raw_log, '$.user_event') END AS user_event,
           CASE WHEN json_valid(raw_log) THEN json_extract_string(raw_log, '$.user_login') END AS user_login,
           CASE WHEN json_valid(raw_log) THEN json_extract_string(raw_log, '$.ip_address') END AS ip_address,
           CASE WHEN json_valid(raw_log) THEN json_extract_string(raw_log, '$.agent') END AS agent
    FROM first_landing
),
raw_logs AS (
    SELECT log_file_name, log_file_row_id, landed_at,
           CASE WHEN regexp_matches(dt_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                THEN try_cast(replace(dt_text, 'T', ' ') AS TIMESTAMP) END AS datetime_iso8601,
           user_event, user_login, ip_address, agent
    FROM parsed
)"""

_ENRICHED_LOGS_CTE = RAW_LOGS_CTE + r""",
ip_parts AS (
    SELECT *, [try_cast(split_part(ip_address, '.', i) AS BIGINT) FOR i IN range(1, 5)] AS p,
           [length(ltrim(split_part(ip_address, '.', i), '0')) FOR i IN range(1, 5)] AS w
    FROM raw_logs
),
ip_valued AS (
    SELECT *, CASE WHEN regexp_matches(ip_address, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                    AND list_max(w) <= 3 AND list_max(p) <= 255
                   THEN p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] END AS ip_int
    FROM ip_parts
),
located AS (
    SELECT i.log_file_name, i.log_file_row_id, i.ip_address, i.user_login AS gamer_name,
           i.user_event AS game_event_name, i.datetime_iso8601 AS game_event_utc,
           l.city, l.region, l.country, l.timezone AS gamer_ltz_name,
           timezone(l.timezone, timezone('UTC', i.datetime_iso8601)) AS game_event_ltz
    FROM ip_valued i JOIN ip_locations l ON i.ip_int BETWEEN l.start_ip_int AND l.end_ip_int
    WHERE i.datetime_iso8601 IS NOT NULL AND l.timezone IS NOT NULL
),
enriched AS (
    SELECT e.*, strftime(e.game_event_ltz, '%a') AS dow_name, d.daypart AS tod_name
    FROM located e LEFT JOIN daypart_hours d ON hour(e.game_event_ltz) = d.hour
)"""

_CURATED_EVENTS_CTE = _ENRICHED_LOGS_CTE + r""",
curated AS (
    SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
           gamer_ltz_name, game_event_ltz, dow_name, tod_name
    FROM (SELECT *, row_number() OVER (PARTITION BY gamer_name, game_event_utc, game_event_name
                                       ORDER BY log_file_name, log_file_row_id) AS rn
          FROM enriched
          WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND game_event_name IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country,
           gamer_ltz_name, game_event_ltz, dow_name, tod_name
    FROM enriched
    WHERE gamer_name IS NULL OR game_event_utc IS NULL OR game_event_name IS NULL
)"""

_SESSIONS_CTE = _CURATED_EVENTS_CTE + r""",
sessions AS (
    SELECT gamer_name, game_event_name, game_event_ltz AS login,
           lead(game_event_ltz) OVER (PARTITION BY gamer_name
                                      ORDER BY game_event_ltz, game_event_name NULLS FIRST) AS logout,
           tod_name
    FROM curated
)"""

RAW_LOGS_SQL = "WITH " + RAW_LOGS_CTE + "\nSELECT * FROM raw_logs"

ENRICHED_LOGS_SQL = "WITH " + _ENRICHED_LOGS_CTE + "\nSELECT * FROM enriched"

CURATED_EVENTS_SQL = "WITH " + _CURATED_EVENTS_CTE + "\nSELECT * FROM curated"

PENDING_ROWS_SQL = "WITH " + RAW_LOGS_CTE + """
SELECT log_file_name, log_file_row_id, landed_at, true AS has_pending
FROM raw_logs WHERE landed_at > TIMESTAMP '2025-03-01 00:00:00'"""

SESSION_LENGTHS_SQL = "WITH " + _SESSIONS_CTE + """
SELECT gamer_name, game_event_name, login, logout,
       coalesce(datediff('minute', login, logout), 0)::BIGINT AS game_session_length
FROM sessions"""

SESSION_HEATGRID_SQL = "WITH " + _SESSIONS_CTE + """
SELECT gamer_name, login,
       CASE WHEN datediff('minute', login, logout) < 10 THEN '< 10 mins'
            WHEN datediff('minute', login, logout) < 20 THEN '10 to 19 mins'
            WHEN datediff('minute', login, logout) < 30 THEN '20 to 29 mins'
            WHEN datediff('minute', login, logout) < 40 THEN '30 to 39 mins'
            ELSE '> 40 mins' END AS session_length,
       tod_name
FROM sessions WHERE logout IS NOT NULL"""

EVENT_TIMES_LIST_SQL = "WITH " + _CURATED_EVENTS_CTE + """
SELECT gamer_name,
       string_agg(strftime(game_event_ltz, '%Y-%m-%d %H:%M:%S')
                  || CASE WHEN strftime(game_event_ltz, '%f') = '000000' THEN ''
                          ELSE '.' || rtrim(strftime(game_event_ltz, '%f'), '0') END,
                  ' / ' ORDER BY game_event_ltz) AS login_and_logout,
       count(*) AS n_events
FROM curated GROUP BY gamer_name"""

LAYER_TALLIES_SQL = "WITH " + _CURATED_EVENTS_CTE + """,
counts AS (
    SELECT 'landed' AS layer, 1 AS step_order, (SELECT count(*) FROM game_log_records) AS row_count
    UNION ALL SELECT 'raw', 2, (SELECT count(*) FROM raw_logs)
    UNION ALL SELECT 'enriched', 3, (SELECT count(*) FROM enriched)
    UNION ALL SELECT 'curated', 4, (SELECT count(*) FROM curated)
)
SELECT layer, step_order::INTEGER AS step_order, row_count::BIGINT AS row_count,
       coalesce(lag(row_count) OVER (ORDER BY step_order) - row_count, 0)::BIGINT AS dropped
FROM counts"""

FORGOTTEN_GAMER_SQL = """
SELECT log_file_name, log_file_row_id, landed_at
FROM game_log_records WHERE NOT contains(raw_log, 'hotshot_kestrel')"""

FILE_ROW_COUNTS_SQL = """
SELECT log_file_name, landed_at, count(*) AS n_rows, max(log_file_row_id) AS max_row_id
FROM game_log_records GROUP BY log_file_name, landed_at"""
