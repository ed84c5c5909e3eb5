"""Bulk loading of staged order-export files into the `orders_ex` table.

Files are chosen from the stage listing, lines are split by position and checked
(`operators.loading`), and an error policy decides what is appended. A real load
writes its rows and rejects into folders named by a new load id and records the load
in the history last, so readers that go through the history never see a half-done
load. Dry runs return rows or errors and write nothing to the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import loading as L
from tallyhouse.operators.keys import UniqueKeyViolation, assign_sequence, duplicate_keys, write_with_unique_key
from tallyhouse.session import new_work_dir, read_table
from tallyhouse.sources import staged
from tallyhouse.sources.tables import append_table, declare_table, insert_columns, try_read, write_table

TARGET_TABLE = "orders_ex"
STAGED_SUFFIX = ".csv"
# Whole-path pattern of the daily order exports.
EXPORT_NAME_PATTERN = "exports/orders/.*/orders_[0-9]{8}_.*[.]csv"
DONE_STATUSES = ("LOADED", "PARTIALLY_LOADED")
HISTORY_COLUMNS = ["load_id", "table_name", "relative_path", "size_bytes", "last_modified", "loaded_at",
                   "row_count", "error_count", "status", "first_error"]


def staged_files(files: DataFrame) -> DataFrame:
    """Finished export files (unfinished `.csv.tmp` uploads are left out)."""
    return staged.select_files(files, suffix=STAGED_SUFFIX)


def checked_lines(files: DataFrame, lines: DataFrame, cut_to_width: dict[str, int] | None = None) -> DataFrame:
    """Every data line of the chosen files, typed and checked."""
    return L.check_lines(L.data_lines(staged.lines_of(files, lines)), cut_to_width=cut_to_width)


def files_to_load(files: DataFrame, history: DataFrame, table: str = TARGET_TABLE, force: bool = False) -> DataFrame:
    """Files not yet loaded: new, changed since their load, or never loaded successfully.

    A file counts as loaded when the history of `table` holds a successful load of
    the same path, size and modification time. `force` takes every file again.
    `has_history` tells whether the path was ever loaded into `table`.
    """
    hist = history.where(F.col("table_name") == table)
    seen = hist.select("relative_path").distinct().withColumn("has_history", F.lit(True))
    out = files
    if not force:
        done = hist.where(F.col("status").isin(*DONE_STATUSES)).select("relative_path", "size_bytes", "last_modified")
        out = out.join(done, ["relative_path", "size_bytes", "last_modified"], "left_anti")
    return out.join(seen, "relative_path", "left").select(
        "relative_path", "size_bytes", "last_modified",
        F.coalesce(F.col("has_history"), F.lit(False)).alias("has_history"))


def size_capped(files: DataFrame, cap: int) -> DataFrame:
    """Whole files in path order while the bytes before a file are under `cap` (at least one)."""
    from tallyhouse.operators.keys import prefix_sums

    with_before = prefix_sums(files.select("relative_path", "size_bytes"), ["relative_path"], "size_bytes",
                              column="bytes_before")
    return with_before.where(F.col("bytes_before") < cap)


def load_history_report(history: DataFrame, table: str, since: dt.datetime, errors_only: bool = True) -> DataFrame:
    """Past loads of `table` since a time, optionally only those with errors."""
    out = history.where((F.col("table_name") == table) & (F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")))
    if errors_only:
        out = out.where(F.col("error_count") > 0)
    return out.select("load_id", "relative_path", "loaded_at", "row_count", "error_count", "status", "first_error")


class StagedLoad:
    """A stored target table with its rejects and load history.

    Layout under `root`: `<table>/load_id=N/` holds the rows of load N,
    `<table>_rejects/load_id=N/` its bad lines, and `load_history/` one row per file
    and load. The history row is written after the data, and `table()` reads only
    loads that the history records, so a crash in between leaves no visible rows.
    `<table>_emptied/` records up to which load the table has been emptied: this one record
    hides both the rows and the history of earlier loads.
    """

    def __init__(self, spark: SparkSession, root: str, table: str = TARGET_TABLE,
                 earlier_history: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_name = table
        self.data_path = f"{self.root}/{table}"
        self.rejects_path = f"{self.root}/{table}_rejects"
        self.history_path = f"{self.root}/load_history"
        self.emptied_path = f"{self.root}/{table}_emptied"
        self.earlier_history = earlier_history

    def _emptied_up_to(self) -> int:
        marks = try_read(self.spark, self.emptied_path)
        return marks.agg(F.max("load_id")).first()[0] if marks is not None else 0

    def _last_load(self) -> int:
        """The highest load id ever used; a folder left by a crashed load counts too."""
        return max([self._all_history().agg(F.max("load_id")).first()[0] or 0, self._emptied_up_to(),
                    *_partition_ids(self.spark, self.data_path, "load_id"),
                    *_partition_ids(self.spark, self.rejects_path, "load_id")])

    def truncate(self) -> None:
        """Empty the table and void its load history in one step, so that files loaded earlier count as new.

        The histories of other tables stay. Until the record is written, the old table and history are seen.
        """
        self.spark.range(1).select(F.lit(self._last_load()).cast("long").alias("load_id")).coalesce(1) \
            .write.mode("append").parquet(self.emptied_path)

    def history(self) -> DataFrame:
        return self._all_history().where((F.col("table_name") != self.table_name) | (F.col("load_id") > self._emptied_up_to()))

    def _all_history(self) -> DataFrame:
        own = try_read(self.spark, self.history_path)
        parts = [h.select(*HISTORY_COLUMNS) for h in (self.earlier_history, own) if h is not None]
        if not parts:
            return self.spark.createDataFrame([], _history_schema())
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table(self) -> DataFrame:
        data = self.spark.read.parquet(self.data_path)
        recorded = self.spark.read.parquet(self.history_path).where(F.col("load_id") > self._emptied_up_to()).select("load_id").distinct()
        return data.join(recorded, "load_id", "left_semi").drop("load_id")

    def errors(self, load_id: int | None = None) -> DataFrame:
        """Rejected lines of one recorded load, by default the latest one."""
        history = self.spark.read.parquet(self.history_path)
        if load_id is None:
            load_id = history.agg(F.max("load_id")).collect()[0][0]
        return self.spark.read.parquet(self.rejects_path).where(F.col("load_id") == load_id)

    def load(self, files: DataFrame, lines: DataFrame, policy=L.load_continue, force: bool = False) -> int | None:
        """Load the chosen files that still need loading; returns the new load id (None if none)."""
        history = self.history()
        todo = files_to_load(files, history, self.table_name, force=force)
        if todo.isEmpty():
            return None
        load_id = self._last_load() + 1
        checked = checked_lines(todo, lines)
        good = policy(checked)
        write_table(good, f"{self.data_path}/load_id={load_id}")
        write_table(L.validation_errors(checked), f"{self.rejects_path}/load_id={load_id}")
        loaded_counts = self.spark.read.parquet(f"{self.data_path}/load_id={load_id}") \
            .groupBy("relative_path").agg(F.count(F.lit(1)).alias("row_count"))
        errors = checked.where(F.col("error").isNotNull()).groupBy("relative_path").agg(
            F.count(F.lit(1)).alias("error_count"), F.min(F.struct("line_no", "error"))["error"].alias("first_error"))
        entries = todo.join(loaded_counts, "relative_path", "left").join(errors, "relative_path", "left").select(
            F.lit(load_id).cast("bigint").alias("load_id"),
            F.lit(self.table_name).alias("table_name"),
            "relative_path", "size_bytes", "last_modified",
            F.localtimestamp().alias("loaded_at"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
            L.load_status(F.coalesce("row_count", F.lit(0)), F.coalesce("error_count", F.lit(0))).alias("status"),
            "first_error",
        )
        append_table(entries, self.history_path)
        return load_id


def _partition_ids(spark: SparkSession, path: str, name: str) -> list[int]:
    """Values of the `name=<int>` sub-folders of `path` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        folder = status.getPath().getName()
        if status.isDirectory() and folder.startswith(f"{name}="):
            out.append(int(folder.split("=", 1)[1]))
    return out


def _history_schema():
    return ("load_id bigint, table_name string, relative_path string, size_bytes bigint, "
            "last_modified timestamp_ntz, loaded_at timestamp_ntz, row_count bigint, error_count bigint, "
            "status string, first_error string")


# ---------------------------------------------------------------- queries

def _stage(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return staged_files(read_table(spark, tables_dir, "landed_files")), read_table(spark, tables_dir, "landed_lines")


def _checked(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    files, lines = _stage(spark, tables_dir)
    return checked_lines(files, lines, **kw)


def orders_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new and changed export files, skipping bad lines; the rows of this load."""
    files, lines = _stage(spark, tables_dir)
    target = StagedLoad(spark, new_work_dir(spark, "orders-load"),
                        earlier_history=read_table(spark, tables_dir, "load_history"))
    target.load(files, lines, policy=L.load_continue)
    return target.table().select(*L.LINE_KEY, *[f.name for f in L.ORDER_EXPORT_FIELDS])


def orders_truncate_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the loaded orders table with its history and load every staged file again; the new history."""
    files, lines = _stage(spark, tables_dir)
    earlier = read_table(spark, tables_dir, "load_history")
    target = StagedLoad(spark, new_work_dir(spark, "orders-reload"), earlier_history=earlier)
    target.load(files, lines, policy=L.load_continue)
    target.truncate()
    target.load(files, lines, policy=L.load_continue)
    if target.load(files, lines, policy=L.load_continue) is not None:
        raise RuntimeError("files were loaded twice after the table was emptied")
    before = earlier.where(F.col("table_name") == TARGET_TABLE).select("relative_path").distinct().withColumn("_before", F.lit(True))
    return target.history().where(F.col("table_name") == TARGET_TABLE).join(before, "relative_path", "left").select(
        "relative_path", "size_bytes", "last_modified", "row_count", "error_count", "status",
        F.coalesce("_before", F.lit(False)).alias("loaded_before"))


# A table of another shape than the files: columns that a load doesn't name get their default, or null.
SHAPED_ORDERS_TABLE = """
    relative_path STRING, line_no BIGINT, order_id STRING, profit BIGINT, amount BIGINT, profitable_flag STRING,
    category_substring STRING, order_filled BOOLEAN DEFAULT false, order_ts TIMESTAMP DEFAULT current_timestamp(), quantity BIGINT"""

# Columns that a load fills, each from an expression over the checked lines.
SHAPED_ORDERS_LOAD = {
    "relative_path": "relative_path",
    "line_no": "line_no",
    "order_id": "order_id",
    "profit": "profit",
    "amount": "amount",
    "profitable_flag": "CASE WHEN profit < 0 THEN 'not profitable' ELSE 'profitable' END",
    "category_substring": "left(category, 5)",
}


def orders_shaped_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good order lines loaded into a declared table: chosen, reordered and computed columns, defaults for the rest."""
    path = f"{new_work_dir(spark, 'shaped-orders')}/orders"
    table = declare_table(spark, path, SHAPED_ORDERS_TABLE)
    insert_columns(table, L.load_continue(_checked(spark, tables_dir)), SHAPED_ORDERS_LOAD)
    return spark.table(table)


def stage_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = staged.select_files(read_table(spark, tables_dir, "landed_files"), pattern=EXPORT_NAME_PATTERN)
    return staged.file_listing(files, read_table(spark, tables_dir, "landed_lines"))


def load_abort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_abort(_checked(spark, tables_dir))


def load_continue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_continue(_checked(spark, tables_dir))


def load_skip_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_skip_file(_checked(spark, tables_dir))


def load_skip_file_count(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return L.load_skip_file(_checked(spark, tables_dir), max_errors=n)


def load_skip_file_percent(spark: SparkSession, tables_dir: str, pct: float = 3) -> DataFrame:
    return L.load_skip_file_percent(_checked(spark, tables_dir), pct)


def load_validation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run returning every bad line; the result is kept as a rejects table."""
    rejects = L.validation_errors(_checked(spark, tables_dir))
    path = f"{new_work_dir(spark, 'orders-rejects')}/orders_ex_rejects"
    append_table(rejects, path)
    return spark.read.parquet(path)


def load_validate_first_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return L.validate_first_rows(L.data_lines(staged.lines_of(*_stage(spark, tables_dir))), n)


def load_split_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_rejected(L.validation_errors(_checked(spark, tables_dir)))


def load_size_capped(spark: SparkSession, tables_dir: str, cap: int = 20000) -> DataFrame:
    return size_capped(staged_files(read_table(spark, tables_dir, "landed_files")), cap)


def load_truncate_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load cutting category to 10 and subcategory to 30 characters instead of rejecting."""
    return L.load_continue(_checked(spark, tables_dir, cut_to_width={"category": 10, "subcategory": 30}))


def load_new_files_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = staged_files(read_table(spark, tables_dir, "landed_files"))
    return files_to_load(files, read_table(spark, tables_dir, "load_history"))


def load_history_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history_report(read_table(spark, tables_dir, "load_history"), TARGET_TABLE, dt.datetime(2025, 2, 1))


def load_report_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.failed_file_report(_checked(spark, tables_dir))


def append_with_keys(rows: DataFrame, folder: str) -> DataFrame:
    """Append `rows` to the orders under `folder`, keyed on from the highest key given so far; returns all orders.

    The new high-water mark is stored before the rows are: a load that fails in between leaves
    a gap, and its keys are never given again.
    """
    spark, table, marks = rows.sparkSession, f"{folder}/orders_ex", f"{folder}/orders_ex_sequence"
    stored = try_read(spark, marks)
    highest = stored.agg(F.max("high_water_mark")).first()[0] if stored is not None else 0
    keyed = assign_sequence(rows, "order_sk", start=highest + 1, step=1)
    append_table(keyed.agg(F.coalesce(F.max("order_sk"), F.lit(highest)).alias("high_water_mark")), marks)
    return spark.read.parquet(append_table(keyed, table))


def order_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key the loaded order lines from a counter starting at 1; the high-water mark is stored."""
    rows = L.load_continue(_checked(spark, tables_dir))
    return append_with_keys(rows, new_work_dir(spark, "order-keys")).select("relative_path", "line_no", "order_sk")


def order_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that keep the loaded orders from being stored under a unique key; none if they were stored."""
    rows = L.load_continue(_checked(spark, tables_dir))
    try:
        write_with_unique_key(rows, f"{new_work_dir(spark, 'unique-orders')}/orders_ex", ["order_id"])
    except UniqueKeyViolation:
        pass  # nothing was written; the rows below say why
    return duplicate_keys(rows, ["order_id"], extra=[F.count_distinct("relative_path").alias("n_files")])


def staged_positional_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _stage(spark, tables_dir)
    return staged.positional_scan(files, lines)


# ---------------------------------------------------------------- the same results in SQL
# DuckDB over the stored tables; the split mirrors `sources.staged.split_fields`.

_CHECKED_LINES_CTE = r"""
files AS (SELECT * FROM landed_files WHERE relative_path LIKE '%.csv'),
split AS (
    SELECT relative_path, line_no, line,
           list_transform(regexp_extract_all(line || ';', '((?:[^";]|"[^"]*"|")*);', 1),
                          lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
    FROM landed_lines WHERE relative_path IN (SELECT relative_path FROM files)
),
checked AS (
    SELECT relative_path, line_no, line, f,
           f[1] AS order_id,
           try_cast(trim(f[2]) AS BIGINT) AS amount,
           try_cast(trim(f[3]) AS BIGINT) AS profit,
           try_cast(trim(f[4]) AS BIGINT) AS quantity,
           f[5] AS category, f[6] AS subcategory,
           CASE WHEN len(f) <> 6 THEN 'field count'
                WHEN f[1] = '' THEN 'order_id empty'
                WHEN NOT regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') OR try_cast(trim(f[2]) AS BIGINT) IS NULL THEN 'amount'
                WHEN NOT regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') OR try_cast(trim(f[3]) AS BIGINT) IS NULL THEN 'profit'
                WHEN NOT regexp_matches(trim(f[4]), '^[+-]?[0-9]+$') OR try_cast(trim(f[4]) AS BIGINT) IS NULL THEN 'quantity'
                WHEN length(f[5]) > 30 THEN 'category length'
                WHEN length(f[6]) > 30 THEN 'subcategory length'
           END AS error
    FROM split WHERE line_no > 1
),
tallies AS (
    SELECT relative_path, count(*) AS rows_parsed, count(*) FILTER (WHERE error IS NULL) AS rows_loaded,
           count(error) AS error_count
    FROM checked GROUP BY relative_path
)"""

_GOOD = "relative_path, line_no, order_id, amount, profit, quantity, category, subcategory"

LOADED_GOOD_LINES_SQL = "WITH " + _CHECKED_LINES_CTE + f"\nSELECT {_GOOD} FROM checked WHERE error IS NULL"

SKIP_FILE_SQL = "WITH " + _CHECKED_LINES_CTE + f"""
SELECT {_GOOD} FROM checked WHERE error IS NULL
  AND relative_path IN (SELECT relative_path FROM tallies WHERE error_count = 0)"""

SKIP_FILE_AT_TWO_ERRORS_SQL = "WITH " + _CHECKED_LINES_CTE + f"""
SELECT {_GOOD} FROM checked WHERE error IS NULL
  AND relative_path IN (SELECT relative_path FROM tallies WHERE error_count < 2)"""

SKIP_FILE_ABOVE_THREE_PERCENT_SQL = "WITH " + _CHECKED_LINES_CTE + f"""
SELECT {_GOOD} FROM checked WHERE error IS NULL
  AND relative_path IN (SELECT relative_path FROM tallies WHERE NOT (100 * error_count > 3 * rows_parsed))"""

BAD_LINES_SQL = "WITH " + _CHECKED_LINES_CTE + """
SELECT relative_path, line_no, line AS rejected_record, error FROM checked WHERE error IS NOT NULL"""

SPLIT_REJECTED_SQL = "WITH " + _CHECKED_LINES_CTE + """
SELECT relative_path, line_no, split_part(line, ';', 1) AS f1, split_part(line, ';', 2) AS f2,
       split_part(line, ';', 3) AS f3, split_part(line, ';', 4) AS f4, split_part(line, ';', 5) AS f5,
       split_part(line, ';', 6) AS f6
FROM checked WHERE error IS NOT NULL"""

TRUNCATED_LOAD_SQL = "WITH " + _CHECKED_LINES_CTE + """,
cut AS (
    SELECT *, CASE WHEN len(f) <> 6 OR f[1] = ''
                     OR NOT regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') OR amount IS NULL
                     OR NOT regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') OR profit IS NULL
                     OR NOT regexp_matches(trim(f[4]), '^[+-]?[0-9]+$') OR quantity IS NULL THEN 'bad' END AS bad
    FROM checked
)
SELECT relative_path, line_no, order_id, amount, profit, quantity,
       substring(category, 1, 10) AS category, substring(subcategory, 1, 30) AS subcategory
FROM cut WHERE bad IS NULL"""

FAILED_FILES_SQL = "WITH " + _CHECKED_LINES_CTE + """
SELECT relative_path, rows_parsed, rows_loaded, error_count,
       CASE WHEN rows_loaded > 0 THEN 'PARTIALLY_LOADED' ELSE 'LOAD_FAILED' END AS status
FROM tallies WHERE error_count > 0"""

ORDER_ID_DUPLICATES_SQL = "WITH " + _CHECKED_LINES_CTE + """
SELECT order_id, count(*) AS copies, count(DISTINCT relative_path) AS n_files
FROM checked WHERE error IS NULL GROUP BY order_id HAVING count(*) >= 2"""

POSITIONAL_SCAN_SQL = "WITH " + _CHECKED_LINES_CTE + """
SELECT relative_path, line_no, f[1] AS c1, f[2] AS c2, f[3] AS c3, f[4] AS c4, f[5] AS c5, f[6] AS c6
FROM split"""

FILE_LISTING_SQL = """
SELECT f.relative_path, regexp_extract(f.relative_path, '[^/]*$') AS file_name, f.size_bytes, f.last_modified,
       (SELECT count(*) FROM landed_lines l WHERE l.relative_path = f.relative_path) AS line_count
FROM landed_files f
WHERE regexp_full_match(f.relative_path, 'exports/orders/.*/orders_[0-9]{8}_.*[.]csv')"""

SIZE_CAPPED_SQL = """
SELECT relative_path, size_bytes, bytes_before FROM (
    SELECT relative_path, size_bytes,
           coalesce(sum(size_bytes) OVER (ORDER BY relative_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
               AS bytes_before
    FROM landed_files WHERE relative_path LIKE '%.csv')
WHERE bytes_before < 20000"""

NEW_FILES_SQL = """
SELECT f.relative_path, f.size_bytes, f.last_modified,
       EXISTS (SELECT 1 FROM load_history h
               WHERE h.table_name = 'orders_ex' AND h.relative_path = f.relative_path) AS has_history
FROM landed_files f
WHERE f.relative_path LIKE '%.csv'
  AND NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.table_name = 'orders_ex' AND h.relative_path = f.relative_path
                    AND h.size_bytes = f.size_bytes AND h.last_modified = f.last_modified
                    AND h.status IN ('LOADED', 'PARTIALLY_LOADED'))"""

ORDERS_EXPORT_LOAD_SQL = "WITH " + _CHECKED_LINES_CTE.replace(
    "files AS (SELECT * FROM landed_files WHERE relative_path LIKE '%.csv')",
    """files AS (SELECT * FROM landed_files f WHERE relative_path LIKE '%.csv'
        AND NOT EXISTS (SELECT 1 FROM load_history h
                        WHERE h.table_name = 'orders_ex' AND h.relative_path = f.relative_path
                          AND h.size_bytes = f.size_bytes AND h.last_modified = f.last_modified
                          AND h.status IN ('LOADED', 'PARTIALLY_LOADED')))""") + \
    f"\nSELECT {_GOOD} FROM checked WHERE error IS NULL"

HISTORY_REPORT_SQL = """
SELECT load_id, relative_path, loaded_at, row_count, error_count, status, first_error
FROM load_history
WHERE table_name = 'orders_ex' AND loaded_at >= TIMESTAMP '2025-02-01 00:00:00' AND error_count > 0"""

RELOADED_FILES_SQL = "WITH " + _CHECKED_LINES_CTE + """,
counts AS (SELECT relative_path, count(*) FILTER (error IS NULL) AS good, count(*) FILTER (error IS NOT NULL) AS bad FROM checked GROUP BY relative_path)
SELECT relative_path, size_bytes, last_modified, coalesce(good, 0) AS row_count, coalesce(bad, 0) AS error_count,
       CASE WHEN coalesce(bad, 0) = 0 THEN 'LOADED' WHEN good > 0 THEN 'PARTIALLY_LOADED' ELSE 'LOAD_FAILED' END AS status,
       relative_path IN (SELECT relative_path FROM load_history WHERE table_name = 'orders_ex') AS loaded_before
FROM landed_files LEFT JOIN counts USING (relative_path) WHERE relative_path LIKE '%.csv'"""

# Without the time of the load.
SHAPED_ORDERS_SQL = "WITH " + _CHECKED_LINES_CTE + f""",
good AS (SELECT {_GOOD} FROM checked WHERE error IS NULL)
SELECT relative_path, line_no, order_id, profit, amount, CASE WHEN profit < 0 THEN 'not profitable' ELSE 'profitable' END AS profitable_flag,
       left(category, 5) AS category_substring, false AS order_filled, NULL::BIGINT AS quantity FROM good"""
