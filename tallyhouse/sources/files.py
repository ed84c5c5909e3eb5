"""Files queried in place: directory listings, delimited text with line numbers, JSON.

Line numbers inside text files are exact even when a large file is read as many
splits: each line is tagged with its file, its split's start offset and a scan-order
id; lines are counted per split (small, one row per split); the counts are summed
over the earlier splits of the same file; and a line's number is that offset plus
its position inside the split. The tagged lines are checkpointed first, so the ids
used by the counts and by the numbering are the same ones even after a task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_root
from tallyhouse.sources.staged import positional_columns, split_fields


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def directory_table(spark: SparkSession, location: str, pattern: str | None = None) -> DataFrame:
    """One row per file under `location`: relative_path (from '/'), size_bytes, last_modified.

    File contents are never read. `pattern` is a glob on file names.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    listing = reader.load(location).select("path", "length", "modificationTime")
    root = location.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split(":", 1)[-1].lstrip("/")), "")
    return listing.select(
        F.when(rel.startswith("/"), rel).otherwise(F.concat(F.lit("/"), rel)).alias("relative_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def numbered_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None,
                   encoding: str | None = None) -> DataFrame:
    """Every line of the text files with its file and line number (from 1).

    `line_sep` sets the record separator (for example '^' or ';'); by default any of
    CR, LF or CRLF ends a record.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if encoding is not None:
        reader = reader.option("encoding", encoding)
    shared_root(spark)  # a checkpoint folder must be known
    tagged = reader.text(_paths(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["file_path", "_split"])
    return numbered.select("file_path", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", n_fields: int = 6,
                   quote: str | None = '"', header_lines: int = 0, line_sep: str | None = None,
                   trim: bool = False, skip_blank: bool = False, reject_invalid: bool = False) -> DataFrame:
    """Delimited files as positional text columns c1..cN, with file and line lineage.

    Separators inside quotes are kept and enclosing quotes removed; a field past the
    end of a line is NULL. The first `header_lines` lines of each file are skipped.
    Bytes that are not valid UTF-8 are replaced by U+FFFD; `reject_invalid` drops
    such lines instead.
    """
    lines = numbered_lines(spark, paths, line_sep=line_sep).where(F.col("line_no") > header_lines)
    if reject_invalid:
        lines = lines.where(F.is_valid_utf8(F.col("line")))
    lines = lines.withColumn("line", F.make_valid_utf8(F.col("line")))
    if skip_blank:
        lines = lines.where(F.length(F.trim(F.col("line"))) > 0)
    cols = positional_columns(split_fields(F.col("line"), sep, quote), n_fields)
    if trim:
        cols = [F.trim(c).alias(f"c{i}") for i, c in enumerate(cols, start=1)]
    return lines.select("file_path", "line_no", *cols)


def read_typed_delimited(spark: SparkSession, paths: str | Sequence[str], schema: str, sep: str = ",",
                         header: bool = True, json_fields: Sequence[str] = ()) -> DataFrame:
    """Delimited files read with an explicit schema; listed text fields parsed as JSON."""
    df = spark.read.schema(schema).option("sep", sep).option("header", header) \
        .option("quote", '"').option("escape", '"').csv(_paths(paths))
    for name in json_fields:
        df = df.withColumn(name, F.try_parse_json(F.col(name)))
    return df


def read_json_documents(spark: SparkSession, paths: str | Sequence[str], column: str = "doc") -> DataFrame:
    """One VARIANT per JSON document (one document per line), with its file."""
    return spark.read.option("singleVariantColumn", column).json(_paths(paths)) \
        .select(column, F.col("_metadata.file_path").alias("file_path"))


def read_json_array(spark: SparkSession, paths: str | Sequence[str], column: str = "doc") -> DataFrame:
    """Files holding one outer JSON array: one row per element, with its file and position.

    A whole file is one record here, so such files scale by their number, not size.
    """
    whole = spark.read.option("wholetext", "true").text(_paths(paths)) \
        .select(F.col("_metadata.file_path").alias("file_path"),
                F.try_variant_get(F.try_parse_json(F.col("value")), "$", "array<variant>").alias("_items"))
    return whole.select("file_path", F.posexplode("_items").alias("element_index", column))


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a DataFrame as a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path
