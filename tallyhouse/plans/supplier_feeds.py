"""Order records that suppliers send as text files, each in its own format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.formats import TextFormat, read_with_formats

FORMATS = {
    "quoted": TextFormat(field_sep=";"),
    "padded": TextFormat(field_sep="|", quote=None),
    "carets": TextFormat(field_sep="~", quote=None, record_sep="^"),  # several records on a line
    "tabs": TextFormat(field_sep="\t", quote=None, null_texts=("NULL", "-")),
}
FEEDS = {f"/feed={name}/": name for name in FORMATS}  # each supplier has a folder
FIELDS = ["order_id", "amount", "profit", "quantity", "category", "subcategory"]


def feed_records(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned records of all feeds under `location`, from one scan: format, place in the files, record and named fields."""
    records = read_with_formats(spark, location, FEEDS, FORMATS, len(FIELDS))
    return records.select("format", F.substring_index("file_path", "/", -1).alias("file_name"), "line_no", "record_no", "record",
                          *[F.col(f"c{n}").alias(name) for n, name in enumerate(FIELDS, start=1)])
