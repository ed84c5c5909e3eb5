"""Text files of several suppliers queried in place, each through the format named for it.

A format says how records and fields are separated and how they are cleaned. Files of all formats are
read in one scan of their folder: each line is cut by the rules of its own file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import numbered_lines
from tallyhouse.sources.staged import positional_columns, split_fields


@dataclass(frozen=True)
class TextFormat:
    """How a supplier writes text files. `record_sep` separates records within a line; a line always ends one."""
    field_sep: str = ","
    quote: str | None = '"'
    record_sep: str | None = None
    header_lines: int = 0
    trim: bool = True  # fields lose spaces around them, outside quotes
    skip_blank: bool = True  # records without any text are left out
    null_texts: tuple[str, ...] = ()  # fields that stand for a missing value

    def records(self, line: Column) -> Column:
        """The records of a line, without control characters left over from other systems' line ends."""
        clean = F.translate(F.make_valid_utf8(line), "\r\n\x00", "")
        return F.split(clean, re.escape(self.record_sep), -1) if self.record_sep else F.array(clean)

    def fields(self, record: Column) -> Column:
        """The cleaned fields of a record."""
        fields = split_fields(record, self.field_sep, self.quote, self.trim)
        return F.transform(fields, lambda field: F.when(~field.isin(*self.null_texts), field)) if self.null_texts else fields


def read_with_formats(spark: SparkSession, location: str, files: Mapping[str, str], formats: Mapping[str, TextFormat],
                      n_fields: int, **changes: object) -> DataFrame:
    """Records of all files under `location`: file_path, line_no, record_no, format, record, c1 to cN.

    `files` maps regular expressions on file paths to names in `formats`; the first that is found in a path counts, and
    files without one are left out. `changes` override settings of every format, for this read only. Records are numbered
    from 1 within their line, blank ones included. Fields past a record's end are null.
    """
    used = {name: replace(formats[name], **changes) for name in files.values()}
    name = F.lit(None).cast("string")
    for pattern, of in reversed(files.items()):
        name = F.when(F.col("file_path").rlike(pattern), of).otherwise(name)
    lines = numbered_lines(spark, location).withColumn("format", name).where(F.col("format").isNotNull())

    def by_format(rule) -> Column:
        chosen = None
        for of, settings in used.items():
            chosen = F.when(F.col("format") == of, rule(settings)) if chosen is None else chosen.when(F.col("format") == of, rule(settings))
        return chosen

    kept = lines.where(F.col("line_no") > by_format(lambda settings: F.lit(settings.header_lines)))
    records = kept.select("file_path", "line_no", "format", F.posexplode(by_format(lambda settings: settings.records(F.col("line")))).alias("at", "record"))
    filled = records.where(~by_format(lambda settings: F.lit(settings.skip_blank)) | (F.trim("record") != ""))
    return (filled.withColumn("fields", by_format(lambda settings: settings.fields(F.col("record"))))
            .select("file_path", "line_no", (F.col("at") + 1).alias("record_no"), "format", "record", *positional_columns(F.col("fields"), n_fields)))


def view_over_files(spark: SparkSession, view: str, location: str, files: Mapping[str, str], formats: Mapping[str, TextFormat],
                    n_fields: int, **changes: object) -> None:
    """Name `read_with_formats` as a temporary view, so that SQL can query the files in place."""
    read_with_formats(spark, location, files, formats, n_fields, **changes).createOrReplaceTempView(view)
