"""Tables over folders that other systems write to."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExternalTable:
    """Typed, computed columns over the files of a folder, which is listed anew by every `read`.

    No row is copied. `schema` declares the files' columns, so none is opened to define the table, and files that
    lack a column give nulls. `columns` maps each column of the table to an SQL expression over the files' columns
    and the columns before it.
    """
    spark: SparkSession
    location: str
    schema: str
    columns: Mapping[str, str]
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """The rows of all files that are in the folder now."""
        rows = self.spark.read.format(self.file_format).schema(self.schema).load(self.location)
        for name, expression in self.columns.items():
            rows = rows.withColumn(name, F.expr(expression))
        return rows.select(*self.columns)

    def files(self) -> list[str]:
        """Paths of the files that `read` would use now."""
        return sorted(self.spark.read.format(self.file_format).schema(self.schema).load(self.location).inputFiles())
