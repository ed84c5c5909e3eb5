"""Consumers that each read the rows a log has gained since their own last read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import try_read
from tallyhouse.streaming.gamelog_stream import LogStream


class LogConsumer:
    """A named reader of a log's raw rows, with a stored position and a table of what it has read.

    A read writes the new rows first and its position last. If it breaks off in between, the position is
    unchanged, the next read returns the same rows again, and what the broken one wrote is never seen.
    Positions are kept under the log's folder, so a consumer made anew, after a restart, goes on from its own.
    """

    def __init__(self, log: LogStream, name: str):
        self.log = log
        self.name = name
        self.rows_path = f"{log.root}/consumers/{name}/rows"
        self.positions_path = f"{log.root}/consumers/{name}/positions"

    def position(self) -> int:
        """The last batch of the log that this consumer has read, -1 if none."""
        done = try_read(self.log.spark, self.positions_path)
        return -1 if done is None else done.agg(F.max("up_to_batch")).first()[0]

    def has_pending(self) -> bool:
        """Whether the log has rows that this consumer hasn't read. Nothing is consumed."""
        position, last = self.position(), self.log.last_batch()
        return last > position and not self.log.added(position, last).isEmpty()

    def pending(self, batches: int | None = None) -> tuple[DataFrame | None, int]:
        """Rows not read yet, of the next `batches` batches or of all, and the position after them."""
        position, last = self.position(), self.log.last_batch()
        up_to = last if batches is None else min(last, position + batches)
        return (self.log.added(position, up_to) if up_to > position else None), up_to

    def read(self, batches: int | None = None) -> bool:
        """Take over the pending rows and move on; false if there were no new batches."""
        rows, up_to = self.pending(batches)
        if rows is None:
            return False
        attempt = "a" + uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.rows_path}/attempt={attempt}")
        self.log.spark.range(1).select(F.lit(up_to).cast("long").alias("up_to_batch"), F.lit(attempt).alias("attempt")) \
            .coalesce(1).write.mode("append").parquet(self.positions_path)
        return True

    def rows(self) -> DataFrame | None:
        """Everything this consumer has read in completed reads."""
        rows, done = try_read(self.log.spark, self.rows_path), try_read(self.log.spark, self.positions_path)
        if rows is None or done is None:
            return None
        return rows.join(done.select("attempt"), "attempt", "left_semi").drop("attempt")
