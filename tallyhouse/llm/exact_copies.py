"""Exact copies by progressive refinement: length, then the hash of a prefix, then of the whole.

A text whose length no other text has is done after the first step, and only texts that still
share length and prefix are grouped by their full hash. Groups are counted before they are
shuffled, so a text held by a third of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shared_root

PREFIX_CHARS = 256


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys occur more than once."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return rows.join(repeated, keys, "left_semi")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the one with the
    largest id stays, with every row that repeats this id; a null id counts as the smallest.
    An empty table gives an empty result; other columns are not read.
    """
    shared_root(docs.sparkSession)  # makes sure that a checkpoint folder is known
    content = F.coalesce(F.col(text), F.lit(""))
    # Digests are part of the result, so all texts are read once and only digests move on.
    read = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(content).alias("_size"),
                       F.xxhash64(F.substring(content, 1, PREFIX_CHARS)).alias("_prefix"),
                       F.sha2(content.cast("binary"), 256).alias("text_sha256")).checkpoint()
    left = _shared(_shared(read.select("_size", "_prefix", "text_sha256", "doc_id"), ["_size"]), ["_size", "_prefix"])
    groups = (left.groupBy("text_sha256").agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_group"))
              .where("_group > 1").withColumnRenamed("text_sha256", "_sha"))
    joined = read.join(groups, read["text_sha256"] == groups["_sha"], "left")
    keep = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("_group", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
