"""Local data joined to shared reference data through computed keys.

- Country names kept by a local team are matched to the shared nation and region
  lists on a normalised key.
- A clothing catalogue joins products to their image files (by a key computed from
  the file name), lists every size, and falls back to a default upsell text.
- Daily store sales exported as Parquet are loaded with their row number inside the
  file, dates converted from epoch seconds and the load time stamped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def name_key(c: Column) -> Column:
    """Upper-case name with each run of non-alphanumeric characters turned into one '_'."""
    return F.upper(F.regexp_replace(F.trim(c), r"[^A-Za-z0-9]+", "_"))


def match_countries(local: DataFrame, nation: DataFrame, region: DataFrame, name: str = "local_name") -> DataFrame:
    """Each local country name with the nation and region it matches (NULLs when none)."""
    nations = nation.select(name_key(F.col("n_name")).alias("country_key"), "n_nationkey",
                                              F.col("n_name").alias("nation_name"), "n_regionkey")
    regions = region.select(F.col("r_regionkey").alias("n_regionkey"),
                                              F.col("r_name").alias("region_name"))
    keyed = local.select(F.col(name).alias("local_name"), name_key(F.col(name)).alias("country_key"))
    return keyed.join(nations, "country_key", "left").join(regions, "n_regionkey", "left").select(
        "local_name", "country_key", "n_nationkey", "nation_name", "region_name")


def product_catalog(products: DataFrame, image_files: DataFrame, sizes: DataFrame, upsells: DataFrame) -> DataFrame:
    """One row per product and size, with its image file, the full size list and an upsell text.

    Products meet image files on a key computed from the file's base name. The size
    chart becomes one ordered list, which every product reads as a scalar subquery.
    Products without a mapped upsell get a fallback text.
    """
    ordered = F.array_sort(F.collect_list(F.struct("size_order", "size")))
    chart = sizes.agg(F.transform(ordered, lambda s: s["size"]).alias("sizes"))
    files = image_files.select(
        F.col("relative_path").alias("image_file"),
        name_key(F.regexp_extract(F.col("relative_path"), r"([^/]+?)(\.[^./]*)?$", 1)).alias("_key"))
    with_image = products.select("*", name_key(F.col("product")).alias("_key")).join(files, "_key", "left")
    sized = with_image.select("product", "price", "image_file", chart.scalar().alias("_sizes")).select(
        "product", "price", "image_file", F.explode("_sizes").alias("size"), F.array_join("_sizes", ", ").alias("sizes_available"))
    up = upsells.select(F.col("product").alias("_p"), "upsell_product_code")
    return sized.join(up, sized["product"] == up["_p"], "left").select(
        "product", "image_file", "size", "sizes_available", "price",
        F.coalesce(F.concat(F.lit("Pair it with "), F.col("upsell_product_code")),
                   F.concat(F.lit("Ask about our other "), F.lower(F.col("product")))).alias("upsell_text"))


def load_daily_sales(spark: SparkSession, paths: str | Sequence[str], load_time: Column | None = None) -> DataFrame:
    """Pieces sold per day, shop and product, from Parquet exports that give a day as its first epoch second.

    `file_row` is a row's position inside its file, from 1; `sale_date` is a UTC date; `loaded_at` is the same in all rows.
    """
    exports = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    return exports.select(
        F.date_from_unix_date(F.floor(F.col("day_start") / 86400).cast("int")).alias("sale_date"),
        F.col("shop").cast("bigint").alias("shop_id"), F.col("product").cast("bigint").alias("product_id"), "shelf", "kind",
        F.col("pieces").cast("bigint").alias("pieces_sold"), (F.col("_metadata.row_index") + 1).alias("file_row"),
        (F.localtimestamp() if load_time is None else load_time).alias("loaded_at"))
