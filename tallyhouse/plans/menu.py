"""Food-truck menu: typed load with a parsed JSON column, profit, ingredients, column changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import documents as J
from tallyhouse.operators.columns import add_column, apply_defaults, drop_columns
from tallyhouse.operators.merge import update_where
from tallyhouse.session import new_work_dir, table_path
from tallyhouse.sources.tables import write_table

# Fixed layout of the menu export; money stays decimal.
MENU_SCHEMA = T.StructType([
    T.StructField("menu_id", T.DecimalType(19, 0)),
    T.StructField("menu_type_id", T.DecimalType(38, 0)),
    T.StructField("menu_type", T.StringType()),
    T.StructField("truck_brand_name", T.StringType()),
    T.StructField("menu_item_id", T.DecimalType(38, 0)),
    T.StructField("menu_item_name", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("item_subcategory", T.StringType()),
    T.StructField("cost_of_goods_usd", T.DecimalType(38, 4)),
    T.StructField("sale_price_usd", T.DecimalType(38, 4)),
    T.StructField("menu_item_health_metrics_obj", T.StringType()),
])
METRICS = "menu_item_health_metrics_obj"

# Layout of the price list that is handed to the trucks.
PRICE_LIST = {"menu_id": "decimal(19,0)", "menu_item_name": "string", "truck_brand_name": "string", "sale_price_usd": "decimal(38,4)",
              "currency": "string", "valid_until": "date"}


def read_menu(spark: SparkSession, path: str) -> DataFrame:
    """The menu read with its fixed schema, the health-metrics text parsed to VARIANT."""
    return spark.read.schema(MENU_SCHEMA).parquet(path).withColumn(METRICS, J.parse(F.col(METRICS)))


def item_profit(menu: DataFrame) -> DataFrame:
    """Exact profit per item and the size of the first metrics element's ingredient list."""
    return menu.select(
        "menu_id", "menu_item_id", "menu_item_name", "truck_brand_name",
        (F.col("sale_price_usd") - F.col("cost_of_goods_usd")).cast("decimal(38,4)").alias("profit_usd"),
        J.array_length(F.col(METRICS), "$.menu_item_health_metrics[0].ingredients").alias("n_ingredients"),
    )


def ingredients(menu: DataFrame) -> DataFrame:
    """One row per element of each item's health-metrics list, with its ingredient array."""
    flat = menu.select("menu_id", "menu_item_id", "menu_item_name",
                       F.posexplode(J.array_at(F.col(METRICS), "$.menu_item_health_metrics")).alias("metric_index", "m"))
    return flat.select("menu_id", "menu_item_id", "menu_item_name", F.col("metric_index").cast("int"),
                       J.get(F.col("m"), "$.ingredients", "array<string>").alias("ingredients"))


def brand_items(menu: DataFrame, brand: str) -> DataFrame:
    """Items of one truck brand (exact name), money as stored."""
    return menu.where(F.col("truck_brand_name") == brand).select(
        "menu_id", "menu_item_id", "menu_item_name", "item_category", "cost_of_goods_usd", "sale_price_usd")


def price_list(menu: DataFrame, times_cost: int) -> DataFrame:
    """The menu as a price list; items sold below `times_cost` times their cost are raised to that.

    Items without a cost or a price keep what they have.
    """
    least = (F.col("cost_of_goods_usd") * times_cost).cast("decimal(38,4)")
    raised = update_where(menu, {"sale_price_usd": least}, F.col("sale_price_usd") < least)
    return apply_defaults(raised, {"currency": F.lit("USD")}, PRICE_LIST)


def save_menu(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Replace the stored menu table with a typed read of the export, then read it back."""
    read_menu(spark, source_path).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)


def menu_program(session: SparkSession, source_path: str, target_path: str, brand: str = "Frost Byte") -> DataFrame:
    """Entry-point program: typed read, replace the stored menu, return one brand's items."""
    return brand_items(save_menu(session, source_path, target_path), brand)


# ---------------------------------------------------------------- queries

def menu_item_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = save_menu(spark, table_path(tables_dir, "menu_items"), f"{new_work_dir(spark, 'menu')}/menu")
    return item_profit(stored)


def menu_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingredients(read_menu(spark, table_path(tables_dir, "menu_items")))


def menu_brand_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return menu_program(spark, table_path(tables_dir, "menu_items"), f"{new_work_dir(spark, 'menu-entry')}/menu")


def table_column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the menu, then add a defaulted flag and an empty note, and drop a column.

    Every row present before the change gets the default (`is_seasonal` = false) or
    NULL (`promo_note`); `menu_type_id` is dropped. Each version is its own folder.
    """
    work = new_work_dir(spark, "menu-columns")
    v1 = write_table(read_menu(spark, table_path(tables_dir, "menu_items")).drop(METRICS), f"{work}/menu_v1")
    changed = drop_columns(
        add_column(add_column(spark.read.parquet(v1), "is_seasonal", "boolean", default=False),
                   "promo_note", "string"),
        "menu_type_id")
    v2 = write_table(changed, f"{work}/menu_v2")
    return spark.read.parquet(v2)


def menu_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price list in which every item sells for at least three times its cost, stored as a table of its own."""
    made = price_list(read_menu(spark, table_path(tables_dir, "menu_items")), times_cost=3)
    return spark.read.parquet(write_table(made, f"{new_work_dir(spark, 'price-list')}/price_list"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB)

ITEM_PROFIT_SQL = r"""
SELECT menu_id, menu_item_id, menu_item_name, truck_brand_name,
       (sale_price_usd - cost_of_goods_usd)::DECIMAL(38, 4) AS profit_usd,
       CASE WHEN json_valid(menu_item_health_metrics_obj)
             AND json_type(menu_item_health_metrics_obj, '$.menu_item_health_metrics[0].ingredients') = 'ARRAY'
            THEN json_array_length(menu_item_health_metrics_obj, '$.menu_item_health_metrics[0].ingredients')::INTEGER
       END AS n_ingredients
FROM menu_items"""

MENU_INGREDIENTS_SQL = r"""
WITH m AS (
    SELECT menu_id, menu_item_id, menu_item_name, menu_item_health_metrics_obj AS obj
    FROM menu_items
    WHERE json_valid(menu_item_health_metrics_obj)
      AND json_type(menu_item_health_metrics_obj, '$.menu_item_health_metrics') = 'ARRAY'
),
e AS (SELECT *, unnest(range(0, json_array_length(obj, '$.menu_item_health_metrics')::BIGINT)) AS i FROM m)
SELECT menu_id, menu_item_id, menu_item_name, i::INTEGER AS metric_index,
       CASE WHEN json_type(obj, '$.menu_item_health_metrics[' || i || '].ingredients') = 'ARRAY'
            THEN CAST(json_extract(obj, '$.menu_item_health_metrics[' || i || '].ingredients') AS VARCHAR[]) END
           AS ingredients
FROM e"""

BRAND_ITEMS_SQL = r"""
SELECT menu_id, menu_item_id, menu_item_name, item_category, cost_of_goods_usd, sale_price_usd
FROM menu_items WHERE truck_brand_name = 'Frost Byte'"""

PRICE_LIST_SQL = """
SELECT menu_id, menu_item_name, truck_brand_name,
       CASE WHEN sale_price_usd < 3 * cost_of_goods_usd THEN 3 * cost_of_goods_usd ELSE sale_price_usd END AS sale_price_usd,
       'USD' AS currency, NULL::DATE AS valid_until
FROM menu_items"""
