"""Reports over retail sales and stock whose rows carry the columns of their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import read_table


def shipping_delays(spark: SparkSession, tables_dir: str, first: str = "2001-03-01", last: str = "2002-02-28") -> DataFrame:
    """Web order lines shipped in a period by days from sale to shipping, per warehouse, mode and site."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("channel") == "web") & F.col("ship_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        & F.col("warehouse_name").isNotNull() & F.col("ship_mode").isNotNull() & F.col("outlet_name").isNotNull())
    delay = F.datediff("ship_date", "sold_date")
    return sales.groupBy(F.substring("warehouse_name", 1, 20).alias("warehouse_name"), F.col("ship_mode").alias("sm_type"),
                         F.col("outlet_name").alias("web_name")).agg(
        F.count_if(delay <= 30).alias("days_30"), F.count_if((delay > 30) & (delay <= 60)).alias("days_31_60"),
        F.count_if((delay > 60) & (delay <= 90)).alias("days_61_90"), F.count_if((delay > 90) & (delay <= 120)).alias("days_91_120"),
        F.count_if(delay > 120).alias("days_over_120"))


SHIPPING_DELAYS_SQL = """
SELECT left(warehouse_name, 20) AS warehouse_name, ship_mode AS sm_type, outlet_name AS web_name,
       count(*) FILTER (ship_date - sold_date <= 30) AS days_30,
       count(*) FILTER (ship_date - sold_date BETWEEN 31 AND 60) AS days_31_60,
       count(*) FILTER (ship_date - sold_date BETWEEN 61 AND 90) AS days_61_90,
       count(*) FILTER (ship_date - sold_date BETWEEN 91 AND 120) AS days_91_120,
       count(*) FILTER (ship_date - sold_date > 120) AS days_over_120
FROM ds_sales
WHERE channel = 'web' AND ship_date BETWEEN DATE '2001-03-01' AND DATE '2002-02-28'
  AND warehouse_name IS NOT NULL AND ship_mode IS NOT NULL AND outlet_name IS NOT NULL
GROUP BY ALL
"""


def stock_around_price_change(spark: SparkSession, tables_dir: str, changed: str = "2000-05-19", days: int = 30,
                              low: str = "0.99", high: str = "1.49") -> DataFrame:
    """Stock of cheap items per warehouse before and after a day, where it stayed within two thirds to three halves."""
    day = F.lit(changed).cast("date")
    stock = read_table(spark, tables_dir, "ds_inventory").where(
        F.col("inv_date").between(F.date_sub(day, days), F.date_add(day, days))
        & F.col("i_current_price").between(F.lit(low).cast("decimal(7,2)"), F.lit(high).cast("decimal(7,2)")))
    held = F.coalesce("quantity_on_hand", F.lit(0))
    sums = stock.groupBy(F.col("warehouse_name").alias("w_warehouse_name"), "i_item_id").agg(
        F.sum(F.when(F.col("inv_date") < day, held).otherwise(0)).alias("inv_before"),
        F.sum(F.when(F.col("inv_date") >= day, held).otherwise(0)).alias("inv_after"))
    return sums.where("inv_before > 0 AND 3 * inv_after >= 2 * inv_before AND 2 * inv_after <= 3 * inv_before")


STOCK_AROUND_PRICE_CHANGE_SQL = """
SELECT warehouse_name AS w_warehouse_name, i_item_id,
       coalesce(sum(quantity_on_hand) FILTER (inv_date < DATE '2000-05-19'), 0)::BIGINT AS inv_before,
       coalesce(sum(quantity_on_hand) FILTER (inv_date >= DATE '2000-05-19'), 0)::BIGINT AS inv_after
FROM ds_inventory
WHERE inv_date BETWEEN DATE '2000-04-19' AND DATE '2000-06-18' AND i_current_price BETWEEN 0.99 AND 1.49
GROUP BY ALL
HAVING inv_before > 0 AND 3 * inv_after >= 2 * inv_before AND 2 * inv_after <= 3 * inv_before
"""


def unsteady_stock(spark: SparkSession, tables_dir: str, year: int = 2001, month: int = 1, least: float = 1.0,
                   least_first: float = 1.0) -> DataFrame:
    """Items whose stock in a warehouse varied by more than `least` times its mean in a month and in the next.

    In the first month it must also have varied by more than `least_first` times its mean.
    """
    stock = read_table(spark, tables_dir, "ds_inventory").where(
        (F.year("inv_date") == year) & F.month("inv_date").isin(month, month + 1))
    keys = [F.col("warehouse_sk").alias("w_warehouse_sk"), F.col("item_sk").alias("i_item_sk")]

    def varied(number: int, at: int) -> DataFrame:
        mean, spread = F.avg("quantity_on_hand"), F.stddev_samp("quantity_on_hand")
        return (stock.where(F.month("inv_date") == at).groupBy(*keys)
                .agg(mean.alias(f"mean_{number}"), F.try_divide(spread, mean).alias(f"cov_{number}"))
                .where(F.col(f"cov_{number}") > least))

    return varied(1, month).where(F.col("cov_1") > least_first).join(varied(2, month + 1), ["w_warehouse_sk", "i_item_sk"])


UNSTEADY_STOCK_SQL = """
WITH months AS (
    SELECT warehouse_sk, item_sk, month(inv_date) AS m, avg(quantity_on_hand) AS mean,
           stddev_samp(quantity_on_hand) / nullif(avg(quantity_on_hand), 0) AS cov
    FROM ds_inventory WHERE inv_date BETWEEN DATE '2001-01-01' AND DATE '2001-02-28' GROUP BY ALL)
SELECT a.warehouse_sk AS w_warehouse_sk, a.item_sk AS i_item_sk, a.mean AS mean_1, a.cov AS cov_1, b.mean AS mean_2, b.cov AS cov_2
FROM months a JOIN months b USING (warehouse_sk, item_sk)
WHERE a.m = 1 AND b.m = 2 AND a.cov > 1 AND b.cov > 1
"""


def very_unsteady_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose stock in a warehouse varied very strongly in January 2001 and strongly in February."""
    return unsteady_stock(spark, tables_dir, least_first=1.5)


VERY_UNSTEADY_STOCK_SQL = f"SELECT * FROM ({UNSTEADY_STOCK_SQL}) WHERE cov_1 > 1.5"


def category_item_sales(spark: SparkSession, tables_dir: str, category: str = "Jewelry", first: str = "1999-09-01",
                        last: str = "1999-09-30", gmt_offset: int = -6, key: str = "i_item_id") -> DataFrame:
    """Sales over all channels of every item known in a category, in a period, to buyers of one time zone.

    With another `key`, such as the manufacturer, all items count whose key is known in the category.
    """
    sales = read_table(spark, tables_dir, "ds_sales")
    items = sales.where(F.col("i_category") == category).select(key).distinct()
    sold = sales.where(F.col("sold_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
                       & (F.col("ca_gmt_offset") == gmt_offset))
    return (sold.join(items, key, "left_semi").groupBy(key)
            .agg(F.sum("ext_sales_price").cast("decimal(20,2)").alias("total_sales")))


CATEGORY_ITEM_SALES_SQL = """
SELECT i_item_id, sum(ext_sales_price)::DECIMAL(20,2) AS total_sales
FROM ds_sales
WHERE sold_date BETWEEN DATE '1999-09-01' AND DATE '1999-09-30' AND ca_gmt_offset = -6
  AND i_item_id IN (SELECT i_item_id FROM ds_sales WHERE i_category = 'Jewelry')
GROUP BY i_item_id
"""


def manufacturer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in July 1999 of all manufacturers that make electronics, to buyers in the east."""
    return category_item_sales(spark, tables_dir, "Electronics", "1999-07-01", "1999-07-31", gmt_offset=-5, key="i_manufact_id")


MANUFACTURER_SALES_SQL = """
SELECT i_manufact_id, sum(ext_sales_price)::DECIMAL(20,2) AS total_sales
FROM ds_sales
WHERE year(sold_date) = 1999 AND month(sold_date) = 7 AND ca_gmt_offset = -5
  AND i_manufact_id IN (SELECT i_manufact_id FROM ds_sales WHERE i_category = 'Electronics')
GROUP BY i_manufact_id
"""
