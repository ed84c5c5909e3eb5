"""Reports on how customers, brands and outlets develop: growth by channel, returned and reordered items, profit after returns.

They read `ds_sales` and `ds_returns`, whose rows carry the columns of their dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import read_table

LINE = ["channel", "order_number", "item_sk"]
BRAND = ["i_brand_id", "i_class_id", "i_category_id"]
STORE_ITEM = ["i_item_id", "i_item_desc", "s_store_id", "s_store_name"]


def _between(day: str, period: tuple[str, str]) -> Column:
    return F.col(day).between(*[F.lit(end).cast("date") for end in period])


def _money(amount: Column) -> Column:
    return amount.cast("decimal(20,2)")


def web_growth_customers(spark: SparkSession, tables_dir: str, year: int = 1999, figure: str = "ext_list_price - ext_discount_amt",
                         total: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Customers whose web purchases grew faster into the next year than their store purchases.

    Purchases are measured by `total` over `figure`. Growth is compared by cross-multiplication, so no quotient is rounded.
    """
    sales = read_table(spark, tables_dir, "ds_sales").where(
        F.col("c_customer_id").isNotNull() & _between("sold_date", (f"{year}-01-01", f"{year + 1}-12-31")))
    totals = sales.groupBy("c_customer_id", "c_first_name", "c_last_name", "c_login").agg(*[
        total(F.when((F.col("channel") == channel) & (F.year("sold_date") == year + step), F.expr(figure))).alias(f"{channel}_{step}")
        for channel in ("store", "web") for step in (0, 1)])
    return totals.where("store_0 > 0 AND web_0 > 0 AND web_1 * store_0 > store_1 * web_0").select(
        F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("customer_first_name"),
        F.col("c_last_name").alias("customer_last_name"), F.col("c_login").alias("customer_login"))


WEB_GROWTH_CUSTOMERS_SQL = """
WITH years AS (
    SELECT c_customer_id, c_first_name, c_last_name, c_login, channel, year(sold_date) - 1999 AS y, sum(ext_list_price - ext_discount_amt) AS v
    FROM ds_sales WHERE c_customer_id IS NOT NULL AND year(sold_date) IN (1999, 2000) GROUP BY ALL)
SELECT c_customer_id AS customer_id, c_first_name AS customer_first_name, c_last_name AS customer_last_name, c_login AS customer_login
FROM years GROUP BY c_customer_id, c_first_name, c_last_name, c_login
HAVING max(v) FILTER (channel = 'web' AND y = 1) / max(v) FILTER (channel = 'web' AND y = 0 AND v > 0)
     > max(v) FILTER (channel = 'store' AND y = 1) / max(v) FILTER (channel = 'store' AND y = 0 AND v > 0)
"""


def web_floor_growth_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose smallest web payment grew faster from 2001 to 2002 than their smallest store payment."""
    return web_growth_customers(spark, tables_dir, 2001, "net_paid", F.min).drop("customer_login")


WEB_FLOOR_GROWTH_CUSTOMERS_SQL = (WEB_GROWTH_CUSTOMERS_SQL.replace("1999, 2000", "2001, 2002").replace("1999", "2001")
                                  .replace("sum(ext_list_price - ext_discount_amt)", "min(net_paid)").replace(", c_login AS customer_login", ""))


def _returned_and_reordered(spark: SparkSession, tables_dir: str, sold: tuple[str, str], returned: tuple[str, str],
                            ordered: tuple[str, str]) -> DataFrame:
    """Store sales with their return and every catalog order of the item by the same customer."""
    sales, returns = read_table(spark, tables_dir, "ds_sales"), read_table(spark, tables_dir, "ds_returns")
    store = sales.where((F.col("channel") == "store") & F.col("outlet_id").isNotNull() & _between("sold_date", sold)).select(
        "order_number", "item_sk", "customer_sk", "i_item_id", "i_item_desc", F.col("outlet_id").alias("s_store_id"),
        F.col("outlet_name").alias("s_store_name"), F.col("quantity").alias("sold"), F.col("net_profit").alias("gain"))
    back = returns.where((F.col("channel") == "store") & _between("returned_date", returned)).select(
        "order_number", "item_sk", "customer_sk", F.col("return_quantity").alias("back"), "net_loss")
    orders = sales.where((F.col("channel") == "catalog") & _between("sold_date", ordered)).select(
        "item_sk", "customer_sk", F.col("quantity").alias("ordered"), F.col("net_profit").alias("later_gain"))
    return store.join(back, ["order_number", "item_sk", "customer_sk"]).join(orders, ["item_sk", "customer_sk"])


_REORDERED_SQL = """
FROM ds_sales s
JOIN ds_returns r ON r.channel = 'store' AND s.order_number = r.order_number AND s.item_sk = r.item_sk AND s.customer_sk = r.customer_sk
JOIN ds_sales c ON c.channel = 'catalog' AND c.item_sk = s.item_sk AND c.customer_sk = s.customer_sk
WHERE s.channel = 'store' AND s.outlet_id IS NOT NULL AND s.sold_date BETWEEN DATE '{0}' AND DATE '{1}'
  AND r.returned_date BETWEEN DATE '{0}' AND DATE '{2}' AND c.sold_date BETWEEN DATE '{0}' AND DATE '{3}'
GROUP BY s.i_item_id, s.i_item_desc, s.outlet_id, s.outlet_name
"""


def reordered_item_profit(spark: SparkSession, tables_dir: str, first: str = "2002-04-01", sold_until: str = "2002-04-30",
                          until: str = "2002-10-31") -> DataFrame:
    """Lowest profits and losses of items bought in a store, returned, and ordered from the catalog by the same customer."""
    lines = _returned_and_reordered(spark, tables_dir, (first, sold_until), (first, until), (first, until))
    return lines.groupBy(*STORE_ITEM).agg(F.min("gain").alias("store_sales_profit"), F.min("net_loss").alias("store_returns_loss"),
                                          F.min("later_gain").alias("catalog_sales_profit"))


REORDERED_ITEM_PROFIT_SQL = """
SELECT s.i_item_id, s.i_item_desc, s.outlet_id AS s_store_id, s.outlet_name AS s_store_name, min(s.net_profit) AS store_sales_profit,
       min(r.net_loss) AS store_returns_loss, min(c.net_profit) AS catalog_sales_profit""" + _REORDERED_SQL.format(
    "2002-04-01", "2002-04-30", "2002-10-31", "2002-10-31")


def reordered_item_quantities(spark: SparkSession, tables_dir: str, first: str = "2000-04-01", sold_until: str = "2000-04-30",
                              returned_until: str = "2000-07-31", until: str = "2002-12-31") -> DataFrame:
    """Pieces of items bought in a store, returned, and ordered from the catalog by the same customer within three years."""
    lines = _returned_and_reordered(spark, tables_dir, (first, sold_until), (first, returned_until), (f"{first[:4]}-01-01", until))
    return lines.groupBy(*STORE_ITEM).agg(F.sum("sold").alias("store_sales_quantity"), F.sum("back").alias("store_returns_quantity"),
                                          F.sum("ordered").alias("catalog_sales_quantity"))


REORDERED_ITEM_QUANTITIES_SQL = """
SELECT s.i_item_id, s.i_item_desc, s.outlet_id AS s_store_id, s.outlet_name AS s_store_name, sum(s.quantity)::BIGINT AS store_sales_quantity,
       sum(r.return_quantity)::BIGINT AS store_returns_quantity, sum(c.quantity)::BIGINT AS catalog_sales_quantity""" + _REORDERED_SQL.format(
    "2000-04-01", "2000-04-30", "2000-07-31", "2002-12-31").replace("c.sold_date BETWEEN DATE '2000-04-01'", "c.sold_date BETWEEN DATE '2000-01-01'")


def brands_in_two_years(spark: SparkSession, tables_dir: str, first_year: int = 1998,
                        weeks: tuple[str, str] = ("1998-12-28", "1999-12-27")) -> DataFrame:
    """Brands of all channels whose store sales were above the average sale in a week and in the same week a year later.

    `weeks` are the Mondays on which the weeks start.
    """
    amount = F.col("quantity") * F.col("list_price")
    period = read_table(spark, tables_dir, "ds_sales").where(_between("sold_date", (f"{first_year}-01-01", f"{first_year + 2}-12-31")))
    in_all = period.groupBy(*BRAND).agg(F.count_distinct("channel").alias("channels")).where("channels = 3")
    week = [F.col("sold_date").between(F.lit(day).cast("date"), F.date_add(F.lit(day).cast("date"), 6)) for day in weeks]
    lines = period.where((F.col("channel") == "store") & (week[0] | week[1])).join(in_all, BRAND, "left_semi")
    mean = period.agg(F.avg(amount)).scalar()
    totals = lines.groupBy(*BRAND).agg(*[figure for name, chosen in (("ty", week[1]), ("ly", week[0])) for figure in (
        _money(F.sum(F.when(chosen, amount))).alias(f"{name}_sales"), F.count_if(chosen).alias(f"{name}_number_sales"))])
    return totals.where((F.col("ty_sales") > mean) & (F.col("ly_sales") > mean))


BRANDS_IN_TWO_YEARS_SQL = """
WITH period AS (SELECT *, quantity * list_price AS amount FROM ds_sales WHERE year(sold_date) BETWEEN 1998 AND 2000),
weeks AS (
    SELECT i_brand_id, i_class_id, i_category_id, sold_date >= DATE '1999-12-27' AS later, sum(amount) AS sales, count(*) AS n
    FROM period
    WHERE channel = 'store' AND (sold_date BETWEEN DATE '1998-12-28' AND DATE '1999-01-03' OR sold_date BETWEEN DATE '1999-12-27' AND DATE '2000-01-02')
      AND (i_brand_id, i_class_id, i_category_id) IN (
          SELECT (i_brand_id, i_class_id, i_category_id) FROM period GROUP BY ALL HAVING count(DISTINCT channel) = 3)
    GROUP BY ALL HAVING sum(amount) > (SELECT avg(amount) FROM period))
SELECT i_brand_id, i_class_id, i_category_id, t.sales AS ty_sales, t.n AS ty_number_sales, l.sales AS ly_sales, l.n AS ly_number_sales
FROM weeks t JOIN weeks l USING (i_brand_id, i_class_id, i_category_id) WHERE t.later AND NOT l.later
"""


def promoted_outlet_profit(spark: SparkSession, tables_dir: str, period: tuple[str, str] = ("2002-08-04", "2002-09-03"),
                           above: int = 50) -> DataFrame:
    """Sales, their returns and profit per outlet, for promoted goods listed above a price, with subtotals per channel and over all."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        _between("sold_date", period) & (F.col("list_price") > above) & F.col("promo_sk").isNotNull() & F.col("outlet_id").isNotNull())
    returns = read_table(spark, tables_dir, "ds_returns").select(*LINE, "return_amount", "net_loss")
    name = F.when(F.col("channel") == "catalog", "catalog_page").when(F.col("channel") == "web", "web_site").otherwise("store")
    zero = F.lit(0).cast("decimal(7,2)")
    lines = sales.join(returns, LINE, "left").select(
        F.concat("channel", F.lit(" channel")).alias("channel"), F.concat(name, "outlet_id").alias("id"), "ext_sales_price",
        F.coalesce("return_amount", zero).alias("returned"), (F.col("net_profit") - F.coalesce("net_loss", zero)).alias("gain"))
    return lines.rollup("channel", "id").agg(_money(F.sum("ext_sales_price")).alias("sales"), _money(F.sum("returned")).alias("returns"),
                                             _money(F.sum("gain")).alias("profit"))


PROMOTED_OUTLET_PROFIT_SQL = """
SELECT channel || ' channel' AS channel,
       CASE channel WHEN 'web' THEN 'web_site' WHEN 'catalog' THEN 'catalog_page' ELSE 'store' END || s.outlet_id AS id,
       sum(ext_sales_price) AS sales, sum(coalesce(return_amount, 0)) AS returns, sum(net_profit - coalesce(net_loss, 0)) AS profit
FROM ds_sales s LEFT JOIN ds_returns r USING (channel, order_number, item_sk)
WHERE sold_date BETWEEN DATE '2002-08-04' AND DATE '2002-09-03' AND list_price > 50 AND promo_sk IS NOT NULL AND s.outlet_id IS NOT NULL
GROUP BY ROLLUP (1, 2)
"""
