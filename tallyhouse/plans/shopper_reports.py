"""Reports on who buys what, at which prices, and from how much stock.

They read `ds_sales` and `ds_inventory`, whose rows carry the columns of their dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.existence import where_any_exists
from tallyhouse.session import read_table

TRAITS = ["cd_gender", "cd_marital_status", "cd_education_status", "cd_purchase_estimate", "cd_credit_rating"]
PRODUCT_LEVELS = ["i_product_name", "i_brand", "i_class", "i_category"]

# Quantities of each band, and where its list price or its wholesale cost must start.
PRICE_BANDS = {"b1": (0, 5, 173, 4), "b2": (6, 10, 148, 54), "b3": (11, 15, 114, 20),
               "b4": (16, 20, 120, 41), "b5": (21, 25, 42, 8), "b6": (26, 30, 22, 48)}
PRICE_SPAN, COST_SPAN = 10, 20

# What a channel's lines may lack, and the name under which the report lists it.
GAPS = {"store": ("hd_buy_potential", "ss_hdemo_sk"), "web": ("ship_mode", "ws_ship_mode_sk"),
        "catalog": ("customer_sk", "cs_ship_customer_sk")}


def _days(first: str, last: str) -> Column:
    return F.col("sold_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def multichannel_shoppers(spark: SparkSession, tables_dir: str, first: str = "2002-03-01", last: str = "2002-06-30") -> DataFrame:
    """Demographics of store customers who also bought by web or catalog in the period, each counted once per row."""
    sales = read_table(spark, tables_dir, "ds_sales").where(_days(first, last))
    store = sales.where("channel = 'store'").dropna(subset=TRAITS)
    other = [sales.where(F.col("channel") == channel).select("customer_sk") for channel in ("web", "catalog")]
    shoppers = where_any_exists(store, ["customer_sk"], *other).select("customer_sk", *TRAITS).distinct()
    counted = shoppers.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    gender, status, education, estimate, rating = TRAITS
    return counted.select(gender, status, education, F.col("n").alias("cnt1"), F.col(estimate).cast("long").alias(estimate),
                          F.col("n").alias("cnt2"), rating, F.col("n").alias("cnt3"))


MULTICHANNEL_SHOPPERS_SQL = """
WITH s AS (SELECT * FROM ds_sales WHERE sold_date BETWEEN DATE '2002-03-01' AND DATE '2002-06-30')
SELECT cd_gender, cd_marital_status, cd_education_status, count(DISTINCT customer_sk) AS cnt1, cd_purchase_estimate::BIGINT AS cd_purchase_estimate,
       count(DISTINCT customer_sk) AS cnt2, cd_credit_rating, count(DISTINCT customer_sk) AS cnt3
FROM s WHERE channel = 'store' AND customer_sk IN (SELECT customer_sk FROM s WHERE channel <> 'store' AND customer_sk IS NOT NULL)
  AND cd_gender IS NOT NULL AND cd_marital_status IS NOT NULL AND cd_education_status IS NOT NULL
  AND cd_purchase_estimate IS NOT NULL AND cd_credit_rating IS NOT NULL
GROUP BY cd_gender, cd_marital_status, cd_education_status, cd_purchase_estimate, cd_credit_rating
"""


def active_shoppers_by_state(spark: SparkSession, tables_dir: str, first: str = "2002-01-01", last: str = "2002-09-30") -> DataFrame:
    """Purchase estimates by home state, gender and marital status of store customers who also bought by web or catalog.

    Each customer counts once per row; customers without an estimate count, but add nothing to the statistics.
    """
    sales = read_table(spark, tables_dir, "ds_sales").where(_days(first, last))
    other = [sales.where(F.col("channel") == channel).select("customer_sk") for channel in ("web", "catalog")]
    who = ["c_state", "cd_gender", "cd_marital_status"]
    shoppers = (where_any_exists(sales.where("channel = 'store'"), ["customer_sk"], *other)
                .groupBy(*who, "customer_sk").agg(F.max("cd_purchase_estimate").alias("estimate")))
    return shoppers.groupBy(*who).agg(F.count(F.lit(1)).alias("customers"), F.min("estimate").cast("long").alias("lowest"),
                                      F.max("estimate").cast("long").alias("highest"), F.avg("estimate").alias("average"))


ACTIVE_SHOPPERS_SQL = """
WITH s AS (SELECT * FROM ds_sales WHERE sold_date BETWEEN DATE '2002-01-01' AND DATE '2002-09-30'),
one AS (SELECT c_state, cd_gender, cd_marital_status, customer_sk, max(cd_purchase_estimate) AS e FROM s
        WHERE channel = 'store' AND customer_sk IN (SELECT customer_sk FROM s WHERE channel <> 'store' AND customer_sk IS NOT NULL) GROUP BY ALL)
SELECT c_state, cd_gender, cd_marital_status, count(*) AS customers, min(e)::BIGINT AS lowest, max(e)::BIGINT AS highest, avg(e) AS average
FROM one GROUP BY c_state, cd_gender, cd_marital_status
"""


def web_sales_by_state(spark: SparkSession, tables_dir: str, first: str = "2001-04-01", last: str = "2001-06-30",
                       states: tuple[str, ...] = ("CA", "GA", "TX"), categories: tuple[str, ...] = ("Jewelry", "Music")) -> DataFrame:
    """Web sales of a quarter per state of the address: everything sold to some states, elsewhere all versions of items in some categories."""
    sales = read_table(spark, tables_dir, "ds_sales")
    items = sales.where(F.col("i_category").isin(*categories)).select("i_item_id")
    web = sales.where((F.col("channel") == "web") & _days(first, last)).alias("_web")
    wanted = F.col("ca_state").isin(*states) | items.where(F.col("i_item_id") == F.col("_web.i_item_id").outer()).exists()
    return web.where(wanted).groupBy("ca_state").agg(F.sum("sales_price").cast("decimal(20,2)").alias("sales"))


WEB_SALES_BY_STATE_SQL = """
SELECT ca_state, sum(sales_price) AS sales FROM ds_sales
WHERE channel = 'web' AND sold_date BETWEEN DATE '2001-04-01' AND DATE '2001-06-30'
  AND (coalesce(ca_state IN ('CA', 'GA', 'TX'), false) OR i_item_id IN (SELECT i_item_id FROM ds_sales WHERE i_category IN ('Jewelry', 'Music')))
GROUP BY ca_state
"""


def best_customer_orders(spark: SparkSession, tables_dir: str, month: tuple[str, str] = ("2000-02-01", "2000-02-29"),
                         years: tuple[str, str] = ("2000-01-01", "2003-12-31"), least_percent: int = 95,
                         more_than: int = 4) -> DataFrame:
    """What the best store customers spent in a month by web and catalog on items that sell often in stores.

    An item sells often if stores sold it on more than `more_than` lines in one day; the best customers reach over
    `least_percent` of the highest total in `years`.
    """
    sales = read_table(spark, tables_dir, "ds_sales")
    store = sales.where("channel = 'store'")
    frequent = store.where(_days(*years)).groupBy("item_sk", "sold_date").count().where(F.col("count") > more_than).select("item_sk").distinct()
    spent = store.where("customer_sk IS NOT NULL").groupBy("customer_sk").agg(
        F.sum(F.col("quantity") * _cents("sales_price")).alias("total"),
        F.sum(F.when(_days(*years), F.col("quantity") * _cents("sales_price"))).alias("in_years"))
    best = spent.where(100 * F.col("total") > least_percent * spent.agg(F.max("in_years")).scalar()).select("customer_sk")
    orders = (sales.where(F.col("channel").isin("web", "catalog") & _days(*month))
              .join(frequent, "item_sk", "left_semi").join(best, "customer_sk", "left_semi"))
    return orders.groupBy("channel", "c_last_name", "c_first_name").agg(_money(F.sum(F.col("quantity") * _cents("list_price"))).alias("sales")).drop("channel")


BEST_CUSTOMER_ORDERS_SQL = """
WITH store AS (SELECT *, sold_date BETWEEN DATE '2000-01-01' AND DATE '2003-12-31' AS in_years FROM ds_sales WHERE channel = 'store'),
frequent AS (SELECT item_sk FROM store WHERE in_years GROUP BY item_sk, sold_date HAVING count(*) > 4),
spent AS (SELECT customer_sk, sum(quantity * sales_price) AS total, sum(quantity * sales_price) FILTER (in_years) AS in_years
          FROM store WHERE customer_sk IS NOT NULL GROUP BY customer_sk)
SELECT c_last_name, c_first_name, sum(quantity * list_price) AS sales FROM ds_sales
WHERE channel <> 'store' AND sold_date BETWEEN DATE '2000-02-01' AND DATE '2000-02-29' AND item_sk IN (FROM frequent)
  AND customer_sk IN (SELECT customer_sk FROM spent WHERE 100 * total > 95 * (SELECT max(in_years) FROM spent))
GROUP BY channel, c_last_name, c_first_name
"""


def best_customer_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all of the best store customers together spent in that month on those items; one row, null if nothing."""
    return best_customer_orders(spark, tables_dir).agg(F.sum("sales").cast("decimal(20,2)").alias("sales"))


BEST_CUSTOMER_TOTAL_SQL = f"SELECT sum(sales) AS sales FROM ({BEST_CUSTOMER_ORDERS_SQL})"


def average_stock(spark: SparkSession, tables_dir: str, first: str = "1999-03-01", last: str = "2000-02-29") -> DataFrame:
    """Average stock over a year by product, brand, class and category, and at every level above.

    Stock counts are summed up once, per product; the levels above add up these sums and numbers.
    """
    stock = read_table(spark, tables_dir, "ds_inventory").where(F.col("inv_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    names = (read_table(spark, tables_dir, "ds_sales").groupBy("item_sk")
             .agg(F.min_by(F.struct(*PRODUCT_LEVELS), F.struct("channel", "order_number")).alias("item")).select("item_sk", "item.*"))
    per_item = stock.groupBy("item_sk").agg(F.sum("quantity_on_hand").alias("total"), F.count("quantity_on_hand").alias("n"))
    finest = per_item.join(names, "item_sk").groupBy(*PRODUCT_LEVELS).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return finest.rollup(*PRODUCT_LEVELS).agg(F.try_divide(F.sum("total").cast("double"), F.sum("n")).alias("qoh"))


AVERAGE_STOCK_SQL = """
WITH items AS (SELECT item_sk, i_product_name, i_brand, i_class, i_category FROM ds_sales
               QUALIFY row_number() OVER (PARTITION BY item_sk ORDER BY channel, order_number) = 1)
SELECT i_product_name, i_brand, i_class, i_category, avg(quantity_on_hand) AS qoh
FROM (SELECT items.*, quantity_on_hand FROM ds_inventory JOIN items USING (item_sk) WHERE inv_date BETWEEN DATE '1999-03-01' AND DATE '2000-02-29')
GROUP BY ROLLUP (i_product_name, i_brand, i_class, i_category)
"""


def list_prices_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, number and exact distinct number of list prices in six quantity bands of store sales, from one scan.

    Prices are marked in bitmaps, which merge before and after the shuffle, so no list of prices is kept.
    """
    band = F.lit(None).cast("string")
    for name, (low, high, price, cost) in PRICE_BANDS.items():
        cheap = F.col("list_price").between(price, price + PRICE_SPAN) | F.col("wholesale_cost").between(cost, cost + COST_SPAN)
        band = F.when(F.col("quantity").between(low, high) & cheap, name).otherwise(band)
    prices = (read_table(spark, tables_dir, "ds_sales").where("channel = 'store' AND list_price IS NOT NULL")
              .select(band.alias("band"), _cents("list_price").alias("cents")).where("band IS NOT NULL"))
    seen = prices.groupBy("band", F.bitmap_bucket_number("cents").alias("part")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("cents"))).alias("different"), F.count(F.lit(1)).alias("n"), F.sum("cents").alias("total"))
    of = lambda name, column: F.sum(F.when(F.col("band") == name, F.col(column)))
    return seen.agg(*[column for name in PRICE_BANDS for column in (
        F.try_divide(of(name, "total") / 100, of(name, "n")).alias(f"{name}_lp"),
        F.coalesce(of(name, "n"), F.lit(0)).alias(f"{name}_cnt"), F.coalesce(of(name, "different"), F.lit(0)).alias(f"{name}_cntd"))])


LIST_PRICES_BY_QUANTITY_SQL = "SELECT " + ", ".join(
    f"avg(list_price) FILTER ({test}) AS {name}_lp, count(list_price) FILTER ({test}) AS {name}_cnt, count(DISTINCT list_price) FILTER ({test}) AS {name}_cntd"
    for name, test in ((name, f"quantity BETWEEN {low} AND {high} AND (list_price BETWEEN {price} AND {price + PRICE_SPAN} "
                              f"OR wholesale_cost BETWEEN {cost} AND {cost + COST_SPAN})")
                       for name, (low, high, price, cost) in PRICE_BANDS.items())) + " FROM ds_sales WHERE channel = 'store'"


def sales_with_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and value of dated sales that lack a household, shipping mode or customer, per channel, quarter and category."""
    sales, lacking, name = read_table(spark, tables_dir, "ds_sales"), F.lit(False), F.lit(None).cast("string")
    for channel, (column, listed) in GAPS.items():
        here = (F.col("channel") == channel) & F.col(column).isNull()
        lacking, name = lacking | here, F.when(here, listed).otherwise(name)
    return (sales.where(F.col("sold_date").isNotNull() & lacking)
            .groupBy("channel", name.alias("col_name"), F.year("sold_date").cast("long").alias("d_year"), F.quarter("sold_date").cast("long").alias("d_qoy"), "i_category")
            .agg(F.count(F.lit(1)).alias("sales_cnt"), F.sum("ext_sales_price").cast("decimal(20,2)").alias("sales_amt")))


SALES_WITH_GAPS_SQL = """
SELECT channel, CASE channel WHEN 'store' THEN 'ss_hdemo_sk' WHEN 'web' THEN 'ws_ship_mode_sk' ELSE 'cs_ship_customer_sk' END AS col_name,
       year(sold_date) AS d_year, quarter(sold_date) AS d_qoy, i_category, count(*) AS sales_cnt, sum(ext_sales_price) AS sales_amt
FROM ds_sales WHERE sold_date IS NOT NULL AND (channel = 'store' AND hd_buy_potential IS NULL OR channel = 'web' AND ship_mode IS NULL
  OR channel = 'catalog' AND customer_sk IS NULL)
GROUP BY ALL
"""


def returned_purchases(spark: SparkSession, tables_dir: str, year: int = 1999) -> DataFrame:
    """Returned store purchases per item, store and state of the address, where the next year had some but no more.

    Items count if the catalog sold them for over twice what it paid back. Both years come from one pass over the sales.
    """
    line = ["channel", "order_number", "item_sk"]
    sales, returns = read_table(spark, tables_dir, "ds_sales"), read_table(spark, tables_dir, "ds_returns")
    sold = sales.where("channel = 'catalog'").groupBy("item_sk").agg(F.sum(_cents("ext_list_price")).alias("sold"))
    refunded = returns.where("channel = 'catalog'").groupBy("item_sk").agg(F.sum(_cents("return_amount")).alias("refunded"))
    good = sold.join(refunded, "item_sk", "left").where(F.col("sold") > 2 * F.coalesce("refunded", F.lit(0))).select("item_sk")
    bought = (sales.where((F.col("channel") == "store") & _days(f"{year}-01-01", f"{year + 1}-12-31"))
              .join(returns.select(*line), line, "left_semi").join(good, "item_sk", "left_semi"))
    first = F.year("sold_date") == year
    return bought.groupBy("item_sk", "i_product_name", "outlet_id", "outlet_name", "ca_state").agg(
        F.count_if(first).alias("purchases"), F.count_if(~first).alias("purchases_next"),
        _money(F.sum(F.when(first, _cents("list_price")))).alias("list_price"), _money(F.sum(F.when(~first, _cents("list_price")))).alias("list_price_next"),
    ).where("purchases_next BETWEEN 1 AND purchases")


RETURNED_PURCHASES_SQL = """
WITH good AS (SELECT item_sk FROM ds_sales WHERE channel = 'catalog' GROUP BY item_sk
              HAVING sum(ext_list_price) > 2 * coalesce((SELECT sum(return_amount) FROM ds_returns r WHERE r.channel = 'catalog' AND r.item_sk = ds_sales.item_sk), 0)),
bought AS (SELECT *, year(sold_date) AS y FROM ds_sales s WHERE channel = 'store' AND year(sold_date) IN (1999, 2000) AND item_sk IN (FROM good)
           AND EXISTS (FROM ds_returns r WHERE r.channel = s.channel AND r.order_number = s.order_number AND r.item_sk = s.item_sk))
SELECT item_sk, i_product_name, outlet_id, outlet_name, ca_state, count(*) FILTER (y = 1999) AS purchases, count(*) FILTER (y = 2000) AS purchases_next,
       sum(list_price) FILTER (y = 1999) AS list_price, sum(list_price) FILTER (y = 2000) AS list_price_next
FROM bought GROUP BY item_sk, i_product_name, outlet_id, outlet_name, ca_state
HAVING purchases_next BETWEEN 1 AND purchases
"""
