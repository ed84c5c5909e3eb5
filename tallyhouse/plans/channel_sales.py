"""Reports that compare sales over time, between channels and with their returns.

They read `ds_sales`, `ds_returns` and `ds_inventory`, whose rows carry the columns of their
dimensions. A sale and its return share channel, order number and item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import read_table

LINE = ["channel", "order_number", "item_sk"]
WEEKDAYS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def _money(amount: Column) -> Column:
    return amount.cast("decimal(20,2)")


def _within(day: str, first: str, last: str) -> Column:
    return F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date"))


def _in_year(day: str, year: int) -> Column:
    return _within(day, f"{year}-01-01", f"{year}-12-31")


def _week(day: str) -> Column:
    """Number of the week from Monday to Sunday; 1 is the week of 1900-01-01."""
    return F.expr(f"datediff({day}, DATE '1900-01-01') div 7 + 1")


def _hundredths(amount: Column) -> Column:
    """Money as a whole number, so that equal ratios are equal as doubles too."""
    return (amount * 100).cast("long")


def weekday_growth(spark: SparkSession, tables_dir: str, year: int = 1999) -> DataFrame:
    """Web and catalog sales of every weekday of a year as a ratio to the same weekday 53 weeks later."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        F.col("channel").isin("web", "catalog") & _within("sold_date", f"{year - 1}-12-20", f"{year + 2}-01-12"))
    weekly = sales.groupBy(_week("sold_date").alias("week")).agg(*[
        F.sum(F.when(F.dayofweek("sold_date") == number, F.col("ext_sales_price"))).alias(day)
        for number, day in enumerate(WEEKDAYS, start=1)])
    monday = F.expr("date_add(DATE '1900-01-01', int(week - 1) * 7)")

    def touching(wanted: int) -> DataFrame:
        return weekly.where((F.year(monday) == wanted) | (F.year(F.date_add(monday, 6)) == wanted))

    later = touching(year + 1).select((F.col("week") - 53).alias("week"), *[F.col(day).alias(f"{day}_later") for day in WEEKDAYS])
    return touching(year).join(later, "week").select(F.col("week").alias("d_week_seq"), *[
        _money(F.round(F.try_divide(day, f"{day}_later"), 2)).alias(f"{day}_ratio") for day in WEEKDAYS])


WEEKDAY_GROWTH_SQL = """
WITH days AS (
    SELECT date_diff('day', DATE '1900-01-01', sold_date) // 7 + 1 AS week, dayofweek(sold_date) AS d, sum(ext_sales_price) AS s
    FROM ds_sales WHERE channel <> 'store' AND sold_date IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT week, DATE '1900-01-01' + ((week - 1) * 7)::INT AS monday, sum(s) FILTER (d = 0) AS sun, sum(s) FILTER (d = 1) AS mon,
           sum(s) FILTER (d = 2) AS tue, sum(s) FILTER (d = 3) AS wed, sum(s) FILTER (d = 4) AS thu, sum(s) FILTER (d = 5) AS fri,
           sum(s) FILTER (d = 6) AS sat
    FROM days GROUP BY week)
SELECT a.week AS d_week_seq, round(a.sun / nullif(b.sun, 0), 2) AS sun_ratio, round(a.mon / nullif(b.mon, 0), 2) AS mon_ratio,
       round(a.tue / nullif(b.tue, 0), 2) AS tue_ratio, round(a.wed / nullif(b.wed, 0), 2) AS wed_ratio,
       round(a.thu / nullif(b.thu, 0), 2) AS thu_ratio, round(a.fri / nullif(b.fri, 0), 2) AS fri_ratio,
       round(a.sat / nullif(b.sat, 0), 2) AS sat_ratio
FROM weeks a JOIN weeks b ON b.week = a.week + 53
WHERE 1999 IN (year(a.monday), year(a.monday + 6)) AND 2000 IN (year(b.monday), year(b.monday + 6))
"""


def catalog_growth_customers(spark: SparkSession, tables_dir: str, year: int = 1999) -> DataFrame:
    """Customers whose catalog spending grew faster into the next year than their store and web spending.

    Growth is compared by cross-multiplication, so no quotient is rounded.
    """
    sales = read_table(spark, tables_dir, "ds_sales").where(
        F.col("c_customer_id").isNotNull() & _within("sold_date", f"{year}-01-01", f"{year + 1}-12-31"))
    value = F.expr("ext_list_price - ext_wholesale_cost - ext_discount_amt + ext_sales_price")
    customer = ["c_customer_id", "c_first_name", "c_last_name", "c_login"]
    totals = sales.groupBy(*customer).agg(*[
        F.sum(F.when((F.col("channel") == channel) & (F.year("sold_date") == year + step), value)).alias(f"{channel}_{step}")
        for channel in ("store", "catalog", "web") for step in (0, 1)])
    return totals.where("""store_0 > 0 AND catalog_0 > 0 AND web_0 > 0
        AND catalog_1 * store_0 > store_1 * catalog_0 AND catalog_1 * web_0 > web_1 * catalog_0""").select(
        F.col("c_customer_id").alias("customer_id"), F.col("c_first_name").alias("customer_first_name"),
        F.col("c_last_name").alias("customer_last_name"), F.col("c_login").alias("customer_login"))


CATALOG_GROWTH_CUSTOMERS_SQL = """
WITH years AS (
    SELECT c_customer_id, c_first_name, c_last_name, c_login, channel, year(sold_date) AS y,
           sum((ext_list_price - ext_wholesale_cost - ext_discount_amt + ext_sales_price) / 2) AS total
    FROM ds_sales WHERE c_customer_id IS NOT NULL AND year(sold_date) IN (1999, 2000) GROUP BY ALL),
growth AS (
    SELECT c_customer_id, c_first_name, c_last_name, c_login, channel,
           max(total) FILTER (y = 2000) / max(total) FILTER (y = 1999 AND total > 0) AS g
    FROM years GROUP BY ALL),
wide AS (
    SELECT c_customer_id, c_first_name, c_last_name, c_login, max(g) FILTER (channel = 'store') AS s,
           max(g) FILTER (channel = 'catalog') AS c, max(g) FILTER (channel = 'web') AS w
    FROM growth GROUP BY ALL)
SELECT c_customer_id AS customer_id, c_first_name AS customer_first_name, c_last_name AS customer_last_name,
       c_login AS customer_login
FROM wide WHERE c > s AND c > w
"""


def outlet_profit(spark: SparkSession, tables_dir: str, first: str = "2002-08-09", last: str = "2002-08-23") -> DataFrame:
    """Sales, returns and profit per outlet, per channel and over all in a period.

    A web return names no outlet and takes the one of its sale, whenever that was.
    """
    sales, returns = read_table(spark, tables_dir, "ds_sales"), read_table(spark, tables_dir, "ds_returns")
    returned = returns.where(_within("returned_date", first, last))
    site = sales.where("channel = 'web'").select(*LINE, F.col("outlet_id").alias("site"))
    by_web = returned.where("channel = 'web'").join(site, LINE).withColumn("outlet_id", F.col("site"))
    zero = F.lit(0).cast("decimal(7,2)")
    amounts = sales.where(_within("sold_date", first, last)).select(
        "channel", "outlet_id", F.col("ext_sales_price").alias("sold"), zero.alias("returned"), F.col("net_profit").alias("gain"))
    for part in (returned.where("channel <> 'web'"), by_web):
        amounts = amounts.unionByName(part.select(
            "channel", "outlet_id", zero.alias("sold"), F.col("return_amount").alias("returned"), (-F.col("net_loss")).alias("gain")))
    name = F.when(F.col("channel") == "catalog", "catalog_page").when(F.col("channel") == "web", "web_site").otherwise("store")
    total = lambda column: _money(F.coalesce(F.sum(column), zero))
    return (amounts.where("outlet_id IS NOT NULL")
            .select(F.concat("channel", F.lit(" channel")).alias("channel"), F.concat(name, "outlet_id").alias("id"), "sold", "returned", "gain")
            .rollup("channel", "id").agg(total("sold").alias("sales"), total("returned").alias("returns"), total("gain").alias("profit")))


OUTLET_PROFIT_SQL = """
WITH moves AS (
    SELECT channel, outlet_id, ext_sales_price AS s, 0 AS r, net_profit AS p FROM ds_sales
    WHERE sold_date BETWEEN DATE '2002-08-09' AND DATE '2002-08-23'
    UNION ALL
    SELECT r.channel, CASE WHEN r.channel = 'web' THEN s.outlet_id ELSE r.outlet_id END, 0, return_amount, -net_loss
    FROM ds_returns r LEFT JOIN ds_sales s USING (channel, order_number, item_sk)
    WHERE returned_date BETWEEN DATE '2002-08-09' AND DATE '2002-08-23')
SELECT channel || ' channel' AS channel,
       CASE channel WHEN 'web' THEN 'web_site' WHEN 'catalog' THEN 'catalog_page' ELSE 'store' END || outlet_id AS id,
       coalesce(sum(s), 0) AS sales, coalesce(sum(r), 0) AS returns, coalesce(sum(p), 0) AS profit
FROM moves WHERE outlet_id IS NOT NULL GROUP BY ROLLUP (1, 2)
"""


def brands_above_average(spark: SparkSession, tables_dir: str, first_year: int = 1998, month: str = "2000-11") -> DataFrame:
    """One month's sales of brands sold in all channels over three years, where above the average sale, with subtotals."""
    group = ["i_brand_id", "i_class_id", "i_category_id"]
    amount = F.col("quantity") * F.col("list_price")
    period = read_table(spark, tables_dir, "ds_sales").where(_within("sold_date", f"{first_year}-01-01", f"{first_year + 2}-12-31"))
    in_all = period.groupBy(*group).agg(F.count_distinct("channel").alias("channels")).where("channels = 3")
    lines = period.where(F.date_format("sold_date", "yyyy-MM") == month).join(in_all, group, "left_semi")
    mean = period.agg(F.avg(amount)).scalar()
    kept = (lines.groupBy("channel", *group).agg(F.sum(amount).alias("sales"), F.count(F.lit(1)).alias("number_sales"))
            .where(F.col("sales") > mean))
    return kept.rollup("channel", *group).agg(_money(F.sum("sales")).alias("sales"), F.sum("number_sales").alias("number_sales"))


BRANDS_ABOVE_AVERAGE_SQL = """
WITH period AS (SELECT *, quantity * list_price AS amount FROM ds_sales WHERE year(sold_date) BETWEEN 1998 AND 2000),
common AS (
    SELECT i_brand_id, i_class_id, i_category_id FROM period WHERE channel = 'store' INTERSECT
    SELECT i_brand_id, i_class_id, i_category_id FROM period WHERE channel = 'catalog' INTERSECT
    SELECT i_brand_id, i_class_id, i_category_id FROM period WHERE channel = 'web'),
kept AS (
    SELECT channel, i_brand_id, i_class_id, i_category_id, sum(amount) AS sales, count(*) AS number_sales
    FROM period JOIN common USING (i_brand_id, i_class_id, i_category_id)
    WHERE year(sold_date) = 2000 AND month(sold_date) = 11 GROUP BY ALL
    HAVING sum(amount) > (SELECT avg(amount) FROM period))
SELECT channel, i_brand_id, i_class_id, i_category_id, sum(sales) AS sales, sum(number_sales)::BIGINT AS number_sales
FROM kept GROUP BY ROLLUP (channel, i_brand_id, i_class_id, i_category_id)
"""


def returned_then_ordered(spark: SparkSession, tables_dir: str, year: int = 1999) -> DataFrame:
    """Quantities of items bought in a store, returned, and bought by the same customer from the catalog."""
    sales, returns = read_table(spark, tables_dir, "ds_sales"), read_table(spark, tables_dir, "ds_returns")
    near = lambda day: _within(day, f"{year}-01-01", f"{year}-09-30")
    sold = sales.where((F.col("channel") == "store") & _within("sold_date", f"{year}-01-01", f"{year}-03-31")).select(
        "order_number", "item_sk", "customer_sk", "i_item_id", "i_item_desc", F.col("outlet_state").alias("s_state"),
        F.col("quantity").alias("store_sales_quantity"))
    back = returns.where((F.col("channel") == "store") & near("returned_date")).select(
        "order_number", "item_sk", "customer_sk", F.col("return_quantity").alias("store_returns_quantity"))
    ordered = sales.where((F.col("channel") == "catalog") & near("sold_date")).select(
        "item_sk", "customer_sk", F.col("quantity").alias("catalog_sales_quantity"))
    triples = sold.join(back, ["order_number", "item_sk", "customer_sk"]).join(ordered, ["item_sk", "customer_sk"])
    figures = []
    for name in ("store_sales_quantity", "store_returns_quantity", "catalog_sales_quantity"):
        mean, spread = F.avg(name), F.stddev_samp(name)
        figures += [F.count(name).alias(f"{name}count"), mean.alias(f"{name}ave"), spread.alias(f"{name}stdev"),
                    F.try_divide(spread, mean).alias(f"{name}cov")]
    return triples.groupBy("i_item_id", "i_item_desc", "s_state").agg(*figures)


RETURNED_THEN_ORDERED_SQL = """
SELECT s.i_item_id, s.i_item_desc, s.outlet_state AS s_state,
       count(s.quantity) AS store_sales_quantitycount, avg(s.quantity) AS store_sales_quantityave,
       stddev_samp(s.quantity) AS store_sales_quantitystdev, stddev_samp(s.quantity) / avg(s.quantity) AS store_sales_quantitycov,
       count(return_quantity) AS store_returns_quantitycount, avg(return_quantity) AS store_returns_quantityave,
       stddev_samp(return_quantity) AS store_returns_quantitystdev,
       stddev_samp(return_quantity) / avg(return_quantity) AS store_returns_quantitycov,
       count(c.quantity) AS catalog_sales_quantitycount, avg(c.quantity) AS catalog_sales_quantityave,
       stddev_samp(c.quantity) AS catalog_sales_quantitystdev, stddev_samp(c.quantity) / avg(c.quantity) AS catalog_sales_quantitycov
FROM ds_sales s
JOIN ds_returns r ON r.channel = 'store' AND s.order_number = r.order_number AND s.item_sk = r.item_sk AND s.customer_sk = r.customer_sk
JOIN ds_sales c ON c.channel = 'catalog' AND c.item_sk = s.item_sk AND c.customer_sk = s.customer_sk
WHERE s.channel = 'store' AND s.sold_date BETWEEN DATE '1999-01-01' AND DATE '1999-03-31'
  AND returned_date BETWEEN DATE '1999-01-01' AND DATE '1999-09-30' AND c.sold_date BETWEEN DATE '1999-01-01' AND DATE '1999-09-30'
GROUP BY ALL
"""


def margin_hierarchy(spark: SparkSession, tables_dir: str, year: int = 1998,
                     states: tuple[str, ...] = ("GA", "AL", "LA", "NM", "MN", "CO", "MI")) -> DataFrame:
    """Gross margin of store sales per class, category and over all, ranked within each parent from the lowest."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("channel") == "store") & _in_year("sold_date", year) & F.col("outlet_state").isin(*states))
    margin = F.try_divide(_hundredths(F.sum("net_profit")), _hundredths(F.sum("ext_sales_price")))
    level = (F.grouping("i_category") + F.grouping("i_class")).cast("long")
    levels = sales.rollup("i_category", "i_class").agg(margin.alias("gross_margin"), level.alias("lochierarchy"))
    parent = Window.partitionBy("lochierarchy", F.when(F.col("lochierarchy") == 0, F.col("i_category")))
    return levels.select("gross_margin", "i_category", "i_class", "lochierarchy",
                         F.rank().over(parent.orderBy(F.asc_nulls_last("gross_margin"))).cast("long").alias("rank_within_parent"))


MARGIN_HIERARCHY_SQL = """
WITH levels AS (
    SELECT sum(net_profit)::DOUBLE / nullif(sum(ext_sales_price), 0)::DOUBLE AS gross_margin, i_category, i_class,
           grouping(i_category) + grouping(i_class) AS lochierarchy
    FROM ds_sales
    WHERE channel = 'store' AND year(sold_date) = 1998 AND outlet_state IN ('GA', 'AL', 'LA', 'NM', 'MN', 'CO', 'MI')
    GROUP BY ROLLUP (i_category, i_class))
SELECT gross_margin, i_category, i_class, lochierarchy,
       rank() OVER (PARTITION BY lochierarchy, CASE WHEN lochierarchy = 0 THEN i_category END
                    ORDER BY gross_margin NULLS LAST) AS rank_within_parent
FROM levels
"""


def unusual_months(spark: SparkSession, tables_dir: str, year: int = 1999) -> DataFrame:
    """Months in which a brand's sales in a store were over a tenth off its monthly mean, with the months beside them."""
    series = ["i_category", "i_brand", "s_store_name", "s_company_name"]
    sales = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("channel") == "store") & _within("sold_date", f"{year - 1}-12-01", f"{year + 1}-01-31")
        & F.col("outlet_name").isNotNull() & F.col("outlet_company").isNotNull())
    monthly = (sales.withColumnsRenamed({"outlet_name": "s_store_name", "outlet_company": "s_company_name"})
               .groupBy(*series, F.trunc("sold_date", "month").alias("month")).agg(F.sum("sales_price").alias("sum_sales")))
    whole, ordered = Window.partitionBy(*series), Window.partitionBy(*series).orderBy("month")
    own = F.when(F.year("month") == year, F.col("sum_sales"))
    seen = monthly.select(
        "*", F.sum(own).over(whole).alias("total"), F.count(own).over(whole).alias("n"),
        F.lag(F.struct("sum_sales")).over(ordered).alias("earlier"), F.lead(F.struct("sum_sales")).over(ordered).alias("later"))
    # The mean is total / n; multiplied out, the comparison is exact.
    return seen.where((F.year("month") == year) & F.col("earlier").isNotNull() & F.col("later").isNotNull()
                      & F.expr("total > 0 AND 10 * abs(n * sum_sales - total) > total")).select(
        *series, F.year("month").cast("long").alias("d_year"), F.month("month").cast("long").alias("d_moy"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_monthly_sales"), _money(F.col("sum_sales")).alias("sum_sales"),
        _money(F.col("earlier.sum_sales")).alias("psum"), _money(F.col("later.sum_sales")).alias("nsum"))


UNUSUAL_MONTHS_SQL = """
WITH months AS (
    SELECT i_category, i_brand, outlet_name AS s_store_name, outlet_company AS s_company_name, year(sold_date) AS d_year,
           month(sold_date) AS d_moy, sum(sales_price) AS sum_sales
    FROM ds_sales
    WHERE channel = 'store' AND outlet_name IS NOT NULL AND outlet_company IS NOT NULL
      AND sold_date BETWEEN DATE '1998-12-01' AND DATE '2000-01-31' GROUP BY ALL),
seen AS (
    SELECT *, avg(sum_sales) FILTER (d_year = 1999) OVER (PARTITION BY i_category, i_brand, s_store_name, s_company_name) AS avg_monthly_sales,
           lag(sum_sales) OVER w AS psum, lead(sum_sales) OVER w AS nsum, lag(d_moy) OVER w AS before, lead(d_moy) OVER w AS after
    FROM months WINDOW w AS (PARTITION BY i_category, i_brand, s_store_name, s_company_name ORDER BY d_year, d_moy))
SELECT i_category, i_brand, s_store_name, s_company_name, d_year, d_moy, avg_monthly_sales, sum_sales, psum, nsum
FROM seen
WHERE d_year = 1999 AND before IS NOT NULL AND after IS NOT NULL AND avg_monthly_sales > 0
  AND abs(sum_sales - avg_monthly_sales) / avg_monthly_sales > 0.1
"""


def lowest_return_ratios(spark: SparkSession, tables_dir: str, first: str = "2002-11-01", last: str = "2002-11-30",
                         k: int = 10) -> DataFrame:
    """Per channel the `k` items with the lowest return ratios among large returns, by pieces and by money."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        _within("sold_date", first, last) & F.expr("net_profit > 1 AND net_paid > 0 AND quantity > 0"))
    large = read_table(spark, tables_dir, "ds_returns").where("return_amount > 10000").select(*LINE, "return_quantity", "return_amount")
    items = sales.join(large, LINE).groupBy("channel", F.col("item_sk").alias("item")).agg(
        F.try_divide(F.sum(F.coalesce("return_quantity", F.lit(0))), F.sum("quantity")).alias("return_ratio"),
        F.try_divide(_hundredths(F.sum("return_amount")), _hundredths(F.sum("net_paid"))).alias("currency_ratio"))
    place = lambda ratio: F.rank().over(Window.partitionBy("channel").orderBy(ratio)).cast("long")
    return (items.select("channel", "item", "return_ratio", place("return_ratio").alias("return_rank"),
                         place("currency_ratio").alias("currency_rank")).where(F.least("return_rank", "currency_rank") <= k))


LOWEST_RETURN_RATIOS_SQL = """
WITH items AS (
    SELECT channel, item_sk AS item, sum(coalesce(return_quantity, 0))::DOUBLE / sum(quantity) AS return_ratio,
           sum(return_amount)::DOUBLE / sum(net_paid)::DOUBLE AS currency_ratio
    FROM ds_sales JOIN ds_returns USING (channel, order_number, item_sk)
    WHERE year(sold_date) = 2002 AND month(sold_date) = 11 AND return_amount > 10000 AND net_profit > 1 AND net_paid > 0 AND quantity > 0
    GROUP BY ALL)
SELECT channel, item, return_ratio, rank() OVER (PARTITION BY channel ORDER BY return_ratio) AS return_rank,
       rank() OVER (PARTITION BY channel ORDER BY currency_ratio) AS currency_rank
FROM items QUALIFY return_rank <= 10 OR currency_rank <= 10
"""


def web_ahead_of_stores(spark: SparkSession, tables_dir: str, year: int = 1998) -> DataFrame:
    """Days of a year on which an item's cumulative web sales were ahead of its cumulative store sales."""
    sales = read_table(spark, tables_dir, "ds_sales").where(F.col("channel").isin("web", "store") & _in_year("sold_date", year))
    daily = sales.groupBy("item_sk", F.col("sold_date").alias("d_date")).agg(*[
        figure for channel in ("web", "store") for figure in (
            F.sum(F.when(F.col("channel") == channel, F.col("sales_price"))).alias(f"{channel}_day"),
            F.max(F.col("channel") == channel).alias(f"{channel}_sold"))])
    so_far = Window.partitionBy("item_sk").orderBy("d_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select("item_sk", "d_date", *[
        _money(F.when(F.col(f"{channel}_sold"), F.sum(f"{channel}_day").over(so_far))).alias(f"{channel}_sales") for channel in ("web", "store")])
    return running.select("*", F.max("web_sales").over(so_far).alias("web_cumulative"),
                          F.max("store_sales").over(so_far).alias("store_cumulative")).where("web_cumulative > store_cumulative")


WEB_AHEAD_OF_STORES_SQL = """
WITH running AS (
    SELECT channel, item_sk, sold_date AS d_date,
           sum(sum(sales_price)) OVER (PARTITION BY channel, item_sk ORDER BY sold_date) AS total
    FROM ds_sales WHERE channel IN ('web', 'store') AND year(sold_date) = 1998 GROUP BY channel, item_sk, sold_date),
both_channels AS (
    SELECT item_sk, d_date, w.total AS web_sales, s.total AS store_sales
    FROM (SELECT * FROM running WHERE channel = 'web') w
    FULL JOIN (SELECT * FROM running WHERE channel = 'store') s USING (item_sk, d_date))
SELECT item_sk, d_date, web_sales, store_sales, max(web_sales) OVER w AS web_cumulative, max(store_sales) OVER w AS store_cumulative
FROM both_channels WINDOW w AS (PARTITION BY item_sk ORDER BY d_date)
QUALIFY web_cumulative > store_cumulative
"""


def category_best_sellers(spark: SparkSession, tables_dir: str, first: str = "2001-02-01", last: str = "2002-01-31",
                          k: int = 100) -> DataFrame:
    """Each category's `k` best-selling entries over products, periods and stores at every level of detail."""
    sales = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("channel") == "store") & _within("sold_date", first, last) & F.col("outlet_id").isNotNull())
    levels = (sales.select("i_category", "i_class", "i_brand", "i_product_name", F.year("sold_date").cast("long").alias("d_year"),
                           F.quarter("sold_date").cast("long").alias("d_qoy"), F.month("sold_date").cast("long").alias("d_moy"),
                           F.col("outlet_id").alias("s_store_id"), F.coalesce(F.col("sales_price") * F.col("quantity"), F.lit(0)).alias("amount"))
              .rollup("i_category", "i_class", "i_brand", "i_product_name", "d_year", "d_qoy", "d_moy", "s_store_id")
              .agg(_money(F.sum("amount")).alias("sumsales"), F.grouping("i_category").alias("over_all")))
    best = Window.partitionBy("over_all", "i_category").orderBy(F.desc("sumsales"))
    return levels.withColumn("rk", F.rank().over(best)).where(F.col("rk") <= k).withColumn("rk", F.col("rk").cast("long")).drop("over_all")


CATEGORY_BEST_SELLERS_SQL = """
SELECT i_category, i_class, i_brand, i_product_name, year(sold_date) AS d_year, quarter(sold_date) AS d_qoy, month(sold_date) AS d_moy,
       outlet_id AS s_store_id, sum(coalesce(sales_price * quantity, 0)) AS sumsales,
       rank() OVER (PARTITION BY grouping(i_category), i_category ORDER BY sum(coalesce(sales_price * quantity, 0)) DESC) AS rk
FROM ds_sales
WHERE channel = 'store' AND sold_date BETWEEN DATE '2001-02-01' AND DATE '2002-01-31' AND outlet_id IS NOT NULL
GROUP BY ROLLUP (i_category, i_class, i_brand, i_product_name, year(sold_date), quarter(sold_date), month(sold_date), outlet_id)
QUALIFY rk <= 100
"""


def store_only_customers(spark: SparkSession, tables_dir: str, first: str = "2001-04-01", last: str = "2001-06-30",
                         states: tuple[str, ...] = ("IA", "GA", "MN")) -> DataFrame:
    """Demographics of customers of some states who bought in stores and in no other channel in a period."""
    people = ["cd_gender", "cd_marital_status", "cd_education_status", "cd_purchase_estimate", "cd_credit_rating"]
    sales = read_table(spark, tables_dir, "ds_sales").where(_within("sold_date", first, last) & F.col("customer_sk").isNotNull())
    elsewhere = sales.where("channel <> 'store'").select("customer_sk")
    customers = (sales.where((F.col("channel") == "store") & F.col("c_state").isin(*states)).select("customer_sk", *people)
                 .dropna().distinct().join(elsewhere, "customer_sk", "left_anti"))
    return customers.groupBy(*people).agg(F.count(F.lit(1)).alias("cnt1")).select(
        *people[:3], "cnt1", "cd_purchase_estimate", F.col("cnt1").alias("cnt2"), "cd_credit_rating", F.col("cnt1").alias("cnt3"))


STORE_ONLY_CUSTOMERS_SQL = """
WITH quarter AS (SELECT * FROM ds_sales WHERE sold_date BETWEEN DATE '2001-04-01' AND DATE '2001-06-30' AND customer_sk IS NOT NULL)
SELECT cd_gender, cd_marital_status, cd_education_status, count(DISTINCT customer_sk) AS cnt1, cd_purchase_estimate,
       count(DISTINCT customer_sk) AS cnt2, cd_credit_rating, count(DISTINCT customer_sk) AS cnt3
FROM quarter q
WHERE channel = 'store' AND c_state IN ('IA', 'GA', 'MN') AND cd_gender IS NOT NULL AND cd_marital_status IS NOT NULL
  AND cd_education_status IS NOT NULL AND cd_purchase_estimate IS NOT NULL AND cd_credit_rating IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM quarter o WHERE o.customer_sk = q.customer_sk AND o.channel <> 'store')
GROUP BY ALL
"""


def short_stock_orders(spark: SparkSession, tables_dir: str, year: int = 2002) -> DataFrame:
    """Catalog orders that a warehouse could not fill from that week's stock, with and without promotion."""
    orders = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("channel") == "catalog") & _in_year("sold_date", year) & (F.datediff("ship_date", "sold_date") > 5)
        & (F.col("hd_buy_potential") == ">10000") & (F.col("cd_marital_status") == "M")).select(
        "item_sk", _week("sold_date").alias("d_week_seq"), "quantity", "promo_sk")
    stock = read_table(spark, tables_dir, "ds_inventory").where(_within("inv_date", f"{year - 1}-12-25", f"{year + 1}-01-07")).select(
        "item_sk", _week("inv_date").alias("d_week_seq"), "i_item_desc", F.col("warehouse_name").alias("w_warehouse_name"), "quantity_on_hand")
    return (orders.join(stock, ["item_sk", "d_week_seq"]).where("quantity_on_hand < quantity")
            .groupBy("i_item_desc", "w_warehouse_name", "d_week_seq")
            .agg(F.count_if(F.col("promo_sk").isNull()).alias("no_promo"), F.count("promo_sk").alias("promo"), F.count(F.lit(1)).alias("total_cnt")))


SHORT_STOCK_ORDERS_SQL = """
SELECT i.i_item_desc, i.warehouse_name AS w_warehouse_name, date_diff('day', DATE '1900-01-01', sold_date) // 7 + 1 AS d_week_seq,
       count(*) FILTER (promo_sk IS NULL) AS no_promo, count(promo_sk) AS promo, count(*) AS total_cnt
FROM ds_sales s JOIN ds_inventory i ON s.item_sk = i.item_sk AND date_trunc('week', sold_date) = date_trunc('week', inv_date)
WHERE channel = 'catalog' AND quantity_on_hand < quantity AND year(sold_date) = 2002 AND ship_date - sold_date > 5
  AND hd_buy_potential = '>10000' AND cd_marital_status = 'M'
GROUP BY ALL
"""


def shrinking_brands(spark: SparkSession, tables_dir: str, category: str = "Shoes", year: int = 1999) -> DataFrame:
    """A category's brands that sold over a tenth fewer pieces, net of returns, in the year after `year`."""
    ids = ["i_brand_id", "i_class_id", "i_category_id", "i_manufact_id"]
    sales = read_table(spark, tables_dir, "ds_sales").where(
        (F.col("i_category") == category) & _within("sold_date", f"{year}-01-01", f"{year + 1}-12-31"))
    back = read_table(spark, tables_dir, "ds_returns").select(*LINE, "return_quantity", "return_amount")
    # Details that agree in all columns count once, also across channels.
    details = sales.join(back, LINE, "left").select(
        F.year("sold_date").alias("sold"), *ids, (F.col("quantity") - F.coalesce("return_quantity", F.lit(0))).alias("pieces"),
        (F.col("ext_sales_price") - F.coalesce("return_amount", F.lit(0))).alias("amount")).distinct()
    in_year = lambda column, wanted: F.sum(F.when(F.col("sold") == wanted, F.col(column)))
    sums = details.groupBy(*ids).agg(in_year("pieces", year).alias("prev_yr_cnt"), in_year("pieces", year + 1).alias("curr_yr_cnt"),
                                     in_year("amount", year).alias("before"), in_year("amount", year + 1).alias("after"))
    return sums.where(F.try_divide("curr_yr_cnt", "prev_yr_cnt") < 0.9).select(
        F.lit(year).cast("long").alias("prev_year"), F.lit(year + 1).cast("long").alias("year"), *ids, "prev_yr_cnt", "curr_yr_cnt",
        (F.col("curr_yr_cnt") - F.col("prev_yr_cnt")).alias("sales_cnt_diff"), _money(F.col("after") - F.col("before")).alias("sales_amt_diff"))


SHRINKING_BRANDS_SQL = """
WITH details AS (
    SELECT DISTINCT year(sold_date) AS y, i_brand_id, i_class_id, i_category_id, i_manufact_id,
           quantity - coalesce(return_quantity, 0) AS pieces, ext_sales_price - coalesce(return_amount, 0) AS amount
    FROM ds_sales LEFT JOIN ds_returns USING (channel, order_number, item_sk) WHERE i_category = 'Shoes'),
years AS (
    SELECT y, i_brand_id, i_class_id, i_category_id, i_manufact_id, sum(pieces)::BIGINT AS pieces, sum(amount) AS amount
    FROM details GROUP BY ALL)
SELECT a.y AS prev_year, b.y AS year, i_brand_id, i_class_id, i_category_id, i_manufact_id, a.pieces AS prev_yr_cnt,
       b.pieces AS curr_yr_cnt, b.pieces - a.pieces AS sales_cnt_diff, b.amount - a.amount AS sales_amt_diff
FROM years a JOIN years b USING (i_brand_id, i_class_id, i_category_id, i_manufact_id)
WHERE a.y = 1999 AND b.y = 2000 AND b.pieces / nullif(a.pieces, 0) < 0.9
"""


def store_against_other_channels(spark: SparkSession, tables_dir: str, year: int = 2001) -> DataFrame:
    """Per customer and item, a year's unreturned store purchases against those from catalog and web."""
    sales = read_table(spark, tables_dir, "ds_sales").where(_in_year("sold_date", year) & F.col("customer_sk").isNotNull())
    kept = sales.join(read_table(spark, tables_dir, "ds_returns").select(*LINE), LINE, "left_anti")
    in_store = F.col("channel") == "store"
    measures = {"qty": "quantity", "wholesale_cost": "wholesale_cost", "sales_price": "sales_price"}
    sums = kept.groupBy(F.col("customer_sk").alias("ss_customer_sk"), F.col("item_sk").alias("ss_item_sk")).agg(
        F.max(in_store).alias("in_store"),
        *[F.sum(F.when(in_store, F.col(column))).alias(f"store_{name}") for name, column in measures.items()],
        *[F.coalesce(F.sum(F.when(~in_store, F.col(column))), F.lit(0)).alias(f"other_chan_{name}") for name, column in measures.items()])
    ratio = F.col("store_qty").cast("decimal(18,0)") / F.col("other_chan_qty").cast("decimal(18,0)")
    return sums.where("in_store AND other_chan_qty > 0").select(
        "ss_customer_sk", "ss_item_sk", _money(F.round(ratio, 2)).alias("ratio"), *[
            F.col(f"{side}_qty") if name == "qty" else _money(F.col(f"{side}_{name}")).alias(f"{side}_{name}")
            for side in ("store", "other_chan") for name in measures])


STORE_AGAINST_OTHER_CHANNELS_SQL = """
WITH kept AS (
    SELECT * FROM ds_sales s WHERE year(sold_date) = 2001 AND customer_sk IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM ds_returns r WHERE r.channel = s.channel AND r.order_number = s.order_number AND r.item_sk = s.item_sk)),
store AS (
    SELECT customer_sk, item_sk, sum(quantity)::BIGINT AS q, sum(wholesale_cost) AS w, sum(sales_price) AS p
    FROM kept WHERE channel = 'store' GROUP BY ALL),
other AS (
    SELECT customer_sk, item_sk, coalesce(sum(quantity), 0)::BIGINT AS q, coalesce(sum(wholesale_cost), 0) AS w, coalesce(sum(sales_price), 0) AS p
    FROM kept WHERE channel <> 'store' GROUP BY ALL)
SELECT customer_sk AS ss_customer_sk, item_sk AS ss_item_sk, round(store.q / other.q + 1e-9, 2) AS ratio, store.q AS store_qty,
       store.w AS store_wholesale_cost, store.p AS store_sales_price, other.q AS other_chan_qty, other.w AS other_chan_wholesale_cost,
       other.p AS other_chan_sales_price
FROM store JOIN other USING (customer_sk, item_sk) WHERE other.q > 0
"""


def split_returned_orders(spark: SparkSession, tables_dir: str, first: str = "2002-02-01", last: str = "2002-04-02",
                          state: str = "TN", company: str = "pri") -> DataFrame:
    """Number, shipping cost and profit of returned web orders that were shipped from more than one warehouse.

    Both conditions look at the whole order; cost and profit are those of its lines within the filters.
    """
    web = read_table(spark, tables_dir, "ds_sales").where("channel = 'web'")
    chosen = _within("ship_date", first, last) & (F.col("ca_state") == state) & (F.col("outlet_company") == company)
    returned = read_table(spark, tables_dir, "ds_returns").where("channel = 'web'").select("order_number")
    orders = web.groupBy("order_number").agg(
        (F.min("warehouse_sk") < F.max("warehouse_sk")).alias("split"), F.count_if(chosen).alias("lines"),
        F.sum(F.when(chosen, F.col("ext_ship_cost"))).alias("cost"), F.sum(F.when(chosen, F.col("net_profit"))).alias("profit"))
    return orders.where("split AND lines > 0").join(returned, "order_number", "left_semi").agg(
        F.count(F.lit(1)).alias("order_count"), _money(F.sum("cost")).alias("total_shipping_cost"), _money(F.sum("profit")).alias("total_net_profit"))


SPLIT_RETURNED_ORDERS_SQL = """
SELECT count(DISTINCT order_number) AS order_count, sum(ext_ship_cost) AS total_shipping_cost, sum(net_profit) AS total_net_profit
FROM ds_sales
WHERE channel = 'web' AND ship_date BETWEEN DATE '2002-02-01' AND DATE '2002-04-02' AND ca_state = 'TN' AND outlet_company = 'pri'
  AND order_number IN (SELECT order_number FROM ds_sales WHERE channel = 'web' GROUP BY 1 HAVING count(DISTINCT warehouse_sk) > 1)
  AND order_number IN (SELECT order_number FROM ds_returns WHERE channel = 'web')
"""
