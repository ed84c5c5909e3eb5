"""Reports on shoppers, prices and stock, against SQL and with made-up rows."""

import datetime as dt

import pytest

from sql_compare import assert_same_rows
from tallyhouse.operators.existence import where_any_exists
from tallyhouse.plans import shopper_reports as r

REPORTS = [
    (r.multichannel_shoppers, r.MULTICHANNEL_SHOPPERS_SQL), (r.best_customer_orders, r.BEST_CUSTOMER_ORDERS_SQL),
    (r.average_stock, r.AVERAGE_STOCK_SQL), (r.list_prices_by_quantity, r.LIST_PRICES_BY_QUANTITY_SQL),
    (r.sales_with_gaps, r.SALES_WITH_GAPS_SQL), (r.returned_purchases, r.RETURNED_PURCHASES_SQL),
    (r.active_shoppers_by_state, r.ACTIVE_SHOPPERS_SQL), (r.web_sales_by_state, r.WEB_SALES_BY_STATE_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_equal_sql(spark, small_dir, odd_dir, report, sql):
    found = assert_same_rows(report(spark, small_dir), sql, small_dir)
    assert found or report in (r.best_customer_orders, r.returned_purchases)  # these are rare in small tables
    assert_same_rows(report(spark, odd_dir), sql, odd_dir)


def test_orders_of_best_customers_over_all_months(spark, small_dir):
    sql = r.BEST_CUSTOMER_ORDERS_SQL.replace("2000-02-01", "1998-01-01").replace("2000-02-29", "2002-12-31").replace("95 *", "50 *").replace("> 4", "> 1")
    report = r.best_customer_orders(spark, small_dir, month=("1998-01-01", "2002-12-31"), least_percent=50, more_than=1)
    assert assert_same_rows(report, sql, small_dir) > 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_marked_by_existence_and_never_multiplied(spark, small_dir):
    # Made-up keys: 1 is in both other tables, twice; 4 is in none.
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")], "k int, v string")
    first = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    second = spark.createDataFrame([(1,), (3,), (3,)], "k int")
    assert sorted(map(tuple, where_any_exists(rows, ["k"], first, second).collect())) == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    for report in (r.multichannel_shoppers, r.active_shoppers_by_state, r.web_sales_by_state):
        assert "ExistenceJoin" in _plan(report(spark, small_dir))


def test_a_shopper_of_both_other_channels_counts_once(spark, tmp_path):
    # Made-up sales: customer 1 uses all channels, 2 only stores and the web, 3 only stores.
    day = dt.date(2002, 4, 1)
    lines = [(channel, customer, day, "F", "S", "College", 500, "Good") for channel, customer in
             [("store", 1), ("store", 1), ("web", 1), ("web", 1), ("catalog", 1), ("store", 2), ("web", 2), ("store", 3)]]
    spark.createDataFrame(lines, "channel string, customer_sk long, sold_date date, cd_gender string, cd_marital_status string, "
                                 "cd_education_status string, cd_purchase_estimate long, cd_credit_rating string").write.parquet(f"{tmp_path}/ds_sales.parquet")
    assert [tuple(row) for row in r.multichannel_shoppers(spark, str(tmp_path)).collect()] == [("F", "S", "College", 2, 500, 2, "Good", 2)]


def test_stock_is_summed_up_before_the_levels_are_made(spark, small_dir):
    plan = _plan(r.average_stock(spark, small_dir))
    assert plan.index("Expand") < plan.index("quantity_on_hand")  # the scan, printed last, is below two aggregations
    assert plan.count("Aggregate", plan.index("Expand")) >= 3


def test_returned_purchases_of_two_years(spark, tmp_path):
    # Made-up sales: item 1 was returned in both years, item 2 only in the first, item 3 is refunded too often by the catalog.
    lines = [("catalog", 90 + item, item, dt.date(1999, 1, 1), 10.0, 10.0) for item in (1, 2, 3)]
    lines += [("store", 10 * item + n, item, dt.date(1999 + n % 2, 5, 1), 3.0, 3.0) for item in (1, 2, 3) for n in (0, 1, 2)]
    sales = spark.createDataFrame(lines, "channel string, order_number long, item_sk long, sold_date date, list_price double, ext_list_price double")
    named = sales.selectExpr("*", "'p' AS i_product_name", "'s1' AS outlet_id", "'S' AS outlet_name", "'TX' AS ca_state")
    named.write.parquet(f"{tmp_path}/ds_sales.parquet")
    back = sales.where("channel = 'store' AND NOT (item_sk = 2 AND year(sold_date) = 2000) OR order_number = 93")
    back.selectExpr("channel", "order_number", "item_sk", "list_price AS return_amount").write.parquet(f"{tmp_path}/ds_returns.parquet")
    rows = r.returned_purchases(spark, str(tmp_path)).collect()
    assert [(row.item_sk, row.purchases, row.purchases_next, float(row.list_price), float(row.list_price_next)) for row in rows] == [(1, 2, 1, 6.0, 3.0)]
