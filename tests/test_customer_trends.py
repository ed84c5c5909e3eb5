"""Reports on growth, reordered items and profit after returns, against SQL."""

import pytest

from sql_compare import assert_same_rows
from tallyhouse.plans import customer_trends as t
from tallyhouse.plans import sales_stock, shopper_reports

REPORTS = [
    (t.web_growth_customers, t.WEB_GROWTH_CUSTOMERS_SQL), (t.web_floor_growth_customers, t.WEB_FLOOR_GROWTH_CUSTOMERS_SQL),
    (t.reordered_item_profit, t.REORDERED_ITEM_PROFIT_SQL), (t.reordered_item_quantities, t.REORDERED_ITEM_QUANTITIES_SQL),
    (t.brands_in_two_years, t.BRANDS_IN_TWO_YEARS_SQL), (t.promoted_outlet_profit, t.PROMOTED_OUTLET_PROFIT_SQL),
    (sales_stock.manufacturer_sales, sales_stock.MANUFACTURER_SALES_SQL), (sales_stock.very_unsteady_stock, sales_stock.VERY_UNSTEADY_STOCK_SQL),
    (shopper_reports.best_customer_total, shopper_reports.BEST_CUSTOMER_TOTAL_SQL),
]
RARE = (t.reordered_item_profit, t.reordered_item_quantities, t.brands_in_two_years, sales_stock.very_unsteady_stock)


@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_equal_sql(spark, small_dir, odd_dir, report, sql):
    assert assert_same_rows(report(spark, small_dir), sql, small_dir) or report in RARE
    assert_same_rows(report(spark, odd_dir), sql, odd_dir)


def test_reordered_items_of_all_years(spark, small_dir):
    sql = t.REORDERED_ITEM_PROFIT_SQL
    for day, wide in (("2002-04-01", "1998-01-01"), ("2002-04-30", "2002-12-31"), ("2002-10-31", "2003-12-31")):
        sql = sql.replace(day, wide)
    report = t.reordered_item_profit(spark, small_dir, "1998-01-01", "2002-12-31", "2003-12-31")
    assert assert_same_rows(report, sql, small_dir) > 0
