"""Reports on sales over time, between channels and with returns, against SQL."""

import pytest

from sql_compare import assert_same_rows
from tallyhouse.plans import channel_sales as c

REPORTS = [
    (c.weekday_growth, c.WEEKDAY_GROWTH_SQL), (c.catalog_growth_customers, c.CATALOG_GROWTH_CUSTOMERS_SQL),
    (c.outlet_profit, c.OUTLET_PROFIT_SQL), (c.brands_above_average, c.BRANDS_ABOVE_AVERAGE_SQL),
    (c.returned_then_ordered, c.RETURNED_THEN_ORDERED_SQL), (c.margin_hierarchy, c.MARGIN_HIERARCHY_SQL),
    (c.unusual_months, c.UNUSUAL_MONTHS_SQL), (c.lowest_return_ratios, c.LOWEST_RETURN_RATIOS_SQL),
    (c.web_ahead_of_stores, c.WEB_AHEAD_OF_STORES_SQL), (c.category_best_sellers, c.CATEGORY_BEST_SELLERS_SQL),
    (c.store_only_customers, c.STORE_ONLY_CUSTOMERS_SQL), (c.short_stock_orders, c.SHORT_STOCK_ORDERS_SQL),
    (c.shrinking_brands, c.SHRINKING_BRANDS_SQL), (c.store_against_other_channels, c.STORE_AGAINST_OTHER_CHANNELS_SQL),
    (c.split_returned_orders, c.SPLIT_RETURNED_ORDERS_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_reports_equal_sql(spark, small_dir, odd_dir, report, sql):
    assert assert_same_rows(report(spark, small_dir), sql, small_dir) > 0
    assert_same_rows(report(spark, odd_dir), sql, odd_dir)
