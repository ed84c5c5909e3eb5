"""The price list made from the menu."""

from decimal import Decimal

from sql_compare import assert_same_rows
from tallyhouse.plans import menu


def test_price_list_equals_sql_and_raises_some_prices(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same_rows(menu.menu_price_list(spark, folder), menu.PRICE_LIST_SQL, folder) > 0


def test_only_items_below_their_least_price_change(spark):
    # Made-up items.
    rows = [(1, "a", "t", 2, 5), (2, "b", "t", 2, 6), (3, "c", "t", None, 4), (4, "d", "t", 1, None)]
    items = spark.createDataFrame(rows, "menu_id int, menu_item_name string, truck_brand_name string, cost_of_goods_usd int, sale_price_usd int")
    found = {int(row.menu_id): (row.sale_price_usd, row.currency, row.valid_until) for row in menu.price_list(items, 3).collect()}
    assert found == {1: (Decimal(6), "USD", None), 2: (Decimal(6), "USD", None), 3: (Decimal(4), "USD", None), 4: (None, "USD", None)}
