"""Conditions of the star-schema reports, on made-up rows."""

import datetime as dt

from tallyhouse.plans import decision_support as ds


def test_deviations_count_chosen_brands_only(spark):
    # Made-up sales: one brand is asked for, the other has the same category and class.
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    tables = {
        "date_dim": table([(n, 1200 + n, n + 1, dt.date(2000, 3 * n + 1, 1)) for n in range(3)], "d_date_sk long, d_month_seq int, d_qoy int, d_date date"),
        "item": table([(1, "A", "x", "asked", 7), (2, "A", "x", "other", 8)], "i_item_sk long, i_category string, i_class string, i_brand string, i_manufact_id int"),
        "store": table([(1,)], "s_store_sk long"),
        "store_sales": table([(day, item, 1, float(10 ** day)) for day in range(3) for item in (1, 2)],
                             "ss_sold_date_sk long, ss_item_sk long, ss_store_sk long, ss_sales_price double")}
    rows = lambda mix: {row.i_manufact_id for row in ds.period_deviation(tables, "i_manufact_id", "d_qoy", 1200, mix).collect()}
    assert rows([(["A"], ["x"], ["asked"])]) == {7} and rows([(["A"], ["x"])]) == {7, 8}


def test_only_pages_of_the_asked_length_count(spark):
    # Made-up sales: two in the morning, one of them on a long page, and one in the evening.
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    tables = {
        "household_demographics": table([(1, 6)], "hd_demo_sk long, hd_dep_count int"), "web_page": table([(1, 5000), (2, 9000)], "wp_web_page_sk long, wp_char_count long"),
        "time_dim": table([(8, 8), (19, 19)], "t_time_sk long, t_hour int"),
        "web_sales": table([(1, 1, 8), (1, 2, 8), (1, 1, 19)], "ws_ship_hdemo_sk long, ws_web_page_sk long, ws_sold_time_sk long")}
    assert ds.morning_evening_ratio(tables, 8, 19, 6, (5000, 5200)).first()[0] == 1.0
    assert ds.morning_evening_ratio(tables, 8, 19, 6, (0, 9999)).first()[0] == 2.0
