"""Decision-support queries over a retail star schema (store, catalog and web sales).

Each query takes the tables as a mapping of name to DataFrame plus its parameters,
joins the fact table to filtered dimensions (small dimensions are broadcast by
Spark's size check), aggregates with partial aggregation, and ends with an ordered
top-k where the report asks for one. NULLs sort as the largest value and every
order ends with the grouping keys, so a top-k cut is the same on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

CHANNEL_PREFIX = {"store_sales": "ss", "catalog_sales": "cs", "web_sales": "ws"}
CHANNEL_CUSTOMER = {"store_sales": "ss_customer_sk", "catalog_sales": "cs_bill_customer_sk",
                    "web_sales": "ws_bill_customer_sk"}
CHANNEL_DEMOGRAPHICS = {"store_sales": "ss_cdemo_sk", "catalog_sales": "cs_bill_cdemo_sk",
                        "web_sales": "ws_bill_cdemo_sk"}


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _sold_on(t: Tables, fact: str, *conds: Column) -> DataFrame:
    p = CHANNEL_PREFIX[fact]
    dates = t["date_dim"]
    for c in conds:
        dates = dates.where(c)
    return t[fact].join(dates, F.col(f"{p}_sold_date_sk") == F.col("d_date_sk"))


def brand_revenue(t: Tables, month: int, year: int | None = None, manufact_id: int | None = None,
                  manager_id: int | None = None, by: str = "brand", with_year: bool = True,
                  k: int = 100, amount: str = "ss_ext_sales_price") -> DataFrame:
    """Store revenue per brand (or category) in one month, for one manufacturer or manager.

    `by` is "brand" (i_brand_id, i_brand) or "category" (i_category_id, i_category).
    """
    conds = [F.col("d_moy") == month] + ([F.col("d_year") == year] if year is not None else [])
    items = t["item"]
    if manufact_id is not None:
        items = items.where(F.col("i_manufact_id") == manufact_id)
    if manager_id is not None:
        items = items.where(F.col("i_manager_id") == manager_id)
    keys = ["i_brand_id", "i_brand"] if by == "brand" else ["i_category_id", "i_category"]
    sales = _sold_on(t, "store_sales", *conds).join(items, F.col("ss_item_sk") == F.col("i_item_sk"))
    group = (["d_year"] if with_year else []) + keys
    out = sales.groupBy(*group).agg(F.sum(amount).alias("revenue"))
    if by == "brand" and with_year:
        order = [_asc("d_year"), _desc("revenue"), _asc(keys[0]), _asc(keys[1])]
    elif by == "brand":
        order = [_desc("revenue"), _asc(keys[0]), _asc(keys[1])]
    else:
        order = [_desc("revenue"), _asc("d_year"), _asc(keys[0]), _asc(keys[1])]
    return out.orderBy(*order).limit(k)


def half_hour_count(t: Tables, hour: int, from_minute: int, dep_count: int, store_name: str) -> DataFrame:
    """Number of store sales in one half hour for one household size at one store name."""
    sales = t["store_sales"] \
        .join(t["household_demographics"].where(F.col("hd_dep_count") == dep_count),
              F.col("ss_hdemo_sk") == F.col("hd_demo_sk")) \
        .join(t["time_dim"].where((F.col("t_hour") == hour) & (F.col("t_minute") >= from_minute)),
              F.col("ss_sold_time_sk") == F.col("t_time_sk")) \
        .join(t["store"].where(F.col("s_store_name") == store_name), F.col("ss_store_sk") == F.col("s_store_sk"))
    return sales.agg(F.count(F.lit(1)).alias("sale_count"))


def demographic_averages(t: Tables, fact: str, gender: str, marital: str, education: str, year: int,
                         k: int = 100) -> DataFrame:
    """Average quantity, list price, coupon and sales price per item, for one demographic
    group, counting sales whose promotion was not sent by e-mail or not run as an event."""
    p = CHANNEL_PREFIX[fact]
    demo = t["customer_demographics"].where(
        (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital)
        & (F.col("cd_education_status") == education))
    promos = t["promotion"].where((F.col("p_channel_email") == "N") | (F.col("p_channel_event") == "N"))
    sales = _sold_on(t, fact, F.col("d_year") == year) \
        .join(demo, F.col(CHANNEL_DEMOGRAPHICS[fact]) == F.col("cd_demo_sk")) \
        .join(promos, F.col(f"{p}_promo_sk") == F.col("p_promo_sk")) \
        .join(t["item"], F.col(f"{p}_item_sk") == F.col("i_item_sk"))
    return sales.groupBy("i_item_id").agg(
        F.avg(F.col(f"{p}_quantity").cast("double")).alias("agg1"),
        F.avg(F.col(f"{p}_list_price").cast("double")).alias("agg2"),
        F.avg(F.col(f"{p}_coupon_amt").cast("double")).alias("agg3"),
        F.avg(F.col(f"{p}_sales_price").cast("double")).alias("agg4"),
    ).orderBy(_asc("i_item_id")).limit(k)


def class_revenue_share(t: Tables, fact: str, categories: Sequence[str], start: dt.date, days: int = 30,
                        k: int | None = 100) -> DataFrame:
    """Each item's revenue over a window of days and its percentage of its class's revenue."""
    p = CHANNEL_PREFIX[fact]
    end = start + dt.timedelta(days=days)
    sales = _sold_on(t, fact, F.col("d_date").between(F.lit(start), F.lit(end))) \
        .join(t["item"].where(F.col("i_category").isin(*categories)), F.col(f"{p}_item_sk") == F.col("i_item_sk"))
    keys = ["i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price"]
    per_item = sales.groupBy(*keys).agg(F.sum(f"{p}_ext_sales_price").alias("itemrevenue"))
    class_total = F.sum("itemrevenue").over(Window.partitionBy("i_class"))
    out = per_item.withColumn(
        "revenueratio", F.col("itemrevenue").cast("double") * 100 / class_total.cast("double"))
    out = out.orderBy(_asc("i_category"), _asc("i_class"), _asc("i_item_id"), _asc("i_item_desc"),
                      _asc("revenueratio"), _asc("i_current_price"))
    return out.limit(k) if k else out


def weekday_sales(t: Tables, year: int, gmt_offset: float, k: int = 100) -> DataFrame:
    """Store sales per store and day of the week in one year, for stores in one time zone."""
    sales = _sold_on(t, "store_sales", F.col("d_year") == year) \
        .join(t["store"].where(F.col("s_gmt_offset") == gmt_offset), F.col("ss_store_sk") == F.col("s_store_sk"))
    days = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
    aggs = [F.sum(F.when(F.col("d_day_name") == d, F.col("ss_sales_price"))).alias(f"{d[:3].lower()}_sales")
            for d in days]
    out = sales.groupBy("s_store_name", "s_store_id").agg(*aggs)
    return out.orderBy(_asc("s_store_name"), _asc("s_store_id"), *[_asc(f"{d[:3].lower()}_sales") for d in days]) \
        .limit(k)


def out_of_zip_brand_revenue(t: Tables, manager_id: int, month: int, year: int, k: int = 100) -> DataFrame:
    """Store revenue per brand and manufacturer from customers whose home ZIP differs from the store's."""
    sales = _sold_on(t, "store_sales", (F.col("d_moy") == month) & (F.col("d_year") == year)) \
        .join(t["item"].where(F.col("i_manager_id") == manager_id), F.col("ss_item_sk") == F.col("i_item_sk")) \
        .join(t["customer"], F.col("ss_customer_sk") == F.col("c_customer_sk")) \
        .join(t["customer_address"], F.col("c_current_addr_sk") == F.col("ca_address_sk")) \
        .join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk")) \
        .where(F.substring("ca_zip", 1, 5) != F.substring("s_zip", 1, 5))
    keys = ["i_brand_id", "i_brand", "i_manufact_id", "i_manufact"]
    return sales.groupBy(*keys).agg(F.sum("ss_ext_sales_price").alias("ext_price")) \
        .orderBy(_desc("ext_price"), _asc("i_brand"), _asc("i_brand_id"), _asc("i_manufact_id"), _asc("i_manufact")) \
        .limit(k)


def ticket_size_customers(t: Tables, days_of_month: Sequence[tuple[int, int]], years: Sequence[int],
                          counties: Sequence[str], min_lines: int, max_lines: int, ratio: float = 1) -> DataFrame:
    """Customers with tickets of a given number of lines, bought by households with more than
    `ratio` dependants per vehicle in listed counties on listed days of the month."""
    day_ok = None
    for lo, hi in days_of_month:
        term = F.col("d_dom").between(lo, hi)
        day_ok = term if day_ok is None else day_ok | term
    homes = t["household_demographics"].where(
        F.col("hd_buy_potential").isin(">10000", "Unknown") & (F.col("hd_vehicle_count") > 0)
        & (F.col("hd_dep_count") / F.col("hd_vehicle_count") > ratio))
    tickets = _sold_on(t, "store_sales", day_ok & F.col("d_year").isin(*years)) \
        .join(t["store"].where(F.col("s_county").isin(*counties)), F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(homes, F.col("ss_hdemo_sk") == F.col("hd_demo_sk")) \
        .groupBy("ss_ticket_number", "ss_customer_sk").agg(F.count(F.lit(1)).alias("cnt")) \
        .where(F.col("cnt").between(min_lines, max_lines))
    return tickets.join(t["customer"], F.col("ss_customer_sk") == F.col("c_customer_sk")).select(
        "c_last_name", "c_first_name", "c_preferred_cust_flag", "ss_ticket_number", "cnt") \
        .orderBy(_desc("cnt"), _asc("c_last_name"), _asc("c_first_name"), _asc("c_preferred_cust_flag"),
                 _asc("ss_ticket_number"))


def _name_days(t: Tables, fact: str, month_seq_from: int) -> DataFrame:
    sold = _sold_on(t, fact, F.col("d_month_seq").between(month_seq_from, month_seq_from + 11))
    return sold.join(t["customer"], F.col(CHANNEL_CUSTOMER[fact]) == F.col("c_customer_sk")) \
        .select("c_last_name", "c_first_name", "d_date")


def name_days_in_all_channels(t: Tables, month_seq_from: int) -> DataFrame:
    """Number of distinct (last name, first name, day) seen in store, catalog and web sales."""
    both = _name_days(t, "store_sales", month_seq_from).intersect(_name_days(t, "catalog_sales", month_seq_from)) \
        .intersect(_name_days(t, "web_sales", month_seq_from))
    return both.agg(F.count(F.lit(1)).alias("name_days"))


def name_days_in_stores_only(t: Tables, month_seq_from: int) -> DataFrame:
    """Number of distinct (last name, first name, day) seen in store sales but in no other channel."""
    only = _name_days(t, "store_sales", month_seq_from).subtract(_name_days(t, "catalog_sales", month_seq_from)) \
        .subtract(_name_days(t, "web_sales", month_seq_from))
    return only.agg(F.count(F.lit(1)).alias("name_days"))


def channel_overlap(t: Tables, month_seq_from: int) -> DataFrame:
    """Customer-item pairs bought in stores only, by catalogue only, or both, over twelve months."""
    def pairs(fact: str, cust: str) -> DataFrame:
        p = CHANNEL_PREFIX[fact]
        return _sold_on(t, fact, F.col("d_month_seq").between(month_seq_from, month_seq_from + 11)) \
            .select(F.col(cust).alias(f"{p}_c"), F.col(f"{p}_item_sk").alias(f"{p}_i")).distinct()
    ss, cs = pairs("store_sales", "ss_customer_sk"), pairs("catalog_sales", "cs_bill_customer_sk")
    joined = ss.join(cs, (F.col("ss_c") == F.col("cs_c")) & (F.col("ss_i") == F.col("cs_i")), "full")
    in_s, in_c = F.col("ss_c").isNotNull(), F.col("cs_c").isNotNull()
    return joined.agg(
        F.sum(F.when(in_s & ~in_c, 1).otherwise(0)).alias("store_only"),
        F.sum(F.when(~in_s & in_c, 1).otherwise(0)).alias("catalog_only"),
        F.sum(F.when(in_s & in_c, 1).otherwise(0)).alias("store_and_catalog"))


def half_hour_slots(t: Tables, store_name: str, dep_vehicle: Sequence[tuple[int, int]]) -> DataFrame:
    """Store sale counts in the eight half hours from 8:30 to 12:30, in one scan."""
    who = None
    for dep, veh in dep_vehicle:
        term = (F.col("hd_dep_count") == dep) & (F.col("hd_vehicle_count") <= dep + 2) if veh is None else \
            (F.col("hd_dep_count") == dep) & (F.col("hd_vehicle_count") <= veh)
        who = term if who is None else who | term
    sales = t["store_sales"].join(t["household_demographics"].where(who), F.col("ss_hdemo_sk") == F.col("hd_demo_sk")) \
        .join(t["time_dim"].where(F.col("t_hour").between(8, 12)), F.col("ss_sold_time_sk") == F.col("t_time_sk")) \
        .join(t["store"].where(F.col("s_store_name") == store_name), F.col("ss_store_sk") == F.col("s_store_sk"))
    slots = [(8, 30), (9, 0), (9, 30), (10, 0), (10, 30), (11, 0), (11, 30), (12, 0)]
    aggs = []
    for h, m in slots:
        hit = (F.col("t_hour") == h) & (F.col("t_minute") >= m) & (F.col("t_minute") < m + 30)
        aggs.append(F.count(F.when(hit, 1)).alias(f"h{h}_{m:02d}"))
    return sales.agg(*aggs)


def state_averages_with_subtotals(t: Tables, gender: str, marital: str, education: str, year: int,
                                  states: Sequence[str], k: int = 100) -> DataFrame:
    """Average store quantity and prices per item and state, with a subtotal per item and a grand total.

    `g_state` is 1 on rows where the state is a subtotal, telling it from a NULL state.
    """
    demo = t["customer_demographics"].where(
        (F.col("cd_gender") == gender) & (F.col("cd_marital_status") == marital)
        & (F.col("cd_education_status") == education))
    sales = _sold_on(t, "store_sales", F.col("d_year") == year) \
        .join(demo, F.col("ss_cdemo_sk") == F.col("cd_demo_sk")) \
        .join(t["store"].where(F.col("s_state").isin(*states)), F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(t["item"], F.col("ss_item_sk") == F.col("i_item_sk"))
    out = sales.rollup("i_item_id", "s_state").agg(
        F.grouping("s_state").cast("int").alias("g_state"),
        F.avg(F.col("ss_quantity").cast("double")).alias("agg1"),
        F.avg(F.col("ss_list_price").cast("double")).alias("agg2"),
        F.avg(F.col("ss_coupon_amt").cast("double")).alias("agg3"),
        F.avg(F.col("ss_sales_price").cast("double")).alias("agg4"))
    return out.orderBy(_asc("i_item_id"), _asc("s_state"), _asc("g_state")).limit(k)


def _item_mix(items: DataFrame, mix: Sequence[tuple[Sequence[str], ...]]) -> DataFrame:
    """Items of any entry of `mix`: categories, classes and, if given, brands."""
    cond = None
    for chosen in mix:
        term = F.lit(True)
        for column, values in zip(("i_category", "i_class", "i_brand"), chosen):
            term = term & F.col(column).isin(*values)
        cond = term if cond is None else cond | term
    return items.where(cond)


def period_deviation(t: Tables, key: str, period: str, month_seq_from: int,
                     mix: Sequence[tuple[Sequence[str], ...]], k: int = 100) -> DataFrame:
    """Per `key` (manufacturer or manager) and period (quarter or month) of a year, store sales
    that differ from the key's average period by more than 10%."""
    sales = _sold_on(t, "store_sales", F.col("d_month_seq").between(month_seq_from, month_seq_from + 11)) \
        .join(_item_mix(t["item"], mix), F.col("ss_item_sk") == F.col("i_item_sk")) \
        .join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk"))
    per = sales.groupBy(key, period).agg(F.sum("ss_sales_price").alias("sum_sales"))
    avg = F.avg("sum_sales").over(Window.partitionBy(key))
    out = per.withColumn("avg_sales", avg.cast("double")).where(
        F.when(F.col("avg_sales") > 0, F.abs(F.col("sum_sales").cast("double") - F.col("avg_sales")) / F.col("avg_sales"))
        > 0.1).select(key, "sum_sales", "avg_sales", period)
    return out.orderBy(_asc("avg_sales"), _asc("sum_sales"), _asc(key), _asc(period)).limit(k)


def store_month_deviation(t: Tables, year: int, mix: Sequence[tuple[Sequence[str], ...]],
                          k: int = 100) -> DataFrame:
    """Monthly store sales per class, brand and store that differ from their yearly average by over 10%."""
    sales = _sold_on(t, "store_sales", F.col("d_year") == year) \
        .join(_item_mix(t["item"], mix), F.col("ss_item_sk") == F.col("i_item_sk")) \
        .join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk"))
    keys = ["i_category", "i_class", "i_brand", "s_store_name", "s_company_name", "d_moy"]
    per = sales.groupBy(*keys).agg(F.sum("ss_sales_price").alias("sum_sales"))
    avg = F.avg("sum_sales").over(Window.partitionBy("i_category", "i_brand", "s_store_name", "s_company_name"))
    out = per.withColumn("avg_monthly_sales", avg.cast("double")).where(
        F.when(F.col("avg_monthly_sales") != 0,
               F.abs(F.col("sum_sales").cast("double") - F.col("avg_monthly_sales")) / F.col("avg_monthly_sales")) > 0.1)
    gap = (F.col("sum_sales").cast("double") - F.col("avg_monthly_sales")).alias("_gap")
    return out.select("*", gap).orderBy(_asc("_gap"), _asc("s_store_name"), *[_asc(c) for c in keys]) \
        .drop("_gap").limit(k)


def promoted_share(t: Tables, category: str, gmt_offset: float, year: int, month: int) -> DataFrame:
    """Store sales of one category to customers in one time zone, and the share sold under a
    promotion advertised by mail, e-mail or TV, in one scan."""
    promoted_ids = t["promotion"].where((F.col("p_channel_dmail") == "Y") | (F.col("p_channel_email") == "Y")
                                        | (F.col("p_channel_tv") == "Y")).select(
        F.col("p_promo_sk").alias("_promo"), F.lit(True).alias("_promoted"))
    sales = _sold_on(t, "store_sales", (F.col("d_year") == year) & (F.col("d_moy") == month)) \
        .join(t["store"].where(F.col("s_gmt_offset") == gmt_offset), F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(t["customer"], F.col("ss_customer_sk") == F.col("c_customer_sk")) \
        .join(t["customer_address"].where(F.col("ca_gmt_offset") == gmt_offset),
              F.col("c_current_addr_sk") == F.col("ca_address_sk")) \
        .join(t["item"].where(F.col("i_category") == category), F.col("ss_item_sk") == F.col("i_item_sk")) \
        .join(promoted_ids, F.col("ss_promo_sk") == F.col("_promo"), "left")
    totals = sales.agg(F.sum(F.when(F.col("_promoted"), F.col("ss_ext_sales_price"))).alias("promotions"),
                       F.sum("ss_ext_sales_price").alias("total"))
    return totals.select("promotions", "total", (F.col("promotions").cast("double") / F.col("total").cast("double") * 100)
                         .alias("promo_percent"))


def morning_evening_ratio(t: Tables, morning: int, evening: int, dep_count: int, page_chars: tuple[int, int]) -> DataFrame:
    """Web sales in two morning hours against two evening hours, for one household size and pages of `page_chars`
    characters; hours are named by the first."""
    early, late = F.col("t_hour").between(morning, morning + 1), F.col("t_hour").between(evening, evening + 1)
    sales = t["web_sales"].join(t["household_demographics"].where(F.col("hd_dep_count") == dep_count),
                                F.col("ws_ship_hdemo_sk") == F.col("hd_demo_sk")) \
        .join(t["web_page"].where(F.col("wp_char_count").between(*page_chars)), F.col("ws_web_page_sk") == F.col("wp_web_page_sk")) \
        .join(t["time_dim"].where(early | late), F.col("ws_sold_time_sk") == F.col("t_time_sk"))
    counts = sales.agg(F.count_if(early).alias("amc"),
                       F.count_if(late).alias("pmc"))
    return counts.select(F.try_divide(F.col("amc").cast("decimal(15,4)"), F.col("pmc").cast("decimal(15,4)"))
                         .cast("double").alias("am_pm_ratio"))


def catalog_sales_by_zip(t: Tables, zips: Sequence[str], states: Sequence[str], min_price: float, year: int,
                         quarter: int, k: int = 100) -> DataFrame:
    """Catalog sales per customer ZIP in one quarter, for listed ZIPs, listed states or large sales."""
    sales = _sold_on(t, "catalog_sales", (F.col("d_year") == year) & (F.col("d_qoy") == quarter)) \
        .join(t["customer"], F.col("cs_bill_customer_sk") == F.col("c_customer_sk")) \
        .join(t["customer_address"], F.col("c_current_addr_sk") == F.col("ca_address_sk")) \
        .where(F.substring("ca_zip", 1, 5).isin(*zips) | F.col("ca_state").isin(*states)
               | (F.col("cs_sales_price") > min_price))
    return sales.groupBy("ca_zip").agg(F.sum("cs_sales_price").alias("sales")).orderBy(_asc("ca_zip")).limit(k)


RETURNS = {"store_returns": ("sr", "sr_customer_sk", "sr_returned_date_sk", "sr_return_amt"),
           "catalog_returns": ("cr", "cr_returning_customer_sk", "cr_returned_date_sk", "cr_return_amount"),
           "web_returns": ("wr", "wr_returning_customer_sk", "wr_returned_date_sk", "wr_return_amt")}


def _against_mean(per: DataFrame, group: str, value: str) -> DataFrame:
    """`per` with `_avg`, the mean of `value` in the row's group; rows without a group are left out."""
    return per.join(per.groupBy(group).agg(F.avg(value).alias("_avg")), group)


def heavy_store_returners(t: Tables, year: int, state: str, factor: float = 1.2, k: int = 100,
                          amount: str = "sr_return_amt") -> DataFrame:
    """Customers whose returns at a store exceed `factor` times that store's average per customer."""
    per = t["store_returns"].join(t["date_dim"].where(F.col("d_year") == year),
                                  F.col("sr_returned_date_sk") == F.col("d_date_sk")) \
        .groupBy("sr_customer_sk", "sr_store_sk").agg(F.sum(amount).alias("total_return"))
    heavy = _against_mean(per, "sr_store_sk", "total_return").where(F.col("total_return") > F.col("_avg") * factor)
    return heavy.join(t["store"].where(F.col("s_state") == state), F.col("sr_store_sk") == F.col("s_store_sk")) \
        .join(t["customer"], F.col("sr_customer_sk") == F.col("c_customer_sk")) \
        .select("c_customer_id").orderBy(_asc("c_customer_id")).limit(k)


def heavy_returners_by_state(t: Tables, returns: str, year: int, home_state: str, factor: float = 1.2,
                             k: int = 100, amount: str | None = None) -> DataFrame:
    """Customers living in one state whose returns exceed `factor` times the average of
    returners from the same address state (web or catalog returns)."""
    _, cust, date_col, returned = RETURNS[returns]
    addr = cust.replace("customer_sk", "addr_sk")
    per = t[returns].join(t["date_dim"].where(F.col("d_year") == year), F.col(date_col) == F.col("d_date_sk")) \
        .join(t["customer_address"].select(F.col("ca_address_sk").alias("_ra"), F.col("ca_state").alias("_rstate")),
              F.col(addr) == F.col("_ra")) \
        .groupBy(F.col(cust).alias("ctr_customer_sk"), "_rstate").agg(F.sum(amount or returned).alias("ctr_total_return"))
    heavy = _against_mean(per, "_rstate", "ctr_total_return").where(F.col("ctr_total_return") > F.col("_avg") * factor)
    out = heavy.join(t["customer"], F.col("ctr_customer_sk") == F.col("c_customer_sk")) \
        .join(t["customer_address"].where(F.col("ca_state") == home_state),
              F.col("c_current_addr_sk") == F.col("ca_address_sk")) \
        .select("c_customer_id", "c_first_name", "c_last_name", "c_preferred_cust_flag", "ca_state",
                "ctr_total_return")
    return out.orderBy(*[_asc(c) for c in out.columns]).limit(k)


def return_delay_bands(t: Tables, year: int, month: int, k: int = 100) -> DataFrame:
    """Per store, returns in one month counted by days since the sale: 30-day bands up to 120 and more."""
    returned = t["store_returns"].join(
        t["date_dim"].where((F.col("d_year") == year) & (F.col("d_moy") == month)).select(F.col("d_date_sk").alias("_rd")),
        F.col("sr_returned_date_sk") == F.col("_rd"))
    sales = t["store_sales"].join(returned, (F.col("ss_ticket_number") == F.col("sr_ticket_number"))
                                  & (F.col("ss_item_sk") == F.col("sr_item_sk"))
                                  & (F.col("ss_customer_sk") == F.col("sr_customer_sk"))) \
        .join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk"))
    days = F.col("sr_returned_date_sk") - F.col("ss_sold_date_sk")
    bands = [("d30", days <= 30), ("d31_60", (days > 30) & (days <= 60)), ("d61_90", (days > 60) & (days <= 90)),
             ("d91_120", (days > 90) & (days <= 120)), ("d_over_120", days > 120)]
    keys = ["s_store_name", "s_company_name", "s_store_id", "s_city", "s_county", "s_state", "s_zip"]
    out = sales.groupBy(*keys).agg(*[F.sum(F.when(c, 1).otherwise(0)).alias(n) for n, c in bands])
    return out.orderBy(*[_asc(c) for c in keys]).limit(k)


def net_of_returns(t: Tables, reason_desc: str, k: int = 100) -> DataFrame:
    """Per customer, store sales net of units returned for one reason."""
    returns = t["store_returns"].join(t["reason"].where(F.col("r_reason_desc") == reason_desc),
                                      F.col("sr_reason_sk") == F.col("r_reason_sk"))
    joined = t["store_sales"].join(returns, (F.col("sr_item_sk") == F.col("ss_item_sk"))
                                   & (F.col("sr_ticket_number") == F.col("ss_ticket_number")), "left") \
        .where(F.col("r_reason_desc") == reason_desc)
    act = F.when(F.col("sr_return_quantity").isNotNull(),
                 (F.col("ss_quantity") - F.col("sr_return_quantity")) * F.col("ss_sales_price")) \
        .otherwise(F.col("ss_quantity") * F.col("ss_sales_price"))
    return joined.groupBy("ss_customer_sk").agg(F.sum(act).alias("sumsales")) \
        .orderBy(_asc("sumsales"), _asc("ss_customer_sk")).limit(k)


def weak_items_per_store(t: Tables, month_seq_from: int, share: float = 0.1, k: int = 100) -> DataFrame:
    """Items whose revenue at a store is at most `share` of that store's average item revenue."""
    per = _sold_on(t, "store_sales", F.col("d_month_seq").between(month_seq_from, month_seq_from + 11)) \
        .groupBy("ss_store_sk", "ss_item_sk").agg(F.sum("ss_sales_price").alias("revenue"))
    weak = _against_mean(per, "ss_store_sk", "revenue").where(F.col("revenue") <= F.col("_avg") * share)
    out = weak.join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(t["item"], F.col("ss_item_sk") == F.col("i_item_sk")) \
        .select("s_store_name", "i_item_desc", "revenue", "i_current_price", "i_brand")
    return out.orderBy(*[_asc(c) for c in out.columns]).limit(k)


def banded_quantity(t: Tables, year: int, demo_bands: Sequence[tuple[str, str, float, float]],
                    address_bands: Sequence[tuple[Sequence[str], float, float]]) -> DataFrame:
    """Total store quantity for sales matching any demographic band and any address band."""
    demo_ok = None
    for marital, education, lo, hi in demo_bands:
        term = (F.col("cd_marital_status") == marital) & (F.col("cd_education_status") == education) \
            & F.col("ss_sales_price").between(lo, hi)
        demo_ok = term if demo_ok is None else demo_ok | term
    addr_ok = None
    for states, lo, hi in address_bands:
        term = (F.col("ca_country") == "United States") & F.col("ca_state").isin(*states) \
            & F.col("ss_net_profit").between(lo, hi)
        addr_ok = term if addr_ok is None else addr_ok | term
    sales = _sold_on(t, "store_sales", F.col("d_year") == year) \
        .join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(t["customer_demographics"], F.col("ss_cdemo_sk") == F.col("cd_demo_sk")) \
        .join(t["customer_address"], F.col("ss_addr_sk") == F.col("ca_address_sk")) \
        .where(demo_ok & addr_ok)
    return sales.agg(F.sum("ss_quantity").alias("total_quantity"))


def weekday_ticket_totals(t: Tables, dow: int, years: Sequence[int], employees: tuple[int, int],
                          dep_count: int, min_vehicles: int, k: int = 100) -> DataFrame:
    """Coupon amount and profit per ticket on one weekday, for mid-size stores and chosen households."""
    homes = t["household_demographics"].where((F.col("hd_dep_count") == dep_count)
                                              | (F.col("hd_vehicle_count") > min_vehicles))
    tickets = _sold_on(t, "store_sales", (F.col("d_dow") == dow) & F.col("d_year").isin(*years)) \
        .join(t["store"].where(F.col("s_number_employees").between(*employees)), F.col("ss_store_sk") == F.col("s_store_sk")) \
        .join(homes, F.col("ss_hdemo_sk") == F.col("hd_demo_sk")) \
        .groupBy("ss_ticket_number", "ss_customer_sk", "ss_addr_sk", "s_city") \
        .agg(F.sum("ss_coupon_amt").alias("amt"), F.sum("ss_net_profit").alias("profit"))
    out = tickets.join(t["customer"], F.col("ss_customer_sk") == F.col("c_customer_sk")).select(
        "c_last_name", "c_first_name", F.substring("s_city", 1, 30).alias("city"), "ss_ticket_number", "amt", "profit")
    return out.orderBy(_asc("c_last_name"), _asc("c_first_name"), _asc("city"), _asc("profit"),
                       _asc("ss_ticket_number"), _asc("amt")).limit(k)


# ---------------------------------------------------------------- the reports, with their parameters

def tpcds_q3(t: Tables) -> DataFrame:
    return brand_revenue(t, month=11, manufact_id=28)


def tpcds_q42(t: Tables) -> DataFrame:
    return brand_revenue(t, month=11, year=2000, manager_id=1, by="category")


def tpcds_q52(t: Tables) -> DataFrame:
    return brand_revenue(t, month=11, year=2000, manager_id=1)


def tpcds_q55(t: Tables) -> DataFrame:
    return brand_revenue(t, month=11, year=1999, manager_id=28, with_year=False)


def tpcds_q96(t: Tables) -> DataFrame:
    return half_hour_count(t, hour=20, from_minute=30, dep_count=7, store_name="ese")


def tpcds_q7(t: Tables) -> DataFrame:
    return demographic_averages(t, "store_sales", "M", "S", "College", 2000)


def tpcds_q26(t: Tables) -> DataFrame:
    return demographic_averages(t, "catalog_sales", "M", "S", "College", 2000)


def tpcds_q12(t: Tables) -> DataFrame:
    return class_revenue_share(t, "web_sales", ["Economy", "Promo", "Small"], dt.date(1999, 2, 22))


def tpcds_q20(t: Tables) -> DataFrame:
    return class_revenue_share(t, "catalog_sales", ["Economy", "Promo", "Small"], dt.date(1999, 2, 22))


def tpcds_q98(t: Tables) -> DataFrame:
    return class_revenue_share(t, "store_sales", ["Economy", "Promo", "Small"], dt.date(1999, 2, 22), k=None)


def tpcds_q43(t: Tables) -> DataFrame:
    return weekday_sales(t, year=2000, gmt_offset=-5.0)


def tpcds_q19(t: Tables) -> DataFrame:
    return out_of_zip_brand_revenue(t, manager_id=8, month=11, year=1998)


def tpcds_q34(t: Tables) -> DataFrame:
    return ticket_size_customers(t, [(1, 3), (25, 28)], [1999, 2000, 2001], ["County0", "County1", "County2"], 5, 10,
                                 ratio=1.2)


def tpcds_q73(t: Tables) -> DataFrame:
    return ticket_size_customers(t, [(1, 2)], [1999, 2000, 2001], ["County0", "County1", "County2", "County3"], 1, 5)


def tpcds_q38(t: Tables) -> DataFrame:
    return name_days_in_all_channels(t, month_seq_from=1200)


def tpcds_q87(t: Tables) -> DataFrame:
    return name_days_in_stores_only(t, month_seq_from=1200)


def tpcds_q97(t: Tables) -> DataFrame:
    return channel_overlap(t, month_seq_from=1200)


def tpcds_q88(t: Tables) -> DataFrame:
    return half_hour_slots(t, "ese", [(4, None), (2, None), (0, None)])


MIX_A = [(["Economy", "Promo", "Small"], ["widget", "gear", "plate"]), (["Large", "Medium", "Standard"], ["bolt", "rod", "ring"])]
MIX_B = [(["Economy", "Promo", "Small"], ["gizmo", "anvil", "widget"]), (["Large", "Medium", "Standard"], ["gear", "plate", "rod"])]
BRANDS = [[f"Brand#{n}" for n in (11, 12, 14, 23, 25, 31)], [f"Brand#{n}" for n in (21, 33, 42, 44, 51, 55)]]


def _branded(mix: Sequence[tuple[Sequence[str], ...]]) -> list[tuple[Sequence[str], ...]]:
    return [(*chosen, brands) for chosen, brands in zip(mix, BRANDS)]


def tpcds_q27(t: Tables) -> DataFrame:
    return state_averages_with_subtotals(t, "F", "W", "Primary", 2000, ["TN", "GA", "TX", "CA", "NY", "OH"])


def tpcds_q53(t: Tables) -> DataFrame:
    return period_deviation(t, "i_manufact_id", "d_qoy", 1200, _branded(MIX_A))


def tpcds_q63(t: Tables) -> DataFrame:
    return period_deviation(t, "i_manager_id", "d_moy", 1200, _branded(MIX_B))


def tpcds_q89(t: Tables) -> DataFrame:
    return store_month_deviation(t, 1999, MIX_A)


def tpcds_q61(t: Tables) -> DataFrame:
    return promoted_share(t, "Economy", -5.0, 1998, 11)


def tpcds_q90(t: Tables) -> DataFrame:
    return morning_evening_ratio(t, morning=8, evening=19, dep_count=6, page_chars=(5000, 5200))


def tpcds_q15(t: Tables) -> DataFrame:
    return catalog_sales_by_zip(t, ["85669", "86197", "88274", "83405", "86475", "85392", "85460", "80348", "81792"],
                                ["CA", "WA", "GA"], 500.0, 2001, 2)


def tpcds_q1(t: Tables) -> DataFrame:
    return heavy_store_returners(t, year=2000, state="TN")


def tpcds_q30(t: Tables) -> DataFrame:
    return heavy_returners_by_state(t, "web_returns", year=2000, home_state="GA")


def tpcds_q81(t: Tables) -> DataFrame:
    return heavy_returners_by_state(t, "catalog_returns", year=2000, home_state="TX")


def tpcds_q50(t: Tables) -> DataFrame:
    return return_delay_bands(t, year=2000, month=8)


def tpcds_q93(t: Tables) -> DataFrame:
    return net_of_returns(t, "reason 28")


def tpcds_q65(t: Tables) -> DataFrame:
    return weak_items_per_store(t, month_seq_from=1200)


def tpcds_q48(t: Tables) -> DataFrame:
    return banded_quantity(
        t, 2000,
        [("M", "4 yr Degree", 900.0, 1100.0), ("D", "2 yr Degree", 1100.0, 1300.0), ("S", "College", 1300.0, 1500.0)],
        [(["CA", "GA", "TN"], 0.0, 2000.0), (["TX", "NY", "OH"], 150.0, 3000.0), (["WA", "IL", "MI"], 50.0, 25000.0)])


def tpcds_q79(t: Tables) -> DataFrame:
    return weekday_ticket_totals(t, dow=1, years=[1998, 1999, 2000], employees=(150, 250), dep_count=6,
                                 min_vehicles=2)


REPORTS = {
    "tpcds_q3": tpcds_q3, "tpcds_q7": tpcds_q7, "tpcds_q12": tpcds_q12, "tpcds_q20": tpcds_q20,
    "tpcds_q26": tpcds_q26, "tpcds_q42": tpcds_q42, "tpcds_q43": tpcds_q43, "tpcds_q52": tpcds_q52,
    "tpcds_q55": tpcds_q55, "tpcds_q96": tpcds_q96, "tpcds_q98": tpcds_q98, "tpcds_q19": tpcds_q19,
    "tpcds_q34": tpcds_q34, "tpcds_q73": tpcds_q73, "tpcds_q38": tpcds_q38, "tpcds_q87": tpcds_q87,
    "tpcds_q97": tpcds_q97, "tpcds_q88": tpcds_q88, "tpcds_q27": tpcds_q27, "tpcds_q53": tpcds_q53,
    "tpcds_q63": tpcds_q63, "tpcds_q89": tpcds_q89, "tpcds_q61": tpcds_q61, "tpcds_q90": tpcds_q90,
    "tpcds_q15": tpcds_q15, "tpcds_q1": tpcds_q1, "tpcds_q30": tpcds_q30, "tpcds_q81": tpcds_q81,
    "tpcds_q50": tpcds_q50, "tpcds_q93": tpcds_q93, "tpcds_q65": tpcds_q65, "tpcds_q48": tpcds_q48,
    "tpcds_q79": tpcds_q79,
}


# ---------------------------------------------------------------- the same reports in SQL (DuckDB)

_BRAND = """
SELECT {year_col} i_brand_id, i_brand, sum(ss_ext_sales_price) AS revenue
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
WHERE d_moy = 11 {filters}
GROUP BY {year_col} i_brand_id, i_brand
ORDER BY {order} LIMIT 100"""

REPORT_SQL = {
    "tpcds_q3": _BRAND.format(year_col="d_year,", filters="AND i_manufact_id = 28",
                              order="d_year ASC NULLS LAST, revenue DESC NULLS FIRST, i_brand_id ASC NULLS LAST, "
                                    "i_brand ASC NULLS LAST"),
    "tpcds_q52": _BRAND.format(year_col="d_year,", filters="AND i_manager_id = 1 AND d_year = 2000",
                               order="d_year ASC NULLS LAST, revenue DESC NULLS FIRST, i_brand_id ASC NULLS LAST, "
                                     "i_brand ASC NULLS LAST"),
    "tpcds_q55": _BRAND.format(year_col="", filters="AND i_manager_id = 28 AND d_year = 1999",
                               order="revenue DESC NULLS FIRST, i_brand_id ASC NULLS LAST, i_brand ASC NULLS LAST"),
    "tpcds_q42": """
SELECT d_year, i_category_id, i_category, sum(ss_ext_sales_price) AS revenue
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
WHERE d_moy = 11 AND d_year = 2000 AND i_manager_id = 1
GROUP BY d_year, i_category_id, i_category
ORDER BY revenue DESC NULLS FIRST, d_year ASC NULLS LAST, i_category_id ASC NULLS LAST, i_category ASC NULLS LAST
LIMIT 100""",
    "tpcds_q96": """
SELECT count(*) AS sale_count
FROM store_sales JOIN household_demographics ON ss_hdemo_sk = hd_demo_sk
JOIN time_dim ON ss_sold_time_sk = t_time_sk JOIN store ON ss_store_sk = s_store_sk
WHERE t_hour = 20 AND t_minute >= 30 AND hd_dep_count = 7 AND s_store_name = 'ese'""",
    "tpcds_q43": """
SELECT s_store_name, s_store_id,
       sum(CASE WHEN d_day_name = 'Sunday' THEN ss_sales_price END) AS sun_sales,
       sum(CASE WHEN d_day_name = 'Monday' THEN ss_sales_price END) AS mon_sales,
       sum(CASE WHEN d_day_name = 'Tuesday' THEN ss_sales_price END) AS tue_sales,
       sum(CASE WHEN d_day_name = 'Wednesday' THEN ss_sales_price END) AS wed_sales,
       sum(CASE WHEN d_day_name = 'Thursday' THEN ss_sales_price END) AS thu_sales,
       sum(CASE WHEN d_day_name = 'Friday' THEN ss_sales_price END) AS fri_sales,
       sum(CASE WHEN d_day_name = 'Saturday' THEN ss_sales_price END) AS sat_sales
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN store ON ss_store_sk = s_store_sk
WHERE d_year = 2000 AND s_gmt_offset = -5
GROUP BY s_store_name, s_store_id
ORDER BY s_store_name ASC NULLS LAST, s_store_id ASC NULLS LAST, sun_sales ASC NULLS LAST, mon_sales ASC NULLS LAST,
         tue_sales ASC NULLS LAST, wed_sales ASC NULLS LAST, thu_sales ASC NULLS LAST, fri_sales ASC NULLS LAST,
         sat_sales ASC NULLS LAST
LIMIT 100""",
}

_DEMO = """
SELECT i_item_id, avg({p}_quantity::DOUBLE) AS agg1, avg({p}_list_price::DOUBLE) AS agg2,
       avg({p}_coupon_amt::DOUBLE) AS agg3, avg({p}_sales_price::DOUBLE) AS agg4
FROM {fact} JOIN date_dim ON {p}_sold_date_sk = d_date_sk
JOIN customer_demographics ON {cdemo} = cd_demo_sk
JOIN promotion ON {p}_promo_sk = p_promo_sk JOIN item ON {p}_item_sk = i_item_sk
WHERE cd_gender = 'M' AND cd_marital_status = 'S' AND cd_education_status = 'College' AND d_year = 2000
  AND (p_channel_email = 'N' OR p_channel_event = 'N')
GROUP BY i_item_id ORDER BY i_item_id ASC NULLS LAST LIMIT 100"""
REPORT_SQL["tpcds_q7"] = _DEMO.format(p="ss", fact="store_sales", cdemo="ss_cdemo_sk")
REPORT_SQL["tpcds_q26"] = _DEMO.format(p="cs", fact="catalog_sales", cdemo="cs_bill_cdemo_sk")

_SHARE = """
SELECT i_item_id, i_item_desc, i_category, i_class, i_current_price, itemrevenue,
       itemrevenue::DOUBLE * 100 / (sum(itemrevenue) OVER (PARTITION BY i_class))::DOUBLE AS revenueratio
FROM (SELECT i_item_id, i_item_desc, i_category, i_class, i_current_price, sum({p}_ext_sales_price) AS itemrevenue
      FROM {fact} JOIN date_dim ON {p}_sold_date_sk = d_date_sk JOIN item ON {p}_item_sk = i_item_sk
      WHERE i_category IN ('Economy', 'Promo', 'Small')
        AND d_date BETWEEN DATE '1999-02-22' AND DATE '1999-03-24'
      GROUP BY i_item_id, i_item_desc, i_category, i_class, i_current_price)
ORDER BY i_category ASC NULLS LAST, i_class ASC NULLS LAST, i_item_id ASC NULLS LAST, i_item_desc ASC NULLS LAST,
         revenueratio ASC NULLS LAST, i_current_price ASC NULLS LAST {limit}"""
REPORT_SQL["tpcds_q12"] = _SHARE.format(p="ws", fact="web_sales", limit="LIMIT 100")
REPORT_SQL["tpcds_q20"] = _SHARE.format(p="cs", fact="catalog_sales", limit="LIMIT 100")
REPORT_SQL["tpcds_q98"] = _SHARE.format(p="ss", fact="store_sales", limit="")

REPORT_SQL["tpcds_q19"] = """
SELECT i_brand_id, i_brand, i_manufact_id, i_manufact, sum(ss_ext_sales_price) AS ext_price
FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
JOIN customer ON ss_customer_sk = c_customer_sk JOIN customer_address ON c_current_addr_sk = ca_address_sk
JOIN store ON ss_store_sk = s_store_sk
WHERE i_manager_id = 8 AND d_moy = 11 AND d_year = 1998 AND substr(ca_zip, 1, 5) <> substr(s_zip, 1, 5)
GROUP BY i_brand_id, i_brand, i_manufact_id, i_manufact
ORDER BY ext_price DESC NULLS FIRST, i_brand ASC NULLS LAST, i_brand_id ASC NULLS LAST,
         i_manufact_id ASC NULLS LAST, i_manufact ASC NULLS LAST
LIMIT 100"""

_TICKETS = """
SELECT c_last_name, c_first_name, c_preferred_cust_flag, ss_ticket_number, cnt
FROM (SELECT ss_ticket_number, ss_customer_sk, count(*) AS cnt
      FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN store ON ss_store_sk = s_store_sk
      JOIN household_demographics ON ss_hdemo_sk = hd_demo_sk
      WHERE ({days}) AND d_year IN (1999, 2000, 2001) AND s_county IN ({counties})
        AND hd_buy_potential IN ('>10000', 'Unknown') AND hd_vehicle_count > 0
        AND hd_dep_count / hd_vehicle_count > {ratio}
      GROUP BY ss_ticket_number, ss_customer_sk) t
JOIN customer ON ss_customer_sk = c_customer_sk
WHERE cnt BETWEEN {lo} AND {hi}
ORDER BY cnt DESC NULLS FIRST, c_last_name ASC NULLS LAST, c_first_name ASC NULLS LAST,
         c_preferred_cust_flag ASC NULLS LAST, ss_ticket_number ASC NULLS LAST"""
REPORT_SQL["tpcds_q34"] = _TICKETS.format(days="d_dom BETWEEN 1 AND 3 OR d_dom BETWEEN 25 AND 28",
                                          counties="'County0', 'County1', 'County2'", lo=5, hi=10, ratio=1.2)
REPORT_SQL["tpcds_q73"] = _TICKETS.format(days="d_dom BETWEEN 1 AND 2",
                                          counties="'County0', 'County1', 'County2', 'County3'", lo=1, hi=5, ratio=1)

_NAME_DAYS = """
SELECT DISTINCT c_last_name, c_first_name, d_date
FROM {fact} JOIN date_dim ON {p}_sold_date_sk = d_date_sk JOIN customer ON {cust} = c_customer_sk
WHERE d_month_seq BETWEEN 1200 AND 1211"""
_S = _NAME_DAYS.format(fact="store_sales", p="ss", cust="ss_customer_sk")
_C = _NAME_DAYS.format(fact="catalog_sales", p="cs", cust="cs_bill_customer_sk")
_W = _NAME_DAYS.format(fact="web_sales", p="ws", cust="ws_bill_customer_sk")
REPORT_SQL["tpcds_q38"] = f"SELECT count(*) AS name_days FROM ({_S} INTERSECT {_C} INTERSECT {_W})"
REPORT_SQL["tpcds_q87"] = f"SELECT count(*) AS name_days FROM (({_S}) EXCEPT ({_C}) EXCEPT ({_W}))"

REPORT_SQL["tpcds_q97"] = """
WITH ss AS (SELECT DISTINCT ss_customer_sk AS c, ss_item_sk AS i FROM store_sales
            JOIN date_dim ON ss_sold_date_sk = d_date_sk WHERE d_month_seq BETWEEN 1200 AND 1211),
     cs AS (SELECT DISTINCT cs_bill_customer_sk AS c, cs_item_sk AS i FROM catalog_sales
            JOIN date_dim ON cs_sold_date_sk = d_date_sk WHERE d_month_seq BETWEEN 1200 AND 1211)
SELECT sum(CASE WHEN ss.c IS NOT NULL AND cs.c IS NULL THEN 1 ELSE 0 END) AS store_only,
       sum(CASE WHEN ss.c IS NULL AND cs.c IS NOT NULL THEN 1 ELSE 0 END) AS catalog_only,
       sum(CASE WHEN ss.c IS NOT NULL AND cs.c IS NOT NULL THEN 1 ELSE 0 END) AS store_and_catalog
FROM ss FULL OUTER JOIN cs ON ss.c = cs.c AND ss.i = cs.i"""

REPORT_SQL["tpcds_q88"] = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE t_hour = {h} AND t_minute >= {m} AND t_minute < {m + 30}) AS h{h}_{m:02d}"
    for h, m in [(8, 30), (9, 0), (9, 30), (10, 0), (10, 30), (11, 0), (11, 30), (12, 0)]) + """
FROM store_sales JOIN household_demographics ON ss_hdemo_sk = hd_demo_sk
JOIN time_dim ON ss_sold_time_sk = t_time_sk JOIN store ON ss_store_sk = s_store_sk
WHERE t_hour BETWEEN 8 AND 12 AND s_store_name = 'ese'
  AND ((hd_dep_count = 4 AND hd_vehicle_count <= 6) OR (hd_dep_count = 2 AND hd_vehicle_count <= 4)
       OR (hd_dep_count = 0 AND hd_vehicle_count <= 2))"""

REPORT_SQL["tpcds_q27"] = """
SELECT i_item_id, s_state, grouping(s_state)::INTEGER AS g_state, avg(ss_quantity::DOUBLE) AS agg1,
       avg(ss_list_price::DOUBLE) AS agg2, avg(ss_coupon_amt::DOUBLE) AS agg3, avg(ss_sales_price::DOUBLE) AS agg4
FROM store_sales JOIN customer_demographics ON ss_cdemo_sk = cd_demo_sk JOIN date_dim ON ss_sold_date_sk = d_date_sk
JOIN store ON ss_store_sk = s_store_sk JOIN item ON ss_item_sk = i_item_sk
WHERE cd_gender = 'F' AND cd_marital_status = 'W' AND cd_education_status = 'Primary' AND d_year = 2000
  AND s_state IN ('TN', 'GA', 'TX', 'CA', 'NY', 'OH')
GROUP BY ROLLUP (i_item_id, s_state)
ORDER BY i_item_id ASC NULLS LAST, s_state ASC NULLS LAST, g_state ASC NULLS LAST LIMIT 100"""

_MIX_A_SQL = ("((i_category IN ('Economy', 'Promo', 'Small') AND i_class IN ('widget', 'gear', 'plate')) OR "
              "(i_category IN ('Large', 'Medium', 'Standard') AND i_class IN ('bolt', 'rod', 'ring')))")
_MIX_B_SQL = ("((i_category IN ('Economy', 'Promo', 'Small') AND i_class IN ('gizmo', 'anvil', 'widget')) OR "
              "(i_category IN ('Large', 'Medium', 'Standard') AND i_class IN ('gear', 'plate', 'rod')))")
_BRANDS_SQL = """ AND (i_category IN ('Economy', 'Promo', 'Small') AND i_brand IN ('Brand#11', 'Brand#12', 'Brand#14', 'Brand#23', 'Brand#25', 'Brand#31')
  OR i_category IN ('Large', 'Medium', 'Standard') AND i_brand IN ('Brand#21', 'Brand#33', 'Brand#42', 'Brand#44', 'Brand#51', 'Brand#55'))"""
_DEVIATION = """
SELECT {key}, sum_sales, avg_sales, {period} FROM (
    SELECT {key}, {period}, sum_sales, (avg(sum_sales) OVER (PARTITION BY {key}))::DOUBLE AS avg_sales
    FROM (SELECT {key}, {period}, sum(ss_sales_price) AS sum_sales
          FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
          JOIN store ON ss_store_sk = s_store_sk
          WHERE d_month_seq BETWEEN 1200 AND 1211 AND {mix}
          GROUP BY {key}, {period}))
WHERE CASE WHEN avg_sales > 0 THEN abs(sum_sales::DOUBLE - avg_sales) / avg_sales END > 0.1
ORDER BY avg_sales ASC NULLS LAST, sum_sales ASC NULLS LAST, {key} ASC NULLS LAST, {period} ASC NULLS LAST
LIMIT 100"""
REPORT_SQL["tpcds_q53"] = _DEVIATION.format(key="i_manufact_id", period="d_qoy", mix=_MIX_A_SQL + _BRANDS_SQL)
REPORT_SQL["tpcds_q63"] = _DEVIATION.format(key="i_manager_id", period="d_moy", mix=_MIX_B_SQL + _BRANDS_SQL)

REPORT_SQL["tpcds_q89"] = """
SELECT i_category, i_class, i_brand, s_store_name, s_company_name, d_moy, sum_sales, avg_monthly_sales FROM (
    SELECT *, (avg(sum_sales) OVER (PARTITION BY i_category, i_brand, s_store_name, s_company_name))::DOUBLE
               AS avg_monthly_sales
    FROM (SELECT i_category, i_class, i_brand, s_store_name, s_company_name, d_moy, sum(ss_sales_price) AS sum_sales
          FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN item ON ss_item_sk = i_item_sk
          JOIN store ON ss_store_sk = s_store_sk
          WHERE d_year = 1999 AND """ + _MIX_A_SQL + """
          GROUP BY i_category, i_class, i_brand, s_store_name, s_company_name, d_moy))
WHERE CASE WHEN avg_monthly_sales <> 0 THEN abs(sum_sales::DOUBLE - avg_monthly_sales) / avg_monthly_sales END > 0.1
ORDER BY sum_sales::DOUBLE - avg_monthly_sales ASC NULLS LAST, s_store_name ASC NULLS LAST,
         i_category ASC NULLS LAST, i_class ASC NULLS LAST, i_brand ASC NULLS LAST, s_store_name ASC NULLS LAST,
         s_company_name ASC NULLS LAST, d_moy ASC NULLS LAST
LIMIT 100"""

REPORT_SQL["tpcds_q61"] = """
SELECT promotions, total, promotions::DOUBLE / total::DOUBLE * 100 AS promo_percent FROM (
    SELECT sum(CASE WHEN p_channel_dmail = 'Y' OR p_channel_email = 'Y' OR p_channel_tv = 'Y'
                    THEN ss_ext_sales_price END) AS promotions,
           sum(ss_ext_sales_price) AS total
    FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN store ON ss_store_sk = s_store_sk
    JOIN customer ON ss_customer_sk = c_customer_sk JOIN customer_address ON c_current_addr_sk = ca_address_sk
    JOIN item ON ss_item_sk = i_item_sk LEFT JOIN promotion ON ss_promo_sk = p_promo_sk
    WHERE d_year = 1998 AND d_moy = 11 AND s_gmt_offset = -5 AND ca_gmt_offset = -5 AND i_category = 'Economy')"""

REPORT_SQL["tpcds_q90"] = """
SELECT (CASE WHEN pmc = 0 THEN NULL ELSE amc::DECIMAL(15, 4) / pmc::DECIMAL(15, 4) END)::DOUBLE AS am_pm_ratio FROM (
    SELECT count(*) FILTER (WHERE t_hour IN (8, 9)) AS amc, count(*) FILTER (WHERE t_hour IN (19, 20)) AS pmc
    FROM web_sales JOIN household_demographics ON ws_ship_hdemo_sk = hd_demo_sk
    JOIN time_dim ON ws_sold_time_sk = t_time_sk JOIN web_page ON ws_web_page_sk = wp_web_page_sk
    WHERE hd_dep_count = 6 AND wp_char_count BETWEEN 5000 AND 5200 AND t_hour IN (8, 9, 19, 20))"""

REPORT_SQL["tpcds_q15"] = """
SELECT ca_zip, sum(cs_sales_price) AS sales
FROM catalog_sales JOIN customer ON cs_bill_customer_sk = c_customer_sk
JOIN customer_address ON c_current_addr_sk = ca_address_sk JOIN date_dim ON cs_sold_date_sk = d_date_sk
WHERE (substr(ca_zip, 1, 5) IN ('85669', '86197', '88274', '83405', '86475', '85392', '85460', '80348', '81792')
       OR ca_state IN ('CA', 'WA', 'GA') OR cs_sales_price > 500)
  AND d_qoy = 2 AND d_year = 2001
GROUP BY ca_zip ORDER BY ca_zip ASC NULLS LAST LIMIT 100"""

REPORT_SQL["tpcds_q1"] = """
WITH ctr AS (
    SELECT sr_customer_sk, sr_store_sk, sum(sr_return_amt) AS total_return
    FROM store_returns JOIN date_dim ON sr_returned_date_sk = d_date_sk WHERE d_year = 2000
    GROUP BY sr_customer_sk, sr_store_sk)
SELECT c_customer_id
FROM ctr c1 JOIN store ON c1.sr_store_sk = s_store_sk JOIN customer ON c1.sr_customer_sk = c_customer_sk
WHERE c1.total_return > (SELECT avg(total_return) * 1.2 FROM ctr c2 WHERE c2.sr_store_sk = c1.sr_store_sk)
  AND s_state = 'TN'
ORDER BY c_customer_id ASC NULLS LAST LIMIT 100"""

_BY_STATE = """
WITH ctr AS (
    SELECT {cust} AS ctr_customer_sk, a.ca_state AS ctr_state, sum({amount}) AS ctr_total_return
    FROM {returns} JOIN date_dim ON {date_col} = d_date_sk
    JOIN customer_address a ON {addr} = a.ca_address_sk
    WHERE d_year = 2000
    GROUP BY {cust}, a.ca_state)
SELECT c_customer_id, c_first_name, c_last_name, c_preferred_cust_flag, h.ca_state, ctr_total_return
FROM ctr c1 JOIN customer ON c1.ctr_customer_sk = c_customer_sk
JOIN customer_address h ON c_current_addr_sk = h.ca_address_sk
WHERE c1.ctr_total_return > (SELECT avg(ctr_total_return) * 1.2 FROM ctr c2 WHERE c2.ctr_state = c1.ctr_state)
  AND h.ca_state = '{state}'
ORDER BY c_customer_id ASC NULLS LAST, c_first_name ASC NULLS LAST, c_last_name ASC NULLS LAST,
         c_preferred_cust_flag ASC NULLS LAST, h.ca_state ASC NULLS LAST, ctr_total_return ASC NULLS LAST
LIMIT 100"""
REPORT_SQL["tpcds_q30"] = _BY_STATE.format(cust="wr_returning_customer_sk", amount="wr_return_amt", returns="web_returns",
                                           date_col="wr_returned_date_sk", addr="wr_returning_addr_sk", state="GA")
REPORT_SQL["tpcds_q81"] = _BY_STATE.format(cust="cr_returning_customer_sk", amount="cr_return_amount",
                                           returns="catalog_returns", date_col="cr_returned_date_sk",
                                           addr="cr_returning_addr_sk", state="TX")

REPORT_SQL["tpcds_q50"] = """
SELECT s_store_name, s_company_name, s_store_id, s_city, s_county, s_state, s_zip,
       sum(CASE WHEN sr_returned_date_sk - ss_sold_date_sk <= 30 THEN 1 ELSE 0 END) AS d30,
       sum(CASE WHEN sr_returned_date_sk - ss_sold_date_sk > 30 AND sr_returned_date_sk - ss_sold_date_sk <= 60
                THEN 1 ELSE 0 END) AS d31_60,
       sum(CASE WHEN sr_returned_date_sk - ss_sold_date_sk > 60 AND sr_returned_date_sk - ss_sold_date_sk <= 90
                THEN 1 ELSE 0 END) AS d61_90,
       sum(CASE WHEN sr_returned_date_sk - ss_sold_date_sk > 90 AND sr_returned_date_sk - ss_sold_date_sk <= 120
                THEN 1 ELSE 0 END) AS d91_120,
       sum(CASE WHEN sr_returned_date_sk - ss_sold_date_sk > 120 THEN 1 ELSE 0 END) AS d_over_120
FROM store_sales JOIN store_returns ON ss_ticket_number = sr_ticket_number AND ss_item_sk = sr_item_sk
                                    AND ss_customer_sk = sr_customer_sk
JOIN store ON ss_store_sk = s_store_sk JOIN date_dim d2 ON sr_returned_date_sk = d2.d_date_sk
WHERE d2.d_year = 2000 AND d2.d_moy = 8
GROUP BY s_store_name, s_company_name, s_store_id, s_city, s_county, s_state, s_zip
ORDER BY s_store_name ASC NULLS LAST, s_company_name ASC NULLS LAST, s_store_id ASC NULLS LAST,
         s_city ASC NULLS LAST, s_county ASC NULLS LAST, s_state ASC NULLS LAST, s_zip ASC NULLS LAST
LIMIT 100"""

REPORT_SQL["tpcds_q93"] = """
SELECT ss_customer_sk, sum(CASE WHEN sr_return_quantity IS NOT NULL
                                THEN (ss_quantity - sr_return_quantity) * ss_sales_price
                                ELSE ss_quantity * ss_sales_price END) AS sumsales
FROM store_sales LEFT JOIN store_returns ON sr_item_sk = ss_item_sk AND sr_ticket_number = ss_ticket_number
LEFT JOIN reason ON sr_reason_sk = r_reason_sk
WHERE r_reason_desc = 'reason 28'
GROUP BY ss_customer_sk ORDER BY sumsales ASC NULLS LAST, ss_customer_sk ASC NULLS LAST LIMIT 100"""

REPORT_SQL["tpcds_q65"] = """
WITH sa AS (SELECT ss_store_sk, ss_item_sk, sum(ss_sales_price) AS revenue
            FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
            WHERE d_month_seq BETWEEN 1200 AND 1211 GROUP BY ss_store_sk, ss_item_sk),
     sb AS (SELECT ss_store_sk, avg(revenue) AS ave FROM sa GROUP BY ss_store_sk)
SELECT s_store_name, i_item_desc, sa.revenue, i_current_price, i_brand
FROM sa JOIN sb ON sa.ss_store_sk = sb.ss_store_sk JOIN store ON sa.ss_store_sk = s_store_sk
JOIN item ON sa.ss_item_sk = i_item_sk
WHERE sa.revenue <= 0.1 * sb.ave
ORDER BY s_store_name ASC NULLS LAST, i_item_desc ASC NULLS LAST, sa.revenue ASC NULLS LAST,
         i_current_price ASC NULLS LAST, i_brand ASC NULLS LAST
LIMIT 100"""

REPORT_SQL["tpcds_q48"] = """
SELECT sum(ss_quantity) AS total_quantity
FROM store_sales JOIN store ON ss_store_sk = s_store_sk JOIN date_dim ON ss_sold_date_sk = d_date_sk
JOIN customer_demographics ON ss_cdemo_sk = cd_demo_sk JOIN customer_address ON ss_addr_sk = ca_address_sk
WHERE d_year = 2000
  AND ((cd_marital_status = 'M' AND cd_education_status = '4 yr Degree' AND ss_sales_price BETWEEN 900 AND 1100)
    OR (cd_marital_status = 'D' AND cd_education_status = '2 yr Degree' AND ss_sales_price BETWEEN 1100 AND 1300)
    OR (cd_marital_status = 'S' AND cd_education_status = 'College' AND ss_sales_price BETWEEN 1300 AND 1500))
  AND ((ca_country = 'United States' AND ca_state IN ('CA', 'GA', 'TN') AND ss_net_profit BETWEEN 0 AND 2000)
    OR (ca_country = 'United States' AND ca_state IN ('TX', 'NY', 'OH') AND ss_net_profit BETWEEN 150 AND 3000)
    OR (ca_country = 'United States' AND ca_state IN ('WA', 'IL', 'MI') AND ss_net_profit BETWEEN 50 AND 25000))"""

REPORT_SQL["tpcds_q79"] = """
SELECT c_last_name, c_first_name, substr(s_city, 1, 30) AS city, ss_ticket_number, amt, profit
FROM (SELECT ss_ticket_number, ss_customer_sk, ss_addr_sk, s_city, sum(ss_coupon_amt) AS amt,
             sum(ss_net_profit) AS profit
      FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk JOIN store ON ss_store_sk = s_store_sk
      JOIN household_demographics ON ss_hdemo_sk = hd_demo_sk
      WHERE (hd_dep_count = 6 OR hd_vehicle_count > 2) AND d_dow = 1 AND d_year IN (1998, 1999, 2000)
        AND s_number_employees BETWEEN 150 AND 250
      GROUP BY ss_ticket_number, ss_customer_sk, ss_addr_sk, s_city) ms
JOIN customer ON ss_customer_sk = c_customer_sk
ORDER BY c_last_name ASC NULLS LAST, c_first_name ASC NULLS LAST, city ASC NULLS LAST, profit ASC NULLS LAST,
         ss_ticket_number ASC NULLS LAST, amt ASC NULLS LAST
LIMIT 100"""
