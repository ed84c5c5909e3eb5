from tallyhouse.plans import retail

from sql_compare import assert_same_rows


def test_pricing_summary_matches_sql(spark, small_dir):
    df = retail.tpch_q1(spark, small_dir)
    n = assert_same_rows(df, retail.PRICING_SUMMARY_SQL, small_dir, ordered=True)
    assert n > 0


def test_pricing_summary_on_odd_rows(spark, odd_dir):
    df = retail.tpch_q1(spark, odd_dir)
    assert_same_rows(df, retail.PRICING_SUMMARY_SQL, odd_dir)


def test_pricing_summary_filter_reaches_scan(spark, small_dir):
    plan = retail.tpch_q1(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(l_shipdate), LessThanOrEqual(l_shipdate" in plan
