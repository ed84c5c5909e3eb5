"""Plan shape: joins use equality keys, Python stays out of row paths, scans are pruned."""

import pytest

from tallyhouse.plans import documents, gamelog, iplookup, orders_load, places, retail, trails

PURE_QUERIES = [
    gamelog.gamer_session_lengths, gamelog.session_heatgrid_report, gamelog.gamer_event_times_list,
    gamelog.log_layer_reconcile, iplookup.ip_address_geolocation, places.places_within_radius,
    orders_load.load_skip_file, orders_load.load_size_capped, documents.staff_languages_query,
    trails.trail_lines_from_points, trails.trail_wkt_export, retail.tpch_q1,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=[q.__name__ for q in PURE_QUERIES])
def test_no_nested_loops_and_no_python_per_row(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_join_is_an_equi_join(spark, small_dir):
    records, ranges, parts = gamelog._inputs(spark, small_dir)
    plan = _plan(gamelog.enrich_game_logs(gamelog.ingest_game_logs(records), ranges, parts))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoop" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(retail.tpch_q1(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema:" in line]
    assert scans and all("ReadSchema: struct<l_quantity:double" in line for line in scans)
    for unused in ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"):
        assert all(unused not in line.split("ReadSchema:", 1)[1] for line in scans)


def test_session_successor_windows_are_partitioned(spark, small_dir):
    plan = _plan(gamelog.gamer_session_lengths(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "lead(" in line:
            assert "gamer_name" in line.split("], [", 1)[1]
