import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.ip import ipv4_to_long
from tallyhouse.operators.existence import broadcast_if_small
from tallyhouse.operators.merge import merge_insert, merge_update
from tallyhouse.plans import gamelog as g

from sql_compare import assert_same_rows

CASES = [
    (g.game_log_ingest, g.RAW_LOGS_SQL),
    (g.game_log_enrich, g.ENRICHED_LOGS_SQL),
    (g.game_log_curate, g.CURATED_EVENTS_SQL),
    (g.stream_pending_records, g.PENDING_ROWS_SQL),
    (g.gamer_session_lengths, g.SESSION_LENGTHS_SQL),
    (g.session_heatgrid_report, g.SESSION_HEATGRID_SQL),
    (g.gamer_event_times_list, g.EVENT_TIMES_LIST_SQL),
    (g.log_layer_reconcile, g.LAYER_TALLIES_SQL),
    (g.forget_gamer_records, g.FORGOTTEN_GAMER_SQL),
    (g.log_file_row_counts, g.FILE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, query, sql):
    assert assert_same_rows(query(spark, small_dir), sql, small_dir) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


def _records(spark, rows):
    return spark.createDataFrame(rows, "log_file_name string, log_file_row_id long, landed_at timestamp_ntz, raw_log string")


def test_ingest_parses_both_shapes_and_dirty_values(spark):
    t = dt.datetime(2025, 1, 6, 12)
    recs = _records(spark, [
        ("f1", 1, t, '{"agent":"A","datetime_iso8601":"2025-01-06 10:00:00.125","user_event":"login","user_login":"x "}'),
        ("f1", 2, t, '{"datetime_iso8601":"2025-01-06T10:05:00","ip_address":"1.2.3.4","user_event":null,"user_login":"x"}'),
        ("f1", 3, t, '{"ip_address":"10.0.0","user_event":"logout","User_Login":"y"}'),
        ("f1", 4, t, "not json"),
        ("f1", 5, t, '{"datetime_iso8601":"06/01/2025 10:00","user_login":"z"}'),
        # the same file landing again later is ignored
        ("f1", 1, t + dt.timedelta(days=3), '{"user_login":"late copy"}'),
    ])
    rows = {r.log_file_row_id: r for r in g.ingest_game_logs(recs).collect()}
    assert len(rows) == 5
    assert rows[1].datetime_iso8601 == dt.datetime(2025, 1, 6, 10, 0, 0, 125000)
    assert rows[1].user_login == "x " and rows[1].agent == "A" and rows[1].ip_address is None
    assert rows[2].datetime_iso8601 == dt.datetime(2025, 1, 6, 10, 5) and rows[2].user_event is None
    assert rows[3].user_login is None and rows[3].datetime_iso8601 is None
    assert all(v is None for v in (rows[4].user_login, rows[4].datetime_iso8601, rows[4].agent))
    assert rows[5].datetime_iso8601 is None and rows[5].user_login == "z"


def test_ingest_skips_files_in_registry(spark):
    t = dt.datetime(2025, 1, 6, 12)
    recs = _records(spark, [("a", 1, t, "{}"), ("b", 1, t, "{}"), ("b", 2, t, "{}")])
    loaded = spark.createDataFrame([("a",)], "log_file_name string")
    assert sorted(r.log_file_name for r in g.ingest_game_logs(recs, loaded).collect()) == ["b", "b"]


def test_rerun_of_merge_inserts_no_complete_key(spark, small_dir):
    records, ranges, parts = g._inputs(spark, small_dir)
    enriched = g.enrich_game_logs(g.ingest_game_logs(records), ranges, parts)
    curated = g.curated_from_scratch(enriched)
    again = g.curate_inserts(curated, enriched)
    assert again.where(F.col("gamer_name").isNotNull() & F.col("game_event_utc").isNotNull()
                       & F.col("game_event_name").isNotNull()).count() == 0


def test_session_lengths_cross_hour_and_day_buckets(spark):
    ts = dt.datetime
    curated = spark.createDataFrame([
        ("g", "login", ts(2025, 1, 1, 10, 59, 59)),
        ("g", "logout", ts(2025, 1, 1, 11, 0, 1)),
        ("g", "login", ts(2025, 1, 3, 0, 0, 0)),
        ("g", None, ts(2025, 1, 3, 0, 0, 0)),
        ("h", "login", ts(2025, 1, 1, 0, 0, 0)),
    ], "gamer_name string, game_event_name string, game_event_ltz timestamp_ntz")
    out = sorted((r.gamer_name, r.login, r.game_event_name or "", r.logout, r.game_session_length)
                 for r in g.session_lengths(curated).collect())
    assert out == [
        ("g", ts(2025, 1, 1, 10, 59, 59), "login", ts(2025, 1, 1, 11, 0, 1), 1),
        ("g", ts(2025, 1, 1, 11, 0, 1), "logout", ts(2025, 1, 3), 2220),
        ("g", ts(2025, 1, 3), "", ts(2025, 1, 3), 0),
        ("g", ts(2025, 1, 3), "login", None, 0),
        ("h", ts(2025, 1, 1), "login", None, 0),
    ]


def test_corrections_change_the_events_they_name(spark, small_dir):
    changed = g.curated_log_merge_update(spark, small_dir).subtract(g._curated(spark, small_dir))
    latest = spark.read.parquet(f"{small_dir}/event_corrections.parquet").groupBy(*g.MERGE_KEY).agg(F.collect_set("ip_address").alias("given"))
    rows = changed.join(latest, g.MERGE_KEY, "left").collect()
    assert rows and all(row.ip_address in row.given for row in rows)


def test_latest_correction_wins_and_unknown_ranges_keep_the_place(spark):
    # Made-up events and addresses.
    t = dt.datetime(2025, 1, 6, 12)
    curated = spark.createDataFrame([("1.0.0.1", "a", "login", t), ("1.0.0.1", "b", "login", t)],
                                    "ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz")
    curated = curated.select("*", *[F.lit(None).cast("string").alias(c) for c in ("city", "region", "country", "gamer_ltz_name", "dow_name", "tod_name")],
                             F.col("game_event_utc").alias("game_event_ltz")).select(*g.CURATED_COLUMNS)
    corrections = spark.createDataFrame([(1, "a", t, "login", "1.0.0.2"), (2, "a", t, "login", "1.0.0.3"), (3, "a", t, "login", None), (4, "c", t, "login", "1.0.0.2"),
                                         (5, "b", t, "login", "9.9.9.9")],
                                        "correction_id long, gamer_name string, game_event_utc timestamp_ntz, game_event_name string, ip_address string")
    ranges = spark.createDataFrame([(16777216, 16777471, 16777216, "X", "R", "AU", "Australia/Sydney")],
                                   "start_ip_int long, end_ip_int long, join_key long, city string, region string, country string, timezone string")
    parts = spark.createDataFrame([(h, "p") for h in range(24)], "hour int, daypart string")
    rows = g.refresh_curated_places(curated, g.located_corrections(corrections, ranges, parts)).collect()
    assert sorted((r.gamer_name, r.ip_address, r.city) for r in rows) == [("a", "1.0.0.3", "X"), ("b", "9.9.9.9", None)]


def test_record_that_is_not_json_has_no_values(spark):
    t = dt.datetime(2025, 1, 6, 12)
    texts = ['{"user_login": "x"}', "{'user_login': 'x'}", '{"user_login": "x"} more', '{"user_login": "x"}, {"user_login": "y"}', "5", ""]
    rows = g.parse_log_records(_records(spark, [("a", n, t, text) for n, text in enumerate(texts)])).orderBy("log_file_row_id").collect()
    assert [row.user_login for row in rows] == ["x", None, None, None, None, None]


def test_crashed_load_is_loaded_again_once(spark, tmp_path):
    t = dt.datetime(2025, 1, 6, 12)
    records = _records(spark, [("a", 1, t, "{}"), ("a", 2, t, "{}")])
    pipeline = g.LogPipeline(spark, str(tmp_path / "logs"))
    g.write_table(g.ingest_game_logs(records), f"{pipeline.raw}/load=load-crashed")  # never registered
    assert pipeline.ingest(records) == 2 and pipeline.ingest(records) == 0
    assert pipeline.raw_logs().count() == 2


def test_reports_read_the_stored_layers(spark, tiny_dir):
    for report in (g.gamer_session_lengths, g.session_heatgrid_report, g.gamer_event_times_list):
        files = report(spark, tiny_dir).inputFiles()
        assert files and all("log-layers" in path for path in files)
    assert g.stored_layers(spark, tiny_dir).root == g.stored_layers(spark, tiny_dir).root


def test_each_record_and_address_is_parsed_once(spark, tiny_dir, capsys):
    records, ranges, parts = g._inputs(spark, tiny_dir)
    g.enrich_game_logs(g.ingest_game_logs(records), ranges, parts).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and plan.count("split(") == 1


def test_pending_rows_need_no_other_layer(spark, tiny_dir):
    files = g.stream_pending_records(spark, tiny_dir).inputFiles()
    assert files and all("game_log_records" in path for path in files)


def _plan(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_only_busy_gamers_are_ordered_hour_by_hour(spark, monkeypatch, capsys):
    # Made-up events; gamers without a name count as one gamer.
    start = dt.datetime(2025, 1, 1)
    curated = spark.createDataFrame([(name, "login", start + dt.timedelta(minutes=step * n)) for name, step in (("a", 7), ("b", 45), (None, 50)) for n in range(10)],
                                    "gamer_name string, game_event_name string, game_event_ltz timestamp_ntz")
    whole = g.session_lengths(curated)
    assert "lead(" in _plan(capsys, whole) and whole.where("logout IS NULL").count() == 3
    for limit in (0, 9):
        monkeypatch.setattr(g, "BUSY_GAMER", limit)
        assert g.session_lengths(curated).exceptAll(whole).count() == 0 and g.session_lengths(curated).count() == 30


def test_records_are_not_shuffled_to_find_files_that_land_again(spark, tiny_dir, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to broadcast
    try:
        plan = _plan(capsys, g.ingest_game_logs(g.read_table(spark, tiny_dir, "game_log_records")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_merge_moves_only_rows_whose_key_comes_again(spark, tmp_path, capsys):
    # Made-up rows: key 1 is in the target, key 2 comes twice, a missing key never matches.
    source = "SELECT * FROM VALUES (1, 'x', 5), (2, 'x', 7), (2, 'x', 6), (3, 'x', 8), (NULL, 'x', 9), (NULL, 'x', 9) AS t(id, name, line)"
    spark.sql(source).write.parquet(str(tmp_path / "source"))
    spark.sql("SELECT 1 AS id, 'x' AS name, 4 AS line").write.parquet(str(tmp_path / "target"))
    rows, target = spark.read.parquet(str(tmp_path / "source")), spark.read.parquet(str(tmp_path / "target"))
    inserts = merge_insert(target, rows, ["id", "name"], prefer=["line"])
    assert sorted(row.line for row in inserts.collect()) == [6, 8, 9, 9]
    assert "Exchange" not in _plan(capsys, inserts).split("FileScan")[0]
    updated = merge_update(target.unionByName(rows), rows, ["id", "name"], {"line": F.col("src_line") * 10}, prefer=["line"])
    assert sorted(row.line for row in updated.collect()) == [9, 9, 50, 50, 60, 60, 80]


def test_loading_is_dealt_over_more_parts_than_cores(spark, tmp_path):
    t = dt.datetime(2025, 1, 6, 12)
    files = 3 * spark.sparkContext.defaultParallelism
    _records(spark, [(f"f{n}", 1, t, "{}") for n in range(files)]).repartition(files, "log_file_name").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "records"))
    pipeline = g.LogPipeline(spark, str(tmp_path / "logs"))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    assert pipeline.ingest(spark.read.parquet(str(tmp_path / "records"))) == files
    assert len(pipeline.raw_logs().inputFiles()) > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == before


def test_list_of_keys_is_worked_out_once(spark, tmp_path, capsys):
    spark.range(5).write.parquet(str(tmp_path / "keys"))
    keys = broadcast_if_small(spark.read.parquet(str(tmp_path / "keys")).distinct())
    assert "FileScan" not in _plan(capsys, keys) and keys.count() == 5


def test_addresses_have_four_parts_up_to_255(spark):
    # Made-up addresses.
    values = {"1.2.3.4": 16909060, "255.255.255.255": 4294967295, "0.0.0.0": 0, "001.02.0003.00000000000000000000000000004": 16909060,
              "1.2.3.256": None, "1.2.3": None, "1.2.3.4.5": None, "1..3.4": None, "1.2.3.4\n": None, " 1.2.3.4": None, "1.2.3.-4": None, None: None}
    rows = spark.createDataFrame([(text,) for text in values], "address string").select("address", ipv4_to_long(F.col("address")).alias("value")).collect()
    assert {row.address: row.value for row in rows} == values
