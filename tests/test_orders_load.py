import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import loading as L
from tallyhouse.operators.keys import UniqueKeyViolation, write_with_unique_key
from tallyhouse.plans import orders_load as o
from tallyhouse.sources.staged import split_fields

from sql_compare import assert_same_rows

CASES = [
    (o.orders_export_load, o.ORDERS_EXPORT_LOAD_SQL),
    (o.stage_file_listing, o.FILE_LISTING_SQL),
    (o.load_continue, o.LOADED_GOOD_LINES_SQL),
    (o.load_skip_file, o.SKIP_FILE_SQL),
    (o.load_skip_file_count, o.SKIP_FILE_AT_TWO_ERRORS_SQL),
    (o.load_skip_file_percent, o.SKIP_FILE_ABOVE_THREE_PERCENT_SQL),
    (o.load_validation_errors, None),
    (o.load_split_rejected, o.SPLIT_REJECTED_SQL),
    (o.load_size_capped, o.SIZE_CAPPED_SQL),
    (o.load_truncate_columns, o.TRUNCATED_LOAD_SQL),
    (o.load_new_files_only, o.NEW_FILES_SQL),
    (o.load_history_report_query, o.HISTORY_REPORT_SQL),
    (o.load_report_failed_files, o.FAILED_FILES_SQL),
    (o.order_id_duplicates, o.ORDER_ID_DUPLICATES_SQL),
    (o.staged_positional_scan, o.POSITIONAL_SCAN_SQL),
    (o.orders_truncate_reload, o.RELOADED_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    df = query(spark, tables)
    if sql is None:  # error wording is free: compare the keys and records only
        df = df.select("relative_path", "line_no", "rejected_record")
        sql = "SELECT relative_path, line_no, rejected_record FROM (" + o.BAD_LINES_SQL + ")"
    n = assert_same_rows(df, sql, tables)
    if which == "small_dir" and query is not o.load_history_report_query:
        assert n > 0


def test_abort_policy_names_first_bad_line(spark, small_dir):
    with pytest.raises(L.LoadAborted, match="bad line"):
        o.load_abort(spark, small_dir)


def test_first_rows_dry_run_fails_or_returns_five(spark, small_dir):
    checked = o._checked(spark, small_dir)
    first = checked.orderBy("relative_path", "line_no").limit(5).collect()
    if any(r.error for r in first):
        with pytest.raises(L.LoadAborted):
            o.load_validate_first_rows(spark, small_dir)
    else:
        assert o.load_validate_first_rows(spark, small_dir).count() == 5


def _lines(spark, rows):
    return spark.createDataFrame(rows, "relative_path string, line_no long, line string")


def test_first_rows_are_judged_alone(spark):
    # Made-up order lines; the fourth is bad.
    rows = _lines(spark, [("b.csv", 2, "nothing"), ("a.csv", 4, "o3;3;1;1;c;s"), ("a.csv", 2, "o1;1;-1;1;c;s"), ("a.csv", 3, 'o2; 2;1;1;"c;d";s')])
    found = L.validate_first_rows(rows, 3).collect()
    assert [(row.line_no, row.order_id, row.amount, row.category) for row in found] == [(2, "o1", 1, "c"), (3, "o2", 2, "c;d"), (4, "o3", 3, "c")]
    with pytest.raises(L.LoadAborted, match="line 2 of b.csv"):
        L.validate_first_rows(rows, 4)
    assert L.validate_first_rows(rows.limit(0), 4).count() == 0


def test_check_lines_edge_cases(spark):
    lines = _lines(spark, [
        ("f", 2, 'A1;10;-2;+3;Cat;"Sub; Misc"'),
        ("f", 3, "A2; 12 ;1;2;Cat;Sub"),
        ("f", 4, "A3;12O;1;2;Cat;Sub"),
        ("f", 5, "A4;1;1;2.5;Cat;Sub"),
        ("f", 6, ";1;1;2;Cat;Sub"),
        ("f", 7, "A6;1;1;2;Cat"),
        ("f", 8, "A7;1;1;2;Cat;Sub;extra"),
        ("f", 9, ""),
        ("f", 10, "A9;1;1;2;" + "x" * 31 + ";Sub"),
        ("f", 11, "A10;99999999999999999999;1;2;Cat;Sub"),
    ])
    rows = {r.line_no: r for r in L.check_lines(lines).collect()}
    assert rows[2].error is None and rows[2].subcategory == "Sub; Misc" and rows[2].quantity == 3
    assert rows[3].error is None and rows[3].amount == 12
    assert all(rows[i].error for i in (4, 5, 6, 7, 8, 9, 10, 11))
    cut = {r.line_no: r for r in L.check_lines(lines, cut_to_width={"category": 10, "subcategory": 30}).collect()}
    assert cut[10].error is None and cut[10].category == "x" * 10


def test_policy_counts_follow_bad_lines_per_file(spark):
    # four files of 100 data lines holding 0, 1, 3 and 5 bad lines
    rows = []
    for f, bad in (("a", 0), ("b", 1), ("c", 3), ("d", 5)):
        for i in range(100):
            line = f"{f}{i};1;1;1;Cat;Sub" if i >= bad else f"{f}{i};x;1;1;Cat;Sub"
            rows.append((f, i + 2, line))
    checked = L.check_lines(_lines(spark, rows))
    assert L.load_continue(checked).count() == 391
    assert L.load_skip_file(checked).count() == 100
    assert L.load_skip_file(checked, max_errors=2).count() == 199
    assert L.load_skip_file_percent(checked, 3).count() == 296
    assert L.validation_errors(checked).count() == 9
    with pytest.raises(L.LoadAborted):
        L.load_abort(checked)


def test_surrogate_keys_are_dense_and_unique(spark, small_dir):
    keyed = o.order_surrogate_keys(spark, small_dir)
    n = o.load_continue(spark, small_dir).count()
    stats = keyed.agg(F.min("order_sk"), F.max("order_sk"), F.count_distinct("order_sk"), F.count("*")).collect()[0]
    assert tuple(stats) == (1, n, n, n)


def test_staged_load_skips_loaded_files_on_rerun(spark, small_dir, tmp_path):
    files, lines = o._stage(spark, small_dir)
    target = o.StagedLoad(spark, str(tmp_path / "store"))
    target.load(files, lines)
    first = target.table().count()
    target.load(files, lines)
    assert target.table().count() == first
    target.load(files, lines, force=True)
    assert target.table().count() == 2 * first
    hist = target.history()
    assert hist.select("load_id").distinct().count() == 2
    assert hist.where("status = 'LOADED'").count() > 0


def test_errors_of_a_recorded_load(spark, small_dir, tmp_path):
    files, lines = o._stage(spark, small_dir)
    target = o.StagedLoad(spark, str(tmp_path / "store"))
    load_id = target.load(files, lines)
    assert target.errors(load_id).count() == L.validation_errors(o.checked_lines(files, lines)).count()
    assert target.errors().count() == target.errors(load_id).count()


def test_separators_inside_quotes_are_kept_anywhere_in_a_field(spark):
    long = ";".join(['"a;b"x'] * 20_000)
    lines = spark.createDataFrame([('"say ""a;b""";c',), ('ab"c;d"e;f',), ('a"b;c',), (long,)], "line string")
    found = [row.f for row in lines.select(split_fields(F.col("line")).alias("f")).collect()]
    assert found[0] == ['say ""a;b""', "c"] and found[1] == ['ab"c;d"e', "f"] and found[2] == ['a"b', "c"]
    assert found[3] == ['"a;b"x'] * 20_000


def test_later_load_continues_the_keys(spark, tmp_path):
    rows = spark.range(10).select(F.col("id").alias("line_no"))
    for loads in (1, 2):
        keys = [row.order_sk for row in o.append_with_keys(rows, str(tmp_path / "orders")).collect()]
        assert sorted(keys) == list(range(1, 10 * loads + 1))


def test_broken_unique_key_refuses_the_write(spark, tmp_path):
    rows = spark.createDataFrame([("a",), ("a",), ("b",)], "order_id string")
    with pytest.raises(UniqueKeyViolation):
        write_with_unique_key(rows, str(tmp_path / "orders"), ["order_id"])
    assert not (tmp_path / "orders").exists()
    assert spark.read.parquet(write_with_unique_key(rows.distinct(), str(tmp_path / "orders"), ["order_id"])).count() == 2


def test_shaped_load_fills_named_columns_and_defaults(spark, small_dir):
    rows = o.orders_shaped_load(spark, small_dir)
    assert_same_rows(rows.drop("order_ts"), o.SHAPED_ORDERS_SQL, small_dir)
    assert rows.select("order_ts").distinct().count() == 1 and rows.where("order_ts IS NULL").count() == 0


def test_emptying_a_table_hides_rows_and_history_together(spark, tmp_path):
    # Made-up files of one good and one bad line each.
    day = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([(f"f{n}.csv", 9, day) for n in range(3)], "relative_path string, size_bytes long, last_modified timestamp_ntz")
    lines = spark.createDataFrame([(f"f{n}.csv", at, line) for n in range(3) for at, line in enumerate(["header", "a;1;2;3;x;y", "bad"], 1)],
                                  "relative_path string, line_no long, line string")
    target = o.StagedLoad(spark, str(tmp_path))
    assert target.load(files.where("relative_path <> 'f2.csv'"), lines) == 1 and target.table().count() == 2
    target.truncate()
    again = o.StagedLoad(spark, str(tmp_path))  # as after a restart
    assert again.table().count() == again.history().count() == 0
    assert again.load(files, lines) == 2 and again.table().count() == 3 and again.history().count() == 3
    assert again.load(files, lines) is None
