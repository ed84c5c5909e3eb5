"""Text files read through named formats; tables that follow their folder; consumers of a log."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sql_compare import assert_same_rows
from tallyhouse.plans import gamelog, trails
from tallyhouse.sources.formats import TextFormat, view_over_files
from tallyhouse.streaming.consumers import LogConsumer
from tallyhouse.streaming.gamelog_stream import LANDED_RECORD_SCHEMA, LogStream

# Made-up supplier files, one in each format.
FILES = {
    "sizes.txt": b"XS; S ;M^L;XL^\r\n ^XXL",
    "lines.psv": b'code|name\n 7 | "Run|Fast" |x\n\n8|NULL\n',
    "plain.csv": b'"a,b",c\n"d ""e""",\n',
    "tabs.tsv": "1\té\n2\t-\n".encode(),
    "other.log": b"not a feed\n",
}
FORMATS = {"sizes": TextFormat(";", None, record_sep="^"), "lines": TextFormat("|", header_lines=1, null_texts=("NULL",)),
           "csv": TextFormat(), "tabs": TextFormat("\t", None, null_texts=("-",))}
PATTERNS = {r"sizes\.txt$": "sizes", r"\.psv$": "lines", r"\.csv$": "csv", r"\.tsv$": "tabs"}


@pytest.fixture
def feeds(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


def test_each_file_is_read_through_its_format(spark, feeds):
    view_over_files(spark, "feeds", feeds, PATTERNS, FORMATS, 3)
    rows = spark.sql("SELECT format, line_no, record_no, c1, c2, c3 FROM feeds").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("sizes", 1, 1, "XS", "S", "M"), ("sizes", 1, 2, "L", "XL", None), ("sizes", 2, 2, "XXL", None, None),
        ("lines", 2, 1, "7", 'Run|Fast', "x"), ("lines", 4, 1, "8", None, None),
        ("csv", 1, 1, "a,b", "c", None), ("csv", 2, 1, 'd ""e""', "", None),
        ("tabs", 1, 1, "1", "é", None), ("tabs", 2, 1, "2", None, None)], key=str)


def test_settings_can_be_changed_for_one_read(spark, feeds):
    view_over_files(spark, "feeds_raw", feeds, PATTERNS, FORMATS, 1, trim=False, skip_blank=False, header_lines=0)
    rows = spark.sql("SELECT format, count(*) AS n, min(c1) AS low FROM feeds_raw GROUP BY format").collect()
    assert {(row.format, row.n) for row in rows} == {("sizes", 5), ("lines", 4), ("csv", 2), ("tabs", 2)}
    assert " 7 " in {row.c1 for row in spark.sql("SELECT c1 FROM feeds_raw").collect()}


def test_a_table_over_files_shows_files_added_later(spark, small_dir, tmp_path):
    points = spark.read.parquet(f"{small_dir}/trail_points.parquet")
    folder = f"{tmp_path}/points"
    points.where("sequence_2 % 2 = 0").write.parquet(folder)
    table = trails.point_table(spark, folder)
    first, files = table.read().count(), len(table.files())
    points.where("sequence_2 % 2 = 1").write.mode("append").parquet(folder)
    assert first == points.where("sequence_2 % 2 = 0").count() and len(table.files()) > files
    assert_same_rows(table.read(), trails.POINT_FILES_SQL, small_dir)
    tiny = spark.createDataFrame([("x", 1, -1e-9, 104.973)], "trail_name string, sequence_1 long, longitude double, latitude double")
    tiny.write.parquet(f"{tmp_path}/tiny")
    assert trails.point_table(spark, f"{tmp_path}/tiny").read().first().coord_pair == "0.00000000 104.97300000"


def test_consumers_get_every_row_once_at_their_own_pace(spark, tmp_path, monkeypatch):
    # Made-up records.
    def batch(number):
        rows = [(f"f{number}.json", n, dt.datetime(2025, 1, 1 + number), json.dumps({"user_login": f"p{n}"})) for n in (1, 2)]
        return spark.createDataFrame(rows, LANDED_RECORD_SCHEMA)

    log = LogStream(spark, str(tmp_path))
    quick, slow = LogConsumer(log, "quick"), LogConsumer(log, "slow")
    assert not quick.has_pending() and not quick.read() and quick.rows() is None
    log.process_batch(batch(0), 0)
    assert quick.read() and not quick.has_pending() and slow.has_pending()
    log.process_batch(batch(1), 1)
    log.process_batch(batch(2), 2)

    with monkeypatch.context() as broken:  # a read that breaks off after its rows are written
        broken.setattr(type(log.spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            quick.read()
    assert quick.position() == 0 and quick.rows().count() == 2

    again, later = LogConsumer(LogStream(spark, str(tmp_path)), "quick"), LogConsumer(log, "slow")
    assert again.read() and later.read(batches=1) and later.position() == 0 and later.read(batches=5) and not later.read()
    expected = sorted((f"f{number}.json", n) for number in range(3) for n in (1, 2))
    for consumer in (again, later):
        assert sorted((row.log_file_name, row.log_file_row_id) for row in consumer.rows().collect()) == expected


def test_records_that_are_no_json_give_nulls(spark):
    rows = [("f", n, dt.datetime(2025, 1, 1), text) for n, text in enumerate(['{"user_login":"a","x":NaN}', '{"user_login":"b","x":1}'])]
    parsed = gamelog.parse_log_records(spark.createDataFrame(rows, LANDED_RECORD_SCHEMA)).orderBy("log_file_row_id")
    assert [row.user_login for row in parsed.select(F.col("user_login")).collect()] == [None, "b"]
