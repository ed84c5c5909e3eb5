import hashlib

import pytest

from tallyhouse.plans import checks as c

from sql_compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_row_counts_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(c.table_row_counts(spark, tables), c.TABLE_ROW_COUNTS_SQL, tables) == 13


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fingerprint_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(c.column_fingerprint(spark, tables), c.COLUMN_FINGERPRINT_SQL, tables)


def test_fingerprint_matches_python_and_ignores_order(spark):
    names = ["Café Zürich", None, "bench", "bench", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = sum(int(hashlib.md5(n.encode("utf-8")).hexdigest()[:15], 16) for n in names if n is not None)
    one = c.fingerprint(df, "name", "x").collect()[0]
    two = c.fingerprint(df.orderBy("name").repartition(3), "name", "x").collect()[0]
    assert int(one.fingerprint) == expected == int(two.fingerprint)
    assert one.row_count == 5
