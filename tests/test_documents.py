import datetime as dt

import pytest

from tallyhouse.plans import documents as d
from tallyhouse.plans import menu as m

from sql_compare import assert_same_rows

CASES = [
    (d.staff_profile_view, d.STAFF_VIEW_SQL),
    (d.staff_languages_query, d.STAFF_LANGUAGES_SQL),
    (d.staff_language_slots_query, d.STAFF_LANGUAGE_SLOTS_SQL),
    (d.post_hashtags_query, d.POST_HASHTAGS_SQL),
    (m.menu_item_profit, m.ITEM_PROFIT_SQL),
    (m.menu_ingredients, m.MENU_INGREDIENTS_SQL),
    (m.menu_brand_entry, m.BRAND_ITEMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    n = assert_same_rows(query(spark, tables), sql, tables)
    if which == "small_dir":
        assert n > 0


def test_documents_with_odd_values(spark):
    staff = spark.createDataFrame([
        ('{"id":1,"job":{"title":"Clerk","salary":"120"},"prev_company":[],"spoken_languages":[{"language":"Hindi","level":"Basic"}]}',),
        ('{"id":1,"job":{"title":"Clerk","salary":"120"},"prev_company":[],"spoken_languages":[{"language":"Hindi","level":"Basic"}]}',),
        ('{"id":2,"city":null,"job":{"salary":5.5},"spoken_languages":[]}',),
        ('{"id":3,"Job":{"salary":7}}',),
    ], "doc string")
    view = {r.id: r for r in d.staff_view(staff).collect()}
    assert len(view) == 3
    assert view[1].salary == 120 and view[1].n_prev_companies == 0 and view[1].n_languages == 1
    assert view[2].salary is None and view[2].city is None and view[2].n_prev_companies is None
    assert view[3].salary is None and view[3].job_title is None
    slots = sorted((r.id, r.slot, r.language) for r in d.staff_language_slots(staff).collect())
    assert slots == [(1, 0, "Hindi"), (1, 1, None), (1, 2, None), (2, 0, None), (2, 1, None), (2, 2, None),
                     (3, 0, None), (3, 1, None), (3, 2, None)]
    assert [(r.id, r.language_index) for r in d.staff_languages(staff).collect()] == [(1, 0)]


def test_post_time_applies_offset(spark):
    df = spark.createDataFrame([("Wed Feb 05 10:11:12 +0000 2025",), ("Wed Feb 05 10:11:12 -0130 2025",)], "t string")
    got = [r[0] for r in df.select(d.post_time(df.t)).collect()]
    assert got == [dt.datetime(2025, 2, 5, 10, 11, 12), dt.datetime(2025, 2, 5, 11, 41, 12)]


def test_column_changes_fill_old_rows(spark, small_dir):
    df = m.table_column_changes(spark, small_dir)
    assert "menu_type_id" not in df.columns
    assert df.where("is_seasonal = false").count() == df.count() > 0
    assert df.where("promo_note is null").count() == df.count()


def test_row_as_document_and_loose_times(spark):
    from pyspark.sql import functions as F
    from tallyhouse.functions.documents import row_as_document
    from tallyhouse.functions.timefmt import parse_any_wall_time
    df = spark.createDataFrame([(1, "a", " 2025-02-05 10:11:12 "), (2, None, "02/05/2025"), (3, "c", "soon")],
                               "id int, name string, t string")
    docs = df.select(row_as_document("id", "name").alias("v"), parse_any_wall_time(F.col("t")).alias("ts"))
    got = [(r.i, r.ts) for r in docs.select(F.try_variant_get("v", "$.id", "int").alias("i"), "ts").collect()]
    assert got == [(1, dt.datetime(2025, 2, 5, 10, 11, 12)), (2, dt.datetime(2025, 2, 5)), (3, None)]
