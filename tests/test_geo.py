import math

import pytest

from tallyhouse.operators.spatial import nearest, within_distance
from tallyhouse.plans import iplookup as ip
from tallyhouse.plans import places as pl
from tallyhouse.plans import trails as tr

from sql_compare import assert_same_rows

CASES = [
    (tr.trail_lines_from_points, tr.TRAIL_LINES_SQL),
    (tr.trail_geojson_features, tr.GEOJSON_FEATURES_SQL),
    (tr.trail_catalog, tr.TRAIL_CATALOG_SQL),
    (tr.trail_envelope, tr.TRAIL_ENVELOPE_SQL),
    (pl.places_within_radius, pl.PLACES_WITHIN_RADIUS_SQL),
    (pl.trail_start_nearest_places, pl.NEAREST_PLACES_SQL),
    (pl.nearby_competitors, pl.COFFEE_COMPETITORS_SQL),
    (ip.ip_address_profile, ip.ADDRESS_PROFILE_SQL),
    (ip.ip_address_geolocation, ip.ADDRESS_LOCATIONS_SQL),
    (ip.ip_ranges_per_city, ip.RANGES_PER_CITY_SQL),
    (ip.nearest_ip_ranges, ip.NEAREST_RANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    n = assert_same_rows(query(spark, tables), sql, tables)
    if which == "small_dir":
        assert n > 0


def _plain(x: float) -> str:
    text = repr(x)
    if "e" in text or "E" in text:
        from decimal import Decimal
        text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
    return text


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_wkt_export_matches_python(spark, request, which):
    tables = request.getfixturevalue(which)
    pts = spark.read.parquet(f"{tables}/trail_points.parquet").distinct().collect()
    by_trail = {}
    for p in pts:
        by_trail.setdefault(p.trail_name, []).append(p)
    expected = {}
    for name, rows in by_trail.items():
        rows.sort(key=lambda r: (r.sequence_1, r.sequence_2))
        body = ", ".join(f"{_plain(r.longitude)} {_plain(r.latitude)}" for r in rows)
        expected[name] = f"POINT({body})" if len(rows) == 1 else f"LINESTRING({body})"
    got = {r.trail_name: r.wkt for r in tr.trail_wkt_export(spark, tables).collect()}
    assert got == expected


def test_plain_number_forms(spark):
    from tallyhouse.functions.geo import plain_number
    vals = [12.0, -115.1957121, 0.0001, -0.00012, 1e7, 35.3201119, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_number(df.x)).collect()]
    assert got == [_plain(v) for v in vals]


def _hav(lat1, lng1, lat2, lng2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


def test_grid_join_equals_brute_force_near_poles_and_date_line(spark):
    # centres and targets spread over awkward places: poles, the date line, the equator
    centres = [(i, lat, lng) for i, (lat, lng) in enumerate(
        [(89.99, 0.0), (-89.5, 170.0), (0.0, 179.999), (0.0, -179.999), (45.0, 10.0), (60.0, -45.0)])]
    targets = []
    for j in range(400):
        lat = -90 + (j * 37.31) % 180
        lng = -180 + (j * 91.7) % 360
        targets.append((j, lat, lng))
    for i, lat, lng in centres:  # some close neighbours of every centre
        for d in range(6):
            targets.append((1000 + 10 * i + d, max(-90.0, min(90.0, lat + 0.003 * d)), ((lng + 0.004 * d + 180) % 360) - 180))
    c = spark.createDataFrame(centres, "cid int, c_lat double, c_lng double")
    t = spark.createDataFrame(targets, "tid int, t_lat double, t_lng double")
    for radius in (500.0, 5000.0, 2_000_000.0):
        got = sorted((r.cid, r.tid) for r in within_distance(c, t, radius).collect())
        exp = sorted((i, j) for i, a, b in centres for j, x, y in targets if _hav(a, b, x, y) <= radius)
        assert got == exp
    got = sorted((r.cid, r.tid, r.rank) for r in nearest(c, t, 3, center_key="cid", start_radius_m=100.0).collect())
    exp = []
    for i, a, b in centres:
        ds = sorted((_hav(a, b, x, y), j) for j, x, y in targets)
        for dist, j in ds:
            rank = 1 + sum(1 for e, _ in ds if e < dist)
            if rank <= 3:
                exp.append((i, j, rank))
    assert got == sorted(exp)


def test_known_lengths(spark):
    pts = spark.createDataFrame([
        ("equator", 1, 1, None, 0.0, 0.0), ("equator", 1, 2, None, 1.0, 0.0),
        ("equator", 1, 2, None, 1.0, 0.0),  # an exact repeat counts once
        ("single", 1, 5, 10.0, 3.0, 4.0),
        ("segments", 2, 1, None, 0.0, 0.0), ("segments", 1, 9, None, 0.0, 1.0),
    ], "trail_name string, sequence_1 long, sequence_2 long, elevation double, longitude double, latitude double")
    rows = {r.trail_name: r for r in tr.lines_from_points(pts).collect()}
    assert rows["equator"].n_points == 2 and abs(rows["equator"].length_m - 111195.08) < 0.01
    assert rows["single"].n_points == 1 and rows["single"].length_m == 0.0
    assert (rows["segments"].start_lng, rows["segments"].start_lat) == (0.0, 1.0)
