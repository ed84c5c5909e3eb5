import math

import numpy as np
import pytest

from tallyhouse.functions.sphere import arc_arc_angle_np
from tallyhouse.plans import trails as tr

R = 6371008.8


def _brute_force(rows):
    lines = {}
    for r in rows:
        lines.setdefault(r.trail_name, set()).add((r.sequence_1, r.sequence_2, r.longitude, r.latitude))
    arcs = {}
    for name, pts in lines.items():
        pts = sorted(pts)
        if len(pts) >= 2:
            arcs[name] = [(a[3], a[2], b[3], b[2]) for a, b in zip(pts, pts[1:])]
    out = {}
    for name, mine in arcs.items():
        best = None
        for other, theirs in arcs.items():
            if other == name:
                continue
            a = np.array([m for m in mine for _ in theirs])
            b = np.array([t for _ in mine for t in theirs])
            d = float(np.min(arc_arc_angle_np(a[:, 0], a[:, 1], a[:, 2], a[:, 3], b[:, 0], b[:, 1], b[:, 2], b[:, 3]))) * R
            if best is None or (d, other) < best:
                best = (d, other)
        out[name] = best
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables}/trail_points.parquet").collect()
    expected = _brute_force(rows)
    got = {r.trail_name: (r.distance_m, r.nearest_trail) for r in tr.nearest_trail_distance(spark, tables).collect()}
    assert set(got) == set(expected)
    for name, (d, other) in expected.items():
        assert got[name][1] == other
        assert abs(got[name][0] - d) < 0.01


def _slerp_points(lat1, lng1, lat2, lng2, n=400):
    def unit(lat, lng):
        p, l = math.radians(lat), math.radians(lng)
        return np.array([math.cos(p) * math.cos(l), math.cos(p) * math.sin(l), math.sin(p)])
    a, b = unit(lat1, lng1), unit(lat2, lng2)
    omega = math.acos(max(-1.0, min(1.0, float(a @ b))))
    ts = np.linspace(0, 1, n)
    return [(math.sin((1 - t) * omega) * a + math.sin(t * omega) * b) / math.sin(omega) for t in ts]


def test_made_up_lines(spark):
    # made-up trails: two that cross, one parallel to the equator, a one-point trail
    pts = [
        ("cross_a", 1, 1, 0.0, -1.0), ("cross_a", 1, 2, 0.0, 1.0),
        ("cross_b", 1, 1, -1.0, 0.0), ("cross_b", 1, 2, 1.0, 0.0),
        ("north", 1, 1, -0.5, 3.0), ("north", 1, 2, 0.5, 3.0),
        ("lonely", 1, 1, 50.0, 50.0),
    ]
    df = spark.createDataFrame([(n, s1, s2, None, lng, lat) for n, s1, s2, lng, lat in pts],
                               "trail_name string, sequence_1 long, sequence_2 long, elevation double, "
                               "longitude double, latitude double")
    got = {r.trail_name: (r.nearest_trail, r.distance_m) for r in tr.nearest_trails(df).collect()}
    assert set(got) == {"cross_a", "cross_b", "north"}
    assert got["cross_a"] == ("cross_b", 0.0) and got["cross_b"] == ("cross_a", 0.0)
    # 'north' runs along latitude 3 between lng -0.5 and 0.5; 'cross_a' runs north to (lat 1, lng 0)
    assert got["north"][0] == "cross_a"
    # the arc bulges north of latitude 3; its nearest point to (lat 1, lng 0) is its midpoint
    mid = np.array([math.cos(math.radians(3)) * math.cos(math.radians(-0.5)), 0.0, math.sin(math.radians(3))])
    mid = mid / np.linalg.norm(mid)
    end = np.array([math.cos(math.radians(1)), 0.0, math.sin(math.radians(1))])
    assert abs(got["north"][1] - math.acos(float(mid @ end)) * R) < 0.01


def test_cross_track_against_dense_sampling():
    lat1, lng1, lat2, lng2 = 10.0, 20.0, 10.5, 21.0
    lat3, lng3, lat4, lng4 = 10.6, 20.1, 10.9, 20.9
    exact = float(arc_arc_angle_np([lat1], [lng1], [lat2], [lng2], [lat3], [lng3], [lat4], [lng4])[0]) * R
    p = _slerp_points(lat1, lng1, lat2, lng2)
    q = _slerp_points(lat3, lng3, lat4, lng4)
    sampled = min(math.acos(max(-1.0, min(1.0, float(x @ y)))) for x in p for y in q) * R
    assert exact <= sampled + 1e-6
    assert sampled - exact < 50.0
