"""Vectors on the unit sphere, and the distance between great-circle arcs.

Small vector helpers are column expressions (arc midpoints and lengths). The
arc-to-arc distance needs dozens of intermediate terms per pair, which as column
expressions outgrows Java's method size limit, so it runs vectorised with NumPy over
Arrow batches in a Pandas UDF. Spark still forms, partitions and shuffles the
candidate pairs; the UDF only measures them.

A point's distance to an arc is the cross-track distance when its projection falls
inside the arc and the distance to the nearer end otherwise; two arcs that cross are
0 apart; otherwise the nearest points include an end of one of the arcs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

Vec = tuple[Column, Column, Column]
_EPS = 1e-15


# ---------------------------------------------------------------- column helpers

def unit(lat: Column, lng: Column) -> Vec:
    p, l = F.radians(lat), F.radians(lng)
    return (F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p))


def dot(a: Vec, b: Vec) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def cross(a: Vec, b: Vec) -> Vec:
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def norm(a: Vec) -> Column:
    return F.sqrt(dot(a, a))


def angle(a: Vec, b: Vec) -> Column:
    """Central angle between two unit vectors (stable for tiny and large angles)."""
    return F.atan2(norm(cross(a, b)), dot(a, b))


# ---------------------------------------------------------------- arrays (inside tasks)

def _unit_np(lat, lng) -> np.ndarray:
    p, l = np.radians(np.asarray(lat, dtype=float)), np.radians(np.asarray(lng, dtype=float))
    return np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], axis=-1)


def _dot_np(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _angle_np(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arctan2(np.linalg.norm(np.cross(a, b), axis=1), _dot_np(a, b))


def _on_arc_np(x: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (_dot_np(np.cross(a, x), n) >= -_EPS) & (_dot_np(np.cross(x, b), n) >= -_EPS)


def point_arc_angle_np(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Central angle from each p to the nearest point of the minor arc a-b."""
    n = np.cross(a, b)
    nn = np.linalg.norm(n, axis=1)
    ends = np.minimum(_angle_np(p, a), _angle_np(p, b))
    safe = np.where(nn > _EPS, nn, 1.0)
    along = _dot_np(p, n) / (safe * safe)
    c = p - n * along[:, None]
    inside = (nn > _EPS) & (np.linalg.norm(c, axis=1) > _EPS) & _on_arc_np(c, a, b, n)
    cross_track = np.arcsin(np.minimum(1.0, np.abs(_dot_np(p, n)) / safe))
    return np.where(inside, np.minimum(cross_track, ends), ends)


def arcs_cross_np(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Whether minor arcs a-b and c-d meet at a point (a shared great circle is left to the end tests)."""
    n1, n2 = np.cross(a, b), np.cross(c, d)
    t = np.cross(n1, n2)
    tn = np.linalg.norm(t, axis=1)
    ok = (np.linalg.norm(n1, axis=1) > _EPS) & (np.linalg.norm(n2, axis=1) > _EPS) & (tn > _EPS)
    x = t / np.where(tn > _EPS, tn, 1.0)[:, None]
    hit_x = _on_arc_np(x, a, b, n1) & _on_arc_np(x, c, d, n2)
    hit_y = _on_arc_np(-x, a, b, n1) & _on_arc_np(-x, c, d, n2)
    return ok & (hit_x | hit_y)


def arc_arc_angle_np(lat1, lng1, lat2, lng2, lat3, lng3, lat4, lng4) -> np.ndarray:
    """Central angle between arcs (1-2) and (3-4); degrees in, radians out."""
    a, b, c, d = _unit_np(lat1, lng1), _unit_np(lat2, lng2), _unit_np(lat3, lng3), _unit_np(lat4, lng4)
    ends = np.minimum.reduce([point_arc_angle_np(a, c, d), point_arc_angle_np(b, c, d),
                              point_arc_angle_np(c, a, b), point_arc_angle_np(d, a, b)])
    return np.where(arcs_cross_np(a, b, c, d), 0.0, ends)


@F.pandas_udf(DoubleType())
def arc_arc_angle_udf(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series,
                      lat3: pd.Series, lng3: pd.Series, lat4: pd.Series, lng4: pd.Series) -> pd.Series:
    """Central angle (radians) between two arcs given by their end points in degrees."""
    return pd.Series(arc_arc_angle_np(lat1, lng1, lat2, lng2, lat3, lng3, lat4, lng4))
