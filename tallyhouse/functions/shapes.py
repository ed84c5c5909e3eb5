"""Points, lines and polygons as columns, read from and written to WKT and GeoJSON text.

A shape is a struct of `kind` (POINT, LINESTRING or POLYGON) and `parts`, an array of position lists:
one for a point or line; for a polygon its outer ring and then its holes. Positions are longitude,
latitude and possibly a height. Text that is not such a shape gives NULL: other kinds, lines of one
position, rings of fewer than four positions or not closed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import documents as J
from tallyhouse.functions.geo import plain_number

GEOJSON_KINDS = {"POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon"}
NUMBER = r"^[-+]?[0-9.]+([eE][-+]?[0-9]+)?\z"


def _checked(kind: Column, parts: Column) -> Column:
    """The shape, or NULL if its positions don't make one."""
    positions = F.forall(parts, lambda part: F.forall(part, lambda at: F.size(at).isin(2, 3) & F.forall(at, lambda x: x.isNotNull())))
    ring = lambda part: (F.size(part) >= 4) & (part[0] == F.element_at(part, -1))
    fits = (F.when(kind == "POINT", F.size(parts[0]) == 1).when(kind == "LINESTRING", F.size(parts[0]) >= 2)
            .when(kind == "POLYGON", (F.size(parts) > 0) & F.forall(parts, ring)))
    return F.when(positions & fits, F.struct(kind.alias("kind"), parts.alias("parts")))


def shape_from_wkt(text: Column) -> Column:
    """Shape of a WKT text such as `LINESTRING(1 2, 3 4)`."""
    # No expression repeats a group: such patterns fail on lines of many thousand positions.
    kind = F.upper(F.regexp_extract(text, r"(?i)^\s*(point|linestring|polygon)\s*(z\s*)?\(", 1))
    body = F.regexp_extract(text, r"(?s)^[^(]*\((.*)\)\s*\z", 1)
    rings = F.split(F.regexp_extract(body, r"(?s)^\s*\((.*)\)\s*\z", 1), r"\)\s*,\s*\(")
    position = lambda at: F.transform(F.split(F.trim(F.regexp_replace(at, r"\s+", " ")), " "), lambda x: F.when(x.rlike(NUMBER), x.try_cast("double")))
    parts = F.transform(F.when(kind == "POLYGON", rings).otherwise(F.array(body)), lambda part: F.transform(F.split(part, ","), position))
    return _checked(kind, parts)


def shape_from_geojson(geometry: Column) -> Column:
    """Shape of a GeoJSON geometry, given as text parsed to a VARIANT."""
    name = J.get(geometry, "$.type")
    at = "$.coordinates"
    parts = (F.when(name == "Point", F.array(F.array(J.get(geometry, at, "array<double>"))))
             .when(name == "LineString", F.array(J.get(geometry, at, "array<array<double>>")))
             .when(name == "Polygon", J.get(geometry, at, "array<array<array<double>>>")))
    return _checked(F.upper(name), parts)


def _written(shape: Column, between: str, position: tuple[str, str], part: tuple[str, str]) -> Column:
    """The parts of a shape as text, with the given separator of numbers and the marks around a position and around a part."""
    def at(numbers: Column) -> Column:
        return F.concat(F.lit(position[0]), F.array_join(F.transform(numbers, plain_number), between), F.lit(position[1]))

    return F.array_join(F.transform(shape["parts"], lambda one: F.concat(F.lit(part[0]), F.array_join(F.transform(one, at), ","), F.lit(part[1]))), ",")


def shape_to_wkt(shape: Column) -> Column:
    """WKT text of a shape, with every number in full."""
    parts = _written(shape, " ", ("", ""), ("(", ")"))
    return F.concat(shape["kind"], F.when(shape["kind"] == "POLYGON", F.concat(F.lit("("), parts, F.lit(")"))).otherwise(parts))


def shape_to_geojson(shape: Column) -> Column:
    """GeoJSON geometry text of a shape, with every number in full."""
    kind = shape["kind"]
    lists = _written(shape, ",", ("[", "]"), ("[", "]"))
    single = _written(shape, ",", ("[", "]"), ("", ""))
    coordinates = F.when(kind == "POINT", single).when(kind == "LINESTRING", lists).otherwise(F.concat(F.lit("["), lists, F.lit("]")))
    name = F.create_map(*[F.lit(x) for pair in GEOJSON_KINDS.items() for x in pair])[kind]
    return F.concat(F.lit('{"type":"'), name, F.lit('","coordinates":'), coordinates, F.lit("}"))
