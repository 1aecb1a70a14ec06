"""Parse and format EWKT (well-known text with an 'SRID=n;' prefix) using built-in string functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,2})?"
_COORDINATE_PATTERN = rf"\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+"


def _list_pattern(item: str) -> str:
    return rf"\s*+\({item}(?:,{item})*+\)\s*+"


_BODY_PATTERNS = {
    "POINT": rf"\s*+\({_COORDINATE_PATTERN}\)\s*+",
    "LINESTRING": _list_pattern(_COORDINATE_PATTERN),
    "POLYGON": _list_pattern(_list_pattern(_COORDINATE_PATTERN)),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_list_pattern(_COORDINATE_PATTERN))),
}
_GEOMETRY_PATTERN = rf"\ASRID=[0-9]+;\s*+(?i:{'|'.join(geometry_type + body for geometry_type, body in _BODY_PATTERNS.items())})\z"


def parse(text: str) -> Column:
    """Parse EWKT into a struct of `srid`, `kind` and `parts`. Return null unless the text is a well-formed, non-empty
    point, line, polygon or multipolygon. For every type, a part is a list of rings and a ring is a list of (x, y).
    """
    return F.expr(parse_sql(text))


def parse_sql(text: str) -> str:
    vertex = "struct(try_cast(xy[0] AS DOUBLE) AS x, try_cast(xy[1] AS DOUBLE) AS y)"
    ring = f"transform(transform(split(ring, ','), place -> split(btrim(place, '() '), ' ')), xy -> {vertex})"
    body = rf"regexp_replace(substr({text}, instr({text}, '(')), r'\s+', ' ')"
    return rf"""
        CASE WHEN {text} RLIKE r'{_GEOMETRY_PATTERN}' THEN struct(
            try_cast(regexp_extract({text}, '[0-9]+', 0) AS INT) AS srid,
            upper(regexp_extract({text}, r';\s*(\w+)', 1)) AS kind,
            transform(
                split({body}, r'\) ?\) ?,'),
                part -> transform(split(part, r'\) ?,'), ring -> {ring})) AS parts)
        END"""


def linestring(
    line: str, srid: int, fields: tuple[str, str] = ("lon", "lat")
) -> Column:
    """Format a line as EWKT, with coordinates that round-trip exactly."""
    coords = f"transform({line}, v -> concat(v.{fields[0]}, ' ', v.{fields[1]}))"
    return F.expr(
        f"concat('SRID={srid};LINESTRING (', array_join({coords}, ', '), ')')"
    )
