"""SQL expression builders for planar geometry. The expressions can be nested inside SQL lambdas.

A line is an array of structs with the fields `x` and `y`. A position on a line is a zero-based fractional vertex index:
2.25 lies a quarter of the way from the third vertex to the fourth.
"""

from wayline.functions.arrays import count_leading_sql, map_adjacent_pairs_sql

# Distances that differ by no more than this count as equal.
TIE_TOLERANCE_M = 1e-6


def distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for the Euclidean distance between two points."""
    return f"sqrt(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


def nearest_edge_fraction_sql(px: str, py: str, dx: str, dy: str) -> str:
    """Return SQL that projects (px, py) onto the edge from the origin to (dx, dy), as a fraction from 0 to 1."""
    return f"least(1D, greatest(0D, try_divide(({px}) * ({dx}) + ({py}) * ({dy}), ({dx}) * ({dx}) + ({dy}) * ({dy}))))"


def length_sql(line: str) -> str:
    """Return SQL for the length of a line, which is 0 for a single point."""
    edge_lengths = map_adjacent_pairs_sql(
        line, f"hypot(b.x - {line}[i].x, b.y - {line}[i].y)"
    )
    return f"aggregate({edge_lengths}, 0D, (total, step) -> total + step)"


def interpolate_field_sql(line: str, position: str, field: str) -> str:
    """Return SQL that linearly interpolates a vertex field at a position."""
    before = f"{line}[int({position})].{field}"
    after = f"{line}[int(ceil({position}))].{field}"
    return f"({before} + ({position} - int({position})) * ({after} - {before}))"


def interpolate_position_sql(trajectory: str, time: str) -> str:
    """Return SQL that interpolates a trajectory's (x, y) at `time`, clamped to the trajectory's time range."""
    prev_idx = f"greatest({count_leading_sql(trajectory, 't_s', f'<= {time}')} - 1, 0)"
    before = f"get({trajectory}, _k).t_s"
    after = f"get({trajectory}, _k + 1).t_s"
    position = f"transform(array({prev_idx}), _k -> _k + greatest(try_divide({time} - {before}, {after} - {before}), 0))"
    coords = ", ".join(
        f"{interpolate_field_sql(trajectory, '_p', axis)} AS {axis}" for axis in "xy"
    )
    return f"if({time} IS NOT NULL AND size({trajectory}) > 0, transform({position}, _p -> struct({coords}))[0], NULL)"


def sub_line_sql(
    line: str, start: str, end: str, fields: tuple[str, ...] = ("x", "y")
) -> str:
    """Return SQL for the subline between two ascending positions, or a single point if they are equal.

    `fields` must list all fields of the line's vertices.
    """

    def interpolate_vertex_sql(position: str) -> str:
        tail = f"{line}[int({position})]"
        head = f"{line}[int(ceil({position}))]"
        edge = f"struct({tail} AS tail, {head} AS head, {position} - int({position}) AS share)"
        field_exprs = ", ".join(
            f"_e.tail.{name} + _e.share * (_e.head.{name} - _e.tail.{name}) AS {name}"
            for name in fields
        )
        return f"transform(array({edge}), _e -> struct({field_exprs}))"

    inner_vertices = (
        f"slice({line}, int({start}) + 2, int(ceil({end})) - int({start}) - 1)"
    )
    return f"if({start} >= {end}, {interpolate_vertex_sql(start)}, concat({interpolate_vertex_sql(start)}, {inner_vertices}, {interpolate_vertex_sql(end)}))"
