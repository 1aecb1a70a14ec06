"""Build one timestamped trajectory per observed trip and date from map-matched tracks.

Each matched track is a single row: `request_id`, the track IDs, timestamped `fixes` and the matched `line`.
Linear referencing, pairing, time interpolation and cleaning are all row-local, so the only shuffle is the one that
merges a trip's vehicles. Fractions along the line are computed by treating degrees as planar coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import (
    count_leading_sql,
    map_adjacent_pairs_sql,
    select_fields_sql,
)
from wayline.functions.clock import (
    DAY_S,
    service_time_to_timestamp,
    seconds_since_midnight,
    round_to_microseconds_sql,
)
from wayline.functions.locate import locate, locate_on_encoded
from wayline.functions.projection import to_plane
from wayline.functions.simplicity import is_simple
from wayline.functions.thinning import simplified_trajectory_indices
from wayline.operators.crossings import check_line_simplicity
from wayline.operators.frames import let
from wayline.operators.runs import collect_sorted_groups
from wayline.plans.positions import TRACK_KEY
from wayline.plans.replies import REQUEST_KEY
from wayline.sources.scratch import stage

TRIP_DAY_KEYS = ["trip_id", "route_id", "startdate"]

# Absolute tolerance for treating two distances (in degrees) or two fractions as equal.
TIE_TOLERANCE = 1e-12

SINGLE_PLACE = "single_place"
NOT_SIMPLE = "not_simple"

_STARTDATE_SQL = "date_from_unix_date(day) AS startdate"
_REJECTION_REASON_SQL = f"CASE WHEN simple IS NULL THEN '{SINGLE_PLACE}' WHEN NOT simple THEN '{NOT_SIMPLE}' END"


def assemble_tracks(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Rebuild matched tracks from stored `explode_matched_points` rows and one `line` per request."""
    fix_sql = "struct(longitude AS lon, latitude AS lat, point_no, fetch_time)"
    return (
        points.groupBy("request_id")
        .agg(F.expr(f"collect_list({fix_sql}) AS fixes"))
        .join(lines, "request_id")
    )


def estimate_trip_sizes(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the number of instants (`count`) per trip and route from the stored fixes and lines."""
    trip_keys = ["trip_id", "route_id"]
    point_counts = points.selectExpr(*trip_keys, "1 AS n").union(
        lines.selectExpr(*trip_keys, "size(line.lon)")
    )
    return point_counts.groupBy(*trip_keys).agg(F.expr("sum(n) AS count"))


def compute_vertex_fractions(tracks: DataFrame) -> DataFrame:
    """Return each vertex of a matched line with the fraction at which the line first reaches its coordinates."""
    located = let(
        tracks.select("request_id", "line"),
        nearest=locate("line", "line", TIE_TOLERANCE),
    )
    vertices = located.selectExpr(
        "request_id", "posexplode(arrays_zip(line, nearest)) AS (i, v)"
    )
    return vertices.selectExpr(
        "request_id",
        "i + 1 AS vertex_no",
        "v.line.lon AS longitude",
        "v.line.lat AS latitude",
        "v.nearest.fraction",
    )


def compute_point_fractions(tracks: DataFrame) -> DataFrame:
    """Return each fix with its fraction along the matched line, skipping tracks with a null ID."""
    fixes = _locate_fixes(tracks).selectExpr(*REQUEST_KEY, "inline(fixes)")
    return fixes.selectExpr(
        "request_id",
        "point_no",
        *TRACK_KEY,
        _STARTDATE_SQL,
        "timestamp_micros(t_us) AS fetch_time",
        "fraction",
    )


def build_legs(tracks: DataFrame) -> DataFrame:
    """Pair consecutive fixes within each request and date into legs with start and end times and fractions."""
    return (
        _with_legs(tracks)
        .selectExpr(*REQUEST_KEY, "inline(legs)")
        .selectExpr(
            "request_id",
            _STARTDATE_SQL,
            "leg_no",
            *TRACK_KEY,
            "timestamp_micros(start_us) AS start_time",
            "timestamp_micros(end_us) AS end_time",
            "start_frac",
            "end_frac",
        )
    )


def interpolate_vertex_times(tracks: DataFrame) -> DataFrame:
    """Interpolate the time at each vertex between a leg's start and end fractions, in either direction."""
    passes = _with_passes(tracks).selectExpr("request_id", "inline(passes)")
    vertex_times = passes.selectExpr(
        "request_id",
        _STARTDATE_SQL,
        "leg_no",
        "vertex_no",
        "lon AS longitude",
        "lat AS latitude",
        "t_us",
    )
    return vertex_times.withColumn(
        "t_s", seconds_since_midnight("startdate", "t_us")
    ).drop("t_us")


def build_valid_points(
    tracks: DataFrame, keep_waits: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Merge each date's fixes with all of the request's timestamped vertices, in strictly increasing time order.

    A point is kept if it has a later time and a different location than its immediate predecessor, whether or not
    that predecessor was kept. With `keep_waits`, only the time must advance, which preserves both the start and end
    of a stationary period. `carry` lists additional track columns to pass through to the output.
    """

    def timed_points_sql(array_sql: str) -> str:
        return f"transform({array_sql}, p -> struct(p.t_us, p.lon, p.lat))"

    has_moved_sql = " OR ".join(
        f"rint(e.{axis} * 1e6) != rint(entries[i - 1].{axis} * 1e6)"
        for axis in ("lon", "lat")
    )
    has_moved_sql = "true" if keep_waits else has_moved_sql
    track_days = _with_passes(tracks).selectExpr(
        *REQUEST_KEY,
        *carry,
        "fixes",
        "passes",
        "explode(array_distinct(fixes.day)) AS day",
    )
    merged = let(
        track_days,
        entries=f"sort_array(concat({timed_points_sql('filter(fixes, f -> f.day = day)')}, {timed_points_sql('passes')}))",
    )
    valid_points = merged.selectExpr(
        *REQUEST_KEY,
        *carry,
        _STARTDATE_SQL,
        f"posexplode(filter(entries, (e, i) -> i = 0 OR (e.t_us > entries[i - 1].t_us AND ({has_moved_sql})))) AS (i, e)",
    )
    coordinate_exprs = "e.lon AS longitude", "e.lat AS latitude"
    return valid_points.withColumn(
        "t_s", seconds_since_midnight("startdate", "e.t_us")
    ).selectExpr(
        "request_id",
        "startdate",
        "i + 1 AS point_no",
        *TRACK_KEY,
        *coordinate_exprs,
        "t_s",
        *carry,
    )


def assign_service_days(
    fixes: DataFrame, lines: DataFrame, trip_calls: DataFrame
) -> DataFrame:
    """Run `build_valid_points` on stored tracks, keeping waits, and assign points to their trip's nearest service day.

    Unscheduled trips keep their date. The timetable is joined at track level to avoid shuffling individual points.
    Using the UTC date alone would split trips that run just after midnight or compare them with the wrong day's
    schedule.
    """
    midpoint_sql = (
        "(array_min(calls.arrival_s) + array_max(calls.arrival_s)) / 2 AS middle_s"
    )
    midpoints = lines.select("request_id", "trip_id").join(
        trip_calls.selectExpr("trip_id", midpoint_sql), "trip_id"
    )
    tracks = assemble_tracks(fixes, lines).join(
        midpoints.drop("trip_id"), "request_id", "left"
    )
    points = build_valid_points(tracks, keep_waits=True, carry=["middle_s"])
    with_offsets = points.withColumn(
        "days", F.expr(f"coalesce(int(rint((t_s - middle_s) / {DAY_S})), 0)")
    )
    overrides = {
        "startdate": "date_add(startdate, days)",
        "t_s": round_to_microseconds_sql(f"t_s - days * {DAY_S}D"),
    }
    return with_offsets.selectExpr(
        *(
            f"{overrides.get(name, name)} AS {name}"
            for name in points.drop("middle_s").columns
        )
    )


def validate_trips(points: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Merge `build_valid_points` output per trip, route and date, returning a `trajectory` or a rejection `reason`.
    Duplicate timestamps are resolved by lowest vehicle ID. See `collect_sorted_groups` for `sizes`.
    """
    renamed = points.withColumnsRenamed({"longitude": "lon", "latitude": "lat"})
    sort_columns = ["t_s", "vehicle_id", "lon", "lat"]
    groups = collect_sorted_groups(
        renamed,
        TRIP_DAY_KEYS,
        sort_columns,
        sizes,
        lambda df: to_plane(df, "lon", "lat"),
    )
    unchunked = _with_rejection_reason(_with_trajectory(groups.whole)).selectExpr(
        *TRIP_DAY_KEYS,
        "reason",
        "size(trajectory) AS n_instants",
        "size(array_distinct(items.vehicle_id)) AS n_vehicles",
        "trajectory",
    )
    return (
        unchunked
        if groups.split is None
        else unchunked.unionByName(_validate_chunked_trips(groups.split))
    )


def trajectories(validated_trips: DataFrame) -> DataFrame:
    """Return the valid rows of `validate_trips` with their `trajectory`, `line` (in degrees) and `start_time`."""
    return validated_trips.filter("reason IS NULL").select(
        *TRIP_DAY_KEYS,
        service_time_to_timestamp("startdate", "trajectory[0].t_s").alias("start_time"),
        F.expr(f"{select_fields_sql('trajectory', 'x', 'y', 't_s')} AS trajectory"),
        F.expr(f"{select_fields_sql('trajectory', 'lon', 'lat')} AS line"),
    )


def get_rejected_trips(validated_trips: DataFrame) -> DataFrame:
    """Return the rows of `validate_trips` that failed validation."""
    return validated_trips.filter("reason IS NOT NULL").drop("trajectory")


def explode_instants(trips: DataFrame) -> DataFrame:
    """Explode `trajectories` into one row per instant, with geographic and projected coordinates."""
    return trips.selectExpr(
        *TRIP_DAY_KEYS, "posexplode(arrays_zip(trajectory, line)) AS (i, p)"
    ).selectExpr(
        *TRIP_DAY_KEYS,
        "i + 1 AS instant_no",
        "p.trajectory.t_s",
        "p.line.lon AS longitude",
        "p.line.lat AS latitude",
        "p.trajectory.x",
        "p.trajectory.y",
    )


def simplify_trajectories(trips: DataFrame, tolerance_m: float) -> DataFrame:
    """Simplify each of the `trajectories` to the fewest instants that keep it within `tolerance_m` at all times."""
    with_indices = let(
        trips, kept=simplified_trajectory_indices("trajectory", tolerance_m)
    )
    simplified = with_indices.selectExpr(
        *TRIP_DAY_KEYS,
        "inline(transform(kept, i -> struct(i + 1 AS instant_no, trajectory[i] AS p)))",
    )
    return simplified.select(*TRIP_DAY_KEYS, "instant_no", "p.t_s", "p.x", "p.y")


def _locate_fixes(tracks: DataFrame) -> DataFrame:
    """Drop tracks with a null ID, locate the `fixes` along the line and sort them by time. `nearest` holds
    one entry per fix, followed by one per vertex. An `encoded` line is decoded in the same step.
    """
    fix_sql = f"""struct(
        unix_micros(f.fetch_time) AS t_us, f.point_no, f.lon, f.lat, nearest[i].fraction AS fraction,
        int(floor(unix_seconds(f.fetch_time) / {DAY_S})) AS day)"""
    coordinates_sql = select_fields_sql("fixes", "lon", "lat")
    identified_tracks = tracks.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in TRACK_KEY)
    )
    if "line" in tracks.columns:
        located = let(
            identified_tracks,
            nearest=locate(
                "line", F.expr(f"concat({coordinates_sql}, line)"), TIE_TOLERANCE
            ),
        )
    else:
        locate_result = locate_on_encoded(
            "encoded", F.expr(coordinates_sql), TIE_TOLERANCE
        )
        located = let(
            identified_tracks,
            found=locate_result,
            line="found.line",
            nearest="concat(found.points, found.vertices)",
        )
    return let(located, fixes=f"sort_array(transform(fixes, (f, i) -> {fix_sql}))")


def _with_legs(tracks: DataFrame) -> DataFrame:
    leg_sql = f"""if(fixes[i].day = b.day, struct(
        b.day, i + 1 - if(b.day = fixes[0].day, 0, {count_leading_sql("fixes", "day", "< b.day")}) AS leg_no,
        fixes[i].t_us AS start_us, b.t_us AS end_us, fixes[i].fraction AS start_frac, b.fraction AS end_frac), NULL)"""
    return let(
        _locate_fixes(tracks),
        legs=f"array_compact({map_adjacent_pairs_sql('fixes', leg_sql)})",
    )


def _with_passes(tracks: DataFrame) -> DataFrame:
    """Add `passes`, each leg's timestamped vertices. Sorting by fraction lets a binary search find each leg's slice."""
    vertex_sql = "struct(nearest[size(fixes) + i].fraction AS fraction, i + 1 AS vertex_no, v.lon, v.lat)"
    slice_start_sql = count_leading_sql(
        "vertices", "fraction", f"< least(l.start_frac, l.end_frac) - {TIE_TOLERANCE}D"
    )
    slice_end_sql = count_leading_sql(
        "vertices",
        "fraction",
        f"<= greatest(l.start_frac, l.end_frac) + {TIE_TOLERANCE}D",
    )
    interpolated_time_sql = f"""CASE
        WHEN abs(l.end_frac - l.start_frac) <= {TIE_TOLERANCE}D OR abs(v.fraction - l.start_frac) <= {TIE_TOLERANCE}D THEN l.start_us
        WHEN abs(v.fraction - l.end_frac) <= {TIE_TOLERANCE}D THEN l.end_us
        ELSE l.start_us
            + floor((l.end_us - l.start_us) * (v.fraction - l.start_frac) / (l.end_frac - l.start_frac) + 0.5D)
        END"""
    passes_sql = f"""flatten(zip_with(legs, transform(legs, l -> {slice_start_sql}), (l, below) -> transform(
        slice(vertices, below + 1, {slice_end_sql} - below),
        v -> struct(l.day, l.leg_no, v.vertex_no, v.lon, v.lat, {interpolated_time_sql} AS t_us))))"""
    return let(
        _with_legs(tracks),
        vertices=f"sort_array(transform(line, (v, i) -> {vertex_sql}))",
        passes=passes_sql,
    )


def _with_trajectory(chunks: DataFrame) -> DataFrame:
    deduplicated_sql = "filter(items, (p, i) -> p.t_s IS DISTINCT FROM if(i = 0, previous.t_s, items[i - 1].t_s))"
    return let(chunks, trajectory=deduplicated_sql)


def _with_rejection_reason(trips: DataFrame) -> DataFrame:
    checked = let(
        trips, simple=is_simple(F.expr(select_fields_sql("trajectory", "lon", "lat")))
    )
    return checked.withColumn("reason", F.expr(_REJECTION_REASON_SQL))


def _validate_chunked_trips(chunked_trips: DataFrame) -> DataFrame:
    """Validate oversized groups, such as a placeholder trip ID shared by a whole fleet, without merging their chunks.

    Only groups that pass validation are collected into a single trajectory row.
    """
    chunks = stage(_with_rejection_reason(_with_trajectory(chunked_trips)))
    vehicles = chunks.selectExpr(
        *TRIP_DAY_KEYS, "explode(array_distinct(items.vehicle_id)) AS vehicle_id"
    )
    trip_stats = stage(
        chunks.groupBy(*TRIP_DAY_KEYS)
        .agg(
            F.expr("int(sum(size(trajectory))) AS n_instants"),
            F.expr("any(simple IS FALSE) AS faulty"),
        )
        .join(
            vehicles.groupBy(*TRIP_DAY_KEYS).agg(
                F.expr("int(count(DISTINCT vehicle_id)) AS n_vehicles")
            ),
            TRIP_DAY_KEYS,
        )
    )
    # A self-intersection within one chunk already rejects the trip, so the noisiest lines skip the cross-chunk check.
    candidates = chunks.join(trip_stats.filter("NOT faulty"), TRIP_DAY_KEYS, "semi")
    checked = check_line_simplicity(
        candidates.withColumn(
            "line", F.expr(select_fields_sql("trajectory", "lon", "lat"))
        ),
        TRIP_DAY_KEYS,
    )
    reason = F.expr(f"if(faulty, '{NOT_SIMPLE}', {_REJECTION_REASON_SQL})")
    validated_trips = stage(
        trip_stats.join(checked, TRIP_DAY_KEYS, "left").withColumn("reason", reason)
    )
    trajectory_agg = F.expr(
        "flatten(sort_array(collect_list(struct(piece, trajectory))).trajectory) AS trajectory"
    )
    valid_trajectories = (
        chunks.join(validated_trips.filter("reason IS NULL"), TRIP_DAY_KEYS, "semi")
        .groupBy(*TRIP_DAY_KEYS)
        .agg(trajectory_agg)
    )
    return validated_trips.join(valid_trajectories, TRIP_DAY_KEYS, "left").select(
        *TRIP_DAY_KEYS, "reason", "n_instants", "n_vehicles", "trajectory"
    )
