"""Spatial SQL queries over the stored tables, their geometries and job results."""

import inspect
import re
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.arrays import select_fields_sql
from wayline.functions.projection import to_plane_if_valid
from wayline.functions.sql_functions import (
    FUNCTIONS,
    dimension_sql,
    geometry_sql,
    line_sql,
    point_sql,
    register_functions,
)
from wayline.jobs import inputs
from wayline.jobs.registry import BATCH_MODULES, discover_jobs
from wayline.plans import layers, shapes
from wayline.region import OBSERVED_DATE
from wayline.session import create_isolated_session, run_concurrently
from wayline.sources import files
from wayline.sources.scratch import stage
from wayline.sources.store import Store
from wayline.sources.tables import SCHEMAS, InputTables

# Malls within 200 m of each observed trajectory, and the districts it passes through.
REACHED_FEATURES_SQL = """
WITH features AS (SELECT feature_id, layer, feature_name, geom FROM map_features WHERE layer IN ('mall', 'district')),
passed AS (SELECT trip_id, route_id, startdate, geo_cells(geom, 1000) AS cells FROM observed_trips),
covered AS (SELECT feature_id, geo_cells(geom, 1000, if(layer = 'mall', 200, 0)) AS cells FROM features),
near AS (
    SELECT DISTINCT trip_id, route_id, startdate, feature_id
    FROM (SELECT trip_id, route_id, startdate, inline(cells) FROM passed)
        JOIN (SELECT feature_id, inline(cells) FROM covered) USING (cell_x, cell_y)),
pairs AS (
    SELECT trip_id, route_id, startdate, feature_id, layer, feature_name, trajectory, o.geom AS line, f.geom AS target
    FROM near JOIN observed_trips o USING (trip_id, route_id, startdate) JOIN features f USING (feature_id)),
malls AS (
    SELECT *, geo_transform(approach.place, 4326) AS place
    FROM (SELECT *, nearest_approach(trajectory, target) AS approach FROM pairs WHERE layer = 'mall')
    WHERE approach.distance_m <= 200),
districts AS (
    SELECT *, geo_length(inside) AS inside_m
    FROM (SELECT *, explode(array(geo_intersection(line, target))) AS inside FROM pairs WHERE layer = 'district'))
SELECT trip_id, route_id, startdate, feature_id, layer, feature_name, approach.distance_m, approach.t_s AS approach_s,
    geo_x(place) AS longitude, geo_y(place) AS latitude, double(NULL) AS inside_m
FROM malls
UNION ALL
SELECT trip_id, route_id, startdate, feature_id, layer, feature_name, NULL, NULL, NULL, NULL, inside_m
FROM districts WHERE inside_m > 0
"""

# Actual passing time and delay at each stop, for every trip observed on the given date.
STOP_APPROACHES_SQL = """
WITH approaches AS (
    SELECT o.trip_id, o.route_id, a.stop_sequence, a.stop_id, s.stop_name, a.shape_id, a.service_date, a.t_arrival,
        inline(array(nearest_approach(o.trajectory, s.geom)))
    FROM observed_trips o
        JOIN arrivals_departures a ON a.trip_id = o.trip_id
        JOIN stops s ON s.stop_id = a.stop_id
    WHERE o.startdate = date(:date) AND a.service_date = date(:date)),
visits AS (
    SELECT *, int(seconds_into(service_date, t_arrival)) AS schedule_s, geo_transform(place, 4326) AS degrees
    FROM approaches WHERE distance_m < 10)
SELECT trip_id, route_id, stop_sequence, stop_id, stop_name, shape_id, schedule_s, t_s AS actual_s,
    t_s - schedule_s AS delay_s, distance_m, geo_x(degrees) AS longitude, geo_y(degrees) AS latitude
FROM visits
"""

# Start and end offsets in metres of each observed trip along its planned shape. The last point is located by searching
# backwards over the part of the shape after the first point, so a loop trip ends at the loop's end, not at its start.
SERVED_STRETCHES_SQL = """
WITH runs AS (
    SELECT o.trip_id, o.route_id, o.startdate, t.shape_id, p.geom AS planned,
        o.trajectory[0] AS head, element_at(o.trajectory, -1) AS tail
    FROM observed_trips o JOIN trips t ON t.trip_id = o.trip_id JOIN planned_lines p ON p.shape_id = t.shape_id),
placed AS (
    SELECT *, geo_length(planned) AS planned_m, geo_point(head.x, head.y) AS origin, geo_point(tail.x, tail.y) AS goal
    FROM runs),
started AS (SELECT *, explode(array(geo_locate(planned, origin))) AS start FROM placed),
onward AS (SELECT *, explode(array(geo_substring(planned, start, 1))) AS ahead FROM started),
turned AS (SELECT *, geo_line(reverse(flatten(flatten(ahead.parts)))) AS way_back FROM onward),
ended AS (SELECT *, explode(array((1 - start) * (1 - geo_locate(way_back, goal)))) AS served_share FROM turned)
SELECT trip_id, route_id, startdate, shape_id, planned_m, start * planned_m AS from_m,
    (start + served_share) * planned_m AS to_m, served_share
FROM ended WHERE planned_m > 0
"""

# One row per continuous visit of an observed trip to a district.
DISTRICT_VISITS_SQL = """
WITH districts AS (
    SELECT feature_id AS district_id, feature_name AS district_name, geom FROM map_features WHERE layer = 'district'),
passed AS (SELECT trip_id, route_id, startdate, geo_cells(geom, 1000) AS cells FROM observed_trips),
covered AS (SELECT district_id, geo_cells(geom, 1000) AS cells FROM districts),
near AS (
    SELECT DISTINCT trip_id, route_id, startdate, district_id
    FROM (SELECT trip_id, route_id, startdate, inline(cells) FROM passed)
        JOIN (SELECT district_id, inline(cells) FROM covered) USING (cell_x, cell_y)),
pairs AS (
    SELECT trip_id, route_id, startdate, district_id, district_name, trajectory_visits(trajectory, d.geom, 0) AS visits
    FROM near JOIN observed_trips USING (trip_id, route_id, startdate) JOIN districts d USING (district_id)),
stays AS (SELECT *, posexplode(filter(visits, visit -> visit.to_s > visit.from_s)) AS (n_earlier, stay) FROM pairs)
SELECT trip_id, route_id, startdate, district_id, district_name, n_earlier + 1 AS visit_no, stay.from_s AS entry_s,
    stay.to_s AS exit_s, stay.length_m, 3.6D * stay.length_m / (stay.to_s - stay.from_s) AS speed_kmh
FROM stays
"""

# Captures an identifier and the optional `AS (` that marks a CTE. Strings and comments are matched only to skip them.
_IDENTIFIER_PATTERN = re.compile(
    r"'(?:\\.|[^\\'])*'|--[^\n]*|/\*.*?\*/|(\w+)(\s+AS\s*\()?",
    re.IGNORECASE | re.DOTALL,
)


def spatial_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = REACHED_FEATURES_SQL,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
) -> DataFrame:
    """Run a SQL query. The default query finds the malls and districts that each observed trip reaches.

    The query can use any view from `get_view_factories`, the spatial functions and the `:date` parameter. Only the
    referenced views and functions are registered, in an isolated session, so the caller's views are unaffected.
    """
    session = create_isolated_session(spark)
    tokens = _IDENTIFIER_PATTERN.findall(sql)
    referenced_names = {name.lower() for name, _ in tokens} - {
        name.lower() for name, cte_marker in tokens if cte_marker
    }
    tables = InputTables(session, data_dir)
    view_factories = get_view_factories(tables, date, build, schedule_build)
    register_functions(session, referenced_names & FUNCTIONS)
    register_views(tables, referenced_names & view_factories.keys(), view_factories)
    return session.sql(sql, args={"date": date})


def sql_stop_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = OBSERVED_DATE,
    build: str | None = None,
) -> DataFrame:
    """Compute `stop_delays` in pure SQL, as a starting point for custom delay queries."""
    return spatial_sql(spark, data_dir, sql=STOP_APPROACHES_SQL, date=date, build=build)


def served_stretches(
    spark: SparkSession, data_dir: str, *, build: str | None = None
) -> DataFrame:
    """Find the section of its planned shape that each observed trip served, to detect late starts and short turns.

    `from_m` is the first offset where the shape is closest to the trip's first point. `to_m` is the last offset where
    the remaining shape is closest to its last point. Trips with a missing or zero-length shape are excluded.
    """
    return spatial_sql(spark, data_dir, sql=SERVED_STRETCHES_SQL, build=build)


def district_visits(
    spark: SparkSession, data_dir: str, *, build: str | None = None
) -> DataFrame:
    """Compute each observed trip's district entry and exit times, to allocate vehicle hours and distance by district.

    `visit_no` starts at 1 for each trip and district and increments on re-entry. Boundaries count as inside and holes
    as outside, and zero-duration visits are excluded. Times are seconds since local midnight on the trip's `startdate`.
    """
    return spatial_sql(spark, data_dir, sql=DISTRICT_VISITS_SQL, build=build)


def get_view_factories(
    tables: InputTables,
    date: str = OBSERVED_DATE,
    build: str | None = None,
    schedule_build: str | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a mapping from each view name to a function that builds its DataFrame.

    Every batch job result and every table in the data directory is exposed as a view. Six views have a projected
    geometry column `geom`: `observed_trips`, `scheduled_trips` (for `date`), `scheduled_segments`, `planned_lines`,
    `map_features` (valid features only) and `stops` (null for invalid coordinates). Trajectories are read from `build`
    and `schedule_build`, if given.
    """
    spark = tables.spark
    options = {"date": date, "build": build, "schedule_build": schedule_build}

    def run_job(job: Callable[..., DataFrame]) -> DataFrame:
        job_params = inspect.signature(job).parameters
        # Schedule and report jobs take the schedule build as their `build` parameter.
        job_options = (
            options | {"build": schedule_build}
            if job.__module__.endswith((".schedule", ".reports"))
            else options
        )
        return job(
            spark,
            tables.folder,
            **{
                name: value for name, value in job_options.items() if name in job_params
            },
        )

    def read_table(name: str) -> DataFrame:
        return (
            tables[name] if name in SCHEMAS else Store(spark, tables.folder).read(name)
        )

    def get_observed_trips() -> DataFrame:
        if inputs.OBSERVED_TRIPS_TABLE in table_names and not build:
            return read_table(inputs.OBSERVED_TRIPS_TABLE)
        return (
            inputs.load_observed_trips(spark, build)
            if build
            else stage(inputs.observed_trips(tables))
        )

    def build_map_features_view() -> DataFrame:
        features_df = layers.project_features(
            layers.validate_features(tables["map_layers"])
            .filter("problem IS NULL")
            .drop("geom")
        )
        geom_expr = geometry_sql(dimension_sql("geometry_type"), "geometry")
        return stage(features_df.withColumn("geom", F.expr(geom_expr)).drop("geometry"))

    def build_stops_view() -> DataFrame:
        projected_df = to_plane_if_valid(tables["stops"], "stop_lon", "stop_lat")
        return projected_df.withColumn("geom", F.expr(point_sql("x", "y"))).drop(
            "x", "y"
        )

    def with_line_geometry(df: DataFrame, points_col: str) -> DataFrame:
        return df.withColumn(
            "geom", F.expr(line_sql(select_fields_sql(points_col, "x", "y")))
        )

    table_jobs = {
        name: job
        for name, job in discover_jobs(BATCH_MODULES).items()
        if "data_dir" in job.__annotations__
    }
    file_names = files.names(spark, tables.folder)
    table_names = [
        name.removesuffix(".parquet")
        for name in file_names
        if name.endswith(".parquet")
    ]
    return {
        **{name: partial(run_job, job) for name, job in table_jobs.items()},
        **{name: partial(read_table, name) for name in table_names},
        "observed_trips": lambda: with_line_geometry(
            get_observed_trips(), "trajectory"
        ),
        "scheduled_trips": lambda: with_line_geometry(
            inputs.scheduled_trips(tables, date, schedule_build), "line"
        ),
        "scheduled_segments": lambda: with_line_geometry(
            inputs.segments(tables, schedule_build), "path"
        ),
        "planned_lines": lambda: with_line_geometry(
            shapes.lines(tables["shapes"]), "line"
        ),
        "map_features": build_map_features_view,
        "stops": build_stops_view,
    }


def register_views(
    tables: InputTables,
    names: Collection[str],
    view_factories: dict[str, Callable[[], DataFrame]] | None = None,
) -> None:
    """Build the named views concurrently and register them as temporary views in `tables.spark`."""
    view_factories = view_factories or get_view_factories(tables)
    if names:
        run_concurrently(
            tables.spark,
            *(
                lambda name=name: view_factories[name]().createOrReplaceTempView(name)
                for name in names
            ),
        )
