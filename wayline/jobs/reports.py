"""Reports on scheduled service. Stored tables keep their geometry for mapping; returned DataFrames omit it.

`build` is the output directory of `schedule_trips_build`. If omitted, the report is computed from the timetable.
"""

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import inputs
from wayline.jobs.inputs import SEGMENTS_TABLE, TRAJECTORIES_TABLE
from wayline.operators.frames import union_all
from wayline.operators.histograms import equal_bins
from wayline.operators.ordering import sort_and_number_rows
from wayline.plans import districts, malls, population, province, speeds, timetable
from wayline.plans.districts import Districts
from wayline.region import SERVICE_DATE
from wayline.session import run_concurrently
from wayline.sources.scratch import stage, temporary_stages
from wayline.sources.store import Store
from wayline.sources.tables import InputTables

PEAK_FROM_S, PEAK_TO_S = 15 * 3600, 17 * 3600
SLOW_KMH, FAST_KMH = 30.0, 50.0
NEAR_MALL_M = 200.0


@temporary_stages()
def schedule_speeds(
    spark: SparkSession,
    data_dir: str,
    *,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the average scheduled speed per route and segment."""
    avg_speeds = speeds.compute_route_speeds(
        inputs.segments(InputTables(spark, data_dir), build)
    )
    return Store(spark, output).write("schedule_speeds", avg_speeds).drop("path")


def slow_segment_count(
    spark: SparkSession,
    data_dir: str,
    *,
    below_kmh: float = SLOW_KMH,
    build: str | None = None,
) -> DataFrame:
    """Count the segments with a scheduled speed below `below_kmh`."""
    return speeds.compute_slow_segment_share(
        inputs.segments(InputTables(spark, data_dir), build), below_kmh
    )


@temporary_stages()
def fast_bus_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    above_kmh: float = FAST_KMH,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find the segments where buses would have to exceed `above_kmh` to stay on schedule."""
    tables = InputTables(spark, data_dir)
    fast_segments = speeds.find_fast_bus_segments(
        inputs.segments(tables, build), tables["routes"], above_kmh
    )
    stored_df = Store(spark, output).write(
        "fast_bus_segments",
        sort_and_number_rows(fast_segments, ["path_trip_id", "stop1_sequence"]),
    )
    return stored_df.drop("row_no", "path")


def fast_segments_near_point(
    spark: SparkSession,
    data_dir: str,
    *,
    x: float = -749498.6,
    y: float = -1051660.6,
    radius_m: float = 10.0,
    build: str | None = None,
) -> DataFrame:
    """Find the fast bus segments within `radius_m` of a point in projected coordinates."""
    tables = InputTables(spark, data_dir)
    fast_segments = speeds.find_fast_bus_segments(
        inputs.segments(tables, build), tables["routes"], FAST_KMH
    )
    return speeds.filter_within_radius(fast_segments, x, y, radius_m).drop("path")


@temporary_stages()
def routes_per_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the bus routes that share each stop-to-stop segment in the afternoon peak."""
    route_counts = _peak_routes_per_segment(InputTables(spark, data_dir), date, build)
    return Store(spark, output).write("routes_per_segment", route_counts).drop("path")


def routes_per_segment_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    bins: int = 30,
    build: str | None = None,
) -> DataFrame:
    """Compute a histogram of the number of bus routes per segment in the afternoon peak."""
    route_counts = _peak_routes_per_segment(InputTables(spark, data_dir), date, build)
    return equal_bins(route_counts, "num_routes", bins).withColumnRenamed(
        "count", "segment_count"
    )


@temporary_stages()
def district_speeds(
    spark: SparkSession,
    data_dir: str,
    *,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the average scheduled speed per district for each of the four time-of-day periods."""
    tables = InputTables(spark, data_dir)
    segments, district_index, outlines = run_concurrently(
        spark,
        lambda: inputs.segments(tables, build),
        lambda: Districts.of(tables["map_layers"]),
        lambda: stage(districts.outlines(tables["map_layers"])),
    )
    avg_speeds = district_index.scheduled_speeds(segments).join(outlines, "district_id")
    return Store(spark, output).write("district_speeds", avg_speeds).drop("outline")


def route_district_km(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
) -> DataFrame:
    """Sum the scheduled vehicle kilometres per route and district for a service date."""
    tables = InputTables(spark, data_dir)
    district_index, trips = run_concurrently(
        spark,
        lambda: Districts.of(tables["map_layers"]),
        lambda: inputs.scheduled_trips(tables, date, build),
    )
    return district_index.vehicle_km(trips)


@temporary_stages()
def mall_trip_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    radius_m: float = NEAR_MALL_M,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the scheduled trips that pass within `radius_m` of each mall, per two-hour interval."""
    tables = InputTables(spark, data_dir)
    trip_counts = malls.count_nearby_trips(
        inputs.scheduled_trips(tables, date, build), tables["map_layers"], radius_m
    )
    return Store(spark, output).write("mall_trip_intervals", trip_counts)


def mall_trips_report(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report each mall's nearby trip counts and distance from the centre, and write an interval-by-mall pivot table."""
    store = Store(spark, output)
    trip_counts = mall_trip_intervals(
        spark, data_dir, date=date, build=build, output=store.folder
    )
    report = malls.build_ranked_report(
        trip_counts,
        malls.compute_centre_distances(InputTables(spark, data_dir)["map_layers"]),
    )
    for table_no, pivot_df in enumerate(malls.pivot_report(report), 1):
        store.write(
            "mall_trips_wide" if table_no == 1 else f"mall_trips_wide_{table_no}",
            pivot_df,
        )
    return report


@temporary_stages()
def grid_trip_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the scheduled trips through each 1 km grid cell of the province."""
    trip_counts = _count_trips_per_cell(InputTables(spark, data_dir), date, build)
    return Store(spark, output).write("grid_trip_counts", trip_counts).drop("outline")


def grid_population_service(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
) -> DataFrame:
    """Compare trip counts with population per 1 km grid cell to find underserved areas."""
    tables = InputTables(spark, data_dir)
    tiles = tables.spread("population_tiles")
    trip_counts, cell_population = run_concurrently(
        spark,
        lambda: _count_trips_per_cell(tables, date, build),
        lambda: stage(
            province.sum_population_per_cell(
                population.in_province(tiles, tables["map_layers"])
            )
        ),
    )
    return province.compute_service_levels(trip_counts, cell_population)


@temporary_stages()
def border_crossing_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find the scheduled trips that leave and re-enter the province, and their sections outside it."""
    tables = InputTables(spark, data_dir)
    trajectories, area = run_concurrently(
        spark,
        lambda: stage(
            inputs.scheduled_trips(tables, date, build).select(
                "trip_id", "route_id", "line"
            )
        ),
        lambda: province.area(tables["map_layers"]),
    )
    crossings = province.find_border_crossings(trajectories, area)
    return (
        Store(spark, output).write("border_crossing_trips", crossings).drop("outside")
    )


@temporary_stages()
def schedule_reports_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    date: str = SERVICE_DATE,
    build: str | None = None,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the catalog tables of all timetable reports and return the row count of each.

    If `build` is omitted, segments and trajectories are built and written first. Every run is a full refresh, so
    rerunning an interrupted job fills in any missing reports.
    """
    tables = InputTables(spark, data_dir)
    store = Store(spark, output)
    layers = tables["map_layers"]
    routes = tables["routes"]
    (segments, trajectories), district_index, outlines, area, cells = run_concurrently(
        spark,
        lambda: _write_segments_and_trajectories(tables, date, build, store),
        lambda: Districts.of(layers),
        lambda: stage(districts.outlines(layers)),
        lambda: province.area(layers),
        lambda: stage(province.build_grid(layers)),
    )
    report_builders = {
        "route_type_share": lambda: timetable.route_type_share(routes),
        "border_crossing_trips": lambda: province.find_border_crossings(
            trajectories, area
        ),
        "routes_per_segment": lambda: _peak_routes_per_segment(
            tables, date, build or store.folder
        ),
        "population_clip": lambda: population.with_crop_indices(
            population.in_province(tables["population_tiles"], layers)
        ),
        "province_grid": lambda: cells,
        "grid_trip_counts": lambda: province.count_trips_per_cell(
            trajectories, area, cells
        ),
        "mall_center_distances": lambda: malls.compute_centre_distances(layers),
        "mall_trip_intervals": lambda: malls.count_nearby_trips(
            trajectories, layers, NEAR_MALL_M
        ),
        "schedule_speeds": lambda: speeds.compute_route_speeds(segments),
        "fast_bus_segments": lambda: speeds.find_fast_bus_segments(
            segments, routes, FAST_KMH
        ),
        "district_speeds": lambda: district_index.scheduled_speeds(segments).join(
            outlines, "district_id"
        ),
    }

    def refresh_report(name: str) -> DataFrame:
        stored_df = store.register(name, report_builders[name](), database)
        return stored_df.selectExpr(f"'{name}' AS report", "count(*) AS row_count")

    return union_all(
        run_concurrently(
            spark, *(lambda name=name: refresh_report(name) for name in report_builders)
        )
    )


def _write_segments_and_trajectories(
    tables: InputTables, date: str, build: str | None, store: Store
) -> list[DataFrame]:
    if build:
        return [
            inputs.segments(tables, build),
            inputs.scheduled_trips(tables, date, build),
        ]
    plan = inputs.schedule(tables, reused=True)
    return run_concurrently(
        tables.spark,
        lambda: store.write(SEGMENTS_TABLE, plan.segments()),
        lambda: store.write(
            TRAJECTORIES_TABLE,
            plan.trajectories(inputs.load_service_dates(tables, date)),
        ),
    )


def _peak_routes_per_segment(
    tables: InputTables, date: str, build: str | None
) -> DataFrame:
    if build:
        segments = inputs.segments(tables, build)
        active_trips = inputs.load_trip_stop_times(tables, date)
    else:
        plan = inputs.schedule(tables)
        segments = plan.segments()
        active_trips = plan.trips.join(
            inputs.load_service_dates(tables, date), "service_id", "semi"
        )
    return speeds.routes_per_segment(
        segments,
        speeds.filter_bus_routes(active_trips, tables["routes"]),
        PEAK_FROM_S,
        PEAK_TO_S,
    )


def _count_trips_per_cell(
    tables: InputTables, date: str, build: str | None
) -> DataFrame:
    trajectories, area, cells = run_concurrently(
        tables.spark,
        lambda: inputs.scheduled_trips(tables, date, build),
        lambda: province.area(tables["map_layers"]),
        lambda: stage(province.build_grid(tables["map_layers"])),
    )
    return province.count_trips_per_cell(trajectories, area, cells)
