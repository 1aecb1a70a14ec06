from tests import compare
from wayline.functions.sql_functions import register_functions
from wayline.jobs import delays, geography, observed, reports, schedule
from wayline.jobs.questions import spatial_sql, sql_stop_delays
from wayline.region import SERVICE_DATE


def test_sql_functions_match_hand_computed_values(spark):
    session = spark.newSession()
    register_functions(session)
    expected = {
        "geo_area(yard)": 96,
        "geo_length(yard)": 48,
        "geo_area(path)": 0,
        "geo_distance(geo_point(13, 14), yard)": 5,
        "geo_intersects(geo_point(5, 5), yard)": False,
        "geo_length(geo_intersection(path, yard))": 8,
        "geo_as_text(geo_difference(path, yard))": (
            "SRID=5514;MULTILINESTRING ((-6.0 5.0, 0.0 5.0), (4.0 5.0, 6.0 5.0))"
        ),
        "geo_as_text(geo_difference(yard, yard))": "SRID=5514;POLYGON EMPTY",
        "geo_from_text(geo_as_text(yard)) = yard": True,
        "geo_from_text('POINT (1')": None,
        "size(geo_cells(path, 10, 5))": 8,
        "geo_vertices(geo_square(-1, 2, 10))": [
            (-10, 20),
            (0, 20),
            (0, 30),
            (-10, 30),
            (-10, 20),
        ],
        "geo_square(NULL, 2, 10)": None,
        "round(geo_area(geo_circle(geo_point(3, 4), 10)))": 312,
        "round(geo_length(geo_intersection(path, geo_circle(geo_point(0, 5), 2))), 6)": 4,
        "geo_circle(path, 10)": None,
        "geo_type(geo_intersection(path, yard))": "MULTILINESTRING",
        "geo_type(yard)": "POLYGON",
        "geo_is_empty(geo_difference(yard, yard))": True,
        "geo_is_empty(path)": False,
        "geo_is_empty(geo_point(NULL, 1))": None,
        "geo_within_distance(geo_point(13, 14), yard, 5)": True,
        "geo_within_distance(geo_point(13, 14), yard, 4.5)": False,
        "trajectory_of(concat(reverse(trip), array(NULL, struct(9D AS x, 0D AS y, 200D AS t_s)), trip)) = trip": True,
        "trajectory_of(array(struct(double('NaN') AS x, 0D AS y, 1D AS t_s)))": None,
        "geo_length(trajectory_line(trip))": 8,
        "trajectory_visits(trip, geo_point(4, 1.5), 2.5)": [(125, 175, 4)],
        "trajectory_visits(trip, yard, NULL)": None,
        "geo_as_text(place_at(trip, 125))": "SRID=5514;POINT (2.0 0.0)",
        "geo_x(place_at(trip, 0)) + geo_x(place_at(trip, 999))": 8,
        "size(geo_vertices(yard))": 10,
        "geo_locate(path, geo_point(-2, 9))": 0.25,
        "geo_locate(yard, geo_point(-2, 9))": None,
        "geo_x(geo_interpolate(path, 0.75))": 6,
        "geo_as_text(geo_substring(path, 0.25, 1))": "SRID=5514;LINESTRING (-2.0 5.0, 10.0 5.0)",
        "geo_substring(path, NULL, 1)": None,
        "geo_is_simple(path)": True,
        "trajectory_during(trip, 125, 999)": [(2, 0, 125), (8, 0, 200)],
        "trajectory_during(concat(trip, array(struct(8D AS x, 4D AS y, 300D AS t_s))), 150, 225).y": [
            0,
            0,
            1,
        ],
        "trajectory_during(trip, 0, 100)": [(0, 0, 100)],
        "trajectory_during(trip, 0, 99)": None,
        "trajectory_during(trip, NULL, 150)": None,
        "nearest_approach(trip, geo_point(6, 1)).t_s": 175,
        "round(geo_y(geo_transform(geo_point(14.420917, 50.087008, 4326), 5514)), 3)": -1043067.644,
        "round(geo_sphere_distance(geo_point(14, 50, 4326), geo_point(14, 51, 4326)))": 111_195,
        "seconds_into(DATE '2025-07-11', TIMESTAMP '2025-07-11 23:00:00Z')": 90_000,
        "instant_of(DATE '2025-07-11', 90000) = TIMESTAMP '2025-07-11 23:00:00Z'": True,
    }
    input_sql = """SELECT
        geo_from_text('SRID=5514;POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))') AS yard,
        geo_line(array(struct(-6D, 5D), struct(10D, 5D))) AS path,
        array(struct(0D AS x, 0D AS y, 100D AS t_s), struct(8D AS x, 0D AS y, 200D AS t_s)) AS trip"""
    actual = session.sql(
        f"SELECT {', '.join(f'{expr} AS c{i}' for i, expr in enumerate(expected))} FROM ({input_sql})"
    )
    assert dict(zip(expected, actual.first())) == expected


def test_sql_functions_work_after_job_uses_shared_code(spark, tiny_town):
    assert schedule.shape_lines(spark, tiny_town).toArrow().num_rows > 0
    session = spark.newSession()
    register_functions(session)
    assert session.sql(
        "SELECT geo_is_simple(geo_line(array(struct(0D, 0D), struct(9D, 0D))))"
    ).first()[0]


def test_sql_stop_delays_match_job_on_stored_build(spark, tiny_town, tmp_path):
    observed.realtime_trips_build(spark, tiny_town, output=str(tmp_path))
    expected = delays.stop_delays(spark, tiny_town, build=str(tmp_path)).toArrow()
    compare.assert_same_rows(
        sql_stop_delays(spark, tiny_town, build=str(tmp_path)).toArrow(), expected
    )
    assert expected.num_rows > 0


def test_sql_trip_length_outside_province_matches_job(spark, town):
    query = """SELECT trip_id, geo_length(geo_difference(t.geom, p.geom)) AS outside_m
        FROM scheduled_trips t JOIN map_features p ON p.layer = 'province'
        WHERE size(geo_intersection(t.geom, p.geom).parts) > 1"""
    expected = (
        reports.border_crossing_trips(spark, town)
        .select("trip_id", "outside_m")
        .toArrow()
    )
    compare.assert_same_rows(
        spatial_sql(spark, town, sql=query, date=SERVICE_DATE).toArrow(), expected
    )


def test_sql_grid_clipped_to_province_matches_job(spark, tiny_town):
    query = """WITH province AS (SELECT geom, geo_cells(geom, 1000) AS cells FROM map_features WHERE layer = 'province'),
        squares AS (SELECT *, geo_square(cell_x, cell_y, 1000) square FROM (SELECT geom, inline(cells) FROM province))
        SELECT cell_x, cell_y, geo_area(part) AS area_m2
        FROM (SELECT *, explode(array(geo_intersection(square, geom))) AS part FROM squares)
        WHERE NOT geo_is_empty(part)"""
    expected = (
        geography.province_grid(spark, tiny_town)
        .filter("in_province")
        .drop("in_province")
        .toArrow()
    )
    compare.assert_same_rows(
        spatial_sql(spark, tiny_town, sql=query).toArrow(), expected
    )


def test_sql_coordinate_transforms_match_jobs(spark, tiny_town):
    forward_sql = "SELECT max(geo_distance(geom, geo_transform(geo_point(stop_lon, stop_lat, 4326), 5514))) FROM stops"
    assert spatial_sql(spark, tiny_town, sql=forward_sql).first()[0] < 1e-7
    inverse_sql = """SELECT feature_id AS mall_id, 1e5 * geo_x(place) AS x, 1e5 * geo_y(place) AS y
        FROM (SELECT *, geo_transform(geom, 4326) AS place FROM map_features WHERE layer = 'mall')"""
    malls = geography.mall_center_distances(spark, tiny_town).selectExpr(
        "mall_id", "1e5 * longitude x", "1e5 * latitude y"
    )
    compare.assert_same_rows(
        spatial_sql(spark, tiny_town, sql=inverse_sql).toArrow(), malls.toArrow()
    )
