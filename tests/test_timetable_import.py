import pytest

from tests.samples import collect_sorted_rows
from wayline.cli import main
from wayline.jobs.timetable import service_dates, timetable_import
from wayline.sources.tables import InputTables

# A synthetic GTFS feed with a byte order mark, reordered columns, extra columns and files, and invalid rows.
FEED = {
    "routes": "\ufeffroute_type,agency_id,route_id\r\n3,x,r\r\n",
    "stops": 'stop_id,stop_name,stop_lat,stop_lon\nA," Mlýn, ""U věže""\nsever ",50.1,14.4\nB,Sea,0,0\n',
    "shapes": "shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence\ns,50,14,1\ns,50,14,1\nfar,north,14,1\n",
    "calendar_dates": "service_id,date,exception_type\nfair,20250708,1\n",
    "trips": "route_id,service_id,trip_id,shape_id\nr,fair,t,s\nr,fair,bare,\nr,fair,u,far\nr,never,v,s\nR,fair,w,s\n",
    "stop_times": """trip_id,arrival_time,departure_time,stop_id,stop_sequence
t,7:00:00,25:00:00,A,1
t,,"",A,2
t,7.45,,A,3
t,08:00:00,08:00:00,B,4
u,08:00:00,08:00:00,A,1
""",
    "fare_rules": "anything at all",
}


def make_feed_dir(feed_dir, exclude=()):
    feed_dir.mkdir()
    for name in FEED.keys() - set(exclude):
        (feed_dir / f"{name}.txt").write_text(FEED[name], "utf-8")
    return str(feed_dir)


def test_every_row_is_loaded_or_quarantined(spark, tmp_path):
    feed_dir = make_feed_dir(tmp_path / "feed")
    output_dir = str(tmp_path / "tables")
    timetable_import(spark, feed_dir, output=output_dir)
    assert collect_sorted_rows(
        timetable_import(spark, feed_dir, output=output_dir)
    ) == [
        ("routes", 1, 0, 0, 1),
        ("service_calendar", 1, 0, 0, 1),
        ("shapes", 3, 1, 1, 1),
        ("stop_times", 5, 0, 3, 2),
        ("stops", 2, 0, 1, 1),
        ("trips", 5, 0, 3, 2),
    ]
    assert collect_sorted_rows(InputTables(spark, output_dir)["stops"]) == [
        ("A", ' Mlýn, "U věže"\nsever ', 50.1, 14.4, None)
    ]
    assert collect_sorted_rows(
        InputTables(spark, output_dir)["routes"], "route_id", "route_type"
    ) == [("r", "3")]
    assert collect_sorted_rows(
        service_dates(spark, output_dir), "string(service_date)"
    ) == [("2025-07-08",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/trips_rejected.parquet"), "trip_id", "reason"
    ) == [
        ("u", "unknown shape"),
        ("v", "unknown service"),
        ("w", "unknown route"),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/stop_times_rejected.parquet")
    assert collect_sorted_rows(rejected_df, "reason") == [
        ("malformed time",),
        ("unknown stop",),
        ("unknown trip",),
    ]


def test_line_breaks_and_invalid_numbers_are_quarantined(spark, tmp_path):
    feed_dir = make_feed_dir(tmp_path / "feed")
    output_dir = str(tmp_path / "tables")
    stop_times_csv = (
        'trip_id,arrival_time,stop_id,stop_sequence\nt,7:00:00,A,1\nt,"7:00\n:00",A,2\n'
    )
    stop_times_csv += "t,7:00:00,A,x1\nt,7:00:00,A,x2\n"
    (tmp_path / "feed" / "stop_times.txt").write_text(stop_times_csv)
    assert ("stop_times", 4, 0, 3, 1) in collect_sorted_rows(
        timetable_import(spark, feed_dir, output=output_dir)
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/stop_times_rejected.parquet"),
        "reason",
        "unreadable",
    ) == [
        ("malformed time", None),
        ("unreadable number", '{"stop_sequence":"x1"}'),
        ("unreadable number", '{"stop_sequence":"x2"}'),
    ]


@pytest.mark.parametrize(
    "missing", ["routes", "stops", "shapes", "trips", "calendar_dates"]
)
def test_import_fails_on_missing_dependency(spark, tmp_path, missing):
    with pytest.raises(FileNotFoundError, match=f"depends on .*{missing}.txt"):
        timetable_import(
            spark,
            make_feed_dir(tmp_path / "feed", [missing]),
            output=str(tmp_path / "tables"),
        )
    assert not (tmp_path / "tables").exists()


def test_refuses_to_overwrite_table_not_written_by_a_job(spark, tmp_path):
    existing_file = tmp_path / "stops.parquet"
    existing_file.write_text("somebody's only copy")
    with pytest.raises(FileExistsError, match="stops.parquet is not an earlier result"):
        timetable_import(spark, make_feed_dir(tmp_path / "feed"), output=str(tmp_path))
    assert existing_file.read_text() == "somebody's only copy"


def test_cli_chains_jobs(spark, tmp_path, capsys):
    tables_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "result")
    main(["timetable_import", make_feed_dir(tmp_path / "feed"), "--output", tables_dir])
    assert "rows_rejected" in capsys.readouterr().out
    main(
        [
            "slow_segment_count",
            tables_dir,
            "--below-kmh",
            "12.5",
            "--result",
            result_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir)) == [(0, 0, None)]
