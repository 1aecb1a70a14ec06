import random

from tests import compare
from tests.samples import timestamp_after, make_data_dir, place
from wayline.jobs import positions


def test_detects_bunching_across_cell_boundaries_without_self_join(
    spark, tmp_path, any_group_size, capsys
):
    rng = random.Random(6)
    locations = [place(rng.uniform(0, 9000), rng.uniform(0, 5000)) for _ in range(400)]
    data_dir = make_data_dir(
        tmp_path,
        trips=[(f"t{n}", "r", "daily", None, 0) for n in range(100)],
        vehicle_positions=[
            (f"v{n % 350}", f"t{min(n % 120, 99)}", None, timestamp_after(0), *location)
            for n, location in enumerate(locations)
        ],
    )
    bunching_df = positions.vehicle_bunching(spark, data_dir)
    bunching_df.explain()
    plan = capsys.readouterr().out.splitlines()
    assert not [node for node in plan if "Join" in node and "cell_x" in node]
    compare.assert_matches_sql(bunching_df, "vehicle_bunching", data_dir)
