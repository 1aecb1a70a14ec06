from tests.samples import collect_sorted_rows
from wayline.plans import malls


def test_wide_report_is_split_across_sheets(spark, monkeypatch):
    monkeypatch.setattr(malls, "MALLS_PER_SHEET", 2)
    report_df = spark.range(6).selectExpr(
        "char(67 - id % 3) AS shopping_name",
        "string(id DIV 3) AS interv",
        "id AS trips_nearby",
        "int(id % 3 + 1) AS distance_rank",
    )
    assert [
        (sheet.columns, collect_sorted_rows(sheet))
        for sheet in malls.pivot_report(report_df)
    ] == [
        (["interv", "001 C", "002 B"], [("0", 0, 1), ("1", 3, 4)]),
        (["interv", "003 A"], [("0", 2), ("1", 5)]),
    ]
    assert [
        (sheet.columns, collect_sorted_rows(sheet))
        for sheet in malls.pivot_report(report_df.limit(0))
    ] == [(["interv"], [])]
