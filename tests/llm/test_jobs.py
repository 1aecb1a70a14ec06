"""CLI tests for the text jobs, using synthetic tables."""

import pytest

from tests.llm.samples import table
from tests.samples import collect_sorted_rows
from wayline.cli import main
from wayline.llm import jobs

ROWS = {
    "documents": ("doc_id long, text string", [(1, "Seen before."), (2, "New.")]),
    "benchmark": ("item_id long, text string", [(1, "Seen before.")]),
    "files": (
        "doc_id long, repo string, path string, text string",
        [(1, "r", "a", "SPDX-License-Identifier: ISC")],
    ),
    "messages": (
        "message_id long, sent int, role string, text string",
        [(8, 1, "", "Hi."), (9, 2, "", "> hi\nHo.")],
    ),
}


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("known_share", "containment", [0, 1]),
        ("file_licenses", "license", ["ISC"]),
        ("mail_transcripts", "replies_to", [1, None]),
    ],
)
def test_job_reads_input_tables_from_data_dir(spark, tmp_path, job, column, expected):
    for name, (schema, rows) in ROWS.items():
        table(spark, schema, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    main([job, str(tmp_path), "--result", f"{tmp_path}/result"], [jobs])
    assert [
        value
        for (value,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/result"), column
        )
    ] == expected


def test_edit_report_shows_full_containment_for_unchanged_text(spark):
    revisions_df = table(
        spark,
        "doc_id long, text string, edited string, next_text string",
        [(1, "So.", "So.", "No.")],
    )
    (report,) = jobs.build_edit_report(revisions_df).collect()
    assert (report.n_chars, report.near_edited, report.near_next) == (3, 1, 0)
    assert report.fingerprint == report.edited_fingerprint
