import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tabscore.plans.contest.rules import DEADLINE
from tabscore.plans.uploads import jobs, sql
from tabscore.sources.uploads import parse_curve_points
from tests.comparison import assert_matches_sql, assert_rows, delivered

EARLY = DEADLINE - timedelta(days=1)
LATE = DEADLINE + timedelta(seconds=1)
HEADER = "ID,salary_average"

# These files, including their malformed names and lines, are synthetic test data.
INVALID_LINES = [
    "",
    "3, 5",
    "4,nan",
    "5,1e999",
    "6," + "9" * 400,
    "-7,1",
    "1" * 19 + ",1",
    '8,"1"',
    "9,1,2",
    "10",
    HEADER,
]
FILES = [
    (1, "ann-LR.csv", EARLY, f"{HEADER}\n1,900\n"),
    (2, "ann-LR.csv", EARLY, f"{HEADER}\r\n1,50\r\n1,1.1e2\r\n002,+220."),
    (3, "ann-LR.csv", LATE, "id,salary_average\n1,100\n"),
    (
        4,
        "ann-NN.csv",
        DEADLINE,
        "\n".join([HEADER, "1,100", *INVALID_LINES, "2,200", "11,1\r"]),
    ),
    (5, "Ann-NN.csv", LATE, HEADER),
    (6, "bob-LR.csv", EARLY, f"{HEADER}\n1,100\n1,\n"),
    (7, "bob-NN.csv", EARLY, f"{HEADER}\n1,150\n"),
    (8, "bob-NN.csv", LATE, None),
    (9, "bob-NN.csv\n", EARLY, f"{HEADER}\n1,1\n"),
    (10, "bob-lr.csv", EARLY, ""),
    (11, "bob-q2.csv", EARLY, "junk"),
]


def curve(points: list[tuple], line_ending: str = "\n") -> str:
    return "".join(f"{x},{y}{line_ending}" for x, y in points)


RAMP = [(step / 99, 1 - step / 99) for step in range(100)]
CURVES = [
    (1, "ramp-q2.csv", EARLY, curve(RAMP)),
    (2, "twin-q2.csv", EARLY, "x,y\r\n\r\n" + curve(RAMP, "\r\n").rstrip()),
    (3, "flat-q2.csv", EARLY, curve([(0, 1), (0, 1), (-1, 1), (0, 1.5), *RAMP[4:]])),
    (4, "high-q2.csv", EARLY, curve([*RAMP[:-1], (1, 0.001)])),
    (5, "redo-q2.csv", LATE, curve(RAMP[1:])),
    (6, "redo-q2.csv", EARLY, curve(RAMP)),
    (7, "none-q2.csv", EARLY, None),
    (8, "huge-q2.csv", EARLY, curve([*RAMP[:-1], ("1e999", 0)])),
]


@pytest.fixture
def data(data_folder):
    return data_folder(uploads=FILES, salary_truth=[(1, 100), (2, 200)])


def test_upload_file_audit(spark, data, output_dir):
    audit_df = jobs.upload_file_audit(spark, data, output_dir)
    assert_matches_sql(audit_df, data, sql.UPLOAD_AUDIT)
    assert {row.upload_id for row in audit_df.collect() if row.is_current} == {
        2,
        4,
        5,
        6,
        7,
        11,
    }
    reasons = {
        row["upload_id"]: row["reason"]
        for row in delivered(output_dir, "rejected_uploads")
    }
    assert reasons == {
        "3": "bad_header",
        "8": "empty",
        "9": "bad_name",
        "10": "bad_name",
    }


def test_ingestion_quarantines_invalid_lines_and_rejects_invalid_files(
    spark, data, output_dir
):
    assert_matches_sql(
        jobs.ingest_prediction_uploads(spark, data, output_dir),
        data,
        sql.UPLOADED_PREDICTIONS,
    )
    lines = delivered(output_dir, "quarantined_lines")
    assert {row["upload_id"] for row in lines} == {"4"}
    assert {int(row["line_no"]): row["line"] for row in lines} == dict(
        enumerate(INVALID_LINES, start=3)
    ) | {15: "11,1\r"}
    assert {row["upload_id"] for row in delivered(output_dir, "rejected_files")} == {
        "3",
        "8",
        "9",
        "10",
    }


def test_reingestion_appends_only_new_uploads(spark, data_folder, output_dir):
    jobs.ingest_prediction_uploads(spark, data_folder(uploads=FILES[:3]), output_dir)
    data_dir = data_folder(uploads=FILES)
    jobs.ingest_prediction_uploads(spark, data_dir, output_dir)
    assert_matches_sql(
        jobs.ingest_prediction_uploads(spark, data_dir, output_dir),
        data_dir,
        sql.UPLOADED_PREDICTIONS,
    )


def test_model_scores(spark, data, output_dir):
    expected = [
        ("ann", 30, 0, 30, "NN", 1, 1),
        ("Ann", *[None] * 6),
        ("bob", None, 50, None, "NN", None, 2),
    ]
    assert_rows(jobs.score_uploaded_models(spark, data, output_dir), expected)
    assert len(delivered(output_dir, "model_scores")) == 3


def test_ensemble_uses_last_line_per_id(spark, data):
    expected = [
        ("ann", 1, 110, 100, 105),
        ("ann", 2, 220, 200, 210),
        ("bob", 1, None, 150, None),
    ]
    assert_rows(jobs.averaged_model_predictions(spark, data), expected)


def test_curve_ranking(spark, data_folder, output_dir):
    descent_time = 2 / math.sqrt(9.81)
    assert_rows(
        jobs.rank_descent_curves(spark, data_folder(uploads=CURVES), output_dir),
        [
            ("ramp", 1, "ok", descent_time, 1),
            ("twin", 2, "ok", descent_time, 1),
            ("flat", 3, "stuck", 100_000, 3),
            ("high", 4, "wrong_ends", None, None),
            ("redo", 5, "malformed", None, None),
            ("none", 7, "malformed", None, None),
            ("huge", 8, "malformed", None, None),
        ],
    )
    assert [row["student_id"] for row in delivered(output_dir, "curve_ranking")][
        :3
    ] == ["ramp", "twin", "flat"]


def test_descent_time_with_friction_matches_inclined_plane_formula(spark, data_folder):
    ranking_df = jobs.rank_descent_curves(
        spark, data_folder(uploads=CURVES[:1]), friction=0.2
    )
    assert ranking_df.first().descent_time == pytest.approx(2 / math.sqrt(9.81 * 0.8))


def test_shallow_ramp_with_friction_is_marked_stuck(spark, data_folder):
    shallow_upload = (2, "long-q2.csv", EARLY, curve([(10 * x, y) for x, y in RAMP]))
    ranking_df = jobs.descent_curves_with_friction(
        spark, data_folder(uploads=[CURVES[0], shallow_upload])
    )
    assert_rows(
        ranking_df,
        [
            ("ramp", 1, "ok", 2 / math.sqrt(9.81 * 0.9), 1),
            ("long", 2, "stuck", 100_000, 2),
        ],
    )


def test_exam_handin_results(spark, data_folder, output_dir):
    files = [*FILES, (12, "ann-q2.csv", LATE, curve(RAMP)), (13, "cy-LR.csv", LATE, "")]
    results_df = jobs.exam_handin_results(
        spark, data_folder(uploads=files, salary_truth=[(1, 100), (2, 200)]), output_dir
    )
    expected = [
        ("ann", "scored", 30, "scored", 0, "ok", 2 / math.sqrt(9.81), 1, True),
        ("Ann", "missing", None, "unscored", None, "missing", None, 1, False),
        ("bob", "unscored", None, "scored", 50, "malformed", None, 0, False),
        ("cy", "rejected", None, "missing", None, "missing", None, 0, False),
    ]
    assert_rows(results_df, expected)
    assert len(delivered(output_dir, "result_sheet")) == 4
    assert sorted(
        int(row["upload_id"]) for row in delivered(output_dir, "rejected_uploads")
    ) == [3, 8, 9, 10, 13]


def test_zero_length_backward_and_unreachable_segments(spark, data_folder):
    data_dir = data_folder(uploads=CURVES)
    segments_df = jobs.curve_segments(spark, data_dir)
    assert_matches_sql(segments_df, data_dir, sql.CURVE_SEGMENTS)
    edge_cases_df = segments_df.filter("upload_id = 3 and segment_no <= 3").select(
        "segment_no", "angle", "travel_time"
    )
    assert_rows(
        edge_cases_df,
        [(1, 0, None), (2, math.pi, None), (3, math.atan2(-0.5, 1), None)],
    )


def test_parse_curve_points_validates_file_format(table):
    # The malformed files are synthetic test data.
    valid = [
        "0,1\n2,0",
        "x,y\r\n\r\n0.,1e0\r\n+2,.0\r\n",
        "\n0,1" + "\r\n\n" * 50_000 + "2,0\n\n",
    ]
    invalid = [
        None,
        "",
        "x,y",
        "\nx,y\n0,1\n2,0",
        "0,1\r2,0",
        "0,1\n2,0\r",
        "0,1\r\r\n2,0",
        "0,1,2\n0",
        "0,1\n2, 0",
    ]
    invalid += ["0,1\n", "0,1\n2,0\n3,0", "0,1\n-1e999,0", "0,1\n2d,0", "x,y0,1\n2,0"]
    points_df = table("body string", [(body,) for body in valid + invalid]).select(
        parse_curve_points(col("body"), count=2)
    )
    assert [row[0] for row in points_df.collect()] == [[(0, 1), (2, 0)]] * len(
        valid
    ) + [None] * len(invalid)
