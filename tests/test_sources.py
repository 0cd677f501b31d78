from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tabscore import storage
from tabscore.plans.contest.jobs import score_submissions
from tabscore.plans.maps.jobs import airport_state_centroids, scan_map_features
from tabscore.plans.salary.feature_jobs import salary_csv_round_trip
from tabscore.plans.salary.tables import SalaryTables
from tabscore.plans.uploads.jobs import upload_file_audit
from tabscore.sources.csv_files import MULTI_LINE_SETTING, read_csv
from tabscore.sources.files import VersionedFolder
from tabscore.sources.tables import read_table
from tests.comparison import assert_rows, delivered

EDGE_CASE_TEXTS = [
    *[
        " padded ",
        " ",
        "\t",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "ends\\",
        '\\"',
        "#hash",
        "null",
        "NaN",
    ],
    *[
        "two\nlines",
        "crlf\r\nline",
        "bare\rreturn",
        "\n",
        "\r",
        "ends\r",
        "é",
        "é",
        "﻿mark",
        "😀",
        "\\N",
    ],
]


def test_csv_round_trip_is_lossless_except_for_empty_strings(
    spark, data_folder, output_dir
):
    rows = [
        (row_id, text, "s", text, text, 0.1 + row_id / 3e7)
        for row_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2**63 - 1, None, None, None, None, None),
        (-1, "c", "s", "t", "r", 1e-300),
    ]
    data_dir = data_folder(salary_train=[*rows, (-2, "", "s", "", None, 0.0)])
    assert_rows(
        salary_csv_round_trip(spark, data_dir, output_dir),
        [*rows, (-2, None, "s", None, None, 0.0)],
        tolerance=0,
    )
    exported = {row["ID"]: row["city"] for row in delivered(output_dir, "salary_train")}
    assert [
        exported[str(row_id)] for row_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_second_export_replaces_the_first(spark, data_folder, output_dir):
    salary_csv_round_trip(
        spark, data_folder(salary_train=[{"id": 1}, {"id": 2}]), output_dir
    )
    rerun_df = salary_csv_round_trip(
        spark, data_folder(salary_train=[{"id": 3}]), output_dir
    )
    assert [row.id for row in rerun_df.collect()] == [3]
    assert [row["ID"] for row in delivered(output_dir, "salary_train")] == ["3"]


@pytest.mark.parametrize(
    "text",
    ["ID,salary_average\r\n1,10.5\r\n2,\r\n", "salary_average,note,id\n10.5,x,1\n,y,2"],
)
def test_csv_columns_are_resolved_by_name(spark, tmp_path, text):
    (tmp_path / "salary_truth.csv").write_bytes(text.encode())
    assert_rows(
        read_table(spark, str(tmp_path), "salary_truth"), [(1, 10.5), (2, None)]
    )


def test_csv_numeric_nan_becomes_null_and_extra_price_columns_are_read(spark, tmp_path):
    (tmp_path / "cost_of_living.csv").write_text(
        "col_55,city,note,col_1\n7,NaN,x,NaN\n"
    )
    costs_df = read_table(spark, str(tmp_path), "cost_of_living")
    assert costs_df.first().asDict() == {"city": "NaN", "col_1": None, "col_55": 7}


def test_parquet_written_by_pandas_is_cast_to_declared_types(spark, tmp_path):
    timestamp = datetime(2025, 3, 1, 12, 0, 0, 1, tzinfo=UTC)
    pandas_df = pd.DataFrame(
        {
            "student_id": "ann",
            "id": [1, None],
            "submitted_at": [timestamp.replace(tzinfo=None), None],
        }
    )
    pandas_df.to_parquet(tmp_path / "submissions.parquet", coerce_timestamps="us")
    df = read_table(spark, str(tmp_path), "submissions")
    assert dict(df.dtypes)["id"] == "bigint"
    assert_rows(
        zip(*df.toArrow().to_pydict().values()),
        [("ann", 1, timestamp), ("ann", None, None)],
    )


def test_misnamed_parquet_column_raises_instead_of_reading_nulls(spark, data_folder):
    data_dir = data_folder(salary_truth=[(1, 10)])
    spark.sql("select 'ann' as student_id, 1L as ID, 9D as salary").write.parquet(
        f"{data_dir}/submissions.parquet"
    )
    assert_rows(read_table(spark, data_dir, "submissions"), [("ann", 1)])
    with pytest.raises(AnalysisException, match="salary_average"):
        score_submissions(spark, data_dir)


def test_reads_uploads_and_maps_from_raw_file_folders(spark, tmp_path):
    files = {
        "uploads/room 1/ann-LR.csv": "ID,salary_average\r\n1,5\r\n",
        "uploads/résumé final.csv": "é",
        "map_files/airports/north.json": '{"features": [\n{"geometry": {"type": "Point", "coordinates": [1, 2]}}]}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    uploads_df = read_table(spark, str(tmp_path), "uploads").select("file_name", "body")
    assert_rows(
        uploads_df, [(Path(name).name, text) for name, text in list(files.items())[:2]]
    )
    assert_rows(airport_state_centroids(spark, str(tmp_path)), [(None, 1, 1, 2)])


def test_empty_and_hidden_files_are_not_skipped(spark, tmp_path, output_dir):
    header = "ID,salary_average\n"
    files = {
        "a-LR.csv": header,
        "b-LR.csv": "",
        "_c-LR.csv": header,
        ".d-LR.csv": header,
    }
    files = {f"uploads/{name}": text for name, text in files.items()} | {
        "uploads/_late [1]/.x/e-LR.csv": header
    }
    for name, text in [*files.items(), ("map_files/regions/none.json", "")]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    audit_df = upload_file_audit(spark, str(tmp_path)).join(
        read_table(spark, str(tmp_path), "uploads"), "upload_id"
    )
    statuses = ["ok", "empty", "bad_name", "bad_name", "ok"]
    assert_rows(
        audit_df.select("file_name", "status"),
        zip([Path(name).name for name in files], statuses),
    )
    assert scan_map_features(spark, str(tmp_path), output_dir).isEmpty()
    assert [row["reason"] for row in delivered(output_dir, "unreadable_files")] == [
        "invalid_json"
    ]


def test_large_csv_is_parsed_in_parallel_and_only_once(spark, tmp_path):
    path = tmp_path / "salary_test.csv"
    path.write_text(
        "id,city,role\n"
        + "".join(f'{row_id},"a, ""b""",5" {"c" * 200}\n' for row_id in range(60_000))
    )
    assert (
        read_csv(
            spark, str(path), "id long, city string, role string"
        ).rdd.getNumPartitions()
        > 1
    )
    df = SalaryTables(spark, str(tmp_path)).test
    path.write_text("")
    assert_rows(df.groupBy("city").count(), [('a, "b"', 60_000)])


def test_multiline_csv_fields_require_explicit_setting(spark, tmp_path):
    (tmp_path / "salary_test.csv").write_text('id,city\n1,"two\n2,lines"\n')
    with pytest.raises(ValueError, match=MULTI_LINE_SETTING):
        read_table(spark, str(tmp_path), "salary_test")
    multiline_session = spark.newSession()
    multiline_session.conf.set(MULTI_LINE_SETTING, "true")
    assert_rows(
        read_table(multiline_session, str(tmp_path), "salary_test"),
        [(1, "two\n2,lines")],
    )


def test_score_submissions_accepts_custom_column_names(spark, tmp_path):
    (tmp_path / "submissions.csv").write_text(
        "student_id,Row,id,guess\nann,1,note,110\n"
    )
    spark.sql("select 1 as row, 100D as guess").write.parquet(
        str(tmp_path / "salary_truth.parquet")
    )
    scores_df = score_submissions(
        spark, str(tmp_path), id_column="row", prediction_column="guess"
    )
    assert_rows(scores_df.select("student_id", "rmspe"), [("ann", 10)])


def test_csv_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "salary_truth.csv").write_text("ID,salary_average\n1,lots\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "salary_truth").collect()


def test_interrupted_write_keeps_previous_version_current(spark, output_dir):
    def simulate_interrupted_write(folder: str) -> None:
        Path(folder).mkdir()
        raise InterruptedError

    versions = VersionedFolder(spark, output_dir)
    first_version = versions.publish(spark.range(1).write.parquet)
    with pytest.raises(InterruptedError):
        versions.publish(simulate_interrupted_write)
    assert versions.current() == first_version
    assert [
        first_version,
        versions.publish(spark.range(1).write.parquet),
    ] == versions.complete()


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
