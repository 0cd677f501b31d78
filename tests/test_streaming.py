"""Streams end with the batch result, however rows are divided and wherever they are interrupted."""

import math
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tabscore.plans.contest.rules import DEADLINE
from tabscore.plans.salary.linear_models import SixFeatureModel
from tabscore.plans.salary.tables import SalaryTables
from tabscore.plans.uploads.jobs import ingest_prediction_uploads
from tabscore.sources.outputs import Outputs
from tabscore.streaming import jobs, sql
from tabscore.streaming.hourly_intake import HourlySubmissionCounts
from tabscore.streaming.inbox import run_available_now, read_inbox
from tabscore.streaming.predictions import StreamingPredictions
from tabscore.streaming.standings import StreamingLeaderboard, StreamingPassRates
from tabscore.streaming.tables import UpsertTable, LiveAggregate
from tabscore.streaming.upload_intake import UploadIngestion
from tests.comparison import assert_matches_sql, assert_rows

HOUR = timedelta(hours=1)
SQL_BY_JOB = {
    jobs.stream_leaderboard: sql.FINAL_LEADERBOARD,
    jobs.stream_hourly_submissions: sql.HOURLY_COUNTS,
    jobs.stream_upload_intake: sql.CURRENT_PREDICTIONS,
    jobs.stream_pass_rates: sql.CASE_PASS_RATES,
}


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Drop rows into a table's inbox, and return the inbox as a stream."""

    def drop(name: str, rows: list):
        table(name, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        return read_inbox(spark, str(tmp_path / name), name)

    return drop


def delete_last_commit(checkpoint: Path) -> None:
    """Leave a checkpoint as a crash would, just after the sink has taken a batch."""
    last = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_failures_around_storing_lose_and_repeat_nothing(
    spark, small_data, output_dir, monkeypatch, job
):
    record = LiveAggregate.record_changes
    fates = iter(["fail before", "fail after", "succeed", "fail after"])

    def unreliable(aggregate, changed, batch_id):
        fate = next(fates, "succeed")
        if fate == "fail before":
            changed.collect()
        else:
            record(aggregate, changed, batch_id)
        if fate != "succeed":
            raise InterruptedError(fate)

    monkeypatch.setattr(LiveAggregate, "record_changes", unreliable)
    # The intake's state takes all that the archive holds in one batch.
    for _ in range(2 if job is jobs.stream_upload_intake else 3):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(spark, small_data, output_dir)
    if job is jobs.stream_upload_intake:
        delete_last_commit(Path(output_dir, "received_uploads_progress"))
    assert_matches_sql(job(spark, small_data, output_dir), small_data, SQL_BY_JOB[job])

    operators = []
    for checkpoint in sorted(Path(output_dir).glob("*_progress")):
        assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
        operators += [
            row.operatorName
            for row in spark.read.format("state-metadata")
            .load(str(checkpoint))
            .collect()
        ]
    drops_repeats = job in (jobs.stream_hourly_submissions, jobs.stream_upload_intake)
    assert operators == ["stateStoreSave", "dedupe"][: 1 + drops_repeats]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_empty_tables(spark, data_folder, job):
    assert (
        job(
            spark,
            data_folder(submissions=[], salary_truth=[], uploads=[], check_outputs=[]),
        ).collect()
        == []
    )


def test_the_leaderboard_is_current_after_every_delivery(
    spark, table, deliver, output_dir
):
    board = StreamingLeaderboard(spark, output_dir)
    truth = table("salary_truth", [(1, 100), (2, 0)])
    first = [("a", 1, 110, DEADLINE), ("b", 1, 80, None), ("c", 9, 1, None)]
    second = [("a", 2, math.nan, DEADLINE - 999 * HOUR), ("b", 1, 80, None)]
    assert board.read().collect() == []
    run_available_now(board.writer(deliver("submissions", first), truth))
    assert_rows(board.read(), [("a", 1, 10, 1), ("b", 1, 20, 2)])
    run_available_now(board.writer(deliver("submissions", second), truth))
    assert_rows(board.read(), [("a", 2, None, 2), ("b", 2, 20, 1)])
    run_available_now(board.writer(deliver("submissions", [("d", 2, 5, None)]), truth))
    changes = [
        ("a", 1, 10, 0),
        ("b", 1, 20, 0),
        ("a", 2, None, 1),
        ("b", 2, 20, 1),
        ("d", 1, 0, 2),
    ]
    assert_rows(spark.read.parquet(board.scores.folder), changes)


def test_repeats_count_once_and_late_rows_count_in_their_own_hour(
    spark, deliver, output_dir
):
    intake = HourlySubmissionCounts(spark, output_dir, DEADLINE)
    late = DEADLINE + HOUR / 2
    first = [
        ("a", None, math.nan, DEADLINE),
        ("a", None, None, DEADLINE),
        ("a", 1, 0.0, late),
        ("a", 1, 5, None),
    ]
    second = [
        ("a", None, math.inf, DEADLINE),
        ("a", 1, -0.0, late),
        ("A", 1, 0.0, late),
    ]
    second.append(("a", 1, 5, DEADLINE - 999 * HOUR))
    for rows in (first, second, first[-1:]):
        run_available_now(intake.writer(deliver("submissions", rows)))
    counts = intake.read().toArrow().to_pydict().values()
    assert_rows(zip(*counts), [(DEADLINE, 3, 1, 2), (DEADLINE - 999 * HOUR, 1, 0, 0)])


def test_copies_of_a_hot_row_are_dropped_before_they_reach_the_state(
    spark, deliver, output_dir
):
    intake = HourlySubmissionCounts(spark, output_dir, None)
    query = (
        intake.writer(deliver("submissions", [("a", 1, 5, DEADLINE)] * 30_000))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    (repeats,) = [
        own for own in query.lastProgress.stateOperators if own.operatorName == "dedupe"
    ]
    assert repeats.customMetrics["numDroppedDuplicateRows"] < 5
    assert_rows(intake.read().drop("hour_start"), [(1, 0, 0)])


def test_a_file_with_an_old_date_still_counts(spark, deliver, tmp_path, output_dir):
    rates = StreamingPassRates(spark, output_dir)
    run_available_now(
        rates.writer(deliver("check_outputs", [("a", "q3", 1, None, "1", "1", None)]))
    )
    earlier = set((tmp_path / "check_outputs").iterdir())
    answers = deliver("check_outputs", [("b", "q3", 1, None, "1", "2", None)])
    for file in set((tmp_path / "check_outputs").iterdir()) - earlier:
        os.utime(file, (1e6, 1e6))
    run_available_now(rates.writer(answers))
    assert_rows(rates.read(), [("q3", 1, 1, 2, 50)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1, 2)])
def test_upserts_do_not_depend_on_order_or_repeats(spark, table, output_dir, order):
    schema = "key string, time int, value int"
    batches = [
        [("a", 1, 1), ("b", None, 9), (None, 1, 1)],
        [("a", 3, None), ("b", 1, 2)],
        [("a", 2, 7), ("b", 1, 3)],
    ]
    stored = UpsertTable(spark, output_dir, schema, ["time", "value"])
    assert stored.read().collect() == []
    for number in order:
        stored.upsert(table(schema, batches[number]))
    assert_rows(stored.read(), [("a", 3, None), ("b", 1, 3), (None, 1, 1)])


def test_a_newer_file_replaces_an_older_one_whenever_it_arrives(
    spark, deliver, output_dir
):
    intake = UploadIngestion(spark, output_dir)
    header = "ID,salary_average\n"
    # The broken file and line are made up for the test.
    first = [
        (1, "a-LR.csv", DEADLINE, header + "1,10\n1,\n"),
        (2, "b-LR.csv", DEADLINE, header + "1,20\n"),
    ]
    second = [
        (3, "a-LR.csv", DEADLINE - HOUR, header + "1,30\n"),
        (4, "a-LR.csv", DEADLINE + HOUR, "1,40\n"),
    ]
    third = [(5, "b-LR.csv", DEADLINE, header + "junk\n")]
    for rows in (first, second + first, third):
        run_available_now(*intake.writers(deliver("uploads", rows)))
    assert_rows(intake.read(), [("a", "LR", 2, 1, 1, 10), ("a", "LR", 3, 1, 1, None)])
    assert_rows(intake.archive.read().rejected_files(), [(4, "a-LR.csv", "bad_header")])
    assert_rows(intake.archive.read().bad_lines(), [(5, 2, "junk")])


def test_ingesting_a_folder_again_adds_only_new_uploads_and_rewrites_nothing(
    spark, table, tmp_path, output_dir
):
    def ingest(*numbers: int):
        rows = [
            (number, "a-LR.csv", DEADLINE, "ID,salary_average\n1,5")
            for number in numbers
        ]
        table("uploads", rows).write.parquet(
            str(tmp_path / "uploads.parquet"), mode="append"
        )
        return ingest_prediction_uploads(spark, str(tmp_path), output_dir)

    first = set(ingest(1, 2).inputFiles())
    delete_last_commit(Path(output_dir, "upload_records_progress"))
    written = next(
        Path(output_dir, "upload_records", "record=prediction").glob("*.parquet")
    )
    shutil.copy(written, written.with_name("part-of-a-failed-task.parquet"))
    again = ingest(2, 3)
    assert_rows(again.select("upload_id"), [(1,), (2,), (3,)])
    assert (
        first < set(again.inputFiles()) and not Path(output_dir, "new_uploads").exists()
    )


def test_streamed_predictions_equal_batch_ones_and_a_restart_does_not_refit(
    spark, small_data, output_dir
):
    tables = SalaryTables(spark, small_data)
    model = SixFeatureModel.fit(tables.train, tables.costs)
    assert_rows(
        jobs.stream_salary_predictions(spark, small_data, output_dir),
        model.predict(tables.test).collect(),
    )

    outputs = Outputs(spark, output_dir)
    extra = tables.test.selectExpr("-id as id", "country", "state", "city", "role")
    inbox = outputs.current("inbox_salary_test")
    live = StreamingPredictions(outputs)
    extra.write.mode("append").parquet(inbox)
    run_available_now(
        live.writer(read_inbox(spark, inbox, "salary_test"), fit=pytest.fail)
    )
    assert_rows(live.read(), model.predict(tables.test.union(extra)).collect())


def test_a_hot_city_is_spread_over_the_tasks_of_a_stream(
    spark, small_data, tmp_path, no_broadcasts, many_partitions
):
    tables = SalaryTables(spark, small_data)
    live = StreamingPredictions(Outputs(spark, str(tmp_path / "live")))
    model = SixFeatureModel.fit(tables.train, tables.costs)
    inbox = str(tmp_path / "inbox")
    places = [
        "'X' as country",
        "'s' as state",
        "if(id % 3 = 0, 'hot', string(id)) as city",
        "city as role",
    ]
    rows = spark.range(0, 6000, numPartitions=8).selectExpr("id", *places)
    rows.write.parquet(inbox)
    run_available_now(
        live.writer(read_inbox(spark, inbox, "salary_test"), lambda: model)
    )
    assert_rows(live.read(), model.predict(rows).collect())
    assert (
        live.read().groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 1500
    )


def test_an_upsert_starts_no_stream_and_writes_only_what_it_changes(
    spark, table, output_dir
):
    schema = "key string, time int, value int"
    stored = UpsertTable(spark, output_dir, schema, ["time", "value"])
    stored.upsert(
        table(
            schema, [("same", 1, 1), ("late", 5, 1), ("newer", 1, 1), ("newer", 1, 1)]
        )
    )
    stored.upsert(
        table(
            schema,
            [("same", 1, 1), ("late", 4, 9), ("newer", 2, None), ("new", None, None)],
        )
    )
    first = [("same", 1, 1, 0), ("late", 5, 1, 0), ("newer", 1, 1, 0)]
    assert_rows(
        spark.read.parquet(output_dir),
        [*first, ("newer", 2, None, 1), ("new", None, None, 1)],
    )
    assert not Path(stored.state.checkpoint).exists()
