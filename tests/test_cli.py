import pytest

from tabscore import cli
from tabscore.sources.outputs import Outputs
from tabscore.sources.tables import PATH_SETTING


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    yield
    spark.conf.unset(PATH_SETTING.format("salary_test"))


def test_job_accepts_parameters_as_cli_options(spark, small_data, output_dir, capsys):
    cli.main(
        [
            "submission_penalties",
            small_data,
            "--deadline",
            "2000-01-01",
            "--output-dir",
            output_dir,
        ]
    )
    assert "penalty_rmspe" in capsys.readouterr().out
    cli.main(
        [
            "submission_penalties",
            small_data,
            "--deadline",
            "none",
            "--output-dir",
            output_dir,
        ]
    )
    output_df = spark.read.parquet(
        Outputs(spark, output_dir).current("submission_penalties.parquet")
    )
    assert {row.is_late for row in output_df.collect()} == {False}


def test_error_message_includes_unknown_student_id(small_data):
    with pytest.raises(SystemExit, match="'nobody' is not among"):
        cli.main(["competition_dashboard", small_data, "--student-id", "nobody"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job_name in help_words for job_name in cli.discover_jobs())
