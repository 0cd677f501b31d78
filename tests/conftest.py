import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabscore.operators import lookups, ordering
from tabscore.session import build_session
from tabscore.sources.tables import SCHEMAS

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A fractional-hour UTC offset exposes any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings | {"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, list], DataFrame]:
    """Build a DataFrame from a DDL schema or table name, and rows given as tuples or dicts."""
    return lambda schema, rows: spark.createDataFrame(
        _arrow_table(SCHEMAS.get(schema, schema), rows)
    )


@pytest.fixture
def data_folder(spark, tmp_path: Path) -> Callable[..., str]:
    """Write named tables as Parquet and return their directory. Rows are tuples or dicts; omitted keys are null."""

    def write_tables(**tables: list) -> str:
        for name, rows in tables.items():
            pq.write_table(
                _arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Keep small shuffles spread over multiple partitions, so that tests exercise partition boundaries."""
    monkeypatch.setattr(ordering, "_FEWEST_RANGE_ROWS", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force shuffle joins, as for large tables, with a sampling fraction high enough to detect hot keys."""
    config_keys = [lookups.BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
    monkeypatch.setattr(lookups, "_HOT_KEY_SAMPLE", 0.05)
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def _arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
