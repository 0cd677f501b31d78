"""Input table schemas and readers.

A data directory stores each table as ``NAME.parquet`` or ``NAME.csv`` (with a header), either a file or a directory.
``uploads`` and ``map_files`` may also be directories of raw files. Set the session config
``spark.tabscore.table.NAME`` to override a table's path.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, nanvl
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tabscore.functions.literals import nested_literal, sql_name
from tabscore.sources.csv_files import MULTI_LINE_SETTING, read_csv_header, read_csv
from tabscore.sources.files import exists
from tabscore.sources.map_folders import read_map_folder
from tabscore.sources.raw_files import read_upload_folder
from tabscore.storage import materialise_table

PATH_SETTING = "spark.tabscore.table.{}"
PRICE_PREFIX = "col_"


def numbered(prefix: str, *numbers: int) -> list[str]:
    """Return numbered column names, such as ``col_1`` and ``col_2``."""
    return [f"{prefix}{number}" for number in numbers]


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


_LOCATION_SCHEMA = "country string, state string, city string"
_QUESTION_SCORE_COLUMNS = [
    name
    for prefix in ("t1_q", "t2_q", "ct_q")
    for name in numbered(prefix, *range(1, 7))
]

SCHEMAS = {
    "submissions": "student_id string, id bigint, salary_average double, submitted_at timestamp",
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp, body string",
    "salary_train": f"id bigint, {_LOCATION_SCHEMA}, role string, salary_average double",
    "salary_test": f"id bigint, {_LOCATION_SCHEMA}, role string",
    "salary_truth": "id bigint, salary_average double",
    "cost_of_living": f"cost_id bigint, {_LOCATION_SCHEMA}, "
    + _double_columns_ddl(*numbered(PRICE_PREFIX, *range(1, 25))),
    "country_macro": "country string, gdp_ppp double, tech_score double",
    "check_outputs": (
        "student_id string, question string, test_id bigint, votes array<string>, "
        "expected string, actual string, actual_class string"
    ),
    "gradebook_first": (
        "student_id string, dual_degree int, team_number bigint, "
        + _double_columns_ddl(
            "coding_test", "hw_1", "hw_2", "test_0", "test_1", "test_2"
        )
        + ", "
        + _double_columns_ddl(
            "project_proposal", "project_midterm", "project_final", "exam_a", "exam_b"
        )
    ),
    "gradebook_second": (
        "student_id string, dual_degree int, team_code string, "
        + _double_columns_ddl(
            "lab_attendance", "project_midterm", "project_final", "coding_test"
        )
        + ", "
        + _double_columns_ddl(
            "mid_idea",
            "mid_depth",
            "mid_code",
            "fin_progress",
            "fin_depth",
            "fin_code",
            *_QUESTION_SCORE_COLUMNS,
        )
    ),
    "movies": (
        "movie_id bigint, humor_score double, action_score double, traits array<double>, genre string, rating double"
    ),
    "map_files": "file_id bigint, kind string, body string",
}
_RAW_READERS = {"uploads": read_upload_folder, "map_files": read_map_folder}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring Parquet unless an override is configured."""
    if override_path := spark.conf.get(PATH_SETTING.format(name), None):
        return override_path.rstrip("/")
    paths = [
        f"{data_dir}/{name}{suffix}"
        for suffix in (".parquet", ".csv", *([""] if name in _RAW_READERS else []))
    ]
    return next((path for path in paths if exists(spark, path)), paths[0])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, table_path(spark, data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, **column_map: str
) -> DataFrame:
    """Read a table with its declared types. A table without a declared schema must be Parquet.

    Columns are matched by name, ignoring order and case. Undeclared columns are dropped, except for additional price
    columns. A declared column missing from the source is omitted, so a job that needs it fails with an error naming
    the column instead of computing with nulls. ``column_map`` maps declared column names to source column names.
    """
    path = table_path(spark, data_dir, name)
    if name not in SCHEMAS:
        return spark.read.parquet(path)
    if path.endswith(".csv"):
        return _read_csv_table(spark, path, name, column_map)
    if name in _RAW_READERS and not path.endswith(".parquet"):
        return _RAW_READERS[name](spark, path)
    return _read_parquet_table(spark, path, name, column_map)


def literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few records, such as fitted weights, that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(records), f"array<struct<{schema}>>"))
    )


def _read_parquet_table(
    spark: SparkSession, path: str, name: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table and cast its columns to the declared types.

    Other tools store nullable integers as doubles and write timestamps without a time zone, which are read as UTC.
    """
    df = spark.read.parquet(path)
    df = df.toDF(*_normalise_column_names(df.columns, column_map))
    ntz_columns = {
        field.name.lower()
        for field in df.schema
        if field.dataType == TimestampNTZType()
    }
    cast_exprs = []
    for column, field in _declared_fields(name, df.columns).items():
        source_expr = (
            f"{sql_name(column)} || 'Z'" if column in ntz_columns else sql_name(column)
        )
        cast_exprs.append(
            f"cast({source_expr} as {field.dataType.simpleString()}) as {sql_name(column)}"
        )
    return df.selectExpr(*cast_exprs)


def _read_csv_table(
    spark: SparkSession, path: str, name: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Parse a CSV table once and materialise it as Parquet.

    NaN is read as null, because other tools use it for missing numbers.
    """
    header = read_csv_header(spark, path)
    columns = _normalise_column_names(header, column_map)
    fields = _declared_fields(name, columns)
    types = [
        fields[column].dataType if column in fields else StringType()
        for column in columns
    ]
    file_schema = StructType([StructField(*column) for column in zip(header, types)])
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    double_columns = [
        column for column, field in fields.items() if field.dataType == DoubleType()
    ]
    df = (
        read_csv(spark, path, file_schema, multi_line=multi_line)
        .toDF(*columns)
        .select(*fields)
    )
    return materialise_table(
        df.withColumns({column: nanvl(column, lit(None)) for column in double_columns}),
        name,
    )


def _normalise_column_names(
    source_columns: Sequence[str], column_map: Mapping[str, str]
) -> list[str]:
    """Lowercase column names and apply ``column_map``, prefixing conflicting source columns with ``unused_``."""
    renames = {name: f"unused_{name}" for name in column_map} | {
        src.lower(): name for name, src in column_map.items()
    }
    return [renames.get(column.lower(), column.lower()) for column in source_columns]


def _declared_fields(
    name: str, source_columns: Sequence[str]
) -> dict[str, StructField]:
    """Return the declared fields present in ``source_columns``, in schema order, plus any additional price columns."""
    available = [column.lower() for column in source_columns]
    fields = {
        field.name: field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in available
    }
    price_columns = [
        column
        for column in available
        if name == "cost_of_living" and column.startswith(PRICE_PREFIX)
    ]
    return fields | {
        column: StructField(column, DoubleType()) for column in price_columns
    }
