"""Validation and parsing of the prediction and curve files that students upload."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabscore.functions.arrays import bind
from tabscore.functions.numeric import finite
from tabscore.functions.text import DECIMAL_PATTERN, split_lines, anchor_pattern
from tabscore.operators.ordering import top_n_per_group

# Files are named STUDENT-KIND.csv and hold linear model or neural network predictions, or the question 2 curve.
MODEL_KINDS = ("LR", "NN")
CURVE_KIND = "q2"
FILE_NAME_PATTERN = anchor_pattern(
    rf"([A-Za-z0-9]+)-({'|'.join([*MODEL_KINDS, CURVE_KIND])})\.csv"
)

PREDICTION_HEADER = "ID,salary_average"
PREDICTION_LINE_PATTERN = anchor_pattern(rf"[0-9]{{1,18}},(?:{DECIMAL_PATTERN})?")
PREDICTION_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("salary_average", DoubleType())]
)
UPLOAD_RECORDS_SCHEMA = """upload_id bigint, student_id string, model string, file_name string, uploaded_at timestamp,
    status string, line_no int, line string, id bigint, salary_average double, record string"""

CURVE_HEADER = "x,y"
CURVE_LINE_PATTERN = anchor_pattern(f"{DECIMAL_PATTERN},{DECIMAL_PATTERN}")
CURVE_POINT_SCHEMA = StructType(
    [StructField("x", DoubleType()), StructField("y", DoubleType())]
)
CURVE_POINT_COUNT = 100


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``student_id`` and ``kind`` from the file name, and ``status``: bad_name, empty, bad_header or ok."""
    is_valid_name = col("file_name").rlike(FILE_NAME_PATTERN)
    body = col("body")
    student_id, kind = (
        when(is_valid_name, regexp_extract("file_name", FILE_NAME_PATTERN, idx))
        for idx in (1, 2)
    )
    has_header = (
        (body == PREDICTION_HEADER)
        | body.startswith(PREDICTION_HEADER + "\n")
        | body.startswith(PREDICTION_HEADER + "\r\n")
    )
    status = (
        when(~is_valid_name, "bad_name")
        .when(body.isNull() | (body == ""), "empty")
        .when(kind.isin(*MODEL_KINDS) & ~has_header, "bad_header")
        .otherwise("ok")
    )
    return uploads.withColumns(
        {"student_id": student_id, "kind": kind, "status": status}
    )


def get_prediction_files(uploads: DataFrame) -> DataFrame:
    """Return prediction files with a valid name and header, including their ``student_id`` and ``model``."""
    valid_df = validate_uploads(uploads).filter(
        col("kind").isin(*MODEL_KINDS) & (col("status") == "ok")
    )
    return valid_df.select(
        "upload_id", "uploaded_at", "student_id", col("kind").alias("model"), "body"
    )


def get_latest_files(files: DataFrame, *group_keys: str) -> DataFrame:
    """Return the latest upload per group, breaking ties by the highest ``upload_id``."""
    return top_n_per_group(files, group_keys, [desc("uploaded_at"), desc("upload_id")])


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode each prediction file's ``body`` into one row per line, with the header at ``line_no`` 1.

    ``is_good`` flags valid lines: an id, a comma and an optional finite number. Valid lines are parsed into ``id`` and
    ``salary_average``; all other lines, including the header, have a null id.
    """
    other_columns = [name for name in files.columns if name != "body"]
    lines = files.select(
        *other_columns, posexplode(split_lines(col("body"))).alias("line_no", "line")
    )
    line = col("line")
    row_id, salary = _fields(line, PREDICTION_SCHEMA)
    is_valid = line.rlike(PREDICTION_LINE_PATTERN) & (
        line.endswith(",") | finite(salary).isNotNull()
    )
    return lines.withColumns(
        {"line_no": col("line_no") + 1, "is_good": is_valid}
    ).withColumns({"id": when(col("is_good"), row_id), "salary_average": salary})


def good_lines(files: DataFrame) -> DataFrame:
    """Return one parsed prediction per valid line of the prediction files."""
    row_id, _ = _fields(col("line"), PREDICTION_SCHEMA)
    return (
        explode_file_lines(files)
        .filter("is_good")
        .withColumn("id", row_id)
        .drop("line", "is_good")
    )


def bad_lines(files: DataFrame) -> DataFrame:
    """Return the malformed lines after the header as ``upload_id``, ``line_no`` and ``line``."""
    trimmed_df = files.select("upload_id", _strip_trailing_newline().alias("body"))
    return (
        explode_file_lines(trimmed_df)
        .filter("line_no > 1 and not is_good")
        .select("upload_id", "line_no", "line")
    )


def upload_records(uploads: DataFrame) -> DataFrame:
    """Parse all non-curve uploads into ``UPLOAD_RECORDS_SCHEMA`` rows in a single pass. Supports streaming input.

    ``record`` is the record type: file (which carries the validation status), prediction or bad_line.
    """
    validated_df = validate_uploads(uploads).filter(~col("kind").eqNullSafe(CURVE_KIND))
    # Each file's first line becomes its file record, so a rejected file is reduced to one empty line.
    lines = explode_file_lines(
        validated_df.withColumn(
            "body", when(col("status") == "ok", _strip_trailing_newline()).otherwise("")
        )
    )
    record_type = (
        when(col("line_no") == 1, "file")
        .when(col("is_good"), "prediction")
        .otherwise("bad_line")
    )
    column_record_types = {
        "file_name": "file",
        "uploaded_at": "file",
        "status": "file",
        "line": "bad_line",
    }
    sparse_columns = {
        name: when(record_type == target, col(name))
        for name, target in column_record_types.items()
    }
    return (
        lines.withColumns(sparse_columns | {"record": record_type})
        .withColumnRenamed("kind", "model")
        .drop("is_good")
    )


@dataclass(frozen=True)
class ParsedUploads:
    """Filtered views over the stored output of ``upload_records``."""

    records: DataFrame

    def files(self) -> DataFrame:
        """Return prediction files with a valid name and header."""
        return (
            self._of("file")
            .filter("status = 'ok'")
            .select("upload_id", "uploaded_at", "student_id", "model")
        )

    def rejected_files(self) -> DataFrame:
        return (
            self._of("file")
            .filter("status != 'ok'")
            .selectExpr("upload_id", "file_name", "status as reason")
        )

    def good_lines(self) -> DataFrame:
        return self._of("prediction").select(
            "upload_id", "line_no", "student_id", "model", "id", "salary_average"
        )

    def bad_lines(self) -> DataFrame:
        return self._of("bad_line").select("upload_id", "line_no", "line")

    def _of(self, record_type: str) -> DataFrame:
        return self.records.filter(col("record") == record_type)


def get_curve_files(uploads: DataFrame) -> DataFrame:
    """Return uploads named as curve files, with their ``student_id``, regardless of content."""
    curves_df = validate_uploads(uploads).filter(col("kind") == CURVE_KIND)
    return curves_df.select("upload_id", "uploaded_at", "student_id", "body")


def parse_curve_points(body: Column, count: int = CURVE_POINT_COUNT) -> Column:
    """Parse a curve file into ``(x, y)`` points, or null unless it has exactly ``count`` lines of two finite numbers.

    Empty lines and a header in the first line are skipped.
    """

    def parse_point(line: Column) -> Column:
        return when(
            line.rlike(CURVE_LINE_PATTERN), struct(*_fields(line, CURVE_POINT_SCHEMA))
        )

    def validate_points(points: Column) -> Column:
        all_finite = forall(
            points,
            lambda point: finite(point["x"]).isNotNull()
            & finite(point["y"]).isNotNull(),
        )
        return when((size(points) == count) & all_finite, points)

    lines = F.filter(
        split_lines(body),
        lambda line, idx: (line != "") & ((idx > 0) | (line != CURVE_HEADER)),
    )
    return bind(transform(lines, parse_point), validate_points)


def _strip_trailing_newline() -> Column:
    """Strip the trailing newline from ``body`` so that splitting does not produce an extra empty line."""
    return regexp_replace("body", r"\r?\n\z", "")


def _fields(line: Column, schema: StructType) -> list[Column]:
    """Parse a line's two unquoted CSV fields using the names and types in ``schema``."""
    raw_values = [substring_index(line, ",", direction) for direction in (1, -1)]
    return [
        value.try_cast(field.dataType).alias(field.name)
        for value, field in zip(raw_values, schema)
    ]
