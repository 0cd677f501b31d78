"""Read and write CSV files with a header row. Quotes are escaped by doubling, and empty fields are null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable on read, so cap the file size.
ROWS_PER_FILE = 2_000_000

MULTI_LINE_SETTING = "spark.tabscore.csv.multiLine"

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|[^",][^,]*+)?,)*+{_QUOTED_PREFIX_PATTERN}\z'
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    quote_empty: bool = False,
) -> None:
    """Write CSV files to a new folder. Sort order is preserved when the files are read in name order.

    With ``quote_empty``, empty strings are quoted to distinguish them from nulls.
    """
    writer = df.write.options(
        **_CSV_OPTIONS,
        emptyValue='""' if quote_empty else "",
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.partitionBy(*partition_by).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_ending: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, failing on any header or value that does not match the schema.

    By default, files are split on line boundaries and parsed in parallel, and multiline fields are rejected.
    ``multi_line`` allows them, but limits the read to one task per file. The line ending is detected unless specified.
    """
    line_sep_options = {"lineSep": line_ending} if line_ending else {}
    if not multi_line:
        lines_df = spark.read.options(**line_sep_options).text(path)
        line = col("value")
        if unclosed_rows := lines_df.filter(
            line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
        ).take(1):
            hint = f"set {MULTI_LINE_SETTING} to true"
            raise ValueError(
                f"{path} has a line break inside a field, after {unclosed_rows[0].value[-80:]!r}; {hint}"
            )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, **line_sep_options, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, multiLine=multi_line)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
