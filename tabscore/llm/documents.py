"""Join results back to documents, handling null or duplicate ids and arbitrary extra column names."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from tabscore.operators.lookups import attach

# Document join key. The id is normally enough; the text hash disambiguates rows with null or duplicate ids.
KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def key_columns() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct and left join ``findings`` on ``KEY``."""
    return null_safe_left_join(
        docs.select(*key_columns(), struct("*").alias("document")), findings
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str] = KEY
) -> DataFrame:
    """Left join with null-safe equality. Uses a shuffle hash join built on ``right``, so texts are never sorted."""
    return attach(left, right.hint("shuffle_hash"), join_keys)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``document`` struct with its text replaced. Update ``n_chars``, if present, where the text changed."""
    document = col("document")
    updated = document.withField("text", col("text"))
    if "n_chars" in (schema := docs.schema["document"].dataType).names:
        length = when(
            col("text").eqNullSafe(document["text"]), document["n_chars"]
        ).otherwise(F.length("text"))
        updated = updated.withField("n_chars", length.cast(schema["n_chars"].dataType))
    return (
        docs.select("document", text.alias("text"))
        .select(updated.alias("document"))
        .select("document.*")
    )


def split_by_size(
    df: DataFrame, row_bytes: Column, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Split materialized, deduplicated rows by hash until each block fits in ``block_bytes`` or is a single row."""
    n_rows, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    if n_rows > 1 and total_bytes > block_bytes:
        in_first_half = xxhash64(lit(depth), *df.columns) < 0
        yield from split_by_size(
            df.filter(in_first_half), row_bytes, block_bytes, depth + 1
        )
        yield from split_by_size(
            df.filter(~in_first_half), row_bytes, block_bytes, depth + 1
        )
    elif n_rows or not depth:
        yield df
