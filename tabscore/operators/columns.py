"""Column selection, schema alignment and reshaping."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tabscore.functions.literals import sql_name


def find_columns(
    df: DataFrame,
    prefix: str = "",
    containing: str = "",
    excluding: Collection[str] = (),
) -> list[str]:
    """Return column names, in schema order, that start with ``prefix``, contain ``containing`` and are not excluded."""
    return [
        name
        for name in df.columns
        if name.startswith(prefix) and containing in name and name not in excluding
    ]


def align_to_schema(
    df: DataFrame, schema: StructType, fill_value: float = 0
) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with ``fill_value``."""
    existing_cols = set(df.columns)
    exprs = [
        col(sql_name(field.name)) if field.name in existing_cols else lit(fill_value)
        for field in schema
    ]
    return df.select(
        *[
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema)
        ]
    )


def union_with_source(
    tables: Mapping[str | int, DataFrame], source_col: str
) -> DataFrame:
    """Union tables by column name, keeping duplicates and prepending ``source_col`` to identify each row's source."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def unpivot_columns(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_cols`` into ``column_name`` and ``value``, retaining ``id_cols`` and null values."""
    return df.unpivot(
        list(id_cols), [sql_name(name) for name in value_cols], "column_name", "value"
    )
