"""Skew-aware joins for enriching fact tables from lookup tables of any size.

A lookup's size is always measured from its data. Small lookups are broadcast to avoid shuffling the fact table.
Large lookups use a shuffle join, with hot keys salted to spread their rows across all tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tabscore.functions.literals import sql_name
from tabscore.storage import materialize

BROADCAST_SETTING = "spark.tabscore.broadcastBytes"
BROADCAST_BYTES = 128 * 1024 * 1024
# Any key beyond this limit accounts for less than 0.1% of the fact rows and is joined without salting.
MAX_HOT_KEYS = 1000
# Streams cannot be sampled. This view in the stream's session holds the input rows available when it was opened.
INPUT_ROWS_METRIC = "tabscore_arrived_rows"
_HOT_KEY_SAMPLE = 0.001
_CELL_BYTES = 12
_TASKS_PER_EXECUTOR = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, and its measured ``size`` in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def measure(cls, table: DataFrame) -> Self:
        """Create a lookup from a table that is cheap to re-read. Fixed-width columns are sized without being read."""
        return cls(table, table.agg(_estimate_total_bytes(table)).first()[0] or 0)

    @classmethod
    def store(cls, rows: DataFrame) -> Self:
        """Create a lookup from a derived table, materializing it to avoid recomputation."""
        return cls.measure(materialize(rows))

    @classmethod
    def split(
        cls, table: DataFrame, label: str, names: Sequence[str]
    ) -> dict[str, Self]:
        """Split a materialized table into one lookup per ``label`` value in ``names``, sizing them all in one pass."""
        sizes = dict(
            table.filter(col(label).isin(list(names)))
            .groupBy(label)
            .agg(_estimate_total_bytes(table))
            .collect()
        )
        return {
            name: cls(table.filter(col(label) == name).drop(label), sizes.get(name, 0))
            for name in names
        }

    @property
    def is_small(self) -> bool:
        return self.size <= self._limit

    def view(self, project: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a projection, reusing the measured size. The projection must not make the lookup larger."""
        return replace(self, rows=project(self.rows))

    def select(self, *columns: Column | str) -> Self:
        return self.view(lambda rows: rows.select(*columns))

    def join(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        how: Literal["left", "inner"] = "left",
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns to ``fact_df``. Null keys never match.

        Hot keys are detected by sampling ``fact_df``, which affects only load balancing. Pass ``history`` to sample
        a cheaper DataFrame with the same keys instead. Streams use the ``INPUT_ROWS_METRIC`` view.
        """
        fact_df, lookup_df, keys = self._balanced(
            fact_df, keys, fact_df if history is None else history
        )
        return fact_df.join(lookup_df, keys, how).drop("_salt")

    def attach(self, fact_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Perform a left ``join`` using null-safe key equality."""
        return attach(*self._balanced(fact_df, keys, fact_df)).drop("_salt")

    def join_or_default(
        self, fact_df: DataFrame, keys: Sequence[str], defaults: Mapping[str, float]
    ) -> DataFrame:
        """Add the columns named in ``defaults``, using the default for null keys, unmatched keys and null values."""
        return self.select(*keys, *defaults).join(fact_df, keys).fillna(dict(defaults))

    def _balanced(
        self, fact_df: DataFrame, keys: Sequence[str], reference_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both join sides and the join keys, broadcasting or salting as needed to avoid skew."""
        if self.is_small:
            return fact_df, broadcast(self.rows), list(keys)
        if reference_df.isStreaming:
            reference_df = _create_empty_keys_df(reference_df, keys)
        num_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Equal keys must hash identically on both sides, so first widen them to the types the join compares.
        key_schema = reference_df.select(*keys).union(self.rows.select(*keys)).schema
        key_hash = xxhash64(
            *[col(field.name).cast(field.dataType) for field in key_schema]
        )
        lookup_df = self.rows
        if hot_keys := _find_hot_keys(reference_df.select(key_hash.alias("key"))):
            num_salts = when(key_hash.isin(hot_keys), num_partitions).otherwise(1)
            keys = [*keys, "_salt"]
            fact_df = fact_df.withColumn("_salt", spark_partition_id() % num_salts)
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            )
        # If an executor's lookup partitions fit in memory, use a shuffle hash join to avoid sorting the fact table.
        fits_in_memory = self.size / num_partitions * _TASKS_PER_EXECUTOR <= self._limit
        return (
            fact_df,
            lookup_df.hint("shuffle_hash") if fits_in_memory else lookup_df,
            list(keys),
        )

    @property
    def _limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )


class FallbackLevel(NamedTuple):
    """One level of a fallback chain: a lookup with at most one row per key."""

    name: str
    keys: Sequence[str]
    lookup: Lookup


def join_with_fallback(
    rows: DataFrame,
    levels: Sequence[FallbackLevel],
    defaults: Mapping[str, Column],
    default_name: str = "global",
) -> DataFrame:
    """Add the columns named in ``defaults`` from the first level matching the row's keys, or else use the defaults.

    The ``source`` column holds the matching level's name, or ``default_name``. Null keys never match.
    """
    names, fact_df = list(defaults), rows
    for level in levels:
        level_struct = struct(*names, lit(level.name).alias("source")).alias(
            f"_{level.name}"
        )
        rows = level.lookup.select(*level.keys, level_struct).join(
            rows, level.keys, history=fact_df
        )
    level_cols = [f"_{level.name}" for level in levels]
    default = struct(
        *[value.alias(name) for name, value in defaults.items()],
        lit(default_name).alias("source"),
    )
    first_match = coalesce(*level_cols, default)
    return rows.withColumns(
        {name: first_match[name] for name in [*names, "source"]}
    ).drop(*level_cols)


def attach(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe left join without skew handling, for keys that cannot be skewed.

    If ``keys`` is empty, ``lookup_df`` must have at most one row, which is added to every row via a scalar subquery.
    """
    if not keys:
        return (
            rows.withColumn("_only", lookup_df.select(struct("*")).scalar())
            .select("*", "_only.*")
            .drop("_only")
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " and ".join(
        f"{sql_name(key)} <=> {sql_name(alias)}" for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), "left"
    ).drop(*key_aliases.values())


def _create_empty_keys_df(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    spark = stream_df.sparkSession
    if spark.catalog.tableExists(INPUT_ROWS_METRIC) and set(keys) <= set(
        spark.table(INPUT_ROWS_METRIC).columns
    ):
        return spark.table(INPUT_ROWS_METRIC)
    return (
        spark.range(0)
        .select(lit(None).cast(stream_df.select(*keys).schema).alias("keys"))
        .select("keys.*")
    )


def _find_hot_keys(keys: DataFrame) -> list[int]:
    key_counts_df = (
        keys.sample(_HOT_KEY_SAMPLE, seed=0).groupBy("key").count().filter("count > 1")
    )
    return [row.key for row in key_counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _estimate_total_bytes(table: DataFrame) -> Column:
    size_exprs = [f"{_CELL_BYTES * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({sql_name(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size_exprs.append(
                f"coalesce({_CELL_BYTES}L * array_size({sql_name(field.name)}), 0)"
            )
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"coalesce(2L * octet_length(to_json({sql_name(field.name)})), 0)"
            )
    return expr(f"sum({' + '.join(size_exprs)})")
