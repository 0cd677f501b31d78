"""Many-to-many joins where both sides may have skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabscore.operators.lookups import Lookup

MATCHES_PER_SLICE = 100_000


def left_join_null_safe(
    fact_df: DataFrame, matches: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Left-join ``matches`` to ``fact_df`` using null-safe key equality. ``id_col`` must be unique in ``matches``.

    If ``matches`` is too large to broadcast, skewed keys on both sides are salted.
    """
    lookup = Lookup.measure(matches)
    if lookup.is_small:
        return lookup.attach(fact_df, keys)
    matches, fact_df = salt_skewed_keys(
        matches, fact_df, keys, id_col, MATCHES_PER_SLICE
    )
    return (
        Lookup(matches, lookup.size).attach(fact_df, [*keys, "_slice"]).drop("_slice")
    )


def salt_skewed_keys(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    max_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_slice`` salt to both sides; including it in the join key yields the same pairs in bounded-size groups.

    Keys with more than ``max_rows`` rows are salted by a hash of ``id_col``, and their rows in ``other_df`` are
    replicated for each salt value. ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    salt_counts_df = rows.groupBy(*keys).agg(
        ceil(count("*") / max_rows).alias("_slices")
    )
    skewed = Lookup.store(salt_counts_df.filter("_slices > 1"))
    if not skewed.size:
        return rows.withColumn("_slice", lit(0)), other_df.withColumn("_slice", lit(0))
    num_salts = coalesce("_slices", lit(1))
    salted_df = skewed.attach(rows, keys).withColumn(
        "_slice", pmod(xxhash64(id_col), num_salts)
    )
    replicated_df = skewed.attach(other_df, keys).withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")
