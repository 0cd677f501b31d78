"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, those closest in relative entropy to sampling
every document once are ``min(max_repeats, exp(tilt * size))``, with one exponential tilt parameter per source. Long
documents therefore absorb most of the adjustment, and as few documents as possible are dropped or repeated. The tilts
solve the convex dual problem, with one aggregation per Newton iteration. Rates are then rounded to integer copy counts.

A rate depends only on source and size, so the iterations run on document counts per (source, size) stratum. However
skewed the data is, a source has fewer distinct sizes than the square root of twice its word count. No table is
collected to the driver. Rounding yields one hash cutoff per stratum, so each document gets its copy count from a lookup
join and its text is never sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tabscore.llm.documents import doc_id, text_or_empty
from tabscore.operators.lookups import Lookup, attach
from tabscore.operators.ordering import add_row_numbers, rank_rows, with_running_sums
from tabscore.storage import materialize

# Convergence tolerance, relative to the target. Rounding corrects the residual error, so it need not be tighter.
_TOLERANCE = 1e-3
_MIN_TILT = -1000.0
_STRATUM_COLUMNS = ["source", "size"]


def get_document_sizes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` (words split on ASCII whitespace, 0 for null text)."""
    size = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(doc_id(), _source(), size.alias("size"), *extra_columns)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources, _ = add_row_numbers(
        docs.select(_source()).distinct(), [asc_nulls_last("source")]
    )
    weight = get(
        array(*map(lit, cycle)), ((col("position") - 1) % len(cycle)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with a base number of ``copies`` and a hash ``cutoff`` for each (source, size) stratum.

    Documents whose sampling hash is below the cutoff get one extra copy. Rows with the same id have the same hash, so
    ``spare`` records how many of the rows tied at the cutoff also get one.
    """

    draws: Lookup
    seed: int

    @classmethod
    def fit(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_repeats: int = 2,
        seed: int = 0,
    ) -> Self:
        """Allocate ``budget`` times the total word count across sources, in proportion to each source's ``weight``.

        Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed by weight. Null
        is treated as a regular source. Multiple weights for a source are summed, and a source without a positive weight
        gets nothing. ``sizes`` comes from ``get_document_sizes`` and should be materialized, as it is read repeatedly.
        """
        if budget < 0 or max_repeats < 1:
            raise ValueError(
                "the budget must not be negative, and max_repeats must be at least 1"
            )
        counts = materialize(
            sizes.groupBy(*_STRATUM_COLUMNS).agg(count("*").alias("documents"))
        )
        rates = _solve_sampling_rates(
            counts, _allocate_targets(counts, weights, budget, max_repeats), max_repeats
        )
        schema = rates.withColumn("quota", lit(0).cast("long")).schema.toNullable()
        quotas = Lookup.store(
            rates.groupBy("source").applyInArrow(
                lambda group: _round_expected_copies(group, max_repeats), schema
            )
        )
        return cls(
            Lookup.store(
                _compute_cutoffs(
                    quotas,
                    sizes.select(*_STRATUM_COLUMNS, _sampling_hash(seed).alias("lot")),
                )
            ),
            seed,
        )

    def assign(self, sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and an integer ``copies`` column to the fitted documents.

        Each stratum's quota is split evenly and exactly among its documents. Sampling uses a hash of the id, so it is
        deterministic. Only rows that need a tie-break at the cutoff are numbered, in a separate pass.
        """
        with_cutoffs = self.draws.attach(sizes, _STRATUM_COLUMNS)
        sample_hash = _sampling_hash(self.seed)
        assigned = with_cutoffs.withColumn("wins", sample_hash < col("cutoff"))
        if not self.draws.rows.filter("spare > 0").isEmpty():
            is_tied = (sample_hash == col("cutoff")) & (col("spare") > 0)
            tied = with_running_sums(
                materialize(with_cutoffs.filter(is_tied)),
                ["doc_id"],
                {"place": lit(1)},
                by=_STRATUM_COLUMNS,
            )
            assigned = assigned.filter(~is_tied).unionByName(
                tied.withColumn("wins", expr("place <= spare")).drop("place")
            )
        return assigned.withColumn("copies", expr("copies + int(wins)")).drop(
            "cutoff", "spare", "wins"
        )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus with a fitted ``Mixture``, numbering each row's copies from 1 in the ``copy`` column.

    Words are counted over the full text, and texts without words are never sampled. Duplicate rows and rows with a null
    id are treated as regular documents. An existing ``copy`` column is overwritten. Empty input gives empty output.
    """
    mixture = Mixture.fit(
        materialize(get_document_sizes(docs)), weights, budget, max_repeats, seed
    )
    sampled = mixture.assign(
        get_document_sizes(docs, struct("*").alias("document"))
    ).filter("copies > 0")
    exploded = sampled.select(
        "document", explode(sequence(lit(1), "copies")).alias("copy")
    )
    return exploded.withColumn(
        "document", col("document").withField("copy", col("copy"))
    ).select("document.*")


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def _compute_cutoffs(quotas: Lookup, doc_hashes: DataFrame) -> DataFrame:
    """Split each quota among its documents and find the first hash that gets no extra copy from the remainder."""
    ranked = quotas.attach(
        rank_rows(doc_hashes, col("lot"), by=_STRATUM_COLUMNS), _STRATUM_COLUMNS
    )
    at_cutoff = ranked.withColumn("spare", expr("quota % documents - rank + 1")).filter(
        "spare between 0 and tied - 1"
    )
    columns = (
        "source_size",
        "target",
        "rate",
        "quota div documents as copies",
        "lot as cutoff",
        "spare",
    )
    return at_cutoff.selectExpr(*_STRATUM_COLUMNS, *columns).distinct()


def _allocate_targets(
    counts: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    words = col("documents") * col("size")
    weighted_mean_size = try_divide(F.sum(1.0 * words * col("size")), F.sum(words))
    sources = counts.groupBy("source").agg(
        F.sum(words).alias("source_size"), weighted_mean_size.alias("typical")
    )
    weighted = attach(
        sources,
        weights.groupBy(_source()).agg(F.sum("weight").alias("weight")),
        ["source"],
    )
    sources = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = max_repeats * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = next_level


def _solve_sampling_rates(
    counts: DataFrame, targets: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for the sampling rates using Newton's method on the dual problem.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Capping the rates creates
    flat regions in the dual, so each tilt is bracketed and falls back to bisection if a step would leave the bracket.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    log_ratio = log(try_divide(target, "source_size"))
    max_tilt = lit(math.log(max_repeats))
    initial_tilt = when(target >= max_repeats * col("source_size"), max_tilt).otherwise(
        log_ratio / col("typical")
    )
    duals = targets.select(
        "source",
        "source_size",
        "target",
        coalesce(initial_tilt, lit(_MIN_TILT)).alias("tilt"),
        least(log_ratio, lit(0.0)).alias("low"),
        max_tilt.alias("high"),
    )
    rate = least(exp(tilt * size), lit(float(max_repeats)))
    expected_words = rate * size * col("documents")
    gradient = col("gradient")
    exceeds_tolerance = F.abs(gradient) > _TOLERANCE * target
    while True:
        derivatives = materialize(
            attach(counts, duals, ["source"])
            .groupBy(*duals.columns)
            .agg(
                (F.sum(expected_words) - target).alias("gradient"),
                F.sum(when(rate < max_repeats, expected_words * size)).alias(
                    "curvature"
                ),
            )
        )
        if derivatives.filter(exceeds_tolerance).isEmpty():
            solved = attach(counts, derivatives, ["source"])
            return solved.select(
                *counts.columns, "source_size", "target", rate.alias("rate")
            )
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton_tilt = tilt - try_divide(gradient, "curvature")
        next_tilt = (
            when(~exceeds_tolerance, tilt)
            .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        duals = derivatives.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*duals.columns)


def _round_expected_copies(counts: pa.Table, max_repeats: int) -> pa.Table:
    """Round one source's expected copies per size, longest first, so shorter documents absorb the rounding error."""
    counts = counts.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        counts[name].to_numpy() for name in ("size", "documents", "rate")
    )
    words = sizes * doc_counts
    available_words = _exclusive_suffix_sums(words)
    expected_words = _exclusive_suffix_sums(words * rates)
    remaining_words = counts["target"][0].as_py()
    quotas = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(sizes):
        ideal_quota = np.clip(
            (remaining_words - expected_words[i]) / sizes[i],
            0,
            max_repeats * doc_counts[i],
        )
        candidates = np.array([math.floor(ideal_quota), math.ceil(ideal_quota)])
        residuals = remaining_words - candidates * sizes[i]
        infeasibility = np.abs(
            residuals - np.clip(residuals, 0, max_repeats * available_words[i])
        )
        quotas[i] = candidates[
            np.lexsort((np.abs(candidates - ideal_quota), infeasibility))[0]
        ]
        remaining_words -= quotas[i] * sizes[i]
    return counts.append_column("quota", pa.array(quotas))


def _exclusive_suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(np.cumsum(values[:0:-1])[::-1], 0)
