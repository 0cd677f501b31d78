"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet, so an executor
failure never forces more than one stage to be recomputed. All stages but the last preserve their input columns.
See each stage's underlying operator for how it handles nulls, long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tabscore.cli import main
from tabscore.llm.decontamination import drop_contaminated
from tabscore.llm.jaccard_join import drop_near_duplicates
from tabscore.llm.jobs import MAX_REPEATS, MIX_BUDGET, SOURCE_WEIGHTS
from tabscore.llm.mixing import mix, assign_cyclic_weights
from tabscore.llm.repetition import drop_repetitive
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.secret_scan import fit_scanner, redact_secrets
from tabscore.session import spread
from tabscore.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including those with null or empty text."""
    return drop_repetitive(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table in ``sf_dir``. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs, fit_scanner(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, adding a ``copy`` index column."""
    return mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_quotes),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark, "corpus-stages") as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "training-mix")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, scrub and mix the documents of a folder."""
    return run(spark, data_dir)


if __name__ == "__main__":
    main(jobs={"training_mix": training_mix})
