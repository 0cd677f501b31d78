"""Corpus report jobs, each taking a Spark session and a directory of Parquet tables.

Each job applies one operator to entire tables and returns the full result, with long texts replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tabscore.llm import personal_data, secret_scan
from tabscore.llm.byte_bpe import BytePairCodec, decode, encode_documents
from tabscore.llm.chat import (
    find_multipart_conversations,
    format_conversations,
    parse_conversations,
)
from tabscore.llm.class_language_model import ClassLanguageModel
from tabscore.llm.decontamination import find_contamination
from tabscore.llm.jaccard_join import near_copy_groups
from tabscore.llm.lexical_search import TOP_K, search_documents
from tabscore.llm.mixing import Mixture, assign_cyclic_weights, get_document_sizes
from tabscore.llm.quality_ranking import (
    QualityRanker,
    score_quality,
    estimate_low_quality_fraction,
    sample_preference_pairs,
)
from tabscore.llm.repetition import evaluate_repetition
from tabscore.llm.spans import listed, filter_by_kind, total_length
from tabscore.llm.substring_dedup import find_duplicate_substrings
from tabscore.llm.token_alignment import (
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokens,
    with_pair_support,
)
from tabscore.llm.tokens import resolve_tokenizer_path
from tabscore.operators.lookups import Lookup
from tabscore.session import spread
from tabscore.sources.tables import read_table
from tabscore.storage import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words ``taken`` per document for a mixture of 150% of the corpus, cycling source weights 5, 2, 1."""
    sizes = materialize(get_document_sizes(_read_documents(spark, data_dir)))
    mixture = Mixture.fit(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_REPEATS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixture.assign(sizes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document: counts and a digest for the fixed rules, plus all detected spans."""
    docs = _read_documents(spark, data_dir)
    return _span_report(
        secret_scan.find_secrets(docs, secret_scan.fit_scanner(docs)),
        *secret_scan.RULES,
    )


def chat_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation and report what is parsed back from the formatted text and its loss mask."""
    return conversation_digests(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse the conversations, then compute counts and digests of their turns and masked text.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this report needs each conversation in one row.
    Only the few multipart conversations require an extra shuffle.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    multipart_lookup = Lookup.store(
        find_multipart_conversations(turns).withColumn("is_divided", lit(True))
    )
    parts = parse_conversations(
        multipart_lookup.attach(format_conversations(turns), ["conv_id"])
    ).select(
        "conv_id",
        "part",
        "is_divided",
        size("turns").alias("n_turns"),
        length("formatted").alias("formatted_chars"),
        concat_ws("", transcript).alias("transcript"),
        "loss_text",
    )
    sorted_parts = sort_array(
        collect_list(struct(isnull("part"), "part", "transcript", "loss_text"))
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    text_aggs = [
        concat_ws("", sorted_parts[name]).alias(name)
        for name in ("transcript", "loss_text")
    ]
    merged = parts.filter("is_divided").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    return merged.unionByName(
        parts.filter("is_divided is null").select(*merged.columns)
    ).select(
        "conv_id",
        "n_turns",
        _sha256(col("transcript")).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: the words covered by a benchmark 10-gram, and the items matched."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_passage_words",
        "longest_repeat",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, using a ranker trained on the labels of 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(5))
    strengths = QualityRanker.fit(
        docs, sample_preference_pairs(train_labels)
    ).strengths(docs)
    scored = score_quality(
        strengths, estimate_low_quality_fraction(strengths, train_labels)
    )
    return scored.select(
        "doc_id", _is_held_out(5), "score", col("kept").cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing every 200-byte substring duplicated in the corpus."""
    return find_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a class-based language model trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    model = ClassLanguageModel.fit(docs.filter(~_is_held_out(10)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on word 5-grams."""
    return near_copy_groups(_read_documents(spark, data_dir))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the seed rules, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    return _span_report(personal_data.find_personal_data(docs), *personal_data.RULES)


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    rank_file: str = "byte_bpe_50k.tiktoken",
) -> DataFrame:
    """Round-trip each document through byte-level BPE; report its token count and digests of the ids and bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(rank_file, tokenizer_dir))
    ids = col("ids")
    return encode_documents(_read_documents(spark, data_dir), codec).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        _sha256(array_join(ids.cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(decode(ids, codec)).alias("decoded_sha256"),
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    byte_level_file: str = "byte_bpe_50k.json",
    piece_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align byte-level and SentencePiece tokens in each document, and report how frequent the aligned pairs are."""
    byte_tokenizer = ByteLevelTokenizer.from_file(
        resolve_tokenizer_path(byte_level_file, tokenizer_dir)
    )
    piece_tokenizer = PieceTokenizer.from_file(
        resolve_tokenizer_path(piece_file, tokenizer_dir)
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_links": "links"}
    digests = align_tokens(
        _read_documents(spark, data_dir), byte_tokenizer, piece_tokenizer
    ).select(
        "doc_id",
        *[
            size(column).cast("long").alias(name)
            for name, column in size_columns.items()
        ],
        "n_groups",
        when(col("n_groups") > 0, _sha256(col("groups")))
        .otherwise("")
        .alias("groups_sha256"),
        "id_pairs",
    )
    return with_pair_support(digests).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def benchmark_search(spark: SparkSession, data_dir: str, top: int = TOP_K) -> DataFrame:
    """Return the ``top`` documents for each benchmark item, ranked by BM25."""
    return search_documents(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), top
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` folds as held out, based on a checksum of the id. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0).alias("held_out")
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)


def _span_report(findings: DataFrame, *kinds: str) -> DataFrame:
    spans = col("spans")
    return findings.select(
        "doc_id",
        *[
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        _sha256(listed(filter_by_kind(spans, *kinds))).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
