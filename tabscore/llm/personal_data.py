"""Detect and redact personal data (PII) using validated regexes and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers that pass validation are the seeds. The words around each
identifier-like token are its context *patterns*, and patterns and tokens form a bipartite graph. A pattern's confidence
is based on the fraction of its tokens that are trusted, and high-confidence patterns propagate trust to their other
tokens until no new pattern qualifies (following Riloff and Jones, 1999, and Pantel and Pennacchiotti, 2006). This finds
identifiers in formats that no rule covers, such as a local number after "call me on". Every occurrence of a trusted
token is reported.

If most tokens are seeds, any common word would get high confidence. A pattern must therefore also be *discriminative*:
its words must occur next to a candidate token significantly more often than by chance. This excludes words like "the".

Only built-in column functions are used. The texts are scanned twice and never shuffled. The graph stores each
(pattern, token hash) pair once and is never collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    avg,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tabscore.functions.arrays import bind
from tabscore.llm.documents import (
    KEY,
    null_safe_left_join,
    key_columns,
    text_or_empty,
    with_findings,
    with_text,
)
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.spans import matches, redact_spans, span
from tabscore.operators.lookups import Lookup

CONTEXTUAL = "contextual"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Seed rules as (regex, validator) pairs, in order of precedence. The lookbehinds and possessive quantifiers do not
# affect what matches; they keep matching linear-time and avoid stack overflows on very long tokens.
RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers: groups of digits, or a single token containing a digit or an @.
_DIGIT_GROUPS = r"[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++(?![A-Za-z@]))++"
_MIXED_TOKEN = r"(?=[A-Za-z._%+-]*+[0-9@])\+?[A-Za-z0-9]++(?:[@._%+-]++[A-Za-z0-9]++)*+"
_CANDIDATE = rf"(?<![A-Za-z0-9@._%+-])(?:{_DIGIT_GROUPS}|{_MIXED_TOKEN})"
_CONTEXT_CHARS = 40
_PATTERN_WORDS = (1, 2, 3)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for bootstrapping context patterns and trusted tokens.

    A pattern needs ``min_support`` trusted tokens and ``min_confidence``. Trust is multiplied by ``decay`` at each
    step. A pattern is discriminative if the fraction of its occurrences next to a token exceeds the baseline for all
    words by ``min_lift``, using the Wilson lower bound with ``deviations`` as the z-score.

    A pattern votes for tokens whose length is at least ``min_length_share`` of the mean length of its trusted tokens.
    A token is trusted if at least ``min_agreement`` of its patterns vote for it, which excludes years and counts that
    appear in many unrelated contexts. Either fraction may be 0.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.95
    min_lift: float = 0.1
    deviations: float = 3.0
    min_length_share: float = 0.25
    min_agreement: float = 0.1


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the PII ``spans`` of each row as code point offsets.

    Spans are ordered by kind (``RULES`` order, then contextual) and then by start. Null and empty texts have no spans,
    and texts are never truncated. Duplicate rows and rows with a null id each get their own result, but repeating a
    token does not increase a pattern's support. Thresholds are inclusive. Extra columns are ignored regardless of their
    names. Empty input gives empty output.
    """
    return _detect_spans(docs, config).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    placeholder: str = "[PII]",
) -> DataFrame:
    """Replace the spans reported by ``find_personal_data`` with ``placeholder``. Other texts and nulls pass through."""
    findings = (
        _detect_spans(docs, config).filter(size("spans") > 0).dropDuplicates(list(KEY))
    )
    return with_text(
        with_findings(docs, findings),
        redact_spans(col("document.text"), col("spans"), placeholder),
    )


def _detect_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    # Every rule and candidate requires a digit or an @, so a cheap prefilter skips most texts.
    text = when(text_or_empty().rlike("[0-9@]"), text_or_empty()).otherwise("")
    detections = bind(
        text,
        lambda text_col: struct(
            _find_seed_spans(text_col).alias("seeds"),
            _find_candidates(text_col).alias("candidates"),
        ),
    )
    with Scratch(docs.sparkSession, "bootstrap") as scratch:
        scanned = scratch.store(docs.select(*key_columns(), inline(array(detections))))
        mentions = scanned.select(*KEY, inline("candidates"))
        length = (col("end") - col("start")).alias("length")
        edges = mentions.select(
            explode("patterns").alias("pattern"), "token", "is_seed", length
        )
        graph = scratch.store(
            edges.groupBy(*edges.columns).agg(count("*").alias("mentions"))
        )
        discriminative_patterns = _select_discriminative_patterns(
            docs, graph, mentions.filter(size("patterns") > 0).count(), config, scratch
        )
        trusted_tokens = _bootstrap_trusted_tokens(
            graph, discriminative_patterns, config, scratch
        )
        trusted_mentions = mentions.filter("not is_seed").join(
            trusted_tokens, "token", "semi"
        )
        contextual_spans = sort_array(
            collect_set(span(CONTEXTUAL, struct("start", "end")))
        )
        joined = null_safe_left_join(
            scanned,
            trusted_mentions.groupBy(*KEY).agg(contextual_spans.alias("discovered")),
        )
        spans = concat("seeds", coalesce("discovered", array()))
        return stored(joined.select(*KEY, spans.alias("spans")), "personal-data")


def _select_discriminative_patterns(
    docs: DataFrame,
    graph: DataFrame,
    total_mentions: int,
    config: BootstrapConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the patterns that occur next to a candidate token significantly more often than by chance.

    Only the phrases of patterns with enough tokens are counted, plus the empty phrase to get the total word count.
    """
    pattern_stats = graph.groupBy("pattern").agg(
        F.sum("mentions").alias("mentions"), count("*").alias("tokens")
    )
    phrase_hash = xxhash64(btrim("pattern", lit("_ ")))
    empty_phrase_hash = xxhash64(lit(""))
    patterns = scratch.store(
        pattern_stats.filter(col("tokens") >= config.min_support).withColumn(
            "phrase", phrase_hash
        )
    )
    phrase_keys = patterns.select(
        explode(array("phrase", empty_phrase_hash)).alias("phrase")
    ).distinct()
    counts = scratch.store(
        Lookup.store(phrase_keys)
        .join(_hash_phrases(docs), ["phrase"], "inner")
        .groupBy("phrase")
        .count()
    )
    total_words = (
        counts.filter(col("phrase") == empty_phrase_hash).agg(F.sum("count")).first()[0]
        or 1
    )
    rate_lower_bound = _wilson_lower_bound(
        col("mentions"), greatest("count", "mentions"), config.deviations
    )
    is_discriminative = (
        rate_lower_bound - total_mentions / total_words >= config.min_lift
    )
    return scratch.store(
        patterns.join(counts, "phrase", "left")
        .filter(is_discriminative)
        .select("pattern")
    )


def _hash_phrases(docs: DataFrame) -> DataFrame:
    """Hash the n-grams of zero to three words that start at each word in the texts."""
    tokenized = docs.select(
        regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0).alias("words")
    )
    shifted = [
        F.slice("words", position, size("words")).alias(f"word_{position}")
        for position in _PATTERN_WORDS
    ]
    windows = tokenized.select(inline(arrays_zip(*shifted)))
    phrases = accumulate(
        map(col, windows.columns), lambda phrase, word: concat(phrase, lit(" "), word)
    )
    return windows.select(
        explode(array(*map(xxhash64, [lit(""), *phrases]))).alias("phrase")
    )


def _wilson_lower_bound(successes: Column, trials: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval."""
    margin = z_score * sqrt(successes * (1 - successes / trials) + z_score**2 / 4)
    return (successes + z_score**2 / 2 - margin) / (trials + z_score**2)


def _bootstrap_trusted_tokens(
    graph: DataFrame,
    discriminative_patterns: DataFrame,
    config: BootstrapConfig,
    scratch: Scratch,
) -> DataFrame:
    """Alternately score patterns and tokens. Both are materialized before joining back so skewed keys can be split."""
    edges = graph.withColumn("trust", lit(None).cast("double"))
    pattern_count = 0
    trust = when(col("is_seed"), 1.0).otherwise(col("trust"))
    trusted_tokens = graph.select("token").limit(0)
    vote = when(
        col("length") >= config.min_length_share * col("usual_length"),
        col("confidence"),
    )
    while True:
        # Smooth with one negative pseudocount so a pattern with few tokens cannot reach full confidence.
        pattern_scores = edges.groupBy("pattern").agg(
            (F.sum(trust) / (count("*") + 1)).alias("confidence"),
            count(trust).alias("support"),
            avg(when(trust.isNotNull(), col("length"))).alias("usual_length"),
        )
        is_confident = F.round("confidence", 9) >= config.min_confidence
        confident_patterns = pattern_scores.filter(
            is_confident & (col("support") >= config.min_support)
        )
        patterns = scratch.store(
            confident_patterns.join(discriminative_patterns, "pattern", "semi")
        )
        previous_count = pattern_count
        pattern_count = patterns.count()
        if pattern_count <= previous_count:
            return trusted_tokens
        edges_by_token = (
            graph.filter("not is_seed")
            .join(patterns, "pattern", "left")
            .groupBy("token")
        )
        agreement = (count(vote) / count("*")).alias("agreement")
        token_scores = edges_by_token.agg(
            (config.decay * F.max(vote)).alias("trust"), agreement
        ).dropna()
        trusted_tokens = scratch.store(
            token_scores.filter(col("agreement") >= config.min_agreement).drop(
                "agreement"
            )
        )
        edges = graph.join(trusted_tokens, "token", "left")


def _find_seed_spans(text: Column) -> Column:
    def find_valid_spans(
        kind: str, regex: str, validator: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            matches(text, regex), lambda match: validator(match["value"])
        )
        return transform(valid_matches, lambda match: span(kind, match))

    return concat(*[find_valid_spans(kind, *rule) for kind, rule in RULES.items()])


def _find_candidates(text: Column) -> Column:
    def build_candidate(match: Column, chunks: Column) -> Column:
        value = match["value"]
        before = _extract_context(chunks, match["start"])
        after = _extract_context(chunks, match["end"] + _CONTEXT_CHARS)
        seed_checks = [
            exists(regexp_extract_all(value, lit(regex), 0), validator)
            for regex, validator in RULES.values()
        ]
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(lower(value)).alias("token"),
            array_max(array(*seed_checks)).alias("is_seed"),
            _context_patterns(before, after).alias("patterns"),
        )

    def add_context(candidates: Column) -> Column:
        # Left-pad the text so that every token is preceded by a full context window.
        padded = when(size(candidates) > 0, concat(lit(" " * _CONTEXT_CHARS), text))
        chunks = regexp_extract_all(padded, lit(f"(?s).{{1,{_CONTEXT_CHARS}}}"), 0)
        return bind(
            chunks,
            lambda chunks_col: transform(
                candidates, lambda match: build_candidate(match, chunks_col)
            ),
        )

    return bind(matches(text, _CANDIDATE), add_context)


def _extract_context(chunks: Column, start: Column) -> Column:
    """Extract a context window from window-sized chunks, avoiding a scan of the full text for each offset."""
    chunk_pair = array_join(
        F.slice(chunks, (start / _CONTEXT_CHARS).cast("int") + 1, 2), ""
    )
    return substring(chunk_pair, start % _CONTEXT_CHARS + 1, _CONTEXT_CHARS)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the one to three words before or after a token on its line, with ``_`` marking the token."""

    def build_patterns(context: Column, direction: int, template: str) -> Column:
        words = trim(
            regexp_replace(
                lower(substring_index(context, "\n", direction)), r"\P{L}+", " "
            )
        )
        phrases = bind(
            words,
            lambda words_col: array(
                *[
                    substring_index(words_col, " ", direction * n)
                    for n in _PATTERN_WORDS
                ]
            ),
        )
        return transform(
            array_remove(array_distinct(phrases), ""),
            lambda phrase: format_string(template, phrase),
        )

    return concat(build_patterns(before, -1, "%s _"), build_patterns(after, 1, "_ %s"))
