"""Detect PII using regular expressions and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
seeds. The words adjacent to seeds become lexical patterns. Patterns and the identifiers they
co-occur with form a bipartite graph, over which confidence and trust scores are propagated.
High-confidence patterns then detect identifiers with no predefined format, such as handles or
customer numbers. See Brin's DIPRE (WebDB 1998) and Pantel and Pennacchiotti's Espresso (ACL 2006).
"""

import warnings
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tagflow.llm.documents import select_keyed_texts, join_document_results
from tagflow.llm.expressions import let, coalesce_array, array_sum
from tagflow.llm.probing import count_known_hashes
from tagflow.llm.spans import find_matches, redact
from tagflow.llm.word_windows import explode_word_ngrams
from tagflow.session import materialize

DISCOVERED_KIND = "identifier"

# Possessive quantifiers avoid backtracking, and lookbehinds avoid retrying inside a failed match.
# Results are unchanged, but long character runs take linear time and cannot overflow the stack.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Candidate identifiers: five or more characters, including at least one digit, _ or @.
    DISCOVERED_KIND: r"(?<![A-Za-z0-9_@./-])(?=[A-Za-z./-]*+[0-9_@])[A-Za-z0-9_@./-]{4,}[A-Za-z0-9]",
}
PII_KINDS = tuple(_PATTERNS)
BASE_PII_KINDS = PII_KINDS[:-1]

_WORD_PATTERN = r"\p{L}++"
_PHRASE_LENGTHS = (1, 2)


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and iteration settings for bootstrapping."""

    min_support: int = 3
    """Minimum number of distinct trusted identifiers a pattern must co-occur with."""
    min_confidence: float = 0.5
    """Minimum mean trust of a pattern's distinct identifiers, smoothed with one extra zero."""
    min_specificity: float = 0.2
    """Minimum fraction of a phrase's corpus occurrences that are adjacent to an identifier."""
    decay: float = 0.9
    """Factor applied to the confidence of an identifier's best pattern to get its trust score."""
    max_iterations: int | None = None
    """Iteration limit; warns if reached before convergence. By default, runs until convergence."""


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans`` to ``docs``: structs of ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in ``PII_KINDS``
    order. The four base kinds have confidence 1 and may overlap each other. IP addresses must have
    octets up to 255, card numbers 14 to 19 digits that pass the Luhn check, and phone numbers 10 to
    15 digits. Discovered spans have the kind ``identifier`` and never overlap a base span.

    ``seeds`` can supply additional known identifiers in a ``value`` column. Null or empty text has
    no spans. See :mod:`tagflow.llm` for other edge cases.
    """
    spans = _find_spans_by_document(docs, seeds, bootstrap)
    return join_document_results(
        docs, spans, lambda result: {"pii_spans": coalesce_array(result["spans"])}
    )


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Redact every span detected by :func:`find_personal_data` from the ``text`` column.

    Rows without PII, including those with null text, are returned unchanged.
    """
    spans = _find_spans_by_document(docs, seeds, bootstrap)
    return join_document_results(
        docs, spans, lambda result: {"text": redact(col("text"), result["spans"])}
    )


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the patterns :func:`find_personal_data` learns: ``phrase``, ``side``, ``confidence``."""
    texts = select_keyed_texts(docs)
    patterns = _select_confident_patterns(
        texts, materialize(_extract_mentions(texts, seeds)), bootstrap
    )
    return patterns.select("pattern.phrase", "pattern.side", "confidence")


def _find_spans_by_document(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return one row per ``doc`` that contains PII, with its sorted ``spans``."""
    texts = select_keyed_texts(docs)
    mentions = materialize(_extract_mentions(texts, seeds))
    patterns = _select_confident_patterns(texts, mentions, bootstrap)
    seed_spans = mentions.where("is_seed").withColumn("confidence", lit(1.0))
    discovered_spans = (
        _explode_context_patterns(mentions.where(~col("is_seed")))
        .join(patterns, "pattern")
        .groupBy("doc", "kind", "start", "end")
        .agg(F.max("confidence").alias("confidence"))
    )
    span = struct("kind", "start", "end", "confidence").alias("span")
    sortable_span = struct(
        "start", array_position(lit(list(PII_KINDS)), col("kind")), span
    )
    spans_by_doc = (
        discovered_spans.unionByName(seed_spans.select(*discovered_spans.columns))
        .groupBy("doc")
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )
    return materialize(spans_by_doc)


def _extract_mentions(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return valid base spans and candidate identifiers outside them, with an ``is_seed`` flag."""
    valid_matches = find_matches(texts, _PATTERNS).where(
        _is_valid(col("kind"), col("value"))
    )
    is_base = col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("doc")
    prev_base_end = F.max(when(is_base, col("end"))).over(doc_window.orderBy("start"))
    next_base_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_base = (prev_base_end > col("start")) | (next_base_start < col("end"))
    flagged = valid_matches.withColumn(
        "keep", is_base | ~coalesce(overlaps_base, lit(False))
    )
    mentions = flagged.where("keep").drop("keep").withColumn("is_seed", is_base)
    if seeds is None:
        return mentions
    seed_values = seeds.select("value", lit(True).alias("listed")).distinct()
    joined = mentions.join(materialize(seed_values), "value", "left")
    return joined.withColumn("is_seed", coalesce("listed", "is_seed")).drop("listed")


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]++", "")
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    return array_sum(transform(split(reverse(digits), ""), luhn_value)) % 10 == 0


def _tokenize_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _explode_context_patterns(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and ``pattern``, the adjacent unigram or bigram on one ``side``."""

    def build_side_patterns(side: str, words: Column) -> Column:
        def build_pattern(width: int) -> Column:
            phrase = array_join(
                F.slice(words, -width if side == "before" else 1, width), " "
            )
            pattern = struct(lit(side).alias("side"), phrase.alias("phrase"))
            return when(size(words) >= width, pattern)

        return array_compact(array(*map(build_pattern, _PHRASE_LENGTHS)))

    before = let(
        _tokenize_words(col("before")),
        lambda words: build_side_patterns("before", words),
    )
    after = let(
        _tokenize_words(col("after")), lambda words: build_side_patterns("after", words)
    )
    return mentions.withColumn("pattern", explode(concat(before, after)))


def _select_confident_patterns(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each accepted ``pattern`` with its ``confidence``.

    Scores never decrease between iterations, so the loop converges.
    """
    edges = materialize(_build_pattern_value_graph(texts, mentions, bootstrap))
    edges_with_trust = edges.withColumn("trust", col("is_seed").cast("double"))
    prev_total_confidence = 0.0
    for iteration in count(1):
        pattern_scores = edges_with_trust.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
            count_if(col("trust") > 0).alias("support"),
        )
        is_confident = col("confidence") >= bootstrap.min_confidence
        has_support = col("support") >= bootstrap.min_support
        patterns = materialize(
            pattern_scores.where(is_confident & has_support).drop("support")
        )
        total_confidence = patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total_confidence - prev_total_confidence < 1e-3:
            break
        if (
            bootstrap.max_iterations is not None
            and iteration >= bootstrap.max_iterations
        ):
            warnings.warn(
                f"max_iterations={bootstrap.max_iterations} ended the bootstrap before its scores "
                "settled, so identifiers may be missed",
                RuntimeWarning,
                stacklevel=2,
            )
            break
        prev_total_confidence = total_confidence
        accepted_edges = edges.join(patterns, "pattern")
        value_scores = accepted_edges.groupBy("value").agg(
            F.max("confidence").alias("best")
        )
        trust = when(col("is_seed"), 1.0).otherwise(
            bootstrap.decay * zeroifnull("best")
        )
        edges_with_trust = edges.join(
            materialize(value_scores), "value", "left"
        ).withColumn("trust", trust)
    return patterns


def _build_pattern_value_graph(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges for candidate patterns.

    Stop words such as "the" are adjacent to many identifiers only because they are frequent, so
    phrase occurrences are counted over the whole corpus to filter by specificity.
    """
    edges = materialize(
        _explode_context_patterns(mentions)
        .groupBy("pattern", "value")
        .agg(bool_or("is_seed").alias("is_seed"), F.count("*").alias("mentions"))
    )
    candidates = materialize(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("values"), F.sum("mentions").alias("mentions"))
        .where(col("values") >= bootstrap.min_support)
        .withColumn("hash", xxhash64(split("pattern.phrase", " ")))
    )
    phrase_counts = count_known_hashes(_hash_phrases(texts), candidates)
    is_specific = col("mentions") >= bootstrap.min_specificity * zeroifnull("count")
    patterns = materialize(
        candidates.join(phrase_counts, "hash", "left")
        .where(is_specific)
        .select("pattern")
    )
    return edges.drop("mentions").join(patterns, "pattern", "left_semi")


def _hash_phrases(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` of every word unigram and bigram in the texts."""
    tokenized = texts.select(_tokenize_words(col("text")).alias("words"))
    with_widths = tokenized.withColumn("width", explode(lit(list(_PHRASE_LENGTHS))))
    return explode_word_ngrams(with_widths).select("hash")
