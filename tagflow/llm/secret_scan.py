"""Detect credentials in text and filter out false positives with a random forest.

High-recall regexes generate candidates. A random forest trained on labelled findings scores each
one by its length, character class transitions, dictionary word coverage, document path and context
words. See Saha et al., "Secrets in Source Code: Reducing False Positives using Machine Learning"
(COMSNETS 2020).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tagflow.llm.documents import document_key, document_text, join_document_results
from tagflow.llm.expressions import nested_literal, let
from tagflow.llm.forest import Forest
from tagflow.llm.spans import find_matches, redact
from tagflow.session import materialize

# Words that are common in placeholders, variable names and examples but rare in random strings.
COMMON_WORDS = """
    access account admin api application auth base bucket build cache change class client code
    config connection context controller create data default demo development dummy enter env
    error event example factory fake file get handler here hidden index insert internal item key
    list local main manager message model name need none not null object pass path placeholder
    please production provider read redacted replace request required response result sample
    secret server service session settings some string system test the this todo token type
    unknown update user value version with word write xxx your
""".split()

_SECRET_KEYWORD_PATTERN = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"
_ASSIGNMENT_PATTERN = rf"""{_SECRET_KEYWORD_PATTERN}[A-Za-z0-9_-]{{0,32}}+["']?+[ \t]*+[:=]++>?+[ \t]*+["']?+"""

# Publicly documented credential formats, then two generic rules, ordered most specific first.
_DETECTION_RULES = {
    "private_key": (
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]++-----)?"
    ),
    "provider_key": (
        r"(?:A[KS]IA[A-Z0-9]{16}|AIza[\w-]{35}|gh[pousr]_[A-Za-z0-9]{30,}+|xox[abprs]-[\w-]{10,}+"
        r"|[sr]k_live_[A-Za-z0-9]{16,}+|eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)"
    ),
    "url_password": r"://[^\s:/@]++:[^\s/@]++(?=@)",
    "assignment": rf"""{_ASSIGNMENT_PATTERN}[^\s"'`,;]{{6,}}+""",
    "random_string": r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+[0-9])[\w+/-]++={0,2}",
}
# Prefixes to strip from a match to get the candidate value.
_PREFIX_PATTERNS = {
    "url_password": r"://[^\s:/@]++:",
    "assignment": _ASSIGNMENT_PATTERN,
}

_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
_NUM_CONTEXT_WORDS = 3
_VOCABULARY_SIZE = 32


@dataclass(frozen=True)
class SecretFeatures:
    """Builds a feature vector from the ``value``, ``path``, ``before`` and ``after`` columns."""

    dictionary: Sequence[str]
    path_words: list[str]
    neighbour_words: list[str]

    def column(self) -> Column:
        value = col("value")
        length = greatest(F.length(value), lit(1))

        def match_rate(pattern: str) -> Column:
            return regexp_count(value, lit(pattern)) / length

        longest_first = sorted(map(str.lower, self.dictionary), key=len, reverse=True)
        non_dictionary_chars = regexp_replace(
            lower(value), "|".join(map(re.escape, longest_first)), ""
        )
        value_features = array(
            length.cast("double"),
            1 - F.length(non_dictionary_chars) / length,
            size(array_distinct(split(value, ""))).cast("double"),
            match_rate(r"(.)(?=\1)"),
            *(
                match_rate(f"{first}(?={second})")
                for first in _CHAR_CLASSES
                for second in _CHAR_CLASSES
            ),
        )
        return concat(
            value_features,
            _multi_hot_encode(self.path_words, _path_words()),
            _multi_hot_encode(self.neighbour_words, _context_words()),
        )


@dataclass(frozen=True)
class SecretModel:
    features: SecretFeatures
    forest: Forest


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return all candidate secrets, which can be labelled to train a model.

    Each row contains the ``doc_id``, the ``path`` (from ``path_col``, if given), the matching
    ``rule``, the ``value``, its ``start`` and ``end`` in code points, and the context ``before``
    and ``after`` it. Candidates nested in another candidate are excluded. Null or empty text has no
    candidates, duplicate rows count once, and other columns are dropped.
    """
    rule = col("kind").alias("rule")
    candidates = _extract_candidates(docs, path_col)
    return candidates.select(
        "doc.doc_id", "path", rule, "value", "start", "end", "before", "after"
    )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = COMMON_WORDS,
    max_findings: int = 20_000,
    num_trees: int = 32,
    max_depth: int = 10,
) -> SecretModel:
    """Train a model on :func:`find_candidates` rows labelled with a boolean ``is_secret``.

    At most ``max_findings`` distinct findings are sampled by hash. Findings without a value or a
    label are ignored, and a missing path or context is treated as empty. Both classes must be
    present.
    """
    labelled = (
        findings.select(
            "value", "path", "before", "after", col("is_secret").cast("boolean")
        )
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample = materialize(
        labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    )
    if len(sample.agg(collect_set("is_secret")).first()[0]) < 2:
        raise ValueError(
            "The labelled findings must hold both secrets and false positives"
        )
    vocabularies = (
        _select_discriminative_words(sample, words)
        for words in (_path_words(), _context_words())
    )
    features = SecretFeatures(dictionary, *vocabularies)
    examples = sample.select(
        features.column().alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    return SecretModel(
        features, Forest.fit(materialize(examples), num_trees, max_depth)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each candidate with a ``score`` from 0 to 1 and ``is_secret`` (score >= threshold).

    To avoid leaking secrets, the value and its context are replaced by ``value_sha256``. Edge cases
    are handled as in :func:`find_candidates`, and empty input returns no rows.
    """
    score = model.forest.probability(model.features.column())
    return (
        find_candidates(docs, path_col)
        .withColumns({"value_sha256": sha2("value", 256), "score": score})
        .withColumn("is_secret", col("score") >= threshold)
        .drop("value", "before", "after")
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Redact from ``text`` every span that :func:`scan_secrets` classifies as a secret.

    Rows without secrets, including those with null text, are returned unchanged. If a document
    appears under multiple paths, a secret detected under any path is redacted under all of them.
    """
    score = model.forest.probability(model.features.column())
    secret_span = when(score >= threshold, struct("start", "end")).alias("span")
    classified = _extract_candidates(docs, path_col).select("doc", secret_span)
    spans = materialize(
        classified.groupBy("doc").agg(collect_set("span").alias("spans"))
    )
    return join_document_results(
        docs, spans, lambda result: {"text": redact(col("text"), result["spans"])}
    )


def _extract_candidates(docs: DataFrame, path_col: str | None) -> DataFrame:
    """Return the outermost rule matches in each ``doc``, with their prefixes stripped."""
    path = lit(None) if path_col is None else col(path_col)
    texts = docs.select(
        document_key(), path.cast("string").alias("path"), document_text().alias("text")
    )
    prefix = coalesce(
        *(
            when(col("kind") == rule, regexp_extract("value", rf"\A{pattern}", 0))
            for rule, pattern in _PREFIX_PATTERNS.items()
        ),
        lit(""),
    )
    prefix_length = F.length("lead_in")
    trimmed = (
        find_matches(texts, _DETECTION_RULES)
        .withColumn("lead_in", prefix)
        .withColumns(
            {
                "value": substr("value", prefix_length + 1),
                "start": col("start") + prefix_length,
                "before": concat("before", "lead_in"),
            }
        )
    )
    precedence = array_position(lit(list(_DETECTION_RULES)), col("kind"))
    match_window = Window.partitionBy("doc", "path").orderBy(
        "start", desc("end"), precedence
    )
    prev_max_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return trimmed.withColumn("outer", col("end") > zeroifnull(prev_max_end)).where(
        "outer"
    )


def _tokenize_column(col_name: str) -> Column:
    """Tokenize a column into lowercase words, splitting names like ``apiKey`` and ``API_KEY``."""
    pattern = lit(r"\p{Lu}?\p{Ll}++|\p{Lu}++")
    words = regexp_extract_all(coalesce(col(col_name), lit("")), pattern, 0)
    return transform(words, lambda word: lower(word))


def _path_words() -> Column:
    return array_distinct(_tokenize_column("path"))


def _context_words() -> Column:
    before = F.slice(reverse(_tokenize_column("before")), 1, _NUM_CONTEXT_WORDS)
    return array_union(
        before, F.slice(_tokenize_column("after"), 1, _NUM_CONTEXT_WORDS)
    )


def _multi_hot_encode(vocabulary: list[str], words: Column) -> Column:
    vocabulary_array = nested_literal(vocabulary, "array<string>")
    indicators = let(
        words,
        lambda tokens: transform(
            vocabulary_array, lambda word: array_contains(tokens, word)
        ),
    )
    return indicators.cast("array<double>")


def _select_discriminative_words(sample: DataFrame, words: Column) -> list[str]:
    """Return the words whose secret rate deviates most from the base rate, weighted by frequency."""
    label = col("is_secret").cast("double")
    base_rate = sample.agg(avg(label)).first()[0]
    score = (count("*") * (avg(label) - base_rate) ** 2).alias("evidence")
    word_scores = sample.withColumn("word", explode(words)).groupBy("word").agg(score)
    top_words = word_scores.orderBy(desc("evidence"), "word").limit(_VOCABULARY_SIZE)
    return [row.word for row in top_words.collect()]
