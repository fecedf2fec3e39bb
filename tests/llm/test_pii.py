"""All addresses, numbers and usernames in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tagflow.llm.pii import (
    BASE_PII_KINDS,
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
)
from tagflow.llm.spans import redact
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import assert_columns_preserved, create_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: int(span.split(":")[1]))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a@b.example",
        "_c@d.e",
        "@",
        ".",
        "-",
        " ",
        "+",
        "🙂é",
        "\n",
        "10.0.0.1",
        "1.2.3.256",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "0",
        "007",
        "x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 14))))
        for doc_id in range(400)
    ]
    rows += [
        rows[5],
        (None, "a@b.c_d@e.f"),
        (5, "::1.1.1.1"),
        (500, None),
        (501, "a@b.c " * 5000),
    ]
    assert {
        span.split(":")[0] for _, text in rows for span in find_reference_spans(text)
    } == set(BASE_PII_KINDS)
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]

    long_prefix = "a" * 200_000 + " " + "1" * 200_000 + "; " + "1-" * 100_000 + " "
    rows.append((502, f"{long_prefix}z@" + "y." * 50_000 + "x"))
    expected.append((502, [f"email:{len(long_prefix)}:{len(long_prefix) + 100_003}"]))

    pii_df = find_personal_data(
        create_documents_df(spark, rows), bootstrap=BootstrapConfig(max_iterations=1)
    )
    assert_columns_preserved(pii_df)
    base_spans_expr = "filter(pii_spans, s -> s.kind != 'identifier')"
    formatted_spans_expr = (
        f"transform({base_spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
    )
    assert_rows_equal(pii_df.selectExpr("doc_id", formatted_spans_expr), expected)


def test_bootstrap_iteratively_discovers_identifiers_from_seeds(spark):
    seed_texts = [f"Reach user{n}@mail.example" for n in range(12)]
    username_texts = [f"Reach fox_{n}1" for n in range(5)]
    new_context_texts = [f"Account fox_{n}1" for n in range(5)]
    stopword_context_texts = [f"the user{n}@mail.example" for n in range(12)]
    clean_texts = [
        "the " * 200,
        "the model-3000",
        "Version v2.10.4",
        "Reach out",
        "Account closed",
    ]
    unseen_texts = ["Account 🙂 KD-77120"]
    texts = (
        seed_texts
        + username_texts
        + new_context_texts
        + stopword_context_texts
        + unseen_texts
        + clean_texts
    )
    pii_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    expected = (
        ["Reach #"] * 17
        + ["Account #"] * 5
        + ["the #"] * 12
        + ["Account 🙂 #", *clean_texts]
    )
    assert_rows_equal(
        pii_df.select(redact(col("text"), col("pii_spans"), "#")), zip(expected)
    )


def test_finds_pattern_that_first_qualifies_in_seventh_iteration(spark):
    texts = [f"Reach user{n}@mail.example" for n in range(24)]
    texts += [
        f"{context} fox_{n}1" for context in ("Reach", "Account") for n in range(23)
    ]
    texts += [f"Account KD-771{n}" for n in range(12)]
    pii_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    expected = ["Reach #"] * 47 + ["Account #"] * 35
    assert_rows_equal(
        pii_df.select(redact(col("text"), col("pii_spans"), "#")), zip(expected)
    )


def test_warns_when_max_iterations_reached_before_convergence(spark):
    docs_df = create_documents_df(
        spark, [(n, f"Reach user{n}@mail.example") for n in range(4)]
    )
    with pytest.warns(RuntimeWarning, match="before its scores settled"):
        learn_patterns(docs_df, bootstrap=BootstrapConfig(max_iterations=1))


def test_learns_patterns_from_user_supplied_seeds(spark):
    docs_df = create_documents_df(
        spark, [(n, f"Patient number P-100{n}") for n in range(4)]
    )
    seeds_df = table(
        spark, "value string", [("P-1000",), ("P-1001",), ("P-1002",), (None,)]
    )
    assert sorted(
        collect_rows(
            learn_patterns(docs_df, seeds_df, BootstrapConfig(max_iterations=1))
        )
    ) == [
        ("number", "before", 0.6),
        ("patient number", "before", 0.6),
    ]
