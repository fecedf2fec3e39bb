import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagflow.llm.line_dedup import dedup_lines, is_within_edit_distance
from tagflow.operators.joins import BROADCAST_LIMIT_KEY
from tagflow.session import settings
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_sentence,
)

RESULT_COLUMNS = ("doc_id", "text", "lines_removed")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_near_duplicate(line, other, max_edits):
    def is_within_distance(left, right, max_distance):
        return (
            abs(len(left) - len(right)) <= max_distance
            and edit_distance(left, right) <= max_distance
        )

    max_word_edits = min(max_edits, len(line.split()) // 10)
    if max_word_edits and is_within_distance(
        line.split(), other.split(), max_word_edits
    ):
        return True
    return is_within_distance(line, other, min(max_edits, len(line) // 11))


def brute_force_dedup(rows, max_edits):
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, other, max_edits) for other in seen
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def mutate_line(rng, line):
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_reference(left, right, bound):
    assert is_within_edit_distance(left, right, bound) == (
        edit_distance(left, right) <= bound
    )


@pytest.mark.parametrize(("bound", "broadcast_bytes"), [(0, 10**6), (1, 0), (2, 10**6)])
def test_character_level_dedup_matches_brute_force(spark, bound, broadcast_bytes):
    rng = random.Random(bound)
    base_lines = [
        "".join(rng.choices("abcé🙂", k=size)) for size in [*range(1, 25), 33, 40]
    ]
    rows = [
        (doc_id, "\n".join(mutate_line(rng, rng.choice(base_lines)) for _ in range(6)))
        for doc_id in rng.sample(range(-20, 200), 70)
    ]
    with settings(spark, {BROADCAST_LIMIT_KEY: str(broadcast_bytes)}):
        result_df = dedup_lines(create_documents_df(spark, rows), bound)
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows, bound))


@pytest.mark.parametrize("bound", [1, 2])
def test_word_level_dedup_matches_brute_force(spark, bound):
    rng = random.Random(bound)
    vocabulary = ["an", "ber", "co", "mé🙂"]
    base_word_lists = [
        rng.choices(vocabulary, k=size) for size in (1, 2, 8, 9, 10, 11, 18, 19, 20, 21)
    ]

    def generate_mutated_line():
        words = list(rng.choice(base_word_lists))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            replacement = rng.sample(vocabulary, rng.randint(0, 1))
            words[pos : pos + rng.randint(0, 1)] = replacement
        return rng.choice([" ", " ", "  ", "\t"]).join(words) + rng.choice(["", "\r"])

    rows = [
        (doc_id, "\n".join(generate_mutated_line() for _ in range(4)))
        for doc_id in range(50)
    ]
    result_df = dedup_lines(create_documents_df(spark, rows), bound)
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows, bound))


def test_removes_long_lines_within_one_word_edit(spark):
    rng = random.Random(0)
    prefix = generate_sentence(rng, 30)
    suffix = generate_sentence(rng, 48)
    infixes = [
        " yesterday ",
        " today ",
        " late yesterday ",
        " ",
        "yesterday ",
        " next week ",
    ]
    lines = [prefix + infix + suffix for infix in infixes]
    expected = [
        (0, lines[0], 0),
        *((doc_id, "", 1) for doc_id in range(1, 5)),
        (5, lines[5], 0),
    ]
    assert_rows_equal(
        dedup_lines(create_documents_df(spark, enumerate(lines))).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_removes_short_lines_only_on_exact_match(spark):
    first = "St.\nAnd.\nStep 1\nChapter 11\nGo left"
    second = "It.\nUnd.\nStep 2\nChapter 12\nGo up"
    result_df = dedup_lines(
        create_documents_df(spark, [(1, first), (2, second), (3, "Step 2\nStep 3")])
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        [(1, first, 0), (2, second, 0), (3, "Step 3", 1)],
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = "x" * 150_000
    rows = [
        (None, "first line\nonly here"),
        (1, "first line\n\n \nfirst line\nsecond line"),
        (1, "first line\n\n \nfirst line\nsecond line"),
        (2, None),
        (3, ""),
        (4, "second lime"),
        (5, "second time\nsceond line"),
        (6, long_line),
        (7, f"{long_line}y\nzz{long_line}"),
    ]
    result_df = dedup_lines(create_documents_df(spark, rows))
    assert_columns_preserved(result_df)
    expected = [
        (None, "only here", 1),
        (1, "first line\n\n \nsecond line", 1),
        (1, "first line\n\n \nsecond line", 1),
        (2, "", 0),
        (3, "", 0),
        (4, "", 1),
        (5, "sceond line", 1),
        (6, long_line, 0),
        (7, f"zz{long_line}", 1),
    ]
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)


def test_rejects_negative_edit_distance(spark):
    with pytest.raises(ValueError, match="negative"):
        dedup_lines(create_documents_df(spark, []), -1)
