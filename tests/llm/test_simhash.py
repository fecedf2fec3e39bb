import random
import re
from itertools import combinations

import pytest
import xxhash

from tagflow.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_sentence,
)


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def test_fingerprints_and_components_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for _ in range(4):
        words = generate_sentence(rng, 500).split()
        for _ in range(12):
            words[rng.randrange(500)] = "edited"
            texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ONE two",
        "Ä b c",
        "ä b c",
        "a b\x0bc\x1fd",
    ]
    texts.append("very long " * 20_000)
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows.append(rows[0])

    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 2:
            merged = (components[left], components[right])
            components = {
                doc_id: min(merged) if root in merged else root
                for doc_id, root in components.items()
            }
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in components.items()
    )
    expected = [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id, _ in rows
    ]
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    ("limit", "max_bucket"), [(0, None), (1, 2), (2, 3), (3, None), (5, None)]
)
def test_finds_all_pairs_within_hamming_distance_even_in_oversized_buckets(
    spark, limit, max_bucket
):
    rng = random.Random(limit)
    flippable_bits = [0, 5, 20, 21, 31, 32, 42, 43, 50, 63]
    cluster_centers = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        to_signed_int64(
            rng.choice(cluster_centers)
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, num_flips))
        )
        for num_flips in [0, 1, 2, 3, 4] * 40
    }
    pairs_df = find_hamming_pairs(
        table(spark, "fingerprint long", zip(fingerprints)), limit, max_bucket
    )
    all_pairs = combinations(sorted(fingerprints), 2)
    assert_rows_equal(
        pairs_df, [pair for pair in all_pairs if hamming_distance(*pair) <= limit]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (
        generate_sentence(random.Random(seed), 80) for seed in range(3)
    )
    rows = [
        (None, first),
        (5, first.replace(" ", "\n")),
        (4, first),
        (4, first),
        (4, second),
    ]
    rows += [(None, third), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(4, first), (4, second), (None, third), (7, None)],
    )
