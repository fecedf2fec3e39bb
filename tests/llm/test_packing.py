import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagflow.llm.packing import assemble_sequences, pack_documents
from tagflow.llm.tokens import BroadcastTokenizer
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import create_documents_df, generate_sentence

FRAGMENTS = [*" \n\t.,'sé×7  \x1c\x85", "  ", "the", "ÿØ", "'ll", "!?", "<|endoftext|>"]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_broadcast_tokenizer_matches_reference_tokenizer(spark, name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    broadcast_tokenizer = BroadcastTokenizer(spark, get_tokenizer_path(name))

    @settings(max_examples=400)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30)
    )
    def assert_token_ids_match(fragments):
        texts = ["".join(fragments), "", " ".join(fragments), *fragments]
        expected = [
            pack_token_ids(
                reference_tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]
        assert (
            broadcast_tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
            == expected
        )

    assert_token_ids_match()


def test_chunks_and_sequences_match_concatenated_token_stream(spark):
    rng, seq_len = random.Random(0), 48
    rows = [
        (doc_id, generate_sentence(rng, rng.randint(1, 60))) for doc_id in range(40)
    ]
    rows += [
        (40, None),
        (41, ""),
        (42, "twice"),
        (42, "twice"),
        (43, generate_sentence(rng, 20_000)),
    ]
    rows.append((None, "no id"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_stream = []
    expected = []
    for doc_id, text in rows:
        ids, start = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        while chunk := ids[start : start + seq_len - len(token_stream) % seq_len]:
            position = divmod(len(token_stream), seq_len)
            expected.append(
                (doc_id, start, len(chunk), pack_token_ids(chunk), len(ids), *position)
            )
            token_stream += chunk
            start += len(chunk)

    chunks_df = pack_documents(
        create_documents_df(spark, rows[::-1]), get_tokenizer_path(), 0, seq_len
    )
    assert_rows_equal(chunks_df, expected)
    sequences = sorted(collect_rows(assemble_sequences(chunks_df, 9, seq_len)))
    assert b"".join(
        ids[: 4 * n_tokens] for _, ids, n_tokens, _ in sequences
    ) == pack_token_ids(token_stream)
    assert sum(len(boundaries) for *_, boundaries in sequences) == len(expected)


@pytest.mark.parametrize(("count", "ids"), [(3, [5, 5, 5, 9, 9, 9]), (4, [5, 5, 5, 5])])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, ids):
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, "")] * count), get_tokenizer_path(), 5, 6
    )
    assert_rows_equal(
        assemble_sequences(chunks_df, 9, 6).select("ids", "n_tokens"),
        [(pack_token_ids(ids), count)],
    )
