import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from tagflow.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_sentence,
)


def plain_root(text):
    def digest(*parts):
        return sha256(":".join(parts).encode()).hexdigest()

    section_hashes, pending_hashes = [], []
    for paragraph in re.findall(r"[^\n]*\n(?:\s*\n)?|[^\n]+", text or "", re.ASCII):
        sentences = re.findall(r"[^.!?。]*+[.!?。]+\s*|[^.!?。]+", paragraph, re.ASCII)
        assert "".join(sentences) == paragraph
        pending_hashes.append(
            digest(
                "paragraph", *(digest("sentence", sentence) for sentence in sentences)
            )
        )
        if paragraph.count("\n") > 1 or pending_hashes[-1][0] in "01":
            section_hashes.append(digest("section", *pending_hashes))
            pending_hashes = []
    return digest(
        "document",
        *section_hashes,
        *([digest("section", *pending_hashes)] if pending_hashes else []),
    )


def create_tree_pairs_df(spark, pairs):
    texts_df = table(spark, "doc_id long, old string, new string", pairs)
    tree_columns = {
        f"{name}_tree": build_merkle_tree(col(name)) for name in ("old", "new")
    }
    return texts_df.withColumns(tree_columns)


def test_fingerprints_match_reference_merkle_root_and_are_unique_per_text(spark):
    rng = random.Random(0)
    texts = {
        "".join(rng.choices("a. \n\r🙂!", k=rng.randint(0, 12))) for _ in range(300)
    }
    texts.add("\n".join(f"Line {number}. And more" for number in range(20_000)))
    rows = [*enumerate(texts), (None, None), (1, "a"), (1, "a")]
    result_df = fingerprint_documents(create_documents_df(spark, rows))
    assert_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "fingerprint"),
        [(doc_id, plain_root(t)) for doc_id, t in rows],
    )
    assert len(set(map(plain_root, texts))) == len(texts)
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0


def test_similarity_reflects_sentence_overlap(spark):
    text = "One. Two. Three. Four."
    variants = [text, "One. Two. Three. Five.", "One. Six. Seven. Eight.", "Other.", ""]
    pairs_df = create_tree_pairs_df(
        spark, [*((0, text, variant) for variant in variants), (0, None, "")]
    )
    similarity_df = pairs_df.select(tree_similarity(col("old_tree"), col("new_tree")))
    assert [value for (value,) in collect_rows(similarity_df)] == [1, 0.6, 0.2, 0, 0, 1]


def test_locates_added_removed_and_moved_paragraphs(spark):
    rng = random.Random(1)
    lines = [generate_sentence(rng, 12) + "\n" for _ in range(60)]
    old_text = "".join(lines)
    new_texts = {
        1: old_text,
        2: "".join([*lines[:30], "🙂 changed\n", *lines[31:]]),
        3: "".join(["In front\n", *lines[:50], *lines[51:]]),
        4: "".join([lines[1], lines[0], *lines[2:]]),
        None: old_text + lines[59],
    }
    pairs = [(doc_id, old_text, new_text) for doc_id, new_text in new_texts.items()] * 2
    edits = collect_rows(locate_edits(create_tree_pairs_df(spark, pairs)))
    edited_spans = [
        (
            doc_id,
            change,
            (old_text if version == "old" else new_texts[doc_id])[start:end],
        )
        for doc_id, version, change, _, start, end in edits
    ]
    assert sorted(edited_spans, key=str) == sorted(
        [
            (2, "removed", lines[30]),
            (2, "added", "🙂 changed\n"),
            (3, "added", "In front\n"),
            (3, "removed", lines[50]),
            *[(4, "moved", lines[0]), (4, "moved", lines[1])] * 2,
            (None, "added", lines[59]),
        ],
        key=str,
    )
