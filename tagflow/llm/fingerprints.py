"""Document Merkle trees: compare roots to test equality, and diff subtrees to locate edits.

The root hashes the section hashes, a section its paragraph hashes, and a paragraph its sentence
hashes (Merkle, CRYPTO 1987). A paragraph is a line plus any trailing blank lines. A section ends
at a blank line or, so that texts without blank lines are still split, at a paragraph whose hash
starts with 0 or 1. Both rules depend only on that paragraph, so edits never move other boundaries.

Every character belongs to one leaf, so two roots are equal if and only if the texts are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tagflow.llm.documents import document_text
from tagflow.llm.expressions import let, array_sum

_PARAGRAPH_PATTERN = r"[^\n]*+\n(?:\s*\n)?|[^\n]++"
_SENTENCE_PATTERN = r"[^.!?。]*+[.!?。]++\s*+|[^.!?。]++"


def build_merkle_tree(text: Column) -> Column:
    """Build a text's tree as ``struct<root, sections<hash, paragraphs<hash, chars, sentences>>>``.

    The root is a hex SHA-256 digest. Lower nodes also use SHA-256 but are stored as 64-bit hashes.
    Null is treated as empty text, whose tree has a root and no sections.
    """
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    sections = let(transform(paragraphs, _build_paragraph_node), _build_section_nodes)
    return let(
        sections,
        lambda nodes: struct(
            _hash_node("document", nodes["digest"]).alias("root"),
            nodes["stored"].alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle ``tree`` and its root as ``fingerprint``, without a shuffle.

    Nulls, long texts, duplicate rows, extra columns and empty tables follow the rules of
    :mod:`tagflow.llm`.
    """
    with_tree = docs.withColumn("tree", build_merkle_tree(document_text()))
    return with_tree.withColumn("fingerprint", col("tree.root"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' leaves and roots. Only equal texts score 1."""

    def hash_set(merkle_tree: Column) -> Column:
        leaves = flatten(flatten(merkle_tree["sections"]["paragraphs"])["sentences"])
        return array_distinct(array_append(leaves, xxhash64(merkle_tree["root"])))

    def dice(left: Column, right: Column) -> Column:
        return 2.0 * size(array_intersect(left, right)) / (size(left) + size(right))

    return let(
        hash_set(tree),
        lambda left: let(hash_set(other), lambda right: dice(left, right)),
    )


def locate_edits(
    versions: DataFrame, old: str = "old_tree", new: str = "new_tree"
) -> DataFrame:
    """Return the paragraphs that differ between two trees, given a ``doc_id`` and both trees.

    Pairs with equal roots are skipped, and only unmatched or moved sections are expanded.
    Each result row has the ``doc_id``, the ``version`` (``old`` or ``new``), the ``change``
    (``removed``, ``added`` or ``moved``), the ``section_no``, and the paragraph's ``start`` and
    ``end`` in code points of that version. Rows are deduplicated, and a null tree counts as empty.
    """
    roots = [col(old)["root"].alias("old_root"), col(new)["root"].alias("new_root")]
    trees = create_map(lit("old"), col(old), lit("new"), col(new))
    pairs = versions.select(
        struct("doc_id", *roots).alias("pair"), trees.alias("trees")
    )
    sections = (
        pairs.where(~col("pair.old_root").eqNullSafe(col("pair.new_root")))
        .dropDuplicates(["pair"])
        .select("pair", explode("trees").alias("version", "tree"))
        .select(
            "pair", "version", posexplode("tree.sections").alias("section_no", "node")
        )
        .repartition("pair")
    )
    version_window = Window.partitionBy("pair", "version")
    chars = array_sum(col("node.paragraphs.chars"))
    with_offsets = sections.withColumn(
        "start", F.sum(chars).over(version_window.orderBy("section_no")) - chars
    )

    paragraphs = _find_unmatched_or_moved_nodes(with_offsets).select(
        "pair",
        "version",
        "section_no",
        "start",
        posexplode("node.paragraphs").alias("paragraph_no", "node"),
    )
    section_window = Window.partitionBy("pair", "version", "section_no").orderBy(
        "paragraph_no"
    )
    chars = col("node.chars")
    with_offsets = paragraphs.withColumn(
        "start", col("start") + F.sum(chars).over(section_window) - chars
    )
    change = when(col("matched"), "moved").when(col("version") == "old", "removed")
    return _find_unmatched_or_moved_nodes(with_offsets).select(
        "pair.doc_id",
        "version",
        change.otherwise("added").alias("change"),
        "section_no",
        "start",
        (col("start") + chars).alias("end"),
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Run :func:`locate_edits` on two snapshots of ``doc_id`` and ``tree``; no text is needed.

    A document in only one snapshot is reported as entirely removed or added. If an id has several
    trees, the one with the greatest root is used. Null ids are matched like any other id.
    """
    tree, root = col("tree"), col("tree.root")
    combined = old.select("doc_id", tree, root.alias("old_root")).unionByName(
        new.select("doc_id", tree, root.alias("new_root")), allowMissingColumns=True
    )
    trees = (
        max_by(tree, f"{side}_root").alias(f"{side}_tree") for side in ("old", "new")
    )
    return locate_edits(combined.groupBy("doc_id").agg(*trees))


def _find_unmatched_or_moved_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that are missing from the other version, or ``matched`` there but reordered.

    The n-th occurrence of a hash matches its n-th occurrence in the other version.
    """
    copy_no = row_number().over(
        Window.partitionBy("pair", "version", "hash").orderBy("start")
    )
    match_window = Window.partitionBy("pair", "hash", "copy_no")
    rank_window = Window.partitionBy("pair", "version", "matched").orderBy("start")
    return (
        nodes.withColumn("hash", col("node.hash"))
        .withColumn("copy_no", copy_no)
        .withColumn("matched", count("*").over(match_window) == 2)
        .withColumn("rank", row_number().over(rank_window))
        .withColumn(
            "in_order",
            F.min("rank").over(match_window) == F.max("rank").over(match_window),
        )
        .where(~(col("matched") & col("in_order")))
    )


def _hash_node(level: str, parts: Column) -> Column:
    """Hash ``parts`` prefixed with ``level``, so that no text can collide with an inner node."""
    return sha2(concat_ws(":", lit(level), parts), 256)


def _build_paragraph_node(text: Column) -> Column:
    def build_node(leaves: Column, digest: Column) -> Column:
        stored = struct(
            xxhash64(digest).alias("hash"),
            length(text).alias("chars"),
            transform(leaves, lambda leaf: xxhash64(leaf)).alias("sentences"),
        )
        blank_line_follows = substring_index(text, "\n", 2) != text
        ends_section = blank_line_follows | (digest < "2")
        return struct(
            digest.alias("digest"), stored.alias("stored"), ends_section.alias("closes")
        )

    sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    return let(
        transform(sentences, lambda sentence: _hash_node("sentence", sentence)),
        lambda leaves: let(
            _hash_node("paragraph", leaves), lambda digest: build_node(leaves, digest)
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        return when(paragraph["closes"] | (index == size(paragraphs) - 1), index + 1)

    def slice_paragraphs(ends: Column, index: Column) -> Column:
        indices = sequence(coalesce(get(ends, index - 1), lit(0)), ends[index] - 1)
        return transform(indices, lambda i: paragraphs[i])

    def build_node(children: Column, digest: Column) -> Column:
        stored = struct(
            xxhash64(digest).alias("hash"), children["stored"].alias("paragraphs")
        )
        return struct(digest.alias("digest"), stored.alias("stored"))

    def build_section(children: Column) -> Column:
        return let(
            _hash_node("section", children["digest"]),
            lambda digest: build_node(children, digest),
        )

    return let(
        array_compact(transform(paragraphs, get_section_end)),
        lambda ends: transform(
            ends, lambda _, index: let(slice_paragraphs(ends, index), build_section)
        ),
    )
