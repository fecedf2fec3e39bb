"""Families and lineage in a table of links, which has the columns ``parent`` and ``child``.

Links with a null end and links from an id to itself are ignored, and repeats count once. Both
algorithms shorten long chains geometrically instead of walking them, and links meet only in
aggregations and equi-joins, so an id with very many never has them gathered in one place.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from tagflow.operators.joins import broadcast_if_small
from tagflow.session import materialize

# Arrow's default batch size. Smaller partitions would only merge fewer nodes per iteration.
_LINKS_PER_BATCH = 10_000
_JUMP_GROWTH = 8


def connected_components(links: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``family_id`` (its component's minimum id) and ``family_size``."""
    labels = label_components(links)
    components = labels.groupBy("name").agg(
        F.min("id").alias("family_id"), count("*").alias("family_size")
    )
    return labels.join(broadcast_if_small(components), "name").drop("name")


def label_components(links: DataFrame) -> DataFrame:
    """Label each node ``id`` with a ``name``: the id of a representative node in its component.

    Each iteration ranks the nodes randomly, relabels each with the lowest-ranked node it is known
    to be connected to, and drops the resulting self-loops. Using direct neighbours alone already
    shrinks the graph by a constant factor per iteration (randomised contraction;
    Bögeholz, Brand and Todor, ICDE 2020). This implementation also finds the components within
    each batch of edges, which resolves most of them in one iteration when related ids sort close
    together.
    """
    id_type = links.schema["child"].dataType.simpleString()
    edges, label_maps = materialize(_clean_edges(links)), []
    while edge_count := edges.count():
        seed = lit(len(label_maps))
        ranks = {
            f"{endpoint}_rank": xxhash64(seed, endpoint) for endpoint in edges.columns
        }
        batches = edges.orderBy("child").coalesce(ceil(edge_count / _LINKS_PER_BATCH))
        local_labels = batches.withColumns(ranks).mapInArrow(
            _label_within_batches, f"id {id_type}, name {id_type}"
        )
        min_rank_label = min_by("name", xxhash64(seed, "name"))
        label_maps.append(
            materialize(local_labels.groupBy("id").agg(min_rank_label.alias("name")))
        )
        relabeled = _relabel(
            _relabel(edges, "parent", label_maps[-1]), "child", label_maps[-1]
        )
        canonical_edges = relabeled.select(
            least("parent", "child"), greatest("parent", "child")
        )
        edges = materialize(_clean_edges(canonical_edges.toDF("parent", "child")))

    labels = label_maps.pop() if label_maps else edges.toDF("id", "name")
    while label_maps:
        labels = materialize(_relabel(label_maps.pop(), "name", labels))
    return labels


def descendants(links: DataFrame) -> DataFrame:
    """Return one row per ``root`` and reachable ``id``, with the shortest distance as ``generation``.

    A root is a node with no parent. Single-parent chains are compressed first, so the search only
    visits merge nodes (nodes with multiple parents). Jumps between them double in length as long as
    their count stays within a limit, and each iteration writes only the paths that it improved.
    """
    compressed_edges = _compress_chains(materialize(_clean_edges(links)))
    jumps = materialize(
        _shortest_paths(compressed_edges.where(~col("single")), "top", "steps")
    )
    max_jumps = _JUMP_GROWTH * jumps.count()
    merge_nodes = jumps.select(col("id").alias("top"))
    roots = (
        compressed_edges.select("top").distinct().join(merge_nodes, "top", "left_anti")
    )
    initial_paths = roots.select("top", "top", lit(0).cast("long")).toDF(
        "root", "id", "generation"
    )
    frontier = known_paths = materialize(initial_paths)
    while not (
        improved_paths := materialize(
            _filter_shorter_paths(_step(frontier, jumps), known_paths)
        )
    ).isEmpty():
        known_paths = known_paths.unionByName(improved_paths)
        # Doubling skips no path: all with fewer merge nodes than a doubled jump are already known.
        if _count_two_hop_paths(jumps) <= max_jumps:
            doubled_jumps = _step(jumps.toDF("root", "id", "generation"), jumps).toDF(
                *jumps.columns
            )
            jumps = materialize(_shortest_paths(doubled_jumps, "top", "steps"))
            frontier = known_paths
        else:
            frontier = improved_paths
    reached = materialize(_shortest_paths(known_paths, "root", "generation"))
    reached_merge_nodes = reached.where(col("generation") > 0)
    return reached_merge_nodes.unionByName(
        _step(reached, compressed_edges.where("single"))
    )


def _shortest_paths(paths: DataFrame, start: str, length: str) -> DataFrame:
    return paths.groupBy(start, "id").agg(F.min(length).alias(length))


def _filter_shorter_paths(
    candidate_paths: DataFrame, known_paths: DataFrame
) -> DataFrame:
    """Keep candidates strictly shorter than any known path, so the search terminates on cycles."""
    all_paths = known_paths.withColumn("new", lit(False)).unionByName(
        candidate_paths.withColumn("new", lit(True))
    )
    shortest = all_paths.groupBy("root", "id").agg(
        F.min(struct("generation", "new")).alias("best")
    )
    return shortest.where("best.new").select("root", "id", "best.generation")


def _count_two_hop_paths(jumps: DataFrame) -> float:
    """Return the row count of an end-to-start self-join of ``jumps`` without running the join."""
    endpoints = jumps.select(posexplode(array("top", "id")).alias("arrives", "id"))
    in_degree = F.sum("arrives").cast("double")
    out_degree = F.sum(1 - col("arrives"))
    paths_per_node = endpoints.groupBy("id").agg(
        (in_degree * out_degree).alias("paths")
    )
    return paths_per_node.agg(F.sum("paths")).first()[0] or 0


def _clean_edges(links: DataFrame) -> DataFrame:
    return (
        links.select("parent", "child").where(col("parent") != col("child")).distinct()
    )


def _label_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node it is connected to within its batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays(
            [batch["parent"], batch["child"]]
        ).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate(
            [batch["parent_rank"], batch["child_rank"]]
        )
        rank_order = ranks.argsort()
        src, dst = np.split(rank_order.argsort()[endpoints.indices], 2)
        labels = np.arange(len(ranks))
        while (labels[src] != labels[dst]).any():
            lower, higher = np.sort([labels[src], labels[dst]], axis=0)
            np.minimum.at(labels, higher, lower)
            while (labels != labels[labels]).any():
                labels = labels[labels]
        ids = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"id": ids, "name": ids.take(labels)})


def _relabel(rows: DataFrame, name: str, label_map: DataFrame) -> DataFrame:
    """Map the values of column ``name`` to their new labels, leaving unmapped values unchanged."""
    lookup = label_map.select(col("id").alias("_old"), col("name").alias("_new"))
    joined = rows.join(lookup, col(name) == col("_old"), "left")
    return joined.withColumn(name, coalesce("_new", name)).drop("_old", "_new")


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge to its nearest root or merge node ancestor by pointer jumping.

    Returns ``id``, that ancestor as ``top``, the distance between them as ``steps``, and whether
    the node has a ``single`` parent. Edges that descend from a cycle of single-parent nodes have no
    such ancestor and are dropped.
    """
    single_parent_flags = materialize(
        edges.groupBy("child").agg((count("*") == 1).alias("single"))
    )
    paths = materialize(
        edges.join(single_parent_flags, "child").select(
            col("child").alias("id"),
            "single",
            col("parent").alias("top"),
            lit(1).cast("long").alias("steps"),
            lit(False).alias("done"),
        )
    )
    prev_pending_count = None
    pending_count = paths.count()
    while pending_count not in (0, prev_pending_count):
        ancestor_paths = paths.where("single").select(
            col("id").alias("top"), struct("top", "steps", "done").alias("above")
        )
        extended = (
            paths.where(~col("done"))
            .join(ancestor_paths, "top", "left")
            .select(
                "id",
                "single",
                coalesce("above.top", "top").alias("top"),
                (col("steps") + zeroifnull("above.steps")).alias("steps"),
                coalesce("above.done", lit(True)).alias("done"),
            )
        )
        paths = materialize(paths.where("done").unionByName(extended))
        prev_pending_count = pending_count
        pending_count = paths.where(~col("done")).count()
    return paths.where("done")


def _step(reached: DataFrame, compressed_edges: DataFrame) -> DataFrame:
    """Extend the paths in ``reached`` by one hop along ``compressed_edges``."""
    sources = reached.select("root", col("id").alias("top"), "generation")
    generation = col("generation") + col("steps")
    return compressed_edges.join(sources, "top").select(
        "root", "id", generation.alias("generation")
    )
