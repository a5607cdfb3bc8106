"""Near-duplicate detection using a Chosen Path set similarity join.

1. Compute a MinHash signature for each text, and deduplicate identical shingle sets.
2. Route the documents down the trees of :mod:`waitline.llm.chosen_paths`, dropping singleton nodes.
3. Verify each member of a node against a similar pivot (a node's smallest id). This connects most
   of any near-duplicate group in linear time, regardless of its size.
4. A node whose members all share a component is resolved. Small unresolved nodes are compared
   exhaustively, across components only. Large ones are split further, and are compared block by
   block at the maximum depth.
5. Verify the MinHash candidates on their full shingle sets, and compute the connected components.

No step enumerates all pairs within a group, and no task holds more than two bounded blocks of one.

In the intermediate DataFrames, ``tokens`` is the MinHash signature, ``meeting`` identifies a
candidate group, ``is_guest`` distinguishes its probe side from its target side, and ``cell``
identifies a pair of one probe block and one target block.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from waitline.llm.chosen_paths import (
    NUM_PERMUTATIONS,
    ChosenPathLSH,
    label_components,
    compute_minhash_signature,
    unpack_signatures,
)
from waitline.llm.components import connected_components
from waitline.llm.tasks import bytes_or_empty, batch_by_size, map_groups, map_rows
from waitline.operators.partitioning import broadcast_if_small, join_skewed_summary
from waitline.sources.scratch import stage_to_parquet

# Target shingle count per verification block. The minimum weight caps a block at about 256 documents.
_BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = _BLOCK_SHINGLES // 256


def find_near_duplicate_groups(
    docs: DataFrame, lsh: ChosenPathLSH = ChosenPathLSH()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each input row.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. Every link is verified
    on the full shingle sets. A text that is null or has no words has an empty set and no links.
    Rows that share a ``doc_id`` count as one document, linked through any of their texts. Rows with
    a null id are excluded from matching: they have no component and are kept.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), bytes_or_empty("text").alias("text")
    )
    sketches = stage_to_parquet(_compute_sketches(texts, lsh))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = valid_sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original")
    )
    with_canonical = stage_to_parquet(
        join_skewed_summary(
            valid_sketches.distinct(), canonical_ids, "fingerprint"
        ).drop("fingerprint")
    )
    links = _find_duplicate_links(
        texts, with_canonical.filter("doc_id = original").drop("original"), lsh
    )
    components = connected_components(
        links.union(with_canonical.select("doc_id", "original"))
    )
    return (
        sketches.join(components, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, lsh: ChosenPathLSH = ChosenPathLSH()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as kept, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated to one.
    """
    flagged_ids = (
        find_near_duplicate_groups(docs, lsh)
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    flagged_ids = stage_to_parquet(flagged_ids)
    unique_id_docs = docs.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(flagged_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_id_docs.unionByName(
        repeated_id_docs.dropDuplicates(["doc_id", "text"])
    ).to(docs.schema)


def _compute_sketches(texts: DataFrame, lsh: ChosenPathLSH) -> DataFrame:
    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = lsh.shingles(text)
            signature = (
                compute_minhash_signature(shingles).tobytes() if len(shingles) else None
            )
            yield doc_id, len(shingles), signature, xxh3_128_digest(shingles)

    return map_rows(
        texts,
        sketch_rows,
        "doc_id bigint, n_shingles bigint, tokens binary, fingerprint binary",
    )


def _find_duplicate_links(
    texts: DataFrame, sketches: DataFrame, lsh: ChosenPathLSH
) -> DataFrame:
    """Return enough verified links between distinct shingle sets to connect all matches the trees can find."""
    roots = F.lit(lsh.roots().view(np.int64).tolist())
    nodes = stage_to_parquet(
        _descend_trees(
            sketches.select("doc_id", "tokens", roots.alias("nodes")),
            lsh,
            lsh.depths[0],
        )
    )
    pivots = (
        nodes.groupBy("node")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = stage_to_parquet(join_skewed_summary(nodes, pivots.drop("size"), "node"))
    candidate_texts = stage_to_parquet(
        texts.join(
            broadcast_if_small(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )

    pivot_components = connected_components(
        _verify_candidates(
            _build_pivot_candidates(members, sketches, lsh), candidate_texts, lsh
        )
    )
    joined = sketches.join(candidate_texts, "doc_id", "left_semi").join(
        pivot_components, "doc_id", "left"
    )
    labelled_sketches = stage_to_parquet(
        joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    leaves = _select_leaf_members(members.drop("pivot"), labelled_sketches, lsh)
    return pivot_components.union(
        _verify_candidates(
            _build_cross_group_candidates(leaves, labelled_sketches, lsh),
            candidate_texts,
            lsh,
        )
    )


def _descend_trees(
    start_nodes: DataFrame, lsh: ChosenPathLSH, levels: int
) -> DataFrame:
    """Expand rows of ``doc_id``, ``tokens`` and ``nodes`` to one row per document and ``node``, ``levels`` deeper."""

    def descend(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, lambda row: len(row[2]), 1 << 14):
            doc_ids, signatures, nodes = zip(*batch)
            row_indices = np.repeat(
                np.arange(len(batch)), [len(doc_nodes) for doc_nodes in nodes]
            )
            descendants, row_indices = lsh.descend(
                np.concatenate(nodes).view(np.uint64),
                row_indices,
                unpack_signatures(signatures),
                levels,
            )
            yield from zip(
                doc_ids,
                np.split(
                    descendants.view(np.int64), np.flatnonzero(np.diff(row_indices)) + 1
                ),
            )

    descendants_df = map_rows(
        start_nodes, descend, "doc_id bigint, nodes array<bigint>"
    )
    return descendants_df.select(F.explode("nodes").alias("node"), "doc_id")


def _build_pivot_candidates(
    members: DataFrame, sketches: DataFrame, lsh: ChosenPathLSH
) -> DataFrame:
    """Build one candidate group per pivot, with the members assigned to it as probes.

    Each member is assigned to up to two pivots: the most similar one, which is likely to pass
    verification, and the one with the smallest id that meets the similarity threshold, which
    connects the candidate groups of one large cluster.
    """

    @F.arrow_udf("bigint")
    def count_matching_hashes(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                unpack_signatures(left.to_pylist())
                == unpack_signatures(right.to_pylist())
            ).sum(axis=1)
        )

    scored_pairs = (
        members.filter("doc_id <> pivot")
        .select("doc_id", "pivot")
        .distinct()
        .join(sketches.selectExpr("doc_id AS pivot", "tokens AS pivot_tokens"), "pivot")
        .join(sketches, "doc_id")
        .withColumn("agreement", count_matching_hashes("tokens", "pivot_tokens"))
    )
    best_pivot = f"max_by(if(agreement >= {lsh.min_agreement}, pivot, NULL), struct(agreement, ~pivot))"
    first_pivot = f"min(if(100 * agreement >= {lsh.threshold_pct * NUM_PERMUTATIONS}, pivot, NULL))"
    assignments = scored_pairs.groupBy("doc_id", "n_shingles").agg(
        F.expr(f"array_compact(array({best_pivot}, {first_pivot})) AS pivots")
    )
    probes = stage_to_parquet(
        assignments.selectExpr(
            "explode(array_distinct(pivots)) AS meeting", "doc_id", "n_shingles"
        )
    )
    return _build_candidate_groups(
        sketches.selectExpr("doc_id AS meeting", "doc_id", "n_shingles"), probes
    )


def _select_leaf_members(
    members: DataFrame, labelled_sketches: DataFrame, lsh: ChosenPathLSH
) -> DataFrame:
    """Return the members of unresolved nodes that are small or at the maximum depth."""
    is_large = F.col("n_outsiders") > lsh.node_limit
    leaves = []
    unresolved = _select_unresolved_members(members, labelled_sketches)
    for depth, next_depth in pairwise(lsh.depths):
        if unresolved.filter(is_large).isEmpty():
            break
        leaves.append(unresolved.filter(~is_large))
        start_nodes = (
            unresolved.filter(is_large)
            .groupBy("doc_id")
            .agg(F.collect_set("node").alias("nodes"))
        )
        descendants = _descend_trees(
            start_nodes.join(labelled_sketches, "doc_id").select(
                "doc_id", "tokens", "nodes"
            ),
            lsh,
            next_depth - depth,
        )
        unresolved = _select_unresolved_members(
            stage_to_parquet(descendants), labelled_sketches
        )
    return reduce(DataFrame.union, leaves, unresolved).drop("n_outsiders")


def _select_unresolved_members(
    members: DataFrame, labelled_sketches: DataFrame
) -> DataFrame:
    """Return the members of nodes that span several components, flagging those ``outside`` the node's largest."""
    labelled_members = stage_to_parquet(
        members.join(
            labelled_sketches.select("doc_id", "component_id").distinct(), "doc_id"
        )
    )
    unresolved_nodes = (
        labelled_members.groupBy("node", "component_id")
        .count()
        .groupBy("node")
        .agg(
            F.expr("max_by(component_id, struct(count, ~component_id)) AS largest"),
            F.expr("sum(count) - max(count) AS n_outsiders"),
        )
        .filter("n_outsiders > 0")
    )
    unresolved = join_skewed_summary(labelled_members, unresolved_nodes, "node")
    return stage_to_parquet(
        unresolved.selectExpr(
            "node", "doc_id", "component_id <> largest AS outside", "n_outsiders"
        )
    )


def _build_cross_group_candidates(
    leaves: DataFrame, labelled_sketches: DataFrame, lsh: ChosenPathLSH
) -> DataFrame:
    """Build candidate groups by comparing the signatures of each leaf's ``outside`` members with all its members.

    Matching pairs are never emitted individually. An outside member that matches any member of the
    largest component becomes a probe for that component. Outside members that match each other form
    a cluster (``is_circle``) in which every document is both a probe and a target.
    """

    def compare_signatures(block_pairs: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        for block_pair in block_pairs:
            doc_ids, sizes, component_ids, is_probe, is_outside, signatures = zip(
                *sorted(block_pair)
            )
            set_sizes, component_ids, is_probe, is_outside = map(
                np.array, (sizes, component_ids, is_probe, is_outside)
            )
            signatures = unpack_signatures(signatures)
            adjacency = np.zeros((len(doc_ids), len(doc_ids)), bool)
            for probe in np.flatnonzero(is_probe):
                is_eligible = ~is_probe & (component_ids != component_ids[probe])
                adjacency[probe] = is_eligible & lsh.may_link(
                    signatures[probe], sizes[probe], signatures, set_sizes
                )
            for probe in np.flatnonzero(adjacency[:, ~is_outside].any(axis=1)):
                yield component_ids[is_outside.argmin()], False, doc_ids[probe], sizes[
                    probe
                ]
            if (adjacency := adjacency & is_outside).any():
                adjacency |= adjacency.T
                labels, matched_indices = label_components(adjacency), np.flatnonzero(
                    adjacency.any(axis=1)
                )
                yield from {
                    (doc_ids[labels[idx]], True, doc_ids[idx], sizes[idx])
                    for idx in matched_indices
                }

    sides_expr = "explode(array_distinct(array(false, outside))) AS is_guest"
    members = leaves.selectExpr("node AS meeting", "doc_id", "outside", sides_expr)
    block_rows = _assign_block_pairs(members, F.lit(1), lsh.node_limit).join(
        labelled_sketches, "doc_id"
    )
    block_rows = block_rows.select(
        "cell", "doc_id", "n_shingles", "component_id", "is_guest", "outside", "tokens"
    )
    matches = map_groups(
        block_rows,
        ["cell"],
        compare_signatures,
        "first bigint, is_circle boolean, doc_id bigint, n_shingles bigint",
    )
    matches = stage_to_parquet(
        matches.distinct().withColumn("meeting", F.xxhash64("first", "is_circle"))
    )
    candidate_cols = ["meeting", "doc_id", "n_shingles"]
    component_targets = labelled_sketches.withColumn(
        "meeting", F.xxhash64("component_id", F.lit(False))
    ).select(*candidate_cols)
    return _build_candidate_groups(
        component_targets.union(matches.filter("is_circle").select(*candidate_cols)),
        matches.select(*candidate_cols),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, lsh: ChosenPathLSH
) -> DataFrame:
    """Verify candidate groups on their full shingle sets. Each block pair emits at most one link per document."""

    def verify_block_pairs(block_pairs: Iterator[Iterator[tuple]]) -> Iterator[tuple]:
        for block_pair in block_pairs:
            doc_ids, block_texts = zip(*sorted(set(block_pair)))
            labels = lsh.linked_groups(
                [lsh.shingles(text) for text in block_texts]
            ).tolist()
            yield from (
                (doc_ids[idx], doc_ids[label])
                for idx, label in enumerate(labels)
                if idx != label
            )

    weight = F.expr(f"least(greatest(n_shingles, {_MIN_WEIGHT}), {_BLOCK_SHINGLES})")
    assignments = (
        _assign_block_pairs(candidates, weight, _BLOCK_SHINGLES)
        .select("cell", "doc_id")
        .distinct()
    )
    block_rows = texts.join(assignments.hint("shuffle_hash"), "doc_id").select(
        "cell", "doc_id", "text"
    )
    return map_groups(
        block_rows, ["cell"], verify_block_pairs, "doc_id bigint, other_id bigint"
    )


def _build_candidate_groups(targets: DataFrame, probes: DataFrame) -> DataFrame:
    """Union the probes with the targets of every candidate group that has at least one probe."""
    matched_targets = join_skewed_summary(
        targets, probes.select("meeting").distinct(), "meeting", "left_semi"
    )
    return stage_to_parquet(
        matched_targets.withColumn("is_guest", F.lit(False)).unionByName(
            probes.withColumn("is_guest", F.lit(True))
        )
    )


def _assign_block_pairs(
    candidates: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    """Hash each group's probes and targets into blocks, replicating rows so every probe-target pair shares a ``cell``."""
    block_counts = (
        F.ceil(F.sum(F.when(side, weight)) / block_weight).alias(name)
        for name, side in (
            ("n_guest_blocks", F.col("is_guest")),
            ("n_host_blocks", ~F.col("is_guest")),
        )
    )
    return (
        join_skewed_summary(
            candidates, candidates.groupBy("meeting").agg(*block_counts), "meeting"
        )
        .withColumn(
            "own",
            F.expr(
                "pmod(xxhash64(doc_id), if(is_guest, n_guest_blocks, n_host_blocks))"
            ),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, if(is_guest, n_host_blocks, n_guest_blocks) - 1))"
            ),
        )
        .withColumn(
            "cell",
            F.expr(
                "if(is_guest, xxhash64(meeting, own, other), xxhash64(meeting, other, own))"
            ),
        )
        .select("cell", *candidates.columns)
    )
