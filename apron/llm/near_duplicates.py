"""Near-duplicate document detection using bottom-k sketches.

1. Sketch each document with one hash function. Documents with equal shingle sets become one node.
2. Build an inverted index on each node's rarest sketch values (prefix filtering). Similar nodes are
   guaranteed to share several posting lists, while passages common to many documents drop out.
3. Assign nodes with overlapping postings to comparison batches of bounded size. Within each batch,
   filter pairs by the sketch of their union, then verify them by exact Jaccard similarity.

Posting lists are never expanded into all pairs. The first pass compares each node only with its
block of neighbours and the leaders (minimum nodes) of its lists, which connects a near-duplicate
group of any size at linear cost. On lists that still span several groups, the second pass compares
each node with every block that contains another group. No list is capped and no match is lost, but
nodes that are already connected are not compared again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType
from xxhash import xxh3_128_digest

from apron.llm.batches import to_list_array, lengths_to_offsets, iter_text_slices
from apron.llm.sketches import (
    SimilarityConfig,
    merge_verified_pairs,
    candidate_pair_mask,
    shingle_sets,
)
from apron.llm.staging import stage, staged, with_position
from apron.operators.graph import connected_components
from apron.operators.join_sides import hint_sort_merge, allow_skew_split
from apron.schemas import LONG, extend_schema

# The number of posting lists that similar nodes are guaranteed to share.
_LEAST_OVERLAP = 3
# The approximate shingle count and the maximum node count per block.
_BLOCK_SHINGLES, _BLOCK_NODES = 2**21, 256


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rule: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum key in the row's connected component, and ``kept`` is true if
    that is the row's own key. Texts are split on ASCII whitespace, with A-Z lowercased, and are
    never truncated. Null or blank texts match nothing. Duplicate rows get identical results. Null
    keys sort last. Other columns are ignored.
    """
    groups = _find_duplicate_groups(docs, key, text, rule)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept")
    return groups.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rule: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_near_duplicates`` group, keeping all columns.

    The row with the minimum key is kept. Ties on both key and text are broken arbitrarily.
    """
    canonical_keys = (
        _find_duplicate_groups(docs, key, text, rule)
        .filter("row_key = first.row_key")
        .select("row_key")
    )
    rows = docs.select(F.struct("*").alias("row"), _row_key(key, text))
    return _deduplicate_by_row_key(rows.join(canonical_keys, "row_key", "semi")).select(
        "row.*"
    )


def _row_key(key: str, text: str) -> Column:
    """Hash the key and text into a surrogate key that works even for null or duplicate keys."""
    return F.unhex(F.md5(F.concat_ws(":", F.xxhash64(key), text))).alias("row_key")


def _deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _find_duplicate_groups(
    docs: DataFrame, key: str, text: str, rule: SimilarityConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``n_shingles`` and canonical row (``first``)."""
    texts = docs.select(key, _row_key(key, text), text).toDF(
        "doc_id", "row_key", "text"
    )
    sketched = _with_shingle_sets(texts, rule, full=False)
    rows = stage(sketched.withColumn("node", F.monotonically_increasing_id()))
    member = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    nodes = stage(
        rows.groupBy("digest").agg(
            F.min("node").alias("node"), F.min(member).alias("member")
        )
    )
    with staged(
        _build_postings(rows.join(hint_sort_merge(nodes), "node", "semi"), rule)
    ) as postings:
        indexed_nodes = nodes.join(postings.select("node").distinct(), "node")
        candidates = texts.join(
            indexed_nodes.select("member.row_key", "node"), "row_key"
        )
        full_sets = _with_shingle_sets(
            _deduplicate_by_row_key(candidates).select("node", "text"), rule, full=True
        )
        with staged(full_sets) as sets:
            merges = _find_component_merges(postings, sets, rule)

    nodes = nodes.withColumn("group", F.col("node"))
    for group_mapping in merges:
        nodes = _apply_merges(nodes, group_mapping)
    canonical_by_group = nodes.groupBy("group").agg(F.min("member").alias("first"))
    canonical_by_digest = nodes.join(
        allow_skew_split(canonical_by_group), "group"
    ).select("digest", "first")
    return rows.join(canonical_by_digest, "digest").select(
        "doc_id", "row_key", "n_shingles", "first"
    )


def _with_shingle_sets(
    texts: DataFrame, rule: SimilarityConfig, full: bool
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``sketch`` and either ``shingles`` or a ``digest``."""
    set_col = "shingles" if full else "digest"

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            sets = list(shingle_sets(chunk["text"], rule.shingle_words))
            sizes = np.array([len(values) for values in sets])
            sketch_values = np.concatenate(
                [values[: rule.sketch_size] for values in sets]
            )
            encoded_sets = [
                values.tobytes() if full else xxh3_128_digest(values) for values in sets
            ]
            yield (
                chunk.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes))
                .append_column(
                    "sketch",
                    to_list_array(sketch_values, np.minimum(sizes, rule.sketch_size)),
                )
                .append_column(set_col, pa.array(encoded_sets))
            )

    new_fields = {"n_shingles": LONG, "sketch": ArrayType(LONG), set_col: BinaryType()}
    rows = texts.mapInArrow(
        shingle_batches, extend_schema(texts.drop("text").schema, **new_fields)
    )
    # Empty sets are equal but must not count as duplicates, so use the row key as their digest.
    return (
        rows
        if full
        else rows.withColumn(set_col, F.expr("IF(n_shingles > 0, digest, row_key)"))
    )


def _build_postings(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build the inverted index: ``value``, ``node``, ``n_shingles`` and ``least_overlap``.

    A pair that passes the filter shares at least ``min_shared`` sketch values. With values sorted
    rarest first, its first ``least_overlap`` shared values are therefore among the first
    ``size - min_shared + least_overlap`` values of either node.
    """
    sketch_values = nodes.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    # Nearly all values are unique, so only the small table of shared values is joined back.
    shared_values = (
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )

    n, k = F.col("n_shingles"), rule.sketch_size
    exact_min_shared = F.ceil(n * rule.percent / 100)
    min_shared = F.when(n * 100 <= k * rule.percent, exact_min_shared).otherwise(
        F.least(exact_min_shared, F.lit(rule.least_agreement))
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("value")
    )
    return (
        sketch_values.join(
            allow_skew_split(shared_values).hint("shuffle_hash"), "value"
        )
        .withColumn("least_overlap", F.least(min_shared, F.lit(_LEAST_OVERLAP)))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") > min_shared - F.col("least_overlap"))
        .select("value", "node", "n_shingles", "least_overlap")
    )


def _find_component_merges(
    postings: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> list[DataFrame]:
    """Return the merge mappings in order: nodes into groups, then groups into larger groups."""
    postings = postings.withColumn("group", F.col("node"))
    first_pass = _merge_linked_groups(
        _leader_comparisons(_unresolved_postings(postings)), sets, rule
    )
    with staged(_unresolved_postings(_apply_merges(postings, first_pass))) as remaining:
        if remaining.isEmpty():
            return [first_pass]
        return [
            first_pass,
            _merge_linked_groups(_cross_group_comparisons(remaining), sets, rule),
        ]


def _apply_merges(df: DataFrame, group_mapping: DataFrame) -> DataFrame:
    joined = df.join(group_mapping, "group", "left")
    return joined.withColumn("group", F.coalesce("merged", "group")).drop("merged")


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose list spans multiple groups, adding its minimum node as ``leader``."""
    list_stats = postings.groupBy("value").agg(
        F.min("node").alias("leader"),
        (F.min("group") < F.max("group")).alias("is_open"),
    )
    return postings.join(
        allow_skew_split(list_stats.filter("is_open").drop("is_open")), "value"
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Assign each node a ``block`` and an index in it (``seat``), ordered by ``home``, ``group``."""
    min_weight = _BLOCK_SHINGLES // _BLOCK_NODES
    weight = F.greatest("n_shingles", F.lit(min_weight))
    return with_position(nodes, "offset", ["home", "group", "node"], weight).selectExpr(
        "*",
        f"offset div {_BLOCK_SHINGLES} AS block",
        f"int(offset % {_BLOCK_SHINGLES} div {min_weight}) AS seat",
    )


def _leader_comparisons(postings: DataFrame) -> DataFrame:
    """Build one comparison batch per block: its nodes and their first and best-matching leaders."""
    node_cols = ["node", "group", "n_shingles", "least_overlap"]
    node_leaders = (
        postings.filter("node != leader")
        .groupBy(*node_cols, "leader")
        .count()
        .filter("count >= least_overlap")
        .groupBy(*node_cols)
        .agg(F.min("leader").alias("home"), F.max_by("leader", "count").alias("best"))
    )
    assignments = _assign_blocks(node_leaders).selectExpr(
        "block AS low",
        "block AS high",
        "block",
        "explode(array(node, home, best)) AS node",
    )
    return assignments.distinct().withColumn("group", F.col("node"))


def _cross_group_comparisons(postings: DataFrame) -> DataFrame:
    """Build one comparison batch per pair of blocks with different groups on shared posting lists.

    A list's largest group is compared only with blocks containing nodes outside that group. The
    cost is the number of those nodes times the list length, never quadratic in the largest group.
    Lists are matched block by block, using 64-bit masks (lanes) with one bit per node.
    """
    nodes = postings.groupBy("node", "group", "n_shingles").agg(
        F.min("leader").alias("home")
    )
    assignments = _assign_blocks(nodes).selectExpr(
        "node",
        "group",
        "block",
        "seat div 64 AS lane",
        "shiftleft(1L, seat % 64) AS bit",
    )
    group_sizes = postings.groupBy("value", "group").count()
    largest_groups = group_sizes.groupBy("value").agg(
        F.max(F.struct("count", "group"))["group"].alias("main")
    )
    block_postings = (
        postings.join(allow_skew_split(largest_groups), "value")
        .withColumn("is_outsider", F.col("group") != F.col("main"))
        .join(assignments.drop("group"), "node")
    )
    single_group = F.when(F.min("group") == F.max("group"), F.min("group"))
    lane_masks = block_postings.groupBy("value", "block", "lane", "is_outsider").agg(
        F.bit_or("bit").alias("bits"),
        single_group.alias("group"),
        F.min("least_overlap").alias("needed"),
    )
    target_blocks = block_postings.groupBy("value", F.col("block").alias("host")).agg(
        F.max("is_outsider").alias("has_outsiders"), single_group.alias("host_group")
    )
    join_flags = F.when(F.col("is_outsider"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    block_matches = (
        lane_masks.withColumn("has_outsiders", F.explode(join_flags))
        .join(target_blocks, ["value", "has_outsiders"])
        .filter("(group = host_group) IS NOT TRUE")
        .groupBy("block", "lane", "host")
        .agg(
            F.bit_or("bits").alias("bits"),
            (F.count("*") >= F.min("needed")).alias("overlaps"),
        )
    )
    return (
        assignments.join(block_matches.filter("overlaps"), ["block", "lane"])
        .filter("bit & bits != 0")
        .selectExpr(
            "least(block, host) AS low",
            "greatest(block, host) AS high",
            "block",
            "node",
            "group",
        )
    )


def _merge_linked_groups(
    comparisons: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Run the comparisons and map each linked ``group`` to its component's minimum (``merged``).

    A node's full shingle set is shuffled only to batches where it is in a pair that passes the
    sketch filter.
    """
    batch_keys = ["low", "high"]
    candidates = (
        comparisons.join(sets.drop("shingles"), "node")
        .groupBy(*batch_keys)
        .applyInArrow(
            lambda batch: _filter_candidates(batch, rule),
            "low long, high long, node long, group long, partners array<long>",
        )
    )
    edges = (
        candidates.join(sets.select("node", "shingles"), "node")
        .groupBy(*batch_keys)
        .applyInArrow(
            lambda batch: _verify_candidates(batch, rule), "src long, dst long"
        )
    )
    with staged(edges) as staged_edges:
        components = connected_components(staged_edges, [], steps=2)
        return stage(components.selectExpr("node AS group", "component AS merged"))


def _filter_candidates(batch: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Keep the nodes that are in a candidate pair; each pair is listed on only one of its nodes."""
    nodes, groups, blocks = (
        batch[name].to_numpy() for name in ("node", "group", "block")
    )
    eligible_pairs = np.triu(groups[:, None] != groups)
    if batch["low"][0] != batch["high"][0]:
        eligible_pairs &= blocks[:, None] != blocks
    sketches = batch["sketch"].combine_chunks()
    sizes = batch["n_shingles"].to_numpy()
    pair_mask = candidate_pair_mask(sketches, sizes, eligible_pairs, rule)
    adjacency = to_list_array(nodes[np.nonzero(pair_mask)[1]], pair_mask.sum(axis=1))
    candidates = batch.select(["low", "high", "node", "group"]).append_column(
        "partners", adjacency
    )
    return candidates.filter(pair_mask.any(axis=0) | pair_mask.any(axis=1))


def _verify_candidates(batch: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs on their full shingle sets and return edges between matched groups."""
    adjacency = batch["partners"].combine_chunks()
    row_indices = pc.index_in(
        adjacency.flatten(), batch["node"].combine_chunks()
    ).to_numpy()
    candidate_indices = np.split(
        row_indices, lengths_to_offsets(adjacency.value_lengths())[1:-1]
    )
    sets = [np.frombuffer(data.as_buffer(), np.int64) for data in batch["shingles"]]
    groups = batch["group"].to_numpy()
    merged = merge_verified_pairs(sets, groups, candidate_indices, rule.percent)
    return pa.table({"src": groups, "dst": merged}).filter(groups != merged)
