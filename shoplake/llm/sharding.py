"""Balanced sharding that co-locates linked documents, using only DataFrame functions.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first assigned
round-robin. In each round they propose a move to the shard that holds most of their neighbours, and quotas
keep every shard within its capacity. Unlinked documents fill the remaining slots.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplake.operators.joins import lookup_join
from shoplake.session import create_literal_df
from shoplake.sources.scratch import materialize, materialized

# Capped because computing quotas takes one count per pair of shards.
MAX_SHARDS = 1024

_MIN_SALT_BUCKETS = 256
_ROWS_PER_SALT_BUCKET = 1_000_000


def build_group_links(docs: DataFrame, group: str, doc_id: str = "doc_id") -> DataFrame:
    """Link each document to the minimum id in its group: at most one link per document, whatever the group size."""
    members = docs.select(
        F.col(doc_id).alias("source"), F.col(group).alias("group")
    ).dropna()
    min_ids = members.groupBy("group").agg(F.min("source").alias("target"))
    return (
        lookup_join(members, min_ids, "group")
        .filter("source != target")
        .select("source", "target")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    doc_id: str = "doc_id",
    max_rounds: int = 8,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, consecutive from 0. Shard sizes differ by at most one.

    ``links`` holds undirected edges in ``source`` and ``target``; duplicates, self-loops and links to null or
    unknown ids are ignored. Rows with a null id, and all but one of the rows that share an id, are treated as
    unlinked. Empty input gives empty output, and existing ``shard`` or ``slot`` columns are overwritten. The
    input is materialized once, so pass only the required columns.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    indexed_docs = materialize(
        docs.drop("shard", "slot").select(
            F.col(doc_id).alias("node"),
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("doc"),
        )
    )
    num_rows = indexed_docs.count()
    salt_buckets = max(_MIN_SALT_BUCKETS, num_rows // _ROWS_PER_SALT_BUCKET)
    symmetric_links = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    edges = materialize(symmetric_links.filter("node != other").distinct())

    assignments = materialize(
        _assign_initial_shards(indexed_docs, edges, num_shards, salt_buckets)
    )
    capacity = _balanced_shard_sizes(num_rows, num_shards)
    room = [
        limit - load
        for limit, load in zip(
            capacity, _balanced_shard_sizes(assignments.count(), num_shards)
        )
    ]
    for _ in range(max_rounds):
        with materialized(
            _propose_moves(edges, assignments)
        ) as proposals, materialized(
            _drop_conflicting_moves(edges, proposals)
        ) as moves:
            demand = {
                (shard, target): n
                for shard, target, n in moves.groupBy("shard", "target")
                .count()
                .collect()
            }
            quotas = compute_move_quotas(demand, room)
            if not quotas:
                break
            assignments = materialize(
                _apply_moves(assignments, moves, quotas, salt_buckets)
            )
        for (shard, target), num_moved in quotas.items():
            room[shard] += num_moved
            room[target] -= num_moved

    linked = _with_salted_row_number(assignments, ["shard"], salt_buckets).select(
        "row", "shard", F.col("number").alias("slot")
    )
    unlinked = _fill_free_slots(
        indexed_docs.join(assignments, "row", "left_anti"), capacity, room, salt_buckets
    )
    return (
        indexed_docs.join(linked, "row")
        .select("doc", "shard", "slot")
        .union(unlinked)
        .select("doc.*", "shard", "slot")
    )


def compute_move_quotas(
    demand: Mapping[tuple[int, int], int], room: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the move quota per shard pair: one-for-one swaps plus a fair share of the target's free capacity."""
    swaps = {
        (shard, target): min(n, demand.get((target, shard), 0))
        for (shard, target), n in demand.items()
    }
    room = list(room)
    source_counts = Counter(target for _, target in demand)
    quotas = {}
    for unmet, (shard, target) in sorted(
        (demand[move] - swaps[move], move) for move in demand
    ):
        allocated = min(unmet, room[target] // source_counts[target])
        room[target] -= allocated
        source_counts[target] -= 1
        quotas[shard, target] = swaps[shard, target] + allocated
    return {move: quota for move, quota in quotas.items() if quota}


def _balanced_shard_sizes(num_rows: int, num_shards: int) -> list[int]:
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_initial_shards(
    indexed_docs: DataFrame, edges: DataFrame, num_shards: int, salt_buckets: int
) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = (
        indexed_docs.groupBy("node")
        .agg(F.min("row").alias("row"))
        .join(degrees, "node")
    )
    shard = (F.col("number") % num_shards).cast("int")
    return _with_salted_row_number(nodes, [], salt_buckets).select(
        "node", "row", "degree", shard.alias("shard")
    )


def _propose_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``."""
    neighbours = assignments.selectExpr(
        "node AS other", "shard AS target", "degree AS crowd"
    )
    votes = edges.join(neighbours, "other").groupBy("node", "target")
    votes = votes.agg(F.count("*").alias("votes"), F.max("crowd").alias("crowd"))
    best_target = F.max(
        F.struct("votes", F.xxhash64("node", "target"), "target", "crowd")
    )
    current_shard_votes = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0)
    )
    return (
        votes.join(assignments, "node")
        .groupBy("node", "row", "degree", "shard")
        .agg(best_target.alias("best"), current_shard_votes.alias("at_home"))
        .selectExpr(
            "node",
            "row",
            "degree",
            "shard",
            "best.target",
            "best.crowd",
            "best.votes - at_home AS gain",
        )
        .filter("gain > 0")
    )


def _drop_conflicting_moves(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Drop a move if a higher-degree neighbour proposes to leave its target shard, so pairs do not oscillate."""
    priority = F.struct(
        "degree", F.xxhash64("node").alias("luck"), F.col("node").alias("id")
    )
    outgoing = proposals.select(
        F.col("node").alias("other"),
        F.col("shard").alias("target"),
        priority.alias("theirs"),
    )
    conflicts = (
        edges.join(outgoing, "other")
        .groupBy("node", "target")
        .agg(F.max("theirs").alias("theirs"))
    )
    has_priority = F.col("theirs").isNull() | (F.col("theirs") < priority)
    return (
        proposals.join(conflicts, ["node", "target"], "left")
        .filter(has_priority)
        .drop("theirs")
    )


def _apply_moves(
    assignments: DataFrame,
    moves: DataFrame,
    quotas: Mapping[tuple[int, int], int],
    salt_buckets: int,
) -> DataFrame:
    """Apply moves up to each quota, highest gain first. Ties favour joining a small group, which may still fit."""
    limits = [(shard, target, quota) for (shard, target), quota in quotas.items()]
    limits = create_literal_df(
        assignments.sparkSession, limits, "shard int, target int, quota long"
    )
    ranked = _with_salted_row_number(
        moves.withColumn("loss", -F.col("gain")),
        ["shard", "target"],
        salt_buckets,
        order=["loss", "crowd"],
    )
    accepted = (
        ranked.join(F.broadcast(limits), ["shard", "target"])
        .filter("number < quota")
        .select("node", "target")
    )
    return (
        assignments.join(accepted, "node", "left")
        .withColumn("shard", F.coalesce("target", "shard"))
        .drop("target")
    )


def _fill_free_slots(
    unlinked: DataFrame, capacity: Sequence[int], room: Sequence[int], salt_buckets: int
) -> DataFrame:
    """Assign unlinked rows to the free slots at the end of each shard. There is exactly one free slot per row."""
    end_offsets = F.lit(list(accumulate(room))).cast("array<long>")
    shard = F.size(F.filter(end_offsets, lambda end: end <= F.col("number")))
    slot = F.lit(list(capacity))[F.col("shard")] - (
        end_offsets[F.col("shard")] - F.col("number")
    )
    return (
        _with_salted_row_number(unlinked, [], salt_buckets)
        .withColumn("shard", shard)
        .select("doc", "shard", slot.alias("slot"))
    )


def _with_salted_row_number(
    df: DataFrame, keys: Sequence[str], salt_buckets: int, order: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row ``number`` within each key. Keys are salted so that none has to fit in a single task."""
    row_hash = F.when(F.col("node").isNull(), F.xxhash64("row")).otherwise(
        F.xxhash64("node")
    )
    salted = df.withColumn("lane", F.pmod(row_hash, F.lit(salt_buckets)))
    bucket_keys = [*keys, *order, "lane"]
    running_count = F.sum("count").over(_ordered_window(keys, [*order, "lane"]))
    offsets = (
        salted.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - F.col("count")).alias("offset"))
    )
    row_number = (
        F.col("offset")
        + F.row_number().over(_ordered_window(bucket_keys, ["node", "row"]))
        - 1
    )
    return (
        salted.join(offsets, bucket_keys)
        .withColumn("number", row_number)
        .drop("lane", "offset")
    )


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)
