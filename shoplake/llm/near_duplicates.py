"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Compute a signature for each document, and deduplicate documents with identical shingle sets.
2. Build a posting list for each (coordinate, value) pair. Two documents that collide in at least T of K lists
   must share one of the K - T + 1 shortest lists of each, its *prefix*, so the longer lists are skipped.
3. Group prefix lists with the same leader document into a *neighbourhood*, and split it into blocks of bounded
   size. A task merges a block's lists, counts collisions, and verifies pairs that reach T against the full sets.
4. Each task emits only the edges needed to connect its matching documents, and joins over those edges compute
   the connected components.

In a large neighbourhood, members connected to the leader need only one pass. Only the unmatched members are compared
with the remaining blocks, so a dense cluster takes linear time at any size, and a sparse one loses no matches.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.minhash import MinHash, find_block_components
from shoplake.llm.tasks import (
    broadcast_if_small,
    map_texts,
    text_or_empty,
    unique_column_name,
)
from shoplake.operators.identity import connected_components
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import materialize

BLOCK_SHINGLES = 1_000_000

# Overhead added to each document's shingle count when sizing blocks, so documents per block are bounded too.
_DOCUMENT_WEIGHT = 400
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>"
)
_LINK_SCHEMA = "leader long, row long, high long, low long, led boolean"


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    num_hashes: int = 96,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the group) and ``kept`` for each row.

    A document's shingles are its distinct runs of ``shingle_size`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is one shingle. Documents match if the Jaccard similarity of their shingle sets is at
    least ``similarity``. There are no false positives, and the false negative rate at the threshold is below 1e-6.

    A null or blank text has no shingles and no matches. A row with a null id has no matches, a null component, and
    is kept. Rows that share an id are treated as one document with all of their matches. Texts are never truncated,
    empty input gives empty output, and other columns are ignored.
    """
    sketches, roots = _find_components(
        docs,
        MinHash(similarity, shingle_size, num_hashes),
        doc_id,
        text,
        block_shingles,
    )
    component = F.coalesce("low", "doc_id")
    return sketches.join(
        roots.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Groups are defined as in ``find_near_duplicate_groups``. Rows with the same id and text are deduplicated.
    """
    sketches, roots = _find_components(
        docs, MinHash(similarity, shingle_size), doc_id, text, BLOCK_SHINGLES
    )
    join_key = unique_column_name(docs, "listed")
    join_condition = F.col(doc_id) == F.col(join_key)
    canonical_docs = docs.join(
        broadcast_if_small(roots.select(F.col("high").alias(join_key))),
        join_condition,
        "left_anti",
    )
    duplicate_ids = (
        sketches.groupBy(F.col("doc_id").alias(join_key))
        .count()
        .filter("count > 1")
        .select(join_key)
        .dropna()
    )
    duplicate_ids = materialize(duplicate_ids)
    if duplicate_ids.isEmpty():
        return canonical_docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = canonical_docs.join(
        duplicate_ids, join_condition, "left_semi"
    ).dropDuplicates([doc_id, text])
    return canonical_docs.join(duplicate_ids, join_condition, "left_anti").unionByName(
        deduplicated
    )


def _find_components(
    docs: DataFrame, minhash: MinHash, doc_id: str, text: str, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and a mapping from each non-root id (``high``) to its group's minimum id (``low``)."""
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            **minhash.sketch(batch["text"]),
        }

    sketches = materialize(
        map_texts(texts, sketch_batch, _SKETCH_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = materialize(_link_exact_duplicates(valid_sketches))
    unique_sketches = valid_sketches.join(
        broadcast_if_small(exact_duplicates.select("row")), "row", "left_anti"
    )
    candidates = materialize(
        _assign_neighbourhoods(
            _build_prefixes(unique_sketches, minhash.min_matches), sketches
        )
    )
    edges = _link_similar_members(
        _join_texts(candidates, texts), minhash, block_shingles
    )
    return sketches, connected_components(
        edges.union(exact_duplicates.select("high", "low")).filter("high > low")
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return an edge from each ``row`` with a duplicate shingle set to the minimum id with that set."""
    digests = sketches.select("digest", "doc_id", "row")
    groups = digests.groupBy("digest").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(digests, groups.filter("rows > 1"), "digest").filter(
        "row != first.row"
    )
    return duplicates.selectExpr("row", "doc_id AS high", "first.doc_id AS low")


def _build_prefixes(sketches: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``prefix`` of each row with at least ``min_matches`` collisions, excluding singleton posting lists."""
    postings = sketches.select("row", F.explode("signature").alias("token"))
    shared_tokens = materialize(
        postings.groupBy("token").agg(F.count("*").alias("length")).filter("length > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("length", "token")))["token"]
    return materialize(
        postings.join(shared_tokens, "token")
        .groupBy("row")
        .agg(sorted_tokens.alias("tokens"))
        .filter(F.size("tokens") >= min_matches)
        .select(
            "row",
            F.slice("tokens", 1, F.size("tokens") - min_matches + 1).alias("prefix"),
        )
    )


def _assign_neighbourhoods(prefixes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Find the ``leaders`` of each row's posting lists, choosing the longest-prefix member as most representative."""
    postings = prefixes.select(
        "row", F.size("prefix").alias("reach"), F.explode("prefix").alias("token")
    )
    leader = F.max(F.struct("reach", "row"))["row"]
    token_leaders = postings.groupBy("token").agg(
        leader.alias("leader"), F.count("*").alias("n")
    )
    row_leaders = (
        lookup_join(postings, token_leaders.filter("n > 1"), "token")
        .groupBy("row")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    metadata = sketches.select(
        "row",
        "doc_id",
        "text_hash",
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    return (
        row_leaders.filter(F.size("leaders") > 0)
        .join(prefixes, "row")
        .join(metadata, "row")
    )


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts, returning one row per member of each neighbourhood."""
    join_keys = ["doc_id", "text_hash"]
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(join_keys)
    joined = materialize(candidates.join(candidate_texts, join_keys))
    return joined.select(
        F.explode("leaders").alias("leader"),
        "row",
        "doc_id",
        "weight",
        "prefix",
        "text",
    )


def _link_similar_members(
    members: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return edges that connect all similar members within each neighbourhood."""

    def find_edges(df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy("leader", *group_cols).applyInArrow(
            lambda block: find_block_components(block, minhash), _LINK_SCHEMA
        )

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("leader").agg(
            F.ceil(F.sum("weight") / block_shingles).alias(output_col)
        )

    with_block_counts = lookup_join(members, count_blocks(members, "blocks"), "leader")
    assigned_blocks = F.when(
        F.col("row") == F.col("leader"), _index_sequence("blocks")
    ).otherwise(_one_of("blocks"))
    intra_block = with_block_counts.select(
        "*", F.explode(assigned_blocks).alias("block"), F.lit(True).alias("probes")
    )
    intra_block = materialize(find_edges(intra_block, "block"))

    large_neighbourhoods = count_blocks(members, "blocks").filter("blocks > 1")
    if large_neighbourhoods.isEmpty():
        return intra_block.select("high", "low")
    multi_block_members = with_block_counts.filter("blocks > 1")
    unmatched = materialize(
        multi_block_members.join(
            intra_block.filter("led"), ["leader", "row"], "left_anti"
        )
    )
    pass_counts = materialize(count_blocks(unmatched, "passes"))

    def assign_tiles(
        df: DataFrame, block_ids: Column, pass_ids: Column, probes: bool
    ) -> DataFrame:
        with_blocks = df.join(pass_counts, "leader").withColumn(
            "block", F.explode(block_ids)
        )
        return with_blocks.withColumn("turn", F.explode(pass_ids)).withColumn(
            "probes", F.lit(probes)
        )

    probe_side = assign_tiles(
        unmatched, _index_sequence("blocks"), _one_of("passes"), probes=True
    )
    build_side = assign_tiles(
        multi_block_members, _one_of("blocks"), _index_sequence("passes"), probes=False
    )
    return intra_block.union(
        find_edges(probe_side.unionByName(build_side), "block", "turn")
    ).select("high", "low")


def _one_of(count: str) -> Column:
    return F.array(F.pmod(F.xxhash64("row"), F.col(count)))


def _index_sequence(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
