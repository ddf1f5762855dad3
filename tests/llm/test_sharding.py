import zlib
from collections import Counter, defaultdict
from itertools import combinations

from shoplake.llm import queries
from shoplake.llm.sharding import assign_shards, compute_move_quotas
from shoplake.session import create_literal_df
from tests.llm.corpus import documents, read_sample_table, with_clashing_columns


def create_edges_df(spark, edges):
    return create_literal_df(spark, edges, "source long, target long")


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_balances_shards_and_colocates_duplicate_texts_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(data_dir, "documents")
    }
    rows = queries.document_shards(spark, data_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (i, len(b) + 16, zlib.crc32(b)) for i, b in encoded.items()
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(
        len(shards_by_text[text]) == 1
        for text, copies in Counter(texts.values()).items()
        if text and copies <= 10
    )


def test_colocates_communities_despite_high_degree_hub(spark):
    clique_edges = [
        edge
        for start in range(100, 220, 6)
        for edge in combinations(range(start, start + 6), 2)
    ]
    star_edges = [(0, leaf) for leaf in range(1, 100)]
    rows = assign_shards(
        documents(spark, [""] * 300),
        create_edges_df(spark, clique_edges + star_edges),
        6,
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 6)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    assert (
        sum(
            shard_by_id[source] != shard_by_id[target]
            for source, target in clique_edges
        )
        <= len(clique_edges) / 5
    )
    assert sum(shard_by_id[leaf] == shard_by_id[0] for _, leaf in star_edges) >= 20


def test_preserves_all_rows_with_null_or_duplicate_ids_and_invalid_edges(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [None, "a", "a", "b", "c", "d", ""], [1, 2, 2, None, None, 3, 4]
        )
    )
    edges_df = create_edges_df(
        spark, [(1, 3), (3, 1), (1, 3), (2, 2), (None, 4), (2, 99)]
    )
    sharded_df = assign_shards(docs_df, edges_df, 3)
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    assert set(sharded_df.columns) == set(docs_df.columns) and {
        row["row"] for row in rows
    } == {"row"}
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in docs_df.collect()
    )
    assert len({row.shard for row in rows if row.doc_id in (1, 3)}) == 1
    assert assign_shards(docs_df.limit(0), edges_df, 3).isEmpty()


def test_move_quotas_limit_full_shards_to_swaps_and_share_spare_capacity():
    assert compute_move_quotas({(0, 1): 5, (1, 0): 2, (2, 1): 4}, room=[0, 0, 0]) == {
        (0, 1): 2,
        (1, 0): 2,
    }
    assert compute_move_quotas({(0, 1): 5, (1, 0): 2, (2, 1): 4}, room=[0, 4, 0]) == {
        (0, 1): 4,
        (1, 0): 2,
        (2, 1): 2,
    }
