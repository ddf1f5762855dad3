from itertools import combinations
from random import Random

import pytest

from shoplake.llm import queries, queries_sql
from shoplake.llm.minhash import MinHash
from shoplake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    collect_by_id,
    collect_corpus_sql_rows,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force_groups(texts, threshold_percent):
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in map(str.split, texts)
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[i] & shingle_sets[j]) >= threshold_percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return dict(enumerate(groups))


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def test_groups_match_all_pairs_sql_on_sample_data(spark, data_dir):
    expected = collect_corpus_sql_rows(queries_sql.NEAR_DUPLICATES, data_dir)
    assert_same_rows(
        collect_spark_rows(queries.near_duplicates(spark, data_dir)), expected
    )


def test_large_sparse_component_stays_connected_when_split_into_blocks(spark):
    rng, texts = Random(3), [generate_text(0, 200)]
    for _ in range(240):
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(1, 5)))
    rng.shuffle(texts)
    expected = brute_force_groups(texts, 85)
    assert 20 < len(set(expected.values())) < 200
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 0.85, block_shingles=12_000
    )
    assert collect_by_id(groups_df, "component_id") == expected


def test_grouping_applies_exact_threshold_and_handles_edge_cases(spark):
    words = generate_text(1, 104).split()
    other_words = generate_text(2, 104).split()
    rows = [
        (0, " ".join(words), 100, 0),
        (1, " ".join(words[:89]).upper(), 85, 0),
        (2, " ".join(other_words), 100, 2),
        (3, " ".join(other_words[:88]), 84, 3),
        (4, None, 0, 4),
        (5, " \t\n", 0, 5),
        (6, "", 0, 6),
        (7, "Few  words", 1, 7),
        (8, "few\nwords ", 1, 7),
        (8, "few\nwords ", 1, 7),
        (9, "few words more", 1, 9),
        (10, "É", 1, 10),
        (11, "é", 1, 11),
        (12, "la " * 200_000, 1, 12),
        (None, "few words", 1, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows]), "kept"
    )
    expected = [
        (doc_id, num_shingles, group, doc_id == group)
        for doc_id, _, num_shingles, group in rows
    ]
    assert sorted(
        map(tuple, find_near_duplicate_groups(docs_df, 0.85).collect()), key=str
    ) == sorted(expected, key=str)
    assert find_near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 200)
    texts = [text + " end", text, text, text, None, None, text, generate_text(5)]
    docs_df = with_clashing_columns(
        documents(spark, texts, [5, 2, 2, 9, 11, 12, None, 13])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        11,
        12,
        13,
        2,
        None,
    ]


def test_minhash_rejects_threshold_too_low_for_signature():
    assert MinHash(1.0).min_matches == 96
    with pytest.raises(ValueError):
        MinHash(0.05)
