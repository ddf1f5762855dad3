import pytest

from shoplake.llm import queries, queries_sql
from shoplake.llm.decontamination import (
    build_benchmark_windows,
    drop_contaminated,
    measure_contamination,
    remove_contaminated_spans,
)
from shoplake.session import create_literal_df
from tests.comparing import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    collect_by_id,
    collect_corpus_sql_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

QUESTION = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (3, "Élan vital"),
    (4, "?!"),
    (5, None),
    (None, "nameless"),
]
# Each case is a text followed by its expected n_words, n_hit, item_ids and contaminated values.
CASES = [
    (f"So: {QUESTION.upper().replace(' ', ', ')}. Done", 16, 14, ["10", "9"], True),
    (QUESTION.replace("seven", "7"), 14, 0, [], False),
    (f"{generate_text(0, 38)} Élan_VITAL", 40, 2, ["3"], True),
    (f"{generate_text(0, 39)} Élan vital", 41, 2, ["3"], False),
    ("élan vital", 2, 0, [], False),
    ("nameless " * 30_000, 30_000, 30_000, [], True),
    (None, 0, 0, [], False),
    ("", 0, 0, [], False),
]


@pytest.fixture(scope="module")
def windows(spark):
    return build_benchmark_windows(
        create_literal_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(documents(spark, [case[0] for case in CASES]), "n_hit")


def test_contamination_matches_reference_sql_on_sample_data(spark, data_dir):
    expected = collect_corpus_sql_rows(queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_spark_rows(queries.benchmark_contamination(spark, data_dir)), expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_measures_contamination_with_and_without_broadcast(
    docs, windows, max_broadcast_bytes
):
    result_df = measure_contamination(
        docs.union(docs), windows, max_broadcast_bytes=max_broadcast_bytes
    )
    rows = (
        result_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated", "digest")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (*case[1:], "digest") for case in CASES for _ in range(2)
    ]


def test_drops_contaminated_documents_and_leaves_others_unchanged(docs, windows):
    assert (
        sorted(drop_contaminated(docs, windows).collect())
        == docs.filter("doc_id NOT IN (0, 2, 5)").collect()
    )


def test_removes_contaminated_spans_from_original_text(docs, windows):
    cleaned_texts = {
        0: "So: Done",
        2: generate_text(0, 38) + " ",
        3: generate_text(0, 39) + " ",
        5: "",
    }
    assert (
        collect_by_id(remove_contaminated_spans(docs, windows), "text")
        == dict(enumerate(case[0] for case in CASES)) | cleaned_texts
    )


def test_handles_empty_inputs(spark, docs, windows):
    empty_windows = build_benchmark_windows(
        create_literal_df(spark, [], "item_id long, text string")
    )
    assert drop_contaminated(docs, empty_windows).count() == len(CASES)
    assert measure_contamination(docs.limit(0), windows).isEmpty()
