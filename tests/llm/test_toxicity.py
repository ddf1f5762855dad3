from pathlib import Path

import pyarrow as pa
import pytest

from shoplake.llm import queries
from shoplake.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from shoplake.session import create_literal_df
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    # Synthetic sentences in which one identity term appears only in toxic examples, mimicking bias in real datasets.
    insults = ["plumber is a fool", "plumber is a jerk", "gay plumber is a {}"] * 20
    toxic = [
        f"{generate_text(n, 6)}. That {insult.format(generate_text(-n, 1))}."
        for n, insult in enumerate(insults)
    ]
    non_toxic = [
        f"{generate_text(n, 6)}. That {'straight ' * (n % 2)}plumber is a neighbour."
        for n in range(60, 300)
    ]
    return documents(spark, toxic + non_toxic), labels(
        spark, [(n, int(n < 60)) for n in range(300)]
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    # Only the largest sample has enough held-out toxic documents to measure error rates.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_sample_table(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    label_prediction_pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert label_prediction_pairs.count((1, 1)) >= 4 * label_prediction_pairs.count(
        (1, 0)
    )
    assert label_prediction_pairs.count((0, 1)) <= 0.01 * label_prediction_pairs.count(
        (0, 0)
    )


def test_model_generalizes_from_small_training_set(spark, data_dir):
    sample_dir = Path(data_dir).with_name("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(str(sample_dir / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.filter("doc_id % 10 = 0"))
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 10 != 0"), "doc_id"), model
    )
    positive_rate_by_label = dict(
        held_out_df.selectExpr("toxic", "int(toxicity >= 0.5) AS flag")
        .groupBy("toxic")
        .avg("flag")
        .collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01


def test_fairness_penalty_reduces_identity_bias_and_still_detects_insults(biased):
    texts = pa.array(
        [
            "That gay plumber is a neighbour.",
            "That straight plumber is a neighbour.",
            "What a jerk.",
        ]
    )
    baseline_scores, debiased_scores = (
        fit_toxicity(*biased, fairness=weight).scores(texts) for weight in (0, 5)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.02)
        and debiased_scores[0] < 0.2
        and debiased_scores[2] > 0.9
    )


def test_only_whole_identity_terms_are_swapped():
    counterfactuals = generate_counterfactuals(
        pa.array(["A human. The Woman sang! Many did."]), IDENTITY_TERMS
    )
    assert list(counterfactuals) == [(" the woman sang", " the man sang", 1.0)]


def test_scores_edge_case_rows_without_truncation(spark, biased):
    model = fit_toxicity(*biased)
    texts = [
        None,
        "",
        "fool",
        "fool",
        "calm " * 400_000 + "fool jerk " * 4000,
        "calm " * 400_000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, 1, 2, 2, 3, 4]), "toxicity"
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert [row.toxicity >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        0,
        0,
        1,
        1,
        1,
        0,
    ]
    assert {row.doc_id for row in drop_toxic(docs_df, model).collect()} == {None, 1, 4}
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_predicts_non_toxic_without_valid_positive_labels(spark, biased):
    for rows in ([], [(0, None), (None, 1), (999, 1)], [(0, 0), (0, 0)]):
        assert (
            fit_toxicity(biased[0], labels(spark, rows))
            .scores(pa.array(["fool", ""]))
            .max()
            < 0.5
        )
