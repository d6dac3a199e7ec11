"""Tests for the CRF against brute-force enumeration, and for language predictions on held-out and mixed texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from cinderline.llm.language import (
    document_languages,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from cinderline.llm.language_crf import forward_backward
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    prose,
    read_rows,
    add_conflicting_columns,
    write_folder,
)

LABELLED_DOCUMENTS = [
    (doc_id, prose(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(
            spark,
            "documents",
            [*LABELLED_DOCUMENTS, (90, None, "dd"), (91, "12", "ee"), (92, "x")],
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 1, 5, 2])
    potentials = rng.uniform(0.1, 1, (lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(potentials)
    expected_counts = np.zeros_like(transitions)
    for rows in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(rows)))
        transition_weights = np.exp(
            [
                sum(transitions[transition] for transition in pairwise(path))
                for path in paths
            ]
        )
        weights = transition_weights * [potentials[rows, path].prod() for path in paths]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[rows, path] += probability
            for transition in pairwise(path):
                expected_counts[transition] += probability
    actual = forward_backward(potentials, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], expected_counts)


def test_detects_language_switch_at_exact_word(spark, model):
    segments = [
        ("cc", prose("x", 30, "cc")),
        ("bb", prose("y", 10, "bb")),
        ("cc", prose("z", 20, "cc")),
    ]
    text = " ".join(segment for _, segment in segments)
    row = identify_languages(make_df(spark, "documents", [(1, text)]), model).first()
    assert [
        (span.lang, text.encode()[span.start : span.end].decode()) for span in row.spans
    ] == segments
    assert (row.lang_pred, row.n_words) == ("cc", 60) and row.score == pytest.approx(
        50 / 60, abs=0.02
    )
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()


def test_returns_one_result_per_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 € — ½"),
        (None, prose(5, 200_000, "bb")),
        *[(4, prose(6, 5).upper())] * 2,
    ]
    result_df = identify_languages(
        add_conflicting_columns(make_df(spark, "documents", rows)), model
    )
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score)", "n_words")
    ) == [
        (None, "bb", 1, 200_000),
        *((doc_id, "und", 0, 0) for doc_id in (1, 2, 3)),
        *[(4, "aa", 1, 5)] * 2,
    ]


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(prose(7, 30, lang) for lang in SYLLABLES)
    documents = add_conflicting_columns(
        make_df(spark, "documents", enumerate([prose(8, 30), mixed_text, "1234", None]))
    )
    filtered_df = filter_by_language_score(documents, model)
    assert filtered_df.dtypes == documents.dtypes and collect_sorted_rows(
        filtered_df.select("doc_id")
    ) == [(0,)]


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    documents = make_df(spark, "documents", [(1, "some words"), (2, "42")])
    untrained_model = train_language_model(documents)
    assert (
        collect_sorted_rows(
            identify_languages(documents, untrained_model).select("lang_pred", "score")
        )
        == [("und", 0)] * 2
    )
    assert filter_by_language_score(documents, untrained_model).count() == 1


def test_empty_input(spark, tmp_path):
    assert document_languages(spark, write_folder(tmp_path, documents=[])).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents = read_rows(medium_dir, "documents")
    actual = collect_sorted_rows(document_languages(spark, medium_dir))
    predicted = {doc_id: lang for doc_id, held_out, lang, *_ in actual if held_out}
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["lang"]
                for row in documents
                if row["doc_id"] in predicted
            ]
        )
        > 0.98
    )
    mislabelled = [
        (
            row["doc_id"],
            row["text"],
            "zz" if row["doc_id"] in predicted else row["lang"],
        )
        for row in documents
    ]
    assert (
        collect_sorted_rows(
            document_languages(spark, write_folder(tmp_path, documents=mislabelled))
        )
        == actual
    )
