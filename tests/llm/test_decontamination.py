"""Tests that injected benchmark leaks are detected and clean documents are not flagged. All items are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cinderline.llm.decontamination import (
    benchmark_leaks,
    lcs_length,
    decontaminate,
    find_leaks,
)
from cinderline.llm.latent_space import PASSAGE_WORDS, fit_term_vectors, extract_terms
from cinderline.llm.tables import read_table
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, prose, read_rows, add_conflicting_columns, words


@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        previous_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                previous_row[i] + 1
                if word == candidate
                else max(previous_row[i + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def test_latent_space_matches_exact_svd_on_low_rank_corpus(strained):
    texts = [
        prose(topic, PASSAGE_WORDS) for topic in range(6) for _ in range(topic + 1)
    ]
    num_features = 1 << 13
    corpus, focus_docs = (
        make_df(strained, "documents", enumerate(subset))
        for subset in (texts[3:], texts[:3])
    )
    vectors = fit_term_vectors(corpus, focus_docs, rank=6, columns=num_features)[
        1:
    ].astype(float)

    rows, _ = extract_terms(pa.array(texts)).rows(PASSAGE_WORDS, num_features)
    counts = np.stack([np.bincount(row, minlength=num_features)[1:] for row in rows])
    idf = np.log((len(rows) + 2) / ((counts > 0).sum(axis=0) + 1))
    exact_basis = np.linalg.svd(counts * idf, full_matrices=False).Vh[:6]
    cosines = np.linalg.svdvals(exact_basis @ np.linalg.qr(vectors / idf[:, None]).Q)
    assert cosines.min() > 0.999


def test_detects_copies_and_paraphrases_without_false_positives(spark, medium_dir):
    rng = random.Random(8)
    items = read_rows(medium_dir, "benchmark")
    texts = [row["text"] for row in read_rows(medium_dir, "documents")]
    clean_docs = [
        text.split()
        for text in texts
        if not any(item["text"][20:60] in text for item in items)
    ][:400]
    perturbations = [
        lambda tokens: tokens,
        lambda tokens: [f"“{word.upper().strip('.,')}”\n" for word in tokens],
        lambda tokens: [
            "namely" if i % 7 == 3 else word for i, word in enumerate(tokens)
        ],
        lambda tokens: [
            f"{word} indeed" if i % 9 == 4 else word for i, word in enumerate(tokens)
        ],
        lambda tokens: tokens[-15:],
        lambda tokens: sorted(tokens),
    ]
    rows = list(enumerate(map(" ".join, clean_docs)))
    expected = set()
    for item in items:
        for perturb in perturbations:
            base_doc = rng.choice(clean_docs)
            offset = rng.randrange(len(base_doc) + 1)
            expected |= (
                {(len(rows), item["item_id"])}
                if perturb is not perturbations[-1]
                else set()
            )
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *base_doc[:offset],
                            *perturb(item["text"].split()),
                            *base_doc[offset:],
                        ]
                    ),
                )
            )
    leaks = find_leaks(
        make_df(spark, "documents", rows),
        read_table(spark, medium_dir, "benchmark"),
        block_bytes=12_000,
    )
    assert set(collect_sorted_rows(leaks.select("doc_id", "item_id"))) == expected


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = words("question", 30)
    paraphrase = " ".join(
        "so" if i % 5 in (1, 3) else word for i, word in enumerate(question)
    )
    benchmark = create_local_df(
        spark,
        [(1, " ".join(question), "Forty-two")],
        "item_id long, text string, answer string",
    )
    rows = [
        (1, f"{prose(1, 40)} {paraphrase}? It is forty two."),
        (2, f"{prose(2, 40)} {paraphrase}? Nobody knows."),
    ]
    leaks = find_leaks(
        make_df(spark, "documents", rows + [(n, prose(n, 200)) for n in range(3, 40)]),
        benchmark,
    )
    assert collect_sorted_rows(leaks.select("doc_id", "lcs_share", "answer_found")) == [
        (1, 0.6, True)
    ]


def test_filters_edge_case_rows_without_modifying_them(strained):
    item = prose("item", 200)
    benchmark = make_df(
        strained,
        "benchmark",
        [(1, None), (2, ""), (3, "too short"), (None, item), (None, item)],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, f"{prose(4, 150_000)} {item}"),
        (None, item),
    ]
    documents = add_conflicting_columns(make_df(strained, "documents", rows))
    clean_docs = decontaminate(documents, benchmark)
    assert (
        clean_docs.dtypes == documents.dtypes
        and collect_sorted_rows(clean_docs.select("doc_id", "text")) == rows[:4]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(
        make_df(spark, "documents", []),
        make_df(spark, "benchmark", [(1, prose(1, 20))]),
    ).isEmpty()
    assert (
        decontaminate(
            make_df(spark, "documents", [(1, prose(1, 20))]),
            make_df(spark, "benchmark", []),
        ).count()
        == 1
    )


def test_contamination_flags_match_ngram_overlap_reference(spark, medium_dir):
    def extract_ngrams(text):
        tokens = text.split()
        return {tuple(tokens[start : start + 10]) for start in range(len(tokens) - 9)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(medium_dir, "benchmark"))
    )
    expected = sorted(
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in read_rows(medium_dir, "documents")
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated")
        )
        == expected
    )


def test_detects_any_fifteen_word_excerpt_of_long_item(spark):
    items = {size: words(f"item {size}", size) for size in (65, 128, 200)}
    rows = []
    expected = set()
    for size, item in items.items():
        for start in range(size - 14):
            expected.add((len(rows), size))
            for length in (15, 14):
                excerpt = " ".join(item[start : start + length])
                rows.append(
                    (
                        len(rows),
                        f"{prose(start, 20 + start % 11)} quote {excerpt} unquote {prose(size, 9)}",
                    )
                )
    benchmark = make_df(
        spark, "benchmark", [(size, " ".join(item)) for size, item in items.items()]
    )
    assert (
        set(
            collect_sorted_rows(
                find_leaks(make_df(spark, "documents", rows), benchmark).select(
                    "doc_id", "item_id"
                )
            )
        )
        == expected
    )


def test_short_item_requires_full_match_including_answer(spark):
    items = [(1, "Who founded Velmora?", "Ana Quill"), (2, "Red or blue?", "red")]
    items += [(3, "Velmora lies on two hills", None)]
    texts = [
        f"{prose(0, 43)} WHO founded Velmora? It was Ana Quill. {prose(1, 40)}",
        "Red, if you ask: red or blue?",
        f"{prose(2, 21)} Velmora lies on two hills",
        f"Who founded Velmora? {prose(3, 100)} Ana Quill",
        "Who left Velmora? Ana Quill. Red or blue?",
        "Ana Quill, who founded",
        "Velmora lies on two",
        "hills",
    ]
    benchmark = create_local_df(
        spark, items, "item_id long, text string, answer string"
    )
    leaks = find_leaks(make_df(spark, "documents", enumerate(texts)), benchmark)
    assert collect_sorted_rows(leaks.select("doc_id", "item_id", "first_word")) == [
        (0, 1, 43),
        (1, 2, 4),
        (2, 3, 21),
    ]
