"""Tests for SuperMinHash signature statistics, and for near-duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cinderline.llm import near_duplicates
from cinderline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from cinderline.llm.superminhash import compute_signatures
from cinderline.llm.tables import store
from cinderline.llm.union_find import union_find
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, prose, read_rows, add_conflicting_columns, words


def brute_force_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        } - {()}
    groups = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([groups[left], groups[right]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in groups.items()
    )


def apply_random_edits(seed, base_words, n_edits):
    rng = random.Random(seed)
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), n_edits):
        edited_words[position] = rng.choice(["new", "other"])
    return " ".join(edited_words)


@pytest.mark.parametrize(("size", "most_variance"), [(9, 0.65), (900, 1.15)])
def test_jaccard_estimates_are_unbiased_with_bounded_variance(size, most_variance):
    elements = np.random.default_rng(size).integers(
        1 << 63, size=(600, size * 4 // 3), dtype=np.uint64
    )
    offsets = np.arange(len(elements) + 1) * size
    left, right = (
        compute_signatures(subset.ravel(), offsets, 128)
        for subset in (elements[:, :size], elements[:, -size:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.006)
        and estimates.var() < most_variance * 0.25 / 128
    )


def test_early_termination_does_not_change_signature():
    elements = np.random.default_rng(1).integers(1 << 63, size=300, dtype=np.uint64)
    element_signatures = compute_signatures(elements, np.arange(301), 64)
    assert np.array_equal(
        compute_signatures(elements, np.array([0, 300]), 64)[0],
        element_signatures.min(axis=0),
    )


@pytest.mark.parametrize("share", [40, 1000])
def test_union_find_resolves_long_chains_within_and_across_partitions(spark, share):
    chain = random.Random(5).sample(range(1, 400), 120)
    pairs = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(500, 560)),
        (-7, -9),
    ]
    edges = store(
        create_local_df(spark, pairs, "node long, component long").repartition(4)
    )
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys([1000, *range(500, 560)], 500)
        | {-7: -9}
    )
    assert dict(collect_sorted_rows(union_find(edges, share))) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize(
    ("session", "block_shingles"), [("spark", 300_000), ("strained", 3000)]
)
def test_groups_match_brute_force(request, session, block_shingles):
    base_words = words("base", 100)
    drift_words = words("drift", 400)
    texts = [apply_random_edits(seed, base_words, seed % 5) for seed in range(120)]
    texts += [" ".join(drift_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{prose('shared', 40)} {prose(seed, 1 + seed % 12)}" for seed in range(60)
    ]
    texts += [
        prose("edge", 14),
        prose("edge", 12),
        prose("miss", 23),
        prose("miss", 19),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "la " * 50,
        "la " * 9,
    ]
    texts += [prose("long", 40_000), prose("long", 39_000)]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts)
    )
    documents = make_df(
        request.getfixturevalue(session), "documents", texts_by_id.items()
    )
    result_df = group_near_duplicates(
        documents, SimilarityConfig(block_shingles=block_shingles)
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        texts_by_id, 5
    )


def test_skips_exhaustive_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    texts = {
        doc_id: f"{prose('shared', 60)} {prose(doc_id, 20)}" for doc_id in range(400)
    }
    texts |= {900: f"{prose('shared', 60)} one", 901: f"{prose('shared', 60)} two"}
    original_confirm = near_duplicates._confirm
    node_counts = []

    def confirm_spy(candidates, *args, exhaustive):
        node_counts.append(
            candidates.filter("large").select("node").distinct().count()
            if exhaustive
            else None
        )
        return original_confirm(candidates, *args, exhaustive=exhaustive)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    result_df = group_near_duplicates(
        make_df(spark, "documents", texts.items()),
        SimilarityConfig(block_shingles=3000),
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(texts, 5)
    assert node_counts[-1] == 2


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (2, prose(1, 50)),
        (2, prose(1, 50)),
        (5, prose(1, 49)),
        (None, prose(2, 9)),
        (7, None),
        (8, None),
    ]
    documents = add_conflicting_columns(make_df(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, prose(1, 50)),
        (7, None),
        (8, None),
    ]


def test_empty_input(spark):
    assert group_near_duplicates(make_df(spark, "documents", [])).isEmpty()


def test_corpus_groups_match_brute_force(spark, small_dir):
    expected = brute_force_duplicate_groups(
        {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}, 4
    )
    assert (
        not all(row[3] for row in expected)
        and collect_sorted_rows(near_duplicate_groups(spark, small_dir)) == expected
    )
