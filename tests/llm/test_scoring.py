"""Tests for context-mixing probabilities and held-out loss, and for the unigram baseline against reference counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinderline.llm.context_mixing import Predictor, extract_events, initial_weights
from cinderline.llm.scoring import document_scores, encoded_size, train_mixing_model
from cinderline.llm.tables import in_held_out_fold, read_table
from cinderline.llm.unigrams import count_unigrams, score_unigrams
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    prose,
    read_rows,
    add_conflicting_columns,
    write_folder,
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "É é\u00a0A a\x1c"),
    (5, "x" * 500),
    (6, prose(1, 60_000)),
]
EDGE_CASE_ROWS += [
    (None, "no id"),
    *[(7, "twice over")] * 2,
    *((doc_id, prose(doc_id, 40)) for doc_id in range(8, 30)),
]


def compute_expected_scores(rows):
    """Yield each row's id, held-out flag, token count, known token count, training token count and baseline score."""
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    token_lists = [[*(text or "").encode().lower().split(), "end"] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(token_lists, held_out_flags)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), is_held_out, tokens in zip(rows, held_out_flags, token_lists):
        score = pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            rel=1e-10,
        )
        yield doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def sort_by_id(rows):
    return sorted(rows, key=lambda row: -1 if row[0] is None else row[0])


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_mixing_model(
        read_table(spark, medium_dir, "documents").filter("doc_id >= 100")
    )


@pytest.fixture(scope="module")
def unseen(medium_dir):
    return [
        row["text"] for row in read_rows(medium_dir, "documents") if row["doc_id"] < 100
    ]


def test_events_are_invariant_to_whitespace_case_and_adjacent_texts():
    events, offsets = extract_events(
        pa.array(["other words", None, "  To\t\nBE ", "to be"])
    )
    assert bytes((events[offsets[3] :] >> 32 & 0xFF).tolist()) == b"to be \n"
    assert np.array_equal(events[offsets[2] : offsets[3]], events[offsets[3] :])


def test_next_byte_probabilities_sum_to_one(model):
    predictor = Predictor(model.counts.value, model.table_bits, model.weights)
    for context in extract_events(pa.array(["the qzx"]))[0] & ~np.uint64(0xFF << 32):
        assert np.exp2(
            -predictor.cost(context | np.arange(256, dtype=np.uint64) << 32)
        ).sum() == pytest.approx(1, 1e-4)


@pytest.fixture(scope="module")
def unseen_costs(model, unseen):
    """Return bits per byte on unseen text for the learned weights and for the initial uniform weights."""
    events = extract_events(pa.array(unseen))[0]
    weight_sets = (model.weights, initial_weights())
    return [
        Predictor(model.counts.value, model.table_bits, weights).cost(events).mean()
        for weights in weight_sets
    ]


def test_learned_weights_beat_uniform_weights_on_unseen_text(unseen_costs):
    learned_cost, uniform_cost = unseen_costs
    assert learned_cost < uniform_cost and learned_cost < 2.8


@pytest.mark.xfail(
    strict=True,
    reason="not reached: learning saves 3.6%, from 2.33 to 2.25 bits per byte",
)
def test_training_reduces_bits_per_byte_by_five_percent(unseen_costs):
    learned_cost, uniform_cost = unseen_costs
    assert learned_cost < 0.95 * uniform_cost


def test_scrambled_text_has_higher_bits_per_byte(spark, model, unseen):
    """The scrambled texts are synthetic test data."""
    texts = [text for text in unseen if len(text) > 300]
    scrambled = ["".join(random.Random(1).sample(text, len(text))) for text in texts]
    documents = make_df(spark, "documents", enumerate(texts + scrambled))
    scored_df = documents.withColumn("size", encoded_size(F.col("text"), model))
    original_costs, scrambled_costs = np.split(
        np.array(collect_sorted_rows(scored_df.select("doc_id", "size.bits_per_byte")))[
            :, 1
        ],
        2,
    )
    assert (scrambled_costs > original_costs + 1).all()


@pytest.mark.parametrize("common_words", [0, 50])
def test_unigram_counts_are_exact_regardless_of_broadcast_vocabulary(
    strained, common_words
):
    documents = add_conflicting_columns(make_df(strained, "documents", EDGE_CASE_ROWS))
    unigrams = count_unigrams(documents, ~in_held_out_fold(5), common_words)
    expected = [
        (row[0], *row[2:4], row[5])
        for row in sort_by_id(compute_expected_scores(EDGE_CASE_ROWS))
    ]
    assert (
        len(unigrams.common) <= common_words
        and collect_sorted_rows(score_unigrams(documents, unigrams, "doc_id"))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [(3, "only held out")], []],
    ids=["odd", "untrained", "empty"],
)
def test_every_row_is_scored(spark, tmp_path, rows):
    actual = collect_sorted_rows(
        document_scores(spark, write_folder(tmp_path, documents=rows))
    )
    assert [row[:6] for row in actual] == sort_by_id(compute_expected_scores(rows))
    assert all(-math.inf < row[6] < 0 for row in actual)
