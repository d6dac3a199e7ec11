"""Tests for tokenization and sequence packing against the reference tokenizer and best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinderline.llm import tokens
from cinderline.llm.linear_grouping import plan_packing
from cinderline.llm.packing import (
    assemble_sequences,
    pack_pieces,
    packed_documents,
    packing_manifest,
)
from cinderline.llm.tokens import Encoder, tokenize_pieces, tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, prose, read_rows, add_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 12.5%!",
    "a\u00a0b\u2003c\x1cd",
    "e \u0301 ΟΔΟΣ İ",
    "\0",
]
EDGE_CASE_TEXTS += ["x<|endoftext|>y <|ENDOFTEXT|>"]


def validate_and_count_sequences(lengths, capacity, **options):
    """Check that the packing plan places each piece once, without gaps or overflow, and return the sequence count."""
    sorted_lengths = sorted(lengths, reverse=True)
    placements = []
    sequences = defaultdict(list)
    for step in plan_packing(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), **options
    ):
        for piece_index in range(step.pieces):
            placements.append((step.first_rank + piece_index, step.length))
            sequence_index, slot = divmod(piece_index, step.per_sequence)
            sequences[step.first_sequence + sequence_index].append(
                (step.first_offset + slot * step.length, step.length)
            )
    assert sorted(placements) == list(enumerate(sorted_lengths))
    for pieces in sequences.values():
        assert_gapless(pieces, capacity)
    return len(sequences)


def assert_gapless(pieces, capacity):
    offsets, lengths = zip(*sorted(pieces))
    assert [*offsets, sum(lengths)] == [0, *np.cumsum(lengths)] and sum(
        lengths
    ) <= capacity


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 30)), max_size=12),
    st.integers(1, 20),
)
def test_plan_is_always_a_valid_packing(histogram, groups):
    validate_and_count_sequences(
        [length for length, count in histogram for _ in range(count)], 40, groups=groups
    )


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert (
        validate_and_count_sequences(lengths, 100, groups=500),
        best_fit_decreasing(lengths, 100),
    ) == (900, 1100)


def test_packing_is_near_optimal_for_typical_lengths():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 40_000).astype(int) % 2048 + 1
    assert (
        validate_and_count_sequences(lengths.tolist(), 2048)
        <= 1.002 * lengths.sum() / 2048
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.append(0, np.random.default_rng(2).integers(10**7, 10**8, 2048))
    plan = plan_packing(counts)
    assert sum(step.pieces for step in plan) == counts.sum() and len(plan) < 20_000


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for texts in ([prose(1, 50)], EDGE_CASE_TEXTS, [prose(1, 80), *EDGE_CASE_TEXTS]):
        ((ids, lengths),) = encoder.encode([pa.array(texts)])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, prose(3, 30_000)]),
        (None, "no id"),
        (77, "twice"),
        (77, "twice"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    capacity = 64
    pieces = tokenize_pieces(
        add_conflicting_columns(make_df(spark, "documents", rows)),
        tokenizer_path(),
        capacity,
    )
    packed_df = pack_pieces(pieces, capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        actual[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert actual == expected and max(map(len, sequences.values())) == capacity


def test_empty_input(spark):
    assert packing_manifest(make_df(spark, "documents", [])).isEmpty()


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(ValueError, match="9 tokens"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_corpus_manifest_matches_reference(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for document in read_rows(small_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (
                    document["doc_id"],
                    piece_index,
                    2048 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    rows = collect_sorted_rows(packed_documents(spark, small_dir))
    sequences = defaultdict(list)
    assert [row[:5] for row in rows] == sorted(expected)
    for *_, length, _, sequence_id, offset in rows:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        assert_gapless(pieces, 2048)
    assert len(sequences) <= best_fit_decreasing([row[3] for row in rows], 2048)
