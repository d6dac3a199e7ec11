"""Tests for suffix arrays against naive sorting, and for substring deduplication against sliding-window counts."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinderline.llm.induced_sorting import sort_suffixes
from cinderline.llm.repeats import (
    remove_repeats,
    repeated_passages,
    deduplicate_substrings,
)
from cinderline.llm.spill import Spill
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    prose,
    read_rows,
    add_conflicting_columns,
    words,
    write_folder,
)


def brute_force_dedup_bytes(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = True
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask.tobytes())]
        yield spans, np.frombuffer(text, "u1")[~repeat_mask].tobytes()


def brute_force_repeated_word_spans(texts, length):
    """Yield the word spans in each text that are covered by a repeated n-gram of `length` words."""
    texts = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            repeat_mask[start : start + length] |= (
                counts[text[start : start + length]] > 1
            )
        yield [match.span() for match in re.finditer(b"\1+", repeat_mask.tobytes())]


@settings(max_examples=120, deadline=None)
@given(
    runs=st.lists(
        st.tuples(st.integers(1, 5), st.sampled_from([1, 1, 1, 2, 9])),
        min_size=1,
        max_size=25,
    ),
    copies=st.integers(1, 3),
    limit=st.sampled_from([1, 4, 400]),
    memory=st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, runs, copies, limit, memory
):
    text = [symbol for symbol, count in runs for _ in range(count)] * copies + [0]
    actual = sort_suffixes(
        np.array(text, np.uint16),
        6,
        limit,
        Spill(str(tmp_path_factory.getbasetemp()), memory),
    )
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        min(len(os.path.commonprefix([text[left:], text[right:]])), limit)
        for left, right in pairwise(suffix_array)
    ]
    assert (actual.position.tolist(), actual.common.tolist()) == (
        suffix_array,
        [0, *lcp],
    )


def test_peak_memory_does_not_scale_with_shard_size(tmp_path):
    def measure_peak_bytes(size):
        text = np.append(
            np.tile(np.random.default_rng(3).integers(1, 30, size // 2), 2), 0
        ).astype(np.uint16)
        tracemalloc.start()
        sort_suffixes(text, 30, 50, Spill(str(tmp_path), 4096))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(400_000) < 1.5 * measure_peak_bytes(50_000)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("session", "shard_bytes"), [("spark", 1 << 21), ("strained", 600)]
)
def test_removed_bytes_match_brute_force_with_skewed_anchors(
    request, session, shard_bytes
):
    passage = prose("passage", 40)
    repeated_phrase = prose("twice", 9)
    texts = [
        f"{prose(n, 12)} {passage[: 30 + 3 * n]} {prose(-n, 12)}" for n in range(1, 50)
    ]
    texts += [
        None,
        "",
        "z" * 47,
        "y" * 48,
        "x" * 49,
        "ab" * 2000,
        f"{repeated_phrase}|{repeated_phrase}",
        prose("long", 20_000) + passage,
    ]
    texts += [prose("copy", 30)] * 5 + [
        "é" + prose("cut", 10) + "é",
        "ũ" + prose("cut", 10) + "è",
    ]
    texts += [
        prose("across", 20)[:40],
        prose("across", 20)[40:80],
        prose("across", 20)[10:70],
    ]
    documents = make_df(request.getfixturevalue(session), "documents", enumerate(texts))
    actual = remove_repeats(documents, 48, shard_bytes).orderBy("row.doc_id").collect()
    assert [(row.removed, row.kept_bytes) for row in actual] == list(
        brute_force_dedup_bytes(texts, 48)
    )


@pytest.mark.parametrize(
    ("session", "shard_bytes"), [("spark", 1 << 21), ("strained", 600)]
)
def test_marked_words_match_brute_force_with_skewed_anchors(
    request, session, shard_bytes
):
    passage = words("passage", 60)
    repeated_phrase = prose("twice", 17)
    boundary_words = words("across", 30)
    texts = [
        f"{prose(n, 12)} {' '.join(passage[: 10 + n])} {prose(f'after {n}', 12)}"
        for n in range(1, 50)
    ]
    texts += [
        None,
        "",
        " \n ",
        "z " * 16,
        "y " * 17,
        "x " * 18,
        "a b " * 2000,
        f"{repeated_phrase} | {repeated_phrase}",
    ]
    texts += [
        " ".join(words("long", 70_000) + passage),
        "\t\r\n".join(passage),
        " ".join(passage).upper(),
    ]
    texts += [prose("copy", 30, "cc")] * 5 + [
        " ".join(part)
        for part in (boundary_words[:15], boundary_words[15:], boundary_words[5:25])
    ]
    rows = [
        *enumerate(texts),
        (1, prose("same id", 20)),
        (None, prose("no id", 20)),
        (None, repeated_phrase),
    ]
    documents = make_df(request.getfixturevalue(session), "documents", rows)
    actual = remove_repeats(documents, shard_bytes=shard_bytes, mark_words=17).collect()
    expected = zip(
        rows,
        map(tuple, brute_force_repeated_word_spans([text for _, text in rows], 17)),
    )
    assert Counter(
        (tuple(row.row[:2]), tuple(row.repeated_words)) for row in actual
    ) == Counter(expected)


def test_reports_repeats_over_fifty_words_even_below_removal_threshold(spark, tmp_path):
    passages = [
        "é " * 50 + "a",
        " ".join(map(str, range(50))),
        " ".join(f"{n:09d}" for n in range(60)),
    ]
    texts = [
        f"{marker}{sep}{passage}{sep}{marker}"
        for passage in passages
        for marker, sep in (("A", " "), ("B", "\n"))
    ]
    result_df = repeated_passages(
        spark,
        write_folder(tmp_path, documents=enumerate([*texts, prose("alone", 90), None])),
    )
    expected = [(0, 51), (0, 51), (0, 0), (0, 0), (599, 60), (599, 60), (0, 0), (0, 0)]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result_df.select("doc_id", "n_removed", "n_repeated_words")
        )
    ] == expected


def test_preserves_schema_and_utf8_boundaries_for_edge_case_rows(spark):
    shared_text = prose("shared", 12)
    unique_text = prose("alone", 30)
    rows = [
        (1, None),
        (2, ""),
        (3, f"Aé{shared_text}", "aa", "s", 0),
        (3, unique_text, None, None, -1),
        (None, f"Bũ{shared_text}"),
    ]
    documents = add_conflicting_columns(
        make_df(spark, "documents", [*rows, *[(4, prose("row", 20))] * 2])
    )
    deduplicated_df = deduplicate_substrings(documents, 40)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [
        (None, "B", 1),
        (1, None, None),
        (2, "", None),
        (3, "A", 1),
        (3, unique_text, -1),
    ]
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "n_chars"))
        == expected
    )


def test_empty_input(spark):
    assert remove_repeats(make_df(spark, "documents", [])).isEmpty()


def test_mark_words_handles_empty_input_and_blank_texts(spark):
    assert remove_repeats(make_df(spark, "documents", []), mark_words=51).isEmpty()
    blank_df = make_df(spark, "documents", enumerate([None, "", " "]))
    assert [
        row.repeated_words for row in remove_repeats(blank_df, mark_words=51).collect()
    ] == [[], [], []]


def test_corpus_digests_match_brute_force(spark, small_dir):
    documents = read_rows(small_dir, "documents")
    expected = []
    texts = [row["text"] for row in documents]
    for row, (byte_spans, kept_bytes), word_spans in zip(
        documents,
        brute_force_dedup_bytes(texts, 400),
        brute_force_repeated_word_spans(texts, 51),
    ):
        n_bytes = len(row["text"].encode())
        n_words = sum(end - start for start, end in word_spans)
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                n_bytes - len(kept_bytes),
                len(byte_spans),
                hashlib.sha256(kept_bytes).hexdigest(),
                n_words,
            )
        )
    assert any(row[2] for row in expected) and collect_sorted_rows(
        repeated_passages(spark, small_dir)
    ) == sorted(expected)
