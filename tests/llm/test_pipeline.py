"""End-to-end tests for the five-stage pipeline, using documents that exercise every stage."""

import pytest
from tokenizers import Tokenizer

from cinderline.llm.tables import store
from cinderline.llm.tokens import tokenizer_path
from corpus_pipeline import STAGES, run
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, prose, add_conflicting_columns, write_folder


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = prose("passage", 55)
    benchmark_text = prose("item", 20)
    clean_texts = {
        n: prose(n, 5000 if n == 0 else 120, ("aa", "bb")[n % 2]) for n in range(20)
    }
    texts = clean_texts | {
        20: None,
        21: "",
        22: "1 2 3",
        24: clean_texts[2],
        26: f"{clean_texts[4]} more",
    }
    texts |= {
        28: f"{prose(28, 90)}.{passage}",
        30: f"{passage}!{prose(30, 90)}",
        32: f"{prose(32, 70)} {benchmark_text}",
    }
    rows = [
        (n, text, ("aa", "bb")[n % 2], None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = add_conflicting_columns(
        make_df(spark, "documents", [*rows, rows[7], (None, prose(99, 50))])
    )
    data_dir = write_folder(tmp_path, benchmark=[(1, benchmark_text)])
    input_dtypes = docs.dtypes
    outputs = []
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        outputs.append(dict(collect_sorted_rows(docs.select("doc_id", "text"))))

    assert texts.keys() - outputs[0].keys() == {20, 21, 22} and outputs[
        0
    ].keys() - outputs[1].keys() == {None, 24, 26}
    assert outputs[2] == clean_texts | {
        28: f"{prose(28, 90)}.",
        30: f"!{prose(30, 90)}",
        32: texts[32],
    }
    assert outputs[2].items() - outputs[3].items() == {(32, texts[32])}
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = STAGES[-1][1](spark, docs, data_dir).groupBy("doc_id").sum("length")
    assert dict(collect_sorted_rows(token_counts)) == {
        n: len(tokenizer.encode(text)) + 1 for n, text in outputs[3].items()
    }


@pytest.mark.parametrize("count", [0, 6])
def test_run_packs_every_clean_document(spark, tmp_path, count):
    data_dir = write_folder(
        tmp_path,
        documents=[(n, prose(n, 60), "aa") for n in range(count)],
        benchmark=[],
    )
    assert collect_sorted_rows(run(spark, data_dir).select("doc_id")) == [
        (n,) for n in range(count)
    ]
