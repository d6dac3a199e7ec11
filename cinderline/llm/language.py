"""Word-level language identification for documents, with support for code-switched text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.llm.arrays import (
    group_sums,
    list_array,
    sizes_to_group_ids,
    run_offsets,
)
from cinderline.llm.language_crf import LanguageModel, fit, tokenize
from cinderline.llm.tables import (
    in_held_out_fold,
    read_table,
    ensure_parallelism,
    store,
)
from cinderline.llm.texts import slice_bounds, text_bytes
from cinderline.operators.joins import lookup
from cinderline.sources.scratch import drop_materialized

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, n_words long, spans array<struct<start: long, end: long, lang: string>>"
_SLICE_BYTES_TIMES_LANGUAGES = 1 << 23


def train_language_model(
    documents: DataFrame, max_documents: int = 4000, max_chars: int = 1500
) -> LanguageModel:
    """Fit the model on a bounded, stratified sample of the rows with non-null `text` and `lang`.

    The sample has at most `max_documents` distinct excerpts of at most `max_chars` characters, roughly balanced across
    languages. Rows and excerpt offsets are chosen by hashing `doc_id`, so the sample is independent of partitioning.
    """
    labelled = documents.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    lang_counts = store(labelled.groupBy("lang").count())
    docs_per_lang = max_documents / max(lang_counts.count(), 1)
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * F.col("count")
    )
    start = (
        F.pmod(F.hash("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(1))) + 1
    )
    sample = (
        lookup(labelled, lang_counts, ["lang"])
        .filter(sample_key < docs_per_lang)
        .groupBy(
            "lang",
            F.make_valid_utf8(F.substring("text", start, max_chars)).alias("text"),
        )
        .agg(F.min(sample_key).alias("draw"))
        .orderBy("draw", "lang", "text")
        .take(max_documents)
    )
    drop_materialized(lang_counts)
    return fit(
        pa.array([row.text for row in sample], pa.string()),
        [row.lang for row in sample],
    )


def _predict_language_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    tokens = tokenize(texts)
    word_counts = np.diff(tokens.offsets)
    langs = pa.array([*model.languages, UNDETERMINED])
    marginals = (
        model.marginals(tokens) if model.languages else np.zeros((len(tokens.index), 1))
    )
    scores = (
        group_sums(marginals, tokens.offsets, np.float64)
        / np.maximum(word_counts, 1)[:, None]
    )

    labels = marginals.argmax(axis=1)
    text_ids = sizes_to_group_ids(word_counts)
    runs = run_offsets(text_ids, labels)
    first, last = runs[:-1], runs[1:] - 1
    base = text_bytes(texts)[1][text_ids[first]]
    fields = [
        tokens.starts[first] - base,
        tokens.starts[last] + tokens.lengths[last] - base,
        langs.take(labels[first]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    columns = {
        "lang_pred": langs.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(model.languages))
        ),
        "score": scores.max(axis=1).clip(0, 1).round(5),
        "n_words": word_counts,
        "spans": list_array(spans, np.searchsorted(first, tokens.offsets)),
    }
    return pa.record_batch(columns).to_struct_array()


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct column with the language prediction for the full text.

    `lang_pred` is the language with the largest expected fraction of the `n_words` words (the first in model order on
    a tie), and `score` is that fraction. `spans` holds the byte offsets of each run of words with the same label. If
    the text is null or has no letters, or the model had no training data, the language is "und" and the score is 0.
    """
    max_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_language_batch(model, texts[rows])
                for rows in slice_bounds(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return identify.asNondeterministic()(F.make_valid_utf8(text))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `predict_language` fields for `text` to every row, duplicates included, replacing same-named columns."""
    inputs = documents.drop("lang_pred", "score", "n_words", "spans")
    predictions = inputs.select(
        F.struct("*").alias("row"),
        predict_language(F.col("text"), model).alias("found"),
    )
    return predictions.select("row.*", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose top language accounts for at least `min_score` of the words.

    Texts with no letters are always dropped. If the model had no training data, all other rows are kept.
    """
    predictions = documents.select(
        F.struct("*").alias("row"),
        predict_language(F.col("text"), model).alias("found"),
    )
    meets_threshold = F.col("found.score") >= (min_score if model.languages else 0)
    return predictions.filter((F.col("found.n_words") > 0) & meets_threshold).select(
        "row.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. One third are excluded from training and flagged as `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_held_out_fold(3)
    predictions = identify_languages(
        ensure_parallelism(documents), train_language_model(documents.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words", n_spans
    )
