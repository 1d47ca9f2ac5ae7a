"""Tests for language identification accuracy on held-out and mixed-language documents."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from slipgauge.errors import InputError
from slipgauge.llm import inputs, jobs
from slipgauge.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sorted_rows


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return inputs.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(sample):
    return train_language_model(sample.where(~inputs.is_held_out()))


def test_accuracy_on_held_out_documents(spark, sample_dir, sample):
    predictions_pdf = (
        jobs.document_languages(spark, sample_dir).join(sample, "doc_id").toPandas()
    )
    assert (
        len(predictions_pdf) == sample.count()
        and predictions_pdf.score.between(0, 1).all()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert 0.2 < len(held_out_pdf) / len(predictions_pdf) < 0.3
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, sample, tmp_path):
    masked_df = sample.withColumn(
        "lang", when(inputs.is_held_out(), "xx").otherwise(col("lang"))
    )
    pq.write_table(masked_df.toArrow(), tmp_path / "documents.parquet")
    before_df, after_df = (
        jobs.document_languages(spark, directory)
        for directory in (sample_dir, tmp_path)
    )
    assert sorted_rows(before_df) == sorted_rows(after_df)


def test_estimates_language_shares_and_ignores_single_loanword(spark, sample, model):
    words_by_lang = defaultdict(list)
    for row in (
        sample.where(inputs.is_held_out())
        .where("n_chars > 2000")
        .sort("doc_id")
        .collect()
    ):
        words_by_lang[row.lang] += [
            word for word in row.text.split() if word.isalpha()
        ][50:100]
    mixtures = [{"en": 200}, {"en": 199, "de": 1}]
    mixtures += [{"fr": 140, "es": 60}, {"de": 100, "en": 60, "es": 40}]
    texts = [
        " ".join(w for lang, n in mixture.items() for w in words_by_lang[lang][:n])
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(make_documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures):
        expected_shares = {lang: n / 200 for lang, n in mixture.items() if n > 1}
        assert row.lang_shares == pytest.approx(expected_shares, abs=0.06)
        assert row.score == pytest.approx(expected_shares[row.lang_pred], abs=0.06)
        assert row.lang_pred == max(expected_shares, key=expected_shares.get)


def test_handles_edge_cases_and_unknown_scripts(spark, model):
    rows = [*EDGE_CASE_ROWS, (6, "12 + 3 = 15!"), (7, "Это совсем другой язык")]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert sorted_rows((row.doc_id, row.text) for row in predictions) == sorted_rows(
        rows
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and (
                row.doc_id != 7 or row.score < 0.2
            )
        else:
            assert (row.lang_pred, row.score, row.lang_shares) == ("und", 0, {})


def test_ties_resolve_to_first_language_and_training_ignores_nulls(spark):
    rows = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "same"),
        ("c", None),
        ("d", "123"),
    ]
    docs_df = spark.createDataFrame(rows, "lang string, text string")
    model = train_language_model(docs_df)
    prediction = identify_languages(docs_df.limit(1), model).first()
    assert (model.languages, prediction.lang_pred, prediction.score) == (
        ["a", "b"],
        "a",
        pytest.approx(0.5),
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents(spark, []).withColumn("lang", lit("en"))
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(make_documents(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_high_cardinality_language_column(spark):
    docs_df = make_documents(spark, [(n, "words") for n in range(300)])
    with pytest.raises(InputError, match="more than 256"):
        train_language_model(docs_df, lang_col="doc_id")
