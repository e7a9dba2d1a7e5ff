import re
import zlib

import pytest

from tallygrid.llm import jobs
from tallygrid.llm.language_id import identify_languages, train_language_model
from tests.llm.support import documents, make_df, read_sample_rows
from tests.support import rows_by_key, collect_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(
        jobs.read_table(spark, sample_dir, "documents").filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen(sample_dir):
    """Return (lang, 15-word snippet) pairs from the longest lines of held-out documents."""
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "lang", "text")[700:]
    longest_lines = [
        (lang, max(text.split("\n"), key=len).split()) for _, lang, text in rows
    ]
    return [
        (lang, " ".join(words[:15])) for lang, words in longest_lines if len(words) > 60
    ]


def predict(spark, model, rows):
    predictions_df = identify_languages(documents(spark, rows), model)
    return collect_rows(
        predictions_df.select("doc_id", "lang_pred", "score", "lang_spans")
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = rows_by_key(jobs.language_id(spark, sample_dir), 1)
    is_correct = []
    for doc_id, lang in read_sample_rows(sample_dir, "documents", "doc_id", "lang"):
        held_out, lang_pred, score, _ = predictions[doc_id,]
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= score <= 1
        )
        is_correct += [lang == lang_pred] * held_out
    assert sum(is_correct) / len(is_correct) > 0.98


def test_identifies_word_level_languages_in_code_switched_text(spark, model, unseen):
    text = " ".join(snippet for _, snippet in unseen)
    expected_labels = [lang for lang, snippet in unseen for _ in f"{snippet} "]
    [(_, _, _, spans)] = predict(spark, model, [(1, text)])
    predicted_labels = {
        offset: span["lang"]
        for span in spans
        for offset in range(span["start"], span["end"])
    }
    is_correct = [
        predicted_labels[word.start()] == expected_labels[word.start()]
        for word in re.finditer(r"[^\W\d_]+", text)
    ]
    assert sum(is_correct) / len(is_correct) > 0.96


def test_edge_case_rows_and_full_document_scoring(spark, model, unseen):
    english, german = (
        " ".join(snippet for lang, snippet in unseen if lang == target_lang)
        for target_lang in ("en", "de")
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "12 + 3 😀 ́"),
        (4, f"{english} " + f"{german} " * 150),
    ]
    rows += [(5, "日本語"), (5, "日本語")]
    predictions = predict(spark, model, rows)
    assert predictions[:3] == [
        (1, "und", 0.0, []),
        (2, "und", 0.0, []),
        (None, "und", 0.0, []),
    ]
    assert predictions[3][1] == "de" and predictions[3][2] > 0.9
    assert predictions[4] == predictions[5] and predictions[4][1] in model.languages
    assert predict(spark, model, rows[:1]) == predictions[:1]
    assert predict(spark, model, []) == []


def test_words_in_unknown_script_are_labelled_undetermined(spark, model, unseen):
    english = " ".join(snippet for lang, snippet in unseen if lang == "en")
    russian = " ".join(["привет"] * len(english.split()))
    russian_pred, mixed_pred = predict(
        spark, model, [(1, russian), (2, f"{russian} {english}")]
    )
    unknown_span = {"start": 0, "end": len(russian), "lang": "und"}
    assert russian_pred[1] in model.languages and russian_pred[2:] == (
        0.0,
        [unknown_span],
    )
    assert (
        mixed_pred[1] == "en"
        and 0.4 < mixed_pred[2] < 0.6
        and mixed_pred[3][0] == unknown_span
    )


@pytest.mark.parametrize(
    "labelled, lang",
    [([], "und"), ([(None, "word"), ("xx", None)], "und"), ([("xx", "a")], "xx")],
)
def test_training_on_empty_or_minimal_data(spark, labelled, lang):
    model = train_language_model(make_df(spark, labelled, "lang string, text string"))
    assert predict(spark, model, [(1, "b")])[0][1] == lang


def test_job_trains_on_document_with_null_id(spark, tmp_path):
    held_out_id = next(n for n in range(100) if zlib.crc32(str(n).encode()) % 3 == 1)
    rows = [(None, "one word", "en"), (held_out_id, "ein Wort", "de")]
    docs_df = make_df(spark, rows, "doc_id long, text string, lang string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = jobs.language_id(spark, str(tmp_path)).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert set(collect_rows(predictions_df)) == {
        (None, False, "en"),
        (held_out_id, True, "en"),
    }
