import pytest

import corpus_pipeline
from tallygrid.llm.jobs import read_table
from tallygrid.sources.workspace import written
from tests.llm.support import (
    make_df,
    read_sample_rows,
    decode_packed_texts,
    with_clashing_columns,
)
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return the sample documents plus synthetic ones (IDs from 5000) that exercise each stage."""
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "lang", "text")
    words = " ".join(text for _, lang, text in rows if lang == "en").split()
    duplicate_text, filler_text, pii_prefix = (
        " ".join(filter(str.isalpha, words[start::499])) for start in range(3)
    )
    benchmark_text = read_sample_rows(sample_dir, "benchmark", "text")[0][0]
    texts = [
        None,
        "12 34",
        duplicate_text,
        duplicate_text,
        f"{duplicate_text} the",
        f"{benchmark_text} {filler_text[:300]}",
        f"{pii_prefix} jo@mail.example",
    ]
    synthetic_docs = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(texts, 5000)
    ]
    synthetic_docs = make_df(
        spark,
        [*synthetic_docs, synthetic_docs[2], (None, filler_text, "en", None, 0)],
        DOCUMENT_SCHEMA,
    )
    return with_clashing_columns(
        read_table(spark, sample_dir, "documents").unionByName(synthetic_docs)
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir, planted):
    docs_df, remaining_ids_by_stage = planted, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == planted.dtypes
        remaining_ids_by_stage.append(
            sorted(
                row[0] - 5000 for row in collect_rows(docs_df.filter("doc_id >= 5000"))
            )
        )
    assert remaining_ids_by_stage == [[2, 2, 3, 4, 5, 6], [2, 5, 6], [2, 6], [2, 6]]
    masked_row = docs_df.filter("doc_id = 5006").first()
    assert masked_row.text.endswith(" [EMAIL]") and (
        masked_row.lang,
        masked_row.score,
    ) == ("en", "other")
    assert masked_row.n_chars == len(masked_row.text)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    doc_ids = set(collect_rows(docs_df.select("doc_id")))
    assert set(collect_rows(packed_df.select("doc_id"))) == doc_ids
    assert (None,) in doc_ids and len(doc_ids) > 0.85 * planted.count()
    assert decode_packed_texts(packed_df) == dict(
        collect_rows(docs_df.select("doc_id", "text"))
    )


def test_empty_tables(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
