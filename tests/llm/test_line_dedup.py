import re
from collections import Counter
from itertools import groupby

from pyspark.sql.functions import col

from tallygrid.llm import jobs
from tallygrid.llm.line_dedup import remove_repeated_units
from tests.llm.support import documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, executed_plan, collect_rows

FOOTER = "All rights reserved by the café owners."


def collect_results(df):
    return [
        (i, text, [tuple(r.values()) for r in removed])
        for i, text, removed in collect_rows(df)
    ]


def normal(text):
    return " ".join(text.lower().split())


def test_whole_line_dedup_matches_reference_implementation(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    counts = Counter(normal(line) for _, text in rows for line in text.split("\n"))
    seen, expected = {}, []
    for doc_id, text in rows:
        lines, is_repeat, removed = list(re.finditer(r".*\n|.+", text)), {}, []
        for line in lines:
            if key := normal(line[0]):
                position = (doc_id, line.start())
                is_repeat[line] = seen.setdefault(key, position) != position
        for run in (
            list(run) for repeated, run in groupby(is_repeat, is_repeat.get) if repeated
        ):
            passage = normal("".join(line[0] for line in run))
            is_copied = len(passage) >= 30 or passage == normal(text)
            removed += [
                line for line in run if is_copied or counts[normal(line[0])] >= 5
            ]
        deduped_text = "".join(line[0] for line in lines if line not in removed)
        expected.append(
            (
                doc_id,
                deduped_text,
                [(*line.span(), *seen[normal(line[0])]) for line in removed],
            )
        )
    docs = jobs.read_table(spark, sample_dir, "documents")
    assert_same_rows(
        collect_results(remove_repeated_units(docs, in_parts=False)), expected
    )


def test_removes_frequent_short_lines(spark):
    rows = [(i, f"{i}\nAll rights reserved.") for i in range(5)]
    rows += [(5, "".join(f"Top\n{letter}\n" for letter in "abcde"))]
    assert_same_rows(
        remove_repeated_units(documents(spark, rows)).select("doc_id", "text"),
        [rows[0], *((i, f"{i}\n") for i in range(1, 5)), (5, "Top\na\nb\nc\nd\ne\n")],
    )


def test_removes_short_lines_in_duplicate_passages_or_documents(spark):
    verse = "Rain on the roof\n\nWind at the door\n"
    rows = [(1, verse), (2, f"Mine\n{verse}Also mine"), (3, "Hi\nyou"), (4, "Hi\nyou")]
    assert_same_rows(
        remove_repeated_units(documents(spark, rows)).select("doc_id", "text"),
        [rows[0], (2, "Mine\n\nAlso mine"), rows[2], (4, "")],
    )


def test_removes_isolated_rare_short_duplicates_only_with_lower_threshold(spark):
    rows = [(i, f"{i}\nYes.") for i in range(4)]
    docs = documents(spark, rows)
    assert_same_rows(remove_repeated_units(docs).select("doc_id", "text"), rows)
    assert_same_rows(
        remove_repeated_units(docs, common_from=2).select("doc_id", "text"),
        [rows[0], *((i, f"{i}\n") for i in range(1, 4))],
    )


def test_job_removes_duplicate_passage_within_a_line(spark, tmp_path):
    a, b, c, d, e = (f"{generate_text(seed, 7)}. " for seed in range(5))
    line = f"Hi. {a}{b}No! {c}"
    passage = f"{b}No! {c}"
    rows = [
        (1, line),
        (2, f"{d}{passage}{e}"),
        (3, f"{FOOTER} {passage}\nEnd"),
        (4, f"{line}\nEnd"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.line_dedup(spark, str(tmp_path)),
        [
            (1, line, 0, 0, ""),
            (2, d + e, 2, 104, "50:104,104:154"),
            (3, f"{FOOTER} \nEnd", 2, 104, "40:94,94:144"),
            (4, "", 4, 162, "0:54,54:108,108:159,159:162"),
        ],
    )


def test_normalisation_offsets_and_edge_cases(large_spark):
    body = generate_text(1, 8)
    footer_variant = "  ALL rights\treserved by the café owners.\r"
    rows = [
        (None, FOOTER),
        (7, f"😀\n{footer_variant}\nOk\n\nOk"),
        (3, f"Ok\n{FOOTER}"),
    ]
    rows += [(8, body), (8, body), (9, None), (10, "")]
    assert_same_rows(
        collect_results(remove_repeated_units(documents(large_spark, rows))),
        [
            (None, "", [(0, 39, 3, 3)]),
            (7, "😀\n\n", [(2, 46, 3, 3), (46, 49, 3, 0), (50, 52, 3, 0)]),
            (3, f"Ok\n{FOOTER}", []),
            (8, body, []),
            (8, "", [(0, len(body), 8, 0)]),
            (9, None, []),
            (10, "", []),
        ],
    )


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    rows = [(1, "one\ntwo\n \nthree"), (2, "two\n\none two")]
    deduped_df = remove_repeated_units(
        documents(spark, rows), "paragraph", 1, -col("doc_id")
    )
    assert_same_rows(
        collect_results(deduped_df),
        [(1, "three", [(0, 10, 2, 5)]), (2, "two\n\none two", [])],
    )


def test_handles_hot_key_and_very_long_document(large_spark):
    rows = [
        (0, f"{FOOTER}\n" * 30_000),
        *((i, f"{i}\n{FOOTER}") for i in range(1, 3000)),
    ]
    deduped_df = remove_repeated_units(documents(large_spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduped_df, [(0, f"{FOOTER}\n"), *((i, f"{i}\n") for i in range(1, 3000))]
    )
    assert "Bucketed: true" in executed_plan(deduped_df)


def test_empty_input(spark):
    assert collect_rows(remove_repeated_units(documents(spark, []))) == []
