import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallygrid.llm import jobs
from tallygrid.llm.decontamination import find_contamination
from tests.llm.support import documents, make_df, generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_rows

RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "items", "contaminated"]


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        ), is_contaminated


def search(spark, rows, items, **options):
    benchmark_df = make_df(spark, items, "item_id long, text string")
    return find_contamination(documents(spark, rows), benchmark_df, **options).select(
        RESULT_COLUMNS
    )


@pytest.mark.parametrize("table_bytes", [1 << 20, 1200])
def test_skip_search_finds_all_matches(spark, table_bytes):
    rng = random.Random(3)

    def random_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    rows = [(i, random_text(0, 400)) for i in range(80)]
    items = [(i, random_text(3, 9)) for i in range(30)]
    result_df = search(spark, rows, items, window=6, table_bytes=table_bytes)
    assert_same_rows(result_df, list(brute_force_contamination(rows, items, 6)))


def test_edge_case_rows_and_five_percent_threshold(spark):
    item = generate_text(1, 13)
    items = [
        (10, item),
        (10, item),
        (9, item),
        (2, None),
        (3, "?!"),
        (None, "Lone"),
        (4, "up down"),
    ]
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, "up"),
        (4, "down"),
    ]
    rows += [
        (None, "lone"),
        (5, None),
        (6, ""),
        (6, ""),
        (7, f"{generate_text(3, 120_000)} {item}"),
    ]
    actual = collect_rows(search(spark, rows, items))
    assert_same_rows(actual, list(brute_force_contamination(rows, items)))
    assert actual[:2] == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
    ]
    assert collect_rows(search(spark, [(1, "a b")], [])) == [(1, 2, 0, [], False)]
    assert collect_rows(search(spark, [(1, None)], items)) == [(1, 0, 0, [], False)]
    assert collect_rows(search(spark, [], items)) == []


def test_multi_pass_matches_single_pass_schema_and_rows(spark):
    items = [(i, generate_text(i, 20)) for i in range(6)] + [(None, "lone")]
    rows = [
        (1, " ".join(text for _, text in items)),
        (None, "lone"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, "item_id long, text string")
    single_pass_df = find_contamination(docs_df, benchmark_df)
    multi_pass_df = find_contamination(docs_df, benchmark_df, table_bytes=500)
    assert multi_pass_df.dtypes == single_pass_df.dtypes
    assert sorted(map(str, multi_pass_df.collect())) == sorted(
        map(str, single_pass_df.collect())
    )


def test_job_hashes_matched_item_ids(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *doc_stats, item_ids, is_contaminated in brute_force_contamination(
            rows, items
        )
    ]
    assert_same_rows(jobs.decontamination(spark, sample_dir), expected)
