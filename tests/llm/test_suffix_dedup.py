import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallygrid.llm import jobs
from tallygrid.llm.interval_tree import find_maximal_repeats
from tallygrid.llm.suffix_dedup import remove_repeats, find_repeat_groups
from tests.llm.support import documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def brute_force_dedup(rows, length):
    """Yield (doc_id, n_bytes, retained bytes, removed spans). Rows must be ordered earliest first."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), retained, [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ]


def collect_results(df):
    return [
        (*row[:3], [tuple(span.values()) for span in row[3]])
        for row in collect_rows(df)
    ]


def find_occurrences(repeat, data):
    return [start for start in range(len(data)) if data.startswith(repeat, start)]


def repetitive_rows():
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(90))) for _ in range(60)
    ]
    return list(enumerate([*texts, "x" * 70, "xyz" * 30 + "q" + "xyz" * 20, texts[7]]))


def test_full_suffix_array_scan_finds_exactly_the_maximal_repeats():
    text = bytes(random.Random(2).choices(b"ab", k=60))
    suffix_array = sorted(range(len(text) + 1), key=lambda start: text[start:])
    repeats = find_maximal_repeats(
        [text[s:] for s in suffix_array], [text[:s][::-1] for s in suffix_array], 3
    )
    actual = {
        (r + d, *sorted(suffix_array[m] - r for m in members))
        for r, d, members in repeats
    }
    expected = set()
    for repeat in {text[start:end] for end in range(61) for start in range(end - 2)}:
        starts = find_occurrences(repeat, text)
        preceding_bytes = {text[:start][-1:] for start in starts}
        following_bytes = {text[start + len(repeat) :][:1] for start in starts}
        if len(preceding_bytes) > 1 and len(following_bytes) > 1:
            expected.add((len(repeat), *starts))
    assert actual == expected


@pytest.mark.parametrize("length, bucket_rows", [(12, 4096), (12, 3), (1, 50)])
def test_remove_repeats_matches_brute_force(spark, length, bucket_rows):
    rows = repetitive_rows()
    deduped_df = remove_repeats(documents(spark, rows[::-1]), length, bucket_rows)
    assert_same_rows(collect_results(deduped_df), list(brute_force_dedup(rows, length)))


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_groups_list_all_occurrences_and_cover_every_repeat(spark, bucket_rows):
    texts = {doc_id: text.encode() for doc_id, text in repetitive_rows()}
    groups = defaultdict(list)
    covered = set()
    windows = defaultdict(set)
    for *group, doc_id, start in collect_rows(
        find_repeat_groups(documents(spark, repetitive_rows()), 12, bucket_rows)
    ):
        groups[tuple(group)].append((doc_id, start))
        covered |= {(doc_id, start + shift) for shift in range(group[1] - 11)}
    for (_, length, n_occurrences), positions in groups.items():
        repeat = texts[positions[0][0]][positions[0][1] :][:length]
        assert sorted(positions) == [
            (i, s) for i in texts for s in find_occurrences(repeat, texts[i])
        ]
        assert n_occurrences == len(positions)
    for doc_id, data in texts.items():
        for start in range(len(data) - 11):
            windows[data[start : start + 12]].add((doc_id, start))
    assert covered == set().union(
        *(positions for positions in windows.values() if len(positions) > 1)
    )


def test_long_repeat_forms_a_single_group(spark):
    passage = generate_text(1, 300)
    rows = [(1, f"1{passage}1"), (2, passage), (3, f"22{passage}3{passage}4")]
    size = len(passage.encode())
    groups = find_repeat_groups(documents(spark, rows)).drop("group_id")
    assert_same_rows(
        groups, [(size, 4, *pos) for pos in [(1, 1), (2, 0), (3, 2), (3, size + 3)]]
    )


def test_edge_case_rows_and_min_length_boundary(large_spark):
    passage = generate_text(1, 30).replace("é", "e")
    long_text = generate_text(2, 90_000) + "=" * 200_000
    rows = [
        (1, passage[:60]),
        (2, passage[60:120]),
        (3, passage),
        (4, passage[:99] + "!"),
    ]
    rows += [
        (5, passage[5:105]),
        (6, long_text),
        (6, long_text),
        (7, None),
        (8, ""),
        (None, passage),
    ]
    deduped_df = remove_repeats(documents(large_spark, rows[::-1]))
    assert_same_rows(collect_results(deduped_df), list(brute_force_dedup(rows, 100)))
    assert collect_rows(remove_repeats(documents(large_spark, []))) == []


def test_job_hashes_retained_bytes(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed_spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, retained, removed_spans in brute_force_dedup(rows, 100)
    ]
    assert_same_rows(jobs.suffix_dedup(spark, sample_dir), expected)
