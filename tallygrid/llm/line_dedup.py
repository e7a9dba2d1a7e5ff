"""Corpus-wide deduplication of lines or paragraphs.

Units are normalised, hashed and grouped by digest, and only the first occurrence is kept. Only
digests and offsets are shuffled. The first occurrence is found by partial aggregation and attached
with a salted join, so a line that appears in every document does not cause skew.

Hashing whole lines would miss a passage pasted into the middle of a line, so lines with several
sentences are hashed in chunks with content-defined boundaries.

Short lines can also match by chance. They are hashed and counted like any other line, then
distinguished from boilerplate and copied text by their frequency and adjacent content.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, make_valid_utf8, struct

from tallygrid.llm.arrays import iter_equal_runs, build_struct_lists
from tallygrid.llm.shards import Columns, Shards, find_row_positions
from tallygrid.llm.tasks import salted_join
from tallygrid.sources.workspace import written

# Separator pattern for each unit type. A paragraph ends at a blank line.
SEPARATORS = {"line": r"(\n)", "paragraph": r"(\n(?:[^\S\n]*+\n)++)"}

_SENTENCE_END = re.compile(r"[.!?]\s++")
_RESULT_SCHEMA = (
    "doc_id long, text string, "
    "removed array<struct<start: long, end: long, first_doc_id: long, first_start: long>>"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 30,
    rank: Column | None = None,
    in_parts: bool = True,
    common_from: int = 5,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the `removed` spans for each row of `docs`.

    Units are compared after NFC normalisation, lower-casing and collapsing whitespace. Blank units
    are always kept. Among equal units, the one with the lowest `rank` is kept (default `doc_id`,
    nulls last), with ties broken by row order and then text offset. The rest are duplicates.

    A duplicate of any length is removed if the unit occurs at least `common_from` times in the
    corpus. A run of one or more duplicates separated only by whitespace is also removed if it has
    at least `min_chars` normalised characters or covers the whole text. Short, rare duplicates next
    to original text are kept as coincidental matches; set `common_from=2` to remove them too.

    With `in_parts`, a line or paragraph is split before every sentence of at least `min_chars`
    characters except the first such sentence, and each part is a unit. A fully duplicated line or
    paragraph is still removed in full.

    `removed` lists `start` and `end` in code points of the original text, with the `first_doc_id`
    and `first_start` of the retained occurrence. A separator is removed only with its entire line.

    Each row is a separate document regardless of id, so duplicate rows are deduplicated against
    the first. Null and empty texts are unchanged. Other columns are ignored, and empty input
    produces empty output.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(SEPARATORS)}")
    rank = col("doc_id") if rank is None else rank
    shards = Shards.of(docs, make_valid_utf8("text"), rank=rank)
    rank_type = shards.rows.schema["rank"].dataType.simpleString()
    separator = re.compile(SEPARATORS[unit])
    units_df = shards.scan(
        partial(_extract_units, separator, min_chars, in_parts),
        f"digest binary, start long, end long, row long, doc_id long, rank {rank_type}",
        "doc_id",
        "rank",
    )
    units_df = written(units_df)

    sort_key = struct(
        isnull("rank").alias("unranked"), "rank", "row", "start", "doc_id"
    )
    groups_df = units_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    matched_df = salted_join(
        units_df, groups_df.filter("n > 1"), "digest", "inner", ["row", "start"]
    )
    duplicates_df = matched_df.filter(
        "row != first.row OR start != first.start"
    ).selectExpr(
        "row",
        "start",
        "end",
        "first.doc_id AS first_doc_id",
        "first.start AS first_start",
        f"n >= {common_from} AS common",
    )
    return shards.revisit(
        duplicates_df,
        partial(_remove_units, separator, min_chars),
        _RESULT_SCHEMA,
        "doc_id",
    )


def _normalise_text(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def _split_into_units(
    line: str, min_chars: int, in_parts: bool
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, normalised text) for each unit of a line or paragraph."""
    sentence_ends = (
        [match.end() for match in _SENTENCE_END.finditer(line)] if in_parts else []
    )
    unit_start = 0
    sentences = []
    has_long_sentence = False
    for start, end in pairwise([0, *sentence_ends, len(line)]):
        if sentence := _normalise_text(line[start:end]):
            if len(sentence) >= min_chars:
                if has_long_sentence:
                    yield unit_start, start, " ".join(sentences)
                    unit_start, sentences = start, []
                has_long_sentence = True
            sentences.append(sentence)
    yield unit_start, len(line), " ".join(sentences)


def _extract_units(
    separator: re.Pattern, min_chars: int, in_parts: bool, docs: pa.RecordBatch
) -> Iterator[Columns]:
    records = []
    for doc_index, text in enumerate(docs["text"].to_pylist()):
        segments, offset = [*separator.split(text or ""), ""], 0
        for line, line_ending in zip(segments[0::2], segments[1::2]):
            records += [
                (
                    doc_index,
                    xxhash.xxh3_128_digest(unit.encode()),
                    offset + start,
                    offset + end,
                )
                for start, end, unit in _split_into_units(line, min_chars, in_parts)
                if unit
            ]
            offset += len(line) + len(line_ending)
    if records:
        doc_indices, digests, starts, ends = map(list, zip(*records))
        doc_columns = {
            name: docs[name].take(doc_indices) for name in ("row", "doc_id", "rank")
        }
        yield {"digest": digests, "start": starts, "end": ends, **doc_columns}


def _find_duplicate_runs(
    text: str, starts: list[int], ends: list[int], min_chars: int
) -> Iterator[slice]:
    """Yield runs of adjacent duplicates that total at least `min_chars` or cover the whole text."""
    boundaries = [
        i for i in range(1, len(starts)) if text[ends[i - 1] : starts[i]].strip()
    ]
    for run_start, run_stop in pairwise([0, *boundaries, len(starts)]):
        passage = text[starts[run_start] : ends[run_stop - 1]]
        is_whole_text = not boundaries and passage.strip() == text.strip()
        if is_whole_text or len(_normalise_text(passage)) >= min_chars:
            yield slice(run_start, run_stop)


def _compute_removal_mask(
    texts: list[str], doc_indices: np.ndarray, later: pa.Table, min_chars: int
) -> np.ndarray:
    """Return a mask of the duplicates that are frequent or part of a copied passage.

    The duplicates in `later` must be sorted by document and start offset.
    """
    starts = later["start"].to_numpy().tolist()
    ends = later["end"].to_numpy().tolist()
    removal_mask = later["common"].to_numpy().copy()
    for doc_slice in iter_equal_runs(doc_indices):
        for run in _find_duplicate_runs(
            texts[doc_indices[doc_slice.start]],
            starts[doc_slice],
            ends[doc_slice],
            min_chars,
        ):
            removal_mask[doc_slice][run] = True
    return removal_mask


def _remove_units(
    separator: re.Pattern, min_chars: int, docs: pa.Table, later: pa.Table
) -> Iterator[Columns]:
    later = later.sort_by([("row", "ascending"), ("start", "ascending")])
    doc_indices = find_row_positions(docs, later)
    texts = docs["text"].to_pylist()
    removal_mask = _compute_removal_mask(texts, doc_indices, later, min_chars)
    later, doc_indices = later.filter(removal_mask), doc_indices[removal_mask]
    starts = later["start"].to_numpy().tolist()
    ends = later["end"].to_numpy().tolist()
    for doc_slice in iter_equal_runs(doc_indices):
        text, prev_end, from_line_start = texts[doc_indices[doc_slice.start]], 0, True
        for i in range(doc_slice.start, doc_slice.stop):
            if starts[i] != prev_end:
                from_line_start = text[starts[i] - 1] == "\n"
            if from_line_start and (line_ending := separator.match(text, ends[i])):
                ends[i] = line_ending.end()
            prev_end = ends[i]
        retained_spans = zip([0, *ends[doc_slice]], [*starts[doc_slice], None])
        texts[doc_indices[doc_slice.start]] = "".join(
            text[start:end] for start, end in retained_spans
        )
    first_occurrences = {
        name: later[name].combine_chunks() for name in ("first_doc_id", "first_start")
    }
    starts = pa.array(starts, pa.int64())
    ends = pa.array(ends, pa.int64())
    removed = build_struct_lists(
        doc_indices, len(docs), start=starts, end=ends, **first_occurrences
    )
    yield {"doc_id": docs["doc_id"], "text": texts, "removed": removed}
