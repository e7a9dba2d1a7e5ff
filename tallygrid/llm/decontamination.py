"""Detect passages from evaluation benchmarks in training documents.

The benchmark's lookup tables are sent to the tasks to avoid shuffling the corpus. If the benchmark
is larger than `table_bytes`, its items are hash-partitioned and searched in one pass per partition.
All passes read the same materialised copy of the corpus and write only their matches, so storage
use doesn't grow with the number of passes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallygrid.llm.arrays import ROW_BYTES, merge_spans, slices
from tallygrid.llm.shards import Columns, Shards, find_row_positions
from tallygrid.llm.tasks import make_text_udf, with_struct_fields
from tallygrid.llm.wu_manber import PhraseSearch, TokenizedTexts
from tallygrid.sources.workspace import written

# Lookup tables are about six times the size of the items they index.
TABLE_BYTES = 8 << 20

_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add the columns `n_words`, `hits`, `items`, `n_hit` and `contaminated` to `docs`.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    search patterns are the word n-grams of length `window` in each `benchmark` item's `text`; a
    shorter item is a single pattern. `hits` holds the merged word spans (`start`, exclusive `end`)
    of all matches, and `n_hit` is their total length. `items` lists the distinct matched `item_id`s,
    sorted as strings. A document is `contaminated` if it has hits and they cover at least
    `min_percent` percent of its words.

    Null text in either table is treated as empty. Items with a null id produce hits but are omitted
    from `items`, and duplicate items count once. Each document is evaluated independently and in
    full, so duplicate rows and null ids are preserved. Existing columns with the same name as an
    output column are overwritten.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter("text != ''").distinct()
    benchmark_bytes = (
        items_df.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    n_passes = benchmark_bytes // table_bytes + 1

    bucket = pmod(xxhash64("item_id", "text"), n_passes)
    search_udfs = (
        _build_search_udf(items_df.filter(bucket == bucket_id), window)
        for bucket_id in range(n_passes)
    )
    result_df = (
        with_struct_fields(docs, next(search_udfs)("text"))
        if n_passes == 1
        else _run_search_passes(docs, search_udfs)
    )

    result_df = result_df.withColumn(
        "n_hit", expr("aggregate(hits, 0L, (n, h) -> n + h.end - h.start)")
    )
    meets_threshold = col("n_hit") * 100 >= col("n_words") * min_percent
    return result_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _build_search_udf(items_df: DataFrame, window: int) -> Callable[..., Column]:
    """Build a UDF that searches text for the given benchmark items.

    `items_df` is collected to the driver, so the caller must check its size first.
    """
    arrow_items = items_df.toArrow()
    search = PhraseSearch(arrow_items["text"].combine_chunks(), window)
    return make_text_udf(
        partial(_search_texts, search, arrow_items["item_id"].to_pylist()),
        _MATCH_SCHEMA,
    )


def _run_search_passes(
    docs: DataFrame, search_udfs: Iterable[Callable[..., Column]]
) -> DataFrame:
    """Run `search_udfs` sequentially and return `docs` with the merged matches."""
    passthrough = struct(docs.drop("n_words", "hits", "items")["*"]).withField(
        "text", lit("")
    )
    nested_df = docs.select(lit(0).alias("doc_id"), "text", passthrough.alias("others"))
    shards = Shards.of(nested_df, col("text").cast("binary"), others=col("others"))
    text = col("text").cast("string")

    def materialise_matches(search: Callable[..., Column]) -> DataFrame:
        matches_df = shards.rows.select("row", search(text).alias("found"))
        return written(
            matches_df.select("row", "found.hits", "found.items").filter(
                "size(hits) > 0"
            )
        )

    output_schema = (
        f"{shards.rows.select('text', 'others').schema.toDDL()}, {_MATCH_SCHEMA}"
    )
    findings = reduce(DataFrame.unionByName, map(materialise_matches, search_udfs))
    merged_df = shards.revisit(findings, _attach_matches, output_schema, "others")
    merged_df = merged_df.withColumn("others", col("others").withField("text", text))
    return merged_df.select("others.*", "n_words", "hits", "items")


def _search_texts(
    search: PhraseSearch, item_ids: list[str | None], texts: pa.Array
) -> list[tuple]:
    words = TokenizedTexts(texts)
    spans = defaultdict(list)
    items_by_text = defaultdict(set)
    for text_idx, start, end, items in search.occurrences(words):
        spans[text_idx].append((start, end))
        items_by_text[text_idx].add(items)
    matched_ids = {
        text_idx: {item_ids[item] for item in frozenset.union(*item_sets)}
        for text_idx, item_sets in items_by_text.items()
    }
    return list(
        zip(
            np.diff(words.first).tolist(),
            *_group_matches_by_text(len(texts), spans, matched_ids),
        )
    )


def _attach_matches(docs: pa.Table, findings: pa.Table) -> Iterator[Columns]:
    spans = defaultdict(list)
    matched_ids = defaultdict(set)
    for text_idx, finding in zip(
        find_row_positions(docs, findings).tolist(), findings.to_pylist()
    ):
        spans[text_idx] += [(hit["start"], hit["end"]) for hit in finding["hits"]]
        matched_ids[text_idx].update(finding["items"])
    texts, (hits, items) = docs["text"], _group_matches_by_text(
        len(docs), spans, matched_ids
    )
    word_counts = np.concatenate(
        [np.diff(TokenizedTexts(texts[chunk]).first) for chunk in slices(texts)]
    )
    yield {
        "text": texts,
        "others": docs["others"],
        "n_words": word_counts,
        "hits": hits,
        "items": items,
    }


def _group_matches_by_text(
    n_texts: int, spans: dict[int, list], matched_ids: dict[int, set]
) -> tuple[list, list]:
    """Return merged spans and sorted item ids per text, with empty lists for unmatched texts."""
    hits, items = [[]] * n_texts, [[]] * n_texts
    for text_idx, text_spans in spans.items():
        hits[text_idx] = list(zip(*merge_spans(*np.array(text_spans).T)))
        items[text_idx] = sorted(matched_ids[text_idx] - {None})
    return hits, items
