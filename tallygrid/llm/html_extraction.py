"""Extracts the main text of web pages.

A page is modelled as a sequence of DOM leaf blocks. A conditional random field (CRF), trained on
labelled pages, scores each block using its text and its ancestors' tags and attributes. Viterbi
decoding then finds the most probable sequence of main-text and boilerplate labels.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, octet_length

from tallygrid.llm.crf import ChainCrf, SequenceBatch, split_by_sequence
from tallygrid.llm.html_blocks import describe_blocks, features
from tallygrid.llm.samples import collect_sample, turn
from tallygrid.llm.tasks import make_text_udf

BLOCK_SEPARATOR = "\n\n"

_TRAINING_PASSES = 80


@dataclass(frozen=True)
class Extractor:
    """A trained CRF (`field`) and its feature-to-index map (`numbers`). Label 1 is main text."""

    numbers: dict[str, int]
    field: ChainCrf


def train_extractor(
    labelled: DataFrame, max_pages: int = 1000, max_page_bytes: int = 200_000
) -> Extractor:
    """Fit an extractor on the driver from pages with `html` and `main_text` columns.

    `main_text` is the expected output of `extract_main_text`. Up to `max_pages` pages of at most
    `max_page_bytes` each are sampled by hash. Rows with a null in either column are ignored.

    Raises:
        ValueError: none of the sampled pages contains text.
    """
    eligible = labelled.select("html", "main_text").dropna()
    eligible = eligible.filter(octet_length("html") <= max_page_bytes)
    [(n_pages,)] = eligible.agg(approx_count_distinct("html")).collect()
    sample = collect_sample(
        eligible.select("*", turn("html", among=n_pages)), max_pages
    )
    pages = [describe_blocks(row.html) for row in sample]
    labels = []
    for row, page in zip(sample, pages):
        main_blocks = {
            " ".join(block.split()) for block in row.main_text.split(BLOCK_SEPARATOR)
        }
        labels += [int(text in main_blocks) for text, _ in page]
    if not labels:
        raise ValueError("the labelled pages hold no text to learn from")

    feature_names = {
        name
        for page in pages
        for _, descriptor in page
        for name in features(descriptor)
    }
    feature_ids = {name: index for index, name in enumerate(sorted(feature_names))}
    batch = _build_sequence_batch(pages, feature_ids)
    shape = (2, len(feature_ids))
    return Extractor(
        feature_ids, ChainCrf.fit(batch, np.array(labels), shape, _TRAINING_PASSES)
    )


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a `text` column with the main blocks of the full `html`, in order, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. A
    page that is null, empty or has no main text yields an empty string. Rows are processed
    independently, so duplicate rows and null ids pass through and there is no shuffle. An existing
    `text` column is replaced.
    """

    def extract_batch(htmls: pa.Array) -> list[str]:
        parsed_pages = [describe_blocks(html or "") for html in htmls.to_pylist()]
        batch = _build_sequence_batch(parsed_pages, extractor.numbers)
        labels = split_by_sequence(batch, extractor.field.viterbi(batch))
        return [
            BLOCK_SEPARATOR.join(text for text, _ in compress(page, is_main))
            for page, is_main in zip(parsed_pages, labels)
        ]

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))


def _build_sequence_batch(
    pages: list[list[tuple[str, tuple]]], feature_ids: dict[str, int]
) -> SequenceBatch:
    descriptor_to_id: dict[tuple, int] = {}
    ids = [
        descriptor_to_id.setdefault(descriptor, len(descriptor_to_id))
        for page in pages
        for _, descriptor in page
    ]
    active_features = [
        (feature_ids[name], descriptor_id)
        for descriptor, descriptor_id in descriptor_to_id.items()
        for name in features(descriptor)
        if name in feature_ids
    ]
    lengths = np.array([len(page) for page in pages])
    return SequenceBatch(
        lengths,
        np.array(ids, int),
        len(descriptor_to_id),
        *np.array(active_features, int).reshape(-1, 2).T,
    )
