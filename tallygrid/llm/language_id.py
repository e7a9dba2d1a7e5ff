"""Word-level language identification with support for code-switching.

A conditional random field (CRF) scores each word using prefix, suffix, character n-gram and lexicon
features. Learned transitions help label ambiguous words from their neighbours. Forward-backward
gives per-word posteriors, and each document is assigned the language with the highest total.

Training labels are per document, not per word, so the CRF learns language switches from synthetic
sequences built by splicing together runs of words from different documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
)

from tallygrid.llm import arrays
from tallygrid.llm.crf import ChainCrf, SequenceBatch
from tallygrid.llm.samples import collect_sample, turn
from tallygrid.llm.tasks import make_text_udf, with_struct_fields
from tallygrid.operators.skew import Lookup

UNDETERMINED = "und"

_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)
_HASH_BITS = 17
_MIN_LEXICON_PASSAGES = 3
_MIN_ALPHABET_SHARE = 0.02
_MEAN_RUN_WORDS = 20
_SEQUENCE_WORDS = 100
_TRAINING_PASSES = 30
_SLICE_BYTES = 3 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, per-language hashes of common words, the known alphabet and the CRF."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    alphabet: tuple[int, ...]
    field: ChainCrf | None


def train_language_model(
    labelled_df: DataFrame, max_passages: int = 2000, passage_chars: int = 400
) -> LanguageModel:
    """Train a model on the driver using the `text` and `lang` of at most `max_passages` rows.

    Each row contributes one passage of up to `passage_chars` characters at a hash-derived offset.
    Rows are sampled by text hash and balanced across languages where enough rows exist, so the
    model is independent of ids, row order and partitioning. Duplicate rows count once, and rows
    with no language or no letters are ignored. If no rows remain, the model always predicts `und`.
    """
    cleaned_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    lang_counts = Lookup.of(
        cleaned_df.groupBy("lang").agg(approx_count_distinct("text").alias("n")), "lang"
    )
    start = (
        pmod(F.hash("text"), greatest(length("text") - passage_chars + 1, lit(1))) + 1
    )
    candidates_df = cleaned_df.join(lang_counts.side, "lang").select(
        turn("text", among=col("n")),
        "lang",
        substring("text", start, passage_chars).alias("text"),
    )
    sample = [
        row
        for row in collect_sample(candidates_df, max_passages)
        if any(map(str.isalpha, row.text or ""))
    ]
    words = _TokenizedTexts(pa.array([row.text for row in sample], pa.string()))
    if not words.n_kinds:
        return LanguageModel((), (), (), None)

    languages = tuple(sorted({row.lang for row in sample}))
    passage_ids = np.repeat(np.arange(len(sample)), words.lengths)
    labels = np.array([languages.index(row.lang) for row in sample])[passage_ids]
    _, unique_indices = np.unique(
        passage_ids * words.n_kinds + words.kinds, return_index=True
    )
    lexicons = []
    for label in range(len(languages)):
        doc_freq = np.bincount(
            words.kinds[unique_indices[labels[unique_indices] == label]],
            None,
            words.n_kinds,
        )
        lexicons.append(words.hashes[doc_freq >= _MIN_LEXICON_PASSAGES])

    order, lengths = _splice_passages(passage_ids)
    sequences = replace(
        words.chains(lexicons), kinds=words.kinds[order], lengths=lengths
    )
    shape = len(languages), (1 << _HASH_BITS) + len(languages)
    crf = ChainCrf.fit(sequences, labels[order], shape, _TRAINING_PASSES, penalty=3.0)
    return LanguageModel(languages, tuple(lexicons), _build_alphabet(sample), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` to `docs`, based only on the full `text`.

    `score` is the expected fraction of words in `lang_pred`; ties between languages are broken
    alphabetically. `lang_spans` lists runs of words with the same most probable `lang` (`start` and
    exclusive `end`, in code points). Null text or text without letters gets `und`, score 0 and no
    spans. Rows are processed independently, so duplicate rows and null ids pass through and there
    is no shuffle. Existing columns with the same names are overwritten.

    Words with no letters from the model's alphabet are labelled `und` and lower the score, down to
    0 for text written entirely in an unknown script.
    """
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(model, texts), _PREDICTION_SCHEMA, _SLICE_BYTES
    )
    return with_struct_fields(docs, predict_udf("text"))


class _TokenizedTexts:
    """Texts split into lower-cased words: runs of letters and marks with at least one letter."""

    def __init__(self, texts: pa.Array):
        texts = [text or "" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
        is_present[code_points] = True
        lowercase_map = np.zeros(len(is_present), np.uint32)
        is_letter = np.zeros(len(is_present), bool)
        for char in map(chr, np.flatnonzero(is_present)):
            if unicodedata.category(char)[0] in "LM":
                lowercase_map[ord(char)], is_letter[ord(char)] = (
                    ord(char.lower()[0]),
                    char.isalpha(),
                )
        lowercased = lowercase_map[code_points]
        starts, ends = arrays.find_true_runs(lowercased > 0)
        offset_buffer = pa.py_buffer(
            np.concatenate([[0], 4 * np.cumsum(ends - starts)])
        )
        buffers = [None, offset_buffer, pa.py_buffer(lowercased[lowercased > 0])]
        has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).filter(
            has_letter
        )
        words = words.dictionary_encode()

        self.origins = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        self.lengths = np.diff(np.searchsorted(self.starts, self.origins))
        self.kinds = words.indices.to_numpy()
        self.n_kinds = len(words.dictionary)

        # Features are computed once for each distinct word.
        _, offset_buffer, data_buffer = words.dictionary.buffers()
        self._bounds = np.frombuffer(offset_buffer, np.int64, self.n_kinds + 1) // 4
        self._letters = np.frombuffer(data_buffer, np.uint32, self._bounds[-1])
        self._spans = arrays.SpanHashes(self._letters)
        self.hashes = self._spans.of(self._bounds[:-1], self._bounds[1:])

    def written_in(self, alphabet: tuple[int, ...]) -> np.ndarray:
        """Return a mask of the words that contain at least one code point from `alphabet`."""
        in_alphabet = np.isin(self._letters, alphabet)
        return np.logical_or.reduceat(in_alphabet, self._bounds[:-1])[self.kinds]

    def chains(self, lexicons: tuple[np.ndarray, ...]) -> SequenceBatch:
        """Build one CRF sequence per text, with affix, n-gram and lexicon features."""
        starts = self._bounds[:-1]
        ends = self._bounds[1:]
        vocab_ids = np.arange(self.n_kinds)
        hashed = []
        for n in _AFFIX_LENGTHS:
            hashed.append(
                (self._spans.of(starts, np.minimum(starts + n, ends)), vocab_ids)
            )
            hashed.append(
                (~self._spans.of(np.maximum(ends - n, starts), ends), vocab_ids)
            )
        word_ids = np.repeat(vocab_ids, ends - starts)
        for n in _NGRAM_LENGTHS:
            hashes = self._spans.sliding(n)
            within_word = word_ids[: len(hashes)] == word_ids[n - 1 :]
            hashed.append((hashes[within_word], word_ids[n - 1 :][within_word]))
        feature_groups = [
            ((hashes >> (64 - _HASH_BITS)).view(np.int64), ids)
            for hashes, ids in hashed
        ]
        for label, lexicon in enumerate(lexicons):
            matched_ids = np.flatnonzero(
                np.isin(self.hashes, lexicon, assume_unique=True)
            )
            feature_groups.append(
                (np.full(len(matched_ids), (1 << _HASH_BITS) + label), matched_ids)
            )
        features, word_ids = map(np.concatenate, zip(*feature_groups))
        return SequenceBatch(self.lengths, self.kinds, self.n_kinds, features, word_ids)


def _build_alphabet(sample: list[Row]) -> tuple[int, ...]:
    """Return the code points in at least `_MIN_ALPHABET_SHARE` of any one language's passages."""
    passage_counts = Counter(row.lang for row in sample)
    char_counts = Counter(
        (row.lang, char) for row in sample for char in set(row.text.lower())
    )
    alphabet = {
        ord(char)
        for (lang, char), n in char_counts.items()
        if n >= _MIN_ALPHABET_SHARE * passage_counts[lang]
    }
    return tuple(sorted(alphabet))


def _splice_passages(passage_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of words across passages and return the word order and sequence lengths."""
    rng = np.random.default_rng(0)
    n_words = len(passage_ids)
    split_points = np.flatnonzero(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    starts = np.union1d(split_points, arrays.find_run_starts(passage_ids))
    run_order = rng.permutation(len(starts))
    order = arrays.concat_ranges(
        starts[run_order], np.diff(starts, append=n_words)[run_order]
    )
    return order, np.diff(np.arange(0, n_words, _SEQUENCE_WORDS), append=n_words)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array | list:
    words = _TokenizedTexts(texts)
    if model.field is None or not words.n_kinds:
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    in_alphabet = words.written_in(model.alphabet)
    posteriors = (
        model.field.marginals(words.chains(model.lexicons)) * in_alphabet[:, None]
    )
    doc_indices = np.repeat(np.arange(len(texts)), words.lengths)
    expected_counts = np.array(
        [np.bincount(doc_indices, column, len(texts)) for column in posteriors.T]
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    doc_labels = np.where(
        words.lengths > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    scores = np.round(expected_counts.max(axis=0) / np.maximum(words.lengths, 1), 4)

    word_labels = np.where(in_alphabet, posteriors.argmax(axis=1), len(model.languages))
    first_words = arrays.find_run_starts(doc_indices * len(label_names) + word_labels)
    last_words = np.append(first_words[1:], len(word_labels)) - 1
    doc_offsets = words.origins[doc_indices[first_words]]
    spans = arrays.build_struct_lists(
        doc_indices[first_words],
        len(texts),
        start=words.starts[first_words] - doc_offsets,
        end=words.ends[last_words] - doc_offsets,
        lang=label_names.take(word_labels[first_words]),
    )
    columns = {
        "lang_pred": label_names.take(doc_labels),
        "score": scores,
        "lang_spans": spans,
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
