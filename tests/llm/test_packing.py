import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql.functions import col

from tallygrid.llm import jobs, tokens
from tallygrid.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_pieces,
    pack_tokens,
)
from tests.llm.support import (
    documents,
    make_df,
    generate_text,
    decode_packed_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

COSTS = {16: 20, 32: 36, 64: 68}


def pack(spark, sizes, partitions=1, **options):
    docs = with_clashing_columns(make_df(spark, sizes, "doc_id long, size long"))
    return collect_rows(
        pack_documents(docs.repartition(partitions), col("size"), COSTS, **options)
    )


def padded_tokens(placements, lengths):
    """Return the total token count, including padding.

    Assert that each sequence has contiguous pieces and uses the shortest length that fits them.
    """
    sequences = defaultdict(list)
    for sequence_id, length, offset, _, _, n_tokens in sorted(
        placements, key=lambda row: row[:3]
    ):
        sequences[sequence_id, length].append((offset, n_tokens))
    for (_, length), pieces in sequences.items():
        *offsets, used_tokens = accumulate((n for _, n in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces]
        assert length == min(n for n in lengths if n >= used_tokens)
    return sum(length for _, length in sequences)


def test_best_fit_picks_tightest_bin_opens_cheapest_and_downsizes():
    assert pack_best_fit([60, 40, 30, 22, 2], COSTS) == [
        (64, [0]),
        (64, [1, 3, 4]),
        (32, [2]),
    ]
    superlinear_costs = {16: 16, 64: 400}
    assert pack_best_fit([60, 9, 9, 7], superlinear_costs) == [
        (64, [0]),
        (16, [1, 3]),
        (16, [2]),
    ]


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [(i, rng.choice([7, 7, rng.randint(1, 150)])) for i in range(3000)]
    sizes += [(None, 5), (1, 64), (1, 64), (-1, None), (-2, 0), (-3, 100_000)]
    placements = pack(spark, sizes, pool_pieces=1000)
    pieces = [
        (i, start, min(64, n - start))
        for i, n in sizes
        for start in range(0, n or 0, 64)
    ]
    assert_same_rows([row[3:] for row in placements], pieces)
    assert padded_tokens(placements, COSTS) < 1.03 * sum(piece[2] for piece in pieces)
    assert_same_rows(
        pack(spark, sizes[::-1], partitions=5, pool_pieces=1000), placements
    )
    assert pack(spark, []) == []


def test_distributes_duplicate_rows_evenly_across_pools(spark):
    placements = pack(spark, [(None, 8)] * 1003, pool_pieces=101)
    assert (
        sorted(Counter(row[0] % 10 for row in placements).values())
        == [100] * 7 + [101] * 3
    )


def test_packed_sequences_decode_to_original_texts(spark):
    rows = [(i, generate_text(i, i % 40)) for i in range(200)]
    rows += [(None, "no id"), (200, None), (201, "twice 😀"), (201, "twice 😀")]
    rows += [(202, generate_text(0, 20_000))]
    token_bytes = {rank: token for token, rank in tokens.read_ranks().items()}

    def collect_sequences(input_rows):
        ids = tokens.token_ids("text")
        return pack_tokens(
            documents(spark, input_rows), ids, -1, COSTS, pool_tokens=20_000
        ).collect()

    placements, pieces_by_doc = [], defaultdict(list)
    for sequence_id, ids, pieces in collect_sequences(rows):
        assert set(ids[sum(piece.n_tokens for piece in pieces) :]) <= {-1}
        for offset, doc_id, token_start, n_tokens in pieces:
            placements.append(
                (sequence_id, len(ids), offset, doc_id, token_start, n_tokens)
            )
            pieces_by_doc[doc_id].append((token_start, ids[offset : offset + n_tokens]))
    assert padded_tokens(placements, COSTS) < 1.03 * sum(row[5] for row in placements)
    for doc_id in dict(rows):
        decoded = b"".join(
            token_bytes[token]
            for _, ids in sorted(pieces_by_doc[doc_id])
            for token in ids
        )
        assert decoded.decode() == "".join(
            text or "" for source_id, text in rows if source_id == doc_id
        )
    assert collect_sequences([]) == []


def test_job_outputs_tokens_for_every_document(spark, tmp_path):
    rows = [(1, generate_text(1, 5000)), (2, "short 😀"), (3, ""), (None, "no id")]
    documents(spark, [*rows, (4, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert decode_packed_texts(jobs.sequence_packing(spark, str(tmp_path))) == dict(
        [*rows, (4, "")]
    )


def test_pack_pieces_is_independent_of_partitioning_and_distributes_duplicates(spark):
    def collect_pieces(rows, partitions=1):
        docs = make_df(spark, rows, "doc_id long, ids array<int>").repartition(
            partitions
        )
        return sorted(pack_pieces(docs, col("ids"), COSTS, pool_tokens=7300).collect())

    rows = [(i % 150 or None, list(range(i % 100))) for i in range(400)]
    assert collect_pieces(rows) == collect_pieces(rows[::-1], partitions=5)
    pool_sizes = Counter(
        piece.sequence_id % 10 for piece in collect_pieces([(None, [1] * 8)] * 1000)
    )
    assert (
        len(pool_sizes) == 10
        and pool_sizes.total() == 1000
        and max(pool_sizes.values()) < 150
    )


def test_token_counts_and_ids_match_whole_text_encoding(spark):
    rng = random.Random(1)
    fragments = [*" \n\t\xa0é😀.'s7", "  ", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [None, "", generate_text(1, 50_000), " " * 1_100_000 + "x"]
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=tokens.SPLIT_PATTERN,
        mergeable_ranks=tokens.read_ranks(),
        special_tokens={},
    )
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", tokens.token_count("text")
    )
    expected = [len(encoding.encode_ordinary(text or "")) for text in texts]
    assert_same_rows(counts_df, list(enumerate(expected)))
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", tokens.token_ids("text")
    )
    expected = [encoding.encode_ordinary(text or "") for text in texts]
    assert dict(encoded_df.collect()) == dict(enumerate(expected))


def test_word_encoding_uses_one_call_per_batch_and_matches_whole_text_encoding(
    monkeypatch,
):
    # Synthetic texts that mix every kind of whitespace with letters, punctuation and contractions.
    rng = random.Random(2)
    fragments = [
        *"  \n\n\t\r\x1c\x00\x85\xa0\u1680\u2003\u205f\u3000éàЖ中😀.,'~sred7Z",
        "~ ",
        "'ll",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    ranks = tokens.read_ranks()
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        [*reference_encoding.encode_ordinary(text), len(ranks)] for text in texts
    ]

    calls = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def encode_spy(encoding, text, **options):
        calls.append(text)
        return original_encode(encoding, text, **options)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    batches = map(pa.array, (texts[:9000], texts[9000:], texts))
    encoded = pa.chunked_array(tokens._encode_batches(batches, ranks, [len(ranks)]))
    assert encoded.to_pylist() == expected * 2
    assert [bool(text) for text in calls] == [True, True, False]


def test_job_padding_overhead_is_below_one_percent(spark, sample_dir):
    placements = collect_rows(jobs.sequence_packing(spark, sample_dir).drop("tokens"))
    assert (
        len({row[3] for row in placements})
        == jobs.read_table(spark, sample_dir, "documents").count()
    )
    assert padded_tokens(placements, [512, 1024, 2048, 4096, 8192]) < 1.01 * sum(
        r[5] for r in placements
    )
