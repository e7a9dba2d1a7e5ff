"""Jobs that run the corpus operators on the tables in a data directory with default parameters.

Each job takes (spark, data_dir). Large outputs are summarised as counts and digests so that runs
can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from tallygrid.llm.decontamination import find_contamination
from tallygrid.llm.embedding_dedup import cluster_embeddings
from tallygrid.llm.jaccard_join import cluster_by_jaccard
from tallygrid.llm.language_id import identify_languages, train_language_model
from tallygrid.llm.line_dedup import remove_repeated_units
from tallygrid.llm.packing import pack_pieces
from tallygrid.llm.pii import find_pii
from tallygrid.llm.suffix_dedup import remove_repeats
from tallygrid.llm.tokens import token_ids_with_eot
from tallygrid.sources.tables import table_path

BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""
    base_spans = F.filter("pii", lambda span: span.kind.isin(*BASE_PII_KINDS))
    counts = [
        f"bigint(size(filter(pii, s -> s.kind = '{k}'))) AS n_{k}"
        for k in BASE_PII_KINDS
    ]
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(expr, counts),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document's text and removed spans."""
    return remove_repeated_units(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS n_removed",
        "aggregate(removed, 0L, (n, r) -> n + r.end - r.start) AS n_chars_removed",
        "array_join(transform(removed, r -> concat_ws(':', r.start, r.end)), ',') AS removed_spans",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training.

    The split uses the CRC32 of `doc_id`. Documents with a null id are never held out.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "bigint(size(lang_spans)) AS n_spans",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document counts and a digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and link count."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's tokens, including the end-of-text token, into training sequences."""
    return pack_pieces(
        read_table(spark, data_dir, "documents"), token_ids_with_eot("text")
    )
