"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes (spark, docs, data_dir). All but the last return the columns of `docs`. See each
stage's operator for how edge cases are handled. All stages support empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tallygrid.llm.decontamination import find_contamination
from tallygrid.llm.jaccard_join import drop_near_duplicates
from tallygrid.llm.jobs import read_table
from tallygrid.llm.language_id import identify_languages, train_language_model
from tallygrid.llm.packing import pack_pieces
from tallygrid.llm.pii import mask_pii
from tallygrid.llm.tokens import token_ids_with_eot
from tallygrid.session import open_session
from tallygrid.sources.workspace import written

MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below `MIN_LANGUAGE_SHARE`.

    The model is trained on the `lang` column, and null labels are filled with its predictions. If
    there are no labelled documents to train on, all documents containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    accepted_df = identify_languages(_nest_metadata(docs), model).filter(
        col("score") >= MIN_LANGUAGE_SHARE
    )
    doc_with_lang = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return _unnest_metadata(accepted_df.withColumn("doc", doc_with_lang), docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark passages."""
    flagged_df = find_contamination(
        _nest_metadata(docs), read_table(spark, data_dir, "benchmark")
    )
    return _unnest_metadata(flagged_df.filter("NOT contaminated"), docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`. No rows are dropped."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, appending an end-of-text token to each document.

    Returns one row per piece, with its position and tokens.
    """
    return pack_pieces(docs, token_ids_with_eot("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so operator outputs cannot overwrite them."""
    return docs.select("text", struct(docs.drop("text")["*"]).alias("doc"))


def _unnest_metadata(nested_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return nested_df.select("text", "doc.*").to(reference_df.schema.toNullable())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed sequences")
    given = parser.parse_args()
    run(open_session(), given.data_dir).write.parquet(given.out_dir)
