"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema. Null and empty texts pass the filters and are
dropped during mixing, which samples words. Deduplication also drops rows with a null id and keeps
only one row per id. Empty input produces empty output. Stages that modify the text recompute
``n_chars``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tripyard.llm.documents import read_corpus_table
from tripyard.llm.mixing import mix_sources
from tripyard.llm.near_duplicates import drop_near_duplicates
from tripyard.llm.packing import assemble_sequences, pack
from tripyard.llm.queries import (
    cycling_weights,
    train_toxicity_model,
    tokenize_with_word_vocab,
)
from tripyard.llm.secrets import redact_secrets, scan_secrets
from tripyard.llm.toxicity import drop_toxic
from tripyard.session import build_session
from tripyard.workspace import materialize, temporary_workspace


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels in ``data_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(redact_secrets(scan_secrets(docs)))


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Oversampled documents are repeated with the same id."""
    return _recompute_n_chars(mix_sources(docs, cycling_weights).passages())


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and return its pieces with their token ids, checksum and sequence position."""
    return pack(tokenize_with_word_vocab(docs)).withColumn("ids_crc32", crc32("ids"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", resample_sources),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with temporary_workspace(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
