"""Corpus table readers and the document ID and label handling shared by the operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from tripyard.functions.sql import aliased_columns, quote_identifier
from tripyard.operators.joins import Lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.sources.tables import table_path
from tripyard.workspace import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality long, toxic long",
}

# Selects the 25% holdout set, whose labels must not be used for training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"

MAX_TRAINING_ROWS = 20_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column`` (as ``label``) from the labels table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(f"NOT ({IS_HELD_OUT})").select(
        "doc_id", col(label_column).alias("label")
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ID hash, returning ``example``, ``text`` and ``label`` (0 or 1).

    Null IDs and labels are ignored, and null text is treated as empty. Examples are deduplicated by ID
    and by text so that duplicates do not dominate training; conflicting labels resolve to 1.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(label="max(int(boolean(label)))")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_df = labelled_df.groupBy("doc_id", "label").agg(
        *aliased_columns(text="max(text)")
    )
    return repartition_if_small(
        materialize(
            deduped_df.groupBy("text").agg(
                *aliased_columns(example="min(doc_id)", label="max(label)")
            )
        )
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` for operators that use ``doc_id`` as a unique key.

    Rows with a null ID are dropped. For duplicate IDs, the row with the lexicographically greatest text is kept.
    Only IDs are shuffled to detect duplicates; full rows are shuffled only for the duplicated IDs.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    counts = docs_with_id.groupBy("doc_id").agg(*aliased_columns(copies="count(*)"))
    duplicate_ids = Lookup.computed(
        counts.filter("copies > 1").select("doc_id"), ids="count(*)"
    )
    if not duplicate_ids.measures["ids"]:
        return docs_with_id
    row_struct = f"struct({', '.join(map(quote_identifier, docs.columns))})"
    duplicates_df = docs_with_id.join(duplicate_ids.hinted, "doc_id", "semi")
    deduped_df = duplicates_df.groupBy("doc_id").agg(
        *aliased_columns(
            chosen=f"max_by({row_struct}, struct(text, to_json({row_struct})))"
        )
    )
    return deduped_df.select("chosen.*").unionByName(
        docs_with_id.join(duplicate_ids.hinted, "doc_id", "anti")
    )
