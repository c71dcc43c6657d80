"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df
from tripyard.llm.documents import SCHEMAS
from tripyard.sources.tables import table_path

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "ber",
    "dan",
    "fel",
    "gor",
]
_FUNCTION_WORDS = ["the", "the", "the", "of", "of", "and", "to", "in"]

# Tokenization edge cases: null, blank text, non-ASCII whitespace, non-BMP characters and special lowercase mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "a b c\x1cd\x85e f",
    "😀 𝒳y\r\nÉCOLE İ K ΟΔΟΣ",
    "x\x00y",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_docs_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: str | None
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add map columns, which Spark can neither compare nor hash, for each of ``names`` and for ``a.b c``."""
    return df.withColumns(
        {name: create_map(lit("made"), lit("up")) for name in [*names, "a.b c"]}
    )


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()
