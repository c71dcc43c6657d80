"""Queries that run the corpus operators on a directory of tables. Each query takes ``(spark, data_dir)``."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripyard.functions.sql import aliased_columns
from tripyard.llm.divergence import evaluate_quality
from tripyard.llm.documents import IS_HELD_OUT, read_corpus_table, read_training_labels
from tripyard.llm.license_texts import FAMILY_NAMES
from tripyard.llm.licenses import scan_licenses
from tripyard.llm.mixing import Source, mix_sources
from tripyard.llm.near_duplicates import find_near_duplicates
from tripyard.llm.packing import pack, tokenize
from tripyard.llm.search import build_index, search
from tripyard.llm.secrets import SECRET_PATTERNS, scan_secrets
from tripyard.llm.site_quality import classify_quality, fit_quality
from tripyard.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from tripyard.llm.url_templates import Rule, filter_urls

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Keywords typical of gambling, adult, drug, loan and piracy sites.
UNWANTED_TOPICS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "porn",
    "xxx",
    "adult",
    "viagra",
    "pills",
    "payday",
    "warez",
)

TOKENIZER_NAME = "word_bpe_49k.json"


def cycling_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to ``sources`` in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def tokenize_with_word_vocab(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` with the word-level vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return tokenize(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        word_by_word=True,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the stored documents, excluding held-out labels."""
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its URL template.

    The stored pages are unlabeled, so an ``UNWANTED_TOPICS`` keyword in the URL serves as a weak label.
    An isolated match does not block a URL; a template is rejected only if most of its pages match.
    """
    has_unwanted_topic = col("url").rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(UNWANTED_TOPICS)})(?![a-z])"
    )
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, has_unwanted_topic
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, divergences from its language, and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix using :func:`cycling_weights`."""
    usage_df = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cycling_weights
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose ID is divisible by 20."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search(build_index(docs), docs.filter("doc_id % 20 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select("doc.doc_id", "score", "hits").selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
        "size(hits) AS n_hits",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and highest span similarity. Base columns cover only family name matches."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.selectExpr(
        "*", f"filter(spans, span -> span.template < {len(FAMILY_NAMES)}) AS base"
    ).select(
        "doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.first_word)",
            last_word="array_max(base.first_word)",
            base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
            labels="array_join(sort_array(array_distinct(spans.label)), ',')",
            score="coalesce(array_max(spans.similarity), 0D)",
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document. The counts and digest cover only pattern matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}')))"
        for rule in SECRET_PATTERNS
    }
    digest = f"sha2({format_spans_sql(f'filter(spans, span -> span.rank < {len(SECRET_PATTERNS)})')}, 256)"
    scanned_df = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc.doc_id",
        *aliased_columns(**counts, base_sha256=digest, spans=format_spans_sql("spans")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share at least 85% of their three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumnsRenamed(
        {"source": "host", "lang": "path"}
    )
    scored_df = classify_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    )
    return scored_df.selectExpr(
        "doc_id",
        "score",
        "kept",
        "evidence",
        "host_rate",
        "path_rate",
        f"{IS_HELD_OUT} AS held_out",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_with_word_vocab(read_corpus_table(spark, data_dir, "documents"))
    return pack(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))
