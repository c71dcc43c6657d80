"""Document quality classifier that combines text features with hierarchical host and path priors."""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tripyard.functions.sql import aliased_columns
from tripyard.llm.documents import MAX_TRAINING_ROWS, sample_training_data
from tripyard.llm.words import WordCache, TokenizedTexts, slice_by_bytes
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize, materialize_with_metrics

WORD_BUCKETS = 64

_WORD_TRAITS, _TEXT_TRAITS = 8, 5
_NUM_FEATURES = _WORD_TRAITS + _TEXT_TRAITS + WORD_BUCKETS

# Bounds on a group's prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6
# Cap the site prior so that strong document-level evidence can always override it.
_MAX_SITE_CERTAINTY = 0.99
_MIN_RELIABILITY = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over :func:`extract_text_features`, with the positive rate of its training data."""

    weights: tuple[float, ...]
    intercept: float
    good_share: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` documents that have a ``label`` (1 = good) in ``labels``.

    Feature vectors are collected to the driver; the text stays on the executors. With no labels,
    returns a neutral model that gives every text zero evidence.
    """

    @arrow_udf("array<float>")
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in extract_text_features(batches):
            yield pa.array(list(features), pa.list_(pa.float32()))

    training_df = sample_training_data(docs, labels, max_rows).select(
        "example", "label", features_udf("text").alias("features")
    )
    examples = training_df.toArrow().sort_by("example")
    if not len(examples):
        return QualityModel((0.0,) * _NUM_FEATURES, 0.0, 0.5)
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )
    targets = examples["label"].to_numpy()
    # The floor on the scale keeps hashed word features small, so they are regularized more than the few dense features.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
    *weights, intercept = _fit_logistic_regression(design_matrix, targets, l2_penalty)
    weights = np.array(weights) / scale
    positive_rate = (targets.sum() + 1) / (len(targets) + 2)
    return QualityModel(
        tuple(weights.tolist()), float(intercept - weights @ mean), float(positive_rate)
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``host``, ``path``) from its text and its site prior.

    ``path`` identifies a section of the host, such as the first URL path segment. Returns the columns of
    :func:`pool_evidence` plus ``kept``, which is true when ``score`` is at least ``threshold``.

    Null text is treated as empty. Duplicate rows and rows with null ids are preserved, and each contributes
    to its site's statistics. Other columns are ignored. Empty input produces empty output.
    """
    prior_log_odds = math.log(model.good_share / (1 - model.good_share))

    @arrow_udf("double")
    def evidence_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in extract_text_features(batches):
            yield pa.array(
                features @ np.array(model.weights) + (model.intercept - prior_log_odds)
            )

    input_df = repartition_if_small(docs.select("doc_id", "host", "path", "text"))
    evidence_df = input_df.select(
        "doc_id",
        "host",
        "path",
        evidence_udf(col("text").cast("string")).alias("evidence"),
    )
    return pool_evidence(evidence_df, model.good_share).withColumn(
        "kept", col("score") >= threshold
    )


def pool_evidence(evidence_df: DataFrame, positive_rate: float) -> DataFrame:
    """Combine each document's ``evidence`` (a log-likelihood ratio) with priors for its ``host`` and ``path``.

    Uses empirical Bayes partial pooling: a path's rate of good documents has a beta prior centered on the
    host rate, which has one centered on the corpus rate. Prior strengths are estimated from the between-group
    variance at each level, so small groups shrink toward their parent and large ones follow their own data.

    Returns ``doc_id``, ``evidence``, ``host_rate`` (from the host's other paths), ``path_rate`` (``host_rate``
    updated with the path's other documents) and ``score`` (``path_rate`` updated with the document's evidence).
    These leave-one-out rates avoid double counting. A null path forms its own group, and documents with a
    null host fall back to the corpus rate.
    """
    probability = (
        f"1 / (1 + exp(-evidence - ln({positive_rate}D / {1 - positive_rate}D)))"
    )
    hashed_keys = aliased_columns(
        host="if(host IS NULL, NULL, xxhash64(host))", path="xxhash64(path)"
    )
    docs, corpus_metrics = materialize_with_metrics(
        evidence_df.select(
            "doc_id", "evidence", *hashed_keys, *aliased_columns(chance=probability)
        ),
        rate=f"coalesce(avg(chance), {positive_rate}D)",
        variance="coalesce(var_pop(chance), 0)",
    )
    # Weak evidence keeps probabilities near the mean. Rescale by reliability so they average to a group's true rate.
    corpus_rate = corpus_metrics["rate"]
    reliability = max(
        corpus_metrics["variance"] / (corpus_rate * (1 - corpus_rate) or 1),
        _MIN_RELIABILITY,
    )
    docs = docs.selectExpr(
        "*", f"{corpus_rate}D + (chance - {corpus_rate}D) / {reliability}D AS good"
    )
    mean_square = corpus_metrics["variance"] / reliability**2 + corpus_rate**2

    docs_with_host = docs.filter("host IS NOT NULL")
    path_stats = materialize(
        docs_with_host.groupBy("host", "path").agg(
            *aliased_columns(path_docs="count(*)", path_good="sum(good)")
        )
    )
    total_aggs = aliased_columns(
        host_docs="sum(path_docs)", host_good="sum(path_good)", paths="count(*)"
    )
    sum_of_squares_aggs = aliased_columns(
        fit="sum(pow(path_good, 2) / path_docs)",
        crowding="sum(pow(path_docs, 2)) / sum(path_docs)",
    )
    host_lookup = Lookup.computed(
        path_stats.groupBy("host").agg(*total_aggs, *sum_of_squares_aggs),
        hosts="count(*)",
        paths="sum(paths)",
        docs="sum(host_docs)",
        good="sum(host_good)",
        host_fit="sum(pow(host_good, 2) / host_docs)",
        path_fit="sum(fit)",
        host_crowding="sum(pow(host_docs, 2)) / sum(host_docs)",
        path_crowding="sum(crowding)",
    )
    host_strength, path_strength = _estimate_prior_strengths(
        host_lookup.measures, mean_square
    )
    host_lookup = host_lookup.narrowed(
        lambda df: df.select("host", "host_docs", "host_good")
    )

    host_rate = f"(host_good - path_good + {host_strength * corpus_rate}D) / (host_docs - path_docs + {host_strength}D)"
    path_priors = join_lookup(path_stats, host_lookup, ["host"]).selectExpr(
        *path_stats.columns, f"{host_rate} AS host_rate"
    )
    path_rate = f"(path_good - good + {path_strength}D * host_rate) / (path_docs - 1 + {path_strength}D)"

    def clamp_rate(rate: str) -> str:
        return f"least(greatest(coalesce({rate}, {corpus_rate}D), {1 - _MAX_SITE_CERTAINTY}D), {_MAX_SITE_CERTAINTY}D)"

    rate_cols = aliased_columns(
        host_rate=clamp_rate("host_rate"), path_rate=clamp_rate(path_rate)
    )
    docs_with_rates = join_lookup(
        docs, Lookup.computed(path_priors), ["host", "path"], "left"
    ).select("doc_id", "evidence", *rate_cols)
    return docs_with_rates.selectExpr(
        "*", "1 / (1 + exp(-evidence) * (1 / path_rate - 1)) AS score"
    )


def _estimate_prior_strengths(
    metrics: dict[str, float], mean_square: float
) -> tuple[float, float]:
    """Estimate the host and path beta prior strengths, as document pseudo-counts, by the method of moments.

    The variance of group rates around their parent rates, minus the sampling variance, estimates the
    intraclass correlation r. The corresponding beta prior has strength 1 / r - 1.
    """
    if not metrics["hosts"]:
        return _MAX_STRENGTH, _MAX_STRENGTH
    num_docs = metrics["docs"]
    num_good = metrics["good"]

    def estimate_strength(
        sum_squares: float, parent_sum_squares: float, dof: int, weighted_size: float
    ) -> float:
        variance = mean_square - parent_sum_squares / num_docs
        excess = sum_squares - parent_sum_squares - dof * variance
        if not dof or excess <= 0:
            return _MAX_STRENGTH
        return min(
            max(
                variance * (num_docs - weighted_size - dof) / excess - 1, _MIN_STRENGTH
            ),
            _MAX_STRENGTH,
        )

    return (
        estimate_strength(
            metrics["host_fit"],
            num_good**2 / num_docs,
            metrics["hosts"] - 1,
            metrics["host_crowding"],
        ),
        estimate_strength(
            metrics["path_fit"],
            metrics["host_fit"],
            metrics["paths"] - metrics["hosts"],
            metrics["path_crowding"],
        ),
    )


def extract_text_features(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Yield a matrix per batch with one row per text: mean word flags, length, repetition and hashed bag of words."""
    feature_cache = WordCache(lambda words: map(_encode_word_features, words))
    for texts in batches:
        matrices = [
            _build_feature_matrix(TokenizedTexts(texts[chunk]), feature_cache)
            for chunk in slice_by_bytes(texts)
        ]
        yield np.concatenate([np.empty((0, _NUM_FEATURES)), *matrices]).astype(
            np.float32
        )


def _encode_word_features(word: str) -> bytes:
    """Encode a word as ``_WORD_TRAITS`` flag bytes followed by its hash bucket."""
    stripped = word.strip(".,;:\"'()")
    flags = (
        stripped.isalpha(),
        stripped.isupper(),
        stripped.istitle(),
        stripped[:1].isdigit(),
        not stripped[:1].isalnum(),
        word.endswith("."),
        len(stripped) <= 3,
        len(stripped) >= 15,
    )
    return bytes((*flags, zlib.crc32(stripped.lower().encode()) % WORD_BUCKETS))


def _build_feature_matrix(
    words: TokenizedTexts, feature_cache: WordCache
) -> np.ndarray:
    vocab_features = np.frombuffer(
        b"".join(feature_cache(words.vocabulary)), np.uint8
    ).reshape(-1, _WORD_TRAITS + 1)
    *flags, buckets = (column[words.codes] for column in vocab_features.T)
    word_counts = np.diff(words.bounds)
    vocab_size = max(len(vocab_features), 1)
    num_texts = len(word_counts)
    inverse_lengths = 1 / np.maximum(word_counts, 1)

    def duplicate_fraction(keys: np.ndarray, keys_per_text: int) -> np.ndarray:
        sorted_keys = np.sort(keys)
        return (
            np.bincount(
                sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] // keys_per_text,
                minlength=num_texts,
            )
            * inverse_lengths
        )

    unigrams = words.rows * vocab_size + words.codes
    bigrams = (unigrams[:-1] * vocab_size + words.codes[1:])[
        words.rows[:-1] == words.rows[1:]
    ]
    bucket_counts = np.bincount(
        words.rows * WORD_BUCKETS + buckets, minlength=num_texts * WORD_BUCKETS
    ).reshape(num_texts, -1)
    return np.column_stack(
        [
            *(
                np.bincount(words.rows, flag, num_texts) * inverse_lengths
                for flag in flags
            ),
            np.log1p(word_counts),
            np.sqrt(inverse_lengths),
            duplicate_fraction(unigrams, vocab_size),
            duplicate_fraction(bigrams, vocab_size**2),
            np.bincount(words.rows[1:], unigrams[1:] == unigrams[:-1], num_texts)
            * inverse_lengths,
            bucket_counts * inverse_lengths[:, None],
        ]
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - l2_penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
