"""Document toxicity scoring using fuzzy lexicon matches weighted by context."""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, length, struct

from tripyard.functions.sql import literal, aliased_columns
from tripyard.llm.documents import MAX_TRAINING_ROWS, sample_training_data
from tripyard.llm.expressions import let
from tripyard.llm.lexicon import STEM_MARK, Lexicon
from tripyard.llm.words import WordCache, TokenizedTexts, slice_by_bytes
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize

THRESHOLD = 0.3

# Log-odds for a text with no hits, and the multiplier applied to a hit's evidence in each context.
BASE_LOG_ODDS = -4.3
CONTEXT_FACTORS = {"quoted": 0.1, "plain": 1.0, "addressed": 1.5}

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word term slur insult sagte schrieb nannte wort begriff "
    "dit écrit traité mot terme dijo escribió llamó palabra término".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself bist dich dein euch tu toi vous tú usted".split()
)

QUOTE_WINDOW, CUE_WINDOW = 12, 3

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_LETTERS = r"[\p{L}\p{M}]+"
_RAW_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}0-9]+(?:[@$!*][\p{L}\p{M}0-9]+)*")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_QUOTE_MARK = re.compile("[\"'“”„«»‘’`]")

# A term must be this many times more frequent in toxic examples than in clean ones.
_MIN_RATE_RATIO = 7
# Term selection: the decay of a toxic example's weight per occurrence of a selected term, and the minimum gain.
_CREDIT_LEFT, _MIN_GAIN = 0.85, 4
# Assumed minimum misspelling rate for toxic terms, even if the training data has no misspellings.
_MISSPELLED_SHARE = 0.1

_SCAN_SCHEMA = "n_words long, hits array<struct<place: long, word: string, edits: long, term: string, context: string>>"
_HIT_TYPE = pa.struct(
    {
        "place": pa.int64(),
        "word": pa.string(),
        "edits": pa.int64(),
        "term": pa.string(),
        "context": pa.string(),
    }
)


class Lift(NamedTuple):
    """Ratio of a term's frequency among toxic words to its frequency in clean text, for exact and fuzzy matches."""

    exact: float = 1e5
    misspelled: float = 1e4


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase ``terms`` with their lifts, and a ``harmless`` allowlist of false-positive fuzzy matches."""

    terms: Mapping[str, Lift]
    harmless: frozenset[str] = frozenset()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with the ``hits`` in its full ``text`` and a ``score`` in [0, 1].

    A hit is a ``word`` at token position ``place`` that is within a few ``edits`` of a ``term`` after normalizing
    case, leetspeak and repeated characters. Its ``context`` is "quoted" between nearby quotation marks
    or after a reported-speech cue, otherwise "addressed" near a second-person word, otherwise "plain".

    Each distinct hit adds its log-likelihood ratio, scaled by its context factor, to the log-odds. The ratio
    compares toxic use at the text's overall hit rate (including repeats) with the occurrences expected by
    chance in a clean text of the same length.

    Null and empty texts get the same score as a text with no hits. Rows are scored independently, including
    duplicates, and other columns do not affect the score. Empty input produces empty output.
    """
    lift_entries = ", ".join(
        f"{literal(term)}, array({exact}D, {misspelled}D)"
        for term, (exact, misspelled) in model.terms.items()
    )
    factor_entries = ", ".join(
        f"'{context}', {factor}D" for context, factor in CONTEXT_FACTORS.items()
    )
    lift = f"map({lift_entries})[hit.term][int(hit.edits > 0)]" if model.terms else "0D"
    weighted_hit = f"struct(hit.word AS word, {lift} AS lift, map({factor_entries})[hit.context] AS factor)"
    evidence = (
        "use.factor * greatest(log1p(use.lift * size(scan.hits) / scan.n_words) - 1, 0)"
    )
    log_odds = let(
        f"aggregate(uses, {BASE_LOG_ODDS}D, (total, use) -> total + {evidence})",
        uses=f"array_distinct(transform(scan.hits, hit -> {weighted_hit}))",
    )
    scanned = repartition_if_small(docs).select(
        struct("*").alias("doc"), _scan_text(model).alias("scan")
    )
    return scanned.selectExpr(
        "doc", "scan.hits", f"1 / (1 + exp(-{log_odds})) AS score"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. The filter needs no shuffle."""
    return score_toxicity(docs, model).filter(col("score") < threshold).select("doc.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 2_000,
    max_allowlist_size: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents that appear in ``labels`` (``doc_id``, ``label``).

    The lexicon is ``known_terms`` plus the words and stems learned from the toxic examples. Fuzzy matches
    that occur mostly in clean examples are allowlisted, and lifts are estimated from the remaining hits.
    Known terms that appear in no example keep the default lift, as do all terms when there are no labels.
    Every candidate term is considered: ``max_terms`` is only the fetch batch size and does not affect
    the model. The allowlist is limited to the ``max_allowlist_size`` most frequent words.
    """
    if max_terms < 1:
        raise ValueError("a batch of candidates needs a term")
    training_df = sample_training_data(docs, labels, max_rows)
    terms = dict.fromkeys(
        sorted(
            {
                *(term.lower() for term in known_terms),
                *_learn_terms(training_df, max_terms),
            }
        ),
        Lift(),
    )
    scanned = materialize(
        training_df.select(
            "example", "label", _scan_text(ToxicityModel(terms)).alias("scan")
        )
    )
    num_clean_words = (
        scanned.filter("label = 0").agg(F.sum("scan.n_words")).first()[0] or 0
    )
    distinct_hits = (
        scanned.selectExpr("example", "label", "inline(scan.hits)")
        .drop("place", "context")
        .distinct()
    )
    word_counts = distinct_hits.groupBy("word", "term", "edits").agg(
        *aliased_columns(toxic="sum(label)", clean="sum(1 - label)")
    )

    false_positives = word_counts.filter("edits > 0 AND clean >= toxic").orderBy(
        desc("clean"), "word"
    )
    allowlist = frozenset(row.word for row in false_positives.take(max_allowlist_size))
    # Keep false positives that occur only once, since they estimate the rate of unseen ones.
    grouped_counts = word_counts.filter(
        "edits = 0 OR clean < toxic OR clean = 1"
    ).groupBy("term", expr("edits > 0"))
    toxic_counts, clean_counts = Counter(), Counter()
    for term, misspelled, num_toxic, num_clean in grouped_counts.sum(
        "toxic", "clean"
    ).collect():
        toxic_counts[term, misspelled], clean_counts[term, misspelled] = (
            num_toxic,
            num_clean,
        )

    def estimate_lift(term: str, misspelled: bool) -> float:
        smoothed_count = (
            toxic_counts[term, misspelled]
            + misspelled * _MISSPELLED_SHARE * toxic_counts[term, False]
        )
        return (
            smoothed_count
            / max(toxic_counts.total(), 1)
            * num_clean_words
            / (clean_counts[term, misspelled] + 0.5)
        )

    fitted_lifts = {
        term: Lift(estimate_lift(term, False), estimate_lift(term, True))
        for term in terms
        if (term, False) in toxic_counts
    }
    return ToxicityModel(terms | fitted_lifts, allowlist)


def _learn_terms(training_df: DataFrame, batch_size: int) -> list[str]:
    """Greedily select words and stems that are much more frequent in toxic examples than in clean ones.

    Examples are down-weighted once covered, so words that merely co-occur with toxic terms are not selected.
    """
    stems = f"transform(filter(array{_STEM_LENGTHS}, n -> n <= length(word)), n -> left(word, n) || '{STEM_MARK}')"
    words = f"array_distinct(regexp_extract_all(lower(text), {literal(_LETTERS)}, 0))"
    occurrences = training_df.selectExpr(
        "example", "label", f"explode({words}) AS word"
    )
    occurrences = occurrences.selectExpr(
        "example", "label", f"explode(array_append({stems}, word)) AS term"
    )
    toxic_ids, num_examples = training_df.selectExpr(
        "collect_list(example) FILTER (WHERE label = 1)", "count(*)"
    ).first()
    clean_penalty = max(
        1, _MIN_RATE_RATIO * len(toxic_ids) / max(num_examples - len(toxic_ids), 1)
    )
    term_stats = occurrences.groupBy("term").agg(
        *aliased_columns(
            toxic="sum(label)", gain=f"sum(label) - {clean_penalty}D * sum(1 - label)"
        )
    )
    eligible_terms = Lookup.computed(
        term_stats.filter(f"gain >= {_MIN_GAIN}").selectExpr(
            "term", "gain / toxic AS purity"
        )
    )
    examples_by_term = join_lookup(
        occurrences.filter("label = 1"), eligible_terms, ["term"]
    ).groupBy("term", "purity")
    candidates = examples_by_term.agg(
        *aliased_columns(users="sort_array(collect_list(example))")
    ).filter("users[0] < array_max(users)")
    candidates = materialize(candidates)
    selection = _TermSelection(toxic_ids)
    while batch := _rank_candidates(candidates, selection).take(batch_size):
        is_last = len(batch) < batch_size
        selection.choose_from(batch, is_last)
        if is_last:
            break
    return list(selection.explained)


class _TermSelection:
    """Greedy selection state: the occurrences each selected term covers (``explained``) and the toxic example weights."""

    def __init__(self, toxic_ids: Sequence[int]):
        self.explained: dict[str, np.ndarray] = {}
        self._ids = np.sort(toxic_ids)
        self._credit = np.ones(len(toxic_ids))

    def open_uses(self, term: str, example_ids: Sequence[int]) -> np.ndarray:
        """Map ``example_ids`` to toxic example indices, excluding those covered by a selected term with the same root."""
        indices = np.searchsorted(self._ids, example_ids)
        for selected_term, covered in self.explained.items():
            if _share_a_root(term, selected_term):
                indices = indices[~np.isin(indices, covered)]
        return indices

    def gain(self, purity: float, indices: np.ndarray) -> float:
        return purity * self._credit[indices].sum()

    def choose_from(self, batch: list[Row], is_last: bool) -> None:
        """Select from the top-ranked candidates until one outside ``batch`` could rank higher.

        Gains never increase, so no other candidate can beat the initial rank of the batch's worst candidate.
        """
        uncovered = {row.term: self.open_uses(row.term, row.users) for row in batch}
        purity = {row.term: row.purity for row in batch}

        def sort_key(term: str) -> tuple:
            # Break ties by specificity: whole words before stems, and longer stems before shorter ones.
            return (
                -self.gain(purity[term], uncovered[term]),
                term.endswith(STEM_MARK),
                -len(term),
                term,
            )

        cutoff = max(map(sort_key, uncovered))
        while uncovered:
            best = min(uncovered, key=sort_key)
            if self.gain(purity[best], uncovered[best]) < _MIN_GAIN or (
                sort_key(best) > cutoff and not is_last
            ):
                return
            covered = self.explained[best] = uncovered.pop(best)
            np.multiply.at(self._credit, covered, _CREDIT_LEFT)
            for term, indices in uncovered.items():
                if _share_a_root(term, best):
                    uncovered[term] = indices[~np.isin(indices, covered)]


def _share_a_root(term: str, other: str) -> bool:
    return term.startswith(other.rstrip(STEM_MARK)) or other.startswith(
        term.rstrip(STEM_MARK)
    )


def _rank_candidates(candidates: DataFrame, selection: _TermSelection) -> DataFrame:
    """Return the ``candidates`` that still meet the minimum gain, sorted in the order ``selection`` ranks them."""

    @arrow_udf("double")
    def gain_udf(
        terms: pa.Array, purities: pa.Array, example_ids: pa.Array
    ) -> pa.Array:
        id_arrays = (ids.values.to_numpy(zero_copy_only=False) for ids in example_ids)
        uncovered = map(selection.open_uses, terms.to_pylist(), id_arrays)
        return pa.array(
            map(selection.gain, purities.to_pylist(), uncovered), pa.float64()
        )

    scored = candidates.withColumn(
        "gain", gain_udf.asNondeterministic()("term", "purity", "users")
    )
    tiebreakers = col("term").endswith(STEM_MARK), length("term").desc(), "term"
    return scored.filter(f"gain >= {_MIN_GAIN}").orderBy(desc("gain"), *tiebreakers)


def _scan_text(model: ToxicityModel) -> Column:
    @arrow_udf(_SCAN_SCHEMA)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.terms)
        match_cache = WordCache(
            lambda tokens: [
                _match_token(token, lexicon, model.harmless) for token in tokens
            ]
        )
        for texts in batches:
            n_words, hits = [], []
            for words in (
                TokenizedTexts(texts[chunk]) for chunk in slice_by_bytes(texts)
            ):
                n_words += np.diff(words.bounds).tolist()
                hits += _hits_by_text(words, match_cache(words.vocabulary))
            columns = [
                pa.array(n_words, pa.int64()),
                pa.array(hits, pa.list_(_HIT_TYPE)),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "hits"])

    # Marked as nondeterministic only to stop the optimizer from evaluating the UDF twice per row.
    return scan_udf.asNondeterministic()(col("text").cast("string"))


def _match_token(
    token: str, lexicon: Lexicon, allowlist: frozenset[str]
) -> tuple[tuple[str, int, str], ...]:
    """Return ``(word, edits, term)`` for each lexicon match in a whitespace-delimited token."""
    normalized = unicodedata.normalize("NFKC", token).lower().strip(string.punctuation)
    matches = []
    for raw_word in (
        (normalized,) if normalized.isalpha() else _RAW_WORD_PATTERN.findall(normalized)
    ):
        for word in _spelling_variants(raw_word):
            if (match := lexicon.match(word)) and word not in allowlist:
                matches.append((word, *match))
                break
    return tuple(matches)


def _spelling_variants(raw_word: str) -> list[str]:
    """Return candidate normalizations of ``raw_word``, most likely first."""
    if raw_word.isalpha():
        variants = [raw_word]
    else:
        parts = regex.findall(_LETTERS, raw_word)
        variants = [raw_word.translate(_LEETSPEAK_TABLE), *parts] if parts else []
    if _REPEATED_CHARS.search(raw_word):
        variants += [
            _REPEATED_CHARS.sub(replacement, word)
            for word in variants
            for replacement in (r"\1", r"\1\1")
        ]
    return variants


def _hits_by_text(words: TokenizedTexts, matches: list[tuple]) -> list[list[tuple]]:
    def decode_tokens(start: int, end: int) -> list[str]:
        return [
            words.vocabulary[code].decode(errors="replace")
            for code in words.codes[start:end].tolist()
        ]

    hits = [[] for _ in words.bounds[1:]]
    offsets = words.bounds.tolist()
    for position in np.flatnonzero(
        np.fromiter(map(bool, matches), bool)[words.codes]
    ).tolist():
        row = words.rows[position]
        before = decode_tokens(max(offsets[row], position - QUOTE_WINDOW), position)
        token, *after = decode_tokens(
            position, min(offsets[row + 1], position + 1 + QUOTE_WINDOW)
        )
        context = _classify_context(before, token, after)
        hits[row] += [
            (position - offsets[row], *match, context)
            for match in matches[words.codes[position]]
        ]
    return hits


def _classify_context(before: list[str], token: str, after: list[str]) -> str:
    """Classify ``token`` as "quoted", "addressed" or "plain" based on the surrounding tokens."""

    def extract_words(tokens: list[str]) -> list[str]:
        return _RAW_WORD_PATTERN.findall(" ".join(tokens).lower())

    if _is_in_quotes(before, token, after) or not REPORTING_WORDS.isdisjoint(
        extract_words(before[-CUE_WINDOW:])
    ):
        return "quoted"
    context_words = extract_words([*before[-CUE_WINDOW:], token, *after[:CUE_WINDOW]])
    return "plain" if ADDRESSING_WORDS.isdisjoint(context_words) else "addressed"


def _is_in_quotes(before: list[str], token: str, after: list[str]) -> bool:
    """Return whether the nearest quotation mark before the word is an opening quote and a closing quote follows."""

    def opens_quote(word: str) -> bool:
        return bool(_QUOTE_MARK.match(word.lstrip("([")))

    def closes_quote(word: str) -> bool:
        return bool(_QUOTE_MARK.match(word.rstrip(".,;:!?)]")[-1:]))

    if not _QUOTE_MARK.search("".join([*before, token])):
        return False
    has_open_quote = opens_quote(token) or next(
        (
            opens_quote(w) > closes_quote(w)
            for w in reversed(before)
            if opens_quote(w) or closes_quote(w)
        ),
        False,
    )
    return has_open_quote and any(map(closes_quote, [token, *after]))
