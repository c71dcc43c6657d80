"""Quality filters based on repetition and on divergence from per-language reference distributions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripyard.functions.sql import literal, aliased_columns
from tripyard.llm.expressions import BLANKS, let, split_into_words
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.partitioning import repartition_if_small
from tripyard.workspace import materialize

# Character histogram bins, most frequent first, because each class is removed before the next is counted.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "blank": BLANKS,
    "upper": r"\p{Lu}",
    "caseless": r"\p{L}\p{M}",
    "digit": r"\p{N}",
    "symbol": r"#*$%&|<>",
    "exclamation": r"!?",
    "punctuation": r"\p{P}",
    "other": r"\s\S",
}

REPEAT_WINDOW = 5

# Sentinel for a missing language; also identifies the reference pooled across all languages.
_ANY_LANGUAGE = "''"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`. Distances are base-2 Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    # Shorter documents get a null distance, and languages with fewer distinct documents have no reference.
    min_chars_compared: int = 200
    min_words_compared: int = 50
    min_reference_docs: int = 10
    # Relax thresholds by this multiple of the divergence expected from sampling noise at the document's length.
    noise_allowance: float = 2.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a
    repeated 5-gram). ``base_failed`` flags documents with too few words or too much repetition.

    The remaining documents are ``kept`` unless ``char_distance`` or ``word_distance`` exceeds its threshold.
    These compare two histograms with the language's reference: character classes, and the language's most
    common words plus one bin for all others. References are aggregated over the corpus, then recomputed
    from the documents kept in that first pass, so that low-quality text does not skew them.

    Null text is treated as empty and fails. Rare languages have no reference, so their distances are null.
    A null language gets only a character distance, against the reference pooled across all languages.
    Word frequency ties are broken lexicographically. Duplicate rows and null IDs are preserved, but
    duplicates count once in a reference. Other columns are ignored. Empty input produces empty output.
    """
    texts = repartition_if_small(
        docs.select(
            "doc_id",
            *aliased_columns(
                text="coalesce(text, '')", lang=f"coalesce(lang, {_ANY_LANGUAGE})"
            ),
        )
    )
    profiles = materialize(
        _build_profiles(
            join_lookup(texts, _get_common_words(texts, rules), ["lang"], "left"), rules
        )
    )
    first_pass_df = _compare_to_reference(
        profiles, profiles.filter("NOT base_failed"), rules
    )
    return _compare_to_reference(profiles, first_pass_df.filter("kept"), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def jensen_shannon_distance(counts: str, other_counts: str) -> str:
    """Build SQL for the distance between two count arrays, each normalized by its sum. Null if either is null."""
    divergence = "if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = f"zip_with({_normalize_counts(counts)}, {_normalize_counts(other_counts)}, (p, q) -> {divergence})"
    return f"aggregate({terms}, 0D, (total, term) -> total + term, total -> sqrt(abs(total) / 2))"


def _normalize_counts(counts: str) -> str:
    total = f"greatest(aggregate({counts}, 0L, (total, count) -> total + count), 1)"
    return let(f"transform({counts}, count -> count / total)", total=total)


def _get_common_words(texts: DataFrame, rules: QualityRules) -> Lookup:
    words = texts.filter(f"lang <> {_ANY_LANGUAGE}").selectExpr(
        "lang", f"explode({split_into_words('text')}) AS word"
    )
    counts = words.groupBy("lang", "word").agg(*aliased_columns(uses="count(*)"))
    ranked_df = counts.selectExpr(
        "*", "row_number() OVER (PARTITION BY lang ORDER BY uses DESC, word) AS place"
    )
    top_words = ranked_df.filter(f"place <= {rules.common_words}").groupBy("lang")
    return Lookup.computed(
        top_words.agg(
            *aliased_columns(
                common="sort_array(collect_list(struct(place, word))).word"
            )
        )
    )


def _build_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each document's counts and character and word histograms in a single pass, without a shuffle."""
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {literal(f'[^{BLANKS}]')})"
    word_counts = let(
        f"""array_append(transform(sequence(1L, {rules.common_words}),
            place -> size(places) - size(array_remove(places, place))), size(words) - size(places))""",
        places="array_remove(transform(words, word -> coalesce(array_position(common, word), 0L)), 0L)",
    )
    word_stats = let(
        f"struct(bigint(size(words)) AS n_words, {_repeated_word_count()} AS n_repeat_words, {word_counts} AS word_counts)",
        words=split_into_words("text"),
    )
    stats_df = texts.select(
        "doc_id",
        "lang",
        *aliased_columns(
            n_chars="bigint(length(text))",
            n_dup_lines=let(
                "bigint(size(lines) - size(array_distinct(lines)))", lines=lines
            ),
            char_counts=_character_class_counts(),
            of_words=f"array({word_stats})",
        ),
    )
    get_bin_index = list(CHARACTER_CLASSES).index
    return stats_df.selectExpr(
        "* EXCEPT (of_words)", "inline_outer(of_words)"
    ).selectExpr(
        "*",
        f"n_chars - char_counts[{get_bin_index('blank')}] AS word_chars",
        f"bigint(char_counts[{get_bin_index('symbol')}]) AS n_symbols",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )


def _character_class_counts() -> str:
    bindings, counts, remaining_text = {}, [], "text"
    for name, characters in CHARACTER_CLASSES.items():
        bindings[f"without_{name}"] = (
            f"regexp_replace({remaining_text}, {literal(f'[{characters}]+')}, '')"
        )
        counts.append(f"length({remaining_text}) - length(without_{name})")
        remaining_text = f"without_{name}"
    return let(f"array({', '.join(counts)})", **bindings)


def _repeated_word_count() -> str:
    """Build SQL to count ``words`` in repeated n-grams. N-gram strings are built and sorted only if two hashes match."""
    start_offsets = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram = ", ".join(f"words[n + {offset}]" for offset in range(REPEAT_WINDOW))
    is_duplicate = (
        "entry.joined IN (get(sorted, n - 1).joined, get(sorted, n + 1).joined)"
    )
    covered_count = let(
        f"""aggregate(transform(repeats, (start, n) -> least({REPEAT_WINDOW}, get(repeats, n + 1) - start)),
            0L, (total, fresh) -> total + fresh)""",
        sorted=f"sort_array(transform({start_offsets}, n -> struct(concat_ws(' ', {ngram}) AS joined, n AS start)))",
        repeats=f"sort_array(filter(sorted, (entry, n) -> {is_duplicate}).start)",
    )
    all_distinct = f"size(array_distinct(transform({start_offsets}, n -> xxhash64({ngram})))) > size(words) - {REPEAT_WINDOW}"
    return f"CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0L WHEN {all_distinct} THEN 0L ELSE {covered_count} END"


def _compare_to_reference(
    profiles: DataFrame, reference_profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add distances and the ``kept`` flag to ``profiles``, using histograms aggregated from ``reference_profiles``."""
    char_bins = len(CHARACTER_CLASSES)
    word_bins = rules.common_words + 1

    def sum_histograms(counts: str, num_bins: int) -> str:
        return f"array({', '.join(f'sum({counts}[{i}])' for i in range(num_bins))})"

    def is_within_threshold(
        distance: str, threshold: float, num_bins: int, length: str
    ) -> str:
        sampling_noise = f"{num_bins - 1} / (8 * ln(2) * greatest({length}, 1))"
        return f"coalesce(pow({distance}, 2) <= {threshold**2}D + {rules.noise_allowance}D * {sampling_noise}, true)"

    aggregates = aliased_columns(
        docs="count(*)",
        chars=sum_histograms("char_counts", char_bins),
        words=sum_histograms("word_counts", word_bins),
    )
    language_totals = (
        reference_profiles.select("lang", "char_counts", "word_counts")
        .distinct()
        .groupBy("lang")
        .agg(*aggregates)
    )
    pooled_bins = {f"bin_{i}": f"sum(chars[{i}])" for i in range(char_bins)}
    references = Lookup.computed(language_totals, all_docs="sum(docs)", **pooled_bins)
    pooled_counts = "NULL"
    if (references.measures["all_docs"] or 0) >= rules.min_reference_docs:
        pooled_counts = f"array({', '.join(f'{references.measures[name]}L' for name in pooled_bins)})"
    is_valid_reference = (
        f"docs >= {rules.min_reference_docs} AND lang <> {_ANY_LANGUAGE}"
    )
    char_distance = jensen_shannon_distance(
        "char_counts", f"if(lang = {_ANY_LANGUAGE}, {pooled_counts}, chars)"
    )
    word_distance = jensen_shannon_distance("word_counts", "words")
    scored_df = join_lookup(
        profiles,
        references.narrowed(lambda df: df.filter(is_valid_reference)),
        ["lang"],
        "left",
    )
    scored_df = scored_df.selectExpr(
        "*",
        f"if(n_chars >= {rules.min_chars_compared}, {char_distance}, NULL) AS char_distance",
        f"if(n_words >= {rules.min_words_compared}, {word_distance}, NULL) AS word_distance",
    )
    passes_char_check = is_within_threshold(
        "char_distance", rules.max_char_distance, char_bins, "n_chars"
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, word_bins, "n_words"
    )
    return scored_df.selectExpr(
        "*", f"NOT base_failed AND {passes_char_check} AND {passes_word_check} AS kept"
    )
