"""Detect and redact credentials using regex patterns and Shannon entropy.

All logic is built from row-level Spark SQL expressions, so scanning needs no shuffle or Python UDFs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline

from tripyard.functions.sql import literal, aliased_columns
from tripyard.llm.expressions import let, running_totals
from tripyard.operators.partitioning import repartition_if_small


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags matches whose capture group ``value_group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of ``alphabet`` characters in which any sliding ``window`` reaches ``min_bits``.

    If ``max_length`` is set, a run must not exceed it or be adjacent to a letter or digit. A run
    must also contain a match for every regex in ``required``.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    max_length: int | None = None
    required: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

_BASE32 = string.ascii_uppercase + "234567"
_BASE64 = string.ascii_letters + string.digits + "+/_-"

# Short paths and identifiers have as much entropy as keys. Nearly all keys are mixed case but not camel case.
_MIXED_CASE_PATTERNS = ("[a-z]", "[A-Z]", "^(?!(?:[A-Z]?[a-z]++|[/_-])++$)")

# About 99% of random windows reach their class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", _BASE32, 24, 3.55),
    CharacterClass("entropy_base64", _BASE64, 24, 3.9),
    CharacterClass("entropy_short_hex", string.hexdigits, 16, 2.65, max_length=23),
    CharacterClass("entropy_short_base32", _BASE32, 16, 3.05, max_length=23),
    CharacterClass(
        "entropy_short_base64",
        _BASE64,
        16,
        3.35,
        max_length=23,
        required=_MIXED_CASE_PATTERNS,
    ),
)

# High-entropy false positives: placeholders, alphabets, digests, UUIDs, numbers, identifiers and paths.
ALLOWED_VALUES = (
    r"(?i:example|sample|placeholder|changeme|dummy|x{6})",
    r"(?i:abcdefgh|01234567)",
    r"^(?:md5|sha[0-9]{1,3})-",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^[0-9/_-]++$",
    r"^[A-Z/_-]++$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-](?:[A-Z]++|v?[0-9]++|[a-z])?(?![A-Z]?[a-z0-9])|[/_-])++[0-9]{0,4}$",
)

# Text that immediately precedes checksums, revisions and embedded media.
ALLOWED_CONTEXTS = (
    r"(?i:commit|revision|checksum|digest|integrity|etag|md5|sha-?[0-9]{1,3})\W{0,4}$",
    r";base64,$",
)

_CONTEXT_CHARS = 24


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_values: Sequence[str] = ALLOWED_VALUES,
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS,
) -> DataFrame:
    """Scan ``text`` for secrets, returning each input row as a ``doc`` struct with the detected ``spans``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``rank`` (the rule's index in
    ``patterns`` followed by ``classes``), ``value_start`` (the offset of the secret value) and, for entropy
    matches, ``bits`` (the maximum window entropy). Spans are sorted by start, then rank.

    Each pattern yields its leftmost non-overlapping matches. Each character class yields its maximal runs
    that contain a window of high Shannon entropy, unless the run matches ``allowed_values`` or the
    preceding text matches ``allowed_contexts``. These allowlists do not apply to ``patterns``.

    Null or empty text has no spans. Rows are scanned independently, including duplicates, and other
    columns may have any name or be null. Empty input returns an empty DataFrame.
    """
    span_exprs = [_pattern_spans_sql(rule, rank) for rank, rule in enumerate(patterns)]
    allowlist_sql = f"hit.value RLIKE {_alternation_pattern(allowed_values)} OR hit.before RLIKE {_alternation_pattern(allowed_contexts)}"
    for rank, char_class in enumerate(classes, len(patterns)):
        span_exprs.append(
            f"if(has_run, {_entropy_spans_sql(char_class, rank, allowlist_sql)}, array())"
        )
    prefilter_pattern = _run_pattern(
        "".join(c.alphabet for c in classes),
        min((c.window for c in classes), default=1),
    )
    df = repartition_if_small(docs).selectExpr(
        "struct(*) AS doc", "coalesce(string(text), '') AS text"
    )
    df = (
        df.selectExpr("*", f"text RLIKE {literal(prefilter_pattern)} AS has_run")
        if classes
        else df
    )
    return df.select(
        "doc", *aliased_columns(spans=f"sort_array(concat({', '.join(span_exprs)}))")
    )


def redact_secrets(scanned_df: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Return the rows originally passed to :func:`scan_secrets`, with secrets replaced by ``mask``.

    Overlapping secrets share a single mask. Text without secrets, including null text, is unchanged.
    """
    # UTF-32 is fixed width, so the cost of a substring depends on its length rather than its offset. The
    # decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text.
    segment_bytes = "substring(wide, int(4 * cuts[2 * n] + 1), int(4 * (cuts[2 * n + 1] - cuts[2 * n])))"
    segment_text = f"decode(concat(X'0000FEFF', {segment_bytes}), 'UTF-32')"
    redacted = let(
        f"array_join(transform(sequence(0, int(size(cuts) / 2) - 1), n -> {segment_text}), {literal(mask)})",
        wide="encode(doc.text, 'UTF-32')",
        # With starts and ends sorted separately, unredacted gaps occur exactly where a start exceeds the previous end.
        cuts="""flatten(filter(
            zip_with(concat(array(0L), sort_array(spans.end)),
                     concat(sort_array(spans.value_start), array(bigint(length(doc.text)))), (a, b) -> array(a, b)),
            (gap, n) -> gap[0] < gap[1] OR n = 0 OR n = size(spans)))""",
    )
    text = expr(f"if(size(spans) = 0, doc.text, {redacted})")
    return scanned_df.select(inline(array(col("doc").withField("text", text))))


def _alternation_pattern(patterns: Sequence[str]) -> str:
    return literal("|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)")


def _run_pattern(alphabet: str, min_length: int, max_length: int | None = None) -> str:
    escaped_chars = "".join(
        char if char.isalnum() else "\\" + char for char in sorted(set(alphabet))
    )
    if max_length is None:
        return f"[{escaped_chars}]{{{min_length},}}"
    token_char = f"[A-Za-z0-9{escaped_chars}]"
    return f"(?<!{token_char})[{escaped_chars}]{{{min_length},{max_length}}}+(?!{token_char})"


def _hits(pattern: str) -> str:
    """Build SQL that finds matches in ``text``, deriving offsets from the cumulative match and gap lengths."""
    hits_sql = let(
        f"""transform(matches, (value, n) -> struct(value AS value, right(gaps[n], {_CONTEXT_CHARS}) AS before,
            ends[n + 1] - length(value) AS start, ends[n + 1] AS end))""",
        gaps=f"split(text, {literal(pattern)})",
        steps="transform(matches, (value, n) -> length(gaps[n]) + length(value))",
        ends=running_totals("steps"),
    )
    return let(
        f"if(size(matches) = 0, array(), {hits_sql})",
        matches=f"regexp_extract_all(text, {literal(pattern)}, 0)",
    )


def _spans_sql(hits_sql: str, kind: str, rank: int, value_start: str, bits: str) -> str:
    return f"""transform({hits_sql}, hit -> struct(hit.start AS start, {rank} AS rank, hit.end AS end,
        {literal(kind)} AS kind, {value_start} AS value_start, {bits} AS bits))"""


def _pattern_spans_sql(rule: SecretPattern, rank: int) -> str:
    value_length = f"length(regexp_extract(hit.value, {literal(rule.pattern)}, {rule.value_group}))"
    spans = _spans_sql(
        _hits(rule.pattern),
        rule.kind,
        rank,
        f"hit.end - {value_length}",
        "double(NULL)",
    )
    return f"filter({spans}, span -> span.end - span.value_start >= {rule.min_length})"


def _entropy_spans_sql(
    char_class: CharacterClass, rank: int, allowlist_sql: str
) -> str:
    predicate = " AND ".join(
        [
            *(f"hit.value RLIKE {literal(pattern)}" for pattern in char_class.required),
            f"NOT ({allowlist_sql})",
        ]
    )
    candidates = f"filter({_hits(_run_pattern(char_class.alphabet, char_class.window, char_class.max_length))}, hit -> {predicate})"
    spans = _spans_sql(
        candidates,
        char_class.kind,
        rank,
        "hit.start",
        max_window_entropy("hit.value", char_class),
    )
    return f"filter({spans}, span -> span.bits >= {char_class.min_bits}D)"


def max_window_entropy(run: str, char_class: CharacterClass) -> str:
    """Build SQL for the maximum sliding-window entropy of ``run``, in bits per character.

    The run must be at least one window long. A window's entropy is log2(w) - sum(c log2 c) / w over its
    character counts c. Each step decrements one count and increments another, so the sum is updated
    incrementally rather than recomputed.
    """
    window_size = char_class.window

    def delta_sql(count: str) -> str:
        return f"(({count} + 1) * log2({count} + 1) - ({count}) * log2(greatest({count}, 1)))"

    total = f"""state.total + CASE WHEN move.entering = move.leaving THEN 0D
        ELSE {delta_sql("state.counts[move.entering]")} - coalesce({delta_sql("state.counts[move.leaving] - 1")}, 0D) END"""
    counts = "transform(state.counts, (count, code) -> count + int(code = move.entering) - int(code <=> move.leaving))"
    next_state = let(
        f"struct({counts} AS counts, total AS total, if(move.full, least(state.lowest, total), NULL) AS lowest)",
        total=total,
    )
    window_steps = f"""transform(codes, (code, n) ->
        struct(code AS entering, get(codes, n - {window_size}) AS leaving, n + 1 >= {window_size} AS full))"""
    initial_state = f"struct(array_repeat(0, {len(char_class.alphabet)}) AS counts, 0D AS total, double(NULL) AS lowest)"
    return let(
        f"aggregate({window_steps}, {initial_state}, (state, move) -> {next_state}, state -> log2({window_size}) - state.lowest / {window_size})",
        codes=f"transform(split({run}, ''), char -> instr({literal(char_class.alphabet)}, char) - 1)",
    )
