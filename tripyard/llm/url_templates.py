"""URL filtering in pure Spark SQL, using explicit rules and a learned per-host tree of path templates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tripyard.functions.sql import literal, aliased_columns
from tripyard.llm.expressions import ascii_lower, split_into_words
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.workspace import materialize, materialize_with_metrics

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")

# Variable path components, replaced with placeholders: UUIDs and long hexadecimal ids first, then numbers.
_IDENTIFIER = literal(
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
)
_NUMBER = literal(r"[0-9]+")

_RATE_BANDS = 4
_COUNT_AGGREGATES = {
    "urls": "sum(urls)",
    "labelled": "sum(labelled)",
    "bad": "sum(bad)",
}


@dataclass(frozen=True)
class Rule:
    """Allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds that :func:`filter_urls` uses to build the tree and reject templates."""

    # Segments with fewer than min_urls URLs are rare; min_variants or more rare siblings collapse into the wildcard `*`.
    min_urls: int = 5
    min_variants: int = 8
    # Minimum label count to merge or reject a branch, and maximum deviation (in standard errors) for a merge.
    min_labels: int = 3
    max_deviation: float = 2.0
    # Weight of the global rate as a pseudo-count of labels, and the smoothed bad-label rate that rejects a template.
    smoothing: float = 2.0
    min_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each input row.

    The longest rule matching a ``url`` takes precedence, and "block" wins ties. A URL with no matching rule
    is blocked if its template is rejected. Templates are learned from rule verdicts and from ``is_bad``,
    a boolean label expression over ``pages`` that is null for unlabelled pages.

    Numbers and ids in paths are normalized to ``{n}`` and ``{id}``. Each host's tree is then built level by
    level: large groups of rare siblings collapse into ``*``, and siblings with statistically similar bad-label
    rates merge into ``{first,...}``, pooling their subtrees' counts. A template is rejected if it has enough
    labels and a high ``purity``, which is its bad-label rate smoothed toward the global rate.
    The tree is built from counts per normalized path, so a host's URLs are never collected.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and rows with null ids are
    preserved. A page counts as bad if it is labelled bad or blocked by a rule. Other columns are ignored.
    Empty input produces empty output.
    """
    label = (lit(None) if is_bad is None else is_bad).cast("boolean").cast("int")
    urls = _apply_rules(pages.select("page_id", "url", label.alias("label")), rules)
    normalized_path = f"regexp_replace(regexp_replace(path, {_IDENTIFIER}, '{{id}}'), {_NUMBER}, '{{n}}')"
    urls = urls.selectExpr(
        "*", f"array_join({split_into_words(normalized_path, '/')}, '/') AS shape"
    )
    examples = urls.selectExpr(
        "host", "shape", "greatest(label, int(ruling.verdict = 'block')) AS label"
    )
    urls_with_templates = join_lookup(
        urls, _learn_templates(examples, settings), ["host", "shape"], "left"
    )
    verdict = "coalesce(ruling.verdict, if(rejected, 'block', 'allow')) AS verdict"
    return urls_with_templates.selectExpr(
        "page_id", "host", "path", "ruling.rule", verdict, "template", "purity"
    )


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH}, {group})"
        for group in (1, 2)
    )
    when_clauses = [
        f"""WHEN endswith('.' || host, {ascii_lower(literal("." + rule.host))})
                AND startswith(path, {literal(rule.path)})
            THEN struct({literal(rule.host + rule.path)} AS rule, {literal(rule.verdict)} AS verdict)"""
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    matched_rule = (
        f"CASE {' '.join(when_clauses)} END"
        if when_clauses
        else "cast(NULL AS struct<rule: string, verdict: string>)"
    )
    parsed_urls = pages.select(
        "page_id", "label", *aliased_columns(host=ascii_lower(host), path=path)
    )
    return parsed_urls.selectExpr("*", f"{matched_rule} AS ruling")


def _learn_templates(examples: DataFrame, settings: TreeSettings) -> Lookup:
    """Build a lookup from ``host`` and ``shape`` (normalized path) to ``template``, ``purity`` and ``rejected``."""
    count_aggs = aliased_columns(
        urls="count(*)", labelled="count(label)", bad="count_if(label = 1)"
    )
    path_stats = examples.groupBy("host", "shape").agg(*count_aggs)
    path_stats, metrics = materialize_with_metrics(
        path_stats.selectExpr("*", f"{split_into_words('shape', '/')} AS segments"),
        bad_rate="(coalesce(sum(bad), 0) + 1) / (coalesce(sum(labelled), 0) + 2)",
    )
    for level in _branching_levels(path_stats, settings):
        path_stats = _merge_siblings(path_stats, level, settings)
    path_stats = path_stats.selectExpr(
        "*", "'/' || array_join(segments, '/') AS template"
    )

    purity = f"(bad + {settings.smoothing * metrics['bad_rate']}D) / (labelled + {settings.smoothing}D)"
    is_rejected = (
        f"labelled >= {settings.min_labels} AND {purity} >= {settings.min_purity}D"
    )
    template_stats = path_stats.groupBy("host", "template").agg(
        *aliased_columns(**_COUNT_AGGREGATES)
    )
    verdict_lookup = Lookup.computed(
        template_stats.select(
            "host", "template", *aliased_columns(purity=purity, rejected=is_rejected)
        )
    )
    return Lookup.computed(
        join_lookup(
            path_stats.select("host", "shape", "template"),
            verdict_lookup,
            ["host", "template"],
        )
    )


def _branching_levels(path_stats: DataFrame, settings: TreeSettings) -> list[int]:
    """Return the depths where some host has enough distinct segments to merge. A few very deep paths add no levels."""
    segments_by_level = path_stats.selectExpr(
        "host", "urls", "posexplode(segments) AS (level, segment)"
    ).groupBy("host", "level")
    min_urls_to_merge = min(settings.min_variants, 2 * settings.min_urls)
    levels = segments_by_level.agg(
        *aliased_columns(
            branches=f"count(DISTINCT segment) > 1 AND sum(urls) >= {min_urls_to_merge}"
        )
    )
    return sorted(
        row.level
        for row in levels.filter("branches").select("level").distinct().collect()
    )


def _merge_siblings(
    path_stats: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Replace each path's segment at ``level`` with the name of its merged branch, if any.

    Rare siblings share one bucket, and the rest are bucketed by bad-label rate. A sibling is merged
    only if its own labels are statistically consistent with its bucket's rate.
    """
    parent_keys = ["host", "parent"]
    branch_keys = ["host", "parent", "segment"]
    key_cols = aliased_columns(
        parent=f"array_join(slice(segments, 1, {level}), '/')",
        segment=f"nvl(get(segments, {level}), '')",
    )
    path_stats = path_stats.select("*", *key_cols)
    bucket_id = f"""CASE WHEN urls < {settings.min_urls} THEN -1
        WHEN labelled >= {settings.min_labels} THEN least({_RATE_BANDS} * bad DIV labelled, {_RATE_BANDS - 1}) END"""
    siblings = (
        path_stats.filter("segment <> ''")
        .groupBy(*branch_keys)
        .agg(*aliased_columns(**_COUNT_AGGREGATES))
    )
    siblings = siblings.selectExpr("*", f"{bucket_id} AS pool").filter(
        "pool IS NOT NULL"
    )
    buckets = siblings.groupBy(*parent_keys, "pool").agg(
        *aliased_columns(
            merges=f"count(*) >= if(pool < 0, {settings.min_variants}, 2)",
            rate="(sum(bad) + 0.5D) / (sum(labelled) + 1)",
            name="if(pool < 0, '*', '{' || min(segment) || ',...}')",
        )
    )
    within_tolerance = f"pow(bad - labelled * rate, 2) <= {settings.max_deviation**2}D * labelled * rate * (1 - rate)"
    merge_candidates = join_lookup(
        siblings, Lookup.computed(buckets.filter("merges")), [*parent_keys, "pool"]
    )
    rename_lookup = Lookup.computed(
        merge_candidates.filter(
            f"labelled < {settings.min_labels} OR {within_tolerance}"
        ).select(*branch_keys, "name")
    )
    merged_segments = f"transform(segments, (own, n) -> if(n = {level}, coalesce(name, own), own)) AS segments"
    joined = join_lookup(path_stats, rename_lookup, branch_keys, "left")
    return materialize(
        joined.selectExpr("* EXCEPT (segments, parent, segment, name)", merged_segments)
    )
