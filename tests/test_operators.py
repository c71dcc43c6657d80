import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
)
from tripyard.errors import SPARK_ERRORS
from tripyard.functions import wallclock
from tripyard.functions.sql import literal
from tripyard.operators import joins, numbering, quantiles
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.numbering import BLOCK_ROWS, number_rows
from tripyard.operators.quantiles import exact_quantiles
from tripyard.session import scoped_settings


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, how):
    facts_df = create_df(
        spark,
        "key long, n long",
        [(key, n) for n in range(50) for key in (1, 1, 1, 2, 3, None)],
    )
    lookup = Lookup.computed(
        create_df(
            spark, "key long, name string", [(1, "a"), (2, "b"), (2, "b"), (None, "c")]
        )
    )
    expected = collect_sorted_rows(facts_df.join(lookup.frame, "key", how))
    broadcast_df = join_lookup(facts_df, lookup, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", lookup.size_bytes - 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 60)
    salted_df = join_lookup(facts_df, lookup, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(
        salted_df
    ) and "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert (
        collect_sorted_rows(broadcast_df) == collect_sorted_rows(salted_df) == expected
    )


def test_shuffle_join_salts_only_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    facts_df = spark.range(9000).selectExpr("if(id < 6000, -1, id % 100) AS key", "id")
    large_lookup = Lookup(
        spark.range(-1, 100).selectExpr("id AS key"), joins.BROADCAST_LIMIT_BYTES + 1
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            join_lookup(facts_df, large_lookup, ["key"])
            .selectExpr("key", "spark_partition_id() AS task")
            .toPandas()
        )
    tasks_per_key = rows.groupby("key")["task"].nunique()
    assert (
        len(rows) == 9000
        and tasks_per_key[-1] == 8
        and tasks_per_key.drop(-1).max() == 1
    )


def test_lookup_size_uses_uncompressed_bytes(spark):
    assert (
        Lookup.computed(
            spark.range(1000).selectExpr("repeat('x', 1000) AS text")
        ).size_bytes
        > 1_000_000
    )


def test_number_rows_distributes_skewed_group_across_tasks(spark):
    row_count = 12 * BLOCK_ROWS
    lines_df = spark.range(row_count).selectExpr(
        "'hot' AS file", "3 * id - 1000 AS line", "id"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(lines_df, "file", "line", "position").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        rows = numbered_df.toPandas()
    assert len(rows) == row_count and (rows["position"] == rows["id"]).all()
    assert max(Counter(rows["task"]).values()) < row_count / 3


@pytest.mark.parametrize(
    ("order", "keep", "shuffled"),
    [
        ("id - 5", "id % 999 > 1", False),
        ("id", "id % 2 = 0", True),
        ("id + id DIV 30000", "true", True),
    ],
    ids=["few left out", "many left out", "a hole"],
)
def test_number_rows_avoids_shuffling_large_inputs_when_possible(
    spark, monkeypatch, order, keep, shuffled
):
    monkeypatch.setattr(numbering, "is_small", lambda df: False)
    lines_df = spark.range(3 * BLOCK_ROWS).selectExpr(
        "explode(array('a', 'b')) AS file", f"{order} AS line", "id"
    )
    numbered_df = number_rows(lines_df, "file", "line", "position", keep)
    expected_df = lines_df.where(keep).selectExpr(
        "*", "row_number() OVER (PARTITION BY file ORDER BY line) - 1L AS position"
    )
    assert ("hashpartitioning" in get_executed_plan(numbered_df)) == shuffled
    assert_same_rows(numbered_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("max_sorted", [1_000_000, 5])
def test_exact_quantiles_match_full_sort(spark, monkeypatch, max_sorted):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", max_sorted)
    rng = random.Random(3)
    groups = defaultdict(
        list,
        single=[4.0],
        equal=[2.5] * 40,
        signed=[-1e300, -3.0, -0.0, 0.0, 1e-300, 2.0, 1e300],
    )
    groups["crowded"] = [100 + rng.random() ** 9 / 1000 for _ in range(3000)]
    for _ in range(500):
        groups[f"group {rng.randrange(30)}"].append(round(rng.gauss(0, 20)))
    probabilities = {
        "lowest": Fraction(1, 10_000),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "highest": Fraction(1),
    }
    df = create_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    assert collect_sorted_rows(
        exact_quantiles(df, ["key"], "x", probabilities)
    ) == sort_rows(
        (
            key,
            len(values),
            max(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in probabilities.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    raw_timestamps = [
        ("2022-03-13 02:30:00", "2022-03-13 03:10:00.5"),
        ("2011-12-30 23:59:00", ""),
        (None, None),
    ]
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        parsed_df = wallclock.parse_timestamps(
            create_df(spark, "a string, b string", raw_timestamps), ["a", "b"]
        )
        time_exprs = [
            wallclock.hour_start("a"),
            wallclock.month_label("a"),
            wallclock.iso_weekday("a"),
        ]
        assert collect_sorted_rows(
            parsed_df.selectExpr(*time_exprs, wallclock.seconds_between("a", "b"))
        ) == [
            (None, "unknown", None, None),
            (datetime(2011, 12, 30, 23), "2011-12", 5, None),
            (datetime(2022, 3, 13, 2), "2022-03", 7, 2400.5),
        ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamps_raises_on_invalid_input(spark, ansi):
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SPARK_ERRORS, match="at is not a"
    ):
        wallclock.parse_timestamps(
            create_df(spark, "at string", [("2021-02-30 10:00:00",)]), ["at"]
        ).collect()


def test_sql_literal_preserves_special_characters(spark):
    text = 'it\'s \\n \\% ${spark.app.name} {x} \n "é"'
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
