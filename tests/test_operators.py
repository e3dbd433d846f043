"""Test the generic operators against brute-force results on small synthetic tables with skewed keys and nulls."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from sparehouse.operators import constraints, duplicates, joins, ordered
from sparehouse.operators.dimensions import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    merge_scd2_history,
    upsert,
)
from sparehouse.operators.frames import literal_frame
from sparehouse.operators.links import resolve_link_chains
from sparehouse.plans.scratch import materialize


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_link_chains_resolve_to_root_or_min_node_of_cycle(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 500)
    chain = nodes[:150]
    cycle = nodes[150:187]
    tail = nodes[187:250]
    random_nodes = nodes[250:]
    links = (
        dict(zip(chain, chain[1:]))
        | dict(zip(cycle, cycle[1:] + cycle[:1]))
        | dict(zip(tail, tail[1:] + cycle))
    )
    links |= {
        node: target
        for node in random_nodes
        if (target := rng.choice(random_nodes)) != node
    }

    def find_root(node):
        visited = []
        while node in links and node not in visited:
            visited.append(node)
            node = links[node]
        return min(visited[visited.index(node) :]) if node in visited else node

    resolved_df = resolve_link_chains(
        literal_frame(spark, links.items(), "node int, target int"), "node", "target"
    )
    assert dict(resolved_df.collect()) == {node: find_root(node) for node in links}


@pytest.mark.parametrize("rows_per_slice", [3, 70, 10_000])
def test_running_totals_and_row_numbers_are_independent_of_slice_size(
    spark, rows_per_slice
):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), f"T{n}", rng.randint(-9, 9))
        for n in range(600)
    ]
    totals = Counter()
    counts = Counter()
    expected = {}
    for group, name, quantity in sorted(rows, key=lambda row: row[1]):
        totals[group] += quantity
        counts[group] += 1
        expected[name] = totals[group], counts[group]

    df = literal_frame(spark, rows, "item string, name string, qty int")
    sort_key = struct("name", "qty")
    slice_id = ordered.slices_by_rank(df, sort_key, rows_per_slice)
    totals_df = ordered.running_total(df, ["item"], sort_key, "qty", "total", slice_id)
    numbered_df = ordered.forward_fill(df, ["item"], sort_key, "number", rows_per_slice)
    assert {
        row.name: (row.total, row.number)
        for row in totals_df.join(numbered_df, "name").collect()
    } == expected


def test_slices_are_balanced_for_ids_with_long_common_prefix(spark):
    df = spark.range(20_000).selectExpr("concat('IT0000000000', id) AS name")
    slice_sizes_df = df.groupBy(
        ordered.slices_by_rank(df, col("name"), 1_000).alias("slice")
    ).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


def test_values_are_forward_filled_across_slices(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, "z"),
        ("a", 9, None),
        ("a", 20, None),
        ("a", 21, "b"),
        ("b", 22, None),
    ]
    df = literal_frame(spark, rows, "sheet string, line int, value string")
    filled_df = ordered.carry_down(df, ["sheet"], "line", "value", "filled", width=4)
    assert dict(filled_df.select("line", "filled").collect()) == {
        1: None,
        2: "z",
        9: "z",
        20: "z",
        21: "b",
        22: None,
    }


def test_min_by_prefix_matches_pairwise_comparison(spark):
    rng = random.Random(4)
    rows = [
        (row_id, "".join(rng.choices("AB", k=rng.randint(1, 6))))
        for row_id in range(150)
    ]
    expected = {
        row_id: min(
            other_id
            for other_id, other in rows
            if other == word or (len(word) >= 3 and other.startswith(word))
        )
        for row_id, word in rows
    }
    df = literal_frame(spark, [*rows, (999, None)], "id int, word string")
    result_df = duplicates.with_min_by_prefix(df, "word", "id", "lowest", 3)
    assert dict(result_df.select("id", "lowest").collect()) == expected | {999: None}


def test_deduplication_keeps_first_row_and_most_frequent_returns_mode(spark):
    rows = [
        (5, "a", "y"),
        (2, "a", None),
        (3, "a", None),
        (7, "a", "x"),
        (1, None, "q"),
        (9, "b", None),
    ]
    df = literal_frame(spark, rows, "row_no int, id string, name string")
    assert rows_of(duplicates.deduplicate_by_key(df, ["id"]), "row_no", "id") == [
        (2, "a"),
        (9, "b"),
    ]
    assert dict(duplicates.most_frequent(df, ["id"], "name", "usual").collect()) == {
        "a": "x",
        "b": None,
        None: "q",
    }


@pytest.mark.parametrize(
    "join", [joins.lookup, joins.matched, joins.found_in, joins.not_found_in]
)
def test_skew_join_is_used_when_right_side_is_too_large_to_broadcast(spark, join):
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(setting, value)
    ids_df = session.range(60_000, numPartitions=8)
    df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "md5(string(id)) AS load"
    )
    result_df = (
        join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("load"), expr("max(hash(*))"))
    )
    result_df.toArrow()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_upsert_preserves_surrogate_keys_and_existing_members(spark):
    def upsert_batch(target_df, *members):
        source_df = literal_frame(spark, members, "id string, name string")
        return materialize(
            upsert(
                target_df,
                source_df,
                ["id"],
                "key",
                {"id": "UNKNOWN", "name": "Unknown"},
            )
        )

    initial_df = upsert_batch(None, ("m", "Old"), ("n", None), ("p", "Gone"))
    updated_df = upsert_batch(
        initial_df, ("a", "New"), ("m", None), ("n", None), ("UNKNOWN", "Impostor")
    )
    assert rows_of(updated_df, "id", "key", "name", "last_action") == [
        ("UNKNOWN", -1, "Unknown", "kept"),
        ("a", 4, "New", "inserted"),
        ("m", 1, None, "updated"),
        ("n", 2, None, "unchanged"),
        ("p", 3, "Gone", "kept"),
    ]


def test_incremental_scd2_merge_matches_full_load_and_is_idempotent(spark):
    def merge_batch(target_df, rows):
        source_df = literal_frame(
            spark, rows, "load_day date, id string, terms int, city string"
        )
        return materialize(
            merge_scd2_history(target_df, source_df, "id", ["terms"], "key")
        )

    load_dates = [date(2026, month, 1) for month in (1, 2, 3)]
    batches = [
        [(load_dates[0], "a", None, "Here"), (load_dates[0], "gone", 1, None)],
        [(load_dates[1], "a", None, "Moved")],
        [(load_dates[2], "a", 30, "Moved"), (load_dates[2], "late", 5, None)],
    ]
    incremental_df = None
    for rows in batches:
        incremental_df = merge_batch(incremental_df, rows)
    columns = ("id", "valid_from", "valid_to", "key", "terms", "city")
    expected = [
        ("a", BEGINNING_OF_TIME, date(2026, 2, 28), 1, None, "Here"),
        ("a", load_dates[2], END_OF_TIME, 3, 30, "Moved"),
        ("gone", BEGINNING_OF_TIME, END_OF_TIME, 2, 1, None),
        ("late", BEGINNING_OF_TIME, END_OF_TIME, 4, 5, None),
    ]
    for history_df in (
        incremental_df,
        merge_batch(None, sum(batches, [])),
        merge_batch(incremental_df, sum(batches, [])),
    ):
        assert rows_of(history_df, *columns) == expected
    corrected_df = merge_batch(incremental_df, [(load_dates[2], "a", 45, "Moved")])
    assert rows_of(corrected_df.where("id = 'a'"), "key", "terms") == [
        (1, None),
        (3, 45),
    ]


def test_constraint_violations_include_example_record(spark):
    df = literal_frame(
        spark, [(1, "x", None), (2, "x", 3)], "id int, code string, qty int"
    )
    constraints.assert_primary_key(df, ["id"], "t")
    constraints.assert_condition(df, col("qty") > 0, "t")
    constraints.assert_foreign_keys(df, {"id": spark.range(3)}, "t")
    for failing_check in (
        lambda: constraints.assert_primary_key(df, ["code"], "t"),
        lambda: constraints.assert_primary_key(df, ["id", "qty"], "t"),
        lambda: constraints.assert_condition(df, col("qty") > 3, "t"),
        lambda: constraints.assert_foreign_keys(df, {"id": spark.range(2)}, "t"),
    ):
        with pytest.raises(constraints.ConstraintViolation, match="such as"):
            failing_check()
