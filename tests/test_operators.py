"""Tests comparing sliced windows, percentiles and graph algorithms with single-node reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultline import limits
from faultline.operators.as_of import join_as_of
from faultline.operators.graph import (
    connected_components_by_link,
    connected_components,
    find_forest_roots,
)
from faultline.operators.groups import apply_per_group
from faultline.operators.windows import OrderedWindow, SlicedWindow
from tests.comparison import assert_rows, collect_rows
from tests.helpers import make_df, settings, utc


def make_key_window():
    return Window.partitionBy("key")


def make_ordered_window():
    return make_key_window().orderBy("place")


@pytest.fixture
def sequence(spark):
    rng = random.Random(0)
    values = [None, None, None, 1, 2]
    rows = [
        (key, position, rng.choice(values))
        for key in range(3)
        for position in rng.sample(range(-99, 99), 60)
    ]
    return make_df(
        spark, "key bigint, place bigint, value bigint", [*rows, (9, 0, None)]
    )


@pytest.fixture(
    params=[1, 7, None], ids=lambda size: f"slices of {size}" if size else "unsliced"
)
def window(request, spark):
    if request.param is None:
        return OrderedWindow(["key"], ["place"])
    return SlicedWindow(["key"], ["place"], F.floor(F.col("place") / request.param))


def test_previous_and_next_non_null_values_are_found_across_empty_slices(
    sequence, window
):
    previous_value = F.last("value", True).over(
        make_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = F.first("value", True).over(
        make_ordered_window().rowsBetween(1, Window.unboundedFollowing)
    )
    result = window.with_neighbours(
        sequence, F.col("value"), before="before", after="after"
    )
    assert_rows(result, collect_rows(sequence.select("*", previous_value, next_value)))


def test_running_totals_continue_across_slices(sequence, window):
    weight = F.coalesce("value", F.lit(-5))
    expected_df = sequence.select(
        "*",
        F.sum(weight).over(make_ordered_window()),
        F.sum(weight).over(make_key_window()),
    )
    assert_rows(
        window.with_running_total(sequence, weight, "running", "total"),
        collect_rows(expected_df),
    )


def test_run_numbers_continue_across_slices(sequence, window):
    value = F.coalesce("value", F.lit(0))
    expected_df = (
        sequence.withColumn(
            "run",
            F.when(F.lag(value).over(make_ordered_window()) == value, 0).otherwise(1),
        )
        .withColumn("run", F.sum("run").over(make_ordered_window()))
        .withColumn("n_runs", F.max("run").over(make_key_window()))
    )
    assert_rows(
        window.with_run_numbers(sequence, value, lambda a, b: a == b, "run", "n_runs"),
        collect_rows(expected_df),
    )


def test_as_of_join_matches_latest_version_at_or_before_probe_time(spark):
    start = utc(2024, 1, 1)
    microsecond = timedelta(microseconds=1)
    versions = [
        ("a", start, 5),
        ("a", start, 6),
        ("a", utc(2024, 6, 1), 1),
        ("b", start, 9),
        (None, start, 8),
    ]
    expected = [
        ("a", start - microsecond, None),
        ("a", start, 6),
        ("a", start, 6),
        ("a", utc(2024, 6, 1) - microsecond, 6),
    ]
    expected += [
        ("a", utc(2030, 1, 1), 1),
        ("c", start, None),
        (None, start, None),
        ("a", None, None),
    ]
    joined = join_as_of(
        make_df(spark, "key string, at timestamp", [row[:2] for row in expected]),
        make_df(spark, "key string, since timestamp, version bigint", versions),
        ["key"],
        at="at",
        since="since",
        version_id="version",
    )
    assert_rows(joined, expected)


@pytest.mark.parametrize(
    "group_rows", [0, 100, 10**6], ids=["all large", "some large", "none large"]
)
def test_percentiles_are_exact_for_any_group_size_and_distribution(spark, group_rows):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.standard_cauchy(20_001),
        "narrow": 1 + rng.random(5000) * 1e-9,
        "two values": np.repeat([1.0, 2.0], 500),
        "constant": np.full(500, 0.1),
        "mostly one value": np.concatenate([np.zeros(900), rng.random(100)]),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([3.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("wide", None),
        ("none", None),
    ]
    quantiles = {"lowest": 0.0, "median": 0.5, "p95": 0.95, "highest": 1.0}
    with settings(spark, {limits.GROUP_ROWS.key: str(group_rows)}):
        input_df = make_df(spark, "name string, value double", rows).repartition(7)
        result = apply_per_group(
            input_df,
            ["name"],
            lambda df, strategy: strategy.percentiles(
                df, ["name"], "value", quantiles, n=F.count("value")
            ),
        )
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())))
        for name, values in groups.items()
    ]
    assert_rows(
        result, [*expected, ("none", 0, None, None, None, None)], tolerance=1e-14
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1100)),
        (7000, 7001),
        (7001, 7000),
        (9, 9),
    ]
    expected = [
        *((node, -100) for node in chain),
        *((node, 1000) for node in [*range(1000, 1100), 1500]),
    ]
    expected += [(7000, 7000), (7001, 7000)]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_nodes_sharing_a_link_are_connected_and_others_are_singletons(spark):
    pairs = make_df(
        spark,
        "name string, link bigint",
        [("c", 1), ("b", 1), ("b", 2), ("a", 2), ("z", 3)],
    )
    assert_rows(
        connected_components_by_link(pairs, "name", "link"),
        [("a", "a"), ("b", "a"), ("c", "a"), ("z", "z")],
    )


def test_finds_roots_and_depths_in_deep_forest(spark):
    rng = random.Random(0)
    parents = {node: node - rng.choice([2, 2, 4]) for node in range(4, 400)}

    def find_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    result = find_forest_roots(
        make_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert_rows(
        result,
        [
            (node, parent, *find_root_and_depth(node))
            for node, parent in parents.items()
        ],
    )
