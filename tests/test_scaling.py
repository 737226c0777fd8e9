"""Tests for the skew-handling and scaling operators: result correctness and physical plans for large data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caseflow.operators import ordering, skew, upsert
from caseflow.operators.components import (
    SINGLE_TASK_MAX_EDGES_KEY,
    connected_components,
)
from caseflow.operators.ordering import SplitWindow
from caseflow.operators.quantiles import compute_exact_percentiles
from caseflow.operators.skew import can_broadcast, find_hot_keys, join_lookup
from caseflow.operators.sparse_joins import (
    MAX_FILTER_BYTES_SETTING,
    join_sparse,
    split_by_bloom_filter,
    split_by_keys,
)
from caseflow.schema import BIGINT, DOUBLE, STRING, build_schema
from caseflow.sources.tables import from_records
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 600 rows: a third have the key 'hot' and a sixth have a null key."""
    rng = random.Random(0)
    keys = ["hot"] * 200 + [None] * 100 + [f"key {i % 100}" for i in range(300)]
    rng.shuffle(keys)
    records = (
        {"key": key, "step": step, "value": rng.randint(-9, 99)}
        for step, key in enumerate(keys)
    )
    return from_records(
        spark, records, build_schema(key=STRING, step=BIGINT, value=BIGINT)
    )


def get_max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, lopsided, either_plan, how):
    entries = [("hot", 1), ("hot", 2), ("key 3", 3), ("unused", 4), (None, 5)]
    records = ({"key": key, "found": value} for key, value in entries)
    lookup_df = from_records(spark, records, build_schema(key=STRING, found=BIGINT))
    assert_same_rows(
        join_lookup(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "plan", [{}, LARGE_SCALE_CONF, LARGE_SCALE_CONF | {MAX_FILTER_BYTES_SETTING: "2"}]
)
def test_sparse_joins_match_native_joins_for_each_broadcast_strategy(
    spark, lopsided, plan
):
    records = (
        {"key": key, "found": value}
        for value, key in enumerate(["hot", "hot", "key 3", "unused", None])
    )
    lookup_df = from_records(spark, records, build_schema(key=STRING, found=BIGINT))
    with settings(spark, plan):
        assert_same_rows(
            join_sparse(lopsided, lookup_df, ["key"]),
            lopsided.join(lookup_df, "key", "left"),
        )
        matched_df, unmatched_df = split_by_keys(lopsided, lookup_df.select("key"))
        assert_same_rows(matched_df, lopsided.join(lookup_df, "key", "semi"))
        assert_same_rows(unmatched_df, lopsided.join(lookup_df, "key", "anti"))


def test_split_by_keys_matches_narrower_key_type(spark):
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            split_by_keys(
                spark.range(50), spark.range(5).select(F.col("id").cast("int"))
            ).inside.count()
            == 5
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passed_df, rejected_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 20), n_keys=10_000
    )
    assert rejected_df.where("id % 20 = 0").isEmpty()
    assert 10_000 < passed_df.count() == 200_000 - rejected_df.count() < 13_000


def test_most_unmatched_rows_skip_shuffle_when_keys_exceed_broadcast_threshold(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        for split_df in split_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 100)
        ):
            assert 2000 <= count_shuffled_rows(split_df) < 10_000


@pytest.mark.parametrize(
    ("threshold", "filter_bytes", "is_filtered"),
    [("1", None, True), ("-1", None, False), ("1", "1000", False)],
)
def test_bloom_filter_is_broadcast_only_within_configured_limits(
    spark, threshold, filter_bytes, is_filtered
):
    filter_conf = {MAX_FILTER_BYTES_SETTING: filter_bytes} if filter_bytes else {}
    with settings(
        spark, filter_conf | {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        unmatched_df = split_by_keys(spark.range(9000), spark.range(2000)).outside
        assert ("Broadcast" in get_physical_plan(unmatched_df)) == is_filtered
        assert unmatched_df.count() == 7000


def test_large_upsert_result_plan_scans_store_once(spark):
    store_df = spark.range(5000).select(
        F.col("id").alias("case_id"), F.col("id").cast("string").alias("record_id")
    )
    with settings(spark, LARGE_SCALE_CONF):
        state_df = upsert.upsert(
            store_df, spark.range(4990, 5010).toDF("case_id")
        ).state()
        assert get_physical_plan(state_df).count(") Range") == 1
        assert state_df.count() == 5010


def test_windows_are_split_when_hot_key_limit_is_exceeded(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", 1)
    expected_df = lopsided.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("step"))
    )
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "40"}):
        actual_df = (
            SplitWindow.of(lopsided, ["key"], ["step"])
            .scan(before=ordering.lag(F.col("value")))
            .rows
        )
        assert_same_rows(actual_df, expected_df)
        assert get_max_partition_size(actual_df) < 100


def test_lookup_join_spreads_hot_keys_across_partitions_even_for_duplicate_rows(
    spark, lopsided
):
    lookup_df = from_records(
        spark, [{"key": "hot", "found": 1}], build_schema(key=STRING, found=BIGINT)
    )
    with settings(spark, LARGE_SCALE_CONF):
        duplicates_df = (
            lopsided.repartition(16, "step").select("key").where("key = 'hot'")
        )
        assert get_max_partition_size(join_lookup(lopsided, lookup_df, ["key"])) < 130
        assert (
            get_max_partition_size(join_lookup(duplicates_df, lookup_df, ["key"])) < 100
        )


def test_find_hot_keys_flags_only_high_frequency_keys(spark, lopsided):
    assert find_hot_keys(lopsided, ["key"]) is None
    with settings(spark, LARGE_SCALE_CONF):
        hot_df = lopsided.where(find_hot_keys(lopsided, ["key"]).contains)
    assert {row.key for row in hot_df.collect()} == {"hot", None}


def test_can_broadcast_accounts_for_nested_string_size(spark):
    df_schema = build_schema(key=BIGINT, inner=build_schema(text=STRING))
    small_df, large_df = (
        from_records(spark, [{"key": 1, "inner": {"text": "x" * n}}], df_schema)
        for n in (10, 5000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert can_broadcast(small_df)
        assert not can_broadcast(large_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_native_window(lopsided, either_plan, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("step")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    split_window = (
        SplitWindow.of(lopsided, keys, ["step"])
        .scan(
            before=ordering.lag(value),
            peak=ordering.max_before(value),
            whole=ordering.sum_overall(value),
        )
        .where(~F.col("step").between(100, 400))
        .scan(after=ordering.lead(value), total=ordering.sum_before(value))
    )
    expected_df = (
        lopsided.withColumn("before", F.lag(value).over(window))
        .withColumn("peak", F.max(value).over(preceding_window))
        .withColumn("whole", F.sum(value).over(Window.partitionBy(*keys)))
        .where(~F.col("step").between(100, 400))
        .withColumn("after", F.lead(value).over(window))
        .withColumn("total", F.coalesce(F.sum(value).over(preceding_window), F.lit(0)))
    )
    assert_same_rows(split_window.rows, expected_df)


def test_split_window_spreads_hot_key_across_partitions(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        split_window = SplitWindow.of(lopsided.where("key = 'hot'"), ["key"], ["step"])
        assert (
            get_max_partition_size(
                split_window.scan(total=ordering.sum_before(F.col("value"))).rows
            )
            <= 100
        )


def test_global_row_numbers_are_consecutive(lopsided, either_plan):
    numbered_rows = ordering.add_global_row_number(
        lopsided, [F.desc("value"), "step"], "place"
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.value, row.step))
    assert [row.place for row in sorted_rows] == list(range(1, 601))


def test_exact_percentiles_match_numpy(lopsided, either_plan):
    values = defaultdict(list)
    for row in lopsided.collect():
        values[row.key].append(row.value)
    positive_value = F.when(F.col("value") > 0, F.col("value").cast(DOUBLE))
    actual_rows = compute_exact_percentiles(
        lopsided, ["key"], positive_value, [0, 10, 50, 99, 100]
    ).collect()
    assert len(actual_rows) == len(values)
    for key, n_rows, *percentiles in actual_rows:
        assert n_rows == len(values[key])
        assert percentiles == pytest.approx(
            np.percentile([x for x in values[key] if x > 0], [0, 10, 50, 99, 100])
        )


@pytest.mark.parametrize("edges_for_one_task", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_ring(spark, edges_for_one_task):
    chain = range(120)
    star = range(200, 260)
    ring = range(300, 305)
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
        (1, 0),
    ]
    edges_df = from_records(
        spark,
        ({"src": a, "dst": b} for a, b in edges),
        build_schema(src=BIGINT, dst=BIGINT),
    )
    nodes_by_component = defaultdict(list)
    with settings(spark, {SINGLE_TASK_MAX_EDGES_KEY: str(edges_for_one_task)}):
        for row in connected_components(edges_df).collect():
            nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]


def test_size_estimates_do_not_compound_across_contraction_iterations(spark):
    edges_df = spark.range(60).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")
    )
    with settings(spark, {SINGLE_TASK_MAX_EDGES_KEY: "5"}):
        components_df = connected_components(edges_df)
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )
