"""Tests for queue lengths and their shuffle volume on skewed and edge-case input. All cases are synthetic."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import skew, workload
from caseflow.sources.tables import from_records
from tests.support import (
    LARGE_SCALE_CONF,
    at,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)


def make_case(record_id, agency, *hour_offsets):
    opened, closed = (
        None if offset is None else at("2026-01-05") + dt.timedelta(hours=offset)
        for offset in hour_offsets
    )
    return {
        "record_id": record_id,
        "responsible_agency": agency,
        "opened": opened,
        "closed": closed,
    }


def brute_force_queue_counts(cases):
    intervals = [
        (case["record_id"], case["responsible_agency"], case["opened"], case["closed"])
        for case in cases
    ]
    valid_intervals = [
        interval
        for interval in intervals
        if interval[1] is not None
        and interval[2]
        and (interval[3] or interval[2]) >= interval[2]
    ]
    for record_id, agency, as_of, _ in valid_intervals:
        agency_intervals = [
            (opened, closed or dt.datetime.max)
            for _, other_agency, opened, closed in valid_intervals
            if other_agency == agency
        ]
        n_recently_closed = sum(
            as_of - dt.timedelta(weeks=1) <= closed < as_of
            for _, closed in agency_intervals
        )
        yield record_id, agency, sum(
            opened < as_of < closed for opened, closed in agency_intervals
        ), n_recently_closed


def compute_queue_counts(spark, cases):
    return workload.compute_queue_at_opening(from_records(spark, cases, schema.ARCHIVE))


@pytest.mark.parametrize(
    ("plan", "most_hot_keys"),
    [({}, 1000), (LARGE_SCALE_CONF, 1000), (LARGE_SCALE_CONF, 1)],
)
def test_queue_counts_match_brute_force_with_ties_nulls_and_duplicates(
    spark, monkeypatch, plan, most_hot_keys
):
    rng, cases = random.Random(0), []
    for i in range(400):
        opened = rng.choice(
            [
                0,
                168,
                24 * rng.randrange(90),
                rng.uniform(0, 3),
                rng.uniform(-9000, 9000),
            ]
        )
        closed = rng.choice(
            [None, 0, 168, opened, opened + 24, opened + rng.uniform(0, 2000)]
        )
        cases.append(
            make_case(f"r{i}", rng.choice(["a", "a", "A", "", None]), opened, closed)
        )
    cases += [
        *cases[:20],
        make_case(None, "a", 1, None),
        make_case(None, "a", 168, 169),
        make_case("r0", "a", None, 5),
    ]
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", most_hot_keys)
    with settings(spark, plan):
        assert Counter(
            map(tuple, compute_queue_counts(spark, cases).collect())
        ) == Counter(brute_force_queue_counts(cases))


def test_empty_input_returns_no_rows(spark):
    assert compute_queue_counts(spark, []).collect() == []


@pytest.mark.parametrize("hot_key_rows", ["25000", "500"])
def test_each_event_is_shuffled_once_regardless_of_agency_skew(spark, hot_key_rows):
    cases = [
        make_case(f"r{hour}", "a", hour, hour + 0.1 + hour / 7001)
        for hour in range(3000)
    ]
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            skew.HOT_KEY_ROWS_SETTING: hot_key_rows,
        },
    ):
        result_df = compute_queue_counts(spark, cases)
        assert count_shuffled_rows(result_df) < 3.2 * len(cases)
        assert "Broadcast" not in get_physical_plan(result_df)


def test_cases_with_same_opened_timestamp_are_spread_across_partitions(spark):
    with settings(spark, LARGE_SCALE_CONF):
        result_df = compute_queue_counts(
            spark, [make_case(f"r{i}", "a", 0, 1) for i in range(400)]
        )
        partition_sizes = Counter(
            row[0] for row in result_df.select(F.spark_partition_id(), "*").collect()
        )
    assert max(partition_sizes.values()) < 250
