"""Tests for the report and quality jobs, and for approximate reports that SQL can only check within a tolerance."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.plans.quality import jobs as quality_jobs
from caseflow.plans.reports import jobs, queries
from caseflow.sources.data_folder import get_archive_table, read_store, get_store_table
from caseflow.sources.tables import Table
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    data_dir,
    get_physical_plan,
    read_json,
    run_sql,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def test_aggregate_overwrites_reports_and_registers_cases_view(
    spark, awkward_dir, tmp_path
):
    jobs.aggregate(spark, get_store_table(data_dir("sf0.001")), str(tmp_path))
    jobs.aggregate(spark, get_store_table(awkward_dir), str(tmp_path))
    saved_reports = {
        name: spark.read.parquet(f"{tmp_path}/{name}") for name in jobs.STANDARD_REPORTS
    }
    assert_matches_reference_sql(
        jobs.union_reports(saved_reports), queries.aggregate_reports, awkward_dir
    )
    assert set(schema.STORE.names) < set(spark.table("cases").columns)
    expected_count = (
        read_store(spark, awkward_dir).where("neighborhood IS NOT NULL").count()
    )
    assert spark.sql("SELECT count(*) FROM cases").first()[0] == expected_count


def test_report_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    plan = get_physical_plan(
        queries.resolution_time_by_neighborhood(spark, awkward_dir)
    )
    assert "PushedFilters: [IsNotNull(neighborhood)]" in plan
    assert (
        "ReadSchema: struct<case_id:bigint,opened:timestamp_ntz,closed:timestamp_ntz,neighborhood:string>"
        in plan
    )


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    groups = run_sql(
        """SELECT category, year(opened) AS opened_year, list(hours ORDER BY hours) AS hours
           FROM (SELECT *, date_diff('second', opened, closed) / 3600 AS hours FROM case_archive) WHERE hours > 0
           GROUP BY GROUPING SETS ((category, opened_year), (category))""",
        folder,
    )
    hours_by_group = {
        (group["category"], group["opened_year"]): group["hours"]
        for group in groups.to_pylist()
    }
    result_rows = queries.resolution_quantiles_approx(spark, folder).collect()
    assert len(result_rows) == len(hours_by_group)
    for row in result_rows:
        hours = hours_by_group[row.category, row.opened_year]
        assert row.n_rows == len(hours) and row.p50 <= row.p90 <= row.p99
        for percentile in (50, 90, 99):
            min_rank = bisect_left(hours, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(hours, row[f"p{percentile}"])
            tolerance = 0.001 * len(hours) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= len(hours) * percentile / 100
                <= max_rank + tolerance
            )


def test_approximate_distinct_address_counts_are_within_tolerance(spark, folder):
    groups = run_sql(
        """SELECT neighborhood, year(opened) AS opened_year, count(*) AS n_rows, count(DISTINCT address) AS addresses
           FROM case_archive WHERE opened IS NOT NULL AND neighborhood IS NOT NULL AND address IS NOT NULL
           GROUP BY GROUPING SETS ((neighborhood, opened_year), (neighborhood))""",
        folder,
    )
    exact_counts = {
        (group["neighborhood"], group["opened_year"]): group
        for group in groups.to_pylist()
    }
    result_rows = queries.distinct_addresses_approx(spark, folder).collect()
    assert len(result_rows) == len(exact_counts)
    for row in result_rows:
        group = exact_counts[row.neighborhood, row.opened_year]
        assert row.n_rows == group["n_rows"]
        assert row.addresses == pytest.approx(group["addresses"], rel=0.05)


def test_validation_accounts_for_every_row(spark, awkward_dir, tmp_path):
    problems_df = quality_jobs.validate(
        spark, get_archive_table(awkward_dir), str(tmp_path)
    )
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/cases/verdict={verdict}")
        for verdict in ("clean", "quarantined")
    )
    assert_same_rows(
        clean_df.union(quarantined_df).drop("problems"),
        get_archive_table(awkward_dir).read(spark, schema.ARCHIVE),
    )
    assert_same_rows(
        quarantined_df.select("record_id"), problems_df.select("record_id").distinct()
    )
    assert read_json(tmp_path / "problems.json") == dict(
        problems_df.groupBy("problem").count().collect()
    )


def test_repair_accounts_for_every_document_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    quality_jobs.repair(spark, get_store_table(awkward_dir), f"{tmp_path}/first")
    retained_table, removed_table = (
        Table(f"{tmp_path}/first/verdict={verdict}") for verdict in ("kept", "removed")
    )
    combined_df = retained_table.read(spark, schema.STORE).union(
        removed_table.read(spark, schema.STORE)
    )
    assert_same_rows(combined_df, read_store(spark, awkward_dir))
    rerun_df = quality_jobs.repair(spark, retained_table, f"{tmp_path}/second")
    assert_same_rows(
        rerun_df,
        retained_table.read(spark, schema.DOCUMENT).withColumn("copies", F.lit(1)),
    )
