"""Resolution time and case volume by category, neighborhood and month.

In all reports, ``total_cases`` counts rows with a non-null case ID, days to close are calendar days,
and labels are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.numbers import is_number, rounded_mean
from caseflow.functions.times import days_to_close
from caseflow.operators.skew import join_lookup
from caseflow.scratch import materialize

# Base sums from which the report measures are derived. They can be rolled up across groups and subtracted.
ADDITIVE_MEASURES = ("n_rows", "total_cases", "open_cases", "timed_rows", "total_days")


def row_measures() -> list[Column]:
    """Return a row-level expression for each of the ``ADDITIVE_MEASURES``."""
    days = days_to_close()
    values = (
        F.lit(1),
        F.col("case_id").isNotNull(),
        F.col("closed").isNull(),
        days.isNotNull(),
        F.coalesce(days, F.lit(0)),
    )
    return [
        value.cast("bigint").alias(name)
        for name, value in zip(ADDITIVE_MEASURES, values)
    ]


def sum_measures(measures: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Sum the ``ADDITIVE_MEASURES`` per group."""
    return measures.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES)
    )


def aggregate_cases(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate cases into the ``ADDITIVE_MEASURES`` per group."""
    return sum_measures(cases.select(*group_cols, *row_measures()), group_cols)


def negate_measures(measures: DataFrame) -> DataFrame:
    """Negate the additive measures so they can be retracted from an aggregate."""
    return measures.withColumns({name: -F.col(name) for name in ADDITIVE_MEASURES})


def average_days() -> Column:
    """Return an aggregated group's mean days to close, to one decimal, or null if no case has both timestamps."""
    return rounded_mean(F.col("total_days"), F.col("timed_rows")).alias(
        "avg_days_to_close"
    )


def filter_known_duration(cases: DataFrame) -> DataFrame:
    """Keep cases that have both an opened and a closed timestamp."""
    return cases.where(F.col("opened").isNotNull() & F.col("closed").isNotNull())


def _add_sort_order(
    report: DataFrame, measure_col: str, label_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``sort_order`` to an aggregated report, which has one row per label regardless of case volume."""
    rank_window = Window.partitionBy(*within).orderBy(
        F.desc_nulls_last(measure_col), F.asc_nulls_last(label_col)
    )
    return report.withColumn("sort_order", F.row_number().over(rank_window))


def resolution_by_category(cases: DataFrame) -> DataFrame:
    """Compute average days to close per category for cases with both timestamps, ranked slowest first."""
    report = aggregate_cases(filter_known_duration(cases), ["category"]).select(
        "category", average_days(), "total_cases"
    )
    return _add_sort_order(report, "avg_days_to_close", "category")


def cases_by_neighborhood(cases: DataFrame) -> DataFrame:
    """Compute case count, average days to close and map coordinates per neighborhood, ranked by volume.

    For determinism, the coordinates come from the lowest case ID that has both latitude and longitude.
    Finding that ID first leaves only a few rows for the tie-break on record ID, which requires a sort.
    """
    has_coordinates = is_number(F.col("latitude")) & is_number(F.col("longitude"))
    with_neighborhood = cases.where(F.col("neighborhood").isNotNull())
    days = days_to_close()
    counts = materialize(
        with_neighborhood.groupBy("neighborhood").agg(
            F.count("case_id").alias("total_cases"),
            rounded_mean(F.sum(days), F.count(days)).alias("avg_days_to_close"),
            F.struct(
                F.min(F.when(has_coordinates, F.col("case_id"))).alias("case_id")
            ).alias("lowest"),
        )
    )
    join_keys = ["neighborhood", "lowest"]
    geocoded = with_neighborhood.where(has_coordinates).select(
        "neighborhood",
        F.struct("case_id").alias("lowest"),
        F.struct("record_id", "latitude", "longitude").alias("at"),
    )
    points = (
        join_lookup(geocoded, counts.select(*join_keys), join_keys, "semi")
        .groupBy("neighborhood")
        .agg(F.min("at").alias("at"))
    )
    report = counts.join(points, "neighborhood", "left").select(
        *counts.columns[:-1], "at.latitude", "at.longitude"
    )
    return _add_sort_order(report, "total_cases", "neighborhood")


def resolution_by_neighborhood(cases: DataFrame) -> DataFrame:
    """Rank neighborhoods by average days to close, slowest first. Open cases count toward the total only."""
    measures = aggregate_cases(
        cases.where(F.col("neighborhood").isNotNull()), ["neighborhood"]
    )
    report = measures.select("neighborhood", average_days(), "total_cases")
    return _add_sort_order(report, "avg_days_to_close", "neighborhood")


def monthly_counts(cases: DataFrame) -> DataFrame:
    """Count cases per calendar month, in total and averaged over years with data, ranked by that average."""
    per_year = (
        cases.where(F.col("opened").isNotNull())
        .groupBy(F.year("opened"), F.month("opened").alias("opened_month"))
        .agg(F.count("case_id").alias("cases"))
    )
    report = per_year.groupBy("opened_month").agg(
        rounded_mean(F.sum("cases"), F.count("*")).alias("avg_cases"),
        F.sum("cases").alias("total_cases"),
    )
    return _add_sort_order(report, "avg_cases", "opened_month")


def summarize_category_years(cases: DataFrame) -> DataFrame:
    """Compute case counts and average days to close per category and year opened."""
    with_year = cases.where(F.col("opened").isNotNull()).withColumn(
        "opened_year", F.year("opened")
    )
    group_cols = ["category", "opened_year"]
    return aggregate_cases(with_year, group_cols).select(
        *group_cols, "total_cases", "open_cases", average_days()
    )


def count_documents_by_neighborhood(documents: DataFrame) -> DataFrame:
    """Count documents per neighborhood, including those without a case ID, ranked largest first."""
    with_neighborhood = documents.where(F.col("neighborhood").isNotNull())
    report = with_neighborhood.groupBy("neighborhood").agg(
        F.count("*").alias("n_documents")
    )
    return _add_sort_order(report, "n_documents", "neighborhood")


def find_slowest_categories(cases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest categories per neighborhood and citywide (null neighborhood)."""
    neighborhood = F.col("neighborhood")
    rollup_key = F.explode(F.array_distinct(F.array(neighborhood, F.lit(None))))
    measures = aggregate_cases(
        filter_known_duration(cases), ["neighborhood", "category"]
    ).withColumn("neighborhood", rollup_key)
    report = sum_measures(measures, ["neighborhood", "category"]).select(
        "*", average_days()
    )
    return (
        _add_sort_order(
            report, "avg_days_to_close", "category", within=["neighborhood"]
        )
        .where(F.col("sort_order") <= top_n)
        .select(
            "neighborhood", "sort_order", "category", "avg_days_to_close", "total_cases"
        )
    )


def build_drilldown_cube(cases: DataFrame) -> DataFrame:
    """Compute the report measures for every combination of category, neighborhood and year, with subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for category, 2 for neighborhood, 1 for year.

    Distinct counts are not additive, so a plain cube would shuffle every case ID eight times. However,
    nearly every case belongs to a single group at the finest grain, where it can be pre-aggregated.
    Only cases that span multiple groups carry their ID into the cube.
    """
    dimensions = ["category", "neighborhood", "opened_year"]
    case_id = F.col("case_id")
    per_case = aggregate_cases(
        cases.withColumn("opened_year", F.year("opened")), ["case_id", *dimensions]
    )
    spans_groups = F.count("*").over(Window.partitionBy("case_id")) > 1
    pre_aggregated = (
        per_case.withColumn("straddling_id", F.when(spans_groups, case_id))
        .groupBy(*dimensions, "straddling_id")
        .agg(
            F.count_if(case_id.isNotNull() & F.col("straddling_id").isNull()).alias(
                "contained_cases"
            ),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (F.sum("contained_cases") + F.count_distinct("straddling_id")).alias(
                "distinct_cases"
            ),
            *(F.sum(name).alias(name) for name in ADDITIVE_MEASURES),
        )
        .select(
            "rolled_up",
            *dimensions,
            "total_cases",
            "distinct_cases",
            "open_cases",
            average_days(),
        )
    )


def compute_mix_adjusted_delay(cases: DataFrame) -> DataFrame:
    """Compare each neighborhood's days to close with the citywide average for its mix of categories and years."""
    closed_cases = cases.where(F.col("closed") >= F.col("opened")).withColumn(
        "opened_year", F.year("opened")
    )
    citywide_window = Window.partitionBy("category", "opened_year")
    baseline_days = F.sum("total_days").over(citywide_window) / F.sum("n_rows").over(
        citywide_window
    )
    return (
        aggregate_cases(closed_cases, ["neighborhood", "category", "opened_year"])
        .withColumn("expected_total", baseline_days * F.col("n_rows"))
        .where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total_days") / F.sum("n_rows")).alias("avg_days"),
            (F.sum("expected_total") / F.sum("n_rows")).alias("expected_days"),
        )
        .withColumn("delay_ratio", F.try_divide("avg_days", "expected_days"))
    )
