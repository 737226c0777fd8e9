"""Jobs that write a case table partitioned by year opened and merge updates into it in place."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import upsert
from caseflow.sources.files import require_disjoint_paths, run_once
from caseflow.sources.tables import (
    Table,
    from_records,
    load,
    save,
    overwrite_partitions,
)

YEAR_COLUMN = "opened_year"
PARTITIONED_ARCHIVE_SCHEMA = schema.extend_schema(
    schema.ARCHIVE, opened_year=schema.INT
)

_MERGE_COUNT_COLUMNS = ("rows_before", "rows_removed", "rows_added")
_MERGE_COUNTS_SCHEMA = schema.build_schema(
    opened_year=schema.INT, **dict.fromkeys(_MERGE_COUNT_COLUMNS, schema.BIGINT)
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _with_year(cases: DataFrame) -> DataFrame:
    return cases.withColumn(YEAR_COLUMN, F.year("opened"))


def write_table(spark: SparkSession, archive: Table, table: str) -> DataFrame:
    """Write the archive to ``table``, partitioned by year opened, with null years in the default partition.

    Rows are range-partitioned across tasks, so large years get several files and small years only one.
    """
    require_disjoint_paths(spark, archive.path, table)
    cases_df = _with_year(archive.read(spark, schema.ARCHIVE))
    return save(
        cases_df.repartitionByRange(YEAR_COLUMN, "record_id"), table, [YEAR_COLUMN]
    )


def merge(spark: SparkSession, table: str, updates: Table, work: str) -> DataFrame:
    """Upsert ``updates`` into the table, rewriting only the year partitions that gain or lose rows.

    The affected partitions are staged in ``work``, a directory dedicated to this merge, before they
    overwrite those in the table. An interrupted merge resumes from the staged data, so it can recover
    even if the table's partitions were left partially written. Returns row counts per year.
    """
    require_disjoint_paths(spark, table, work)
    inputs = {"table": table, "updates": updates}
    staging_path = f"{work}/staged"
    year_counts = run_once(
        spark,
        f"{work}/staged.json",
        inputs,
        lambda: _stage_merge(spark, table, updates, staging_path),
    )["years"]
    run_once(
        spark,
        f"{work}/published.json",
        inputs,
        lambda: _publish(spark, staging_path, table, year_counts),
    )

    grouped_by_year = load(spark, table, PARTITIONED_ARCHIVE_SCHEMA).groupBy(
        YEAR_COLUMN
    )
    final_counts_df = grouped_by_year.agg(
        F.count("*").alias("rows_after"),
        F.count_if(F.col("closed").isNull()).alias("open_after"),
    )
    return _combine_year_counts(
        [from_records(spark, year_counts, _MERGE_COUNTS_SCHEMA), final_counts_df]
    )


def _stage_merge(spark: SparkSession, table: str, updates: Table, staged: str) -> dict:
    existing_df = load(spark, table, PARTITIONED_ARCHIVE_SCHEMA)
    upsert_result = upsert.upsert(
        existing_df,
        _with_year(upsert.get_latest_updates(updates.read(spark, schema.UPDATES))),
    )
    count_sources = zip(
        _MERGE_COUNT_COLUMNS,
        (existing_df, upsert_result.replaced, upsert_result.winners),
    )
    year_counts = _combine_year_counts(
        [
            df.groupBy(YEAR_COLUMN).agg(F.count("*").alias(name))
            for name, df in count_sources
        ]
    ).collect()
    affected_years = [
        row[YEAR_COLUMN] for row in year_counts if row.rows_removed or row.rows_added
    ]
    # Retained rows are read from files already split by year. Rebalance incoming rows by year to avoid small files.
    incoming_df = (
        upsert.assign_record_ids(upsert_result.winners, upsert_result.replaced)
        .select(*PARTITIONED_ARCHIVE_SCHEMA.names)
        .hint("rebalance", YEAR_COLUMN)
    )
    save(
        upsert_result.kept.where(_in_years(affected_years)).unionByName(incoming_df),
        staged,
        [YEAR_COLUMN],
    )
    return {"years": [row.asDict() for row in year_counts]}


def _publish(spark: SparkSession, staged: str, table: str, years: list[dict]) -> dict:
    staged_df = load(spark, staged, PARTITIONED_ARCHIVE_SCHEMA)
    overwrite_partitions(staged_df, table, YEAR_COLUMN)
    emptied_years = [
        counts[YEAR_COLUMN]
        for counts in years
        if counts["rows_before"] + counts["rows_added"] == counts["rows_removed"]
    ]
    for year in emptied_years:
        save(
            staged_df.drop(YEAR_COLUMN).limit(0),
            f"{table}/{YEAR_COLUMN}={_NULL_PARTITION if year is None else year}",
        )
    return {"emptied_years": emptied_years}


def _in_years(years: list[int | None]) -> Column:
    matches_year = F.col(YEAR_COLUMN).isin([year for year in years if year is not None])
    return matches_year | F.col(YEAR_COLUMN).isNull() if None in years else matches_year


def _combine_year_counts(count_dfs: list[DataFrame]) -> DataFrame:
    """Combine per-year count DataFrames into one row per year, filling missing counts with 0."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    count_columns = [name for name in unioned_df.columns if name != YEAR_COLUMN]
    return unioned_df.groupBy(YEAR_COLUMN).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns)
    )
