"""Data quality checks, column profiling and duplicate detection for stored cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from caseflow.functions.digests import canonicalize
from caseflow.functions.geo import has_valid_coordinates
from caseflow.functions.times import ISO, COLUMN_FORMATS, matches_format
from caseflow.operators.parsing import parse_time_column, with_columns_once
from caseflow.operators.skew import join_lookup
from caseflow.operators.sparse_joins import join_sparse
from caseflow.operators.upsert import drop_null_case_ids
from caseflow.schema import STRING
from caseflow.scratch import materialize
from caseflow.sources.tables import quoted


def audit_times(documents: DataFrame) -> DataFrame:
    """Count the null, native-format, ISO-format and unparseable values per timestamp column, and report its range."""

    def build_column_stats(name: str) -> Column:
        raw, parsed = F.col(name), F.col(f"parsed_{name}")
        iso_count = F.count_if(parsed.isNotNull() & matches_format(raw, ISO))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(raw)).alias("null_values"),
            (F.count(parsed) - iso_count).alias("own_layout"),
            iso_count.alias("iso_layout"),
            (F.count(raw) - F.count(parsed)).alias("unreadable"),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        )

    parsed_df = with_columns_once(
        documents,
        {f"parsed_{name}": parse_time_column(name) for name in COLUMN_FORMATS},
    )
    return parsed_df.agg(
        F.array(*map(build_column_stats, COLUMN_FORMATS)).alias("columns")
    ).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank (spaces only, or NaN) and exact distinct counts and max string length per atomic column.

    All columns are profiled in a single scan. Map-side aggregation combines repeated values first, so only
    high-cardinality columns add much to the shuffle.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]
    names = F.lit([field.name for field in fields])
    is_string = F.get(F.lit([field.dataType == STRING for field in fields]), "place")
    string_values = F.array(*(canonicalize(field).cast("string") for field in fields))
    value, n_rows = F.col("value"), F.col("n_rows")
    value_counts = (
        df.select(F.posexplode(string_values).alias("place", "value"))
        .groupBy("place", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    placeholder_rows = df.sparkSession.range(0, len(fields), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    is_blank = F.when(is_string, F.trim(value) == "").otherwise(value == "NaN")
    return (
        value_counts.union(placeholder_rows)
        .groupBy("place")
        .agg(
            F.sum(F.when(value.isNull(), n_rows).otherwise(0)).alias("null_values"),
            F.sum(F.when(is_blank, n_rows).otherwise(0)).alias("blank_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
        .select(F.get(names, "place").alias("column_name"), "*")
        .drop("place")
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the non-null case ids that occur more than once, with their row count in ``copies``."""
    return (
        drop_null_case_ids(df)
        .groupBy("case_id")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def flag_quality_issues(cases: DataFrame) -> DataFrame:
    """Add a ``problems`` array of the issues that would make a report, map or feature drop or miscount the row."""
    checks = {
        "missing_id": F.col("case_id").isNull(),
        "repeated_id": F.col("copies").isNotNull(),
        "missing_opened": F.col("opened").isNull(),
        "no_duration": F.col("closed") <= F.col("opened"),
        "missing_neighborhood": F.col("neighborhood").isNull(),
        "bad_point": ~has_valid_coordinates(),
    }
    empty_array = F.array().cast("array<string>")
    problems = F.concat(
        *(
            F.when(failed, F.lit([name])).otherwise(empty_array)
            for name, failed in checks.items()
        )
    )
    with_duplicate_counts = join_sparse(
        cases, materialize(find_duplicate_ids(cases)), ["case_id"]
    )
    return with_duplicate_counts.select(*cases.columns, problems.alias("problems"))


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """Add ``copies``, the row count per case id, and an ``is_newest`` flag marking each case's latest document.

    Unparseable update timestamps sort as oldest, and ties go to the highest record id. Only case
    ids are shuffled to find duplicates, and timestamps are parsed only for the duplicates.
    """
    duplicates = join_lookup(
        documents.select("case_id", "updated", "record_id"),
        materialize(find_duplicate_ids(documents)),
        ["case_id"],
        "inner",
    )
    latest_id = F.max_by(
        "record_id", F.struct(parse_time_column("updated"), "record_id")
    )
    latest_per_case = materialize(
        duplicates.groupBy("case_id", "copies").agg(latest_id.alias("newest_id"))
    )
    return join_sparse(documents, latest_per_case, ["case_id"]).select(
        *map(quoted, documents.columns),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(F.col("newest_id") == F.col("record_id"), F.lit(True)).alias(
            "is_newest"
        ),
    )
