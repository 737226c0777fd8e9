"""Feature engineering: convert cases into feature arrays for model training."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.times import hours_to_close
from caseflow.operators import upsert
from caseflow.operators.ordering import SplitWindow, sum_before
from caseflow.operators.parsing import parse_times
from caseflow.operators.skew import (
    get_broadcast_threshold,
    join_lookup,
    estimate_total_bytes,
)
from caseflow.operators.splits import MAX_HOURS
from caseflow.schema import (
    CALENDAR_FEATURES,
    FEATURE_TABLE,
    LABEL_COLUMNS,
    PLACE_FEATURES,
    UNKNOWN,
)
from caseflow.scratch import materialize

# Text columns whose nulls are imputed as 'Unknown'. Other text columns keep their nulls.
IMPUTED_TEXT_COLUMNS = (
    "street",
    "neighborhood",
    "analysis_neighborhood",
    "police_district",
    "source",
    "request_details",
)

# Columns retained after feature engineering. The rest are identifiers, are redundant or leak the target.
ENGINEERED_COLUMNS = (
    "case_id",
    "responsible_agency",
    "category",
    "request_type",
    "request_details",
    "street",
    "supervisor_district",
    "neighborhood",
    "analysis_neighborhood",
    "police_district",
    "latitude",
    "longitude",
    "source",
    "bos_2012",
    "resolution_hours",
    *CALENDAR_FEATURES,
)


def parse_case_times(documents: DataFrame) -> DataFrame:
    """Parse the ``opened`` and ``closed`` timestamps needed for feature engineering."""
    return parse_times(documents, ["opened", "closed"])


def engineer_features(cases: DataFrame) -> DataFrame:
    """Add ``resolution_hours`` and calendar features derived from ``opened``, and impute missing values."""
    calendar_cols = (
        extract("opened") for extract in (F.hour, F.dayofweek, F.month, F.year)
    )
    return (
        cases.withColumns(
            {
                "resolution_hours": hours_to_close(),
                **dict(zip(CALENDAR_FEATURES, calendar_cols)),
            }
        )
        .fillna(
            UNKNOWN, [name for name in cases.columns if name in IMPUTED_TEXT_COLUMNS]
        )
        .fillna(0.0, list(PLACE_FEATURES))
    )


def filter_resolved(cases: DataFrame) -> DataFrame:
    """Engineer features and keep the cases usable for training: those with a positive resolution time."""
    return engineer_features(cases).where(F.col("resolution_hours") > 0)


def compute_feature_funnel(documents: DataFrame) -> DataFrame:
    """Count, per year opened, the stored documents kept as feature rows and those dropped for each reason.

    ``still_open`` cases are the slow ones, so a year with many of them is biased toward short resolution
    times. ``clipped_rows`` counts the kept rows whose training label is clipped to ``MAX_HOURS``.
    """
    cases = parse_case_times(
        documents.withColumn("lacks_closing", F.col("closed").isNull())
    )
    hours = F.col("resolution_hours")
    is_open = F.col("lacks_closing") & F.col("opened").isNotNull()
    return (
        engineer_features(cases)
        .groupBy("opened_year")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(hours.isNull() & ~is_open).alias("bad_times"),
            F.count_if(is_open).alias("still_open"),
            F.count_if(hours <= 0).alias("no_duration"),
            F.count_if(hours > 0).alias("kept_rows"),
            F.count_if(hours > MAX_HOURS).alias("clipped_rows"),
        )
    )


def _unpivot_labels() -> Column:
    pairs = (
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("label"))
        for name in LABEL_COLUMNS
    )
    return F.inline(F.array(*pairs))


@dataclass(frozen=True)
class LabelIndexes:
    """Label-to-index mapping for the six label columns: ``(column_name, label, n_rows, label_index)``.

    The mapping stays in a DataFrame from fitting to encoding, so no vocabulary has to fit on one machine.
    """

    table: DataFrame

    @classmethod
    def fit(cls, engineered: DataFrame) -> "LabelIndexes":
        """Index each column's labels from 0 by descending frequency in one scan, breaking ties by code point."""
        labels = engineered.select(_unpivot_labels()).where(F.col("label").isNotNull())
        counts = materialize(
            labels.groupBy("column_name", "label").agg(F.count("*").alias("n_rows"))
        )
        window = SplitWindow.of(
            counts.withColumn("rarity", -F.col("n_rows")),
            ["column_name"],
            ["rarity", "label"],
        )
        indexed = window.scan(label_index=sum_before(F.lit(1))).rows
        return cls(indexed.select(*counts.columns, F.col("label_index").cast("int")))

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """Each column's label count and estimated lookup size in bytes."""
        lookup_bytes = estimate_total_bytes(
            self.table.select("label", "label_index").schema
        )
        stats = (
            self.table.groupBy("column_name").agg(F.count("*"), lookup_bytes).collect()
        )
        return dict.fromkeys(LABEL_COLUMNS, (0, 0)) | {
            name: (n_labels, n_bytes) for name, n_labels, n_bytes in stats
        }

    def encode(
        self, engineered: DataFrame, keep: Sequence[str] = ("case_id",)
    ) -> DataFrame:
        """Encode a batch or streaming DataFrame as the ``keep`` columns, ``features`` and ``resolution_hours``.

        Nulls and unseen labels get an index equal to their column's label count.
        """
        df = engineered
        index_cols = []
        threshold = get_broadcast_threshold(self.table.sparkSession)
        for name in LABEL_COLUMNS:
            n_labels, n_bytes = self._sizes[name]
            lookup = self.table.where(F.col("column_name") == name)
            lookup = lookup.select(
                F.col("label").alias(name), F.col("label_index").alias(f"{name}_idx")
            )
            df = join_lookup(df, lookup, [name], small=n_bytes <= threshold)
            index_cols.append(F.coalesce(f"{name}_idx", F.lit(n_labels)))
        features = F.array(*PLACE_FEATURES, *CALENDAR_FEATURES, *index_cols)
        return df.select(*keep, features.alias("features"), "resolution_hours")

    def shifts_to(self, refitted: "LabelIndexes") -> DataFrame:
        """Return the labels reindexed, added or removed in ``refitted``, with their refitted ``n_rows``."""
        old = self.table.drop("n_rows").withColumnRenamed("label_index", "old_index")
        new = refitted.table.withColumnRenamed("label_index", "new_index")
        changed = old.join(new, ["column_name", "label"], "full").where(
            "old_index IS DISTINCT FROM new_index"
        )
        return changed.select(
            "column_name", "label", "old_index", "new_index", "n_rows"
        ).fillna(0, ["n_rows"])


def sample_deterministically(documents: DataFrame, size: int) -> DataFrame:
    """Materialize the ``size`` documents with the smallest MD5 of ``record_id``, or all if there are fewer.

    Hashes are uniformly distributed, so prefiltering on a hash threshold limits the sort to about
    ``2 * size`` documents. If too few pass the filter, retry with a higher threshold.
    """
    digest = F.md5("record_id")
    fraction = 2 * size / max(documents.count(), 1)
    while True:
        candidates = (
            documents
            if fraction >= 1
            else documents.where(digest <= f"{int(fraction * 16**32):032x}")
        )
        sample = materialize(candidates.orderBy(digest, "record_id").limit(size))
        if fraction >= 1 or sample.count() == size:
            return sample
        fraction *= 4


def refresh_features(
    feature_table: DataFrame, updates: DataFrame, indexes: LabelIndexes
) -> DataFrame:
    """Upsert feature rows from the latest version of each updated case, flagging them as ``refreshed``.

    A case whose latest version is unresolved is removed. The indexes aren't refitted, so a model
    trained on the previous table stays compatible.
    """
    result = upsert.upsert(
        feature_table.select(*FEATURE_TABLE.names), upsert.get_latest_updates(updates)
    )
    refreshed = indexes.encode(filter_resolved(result.winners)).withColumn(
        "refreshed", F.lit(True)
    )
    return result.kept.withColumn("refreshed", F.lit(False)).unionByName(refreshed)


def count_unseen_labels(cases: DataFrame, last_fit_year: int) -> DataFrame:
    """Count labels unseen when fitting through ``last_fit_year``, and their rows, per later year and column."""
    year = F.col("opened_year")
    in_fit_data = (year <= last_fit_year) & (F.col("closed") > F.col("opened"))
    yearly_counts = (
        engineer_features(cases)
        .where(in_fit_data | (year > last_fit_year))
        .select(
            F.greatest(year, F.lit(last_fit_year)).alias("opened_year"),
            _unpivot_labels(),
        )
        .groupBy("opened_year", "column_name", "label")
        .agg(F.count("*").alias("n_rows"))
    )
    first_year = F.min(year).over(Window.partitionBy("column_name", "label"))
    return (
        yearly_counts.withColumn(
            "is_unseen", F.col("label").isNotNull() & (first_year > last_fit_year)
        )
        .where(year > last_fit_year)
        .groupBy("opened_year", "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(F.col("is_unseen"), F.col("n_rows")).otherwise(0)).alias(
                "unseen_rows"
            ),
            F.count_if("is_unseen").alias("unseen_labels"),
        )
    )
