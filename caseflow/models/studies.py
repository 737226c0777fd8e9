"""Evaluation and tuning of the resolution time model. All inputs come from ``splits.assign_labels_and_splits``."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.models import forest, metrics
from caseflow.models.forest import LIGHT_FOREST, ForestSettings
from caseflow.operators.ordering import add_global_row_number
from caseflow.operators.skew import join_lookup
from caseflow.operators.splits import (
    SEED,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    slot,
    count_split_rows,
)
from caseflow.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURE_NAMES,
    INT,
    STRING,
    build_schema,
)
from caseflow.scratch import materialize
from caseflow.session import run_concurrently
from caseflow.sources.tables import from_records

CANDIDATES = tuple(
    ForestSettings(n_trees, max_depth)
    for n_trees, max_depth in product((20, 100), (5, 10))
)

_IMPORTANCE_SCHEMA = build_schema(
    slot=INT, feature_name=STRING, importance=DOUBLE, rmse_increase=DOUBLE
)
_COMPARISON_SCHEMA = build_schema(
    n_trees=INT,
    max_depth=INT,
    train_rows=BIGINT,
    validation_rows=BIGINT,
    validation_rmse=DOUBLE,
    chosen=BOOLEAN,
    test_rmse=DOUBLE,
)
_BACKTEST_SCHEMA = build_schema(
    test_year=INT,
    train_rows=BIGINT,
    n_rows=BIGINT,
    baseline_rmse=DOUBLE,
    retrained_rmse=DOUBLE,
    frozen_rmse=DOUBLE,
)


def _evaluate_rmse(model: RandomForestRegressionModel, df: DataFrame) -> float | None:
    return forest.predict(model, df).agg(metrics.rmse()).first()[0]


def category_mean_baseline(df: DataFrame) -> DataFrame:
    """Compute per-split metrics for a baseline that predicts the training mean of each row's category.

    Categories unseen in training fall back to the overall training mean.
    """
    df = df.select("split_name", "label", slot("category_idx").alias("category_idx"))
    totals_df = materialize(
        filter_splits(df, TRAIN)
        .groupBy("category_idx")
        .agg(F.sum("label").alias("total"), F.count("*").alias("size"))
    )
    overall_mean = totals_df.agg(F.sum("total") / F.sum("size")).scalar()
    return (
        join_lookup(df, totals_df, ["category_idx"])
        .withColumn(
            "prediction", F.coalesce(F.col("total") / F.col("size"), overall_mean)
        )
        .groupBy("split_name")
        .agg(F.count("*").alias("n_rows"), *metrics.regression_metrics())
        .where(F.col("rmse").isNotNull())
    )


def errors_by_category(
    df: DataFrame, settings: ForestSettings = LIGHT_FOREST
) -> DataFrame:
    """Compute the forest's test metrics and training row count per category index."""
    train_df = filter_splits(df, TRAIN)
    scored_df = forest.predict(forest.fit(train_df, settings), filter_splits(df, TEST))
    is_test = F.col("split_name") == TEST
    return (
        scored_df.unionByName(train_df, allowMissingColumns=True)
        .groupBy(slot("category_idx").alias("category_idx"))
        .agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count("prediction").alias("test_rows"),
            F.avg(F.when(is_test, F.col("label"))).alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            metrics.mae().alias("mae"),
            metrics.rmse().alias("rmse"),
        )
        .where(F.col("test_rows") > 0)
    )


def feature_importance(
    df: DataFrame, settings: ForestSettings = LIGHT_FOREST
) -> DataFrame:
    """Compute each feature's impurity-based importance and permutation importance (validation RMSE increase)."""
    model = forest.fit(filter_splits(df, TRAIN), settings)
    if model is None:
        return from_records(df.sparkSession, [], _IMPORTANCE_SCHEMA)
    scored_df = forest.predict(
        model, _with_permuted_features(filter_splits(df, VALIDATION))
    )
    rmse_by_slot = dict(
        scored_df.groupBy("shuffled_slot").agg(metrics.rmse()).collect()
    )
    records = (
        {
            "slot": i,
            "feature_name": name,
            "importance": importance,
            "rmse_increase": (
                rmse_by_slot[i] - rmse_by_slot[-1] if rmse_by_slot else None
            ),
        }
        for i, (name, importance) in enumerate(
            zip(FEATURE_NAMES, model.featureImportances.toArray())
        )
    )
    return from_records(df.sparkSession, records, _IMPORTANCE_SCHEMA)


def _with_permuted_features(df: DataFrame) -> DataFrame:
    """Return the original rows (``shuffled_slot`` -1) plus one copy per feature with that feature permuted."""
    with_id_df = materialize(
        df.select("features", "label", F.monotonically_increasing_id().alias("row_id"))
    )
    # Duplicate rows may swap row numbers between runs, which does not affect the result.
    numbered_df = add_global_row_number(
        with_id_df, ["label", "features", "row_id"], "place"
    ).drop("row_id")
    shuffled_df = add_global_row_number(
        numbered_df, [F.xxhash64(F.lit(SEED), "place"), "place"], "new_place"
    )
    permuted_df = shuffled_df.select(
        F.col("new_place").alias("place"), F.col("features").alias("lent")
    )
    slots = range(len(FEATURE_NAMES))
    features = (
        F.when(F.col("shuffled_slot") == i, F.col("lent")[i]).otherwise(
            F.col("features")[i]
        )
        for i in slots
    )
    return (
        numbered_df.join(permuted_df, "place")
        .withColumn("shuffled_slot", F.explode(F.lit([-1, *slots])))
        .select("shuffled_slot", "label", F.array(*features).alias("features"))
    )


def tune(
    df: DataFrame, candidates: Sequence[ForestSettings] = CANDIDATES
) -> tuple[RandomForestRegressionModel | None, DataFrame]:
    """Return the model with the lowest validation RMSE and a comparison of all candidates.

    Ties go to the smaller forest. Only the selected model is evaluated on the test split.
    """
    spark = df.sparkSession
    split_counts = count_split_rows(df)
    if not (split_counts[TRAIN] and split_counts[VALIDATION]):
        return None, from_records(spark, [], _COMPARISON_SCHEMA)

    def run_trial(settings: ForestSettings) -> tuple[RandomForestRegressionModel, dict]:
        model = forest.fit(filter_splits(df, TRAIN), settings, split_counts[TRAIN])
        return model, {
            "n_trees": settings.n_trees,
            "max_depth": settings.max_depth,
            "train_rows": split_counts[TRAIN],
            "validation_rows": split_counts[VALIDATION],
            "validation_rmse": _evaluate_rmse(model, filter_splits(df, VALIDATION)),
            "chosen": False,
        }

    trials = run_concurrently(
        spark, (partial(run_trial, settings) for settings in candidates)
    )
    sort_keys = ("validation_rmse", "n_trees", "max_depth")
    best_model, best_result = min(
        trials, key=lambda trial: [trial[1][name] for name in sort_keys]
    )
    best_result.update(
        chosen=True, test_rmse=_evaluate_rmse(best_model, filter_splits(df, TEST))
    )
    return best_model, from_records(
        spark, (result for _, result in trials), _COMPARISON_SCHEMA
    )


def backtest(df: DataFrame, settings: ForestSettings = LIGHT_FOREST) -> DataFrame:
    """Run an expanding-window backtest over each year after the training split.

    Reports the RMSE of three predictors: the mean of all prior years, a forest retrained on all prior
    years, and a frozen forest fitted on the training split.
    """
    spark = df.sparkSession
    year = F.col("opened_year")
    totals_df = df.groupBy("opened_year", "split_name").agg(
        F.count("*").alias("size"), F.sum("label").alias("total")
    )
    yearly_totals = sorted(totals_df.collect())
    folds = [row for row in yearly_totals if row.split_name != TRAIN]
    if len(folds) in (0, len(yearly_totals)):
        return from_records(spark, [], _BACKTEST_SCHEMA)

    def run_fold(
        test_year: int, n_rows: int
    ) -> tuple[RandomForestRegressionModel, dict]:
        prior_years = [row for row in yearly_totals if row.opened_year < test_year]
        train_rows = sum(row.size for row in prior_years)
        mean = F.lit(sum(row.total for row in prior_years) / train_rows)
        model = forest.fit(df.where(year < test_year), settings, train_rows)
        scored_df = forest.predict(model, df.where(year == test_year))
        rmse_df = scored_df.agg(
            metrics.rmse(mean).alias("baseline_rmse"),
            metrics.rmse().alias("retrained_rmse"),
        )
        return model, {
            "test_year": test_year,
            "train_rows": train_rows,
            "n_rows": n_rows,
            **rmse_df.first().asDict(),
        }

    models, results = zip(
        *run_concurrently(
            spark, (partial(run_fold, fold.opened_year, fold.size) for fold in folds)
        )
    )
    first = results[0]
    later_df = forest.predict(models[0], df.where(year > first["test_year"]))
    frozen_rmse = {
        first["test_year"]: first["retrained_rmse"],
        **dict(later_df.groupBy(year).agg(metrics.rmse()).collect()),
    }
    return from_records(
        spark,
        (row | {"frozen_rmse": frozen_rmse[row["test_year"]]} for row in results),
        _BACKTEST_SCHEMA,
    )
