"""Jobs that validate and deduplicate cases and standardize category and request type labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema
from caseflow.operators import harmonize, quality
from caseflow.sources.files import require_disjoint_paths, write_json
from caseflow.sources.tables import Table, save


def validate(spark: SparkSession, archive: Table, output: str) -> DataFrame:
    """Validate the typed cases and return one row per case and quality issue.

    Under ``output``, rows are written to ``cases/verdict=clean`` or ``cases/verdict=quarantined``,
    and counts per issue to ``problems.json``.
    """
    require_disjoint_paths(spark, archive.path, output)
    verdict = F.when(F.size("problems") == 0, "clean").otherwise("quarantined")
    flagged = quality.flag_quality_issues(
        archive.read(spark, schema.ARCHIVE, spread=True)
    ).withColumn("verdict", verdict)
    quarantined = save(flagged, f"{output}/cases", ["verdict"]).where(
        F.col("verdict") == "quarantined"
    )
    problems = quarantined.select(
        "record_id", F.explode("problems").alias("problem"), "case_id"
    )
    write_json(
        spark,
        f"{output}/problems.json",
        dict(sorted(problems.groupBy("problem").count().collect())),
    )
    return problems


def repair(spark: SparkSession, store: Table, output: str) -> DataFrame:
    """Deduplicate the store and return the latest document for each case.

    Under ``output``, the new snapshot is written to ``verdict=kept`` and duplicates to ``verdict=removed``.
    """
    require_disjoint_paths(spark, store.path, output)
    verdict = F.when(F.col("is_newest"), "kept").otherwise("removed")
    documents = store.read_documents(spark, spread=True).drop("copies")
    flagged = quality.mark_duplicates(documents).withColumn("verdict", verdict)
    return (
        save(flagged.drop("is_newest"), output, ["verdict"])
        .where(F.col("verdict") == "kept")
        .drop("verdict")
    )


def find_labels(spark: SparkSession, archive: Table, output: str) -> DataFrame:
    """Write a map from spelling variants and former names to canonical category and request type labels.

    The map is a small table intended for manual review, and correction if needed, before running ``relabel``.
    """
    require_disjoint_paths(spark, archive.path, output)
    return save(harmonize.build_label_map(archive.read(spark, schema.ARCHIVE)), output)


def relabel(spark: SparkSession, archive: Table, labels: str, output: str) -> DataFrame:
    """Write a copy of the typed cases with a saved label map applied to categories and request types."""
    require_disjoint_paths(spark, archive.path, output)
    require_disjoint_paths(spark, labels, output)
    cases = archive.read(spark, schema.ARCHIVE, spread=True)
    return save(
        harmonize.apply_label_map(
            cases, Table(labels).read(spark, harmonize.LABEL_MAP_SCHEMA)
        ),
        output,
    )
