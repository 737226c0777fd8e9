"""Build training sequences from a raw corpus: filter, deduplicate, mask PII and pack."""

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("exact_dedup", stages.keep_first_copies),
    ("near_dedup", stages.keep_first_near_copies),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return the packed chunks."""
    return stages.run_stages(spark, STAGES, sf_dir, output)
