"""Content comparison for stored documents, and extraction of fields outside the schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.digests import canonicalize, hash_struct
from caseflow.functions.payloads import json_type, object_values
from caseflow.functions.times import COLUMN_FORMATS
from caseflow.operators.parsing import parse_time_column
from caseflow.schema import DOCUMENT

COMPARED_FIELDS = tuple(
    name for name in DOCUMENT.names if name not in ("record_id", "line_id")
)


def normalized_content() -> Column:
    """Return a struct of a document's ``COMPARED_FIELDS``, normalized to ignore formatting differences.

    Timestamps are parsed, points are reduced to their two coordinates, and unknown fields are compared
    as JSON values, with null treated as missing.
    """

    def normalize_field(name: str) -> Column:
        if name in COLUMN_FORMATS:
            return parse_time_column(name)
        if name == "point":
            return F.struct(
                *(
                    (F.col(name)[coord] + 0.0).alias(coord)
                    for coord in DOCUMENT[name].dataType.names
                )
            )
        if name == "extra_fields":
            values = F.try_parse_json(name).try_cast("map<string,variant>")
            non_null_json = F.to_json(
                F.map_filter(values, lambda _, value: ~F.is_variant_null(value))
            )
            return F.coalesce(non_null_json, name, F.lit("{}"))
        return canonicalize(DOCUMENT[name])

    return F.struct(*(normalize_field(name).alias(name) for name in COMPARED_FIELDS))


def content_digest() -> Column:
    """Return a ``digest`` column that hashes the document's ``normalized_content``."""
    return hash_struct(normalized_content()).alias("digest")


def unknown_fields(documents: DataFrame) -> DataFrame:
    """Return one row per document and unknown field, skipping JSON nulls."""
    value = F.col("value_json")
    text = F.when(
        F.col("value_type") == "string",
        F.try_variant_get(F.try_parse_json(value), "$", "string"),
    )
    return (
        documents.where(F.col("extra_fields").isNotNull())
        .select(
            "case_id",
            "line_id",
            F.explode(object_values(F.col("extra_fields"))).alias(
                "field_name", "value_json"
            ),
        )
        .where(value != "null")
        .withColumn("value_type", json_type(value))
        .select(
            "case_id",
            "field_name",
            "line_id",
            "value_type",
            text.alias("value_text"),
            "value_json",
        )
    )
