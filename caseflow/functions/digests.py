"""Row hashes, used in place of full rows that are too large to shuffle or keep in state."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseflow.functions.times import TIMESTAMP_FORMAT_OPTIONS
from caseflow.schema import DOUBLE


def canonicalize(field: StructField) -> Column:
    """Normalize a column so that equal values serialize identically. Adding zero turns -0.0 into 0.0."""
    value = F.col(field.name)
    return value + 0.0 if field.dataType == DOUBLE else value


def hash_columns(schema: StructType) -> Column:
    """Return the SHA-256 hash of the columns in ``schema``. Null equals null, and NaN equals NaN."""
    return hash_struct(
        F.struct(*(canonicalize(field).alias(field.name) for field in schema))
    )


def hash_struct(struct_col: Column) -> Column:
    """Return the SHA-256 hash of a struct of canonicalized values."""
    return F.unhex(F.sha2(F.to_json(struct_col, TIMESTAMP_FORMAT_OPTIONS), 256))
