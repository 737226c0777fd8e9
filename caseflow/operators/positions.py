"""Coordinate repair for cases whose position is missing or outside the city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.geo import is_in_city
from caseflow.operators.skew import join_lookup
from caseflow.schema import PLACEHOLDER_ADDRESSES
from caseflow.scratch import materialize


def repair_positions(cases: DataFrame) -> DataFrame:
    """Infer coordinates for cases whose position is missing or outside the city, recording the method in ``repair``.

    The method is 'swapped' if swapping latitude and longitude puts the case in the city. Otherwise it is
    'address', which uses the most frequent position for the case's address, with ties broken by lowest
    latitude and then lowest longitude. If neither applies, ``repair`` and the coordinates are null.
    """
    by_frequency = F.struct(-F.col("n_rows"), "latitude", "longitude")
    address_positions = materialize(
        cases.where(is_in_city() & ~F.col("address").isin(*PLACEHOLDER_ADDRESSES))
        .groupBy("address", "latitude", "longitude")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("address")
        .agg(F.min(by_frequency).alias("usual"))
    )
    invalid_cases = cases.where(~is_in_city().eqNullSafe(True)).select(
        "record_id", "address", "latitude", "longitude"
    )
    is_swapped = is_in_city(latitude="longitude", longitude="latitude")
    modal_position = F.col("usual")
    return join_lookup(invalid_cases, address_positions, ["address"]).select(
        "record_id",
        F.when(is_swapped, "swapped")
        .when(modal_position.isNotNull(), "address")
        .alias("repair"),
        F.when(is_swapped, F.col("longitude"))
        .otherwise(modal_position["latitude"])
        .alias("latitude"),
        F.when(is_swapped, F.col("latitude"))
        .otherwise(modal_position["longitude"])
        .alias("longitude"),
    )
