"""Schemas and column names for job inputs and outputs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
BIGINT = LongType()
INT = IntegerType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(base: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``base`` with the given columns appended."""
    return StructType([*base, *build_schema(**column_types)])


_CASE_FIELD_TYPES = {
    "case_id": BIGINT,
    "opened": TIMESTAMP,
    "closed": TIMESTAMP,
    "updated": TIMESTAMP,
    "status": STRING,
    "status_notes": STRING,
    "responsible_agency": STRING,
    "category": STRING,
    "request_type": STRING,
    "request_details": STRING,
    "address": STRING,
    "supervisor_district": DOUBLE,
    "neighborhood": STRING,
    "police_district": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "source": STRING,
    "bos_2012": DOUBLE,
}
CASE_FIELDS = tuple(_CASE_FIELD_TYPES)
CASE_TIME_COLUMNS = ("opened", "closed", "updated")

# The raw document store keeps timestamps as unparsed source strings.
STORE = build_schema(
    record_id=STRING,
    **(_CASE_FIELD_TYPES | dict.fromkeys(CASE_TIME_COLUMNS, STRING)),
    street=STRING,
    analysis_neighborhood=STRING,
    point=build_schema(latitude=DOUBLE, longitude=DOUBLE),
    point_geom=STRING,
    data_as_of=STRING,
    data_loaded_at=STRING,
    media_url=STRING,
)
# Ingestion adds two columns to each document: a JSON object of unrecognized fields and the source line ID.
# Both are absent from the store until its first ingestion.
DOCUMENT = extend_schema(STORE, extra_fields=STRING, line_id=BIGINT)
INGESTED_COLUMNS = ("extra_fields", "line_id")
RESPONSES = build_schema(
    response_id=BIGINT, pull_date=DATE, http_status=INT, body=STRING
)
FEED = build_schema(line_id=BIGINT, pull_date=DATE, payload=STRING)
CASE = build_schema(**_CASE_FIELD_TYPES)
ARCHIVE = build_schema(record_id=STRING, **_CASE_FIELD_TYPES)
UPDATES = build_schema(update_id=BIGINT, pull_date=DATE, **_CASE_FIELD_TYPES)
FEATURE_TABLE = build_schema(
    case_id=BIGINT, features=ArrayType(DOUBLE), resolution_hours=DOUBLE
)

# Maps each store column to its JSON key in the feed.
FEED_KEYS = {
    "case_id": "service_request_id",
    "opened": "requested_datetime",
    "closed": "closed_date",
    "updated": "updated_datetime",
    "status": "status_description",
    "status_notes": "status_notes",
    "responsible_agency": "agency_responsible",
    "category": "service_name",
    "request_type": "service_subtype",
    "request_details": "service_details",
    "address": "address",
    "supervisor_district": "supervisor_district",
    "neighborhood": "neighborhoods_boundaries",
    "police_district": "police_district",
    "latitude": "lat",
    "longitude": "long",
    "source": "source",
    "bos_2012": "BOS_2012",
    "street": "street",
    "analysis_neighborhood": "analysis_neighborhood",
    "point": "point",
    "point_geom": "point_geom",
    "data_as_of": "data_as_of",
    "data_loaded_at": "data_loaded_at",
    "media_url": "media_url",
}

# Maps column names to the headers of a store loaded from the city's bulk download, where they differ.
DOWNLOAD_HEADINGS = {
    "record_id": "_id",
    "case_id": "CaseID",
    "opened": "Opened",
    "closed": "Closed",
    "updated": "Updated",
    "status": "Status",
    "status_notes": "Status Notes",
    "responsible_agency": "Responsible Agency",
    "category": "Category",
    "request_type": "Request Type",
    "request_details": "Request Details",
    "address": "Address",
    "supervisor_district": "Supervisor District",
    "neighborhood": "Neighborhood",
    "police_district": "Police District",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "source": "Source",
    "bos_2012": "BOS_2012",
    "street": "Street",
    "analysis_neighborhood": "Analysis Neighborhood",
    "point": "Point",
    "media_url": "Media URL",
}

# Feature array layout. Saved tables and models depend on this order.
PLACE_FEATURES = ("latitude", "longitude", "supervisor_district", "bos_2012")
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "opened_month", "opened_year")
LABEL_COLUMNS = (
    "responsible_agency",
    "category",
    "request_type",
    "neighborhood",
    "police_district",
    "source",
)
FEATURE_NAMES = (
    *PLACE_FEATURES,
    *CALENDAR_FEATURES,
    *(f"{name}_idx" for name in LABEL_COLUMNS),
)

# Fill value for missing categorical labels.
UNKNOWN = "Unknown"

# Sentinel values the source uses for a missing address.
PLACEHOLDER_ADDRESSES = ("", "No address given")
