"""Explicit schemas for all sources and stored tables. Schema inference is never used.

The source schemas are allow-lists: they exclude authors, affiliation strings, abstracts,
facility names and locations, so a reader that uses them cannot access personal data.

Timestamps are stored as TIMESTAMP_NTZ in UTC, so results do not depend on the session
time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampNTZType()


def struct(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from `bases`, then `types`; a repeated name overrides the type in place."""
    base_types = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (base_types | types).items()]
    )


_BIBLIOGRAPHY = struct(
    id=STRING,
    doi=STRING,
    title=STRING,
    publication_date=DATE,
    publication_year=INT,
    type=STRING,
    language=STRING,
    is_retracted=BOOLEAN,
    is_xpac=BOOLEAN,
)

_NESTED_WORK = struct(
    _BIBLIOGRAPHY,
    primary_topic=struct(
        id=STRING, display_name=STRING, score=FloatType(), subfield=struct(id=STRING)
    ),
    sustainable_development_goals=ArrayType(struct(id=STRING)),
    open_access=struct(is_oa=BOOLEAN, oa_status=STRING),
    cited_by_count=INT,
    fwci=DOUBLE,
    authorships=ArrayType(
        struct(institutions=ArrayType(struct(id=STRING, country_code=STRING)))
    ),
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
)

_FLAT_WORK = struct(
    _BIBLIOGRAPHY,
    topic_id=STRING,
    topic_name=STRING,
    topic_score=DOUBLE,
    sdg_ids=STRINGS,
    is_oa=BOOLEAN,
    oa_status=STRING,
    cited_by_count=INT,
    fwci=DOUBLE,
    institution_ids=STRINGS,
    country_codes=STRINGS,
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
)

_STRING_DATE_FIELDS = struct(
    publication_date=STRING, created_date=STRING, updated_date=STRING
)

SNAPSHOT_WORKS = struct(_NESTED_WORK, partition_date=STRING)

FEED_RECORDS = struct(
    _NESTED_WORK,
    _STRING_DATE_FIELDS,
    primary_topic=struct(id=STRING, display_name=STRING, score=DOUBLE),
    fetch_date=STRING,
)

FEED_LANDING = struct(_FLAT_WORK, _STRING_DATE_FIELDS, fetch_date=STRING)

DELETED_WORKS = struct(work_id=STRING, deleted_date=STRING)

WORKS = struct(_FLAT_WORK, source=STRING, loaded_at=TIMESTAMP)
WORK_KEY = ["id"]
WORK_VERSION = "updated_date"

RELEASE = struct(
    facility_id=STRING,
    reporting_year=INT,
    pollutant=STRING,
    country_name=STRING,
    sector_code=STRING,
    sector_name=STRING,
    annex_activity=STRING,
    releases_kg=DOUBLE,
    confidentiality_reason=STRING,
)
RELEASE_KEY = ["facility_id", "reporting_year", "pollutant"]
RELEASE_VALUES = [name for name in RELEASE.names if name not in RELEASE_KEY]

AIR_RELEASES = struct(
    RELEASE, valid_from_version=INT, valid_to_version=INT, loaded_at=TIMESTAMP
)

REPORTING_COUNTRIES = struct(country_name=STRING, country_code=STRING)

REPORTING_EXITS = struct(country_code=STRING, last_reporting_year=BIGINT, reason=STRING)

JOB_RUNS = struct(
    run_id=BIGINT,
    job_name=STRING,
    status=STRING,
    start_date=TIMESTAMP,
    stop_date=TIMESTAMP,
    error=STRING,
)

WATCHED_JOBS = struct(job_name=STRING, limit_hours=INT)

DATA_PRODUCTS = struct(
    product_name=STRING, kind=STRING, domain=STRING, freshness_sla_hours=INT
)

TABLE_COMMITS = struct(commit_id=BIGINT, table_name=STRING, committed_at=TIMESTAMP)

VIOLATIONS = struct(
    table_name=STRING, column_name=STRING, check_name=STRING, record=STRING
)
