"""Builders for test input rows. Each provides default values that tests can override."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lakeproducts import schemas
from lakeproducts.plans.emissions import CO2
from lakeproducts.plans.snapshot import SUBFIELD
from lakeproducts.schemas import STRING, STRINGS, struct
from lakeproducts.sources.register import RAW_ROW_SCHEMA

# All names, places and text in these rows are synthetic test data.
PERSON = "Imara Voss-Okonkwo"
PLACE = "Nether Wallowby"
ABSTRACT = "An abstract that no job needs."

_AUTHORSHIPS_TYPE = ArrayType(
    struct(
        author=struct(display_name=STRING),
        raw_affiliation_strings=STRINGS,
        institutions=ArrayType(
            struct(id=STRING, display_name=STRING, country_code=STRING)
        ),
    )
)

# Raw source schemas as published, including PII columns.
RAW_SNAPSHOT_SCHEMA = struct(
    schemas.SNAPSHOT_WORKS, authorships=_AUTHORSHIPS_TYPE, abstract=STRING
)
RAW_FEED_SCHEMA = struct(schemas.FEED_RECORDS, authorships=_AUTHORSHIPS_TYPE)
RAW_REGISTER_SCHEMA = struct(RAW_ROW_SCHEMA, facility_name=STRING, city=STRING)

OLD_TIMESTAMP = datetime(2020, 1, 1)


def arrow(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def write(path: Path, schema: StructType, records: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(schema, records), path)
    return str(path)


def july_timestamp(day: int | None) -> datetime | None:
    """Return noon on the given day of July 2026, for use as a work's version timestamp."""
    return day and datetime(2026, 7, day, 12)


def authorship(*institutions: tuple[str | None, str | None]) -> dict:
    """Build an authorship from (institution ID, country code) pairs."""
    return {
        "author": {"display_name": PERSON},
        "raw_affiliation_strings": [PLACE],
        "institutions": [
            {"id": institution_id, "country_code": code}
            for institution_id, code in institutions
        ],
    }


def work(work_id: str, version: int | None = 10, **columns) -> dict:
    """Build a row of the works table."""
    defaults = {
        "id": work_id,
        "title": "stored",
        "publication_date": date(2025, 3, 1),
        "publication_year": 2025,
        "is_xpac": False,
        "topic_id": "T1",
        "topic_name": "Foams",
        "country_codes": ["XA"],
        "updated_date": july_timestamp(version),
        "source": "snapshot",
        "loaded_at": OLD_TIMESTAMP,
    }
    return defaults | columns


def snapshot_row(
    work_id: str, version: int | None = 20, subfield=SUBFIELD, **columns
) -> dict:
    """Build a nested snapshot row."""
    defaults = {
        "id": work_id,
        "title": "from the snapshot",
        "publication_year": 2025,
        "primary_topic": {
            "id": "T1",
            "display_name": "Foams",
            "subfield": {"id": subfield},
        },
        "authorships": [authorship(("I1", "XA"))],
        "abstract": ABSTRACT,
        "updated_date": july_timestamp(version),
        "partition_date": "2026-08-01",
    }
    return defaults | columns


def feed_record(
    work_id: str, version: int | None = 20, day: int = 6, **columns
) -> dict:
    """Build a raw feed record fetched on the given day of October 2026."""
    defaults = {
        "id": work_id,
        "title": f"from fetch {day}",
        "publication_year": 2025,
        "authorships": [authorship(("I1", "XA"))],
        "updated_date": version and july_timestamp(version).isoformat(),
        "fetch_date": f"2026-10-{day:02d}",
    }
    return defaults | columns


def folder_of(version: int, revision: int = 0) -> str:
    return f"reg_t_2007-2025_v{version}_r{revision:02d}"


def raw_register_row(
    version: int, facility: str | None, releases: str | None = "5", **columns
) -> dict:
    """Build a raw register release row that corresponds to `value(facility, kg)` once cleaned."""
    defaults = {
        "release_folder": folder_of(version),
        "target_release": "AIR",
        "facility_inspire_id": facility,
        "reporting_year": "2025",
        "pollutant": CO2,
        "country_name": "Arcadia",
        "eprtr_sector_code": "4",
        "releases": releases,
        "facility_name": f"Farm of {PERSON}",
        "city": PLACE,
    }
    return defaults | columns


def value(
    facility: str, kg: float | None = 5.0, start: int = 16, end=None, **columns
) -> dict:
    """Build a row of the register history table."""
    defaults = {
        "facility_id": facility,
        "reporting_year": 2025,
        "pollutant": CO2,
        "country_name": "Arcadia",
        "sector_code": "4",
        "releases_kg": kg,
        "valid_from_version": start,
        "valid_to_version": end,
        "loaded_at": OLD_TIMESTAMP,
    }
    return defaults | columns


def run(
    run_id: int, job: str, start: datetime, status: str = "SUCCEEDED", **columns
) -> dict:
    """Build a row of the job run log."""
    return {
        "run_id": run_id,
        "job_name": job,
        "start_date": start,
        "status": status,
    } | columns


COUNTRIES = [
    {"country_name": "Arcadia", "country_code": "XA"},
    {"country_name": "Borealis", "country_code": "XB"},
    {"country_name": "Cimmeria", "country_code": "XC"},
    {"country_name": "Élysia", "country_code": "XE"},
    {"country_name": "Zembla", "country_code": "XZ"},
]
