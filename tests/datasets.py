"""Synthetic test datasets with edge-case, null-filled or nearly empty tables."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from lakeproducts.plans.emissions import CO2, NMVOC, POLYMER_ACTIVITY
from lakeproducts.plans.snapshot import SUBFIELD
from lakeproducts.schemas import RELEASE_KEY
from lakeproducts.sources.dataset import TABLES
from tests import rows

SCHEMAS = TABLES | {
    "snapshot_works": rows.RAW_SNAPSHOT_SCHEMA,
    "feed_records": rows.RAW_FEED_SCHEMA,
    "release_rows": rows.RAW_REGISTER_SCHEMA,
}

NON_NULLABLE_COLUMNS = {
    "snapshot_works": ["id", "partition_date"],
    "feed_records": ["id", "fetch_date"],
    "deleted_works": ["work_id"],
    "works": ["id", "is_xpac", "source", "loaded_at"],
    "release_rows": ["release_folder"],
    "air_releases": [*RELEASE_KEY, "valid_from_version", "loaded_at"],
    "reporting_countries": ["country_name", "country_code"],
    "reporting_exits": ["country_code"],
    "job_runs": ["run_id", "job_name", "status", "start_date"],
    "watched_jobs": ["job_name", "limit_hours"],
    "data_products": ["product_name", "kind"],
    "table_commits": ["commit_id", "table_name", "committed_at"],
}

# Synthetic strings that exercise quoting, escaping and encoding in CSV and JSON landing files.
EDGE_CASE_TEXTS = [
    "plain",
    'a "quote", and a comma',
    '"',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "lone\rreturn",
    "both\r\nends",
    "ünï 数据 😀",
    "#hash",
    "\ufeffmark",
    "null",
    "zero\0byte",
    "wide\u2028break",
]

NOW = datetime(2026, 10, 6, 12)

_IDS = ["", " W1", "w1", *(f"W{number}" for number in range(240))]
_COUNTRY_CODES = [None, "", "XA", "XA", "xa", "XB", "XC", "XE", "QQ"]
_INSTITUTIONS = [None, "", *(f"I{number}" for number in range(150))]
_YEARS = [None, 1900, 2010, 2010, 2015, 2015, 2019, 2025, 2025, 2025, 2026, 2027]
_DAYS = [
    None,
    date(1500, 1, 1),
    *(date(2026, 9, 5) + timedelta(days) for days in (0, 1, 31, 32)),
]
# The second entry falls in the DST gap of the test session's time zone.
_VERSIONS = [
    None,
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 7, 1),
    datetime(2026, 7, 1, 0, 0, 0, 1),
    datetime(2026, 10, 5, 23, 59, 59, 120000),
]


def write(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        rows.write(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def make_empty_tables() -> dict[str, list[dict]]:
    """Build a dataset that is empty except for one release with no air emission rows."""
    return {"release_rows": [rows.raw_register_row(17, "F1", target_release="WATER")]}


def make_null_filled_tables() -> dict[str, list[dict]]:
    """Build tables in which every nullable column is null."""
    return {
        name: [
            {column: record[column] for column in NON_NULLABLE_COLUMNS[name]}
            for record in records
        ]
        for name, records in make_edge_case_tables().items()
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with nulls in nullable columns, duplicates, ties and boundary values."""
    rng = Random(seed)
    return {
        "works": [_random_work(rng, work_id) for work_id in rng.sample(_IDS, 160)],
        "snapshot_works": [_random_snapshot_row(rng, seed) for _ in range(500)],
        "feed_records": [_random_feed_record(rng, seed) for _ in range(500)],
        "deleted_works": [_random_deletion(rng) for _ in range(70)],
        "air_releases": _shuffle_with_duplicates(
            rng, [_random_history_row(rng) for _ in range(500)]
        ),
        "release_rows": _random_release_rows(rng),
        "reporting_countries": rows.COUNTRIES,
        "reporting_exits": [
            {"country_code": "XB", "last_reporting_year": 2019},
            {"country_code": "XC"},
            {"country_code": "XE", "last_reporting_year": 2020},
            {"country_code": "XZ", "last_reporting_year": 2018},
        ],
        "job_runs": _shuffle_with_duplicates(
            rng, [_random_run(rng, number) for number in range(120)]
        ),
        "watched_jobs": [
            {"job_name": f"Feed-site-{site}", "limit_hours": rng.choice([26, 192])}
            for site in range(3, 24)
        ],
        "data_products": [_random_product(rng, number) for number in range(30)],
        "table_commits": [_random_commit(rng, number) for number in range(100)],
    }


def _random_list(rng: Random, make_element) -> list | None:
    length = rng.choice([None, 0, 1, 1, 2, 2, 4])
    return None if length is None else [make_element() for _ in range(length)]


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.15 else value


def _shuffle_with_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    return rng.sample(records, len(records)) + rng.choices(
        records, k=len(records) // 10
    )


def _random_bibliography(rng: Random) -> dict:
    return {
        "doi": rng.choice([None, "", "10.1/x"]),
        "title": rng.choice([None, "", " padded ", *EDGE_CASE_TEXTS]),
        "publication_date": rng.choice(_DAYS),
        "publication_year": rng.choice(_YEARS),
        "is_retracted": rng.choice([None, False, False, False, False, True]),
        "is_xpac": rng.choice([None, False, False, False, False, True]),
        "cited_by_count": rng.choice([None, 0, 1, 7, 2**31 - 1]),
        "fwci": rng.choice([None, 0.0, 0.5, 1.25, 40.0]),
        "created_date": rng.choice(_VERSIONS),
    }


def _random_work(rng: Random, work_id: str) -> dict:
    columns = _random_bibliography(rng) | {
        "is_xpac": rng.random() < 0.1,
        "topic_id": rng.choice([None, "", "T1", "T2", "T3", "T4"]),
        "topic_name": rng.choice([None, None, "Foams", "foams", "Éthers"]),
        "sdg_ids": _random_list(rng, lambda: rng.choice([None, "", "G1", "G2"])),
        "is_oa": rng.choice([None, False, True]),
        "institution_ids": _random_list(rng, lambda: rng.choice(_INSTITUTIONS)),
        "country_codes": _random_list(rng, lambda: rng.choice(_COUNTRY_CODES)),
        "updated_date": rng.choice(_VERSIONS),
        "source": rng.choice(["snapshot", "api", "by hand"]),
    }
    return rows.work(work_id, **columns)


def _make_nested_columns(*key: object) -> dict:
    """Generate a work's nested columns. Equal keys produce equal values, as in the source data."""
    rng = Random(repr(key))

    def make_institution() -> dict | None:
        institution = {
            "id": rng.choice(_INSTITUTIONS[:6]),
            "country_code": rng.choice(_COUNTRY_CODES),
        }
        return _maybe_null(rng, institution)

    def make_authorship() -> dict | None:
        return _maybe_null(
            rng,
            rows.authorship() | {"institutions": _random_list(rng, make_institution)},
        )

    def make_goal() -> dict | None:
        return _maybe_null(rng, {"id": rng.choice([None, "G1", "G2"])})

    topic = {
        "id": rng.choice([None, "T1", "T2"]),
        "display_name": rng.choice([None, "Foams", "Gels"]),
        "score": rng.choice([None, 0.1, 1.0]),
        "subfield": _maybe_null(
            rng, {"id": rng.choice([None, "other", *[SUBFIELD] * 8])}
        ),
    }
    return _random_bibliography(rng) | {
        "primary_topic": _maybe_null(rng, topic),
        "sustainable_development_goals": _random_list(rng, make_goal),
        "open_access": _maybe_null(rng, {"is_oa": rng.choice([None, False, True])}),
        "authorships": _random_list(rng, make_authorship),
    }


def _random_snapshot_row(rng: Random, seed: int) -> dict:
    work_id = rng.choice(_IDS)
    version = rng.choice(_VERSIONS)
    days = [
        "1999-12-31",
        "2026-06-24",
        "2026-06-25",
        "2026-08-12",
        "2026-09-23",
        "2026-09-24",
    ]
    day = Random(repr((work_id, version))).choice(days)
    nested_columns = _make_nested_columns(seed, work_id, version)
    return rows.snapshot_row(
        work_id, updated_date=version, partition_date=day, **nested_columns
    )


def _random_feed_record(rng: Random, seed: int) -> dict:
    work_id = rng.choice(_IDS)
    version = rng.choice(_VERSIONS)
    day = rng.choice([1, 2, 6])
    record = rows.feed_record(
        work_id, day=day, **_make_nested_columns(seed, work_id, version, day)
    )
    publication_date = record["publication_date"]
    return record | {
        "publication_date": publication_date.isoformat() if publication_date else "",
        "created_date": _format_timestamp_randomly(rng, record["created_date"]),
        "updated_date": _format_timestamp_randomly(rng, version),
    }


def _format_timestamp_randomly(rng: Random, timestamp: datetime | None) -> str | None:
    if timestamp is None:
        return rng.choice([None, ""])
    iso_string = timestamp.isoformat(timespec="microseconds")
    candidates = [iso_string[:length] for length in (10, 19, 23, 26)]
    return rng.choice(
        [text for text in candidates if datetime.fromisoformat(text) == timestamp]
    )


def _random_deletion(rng: Random) -> dict:
    days = [
        None,
        "",
        "1999-01-01",
        "2026-01-01",
        "2026-06-24",
        "2026-06-25",
        "2027-01-01",
    ]
    return {"work_id": rng.choice(_IDS[:60]), "deleted_date": rng.choice(days)}


def _random_report_columns(rng: Random) -> dict:
    facility = rng.randrange(12)
    countries = ["Arcadia", "Arcadia", "Borealis", "Cimmeria", "Atlantis", None]
    use_rare_country = rng.random() < 0.015
    return {
        "facility_id": f"F{facility}",
        "reporting_year": rng.choice(
            [2010, 2018, 2019, 2020, 2021, 2022, 2025][facility % 3 :]
        ),
        "pollutant": rng.choice([CO2, CO2, NMVOC, "Lead", "Zinc"][: 2 + facility % 4]),
        "country_name": (
            "Élysia" if use_rare_country else countries[facility % len(countries)]
        ),
        "sector_code": rng.choice([None, "4", "4", "4", "7"]),
        "annex_activity": rng.choice([None, POLYMER_ACTIVITY]),
        "releases_kg": rng.choice(
            [None, 0.0, -2.0, 0.001, 5.0, 5.0, 5.0, 8.0, 500.0, 9e6]
        ),
    }


def _random_history_row(rng: Random) -> dict:
    end_versions = [None, None, None, 14, 15, 16]
    report_columns = _random_report_columns(rng)
    return (
        rows.value("", start=rng.choice([12, 14, 15, 16]), end=rng.choice(end_versions))
        | report_columns
    )


def _random_valid_release(rng: Random, version: int) -> list[dict]:
    """Generate a valid release with duplicates that vary in number format and whitespace."""

    def add_padding(text: object) -> str | None:
        pad = rng.choice(["", "", " ", "\t", "\xa0", "\u3000"])
        return rng.choice([None, pad]) if text is None else f"{pad}{text}{pad}"

    rows_by_key = {}
    for _ in range(250):
        row = _random_report_columns(rng) | {
            "name": rng.choice([*[None] * 20, *EDGE_CASE_TEXTS])
        }
        rows_by_key[row["facility_id"], row["reporting_year"], row["pollutant"]] = row
    return [
        rows.raw_register_row(
            version,
            add_padding(row["facility_id"]),
            add_padding(
                None if kg is None else format(kg, rng.choice(["", "+f", "e"]))
            ),
            reporting_year=add_padding(
                f"{rng.choice(['', '0'])}{row['reporting_year']}"
            ),
            pollutant=add_padding(row["pollutant"]),
            country_name=add_padding(row["country_name"]),
            eprtr_sector_code=add_padding(row["sector_code"]),
            eprtr_sector_name=add_padding(row["name"]),
            eprtr_annex_i_main_activity=add_padding(row["annex_activity"]),
        )
        for row in _shuffle_with_duplicates(rng, list(rows_by_key.values()))
        for kg in [row["releases_kg"]]
    ]


def _random_release_rows(rng: Random) -> list[dict]:
    """Generate valid (17, 19, 100), invalid (18) and stale (15) releases, plus non-release folders."""
    bad_values = ["NaN", "Infinity", "1e999", "1,5", "0x1F", "5d", ".", "٥"]
    bad_years = ["-2020", "2020.0", "1234567890", "٢٠٢٠"]
    invalid_rows = [
        *(rows.raw_register_row(18, "F1", text) for text in bad_values),
        *(rows.raw_register_row(18, "F1", reporting_year=text) for text in bad_years),
        *(rows.raw_register_row(18, blank) for blank in (None, "", " ", " ")),
        *(rows.raw_register_row(18, "clash", text) for text in ("1", "1.0", "2", None)),
    ]
    non_air_rows = [
        rows.raw_register_row(100, "F1", "x", target_release=medium)
        for medium in (None, "air", " AIR")
    ]
    folder_names = [
        rows.folder_of(100, revision=1),
        rows.folder_of(999) + "\n",
        rows.folder_of(1000),
        "",
    ]
    other_folder_rows = [
        rows.raw_register_row(0, None, release_folder=name) for name in folder_names
    ]
    valid_rows = [
        row
        for version in (15, 17, 18, 19, 100)
        for row in _random_valid_release(rng, version)
    ]
    return valid_rows + invalid_rows + non_air_rows + other_folder_rows


def _random_recent_timestamp(rng: Random) -> datetime:
    hours = rng.choice([-1, 0, 2, 26, 26, 48, 48, 96, 192, 192, 500])
    return NOW - timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))


def _random_run(rng: Random, number: int) -> dict:
    job = rng.choice(
        ["", "plain", "-odd", *(f"Feed-site-{site}" for site in range(20))]
    )
    status = rng.choice(
        ["SUCCEEDED", "SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED", "RUNNING"]
    )
    start = _random_recent_timestamp(rng) - timedelta(hours=26 * (len(job) % 2))
    stop = _maybe_null(rng, start + timedelta(seconds=rng.choice([-1, 0.000001, 90.5])))
    error = rng.choice([None, "", "Timeout", "two\nlines"])
    return rows.run(number, job, start, status, stop_date=stop, error=error)


def _random_product(rng: Random, number: int) -> dict:
    sla_hours = rng.choice([None, 0, 26, 48, 48, 192])
    return {
        "product_name": f"site.t{number}",
        "kind": "model",
        "freshness_sla_hours": sla_hours,
    }


def _random_commit(rng: Random, commit_id: int) -> dict:
    table = f"site.t{rng.randrange(4, 40)}"
    return {
        "commit_id": commit_id,
        "table_name": table,
        "committed_at": _random_recent_timestamp(rng),
    }
