"""CLI option definitions, keyed by command parameter name."""

from datetime import date, datetime
from typing import Any

from lakeproducts.dates import validate_iso_date
from lakeproducts.queries.index import find_queries


def day(text: str) -> date:
    """Parse a date in yyyy-MM-dd format."""
    return date.fromisoformat(validate_iso_date(text))


def _path(help_text: str) -> dict[str, Any]:
    return {"metavar": "PATH", "help": help_text}


def _date_option(help_text: str) -> dict[str, Any]:
    return {"metavar": "DAY", "type": day, "help": help_text}


def _int_option(help_text: str) -> dict[str, Any]:
    return {"metavar": "N", "type": int, "help": help_text}


OPTIONS = {
    "lake": _path("the lake's root folder"),
    "snapshot": _path("the snapshot's works, as Parquet"),
    "deletions": _path("the cumulative list of deleted works"),
    "release": {
        "help": "the snapshot release: its day, or the path of its manifest.json"
    },
    "subfield": {
        "metavar": "ID",
        "help": "the subfield to keep (default: %(default)s)",
    },
    "feed": _path("the raw feed records"),
    "pages": _path("a folder of the feed's JSON pages, one per file"),
    "register": _path("the register's CSV folders, or a .parquet table of their rows"),
    "countries": _path("the list of reporting countries"),
    "exits": _path("the list of countries that stopped reporting"),
    "runs": _path("a log of job runs (default: the lake's own)"),
    "watched": _path("the jobs to watch, with the hours allowed between their starts"),
    "files": _path("existing Parquet files, which are neither copied nor changed"),
    "data": _path("a dataset: a folder of tables named <table>.parquet"),
    "out": _path("where to write the result"),
    "as_of": _date_option("the day to run for (default: today in UTC)"),
    "watermark": _date_option("the last snapshot release that the files hold"),
    "now": {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "default: the present",
    },
    "version": _int_option("the last register version that the files hold"),
    "prefix": {
        "metavar": "TEXT",
        "help": "put before each schema's name (default: nothing)",
    },
    "size": _int_option("how many works to draw (default: %(default)s)"),
    "seed": _int_option("the same seed gives the same sample (default: %(default)s)"),
    "retention_days": _int_option(
        "how long old versions are kept (default: %(default)s)"
    ),
    "files_per_batch": _int_option(
        "at most this many files per batch (default: all that are new)"
    ),
    "sector": {"metavar": "CODE", "help": "the sector to keep (default: %(default)s)"},
    "name": {
        "choices": sorted(find_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "statement": {
        "metavar": "SQL",
        "help": "Spark SQL over the products, each under its name",
    },
}
