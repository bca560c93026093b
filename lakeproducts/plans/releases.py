"""Discover register releases in the publisher's folders, and validate and clean their rows.

The inputs are the allow-listed, string-typed rows from `sources.register`.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from lakeproducts.errors import SourceFormatError
from lakeproducts.functions.flags import any_of
from lakeproducts.functions.text import blank_to_null, finite_decimal, whole_number
from lakeproducts.operators.history import current_rows, diff_release
from lakeproducts.operators.repeats import flag_possible_duplicates
from lakeproducts.operators.skew import build_skew_aware_lookup
from lakeproducts.schemas import RELEASE, RELEASE_KEY, RELEASE_VALUES
from lakeproducts.sources.register import AIR
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)

# Folder name of a tabular release: first year, last year, version, revision.
RELEASE_FOLDER_PATTERN = r"\Areg_t_([0-9]{4})-([0-9]{4})_v([0-9]{2,3})_r[0-9]{2}\z"
_FOLDER_NAME_PARTS = ("first_year", "last_year", "version")

MISSING_KEY = "missing key"
BAD_YEAR = "bad year"
BAD_VALUE = "bad value"
CONFLICT = "conflict"
VALIDATION_ERRORS = (MISSING_KEY, BAD_YEAR, BAD_VALUE, CONFLICT)

_FOLDER_KEY = ["release_folder", *RELEASE_KEY]


@dataclass(frozen=True, order=True)
class Release:
    """A tabular release: a full copy of the register under a version number."""

    version: int
    folder: str


def parse_release_version(folder: str) -> int | None:
    """The version in the name of a tabular release; None for any other name."""
    match = re.match(RELEASE_FOLDER_PATTERN.replace(r"\z", r"\Z"), folder)
    return int(match[_FOLDER_NAME_PARTS.index("version") + 1]) if match else None


def list_tabular_releases(folders: DataFrame) -> list[Release]:
    """List releases by ascending version, keeping the folder that sorts first for each version.

    Versions have at most three digits, which bounds the rows collected to the driver.
    """
    by_version = folders.groupBy(_extract_folder_name_part("version")).agg(
        F.min("release_folder"), count("*")
    )
    releases = []
    for version, folder, folder_count in by_version.collect():
        if version is None:
            continue
        if folder_count > 1:
            log.warning(
                "%d folders have version %d; taking %s", folder_count, version, folder
            )
        releases.append(Release(version, folder))
    return sorted(releases)


def get_latest_release(folders: DataFrame) -> Release:
    """Return the highest-version release. Raise if none match, as the folder naming has changed."""
    releases = list_tabular_releases(folders)
    if not releases:
        raise SourceFormatError(
            "no folder of the register is named like a tabular release"
        )
    return releases[-1]


def describe_folders(df: DataFrame, loaded_version: int) -> DataFrame:
    """Return each folder's row count, parsed name parts, and whether it needs loading."""
    folders = materialize(
        df.groupBy("release_folder").agg(count("*").alias("row_count"))
    ).rows
    latest_release = get_latest_release(folders)
    is_newest = col("release_folder") == latest_release.folder
    return folders.select(
        "*",
        _is_tabular().alias("is_tabular"),
        *map(_extract_folder_name_part, _FOLDER_NAME_PARTS),
        is_newest.alias("is_newest"),
        (is_newest & lit(latest_release.version > loaded_version)).alias("needs_load"),
    )


def cast_and_validate_rows(df: DataFrame) -> DataFrame:
    """Trim and cast the landing columns, and record any row-level validation error in `fault`.

    `year_text` and `value_text` retain the source strings of the two numeric columns.
    """
    validation_error = (
        when(
            any_of(map(isnull, ("facility_id", "year_text", "pollutant"))), MISSING_KEY
        )
        .when(isnull("reporting_year"), BAD_YEAR)
        .when(isnull("releases_kg") & isnotnull("value_text"), BAD_VALUE)
    )
    numeric_columns = {
        "reporting_year": whole_number(col("year_text")),
        "releases_kg": finite_decimal(col("value_text")),
    }
    return (
        df.withColumns({name: blank_to_null(col(name)) for name in RELEASE.names})
        .withColumnsRenamed(
            {"reporting_year": "year_text", "releases_kg": "value_text"}
        )
        .withColumns(numeric_columns)
        .withColumn("fault", validation_error)
    )


def clean_releases(df: DataFrame, releases: list[Release]) -> DataFrame:
    """Deduplicate the air rows of `releases` by `version` and key, setting `fault` if invalid.

    The source contains harmless duplicates. Rows with the same key that differ after casting are
    a conflict, since the correct value is unknown. A single aggregation handles both cases.
    """
    folder = col("release_folder")
    version = coalesce(*(when(folder == rel.folder, rel.version) for rel in releases))
    values = struct(*RELEASE_VALUES)
    validation_error = coalesce(F.max("fault"), when(_values_differ(), CONFLICT))
    return (
        cast_and_validate_rows(
            df.filter(_is_air_release() & folder.isin([rel.folder for rel in releases]))
        )
        .groupBy(version.alias("version"), *RELEASE_KEY)
        .agg(F.min(values).alias("agreed"), validation_error.alias("fault"))
        .select("version", *RELEASE_KEY, "agreed.*", "fault")
    )


def find_invalid_rows(df: DataFrame) -> DataFrame:
    """Every air row that makes its tabular release unfit to load, with the reason."""
    typed_df = flag_possible_duplicates(
        cast_and_validate_rows(df.filter(_is_air_release() & _is_tabular())),
        _FOLDER_KEY,
    )
    candidates_df = materialize(typed_df.filter("may_repeat OR fault IS NOT NULL")).rows
    conflicts_df = (
        candidates_df.filter("fault IS NULL")
        .groupBy(*_FOLDER_KEY)
        .agg(
            when(_values_differ(), CONFLICT).alias("key_fault"),
            count("*").alias("rows"),
        )
    )
    return (
        build_skew_aware_lookup(
            conflicts_df, _FOLDER_KEY, "rows", wanted=isnotnull("key_fault")
        )
        .joined_to(candidates_df, "left")
        .selectExpr(
            "release_folder",
            "coalesce(fault, key_fault) AS fault",
            "facility_id",
            "year_text AS reporting_year",
            "pollutant",
            "value_text AS releases",
        )
        .filter("fault IS NOT NULL")
    )


def count_landing_rows(df: DataFrame) -> DataFrame:
    """Account for every row of each tabular release, and say whether it would be accepted."""
    is_readable = _is_air_release() & isnull("fault")
    # Rows with a unique key need no deduplication, so they are counted as a single group.
    variant = when(is_readable & col("may_repeat"), struct(*RELEASE.names))
    category_columns = [
        _is_air_release().alias("to_air"),
        is_readable.alias("is_readable"),
    ]
    key_counts_df = (
        flag_possible_duplicates(
            cast_and_validate_rows(df.filter(_is_tabular())), _FOLDER_KEY
        )
        .groupBy("release_folder", *category_columns, variant.alias("variant"))
        .count()
        .select("*", "variant.*")
        .groupBy("to_air", "is_readable", *_FOLDER_KEY)
        .agg(
            expr("sum(count) AS rows"),
            expr("sum(if(variant IS NULL, 0, count - 1)) AS repeats"),
            expr("count(variant) > 1 AS conflicts"),
        )
    )
    return (
        key_counts_df.groupBy("release_folder")
        .agg(
            expr("sum(rows) AS rows_read"),
            expr("sum(if(to_air, 0, rows)) AS other_media"),
            expr("sum(if(to_air AND NOT is_readable, rows, 0)) AS unreadable"),
            expr("sum(repeats) AS repeats"),
            expr("sum(if(is_readable, rows - repeats, 0)) AS distinct_rows"),
            expr("count_if(conflicts) AS conflicting_keys"),
        )
        .withColumn("accepted", expr("unreadable = 0 AND conflicting_keys = 0"))
    )


def release_diff(history: DataFrame, release: DataFrame) -> DataFrame:
    """Return the keys a cleaned release would insert, update or delete; empty once it is loaded."""
    return diff_release(
        current_rows(history), release, RELEASE_KEY, shown="releases_kg"
    ).withColumnsRenamed(
        {"current_value": "current_kg", "incoming_value": "incoming_kg"}
    )


def _extract_folder_name_part(part: str) -> Column:
    digits = regexp_extract(
        "release_folder", RELEASE_FOLDER_PATTERN, _FOLDER_NAME_PARTS.index(part) + 1
    )
    return digits.try_cast("int").alias(part)


def _is_tabular() -> Column:
    return col("release_folder").rlike(RELEASE_FOLDER_PATTERN)


def _is_air_release() -> Column:
    return col("target_release").eqNullSafe(AIR)


def _values_differ() -> Column:
    values = struct(*RELEASE_VALUES)
    return F.min(values) != F.max(values)
