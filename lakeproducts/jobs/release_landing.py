"""Validate register releases and write them to the landing zone as gzipped CSV.

Any validation error rejects the entire release. Each release is a full snapshot of the register,
so dropping an invalid row would record its value as withdrawn.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit

from lakeproducts.plans.releases import (
    VALIDATION_ERRORS,
    Release,
    clean_releases,
    get_latest_release,
)
from lakeproducts.schemas import RELEASE
from lakeproducts.sources.register import Register, open_register
from lakeproducts.storage.formats import WriteResult
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedRelease:
    """A validated release. `faults` counts invalid keys by error; `rows` is empty if any exist."""

    version: int
    rows: DataFrame
    row_count: int
    faults: Mapping[str, int]


def land_latest_release(lake: Lake, register_path: str) -> ValidatedRelease:
    """Land the release with the highest version."""
    register = open_register(lake.spark, register_path)
    return land_releases(lake, register, [get_latest_release(register.folders())])[0]


def land_releases(
    lake: Lake, register: Register, releases: list[Release]
) -> list[ValidatedRelease]:
    """Land the valid releases and return a result for every release, with landed rows read back.

    All releases are processed in a single pass: validation errors are counted during staging.
    """
    if not releases:
        return []
    landing_zone, results = lake.release_landing, []
    with landing_zone.staged(
        _read_cleaned_releases(register, releases),
        ["fault"],
        **_key_count_aggregates(releases)
    ) as staged:
        for release in releases:
            row_count, error_counts = _get_validation_counts(staged, release)
            if not error_counts:
                landing_zone.accept(staged, release.version)
                log.info("landed %d rows of release %s", row_count, release.folder)
            landed_df = landing_zone.read(
                [] if error_counts else [release.version]
            ).drop(landing_zone.column)
            results.append(
                ValidatedRelease(release.version, landed_df, row_count, error_counts)
            )
    return results


def preview_latest_release(register: Register) -> ValidatedRelease:
    """Validate the latest release as a dry run, without writing to a lake."""
    release = get_latest_release(register.folders())
    cleaned = materialize(
        _read_cleaned_releases(register, [release]), **_key_count_aggregates([release])
    )
    row_count, error_counts = _get_validation_counts(cleaned, release)
    release_df = cleaned.rows.select(RELEASE.names).filter(lit(not error_counts))
    return ValidatedRelease(release.version, release_df, row_count, error_counts)


def _read_cleaned_releases(register: Register, releases: list[Release]) -> DataFrame:
    return clean_releases(
        register.rows([release.folder for release in releases]), releases
    )


def _key_count_aggregates(releases: list[Release]) -> dict[str, Column]:
    """Build an array of key counts per release: valid keys, then each of `VALIDATION_ERRORS`."""
    conditions = [
        col("fault").eqNullSafe(error) for error in (None, *VALIDATION_ERRORS)
    ]
    version = col("version")
    return {
        release.folder: array(
            *(
                count_if((version == release.version) & condition)
                for condition in conditions
            )
        )
        for release in releases
    }


def _get_validation_counts(
    write_result: WriteResult, release: Release
) -> tuple[int, dict[str, int]]:
    valid_count, *invalid_counts = write_result.measures[release.folder]
    error_counts = {
        error: count
        for error, count in zip(VALIDATION_ERRORS, invalid_counts, strict=True)
        if count
    }
    if error_counts:
        log.warning("refused release %s; faulty keys: %s", release.folder, error_counts)
    return (0 if error_counts else valid_count), error_counts
