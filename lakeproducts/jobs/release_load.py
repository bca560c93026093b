"""Apply register releases to the SCD Type 2 history, preserving revised and withdrawn values."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.dates import utc_now
from lakeproducts.functions.times import timestamp_literal
from lakeproducts.jobs.release_landing import ValidatedRelease, land_releases
from lakeproducts.operators.history import CLOSED, KEPT, OPENED, HistoryCounts
from lakeproducts.plans.releases import (
    Release,
    get_latest_release,
    list_tabular_releases,
)
from lakeproducts.schemas import BIGINT, BOOLEAN, INT, struct
from lakeproducts.session import create_literal_df
from lakeproducts.sources.register import Register, open_register
from lakeproducts.storage.history import HistoryTable
from lakeproducts.storage.lake import Lake

log = logging.getLogger(__name__)

REPLAY_SUMMARY_SCHEMA = struct(
    version=INT,
    applied=BOOLEAN,
    closed=BIGINT,
    inserted=BIGINT,
    current_rows=BIGINT,
    history_rows=BIGINT,
)


@dataclass(frozen=True)
class ReleaseLoadResult:
    """The result of applying one release to the history table.

    `reconciled` is True if the number of current rows after the load matches the release row count.
    """

    version: int
    applied: bool
    closed: int = 0
    inserted: int = 0
    reconciled: bool = False


def load_release(lake: Lake, register_path: str) -> ReleaseLoadResult | None:
    """Apply the latest release, skipping intermediate ones. Return None if it is already loaded.

    The version is stored last, and only if the history reconciles with the release. Otherwise
    the next run retries the same release, so the mismatch cannot go unnoticed.
    """
    register = open_register(lake.spark, register_path)
    release = get_latest_release(register.folders())
    if not _get_pending_releases(lake, [release]):
        log.info("release %d needs no loading", release.version)
        return None
    [validated_release] = land_releases(lake, register, [release])
    result = _apply_release(lake.history, validated_release)
    if result.reconciled:
        lake.release_version.set(release.version)
    return result


def replay_releases(
    lake: Lake, register: Register, after: int = 0
) -> list[ReleaseLoadResult]:
    """Run `apply_releases` on all register releases with a version greater than `after`."""
    releases = [
        release
        for release in list_tabular_releases(register.folders())
        if release.version > after
    ]
    return apply_releases(lake, register, releases)


def apply_releases(
    lake: Lake, register: Register, releases: list[Release]
) -> list[ReleaseLoadResult]:
    """Apply the releases newer than the stored version in order, rejecting invalid ones.

    Each applied version is stored once its rows are written, even if reconciliation fails, because
    the next release builds on it.
    """
    results = []
    for validated_release in land_releases(
        lake, register, _get_pending_releases(lake, releases)
    ):
        results.append(_apply_release(lake.history, validated_release))
        if results[-1].applied:
            lake.release_version.set(validated_release.version)
    return results


def build_replay_summary(
    spark: SparkSession, initial_counts: HistoryCounts, results: list[ReleaseLoadResult]
) -> DataFrame:
    """Return one row per replayed release, with running row counts for the history table."""
    current_count = initial_counts.current
    total_count = initial_counts.rows
    rows = []
    for result in results:
        current_count += result.inserted - result.closed
        total_count += result.inserted
        rows.append(
            (
                result.version,
                result.applied,
                result.closed,
                result.inserted,
                current_count,
                total_count,
            )
        )
    return create_literal_df(spark, rows, REPLAY_SUMMARY_SCHEMA)


def _get_pending_releases(lake: Lake, releases: list[Release]) -> list[Release]:
    """Return the releases that still need loading.

    Releases older than the one in the history table are skipped: they would invert validity ranges.
    """
    min_version = max(lake.release_version.get() + 1, lake.history.held_release())
    return [release for release in releases if release.version >= min_version]


def _apply_release(
    history: HistoryTable, release: ValidatedRelease
) -> ReleaseLoadResult:
    if release.faults:
        return ReleaseLoadResult(release.version, applied=False)
    counts = history.apply(
        release.rows, release.version, loaded_at=timestamp_literal(utc_now())
    )
    log.info(
        "release %d closed %d rows and added %d",
        release.version,
        counts[CLOSED],
        counts[OPENED],
    )
    count_diff = counts[KEPT] + counts[OPENED] - release.row_count
    if count_diff:
        log.error(
            "the history has %+d current rows against release %d",
            count_diff,
            release.version,
        )
    return ReleaseLoadResult(
        release.version, True, counts[CLOSED], counts[OPENED], reconciled=not count_diff
    )
