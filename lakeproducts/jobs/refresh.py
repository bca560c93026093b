"""Orchestrate the loads to rebuild the works table or refresh the whole lake."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from lakeproducts.dates import validate_iso_date
from lakeproducts.jobs.feed_load import load_feed
from lakeproducts.jobs.products_build import (
    BuildResult,
    CountryListPaths,
    build_products,
)
from lakeproducts.jobs.release_load import ReleaseLoadResult, load_release
from lakeproducts.jobs.snapshot_load import SnapshotRelease, load_snapshot
from lakeproducts.session import run_concurrently
from lakeproducts.storage.lake import Lake


@dataclass(frozen=True)
class RefreshResult:
    """The results of the register release load (None if no new release) and the product build."""

    release: ReleaseLoadResult | None
    build: BuildResult

    @property
    def succeeded(self) -> bool:
        """Whether the register is up to date and the build succeeded."""
        return (
            self.release is None or self.release.reconciled
        ) and self.build.succeeded


def rebuild_works(
    lake: Lake, snapshot: SnapshotRelease, feed_path: str, fetch_date: str
) -> None:
    """Fully reload the works table from all snapshot partitions, then apply the daily feed.

    An incremental load only updates works that changed at the source, so a full reload is needed
    to backfill all rows after a schema change.
    """
    validate_iso_date(fetch_date)
    load_snapshot(lake, snapshot, from_nothing=True)
    load_feed(lake, feed_path, fetch_date)


def refresh(
    lake: Lake,
    snapshot: SnapshotRelease,
    feed_path: str,
    register_path: str,
    countries: CountryListPaths,
    today: date,
) -> RefreshResult:
    """Run both domains' loads concurrently, then rebuild the products from the updated tables.

    Already loaded releases are skipped, and an invalid release does not block the other steps.
    """

    def load_works() -> None:
        load_snapshot(lake, snapshot)
        load_feed(lake, feed_path, today.isoformat())

    _, release_result = run_concurrently(
        lake.spark, [load_works, partial(load_release, lake, register_path)]
    )
    return RefreshResult(release_result, build_products(lake, countries, today))
