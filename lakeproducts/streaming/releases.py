"""Streaming ingestion of register releases from the publisher's CSV folders or raw Parquet files."""

import logging
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame

from lakeproducts.errors import SourceFormatError
from lakeproducts.jobs.release_load import (
    ReleaseLoadResult,
    apply_releases,
    replay_releases,
)
from lakeproducts.operators.history import CLOSED, OPENED
from lakeproducts.plans.releases import Release, parse_release_version
from lakeproducts.schemas import BIGINT, INT, STRING, struct
from lakeproducts.session import create_literal_df
from lakeproducts.sources.files import require_fields
from lakeproducts.sources.register import (
    RAW_ROW_SCHEMA,
    RegisterFolders,
    RegisterTable,
    stream_folder_names,
    stream_register,
)
from lakeproducts.storage.lake import INITIAL_RELEASE_VERSION, Lake
from lakeproducts.storage.ledger import AppendOnlyLog, ProgressMarker
from lakeproducts.streaming.runner import process_batches

log = logging.getLogger(__name__)

# Processing outcomes for an incoming folder.
NOT_A_RELEASE = "not a release"
SKIPPED = "skipped"
REFUSED = "refused"
APPLIED = "applied"

ARRIVALS_SCHEMA = struct(
    release_folder=STRING,
    version=INT,
    outcome=STRING,
    records=BIGINT,
    closed=BIGINT,
    inserted=BIGINT,
)


@dataclass(frozen=True)
class ReleaseArrival:
    """A folder's outcome, source record count (if read), and closed/inserted history row counts."""

    release_folder: str
    version: int | None
    outcome: str
    records: int | None = None
    closed: int = 0
    inserted: int = 0


def stream_history(lake: Lake, watched_path: str) -> list[ReleaseLoadResult]:
    """Apply each new Parquet release atomically and return this run's results.

    Each version is attempted once. Rejected versions are tracked, so a second folder with the
    same version is skipped whether it arrives in the same batch or a later one.
    """
    folder, run_results = lake.stream("history"), []
    last_processed_version = ProgressMarker(
        folder / "considered_version", INITIAL_RELEASE_VERSION
    )

    def process_batch(batch_df: DataFrame) -> None:
        require_fields(lake.spark, watched_path, RAW_ROW_SCHEMA)
        batch_results = replay_releases(
            lake, RegisterTable(batch_df), after=last_processed_version.get()
        )
        if batch_results:
            last_processed_version.set(batch_results[-1].version)
        run_results.extend(batch_results)

    process_batches(stream_register(lake.spark, watched_path), folder, process_batch)
    return run_results


def stream_csv_releases(lake: Lake, watched_path: str) -> list[ReleaseArrival]:
    """Apply each new CSV release folder atomically and return this run's outcomes.

    The stream only discovers new folders, since each must be parsed with its own header. Each
    folder is processed once and each version is attempted once. A missing column, malformed
    record or invalid row rejects the release without blocking later releases.
    """
    folder = lake.stream("csv_history")
    ledger = _ledger(lake)
    in_progress_folder = ProgressMarker(folder / "begun_folder", None)
    arrivals = _read_arrivals(ledger)
    previous_count = len(arrivals)

    def process_folder(register: RegisterFolders, name: str) -> ReleaseArrival:
        version = parse_release_version(name)
        if version is None:
            return ReleaseArrival(name, None, NOT_A_RELEASE)

        # Bypass the version check when resuming a folder, as its version may already be committed.
        if in_progress_folder.get() != name:
            if version <= max(
                [
                    lake.release_version.get(),
                    *(arrival.version or 0 for arrival in arrivals),
                ]
            ):
                return ReleaseArrival(name, version, SKIPPED)
            in_progress_folder.set(name)
        return _process_release(lake, register, Release(version, name))

    def process_batch(batch_df: DataFrame) -> None:
        register = RegisterFolders(lake.spark, watched_path)
        new_folders = set(register.among(batch_df)) - {
            arrival.release_folder for arrival in arrivals
        }
        for name in sorted(
            new_folders, key=lambda name: (parse_release_version(name) or 0, name)
        ):
            arrivals.append(process_folder(register, name))
            ledger.append(asdict(arrivals[-1]))

    process_batches(
        stream_folder_names(lake.spark, watched_path), folder, process_batch
    )
    return arrivals[previous_count:]


def read_csv_arrivals(lake: Lake) -> DataFrame:
    """Return the outcome of every folder processed by `stream_csv_releases` across all runs."""
    return create_literal_df(
        lake.spark, map(astuple, _read_arrivals(_ledger(lake))), ARRIVALS_SCHEMA
    )


def _ledger(lake: Lake) -> AppendOnlyLog:
    return AppendOnlyLog(lake.stream("csv_history") / "arrivals")


def _read_arrivals(ledger: AppendOnlyLog) -> list[ReleaseArrival]:
    return [
        ReleaseArrival(**ledger.read(index + 1))
        for index in range(ledger.last_number())
    ]


def _process_release(
    lake: Lake, register: RegisterFolders, release: Release
) -> ReleaseArrival:
    name, version = release.folder, release.version
    try:
        record_count = register.count_records(name)
    except SourceFormatError as error:
        log.warning("refused release %s: %s", name, error)
        return ReleaseArrival(
            name, version, REFUSED, register.count_records(name, strict=False)
        )
    if not all(result.applied for result in apply_releases(lake, register, [release])):
        return ReleaseArrival(name, version, REFUSED, record_count)
    change_counts = lake.history.fates_of(version)
    return ReleaseArrival(
        name,
        version,
        APPLIED,
        record_count,
        change_counts[CLOSED],
        change_counts[OPENED],
    )
