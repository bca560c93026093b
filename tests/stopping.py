"""Fault injection helpers that crash a job at each commit step and inspect the files on disk."""

import gzip
import json
from collections.abc import Callable
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from lakeproducts.storage.files import Location
from lakeproducts.storage.lake import Lake

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failure(fail_at_step: int, job: Callable[[], object]) -> bool:
    """Run `job`, injecting a failure just before rename number `fail_at_step`.

    Return True if the job hit the failure, or False if it finished with fewer renames.
    Renames are the commit points: nothing in a lake becomes visible any other way.
    """
    rename_counter = count(1)
    original_move_to = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        if next(rename_counter) >= fail_at_step:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail):
        try:
            job()
        except Exception as error:
            if INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            return True
    return False


def assert_recovers_from_any_crash(
    new_lake: Callable[[], Lake],
    job: Callable[[Lake], object],
    read_state: Callable[[Lake], object],
) -> None:
    """Assert that any crash leaves a readable lake with no orphans, and that a rerun recovers."""
    baseline_lake = new_lake()
    job(baseline_lake)
    expected = read_state(baseline_lake)
    for step in count(1):
        lake = new_lake()
        if not run_with_injected_failure(step, lambda lake=lake: job(lake)):
            break
        read_state(lake)
        assert find_orphaned_paths(lake) == [], f"after a stop at step {step}"
        job(Lake(lake.spark, str(lake.root)))
        assert read_state(lake) == expected, f"after a stop at step {step}"
    assert step > 1


def find_orphaned_paths(lake: Lake) -> list[str]:
    """Return leftover staging files and data folders that no table version references."""
    root = Path(str(lake.root))
    referenced_folders = {
        json.loads(path.read_bytes())["folder"]
        for path in root.rglob("versions/*.json")
    }
    staged_names = [path.name for path in root.rglob("_*") if path.name != "_SUCCESS"]
    return staged_names + [
        str(path)
        for path in root.rglob("data/*")
        if path.name not in referenced_folders
    ]


def read_all_text(lake: Lake) -> str:
    """Return the decoded contents of the lake's files as a single string."""

    def decode_file(path: Path) -> str:
        if path.suffix == ".parquet":
            return str(pq.ParquetFile(path).read().to_pylist())
        content = path.read_bytes()
        return (gzip.decompress(content) if path.suffix == ".gz" else content).decode()

    files = (path for path in Path(str(lake.root)).rglob("[!.]*") if path.is_file())
    return "\n".join(map(decode_file, files))
