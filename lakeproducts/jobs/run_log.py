"""Record job runs in the lake's run log for job health monitoring."""

import json
from collections.abc import Callable
from datetime import datetime
from secrets import randbits

from lakeproducts.dates import utc_now
from lakeproducts.plans.operations import FAILED, SUCCEEDED
from lakeproducts.storage.lake import Lake

# Error code for a job that ran to completion but reported a problem.
PROBLEMS_FOUND = "ProblemsFound"


def run_with_logging(lake: Lake, job_name: str, job: Callable[[], bool]) -> bool:
    """Run `job`, which returns True on success, and record its outcome in the run log.

    Exceptions are logged by class name only, since messages may contain data values. A killed run
    logs nothing, so its job shows up as overdue.
    """
    start = utc_now()
    try:
        succeeded = job()
    except Exception as error:
        _log_run(lake, job_name, start, type(error).__name__)
        raise
    _log_run(lake, job_name, start, None if succeeded else PROBLEMS_FOUND)
    return succeeded


def _log_run(lake: Lake, job_name: str, start: datetime, error: str | None) -> None:
    run = {
        "run_id": randbits(63),
        "job_name": job_name,
        "status": FAILED if error else SUCCEEDED,
        "start_date": start.isoformat(),
        "stop_date": utc_now().isoformat(),
        "error": error,
    }
    lake.run_log.put_text(
        f"{start:%Y%m%dT%H%M%S}-{run['run_id']}.json", json.dumps(run) + "\n"
    )
