"""Run data quality checks and persist their violations for investigation."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lakeproducts.operators.checks import Audit, CheckId
from lakeproducts.schemas import BIGINT, STRING, struct
from lakeproducts.session import run_concurrently, create_literal_df
from lakeproducts.storage.lake import Lake

log = logging.getLogger(__name__)

CHECK_RESULTS_SCHEMA = struct(
    table_name=STRING, column_name=STRING, check_name=STRING, failures=BIGINT
)


@dataclass(frozen=True)
class AuditResult:
    """Violation counts per check (including zeros) and the persisted violation rows.

    `failed_checks` lists the error-severity checks with violations, which fail the run.
    """

    failures: Mapping[CheckId, int]
    failed_checks: Sequence[CheckId]
    violations: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per check with its `failures` count."""
        rows = [(*check, count) for check, count in self.failures.items()]
        return create_literal_df(
            self.violations.sparkSession, rows, CHECK_RESULTS_SCHEMA
        )


def run_audits(lake: Lake, audits: Sequence[Audit]) -> AuditResult:
    """Run the audits concurrently, overwrite the lake's violations table and log the results."""
    table = lake.violations
    previous_version = table.current()
    with table.next_folder(previous_version) as folder:
        write_tasks = [
            partial(
                table.fill, folder.new_part(), audit.violations, counts=audit.counts()
            )
            for audit in audits
        ]
        write_results = run_concurrently(lake.spark, write_tasks)
        version = table.commit(previous_version, folder.name)

    failures: Counter[CheckId] = Counter()
    for audit, result in zip(audits, write_results, strict=True):
        failures.update(dict(zip(audit.checks, result.measures["counts"], strict=True)))
    warning_checks = {check for audit in audits for check in audit.warnings}
    failed_checks = [check for check in +failures if check not in warning_checks]
    for check, count in (+failures).items():
        level = logging.ERROR if check in failed_checks else logging.WARNING
        log.log(level, "%s.%s: %s finds %d", *check, count)
    log.info("%d of %d checks failed", len(failed_checks), len(failures))
    return AuditResult(failures, failed_checks, table.read(version))
