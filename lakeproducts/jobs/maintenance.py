"""Table maintenance: compact small files for faster reads and expire old versions."""

import logging
from datetime import timedelta

from lakeproducts import catalog
from lakeproducts.jobs.readers import get_product_table
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.table import RETENTION, VersionedTable

log = logging.getLogger(__name__)


def maintain(table: VersionedTable, retention: timedelta = RETENTION) -> list[str]:
    """Compact `table` and expire its old versions without changing its data.

    Return the folders of the expired versions. Deleting them is left to the storage owner.
    """
    if table.compact():
        log.info(
            "compacted %s into %d files of %d bytes in all", table.root, *table.size()
        )
    reclaimable = table.expire(retention)
    for folder in reclaimable:
        log.info("no longer needed: %s", folder)
    return reclaimable


def maintain_lake(lake: Lake, retention: timedelta = RETENTION) -> list[str]:
    """Maintain the lake's tables and return expired version and superseded landing folders.

    Derived tables are expired but not compacted, since the next build or batch overwrites them.
    """
    reclaimable = []
    for table in (lake.works, lake.history):
        reclaimable += maintain(table, retention=retention)
    model_tables = [get_product_table(lake, model) for model in catalog.MODELS]
    for table in (*model_tables, lake.violations, *lake.stream_tables()):
        reclaimable += table.expire(retention)
    for landing_zone in (
        lake.feed_landing,
        lake.deletions_landing,
        lake.release_landing,
    ):
        reclaimable += landing_zone.superseded()
    return reclaimable
