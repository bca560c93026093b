"""Write small, reproducible samples for tests and local builds. Output paths must not exist yet."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from lakeproducts.errors import BadKeyError
from lakeproducts.functions.times import timestamp_literal
from lakeproducts.jobs.release_landing import ValidatedRelease
from lakeproducts.operators.history import to_current_rows
from lakeproducts.operators.sampling import sample_by_key_hash
from lakeproducts.plans.emissions import CHEMICAL_SECTOR
from lakeproducts.schemas import RELEASE_KEY
from lakeproducts.storage.formats import PARQUET
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)

SAMPLE_SIZE = 3000
SAMPLE_SEED = 42


def sample_works(
    works: DataFrame, path: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Write a uniform sample of `works` as Parquet sorted by id, and return the written data."""
    sample = materialize(
        sample_by_key_hash(works, "id", size, seed), ids=F.size(collect_set("id"))
    )
    if sample.measures["ids"] != sample.row_count:
        raise BadKeyError(
            f"{sample.row_count} sampled works have {sample.measures['ids']} ids"
        )
    return _write_sorted(sample.rows, ["id"], path)


def sample_sector(
    release: ValidatedRelease,
    path: str,
    loaded_at: datetime,
    sector: str = CHEMICAL_SECTOR,
) -> DataFrame:
    """Write one sector of a release as the history rows that an initial load would produce."""
    sector_df = release.rows.filter(col("sector_code") == sector)
    history_df = to_current_rows(
        sector_df, release.version, loaded_at=timestamp_literal(loaded_at)
    )
    sample_df = _write_sorted(history_df, RELEASE_KEY, path)
    log.info("kept %d of %d landed rows", sample_df.count(), release.row_count)
    return sample_df


def _write_sorted(df: DataFrame, sort_columns: list[str], path: str) -> DataFrame:
    PARQUET.save(df.orderBy(sort_columns), path)
    return PARQUET.read(df.sparkSession, [path], df.schema)
