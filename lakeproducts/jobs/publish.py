"""Publish data products using the write-audit-publish pattern."""

import logging
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lakeproducts.catalog import Product
from lakeproducts.jobs.readers import get_product_table
from lakeproducts.operators.contracts import ValidationResult
from lakeproducts.storage.formats import PARQUET
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The result of a publish attempt. `rows` holds the built data, even if it was rejected."""

    rows: DataFrame
    row_count: int
    verdict: ValidationResult
    published: bool


def publish(
    lake: Lake,
    product: Product,
    candidate_df: DataFrame,
    upstream_rejected: bool = False,
    **origin: Any
) -> PublishResult:
    """Replace the product's table if `candidate_df` meets the contract, unless `upstream_rejected`.

    Required columns are checked for nulls during the write, so the check covers exactly the rows
    written. `origin` is stored as lineage metadata. On rejection, the previous table version stays
    current and no staged files remain in the lake.
    """
    validation = product.contract.judge_columns(candidate_df.schema)
    null_count_expr = product.contract.null_rows(candidate_df.schema)
    if not validation.accepted:
        row_count, null_count = candidate_df.agg(count("*"), null_count_expr).first()
        return _reject_candidate(
            product, candidate_df, row_count, replace(validation, null_rows=null_count)
        )

    table = get_product_table(lake, product)
    previous_version = table.current()
    with table.next_folder(previous_version) as folder:
        write_result = table.fill(folder, candidate_df, null_rows=null_count_expr)
        written_df = PARQUET.read(lake.spark, [str(folder)], table.schema)
        validation = replace(validation, **write_result.measures)
        if upstream_rejected or not validation.accepted:
            return _reject_candidate(
                product,
                materialize(written_df).rows,
                write_result.row_count,
                validation,
            )
        table.commit(previous_version, folder.name, **origin)
    log.info("published %s with %d rows", product.name, write_result.row_count)
    return PublishResult(written_df, write_result.row_count, validation, published=True)


def _reject_candidate(
    product: Product, df: DataFrame, row_count: int, validation: ValidationResult
) -> PublishResult:
    reason = (
        "a product that it reads was refused" if validation.accepted else validation
    )
    log.warning("did not publish %s (%s)", product.name, reason)
    return PublishResult(df, row_count, validation, published=False)
