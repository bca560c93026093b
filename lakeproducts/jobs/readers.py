"""Consumer access to the data products: SQL views, catalog metadata and freshness."""

import re
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeproducts import catalog
from lakeproducts.catalog import Product
from lakeproducts.plans.operations import product_freshness
from lakeproducts.schemas import (
    BIGINT,
    BOOLEAN,
    DATA_PRODUCTS,
    STRING,
    STRINGS,
    TABLE_COMMITS,
    struct,
)
from lakeproducts.session import run_concurrently, create_literal_df
from lakeproducts.storage.lake import Lake
from lakeproducts.storage.ledger import AppendOnlyLog
from lakeproducts.storage.table import VersionedTable

VIEW_PROBES_SCHEMA = struct(
    table_name=STRING,
    available=BOOLEAN,
    row_count=BIGINT,
    column_names=STRINGS,
    upstream_products=STRINGS,
)


def get_product_table(lake: Lake, product: Product) -> VersionedTable:
    """Return the versioned table that backs `product`."""
    source_tables = {catalog.WORKS: lake.works, catalog.AIR_RELEASES: lake.history}
    return source_tables.get(product) or lake.product(
        product.name, product.contract.schema
    )


def create_views(lake: Lake) -> None:
    """Create temp views of each product's current version and the last build's `violations`."""
    for product in catalog.PRODUCTS:
        get_product_table(lake, product).read().createOrReplaceTempView(product.name)
    lake.violations.read().createOrReplaceTempView("violations")


def register_product_views(lake: Lake, prefix: str = "") -> None:
    """Offer each product as a lasting view, such as `research.works`, once it has been written.

    The lake remembers the names, and every later load or publish repoints them. They last as long
    as the catalog of the writing sessions does. A `prefix` keeps several lakes apart in one.
    """
    if not re.fullmatch(r"(?a:[^\W\d]\w*)?", prefix):
        raise ValueError(f"{prefix!r} cannot start the name of a schema")
    for product in catalog.PRODUCTS:
        get_product_table(lake, product).expose(prefix + product.sql_name)


def probe_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query each product view from a new session and report availability, row count and columns."""
    reader_session = spark.newSession()

    def probe_view(product: Product) -> tuple:
        view = prefix + product.sql_name
        upstream_names = sorted(upstream.sql_name for upstream in product.built_from)
        if not reader_session.catalog.tableExists(view):
            return product.sql_name, False, None, None, upstream_names
        df = reader_session.sql(f"SELECT * FROM {view}")
        return product.sql_name, True, df.count(), sorted(df.columns), upstream_names

    probes = [partial(probe_view, product) for product in catalog.PRODUCTS]
    return create_literal_df(spark, run_concurrently(spark, probes), VIEW_PROBES_SCHEMA)


def describe_products(lake: Lake) -> list[dict[str, Any]]:
    """Return each product's metadata, including its owner, schema, lineage and current location."""
    entries = []
    for product in catalog.PRODUCTS:
        table = get_product_table(lake, product)
        version = table.current()
        folder = table.location(version)
        entry = {
            "name": product.name,
            "table_name": product.sql_name,
            "view": table.view(),
            "location": folder.uri() if folder else None,
            "kind": product.kind,
            "domain": product.domain,
            "owner": product.owner,
            "description": product.description,
            "upstream_products": sorted(
                upstream.sql_name for upstream in product.built_from
            ),
            "last_write": version.changed_at,
            "freshness_sla_hours": product.freshness_sla_hours,
            "columns": {
                field.name: field.dataType.simpleString() for field in table.schema
            },
            "required": product.contract.required,
            "number_of_checks": len(product.checks),
            "checks": [f"{check.column} {check.name}" for check in product.checks],
        }
        entries.append(entry)
    return entries


def write_catalog(lake: Lake) -> str:
    """Write `describe_products` as the lake's next numbered JSON catalog and return its path."""
    catalog_log = AppendOnlyLog(lake.root / "catalog", prefix="catalog-")
    return str(catalog_log.append({"tables": describe_products(lake)}))


def freshness(lake: Lake, now: datetime) -> DataFrame:
    """Compare the last write time of each product in the lake with its freshness SLA."""
    products, commits = [], []
    for product in catalog.PRODUCTS:
        products.append(
            (product.name, product.kind, product.domain, product.freshness_sla_hours)
        )
        version = get_product_table(lake, product).current()
        if version.number:
            changed_at = datetime.fromisoformat(version.changed_at)
            commits.append((version.number, product.name, changed_at))
    return product_freshness(
        create_literal_df(lake.spark, products, DATA_PRODUCTS),
        create_literal_df(lake.spark, commits, TABLE_COMMITS),
        now,
    )
