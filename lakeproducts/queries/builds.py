"""Queries that run the full product build and end-to-end refresh jobs."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.catalog import RESEARCH_VS_EMISSIONS
from lakeproducts.jobs.products_build import build_products
from lakeproducts.jobs.readers import register_product_views, probe_views
from lakeproducts.jobs.refresh import RefreshResult, refresh
from lakeproducts.queries.context import QueryContext
from lakeproducts.storage.lake import Lake


def products_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, publish and check all products, and summarise the outcome for each."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True, history=True)
    return build_products(lake, data.country_lists, data.state.today).summary()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three loads and the product build, and return the cross-domain product."""
    data = QueryContext(spark, data_dir)
    result = _run_refresh(data, data.sandbox(works=True, history=True))
    return result.build.publications[RESEARCH_VS_EMISSIONS].rows


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the eight tables' views from a new SQL session after a build and a full refresh."""
    data = QueryContext(spark, data_dir)
    lake = data.sandbox(works=True, history=True)
    prefix = f"sandbox_{uuid4().hex}_"
    try:
        register_product_views(lake, prefix)
        build_products(lake, data.country_lists, data.state.today)
        first_build_df = probe_views(spark, prefix).selectExpr("1 AS build", "*")
        _run_refresh(data, lake)
        return first_build_df.union(probe_views(spark, prefix).selectExpr("2", "*"))
    finally:
        for schema in spark.catalog.listDatabases(f"{prefix}*"):
            spark.sql(f"DROP SCHEMA {schema.name} CASCADE")


def _run_refresh(data: QueryContext, lake: Lake) -> RefreshResult:
    sources = (
        data.snapshot_release,
        data.path("feed_records"),
        data.path("release_rows"),
    )
    return refresh(lake, *sources, data.country_lists, data.state.today)
