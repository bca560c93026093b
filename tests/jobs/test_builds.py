"""Tests for product publishing and validation, the report build, and the full refresh."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from lakeproducts import catalog, schemas
from lakeproducts.dates import utc_now
from lakeproducts.jobs.audit import run_audits
from lakeproducts.jobs.feed_load import load_feed
from lakeproducts.jobs.products_build import build_products
from lakeproducts.jobs.publish import publish
from lakeproducts.jobs.readers import (
    register_product_views,
    freshness,
    get_product_table,
)
from lakeproducts.jobs.refresh import refresh
from lakeproducts.jobs.release_load import load_release
from lakeproducts.jobs.report_build import SECTION_SORT_KEYS, build_report
from lakeproducts.jobs.snapshot_load import SnapshotRelease
from lakeproducts.operators.contracts import ValidationResult
from lakeproducts.operators.history import violations
from lakeproducts.plans import quality
from lakeproducts.queries.context import QueryContext
from lakeproducts.storage.lake import Lake
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.rows import value, work
from tests.stopping import find_orphaned_paths

TODAY = date(2026, 10, 6)
WORKS = [
    work("W1", publication_year=2015),
    work("W2", country_codes=["XE", "XA"]),
    work("W3", country_codes=["XE"]),
]
HISTORY = [value("F1", 4000.0, reporting_year=2019), value("F1", 3000.0)]


def published(lake):
    return {
        product
        for product in catalog.MODELS
        if get_product_table(lake, product).current().number
    }


@pytest.mark.parametrize(
    ("columns", "verdict"),
    [
        (
            ["reporting_year", "facilities"],
            ValidationResult(missing_columns=("status",)),
        ),
        (
            ["reporting_year", "facilities", "status", "1 AS note"],
            ValidationResult(extra_columns=("note",)),
        ),
        (
            ["reporting_year", "facilities", "1 AS status"],
            ValidationResult(wrong_types=("status",)),
        ),
        (
            ["bigint(NULL) AS reporting_year", "facilities", "status"],
            ValidationResult(null_rows=1),
        ),
    ],
)
def test_contract_violation_leaves_table_unchanged(new_lake, frame, columns, verdict):
    lake = new_lake()
    product = catalog.REPORTING_COVERAGE
    valid_df = frame(
        product.contract.schema, {"country_code": "XA", "reporting_year": 2020}
    )
    assert publish(lake, product, valid_df.select(valid_df.columns[::-1])).published

    result = publish(
        lake, product, valid_df.selectExpr("'XB' AS country_code", *columns)
    )
    assert (result.published, result.verdict) == (False, verdict)
    assert collect_sorted_tuples(
        get_product_table(lake, product).read()
    ) == collect_sorted_tuples(valid_df)


def test_warnings_do_not_fail_build(new_lake, country_lists):
    gap_row = value("F2", country_name="Cimmeria", reporting_year=2019)
    lake = new_lake([*WORKS, work("W4", publication_year=2031)], [*HISTORY, gap_row])
    build = build_products(lake, country_lists, TODAY)
    assert build.succeeded
    assert published(lake) == set(catalog.MODELS)
    check_names = collect_sorted_tuples(lake.violations.read(), "check_name")
    assert check_names == [("beyond_current_year",), ("reporting_gap",)]


def test_failed_check_fails_build_but_still_publishes(new_lake, country_lists):
    lake = new_lake([*WORKS, work("undated", version=None)], HISTORY)
    build = build_products(lake, country_lists, TODAY)
    assert not build.succeeded
    assert build.audit.failed_checks == [("works", "updated_date", "not_null")]
    assert json.loads(lake.violations.read().first().record)["id"] == "undated"
    assert published(lake) == set(catalog.MODELS)


def test_rejected_product_blocks_shared_product_and_both_keep_existing_rows(
    new_lake, country_lists, frame
):
    lake = new_lake(WORKS, HISTORY)
    build_products(lake, country_lists, TODAY)
    shared_table = get_product_table(lake, catalog.RESEARCH_VS_EMISSIONS)
    before = collect_sorted_tuples(shared_table.read())

    lake.history.replace(
        frame(schemas.AIR_RELEASES, value("F9", country_name="Atlantis"))
    )
    build = build_products(lake, country_lists, TODAY)
    rejected = collect_sorted_tuples(
        build.summary().filter("NOT published"), "product", "row_count"
    )
    assert rejected == [
        ("chemical_sector_by_country_year", 1),
        ("research_vs_emissions", 1),
    ]
    assert collect_sorted_tuples(shared_table.read()) == before
    assert find_orphaned_paths(lake) == []


def test_freshness_is_based_on_lake_commit_times(new_lake, country_lists):
    def get_statuses(after_hours):
        freshness_df = freshness(lake, utc_now() + timedelta(hours=after_hours))
        status_by_name = dict(
            collect_sorted_tuples(freshness_df, "product_name", "status")
        )
        return [
            status_by_name[name]
            for name in ("works", "topic_trends", "reporting_coverage")
        ]

    lake = new_lake(WORKS, HISTORY)
    assert get_statuses(0) == ["no target", "no write", "no write"]
    build_products(lake, country_lists, TODAY)
    assert get_statuses(47) == ["no target", "ok", "ok"]
    assert get_statuses(49) == ["no target", "late", "ok"]


def test_report_contains_all_sections_in_order(new_lake, country_lists, tmp_path):
    lake = new_lake(WORKS, HISTORY)
    build_products(lake, country_lists, TODAY)
    first_path, second_path = (
        Path(build_report(lake, country_lists, TODAY, str(tmp_path / "site")))
        for _ in range(2)
    )
    report = json.loads(first_path.read_text(encoding="utf-8"))
    sections = report["sections"]
    assert list(sections) == list(SECTION_SORT_KEYS)
    series = [(row["country_name"], row["year"]) for row in sections["top_countries"]]
    assert series == [("Élysia", 2025), ("Arcadia", 2015), ("Arcadia", 2025)]
    figures = {row["finding"]: row["figure"] for row in sections["headline_findings"]}
    assert figures == {
        "emissions": sections["like_for_like_co2"][0]["change"],
        "volume": 1.0,
    }
    assert [entry["name"] for entry in report["catalog"] if entry["last_write"]] == [
        product.name for product in catalog.PRODUCTS
    ]
    assert first_path < second_path
    assert first_path.read_bytes() == second_path.read_bytes()


def test_report_for_empty_lake_has_empty_sections(new_lake, country_lists, tmp_path):
    path = build_report(new_lake(), country_lists, TODAY, str(tmp_path / "site"))
    sections = json.loads(Path(path).read_text(encoding="utf-8"))["sections"]
    row_counts = {name: len(section_rows) for name, section_rows in sections.items()}
    assert row_counts == dict.fromkeys(SECTION_SORT_KEYS, 0) | {"report_overview": 1}


def test_report_lists_missing_and_stale_products(
    new_lake, country_lists, frame, tmp_path
):
    def get_missing_and_stale():
        path = build_report(lake, country_lists, TODAY, str(tmp_path / "site"))
        report = json.loads(Path(path).read_bytes())
        return report["missing_products"], report["stale_products"]

    rejected = ["chemical_sector_by_country_year", "research_vs_emissions"]
    unknown_country_row = value("F9", country_name="Atlantis")
    lake = new_lake(WORKS, [unknown_country_row])
    build_products(lake, country_lists, TODAY)
    assert get_missing_and_stale() == (rejected, {})

    lake.history.replace(frame(schemas.AIR_RELEASES, *HISTORY).repartition(2))
    build_products(lake, country_lists, TODAY)
    lake.history.compact()
    assert get_missing_and_stale() == ([], {})

    lake.history.replace(frame(schemas.AIR_RELEASES, unknown_country_row))
    stale = [*rejected, "air_release_revisions", "reporting_coverage"]
    assert get_missing_and_stale()[1] == dict.fromkeys(
        stale, "built before the last load of air_releases"
    )
    build_products(lake, country_lists, TODAY)
    assert get_missing_and_stale()[1] == dict.fromkeys(
        rejected, "left from an earlier build"
    )


def test_sql_views_reflect_writes_from_every_job(
    spark, new_lake, country_lists, parquet
):
    def count_rows(view):
        return reader_session.sql(f"SELECT count(*) FROM exposed_{view}").first()[0]

    lake = new_lake(WORKS, HISTORY)
    reader_session = spark.newSession()
    register_product_views(lake, "exposed_")
    assert count_rows("research.works") == 3
    assert not reader_session.catalog.tableExists(
        "exposed_products.research_vs_emissions"
    )

    reopened_lake = Lake(spark, str(lake.root))
    load_feed(
        reopened_lake,
        parquet(rows.RAW_FEED_SCHEMA, rows.feed_record("W9")),
        TODAY.isoformat(),
    )
    load_release(
        reopened_lake,
        parquet(rows.RAW_REGISTER_SCHEMA, rows.raw_register_row(17, "F1", "8000")),
    )
    build_products(reopened_lake, country_lists, TODAY)
    views = (
        "research.works",
        "sustainability.air_releases",
        "products.research_vs_emissions",
    )
    assert list(map(count_rows, views)) == [4, 3, 1]
    assert (
        reader_session.table("exposed_sustainability.air_releases").schema
        == schemas.AIR_RELEASES
    )

    [catalog_path] = Path(str(lake.root), "catalog").glob("*.json")
    shared_entry = json.loads(catalog_path.read_bytes())["tables"][-1]
    assert (shared_entry["view"], shared_entry["owner"]) == (
        f"exposed_{views[-1]}",
        "platform team",
    )
    assert spark.read.parquet(shared_entry["location"]).columns == list(
        shared_entry["columns"]
    )


def test_build_audit_matches_standalone_source_audits(spark, new_lake, odd_data):
    context = QueryContext(spark, odd_data)
    build = build_products(
        context.sandbox(works=True, history=True), context.country_lists, TODAY
    )
    source_failures = run_audits(
        new_lake(), quality.build_source_audits(context.tables)
    ).failures
    assert {
        check: build.audit.failures[check] for check in source_failures
    } == source_failures
    violation_count = violations(context.history, schemas.RELEASE_KEY).count()
    assert (
        build.audit.failures["air_releases", "key", "sound_history"]
        == violation_count
        > 0
    )


def test_invalid_release_does_not_block_works_load_or_build(
    new_lake, country_lists, parquet
):
    def run_refresh(*register_rows):
        register_path = parquet(rows.RAW_REGISTER_SCHEMA, *register_rows)
        result = refresh(lake, snapshot, feed_path, register_path, country_lists, TODAY)
        shared_df = (
            get_product_table(lake, catalog.RESEARCH_VS_EMISSIONS)
            .read()
            .filter("year = 2025")
        )
        return result.succeeded, collect_sorted_tuples(
            shared_df, "polymer_works", "chemical_co2_tonnes"
        )

    lake = new_lake(WORKS, HISTORY)
    works_path = parquet(rows.RAW_SNAPSHOT_SCHEMA, rows.snapshot_row("W8"))
    snapshot = SnapshotRelease(works_path, parquet(schemas.DELETED_WORKS), "2026-09-23")
    feed_path = parquet(rows.RAW_FEED_SCHEMA, rows.feed_record("W9"))

    assert run_refresh(rows.raw_register_row(17, "F1", "?")) == (False, [(3, 3.0)])
    works_version = lake.works.current()
    assert run_refresh(rows.raw_register_row(17, "F1", "8000")) == (True, [(3, 8.0)])
    assert lake.works.current() == works_version
