"""Data quality checks run on every product build, and diagnostics for an invalid history table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from lakeproducts.catalog import (
    AIR_RELEASES,
    REPORTING_COVERAGE,
    TOPIC_TRENDS,
    WORKS,
    Product,
)
from lakeproducts.functions.flags import any_of
from lakeproducts.operators import history
from lakeproducts.operators.checks import (
    Audit,
    CheckId,
    RowCheck,
    audit_rows,
    audit_table,
    expect_empty,
    not_null,
    build_row_rules,
    unique,
)
from lakeproducts.operators.repeats import flag_possible_duplicates
from lakeproducts.plans import emissions, research
from lakeproducts.plans.models import StoredTables
from lakeproducts.schemas import RELEASE_KEY

CURRENT_RELEASES = "current_air_releases"
CURRENT_RELEASES_CHECKS = (unique(*RELEASE_KEY), not_null("country_code"))
EXITS_CHECKS = (unique("country_code"), not_null("country_code"))
COUNTRIES_CHECKS = (unique("country_name"), not_null("country_name"), *EXITS_CHECKS)


def build_source_audits(tables: StoredTables) -> list[Audit]:
    """Build audits for the checks declared on the source tables and the two country lists."""
    current_df = tables.current_air_releases
    return [
        *build_product_audits({WORKS: tables.works, AIR_RELEASES: tables.history}),
        audit_table(CURRENT_RELEASES, current_df, RELEASE_KEY, CURRENT_RELEASES_CHECKS),
        *_build_country_list_audits(tables),
    ]


def build_product_audits(products: Mapping[Product, DataFrame]) -> list[Audit]:
    """Build one audit per product from the checks declared in the catalog."""
    return [
        audit_table(product.name, df, product.key, product.checks)
        for product, df in products.items()
    ]


def build_all_audits(
    tables: StoredTables, products: Mapping[Product, DataFrame]
) -> list[Audit]:
    """Build audits for declared checks, cross-row and cross-table rules, and source data warnings.

    Covers everything in `build_source_audits`, but scans each source table only once for all
    row-level rules and once for duplicate keys.
    """
    is_future_year = research.is_future_year(tables.as_of)
    year_check = RowCheck(
        "beyond_current_year", "publication_year", lambda _year: is_future_year
    )
    works_audit = audit_table(
        WORKS.name, tables.works, WORKS.key, (*WORKS.checks, year_check)
    )
    gap_check = CheckId(REPORTING_COVERAGE.name, "status", "reporting_gap")
    gap_audit = expect_empty(
        gap_check, emissions.find_reporting_gaps(products[REPORTING_COVERAGE])
    )
    return [
        works_audit.warning_of(year_check.name),
        *_build_history_audits(tables),
        *_build_country_list_audits(tables),
        *build_product_audits(products),
        expect_empty(
            CheckId(TOPIC_TRENDS.name, "works", "counts_every_work_once"),
            research.find_topic_count_mismatches(
                tables.countable_works, products[TOPIC_TRENDS]
            ),
        ),
        gap_audit.warning_of(gap_check.check_name),
    ]


def find_overlapping_values(air_releases: DataFrame) -> DataFrame:
    """Return the keys and versions with multiple values in the history, with their min and max."""
    candidates_df = flag_possible_duplicates(air_releases, RELEASE_KEY).filter(
        "may_repeat"
    )
    overlaps_df = history.find_version_overlaps(
        candidates_df, RELEASE_KEY, "releases_kg"
    )
    return overlaps_df.withColumnsRenamed({"lowest": "min_kg", "highest": "max_kg"})


def _build_country_list_audits(tables: StoredTables) -> list[Audit]:
    countries, exits = tables.countries, tables.exits
    return [
        audit_table(
            "reporting_countries", countries, countries.columns, COUNTRIES_CHECKS
        ),
        audit_table("reporting_exits", exits, exits.columns, EXITS_CHECKS),
    ]


def _build_history_audits(tables: StoredTables) -> list[Audit]:
    """Build the history table's declared, current-row and integrity checks, using two passes."""
    integrity_check = CheckId(AIR_RELEASES.name, "key", "sound_history")
    current_rules = build_row_rules(CURRENT_RELEASES, CURRENT_RELEASES_CHECKS)
    row_rules = {
        **build_row_rules(AIR_RELEASES.name, AIR_RELEASES.checks),
        **{
            check: isnull(history.VALID_TO) & rule
            for check, rule in current_rules.items()
        },
        integrity_check: history.has_invalid_version_range(),
    }
    key_rules = {
        CheckId(CURRENT_RELEASES, "key", "unique"): ~any_of(map(isnull, RELEASE_KEY)),
        integrity_check: lit(True),
    }
    enriched_df = tables.history.join(tables.countries, "country_name", "left")
    duplicate_keys_df = history.find_duplicate_current_keys(tables.history, RELEASE_KEY)
    return [
        audit_rows(
            enriched_df,
            row_rules,
            [*AIR_RELEASES.key, history.VALID_TO, "country_name"],
        ),
        audit_rows(duplicate_keys_df, key_rules, duplicate_keys_df.columns),
    ]
