"""Test the data products' business rules against small, hand-calculated examples."""

from datetime import date

import pytest

from lakeproducts import catalog
from lakeproducts.plans import emissions, research, shared
from lakeproducts.plans.emissions import NMVOC, POLYMER_ACTIVITY
from lakeproducts.plans.models import StoredTables
from lakeproducts.schemas import (
    AIR_RELEASES,
    REPORTING_COUNTRIES,
    REPORTING_EXITS,
    WORKS,
)
from tests.comparing import collect_sorted_tuples
from tests.rows import COUNTRIES, value, work

TODAY = date(2026, 10, 6)


@pytest.fixture
def tables(frame):
    def make_tables(works=(), history=()):
        exits_df = frame(
            REPORTING_EXITS, {"country_code": "XB", "last_reporting_year": 2021}
        )
        stored_dfs = frame(WORKS, *works), frame(AIR_RELEASES, *history)
        return StoredTables(
            *stored_dfs, frame(REPORTING_COUNTRIES, *COUNTRIES), exits_df, TODAY
        )

    return make_tables


def make_dated_work(work_id, publication_date, **columns):
    return work(
        work_id,
        publication_date=publication_date,
        publication_year=publication_date and publication_date.year,
        **columns
    )


def test_future_date_in_current_year_is_flagged_but_counted(tables):
    stored_tables = tables(
        [
            make_dated_work("today", TODAY),
            make_dated_work("december", date(2026, 12, 31)),
            make_dated_work("next year", date(2027, 1, 1)),
            make_dated_work("undated", None),
            make_dated_work("retracted", TODAY, is_retracted=True),
            make_dated_work("thin", TODAY, is_xpac=True),
        ]
    )
    staged_df = research.stage_works(stored_tables.works, TODAY)
    assert collect_sorted_tuples(
        staged_df, "work_id", "is_future_dated", "is_beyond_current_year"
    ) == [
        ("december", True, False),
        ("next year", True, True),
        ("retracted", False, False),
        ("thin", False, False),
        ("today", False, False),
        ("undated", False, False),
    ]
    assert collect_sorted_tuples(stored_tables.countable_works, "id") == [
        ("december",),
        ("today",),
    ]


def test_work_is_counted_once_per_country(tables):
    works = [
        work(
            "W1", country_codes=["XA", "XB", "XA", None], is_oa=True, cited_by_count=10
        ),
        work("W2", sdg_ids=["G1", "G2"], is_oa=True, fwci=2.0, cited_by_count=1),
        work("W3", sdg_ids=[], fwci=0.5),
        work("W4", country_codes=None, cited_by_count=99),
    ]
    assert collect_sorted_tuples(
        tables(works).build(catalog.WORKS_BY_COUNTRY_YEAR)
    ) == [
        ("XA", 2025, 3, 2, 0.6667, 1, 0.3333, 11, 1.25),
        ("XB", 2025, 1, 1, 1.0, 0, 0.0, 10, None),
    ]


def test_works_without_topic_are_excluded_from_yearly_total(tables):
    works = [
        work("W1"),
        work("W2", topic_name="Foams, renamed"),
        work("W3", topic_id="T2", topic_name=None),
        work("W4", topic_id=None),
    ]
    assert collect_sorted_tuples(tables(works).build(catalog.TOPIC_TRENDS)) == [
        ("T1", "Foams, renamed", 2025, 2, 0.6667),
        ("T2", None, 2025, 1, 0.3333),
    ]


def test_confidential_values_are_counted_and_not_treated_as_zero(tables):
    polymer_columns = {"annex_activity": POLYMER_ACTIVITY}
    history = [
        value("resins", 2500.0, **polymer_columns),
        value("resins", None, pollutant=NMVOC, **polymer_columns),
        value("acids", 500.0),
        value("acids", 9e9, start=15, end=16),
        value("smelter", 9e9, sector_code="2", **polymer_columns),
        value("secretive", None, country_name="Borealis"),
    ]
    assert collect_sorted_tuples(
        tables(history=history).build(catalog.CHEMICAL_SECTOR_BY_COUNTRY_YEAR)
    ) == [
        ("XA", 2025, 2, 1, 3.0, 2.5, None, 1),
        ("XB", 2025, 1, 0, None, None, None, 1),
    ]


def test_reporting_coverage_classifies_every_gap(tables):
    years_by_country = {
        "Arcadia": [2020, 2023],
        "Borealis": [2020, 2023],
        "Cimmeria": [2021, 2022],
        "?": [9],
    }
    history = [
        value("F1", country_name=name, reporting_year=year)
        for name, years in years_by_country.items()
        for year in years
    ]
    coverage_df = tables(history=history).build(catalog.REPORTING_COVERAGE)
    assert [status for *_, status in collect_sorted_tuples(coverage_df)] == [
        *("reported", "missing", "missing", "reported"),
        *("reported", "missing", "left", "reported"),
        *("not yet reporting", "reported", "reported", "missing"),
    ]
    assert emissions.find_reporting_gaps(coverage_df).count() == 4


def test_research_vs_emissions_left_joins_research_onto_emissions(tables):
    stored_tables = tables(
        [work("W1", country_codes=["XA", "XC"], is_oa=True)],
        [value("F1"), value("F2", country_name="Borealis")],
    )
    inputs = map(stored_tables.build, catalog.RESEARCH_VS_EMISSIONS.built_from)
    joined_df = shared.research_vs_emissions(*inputs)
    actual = collect_sorted_tuples(
        joined_df, "country_code", "polymer_works", "open_access_share"
    )
    assert actual == [("XA", 1, 1.0), ("XB", 0, None)]
