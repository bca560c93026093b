"""Data product catalog: metadata, schema contracts and data quality checks."""

from dataclasses import dataclass

from lakeproducts import schemas
from lakeproducts.operators.checks import (
    Check,
    accepted_values,
    not_null,
    unique,
    within_range,
)
from lakeproducts.operators.contracts import Contract
from lakeproducts.operators.history import REVISED, VALID_FROM, WITHDRAWN
from lakeproducts.plans.emissions import LEFT, MISSING, NOT_YET_REPORTING, REPORTED
from lakeproducts.plans.records import SOURCE_FEED, SOURCE_SNAPSHOT
from lakeproducts.schemas import BIGINT, DOUBLE, STRING, struct

SHARED = "shared"


@dataclass(frozen=True, eq=False)
class Product:
    """A published table owned by a `domain`. `key` lists the columns that identify a row."""

    name: str
    domain: str
    description: str
    key: tuple[str, ...]
    contract: Contract
    checks: tuple[Check, ...]
    built_from: tuple["Product", ...] = ()
    freshness_sla_hours: int | None = None

    @property
    def kind(self) -> str:
        """'source' for an ingested table, 'model' for one derived from other products."""
        return "model" if self.built_from else "source"

    @property
    def owner(self) -> str:
        """The owning team. Products shared across domains belong to the platform team."""
        return "platform team" if self.domain == SHARED else f"{self.domain} team"

    @property
    def sql_name(self) -> str:
        """The schema-qualified table name used in SQL."""
        return f"{'products' if self.domain == SHARED else self.domain}.{self.name}"

    @property
    def sources(self) -> set["Product"]:
        """The source tables in this product's lineage, or the product itself if it is a source."""
        return {
            source for upstream in self.built_from for source in upstream.sources
        } or {self}


WORKS = Product(
    name="works",
    domain="research",
    description="The newest version of every work in scope, without any personal data.",
    key=tuple(schemas.WORK_KEY),
    contract=Contract(schemas.WORKS, required=("id", "is_xpac", "source", "loaded_at")),
    checks=(
        unique("id"),
        not_null("id"),
        not_null("updated_date"),
        not_null("is_xpac"),
        accepted_values("source", SOURCE_SNAPSHOT, SOURCE_FEED),
    ),
)

AIR_RELEASES = Product(
    name="air_releases",
    domain="sustainability",
    description="Every value that the register has stated, with the versions that stated it.",
    key=(*schemas.RELEASE_KEY, VALID_FROM),
    contract=Contract(
        schemas.AIR_RELEASES, required=(*schemas.RELEASE_KEY, VALID_FROM)
    ),
    checks=tuple(not_null(name) for name in (*schemas.RELEASE_KEY, VALID_FROM)),
)

WORKS_BY_COUNTRY_YEAR = Product(
    name="works_by_country_year",
    domain="research",
    description="Works, open-access and goal-tagged shares and impact per country and year.",
    key=("country_code", "publication_year"),
    contract=Contract(
        struct(
            country_code=STRING,
            publication_year=BIGINT,
            works=BIGINT,
            open_access_works=BIGINT,
            open_access_share=DOUBLE,
            sdg_tagged_works=BIGINT,
            sdg_tagged_share=DOUBLE,
            citations=BIGINT,
            mean_fwci=DOUBLE,
        ),
        required=("country_code", "publication_year"),
    ),
    checks=(
        unique("country_code", "publication_year"),
        not_null("country_code"),
        not_null("publication_year"),
        within_range("works", 1, 10_000_000),
        within_range("open_access_share", 0, 1),
        within_range("sdg_tagged_share", 0, 1),
    ),
    built_from=(WORKS,),
    freshness_sla_hours=48,
)

TOPIC_TRENDS = Product(
    name="topic_trends",
    domain="research",
    description="How many works each topic has in a year, and how much of the year that is.",
    key=("topic_id", "publication_year"),
    contract=Contract(
        struct(
            topic_id=STRING,
            topic_name=STRING,
            publication_year=BIGINT,
            works=BIGINT,
            share_of_year=DOUBLE,
        ),
        required=("topic_id", "publication_year"),
    ),
    checks=(
        unique("topic_id", "publication_year"),
        not_null("topic_id"),
        within_range("share_of_year", 0, 1),
    ),
    built_from=(WORKS,),
    freshness_sla_hours=48,
)

CHEMICAL_SECTOR_BY_COUNTRY_YEAR = Product(
    name="chemical_sector_by_country_year",
    domain="sustainability",
    description="Chemical and polymer facilities and their tonnes to air, per country and year.",
    key=("country_code", "reporting_year"),
    contract=Contract(
        struct(
            country_code=STRING,
            reporting_year=BIGINT,
            chemical_facilities=BIGINT,
            polymer_facilities=BIGINT,
            chemical_co2_tonnes=DOUBLE,
            polymer_co2_tonnes=DOUBLE,
            polymer_nmvoc_tonnes=DOUBLE,
            confidential_values=BIGINT,
        ),
        required=("country_code", "reporting_year"),
    ),
    checks=(
        unique("country_code", "reporting_year"),
        not_null("country_code"),
        within_range("chemical_facilities", 1, 100_000),
        within_range("chemical_co2_tonnes", 0, 1_000_000_000),
    ),
    built_from=(AIR_RELEASES,),
    freshness_sla_hours=192,
)

AIR_RELEASE_REVISIONS = Product(
    name="air_release_revisions",
    domain="sustainability",
    description="Register values that did not survive a release, with what replaced them.",
    key=("facility_id", "reporting_year", "pollutant", "revised_in_version"),
    contract=Contract(
        struct(
            facility_id=STRING,
            reporting_year=BIGINT,
            pollutant=STRING,
            from_version=BIGINT,
            revised_in_version=BIGINT,
            previous_releases_kg=DOUBLE,
            revised_releases_kg=DOUBLE,
            change_type=STRING,
        ),
        required=("facility_id", "reporting_year"),
    ),
    checks=(accepted_values("change_type", REVISED, WITHDRAWN),),
    built_from=(AIR_RELEASES,),
)

REPORTING_COVERAGE = Product(
    name="reporting_coverage",
    domain="sustainability",
    description="For every country and year, whether it reported, and if not, why.",
    key=("country_code", "reporting_year"),
    contract=Contract(
        struct(
            country_code=STRING, reporting_year=BIGINT, facilities=BIGINT, status=STRING
        ),
        required=("country_code", "reporting_year"),
    ),
    checks=(
        unique("country_code", "reporting_year"),
        not_null("country_code"),
        accepted_values("status", REPORTED, MISSING, LEFT, NOT_YET_REPORTING),
    ),
    built_from=(AIR_RELEASES,),
    freshness_sla_hours=192,
)

RESEARCH_VS_EMISSIONS = Product(
    name="research_vs_emissions",
    domain=SHARED,
    description="A country's research output beside its chemical and polymer releases, per year.",
    key=("country_code", "year"),
    contract=Contract(
        struct(
            country_code=STRING,
            year=BIGINT,
            polymer_works=BIGINT,
            sdg_tagged_share=DOUBLE,
            open_access_share=DOUBLE,
            polymer_facilities=BIGINT,
            polymer_co2_tonnes=DOUBLE,
            chemical_facilities=BIGINT,
            chemical_co2_tonnes=DOUBLE,
        ),
        required=("country_code", "year"),
    ),
    checks=(unique("country_code", "year"),),
    built_from=(WORKS_BY_COUNTRY_YEAR, CHEMICAL_SECTOR_BY_COUNTRY_YEAR),
)

SOURCES = (WORKS, AIR_RELEASES)

MODELS = (
    WORKS_BY_COUNTRY_YEAR,
    TOPIC_TRENDS,
    CHEMICAL_SECTOR_BY_COUNTRY_YEAR,
    AIR_RELEASE_REVISIONS,
    REPORTING_COVERAGE,
    RESEARCH_VS_EMISSIONS,
)

PRODUCTS = SOURCES + MODELS
