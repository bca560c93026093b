"""Test reading text-format sources and datasets."""

import gzip
import json
from datetime import date

import pytest

from lakeproducts import schemas
from lakeproducts.queries import products
from lakeproducts.sources import files
from lakeproducts.sources.dataset import Dataset
from lakeproducts.sources.files import read_lookup, read_source
from tests import rows
from tests.comparing import get_physical_plan, collect_sorted_tuples


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_gzipped_csv_is_read_with_declared_schema(spark, tmp_path, line_end):
    lines = [
        "country_code,last_reporting_year,reason",
        'NA,2019,"Left, for good"',
        "XB,,",
        "",
    ]
    path = tmp_path / "exits.csv.gz"
    path.write_bytes(gzip.compress(line_end.join(lines).encode()))
    exits_df = read_source(spark, str(path), schemas.REPORTING_EXITS)
    assert collect_sorted_tuples(exits_df) == [
        ("NA", 2019, "Left, for good"),
        ("XB", None, None),
    ]


# These files are deliberately corrupt.
@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("jobs.csv", "limit_hours,job_name\n26,26\n", "header"),
        ("jobs.csv", "job_name,limit_hours\nfeed,daily\n", "MALFORMED"),
        ("jobs.jsonl", '{"job_name": "feed", "limit_hours": 2', "MALFORMED"),
    ],
)
def test_read_fails_on_schema_violation(spark, tmp_path, name, content, complaint):
    (tmp_path / name).write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_source(spark, str(tmp_path / name), schemas.WATCHED_JOBS).collect()


def test_lookup_is_broadcast_only_within_size_limit(
    spark, parquet, settings, monkeypatch
):
    def is_broadcast():
        countries_df = read_lookup(spark, path, schemas.REPORTING_COUNTRIES)
        codes_df = spark.range(9).selectExpr("string(id) AS country_code")
        return "BroadcastHashJoin" in get_physical_plan(
            codes_df.join(countries_df, "country_code")
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    path = parquet(schemas.REPORTING_COUNTRIES, *rows.COUNTRIES)
    assert is_broadcast()
    monkeypatch.setattr(files, "MAX_LOOKUP_BYTES", 100)
    assert not is_broadcast()


def test_dataset_reads_as_of_date_from_state_file(spark, tmp_path):
    rows.write(
        tmp_path / "works.parquet",
        schemas.WORKS,
        [rows.work("W1", publication_year=2030)],
    )
    assert products.work_countries(spark, str(tmp_path)).isEmpty()

    (tmp_path / "state.json").write_text(
        json.dumps({"taken_at": "2029-12-31T23:00-02:00"})
    )
    assert Dataset(spark, str(tmp_path)).state.today == date(2030, 1, 1)
    assert products.work_countries(spark, str(tmp_path)).count() == 1
