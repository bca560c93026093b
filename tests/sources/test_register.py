"""Test CSV parsing and release discovery for the register."""

import csv

import pytest

from lakeproducts.errors import SourceFormatError
from lakeproducts.plans.releases import (
    Release,
    get_latest_release,
    list_tabular_releases,
)
from lakeproducts.schemas import RELEASE
from lakeproducts.sources.register import RegisterFolders, open_register
from tests import rows
from tests.comparing import collect_sorted_tuples
from tests.datasets import EDGE_CASE_TEXTS

HEADER = [name for name in rows.RAW_REGISTER_SCHEMA.names if name != "release_folder"]


@pytest.fixture
def publish(tmp_path):
    """Provide a function that writes records in the register's CSV format and returns the path."""

    def write_release(version, records, header=HEADER, format_name=str, **dialect):
        path = tmp_path / rows.folder_of(version) / "air.csv"
        path.parent.mkdir()
        with path.open("w", encoding="utf-8-sig", newline="") as csv_file:
            writer = csv.writer(csv_file, **dialect)
            writer.writerow(map(format_name, header))
            writer.writerows(
                [record.get(name) for name in header] for record in records
            )
        return path

    return write_release


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_values_round_trip_unchanged(spark, tmp_path, publish, quoting):
    texts = [*EDGE_CASE_TEXTS, " padded\xa0\t"]
    records = [
        rows.raw_register_row(17, text, "", facility_name=text, city=text)
        for text in texts
    ]
    publish(17, records, quoting=quoting)
    register_df = open_register(spark, str(tmp_path)).rows()
    assert register_df.columns == ["release_folder", "target_release", *RELEASE.names]
    actual = collect_sorted_tuples(
        register_df, "release_folder", "target_release", "facility_id", "releases_kg"
    )
    assert actual == sorted((rows.folder_of(17), "AIR", text, None) for text in texts)


def test_columns_are_resolved_regardless_of_order_and_naming_style(
    spark, tmp_path, publish
):
    def to_pascal_case(name):
        return name.title().replace("_", "")

    publish(17, [rows.raw_register_row(17, "F1", "1")])
    publish(
        18,
        [rows.raw_register_row(18, "F2", "2")],
        header=HEADER[:0:-1],
        format_name=to_pascal_case,
    )
    register_df = open_register(spark, str(tmp_path)).rows()
    assert collect_sorted_tuples(
        register_df, "facility_id", "releases_kg", "target_release"
    ) == [
        ("F1", "1", "AIR"),
        ("F2", "2", "AIR"),
    ]


def test_read_fails_on_missing_column(spark, tmp_path, publish):
    publish(17, [], header=[name for name in HEADER if name != "releases"])
    with pytest.raises(SourceFormatError, match="no column releases"):
        open_register(spark, str(tmp_path)).rows()


@pytest.mark.parametrize("fields", [len(HEADER) - 1, len(HEADER) + 1])
def test_read_fails_on_wrong_field_count(spark, tmp_path, publish, fields):
    # The extra record is deliberately corrupt.
    with publish(17, [rows.raw_register_row(17, "F1")]).open(
        "a", newline=""
    ) as csv_file:
        csv.writer(csv_file).writerow(["x"] * fields)
    with pytest.raises(Exception, match="MALFORMED"):
        open_register(spark, str(tmp_path)).rows().collect()


def test_unexpected_line_endings_raise_instead_of_returning_empty_release(
    spark, tmp_path, publish
):
    publish(17, [rows.raw_register_row(17, "F1")], lineterminator="\n")
    with pytest.raises(SourceFormatError, match="do not end in"):
        open_register(spark, str(tmp_path)).rows()
    assert RegisterFolders(spark, str(tmp_path), line_end="\n").rows().count() == 1


def test_releases_sort_by_version_with_smallest_folder_name_as_tiebreaker(
    spark, tmp_path
):
    release_folders = [
        rows.folder_of(99),
        rows.folder_of(100, 1),
        rows.folder_of(100, 2),
    ]
    ignored_folders = [
        "docs",
        rows.folder_of(9),
        rows.folder_of(200).upper(),
        f"{rows.folder_of(300)} old",
    ]
    for name in release_folders + ignored_folders:
        (tmp_path / name).mkdir()
    folders = open_register(spark, str(tmp_path)).folders()
    assert list_tabular_releases(folders) == [
        Release(99, release_folders[0]),
        Release(100, release_folders[1]),
    ]
    assert get_latest_release(folders).version == 100


def test_get_latest_release_raises_when_no_release_exists(spark, tmp_path):
    (tmp_path / "docs").mkdir()
    with pytest.raises(SourceFormatError, match="tabular release"):
        get_latest_release(open_register(spark, str(tmp_path)).folders())
