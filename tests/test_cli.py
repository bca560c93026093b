"""End-to-end tests that invoke the CLI as a scheduler would."""

import json
from pathlib import Path

import pytest

from lakeproducts.catalog import REPORTING_COVERAGE
from lakeproducts.cli import commands, main
from lakeproducts.jobs.readers import get_product_table
from lakeproducts.queries import products_sql, register_sql, streams_sql, works_sql
from lakeproducts.storage.lake import Lake
from tests import rows
from tests.comparing import assert_matches_sql, run_sql

TODAY = "2026-10-06"


def run_cli(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags])


@pytest.fixture
def table(small_data):
    return lambda name: f"{small_data}/{name}.parquet"


@pytest.fixture
def lake(spark, tmp_path, table):
    root = tmp_path / "lake"
    assert (
        run_cli("adopt-works", lake=root, files=table("works"), watermark="2026-06-24")
        == 0
    )
    assert (
        run_cli("adopt-history", lake=root, files=table("air_releases"), version=16)
        == 0
    )
    return Lake(spark, str(root))


@pytest.fixture
def snapshot(table, tmp_path):
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"date": "2026-09-23"}))
    paths = {"snapshot": table("snapshot_works"), "deletions": table("deleted_works")}
    return paths | {"release": manifest}


@pytest.fixture
def lists(table):
    return {
        "countries": table("reporting_countries"),
        "exits": table("reporting_exits"),
    }


def test_daily_jobs_and_monitoring_end_to_end(
    lake, table, snapshot, lists, tmp_path, capsys
):
    lake_args = {"lake": lake.root}
    assert run_cli("expose", **lake_args, prefix="scheduled_") == 0
    assert run_cli("plan-snapshot", **lake_args, **snapshot) == 0
    assert "2026-08-12" in capsys.readouterr().out
    assert run_cli("load-snapshot", **lake_args, **snapshot) == 0
    assert (
        run_cli("load-feed", **lake_args, feed=table("feed_records"), as_of=TODAY) == 0
    )
    run_cli("load-release", **lake_args, register=table("release_rows"))
    data_dir = Path(table("works")).parent
    works_df = lake.spark.table("scheduled_research.works").drop("loaded_at")
    assert_matches_sql(works_df, data_dir, works_sql.REFRESHED_WORKS)
    assert_matches_sql(
        lake.history.read().drop("loaded_at"), data_dir, register_sql.RELEASE_LOAD
    )

    # The dataset contains works without a version, which fails a data quality check.
    assert run_cli("build-products", **lake_args, **lists, as_of=TODAY) == 1
    assert (
        run_cli(
            "build-report", **lake_args, **lists, out=tmp_path / "site", as_of=TODAY
        )
        == 0
    )
    report_path = Path(capsys.readouterr().out.splitlines()[-1])
    assert json.loads(report_path.read_bytes())["sections"]["top_countries"]

    jobs_csv = tmp_path / "watched.csv"
    jobs_csv.write_text("job_name,limit_hours\nload-feed,26\nload-snapshot,192\n")
    assert run_cli("watch", **lake_args, watched=jobs_csv, out=tmp_path / "watch") == 0
    jobs_csv.write_text("job_name,limit_hours\nbuild-products,26\n")
    assert run_cli("watch", **lake_args, watched=jobs_csv, out=tmp_path / "watch") == 1
    assert run_cli("stream-problems", **lake_args, watched=jobs_csv) == 0
    assert "build-products|failed" in capsys.readouterr().out


def test_refresh_rebuild_maintain_and_query_new_lake(
    spark, table, snapshot, lists, tmp_path, capsys
):
    lake_args = {"lake": tmp_path / "new"}
    sources = {"feed": table("feed_records"), "register": table("release_rows")}
    run_cli("refresh", **lake_args, **snapshot, **sources, **lists, as_of=TODAY)
    assert (
        run_cli(
            "rebuild-works", **lake_args, **snapshot, feed=sources["feed"], as_of=TODAY
        )
        == 0
    )
    assert run_cli("maintain", **lake_args, retention_days=0) == 0
    assert "/research/works/data/" in capsys.readouterr().out

    statement = "SELECT * EXCEPT (loaded_at) FROM works"
    assert run_cli("sql", **lake_args, statement=statement, out=tmp_path / "out") == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, Path(table("works")).parent, works_sql.WORKS_REBUILD)
    assert run_cli("freshness", **lake_args) == 0
    assert "topic_trends" in capsys.readouterr().out


@pytest.mark.parametrize(
    "last_step", ["catch-up-feed", "stream-works", "stream-country-year"]
)
def test_batch_and_streaming_catch_up_produce_same_works(
    lake, table, small_data, last_step
):
    feed_args = {"feed": table("feed_records")}
    assert run_cli("land-feed", lake=lake.root, **feed_args) == 0
    assert (
        run_cli(
            last_step,
            lake=lake.root,
            **(feed_args if last_step == "catch-up-feed" else {}),
        )
        == 0
    )
    works_df = lake.works.read().drop("loaded_at")
    assert_matches_sql(works_df, small_data, streams_sql.FEED_STREAM_UPSERT)


@pytest.mark.parametrize(
    "command", ["load-release", "replay-releases", "stream-history"]
)
def test_rejected_release_fails_job_and_show_faults_reports_it(
    lake, parquet, command, capsys
):
    register_path = parquet(
        rows.RAW_REGISTER_SCHEMA, rows.raw_register_row(17, "F1", "about 5")
    )
    assert run_cli(command, lake=lake.root, register=register_path) == 1
    assert run_cli("show-faults", register=register_path) == 0
    assert "about 5" in capsys.readouterr().out


def test_deletions_and_releases_are_applied_between_loads(lake, table, small_data):
    initial_count = lake.works.read().count()
    assert (
        run_cli("apply-deletions", lake=lake.root, deletions=table("deleted_works"))
        == 0
    )
    assert initial_count - lake.works.read().count() == len(
        run_sql(small_data, works_sql.APPLY_DELETIONS)
    )

    # One of the dataset's releases fails validation.
    assert (
        run_cli("stream-history", lake=lake.root, register=table("release_rows")) == 1
    )
    assert run_cli("maintain", lake=lake.root) == 0
    history_df = lake.history.read().drop("loaded_at")
    assert len(history_df.inputFiles()) == 1
    assert_matches_sql(history_df, small_data, streams_sql.RELEASE_STREAM_HISTORY)


def test_feed_page_load_is_reflected_in_catalog(spark, tmp_path, capsys):
    page_path = tmp_path / "page.json"
    page_path.write_text(json.dumps({"results": [{"id": "W1"}]}))
    assert (
        run_cli("load-feed-pages", lake=tmp_path / "lake", pages=page_path, as_of=TODAY)
        == 0
    )
    assert run_cli("write-catalog", lake=tmp_path / "lake") == 0
    tables = json.loads(Path(capsys.readouterr().out.strip()).read_bytes())["tables"]
    assert [entry["table_name"] for entry in tables if entry["last_write"]] == [
        "research.works"
    ]


def test_stream_commands_print_output_tables(lake, table, capsys):
    assert run_cli("stream-versions", lake=lake.root, feed=table("feed_records")) == 0
    assert "|2026-10-06" in capsys.readouterr().out
    assert (
        run_cli(
            "stream-outcomes", lake=lake.root, runs=table("job_runs"), files_per_batch=1
        )
        == 0
    )
    assert "|DailyFeed" in capsys.readouterr().out


def test_samples_can_bootstrap_new_lake(spark, lake, table, lists, tmp_path):
    works_dir = tmp_path / "works"
    history_dir = tmp_path / "history"
    sample_root = tmp_path / "small"
    assert run_cli("sample-works", lake=lake.root, out=works_dir, size=200) == 0
    assert (
        run_cli("sample-sector", register=table("release_rows"), out=history_dir) == 0
    )
    assert (
        run_cli(
            "adopt-works", lake=sample_root, files=works_dir, watermark="2026-06-24"
        )
        == 0
    )
    assert (
        run_cli("adopt-history", lake=sample_root, files=history_dir, version=19) == 0
    )
    run_cli("build-products", lake=sample_root, **lists, as_of=TODAY)
    assert (
        not get_product_table(Lake(spark, str(sample_root)), REPORTING_COVERAGE)
        .read()
        .isEmpty()
    )


def test_runs_query_by_name(spark, small_data, tmp_path):
    assert (
        run_cli("query", name="topic_trends", data=small_data, out=tmp_path / "out")
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, small_data, products_sql.TOPIC_TRENDS)


@pytest.mark.parametrize("options", [{}, {"feed": "somewhere", "as_of": "06.10.2026"}])
def test_invalid_arguments_exit_without_side_effects(tmp_path, options):
    with pytest.raises(SystemExit, match="2"):
        run_cli("load-feed", lake=tmp_path / "lake", **options)
    assert not (tmp_path / "lake").exists()


def test_every_command_has_help_text(capsys):
    for command in (*commands.JOBS, *commands.TOOLS):
        with pytest.raises(SystemExit, match="0"):
            main([command.__name__.replace("_", "-"), "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out
