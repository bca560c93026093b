"""Tests for exact medians, hash sampling, duplicate flagging and period operators."""

import statistics
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, xxhash64

from lakeproducts.operators.medians import compute_exact_medians
from lakeproducts.operators.periods import (
    build_period_grid,
    find_consecutive_periods,
    format_period_ranges,
)
from lakeproducts.operators.repeats import flag_possible_duplicates
from lakeproducts.operators.sampling import sample_by_key_hash
from lakeproducts.schemas import BIGINT, DOUBLE, INT, STRING, struct
from tests.comparing import collect_sorted_tuples

VALUES_SCHEMA = struct(series=STRING, value=DOUBLE)
YEARLY_COUNTS_SCHEMA = struct(entity=STRING, year=INT, count=BIGINT)


def test_medians_are_exact_even_when_groups_span_bands(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(7)
    series = {
        "single": [3.0],
        "far apart": [1e-300, 1e300],
        "copies": [2.0] * 500 + [1.0, 900.0],
        "split between copies": [1.0] * 50 + [4.0] * 50,
        "close together": [1 + rng.random() * 1e-9 for _ in range(400)],
        **{
            f"of {size}": [rng.gauss(0, 9) for _ in range(size)]
            for size in range(2, 30)
        },
    }
    rows = [
        {"series": name, "value": value}
        for name, values in series.items()
        for value in values
    ]
    medians_df = compute_exact_medians(
        frame(VALUES_SCHEMA, *rows, {"series": "single"}), ["series"], "value"
    )
    assert dict(collect_sorted_tuples(medians_df)) == {
        name: statistics.median(values) for name, values in series.items()
    }


def test_median_averages_middle_values_from_different_bands(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = frame(
        VALUES_SCHEMA,
        *({"series": "s", "value": value} for value in (1.0, 2.0, 4.0, 8.0)),
    )
    assert collect_sorted_tuples(compute_exact_medians(df, ["series"], "value")) == [
        ("s", 3.0)
    ]


def test_sample_depends_only_on_keys_and_seed(spark):
    df = spark.range(5000)
    repartitioned_df = df.repartition(7).sortWithinPartitions(desc("id"))
    sample = collect_sorted_tuples(sample_by_key_hash(df, "id", 200, seed=1))
    assert len(set(sample)) == 200
    assert (
        collect_sorted_tuples(sample_by_key_hash(repartitioned_df, "id", 200, seed=1))
        == sample
    )
    assert (
        len(
            set(sample)
            & set(collect_sorted_tuples(sample_by_key_hash(df, "id", 200, seed=2)))
        )
        < 30
    )


def test_sample_reaches_requested_size_when_initial_threshold_is_too_low(spark):
    df = spark.range(1000)
    min_hash_exprs = [F.min(xxhash64(lit(seed), "id")) for seed in range(40)]
    min_hashes = df.agg(*min_hash_exprs).first()
    worst_case_seed = max(range(40), key=min_hashes.__getitem__)
    assert min_hashes[worst_case_seed] / 2**64 + 0.5 > 2 / 1000
    assert sample_by_key_hash(df, "id", 1, worst_case_seed).count() == 1


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    assert sample_by_key_hash(spark.range(10), "id", 50, seed=1).count() == 10


def test_flags_all_rows_with_duplicate_keys(frame):
    df = frame(
        VALUES_SCHEMA, *({"series": name} for name in ("a", "b", "a", None, None))
    )
    flags = collect_sorted_tuples(
        flag_possible_duplicates(df, ["series"]), "series", "may_repeat"
    )
    assert flags == [(None, True), (None, True), ("a", True), ("a", True), ("b", False)]


def test_period_grid_includes_only_observed_periods(frame):
    rows = [("a", 2018, 2), ("a", 2021, 1), ("b", 2020, 4)]
    df = frame(
        YEARLY_COUNTS_SCHEMA,
        *(dict(zip(YEARLY_COUNTS_SCHEMA.names, row, strict=True)) for row in rows),
    )
    assert collect_sorted_tuples(build_period_grid(df, "entity", "year", "count")) == [
        ("a", 2018, 2, 2018),
        ("a", 2020, 0, 2018),
        ("a", 2021, 1, 2018),
        ("b", 2018, 0, 2020),
        ("b", 2020, 4, 2020),
        ("b", 2021, 0, 2020),
    ]


def test_period_ranges_are_formatted_in_numeric_order(frame):
    years = [2024, 999, 2012, 2010, 2011, 2011, 2023, 2015]
    ranges_df = find_consecutive_periods(
        frame(YEARLY_COUNTS_SCHEMA, *({"year": year} for year in years)),
        ["entity"],
        "year",
    )
    formatted_df = ranges_df.agg(
        format_period_ranges(lit(True)), format_period_ranges(lit(False))
    )
    assert collect_sorted_tuples(formatted_df) == [
        ("999, 2010–2012, 2015, 2023–2024", "")
    ]
