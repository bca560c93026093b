"""Check approximate, graph and ML queries against brute force, error bounds or holdout accuracy."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lakeproducts.queries import insights, insights_sql, works
from lakeproducts.queries.products_sql import countable
from tests.comparing import assert_same_records, run_sql, collect_sorted_tuples
from tests.graphs import find_connected_components, solve_pagerank


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def read_value_sets(data_dir, column):
    arrays = run_sql(data_dir, f"SELECT {column} FROM {countable()}")[
        column
    ].to_pylist()
    return [set(values or ()) - {None, ""} for values in arrays]


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (insights.approx_institutions, insights_sql.EXACT_INSTITUTIONS),
        (insights.approx_facilities, insights_sql.EXACT_FACILITIES),
    ],
    ids=["institutions", "facilities"],
)
def test_approx_distinct_counts_are_within_tolerance_and_other_columns_exact(
    spark, data, query, exact_sql
):
    estimates = {tuple(row[:-1]): row[-1] for row in query(spark, data).collect()}
    exact_rows = [
        list(record.values()) for record in run_sql(data, exact_sql).to_pylist()
    ]
    assert estimates == pytest.approx(
        {tuple(r[:-1]): r[-1] for r in exact_rows}, rel=0.05, abs=2
    )


def test_quantiles_are_within_rank_error_bound(spark, data):
    sql = f"""
        SELECT publication_year, is_oa IS TRUE, list_sort(list(ifnull(cited_by_count, 0)))
        FROM {countable()} GROUP BY ALL"""
    records = (record.values() for record in run_sql(data, sql).to_pylist())
    groups = {(year, is_oa): values for year, is_oa, values in records}
    actual = insights.citation_quantiles(spark, data).collect()
    assert len(actual) == len(groups)
    for year, is_oa, size, max_citations, *quantiles in actual:
        values = groups[year, is_oa]
        assert (size, max_citations, quantiles) == (
            len(values),
            values[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * size) for rank in ranks) <= 0.01 * size + 1
            )


def test_centrality_matches_exact_pagerank(spark, data):
    country_sets = read_value_sets(data, "country_codes")
    edge_weights = Counter(
        edge for codes in country_sets for edge in combinations(sorted(codes), 2)
    )
    expected = []
    for code, score in solve_pagerank(edge_weights).items():
        incident_weights = [
            weight for edge, weight in edge_weights.items() if code in edge
        ]
        expected.append(
            (
                code,
                len(incident_weights),
                sum(incident_weights),
                pytest.approx(score, abs=1e-11),
            )
        )
    assert collect_sorted_tuples(insights.country_centrality(spark, data)) == expected


def test_collaboration_groups_match_reference_connected_components(spark, data):
    institution_sets = read_value_sets(data, "institution_ids")
    expected = []
    for component in find_connected_components(institution_sets):
        summary = (
            min(component),
            len(component),
            sum(not component.isdisjoint(ids) for ids in institution_sets),
        )
        expected += [(institution, *summary) for institution in component]
    assert collect_sorted_tuples(insights.collaboration_groups(spark, data)) == sorted(
        expected
    )


def test_clusters_reduce_variance_and_centroid_distances_are_exact(spark, data):
    sql = """
        SELECT facility_id, list(DISTINCT pollutant) AS pollutants
        FROM air_releases WHERE valid_to_version IS NULL GROUP BY 1 ORDER BY 1"""
    facilities, pollutant_lists = run_sql(data, sql).to_pydict().values()
    pollutants = sorted({name for names in pollutant_lists for name in names})
    profiles = np.array(
        [[name in names for name in pollutants] for names in pollutant_lists], float
    )

    actual = collect_sorted_tuples(insights.facility_profile_clusters(spark, data))
    ids, pollutant_counts, clusters, sizes, distances = map(
        np.array, zip(*actual, strict=True)
    )
    assert (list(ids), list(pollutant_counts)) == (
        facilities,
        list(profiles.sum(axis=1)),
    )
    assert set(clusters) <= set(range(8))
    distinct_profiles = set(map(tuple, profiles))
    assert len(set(zip(map(tuple, profiles), clusters, strict=True))) == len(
        distinct_profiles
    )
    for cluster in set(clusters):
        cluster_mask = clusters == cluster
        residuals = profiles[cluster_mask] - profiles[cluster_mask].mean(axis=0)
        assert set(sizes[cluster_mask]) == {cluster_mask.sum()}
        assert distances[cluster_mask] == pytest.approx(
            (residuals**2).sum(axis=1), abs=1e-9
        )
    assert distances.sum() <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("query", "training_sql", "gain"),
    [
        (
            insights.topic_suggestions,
            "SELECT topic_id AS label FROM works WHERE title NOTNULL AND publication_year <= 2023",
            0.40,
        ),
        (
            insights.sector_suggestions,
            """SELECT max(sector_code) AS label FROM air_releases WHERE valid_to_version IS NULL
               GROUP BY facility_id HAVING min(reporting_year) < 2015""",
            0.25,
        ),
    ],
    ids=["topics", "sectors"],
)
@pytest.mark.parametrize("dataset", ["small_data", "large_data"])
def test_suggestions_outperform_majority_class_baseline(
    spark, request, dataset, query, training_sql, gain
):
    data_dir = request.getfixturevalue(dataset)
    label_counts = Counter(
        run_sql(data_dir, training_sql)["label"].drop_null().to_pylist()
    )
    _, labels, predictions, confidence = map(
        np.array, query(spark, data_dir).toArrow().columns
    )
    assert set(predictions) <= set(label_counts)
    assert 0 <= confidence.min() <= confidence.max() <= 1

    holdout_mask = np.not_equal(labels, None)
    baseline_accuracy = np.mean(
        labels[holdout_mask] == max(label_counts, key=label_counts.get)
    )
    assert (
        np.mean(labels[holdout_mask] == predictions[holdout_mask])
        >= baseline_accuracy + gain
    )


def test_sample_is_representative_subset_of_source(spark, data):
    source = run_sql(data, "SELECT * EXCLUDE (loaded_at) FROM works").to_pylist()
    sample = works.works_sample(spark, data).toArrow().to_pylist()
    sampled_ids = {record["id"] for record in sample}
    assert len(sample) == min(3000, len(source))
    assert_same_records(
        sample, [record for record in source if record["id"] in sampled_ids]
    )
    for column in ("topic_id", "publication_year", "is_xpac"):
        sample_counts, source_counts = (
            Counter(row[column] for row in rows) for rows in (sample, source)
        )
        for value, count in source_counts.items():
            assert abs(sample_counts[value] / len(sample) - count / len(source)) <= 0.05
