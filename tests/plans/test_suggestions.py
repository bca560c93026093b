"""Test which inputs should and should not affect suggestions and clustering."""

from random import Random

import pytest

from lakeproducts.plans import suggestions
from lakeproducts.schemas import AIR_RELEASES, WORKS
from tests.comparing import collect_sorted_tuples
from tests.datasets import EDGE_CASE_TEXTS
from tests.rows import value, work

TRAINING_WORKS = [
    work("F1", title="Rigid foam cells", topic_id="foams", publication_year=2020),
    work("F2", title="Foam density", topic_id="foams", publication_year=2023),
    work("G1", title="Swelling of a gel", topic_id="gels", publication_year=2020),
]


def test_topic_suggestion_uses_tokens_and_ignores_case_and_known_topic(frame):
    inference_works = [
        work("plain", title="swelling gel", topic_id=None, publication_year=2020),
        work("loud", title="  SWELLING Gel ", topic_id="foams", publication_year=None),
        work("untitled", title=None),
    ]
    mixed_case_row, lowercase_row = collect_sorted_tuples(
        suggestions.suggest_topics(frame(WORKS, *TRAINING_WORKS, *inference_works))
    )
    assert mixed_case_row[:3] == ("loud", "foams", "gels")
    assert mixed_case_row[2:] == lowercase_row[2:]


def test_out_of_vocabulary_title_gets_most_frequent_topic(frame):
    titles = [
        "",
        "?!",
        "unheard " * 5000,
        *(text for text in EDGE_CASE_TEXTS if " a " not in text),
    ]
    inference_works = [work(f"W{i}", title=title) for i, title in enumerate(titles)]
    suggestions_df = suggestions.suggest_topics(
        frame(WORKS, *TRAINING_WORKS, *inference_works)
    )
    assert collect_sorted_tuples(suggestions_df, "suggested_topic_id") == [
        ("foams",)
    ] * len(titles)


def test_no_suggestions_without_training_data(frame):
    assert suggestions.suggest_topics(frame(WORKS, work("recent"))).isEmpty()
    assert suggestions.suggest_sectors(frame(AIR_RELEASES, value("recent"))).isEmpty()


def test_sector_suggestions_use_current_pollutants(frame):
    history_df = frame(
        AIR_RELEASES,
        value("farm", pollutant="Ammonia", sector_code="7", reporting_year=2010),
        value("smelter", pollutant="Lead", sector_code="2", reporting_year=2014),
        value("unclassified", pollutant="Lead", sector_code=None, reporting_year=2010),
        value("newer", None, pollutant="Ammonia", sector_code="2", reporting_year=2015),
        value("newer", pollutant="Lead", reporting_year=2010, start=14, end=15),
    )
    actual = [
        row[:3]
        for row in collect_sorted_tuples(suggestions.suggest_sectors(history_df))
    ]
    assert actual == [("newer", "2", "7"), ("unclassified", None, "2")]


def test_clusters_are_independent_of_row_order_and_partitioning(frame):
    rng = Random(4)
    records = [
        value(f"F{rng.randrange(80)}", pollutant=f"P{n % 12}") for n in range(300)
    ]
    input_dfs = frame(AIR_RELEASES, *records), frame(
        AIR_RELEASES, *records[::-1]
    ).repartition(5)
    first, second = (
        collect_sorted_tuples(
            suggestions.cluster_facility_profiles(df), "facility_id", "cluster"
        )
        for df in input_dfs
    )
    assert first == second


def test_single_facility_forms_its_own_cluster(frame):
    actual = collect_sorted_tuples(
        suggestions.cluster_facility_profiles(frame(AIR_RELEASES, value("F1")))
    )
    assert actual == [("F1", 1, 0, 1, pytest.approx(0))]


def test_classifier_distinguishes_1000_labels(frame):
    def make_titled_work(id_prefix, topic_index, year):
        title = " ".join(
            f"word{topic_index}x{i}" for i in range(20 if year < 2024 else 1)
        )
        return work(
            f"{id_prefix}{topic_index}",
            title=title,
            topic_id=f"T{topic_index}",
            publication_year=year,
        )

    works = [
        make_titled_work(*args)
        for n in range(1000)
        for args in (("old", n, 2020), ("new", n, 2025))
    ]
    suggestions_df = suggestions.suggest_topics(frame(WORKS, *works))
    assert suggestions_df.filter("known_topic_id = suggested_topic_id").count() == 1000


def test_confidence_matches_naive_bayes_posterior(frame):
    inference_work = work("asked", title="gel foam gel unheard")
    # "foams" has 2 titles and 5 tokens, "gels" has 1 title and 4 tokens; the vocabulary size is 8.
    foams_score = 2 * 0.1**2 * 2.1 / 5.8**3
    gels_score = 1 * 1.1**2 * 0.1 / 4.8**3
    [suggestion] = collect_sorted_tuples(
        suggestions.suggest_topics(frame(WORKS, *TRAINING_WORKS, inference_work))
    )
    assert suggestion[2:] == (
        "gels",
        pytest.approx(gels_score / (gels_score + foams_score)),
    )
