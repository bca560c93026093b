import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lakeproducts.llm.boosting import fit_isotonic, fit_trees
from lakeproducts.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from lakeproducts.llm.toxicity_features import features
from tests.llm.texts import random_text, words

# These insults and their obfuscated spellings below are synthetic test data.
INSULTS = ["grobnik", "snarfle", "wozzock"]

LABELS_SCHEMA = "doc_id long, toxic int"


def random_toxic_text(rng):
    tokens = words(rng, 30) + rng.choices(INSULTS, k=2)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rng = random.Random(0)
    toxic_flags = [int(doc_id % 5 == 0) for doc_id in range(400)]
    texts = [
        random_toxic_text(rng) if label else random_text(rng, 32)
        for label in toxic_flags
    ]
    labels = [
        *enumerate(toxic_flags),
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    return documents([*texts, None]), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are a gr0bnik!!", "grobnik", ""])
    actual = features(texts, pa.array(["grobnik"]), np.array([0.5]))
    assert {name: values[0] for name, values in actual.items() if values[0]} == {
        "words": np.log(4),
        "word_strongest": 0.5,
        "word_density_0": 1 / 4,
        "word_density_1": 1 / 4,
        "second_person_rate": 1 / 4,
        "second_person_proximity": 1 / 3,
        "capital_rate": 3 / 16,
        "shouted_rate": 1 / 4,
        "punctuation_rate": 2 / 16,
        "exclamation_rate": 2 / 16,
        "obfuscation_rate": 1 / 4,
    }
    assert actual["second_person_proximity"][1] == 0
    assert not any(values[2] for values in actual.values())


def test_trees_learn_two_feature_interaction():
    samples = np.random.default_rng(0).random((3000, 3))
    labels = ((samples[:, 0] > 0.3) & (samples[:, 1] < 0.6)).astype(float)
    trees = fit_trees(samples[:2000], labels[:2000])
    assert np.mean((trees.log_odds(samples[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibration = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0.0, 1, 0, 0, 1]))
    probabilities = calibration.probability(np.array([-5, 2, 3, 3.5, 9]))
    assert probabilities == pytest.approx([0, 1 / 3, 1 / 3, 2 / 3, 1])


def test_classifies_unseen_texts_including_obfuscated_insults(documents, model):
    rng = random.Random(1)
    toxic = [random_toxic_text(rng) for _ in range(30)]
    toxic += [
        f"{random_text(rng, 30)} {word}"
        for word in ("GR0BN1K!", "s.n.a.r.f.l.e", "woooozzock")
    ]
    clean = [random_text(rng, 32) for _ in range(30)]
    rows = score_toxicity(documents(toxic + clean), model).orderBy("doc_id").collect()
    assert [row.score >= 0.3 for row in rows] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    model_a, model_b = (
        train_toxicity(docs_df.repartition(n), labels_df, 100, 5) for n in (1, 7)
    )
    assert len(model_a.terms) == 5 and model_a.terms == model_b.terms
    assert np.array_equal(model_a.trees.leaves, model_b.trees.leaves)


def test_scores_edge_case_rows_and_leaves_non_toxic_rows_unchanged(documents, model):
    docs_df = documents(
        [None, "", " \n", "ba " * 500_000, "grobnik " * 3], [1, 1, None, 2, 3]
    )
    docs_df = docs_df.withColumn("score", lit("mine"))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    clean_rows = drop_toxic(docs_df, model, 0.3).orderBy("doc_id").collect()
    assert [(row.doc_id, row.score) for row in clean_rows] == [
        (doc_id, "mine") for doc_id in (None, 1, 1, 2)
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_single_class_or_empty_labels_give_constant_score(
    spark, documents, labels, score
):
    docs_df = documents(["one", "two"])
    fitted_model = train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, fitted_model).collect()] == [
        score,
        score,
    ]
    assert score_toxicity(documents([]), fitted_model).collect() == []
