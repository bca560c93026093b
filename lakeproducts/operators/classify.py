"""Multinomial naive Bayes classification of token arrays.

The model is a table of counts by token and label, and scoring is a join against it, so there is no
limit on vocabulary size or label count. A label's log score is its *baseline* (the score if none of
the tokens had occurred with it in training) plus a *lift* for each token that did.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    transform,
    when,
)

from lakeproducts.operators.skew import salted_join
from lakeproducts.storage.scratch import materialize

SMOOTHING = 0.1

# Fixed-point scale: lifts are summed as integer multiples of this, so sums are order-independent.
_UNIT = 2.0**-30


def predict_labels(training_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Replace each candidate's `tokens` with a predicted label (`suggestion`) and `confidence`.

    Both inputs have a `tokens` array. `training_df` also has a string `label`; if it has no rows,
    no label is predicted. The other columns of `candidates_df` must uniquely identify each row.
    Out-of-vocabulary tokens are ignored, because smoothing would make each favour the rarest label.
    Ties resolve to the smallest label.
    """
    counts = materialize(
        training_df.select("label", _tokens_with_null_sentinel())
        .groupBy("token", "label")
        .count()
    ).rows
    label_stats = materialize(_compute_label_stats(counts))
    lift = F.round(log1p(col("count") / SMOOTHING) / _UNIT).cast("long")
    token_stats_df = counts.dropna(subset="token").join(
        label_stats.join_side(), "label"
    )
    token_indicators_df = counts.select(
        "token", isnotnull("token").cast("long").alias("lift")
    ).distinct()
    model = token_stats_df.select("token", "about", lift.alias("lift"))

    # The indicator rows have a null label and sum to each candidate's in-vocabulary token count.
    model = materialize(
        model.unionByName(token_indicators_df, allowMissingColumns=True)
    )
    id_cols = candidates_df.drop("tokens").columns
    evidence = when(isnotnull("about"), struct("about", "lift"))
    tokens_df = _with_null_safe_key(
        candidates_df.select(*id_cols, _tokens_with_null_sentinel())
    )
    evidence_df = (
        salted_join(tokens_df, _with_null_safe_key(model.join_side()), ["token"])
        .groupBy(*id_cols, "about")
        .agg(F.sum("lift").alias("lift"))
        .groupBy(*id_cols)
        .agg(
            F.sum(when(isnull("about"), col("lift"))).alias("known_tokens"),
            sort_array(collect_list(evidence)).alias("evidence"),
        )
        .withColumn(
            "labels", label_stats.rows.agg(sort_array(collect_list("about"))).scalar()
        )
    )
    return _select_best_label(evidence_df).select(*id_cols, "suggestion", "confidence")


def _tokens_with_null_sentinel() -> Column:
    """Explode a row's non-null tokens, plus one null sentinel that represents the row itself."""
    tokens = coalesce(array_compact("tokens"), array())
    return explode(concat(tokens, array(lit(None)))).alias("token")


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap `token` in a struct to make it a null-safe join key."""
    return df.withColumn("token", struct("token"))


def _compute_label_stats(counts: DataFrame) -> DataFrame:
    """Compute each label's log `prior` and the log probability of a token `unseen` with it."""
    is_token = isnotnull("token")
    vocab_size = counts.agg(count_distinct("token")).scalar()
    totals_df = counts.groupBy("label").agg(
        F.sum(when(~is_token, col("count"))).alias("rows"),
        F.sum(when(is_token, col("count")).otherwise(0)).alias("tokens"),
    )
    unseen_log_prob = log(
        SMOOTHING / (col("tokens") + SMOOTHING * greatest(vocab_size, lit(1)))
    )
    stats = struct("label", log("rows").alias("prior"), unseen_log_prob.alias("unseen"))
    return totals_df.select("label", stats.alias("about"))


def _select_best_label(evidence_df: DataFrame) -> DataFrame:
    """Add the top label and its probability. Labels without evidence use their baseline score."""

    def score_label(stats: Column, lift: Column | int = 0) -> Column:
        score = stats["prior"] + col("known_tokens") * stats["unseen"] + lift * _UNIT
        return struct((-score).alias("cost"), stats["label"].alias("label"))

    def sum_relative_probs(scores: Column) -> Column:
        relative_probs = transform(scores, lambda x: exp(col("best.cost") - x["cost"]))
        return aggregate(relative_probs, lit(0.0), lambda acc, x: acc + x)

    baselines = transform("labels", lambda stats: score_label(stats))
    replaced_baselines = transform("evidence", lambda x: score_label(x["about"]))
    evidence_scores = transform(
        "evidence", lambda x: score_label(x["about"], x["lift"])
    )
    normalizer = (
        sum_relative_probs(baselines)
        - sum_relative_probs(replaced_baselines)
        + sum_relative_probs(evidence_scores)
    )
    return evidence_df.withColumn(
        "best", array_min(concat(baselines, evidence_scores))
    ).withColumns(
        {"suggestion": col("best.label"), "confidence": least(1 / normalizer, lit(1.0))}
    )
