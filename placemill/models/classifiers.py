"""Classifiers for page kind and place category.

Both are naive Bayes models over hashed tokens. A model is a table with one weight per observed
(feature, label) pair, so training is an aggregation, scoring is a join, and any number of labels
is supported. Each label's token distribution is interpolated with the global one (Jelinek-Mercer
smoothing), so a token has the same penalty for every label it never occurred with and those pairs
need no rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.body_fields import about_text
from placemill.models.training import assign_split, words
from placemill.operators.joins import skew_join, bloom_prune
from placemill.plans.page_fields import IS_READABLE
from placemill.plans.places import read_places
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import Commit, get_job_store, compute_metrics
from placemill.sources.tables import read_table

HASHED_FEATURES = 1 << 18

# Interpolation weight of the global token distribution.
SMOOTHING = 0.2

# Models with at most this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_ROWS = 2_000_000

# Number of most frequent labels in the report; the `accuracy_by_label` table has all of them.
LABELS_SHOWN = 20

# Added to every row so that the majority label is scored even if no token matches it.
_BIAS_FEATURE = -1

# Weights are fixed-point integers, so their sums don't depend on row order.
_FIXED_POINT_SCALE = 1e6

_FEATURES = f"transform(tokens, token -> int(pmod(xxhash64(token), {HASHED_FEATURES})))"

# Split the page source on whitespace and markup delimiters into words, tag names and class names.
_SOURCE_TOKENS = (
    """array_distinct(split(CAST(content AS STRING), '[ <>="\\n]+')) AS tokens"""
)


def train_classifier(examples: DataFrame) -> DataFrame:
    """Train a (feature, label, prior, weight) model from a materialized (label, tokens) table."""
    totals = compute_metrics(
        examples, rows="count(*)", tokens="coalesce(sum(size(tokens)), 0)"
    )
    label_stats = examples.groupBy("label").agg(
        F.expr(f"count(*) / {totals['rows']} AS prior"),
        F.expr("sum(size(tokens)) AS of_label"),
    )
    occurrences = examples.selectExpr("label", f"explode({_FEATURES}) AS feature")
    counts = stage(occurrences.groupBy("label", "feature").count())
    feature_stats = counts.groupBy("feature").agg(F.expr("sum(count) AS of_feature"))
    lift = f"{1 / SMOOTHING - 1}D * count / of_label * {totals['tokens']} / of_feature"
    weights = skew_join(
        skew_join(counts, feature_stats, ["feature"]), label_stats, ["label"]
    ).selectExpr(
        "feature",
        "label",
        "prior",
        f"bigint({_FIXED_POINT_SCALE}D * log1p({lift})) AS weight",
    )
    majority_label = label_stats.orderBy(F.desc("prior"), "label").limit(1)
    return weights.union(
        majority_label.selectExpr(str(_BIAS_FEATURE), "label", "prior", "0L")
    )


def classify(df: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Return (key, predicted, confidence) for (key, tokens) rows; an empty model predicts nulls."""
    if not (model_rows := model.count()):
        return df.selectExpr(
            key, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    features = df.selectExpr(
        key, f"explode(array_append({_FEATURES}, {_BIAS_FEATURE})) AS feature"
    )
    weights = F.broadcast(model) if model_rows <= BROADCAST_ROWS else model
    scores = (
        features.join(weights, "feature")
        .groupBy(key, "label", "prior")
        .agg(F.expr(f"ln(prior) + sum(weight) / {_FIXED_POINT_SCALE}D AS score"))
    )
    # Labels with no matching feature account for the remaining prior probability.
    unmatched_mass = "greatest(1 - priors, 0) * exp(-best.score)"
    total_mass = f"aggregate(sort_array(scores), {unmatched_mass}, (sum, s) -> sum + exp(s - best.score))"
    agg_exprs = (
        "max(struct(score, label)) AS best",
        "collect_list(score) scores",
        "sum(prior) priors",
    )
    aggregated = scores.groupBy(key).agg(*map(F.expr, agg_exprs))
    return aggregated.selectExpr(
        key, "best.label AS predicted", f"1 / {total_mass} AS confidence"
    )


def page_kind_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify pages as place, block, closed-place or home pages from their source tokens.

    Pages with conflicting labels are treated as unlabelled. If `model_dir` is set, loads the saved
    model instead of training one.
    """
    split_col = {"split": assign_split("file_id", "label")}
    labels = stage(
        read_table(spark, data_dir, "page_labels", optional=True)
        .groupBy("file_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
    )
    pages = read_table(spark, data_dir, "page_files").where(IS_READABLE)

    def get_examples() -> DataFrame:
        train_labels = labels.withColumns(split_col).where("split = 'train'")
        tokens = bloom_prune(pages, train_labels, ["file_id"]).selectExpr(
            "file_id", _SOURCE_TOKENS
        )
        return stage(tokens.join(train_labels, "file_id").select("label", "tokens"))

    with get_job_store(spark, out_dir, "page_kind_model").commit() as commit:
        model = _load_or_train(spark, commit, model_dir, get_examples)
        scored = classify(pages.selectExpr("file_id", _SOURCE_TOKENS), "file_id", model)
        joined = labels.join(scored, "file_id", "right").withColumns(split_col)
        predictions = joined.select(
            "file_id", "label", "split", "predicted", "confidence"
        )
        return _publish_predictions(commit, predictions, model)


def category_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the main category of every place from its name and about text.

    If `model_dir` is set, loads the saved model instead of training one.
    """
    places = read_places(
        spark, data_dir, site, "name", "categories", about=about_text(site)
    )
    tokenized = places.select(
        "place_id",
        F.lower(F.substring_index("categories", ", ", 1)).alias("label"),
        F.concat(words("name", "name:"), words("about")).alias("tokens"),
    )
    dataset = stage(tokenized.withColumn("split", assign_split("place_id", "label")))
    with get_job_store(spark, out_dir, "category_model").commit() as commit:
        model = _load_or_train(
            spark, commit, model_dir, lambda: dataset.where("split = 'train'")
        )
        scored = dataset.join(classify(dataset, "place_id", model), "place_id")
        return _publish_predictions(
            commit, scored.select("place_id", "label", "split", "predicted"), model
        )


def _load_or_train(
    spark: SparkSession,
    commit: Commit,
    model_dir: str | None,
    get_examples: Callable[[], DataFrame],
) -> DataFrame:
    if model_dir:
        return spark.read.parquet(model_dir)
    return commit.write("model", train_classifier(get_examples()))


def _publish_predictions(commit: Commit, df: DataFrame, model: DataFrame) -> DataFrame:
    """Write the predictions and report test accuracy against a majority-label baseline."""
    predictions = commit.write("predictions", df)
    agg_exprs = F.expr("count(*) AS tested"), F.expr(
        "count_if(label = predicted) AS correct"
    )
    test_counts = predictions.where("split = 'test'").groupBy("label").agg(*agg_exprs)
    majority_label = (
        model.where(f"feature = {_BIAS_FEATURE}").agg(F.min("label")).scalar()
    )
    by_label = commit.write(
        "accuracy_by_label",
        test_counts.withColumn("is_commonest", F.col("label") == majority_label),
        test_rows="coalesce(sum(tested), 0)",
        accuracy="sum(correct) / sum(tested)",
        baseline_accuracy="sum(if(is_commonest, tested, 0)) / sum(tested)",
    )
    top_labels = by_label.orderBy(F.desc("tested"), "label").take(LABELS_SHOWN)
    commit.report["accuracy_by_label"] = {
        row.label: row.correct / row.tested for row in top_labels
    }
    return predictions
