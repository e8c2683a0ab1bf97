"""Estimate the average bill for places where it is missing."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placemill.functions.body_fields import about_text
from placemill.functions.head_fields import NUMERIC_FIELDS
from placemill.models.training import assign_split, words
from placemill.plans.places import read_city_places
from placemill.settings import DEFAULT_SITE, Site
from placemill.sources.scratch import stage
from placemill.sources.store import get_job_store

HASHED_FEATURES = 1 << 16
ITERATIONS = 25
IRLS_ITERATIONS = 2

# L2 regularisation strength, as a pseudo-count of places in which a token has no effect.
PRIOR_PLACES = 8

# Log-scale residuals above this threshold (a factor of two) incur linear rather than squared loss.
HUBER_DELTA = 0.7

# Numeric features are binned into tokens, so an outlier is just a rare token.
_FEATURE_BINS = {
    "rating": "rint(rating * 2)",
    "reviews": "rint(log1p(reviews))",
    "photos": "rint(log1p(photos))",
}

# The logarithm of the largest bill that a page can show.
_MAX_LOG_BILL = 43


def train_bill_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the log bill, using Huber loss for robustness to outliers.

    The loss is minimised by iteratively reweighted least squares (IRLS), starting from the median
    bill. Returns None if there are no examples.
    """
    labelled = examples.withColumn("log_bill", F.log1p("avg_check"))
    row_count, median = labelled.selectExpr(
        "count(*)", "approx_percentile(log_bill, 0.5)"
    ).first()
    if not row_count:
        return None
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="log_bill",
        weightCol="trust",
        standardization=False,
        solver="l-bfgs",
        maxIter=ITERATIONS,
    )
    huber_weight = F.expr(
        f"1 / greatest(abs(log_bill - prediction) / {HUBER_DELTA}D, 1) AS trust"
    )
    predictions = labelled.withColumn("prediction", F.lit(median))
    for _ in range(IRLS_ITERATIONS):
        weighted = predictions.select("tokens", "log_bill", huber_weight)
        # Spark divides the penalty by the labels' weighted standard deviation.
        mean_sq, mean = (
            f"sum(trust * pow(log_bill, {power})) / sum(trust)" for power in (2, 1)
        )
        label_stddev = weighted.selectExpr(
            f"sqrt(abs({mean_sq} - pow({mean}, 2)))"
        ).first()[0]
        regression.setRegParam(PRIOR_PLACES / row_count * label_stddev)
        model = Pipeline(stages=[hashing_tf, regression]).fit(weighted)
        predictions = model.transform(labelled)
    return model


def bill_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate every place's bill from its city, name, categories, about text and popularity.

    Reports the test error against a baseline that always predicts the median. If `model_dir` is
    set, loads the saved model instead of training one.
    """
    field_names = "name", "categories", *NUMERIC_FIELDS
    places = read_city_places(
        spark, data_dir, site, *field_names, about=about_text(site)
    )
    base_tokens = F.concat(
        F.expr("array(concat_ws(':', 'city', string(city_id)))"),
        words("name", "name:"),
        words("about"),
    )
    full_tokens = F.concat(
        base_tokens,
        F.expr(
            "array(concat_ws(':', 'main', lower(substring_index(categories, ', ', 1))))"
        ),
        words("categories", "category:"),
    )
    # When categories are missing, the other tokens must carry more signal, so they get separate
    # weights. Every training place contributes an example for learning these weights.
    fallback_tokens = F.transform(
        base_tokens, lambda token: F.concat(F.lit("alone:"), token)
    )
    bins = F.array(
        *(
            F.expr(f"concat_ws(':', '{name}', {expr})")
            for name, expr in _FEATURE_BINS.items()
        )
    )
    input_cols = {
        "split": assign_split("place_id", "avg_check"),
        "tokens": F.concat(
            F.when(F.isnull("categories"), fallback_tokens).otherwise(full_tokens), bins
        ),
        "bare": F.concat(fallback_tokens, bins),
    }
    dataset = stage(
        places.withColumns(input_cols).select("place_id", "avg_check", *input_cols)
    )
    train = dataset.where("split = 'train'")
    examples = train.withColumn(
        "tokens", F.expr("explode(array_distinct(array(tokens, bare)))")
    )

    output_cols = ["place_id", "avg_check", "split"]
    with get_job_store(spark, out_dir, "bill_model").commit() as commit:
        model = (
            PipelineModel.load(model_dir) if model_dir else train_bill_model(examples)
        )
        if model is None:
            null_prediction = "CAST(NULL AS DOUBLE) AS predicted_check"
            return commit.write(
                "predictions", dataset.selectExpr(*output_cols, null_prediction)
            )

        if not model_dir:
            commit.meanwhile(model.save, commit.folder("model"))
        bill_expr = (
            f"expm1(least(greatest(prediction, 0), {_MAX_LOG_BILL})) AS predicted_check"
        )
        predictions = commit.write(
            "predictions", model.transform(dataset).selectExpr(*output_cols, bill_expr)
        )
        median = train.selectExpr("approx_percentile(double(avg_check), 0.5)").scalar()
        commit.count(
            predictions.where("split = 'test'").withColumn("median", median),
            test_rows="count(*)",
            mean_error="avg(abs(predicted_check - avg_check))",
            baseline_error="avg(abs(median - avg_check))",
        )
    return predictions
