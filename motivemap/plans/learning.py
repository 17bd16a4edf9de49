"""Train classifiers on apps with an unambiguous genre to predict drivers for the other apps.

Every fifth labelled app, by ``seq``, is held out in the ``test`` fold so that accuracy can be
measured from the output. The rest form ``train``, and unlabelled apps form ``apply``. Predictions
come from the saved model, so they match what downstream consumers will get.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import driver_index, driver_name, has_ambiguous_genre
from motivemap.functions.text import terms
from motivemap.operators.app_keys import APP_KEY
from motivemap.operators.dedupe import keep_first
from motivemap.operators.labelling import RuleSet
from motivemap.operators.naive_bayes import fit_term_model, predict_from_terms
from motivemap.plans.dataset import Dataset
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import checkpoint, resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.taxonomy import DRIVERS

NUM_FOLDS = 5

_APP_COLUMNS = ("seq", "original_id", "fold", "known_driver")
_WEIGHT_DECAY = 1e-3
_MAX_ITERATIONS = 20


def learn_driver_from_titles(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Predict every app's driver from its title, with naive Bayes saved as ``title_model``."""
    data = Dataset(spark, data_dir)
    apps = _with_folds(data.catalog, data).select(
        APP_KEY, *_APP_COLUMNS, terms("title").alias("terms")
    )
    fitted = fit_term_model(apps.filter("fold = 'train'"), "terms", "known_driver")
    model = replace_table(
        fitted, f"{resolve_output_dir(spark, output_dir, 'learn')}/title_model"
    )
    return predict_from_terms(apps, "terms", model).drop(APP_KEY)


def learn_driver_from_vectors(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Predict every embedded app's driver with a logistic regression, saved as ``vector_model``."""
    data = Dataset(spark, data_dir)
    embedded = data.embedded(keep_first(data.listings_in("app_vectors")))
    apps = checkpoint(_with_folds(embedded, data).select(*_APP_COLUMNS, "embedding"))
    train_df = apps.filter("fold = 'train'").select(
        driver_index("known_driver").alias("label"), "embedding"
    )
    # Add one zero vector per driver so each gets a probability, even if absent from training data.
    zero_vectors = spark.range(0, len(DRIVERS), numPartitions=1).selectExpr(
        "id", f"array_repeat(0F, {data.vector_width})"
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=_WEIGHT_DECAY, maxIter=_MAX_ITERATIONS
    )
    path = f"{resolve_output_dir(spark, output_dir, 'learn')}/vector_model"
    estimator.fit(
        _with_features(train_df.union(zero_vectors))
    ).write().overwrite().save(path)
    return (
        LogisticRegressionModel.load(path)
        .transform(_with_features(apps))
        .select(
            *_APP_COLUMNS,
            driver_name("prediction").alias("predicted_driver"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )


def _with_folds(apps: DataFrame, data: Dataset) -> DataFrame:
    rules = RuleSet(genre_rules=data.table("genre_rules"), keyword_rules=None)
    fold_expr = f"""
        CASE WHEN known_driver IS NULL THEN 'apply'
             WHEN seq % {NUM_FOLDS} = 0 THEN 'test'
             ELSE 'train' END
    """
    return (
        rules.with_genre_driver(apps)
        .withColumn(
            "known_driver", F.when(~has_ambiguous_genre(), F.col("genre_driver"))
        )
        .withColumn("fold", F.expr(fold_expr))
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add L2-normalised embeddings as ``features``, so a large outlier can't distort the fit."""
    dense_df = df.withColumn("dense", array_to_vector(F.col("embedding")))
    return Normalizer(inputCol="dense", outputCol="features").transform(dense_df)
