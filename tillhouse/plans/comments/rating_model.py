"""Text classifier that predicts ratings for comments without a valid one."""

import logging
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, lit

from tillhouse.functions.fields import quote
from tillhouse.functions.text import HAN
from tillhouse.plans.comments.texts import live_comments
from tillhouse.session import materialize
from tillhouse.sinks.tables import WarehouseLocation, SnapshotTable
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.statuses import RATING_BAD, RATING_GOOD, RATING_MIDDLING

logger = logging.getLogger(__name__)

PREDICTIONS = SnapshotTable(
    "ads_comment_rating",
    "comment_id string, appraise string, predicted string, confidence double",
)
RATING_METRICS = SnapshotTable(
    "ads_comment_rating_metrics", "held_out_ct bigint, accuracy double"
)

_IS_LABELLED = f"appraise IN ('{RATING_GOOD}', '{RATING_MIDDLING}', '{RATING_BAD}')"
_IS_TRAINING = f"({_IS_LABELLED} AND right(comment_id, 1) NOT IN ('0', '5')) <=> true"

# Feature hashing retains every term. Most buckets stay empty, hence the low smoothing value.
_NUM_HASH_FEATURES = 1 << 18
_SMOOTHING = 0.05


def with_terms(comments_df: DataFrame) -> DataFrame:
    """Tokenize comments into ``terms``: words for space-delimited text and character bigrams for Chinese."""
    word_pattern = quote(rf"[\p{{L}}\p{{N}}&&[^{HAN}]]+|\p{{So}}")
    bigram_pattern = quote(f"(?=([{HAN}]{{2}}))")
    terms_expr = f"regexp_extract_all(lower(comment_txt), {word_pattern}, 0) || regexp_extract_all(comment_txt, {bigram_pattern}, 1)"
    return comments_df.selectExpr("*", f"{terms_expr} AS terms")


def train(comments_df: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model that predicts ``appraise`` from ``terms``, or return None if the input is empty.

    Training only aggregates counts, and the model size is fixed.
    """
    class_counts = dict(comments_df.groupBy("appraise").count().collect())
    if not class_counts:
        return None
    ratings = sorted(class_counts)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=ratings),
    ]
    label = array_position(lit(ratings), col("appraise")) - 1
    return Pipeline(stages=stages).fit(comments_df.withColumn("label", label))


def predict(model: PipelineModel | None, comments_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` rating and its ``confidence``. Default to a good rating if there is no model."""
    if model is None:
        return comments_df.selectExpr(
            "*", f"'{RATING_GOOD}' AS predicted", "0D AS confidence"
        )
    return model.transform(comments_df).withColumn(
        "confidence", array_max(vector_to_array("probability"))
    )


def comment_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the rating model, then score the unrated comments and a 20% holdout set.

    Holdout accuracy is written to ``ads_comment_rating_metrics``.
    """
    location = WarehouseLocation.or_scratch(spark, output)
    comments_df = live_comments(Inputs(spark, data_dir), "appraise").filter(
        "comment_txt <> ''"
    )
    tokenized_df = with_terms(materialize(comments_df))
    model = train(tokenized_df.filter(_IS_TRAINING))
    if model is not None:
        model_path = f"{location.root}/models/comment_rating/{uuid.uuid4().hex}"
        model.save(model_path)
        logger.info("saved the rating model as %s", model_path)
        model = PipelineModel.load(model_path)
    predictions_df = PREDICTIONS.at(location).replace(
        predict(model, tokenized_df.filter(f"NOT {_IS_TRAINING}"))
    )
    holdout_df = predictions_df.filter(_IS_LABELLED)
    metrics_df = holdout_df.selectExpr(
        "count(*) AS held_out_ct", "avg(if(predicted = appraise, 1, 0)) AS accuracy"
    )
    logger.info(
        "accuracy on %d held-out comments: %s",
        *RATING_METRICS.at(location).replace(metrics_df).first(),
    )
    return predictions_df
