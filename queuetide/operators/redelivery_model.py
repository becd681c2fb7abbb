"""Predict from a message's first delivery whether it will be redelivered.

A single logistic regression uses the log-odds of the queue's redelivery rate as its base feature. All other features,
including every word of the body, are hashed into a fixed-size space, and a Gaussian prior regularizes their weights
towards zero. With little data or no signal, the predicted risk therefore shrinks to the queue's redelivery rate.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    log,
    log2,
    md5,
    octet_length,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from queuetide.functions import attributes
from queuetide.functions.text import checksum_matches, words
from queuetide.operators.messages import MESSAGE_KEYS, first_delivery_value
from queuetide.operators.skew import lookup_join
from queuetide.session import materialize

NUM_HASHED_FEATURES = 1 << 14
PRIOR_VARIANCE = 0.05

# Scale up the queue's log-odds by this factor so that their weight is almost unregularized.
SHARE_SCALE = 10


def labelled_messages(deliveries: DataFrame) -> DataFrame:
    """Build one row per message with hashed ``traits`` and ``words``, a ``redelivered`` label and a ``held_out`` flag.

    A quarter of the messages are held out, selected by the hash of the id so that the split is deterministic.
    """
    body = col("body")
    categorical_features = {
        "poll_place": concat(
            "queue_name", when(col("poll_pos") == 0, " first").otherwise(" later")
        ),
        "size_class": floor(log2(octet_length(body) + 1) / 2),
        "checksum": checksum_matches(body, col("md5_of_body")),
        "seen_before": attributes.receive_count(col("attributes")) > 1,
    }
    features = struct(
        array(
            *(
                xxhash64(lit(name), value)
                for name, value in categorical_features.items()
            )
        ).alias("traits"),
        array_distinct(transform(words(body), lambda word: xxhash64(word))).alias(
            "words"
        ),
    )
    is_redelivered = F.min("receipt_handle") != F.max("receipt_handle")
    return (
        deliveries.withColumn("features", features)
        .groupBy(*MESSAGE_KEYS)
        .agg(
            first_delivery_value("features").alias("features"),
            is_redelivered.alias("redelivered"),
        )
        .select(
            *MESSAGE_KEYS,
            (md5("message_id") < "4").alias("held_out"),
            "redelivered",
            "features.*"
        )
    )


@dataclass(frozen=True)
class RedeliveryModel:
    """Per-queue total (``messages``) and redelivered (``hits``) counts, and the regression (None without training data)."""

    queue_counts: DataFrame
    overall_share: float
    regression: LogisticRegressionModel | None = None

    def score(self, messages: DataFrame) -> DataFrame:
        """Add the predicted ``risk`` and the queue's redelivery rate (``baseline``) to :func:`labelled_messages` rows."""
        scored = self.vectorize(messages)
        risk = col("baseline")
        if self.regression is not None:
            scored = self.regression.transform(scored)
            risk = vector_to_array("probability")[1]
        return scored.select(*messages.columns, risk.alias("risk"), "baseline")

    def vectorize(self, messages: DataFrame) -> DataFrame:
        """Add the ``baseline`` rate and the ``features`` vector."""
        num_redelivered, num_messages = (
            coalesce(name, lit(0)) for name in ("hits", "messages")
        )
        # Smooth with one pseudo-observation at the overall rate to keep the log-odds finite and handle unseen queues.
        log_odds = log(num_redelivered + self.overall_share) - log(
            num_messages - num_redelivered + 1 - self.overall_share
        )
        baseline_columns = {
            "baseline": coalesce(
                try_divide(num_redelivered, num_messages), lit(self.overall_share)
            ),
            "log_odds": coalesce(log_odds, lit(0.0)) * SHARE_SCALE,
        }
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="trait_vector",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            HashingTF(
                inputCol="words",
                outputCol="word_counts",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            Normalizer(inputCol="word_counts", outputCol="word_vector"),
            VectorAssembler(
                inputCols=["log_odds", "trait_vector", "word_vector"],
                outputCol="features",
            ),
        ]
        return PipelineModel(stages).transform(
            lookup_join(messages, self.queue_counts, ["queue_name"]).withColumns(
                baseline_columns
            )
        )


def train(training_df: DataFrame) -> RedeliveryModel:
    """Fit a model on the output of :func:`labelled_messages`."""
    counts = training_df.groupBy("queue_name").agg(
        count("*").alias("messages"), count_if("redelivered").alias("hits")
    )
    counts = materialize(counts, "redelivery-shares")
    num_messages, num_redelivered = counts.agg(F.sum("messages"), F.sum("hits")).first()
    if not num_messages:
        return RedeliveryModel(counts, 0.0)
    features_df = RedeliveryModel(counts, num_redelivered / num_messages).vectorize(
        training_df
    )
    regression = LogisticRegression(
        regParam=1 / (PRIOR_VARIANCE * num_messages),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    fitted = regression.fit(
        features_df.select("features", col("redelivered").cast("double").alias("label"))
    )
    return RedeliveryModel(counts, num_redelivered / num_messages, fitted)


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC and Brier score, one row each for ``risk`` and ``baseline``.

    Ties get half credit in the AUC. Scores are rounded to six decimals, which bounds the number of rows to sort.
    """
    score_histogram = (
        scored.unpivot("redelivered", ["risk", "baseline"], "predictor", "score")
        .groupBy("predictor", F.round("score", 6).alias("score"))
        .agg(
            count_if("redelivered").alias("hits"),
            count_if(~col("redelivered")).alias("misses"),
        )
    )
    score = col("score")
    positives = col("hits")
    negatives = col("misses")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("predictor").orderBy(score))
        - negatives / 2
    )
    return (
        score_histogram.withColumn("outranked", negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(positives + negatives).alias("messages"),
            F.sum(positives).alias("redelivered"),
            try_divide(
                F.sum(positives * col("outranked")),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_auc"),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2)
                / F.sum(positives + negatives)
            ).alias("brier_score"),
        )
    )
