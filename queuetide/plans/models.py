"""Models trained on queue traffic: redelivery risk, load forecasting and message body template mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queuetide.functions.json_values import reads_json
from queuetide.operators import load_forecast, redelivery_model, templates
from queuetide.operators.messages import get_first_deliveries
from queuetide.session import materialize
from queuetide.sinks.console import DisplayFn, show_rows, to_stderr
from queuetide.sources.tables import read_deliveries


def redelivery_risk(
    spark: SparkSession, data_dir: str, display: DisplayFn = to_stderr
) -> DataFrame:
    """Predict each message's redelivery probability from its first delivery.

    A quarter of the messages are held out from training. Holdout metrics are displayed alongside a baseline.
    Columns: queue_name, message_id, held_out, redelivered, risk.
    """
    scored = _train_and_score_messages(spark, data_dir)
    show_rows(
        "held-out quality",
        redelivery_model.evaluate_predictions(scored.filter("held_out")),
        display,
    )
    return scored.select("queue_name", "message_id", "held_out", "redelivered", "risk")


def redelivery_risk_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the redelivery model against a baseline on held-out messages.

    The baseline predicts each queue's overall redelivery rate.
    Columns: predictor, messages, redelivered, roc_auc, brier_score.
    """
    return redelivery_model.evaluate_predictions(
        _train_and_score_messages(spark, data_dir).filter("held_out")
    )


def _train_and_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = materialize(
        redelivery_model.labelled_messages(read_deliveries(spark, data_dir)),
        "labelled-messages",
    )
    return redelivery_model.train(messages.filter(~col("held_out"))).score(messages)


def queue_load_forecast(
    spark: SparkSession, data_dir: str, display: DisplayFn = to_stderr
) -> DataFrame:
    """Forecast each queue's latest hour in 5-minute slots from earlier hours, alongside the actual counts.

    This is the backtest for :func:`next_hour_load`. Error metrics are displayed for the forecast and two baselines.
    Columns: queue_name, slot_start, actual, forecast.
    """
    predictions = _run_backtest(spark, data_dir)
    show_rows(
        "held-out error", load_forecast.compute_backtest_errors(predictions), display
    )
    return predictions.select("queue_name", "slot_start", "actual", "forecast")


def queue_load_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the load forecast against two baselines on the held-out hour.

    The baselines predict the queue's mean in the same slot of the hour, and its mean over all slots.
    Columns: predictor, slots, squared_error, mean_error.
    """
    return load_forecast.compute_backtest_errors(_run_backtest(spark, data_dir))


def next_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each queue's deliveries for the next hour in 5-minute slots, for consumer capacity planning.

    The next hour is the one after the latest delivery. An incomplete hour is excluded from training.
    Columns: queue_name, slot_start, forecast.
    """
    return load_forecast.forecast_next_hour(_materialize_slot_counts(spark, data_dir))


def _run_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_forecast.backtest(_materialize_slot_counts(spark, data_dir)),
        "load-backtest",
    )


def _materialize_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_forecast.slot_counts(read_deliveries(spark, data_dir)), "slot-counts"
    )


@reads_json
def body_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a body template to each message, and flag messages that match no recurring template.

    ``misfit`` suggests a faulty producer or truncated body. ``template_messages`` is the template's message count or 0.
    Columns: queue_name, message_id, template, template_messages, misfit.
    """
    templated = materialize(
        _load_templated_messages(spark, data_dir), "templated-messages"
    )
    return templates.flag_unmatched_messages(
        templated, templates.build_template_catalog(templated)
    )


@reads_json
def body_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recurring message body templates, to document the formats that producers actually send.

    In a template, ``<*>`` is a placeholder for a variable word and ``<number>`` for a number.
    Columns: template, messages, queue_count.
    """
    return templates.build_template_catalog(_load_templated_messages(spark, data_dir))


def _load_templated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = get_first_deliveries(read_deliveries(spark, data_dir), "body").select(
        "queue_name", "message_id", "body"
    )
    return templates.with_templates(messages)
