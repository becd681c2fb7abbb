"""Evaluate the models on holdout data and on synthetic traffic with known patterns."""

import hashlib
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean

import pytest

from queuetide.plans import models
from tests import brute_force
from tests.support import (
    assert_rows,
    at,
    delivery,
    load_rows,
    parametrize_datasets,
    collect_rows,
    write_tables,
)

SLOTS = [timedelta(minutes=minute) for minute in range(0, 60, 5)]


def is_held_out(message_id):
    return hashlib.md5(message_id.encode()).hexdigest()[0] in "0123"


def roc_auc(predictions):
    positives, negatives = (
        [score for score, label in predictions if label == target]
        for target in (True, False)
    )
    negatives.sort()
    return fmean(
        (bisect_left(negatives, score) + bisect_right(negatives, score))
        / 2
        / len(negatives)
        for score in positives
    )


def compute_holdout_auc(result):
    """Return the holdout ROC AUC of the risk score and of the per-queue redelivery rate baseline."""
    train_labels = defaultdict(list)
    for queue_name, _, held_out, redelivered, _ in result:
        if not held_out:
            train_labels[queue_name].append(redelivered)
    queue_rates = {
        queue_name: fmean(labels) for queue_name, labels in train_labels.items()
    }
    overall_rate = fmean(label for labels in train_labels.values() for label in labels)
    holdout_rows = [row for row in result if row[2]]
    model_auc = roc_auc([(row[4], row[3]) for row in holdout_rows])
    return model_auc, roc_auc(
        [(queue_rates.get(row[0], overall_rate), row[3]) for row in holdout_rows]
    )


def generate_redelivery_traffic(should_redeliver=lambda message_id, label: label):
    """Generate traffic where redelivery is likely for every message except the first of each poll."""
    rng, rows = Random(4), []
    for i in range(2000):
        first = delivery(
            i,
            rng.choice([None, "", "a:b"]),
            queue_name=rng.choice("ab"),
            poll_pos=i % 3,
        )
        rows.append(first)
        if should_redeliver(
            first["message_id"], rng.random() < (0.9 if first["poll_pos"] else 0.1)
        ):
            rows.append(
                first
                | {
                    "delivery_id": -i - 1,
                    "receipt_handle": f"again{i}",
                    "received_at": at(30),
                }
            )
    return rows


@parametrize_datasets
def test_every_message_has_label_and_risk_score(spark, data_dirs, data):
    handles = defaultdict(set)
    for row in load_rows(data_dirs[data], "queue_messages"):
        handles[row["queue_name"], row["message_id"]].add(row["receipt_handle"])
    displayed = []
    result = collect_rows(
        models.redelivery_risk(spark, data_dirs[data], displayed.append)
    )
    assert [row[:4] for row in result] == sorted(
        (*key, is_held_out(key[1]), len(n) > 1) for key, n in handles.items()
    )
    assert all(0 <= row[4] <= 1 for row in result)
    assert ("roc_auc" in displayed[0]) == bool(result)
    if data == "sample":
        model_auc, baseline_auc = compute_holdout_auc(result)
        assert model_auc >= baseline_auc - 0.03


def test_risk_model_learns_synthetic_signal_without_label_leakage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "true", queue_messages=generate_redelivery_traffic()
    )
    result = collect_rows(models.redelivery_risk(spark, data_dir))
    model_auc, baseline_auc = compute_holdout_auc(result)
    assert model_auc > 0.8 and baseline_auc < 0.6
    reported = dict(
        collect_rows(
            models.redelivery_risk_quality(spark, data_dir).select(
                "predictor", "roc_auc"
            )
        )
    )
    assert reported == pytest.approx(
        {"risk": model_auc, "baseline": baseline_auc}, abs=1e-3
    )

    flipped = generate_redelivery_traffic(
        lambda message_id, label: label != is_held_out(message_id)
    )
    flipped_result = collect_rows(
        models.redelivery_risk(
            spark, write_tables(tmp_path / "flipped", queue_messages=flipped)
        )
    )
    assert [row[4] for row in flipped_result] == pytest.approx(
        [row[4] for row in result], abs=1e-6
    )


@parametrize_datasets
def test_forecast_error_is_within_tolerance_of_baselines(spark, data_dirs, data):
    rows = load_rows(data_dirs[data], "queue_messages")
    counts = Counter(
        (row["queue_name"], brute_force.floor_time(row["received_at"], 300))
        for row in rows
    )
    *hours, holdout_hour = sorted(
        {brute_force.floor_time(row["received_at"], 3600) for row in rows}
    ) or [None]
    queues = sorted(
        {queue_name for queue_name, slot_start in counts if slot_start < holdout_hour}
    )
    result = collect_rows(models.queue_load_forecast(spark, data_dirs[data]))
    holdout_keys = [(queue, holdout_hour + slot) for queue in queues for slot in SLOTS]
    assert [row[:3] for row in result] == [(*key, counts[key]) for key in holdout_keys]

    errors = Counter()
    for queue, slot_start, actual, forecast in result:
        assert 0 <= forecast < float("inf")
        errors["forecast"] += (forecast - actual) ** 2
        errors["slot_mean"] += (
            fmean(counts[queue, hour + (slot_start - holdout_hour)] for hour in hours)
            - actual
        ) ** 2
        errors["queue_mean"] += (
            fmean(counts[queue, hour + slot] for hour in hours for slot in SLOTS)
            - actual
        ) ** 2
    assert errors["forecast"] <= errors["slot_mean"] + 0.25 * errors["queue_mean"]
    reported = models.queue_load_forecast_errors(spark, data_dirs[data])
    assert_rows(reported.select("predictor", "squared_error"), errors.items())


def generate_seasonal_traffic(hours, burst=0):
    """Generate hourly cycles that grow by one delivery per slot, then a burst at the start of the next hour."""
    seconds = [
        hour * 3600 + slot * 300
        for hour in range(hours)
        for slot in range(12)
        for _ in range(slot + 1)
    ]
    return [
        delivery(i, received_at=at(second))
        for i, second in enumerate(seconds + [hours * 3600] * burst)
    ]


@pytest.mark.parametrize("burst", [1, 500])
def test_forecast_learns_seasonality_independently_of_holdout_hour(
    spark, tmp_path, burst
):
    result = models.queue_load_forecast(
        spark,
        write_tables(tmp_path, queue_messages=generate_seasonal_traffic(3, burst)),
    )
    assert_rows(
        result,
        [("jobs", at(10_800 + n * 300), 0 if n else burst, n + 1.0) for n in range(12)],
    )


@pytest.mark.parametrize(("burst", "hour"), [(0, 2), (500, 3)])
def test_next_hour_is_forecast_from_complete_hours(spark, tmp_path, burst, hour):
    result = models.next_hour_load(
        spark,
        write_tables(tmp_path, queue_messages=generate_seasonal_traffic(2, burst)),
    )
    assert_rows(
        result,
        [("jobs", at(hour * 3600 + slot * 300), slot + 1.0) for slot in range(12)],
    )


def test_forecast_applies_max_shrinkage_with_single_training_hour(spark, tmp_path):
    result = models.next_hour_load(
        spark, write_tables(tmp_path, queue_messages=generate_seasonal_traffic(1))
    )
    assert_rows(
        result,
        [
            ("jobs", at(3600 + slot * 300), 0.75 * (slot + 1) + 0.25 * 6.5)
            for slot in range(12)
        ],
    )


def test_learns_synthetic_templates_and_flags_outliers(spark, tmp_path):
    bodies_by_template = {
        "<*>:temp:<number>": [f"dev-{n}:temp:{n / 4}" for n in range(40)],
        "<*>:hum:<number>": [f"dev-{n}:hum:-{n}" for n in range(30)],
        "task:start:<*>:ok": [f"task:start:t{n}:ok" for n in range(20)],
        "beat:alive": ["beat:alive"] * 10,
        "OBJECT<Records: ARRAY<OBJECT<id: STRING, size: NUMBER>>>": [
            " " * n
            + json.dumps(
                {"Records": [{"size": 2**n / 4, "id": f"a:{n}"}]}, indent=n or None
            )
            for n in range(6)
        ],
    }
    # Synthetic random bodies that have only their word count in common.
    noise = [
        ":".join(
            f"w{Random(n * 7 + position).random()}" for position in range(2 + n % 3)
        )
        for n in range(30)
    ]
    outliers = [
        None,
        ":::",
        "dev-1:temp",
        "dev-1:temp:warm",
        '{"other": 1}',
        '{"Records":"garbage"}',
        *noise,
    ]
    bodies = [
        *outliers,
        *(body for group in bodies_by_template.values() for body in group),
    ]
    rows = [delivery(i, body) for i, body in enumerate(bodies)]
    # Repeated redeliveries of an outlier must not create a template.
    rows += [rows[2] | {"delivery_id": 1000 + i} for i in range(50)]
    data_dir = write_tables(tmp_path, queue_messages=rows)
    expected_catalog = [
        (template, len(group), 1) for template, group in bodies_by_template.items()
    ]
    assert_rows(models.body_template_catalog(spark, data_dir), expected_catalog)
    outlier_flags = models.body_templates(spark, data_dir).select(
        "message_id", "misfit"
    )
    assert_rows(
        outlier_flags, [(f"m{i}", i < len(outliers)) for i in range(len(bodies))]
    )


@parametrize_datasets
def test_every_message_matches_a_template_or_is_flagged_as_outlier(
    spark, data_dirs, data
):
    message_keys = {
        (row["queue_name"], row["message_id"])
        for row in load_rows(data_dirs[data], "queue_messages")
    }
    result = collect_rows(models.body_templates(spark, data_dirs[data]))
    assert [row[:2] for row in result] == sorted(message_keys)
    sizes = Counter(
        template
        for _, _, template, _, _ in result
        if set((template or "").split(":")) - {"<*>", ""}
    )
    for _, _, template, size, is_outlier in result:
        assert (size, is_outlier) == (
            (sizes[template], False) if sizes[template] >= 5 else (0, True)
        )
