"""Model evaluation helpers and tests for holdout label leakage."""

import math
from datetime import date
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickledger.learning.propensity import impute_channels
from clickledger.plans import period
from clickledger.plans.models import Models
from clickledger.sources.store import Store


def quality(spark, output) -> dict:
    return Store(spark, output).snapshot().reports["held_out_quality"]


def roc_auc(rows: list, label_col: str) -> float:
    labelled = pd.DataFrame(
        [
            (row[label_col], row.probability)
            for row in rows
            if row[label_col] is not None
        ]
    )
    positives = labelled[0].sum()
    return (labelled[1].rank()[labelled[0]].mean() - (positives + 1) / 2) / (
        len(labelled) - positives
    )


def test_holdout_labels_do_not_leak_into_channel_imputation(spark, sample_data):
    credited_orders = Models(spark, sample_data / "sf0.01").credited_orders
    masked_orders = credited_orders.withColumn(
        "channel", F.expr("if(conversion_at >= '2025-05-01', '', channel)")
    )
    before, after = (
        sorted(
            row.confidence
            for row in impute_channels(orders, period.ORDER_HOLDOUT_START).collect()
        )
        for orders in (credited_orders, masked_orders)
    )
    assert before and before == pytest.approx(after)
