"""The table of all customers, the headline figures and the screening's agreement with reviews."""

from __future__ import annotations

import pytest

from ledgerlight.operators.anomaly import screening_quality
from ledgerlight.plans import headline


def test_latest_verdict_of_each_flagged_transaction_counts(spark):
    flags = spark.createDataFrame([(1, True), (2, True), (3, False), (4, True)], "transaction_id long, is_anomaly boolean")
    reviews = [
        (1, 1, 10, "legitimate"), (2, 1, 20, "fraud"),  # changed later
        (3, 2, 10, "fraud"), (4, 2, 10, "legitimate"),  # a tie
        (5, 3, 10, "fraud"), (6, 3, 20, None), (7, 9, 10, "fraud"),  # no verdict, no such transaction
    ]
    reviews = spark.createDataFrame(reviews, "review_id long, transaction_id long, reviewed_at long, verdict string")
    assert tuple(screening_quality(flags, reviews).first()) == (3, 2, 2, 1, 0.5, 0.5)
    assert tuple(screening_quality(flags, reviews.limit(0)).first()) == (0, 0, 0, 0, None, None)
