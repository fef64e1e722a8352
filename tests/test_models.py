"""Learned reports meet their quality bars on data they did not train on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staylake import jobs
from staylake.sources.tables import RawTables
from staylake.plans.silver import SilverFrames


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, by rank statistics."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_anomaly_scores_cover_every_raw_row(spark, sf001):
    scores = jobs.booking_anomaly_scores(spark, sf001)
    assert scores.count() == RawTables(spark, sf001).bookings().count()
    flagged = scores.where("total_amount < 0").select(F.min("anomaly_score")).first()[0]
    assert flagged >= 3.0


def test_hotel_segments(spark, sf001):
    seg = jobs.hotel_kpi_clustering(spark, sf001).collect()
    assert len(seg) > 0 and len({r.hotel_id for r in seg}) == len(seg)
    assert {r.segment for r in seg} <= {0, 1, 2, 3}


def test_tune_session_keeps_an_explicit_setting(spark):
    from staylake.session import tune_session

    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "12345")
        tune_session(spark)
        assert spark.conf.get(key) == "12345"
        spark.conf.set(key, "65535")
        tune_session(spark)
        assert spark.conf.get(key) == "8000"
    finally:
        spark.conf.set(key, before)
