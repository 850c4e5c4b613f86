"""Scores for next month's buyers: held-out quality, and no look into the future."""

from __future__ import annotations

import datetime as dt

from fixture_data import TABLES, frames
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplake.operators.propensity import next_month_buyers
from shoplake.operators.quarantine import CleanTables
from shoplake.sources.store import read_store_tables

CUT = dt.date(2025, 12, 1)


def test_scores_rank_buyers_and_ignore_the_future(spark, sf001):
    # Monthly jobs count rows this way, which leaves a listener in the session.
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 3}

    clean = CleanTables(read_store_tables(spark, sf001))
    scored = next_month_buyers(clean.users, clean.orders, clean.visits, CUT).cache()
    assert scored.count() == clean.users.where(F.col("signup_dt") < F.lit(CUT)).count()
    labelled = scored.select("score", F.col("bought").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled) >= 0.7

    past = next_month_buyers(
        clean.users, clean.orders.where(F.col("order_dt") < F.lit(CUT)), clean.visits.where(F.col("ts") < F.lit(CUT)), CUT
    )
    both = scored.join(past.select("user_id", F.col("score").alias("again")), "user_id")
    assert both.agg(F.max(F.abs(F.col("score") - F.col("again")))).first()[0] < 1e-6
    assert past.where("bought").count() == 0


def test_without_history_everybody_scores_one_half(spark):
    clean = CleanTables(frames(spark, TABLES | {"store_orders": [], "store_events": []}))
    rows = next_month_buyers(clean.users, clean.orders, clean.visits, CUT).collect()
    assert len(rows) == len(TABLES["store_users"])
    assert {(r["score"], r["bought"]) for r in rows} == {(0.5, False)}
