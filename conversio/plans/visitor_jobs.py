"""What was known of a visitor when a session began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conversio.operators import prepare as P
from conversio.plans import session_jobs as S
from conversio.schema import TARGET
from conversio.session import materialize


def visitor_purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean session with the number of the visitor's other sessions, and of those with a
    purchase, that were known when it began.

    A delivered record is known from its arrival until the session's next delivery. Each change adds
    to or takes from its visitor's counts, and a session reads the sums of all earlier changes. The
    sums are taken by visitor and day, on top of the totals of the days before, so that a visitor
    with very many sessions is spread over many tasks.
    """
    raw = S.raw_sessions(spark, folder)
    known = raw.groupBy("session_id", "ingested_at").agg(F.first(F.struct("visitor_id", TARGET)).alias("r"))
    replaced = F.lead("ingested_at").over(Window.partitionBy("session_id").orderBy("ingested_at"))
    known = materialize(known.select("session_id", "ingested_at", replaced.alias("until"), "r.*"))
    clean = materialize(P.clean_sessions(raw, columns=["visitor_id", "session_start"]).select("session_id", "visitor_id", F.col("session_start").alias("at")))

    bought = F.coalesce((F.col(TARGET) == 1).cast("int"), F.lit(0))
    change = F.array(*[F.struct(F.col(c).alias("at"), F.lit(d).alias("n"), (bought * d).alias("b")) for c, d in (("ingested_at", 1), ("until", -1))])
    changes = known.filter("visitor_id IS NOT NULL").select("visitor_id", F.inline(change)).filter("at IS NOT NULL")
    asked = clean.filter("visitor_id IS NOT NULL").select("visitor_id", "at", F.lit(0).alias("n"), F.lit(0).alias("b"), "session_id")
    both = asked.unionByName(changes, allowMissingColumns=True).withColumn("day", F.floor(F.unix_micros("at") / F.lit(86_400_000_000)))
    both = materialize(both)
    before = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("visitor_id", "day").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    days = days.select("visitor_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in ("n", "b")])
    # A record that arrives at the very start of a session isn't known yet.
    earlier = Window.partitionBy("visitor_id", "day").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    sums = both.select("session_id", "visitor_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "b")]).filter("session_id IS NOT NULL")
    total = sums.join(days, ["visitor_id", "day"]).select("session_id", (F.col("n") + F.col("n0")).alias("n"), (F.col("b") + F.col("b0")).alias("b"))

    # The session itself doesn't count, should a record of it have arrived before it began.
    own = (
        known.withColumnRenamed("visitor_id", "known_visitor")
        .join(clean, "session_id")
        .filter((F.col("ingested_at") < F.col("at")) & (F.col("until").isNull() | (F.col("until") >= F.col("at"))) & (F.col("known_visitor") == F.col("visitor_id")))
        .select("session_id", bought.alias("own_b"), F.lit(1).alias("own_n"))
    )
    counted = clean.join(total, "session_id", "left").join(own, "session_id", "left")
    sessions = F.col("n") - F.coalesce("own_n", F.lit(0))
    purchases = F.col("b") - F.coalesce("own_b", F.lit(0))
    return counted.select(
        "session_id", "visitor_id", sessions.alias("prior_sessions"), purchases.alias("prior_purchases"), (purchases > 0).cast("int").alias("prior_purchaser")
    )
