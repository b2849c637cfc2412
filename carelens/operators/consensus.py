"""Settling facilities that several reviewers judged, by how reliable each reviewer is.

How often a reviewer gives each decision for each true state is estimated together with the true
states: the likely states give the reviewers' rates, and the rates give the likely states, in turn.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

DECISIONS = ("confirmed_issue", "looks_fine", "needs_field_check", "corrected")
ANONYMOUS = "Anonymous reviewer"
ROUNDS = 20
# Chances that differ by less are ties.
TIE_DIGITS = 9


def judgements(decisions: DataFrame) -> DataFrame:
    """Each reviewer's latest decision on each facility that at least two named reviewers judged.

    Ties in time go to the smallest action_id.  Unknown decisions and anonymous ones are left out.
    """
    order = F.struct((-F.unix_micros("reviewed_at")).alias("t"), "action_id")
    each = (decisions.where((F.col("reviewer") != ANONYMOUS) & F.col("decision").isin(*DECISIONS))
            .groupBy("unique_id", "reviewer").agg(F.min_by("decision", order).alias("decision")))
    several = each.groupBy("unique_id").agg(F.count(F.lit(1)).alias("n_reviewers")).where("n_reviewers > 1")
    return each.join(several, "unique_id")


def _scaled(values: list[Column]) -> list[Column]:
    total = sum(values[1:], values[0])
    return [v / total for v in values]


def consensus_decisions(decisions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The likeliest right decision for every facility with several reviewers, and its probability.

    Starts from each decision's share of a facility's judgements and improves it ``rounds`` times.
    Ties go to the first of ``DECISIONS``.  Repeated log rows change nothing.
    """
    judged = materialize(judgements(decisions))
    chances = [f"p{c}" for c in range(len(DECISIONS))]
    chance = materialize(judged.groupBy("unique_id", "n_reviewers").agg(
        *[(F.count_if(F.col("decision") == d) / F.count(F.lit(1))).alias(p) for d, p in zip(DECISIONS, chances)]))
    for _ in range(rounds):
        prior = chance.agg(*[F.avg(p) for p in chances]).first()
        given = judged.join(chance.drop("n_reviewers"), "unique_id").groupBy("reviewer", "decision").agg(
            *[F.sum(p).alias(p) for p in chances])
        by_reviewer = Window.partitionBy("reviewer")  # at most one row per decision
        rates = given.select("reviewer", "decision", *[
            F.when(F.col(p) > 0, F.ln(F.col(p) / F.sum(p).over(by_reviewer))).otherwise(float("-inf")).alias(p) for p in chances])
        # Sums of logarithms, so that a facility with many judgements does not run out of digits.
        logs = judged.join(rates, ["reviewer", "decision"]).groupBy("unique_id", "n_reviewers").agg(
            *[(F.sum(p) + (log(share) if share else float("-inf"))).alias(p) for p, share in zip(chances, prior)])
        highest = F.greatest(*chances)
        chance = materialize(logs.select("unique_id", "n_reviewers", *[
            c.alias(p) for c, p in zip(_scaled([F.exp(F.col(p) - highest) for p in chances]), chances)]))
    best = F.array_max(F.array(*[F.struct(F.round(p, TIE_DIGITS).alias("p"), F.lit(-c).alias("c"), F.lit(d).alias("decision"),
                                          F.col(p).alias("probability")) for c, (d, p) in enumerate(zip(DECISIONS, chances))]))
    return chance.select("unique_id", "n_reviewers", best.alias("best")).select(
        "unique_id", "n_reviewers", F.col("best.decision").alias("consensus"), F.col("best.probability").alias("probability"))
