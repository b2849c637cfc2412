"""Capabilities that facilities usually claim together."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import DEFAULT_LEXICON
from ..sources.tables import materialize


def claim_associations(trust: DataFrame, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Every set of claims and each member that the others make likely.

    A facility claims what any of its records matches.  ``support`` is the share of all facilities
    that claim the whole set, ``confidence`` the share among those with the ``antecedent``, and
    ``lift`` compares it with the share of the ``consequent`` among all.  Copies change nothing.

    A facility's claims are the bits of one number, so after one aggregation per facility there are
    no more rows than combinations of the capabilities, and sets are counted from those.
    """
    names = sorted(cap.name for cap in DEFAULT_LEXICON.capabilities)
    bits = [F.when(F.array_contains("matched_capabilities", name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(names)]
    facilities = trust.groupBy("unique_id").agg(F.bit_or(F.coalesce(reduce(add, bits), F.lit(0))).alias("claims"))
    claims = materialize(facilities.groupBy("claims").agg(F.count(F.lit(1)).alias("n")))
    total = claims.agg(F.sum("n")).first()[0] or 0

    def has(sets: Column, i: int) -> Column:
        return sets.bitwiseAND(F.lit(1 << i)) != 0

    # One capability after the other is kept or left out; sets that became equal are added up at once.
    sets = claims
    for i in range(len(names)):
        without = F.when(has(F.col("claims"), i), F.array("claims", F.col("claims") - (1 << i))).otherwise(F.array("claims"))
        sets = sets.select(F.explode(without).alias("claims"), "n").groupBy("claims").agg(F.sum("n").alias("n"))
    # No part of a set is rarer than the set.
    sets = materialize(sets.where(F.col("n") / F.lit(max(total, 1)) >= min_support))

    members = F.filter(F.array(*[F.when(has(F.col("claims"), i), F.lit(i)) for i in range(len(names))]), lambda i: i.isNotNull())
    rules = sets.where(F.bit_count("claims") > 1).select("claims", F.col("n").alias("n_facilities"), F.explode(members).alias("member"))
    one = F.expr("shiftleft(1, member)")
    rules = rules.select("*", (F.col("claims") - one).alias("given"), one.alias("alone"))
    given, alone = (sets.select(F.col("claims").alias(c), F.col("n").alias(f"n_{c}")) for c in ("given", "alone"))
    named = F.array(*map(F.lit, names))
    shown = F.array_join(F.array(*[F.when(has(F.col("given"), i), F.lit(name)) for i, name in enumerate(names)]), ",")
    confidence = F.col("n_facilities") / F.col("n_given")
    return rules.join(given, "given").join(alone, "alone").where(confidence >= min_confidence).select(
        shown.alias("antecedent"), F.get(named, F.col("member")).alias("consequent"), "n_facilities",
        (F.col("n_facilities") / F.lit(total)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("n_alone") / F.lit(total))).alias("lift"))
