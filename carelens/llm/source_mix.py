"""Mixing sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.staging import staged

SEEDS = 32


def words_in(text) -> F.Column:
    """Number of words (runs without ASCII white space) of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size per source, from rows (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times the whole size by weight.  None gets more than ``most`` times its own
    size; the excess goes to the others by weight until none is above.  So a source's target
    is the lesser of ``most * source_size`` and ``level * weight``; the level is found where
    the targets of the sources, in the order in which they reach their bound, sum to the whole.
    """
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1).cast("int")))
    bound = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(bound).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = ranked.withColumn("bound", bound).withColumn("level", level)
    # Sharing without the sources before it raises the level until a source stays below its bound, then lowers it.
    reached = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("bound", reached * F.col("weight")).alias("target"))


def _with_copies(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int, id_col: str,
                 text_col: str, source_col: str) -> DataFrame:
    """``docs`` with a struct column ``_mix``: size, source_size, target and copies."""
    sized = docs.select("*", F.struct(words_in(F.col(text_col)).alias("size"), F.xxhash64(
        F.col(id_col), F.col(text_col), F.lit(seed)).alias("draw")).alias("_row"))
    rows = sized.select(F.col(source_col).alias("source"), "_row.*")
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))

    def copies(draw, number):
        chance = F.pmod(F.xxhash64(draw, number), F.lit(1 << 52)) / float(1 << 52)
        return (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("bigint")

    off = [F.struct(F.abs(F.sum(F.col("size") * copies(F.col("draw"), F.lit(n))) - F.first("target")).alias("off"),
                    F.lit(n).alias("number")) for n in range(SEEDS)]
    targets = staged(targets, "source-targets")
    # The staged table's size is known, so it is broadcast only while it is small.
    plan = staged(rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
        F.array_min(F.array(*off))["number"].alias("number"),
        *[F.first(c).alias(c) for c in ("source_size", "target", "rate")]), "source-plan")
    mix = F.struct("_row.size", "source_size", "target", copies(F.col("_row.draw"), F.col("number")).alias("copies"))
    return sized.join(plan, F.col(source_col).eqNullSafe(F.col("of"))).select(
        *[sized[c] for c in docs.columns], mix.alias("_mix"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
             seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    The rate of a source is its target over its size.  Each document is taken floor(rate)
    times, and once more with a probability equal to the fraction, decided by a hash of its id
    and text and a seed, so reruns agree.  Of ``SEEDS`` seeds every source uses the one that
    brings its words nearest to its target, which matters where few long documents hold many words.

    Returns, per row: the id, ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``copies``.  Null texts have size 0.  Null is a source of its own.  Rows equal in id and text
    are taken alike.  Sources without words have target 0 and are not taken.  Other columns are left out.
    """
    docs = docs.select(*dict.fromkeys([id_col, text_col, source_col]))
    return _with_copies(docs, weights, share, most, seed, id_col, text_col, source_col).select(id_col, "_mix.*")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
                    seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs``, all columns, as many times as ``mix_plan`` takes it."""
    planned = _with_copies(docs, weights, share, most, seed, id_col, text_col, source_col)
    return (planned.where("_mix.copies > 0")
            .withColumn("_mix", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_mix.copies")))).drop("_mix"))
