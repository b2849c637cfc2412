"""Dealing documents to training shards so that each shard has the mixture of the whole.

The rows of every source are shuffled by a seeded hash and ranked.  Sorted by fractional rank
(rank over the source's number of rows), any stretch of the rows holds each source in its
share, so equal stretches are shards that all match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task ranks at a time, on average.
CELL_ROWS = 20_000


def _ranked(rows: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place, from 1, among the rows that are equal in ``within[:-1]``.

    ``within[-1]`` cuts them into cells that follow one another in the given order.  A cell is
    ranked by one task, and its start is the number of rows in the cells before it, so that
    no task sees all rows of a source.
    """
    group, cell = within[:-1], within[-1]
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*within).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"{c}_of") for c in within], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*within).orderBy(*order)).alias("_place")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in within]
    return rows.select("*", place).join(starts, same).select(
        *rows.columns, (F.col("_start") + F.col("_place")).alias(name))


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0, source_col: str = "source",
                       cell_rows: int = CELL_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    Shards differ by at most one row, and each source has its share of every shard to within a
    few rows.  Null is a source of its own.  Rows that repeat are dealt like any others; with
    fewer rows than shards some shards stay empty.  The order depends on the seed and on the
    rows' values alone, so reruns agree.  Input columns named ``shard`` or ``slot`` are replaced.
    The table is read several times and shuffled twice: give it only the columns that are needed.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    hashed = [c for c in kept if "map<" not in docs.schema[c].dataType.simpleString()]  # maps have no hash
    total = docs.count()
    cells = max(1, -(-total // cell_rows))
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(source_col).alias("_source"),
                       F.xxhash64(F.lit(seed), *hashed).alias("_draw"))
    # The draws are spread evenly over all 64-bit numbers, so their leading bits cut a source into even cells.
    leading = F.shiftright("_draw", 32) + F.lit(1 << 31)
    rows = rows.withColumn("_cell", F.shiftright(leading * cells, 32))
    ranked = _ranked(rows, ["_source", "_cell"], ["_draw"], "_rank")
    sizes = docs.groupBy(F.col(source_col).alias("_of")).agg(F.count(F.lit(1)).alias("_size"))
    shared = ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of"))).select(
        "_row", "_source", "_draw", ((F.col("_rank") - 0.5) / F.col("_size")).alias("_share"))
    shared = shared.withColumn("_stretch", F.floor(F.col("_share") * cells))
    placed = _ranked(shared, ["_stretch"], ["_share", "_draw", "_source"], "_at")
    shard = F.expr(f"int((_at - 1) * {shards} div {max(total, 1)})").alias("shard")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.select("_row.*", "_at", shard).select(*kept, "shard", (F.col("_at") - 1 - first).alias("slot"))
