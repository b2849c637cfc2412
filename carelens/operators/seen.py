"""Running estimates of how much the source has ever delivered, per state.

Each delivery is reduced to a small sketch per state.  Sketches of several deliveries are united
without reading their rows again, and a value that was seen before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.regions import normalize_state

# 2**14 registers: a relative standard error of 0.8 %, and 16 kB per sketch at most.
SKETCH_BITS = 14


def _sketch(column: str) -> Column:
    """Sketch of the column's hashes, because sketches of text pass over the empty one; NULLs don't count."""
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS)


def place_sketches(delivery: DataFrame) -> DataFrame:
    """Per canonical state (NULL: unrecognised) the sketches of its facility ids and of its place spellings."""
    return (delivery.groupBy(normalize_state(F.col("address_stateOrRegion")).alias("state"))
            .agg(_sketch("unique_id").alias("facilities"), _sketch("address_city").alias("places")))


def united(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Sketches per state of everything in ``stored`` and ``new``."""
    return stored.unionByName(new).groupBy("state").agg(
        F.hll_union_agg("facilities").alias("facilities"), F.hll_union_agg("places").alias("places"))


def place_estimates(sketches: DataFrame) -> DataFrame:
    """Estimated distinct facilities and place spellings per state, within about 3 %."""
    return sketches.select("state", F.hll_sketch_estimate("facilities").cast("double").alias("approx_facilities"),
                           F.hll_sketch_estimate("places").cast("double").alias("approx_places"))
