"""Mixing sources to target weights: a temperature flattens token shares, repeats and cuts realise them.

A source with token share p gets a weight proportional to p^t. At t = 1 the mix
is the corpus itself; towards 0 all sources weigh the same. The exponent is
bisected until the mix has a wanted entropy, or until no source is repeated
more often than allowed. A source's documents are then taken in whole passes
over a fixed random order, and the last pass ends where the budget is met, to
within one document.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import stored


BLOCKS = 4096
STEPS = 32  # exponents tried at once; each round narrows the range by this factor
ROUNDS = 5


def source_weights(sources: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None) -> DataFrame:
    """``sources`` (``source``, ``tokens``) with ``weight``: shares to an exponent, adding up to 1.

    With ``entropy``, the exponent gives the mix that many nats, or as near as exponents from 0 to 1
    come. Otherwise it is the smallest at which, with every source used whole at least once, none
    is needed more than ``max_repeats`` times. Sources without tokens get no weight.
    """
    full = sources.where("tokens > 0")
    total = full.agg(F.sum("tokens").alias("t"), F.min("tokens").alias("a"), F.max("tokens").alias("b")).first()
    low, high = 0.0, 1.0
    for _ in range(ROUNDS if total["t"] else 0):
        tried = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        if entropy is None:
            # Passes over a source go as p^(t - 1): the smallest source against the largest.
            enough = [(total["b"] / total["a"]) ** (1 - t) <= max_repeats for t in tried]
        else:
            p = F.col("tokens") / total["t"]
            sums = full.agg(*(F.struct(F.sum(F.pow(p, F.lit(t))).alias("z"), F.sum(F.pow(p, F.lit(t)) * t * F.log(p)).alias("e"))
                              .alias(f"t{i}") for i, t in enumerate(tried))).first()
            enough = [math.log(s["z"]) - s["e"] / s["z"] <= entropy for s in sums]
        first = next((i for i, ok in enumerate(enough) if ok), STEPS)
        low, high = tried[max(first - 1, 0)], tried[first]
    scaled = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / (total["t"] or 1), F.lit(high))).otherwise(0.0)
    return sources.withColumn("weight", scaled / (sources.agg(F.sum(scaled)).first()[0] or 1.0))


def mix_sources(docs: DataFrame, keep: list[str], max_repeats: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None, seed: int = 17) -> DataFrame:
    """How often each document is taken, so that sources have their weights in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns the columns ``keep`` and ``weight``, the
    source's share of the mix; ``place``, the document's place in its source's random order; and
    ``copies``, how often it is taken. ``budget`` is the mix's size in tokens (words between white
    space); left out, it is the smallest that uses every source whole at least once, so no document
    is lost. A null source is a source like others; one without any tokens is taken once. Repeated
    rows with the same doc_id are taken or left together. Columns of ``docs`` outside ``keep`` are ignored.
    """
    assert not {"weight", "place", "copies"} & set(keep)
    # Places are hashes; a source's order is cut into blocks of equal width, whose sums make a small table.
    place = F.xxhash64("doc_id", F.lit(seed))
    block = F.pmod(F.shiftright(place, 52), F.lit(BLOCKS))
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = stored(docs.select("source", words.alias("tokens"), place.alias("place"), block.alias("block")), "sized")
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    weights = stored(source_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, entropy),
                     "weights")
    if budget is None:
        budget = weights.where("weight > 0").agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0
    passes = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(float(budget)) / F.col("tokens")).otherwise(1.0)
    quotas = weights.select("source", "weight", F.floor(passes + 1e-9).alias("passes"), F.greatest(
        (passes - F.floor(passes + 1e-9)) * F.col("tokens"), F.lit(0.0)).alias("rest"))

    # The last pass takes whole blocks while the quota lasts, and then single documents of the next block.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = _by_source(blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))), quotas)
    edge = begun.where("rest > before AND rest < before + tokens").select("source", "block", "before", "rest")
    within = Window.partitionBy("source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = _by_source(sized.withColumnRenamed("block", "own"), edge).where("own = block").withColumn(
        "ahead", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    limits = begun.where("rest > 0 AND rest >= before + tokens").groupBy("source").agg(
        F.max("block").alias("whole_block"), F.lit(None).cast("long").alias("last_block"), F.lit(None).cast("long").alias("last_place")
    ).unionByName(inside.where("ahead < rest").groupBy("source").agg(
        F.lit(None).cast("long").alias("whole_block"), F.max("block").alias("last_block"), F.max("place").alias("last_place"))
    ).groupBy("source").agg(*(F.max(c).alias(c) for c in ("whole_block", "last_block", "last_place")))
    plan = stored(_by_source(quotas, limits, "left").select(
        *(F.col(c).alias(f"_{c}") for c in ("source", "weight", "passes", "whole_block", "last_block", "last_place"))), "plan")
    again = (block <= F.col("_whole_block")) | ((block == F.col("_last_block")) & (place <= F.col("_last_place")))
    copies = (F.col("_passes") + F.coalesce(again, F.lit(False)).cast("long")).cast("int")
    needed = docs.select(*dict.fromkeys([*keep, "doc_id", "source"]))
    return needed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        *keep, F.col("_weight").alias("weight"), place.alias("place"), copies.alias("copies"))


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null included, keeping the left one's column."""
    return left.join(right.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")
