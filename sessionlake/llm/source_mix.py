"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.llm.storage import materialize, with_results

WORD = r"[^\x20\x09-\x0D]+"

#: Steps into which the ranks of a source are summed before the step holding the cut is looked at document by document.
STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for every source of ``sizes`` (``source``, ``size``).

    Sources in code point order, NULL last, have the given weights in turn and share ``share`` times all
    sizes. No target exceeds ``most`` times its source's size; what lies above is shared again by weight.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))) \
        .withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1),
                      "cap": F.col("source_size") * F.lit(float(most))})
    left = F.lit(float(share)) * F.sum("source_size").over(every) \
        - F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # A source is full if its cap is reached when those that fill up before it are full.
    level = F.max(F.when(F.col("cap") * F.col("open_weight") > F.col("left") * F.col("weight"),
                         F.col("left") / F.col("open_weight"))).over(every)
    return sources.withColumns({"left": left, "open_weight": open_weight}).withColumn("level", level) \
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                preference: Column | None = None, seed: int = 1) -> DataFrame:
    """How often each document goes into a mix whose sources have given weights, counted in words.

    Every document gets the whole copies that its source's target holds for all its documents. For the
    rest of the target, a document's inclusion odds are those of the source's remaining share times
    ``preference`` (positive; 1 for all by default). Documents are ranked by random odds divided by
    inclusion odds and taken from the lowest rank on until the target is reached, to within half the
    last document. The draw depends on ``seed``, ``doc_id`` and ``text`` alone, so reruns agree; rows
    alike in these go in or stay out together.

    Returns the input's columns and ``size`` (words; 0 for NULL), ``source_size``, ``target``, ``copies``
    and ``taken`` (``copies`` times ``size``), which replace input columns of those names.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    measured = {"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                "odds": draw / (1 - draw) / (F.lit(1.0) if preference is None else preference.cast("double"))}
    slim = materialize(documents.select("source", *[column.alias(name) for name, column in measured.items()]), "sizes")
    share_of = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(source_targets(slim, weights, share, most).withColumn("whole", F.floor(share_of))
                          .withColumn("part", share_of - F.col("whole")), "targets")

    def rank(odds, part):
        """Random odds over inclusion odds, brought into 0..1 without changing the order."""
        ratio = odds * (1 - part)
        return ratio / (ratio + part)

    ranked = slim.where("size > 0").join(targets.where("part > 0"), slim["source"].eqNullSafe(targets["source"])) \
        .select(targets["source"], "size", (F.col("part") * F.col("source_size")).alias("wanted"), rank(F.col("odds"), F.col("part")).alias("rank")) \
        .withColumn("step", F.floor(F.col("rank") * STEPS))

    def summed_before(key):
        order = Window.partitionBy("source").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("words").over(order), F.lit(0))

    steps = ranked.groupBy("source", "wanted", "step").agg(F.sum("size").alias("words")) \
        .withColumn("before", summed_before("step")) \
        .where((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("words")))
    steps = steps.select(F.col("source").alias("of"), F.col("step").alias("last_step"), F.col("before").alias("earlier"))
    cuts = ranked.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("last_step"))) \
        .groupBy("source", "wanted", "step", "earlier", "rank").agg(F.sum("size").alias("words")) \
        .withColumn("middle", F.col("earlier") + summed_before("rank") + F.col("words") / 2) \
        .groupBy(F.col("source").alias("of"), "step") \
        .agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("last"))
    plan = materialize(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                       .select(F.col("source").alias("of"), "source_size", "target", "whole", "part", "step", "last"), "plan")

    whole = documents.select(F.struct("*").alias("input"), *[column.alias(name) for name, column in measured.items()])
    own = rank(F.col("odds"), F.col("part"))
    copies = F.col("whole") + F.when((own < F.col("step") / STEPS) | (own <= F.col("last")), 1).otherwise(0)
    return with_results(whole.join(plan, F.col("input.source").eqNullSafe(F.col("of"))), documents.columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies,
        "taken": copies * F.col("size")})
