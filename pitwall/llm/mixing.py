"""Mix sources to target weights that may change over a training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each source is dealt into so many slots, so that a large one is never sorted as a whole.
SLOTS = 4096
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def _key(source: Column) -> Column:
    """Tells sources apart, the missing one included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def rotating_weights(docs: DataFrame, source: str, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for mix_sources: the given ones in turn, to sources in order of their code points, null last."""
    sources = docs.select(source).distinct()
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    turn = F.pmod(rank - 1, F.lit(len(weights))) + 1
    return sources.select(source, F.array(F.element_at(F.array(*map(F.lit, weights)), turn)).alias("weights"))


def mix_sources(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Choose how many words a training run takes of each document, and when.

    `weights` holds one row for each source with an array of its weights in
    equally long phases of the run (all arrays of one length, none negative).
    In each phase the sources share the words by weight, and together they get
    as many words as all documents have. A source's target stops at
    `max_repeats` times its size; the excess is shared anew by weight. Sources
    without weights count as weight 0.

    Adds size (words between ASCII white space; 0 for null), source_size, target
    (double), taken (words taken, repeats counted) and positions (the point of
    the run, 0 to 1, at which each pass over the document falls); columns of
    those names are replaced. A source is read in a fixed shuffled order as
    often as its target asks; only the first words count of the document at
    which the target is reached. Equal rows are documents of their own; those
    with a null source form one source. Reruns give the same mix.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "positions")
    order = F.xxhash64(F.col(id), F.lit(17))
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": _key(F.col(source)),
        "_slot": F.pmod(order, F.lit(SLOTS)),
    })
    slots = sized.groupBy("_source", "_slot").agg(F.sum("size").alias("_slot_size"))
    through = Window.partitionBy("_source").orderBy("_slot")
    slots = slots.withColumn("_through", F.sum("_slot_size").over(through))
    joined = slots.join(_targets(slots, weights, source, max_repeats), "_source")
    rows = sized.join(joined, ["_source", "_slot"])

    inside = Window.partitionBy("_source", "_slot").orderBy(order, id, "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_through") - F.col("_slot_size") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    rows = rows.withColumn("_start", start)
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lambda k: F.col("_start") + k * F.col("source_size"))
    passes = F.filter(passes, lambda at: at < F.floor("target"))
    taken = F.aggregate("_passes", F.lit(0).cast("long"), lambda total, at: total + F.least(F.col("size"), F.floor("target") - at))
    rows = rows.withColumn("_passes", F.when(F.col("size") > 0, passes).otherwise(F.array().cast("array<long>")))
    return rows.select(
        *docs.columns, "size", "source_size", "target", taken.alias("taken"),
        F.transform("_passes", lambda at: _when(at / F.col("target"), F.col("_demand"))).alias("positions"),
    )


def _when(share: Column, demand: Column) -> Column:
    """The point of the run at which a source's demand reaches a share of its whole; `demand` has it at the end of each phase."""
    phase = F.least(F.size(F.filter(demand, lambda d: d <= share)), F.size(demand) - 1)
    before = F.coalesce(F.get(demand, phase - 1), F.lit(0.0))
    return (phase + (share - before) / (F.get(demand, phase) - before)) / F.size(demand)


def _targets(slots: DataFrame, weights: DataFrame, source: str, max_repeats: int) -> DataFrame:
    """Per source its size, its target, and the part of its demand due by the end of each phase."""
    phases = weights.select(_key(F.col(source)).alias("_source"), F.posexplode("weights").alias("_phase", "_weight"))
    total = F.sum("_weight").over(Window.partitionBy("_phase"))
    phases = phases.withColumn("_share", F.coalesce(F.try_divide(F.col("_weight"), total), F.lit(0.0)))
    by_phase = Window.partitionBy("_source").orderBy("_phase")
    whole = F.sum("_share").over(Window.partitionBy("_source"))
    demand = phases.withColumn("_due", F.sum("_share").over(by_phase) / F.greatest(whole, F.lit(1e-300)))
    demand = demand.groupBy("_source").agg(
        F.sum("_share").alias("_weight"), F.transform(F.array_sort(F.collect_list(F.struct("_phase", "_due"))), lambda d: d["_due"]).alias("_demand")
    )
    sizes = slots.groupBy("_source").agg(F.sum("_slot_size").alias("source_size")).join(demand, "_source", "left")
    sizes = sizes.withColumn("_weight", F.coalesce("_weight", F.lit(0.0))).withColumn("_most", (max_repeats * F.col("source_size")).cast("double"))
    # Sources reach their limit in order of limit / weight; what is left is shared by those after them.
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy(F.try_divide(F.col("_most"), F.col("_weight")).asc_nulls_last(), "_source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    # That level rises up to the first source that stays below its limit, and falls after it.
    levels = sizes.withColumn("_level", level).withColumn("_level", F.coalesce(F.max("_level").over(every), F.lit(0.0)))
    target = F.least("_most", F.col("_level") * F.col("_weight"))
    return levels.select("_source", "source_size", target.alias("target"), F.coalesce("_demand", F.array(F.lit(1.0))).alias("_demand"))


def in_training_order(mix: DataFrame) -> DataFrame:
    """One row for each pass over a document, with its position, range-sorted by it; documents not taken are left out."""
    passes = mix.withColumn("position", F.explode("positions")).drop("positions")
    return passes.repartitionByRange("position").sortWithinPartitions("position")
