"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source gets a target number of words. A document first gets the whole
copies that its source's ratio of target to size makes certain. What is left of
the target is filled by a sample of fixed size: every document has an inclusion
probability, and documents are taken in ascending order of

    random odds / inclusion odds

(the Pareto ranking value) until the words left are used up. Inclusion odds are
the source's odds times the document's own ``preference``.

Random odds come from a hash of ``doc_id`` and a seed, so reruns agree. Rows
that share a ``doc_id`` (null counts as one id) are one document, whose size is
their sum. Documents without words get only the certain copies. A null source
is a source of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.storage import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"
#: Sources are broadcast to documents while there are at most this many.
BROADCAST_SOURCES = 100_000
#: Bins of the ranking value; only the bin where a source's target is reached is sorted.
RANK_BINS = 4096


def count_words(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def allot_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``weight`` and ``source_size``.

    Sources share the sum of all sizes by weight. None gets more than
    ``max_repeats`` times its size; the excess goes to the others by weight. In
    the order of cap over weight the capped sources come first, so the final
    share per unit of weight is the largest that any prefix of caps leaves.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    return (
        sources.where("weight > 0")
        .withColumn("level", (F.sum("source_size").over(everything) - capped) / weights_left)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(cap, F.col("level") * F.col("weight")))
        .drop("level")
    )


def take_in_order(ranked: DataFrame, per_source: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Mark the documents ``inside`` that come before a source's ``to_fill`` words are used up; ``gap`` is what they leave.

    Words are summed up to each bin of the ranking value; only the bin that
    reaches the target is filled document by document.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    up_to = Window.partitionBy("source").orderBy("bin")
    bins = (
        ranked.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"), F.first("to_fill").alias("to_fill"))
        .withColumn("before", F.sum("in_bin").over(up_to) - F.col("in_bin"))
    )
    last_bin = bins.where("before <= to_fill").groupBy(F.col("source").alias("of")).agg(F.max("bin").alias("last_bin"), F.max("before").alias("before"))
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id")
    filled = (
        ranked.join(per_source(last_bin), same).where("bin = last_bin")
        .withColumn("reached", F.col("before") + F.sum("size").over(by_rank))
        .where("reached <= to_fill")
        .groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("last"), F.max("reached").alias("reached"))
    )
    cut = last_bin.join(filled, same, "left").select("of", "last_bin", "last", F.coalesce("reached", "before").alias("reached"))
    at_last = F.coalesce(F.struct("rank", "doc_id") <= F.col("last"), F.lit(False))
    inside = (F.col("bin") < F.col("last_bin")) | ((F.col("bin") == F.col("last_bin")) & at_last)
    return ranked.join(per_source(cut), same).select(*ranked.columns, inside.alias("inside"), (F.col("to_fill") - F.col("reached")).alias("gap"))


def plan_mix(docs: DataFrame, weights: DataFrame, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``source``, ``size`` and, if wanted, ``preference``
    (a positive factor on a document's odds; 1 if absent). ``weights`` has
    ``source`` and ``weight``; other sources are left out. Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    spark = docs.sparkSession
    preference = F.col("preference") if "preference" in docs.columns else F.lit(1.0)
    folder = run_folder(spark, "mix")
    sizes = write_table(
        docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"), preference.alias("preference"))
        .groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size"), F.max("preference").alias("preference")),
        f"{folder}/sizes",
    )
    measured = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    targets = write_table(
        allot_targets(measured.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), max_repeats)
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("certain", F.floor("ratio"))
        .withColumn("to_fill", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumnRenamed("source", "of"),
        f"{folder}/targets",
    )

    def per_source(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    few = targets.count() <= BROADCAST_SOURCES
    same = F.col("source").eqNullSafe(F.col("of"))
    joined = sizes.join(per_source(targets), same).drop("of")

    chance = F.col("ratio") - F.col("certain")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52))
    uniform = (drawn + F.lit(0.5)) / F.lit(float(1 << 52))
    rank = (uniform / (1 - uniform)) / (chance / (1 - chance) * F.col("preference"))
    ranked = joined.where("to_fill > 0 AND size > 0").select(
        "source", "doc_id", "size", "to_fill", rank.alias("rank"), F.floor(F.lit(RANK_BINS) * rank / (1 + rank)).alias("bin")
    )
    # A document too large for the words left stops the order, so the smaller ones behind it get a second turn.
    first = write_table(take_in_order(ranked, per_source), f"{folder}/first")
    behind = first.where("NOT inside AND size <= gap").withColumn("to_fill", F.col("gap")).select(ranked.columns)
    second = write_table(take_in_order(behind, per_source), f"{folder}/second")
    # Of all documents not yet taken, also those larger than the gap that is left, the one that fits it best closes it.
    left = second.groupBy(F.col("source").alias("of")).agg(F.min("gap").alias("left"))
    larger = first.where("NOT inside AND size > gap").join(per_source(left), same, "left").withColumn("gap", F.coalesce("left", "gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        second.where(~F.col("inside")).unionByName(larger.select(second.columns)).where(miss < F.col("gap")).groupBy("source")
        .agg(F.min(F.struct(miss, "doc_id"))["doc_id"].alias("doc_id"))
    )
    inside = first.where("inside").select("doc_id").unionByName(second.where("inside").select("doc_id"))
    extra = inside.unionByName(closing.select("doc_id")).withColumnRenamed("doc_id", "extra")
    return joined.join(extra, F.col("doc_id").eqNullSafe(F.col("extra")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("certain") + F.when(F.col("extra").isNotNull(), 1).otherwise(0)).cast("int").alias("copies"),
    )


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % cycle + 1).alias("weight"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix of all documents by words, with cyclic weights: how many words of each document it takes.

    A document's odds fall with the root of its size, so that a source's last
    words are seldom one huge document's.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    sized = sized.withColumn("preference", 1 / F.sqrt(F.greatest("size", F.lit(1))))
    plan = plan_mix(sized, cyclic_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as ``plan`` (``doc_id``, ``copies``) says."""
    copies = plan.where("copies > 0").select(F.col("doc_id").alias("_planned"), F.col("copies").alias("_copies"))
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_planned")))
    return joined.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
