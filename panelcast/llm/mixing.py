"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A source with a target of 1.4 times its
size gives every document once for certain, and 0.4 times its words again by
sampling.  In the sampled part, longer documents have the better chance, since
they hold more connected text.  Documents are ranked by the odds of a random
number over the odds of being included, and taken in this order up to the
target.  One last document or one exchange, whichever fits best, closes the gap.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession, Window

from panelcast.llm.common import WORD, materialize, one_row_per_id, read_documents

WEIGHTS = (5, 2, 1)


def shared_out(amount: float, weights: list[float], limits: list[float]) -> list[float]:
    """``amount`` shared by weight; what exceeds an item's limit is shared again among the others."""
    given, open_ = [0.0] * len(weights), {i for i, most in enumerate(limits) if most > 0}
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if amount * weights[i] / total > limits[i]}
        for i in full or open_:
            given[i] = float(limits[i]) if full else amount * weights[i] / total
        if not full:
            break
        amount -= sum(given[i] for i in full)
        open_ -= full
    return given


def sampling_plan(
    sizes: list[tuple[str | None, int, int]], weights: tuple[float, ...], share: float, most_copies: int, length_power: float
) -> list[tuple[str | None, int, int, float, int, float, float]]:
    """(source, length class, source size, target, certain copies, words to sample, chance) from
    (source, length class, words).

    Sources' weights repeat in order of code points, null last.  Class k holds
    documents of 2^(k-1) to 2^k - 1 words, whose chances are in proportion to
    2^(k * length_power) up to 1, so that the expected words are those to sample.
    """
    classes: dict[str | None, list[tuple[int, int]]] = {}
    for source, k, words in sizes:
        classes.setdefault(source, []).append((k, int(words)))
    names = sorted(classes, key=lambda s: (s is None, s or ""))
    totals = [sum(n for _, n in classes[s]) for s in names]
    targets = shared_out(share * sum(totals), [weights[i % len(weights)] for i in range(len(names))], [most_copies * n for n in totals])
    plan = []
    for source, total, target in zip(names, totals, targets, strict=True):
        whole = int(target // total) if total else 0
        words = [n for _, n in classes[source]]
        sampled = shared_out(target - whole * total, [n * 2.0 ** (k * length_power) for k, n in classes[source]], words)
        plan += [(source, k, total, target, whole, target - whole * total, x / n if n else 0.0) for (k, n), x in zip(classes[source], sampled, strict=True)]
    return plan


def uniform(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the key and seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(2**53)


def sample_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 7,
    length_power: float = 0.25,
) -> DataFrame:
    """(id, size, source_size, target, chance, copies): how often the mix takes each document.

    ``chance`` is that of one copy beyond the certain ones.  It grows with the
    document's length to the ``length_power``; 0 gives all documents of a source the same.

    Null texts have size 0; documents without words are never taken.  A null
    source is a source of its own.  The same ids, sizes and seed give the same
    mix; equal ranks are ordered by id.  Rows that share an id are one document.

    Ranks are summed in 4,096 steps for each source, so that only the one step in
    which the target is reached is put in order: no task sorts a whole source.
    The number of sources is taken to be small enough for the driver.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).dropDuplicates(["id"])
    )
    length = F.length(F.bin("size"))
    plan = sampling_plan(sized.groupBy("source", length).agg(F.sum("size")).collect(), weights, share, most_copies, length_power)
    targets = docs.sparkSession.createDataFrame(
        plan, "s string, length int, source_size long, target double, whole int, rest double, chance double"
    )
    planned = sized.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("s")) & (length == F.col("length"))).drop("s", "length")

    u = uniform(F.col("id"), seed)
    odds = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    rank = F.when(F.col("chance") >= 1, 0.0).when(F.col("chance") > 0, odds)
    # Ranks have no upper end; their share of one more than themselves has.
    step = F.floor(F.col("rank") / (1 + F.col("rank")) * 4096).cast("int")
    ranked = planned.withColumn("rank", rank).withColumn("step", step)
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        ranked.where("rank is not null")
        .groupBy("source", "step")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before <= rest and before + words > rest")
    )
    cut = steps.groupBy("source").agg(F.min_by(F.struct("step", "before"), "step").alias("c")).select(F.col("source").alias("s"), F.col("c.step").alias("cut"), "c.before")
    order = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = (
        ranked.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("cut")))
        .where("rank is not null")
        .withColumn("upto", F.col("before") + F.sum("size").over(order))
    )
    # The first document that no longer fits ends the draw.
    fits = F.col("upto") <= F.col("rest")
    ends = materialize(
        at_cut.groupBy(F.col("source").alias("s"))
        .agg(
            F.min(F.col("rest") - F.greatest("before", F.when(fits, F.col("upto")))).alias("gap"),
            F.min(F.when(~fits, F.struct("upto", "rank", "id", (F.col("upto") - F.col("rest")).alias("excess")))).alias("next"),
        )
    )
    place = F.struct("rank", "id")
    drawn = F.col("rank").isNotNull() & (F.col("next").isNull() | (place < F.struct("next.rank", "next.id")))
    ranked = ranked.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("s")), "left").withColumn("drawn", drawn)
    # One more document closes the gap, or that first one comes in for one already drawn.
    miss = F.abs(F.when(F.col("drawn"), F.col("next.excess")).otherwise(F.col("gap")) - F.col("size"))
    closing = (
        ranked.where((F.col("chance") > 0) & (F.col("chance") < 1) & (F.col("size") > 0) & (miss < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "rank", "id", "drawn", F.col("next.id").alias("other"))).alias("c"))
        .select(F.explode(F.when(F.col("c.drawn"), F.array("c.id", "c.other")).otherwise(F.array("c.id"))).alias("changed"))
    )
    chosen = ranked.join(F.broadcast(closing), F.col("id") == F.col("changed"), "left")
    again = (F.col("drawn") != F.col("changed").isNotNull()).cast("int")
    copies = F.when(F.col("size") > 0, F.col("whole") + again).otherwise(0)
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", "chance", copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns.

    Documents that aren't taken are left out, and a row given twice counts once.  Options as for :func:`sample_copies`.
    """
    docs = one_row_per_id(docs, id_col)
    copies = sample_copies(docs, id_col=id_col, **options).where("copies > 0").select(F.col(id_col).alias("mix_id_"), F.col("copies").alias("mix_copies_"))
    taken = docs.join(copies, F.col(id_col) == F.col("mix_id_"))
    return taken.withColumn("mix_copy_", F.explode(F.sequence(F.lit(1), "mix_copies_"))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    mixed = sample_copies(read_documents(spark, data_dir))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))
