"""Mix sources to target weights by fitting exact word budgets.

Every source gets a share of the total by weight, but no more than
``max_repeats`` times its own size; what it cannot take is shared again among
the others.  Documents are counted by exact length.  Whole passes over a source
come first; the remaining budget takes an even share of every length, and a
bounded-knapsack dynamic program over the lengths closes the last gap, so the
words taken meet the budget exactly where any choice of documents can.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.ranks import rank_in_groups
from campuslens.llm.text import word_count
from campuslens.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source, its size and the words it should give.

    Weights repeat over the sources in code-point order, a null source last.
    The level is the number of words per unit of weight at which the uncapped
    sources use up what the capped ones leave; it is the largest of the levels
    found by capping sources one after another, smallest capacity first.
    """
    by_name = Window.orderBy("_no_source", "source")
    by_capacity = Window.orderBy(F.col("_cap") / F.col("_weight"), "_no_source", "source")
    capped = F.coalesce(F.sum("_cap").over(
        by_capacity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(by_capacity.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    position = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_no_source", F.col("source").isNull())
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                position.cast("int") + 1))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_total", F.sum("source_size").over(everything))
            .withColumn("_level", (F.col("_total") - capped) / open_weight)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least("_cap", F.col("_level") * F.col("_weight")).alias("target")))


def fit_budget(lengths: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their sum is the budget.

    ``lengths`` maps a positive length to its number of documents.  Takes an
    even share of each length, then long documents while the gap is wide, then
    solves the rest exactly: bit ``s`` of ``reach`` says that the sum ``s`` can
    be made from the documents seen so far.  If no choice gives the exact
    budget, the nearest sum below it is taken.
    """
    total = sum(length * count for length, count in lengths.items())
    if budget >= total:
        return dict(lengths)
    taken = {length: count * budget // total for length, count in lengths.items()}
    gap = budget - sum(length * count for length, count in taken.items())
    longest_first = sorted(lengths, reverse=True)
    window = 2 * longest_first[0]
    for length in longest_first:
        more = min(lengths[length] - taken[length], max(0, gap - window) // length)
        taken[length] += more
        gap -= more * length
    reach, steps = 1, []
    mask = (1 << (gap + 1)) - 1
    for length in longest_first:
        left, part = min(lengths[length] - taken[length], gap // length), 1
        while left > 0 and not reach >> gap & 1:
            count = min(part, left)
            steps.append((length, count, reach))
            reach |= reach << (length * count) & mask
            left, part = left - count, part * 2
    at = reach.bit_length() - 1
    for length, count, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += count
            at -= length * count
    return taken


def _plan_source(rows: pd.DataFrame) -> pd.DataFrame:
    size, budget = int(rows["source_size"].iloc[0]), round(rows["target"].iloc[0])
    passes = budget // size if size else 0
    counts = {int(s): int(n) for s, n in zip(rows["size"], rows["documents"], strict=True) if s}
    extra = fit_budget(counts, budget - passes * size) if budget > passes * size else {}
    return pd.DataFrame({
        "_source": rows["_source"], "size": rows["size"], "source_size": rows["source_size"],
        "target": rows["target"], "passes": passes,
        "extra": [extra.get(int(s), 0) for s in rows["size"]]})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The documents with how often the mix takes each of them.

    ``docs`` has doc_id, text and source.  Returns doc_id, size (words),
    source_size, target, repeats and taken (``repeats * size``).  Null texts
    and texts of blanks have size 0 and take nothing; a null source is a source
    of its own; repeated rows are documents of their own.  Which documents of a
    length are taken depends on the seed and doc_id only.  An empty table gives
    an empty result.  The plan of a source reads one row for each distinct
    length, never its documents.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    named = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    targets = source_targets(sizes, weights, max_repeats)
    histogram = (sizes.groupBy(named.alias("_source"), "size")
                 .agg(F.count(F.lit(1)).alias("documents"))
                 .join(targets.select(named.alias("_source"), "source_size", "target"), "_source"))
    plan = histogram.groupBy("_source").applyInPandas(
        _plan_source, "_source string, size long, source_size long, target double, "
                      "passes long, extra long")
    ranked = rank_in_groups(sizes.select("doc_id", named.alias("_source"), "size"),
                            ["_source", "size"], ["doc_id"], "_rank", seed)
    repeats = F.when(F.col("size") == 0, 0).otherwise(
        F.col("passes") + (F.col("_rank") < F.col("extra")).cast("long"))
    return (ranked.join(plan, ["_source", "size"])
            .withColumn("repeats", repeats.cast("long"))
            .select("doc_id", "size", "source_size", "target", "repeats",
                    (F.col("repeats") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: dropped, kept or repeated."""
    repeats = mix_sources(docs, weights, max_repeats, seed).where("repeats > 0").groupBy(
        F.col("doc_id").alias("id")).agg(F.max("repeats").cast("int").alias("repeats"))
    # Whole rows are joined as one column, whatever names theirs have.
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    return rows.join(repeats, F.col("row.doc_id").eqNullSafe(F.col("id"))).select(
        "row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")
