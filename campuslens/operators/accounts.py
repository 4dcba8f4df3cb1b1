"""The account tree: parent links, one level down, and any depth up or down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from campuslens.session import checkpointed
from campuslens.sources.merged import materialized

# Cut the plan's lineage with a checkpoint after this many walk steps.
CHECKPOINT_EVERY = 8


def parent_links(accounts: DataFrame) -> DataFrame:
    """(child_id, parent_id) for each account whose parent exists; other links end the walk."""
    ids = accounts.select(F.col("id").alias("parent_id"))
    return (accounts.where(F.col("parent_account_id").isNotNull())
            .select(F.col("id").alias("child_id"), F.col("parent_account_id").alias("parent_id"))
            .join(ids, "parent_id", "left_semi"))


def child_accounts(accounts: DataFrame) -> DataFrame:
    """Direct sub-accounts of every account, one level down."""
    parents = accounts.select(F.col("id").alias("parent_id"),
                              F.col("lms_id").alias("parent_lms_id"))
    return (accounts.join(parents, accounts["parent_account_id"] == parents["parent_id"])
            .select("parent_lms_id", F.col("lms_id").alias("child_lms_id"),
                    F.col("name").alias("child_name"),
                    F.col("workflow_state").alias("child_state")))


def account_closure(accounts: DataFrame) -> DataFrame:
    """Every (descendant_id, ancestor_id, distance) pair, self pairs at distance 0.

    A breadth-first walk up the parent links: step ``d`` extends the pairs
    found at distance ``d - 1`` by one link and keeps only pairs not seen
    before, so the walk ends after the tree's depth and, if links form a
    cycle, each pair keeps its shortest distance.  Each step is one join of
    the frontier (at most one row per account) with the links; the frontier
    is cached and counted once, so no step recomputes the ones before it,
    and a checkpoint cuts the plan every few steps.  Account ids are unique,
    so an account has one parent and the frontier holds at most one pair per
    descendant.
    """
    links = parent_links(accounts).cache()
    seen = accounts.select(F.col("id").alias("descendant_id"),
                           F.col("id").alias("ancestor_id"), F.lit(0).alias("distance")).cache()
    frontier = seen
    step = 0
    while True:
        step += 1
        nxt = (frontier.join(links, frontier["ancestor_id"] == links["child_id"])
               .select("descendant_id", F.col("parent_id").alias("ancestor_id"),
                       (F.col("distance") + 1).alias("distance"))
               .join(seen, ["descendant_id", "ancestor_id"], "left_anti"))
        nxt = checkpointed(nxt) if step % CHECKPOINT_EVERY == 0 else nxt.cache()
        if nxt.count() == 0:
            return seen
        seen = seen.unionByName(nxt)
        if step % CHECKPOINT_EVERY == 0:
            seen = checkpointed(seen)
        frontier = nxt


CLOSURE_SCHEMA = StructType([
    StructField("descendant_id", LongType()), StructField("ancestor_id", LongType()),
    StructField("distance", IntegerType())])


def stored_account_closure(spark: SparkSession, accounts_path: str) -> DataFrame:
    """The closure of the account table at ``accounts_path``, walked once per version of it.

    Reports over the tree share one walk instead of repeating its steps.
    """
    return materialized(spark, accounts_path, "account_closure", account_closure, CLOSURE_SCHEMA)


def with_lms_ids(closure: DataFrame, accounts: DataFrame) -> DataFrame:
    """Closure pairs with the public ids of both ends."""
    d = accounts.select(F.col("id").alias("descendant_id"),
                        F.col("lms_id").alias("descendant_lms_id"))
    a = accounts.select(F.col("id").alias("ancestor_id"), F.col("lms_id").alias("ancestor_lms_id"))
    return closure.join(d, "descendant_id").join(a, "ancestor_id")


def lookup_by_lms_id(accounts: DataFrame, ids: list[int]) -> DataFrame:
    """Accounts with the given public ids, any state."""
    return accounts.where(F.col("lms_id").isin(list(ids)))
