"""The best friend candidates of everyone, without building every pair of people on long lists.

A person listing ``d`` friends makes ``d(d-1)/2`` pairs, so a few very long lists make most pairs of a graph,
while a top-ten list seldom needs them. Candidates from ordinary lists are counted first. The last of a
person's best ones then sets a bar, and two people can't share more long lists than either of them is on:
only pairs that may still reach the bar are looked up on the long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.friends import DEFAULT_CHUNK, MAX_BROADCAST_KEYS, candidate_order, candidates, out_degrees, unconnected_pairs
from tessera.operators.ordering import dealt, top_k_per_group
from tessera.session import ensure_checkpoint_dir

LONG_LIST = 1000


def _may_rank(most: Column) -> Column:
    """Whether a candidate with at most this many common friends can be ahead of the bar, or there is none."""
    return F.coalesce((most > F.col("bar")) | ((most == F.col("bar")) & (F.col("candidate") <= F.col("bar_name"))), F.lit(True))


def pairs_in_reach(members: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``(person, candidate)`` once for each long list with both, if long lists alone can lift the candidate to the bar.

    ``members`` has a row for each person on each long list: ``src``, ``person``, ``lists`` (how many long lists
    the person is on), ``size`` (of this list), ``bar`` and ``bar_name``. Lists above ``chunk`` are dealt into
    parts, and every part of persons meets every part of candidates in a group of its own.
    """
    parts = F.ceil(F.col("size") / F.lit(chunk)).cast("int")
    own, other = F.pmod(F.xxhash64("person"), parts).cast("int"), F.explode(F.sequence(F.lit(0), parts - 1))
    combinations = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    asking = members.where(F.coalesce(F.col("lists") >= F.col("bar"), F.lit(True)))
    left = asking.select("src", "person", "lists", "bar", "bar_name", own.alias("i"), other.alias("j"))
    right = members.select("src", F.col("person").alias("candidate"), F.col("lists").alias("other_lists"), own.alias("j"), other.alias("i"))
    return (
        dealt(left, combinations, "src", "i", "j").join(dealt(right, combinations, "src", "i", "j"), ["src", "i", "j"])
        .where((F.col("person") != F.col("candidate")) & _may_rank(F.least("lists", "other_lists")))
        .select("person", "candidate")
    )


def top_candidates(edges: DataFrame, k: int = 10, long_list: int = LONG_LIST, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``(person, candidate, n, rank)``: the first ``k`` candidates of everyone, as ``candidate_ranks`` orders them.

    ``long_list`` only decides how the work is done; the rows are the same for every value. ``edges`` should be stored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    long = out_degrees(edges).where(F.col("degree") > long_list).withColumnRenamed("degree", "size")
    marked = edges.join(long, "src", "left").checkpoint(eager=True)
    some = candidates(unconnected_pairs(marked.where("size is null").select("src", "dst"), edges, chunk)).checkpoint(eager=True)
    amount = some.count()

    on_long = marked.where("size is not null").select("src", F.col("dst").alias("person"), "size")
    lists = on_long.groupBy("person").agg(F.count(F.lit(1)).alias("lists")).checkpoint(eager=True)
    few = lists.count() <= MAX_BROADCAST_KEYS
    small, by_person = (F.broadcast, some) if few else (lambda table: table, dealt(some, amount, "person"))
    bars = dealt(by_person.join(small(lists), "person", "left_semi"), amount, "person")
    bars = top_k_per_group(bars, "person", candidate_order(), k).where(F.col("rank") == k)
    bars = bars.select("person", F.col("n").alias("bar"), F.col("candidate").alias("bar_name"))
    listed = lists.join(bars, "person", "left").checkpoint(eager=True)

    # candidates known from ordinary lists: add the long lists that they share, if that can matter
    others = listed.select(F.col("person").alias("candidate"), F.col("lists").alias("other_lists"))
    open_pairs = by_person.join(small(listed), "person").join(small(others), "candidate").where(_may_rank(F.col("n") + F.least("lists", "other_lists")))
    shared = open_pairs.select("person", "candidate").join(on_long.select("src", "person"), "person")
    shared = shared.join(on_long.select("src", F.col("person").alias("candidate")), ["src", "candidate"])
    known = some.unionByName(shared.select("person", "candidate", F.lit(1).cast("long").alias("n")))

    # candidates that only long lists have in common; friends are no candidates
    new = pairs_in_reach(on_long.join(listed, "person"), chunk).select("person", "candidate", F.lit(1).cast("long").alias("n_long"))
    sides = (F.struct(F.col(x).alias("person"), F.col(y).alias("candidate")) for x, y in (("src", "dst"), ("dst", "src")))
    friends = edges.select(F.inline(F.array(*sides)), F.lit(True).alias("friends"))
    every = known.unionByName(new, allowMissingColumns=True).unionByName(friends, allowMissingColumns=True)
    counts = dealt(every, amount, "person").groupBy("person", "candidate").agg(F.sum("n").alias("n"), F.sum("n_long").alias("n_long"), F.max("friends").alias("friends"))
    counts = counts.where("friends is null").select("person", "candidate", F.coalesce("n", "n_long").alias("n"))
    return top_k_per_group(counts, "person", candidate_order(), k)
