"""Mixing sources to target weights, with DataFrame operations only.

Each source's documents are permuted by a hash and dealt into blocks.  A
source's target becomes a quota of whole blocks and a part of one more.  The
quotas of all sources are split between the output shards by a binary tree: at
each node half of the blocks go left, and how many of them come from each source
follows the multivariate hypergeometric distribution, as if the blocks had been
shuffled one by one.  Every shard then takes its own, disjoint run of each
source's blocks and is shuffled by itself.  Only counts go through the tree; a
document finds its shards from its own hash and a table of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.sources.tables import materialize

#: Blocks of each source, and times that the blocks are halved: 2 ** LEVELS shards.
BLOCKS, LEVELS = 256, 4


def _key(id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id))


def _block(id: str, seed: int) -> Column:
    return F.pmod(F.shiftright(_key(id, seed), 20), F.lit(BLOCKS))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, weight, source_size).

    The sources together get ``share`` of their summed sizes, by weight, but
    none more than ``most`` times its own size; what is over goes to the others
    by weight.  Sources without size or weight get 0.
    """
    cap = F.when(F.col("weight") > 0, most * F.col("source_size")).otherwise(0.0)
    rising = W.orderBy(F.expr("try_divide(cap, weight)").asc_nulls_first(), F.col("source").asc_nulls_last())
    everything = rising.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    rows = (
        sizes.withColumn("cap", cap)
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(rising.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(rising.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("full", F.expr("cap * rest <= left * weight"))
    )
    # The first source below its cap sets the level that holds for all that follow it.
    first = F.first(F.expr("IF(full, NULL, try_divide(left, rest))"), ignorenulls=True).over(everything)
    rows = rows.withColumn("level", first)
    return rows.select("source", "weight", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def plan_mix(sized: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Which shards take which blocks: one row for each (source, block).

    ``sized`` has doc_id, source and size, a whole number; ``weights`` has
    source and weight, one row for each source, null among them.  Returns
    source, block, source_size, target, shards (an entry each time that the
    block is taken) and last_key: where it is not null, the last time only takes
    the documents whose hash is not above it.  Rows with the same doc_id are
    taken or left together; null counts as one id.
    """
    keyed = sized.select("source", F.coalesce("size", F.lit(0)).cast("double").alias("size"), _key("doc_id", seed).alias("key"), _block("doc_id", seed).alias("block"))
    blocks = materialize(keyed.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix")
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "name"), F.expr("source <=> name"), "left").select("source", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"), "source_size")
    targets = source_targets(sizes, share, most).withColumnRenamed("source", "name")

    before = F.sum("size").over(W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1))
    quotas = (
        blocks.join(targets, F.expr("source <=> name"))
        .withColumn("rounds", F.expr("CAST(floor(coalesce(try_divide(target, source_size), 0)) AS INT)"))
        .withColumn("need", F.expr("target - rounds * source_size") - F.coalesce(before, F.lit(0.0)))
        .withColumn("times", F.expr("rounds + IF(need > 0, 1, 0)"))
        .withColumn("part", F.expr("need > 0 AND need < size"))
        .drop("name")
    )
    quotas = materialize(quotas, "mix")
    cut = quotas.where("part").select(F.col("source").alias("name"), F.col("block").alias("at"), "need")
    order = W.partitionBy("source", "block").orderBy("key")
    reached = keyed.join(cut, F.expr("source <=> name AND block = at")).withColumn("middle", F.sum("size").over(order) - F.col("size") / 2)
    last = reached.groupBy("name").agg(F.max(F.expr("IF(middle <= need, key, NULL)")).alias("last_key"))
    shards = _shards(quotas, seed).withColumnRenamed("source", "of").withColumnRenamed("block", "number")
    plan = quotas.join(last, F.expr("part AND source <=> name"), "left").join(shards, F.expr("source <=> of AND block = number"), "left")
    none = F.expr(f"IF(part, {-(2**63) + 1}L, NULL)")
    plan = plan.select("source", "block", "source_size", "target", F.coalesce("shards", F.expr("CAST(array() AS array<int>)")).alias("shards"), F.coalesce("last_key", none).alias("last_key"))
    return materialize(plan, "mix")


def _shards(quotas: DataFrame, seed: int) -> DataFrame:
    """(source, block, shards): the tree's share of each source's draws, run by run."""
    draws = quotas.groupBy("source").agg(F.sum("times").cast("int").alias("n"))
    nodes = draws.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")).select(F.lit(0).alias("node"), "sources")
    for _ in range(LEVELS):
        # Deal a node's blocks one by one: each goes left with the chance of the places left there among all places left.
        total = "aggregate(sources, 0, (a, s) -> a + s.n)"
        chance = f"pmod(xxhash64({seed}, node, rest), 1000003) / 1000003D"
        dealt = f"""aggregate(sources, named_struct('open', CAST({total} div 2 AS INT), 'rest', CAST({total} AS INT), 'left', CAST(array() AS array<int>)), (a, s) ->
            transform(array(aggregate(IF(s.n > 0, sequence(1, s.n), array()), named_struct('open', CAST(a.open AS INT), 'rest', a.rest, 'got', 0), (b, i) ->
                IF({chance.replace('rest', 'b.rest')} * b.rest < b.open,
                    named_struct('open', b.open - 1, 'rest', b.rest - 1, 'got', b.got + 1),
                    named_struct('open', b.open, 'rest', b.rest - 1, 'got', b.got)))),
                b -> named_struct('open', b.open, 'rest', b.rest, 'left', concat(a.left, array(b.got))))[0]).left"""
        halves = nodes.withColumn("left", F.expr(dealt))
        halves = halves.select(
            F.explode(
                F.expr(
                    """array(
                    named_struct('node', node * 2, 'sources', transform(sources, (s, i) -> named_struct('source', s.source, 'n', left[i]))),
                    named_struct('node', node * 2 + 1, 'sources', transform(sources, (s, i) -> named_struct('source', s.source, 'n', s.n - left[i]))))"""
                )
            ).alias("half")
        )
        nodes = halves.select("half.*")
    runs = nodes.select(F.col("node").alias("shard"), F.inline("sources")).withColumnRenamed("source", "name")
    end = F.sum("n").over(W.partitionBy("name").orderBy("shard"))
    runs = runs.withColumn("end", end).where("n > 0")
    taken = quotas.where("times > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    taken = taken.withColumn("draw", F.row_number().over(W.partitionBy("source").orderBy("time", "block")))
    placed = taken.join(runs, F.expr("source <=> name AND draw <= end AND draw > end - n"))
    return placed.groupBy("source", "block").agg(F.expr("transform(sort_array(collect_list(struct(time, shard))), x -> x.shard)").alias("shards"))


def take_mix(docs: DataFrame, plan: DataFrame, id: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """Add source_size, target and shards, the shards that take each row, to ``docs``; a row left out has no shard."""
    last = F.expr("last_key IS NOT NULL") & (_key(id, seed) > F.col("last_key"))
    plan = plan.withColumnRenamed("source", "plan source").withColumnRenamed("block", "plan block")
    found = docs.drop("source_size", "target", "shards", "last_key").join(plan, docs[source].eqNullSafe(plan["plan source"]) & (_block(id, seed) == plan["plan block"]))
    found = found.withColumn("shards", F.when(last, F.expr("slice(shards, 1, size(shards) - 1)")).otherwise(F.col("shards")))
    return found.drop("plan source", "plan block", "last_key")


def write_order(taken: DataFrame, id: str = "doc_id", seed: int = 7) -> DataFrame:
    """One row for each time that a row of ``take_mix`` is taken, with its shard, each shard in random order."""
    rows = taken.select("*", F.posexplode("shards").alias("time", "shard")).drop("shards")
    rows = rows.withColumn("place", F.xxhash64(F.lit(seed + 1), F.col(id), "time")).drop("time")
    return rows.repartitionByRange("shard", "place").sortWithinPartitions("shard", "place").drop("place")
