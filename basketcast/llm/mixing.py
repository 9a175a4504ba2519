"""Mix the documents of several sources to target weights and deal the mix out over output shards.

Every source gets a number of words to supply.  Its documents form blocks by a hash, and whole blocks are
drawn: each block once for every full pass over the source, then blocks in turn until the rest is reached.
The last block gives only as many documents as are still needed, so a source misses its target by a few
words.  A splitting tree deals the drawn blocks out: each node halves the number of blocks that its shards
get, and how many of them come from which source follows the multivariate hypergeometric distribution, as
if all blocks had been shuffled and cut.  Everything random is a hash of ids and ``seed``; reruns agree.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 4096
BLOCK_DOCUMENTS = 100
CLOSING_DOCUMENTS = 4
SHARD_LEVELS = 5  # at least; a shard is to have no more than about SHARD_WORDS
SHARD_WORDS = 50_000_000
SHARD_BLOCKS = 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source has to supply, from rows (source, size).

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn and share ``SHARE`` times all words.  No
    source supplies more than ``MOST_REPEATS`` times its size; what exceeds that goes to the others by weight.
    Returns source_no, source, source_size, n_documents, target.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "source_no")
    upto, everything = (by_limit.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    # with the sources of lower limits full, the others reach this many words per weight; the first source for
    # which that is within its limit settles the level of all that follow
    level = (SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0)))
    shares = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
              .withColumn("source_no", F.row_number().over(in_order))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                                 (F.col("source_no") - 1) % len(WEIGHTS) + 1))
              .withColumn("most", MOST_REPEATS * F.col("source_size"))
              .withColumn("limit", F.col("most") / F.col("weight"))
              .withColumn("level", level)
              .withColumn("open_level", F.min(F.when(
                  F.col("level") <= F.col("limit"), F.struct("limit", "source_no", "level"))).over(everything)["level"])
              .withColumn("full", F.col("open_level").isNull() | (F.col("limit") < F.col("open_level"))))
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("open_level") * F.col("weight"))
    return shares.select("source_no", "source", "source_size", "n_documents", target.alias("target"))


def _draw(n_all: str, n_own: str, n_left: str, chance: str) -> str:
    """SQL for one hypergeometric draw: how many of ``n_own`` among ``n_all`` blocks are in ``n_left`` of them.

    Starts at the most likely count and adds the relative odds of the counts above and below it, each from its
    neighbour's, until ``chance`` (0 to 1) of their sum is reached.
    """
    top = f"least({n_own}, {n_left})"
    low = f"greatest(0L, {n_left} + {n_own} - {n_all})"
    mode = f"greatest({low}, least({top}, (({n_left} + 1) * ({n_own} + 1)) div ({n_all} + 2)))"
    up = f"(({n_own} - k) * ({n_left} - k) / ((k + 1D) * ({n_all} - {n_own} - {n_left} + k + 1)))"
    down = f"(k * ({n_all} - {n_own} - {n_left} + k) / (({n_own} - k + 1D) * ({n_left} - k + 1)))"

    def walk(end: str, step: str, goal: str) -> str:
        return (f"aggregate(sequence({mode}, {end}), named_struct('odds', 1D, 'sum', 0D, 'passed', 0L), (a, k) -> "
                f"named_struct('odds', a.odds * {step}, 'sum', a.sum + a.odds, "
                f"'passed', a.passed + if(a.sum + a.odds <= {goal}, 1L, 0L)))")

    above, below = f"{walk(top, up, '0D')}.sum", f"({walk(low, down, '0D')}.sum - 1)"
    goal = f"({chance} * ({above} + {below}))"
    return (f"if({goal} < {above}, least({top}, {mode} + {walk(top, up, goal)}.passed), "
            f"greatest({low}, {mode} - {walk(low, down, f'({goal} - {above} + 1)')}.passed))")


def split_quotas(quotas: DataFrame, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """Deal ``quotas`` (source_no, blocks) out over 2 ** ``levels`` shards: shard, source_no, blocks.

    Shards get equal numbers of blocks, but for one.  The numbers of all shards add up to the quotas.
    """
    nodes = quotas.where("blocks > 0").agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("quota")) \
        .select(F.lit(0).cast("long").alias("node"), "quota")
    total = "aggregate(quota, 0L, (a, q) -> a + q.blocks)"
    for level in range(levels):
        chance = f"(pmod(xxhash64({seed}, {level}, node, q.source_no), 1000003) / 1000003D)"
        draw = _draw("s.total", "q.blocks", "s.room", chance)
        halves = f"""aggregate(quota, named_struct('total', {total}, 'room', {total} div 2,
            'left', cast(array() as array<bigint>)),
            (s, q) -> transform(array({draw}), x -> named_struct('total', s.total - q.blocks, 'room', s.room - x,
                                                                 'left', concat(s.left, array(x))))[0]).left"""
        sides = F.expr("""array(
            struct(2 * node as node, zip_with(quota, left, (q, x) -> struct(q.source_no, x as blocks)) as quota),
            struct(2 * node + 1 as node,
                   zip_with(quota, left, (q, x) -> struct(q.source_no, q.blocks - x as blocks)) as quota))""")
        nodes = (nodes.withColumn("left", F.expr(halves)).select(F.explode(sides).alias("side"))
                 .select("side.node", F.expr("filter(side.quota, q -> q.blocks > 0)").alias("quota")))
    return nodes.select(F.col("node").alias("shard"), F.explode("quota").alias("q")).select(
        "shard", "q.source_no", "q.blocks")


def mix_sources(docs: DataFrame, seed: int = 0, row_key: Column | None = None) -> DataFrame:
    """Draw a mix from ``docs`` (doc_id, text, source): one row per row of ``docs``.

    Returns row_key (as given), doc_id, source, size (words of the text, null: 0), source_size, target (words that the source has
    to supply) and shards: the output shard of every copy of the document that the mix takes, at most
    ``MOST_REPEATS``.  A text without words is taken with its block but adds nothing.  Rows that repeat a doc_id
    are drawn each for themselves.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    sizes = materialize(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), (F.lit(None).cast("string") if row_key is None else row_key).alias("row_key"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document-sizes")
    targets = materialize(source_targets(sizes), "source-targets")
    wanted_words = targets.agg(F.sum("target")).first()[0] or 1
    levels = max(SHARD_LEVELS, ceil(log2(max(1, wanted_words / SHARD_WORDS))))
    all_blocks = max(BLOCKS, SHARD_BLOCKS << levels)
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    sources = targets.withColumn("n_blocks", F.ceil(F.least(all_blocks * share, F.col("n_documents") / BLOCK_DOCUMENTS) + 0.5))
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("key", key).withColumn("block", F.pmod("key", "n_blocks")))

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    in_turn = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("block_size").over(in_turn), F.lit(0))
    blocks = materialize(
        placed.groupBy("source_no", "block", "source_size", "target").agg(F.sum("size").alias("block_size"))
        .withColumn("passes", passes)
        .withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size") - before)
        .select("source_no", "block", "passes", F.greatest("wanted", F.lit(0.0)).alias("wanted"),
                (F.col("wanted") >= F.col("block_size")).alias("whole")), "source-blocks")

    copies = blocks.select("source_no", "block", F.explode(F.expr(
        "sequence(0L, passes + if(wanted > 0, 1L, 0L))")).alias("copy"), "passes", "wanted").where(
        "copy < passes + if(wanted > 0, 1L, 0L)")
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "copy"), "block", "copy")
    numbered = copies.withColumn("number", F.row_number().over(permuted).cast("long"))
    quotas = split_quotas(copies.groupBy("source_no").agg(F.count("*").alias("blocks")), levels, seed)
    up_to = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    seats = quotas.withColumn("last", up_to).select(
        "source_no", "shard", F.explode(F.expr("sequence(last - blocks + 1, last)")).alias("number"))
    dealt = (numbered.join(seats, ["source_no", "number"]).groupBy("source_no", "block")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("shards")))
    drawn = materialize(blocks.join(dealt, ["source_no", "block"], "left"), "drawn-blocks")

    in_block = Window.partitionBy("source_no", "block")
    running = F.sum("size").over(in_block.orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    last = placed.join(drawn.where("wanted > 0 and not whole"), ["source_no", "block"]).withColumn("sum", running)
    last = last.withColumn("taken", F.col("sum") <= F.col("wanted"))
    for closing in range(CLOSING_DOCUMENTS):  # only the very last one may exceed what is missing
        missing = F.col("wanted") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).over(in_block)
        left_over = F.abs(F.col("missing") - F.col("size"))
        fits = (F.col("size") <= F.col("missing")) | F.lit(closing == CLOSING_DOCUMENTS - 1)
        nearest = F.row_number().over(in_block.orderBy("taken", ~fits, left_over, "key", "doc_id"))
        last = (last.withColumn("missing", missing).withColumn("nearest", nearest)
                .withColumn("taken", F.col("taken") | ((F.col("nearest") == 1) & fits & (left_over < F.col("missing")))))
    last = last.withColumn("shards", F.when(F.col("taken"), F.col("shards"))
                           .otherwise(F.expr("slice(shards, 1, cast(passes as int))")))
    rest = placed.join(drawn.where("not (wanted > 0 and not whole)"), ["source_no", "block"])
    columns = ["row_key", "doc_id", "source", "size", "source_size", "target",
               F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards")]
    return rest.select(*columns).unionByName(last.select(*columns))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Rows come shard by shard, in an order shuffled within the shard.  Rows that repeat a doc_id, or have none, are taken each for
    itself.
    """
    key = F.concat_ws("-", F.col("doc_id").cast("string"), F.hex(F.xxhash64(*docs.columns)))  # equal for equal rows only
    drawn = mix_sources(docs, seed, key).select(F.col("row_key").alias("key"), F.posexplode("shards").alias("copy", "shard"))
    equal = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc")).withColumn("equal", equal).where("equal = 1")
    return (rows.join(drawn, "key").repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "key", "copy")).select("doc.*"))


def mix_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and taken (words the mix takes, repeats counted)."""
    taken: Column = F.col("size") * F.size("shards")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
