"""Mixing the documents of several sources to target weights, dealt to output shards.

1. Every source gets a target: its weight's share of the mix, but no more than
   a set number of times its own size.  What a small source cannot give is
   shared among the others by weight.
2. A source's documents are cut into blocks by a hash, so that blocks are drawn
   in an order that has nothing to do with the stored one.  The target becomes
   a quota of blocks: whole passes over the source, then single blocks, and of
   the last block the documents that fill what is left.
3. A tree deals the quotas to the shards.  Each node halves its shards and draws
   without replacement how many blocks of every source go left (a multivariate
   hypergeometric draw), so quotas add up exactly on every level and each shard
   is a fair sample of the whole mix.
4. Each shard takes its own run of every source's blocks and is shuffled for itself.

All of it is built-in Spark functions.  Draws come from hashes of a seed, so a
rerun gives the same mix.  Only tables with one row per source or per block
stand between the two reads of the documents' sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.quality_rules import let
from marketlens.llm.rows import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # by the order of the sources' names, repeating
SHARE = 1.5  # size of the mix, in sizes of the input
MOST = 2  # times that a document may be taken
SHARDS = 64
BLOCK_WORDS = 20_000
MAX_BLOCKS = 1_000_000  # larger inputs get larger blocks


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """Size, target and number of blocks per ``source`` of an unordered (source, size) frame.

    A source at its limit gets no more; the others then share by weight what is
    left.  With sources in the order in which they reach their limits, the
    amount per unit of weight rises until the last one that is full, and falls
    after it, so its maximum is the one that holds for all others.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows see one row per source.
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sums.select(
        "*",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)).alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("limit"),
        F.sum("source_size").over(everything).alias("all_sizes"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.col("all_sizes") - F.coalesce(full, F.lit(0.0))) / sharing
    block_words = F.greatest(F.lit(float(BLOCK_WORDS)), F.col("all_sizes") / MAX_BLOCKS)
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).alias("n_blocks"))
    )


def with_blocks(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (source, mark, ...) with their source's target and the ``block`` that each belongs to."""
    joined = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("block", F.pmod(F.xxhash64("mark"), F.col("n_blocks")))


def filling_marks(documents: Column, room: Column) -> Column:
    """Marks of the (mark, size) structs that fill ``room`` words: in the order of the marks, each if it still fits."""
    empty = F.struct(room.alias("room"), F.array().cast("array<bigint>").alias("marks"))

    def take(state: Column, doc: Column) -> Column:
        taken = F.struct((state["room"] - doc["size"]).alias("room"), F.concat(state["marks"], F.array(doc["mark"])).alias("marks"))
        return F.when(doc["size"] <= state["room"], taken).otherwise(state)

    return F.aggregate(F.sort_array(documents), empty, take, lambda state: state["marks"])


def block_quotas(rows: DataFrame) -> DataFrame:
    """What the mix takes of every block of ``rows``, as :func:`with_blocks` gives them.

    ``passes`` counts whole copies.  ``marks`` lists the documents of one more,
    unfinished copy.  ``slot`` is the block's place in its source and
    ``in_source`` the number of blocks there.
    """
    blocks = rows.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    in_order = Window.partitionBy("source").orderBy("block")
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    blocks = blocks.select(
        "source", "block", "words",
        (F.row_number().over(in_order) - 1).cast("long").alias("slot"),
        F.count("*").over(Window.partitionBy("source")).alias("in_source"),
        F.sum("words").over(in_order).alias("until_here"),
        whole.alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("rest"),
    )
    room = F.col("rest") - (F.col("until_here") - F.col("words"))
    blocks = stage(
        blocks.select(
            "source", "block", "slot", "in_source",
            (F.col("whole") + (F.col("until_here") <= F.col("rest")).cast("long")).alias("passes"),
            F.when((room > 0) & (room < F.col("words")), room).alias("room"),
        ),
        "mix_blocks",
    )
    # One block per source at most is taken in part.
    partial = blocks.filter("room is not null").select(F.col("source").alias("of"), F.col("block").alias("at"), "room")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    documents = rows.filter("size > 0").join(partial, same).groupBy("source", "block", "room")
    listed = documents.agg(F.collect_list(F.struct("mark", "size")).alias("documents"))
    marks = listed.select(F.col("source").alias("of"), F.col("block").alias("at"), filling_marks(F.col("documents"), F.col("room")).alias("marks"))
    return blocks.join(marks, same, "left").select(
        "source", "block", "slot", "in_source", "passes", F.coalesce("marks", F.array().cast("array<bigint>")).alias("marks")
    )


def drawn_left(quotas: Column, room: Column, total: Column, node: Column) -> Column:
    """How many of each source's ``quotas`` go to the left half, which has ``room`` for that many of the ``total``.

    Block after block is dealt left with the chance of the room left there over
    the blocks left in all: drawing without replacement.
    """

    def deal(state: Column, _: Column) -> Column:
        chance = F.pmod(F.xxhash64(node, state["total"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
        left = (chance * state["total"] < state["room"]).cast("long")
        return F.struct((state["room"] - left).alias("room"), (state["total"] - 1).alias("total"), (state["n"] + left).alias("n"))

    def of_source(state: Column, quota: Column) -> Column:
        start = F.struct(state["room"].alias("room"), state["total"].alias("total"), F.lit(0).cast("long").alias("n"))
        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        return let(
            F.aggregate(blocks, start, deal),
            lambda dealt: F.struct(dealt["room"].alias("room"), dealt["total"].alias("total"), F.concat(state["left"], F.array(dealt["n"])).alias("left")),
        )

    start = F.struct(room.alias("room"), total.alias("total"), F.array().cast("array<bigint>").alias("left"))
    return F.aggregate(quotas, start, of_source, lambda state: state["left"])


def shard_ends(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """For every (source, quota), where each shard's run of the source's blocks ends (``ends``, by shard)."""
    listed = F.sort_array(F.collect_list(F.struct(F.isnull("source").alias("no_name"), "source", "quota")))
    nodes = quotas.agg(listed.alias("all")).select(
        F.col("all.source").alias("sources"), F.col("all.quota").alias("quotas"),
        F.lit(0).alias("first"), F.lit(shards).alias("n"),
    )
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("n") / 2).cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
        node = F.xxhash64(F.lit(seed), "first", "n")
        left = let(total, lambda t: drawn_left(F.col("quotas"), F.floor(t * half / F.col("n")).cast("long"), t, node))
        nodes = nodes.select("*", F.when(half > 0, left).otherwise(F.col("quotas")).alias("left"), half.alias("half"))
        one = F.struct(F.col("left").alias("quotas"), F.col("first"), F.greatest("half", F.lit(1)).alias("n"))
        rest = F.zip_with("quotas", "left", lambda q, taken: q - taken)
        other = F.struct(rest.alias("quotas"), (F.col("first") + F.col("half")).alias("first"), (F.col("n") - F.col("half")).alias("n"))
        parts = F.when(F.col("half") > 0, F.array(one, other)).otherwise(F.array(one))
        nodes = nodes.select("sources", F.explode(parts).alias("node")).select("sources", "node.*")
    dealt = nodes.select("first", F.explode(F.arrays_zip("sources", "quotas")).alias("of")).select("first", "of.sources", "of.quotas")
    so_far = F.sum("quotas").over(Window.partitionBy("sources").orderBy("first"))
    ends = dealt.select("sources", F.struct("first", so_far.alias("end")).alias("shard"))
    ends = ends.groupBy("sources").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    return ends.select(F.col("sources").alias("source"), F.col("shards.end").alias("ends"))


class SourceMix:
    """What a mix takes of each document; ``of`` and ``documents`` apply it.

    ``docs`` may hold nulls and repeated rows anywhere.  A null source is one
    of its own and comes last; a null text has no words.  Documents without
    words add nothing to any target and follow their block.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = WEIGHTS,
        share: float = SHARE,
        most: float = MOST,
        shards: int = SHARDS,
        seed: int = 1,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        self.docs = docs
        self.source = F.col(source_col).cast("string").alias("source")
        # A document's mark decides its block; equal rows have equal marks.
        self.mark = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("mark")
        size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
        self.sizes = stage(docs.select(F.col(id_col).alias("id"), self.source, self.mark, size.alias("size")), "mix_sizes")
        self.id_col = id_col
        self.targets = stage(source_targets(self.sizes, weights, share, most), "mix_targets")
        blocks = stage(block_quotas(with_blocks(self.sizes, self.targets)), "mix_quotas")
        taken = F.col("passes") + (F.size("marks") > 0).cast("long")
        ends = shard_ends(blocks.groupBy("source").agg(F.sum(taken).alias("quota")), shards, seed)
        ends = ends.withColumnRenamed("source", "of")
        # A copy's place among all of its source's copies tells its shard: pass after pass, block after block.
        copies = F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1)).otherwise(F.array().cast("array<bigint>"))

        def shard(copy: Column) -> Column:
            place = copy * F.col("in_source") + F.col("slot")
            return F.size(F.filter("ends", lambda end: end <= place))

        self.blocks = stage(
            blocks.join(ends, F.col("source").eqNullSafe(F.col("of"))).select(
                F.col("source").alias("of"), F.col("block").alias("at"), "passes", "marks", F.transform(copies, shard).alias("shards")
            ),
            "mix_shards",
        )

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        """``rows`` (source, mark, ...) with the shards of all copies that the mix takes of each."""
        placed = with_blocks(rows, self.targets)
        placed = placed.join(self.blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        taken = F.col("passes") + F.array_contains("marks", F.col("mark")).cast("long")
        return placed.withColumn("shards", F.slice("shards", F.lit(1), taken.cast("int")))

    def of_each(self) -> DataFrame:
        """One row per document: its id, ``size``, ``source_size``, the source's ``target``, ``taken`` words and ``shards``."""
        return self._with_shards(self.sizes).select(
            F.col("id").alias(self.id_col), "size", "source_size", "target",
            (F.col("size") * F.size("shards")).alias("taken"), "shards",
        )

    def documents(self) -> DataFrame:
        """The mix itself: every taken copy as a ``document`` (all columns of the input) with its ``shard``.

        All rows of a shard lie in one partition, in an order of their own.
        """
        rows = self.docs.select(F.struct("*").alias("document"), self.source, self.mark)
        copies = self._with_shards(rows).select("document", "mark", F.posexplode("shards").alias("copy", "shard"))
        shuffled = copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("mark", "copy"))
        return shuffled.select("document", "shard")


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of every document, and for which shards."""
    return SourceMix(read_table(spark, folder, "documents")).of_each()
