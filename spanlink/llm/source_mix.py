"""Mix sources of documents to target weights, in blocks of equally many words.

Each source's documents are laid end to end in a fixed random order and cut
into blocks.  The output is a number of shards with a fixed number of slots.
Chance decides how many slots of a shard each source fills; a source's draws
then walk through its blocks in pseudorandom order, and start over in another
order once all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlink.llm.words import BLANK, BLANKS, split_words
from spanlink.session import broadcast_if_small, ensure_checkpoint_dir

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
#: Weights of the sources in their order; they repeat for further sources.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
_ROUNDS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target`` for each source of ``sizes`` (source, size).

    The sources, ordered by code point with null last, take turns at the
    weights and share the total size by them.  None gets more than
    ``max_repeats`` times its own size; what is over goes to the others by
    weight.  The windows below see one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1)
    limit = max_repeats * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source_no")  # in the order in which they reach their limits
    everywhere = Window.partitionBy()
    filled = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) - filled) / open_weight
    return (ranked.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))  # it rises until the first source that stays below its limit
            .select("source", "source_no", "source_size", F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target")))


def _shuffled(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, one for each ``key``, puts ``index``.

    In each round an index and its mirror image change places or not, as a hash of the pair decides.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), r, *key), size) - x, size)
        return F.when(F.xxhash64(F.lit(SEED), r, *key, F.greatest(x, mirror)).bitwiseAND(1) == 1, mirror).otherwise(x)

    return F.aggregate(F.array(*(F.lit(r) for r in range(_ROUNDS))), index, swap)


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source_no, shard, slot, draw, block``: the block that each slot of the output takes.

    Every source first gets its share of all slots.  A pseudorandom permutation
    of the slots then says where they lie.  So each shard's counts vary as those
    of a multinomial draw do, while the totals stay within a slot of the targets.
    """
    until, total = Window.orderBy("source_no"), F.sum("target").over(Window.partitionBy())
    reached = F.when(F.col("sum") >= F.col("total") * (1 - 1e-12), F.col("slots")).otherwise(F.round(F.col("sum") / F.col("total") * F.col("slots")).cast("bigint"))
    sources = (targets.where("source_size > 0")
               .select("source_no", F.ceil(F.col("source_size") / block_words).alias("blocks"), F.ceil(total / block_words).alias("slots"),
                       F.sum("target").over(until).alias("sum"), total.alias("total"))
               .withColumn("upper", reached).withColumn("lower", F.coalesce(F.lag("upper").over(until), F.lit(0)))
               .withColumn("n", F.least(F.col("upper") - F.col("lower"), max_repeats * F.col("blocks"))).where("n > 0")
               .withColumn("step", F.ceil(F.sqrt("n"))))  # as many parts as each has draws, for many tasks
    parts = sources.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / F.col("step")))))
    tasks, first = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col("part") * F.col("step")
    draws = parts.repartition(tasks, "source_no", "part").withColumn("draw", F.explode(F.sequence(first, F.least(first + F.col("step"), "n") - 1)))
    turn, place = F.floor(F.col("draw") / F.col("blocks")), _shuffled(F.col("lower") + F.col("draw"), F.col("slots"))
    return (draws.withColumn("place", place)
            .select("source_no", F.floor(F.col("place") / shard_slots).alias("shard"), (F.col("place") % shard_slots).alias("slot"), "draw",
                    _shuffled(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block")))


def _laid_out(docs: DataFrame, targets: DataFrame, lanes: int) -> DataFrame:
    """``docs`` (id, source, size, ...) with the position ``first`` of each one's first word within its source.

    Documents are dealt over lanes by the hash of their id, so that a large
    source is laid out by many tasks; lanes follow each other.
    """
    lane = F.pmod(F.xxhash64("id", "size"), F.lit(lanes)).cast("int")
    known = docs.join(broadcast_if_small(targets), docs["source"].eqNullSafe(targets["source"])).drop(targets["source"]).withColumn("lane", lane)
    within = Window.partitionBy("source_no", "lane").orderBy(F.xxhash64(F.lit(SEED), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("first", F.coalesce(F.sum("size").over(within), F.lit(0)))
    earlier = Window.partitionBy("source_no").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_starts = (known.groupBy("source_no", "lane").agg(F.sum("size").alias("n"))
                   .select("source_no", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lane_first")))
    return placed.join(lane_starts, ["source_no", "lane"]).withColumn("first", F.col("first") + F.col("lane_first")).drop("lane", "lane_first")


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(split_words(text)).cast("bigint").alias("size"))


def _lanes(docs: DataFrame) -> int:
    """As many lanes as each has documents."""
    return max(1, int(docs.count() ** 0.5))


def mix_shares(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
               weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes: ``id_col, size, source_size, target, taken, first_shard``, one row for each row.

    Sizes are in words; ``taken`` counts repeated words as often as they are
    used, at most ``max_repeats`` times, and ``first_shard`` is
    the first output shard that holds some of them.  Texts without words, null
    ones included, have size 0 and are not taken.  A null source is a source of its
    own.  Equal input gives equal results in every run; where ids repeat,
    it may vary which of their rows is taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, id_col, source_col, text_col).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sized, weights, max_repeats).checkpoint()
    uses = draw_slots(targets, block_words, max_repeats=max_repeats).groupBy("source_no", "block").agg(
        F.count("*").alias("uses"), F.min("shard").alias("first_shard"))
    end = F.col("first") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / block_words), F.floor((end - 1) / block_words)))
    pieces = _laid_out(sized, targets, _lanes(sized)).withColumn("block", F.explode_outer(blocks))
    words = F.least(end, (F.col("block") + 1) * block_words) - F.greatest("first", F.col("block") * block_words)
    return (pieces.join(uses.hint("merge"), ["source_no", "block"], "left")  # it grows with the documents, which its estimate doesn't tell
            .groupBy("row", "id", "size", "source_size", "target").agg(
                F.sum(F.coalesce(words * F.col("uses"), F.lit(0))).alias("taken"), F.min("first_shard").alias("first_shard"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "first_shard"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed text: ``shard, slot, source``, the ids of the documents in the block as ``doc_ids``, and ``text``.

    Slots are ordered at random within their shard.  White space within a
    document is kept; a line break parts documents.  Documents without words
    don't appear.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, id_col, source_col, text_col).checkpoint()
    targets = source_targets(sized, weights, max_repeats).checkpoint()
    with_text = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.ltrim(F.col(text_col), F.lit(BLANKS)).alias("text"))
    with_text = with_text.withColumn("size", F.size(split_words(F.coalesce("text", F.lit("")))).cast("bigint")).where("size > 0")
    laid = _laid_out(with_text, targets, _lanes(sized))
    end = F.col("first") + F.col("size")
    words = F.split("text", f"(?<={BLANK})(?!{BLANK})")  # each with the white space behind it
    cut = laid.withColumn("words", words).select(
        "source_no", "source", "id", "first",
        F.explode(F.transform(F.sequence(F.floor(F.col("first") / block_words), F.floor((end - 1) / block_words)), lambda block: F.struct(
            block.alias("block"),
            F.array_join(F.slice("words", (F.greatest(block * block_words - F.col("first"), F.lit(0)) + 1).cast("int"),
                                 (F.least(end, (block + 1) * block_words) - F.greatest("first", block * block_words)).cast("int")), "").alias("text")))).alias("piece"))
    blocks = (cut.groupBy("source_no", F.col("piece.block").alias("block"))
              .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("first", "id", F.col("piece.text").alias("text")))).alias("parts"))
              .select("source_no", "block", "source", F.col("parts.id").alias("doc_ids"), F.array_join(F.col("parts.text"), "\n").alias("text")))
    return (blocks.join(draw_slots(targets, block_words, max_repeats=max_repeats).hint("merge"), ["source_no", "block"])
            .select("shard", "slot", "source", "doc_ids", "text"))
