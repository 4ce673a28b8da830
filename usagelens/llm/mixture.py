"""Mixing sources of text to target weights.

The words of each source form one stream, in hashed document order, cut into
blocks of fixed length, shorter ones where a source is small.  The output is a row of slots, one block each, cut into
shards.  How many slots of a shard go to each source is drawn at random, given
the totals that meet the targets (a multinomial draw on the condition of its
sums).  A source's slots pass through pseudorandom permutations of its blocks, a
new one for each time through the source, so no block comes twice before every
block came once.  Slots and blocks then join by index.

Draws depend on hashes of fixed seeds only, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.text import checkpointed, documents

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]+"
#: Parts that a source is split into, so that no task orders a whole source.
_PARTS = 4096
_ROUNDS = 16
_SLOT_RUN = 4096
#: Small sources are cut into this many shorter blocks, so that whole blocks can meet their target too.
_LEAST_BLOCKS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1 (swap-or-not shuffle), different for each seed."""
    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        swap = F.pmod(F.xxhash64(F.greatest(x, partner), turn, *seed), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), step)


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float, block_words: int) -> DataFrame:
    """How many words and slots each source gets, and how long its blocks are.

    ``weights`` go round over the sources in code-point order, null last.  All
    sources together get ``share`` times their size, by weight; none gets more
    than ``most`` times its own size, and the excess goes to the others by weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("source_no", rank).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
    cap, total = most * F.col("source_size"), share * F.sum("source_size").over(Window.partitionBy())
    # By rising cap per weight: a source is capped if, with all before it capped, its part still passes its cap.
    order = Window.orderBy(cap / F.col("weight"), "source_no")
    before = F.sum(cap).over(order) - cap
    rest = F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(order) + F.col("weight")
    level = (total - before) / rest
    capped = ranked.withColumn("capped", level * F.col("weight") >= cap).withColumn("level", level)
    # The first source below its cap fixes the level for all that follow.
    shared = F.min(F.when(~F.col("capped"), F.struct(cap / F.col("weight"), "source_no", "level"))).over(Window.partitionBy())
    target = F.when(F.col("capped"), cap).otherwise(shared["level"] * F.col("weight"))
    length = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / _LEAST_BLOCKS)))
    blocks = F.ceil(F.col("source_size") / length)
    slots = F.when(F.col("source_size") > 0, F.round(blocks * F.col("target") / F.col("source_size"))).otherwise(0)
    counted = (capped.withColumn("target", target).withColumn("n_blocks", blocks).withColumn("n_slots", slots.cast("long"))
               .withColumn("block_words", length))
    return counted.select("source", "source_no", "source_size", "target", "block_words", "n_blocks", "n_slots",
                          (F.sum("n_slots").over(Window.orderBy("source_no")) - F.col("n_slots")).alias("first_slot"),
                          F.sum("n_slots").over(Window.partitionBy()).alias("all_slots"))


def draw_slots(targets: DataFrame, shard_blocks: int) -> DataFrame:
    """One row per output slot: ``shard``, ``position`` and the block (``source_no``, ``block``) that fills it."""
    used = targets.where("n_slots > 0")
    runs = used.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(_SLOT_RUN).cast("long"))))
    # A fixed number of partitions: the runs are few, but each unfolds to thousands of slots.
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(partitions, "source_no", "run").withColumn(
        "slot", F.explode(F.sequence("run", F.least(F.col("run") + _SLOT_RUN, "n_slots") - 1)))
    turn = F.floor(F.col("slot") / F.col("n_blocks"))
    position = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit("output"))
    return slots.select("source_no", permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), "source_no", turn).alias("block"),
                        position.alias("position"), F.floor(position / shard_blocks).alias("shard"))


def cut_blocks(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The documents' parts in each block: ``source_no``, ``block``, ``first_word``, ``n_words`` and the columns of ``sized``.

    ``sized`` has ``source``, ``size`` and ``order_key``, which orders documents
    within their source.  A column ``text`` is cut to the words of each part.
    """
    part = F.pmod("order_key", F.lit(_PARTS))
    numbered = sized.withColumn("part", part).join(
        targets.select(F.col("source").alias("_source"), "source_no", F.col("block_words").alias("_length")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    parts = numbered.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    starts = parts.select("source_no", "part", (F.sum("words").over(
        Window.partitionBy("source_no").orderBy("part")) - F.col("words")).alias("part_start"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("order_key", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (numbered.where("size > 0").withColumn("inside", inside).join(starts, ["source_no", "part"])
              .withColumn("start", F.col("inside") + F.col("part_start")))
    length = F.col("_length")
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)

    def part_of(block: Column, words: Column | None = None) -> Column:
        begin = F.greatest(F.col("start"), block * length) - F.col("start")
        taken = F.least(F.col("start") + F.col("size"), (block + 1) * length) - F.col("start") - begin
        fields = [block.alias("block"), begin.alias("first_word"), taken.alias("n_words")]
        if words is not None:
            fields.append(F.array_join(F.slice(words, (begin + 1).cast("int"), taken.cast("int")), " ").alias("text"))
        return F.struct(*fields)

    parts_of = F.transform(F.sequence(first, last), lambda b: part_of(b))
    if "text" in sized.columns:
        # The outer transform binds the word array to a name, so a text is split once however many blocks it spans.
        words = F.array(F.filter(F.split("text", _SPACE), lambda w: w != ""))
        parts_of = F.transform(words, lambda w: F.transform(F.sequence(first, last), lambda b: part_of(b, w)))[0]
    kept = [c for c in sized.columns if c != "text"]
    return placed.select(*kept, "source_no", F.inline(parts_of))


def fill_slots(parts: DataFrame, slots: DataFrame) -> DataFrame:
    """Join blocks and slots by index.

    Both grow with the corpus, but slots are unfolded from few rows, which Spark
    would take for a table small enough to broadcast.
    """
    return parts.join(slots.hint("merge"), ["source_no", "block"])


def mix(docs: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0, block_words: int = 256,
        shard_blocks: int = 4096) -> DataFrame:
    """The mixed corpus: a row for each part of a document in each slot of the output.

    Returns ``shard``, ``position`` (of the slot in the whole output), ``source``,
    ``doc_id``, ``first_word``, ``n_words`` and ``text`` (those words, joined by one
    space).  Null and empty texts have no words and don't appear.  A null source is
    a source of its own.  Targets are set as in ``source_targets``.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("order_key"))
    targets = checkpointed(source_targets(sized, weights, share, most, block_words))
    return fill_slots(cut_blocks(sized, targets), draw_slots(targets, shard_blocks)).select(
        "shard", "position", "source", "doc_id", "first_word", "n_words", "text")


def mixed_word_counts(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, block_words: int = 256) -> DataFrame:
    """How many words the mix takes from each document.

    Returns per row ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken`` (repeats counted).  No document gives more than ``most`` times its
    size, for a whole ``most``.
    """
    sized = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source",
                                     word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order_key")))
    targets = checkpointed(source_targets(sized, weights, share, most, block_words))
    taken = (fill_slots(cut_blocks(sized, targets), draw_slots(targets, 4096)).groupBy("row")
             .agg(F.sum("n_words").alias("taken")))
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (sized.join(taken, "row", "left").join(per_source, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources weigh 3, 1, 2, ... and the mix is half as large again as the corpus."""
    return mixed_word_counts(documents(spark, folder), weights=[3, 1, 2], share=1.5)
