"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form one stream of words that is cut into equal blocks.
The mix is a sequence of slots. Slot ``i`` gets the fractional part of ``i`` times the golden ratio,
and the source whose stretch of the cumulative weights holds that point fills the slot. A source's
slots, ranked, take its blocks in turn and start over when it is used up. Any stretch of the mix
therefore holds every source in nearly its target share. Everything is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import use_checkpoints

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949  # the golden ratio's fractional part
_CHUNK = 1 << 16  # slots that are numbered and ranked together
_CELLS = 4096  # grid over the cumulative weights
_BEFORE = (Window.unboundedPreceding, -1)


def _sum_before(df: DataFrame, cell: Column, order: Sequence[str], value: Column,
                name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that come earlier in the row's source.

    ``cell`` divides each source into stretches that follow ``order``. Sums per stretch give every
    stretch its start, so that a source with a third of all rows is spread over many tasks. Both sides
    are already dealt by stretch, so they are merged; neither is sent whole to every worker.
    """
    df = df.withColumn("__cell", cell)
    starts = df.groupBy("key", "__cell").agg(F.sum(value).alias("__sum"))
    starts = starts.select("key", "__cell", F.coalesce(F.sum("__sum").over(
        Window.partitionBy("key").orderBy("__cell").rowsBetween(*_BEFORE)), F.lit(0)).alias("__from"))
    within = Window.partitionBy("key", "__cell").orderBy(*order).rowsBetween(*_BEFORE)
    return (df.withColumn("__in", F.coalesce(F.sum(value).over(within), F.lit(0)))
              .join(starts.hint("merge"), ["key", "__cell"])
              .withColumn(name, F.col("__from") + F.col("__in"))
              .drop("__cell", "__from", "__in"))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float,
                   max_repeats: int) -> DataFrame:
    """Add each source's ``target`` to ``sizes``, one row per source with ``key`` and ``source_size``.

    ``budget_share`` of all words is shared by weight; sources in order of ``key`` weigh
    ``weights``, repeating. A target stops at ``max_repeats`` times its source's size, and what is
    over goes to the others by weight until none is above. In order of room per weight the capped
    sources come first, so running sums give the level at which the others settle.
    """
    all_rows = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(all_rows.orderBy("key")) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    cap = (max_repeats * F.col("source_size")).cast("double")
    by_room = all_rows.orderBy(cap / F.col("weight"), "key")
    budget = budget_share * F.sum("source_size").over(all_rows)
    used = F.coalesce(F.sum(cap).over(by_room.rowsBetween(*_BEFORE)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    sizes = sizes.withColumn("__level", (budget - used) / weight_left)
    settled = F.max(F.when(F.col("__level") * F.col("weight") <= cap, F.col("__level"))).over(all_rows)
    return sizes.withColumn("target", F.least(F.coalesce(settled * F.col("weight"), cap), cap)).drop("__level")


def _plan(targets: DataFrame, block_words: int) -> DataFrame:
    """Blocks of each source, slots it needs, and words its last slot takes of its block."""
    goal, size = F.round("target").cast("long"), F.col("source_size")
    plan = targets.where(size > 0).withColumns({
        "blocks": F.ceil(size / block_words), "passes": F.floor(goal / size), "rest": goal % size})
    return plan.select(
        "key", "blocks", (F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)).alias("slots"),
        F.when(F.col("rest") % block_words > 0, F.col("rest") % block_words).alias("last_words")).where("slots > 0")


def mixing_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mix as one row per slot: ``slot``, ``key``, the ``block`` it takes, and ``words``.

    ``words`` is NULL where the whole block is taken, and the number of its first words for the
    slot that completes the source's target.
    """
    plan = _plan(targets, block_words)
    ends = Window.partitionBy(F.lit(0)).orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    shares = plan.select("*", F.sum("slots").over(ends).alias("upto"),
                         F.sum("slots").over(Window.partitionBy(F.lit(0))).alias("all"))
    shares = shares.select(*plan.columns, ((F.col("upto") - F.col("slots")) / F.col("all")).alias("low"),
                           (F.col("upto") / F.col("all")).alias("high"))
    # The grid turns the search for the stretch that holds a point into an equi-join.
    shares = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    slots = (plan.agg(F.sum("slots").alias("n")).where("n > 0")
                 .select("n", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / _CHUNK))).alias("chunk"))
                 .repartition("chunk")
                 .select("chunk", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.least(F.lit(_CHUNK), F.col("n") - F.col("chunk") * _CHUNK) - 1)).alias("at")))
    # Multiplying chunk and place apart keeps the fraction exact in schedules of any length.
    point = F.col("chunk") * (_CHUNK * GOLDEN % 1.0) + F.col("at") * GOLDEN
    slots = slots.select((F.col("chunk") * _CHUNK + F.col("at")).alias("slot"), (point - F.floor(point)).alias("point"))
    # Slots come from a single row, so they look small to the optimizer, which would send all of them through
    # the driver to every worker. Merging keeps them where they are, however long the mix is.
    slots = (slots.withColumn("cell", F.floor(F.col("point") * _CELLS)).hint("merge").join(shares, "cell")
                  .where("low <= point AND point < high").select("slot", *plan.columns))
    slots = _sum_before(slots, F.floor(F.col("slot") / _CHUNK), ["slot"], F.lit(1), "rank")
    # Points miss a share by a few slots at most. Surplus slots are left out; missing ones follow.
    given = slots.groupBy("key").agg(F.count("*").alias("given"))
    everyone = F.sum("slots").over(Window.partitionBy(F.lit(0)))
    missing = (plan.withColumn("all", everyone).join(given, "key", "left").withColumn("given", F.coalesce("given", F.lit(0)))
                   .where("given < slots")
                   .select("all", *plan.columns, F.explode(F.sequence(F.col("given"), F.col("slots") - 1)).alias("rank"))
                   .select((F.col("all") + F.col("rank")).alias("slot"), *plan.columns, "rank"))
    return (slots.unionByName(missing).where("rank < slots")
                 .select("slot", "key", (F.col("rank") % F.col("blocks")).alias("block"),
                         F.when(F.col("rank") == F.col("slots") - 1, F.col("last_words")).alias("words")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5,
                  max_repeats: int = 2, block_words: int = 512, seed: int = 17, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source", carry: Sequence[str] = ()) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``id_col``, ``size`` (words in the text), ``source_size``, ``target``, ``taken``, ``slots``
    and the columns named in ``carry``, which can be sorted and tell apart rows that share an id.
    ``slots`` says where in the mix the document begins, each time that it is taken.
    ``taken`` counts repeats: 1.5 times the size means one whole pass and half of another. Sources
    rank by code point with NULL last; NULL is a source of its own. NULL, empty and blank texts
    have size 0 and nothing is taken. The shuffled order depends on the ids and ``seed`` alone, so
    reruns agree. Repeated rows count as documents of their own.
    """
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    # "0" and "1" in front sort NULL behind every name and keep it apart from the empty name.
    key = F.coalesce(F.concat(F.lit("0"), docs[source_col]), F.lit("1"))
    rows = docs.select(docs[id_col].alias("id"), key.alias("key"), size.alias("size"),
                       F.xxhash64(docs[id_col], F.lit(seed)).alias("place"), *[docs[c] for c in carry])
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    # One row per source, used in many places: kept, so that the texts are counted once for all of them.
    use_checkpoints(docs.sparkSession)
    targets = source_targets(sizes, weights, budget_share, max_repeats).checkpoint()
    uses = (mixing_schedule(targets, block_words).groupBy("key", "block")
            .agg(F.count(F.when(F.col("words").isNull(), 1)).alias("whole"),
                 F.coalesce(F.max("words"), F.lit(0)).alias("part"), F.sort_array(F.collect_list("slot")).alias("slots")))
    rows = _sum_before(rows, F.shiftright("place", 52), ["place", "id", "size", *carry], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    parts = rows.where("size > 0").select(
        "id", "key", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    low = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    high = F.least(F.col("end") - F.col("block") * block_words, F.lit(block_words))
    taken = (parts.join(uses.hint("merge"), ["key", "block"])
                  .groupBy("id", "start", "key")
                  .agg(F.sum(F.col("whole") * (high - low)
                             + F.greatest(F.least(high, F.col("part")) - low, F.lit(0))).alias("taken"),
                       F.min_by("slots", "block").alias("slots")))
    # A text without words starts where the next one does.
    used = F.when(F.col("size") > 0, F.col("taken"))
    return (rows.join(taken, ["id", "start", "key"], "left").join(targets, "key")
                .select(F.col("id").alias(id_col), "size", "source_size", "target",
                        F.coalesce(used, F.lit(0)).cast("long").alias("taken"),
                        F.when(used > 0, F.col("slots")).alias("slots"), *carry))


def mixed_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents in the order in which the mix takes them, with the columns of ``docs``; see :func:`mix_documents`.

    A document comes once for every time it is begun, at its slot of the schedule, so any long stretch of the
    result holds the sources in nearly their target shares. Where the mix ends inside a document, its
    last copy holds only the words taken, joined by single spaces. Repeated rows are taken each on
    its own.
    """
    # A hash of the whole row tells apart rows that share an id. Rows that are equal throughout can
    # stand for each other, so one of them is joined to what is taken of each.
    columns = docs.columns
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[source_col].alias("source"),
                       F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("mark"))
    taken = mix_documents(rows, id_col="id", carry=["mark"], **options).where("taken > 0").select("id", "mark", "size", "taken", "slots")
    size, total = F.col("size"), F.col("taken")
    copies = F.sequence(F.lit(0).cast("long"), F.floor((total - 1) / size))
    begun = F.transform(copies, lambda i: F.struct(
        F.least(total - i * size, size).alias("words"), F.coalesce(F.get("slots", i.cast("int")), F.element_at("slots", -1)).alias("slot")))
    mixed = rows.select("id", "text", "row", "mark").dropDuplicates(["id", "mark"]).join(taken, ["id", "mark"]).withColumn("copy", F.explode(begun))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("copy.words").cast("int"))
    text = F.when(F.col("copy.words") < size, F.array_join(words, " ")).otherwise(F.col("text"))
    return mixed.orderBy("copy.slot", "mark").select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns])
