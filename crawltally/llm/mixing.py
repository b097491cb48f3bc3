"""Mixing sources to target weights.

Each source's documents are laid end to end and packed into blocks of a fixed
number of words.  Output shards draw how many blocks they take from each source,
and a pseudorandom permutation of the source's block numbers says which ones.
A source that needs more than it has goes through its blocks again in another
order, so no block is taken twice before every other was taken once.

Everything is built from column functions, and no step gathers a source in one
task, however large its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawltally.llm.components import stored

WEIGHTS = (5, 2, 1)  # dealt to the sources in order, again and again
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
BIN_DOCUMENTS = 4096  # documents laid end to end by one task at a time
CHUNK = 10_000

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 32  # of each permutation


def count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(number, source, size, documents, target) from one row for each source.

    Targets share the sum of all sizes by weight.  A target above ``most``
    times its source's size is cut, and the rest is shared again.  That ends
    at one level of words per unit of weight for all sources that aren't cut:
    with sources in the order in which they are cut, the highest level that
    any of them leaves for itself and those after it.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    capped = (numbered.withColumn("weight", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("size") * F.lit(float(most))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    left = F.sum("size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy()))).select(
        "number", "source", "size", "documents", "target")


def permuted(index: Column, size: Column, *seeds) -> Column:
    """A pseudorandom permutation of 0 .. size - 1, for any size.

    Each round pairs all numbers whose sum is its key, and a hash of the pair
    says whether the two swap places."""
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seeds, turn), size) - at, size)
        return F.when(F.xxhash64(*seeds, turn, F.greatest(at, other)) % 2 == 0, at).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


class Mix:
    """A mix of ``docs``, planned without touching their texts again.

    ``documents``: (id, source, size, source_size, target, start), ``start``
    counting the words before a document in its source.
    ``slots``: (shard, number, block), one row for each block of the output.
    ``pieces``: (id, source, shard, skip, words, ...), the part of a document
    in each slot: ``words`` words after the first ``skip``.

    Null texts have no words; null sources are one source, the last.  Rows with
    equal key and source are one document of their joint size.  Extra columns
    are ignored.  An empty table gives an empty mix, and reruns agree.
    """

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weights=WEIGHTS, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 11):
        sized = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
                       .groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
        totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
        sources = stored(source_targets(totals, weights, most).withColumn("blocks", F.ceil(F.col("size") / block_words)).withColumn(
            "taken", F.when(F.col("size") > 0, F.least(F.col("blocks") * most, F.round(F.col("target") * F.col("blocks") / F.col("size")))).otherwise(0).cast("long")), "sources")

        # Lay the documents of each source end to end, in bins of a bounded size.
        bins = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("documents") / BIN_DOCUMENTS))
        named = sources.select("number", F.col("source").alias("name"), F.col("size").alias("source_size"), "documents", "target")
        placed = sized.join(named, sized["source"].eqNullSafe(named["name"])).drop("name").withColumn("bin", bins)
        upto = (Window.unboundedPreceding, -1)
        bin_starts = (placed.groupBy("number", "bin").agg(F.sum("size").alias("bin_size"))
                      .withColumn("bin_start", F.coalesce(F.sum("bin_size").over(Window.partitionBy("number").orderBy("bin").rowsBetween(*upto)), F.lit(0))))
        inside = Window.partitionBy("number", "bin").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id").rowsBetween(*upto)
        self.documents = stored(
            placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(bin_starts.drop("bin_size"), ["number", "bin"])
            .select("id", "source", "number", "size", "source_size", "target", (F.col("bin_start") + F.col("before")).alias("start")), "laid")

        # Deal every source's slots to the output shards: their counts by
        # source are then a multinomial draw with the right totals.
        shards = F.greatest(F.lit(1), F.ceil(F.sum("taken").over(Window.partitionBy()) / SHARD_BLOCKS))
        chunks = (sources.withColumn("shards", shards).where("taken > 0")
                  .select("number", "blocks", "taken", "shards", F.explode(F.expr(f"sequence(0L, taken - 1, {CHUNK}L)")).alias("first")))
        slots = (chunks.repartition("number", "first")
                 .select("*", F.explode(F.expr(f"sequence(first, least(first + {CHUNK - 1}, taken - 1))")).alias("slot")))
        again = F.floor(F.col("slot") / F.col("blocks"))
        self.slots = slots.select(
            F.pmod(F.xxhash64("number", "slot", F.lit(seed + 2)), "shards").alias("shard"), "number",
            permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), "number", again, F.lit(seed)).alias("block"))

        # The parts of each document in the blocks that it lies in.
        first = lambda block: F.greatest(F.col("start"), block * block_words)
        end = F.col("start") + F.col("size")
        self.parts = F.transform(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"), lambda block: F.struct(
            block.alias("block"), (first(block) - F.col("start")).alias("skip"), (F.least(end, (block + 1) * block_words) - first(block)).alias("words")))
        parts = self.documents.where("size > 0").select("id", "source", "number", F.inline(self.parts))
        # Both sides grow with the data, which Spark can't tell from a sequence's length.
        self.pieces = parts.join(self.slots.hint("merge"), ["number", "block"])

    def taken(self) -> DataFrame:
        """(id, source, size, source_size, target, taken) of every document:
        ``taken`` is the number of its words in the mix, repeats counted."""
        sums = self.pieces.groupBy(F.col("id").alias("piece_id"), "number").agg(F.sum("words").alias("taken"))
        same = self.documents["id"].eqNullSafe(sums["piece_id"]) & (self.documents["number"] == sums["number"])
        return self.documents.join(sums, same, "left").select(
            "id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


    def texts(self, docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
        """``docs`` with the text of each part that the mix takes, one row for
        each, so that a document can be there in part, or more than once.
        Documents that it takes nothing of are left out, those without words
        among them.  White space between the words stays."""
        own = self.documents.where("size > 0").select(
            *[F.col(name).alias(f"mix_{name}") for name in ("id", "source", "number")], self.parts.alias("mix_parts"))
        same = (docs[key] == own["mix_id"]) & docs[source].eqNullSafe(own["mix_source"])
        words = F.regexp_extract_all(docs[text], F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
        # The words are bound to a name, lest each part splits the text anew.
        cut = F.get(F.transform(F.array(words), lambda every: F.transform("mix_parts", lambda part: F.struct(
            part["block"].alias("mix_block"), F.rtrim(F.array_join(F.slice(every, (part["skip"] + 1).cast("int"), part["words"].cast("int")), "")).alias("mix_text")))), F.lit(0))
        cut = docs.join(own, same).select(*[docs[name] for name in docs.columns if name != text], "mix_number", F.inline(cut)).where("mix_text <> ''")
        slots = self.slots.select(F.col("number").alias("mix_number"), F.col("block").alias("mix_block"))
        return cut.join(slots.hint("merge"), ["mix_number", "mix_block"]).withColumnRenamed("mix_text", text).select(docs.columns)
