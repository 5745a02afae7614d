"""Finding benchmark passages inside documents.

Every window of a document that is as long as a benchmark item and shares at
least one word shingle with the benchmark gets a SimHash fingerprint, and so
does every item. Fingerprints are cut into blocks; two fingerprints that differ
in at most ``RADIUS`` bits differ in at most a quarter of that in one of four
blocks, so looking up every item block with up to that many bits flipped finds
every pair within the radius. The pairs found are then compared exactly, by the
plain and weighted Jaccard similarity of their shingles.

Windows without a common shingle have similarity 0, so leaving them out loses
no match. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm.common import read_corpus, settled

SHINGLE = 5
SIMILARITY = 0.8
#: Fingerprints of 64 bits whose shingle sets have similarity 0.8 differ in 10
#: bits on average; 19 leaves a margin of three standard deviations.
RADIUS = 19
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
#: Distinct benchmark shingles up to which they are sent to every executor
#: (16 bytes each); above it both sides are shuffled.
BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits. A null text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def _shingle_at(source: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(source, at + i) for i in range(SHINGLE)])


def shingles(source: Column) -> Column:
    """Hashes of all runs of five words, repeats included; none if shorter."""
    places = F.when(F.size(source) >= SHINGLE,
                    F.sequence(F.lit(0), F.size(source) - SHINGLE)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda at: _shingle_at(source, at))


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: bit ``i`` is set when most shingle hashes set it."""
    def bit(i: Column) -> Column:
        votes = F.size(F.filter(hashes, lambda h: F.getbit(h, i) == 1))
        return F.when(2 * votes > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast(
            "long"), i)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda acc, i: acc.bitwiseOR(bit(i)))


def _block(print_: Column, number: Column) -> Column:
    shifted = F.call_function("shiftrightunsigned", print_, number * BLOCK_BITS)
    return shifted.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))


def _similarity(own: Column, item: Column, weights: Column) -> Column:
    """Jaccard similarity of two arrays of distinct shingles, weighted or
    plain, whichever is higher.

    ``weights`` holds the weights of the item's shingles, in their order;
    shingles that only the window has weigh as much as the item's on average.
    The plain one keeps near copies whose change falls on the heavy shingles.
    """
    add = lambda acc, x: acc + x
    both = F.aggregate(F.zip_with(item, weights, lambda h, w: F.when(
        F.array_contains(own, h), w).otherwise(F.lit(0.0))), F.lit(0.0), add)
    alone = F.size(F.array_except(own, item))
    whole = F.aggregate(weights, F.lit(0.0), add)
    weighted = both / (whole + alone * whole / F.size(item))
    return F.greatest(weighted, (F.size(own) - alone) / (F.size(item) + alone))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct benchmark items with their shingles, weights and fingerprint.

    A shingle that ``n`` items hold weighs ``1 / n``, so phrases that many
    items share count for less. Items of fewer than five words are too short
    to identify and are left out, as are items without an id.
    """
    items = (benchmark.where(F.col("item_id").isNotNull())
             .select("item_id", words(F.col("text")).alias("words")).distinct()
             .select("item_id", F.size("words").alias("length"),
                     shingles(F.col("words")).alias("all_shingles"))
             .where(F.size("all_shingles") > 0))
    per_shingle = (items.select("item_id", "length", "all_shingles",
                                F.explode(F.array_distinct("all_shingles")).alias("shingle")))
    shared = per_shingle.groupBy("shingle").agg((1 / F.count(F.lit(1))).alias("weight"))
    weighed = (per_shingle.join(shared, "shingle").groupBy("item_id", "length", "all_shingles")
               .agg(F.collect_list(F.struct("shingle", "weight")).alias("weighed")))
    return weighed.select("item_id", "length", "all_shingles",
                          F.col("weighed.shingle").alias("item_shingles"),
                          F.col("weighed.weight").alias("weights"),
                          fingerprint(F.col("all_shingles")).alias("item_print"))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame,
                          similarity: float = SIMILARITY) -> DataFrame:
    """Document passages that repeat a benchmark item.

    Returns ``doc_id``, ``text_key`` (a hash of the text, for documents that
    share an id), ``item_id``, ``start_word`` and ``similarity``: the best
    window for each document and item. Documents without such a passage have
    no row; neither have null or empty texts, and an empty benchmark finds
    nothing. Equal texts are searched once for each copy.
    """
    items = settled(benchmark_items(benchmark), "benchmark-items")
    wanted = items.select("length", F.posexplode("all_shingles").alias("offset", "shingle"))
    wanted = wanted.groupBy("shingle").agg(
        F.collect_set(F.struct("length", "offset")).alias("uses"))
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)

    key = F.xxhash64("text")
    parts = docs.select("doc_id", key.alias("text_key"), words(F.col("text")).alias("words"))
    # The outer form keeps Spark from splitting every text twice, once to see
    # whether there is a word at all.
    places = parts.select("doc_id", "text_key", "words",
                          F.posexplode_outer("words").alias("at", "first_word"))
    hits = (places.where(F.col("at") <= F.size("words") - SHINGLE)
            .withColumn("shingle", F.xxhash64(
                "first_word", *[F.get("words", F.col("at") + i) for i in range(1, SHINGLE)]))
            .join(wanted, "shingle"))
    # A window is one item long and lies where the item would have to begin.
    use = F.explode("uses").alias("use")
    windows = (hits.select("doc_id", "text_key", "words", "at", use)
               .select("doc_id", "text_key", F.col("use.length").alias("length"),
                       F.greatest(F.col("at") - F.col("use.offset"), F.lit(0)).alias("start"),
                       "words")
               .select("doc_id", "text_key", "length", "start",
                       F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
               .distinct())
    printed = settled(windows.withColumn("own", shingles(F.col("window"))).select(
        "doc_id", "text_key", "start", F.array_distinct("own").alias("own"),
        fingerprint(F.col("own")).alias("print")), "benchmark-windows")

    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("number")

    def flipped(block: Column, bits: int) -> Column:
        """The block with every choice of at most ``bits`` of its bits turned."""
        masks = ",".join(str(m) for m in range(1 << BLOCK_BITS) if m.bit_count() <= bits)
        return F.transform(F.split(F.lit(masks), ",").cast("array<long>"),
                           lambda mask: block.bitwiseXOR(mask))

    # One of the blocks differs in at most a quarter of the radius. The windows
    # turn one of these bits, so the items need not list all choices of the rest.
    near = (items.select("item_id", "item_print", numbers)
            .select("item_id", "item_print", "number",
                    F.explode(flipped(_block(F.col("item_print"), F.col("number")),
                                      RADIUS // BLOCKS - 1)).alias("block")))
    prints = printed.select("print").distinct()
    blocks = (prints.select("print", numbers)
              .select("print", "number",
                      F.explode(flipped(_block(F.col("print"), F.col("number")), 1)).alias("block")))
    close = (blocks.join(near, ["number", "block"])
             .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("print", "item_id", "item_print").distinct())
    found = (printed.join(close, "print")
             .join(items.select("item_id", "item_print", "item_shingles", "weights"),
                   ["item_id", "item_print"])
             .select("doc_id", "text_key", "item_id", "start",
                     _similarity(F.col("own"), F.col("item_shingles"), F.col("weights"))
                     .alias("similarity"))
             .where(F.col("similarity") >= similarity))
    best = F.max_by("start", F.struct("similarity", -F.col("start")))
    return (found.groupBy("doc_id", "text_key", "item_id")
            .agg(best.alias("start_word"), F.max("similarity").alias("similarity")))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold one of ``passages``."""
    marked = settled(passages.select(F.col("doc_id").alias("marked_id"),
                                     F.col("text_key").alias("marked_key")).distinct(),
                     "contaminated")
    return docs.join(marked, docs["doc_id"].eqNullSafe(marked["marked_id"])
                     & (F.xxhash64(docs["text"]) == marked["marked_key"]), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark items, with each item's best match."""
    return contaminated_passages(read_corpus(spark, root, "documents"),
                                 read_corpus(spark, root, "benchmark")).drop("text_key")
