"""Find documents that contain passages of a benchmark.

A document is compared through windows as long as a benchmark item, measured in
five-word shingles.  Each window gets a 64-bit SimHash fingerprint.  Items are
indexed by the eight blocks of theirs, each with every value at most two bits
away: two fingerprints that differ in up to 23 bits must agree that closely in
at least one block, so the index finds all items within that radius.  What it
finds is verified by the exact similarity of the two weighted shingle sets.

A window can only reach the wanted similarity if enough of its shingles occur
in items of its length, so fingerprints are made just for such windows.  The
test loses none: moving a window's start to its next known shingle, or to the
last full window where the text ends sooner, never lowers its similarity.  A
text shorter than an item is compared as one whole window.

Everything is built from DataFrame functions; there is no Python in the tasks.

Defined cases: null and empty texts match nothing, nor do texts and items with
fewer than five words; of repeated items each is reported; of repeated rows one
is reported; empty tables give no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 8  # of eight bits
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1  # within it, some block differs in at most BLOCK_RADIUS bits

# A table is broadcast only up to this many rows; beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are lower-cased and parted by white space."""
    # Splitting on one plain character is several times faster than on a pattern.
    spaced = reduce(lambda column, space: F.replace(column, F.lit(space), F.lit(" ")), "\t\n\x0b\f\r", F.lower(text))
    words = F.filter(F.split(spaced, " "), lambda word: word != "")

    def runs(words: Column) -> Column:
        return F.when(
            F.size(words) >= SHINGLE_WORDS,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                lambda at: F.xxhash64(*(F.get(words, at + k) for k in range(SHINGLE_WORDS))),
            ),
        )

    return F.coalesce(let(words, runs), F.array().cast("array<long>"))


def fingerprint(hashes: Column) -> Column:
    """SimHash: bit k is set if it is set in more than half of the hashes.

    Two bits at a time are counted in the two halves of a long, which hold the
    length of any array.
    """
    spread, halves = 1 + (1 << 31), 1 + (1 << 32)
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def counted(shift: int) -> Column:
        def add(total: Column, value: Column) -> Column:
            pair = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(3).cast("long"))
            return total + (pair * F.lit(spread)).bitwiseAND(F.lit(halves))

        return F.aggregate(hashes, zero, add)

    def majority(shift: int) -> Column:
        def bits(total: Column) -> Column:
            counts = (F.shiftright(total, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF)) for half in range(2))
            set_bits = (F.when(2 * count > F.size(hashes), one).otherwise(zero) for count in counts)
            return reduce(Column.bitwiseOR, (F.shiftleft(bit, shift + half) for half, bit in enumerate(set_bits)))

        return let(counted(shift), bits)

    return reduce(Column.bitwiseOR, map(majority, range(0, 64, 2)))


def block(fingerprint_col: Column, number: Column) -> Column:
    """Eight bits of a fingerprint."""
    shift = (8 * number).cast("int")
    return F.call_function("shiftrightunsigned", fingerprint_col, shift).bitwiseAND(F.lit(0xFF).cast("long"))


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared over all shingles, each counted as often as it occurs.

    Both lists are sorted as one, each value of the left before the same of the
    right, so one pass pairs them off.
    """

    def marked(hashes: Column, side: int) -> Column:
        return F.transform(hashes, lambda value: F.shiftleft(value, 1).bitwiseOR(F.lit(side).cast("long")))

    def state(value: Column, waiting: Column, shared: Column) -> Column:
        return F.struct(value.alias("value"), waiting.cast("int").alias("waiting"), shared.cast("int").alias("shared"))

    def pair_off(total: Column, mark: Column) -> Column:
        value, is_right = F.shiftright(mark, 1), mark.bitwiseAND(F.lit(1).cast("long")) == 1
        waiting = F.when(total["value"] == value, total["waiting"]).otherwise(0)
        paired = is_right & (waiting > 0)
        left_over = waiting + F.when(paired, -1).when(is_right, 0).otherwise(1)
        return state(value, left_over, total["shared"] + paired.cast("int"))

    both = F.sort_array(F.concat(marked(left, 0), marked(right, 1)))
    start = state(F.lit(0).cast("long"), F.lit(0), F.lit(0))
    shared = F.aggregate(both, start, pair_off, lambda total: total["shared"])
    return let(shared, lambda common: common / (F.size(left) + F.size(right) - common))


def sized(frame: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table known to be small; leave the join to Spark otherwise."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item it contains, with the best match.

    ``start_word`` and ``n_words`` place the window in the document, and
    ``similarity`` is that of its five-word shingles with the item's.
    """
    items = stored(
        benchmark.select(F.col(item_col).alias("item_id"), shingles(F.col(item_text_col)).alias("item_shingles"))
        .where(F.size("item_shingles") > 0)
        .withColumns({"length": F.size("item_shingles"), "item_print": fingerprint(F.col("item_shingles"))}),
        "benchmark-items",
    )
    n_items, known = items.count(), items.select(F.explode("item_shingles").alias("shingle"), "length").distinct()
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )

    # Starts of the windows that hold enough shingles of items of their length.
    window_length = F.least("length", "total")
    enough = F.ceil((F.col("length") + window_length) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9).cast("int")
    found = (
        texts.select("doc_id", "text_hash", shingles(F.col("text")).alias("shingles"))
        .select("doc_id", "text_hash", F.size("shingles").alias("total"), F.posexplode("shingles").alias("at", "shingle"))
        .join(sized(known, known.count()), "shingle")
        .groupBy("doc_id", "text_hash", "length")
        .agg(F.sort_array(F.collect_set("at")).alias("hits"), F.max("total").alias("total"))
        .withColumn("enough", enough)
        .select(
            "doc_id",
            "text_hash",
            "length",
            F.array_distinct(
                F.transform(
                    F.filter("hits", lambda at, order: F.get("hits", order + F.col("enough") - 1) < at + F.col("length")),
                    lambda at: F.least(at, F.col("total") - window_length),
                )
            ).alias("starts"),
        )
        .where(F.size("starts") > 0)
        .withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    )
    found = stored(found, "benchmark-windows")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    windows = (
        texts.join(sized(found, found.count()), same)
        .select("doc_id", shingles(F.col("text")).alias("shingles"), "length", "starts")
        .select("doc_id", "shingles", "length", F.explode("starts").alias("start"))
        .select("doc_id", "start", "length", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("window"))
        .withColumn("print", fingerprint(F.col("window")))
    )

    # Every value of a block within the radius of an item's.
    flips = [value for value in range(256) if value.bit_count() <= BLOCK_RADIUS]
    numbers = F.explode(F.array(*map(F.lit, range(BLOCKS))))
    index = (
        items.select("length", "item_id", "item_print", "item_shingles", numbers.alias("block"))
        .withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
        .withColumn("value", block(F.col("item_print"), F.col("block")).bitwiseXOR(F.col("flip").cast("long")))
        .drop("flip", "item_shingles")
    )
    candidates = (
        windows.withColumn("block", numbers)
        .withColumn("value", block(F.col("print"), F.col("block")))
        .join(sized(index, n_items * BLOCKS * len(flips)), ["length", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        # The pair meets in every block that is close enough; the first such one verifies it.
        .where(F.col("block") == _first_close_block(F.col("print"), F.col("item_print")))
        .select("doc_id", "start", F.size("window").alias("length"), "window", "item_id")
    )
    return (
        candidates.join(sized(items.select("item_id", "item_shingles").distinct(), n_items), "item_id")
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item_shingles")))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length")).alias("best"))
        .select(
            "doc_id",
            "item_id",
            F.col("best.similarity").alias("similarity"),
            (-F.col("best.before")).alias("start_word"),
            (F.col("best.length") + SHINGLE_WORDS - 1).alias("n_words"),
        )
    )


def _first_close_block(left: Column, right: Column) -> Column:
    """The lowest block in which two fingerprints differ in at most ``BLOCK_RADIUS`` bits."""
    apart = left.bitwiseXOR(right)
    close = (F.when(F.bit_count(block(apart, F.lit(number))) <= BLOCK_RADIUS, F.lit(number)) for number in range(BLOCKS))
    return F.coalesce(*close)
