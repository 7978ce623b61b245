"""Mine phrases whose words stand together more often than their parts would suggest.

Phrases of two to four words are counted exactly, per language:

1. A task takes its texts in shards of bounded size and turns them into a
   sequence of word ids, cut at punctuation.  It builds an FM-index of the
   sequence and one of its reverse.  A phrase is an interval in both, and its
   count is the interval's size.  Extending all intervals by a word, in turn at
   the right and at the left, gives all longer phrases with their counts.
2. Spark adds up the counts of all shards.
3. Only words that are frequent in the whole corpus can be part of a frequent
   phrase, and only frequent pairs of a frequent longer one.  So words are
   counted first, then pairs, then all phrases, and each step leaves out what
   the one before it excludes.  Most pairs are rare, so they are first counted
   by a number made of their words' checksums, which is much smaller than their
   text; pairs that share a number only seem more frequent than they are.
   Tasks get that knowledge as a bit table of fixed size.  In a corpus so large
   that the table is full, it excludes nothing; that costs time, never phrases.

A phrase is scored by its count over the sum of the counts of its two parts, at
the cut where that is lowest.  Phrases that are nearly always part of a longer
one are left out.

Defined cases: a null text counts as empty and a null language as ``und``;
repeated rows count each time; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.common import text_slices
from ridecast.llm.word_arrays import ASCII_LOWER, split_words, suffix_orders

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
NO_LANGUAGE = "und"
LONGEST = 4
SHARD_BYTES = 3 << 20

FILTER_BITS = 1 << 24
MIX = 0x1E3779B97F4A7C15  # makes one key of the checksums of two words

PHRASE = "lang string, phrase string"

Count = Callable[..., Iterator[pa.RecordBatch]]


class FmIndex:
    """Burrows-Wheeler transform of a sequence of ids, with its rows in the order of their ids.

    The sequence ends with an id that occurs once.
    """

    def __init__(self, ids: np.ndarray):
        for order, _ in suffix_orders(ids):
            self.suffixes = order
        self.before = ids[self.suffixes - 1]
        # Rows with the same id keep their order, so a row's place in this list is the usual sum of C and rank.
        size = len(ids)
        self.by_id = (np.sort(self.before.astype(np.int64) * size + np.arange(size)) % size).astype(np.int32)


def _extend(index: FmIndex, here: np.ndarray, other: np.ndarray, sizes: np.ndarray, n_words: int) -> tuple[np.ndarray, ...]:
    """Every phrase by every word before it: its interval here, in the other index, and its size."""
    phrase_at = np.full(len(index.before), -1, np.int32)
    first = np.cumsum(sizes) - sizes
    rows = np.arange(sizes.sum()) + np.repeat(here - first, sizes)
    phrase_at[rows] = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    place = np.flatnonzero(phrase_at[index.by_id] >= 0)
    rows = index.by_id[place]
    phrase, ids = phrase_at[rows], index.before[rows]
    new = np.ones(len(rows), bool)
    new[1:] = (phrase[1:] != phrase[:-1]) | (ids[1:] != ids[:-1])
    at = np.flatnonzero(new)
    phrase, ids, longer = phrase[at], ids[at], np.diff(np.append(at, len(rows)))
    # In the other index the longer phrases follow each other in the order of the added word.
    count = max(1, len(at))
    by_phrase = np.sort(phrase.astype(np.int64) * count + np.arange(len(at))) % count
    passed = np.cumsum(longer[by_phrase]) - longer[by_phrase]
    inside = np.empty(len(at), np.int64)
    inside[by_phrase] = passed - first[phrase[by_phrase]]
    word = ids < n_words
    return place[at][word], (other[phrase] + inside)[word], longer[word]


def shard_phrases(ids: np.ndarray, n_words: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 to ``longest``: all phrases of a sequence as rows of word ids, and their counts.

    Ids from ``n_words`` on are cuts; each occurs once, and the last id is one.
    """
    backwards = np.append(ids[-2::-1], ids[-1])
    reverse, forward = FmIndex(backwards), FmIndex(ids) if longest > 2 else None
    counts = np.bincount(ids)
    at = (np.cumsum(counts) - counts)[:n_words]
    used = counts[:n_words] > 0
    left, right, sizes = at[used], at[used], counts[:n_words][used]
    for length in range(2, longest + 1):
        if length % 2 == 0:
            right, left, sizes = _extend(reverse, right, left, sizes, n_words)
        else:
            left, right, sizes = _extend(forward, left, right, sizes, n_words)
        yield backwards[reverse.suffixes[right][:, None] + np.arange(length - 1, -1, -1)], sizes


def _bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """One bit per bucket of keys, set where one falls; its size does not depend on the data."""
    bucket = keys.select(F.pmod("key", F.lit(bits)).alias("bucket"))
    together = F.bit_or(F.expr("shiftleft(1L, cast(bucket % 32 as int))")).alias("bits")
    rows = bucket.groupBy((F.col("bucket") / 32).cast("int").alias("at")).agg(together).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return table


def _is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    buckets = keys % (32 * len(table))
    return table[buckets >> 5] >> (buckets & 31).astype(np.uint32) & 1 == 1


class Shard:
    """Some texts as one sequence of word ids.  A word of two languages is two words."""

    def __init__(self, texts: pa.RecordBatch):
        found = split_words(texts.column("text"), BLANKS, BREAKS, ASCII_LOWER)
        langs = texts.column("lang").dictionary_encode()
        encoded = found.words.dictionary_encode()
        self.names = langs.dictionary
        spoken = encoded.indices.to_numpy().astype(np.int64) * len(self.names) + langs.indices.to_numpy()[found.text]
        numbered = pa.array(spoken).dictionary_encode()
        distinct, self.ids = numbered.dictionary.to_numpy(), numbered.indices.to_numpy()
        self.words, self.lang = encoded.dictionary.take(pa.array(distinct // len(self.names))), distinct % len(self.names)
        self.opens = found.opens

    def rows(self, phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Phrases, given as rows of word ids, with their language and count."""
        texts = [self.words.take(pa.array(column)) for column in phrases.T]
        joined = pc.binary_join_element_wise(*texts, pa.scalar(b" ", pa.large_binary()))
        spoken_in = self.names.take(pa.array(self.lang[phrases[:, 0]]))
        columns = [spoken_in.cast(pa.string()), joined.cast(pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])

    def pairs(self, words_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word but the last: whether it and the next are frequent and of one piece, and the key of the two."""
        prefixes = [f"{name} ".encode() for name in self.names.to_pylist()]
        checksums = (zlib.crc32(prefixes[of] + word) for of, word in zip(self.lang.tolist(), self.words.to_pylist(), strict=True))
        keys = np.fromiter(checksums, np.int64, len(self.words))
        frequent = _is_set(words_table, keys)[self.ids]
        return frequent[1:] & frequent[:-1] & ~self.opens[1:], keys[self.ids[:-1]] * MIX + keys[self.ids[1:]]


def word_counts(shard: Shard) -> Iterator[pa.RecordBatch]:
    yield shard.rows(np.arange(len(shard.words))[:, None], np.bincount(shard.ids))


def pair_counts(shard: Shard, words_table: np.ndarray) -> Iterator[pa.RecordBatch]:
    joined, keys = shard.pairs(words_table)
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.unique(keys[joined], return_counts=True)], ["key", "count"])


def phrase_counts(shard: Shard, words_table: np.ndarray, pairs_table: np.ndarray) -> Iterator[pa.RecordBatch]:
    joined, keys = shard.pairs(words_table)
    joined &= _is_set(pairs_table, keys)
    if joined.any():
        sequence = _cut(shard.ids, joined, len(shard.words))
        del joined, keys
        yield from (shard.rows(*phrases) for phrases in shard_phrases(sequence, len(shard.words), LONGEST))


def _cut(ids: np.ndarray, joined: np.ndarray, n_words: int) -> np.ndarray:
    """The ids with a cut, an id of its own, after each stretch of joined words; single words are left out."""
    last = np.flatnonzero(np.append(~joined, True))
    sizes = np.diff(np.append(-1, last))
    long_enough = sizes > 1
    kept = ids[np.repeat(long_enough, sizes)]
    ends = np.cumsum(sizes[long_enough])
    return np.insert(kept, ends, n_words + np.arange(len(ends)))


def count_shards(batches: Iterable[pa.RecordBatch], shard_bytes: int, count: Count, *tables: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What ``count`` gives for each shard of the texts."""
    for texts in text_slices(batches, "text", shard_bytes):
        # No name here holds the shard, so its memory is free before the next one is made.
        yield from count(Shard(texts), *tables)


def frequent_phrases(
    texts: DataFrame, least: int, *, shard_bytes: int = SHARD_BYTES, filter_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """Words per language, and all phrases of up to four words that occur ``least`` times, with their counts.

    ``texts`` has the columns lang and text.  The counts are persisted on disk until
    the application ends or ``spark.catalog.clearCache()`` is called.
    """

    def total(count: Count, schema: str, *tables: np.ndarray) -> DataFrame:
        found = texts.mapInArrow(lambda batches: count_shards(batches, shard_bytes, count, *tables), f"{schema}, count long")
        return found.groupBy(*found.columns[:-1]).agg(F.sum("count").alias("count"))

    # The counts stay on the executors' disks as blocks.  To write a local file Hadoop starts a process, which for a
    # moment can count as a second copy of the executor's memory.
    enough = F.col("count") >= least
    words = total(word_counts, PHRASE).persist(StorageLevel.DISK_ONLY)
    frequent_words = words.where(enough)
    words_table = _bit_table(frequent_words.select(F.crc32(F.concat("lang", F.lit(" "), "phrase")).alias("key")), filter_bits)
    pairs_table = _bit_table(total(pair_counts, "key long", words_table).where(enough), filter_bits)
    longer = total(phrase_counts, PHRASE, words_table, pairs_table).where(enough).persist(StorageLevel.DISK_ONLY)
    return words.groupBy("lang").agg(F.sum("count").alias("n")), frequent_words.unionByName(longer)


def mine_phrases(
    docs: DataFrame,
    *,
    least: int = 30,
    top: int = 2000,
    part_of_longer: int = 80,
    lang_col: str = "lang",
    text_col: str = "text",
    **counting: int,
) -> DataFrame:
    """The ``top`` phrases of each language by score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the
    lowest score, and ``n`` all words of the language.  ``most_before`` and
    ``most_after`` count its most frequent extension by a word at the left and
    at the right, if that occurs ``least`` times; a phrase of which
    ``part_of_longer`` percent lie in one of them is left out.  ``counting`` goes
    to :func:`frequent_phrases`.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    totals, counts = frequent_phrases(texts, least, **counting)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    longer = phrases.where(size > 2)
    sides = F.array(
        F.struct(part(F.lit(2), size - 1).alias("phrase"), F.col("a").alias("before"), F.lit(None).cast("long").alias("after")),
        F.struct(part(F.lit(1), size - 1).alias("phrase"), F.lit(None).cast("long").alias("before"), F.col("a").alias("after")),
    )
    extended = longer.select("lang", F.inline(sides)).groupBy("lang", "phrase")
    extended = extended.agg(F.max("before").alias("most_before"), F.max("after").alias("most_after"))
    wide = "decimal(38,0)"
    most = F.coalesce(F.greatest("most_before", "most_after"), F.lit(0)).cast(wide)
    kept = phrases.join(extended, ["lang", "phrase"], "left").where(most * 100 < F.col("a").cast(wide) * part_of_longer)

    cuts = F.transform(
        F.sequence(F.lit(1), size - 1),
        lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest")),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    scored = (
        kept.select("lang", "phrase", "a", "most_before", "most_after", F.inline(cuts))
        .join(firsts, ["lang", "first"])
        .join(rests, ["lang", "rest"])
        .withColumn("score", F.expr("cast(2000000 * cast(a as decimal(38,0)) div (cast(l as decimal(38,0)) + r) as long)"))
        .groupBy("lang", "phrase", "a", "most_before", "most_after")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "most_before", "most_after")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task sorts all phrases of a language.
    parts = scored.withColumn("part", F.crc32("phrase") % 64)
    in_part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    finalists = parts.withColumn("rank", in_part).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = finalists.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "most_before", "most_after")
