"""Duplicate and contamination searches against brute force, on documents made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridecast.llm import exact_dedup, near_dedup
from ridecast.llm.decontaminate import find_contamination, fingerprint, weighted_similarity


def words(rng, count):
    return ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(count)]


@pytest.fixture(scope="module")
def copies(spark):
    """Texts with near copies at all distances, a group of many copies, and texts too short for a shingle."""
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randint(30, 200))
        for _ in range(rng.randint(1, 6)):
            changed = list(base)
            for _ in range(rng.randint(0, 8)):
                changed[rng.randrange(len(changed))] = "new" + words(rng, 1)[0]
            texts.append(" ".join(changed))
    texts += [texts[0].upper()] * 40 + ["two words", "Two  words", "", None, None]
    rng.shuffle(texts)
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def test_near_duplicates_equal_brute_force(copies):
    rows = {r.doc_id: r.text for r in copies.collect()}
    sets = {}
    for doc_id, text in rows.items():
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    root = {doc_id: doc_id for doc_id in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_dedup.find_near_duplicates(copies, words_each=4).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {k: (root[k], len(sets[k]), root[k] == k) for k in rows}


def test_branching_keeps_the_links_of_large_groups(copies, monkeypatch):
    """With nodes and blocks so small that every group branches, copies still meet."""
    whole = {r.doc_id: r.component_id for r in near_dedup.find_near_duplicates(copies, words_each=4).collect()}
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 3)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    branched = {r.doc_id: r.component_id for r in near_dedup.find_near_duplicates(copies, words_each=4).collect()}
    assert branched == whole


def test_crowded_nodes_keep_their_recall(spark, monkeypatch):
    """Pairs just over the limit among many texts that share a long passage, in nodes far over their bound."""
    rng = random.Random(9)
    passage, texts = words(rng, 120), []
    for _ in range(300):
        own = words(rng, 80)
        changed = [*own[:-14], *words(rng, 14)]  # 182 of 210 shingles are shared
        texts += [" ".join([*passage, *part]) for part in (own, changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "NODE_ROWS", 40)
    found = {r.doc_id: r.component_id for r in near_dedup.find_near_duplicates(docs).collect()}
    assert sum(found[k] == k - k % 2 for k in found) >= 0.99 * len(found)
    assert all(component in (k, k - k % 2) for k, component in found.items())


def test_large_blocks_are_compared_completely(spark, monkeypatch):
    """Copies that hang together only through their original, and two long near copies, in blocks over the bound."""
    rng = random.Random(3)
    original, long_text = words(rng, 200), words(rng, 2_000)
    texts = [long_text, [*long_text[:-50], *words(rng, 50)]]
    for _ in range(150):
        changed = list(original)
        for at in rng.sample(range(2, 198, 5), 4):
            changed[at] = words(rng, 1)[0] + "x"
        texts.append(changed)
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate([*texts, original])], "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3_000)
    found = {r.doc_id: r.component_id for r in near_dedup.find_near_duplicates(docs).collect()}
    assert found == {k: 0 if k < 2 else 2 for k in range(len(texts) + 1)}


def test_a_chain_joins_two_large_groups_of_a_node():
    """Both ends of the middle link resemble an earlier document of their own group."""
    left = np.zeros(near_dedup.HASHES, np.uint32)
    left_end, right_end, right = left.copy(), left.copy(), left.copy()
    left_end[12:48] = right_end[12:48] = right[12:48] = 1
    right_end[48:84] = right[48:84] = 2
    right[84:120] = 3
    signatures = [*[left] * 40, left_end, *[right] * 40, right_end]
    node = pa.table({"rep": range(82), "known": range(82), "signature": [found.tobytes() for found in signatures]})
    group = {0}
    links = list(zip(*near_dedup._propose(0.68)(node), strict=True))
    for _ in signatures:
        group |= {end for link in links if group & set(link) for end in link}
    assert group == set(range(82))


def test_a_block_of_many_unlinked_texts_is_searched_by_rare_shingles():
    """30,000 short texts that share a passage, too small a part of each, and a few pairs at and below the limit."""
    rng = random.Random(11)
    passage = words(rng, 20)
    texts = [[*passage, *words(rng, 20)] for _ in range(30_000)]
    for at in range(0, 40, 2):
        changed = 4 if at % 4 else 5  # of 36 shingles 32 or 31 are shared: 80 percent of 40, 76 of 41
        texts[at + 1] = [*texts[at][:-changed], *words(rng, changed)]
    block = pa.table({"rep": range(len(texts)), "known": range(len(texts)), "text": [" ".join(text) for text in texts]})
    ends = near_dedup._decide(5, 80)(block)
    assert {tuple(sorted(link)) for link in zip(*ends, strict=True)} == {(at, at + 1) for at in range(2, 40, 4)}


def test_exact_groups_equal_brute_force(copies):
    groups = defaultdict(list)
    for row in copies.collect():
        groups[(row.text or "").lower()].append(row.doc_id)
    expected = {k: (max(ids), len(ids), k == max(ids)) for ids in groups.values() for k in ids}
    got = exact_dedup.deduplicate_exact(copies).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected
    assert {r.doc_id for r in exact_dedup.without_exact_copies(copies).collect()} == {max(ids) for ids in groups.values()}


def test_contents_that_spill_are_merged_all_the_same():
    records = [(f"text {k % 300}".encode() * 20, k, 1) for k in range(3_000)]
    merged = sorted(exact_dedup.distinct_records(records, table_bytes=5_000))
    assert merged == sorted((f"text {k}".encode() * 20, 2_700 + k, 10) for k in range(300))


def test_odd_documents_pass_through(odd_documents, no_documents):
    exact = exact_dedup.deduplicate_exact(odd_documents).collect()
    assert len(exact) == 9 and sorted(r.doc_id for r in exact if r.kept and r.doc_id) == [2, 3, 5, 6, 7]
    near = near_dedup.find_near_duplicates(odd_documents).collect()
    assert len(near) == 9 and {r.component_id for r in near if r.doc_id in (4, 6)} == {4}
    assert set(exact_dedup.without_exact_copies(odd_documents).columns) == set(odd_documents.columns)
    assert exact_dedup.deduplicate_exact(no_documents).isEmpty()
    assert near_dedup.find_near_duplicates(no_documents).isEmpty()


def test_benchmark_passages_are_found_and_placed(spark, odd_documents, no_documents):
    rng = random.Random(8)
    items = [words(rng, rng.randint(12, 60)) for _ in range(30)]
    docs, expected = [], {}
    for k in range(90):
        text, before = words(rng, 80), rng.randrange(80)
        if k % 3 == 0:
            item = k // 3
            passage = list(items[item])
            if len(passage) > 48:
                passage[len(passage) // 2] = "changed"  # five shingles of 45 or more: still similar enough
            text[before:before] = passage
            expected[k] = (item, before, len(passage))
        elif k % 3 == 1:
            text[before:before] = items[k // 3][: len(items[k // 3]) // 2]  # half a passage is none
        docs.append((k, "  ".join(text).title()))
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: (r.item_id, r.start_word, r.n_words) for r in found} == expected
    assert find_contamination(odd_documents, bench).isEmpty() and find_contamination(no_documents, bench).isEmpty()
    assert find_contamination(odd_documents, bench.where("false")).isEmpty()
    assert {r.doc_id for r in find_contamination(odd_documents, odd_documents.selectExpr("id as item_id", "text")).collect()} == {3, 4, 6, 7}


def test_changed_passages_at_the_end_of_a_text_are_found(spark):
    rng = random.Random(4)
    item, before = words(rng, 40), words(rng, 30)
    texts = [[*before, "changed", *item[1:]], [*before, *item[:-1]], ["changed", *item[1:]], item[:-1], item[1:], item[:30], [*before, *item[:30]]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")).collect()
    # 35 of the 36 shingles are shared; a window one word too early has one more of its own.
    assert {r.doc_id: (r.start_word, r.n_words, round(r.similarity, 3)) for r in found} == {
        0: (30, 40, 0.946), 1: (29, 40, 0.946), 2: (0, 40, 0.946), 3: (0, 39, 0.972), 4: (0, 39, 0.972)
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fingerprints_of_long_texts_equal_a_plain_simhash(spark, ansi):
    hashes = [row[0] for row in spark.range(200_000).select(F.xxhash64((F.col("id") / 3).cast("long"))).collect()]
    bits = (np.array(hashes).view(np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    expected = sum(1 << k for k, count in enumerate(bits.sum(axis=0)) if 2 * count > len(hashes))
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.range(200_000).agg(F.collect_list(F.xxhash64((F.col("id") / 3).cast("long"))).alias("hashes"))
        found, same = rows.select(fingerprint(F.col("hashes")), weighted_similarity(F.col("hashes"), F.reverse("hashes"))).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert (found & (2**64 - 1), same) == (expected, 1.0)


def test_similarity_counts_repeated_shingles(spark):
    rng = random.Random(2)
    pairs = [tuple([rng.randint(-4, 4) << 40 for _ in range(rng.randint(1, 12))] for _ in range(2)) for _ in range(60)]
    shared = [sum(min(a.count(v), b.count(v)) for v in set(a)) for a, b in pairs]
    frame = spark.createDataFrame(pairs, "a array<long>, b array<long>").repartition(1)
    got = [tuple(row) for row in frame.select("a", "b", weighted_similarity(F.col("a"), F.col("b"))).collect()]
    expected = [(a, b, n / (len(a) + len(b) - n)) for (a, b), n in zip(pairs, shared, strict=True)]
    assert sorted(got) == sorted(expected)
