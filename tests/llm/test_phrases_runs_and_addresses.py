"""Phrases, periodic runs and address rules against brute force."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridecast.llm import phrases, queries, url_rules
from ridecast.llm.periodic_runs import find_periodic_runs

UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def brute_phrases(rows, least, top):
    """The phrase report straight from its definition."""
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(UPPER_TO_LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[k : k + size]) for size in range(1, 5) for k in range(len(found) - size + 1))
    frequent = {key: n for key, n in counts.items() if n >= least and len(key) > 2}
    within = set()
    for (lang, *phrase), count in frequent.items():
        parts = ((lang, *phrase[k : k + size]) for size in range(2, len(phrase)) for k in range(len(phrase) - size + 1))
        within.update(part for part in parts if 100 * count >= 80 * counts[part])
    report = defaultdict(list)
    for key in frequent.keys() - within:
        lang, *phrase = key
        a = counts[key]
        sides = ((k, counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]) for k in range(1, len(phrase)))
        score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, left, right in sides)
        report[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, found in report.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


def test_phrases_equal_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").repartition(3)
    expected = brute_phrases([(r.lang, r.text) for r in docs.collect()], 30, 2000)
    assert len(expected) > 200
    assert {tuple(row[:8]) for row in queries.language_phrases(spark, small).collect()} == expected
    # Small shards, and a bit table so full that it excludes next to nothing.
    few = brute_phrases([(r.lang, r.text) for r in docs.collect()], 12, 50)
    assert {tuple(row[:8]) for row in phrases.mine_phrases(docs, least=12, top=50, shard_bytes=100_000, filter_bits=1 << 10).collect()} == few


def test_phrases_of_odd_documents(spark, odd_documents, no_documents):
    rows = [(None, "A b. A\tb; a  B,c"), ("x", None), (None, "a b " * 30), ("x y", "\x0b é é é!?é é"), ("x", "")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, count int, phrase int")
    expected = brute_phrases(rows, 3, 2000)
    assert {tuple(row[:8]) for row in phrases.mine_phrases(docs, least=3).collect()} == expected and expected
    assert phrases.mine_phrases(docs.where("false")).isEmpty()


def test_phrase_counts_need_the_memory_of_one_shard():
    rng = random.Random(12)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 50_000}" for _ in range(1_000)) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * len(texts), "text": texts})
    all_set = np.full(1 << 10, 2**32 - 1, np.uint32)

    def peak(batch, count, *tables):
        tracemalloc.start()
        try:
            for _ in phrases.count_shards([batch], 300_000, count, *tables):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    for count, *tables in ((phrases.word_counts,), (phrases.pair_counts, all_set), (phrases.phrase_counts, all_set, all_set)):
        assert peak(batch, count, *tables) < 1.15 * peak(batch.slice(0, 90), count, *tables)


def brute_runs(words):
    """Every stretch that repeats with some period and cannot be extended, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(24, 3 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \t ", "a " * 23, "a " * 24, "a b " * 5_000 + "c", "é\xa0é \x0b" * 30]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 40))
            words += part * rng.randint(1, 6)
            words *= rng.choice((1, 1, 1, 2, 3))
        texts.append(rng.choice((" ", "\n", " \t")).join(words[:1_200]))
    rows = [(number, text, number, "x") for number, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, texts[4], 1, "x"), rows[4]], "doc_id long, text string, runs int, n_runs string")
    results = find_periodic_runs(docs.repartition(3)).collect()
    assert len(results) == len(rows) + 2
    for row in results:
        words = re.findall("[^\x20\x09-\x0d]+", texts[4 if row.doc_id is None else row.doc_id] or "")
        expected = brute_runs(words)
        assert [(run.start, run.period, run.length) for run in row.runs] == expected and row.n_runs == len(expected)
        repeats = {k for start, period, length in expected for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in repeats)
    assert find_periodic_runs(docs.where("false")).isEmpty()


def test_listed_rules_decide_by_the_longest_fit(spark):
    expected = {
        "https://shop.Example.COM/en/1?x=2": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/ES/": ("a.net", "/ES/", None, None),
        "http://a.net/es/x#y://b.com/": ("a.net", "/es/x", "net/es/", "block"),
        "http://com": ("com", "", None, None),
        "http://com/?u=http://x.net/fr/": ("com", "/", "com/", "allow"),
        "x://y\n.com/a\nb?c": ("y\n.com", "/a\nb", "com/", "allow"),
        "example.com/en/": ("", "", None, None),
        "://": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(number, url, "x", "y") for number, url in enumerate(expected)]
    pages = spark.createDataFrame([*rows, rows[0], (None, "http://com/", "x", "y")], "page_id long, url string, tokens string, rule string")
    found = url_rules.judge_urls(pages, queries.URL_RULES).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        if row.page_id is not None:
            host, path, rule, verdict = expected[rows[row.page_id][1]]
            assert (row.host, row.path, row.rule) == (host, path, rule)
            assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
    assert url_rules.judge_urls(pages.where("false"), queries.URL_RULES).isEmpty()
    assert {row.verdict for row in url_rules.judge_urls(pages, []).collect()} == {"allow"}


def test_mined_rules_carry_verdicts_to_addresses_without_a_rule(spark):
    """Blocked hosts have casino pages; so has a host that no rule names."""
    hosts = [("bad.net", "casino"), ("good.net", "news"), ("other.org", "casino"), ("third.org", "news")]
    urls = [(k, f"http://{host}/{part}/{k}") for k, (host, part) in enumerate(hosts * 50)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    found = url_rules.judge_urls(pages, [("bad.net/", "block"), ("good.net/", "allow")]).collect()
    assert {(row.host, row.verdict) for row in found} == {
        ("bad.net", "block"), ("good.net", "allow"), ("other.org", "block"), ("third.org", "allow")
    }
    assert {row.mined_rule for row in found if row.host == "other.org"} == {"part1=casino"}


@pytest.mark.parametrize("support, expected", [(0.3, {("a", "b"): 0.4, ("b",): 0.6}), (0.5, {("b",): 0.6}), (0.7, {})])
def test_mined_rules_equal_counted_shares(spark, support, expected):
    rows = [(["a", "b"], "block")] * 4 + [(["a"], "allow")] * 4 + [(["b"], "block")] * 2
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), support, 0.9).collect()
    assert {tuple(row.rule_tokens): round(row.support, 6) for row in rules} == expected
    assert {row.mined_verdict for row in rules} <= {"block"}
