import io
import tracemalloc
from itertools import product

import numpy as np

from ridecast.llm import html_text, language, quality, warc

# Pages made up for the test: one host with article elements, one without.
PAGE = (
    "<html><head><title>T {k}</title><script>var a='<p>no</p>';</script></head><body><header>Site</header>"
    "<nav><ul><li>Home<li>News</ul></nav>{main}<aside>Ad</aside><form><p>Name</p></form><footer>(c)</footer>"
)
ARTICLE = "<article><header><h1>Title&nbsp;{k}</h1></header><p>First <b>bo</b>ld &amp; {k}.<br>Next<p>Last<div class='comments'><p>Me!</div></article>"
PLAIN = "<div id=story><h1>Title {k}</h1><p>First bold &amp;\n {k}. Next</p><p>Last</p></div><div class='cookie-notice'>Accept</div>"


def test_article_text_without_its_surroundings(spark):
    rows = [(k, f"https://{('a', 'b')[k % 2]}.example/{k}", PAGE.format(k=k, main=(ARTICLE, PLAIN)[k % 2].format(k=k))) for k in range(8)]
    rows += [(8, None, None), (9, "no url", ""), (10, "https://c.example/", "<nav>only a menu")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert texts == {k: f"Title {k} First bold & {k}. Next Last" for k in range(8)} | {8: "", 9: "", 10: ""}
    assert html_text.extract_main_text(pages.where("false")).isEmpty()


def main_texts(spark, pages):
    """Main texts of one host's pages, in the order given."""
    rows = [(k, "https://a.example/", page, "x") for k, page in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(2))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_the_template_of_a_host_is_left_out(spark):
    # No element or class tells the story from the terms: only the wrapper does.
    page = "<body><div><h2>Summary</h2><p>Story {k}</p><p>goes on for a while in {k}</p></div>{extra}<ul><li>Up</ul><div><p>Our terms</p><p>Our terms apply</p></div>"
    pages = [page.format(k=k, extra=f"<table><td>Table {k}</table>" * (k % 2)) for k in range(6)]
    assert main_texts(spark, pages) == [f"Summary Story {k} goes on for a while in {k}" + f" Table {k}" * (k % 2) for k in range(6)]


def test_copies_of_a_story_are_no_template(spark):
    page = "<body><div class=ad>Buy {k}</div><div><h1>Title</h1><p>The one story of this host</p></div><section><p>Its end</p></section>"
    assert main_texts(spark, [page.format(k=k) for k in range(5)]) == ["Title The one story of this host Its end"] * 5


def test_parts_of_a_story_keep_their_page_order(spark):
    page = "<body><div class=intro><p>Opening {k}</p></div><div class=body><p>First {k}</p><blockquote>Quote</blockquote><div><p>Inner {k}</p></div><p>Last {k}</p></div>"
    assert main_texts(spark, [page.format(k=k) for k in range(4)]) == [f"Opening {k} First {k} Quote Inner {k} Last {k}" for k in range(4)]


def test_names_only_hint_at_surroundings(spark):
    page = (
        "<article><p>Start {k}</p><section class=search-history><p>Searches {k}</p></section><p class=advert>Buy {k}</p>"
        "<section class='share-prices'><p>Prices {k}</p></section><section id=readerReplies><p>I agree {k}</p></section></article>"
    )
    assert main_texts(spark, [page.format(k=k) for k in range(4)]) == [f"Start {k} Searches {k} Prices {k}" for k in range(4)]
    notices = [f"<nav>Menu</nav><div class=notices><p>Lost cat {k}</p></div>" for k in range(4)]
    assert main_texts(spark, notices) == [f"Lost cat {k}" for k in range(4)]


def test_long_and_repeated_pages(spark):
    long = "<main>" + "".join(f"<p>Part {k}</p><div class={'ab'[k * k % 7 % 2]}>More</div>" for k in range(10_000)) + "</main>"
    other = "<main>" + "".join(f"<div class={'ab'[k % 3 % 2]}>More</div><h2>Part {k}</h2>" for k in range(10_000)) + "</main>"
    texts = main_texts(spark, [long, other, long])
    assert texts[0] == texts[2] == " ".join(f"Part {k} More" for k in range(10_000))
    assert texts[1] == " ".join(f"More Part {k}" for k in range(10_000))
    streams = [html_text.page_stream(long), html_text.page_stream(other)]
    names = [[group.name for group in stream] for stream in streams]
    tracemalloc.start()
    wrapper = html_text.align(*streams)
    most_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most_memory < 4 << 20
    assert len(wrapper) == len(names[0]) + len(names[1]) - longest_common_subsequence(*names)
    for page in names:
        left = iter(group.name for group in wrapper)
        assert all(name in left for name in page)  # in page order


def longest_common_subsequence(left, right):
    """Its length, row by row of the usual table."""
    codes = {name: code for code, name in enumerate({*left, *right})}
    right = np.array([codes[name] for name in right])
    row = np.zeros(len(right) + 1, np.int64)
    for name in left:
        row[1:] = np.maximum(row[1:], row[:-1] + (right == codes[name]))
        row = np.maximum.accumulate(row)
    return row[-1]


def test_template_of_long_pages_is_left_out(spark):
    terms = "".join(f"<div class={''.join(name)}><p>Term</p></div>" for name in product("klmnopqrst", repeat=3))
    charts = "".join(f"<section class={''.join(name)}><p>Chart</p></section>" for name in product("klmnopqrst", repeat=3))
    pages = [f"<body>{charts * (k == 2)}<h1>A story of its own {k}</h1>{terms}" for k in range(3)]
    assert main_texts(spark, pages) == ["Chart " * 1000 * (k == 2) + f"A story of its own {k}" for k in range(3)]


def test_alignment_marks_optional_repeated_and_slots():
    wrapper = html_text.page_stream("<h1>Logo</h1><p>one</p><p>two</p><h6>end</h6>")
    wrapper = html_text.align(wrapper, html_text.page_stream("<h1>Logo</h1><h2>new</h2><p>three</p><h6>end</h6>"))
    found = {g.name: (g.optional, g.repeated, g.slot) for g in wrapper}
    assert found == {"h1": (False, False, False), "h2": (True, False, False), "p": (False, True, True), "h6": (False, False, False)}


def test_archives_round_trip_in_small_ranges(spark):
    rows = [(k, f"https://x.example/{k}", ("ä page " * (k % 5 * 40)) or None) for k in range(40)] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    records = warc.read_warc(warc.write_warc(pages), split_bytes=300).collect()
    assert len(records) == len(rows)
    for record in records:
        html = next(html or "" for k, _, html in rows if k == record.page_id)
        last = record.page_id is None or record.page_id >= 35
        assert record.record_type == ("response" if last else "revisit")
        assert record.refers_to == (None if last else 35 + record.page_id % 5)
        assert (record.payload_digest, record.payload_bytes) == (warc.payload_digest(html.encode()), len(html.encode()))
        assert record.payload == (html.encode() if last else None)
    assert warc.read_warc(warc.write_warc(pages.where("false"))).isEmpty()


def test_bytes_that_only_look_like_a_record_are_passed_over():
    record = warc._record(1, "u", b"payload", None, False, "2024")
    data = warc.MAGIC + b"no gzip" + record + warc.MAGIC
    assert [warc.parse_record(found)[0] for found in warc.members(io.BytesIO(data), 0, len(data))] == [1]


def test_languages_of_held_out_documents(spark, small, odd_documents, no_documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = language.fold("doc_id", 3) == 1
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = language.identify_languages(docs, prototypes).join(docs.where(held_out), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = {r.doc_id: r for r in language.identify_languages(odd_documents, prototypes).collect()}
    assert [odd[k].lang_pred for k in (1, 2, 5)] == ["und"] * 3 and odd[4].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language.identify_languages(no_documents, prototypes).isEmpty() and language.learn_prototypes(no_documents, lang_col="content") == {}
    assert {r.lang_pred for r in language.identify_languages(odd_documents, {}).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, small, odd_documents, no_documents):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    held_out = language.fold("doc_id", 5) == 0
    forest = quality.learn_quality(docs, labels.where(~held_out))
    found = quality.score_quality(docs, forest).join(labels.where(held_out), "doc_id")
    assert found.where("(score >= 0.3) = (quality = 1)").count() >= 0.95 * found.count()
    assert quality.score_quality(odd_documents, forest).where("score between 0 and 1").count() == 9
    assert quality.score_quality(no_documents, forest).isEmpty()
    assert {r.score for r in quality.score_quality(odd_documents, quality.learn_quality(docs, labels.where("false"))).collect()} == {0.5}
