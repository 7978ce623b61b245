"""Extract the main text of web pages with wrappers inferred per host.

A page is read as a stream of text blocks, each named by the elements around
it.  The streams of a host's pages are aligned one after another into a
union-free regular expression: a block that some page lacks becomes optional, a
run of alike blocks becomes a repeated group, and a block whose text differs
between pages becomes a text slot.

The finished wrapper tells the article from its surroundings.  Text that stays
the same beside three different stories (a page's longest block tells its story)
belongs to the template, unless it shares its container with text slots, as a
heading does.  What remains is read
in page order, from the article or main element if there is one.  Element names
mark surroundings too, and so do words in class, id and role; but a container
that such words mark is the story where a host has no other text of its own.

Every task aligns its own pages; the partial wrappers, one per host and task,
are then merged.  So a host with very many pages needs no task of its own.

Defined cases: a null or empty html, and a page without main text, give an
empty text; a null url counts as a host of its own; repeated rows get a row
each, and copies of a story are no sign of a template; an empty table gives no
rows.  Other columns are ignored.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.common import stored, text_slices, texts_of

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea|select|button|svg|iframe|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

# Elements that hold others; a block's name lists those it lies in.
CONTAINERS = frozenset(
    "body main article section div nav header footer aside form ul ol dl table figure details dialog menu fieldset".split()
)
# Elements that start a block of text of their own.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figcaption address summary hr caption".split())
STORIES = frozenset(["article", "main"])
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
# A class, id or role hints at surroundings if it has one of the first words and
# otherwise only these and the second: "reader-comments", but not "search-history".
ASIDE_WORDS = frozenset(
    "nav navigation menu navbar footer sidebar aside ad ads advert adverts advertisement banner sponsored promo cookie"
    " cookies consent notice notices popup modal newsletter subscribe share social related breadcrumb breadcrumbs login"
    " search comment comments reply replies".split()
)
FILLER_WORDS = frozenset(
    "site page main top bottom left right bar box block list item items section area wrapper container inner outer widget"
    " links link buttons button form reader readers user users post".split()
)
ASIDE, HINTED = "!", "?"  # marks in a block's name: surroundings by element, or only by a hint

LONGEST_GROUP = 3  # blocks in a repeated group
TEMPLATE_STORIES = 3  # different stories beside which a text of the template stays the same


@dataclass
class Group:
    """A block of a wrapper, or a run of alike ones, and what alignment found out.

    ``texts`` holds digests of the blocks until the texts are found to differ;
    ``stories`` up to three different stories beside which they were seen.
    """

    name: str
    texts: list[int]
    characters: int
    stories: list[int]
    optional: bool = False
    repeated: bool = False
    slot: bool = False


def digest(name: str, text: str) -> int:
    """A block's digest, which fits Spark's long."""
    return xxhash.xxh3_64_intdigest(f"{name}\n{text}".encode("utf-8", "replace")) >> 1


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Text blocks in page order: name and text, with references decoded and white space made single spaces."""
    open_tags: list[str] = []
    names: list[str] = []
    inner, parts = "", []

    def finished() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield "/".join([*names, inner]), text

    for token in TOKENS.finditer(page):
        kind = token.lastgroup
        if kind == "text":
            parts.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from finished()
            inner = "" if token["close"] else _named(tag, token["attributes"])
        elif tag in CONTAINERS:
            yield from finished()
            inner = ""
            if not token["close"]:
                site_header = tag == "header" and STORIES.isdisjoint(open_tags)
                open_tags.append(tag)
                names.append(ASIDE * site_header + _named(tag, token["attributes"]))
            elif tag in open_tags:
                at = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[at:], names[at:]
    yield from finished()


def _named(tag: str, attributes: str) -> str:
    """An element's name: its tag and the words of its class, id and role, after a mark if it looks like surroundings."""
    if tag in ASIDE_TAGS:
        return ASIDE + tag
    if not attributes:
        return tag
    labels = [re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label) for value in NAMED.findall(attributes) for label in value.split()]
    labels = [[word.lower() for word in label] for label in labels]
    hinted = tag not in STORIES and tag != "body" and any(
        not ASIDE_WORDS.isdisjoint(label) and ASIDE_WORDS.union(FILLER_WORDS).issuperset(label) for label in labels
    )
    return HINTED * hinted + ".".join([tag, *(word for label in labels for word in label)])


def page_stream(page: str) -> list[Group]:
    """A page as the wrapper of itself; its longest block stands for its story."""
    found = [(name, digest(name, text), len(text)) for name, text in blocks(page)]
    story = max(found, key=lambda block: block[2], default=("", 0, 0))[1]
    return fold(Group(name, [text], characters, [story]) for name, text, characters in found)


def fold(stream: Iterable[Group]) -> list[Group]:
    """Turn a page's runs of alike blocks, or of alike rows of up to three blocks, into repeated groups."""
    folded: list[Group] = []
    for group in stream:
        folded.append(group)
        for width in range(1, LONGEST_GROUP + 1):
            last, before = folded[-width:], folded[-2 * width : -width]
            if len(before) == width and [g.name for g in last] == [g.name for g in before]:
                for old, new in zip(before, last, strict=True):
                    old.texts += new.texts
                    old.characters += new.characters
                    old.repeated = True
                del folded[-width:]
                break
    return folded


def _unite(old: Group, new: Group) -> None:
    if old.slot or new.slot or old.texts != new.texts:
        old.slot, old.texts = True, []
    old.optional |= new.optional
    old.repeated |= new.repeated
    old.characters += new.characters
    if len(old.stories) < TEMPLATE_STORIES:
        old.stories = sorted({*old.stories, *new.stories})[:TEMPLATE_STORIES]


def align(wrapper: list[Group], stream: list[Group]) -> list[Group]:
    """Align a stream with the wrapper: unite the longest common subsequence of names; the rest becomes optional."""
    merged, start = [], 0
    while start < min(len(wrapper), len(stream)) and wrapper[start].name == stream[start].name:
        _unite(wrapper[start], stream[start])
        merged.append(wrapper[start])
        start += 1
    wrapper, stream = wrapper[start:], stream[start:]
    i = j = 0
    for level in _level_places([group.name for group in wrapper], [group.name for group in stream]):
        while i < len(wrapper) and wrapper[i].name != stream[j].name and level >> len(wrapper) - 1 - i & 1:
            wrapper[i].optional = True
            merged.append(wrapper[i])
            i += 1
        if i < len(wrapper) and wrapper[i].name == stream[j].name:
            _unite(wrapper[i], stream[j])
            merged.append(wrapper[i])
            i += 1
        else:
            stream[j].optional = True
            merged.append(stream[j])
        j += 1
    for group in wrapper[i:]:
        group.optional = True
    return merged + wrapper[i:]


def _level_places(wrapper: list[str], stream: list[str]) -> Iterator[int]:
    """For each name of the stream, where the wrapper can be cut without loss.

    Let c(i, j) be the length of the longest common subsequence of the wrapper
    from i on and the stream from j on.  The j-th number has a bit for each name
    of the wrapper, the last one lowest, which is set if c(i + 1, j) = c(i, j).
    Each number follows from the next one by a few operations on whole numbers.
    Only some are kept, and those between them are worked out again, so memory
    grows with the square root of the stream's length.
    """
    everywhere = (1 << len(wrapper)) - 1
    places: dict[str, int] = dict.fromkeys(stream, 0)
    for bit, name in enumerate(reversed(wrapper)):
        if name in places:
            places[name] |= 1 << bit

    def before(level: int, name: str) -> int:
        matches = level & places[name]
        return (level + matches | level - matches) & everywhere

    stride = isqrt(len(stream)) + 1
    kept, level = [], everywhere
    for j in range(len(stream) - 1, -1, -1):
        if (j + 1) % stride == 0 or j + 1 == len(stream):
            kept.append(level)
        level = before(level, stream[j])
    for start in range(0, len(stream), stride):
        level, part = kept.pop(), []
        for name in reversed(stream[start : start + stride]):
            level = before(level, name)
            part.append(level)
        yield from reversed(part)


def _container(name: str) -> str:
    return name.rpartition("/")[0]


def _story_element(name: str) -> str:
    """The path of the outermost article or main element around a block, else an empty text."""
    path = name.split("/")[:-1]
    return next(("/".join(path[: at + 1]) for at, part in enumerate(path) if part.split(".")[0] in STORIES), "")


def template_texts(wrapper: list[Group]) -> set[int]:
    """Digests of blocks that belong to the template: none of their container's own blocks is a text slot."""
    found: set[int] = set()
    held: dict[str, list[Group]] = {}  # own blocks of the containers around the present block

    def close(container: str, groups: list[Group]) -> None:
        fixed = all(not group.slot and len(group.stories) == TEMPLATE_STORIES for group in groups)
        if fixed and container != _story_element(groups[0].name):
            found.update(text for group in groups for text in group.texts)

    for group in wrapper:
        here = _container(group.name)
        for container in [container for container in held if not f"{here}/".startswith(f"{container}/")]:
            close(container, held.pop(container))
        held.setdefault(here, []).append(group)
    for container, groups in held.items():
        close(container, groups)
    return found


def story_places(wrapper: list[Group], template: set[int]) -> list[str]:
    """Article and main elements, most text in slots first; without any unmarked text, the fullest hinted container."""
    elements: dict[str, list[int]] = {}
    hinted: dict[str, int] = {}
    unmarked = False
    for group in wrapper:
        if ASIDE in group.name or not template.isdisjoint(group.texts):
            continue
        if HINTED in group.name:
            if group.slot and len(group.stories) == TEMPLATE_STORIES:
                container = _container(group.name)
                hinted[container] = hinted.get(container, 0) + group.characters
            continue
        unmarked = True
        if element := _story_element(group.name):
            weight = elements.setdefault(element, [0, 0])
            weight[not group.slot] += group.characters
    if unmarked:
        return sorted(elements, key=lambda element: (elements[element], element), reverse=True)
    return sorted(hinted, key=lambda container: (hinted[container], container), reverse=True)[:1]


def main_text(page: str, places: list[str], template: set[int]) -> str:
    """The page's blocks in its best story place, or all without one, less the surroundings."""
    found = [(name, text) for name, text in blocks(page) if ASIDE not in name]
    if template:
        found = [(name, text) for name, text in found if digest(name, text) not in template]
    for place in places:
        # Hints inside the place count; those that the place itself bears do not.
        texts = [text for name, text in found if name.startswith(f"{place}/") and HINTED not in name[len(place) :]]
        if texts:
            return " ".join(texts)
    return " ".join(text for name, text in found if HINTED not in name)


def _packed(wrapper: list[Group]) -> str:
    return json.dumps([list(vars(group).values()) for group in wrapper])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """What the wrapper of each host says, from columns ``host`` and ``html``: story places and template texts."""
    kept = "host string, wrapper string"

    def rows(wrappers: dict[str, list[Group]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"host": list(wrappers), "wrapper": list(map(_packed, wrappers.values()))},
            schema=pa.schema([("host", pa.string()), ("wrapper", pa.string())]),
        )

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Group]] = {}
        for batch in text_slices(batches, "html"):
            for host, page in zip(batch.column("host").to_pylist(), texts_of(batch, "html"), strict=True):
                stream = page_stream(page)
                wrappers[host] = align(wrappers[host], stream) if host in wrappers else stream
        yield rows(wrappers)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Group]] = {}
        for batch in batches:
            for host, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                wrapper = [Group(*values) for values in json.loads(packed)]
                wrappers[host] = align(wrappers[host], wrapper) if host in wrappers else wrapper
        template = list(map(template_texts, wrappers.values()))
        places = list(map(story_places, wrappers.values(), template))
        yield pa.RecordBatch.from_pydict(
            {"host": list(wrappers), "places": places, "template": list(map(sorted, template))},
            schema=pa.schema([("host", pa.string()), ("places", pa.list_(pa.string())), ("template", pa.list_(pa.int64()))]),
        )

    partial = pages.select("host", "html").mapInArrow(infer, kept)
    return partial.repartition("host").mapInArrow(merge, "host string, places array<string>, template array<long>")


def extract_main_text(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page its main text: blocks in page order, joined by single spaces."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host")
    )
    # Stored first, so that Spark knows the size of the wrappers when it plans the join.
    wrappers = stored(infer_wrappers(rows), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            told = (batch.column(name).to_pylist() for name in ("places", "template"))
            texts = [main_text(page, places, set(template)) for page, places, template in zip(texts_of(batch, "html"), *told, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    joined = rows.join(wrappers, "host").select("page_id", "url", "html", "places", "template")
    return joined.mapInArrow(extract, "page_id long, url string, text string")
