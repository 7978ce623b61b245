"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  A tree branches documents by selected
minwise tokens: those that share the least shingle under the tree's first hash
functions meet in a node.  Nodes that fit a task are compared completely.  Two
sets of similarity s share a minwise token with probability s, so one tree finds
a pair with a probability of s to the power of its depth, and independent trees
raise this to the wanted recall (0.8, depth 2, ten trees: 0.9999).

A node that is too large branches twice, by two more functions.  A pair then
stays together in at least one branch often enough that its chance never falls
below 0.93 of that in the node, however deep the tree gets.  A branch that keeps
more than half of its node holds documents that are nearly the same; branching
would not part them, so they are compared completely over several tasks.

1. Documents with the same set become one; copies never meet in pairs.
2. In the nodes, signatures propose links with a margin below the limit.
3. Proposed links form blocks, and in them full sets decide.  A block that fits
   a task goes there whole.  A larger one is first linked in parts, by trees and
   through its best linked documents; then each document still outside the
   block's largest component meets all others.  So both are compared completely.
4. Linked documents form components; nodes and blocks only report enough links
   to connect them, not all pairs.

Defined cases: texts that are null or have no word have an empty set and are
linked with nothing; a text with fewer words than a shingle is one shingle;
repeated rows are in one component; rows without an id stay alone; an empty
table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.common import stored, text_slices, texts_of
from ridecast.llm.components import connected_components

HASHES = 128  # minwise tokens in a signature
TREES = 10
FIRST_DEPTH = 2
LAST_DEPTH = HASHES // TREES
MARGIN = 0.12  # below the limit at which signatures, which estimate, still propose a link
NODE_ROWS = 20_000  # signatures in one task's node
BLOCK_SHINGLES = 8_000_000  # shingles in one task's block
HUBS = 64  # best linked documents of a large block that meet all others first
_RANDOM = np.random.default_rng(7)
FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIXERS = _RANDOM.integers(1, 2**63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of runs of words; A-Z is lower-cased and white space parts words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < words_each:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)], np.uint64)
    hashes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    runs = np.zeros(len(words) - words_each + 1, np.uint64)
    for at in range(words_each):
        runs = (runs ^ hashes[at : at + len(runs)]) * MIXERS[at % len(MIXERS)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None] * FACTORS[None, :]
        np.minimum(least, (part >> np.uint64(32)).astype(np.uint32).min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """Per document the size, digest and signature of its set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [shingle_set(text, words_each) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(found.tobytes()) for found in sets], pa.binary()),
                    pa.array([signature(found).tobytes() for found in sets], pa.binary()),
                ],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "signature"],
            )

    return docs.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary")


def _tree_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Nodes that fit a task, and those, as ``root``, that have to be compared over several."""
    tree = F.explode(F.array(*map(F.lit, range(TREES)))).alias("tree")
    rows = sets.select("rep", "signature", tree).withColumn("node", F.xxhash64("tree", _path(FIRST_DEPTH)))
    rows = rows.select("rep", "signature", "node", F.lit(None).cast("long").alias("parent_rows"))
    fitting, crowded = [], []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1")
        sized = rows.join(sizes, "node")
        fitting.append(sized.where(F.col("rows") <= NODE_ROWS).select("rep", "signature", "node"))
        if sizes.where(F.col("rows") > NODE_ROWS).isEmpty():
            break
        large = stored(sized.where(F.col("rows") > NODE_ROWS), "large-nodes")
        alike = F.lit(depth == LAST_DEPTH) | F.coalesce(2 * F.col("rows") > F.col("parent_rows"), F.lit(False))
        crowded.append(large.where(alike).select("rep", "signature", F.col("node").alias("root")))
        # All documents of a node take the same functions, and each branch another one.
        branch = F.explode(F.array(F.lit(0), F.lit(1))).alias("branch")
        branched = large.where(~alike).select("rep", "signature", "node", F.col("rows").alias("parent_rows"), branch)
        token = F.expr(f"substring(signature, cast(1 + 4 * pmod(xxhash64(node, branch), {HASHES}) as int), 4)")
        rows = branched.select("rep", "signature", F.xxhash64("node", "branch", token).alias("node"), "parent_rows")
    return reduce(DataFrame.union, fitting), reduce(DataFrame.union, crowded) if crowded else None


def _parts_of_blocks(members: DataFrame) -> DataFrame:
    """Adds ``node``: the documents of each block that share minwise tokens, dealt out where they do not fit a task."""
    rows = members.withColumn("tree", F.explode(F.array(*map(F.lit, range(TREES)))))
    rows = rows.withColumn("branch", F.xxhash64("root", "tree", _path(FIRST_DEPTH)))
    parts = rows.groupBy("branch").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    place = F.pmod(F.xxhash64("tree", "rep"), F.col("parts"))
    return rows.join(parts, "branch").withColumn("node", F.xxhash64("branch", place))


def _path(depth: int) -> Column:
    """The tree's first ``depth`` minwise tokens; each tree has functions of its own."""
    return F.expr(f"substring(signature, int(1 + 4 * {LAST_DEPTH} * tree), {4 * depth})")


def _by_node(
    rows: DataFrame, connect: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Run ``connect`` on the rows of each node; it returns the two ends of its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows > 1:
                ends = connect(group)
                if len(ends[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in ends], names=["a", "b"])

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one node at a time from rows sorted by node."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist(), len(nodes)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column("node")[0].as_py() != nodes[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _propose(limit: float) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links between documents of a node whose signatures agree well enough, enough of them to connect all such."""

    def connect(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = group.column("rep").to_numpy()
        signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(len(ids), HASHES)

        def alike(at: int) -> np.ndarray:
            return np.flatnonzero((signatures == signatures[at]).mean(axis=1) >= limit)

        _, root = np.unique(group.column("known").to_numpy(), return_inverse=True)
        return _connecting_links(ids, root, 0, alike)

    return connect


def _connecting_links(
    ids: np.ndarray, root: np.ndarray, first: int, alike: Callable[[int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect all rows that are linked; those of the same ``root`` are connected already.

    ``alike`` gives the rows that are linked with a row; row ``first`` is compared first.
    """
    compared = np.zeros(len(ids), bool)
    sizes = np.bincount(root)
    largest = sizes.argmax()
    links: list[tuple[int, int]] = []
    open_rows = np.array([first])
    while len(open_rows):
        for at in open_rows:
            if at != first and root[at] == largest:
                continue
            compared[at] = True
            others = alike(at)
            for other in others[root[others] != root[at]]:
                if root[other] != root[at]:
                    links.append((ids[at], ids[other]))
                    sizes[root[at]] += sizes[root[other]]
                    sizes[root[other]] = 0
                    root[root == root[other]] = root[at]
            if sizes[root[at]] > sizes[largest]:
                largest = root[at]
        # Any missing link has an end outside the largest component.
        open_rows = np.flatnonzero((root != largest) & ~compared)
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several spans, one span after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _decide(words_each: int, percent: int) -> Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]:
    """Links between the full sets of a node, enough of them to connect all that are linked.

    With shingles in order of how rare they are, two linked sets share one among
    the first of each: were the first n - ceil(percent of n) + 1 of a set of n all
    missing from the other, too few would be left.  An index of these first ones
    finds the sets to compare, so that sets without links cost next to nothing.
    """

    def connect(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [shingle_set(text or "", words_each) for text in group.column("text").to_pylist()]
        sizes = np.array(list(map(len, sets)))
        starts = np.cumsum(sizes) - sizes
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # An original has the commonest shingles among its copies and links most of them at once.
        central = (np.add.reduceat(counts[codes], starts) / sizes).argmax()

        rarity = np.empty(len(counts), np.int64)
        rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        codes = np.sort(owner << 32 | rarity[codes]) & 0xFFFFFFFF
        leading = sizes + percent * sizes // -100 + 1
        places = _spans(starts, leading)
        places = places[np.argsort(codes[places], kind="stable")]
        holders = owner[places]
        held = np.bincount(codes[places], minlength=len(counts))
        opens = np.cumsum(held) - held
        marked = np.zeros(len(counts), bool)

        def alike(at: int) -> np.ndarray:
            own = codes[starts[at] : starts[at] + sizes[at]]
            rarest = own[: leading[at]]
            near = np.unique(holders[_spans(opens[rarest], held[rarest])])
            marked[own] = True
            found = marked[codes[_spans(starts[near], sizes[near])]]
            marked[own] = False
            shared = np.add.reduceat(found, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            return near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]

        _, root = np.unique(group.column("known").to_numpy(), return_inverse=True)
        return _connecting_links(group.column("rep").to_numpy(), root, central, alike)

    return connect


def _meeting(chosen: DataFrame, members: DataFrame) -> DataFrame:
    """Nodes of about ``BLOCK_SHINGLES`` in which each chosen document meets all members of its block."""

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("root").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).alias(name))

    shape = stored(parts(chosen, "rows").join(parts(members, "columns"), "root"), "block-parts")

    def dealt(documents: DataFrame, own: str, other: str) -> DataFrame:
        """Each document in one of its own parts, beside each part of the other side."""
        return (
            documents.join(shape, "root")
            .withColumn(f"{own}_part", F.pmod(F.xxhash64("rep"), own))
            .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
            .select("rep", "rep_hash", "known", F.xxhash64("root", "rows_part", "columns_part").alias("node"))
        )

    return dealt(chosen, "rows", "columns").union(dealt(members, "columns", "rows"))


def _links_of_large_blocks(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all that are linked in blocks too large for one task."""
    links = stored(compare(_parts_of_blocks(members).withColumn("known", F.col("rep"))), "block-links")
    for hubs_only in (True, False):
        known = connected_components(links).select(F.col("member").alias("rep"), F.col("root").alias("known"))
        placed = stored(members.join(known, "rep", "left").withColumn("known", F.coalesce("known", "rep")), "block-members")
        sizes = placed.groupBy("root", "known").count()
        largest = sizes.groupBy("root").agg(F.max_by("known", "count").alias("largest"))
        # Any missing link has an end outside the largest component.
        chosen = placed.join(largest, "root").where("known != largest").drop("largest")
        if chosen.isEmpty():
            break
        if hubs_only:
            degrees = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count("*").alias("degree"))
            place = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("degree"), "rep"))
            chosen = placed.join(degrees, "rep").withColumn("place", place).where(F.col("place") <= HUBS)
        links = links.union(stored(compare(_meeting(chosen, placed)), "block-links"))
    return links


def find_near_duplicates(
    docs: DataFrame, *, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its component of near duplicates.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union.  ``component_id`` is the smallest id that links reach.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )
    sketches = stored(_sketches(texts, words_each), "sketches")
    sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select("set_key", F.col("first.doc_id").alias("rep"), F.col("first.text_hash").alias("rep_hash"), "n_shingles", "signature"),
        "sets",
    )
    propose = _propose(percent / 100 - MARGIN)
    nodes, crowded = _tree_nodes(sets)
    proposed = _by_node(nodes.withColumn("known", F.col("rep")), propose)
    if crowded is not None:
        # A signature takes its share of a node, as a document's shingles do of a block.
        share = F.lit(BLOCK_SHINGLES / NODE_ROWS).alias("n_shingles")
        signatures = sets.select("rep", "signature")
        alike = crowded.select("rep", F.lit(0).alias("rep_hash"), "signature", share, "root")
        proposed = proposed.union(
            _links_of_large_blocks(alike, lambda parts: _by_node(parts.select("rep", "known", "node").join(signatures, "rep"), propose))
        )
    blocks = connected_components(proposed)

    members = blocks.withColumnRenamed("member", "rep").join(sets, "rep")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    members = stored(members.join(sizes, "root").select("rep", "rep_hash", "signature", "n_shingles", "root", "size"), "members")

    def compare(nodes: DataFrame) -> DataFrame:
        same = (F.col("rep") == F.col("doc_id")) & (F.col("rep_hash").eqNullSafe(F.col("text_hash")))
        return _by_node(nodes.join(texts, same).select("rep", "known", "node", "text"), _decide(words_each, percent))

    links = compare(members.where(F.col("size") <= BLOCK_SHINGLES).withColumns({"node": F.col("root"), "known": F.col("rep")}))
    large = members.where(F.col("size") > BLOCK_SHINGLES).drop("size")
    if not large.isEmpty():
        links = links.union(_links_of_large_blocks(large, compare))
    linked = connected_components(links)

    component = sets.join(linked, sets["rep"] == linked["member"], "left").select(
        F.col("set_key").alias("known_key"), F.coalesce("root", "rep").alias("component")
    )
    alone = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_key"))
    placed = sketches.drop("signature").join(component, alone == F.col("known_key"), "left")
    return placed.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
