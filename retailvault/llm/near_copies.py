"""Near copies of documents: a set similarity join over word shingles by chosen paths.

Every document walks down several independent trees.  At each node it takes the branch of its
minwise token: the shingle with the smallest hash under that node's own hash function.  Two similar
documents mostly have the same minwise tokens and so meet in a node.  Nodes with at most SMALL documents
compare them exhaustively, first all their minwise tokens, then the full sets of those that are alike;
larger ones branch again.

A node that is still large after the last branch holds documents that are much alike, often copies that
resemble only their original.  Its documents are dealt into parts that share one of them; then those that
are not in its largest group meet the documents with the most links.  That mostly leaves few outside the
largest group, and these meet all documents of the node, part by part.  So every pair of a large node is
compared unless both documents are known to belong together.

The first tree finds most links.  The other trees only look at nodes whose documents are not yet
known to belong together.  A pair with the least similarity to be linked meets in each tree with that
probability, so ten trees miss it once in 10^8 cases (once in 10^3 where three branches were needed).

Defined results: a null text, or one without words, has no shingles and is linked with nothing.
Documents with equal sets are one document to the trees.  Rows that share an id share their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from retailvault.llm.exact_copies import repeated_ids
from retailvault.session import scratch_path
from retailvault.sources.tables import read_table, write_stage

TREES, BRANCHES, SMALL = 10, 3, 1024
#: Documents of a large node that are compared with all outside its largest group.
HUBS = 8
#: Shingles that are compared at a time.
COLUMNS = 4096
#: Of the 30 minwise tokens, documents that overlap by 80 per cent share fewer than 12 once in 10^6 cases.
ALIKE = 12
FILTER_BITS = 1 << 25
PIECE = 1 << 20  # bytes of a text that are hashed at a time
ODD = np.uint64(0x9E3779B97F4A7C15)
RANDOM = np.random.default_rng(12345)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SEEDS = RANDOM.integers(1, 1 << 63, TREES * BRANCHES, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


UP, DOWN = powers(int(ODD)), powers(pow(int(ODD), -1, 1 << 64))


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of every word, from running sums of its bytes' values."""
    space = SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edges[::2], edges[1::2]
    found, at = [], 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        if ends[at] - low > PIECE:  # a word longer than a piece
            digest = np.frombuffer(xxh3_128_digest(BYTE_VALUES[raw[low:ends[at]]].tobytes()), np.uint64)
            found.append(digest[:1])
            to = at + 1
        else:
            part = BYTE_VALUES[raw[low:ends[to - 1]]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * UP[:len(part)])])
            found.append(mix((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * DOWN[starts[at:to] - low]))
        at = to
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(np.frombuffer((text or "").encode(), np.uint8))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mix(joined * ODD + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(joined)


def paths(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The nodes that a document passes (BRANCHES for each tree, from the root down), and 16 bits of each minwise token."""
    tokens = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        tokens = np.minimum(tokens, (shingles[at:at + 4096, None] * SEEDS).min(0))
    nodes = mix(tokens + SEEDS).reshape(TREES, BRANCHES)
    sketch = nodes.astype(np.uint16).tobytes()
    for i in range(1, BRANCHES):
        nodes[:, i] = mix(nodes[:, i] + nodes[:, i - 1] * ODD)
    return nodes.ravel().view(np.int64), sketch


def profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, nodes, sketches = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                path, sketch = paths(found) if len(found) else (None, None)
                nodes.append(path)
                sketches.append(sketch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(nodes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "same", "path", "sketch"])
    return run


def linked(sets: list[np.ndarray], percent: int, known: list) -> list[tuple[int, int]]:
    """Pairs of similar sets that tie all groups together; sets with the same ``known`` value are one group from the start."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # other shingles are in no intersection
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[part], column[part] - start] = 1
        both += holds @ holds.T
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    names = {k: i for i, k in reversed(list(enumerate(known)))}
    group, pairs = np.array([names[k] for k in known]), []
    for i in range(1, len(sets)):
        near = np.flatnonzero(alike[i, :i] & (group[:i] != group[i]))
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            pairs += [(i, int(j)) for j in near[first]]
            merged = np.append(groups, group[i])
            group[np.isin(group, merged)] = merged.min()
    return pairs


def alike_in_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each node with a sketch like that of one not known to belong to them, as nodes of their own."""
    node, rows, kind = None, [], pa.int64()

    def parts() -> pa.RecordBatch:
        sketches = np.frombuffer(b"".join(r[2] for r in rows), np.uint16).reshape(len(rows), -1)
        numbers = {}
        component = np.array([numbers.setdefault(r[1], len(numbers)) for r in rows])
        group, open_pair = np.arange(len(rows)), np.zeros(len(rows), bool)
        for i in range(1, len(rows)):
            apart = np.flatnonzero(component[:i] != component[i])
            near = apart[(sketches[apart] == sketches[i]).sum(1) >= ALIKE]
            if len(near):
                open_pair[near] = open_pair[i] = True
                joined = np.unique(group[near])
                group[:i][np.isin(group[:i], joined)] = joined[0]
                group[i] = joined[0]
        kept = np.flatnonzero(open_pair)
        names = mix(np.int64(node).view(np.uint64) + group[kept].astype(np.uint64) * ODD).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names), *(pa.array([rows[i][c] for i in kept], kind) for c in range(2))],
                                          names=["node", "doc_id", "component"])

    for batch in batches:
        kind = batch.column("doc_id").type
        for now, *row in zip(*(batch.column(c).to_pylist() for c in ("node", "doc_id", "component", "sketch"))):
            if now != node:
                if len(rows) > 1:
                    yield parts()
                node, rows = now, []
            rows.append(row)
    if len(rows) > 1:
        yield parts()


def compare_nodes(words: int, percent: int):
    """Links found in nodes whose documents arrive one after the other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, docs, sets, known, kind = None, [], [], [], pa.int64()

        def links() -> pa.RecordBatch:
            rows = [(docs[i], docs[j]) for i, j in linked(sets, percent, known)]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k in range(2)], names=["a", "b"])

        for batch in batches:
            kind = batch.column("doc_id").type
            for now, doc, component, text in zip(*(batch.column(c).to_pylist() for c in ("node", "doc_id", "component")), batch.column("text")):
                if now != node:
                    if len(docs) > 1:
                        yield links()
                    node, docs, sets, known = now, [], [], []
                docs.append(doc)
                known.append(component)
                sets.append(shingle_set(text.as_py(), words))
        if len(docs) > 1:
            yield links()
    return run


def probably_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is among ``ids``, and a few others.

    A broadcast bitmap of at most FILTER_BITS bits, whatever the tables hold, tests the rows before
    they are shuffled.  The join that follows is exact, so a bitmap that fills up only saves less.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bitmap = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substr("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    inside = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("bucket"))
    return inside.filter(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1).select(rows.columns)


def small_nodes(walks: DataFrame, staged: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes with 2 to SMALL documents (columns ``node`` and ``doc_id``), each as near the root as possible,
    the nodes that are still larger after the last branch (also ``size``), and the first nodes on the
    way to those, where all their similar documents mostly still are together.

    ``walks`` has each document's ``path`` in each tree.  ``staged`` writes a table and reads it again, so that no
    level is computed twice.
    """
    done = roots = None
    for level in range(BRANCHES):
        at = F.col("path")[level]
        sizes = walks.groupBy(at.alias("node")).agg(F.count("*").alias("size"))
        inside = staged(walks.withColumn("node", at).join(sizes.filter("size > 1"), "node"))
        roots = roots or inside.select("node", "doc_id")
        small = inside.filter(F.col("size") <= SMALL).select("node", "doc_id")
        done = small if done is None else done.unionByName(small)
        large = inside.filter(F.col("size") > SMALL)
        walks = large.select("doc_id", "path")
    firsts = large.select(F.col("path")[0].alias("node")).distinct()
    return done, large.select("node", "doc_id", "size"), roots.join(firsts, "node", "left_semi")


def dealt(large: DataFrame) -> DataFrame:
    """Small nodes that each hold a random part of a large one, and one document of it that all its parts share."""
    parts = F.ceil(F.col("size") / SMALL)
    own = large.select(F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), parts)).alias("node"), "doc_id")
    shared = large.groupBy("node", "size").agg(F.min(F.struct(F.xxhash64("doc_id", "node"), "doc_id"))["doc_id"].alias("doc_id"))
    shared = shared.select("node", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return own.unionByName(shared.select(F.xxhash64("node", "part").alias("node"), "doc_id")).distinct()


def with_hubs(placed: DataFrame, hubs: DataFrame) -> DataFrame:
    """Small nodes that deal out the documents outside their node's main group, each with all of the node's hubs."""
    parts = F.ceil(F.col("n_outside") / SMALL)
    part = F.xxhash64("node", "part", F.lit("hubs")).alias("node")
    own = placed.filter("outside").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).select(part, "doc_id")
    shared = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).select(part, "doc_id")
    return own.unionByName(shared).distinct()


def with_all(placed: DataFrame) -> DataFrame:
    """Small nodes in which the documents outside their node's main group meet all of its documents.

    Both groups are dealt into parts of half a small node; each part from outside meets every part.
    """
    few = F.ceil(F.col("n_outside") * 2 / SMALL)
    rest = F.ceil((F.col("size") - F.col("n_outside")) * 2 / SMALL)
    own = F.when(F.col("outside"), F.pmod(F.xxhash64("doc_id"), few)).otherwise(few + F.pmod(F.xxhash64("doc_id"), rest))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), few + rest).otherwise(few) - 1))
    return placed.withColumn("own", own).withColumn("met", met).select(
        F.xxhash64("node", F.least("own", "met"), F.greatest("own", "met")).alias("node"), "doc_id")


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``component``) that each linked id (``doc_id``) can reach.

    Links are turned towards the smallest neighbour, alternately seen from the larger and the smaller
    end, until all are stars.  The number of rounds grows with the logarithm of the longest path.
    """
    spark, before = links.sparkSession, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        links = write_stage(links, scratch_path(spark, "links"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before = now
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        down = ends.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        links = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").unionByName(
            least.withColumnRenamed("least", "b")).distinct()


def joined(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components after new links, most of which tie together what already is in few components."""
    ends = links.join(known.toDF("a", "of_a"), "a", "left").join(known.toDF("b", "of_b"), "b", "left")
    above = components(ends.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    moved = known.join(above.toDF("component", "top"), "component", "left").select("doc_id", F.coalesce("top", "component").alias("component"))
    return moved.unionByName(above)


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``words``-word shingles overlap by ``percent`` per cent of
    their union or more; a component is named after its smallest id, which is the one that stays.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def staged(frame: DataFrame) -> DataFrame:
        return write_stage(frame, scratch_path(spark, "near-copies"))

    profile = staged(docs.mapInArrow(profiles(words), f"doc_id {kind}, n_shingles long, same binary, path array<long>, sketch binary"))
    distinct = staged(profile.filter("n_shingles > 0").groupBy("same").agg(F.min(F.struct("doc_id", "path", "sketch")).alias("one")).select("same", "one.*"))
    sketches = distinct.select("doc_id", "sketch")

    def walks(first: int, last: int) -> DataFrame:
        trees = [F.slice("path", 1 + t * BRANCHES, BRANCHES) for t in range(first, last)]
        return distinct.select("doc_id", F.explode(F.array(*trees)).alias("path"))

    def placed(nodes: DataFrame, known: DataFrame) -> DataFrame:
        return nodes.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    def alike(nodes: DataFrame, known: DataFrame) -> DataFrame:
        sketched = placed(nodes, known).join(sketches, "doc_id").select("node", "doc_id", "component", "sketch")
        return sketched.repartition("node").sortWithinPartitions("node").mapInArrow(alike_in_nodes, f"node long, doc_id {kind}, component {kind}")

    def links(nodes: DataFrame) -> DataFrame:
        """Links in the given nodes; of nodes with the same documents one is enough."""
        members = nodes.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("doc_id", "component"))).alias("members"))
        once = staged(members.groupBy("members").agg(F.min("node").alias("node")).select("node", F.inline("members")))
        texts = once.join(probably_among(docs, once), "doc_id").select("node", "doc_id", "component", "text")
        return staged(texts.repartition("node").sortWithinPartitions("node").mapInArrow(compare_nodes(words, percent), f"a {kind}, b {kind}"))

    def sided(nodes: DataFrame, known: DataFrame) -> DataFrame:
        """The documents of nodes with several groups, and which of them are outside the node's main group."""
        rows = staged(placed(nodes, known))
        sizes = rows.groupBy("node", "component").agg(F.count("*").alias("n")).groupBy("node").agg(
            F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("main"))
        return rows.join(sizes.filter("size > main.n"), "node").select(
            "node", "doc_id", "component", "size", (F.col("size") - F.col("main.n")).alias("n_outside"), (F.col("component") != F.col("main.component")).alias("outside"))

    def facing_hubs(roots: DataFrame, known: DataFrame, found: DataFrame) -> DataFrame:
        """The documents outside each large node's main group, with the node's most linked documents."""
        rows = sided(roots, known)
        degrees = found.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
        hubs = rows.join(degrees, "doc_id").groupBy("node", "n_outside", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))).agg(
            F.max(F.struct("degree", "doc_id")).alias("hub")).select("node", "n_outside", "hub.doc_id")
        return with_hubs(rows, hubs)

    nothing = distinct.select("doc_id", F.col("doc_id").alias("component")).limit(0)
    nodes, large, roots = small_nodes(walks(0, 1), staged)
    found = links(alike(nodes.unionByName(dealt(large)), nothing))
    known = staged(components(found))
    if not large.isEmpty():
        new = links(alike(facing_hubs(roots, known, found), known))
        found, known = found.unionByName(new), staged(joined(known, new))
    nodes, more_large, roots = small_nodes(walks(1, TREES), staged)
    if not more_large.isEmpty():
        nodes = nodes.unionByName(facing_hubs(roots, known, found))
    known = staged(joined(known, links(alike(nodes, known))))
    large = large.unionByName(more_large)
    if not large.isEmpty():
        known = staged(joined(known, links(alike(with_all(sided(large.select("node", "doc_id"), known)), known))))

    named = distinct.select("same", "doc_id").join(known, "doc_id", "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    return profile.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns.  Documents that share an id can't be told apart and all stay."""
    repeated, compared = repeated_ids(docs), docs
    if not repeated.isEmpty():
        compared = write_stage(docs.join(repeated, "doc_id", "left_anti"), scratch_path(docs.sparkSession, "single-ids"))
    dropped = near_groups(compared, words=words, percent=percent).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)
