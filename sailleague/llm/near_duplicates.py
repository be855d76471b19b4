"""Link documents by the Jaccard similarity of their word shingles, and group what is linked.

Two documents link when their sets of ``SHINGLE``-word runs share at least
``SIMILAR`` percent of their union.  No link between different texts is lost:

1. Shingles are counted over all documents (see ``packed``).  One that no other
   document has can't be shared, so a document goes on only if enough of its
   shingles are found elsewhere.  Equal sets become one entry.
2. Ordered by rarity, linked sets must share one of their first few shingles.
   Sets that share one of those, directly or through others, form a family, and
   all links lie inside families.
3. A family is searched by T-occurrence: which sets stand on at least T of the
   lists of the query's shingles?  The longest lists are set aside, the short
   ones are merged with a heap that skips what can't reach T, and the long ones
   are probed for the candidates left (DivideSkip).  Groups only need links
   between sets not yet connected, so sets of one large group are not asked
   about: every set outside it is, which finds all links into it.
4. A family with more than ``FAMILY_SHINGLES`` shingles is split into parts, and
   each pair of parts is searched by a task of its own.

A text is its words (A-Z lower-cased).  With fewer words than a shingle, the
whole sequence is its only one.  Null or wordless texts have no shingles and
link with nothing.  Rows without a key link with nothing either and have no
group.  Rows that repeat a key count as one document with all their texts.
"""

from __future__ import annotations

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sailleague.llm.batches import read_table, text_column, text_slices
from sailleague.llm.components import connected_components
from sailleague.llm.packed import by_block, joined, pack, rows_of, sum_by_key, unpack, write_table
from sailleague.llm.words import NOT_BLANK, U64, Words, chain, mix64, split_words

SHINGLE = 4
SIMILAR = 85
BLOCK_SHINGLES = 1_000_000
FAMILY_SHINGLES = 2_000_000


def shingle_sets(words: Words, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, one text after another; and how many each has."""
    count = words.counts()
    runs = chain(words.hashes, width)
    owner = words.owners()[: len(runs)]
    whole = np.arange(len(runs)) + width <= words.offsets[1:][owner]
    runs, owner = [runs[whole]], [owner[whole]]
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        runs.append(chain(words.hashes, size)[words.offsets[short]] if len(short) else np.zeros(0, dtype=U64))
        owner.append(short)
    runs, owner = np.concatenate(runs), np.concatenate(owner)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.bincount(owner[new], minlength=len(count))


def set_digests(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit digests of each set."""
    digests = np.zeros((len(sizes), 2), dtype=U64)
    some = sizes > 0
    for k, salt in enumerate((11, 12) if some.any() else ()):
        digests[some, k] = np.add.reduceat(mix64(sets ^ mix64(np.array([salt], dtype=U64))), (np.cumsum(sizes) - sizes)[some])
    return digests


def _set_blocks(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Documents in blocks: keys, set sizes, the distinct shingles with their numbers of documents, and each set as places among them."""
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(rows.schema[0].dataType)), *T.StructType.fromDDL("sizes binary, digests binary, places binary, keys binary, values binary")])

    def row(parts, block):
        docs = pa.concat_arrays([p[0] for p in parts])
        keys, places = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        packed = pack(np.concatenate([p[2] for p in parts])), pack(np.concatenate([p[3] for p in parts]).ravel()), pack(places.astype(np.int32), True), pack(keys, True), pack(np.bincount(places, minlength=len(keys)).astype(float))
        columns = [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), *(pa.array([x], pa.binary()) for x in packed)]
        return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    def run(batches):
        from pyspark import TaskContext

        block, held, parts = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            for part in text_slices(batch, 1):
                sets, sizes = shingle_sets(split_words(text_column(part, 1), NOT_BLANK), width)
                parts.append((part.column(0), sets, sizes, set_digests(sets, sizes)))
                held += len(parts[-1][1])
                if held >= BLOCK_SHINGLES:
                    yield row(parts, block)
                    block, held, parts = block + 1, 0, []
        if parts:
            yield row(parts, block)

    return write_table(rows.mapInArrow(run, schema), "shingle-blocks")


def _sets(docs: DataFrame, key: str, text: str, width: int, similar: int) -> DataFrame:
    """Per document: its key, set size, a 128-bit digest of the set, and its shared shingles by rarity if it can have a link."""
    blocks = _set_blocks(docs, key, text, width)
    counts = by_block(sum_by_key(blocks, "shingle-counts", common=True), "parts", "common")
    rows = blocks.drop("keys", "values").join(counts, "block", "left")
    schema = T.StructType([T.StructField("doc", blocks.schema["docs"].dataType.elementType), *T.StructType.fromDDL("size long, digest_a long, digest_b long, shared binary")])

    def run(batches):
        for batch in batches:
            for _, docs, sizes, digests, places, parts in rows_of(batch):
                sizes, places = unpack(sizes, np.int64), unpack(places, np.int32, True)
                counts = joined(parts)[0]
                keys = np.zeros(len(counts), dtype=U64)
                keys[counts > 1] = np.concatenate([np.zeros(0, dtype=U64), *(unpack(p["common"], U64, True) for p in parts or [])])
                starts, some = np.cumsum(sizes) - sizes, sizes > 0
                digests = unpack(digests, np.int64).reshape(-1, 2).T
                elsewhere = counts[places] > 1
                shared = np.concatenate(([0], np.cumsum(elsewhere)))
                shared = shared[starts + sizes] - shared[starts]
                payload = [None] * len(sizes)
                for i in np.flatnonzero(some & (100 * shared >= similar * sizes)):
                    own = places[starts[i] : starts[i] + sizes[i]][elsewhere[starts[i] : starts[i] + sizes[i]]]
                    payload[i] = keys[own[np.lexsort((own, counts[own]))]].tobytes()
                # Equal shingles have equal counts everywhere, and places follow the order of keys: the order is the same for all.
                columns = [pa.array(docs, batch.schema.types[1].value_type), pa.array(sizes), *map(pa.array, digests), pa.array(payload, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return write_table(rows.mapInArrow(run, schema), "shingle-sets")


def _families(sets: DataFrame, similar: int) -> DataFrame:
    """The family of each set that shares one of its rarest shingles with another."""

    def run(batches):
        for batch in batches:
            for doc, size, shared in rows_of(batch):
                keys = np.frombuffer(shared, dtype=np.int64)
                first = keys[: len(keys) - -(-similar * size // 100) + 1]
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array([doc] * len(first), batch.schema.types[0])], names=["shingle", "b"])

    firsts = sets.select("doc", "size", "shared").mapInArrow(run, T.StructType([T.StructField("shingle", T.LongType()), T.StructField("b", sets.schema["doc"].dataType)]))
    firsts = write_table(firsts, "rare-shingles")
    centres = firsts.groupBy("shingle").agg(F.min("b").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return connected_components(firsts.join(centres, "shingle").select("a", "b"))


class SetIndex:
    """Inverted lists over the sets of one family."""

    def __init__(self, sizes: list[int], sets: list[np.ndarray], similar: int = SIMILAR):
        self.sizes, self.similar = sizes, similar
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(at, kind="stable")
        count = np.bincount(at, minlength=len(tokens))
        self.lists = [x.tolist() for x in np.split(owner[order], np.cumsum(count)[:-1])]
        self.sets = np.split(at, np.cumsum([len(s) for s in sets])[:-1])
        self.common = [count[s].mean() for s in self.sets]

    def search(self, query: int, skip) -> list[int]:
        """Sets linked with the query, but for those that ``skip`` says true of."""
        lists = sorted((self.lists[t] for t in self.sets[query]), key=len)
        size = self.sizes[query]
        least = -(-self.similar * size // 100)  # a link shares this many shingles at least
        aside = min(least - 1, int(least / (0.0085 * log2(len(lists[-1]) + 1) + 1)), len(lists) - 1)
        short, long, need = lists[: len(lists) - aside], lists[len(lists) - aside :], least - aside
        heap = [(x[0], i, 0) for i, x in enumerate(short)]
        heapify(heap)
        found = []
        while len(heap) >= need:
            top = heap[0][0]
            popped = []
            while heap and heap[0][0] == top:
                popped.append(heappop(heap))
            n = len(popped)
            if n >= need:
                if top != query and not skip(top):
                    # I >= s * U with U = a + b - I
                    must = ceil(self.similar * (size + self.sizes[top]) / (100 + self.similar) - 1e-9)
                    for left, x in zip(range(len(long), 0, -1), long):
                        if n >= must or n + left < must:
                            break
                        at = bisect_left(x, top)
                        n += at < len(x) and x[at] == top
                    if n >= must:
                        found.append(top)
                for _, i, at in popped:
                    if at + 1 < len(short[i]):
                        heappush(heap, (short[i][at + 1], i, at + 1))
            else:
                # Fewer than ``need`` lists hold anything before the next top: jump there.
                while heap and len(popped) < need - 1:
                    popped.append(heappop(heap))
                if not heap:
                    break
                top = heap[0][0]
                for _, i, at in popped:
                    at = bisect_left(short[i], top, at)
                    if at < len(short[i]):
                        heappush(heap, (short[i][at], i, at))
        return found


def link_sets(sizes: list[int], sets: list[np.ndarray], similar: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that connect all sets of a family that any links connect."""
    index = SetIndex(sizes, sets, similar)
    parent, members = list(range(len(sets))), [1] * len(sets)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links, largest, later = [], -1, []

    def connect(query: int) -> None:
        for other in index.search(query, lambda x: root(x) == root(query)):
            a, b = root(query), root(other)
            if a != b:
                parent[b] = a
                members[a] += members[b]
                links.append((query, other))

    # The sets with the most common shingles have the most links, so they come first.
    for query in sorted(range(len(sets)), key=lambda i: -index.common[i]):
        if largest >= 0 and root(query) == root(largest):
            later.append(query)
            continue
        connect(query)
        if largest < 0 or members[root(query)] >= members[root(largest)]:
            largest = query
    # Which group is largest can change, and two sets left out in different groups may be linked: only one group is never asked about.
    for query in later:
        if root(query) != root(largest):
            connect(query)
    return links


def _links(sets: DataFrame, families: DataFrame, similar: int, limit: int) -> DataFrame:
    """Links between sets, searched family by family."""
    rows = sets.join(families.select(F.col("node").alias("doc"), F.col("label").alias("family")), "doc")
    parts = rows.groupBy("family").agg(F.ceil(F.sum(F.length("shared") / 8) / limit).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    dealt = rows.join(parts, "family").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc", "size", "shared")
    dealt = dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc")
    kind = sets.schema["doc"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def links(held, arrow):
        found = link_sets([r[4] for r in held], [np.frombuffer(r[5], dtype=U64) for r in held], similar)
        return pa.RecordBatch.from_arrays([pa.array([held[x[i]][3] for x in found], arrow) for i in (0, 1)], names=["a", "b"])

    def run(batches):
        held = []
        for batch in batches:
            for row in rows_of(batch):
                if held and row[:3] != held[0][:3]:
                    yield links(held, batch.schema.types[3])
                    held = []
                held.append(row)
        if held:
            yield links(held, batch.schema.types[3])

    return dealt.mapInArrow(run, schema)


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE, similar: int = SIMILAR, family_shingles: int = FAMILY_SHINGLES
) -> DataFrame:
    """Per document: its key, the size of its set, and the least key reachable by links, its own included."""
    every = _sets(docs, key, text, width, similar)
    digest = ["digest_a", "digest_b", "size"]
    sets = every.filter("shared IS NOT NULL AND doc IS NOT NULL").groupBy(*digest).agg(F.min(F.struct("doc", "shared")).alias("x"))
    sets = write_table(sets.select(*digest, "x.doc", "x.shared"), "distinct-sets")
    groups = connected_components(_links(sets, _families(sets, similar), similar, family_shingles))
    named = sets.join(groups, sets["doc"] == groups["node"], "left").select(*digest, F.coalesce("label", "doc").alias("group"))
    return every.join(named, digest, "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("doc").isNotNull(), F.coalesce("group", "doc")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """One document of each group, all columns as they are: the one with the least key.

    Rows are told apart by key and text, so different texts under one key are judged
    each by itself, and of rows that repeat both one stays.  Rows without a key are
    judged like others, but rather give way to one with a key.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # clash with nothing, whatever the columns are called
    own_key, own_text = (F.col(names[docs.columns.index(c)]) for c in (key, text))
    rows = docs.toDF(*names).withColumn("row", F.struct(own_key.isNull().alias("unnamed"), own_key.alias("key"), F.xxhash64(own_text).alias("hash")))
    groups = group_near_duplicates(rows.select("row", own_text.alias("text")), "row", "text", width, similar)
    groups = write_table(groups.groupBy("row").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n")), "groups")
    kept = rows.join(groups.filter("row != first").select("row"), "row", "left_anti")
    repeated = groups.filter("row = first AND n > 1").select("row")
    once = kept.join(repeated, "row", "left_anti").unionByName(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.select(*names).toDF(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
