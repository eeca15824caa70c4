"""Find near-duplicate documents with an LSH forest, and confirm them on their full texts.

A document's set holds its distinct runs of a few words. Its signature holds the smallest of
the set under many hash functions; two sets agree in each value with a chance equal to
their Jaccard similarity. The signatures are sorted in several orders, each by other values.
In a sorted order, the neighbours of a document are those with the longest common prefix.
Documents that share three values are in one region. A small region is compared whole, by a
generous estimate of similarity. A large one is compared in sorted blocks, so there the
prefix that two documents need is as long as it takes to fill a block. Where even long
prefixes do that, further orders sort the documents again.

What looks alike forms groups. Similarity is then measured on full sets. A large group is
cut into parts by the sorted orders too. Documents that are linked already need no further
comparison with each other, so work grows with the size of a group, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelake.llm import bloom
from valuelake.llm.words import NOT_SPACE, Words, grams, mix, slices, split
from valuelake.operators.components import connected
from valuelake.sources.staging import staged

#: Words in a row that make up a member of a document's set, if not told otherwise.
SHINGLE = 5

#: Documents are linked from this similarity on, in percent.
SIMILAR = 80

#: Sorted orders, and values that each sorts by. Two sets at the limit share the first three
#: values of an order with a chance of one half, so all 16 orders miss them once in 100,000 times.
ORDERS, DEPTH = 16, 8

#: Values that neighbours have to share.
SHARED = 3

#: Rows before it that each row of an order is compared with, as far as they are in its region.
NEIGHBOURS = 32

#: In a region with more rows, each is compared with all others in blocks of this size.
BLOCK = 2048

#: Where rows further apart than a block have this many values in common, the nodes are
#: sorted again by further orders. Two sets at the limit share all values of one of the
#: further orders, or the first values of one of the others, but for once in 10,000 times.
DEEP, FURTHER = 5, 48

#: One bit of each of so many values estimates similarity, with a deviation of 0.04.
BITS = 256

#: Estimated similarity from which documents are put into one group.
ALIKE = 0.62

#: Members of full sets that a task compares, about.
PART = 500_000

#: Orders by which a larger group is cut into tasks at once.
AT_ONCE = 4

_MULTIPLY, _FLIP = np.random.default_rng(20240521).integers(0, 2**32, (2, BITS), np.uint32)
_MULTIPLY |= np.uint32(1)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 .. n - 1 over edges ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words; fewer words count as one run."""
    hashes = words.hashes()
    runs = grams(hashes, size)
    return [
        np.unique(runs[a : b - size + 1]) if b - a >= size else grams(hashes[a:b], b - a) if b > a else runs[:0]
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
    ]


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, and the signature's ``orders`` and ``bits``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            sets = shingle_sets(split(part["text"], NOT_SPACE, lower=True), shingle)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            values = np.zeros((len(sets), BITS), np.uint32)
            if len(filled):
                members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
                starts = (np.cumsum(sizes) - sizes)[filled]
                for i in range(BITS):
                    values[filled, i] = np.minimum.reduceat(members * _MULTIPLY[i] ^ _FLIP[i], starts)
            mixed = mix(values.astype(np.uint64))
            orders = (mixed[:, : ORDERS * DEPTH] & np.uint64(0xFFFF)).astype(">u2")
            bits = np.packbits((mixed >> np.uint64(40) & np.uint64(1)).astype(bool), axis=1)
            columns = {
                "doc_id": part["doc_id"],
                "text_key": part["text_key"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "orders": pa.array([row.tobytes() for row in orders], pa.binary()),
                "bits": pa.array([row.tobytes() for row in bits], pa.binary()),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = "doc_id long, text_key long, n_shingles long, set_key binary, orders binary, bits binary"
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        read, schema
    )


def _places(nodes: DataFrame, picks: np.ndarray, shared: int) -> DataFrame:
    """Each node once per order: node, bits, region and values.

    An order sorts by the signature's values that a row of ``picks`` names; nodes that agree
    in the first ``shared`` of them are in one region.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            all_values = np.frombuffer(b"".join(batch["orders"].to_pylist()), ">u2").reshape(n, -1)
            for number, pick in enumerate(picks):
                values = np.ascontiguousarray(all_values[:, pick])
                region = np.full(n, number, np.uint64)
                for i in range(shared):
                    region = mix(region * np.uint64(1 << 16) + values[:, i])
                columns = [
                    batch["node"], batch["bits"], pa.array(region.view(np.int64)),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ]
                yield pa.record_batch(columns, ["node", "bits", "region", "values"])

    return nodes.select("node", "orders", "bits").mapInArrow(
        read, "node long, bits binary, region long, values binary"
    )


def _close(bits: np.ndarray, region: np.ndarray) -> np.ndarray:
    """The root of each row after linking rows of one region that look alike, all at hand."""
    n, limit = len(region), (1 - ALIKE) / 2 * BITS
    later, earlier, near = [], [], np.arange(n)
    for distance in range(1, NEIGHBOURS + 1):
        near = near[near >= distance]
        near = near[region[near] == region[near - distance]]
        alike = near[np.bitwise_count(bits[near] ^ bits[near - distance]).sum(1) <= limit]
        later.append(alike)
        earlier.append(alike - distance)
    a, b = np.concatenate(later), np.concatenate(earlier)
    root = local_roots(n, a, b)
    # Larger regions: what is not yet in the largest group is compared with all rows around it.
    starts = np.flatnonzero(np.diff(region, prepend=region[:1] - 1 if n else region))
    sizes = np.diff(starts, append=n)
    for start, size in zip(starts[sizes > NEIGHBOURS + 1], sizes[sizes > NEIGHBOURS + 1], strict=True):
        for block in range(start, start + size, BLOCK):
            low, high = max(start, block - BLOCK), min(start + size, block + BLOCK)
            names, counts = np.unique(root[low:high], return_counts=True)
            loose = np.arange(block, high)[root[block:high] != names[counts.argmax()]]
            for rows in np.array_split(loose, len(loose) // 64 + 1):
                alike = np.bitwise_count(bits[rows, None] ^ bits[low:high]).sum(2) <= limit
                i, j = np.nonzero(alike)
                a, b = np.append(a, rows[i]), np.append(b, low + j)
    return local_roots(n, a, b)


def _neighbour_links(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """Compare rows, sorted by region and signature, with those around them.

    Yields (node, root) for links, and ``crowded`` for nodes that have a longer prefix in
    common with more rows than are compared. In the ``last`` orders these are linked.
    """
    tail = None
    for batch in batches:
        rows = batch if tail is None else pa.Table.from_batches([tail, batch]).combine_chunks().to_batches()[0]
        n = rows.num_rows
        tail = rows.slice(max(0, n - BLOCK))
        region, nodes = np.asarray(rows["region"]), np.asarray(rows["node"])
        root = _close(np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(n, BITS // 64), region)
        values = np.frombuffer(b"".join(rows["values"].to_pylist()), np.uint16).reshape(n, DEPTH)[:, :DEEP]
        far = np.arange(BLOCK, n)
        far = far[(region[far] == region[far - BLOCK]) & (root[far] != root[far - BLOCK])]
        far = far[(values[far] == values[far - BLOCK]).all(1)]
        if last:
            root = local_roots(n, np.append(np.arange(n), far), np.append(root, far - BLOCK))
        moved = np.flatnonzero(root != np.arange(n))
        crowded = nodes[far[:0] if last else far]
        links = [pa.array(nodes[moved]), pa.array(nodes[root[moved]]), pa.nulls(len(moved), pa.int64())]
        yield pa.record_batch(links, ["node", "root", "crowded"])
        none = pa.nulls(len(crowded), pa.int64())
        yield pa.record_batch([none, none, pa.array(crowded)], ["node", "root", "crowded"])


def _groups(classes: DataFrame) -> DataFrame:
    """(node, root) for documents that the forest finds alike; groups may hold documents that are not."""
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(nodes: DataFrame, picks: np.ndarray, shared: int, last: bool) -> DataFrame:
        sorted_rows = (
            _places(nodes, picks, shared)
            .repartitionByRange(parts, "region", "values")
            .sortWithinPartitions("region", "values", "bits")
        )
        schema = "node long, root long, crowded long"
        return staged(sorted_rows.mapInArrow(lambda rows: _neighbour_links(rows, last), schema), "neighbours")

    found = search(classes, np.arange(ORDERS * DEPTH).reshape(ORDERS, DEPTH), SHARED, False)
    links = found.where("node IS NOT NULL").select("node", "root")
    crowded = found.where("crowded IS NOT NULL").select(F.col("crowded").alias("node")).distinct()
    if not crowded.isEmpty():
        pick = np.random.default_rng(20240611)
        further = np.array([pick.permutation(ORDERS * DEPTH)[:DEPTH] for _ in range(FURTHER)])
        more = search(classes.join(crowded, "node"), further, DEPTH, True)
        links = links.unionByName(more.where("node IS NOT NULL").select("node", "root"))
    return connected(links)


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest index that each set is linked with, directly or over others.

    A set that is in the largest group already isn't compared with the others of that group.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    holders, counts = owner[order], np.bincount(codes)
    ends = np.cumsum(counts)
    root, members, largest = np.arange(n), np.ones(n, np.int64), -1
    first = np.cumsum(sizes) - sizes
    for i in range(n):
        if root[i] == largest:
            continue
        own = codes[first[i] : first[i] + sizes[i]]
        runs = counts[own]
        skipped = np.repeat(ends[own] - np.cumsum(runs), runs)
        shared = np.bincount(holders[skipped + np.arange(len(skipped))], minlength=n)
        found = np.flatnonzero((100 * shared >= SIMILAR * (sizes[i] + sizes - shared)) & (shared > 0))
        joined = np.unique(root[found])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
            members[joined[0]] = members[joined].sum()
            if largest in joined or largest < 0 or members[joined[0]] > members[largest]:
                largest = joined[0]
    return root


def _confirmed_links(table: pa.Table, shingle: int) -> pa.Table:
    """Links between the documents of one task that are in the same group, as (node, root)."""
    table = table.combine_chunks().sort_by("root")
    group, nodes = np.asarray(table["root"]), np.asarray(table["node"])
    starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    sets = shingle_sets(split(table["text"].combine_chunks(), NOT_SPACE, lower=True), shingle)
    roots = np.arange(len(nodes))
    for start, end in zip(starts, [*starts[1:], len(nodes)], strict=True):
        roots[start:end] = start + similar(sets[start:end])
    moved = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[moved], "root": nodes[roots[moved]]})


def _tasks(members: DataFrame, orders: range) -> DataFrame:
    """(root, node, task): groups dealt to tasks that compare about ``PART`` members of sets.

    A larger group is sorted by each of the ``orders`` and cut, so documents meet if they
    have a prefix in common, as long as it takes to tell a task's worth apart.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, last, begun = 0, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, group = np.asarray(batch["n_shingles"]), np.asarray(batch["root"])
            before = done + np.cumsum(sizes) - sizes
            first = np.diff(group, prepend=group[0]) != 0
            first[0] = group[0] != last
            starts = np.maximum.accumulate(np.where(first, before, begun))
            whole = np.asarray(batch["size"]) <= PART
            task = np.where(whole, starts, before) // PART
            done, last, begun = int(before[-1] + sizes[-1]), group[-1], int(starts[-1])
            yield pa.record_batch([batch["root"], batch["node"], pa.array(task)], ["root", "node", "task"])

    each = F.explode(F.array(*map(F.lit, orders))).alias("order")
    place = F.col("orders").substr(F.col("order") * (2 * DEPTH) + 1, F.lit(2 * DEPTH))
    large = F.col("size") > PART
    rows = members.where(~large).withColumn("order", F.lit(orders[0])) if orders[0] == 0 else members.limit(0)
    rows = members.where(large).select("*", each) if orders[0] else rows.unionByName(members.where(large).select("*", each))
    dealt = (
        rows.select("root", "node", "n_shingles", "size", "order", F.when(large, place).alias("place"))
        .repartitionByRange(parts, "order", "root", "place")
        .sortWithinPartitions("order", "root", "place", "node")
        .mapInArrow(deal, "root long, node long, task long")
    )
    part = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return staged(dealt.withColumn("task", F.col("task") + part), "tasks")


def _confirmed(docs: DataFrame, classes: DataFrame, groups: DataFrame, shingle: int) -> DataFrame:
    """(node, root) for documents whose full sets are similar, directly or over others.

    Groups that fit a task are compared whole. Larger ones are compared in parts, in other
    parts each time, until all of a group is linked or the orders are used up.
    """
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(classes.select("node", "doc_id", "text_key", "n_shingles", "orders"), "node")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    members, links = staged(members.join(sizes, "root"), "group-members"), None
    wanted = members
    for start in range(0, ORDERS, AT_ONCE):
        tasks = _tasks(wanted, range(start, start + AT_ONCE))
        texts = bloom.screened(docs.select("doc_id", "text"), F.xxhash64("text"), bloom.build(wanted, "text_key"))
        texts = texts.withColumn("text_key", F.xxhash64("text"))
        keys = wanted.select("node", "doc_id", "text_key")
        same = (texts["text_key"] == keys["text_key"]) & texts["doc_id"].eqNullSafe(keys["doc_id"])
        # Rows that agree in id and text are one here.
        texts = texts.join(keys, same).select("node", "text").dropDuplicates(["node"])
        found = (
            tasks.join(texts, "node")
            .groupBy("task")
            .applyInArrow(lambda table: _confirmed_links(table, shingle), "node long, root long")
        )
        links = connected(found if links is None else links.unionByName(found))
        large = members.where(F.col("size") > PART)
        if large.isEmpty():
            break
        linked = F.coalesce("linked", "node")
        apart = (
            large.select("root", "node")
            .join(links.withColumnRenamed("root", "linked"), "node", "left")
            .groupBy("root")
            .agg(F.min(linked).alias("low"), F.max(linked).alias("high"))
            .where("low < high")
        )
        wanted = staged(large.join(apart.select("root"), "root"), "open-groups")
        if wanted.isEmpty():
            break
    return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, and text_key (a hash of the text).

    Words are runs of anything but ASCII white space, with A-Z in lower case. Documents are
    linked from a Jaccard similarity of 0.8 on; ``component_id`` is the smallest doc_id that
    can be reached over links, and that document is kept. A text without words is linked
    with nothing. Rows without a doc_id take part; one is kept only in a component that has
    no ids. Of different texts with the same doc_id one is kept, but rows that agree in
    both are kept or dropped together. Other columns are ignored.
    """
    read = staged(_signatures(docs, shingle), "signatures")
    # Documents with equal sets are one node from here on.
    first = F.min(F.struct("doc_id", "text_key", "n_shingles", "orders", "bits")).alias("first")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("smallest")
    classes = staged(
        read.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(first, smallest)
        .select("set_key", "smallest", "first.*", F.monotonically_increasing_id().alias("node")),
        "shingle-sets",
    )
    links = _confirmed(docs, classes, _groups(classes), shingle)
    rooted = classes.join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    stays = rooted.groupBy("root").agg(F.min("smallest").alias("stays"))
    found = rooted.select("set_key", "root").join(stays, "root").select("set_key", "stays")
    linked = F.col("n_shingles") > 0
    component_id = F.when(linked, F.col("stays.doc_id")).otherwise(F.col("doc_id"))
    same_text = ~linked | (F.col("text_key") == F.col("stays.text_key"))
    return (
        read.select("doc_id", "n_shingles", "set_key", "text_key")
        .join(found, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (F.col("doc_id").eqNullSafe(component_id) & same_text).alias("kept"),
            "text_key",
        )
    )
