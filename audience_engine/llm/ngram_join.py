"""Joining near-duplicate texts on the Jaccard similarity of their word n-gram sets.

Two sets with similarity t share one of their rarest few n-grams: the first
``n - ceil(t n) + 1`` of each in an order common to all texts.  Only these prefixes are
joined.  Length, position and suffix filters drop most of the pairs found, and each
remaining pair is verified once on its full sets.

Texts with equal sets are one node.  Each node is first compared with one
hub only, a member of an n-gram's list that it shares with many others; what is linked by
then needs no further comparison.  The nodes outside a list's main group are then compared
with the hubs found there.  Those within reach of a hub, but not linked to it, are compared
with the nodes around it that differ from the hub in the same n-grams.  So no link between
groups is lost, though a large group of near copies is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm.batches import map_batches
from audience_engine.llm.shingles import shingle_sets
from audience_engine.operators.graph.components import connected_components
from audience_engine.session import store
from audience_engine.sources.tables import read_table

#: The table of n-gram frequencies has this many counters, whatever the size of the input.
COUNTERS_LOG2 = 20
SLABS = 64
SUFFIX_RANGES = 64
#: Lists are keyed by the upper 40 bits of an n-gram's hash, with its place below them.
#: Different n-grams in one list cost a comparison at most, and rows stay small.
PLACE_BITS = 24
#: Sets that a task remembers, to pass over the copies of a text.
MEMORY = 200_000


def _node(grams: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view("i8")))


def _profile_task(batches: Iterator[pa.RecordBatch], n: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per text, and at the end the task's n-gram frequencies in slabs."""
    counters = np.zeros(1 << COUNTERS_LOG2, "u4")
    seen: set[int] = set()
    for batch in batches:
        nodes, sizes, ranges, fresh, held = [], [], [], [], 0

        def count() -> None:
            if fresh:
                buckets = np.concatenate(fresh) >> np.uint64(64 - COUNTERS_LOG2)
                counters[:] += np.bincount(buckets.astype("i8"), minlength=len(counters)).astype("u4")

        for grams in shingle_sets(batch.column(1), n):
            node = _node(grams)
            nodes.append(node)
            sizes.append(len(grams))
            in_range = np.bincount((grams >> np.uint64(58)).astype("i8"), minlength=SUFFIX_RANGES)
            ranges.append(np.minimum(in_range, 255).astype("u1").tobytes())
            if node not in seen:
                seen.add(node)
                fresh.append(grams)
                held += len(grams)
            if held > 1_000_000:
                count()
                fresh, held = [], 0
        count()
        if len(seen) > MEMORY:
            seen.clear()
        nothing = pa.nulls(batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(nodes, "i8"), pa.array(sizes, "i4"), pa.array(ranges, pa.binary()),
             nothing.cast("i4"), nothing.cast(pa.binary())], schema=schema)
    yield _slab_rows(counters, schema)


def _slab_rows(counters: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    slabs = [s.tobytes() for s in np.split(counters, SLABS)]
    rows = {name: [None] * SLABS for name in schema.names} | {"slab": range(SLABS), "counts": slabs}
    return pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) for f in schema], schema=schema)


def _slot_task(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(1 << COUNTERS_LOG2, "u4")
    for batch in batches:
        counters[batch.column(0).to_numpy()] = 1
    yield _slab_rows(counters, schema)


def _sum_slabs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slab, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[slab] = sums.get(slab, 0) + np.frombuffer(counts, "u4").astype("u8")
    limit = np.iinfo("u4").max
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), "i4"), pa.array([np.minimum(s, limit).astype("u4").tobytes() for s in sums.values()], pa.binary())],
        schema=schema)


def _sum_counters(slabs: DataFrame) -> np.ndarray:
    """The counters of all tasks added up; a fixed 4 MB, so they may pass through the driver."""
    for keys in (["slab", F.floor(F.rand(1) * 16)], ["slab"]):
        slabs = map_batches(slabs.repartition(*keys), _sum_slabs, [], "slab int, counts binary")
    total = np.zeros((SLABS, (1 << COUNTERS_LOG2) // SLABS), "u4")
    for slab, counts in slabs.collect():
        total[slab] = np.frombuffer(counts, "u4")
    return total.ravel()


def _keyed(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
    # a place too large for its bits only makes the position filter weaker
    low = np.uint64((1 << PLACE_BITS) - 1)
    return ((grams & ~low) | np.minimum(places.astype("u8"), low)).view("i8")


def _prefix_task(batches: Iterator[pa.RecordBatch], n: int, percent: int, frequencies, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rarest n-grams of each set, with their places in the common order."""
    common = frequencies.value
    seen: set[int] = set()

    def rows(found: list) -> pa.RecordBatch:
        sizes = [len(places) for _, _, places, _ in found]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([_keyed(g, p) for g, _, p, _ in found])),
            pa.array(np.repeat(np.array([node for _, node, _, _ in found], "i8"), sizes)),
            pa.array(np.repeat(np.array([size for _, _, _, size in found], "i4"), sizes))], schema=schema)

    for batch in batches:
        found, held = [], 0
        for grams in shingle_sets(batch.column(0), n):
            node = _node(grams)
            if not len(grams) or node in seen:
                continue
            seen.add(node)
            often = common[(grams >> np.uint64(64 - COUNTERS_LOG2)).astype("i8")]
            length = len(grams) - -(-percent * len(grams) // 100) + 1
            order = np.argsort(often, kind="stable")[:length]
            places = np.flatnonzero(often[order] > 1)  # a counter of 1 belongs to this set alone
            if len(places):
                found.append((grams[order[places]], node, places, len(grams)))
                held += len(places)
            if held > 200_000:
                yield rows(found)
                found, held = [], 0
        if found:
            yield rows(found)
        if len(seen) > MEMORY:
            seen.clear()


def _wanted_task(batches: Iterator[pa.RecordBatch], slots, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = pa.array(slots.value[batch.column("slot").to_numpy()] > 0)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], schema=schema).filter(wanted)


def _set_task(batches: Iterator[pa.RecordBatch], n: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Full sets, and briefs of them: the distinct upper 16 bits of their hashes."""
    for batch in batches:
        rows, held = [], 0
        for node, grams in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), n)):
            rows.append((node, len(grams), np.unique(grams >> np.uint64(48)).astype("u2").tobytes(), grams.tobytes()))
            held += len(grams)
            if held > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _suffix_task(batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose sets differ too much in how many n-grams fall in each range of hashes."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "u1").reshape(-1, SUFFIX_RANGES).astype("i2")
                for c in ("ranges_x", "ranges_y"))
        size = batch.column("size_x").to_numpy().astype("i8") + batch.column("size_y").to_numpy()
        # similarity t means at most (1 - t) / (1 + t) of both sizes lie in one set only
        near = np.abs(x - y).sum(1) * (100 + percent) <= size * (100 - percent)
        yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y")], schema=schema).filter(pa.array(near))


def _verify_task(batches: Iterator[pa.RecordBatch], percent: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose briefs share enough; hashes that fell together count as shared."""
    for batch in batches:
        near = []
        for set_x, set_y, size_x, size_y in zip(batch.column("set_x"), batch.column("set_y"), batch.column("size_x").to_pylist(),
                                                batch.column("size_y").to_pylist()):
            x, y = np.frombuffer(set_x.as_buffer(), "u2"), np.frombuffer(set_y.as_buffer(), "u2")
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum()) + min(size_x - len(x), size_y - len(y))
            near.append(100 * shared >= percent * (size_x + size_y - shared))
        yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y")], schema=schema).filter(pa.array(near, pa.bool_()))


def _least_common(differences: int, size: int, hub_size: int, linked: bool, percent: int) -> int:
    """How many differences from a hub a node must share with one that it is linked to across the hub's limit.

    If y is linked to a hub and x is linked to y but not to the hub, then x and y differ from
    the hub in common n-grams: in more than half of those of y, and in half as many as x has
    beyond the limit.  Otherwise their differences would add up.
    """
    whole, limit = 100 + percent, 100 - percent
    if linked:
        return (whole * differences + limit * (hub_size - size)) // (2 * whole) + 1
    return max(-((limit * (size + hub_size) - whole * differences) // (2 * whole)), 1)


def _compare_task(batches: Iterator[pa.RecordBatch], percent: int, least: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Compare full sets; of pairs with a similarity of at least ``least``, tell all n-grams in which they differ."""
    for batch in batches:
        near, linked, common, apart = [], [], [], []
        for row, (set_x, set_y) in enumerate(zip(batch.column("set_x"), batch.column("set_y"))):
            x, y = np.frombuffer(set_x.as_buffer(), "u8"), np.frombuffer(set_y.as_buffer(), "u8")
            both = np.sort(np.concatenate([x, y]), kind="stable")
            again = both[1:] == both[:-1]
            shared = int(again.sum())
            if 100 * shared >= least * (len(both) - shared):
                once = np.ones(len(both), bool)
                once[1:] &= ~again
                once[:-1] &= ~again
                near.append(row)
                linked.append(100 * shared >= percent * (len(both) - shared))
                apart.append(both[once].view("i8"))
                common.append(_least_common(len(apart[-1]), len(x), len(y), linked[-1], percent))
        rows = pa.array(near, "i8")
        yield pa.RecordBatch.from_arrays([batch.column("x").take(rows), batch.column("y").take(rows), pa.array(linked, pa.bool_()),
                                          pa.array(common, "i4"), pa.array(apart, schema.field("apart").type)], schema=schema)


def _may_be_near(percent: int) -> Column:
    """Length and position filters for a node and an ``other`` one that share an n-gram at the given places."""
    size, place = ([F.col(name), F.col(f"other_{name}")] for name in ("size", "place"))
    most_shared = F.least(*place) + 1 + F.least(size[0] - place[0], size[1] - place[1]) - 1
    return ((100 * F.least(*size) >= percent * F.greatest(*size))
            & ((100 + percent) * most_shared >= percent * (size[0] + size[1])))


def _near_from_first(pairs: DataFrame, percent: int) -> DataFrame:
    """Position filter for whole pairs: sets share nothing before the first n-gram that their prefixes share."""
    rests = F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")
    ordered = F.col("node") < F.col("other_node")
    return (pairs.select(F.least("node", "other_node").alias("x"), F.greatest("node", "other_node").alias("y"),
                         (F.col("size") + F.col("other_size")).alias("sizes"), F.when(ordered, rests[0]).otherwise(rests[1]).alias("rest_x"),
                         F.when(ordered, rests[1]).otherwise(rests[0]).alias("rest_y"))
            .groupBy("x", "y").agg(F.max("sizes").alias("sizes"), F.least(F.max("rest_x"), F.max("rest_y")).alias("most_shared"))
            .where((100 + percent) * F.col("most_shared") >= percent * F.col("sizes")).select("x", "y"))


class _Verifier:
    """Checks pairs of nodes on their full sets, which are made from one text of each node."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, n: int, percent: int):
        self.texts, self.nodes, self.n, self.percent = texts, nodes, n, percent

    def __call__(self, pairs: DataFrame, least: int | None = None) -> DataFrame:
        """The pairs ``(x, y)`` with a similarity of at least ``least``.

        ``linked`` tells whether they reach the operator's own limit, ``apart`` holds the
        n-grams that only one of them has, and ``common`` is for ``_across_hubs``.
        """
        least = self.percent if least is None else least
        side = lambda s: self.nodes.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("ranges").alias(f"ranges_{s}"))
        near = store(map_batches(pairs.select("x", "y").distinct().join(side("x"), "x").join(side("y"), "y"),
                                 _suffix_task, ["x", "y"], "", percent=least))
        wanted = near.select(F.col("x").alias("node")).union(near.select("y")).distinct()
        wanted = self.nodes.join(wanted, "node").select("doc_id", "node")
        # A table of fixed size tells most texts that no pair needs before they are moved.
        slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << COUNTERS_LOG2)).alias("slot")
        slots = self.texts.sparkSession.sparkContext.broadcast(
            _sum_counters(map_batches(wanted.select(slot), _slot_task, [], "slab int, counts binary")))
        texts = map_batches(self.texts.select("doc_id", "text", slot), _wanted_task, ["doc_id", "text"], "", slots=slots)
        # Only the side of ids is held in memory; the texts are not sorted.
        texts = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("node", "text")
        sets = store(map_batches(texts, _set_task, ["node"], "size int, brief binary, grams binary", n=self.n))

        def with_sets(pairs: DataFrame, column: str) -> DataFrame:
            for s in ("x", "y"):
                pairs = pairs.join(sets.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col(column).alias(f"set_{s}")), s)
            return pairs

        # Briefs are a quarter of the size and rule out most pairs before full sets are moved.
        near = store(map_batches(with_sets(near, "brief"), _verify_task, ["x", "y"], "", percent=least))
        return store(map_batches(with_sets(near, "grams"), _compare_task, ["x", "y"], "linked boolean, common int, apart array<long>",
                                 percent=self.percent, least=least))


def _groups(links: DataFrame) -> DataFrame:
    return connected_components(links, "x", "y").select(F.col("vertex").alias("node"), F.col("component").alias("group"))


def _across_hubs(within_reach: DataFrame, linked: DataFrame) -> DataFrame:
    """Pairs of a node near a hub and one linked to the hub that may be linked to each other.

    Both differ from the hub in ``common`` n-grams at least.  So they share one of the rarest
    few differences that are found on both sides; an edit that no other text has counts for
    nothing, and most nodes drop out here.
    """
    rows = lambda found: found.select(F.col("x").alias("node"), F.col("y").alias("hub"), "common", F.explode("apart").alias("gram"))
    far, near = rows(within_reach), rows(linked.join(within_reach.select("y").distinct(), "y", "left_semi"))
    count = lambda side, name: side.groupBy("hub", "gram").agg(F.count("*").alias(name))
    counts = store(count(far, "far").join(count(near, "near"), ["hub", "gram"]).select("hub", "gram", (F.col("far") + F.col("near")).alias("often")))

    def rarest(side: DataFrame, name: str) -> DataFrame:
        return (side.join(counts, ["hub", "gram"]).groupBy("node", "hub", "common")
                .agg(F.array_sort(F.collect_list(F.struct("often", "gram"))).alias("apart"))
                .withColumn("length", F.size("apart") - F.col("common") + 1).where("length > 0")
                .select(F.col("node").alias(name), "hub", F.explode(F.slice("apart.gram", 1, F.col("length"))).alias("gram")))

    return rarest(far, "x").join(rarest(near, "y"), ["hub", "gram"]).select("x", "y")


def _mixed_lists(members: DataFrame, named: str, first: Column) -> DataFrame:
    """The n-grams whose members differ in ``named``, each with the ``first`` of its members.

    Long lists are aggregated before they are exchanged.  The table is stored, so that its
    join back to the members can be split within an n-gram.
    """
    return store(members.groupBy("gram").agg(F.min(first).alias("first"), F.min(named).alias("lowest"), F.max(named).alias("highest"))
                 .where("lowest <> highest").select("gram", "first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by an n-gram similarity of at least ``percent`` hundredths.

    A text with fewer than ``n`` words has all its words as its only n-gram.  A null text
    or one without words has none and is linked with nothing.  Ids are taken as unique;
    other columns are ignored.

    Returns ``(doc_id, n_shingles, component_id)``: the size of the text's set and the
    smallest id that can be reached over links, its own included.  Links themselves are
    neither returned nor counted, since pairs within a linked group are not all verified.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    profiles = store(map_batches(texts, _profile_task, ["doc_id"],
                                       "node long, size int, ranges binary, slab int, counts binary", n=n))
    frequencies = spark.sparkContext.broadcast(_sum_counters(profiles.where("slab IS NOT NULL").select("slab", "counts")))
    rows = profiles.where("slab IS NULL")
    nodes = (rows.where("size > 0").groupBy("node", "size", "ranges").agg(F.min("doc_id").alias("doc_id")))

    prefixes = map_batches(texts.select("text"), _prefix_task, [], "keyed long, node long, size int",
                           n=n, percent=percent, frequencies=frequencies)
    prefixes = prefixes.select(F.shiftright("keyed", PLACE_BITS).alias("gram"),
                               F.col("keyed").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("place"), "node", "size")
    # Edits make rare n-grams, which push the shared ones back: the member with the shared
    # n-gram in the first place is the least edited, and so the likeliest to be near all others.
    centres = _mixed_lists(prefixes, "node", F.struct("place", "node", "size"))
    lists = store(
        prefixes.join(centres, "gram")
        .select("gram", "node", "size", "place", *[F.col(f"first.{c}").alias(f"other_{c}") for c in ("node", "size", "place")])
        .repartition("gram", "node").distinct())

    verify = _Verifier(texts, nodes, n, percent)
    # The centres of a large group's lists differ; most of its nodes agree on the one chosen here.
    chosen = (lists.where("node <> other_node").where(_may_be_near(percent)).groupBy("node")
              .agg(F.min(F.struct("other_place", "other_node"))["other_node"].alias("hub")))
    links = verify(chosen.select(F.col("node").alias("x"), F.col("hub").alias("y")))
    hubs = links.select(F.col("x").alias("node"), F.col("y").alias("hub"))

    groups = store(_groups(links))
    members = (lists.select("gram", "node", "size", "place").join(groups, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    named = store(
        members.join(_mixed_lists(members, "group", F.struct("place", "node", "group")), "gram")
        .withColumn("outside", F.col("group") != F.col("first.group"))
        .join(hubs, "node", "left").select("gram", "node", "size", "place", "group", "outside", "hub"))
    outside = named.where("outside").drop("outside", "hub")
    others = named.select("gram", "hub", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "place", "group", "outside")])
    pairs = (outside.join(others.where("hub IS NULL"), "gram")
             .where("group <> other_group AND (NOT other_outside OR node < other_node)").where(_may_be_near(percent)))

    # Distances of sets obey the triangle inequality: a node can only be near those linked to
    # a hub if its distance to the hub is at most twice the limit.  Then it is linked to the
    # hub too, or differs from it in the same n-grams as the node that it is near.
    around = others.where("hub IS NOT NULL").select("gram", "hub", "other_group").distinct()
    within_reach = verify(outside.join(around, "gram").where("group <> other_group").select(F.col("node").alias("x"), F.col("hub").alias("y")),
                          max(2 * percent - 100, 0))
    pairs = _near_from_first(pairs, percent).union(_across_hubs(within_reach.where("NOT linked"), links))
    more_links = within_reach.where("linked").union(verify(pairs))
    if not more_links.isEmpty():
        groups = store(_groups(links.union(more_links)))

    smallest = (nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")))
    components = smallest.join(smallest.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").select("node", "component_id")
    return rows.join(components, "node", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents: five words, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
