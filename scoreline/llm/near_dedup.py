"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard similarity.

One permutation scatters the shingles over the integers modulo 2**32.  A second one, shifted
around that circle by one more place each time, gives every coordinate of the signature.
Documents that agree in a band of coordinates become candidates; links are confirmed on whole
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.graph import connected_components
from scoreline.llm.sequences import RangeHash, lower_ascii, mix, text_slices, word_bounds
from scoreline.session import materialize

#: Coordinates in a band, and the chance with which a link may escape all bands.
ROWS, ESCAPE = 5, 1e-6
#: Bits of a node's sketch, each from one coordinate.
SKETCH_BITS = 128
#: Comparisons with a pivot of each bucket before the remaining candidates are searched by their differences.
ROUNDS = 2
_COLUMNS = "doc_id long, n_shingles long, set_hash long, bands array<long>, sketch array<long>"


def _second_permutation(places: np.ndarray) -> np.ndarray:
    """A fixed permutation of the integers modulo 2**32."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(16)
    return places


def bands_for(percent: int) -> int:
    """Bands needed to meet ``ESCAPE`` at the least similarity of a link."""
    return math.ceil(math.log(ESCAPE) / math.log(1 - (min(percent, 99) / 100) ** ROWS))


def signature(shingles: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Coordinates of the circulant MinHash of a set of 64-bit shingle hashes, one for each shift."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    least = np.full(len(shifts), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), 256):
        np.minimum(least, _second_permutation(places[at : at + 256, None] + shifts).min(0), out=least)
    return least


def _bits(coordinates: np.ndarray) -> np.ndarray:
    """One bit of each coordinate, packed into 64-bit integers."""
    return np.packbits((coordinates >> np.uint32(7)).astype(np.uint8) & 1).view(np.int64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each document, as sorted hashes; a shorter text is one shingle."""
    data = lower_ascii(data)
    starts, ends, bounds = word_bounds(data, offsets)
    words = RangeHash(RangeHash.of_bytes(data)(starts, ends))
    shingles = words.windows(size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        else:
            yield words(np.array([a]), np.array([b])) if b > a else shingles[:0]


def _sign(size: int, count: int):
    at = np.arange(count) * ROWS
    shifts = np.arange(max(len(at) * ROWS, SKETCH_BITS), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                counts, hashes, bands, sketches = [], [], [], []
                for shingles in shingle_sets(data, offsets, size):
                    least = signature(shingles, shifts)
                    folded = RangeHash(least.astype(np.uint64)[: len(at) * ROWS] + np.uint64(1))
                    counts.append(len(shingles))
                    hashes.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                    bands.append(mix(folded(at, at + ROWS) + at.astype(np.uint64)).view(np.int64) if len(shingles) else [])
                    sketches.append(_bits(least[:SKETCH_BITS]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_hash", "bands", "sketch"],
                )

    return run


def _read_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sets = pa.array([x.view(np.int64) for x in shingle_sets(data, offsets, size)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "shingles"])

    return run


def _differing() -> Column:
    """Bits in which the sketches of the sides x and y differ."""
    return F.expr(" + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_BITS // 64)))


def _slack(percent: int) -> int:
    """Bits that may differ in a link: five standard deviations more than expected at the least similarity."""
    odds = (100 - percent) / 200
    return math.ceil(SKETCH_BITS * odds + 5 * math.sqrt(SKETCH_BITS * odds * (1 - odds)))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of x and y allow the similarity."""
    smaller, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (100 * smaller >= percent * larger) & (_differing() <= _slack(percent))


def _confirm(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * common >= percent * (F.size("left") + F.size("right") - common))
        .select("a", "b")
    )


def _with_component(members: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return members.withColumn("component", F.col("x.doc_id"))
    parts = connected_components(links).withColumnRenamed("node", "_node")
    placed = members.join(parts, F.col("x.doc_id") == F.col("_node"), "left")
    return materialize(placed.select("band", "x", F.coalesce("component", "x.doc_id").alias("component")))


def _differences(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes that share a bucket with another component, and how each differs from the core of its group.

    A group holds the buckets with the same main component; its core are the shingles that more than half
    of its nodes have.  Returns group, doc_id, n (shingles) and differences (shingles only in the node or only in the core).
    """
    mixed = placed.groupBy("band").agg(F.min("component").alias("group"), F.max("component").alias("last")).where("group < last")
    nodes = placed.join(mixed.drop("last"), "band").select("group", "x.doc_id").distinct()
    nodes = materialize(nodes.join(sets, "doc_id"))
    sizes = nodes.groupBy("group").agg(F.count("*").alias("size"))
    held = nodes.select("group", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    core = held.join(sizes, "group").where("2 * held > size").groupBy("group").agg(F.collect_list("shingle").alias("core"))
    core_of = F.coalesce("core", F.array().cast("array<bigint>"))
    apart = F.concat(F.array_except("shingles", core_of), F.array_except(core_of, "shingles"))
    return materialize(nodes.join(core, "group", "left").select("group", "doc_id", F.size("shingles").cast("long").alias("n"), apart.alias("differences")))


def _remaining_links(placed: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that still share a bucket, without comparing all their nodes.

    With d differences from its group's core, a node of n shingles is linked to another exactly if d + d' - 2 * common
    is at most (100 - percent) / (100 + percent) * (n + n').  The centre of a group has the least d for its n.
    Nodes that are linked though they have no difference in common are therefore both linked to the centre.
    All other links have a difference in common.  They are found by joining on differences, rare ones first: the first common
    one stands so early in both lists that enough others can follow.
    """
    def weigh(x: str) -> Column:
        return (100 + percent) * F.col(f"{x}d") - (100 - percent) * F.col(f"{x}n")

    nodes = _differences(placed, sets)
    known = nodes.select("group", "doc_id", "n", F.size("differences").cast("long").alias("d"))
    centres = known.groupBy("group").agg(F.min(F.struct(weigh("").alias("_"), "doc_id")).alias("centre")).select("group", F.col("centre.doc_id").alias("a"))
    spokes = known.join(centres, "group").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = materialize(links.unionByName(_confirm(sets, spokes, percent)))

    parts = connected_components(links).withColumnRenamed("node", "doc_id")
    known = known.join(parts, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = known.join(centres.withColumnRenamed("a", "doc_id"), ["group", "doc_id"]).select("group", F.col("component").alias("main"))
    known = materialize(known.join(main, "group"))

    listed = nodes.select("group", "doc_id", F.explode("differences").alias("difference"))
    shared = listed.groupBy("group", "difference").agg(F.count("*").alias("held"))
    rare_first = Window.partitionBy("group", "doc_id").orderBy("held", "difference")
    listed = listed.join(shared, ["group", "difference"]).withColumn("place", F.row_number().over(rare_first)).where("held > 1")
    # A node's least number of common differences follows from its own size and that of the largest set it can be linked to.
    left = F.col("d") - F.col("place") + 1
    listed = listed.join(known, ["group", "doc_id"]).withColumn("left", left)
    listed = materialize(listed.where(percent * (F.col("d") - F.col("left")) <= (100 - percent) * F.col("n")))
    x = listed.select("group", "difference", "main", *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "n", "d", "left", "component")))
    y = listed.where("component <> main").select("group", "difference", *(F.col(c).alias(f"y_{c}") for c in ("doc_id", "n", "d", "left", "component")))
    crossing = F.expr("x_component <> y_component and (x_component = main or x_doc_id < y_doc_id)")
    enough = 2 * (100 + percent) * F.least("x_left", "y_left") >= weigh("x_") + weigh("y_")
    found = x.join(y, ["group", "difference"]).where(crossing & enough)
    pairs = materialize(found.select(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b")).distinct())
    return links.unionByName(_confirm(sets, pairs, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A document's set
    holds its distinct runs of ``size`` words; a shorter text is one run.  Two documents are linked
    if the sets' intersection is at least ``percent`` (80 or more) of their union.  Returns for each
    row doc_id, n_shingles, component_id (the least doc_id it is linked to over any number of links,
    itself included) and kept (whether that is its own doc_id).

    Documents with equal sets are one node, however many there are.  Each bucket of a band names a
    pivot from its main component, and each node outside it is compared with the most similar of its
    pivots; after a few such rounds, large groups are one component.  Nodes that still share a bucket with
    another component are then found by what they have in common against the core of their group, so no link is lost.

    A text without words is linked with nothing and kept.  A row without doc_id gets a null
    component_id and is kept.  Rows that repeat a doc_id must repeat its text, and are all returned.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(_sign(size, bands_for(percent)), _COLUMNS))
    nodes = (
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_hash", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("least"))
        .select("set_hash", "n_shingles", "least.*")
    )
    nodes = materialize(nodes)
    members = nodes.select(F.explode("bands").alias("band"), F.struct("doc_id", "n_shingles", "sketch").alias("x"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(members.join(shared, "band"))
    sets = materialize(
        docs.select("doc_id", "text").join(members.select("x.doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_read_sets(size), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    )

    links = None
    for turn in range(ROUNDS):
        placed = _with_component(members, links)
        pivots = placed.groupBy("band").agg(F.min(F.struct("component", F.xxhash64("x.doc_id", F.lit(turn)).alias("_"), "x")).alias("pivot"))
        met = placed.join(materialize(pivots).select("band", F.col("pivot.component").alias("main"), F.col("pivot.x").alias("y")), "band")
        nearest = met.where("component <> main").where(_may_link(percent)).groupBy("x.doc_id").agg(F.min(F.struct(_differing().alias("_"), "y.doc_id")).alias("y"))
        pairs = materialize(nearest.select(F.col("y.doc_id").alias("a"), F.col("doc_id").alias("b")))
        found = _confirm(sets, pairs, percent)
        links = materialize(found if links is None else links.unionByName(found))

    parts = connected_components(_remaining_links(_with_component(members, links), links, sets, percent))

    groups = (
        nodes.select("set_hash", "n_shingles", F.col("doc_id").alias("node")).join(parts, "node", "left")
        .select("set_hash", "n_shingles", F.coalesce("component", "node").alias("component"))
    )
    empty = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (
        signed.select("doc_id", "n_shingles", "set_hash").join(groups, ["set_hash", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that :func:`near_duplicates` does not keep: one of each group.

    Rows that repeat a doc_id are reduced to one; rows without doc_id stay.
    """
    others = near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id is null"))
