"""Near-duplicate embeddings: products of int8 tiles, confirmed in double precision where they might matter.

A unit vector x is stored as a multiple of whole numbers from -127 to 127, x = x' + e.  Then x.y differs from
x'.y' by at most |x'| |e_y| + |e_x| |y|, so a pair whose rounded product is further below the limit is no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions.graph import connected_components
from scoreline.session import materialize

#: Vectors in a tile, and in the blocks in which a task multiplies two tiles.
TILE, BLOCK = 4096, 1024
#: More than double precision can add to a product of unit vectors.
_SLACK = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The int8 codes of unit vectors, their scales, and the lengths of what they show and of what they miss."""
    scales = np.abs(units).max(1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    shown = codes * scales[:, None]
    length = lambda x: np.sqrt((x * x).sum(1))
    return codes, scales, length(shown), length(units - shown)


def block_links(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of x and y have a cosine of ``least`` or more: two arrays of row numbers."""
    (codes, scales, shown, lost), (others, steps, _, missed) = quantise(x), quantise(y)
    # Products of int8 are whole numbers that single precision holds exactly up to 1,040 dimensions.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    rounded = (codes.astype(kind) @ others.astype(kind).T) * scales[:, None] * steps
    possible = rounded + shown[:, None] * missed + lost[:, None] + _SLACK >= least
    rows, columns = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
    a, b = np.nonzero((x[rows] @ y[columns].T >= least) & possible[np.ix_(rows, columns)])
    return rows[a], columns[b]


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between the two tiles of a group (or within its only one): for each node their number and a node that they lead to."""
        order = pc.sort_indices(table, sort_keys=[("tile", "ascending"), ("node", "ascending")])
        table = table.take(order).combine_chunks()
        node, copies, tile = (table[x].to_numpy() for x in ("node", "copies", "tile"))
        units = _unit(pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64).reshape(len(node), -1))
        first = int(np.searchsorted(tile, tile[0], side="right"))
        alone = table["low"][0] == table["high"][0]  # one tile, compared with itself
        found, ends = np.zeros(len(node), np.int64), [(node[:0], node[:0])]
        for i in range(0, first, BLOCK):
            for j in range(i if alone else first, len(node), BLOCK):
                a, b = block_links(units[i : min(i + BLOCK, first)], units[j : j + BLOCK], least)
                a, b = a + i, b + j
                a, b = (a[a < b], b[a < b])
                np.add.at(found, a, copies[b])
                np.add.at(found, b, copies[a])
                ends.append(_spanning(a, b))
        a, b = (np.concatenate(x) for x in zip(*ends))
        out = pa.table({"node": node, "other": node, "links": found})
        return pa.concat_tables([out, pa.table({"node": node[a], "other": node[b], "links": np.zeros(len(a), np.int64)})])

    return run


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same rows: each row with the least one that it reaches."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(names))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    return names, names[root]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Group vectors of the same label that point in nearly the same direction.

    ``vectors`` has vec_id, label and embedding (an array of numbers).  Two rows are linked if their labels are
    equal and not null, their embeddings equally long, and the cosine in double precision is at least ``least``.
    Returns vec_id, n_links (other rows linked directly), component_id (the least vec_id reachable by links,
    itself included) and kept (whether that is its own).

    An embedding that is null, empty or zero, or that holds a null or a number that is not finite, is linked
    with nothing.  Rows that repeat a vec_id count one by one.  A row without vec_id gets a null
    component_id, is linked with nothing, and is kept.

    Equal embeddings are one node.  The nodes of a label are dealt into tiles, and each two tiles meet in a
    task of their own, so no task holds more than two tiles however large a label is.  The number of these
    tasks grows with the square of a label's different vectors.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    key = [F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two"), F.size("embedding").alias("size")]
    keyed = keyed.select("vec_id", "label", *key, "usable", "embedding")
    group = ["label", "size", "one", "two"]
    nodes = materialize(keyed.where("usable").groupBy(*group).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    tiles = nodes.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = nodes.join(tiles, ["label", "size"]).withColumn("tile", F.pmod("one", "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = dealt.select("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "embedding")
    met = materialize(pairs.groupBy("label", "size", "low", "high").applyInArrow(_compare(least), "node long, other long, links long"))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(met.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))

    known = nodes.select(*group, "node", "copies").join(links, "node").join(parts, "node", "left")
    known = known.select(*group, (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable"))
    rows = keyed.drop("embedding").join(known, [*group, "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
