"""Linking embedding vectors whose cosine reaches a threshold.

Vectors meet in cells: the signs of a few random directions name a cell, and several
tables of cells make it likely that near vectors share one. Inside a cell, the signs
of a randomly rotated vector are its code. With a stored correction factor, the
code gives an unbiased estimate of the inner product with any other vector, and a bound of
its error. Only pairs whose bound reaches the threshold are computed in full.

Equal vectors are one member of a cell, with their number. Large cells are dealt to tasks
in pairs of slabs. A pair counts in the first table where it shares a cell, so no pair
has to be written down.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .components import components
from .scratch import save

COSINE = 0.9
#: Chance that a pair right at the threshold shares no cell, at most.
MISS = 0.002
CELL = 1000
SLAB = 2048
#: Width of the estimate's bound in standard errors.
WIDTH = 5.0


def directions(size: int, count: int) -> np.ndarray:
    """Unit vectors from random rotations, the same in every task; the first ``size`` are one rotation."""
    rng = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-count // size))])[:count]


def tables_for(rows: int, cosine: float) -> tuple[int, int]:
    """Signs per cell name, and tables, for cells of about ``CELL`` vectors."""
    bits = max(1, math.ceil(math.log2(max(rows / CELL, 2))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-together))


def _cells(batches, bits: int, tables: int):
    for batch in batches:
        vectors, ids = batch["vector"], batch["id"].to_numpy()
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size).astype(np.float64)
            signs = x @ directions(int(size), bits * tables).T > 0
            names = (signs.reshape(len(rows), tables, bits) * (1 << np.arange(bits))).sum(2)
            names = pa.ListArray.from_arrays(np.arange(0, names.size + 1, tables, dtype=np.int32), names.ravel().astype(np.int64))
            yield pa.record_batch([ids[rows], vectors.take(pa.array(rows)), batch["copies"].take(pa.array(rows)), names], ["id", "vector", "copies", "cells"])


def near_pairs(x: np.ndarray, y: np.ndarray, cosine: float, allowed) -> tuple[np.ndarray, np.ndarray]:
    """Rows of x and y with at least that cosine; ``allowed(i, j)`` drops pairs before they are computed."""
    size = x.shape[1]
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y)]
    turned = [(u @ directions(size, size).T).astype(np.float32) for u in unit]
    code = np.where(turned[0] > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.einsum("ij,ij->i", code, turned[0])  # inner product of a vector with its code
    estimate = code @ turned[1].T / factor[:, None]
    error = WIDTH * np.sqrt(np.maximum(1 - factor ** 2, 0) / factor ** 2 / max(size - 1, 1))
    # The error scales with the part of y that is orthogonal to x: small for the pairs sought.
    bound = np.float32(math.sqrt(1 - cosine ** 2)) * error + np.float32(1e-5)
    i, j = np.nonzero(estimate >= (cosine - bound)[:, None])
    keep = allowed(i, j)
    i, j = i[keep], j[keep]
    found = np.zeros(len(i), bool)
    for low in range(0, len(i), 1 << 18):
        part = slice(low, low + (1 << 18))
        found[part] = np.einsum("ij,ij->i", unit[0][i[part]], unit[1][j[part]]) >= cosine
    return i[found], j[found]


def _link(key: tuple, rows: pa.Table, cosine: float) -> pa.Table:
    """Links between two slabs of one cell: each vector's number, and one that it is linked to."""
    table, _, _, low, high = (k.as_py() for k in key)
    rows = rows.combine_chunks()
    ids, copies, slab = (rows[c].to_numpy() for c in ("id", "copies", "slab"))
    x = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
    cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
    a, b = np.flatnonzero(slab == low), np.flatnonzero(slab == high)
    links, least = np.zeros(len(ids), np.int64), ids.copy()

    def allowed(i, j):
        keep = ids[a[i]] < ids[b[j]] if low == high else np.ones(len(i), bool)
        keep[keep] = ~(cells[a[i[keep]]] == cells[b[j[keep]]]).any(1)  # met in an earlier table
        return keep

    i, j = near_pairs(x[a], x[b], cosine, allowed) if len(a) and len(b) else (a[:0], b[:0])
    i, j = a[i], b[j]
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    while len(i):  # smallest vector reachable inside these slabs
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        if (before == least).all():
            break
    at = np.flatnonzero(links)
    return pa.table({"id": ids[at], "links": links[at], "least": least[at]})


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Vectors that are null, zero or have a component that is null or not finite link with nothing, nor
    do vectors of different lengths. Null ids and the rows that repeat an id are passed over.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where("id is not null").dropDuplicates(["id"])
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(finite & F.exists("vector", lambda x: x != 0))
    classes = save(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits, tables = tables_for(classes.count(), cosine)
    kinds = "id long, vector array<double>, copies long, cells array<long>"
    placed = save(classes.select("id", "vector", "copies").mapInArrow(lambda b: _cells(b, bits, tables), kinds), "cells")

    entries = placed.select("id", F.size("vector").alias("size"), F.posexplode("cells").alias("table", "cell"))
    cells = entries.groupBy("size", "table", "cell").count().where("count > 1").select("size", "table", "cell", F.ceil(F.col("count") / SLAB).cast("int").alias("slabs"))
    entries = entries.join(cells, ["size", "table", "cell"]).withColumn("slab", F.pmod(F.xxhash64("id", "table"), F.col("slabs")).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)))
    entries = entries.select("id", "size", "table", "cell", "slab", F.least("slab", "other").alias("low"), F.greatest("slab", "other").alias("high"))
    found = save(entries.join(placed, "id").groupBy("table", "size", "cell", "low", "high").applyInArrow(
        lambda key, t: _link(key, t, cosine), "id long, links long, least long"), "vector-links")

    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")).where("a != b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (classes.select("vector", "copies", "id").join(links, "id", "left").join(groups, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    out = rows.join(result, "vector", "left")
    group = F.coalesce("component", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (F.col("id") == group).alias("kept"))
