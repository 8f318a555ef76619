"""Near-duplicate vectors by int8 tile products with rigorous error bounds.

Every vector is scaled to length one and rounded to 8-bit integers. The length
of what rounding lost bounds the error of each product, so most pairs are
decided by whole-number products of tiles; only pairs whose bounds enclose the
threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.graph import connected_components
from storelens.llm.storage import new_folder, written

#: Vectors on each side of a tile; a task holds one tile at a time.
TILE_ROWS = 1024
#: Components whose products are summed in float32 at once: 127 * 127 * 1024 is below 2 ** 24, so sums are exact.
EXACT_COMPONENTS = 1024
PAIRS_AT_ONCE = 1 << 15


class Quantised:
    """Unit vectors as int8 values with a scale, and the length of each one's rounding error."""

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        vectors = vectors / largest  # squares of very large or small components stay finite
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.values = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.exact - self.values * self.scale[:, None], axis=1) + 1e-12


def near_cells(a: Quantised, b: Quantised, cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``cosine``, as a table of booleans."""
    products = np.zeros((len(a.values), len(b.values)))
    for k in range(0, a.values.shape[1], EXACT_COMPONENTS):
        part = slice(k, k + EXACT_COMPONENTS)
        products += a.values[:, part].astype(np.float32) @ b.values[:, part].astype(np.float32).T
    products *= a.scale[:, None] * b.scale
    # x.y - x'.y' = (x - x').y + x'.(y - y'), where y has length 1 and x' at most 1 + |x - x'|
    bound = a.error[:, None] + (1 + a.error[:, None]) * b.error
    near = products - bound >= cosine
    rows, columns = np.nonzero((products + bound >= cosine) & ~near)
    for k in range(0, len(rows), PAIRS_AT_ONCE):
        i, j = rows[k : k + PAIRS_AT_ONCE], columns[k : k + PAIRS_AT_ONCE]
        near[i, j] = np.einsum("ij,ij->i", a.exact[i], b.exact[j]) >= cosine
    return near


def spanning_cells(near: np.ndarray) -> list[tuple[int, int]]:
    """True cells that connect all rows and columns which the true cells connect; fewer than rows plus columns."""
    found: list[tuple[int, int]] = []
    row_free, column_free = near.any(axis=1), np.ones(near.shape[1], bool)
    while row_free.any():
        todo = [int(row_free.argmax())]
        row_free[todo[0]] = False
        while todo:
            row = todo.pop()
            columns = np.flatnonzero(near[row] & column_free)
            column_free[columns] = False
            found += [(row, int(c)) for c in columns]
            for c in columns:
                rows = np.flatnonzero(near[:, c] & row_free)
                row_free[rows] = False
                found += [(int(r), int(c)) for r in rows]
                todo += rows.tolist()
    return found


def _tile_links(cosine: float):
    def linked(tile: pa.Table) -> pa.Table:
        """Rows with a null ``b`` count the vectors that ``a`` is near to; the others are links."""
        block, ids, copies = (tile.column(c).to_numpy() for c in ("own", "vec_id", "copies"))
        flat = tile.column("embedding").combine_chunks()
        vectors = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        low = block == block.min()
        same = low.all()
        sides = [(ids[s], copies[s].astype(float), Quantised(vectors[s])) for s in ((low,) if same else (low, ~low))]
        (a, a_copies, left), (b, b_copies, right) = sides[0], sides[-1]
        near = near_cells(left, right, cosine)
        counts = [(a, near @ b_copies)]
        if same:
            counts[0] = a, near @ b_copies - near.diagonal() * a_copies
            np.fill_diagonal(near, False)
        else:
            counts.append((b, a_copies @ near))
        links = np.array(spanning_cells(near), np.int64).reshape(-1, 2)
        own, n = (np.concatenate(x) for x in zip(*counts, strict=True))
        own, n = own[n > 0], n[n > 0].astype(np.int64)
        return pa.table({
            "a": np.concatenate([own, a[links[:, 0]]]),
            "b": pa.array(np.concatenate([own, b[links[:, 1]]]), mask=np.arange(len(own) + len(links)) < len(own)),
            "n": np.concatenate([n, np.ones(len(links), np.int64)]),
        })

    return linked


def near_vectors(vectors: DataFrame, cosine: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``, and group them by links.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns for every row ``vec_id``, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest ``vec_id`` reachable). A row whose
    label or vector is null, or whose vector is empty, zero or holds null or
    non-finite components, links with nothing, and so do vectors of unequal
    length. Equal vectors are compared once and counted as often as they occur.

    Each label is cut into blocks, and each two blocks meet in one bounded tile,
    so the number of products grows with the square of a label's distinct vectors.
    """
    folder = new_folder(vectors.sparkSession, "vectors")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.withColumn("embedding", F.when(usable & F.col("label").isNotNull(), F.col("embedding")))
    rows = rows.withColumn("key", F.when(F.col("embedding").isNotNull(), F.sha1(F.to_json(F.struct("label", "embedding")))))
    rows = written(rows, f"{folder}/rows")
    known = rows.where("key IS NOT NULL")
    distinct = known.groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    distinct = written(distinct.withColumn("width", F.size("embedding")), f"{folder}/distinct")
    blocks = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, ["label", "width"]).select(
        "label", "width", "vec_id", "copies", "embedding", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    found = dealt.groupBy("label", "width", "low", "high").applyInArrow(_tile_links(cosine), "a long, b long, n long")
    found = written(found, f"{folder}/links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "vec_id")
    named = distinct.select("key", "vec_id", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    named = named.select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table; ``kept`` marks one vector of each."""
    found = near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
