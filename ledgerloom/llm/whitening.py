"""Whitening of embeddings by spectral divide and conquer.

Spark computes the covariance of the distinct vectors. Its components come from polar decompositions:
the polar factor of the covariance less a shift tells the directions with more variance than the
shift from those with less, each part is split again, and single directions are the components. The
polar factor is found by the QR-based dynamically weighted Halley iteration (QDWH). The components are
as many numbers as the square of the dimension, whatever the number of vectors.

Entries are worked on as whole numbers: 64ths, rounded down, plus a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import stored

COMPONENTS = 16
#: Larger entries count as not finite, as their whole numbers could not be summed exactly.
LARGEST = 2.0**40
#: Variances below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-12
SUM = "row int, entries array<double>"


def whole_numbers(vector: str | Column) -> Column:
    """``floor(64 c) + 1000000`` for each entry; NULL for vectors that are NULL, empty or hold a NULL or non-finite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1000000))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def exact_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = matrix(batch["x"]).sum(0)
                yield pa.RecordBatch.from_pydict({"row": pa.array(range(-1, len(sums)), pa.int32()),
                                                  "total": pa.array([len(batch), *sums.tolist()], pa.int64())})

    found = (fit.mapInArrow(partial, "row int, total bigint").groupBy("row")
             .agg(F.sum(F.col("total").cast("decimal(38,0)"))).sort("row").collect())
    totals = [int(row[1]) for row in found]
    return (totals[0], totals[1:]) if totals else (0, [])


def covariance(fit: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance, divisor ``n``, of what ``centred`` makes of the vectors.

    Every task sends one matrix; the matrices are added row by row in as many tasks.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = centred(matrix(batch["x"]))
                total = total + rows.T @ rows
        yield from as_rows(dict(enumerate(total)) if np.ndim(total) else {})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch["row"].to_pylist(), matrix(batch["entries"]) if len(batch) else []):
                totals[row] = totals.get(row, 0) + entries
        yield from as_rows(totals)

    found = fit.mapInArrow(products, SUM).repartition("row").mapInArrow(added, SUM).collect()
    return np.array([row.entries for row in sorted(found)]) / n


def as_rows(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Numbered matrix rows as one batch; none yield nothing."""
    if rows:
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(rows), pa.int32()),
                                          "entries": pa.array([x.tolist() for x in rows.values()], pa.list_(pa.float64()))})


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues' signs on its eigenvectors."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = 1e-16  # lower bound of the singular values, which the weights push to 1
    while 1 - low > 1e-15:
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        x = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(low * (wa + wb * square) / (1 + wc * square), 1.0)
    return x


def components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    scale = np.linalg.norm(a)

    def split(block: np.ndarray, basis: np.ndarray, wanted: int) -> Iterator[tuple[float, np.ndarray]]:
        size = len(block)
        mean = np.trace(block) / size
        spread = np.linalg.norm(block - mean * np.eye(size)) / np.sqrt(size)
        if size == 1 or spread <= 1e-16 * scale:
            yield from ((mean, basis[:, k]) for k in range(min(size, wanted)))
            return
        # The mean always lies between two eigenvalues; a shift that hits one is moved a little.
        for step in (0, 0.5, -0.5, 0.3, -0.3, 0.7, -0.7):
            signs = polar_factor(block - (mean + step * spread / size) * np.eye(size))
            above = round((np.trace(signs) + size) / 2)
            if np.abs(signs @ signs - np.eye(size)).max() < 1e-8 and 0 < above < size:
                break
        else:  # no eigenvalues can be told apart in double precision
            yield from ((mean, basis[:, k]) for k in range(min(size, wanted)))
            return
        projector = (signs + np.eye(size)) / 2
        turned = projector @ random.standard_normal((size, above))
        for _ in range(2):
            turned, _ = np.linalg.qr(turned, "complete")
            upper, lower = turned[:, :above], turned[:, above:]
            turned = projector @ upper
        for part, count in ((upper, wanted), (lower, wanted - above)):
            if count > 0:
                inner = part.T @ block @ part
                yield from split((inner + inner.T) / 2, basis @ part, count)

    found = sorted(split(a, np.eye(len(a)), most), key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(-1, len(a)).T


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of ``(n x - sum)**2`` per row; None where it exceeds 64 bits."""
    middle = np.array([round(total / n) for total in sums], np.int64)
    rest = np.array([total - n * m for total, m in zip(sums, middle.tolist())], object)
    near = x - middle
    largest = max(int(np.abs(near).max()), *map(abs, rest))
    if largest**2 * len(sums) < 2**63:  # products and their sums fit
        rest = rest.astype(np.int64)
    else:
        near = near.astype(object)
    squares, crossed = (near * near).sum(1).tolist(), (near * rest).sum(1).tolist()
    last = sum(int(r) ** 2 for r in rest)
    found = (n * n * a - 2 * n * b + last for a, b in zip(squares, crossed))
    return [value if value < 2**63 else None for value in found]


def whiten(rows: DataFrame, vector: str = "embedding", most: int = COMPONENTS, name: str = "white") -> DataFrame:
    """Adds ``name``, a struct about each vector and the components of all of them.

    * ``n``: number of distinct vectors, which the components are fitted on;
    * ``deviation``: exact sum of ``(n x - sum of x)**2`` over the dimensions, NULL beyond 64 bits;
    * ``whitened``: the centred vector on each component, over the root of the component's variance;
    * ``explained``: each component's share of the variance;
    * ``identity_error``: largest entry of the whitened vectors' covariance less the identity.

    The struct is NULL for vectors that are NULL, empty, hold a NULL or non-finite entry, or differ in
    length from most distinct ones (of equally many, the longest). Directions without variance are no
    components. All rows and other columns stay as they are.
    """
    names, fields = rows.columns, [f"_{k}" for k in range(len(rows.columns))]
    rows = rows.toDF(*fields).withColumn("x", whole_numbers(fields[names.index(vector)]))
    fit = stored(rows.where(F.col("x").isNotNull()).select("x").distinct(), "distinct_vectors")
    lengths = fit.groupBy(F.size("x").alias("size")).count().sort(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    fit = fit.where(F.size("x") == size)
    n, sums = exact_sums(fit)
    # The whole part of a mean goes first, so that centring loses no digits.
    whole = np.array([total // n for total in sums], np.int64)
    part = np.array([total % n / n for total in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    values, weights, explained, error = np.zeros(0), np.zeros((size, 0)), [], None
    if n:
        spread = covariance(fit, centred, n)
        values, vectors = components(spread, most)
        kept = values > max(NO_VARIANCE * values[0], 0)
        values, weights = values[kept], vectors[:, kept] / np.sqrt(values[kept])
        explained = (values / np.trace(spread)).tolist() if len(values) else []
    if len(values):
        error = float(np.abs(covariance(fit, lambda x: centred(x) @ weights, n) - np.eye(len(values))).max())
    shared = rows.sparkSession.sparkContext.broadcast((whole, part, weights, sums))

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        whole, part, weights, sums = shared.value
        usable = vectors.is_valid().to_numpy(zero_copy_only=False)
        x = matrix(vectors.filter(pa.array(usable))) if usable.any() else np.zeros((0, len(sums)), np.int64)
        white = (x - whole - part) @ weights
        place = np.full(len(vectors), -1)
        place[usable] = np.arange(len(x))
        at = pa.array(place, mask=~usable)
        cuts = pa.array(np.arange(len(x) + 1, dtype=np.int32) * weights.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(cuts, pa.array(white.ravel()))
        deviations = pa.array(squared_deviations(x, n, sums) if len(x) else [], pa.int64())
        return pa.StructArray.from_arrays([deviations.take(at), lists.take(at)], ["deviation", "whitened"])

    usable = F.size("x") == size
    rows = rows.withColumn("found", whitened(F.when(usable, F.col("x"))))
    about = F.struct(F.lit(n).cast("bigint").alias("n"), F.col("found.deviation"), F.col("found.whitened"),
                     F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
    return rows.select(*fields, F.when(usable, about).alias("white")).toDF(*names, name)


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table ``embeddings``, whitened: one row per vector and component, numbered from 1."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    found = found.where(F.col("white").isNotNull()).select("vec_id", "white.*")
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", "place").alias("explained"), "identity_error")
