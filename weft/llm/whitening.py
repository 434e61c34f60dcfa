"""Whitening of embeddings along the leading directions of their covariance.

The eigenvectors are found by subspace iteration: passes over the rows multiply
a thin block of vectors by the centred XᵀX, and a Chebyshev polynomial of that
product damps the part of the spectrum that is not wanted. After each
polynomial a QR step and a small eigenvalue problem sharpen the block, until
the residual of every wanted direction certifies it. No pass builds or moves a
square matrix, so the work suits wide vectors too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table

COMPONENTS = 8
GUARDS = 16  # vectors carried besides the wanted ones; they take up the next directions
DEGREE = 8  # passes over the rows for each polynomial
TOLERANCE = 1e-12  # largest residual of a certified direction, relative to the largest eigenvalue
# Entries become whole numbers: 1024 steps a unit, moved above zero.
STEPS, ORIGIN = 1024, 100_000
LARGEST = 2.0**40  # entries beyond this many steps count as this


OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): vectors as whole numbers, without those that hold null, NaN or infinite entries or nothing."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    steps = F.transform(values, lambda v: F.floor(
        F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), v * STEPS))) + ORIGIN)
    return embeddings.where(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), steps.alias("x"))


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum over all rows of the matrix that ``part`` makes of a batch of vectors ``x``.

    The matrix has ``width`` columns of the SQL type ``kind``. Each task adds
    up its batches, and the tasks' matrices are added row by row.
    """
    names = [f"c{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1))
        if isinstance(total, np.ndarray):
            columns = [pa.array(c) for c in np.ascontiguousarray(total.T)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *columns],
                                             names=["line", *names])

    lines = rows.select("x").mapInArrow(run, "line int, " + ", ".join(f"{c} {kind}" for c in names))
    table = lines.groupBy("line").agg(*[F.sum(c).alias(c) for c in names]).toArrow().sort_by("line")
    return np.column_stack([table[c].to_numpy() for c in names])


@dataclass(frozen=True)
class Centre:
    """The mean of n vectors of whole numbers, kept exactly: ``base + sums / n``."""

    n: int
    base: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(rows: DataFrame, n: int) -> Centre:
        sums = summed(rows, lambda x: x.sum(0)[:, None], 1, "long")[:, 0]
        return Centre(n, sums // n, sums % n)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.base - self.sums / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the entries of (n * x - sum of all x) ** 2, exactly; None where it does not fit 64 bits."""
        off = x - self.base
        fixed = sum(s * s for s in self.sums.tolist())
        whole = (self.n * (self.n * a - 2 * b) + fixed
                 for a, b in zip((off * off).sum(1).tolist(), (off @ self.sums).tolist()))
        return [w if w < 1 << 63 else None for w in whole]


def leading_directions(rows: DataFrame, centre: Centre, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit eigenvectors (columns) of the covariance of ``x`` with the ``count`` largest eigenvalues, these, and the trace."""
    size = len(centre.base)

    def product(block: np.ndarray) -> tuple[np.ndarray, float]:
        """Covariance times the block, and the covariance's trace."""
        def part(x: np.ndarray) -> np.ndarray:
            x = centre.centred(x)
            return np.column_stack([x.T @ (x @ block), (x * x).sum(0)])

        out = summed(rows, part, block.shape[1] + 1, "double") / centre.n
        return out[:, :-1], out[:, -1].sum()

    rng = np.random.default_rng(11)
    found, found_values = np.zeros((size, 0)), np.zeros(0)

    def apart(block: np.ndarray) -> np.ndarray:
        """The block without its share in the directions already found."""
        return block - found @ (found.T @ block)

    block = rng.standard_normal((size, min(size, count + GUARDS)))
    chain = [rng.standard_normal(size)]  # of Lanczos vectors, for the lower end of the spectrum
    chain[0] /= np.linalg.norm(chain[0])
    images: list[np.ndarray] = []
    lowest, before = None, np.inf
    while True:
        for _ in range(2):  # once more for full precision
            block = np.linalg.qr(apart(block))[0]
        image, trace = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, apart(image @ turn)
        residuals = np.linalg.norm(image - block * values, axis=0)
        whole_space = block.shape[1] + found.shape[1] == size
        scale = max([*found_values, values[0], 0.0])
        done = 0
        while done < len(values) and (whole_space or residuals[done] <= TOLERANCE * scale):
            done += 1
        if found.shape[1] + done >= min(count, size):
            vectors, values = np.column_stack([found, block[:, :done]]), np.append(found_values, values[:done])
            order = np.argsort(-values, kind="stable")[:count]
            return vectors[:, order], np.maximum(values[order], 0.0), trace
        worst = residuals[done]
        # Certified directions stand aside, so that they do not drown the others in the polynomial.
        found, found_values = np.column_stack([found, block[:, :done]]), np.append(found_values, values[:done])
        block, image, high = block[:, done:], apart(image[:, done:]), values[-1]
        low = lowest if lowest is not None and lowest < high else 0.0
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-6 * scale)
        last, block = block, (image - middle * block) / half
        for _ in range(DEGREE - 1):
            carried = block if lowest is not None else np.column_stack([block, chain[-1]])
            image = product(carried)[0]
            if lowest is None:
                images.append(image[:, -1])
                rest = images[-1]
                for _ in range(2):
                    rest = rest - np.column_stack(chain) @ (np.column_stack(chain).T @ rest)
                chain.append(rest / max(np.linalg.norm(rest), 1e-300))
                image = image[:, :-1]
            last, block = block, apart(2 * (image - middle * block) / half - last)
        if lowest is None:
            basis, mapped = np.column_stack(chain[:-1]), np.column_stack(images)
            ends, mix = np.linalg.eigh(basis.T @ mapped)
            lowest = max(0.0, ends[0] - np.linalg.norm((mapped - ends[0] * basis) @ mix[:, 0]))
        if worst > before / 10:  # the guards are too few for so flat a spectrum
            more = min(block.shape[1], size - block.shape[1] - found.shape[1])
            block = np.column_stack([block / np.linalg.norm(block, axis=0), rng.standard_normal((size, more))])
        before = worst


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector of ``embeddings`` (vec_id, embedding) along the leading directions, scaled to variance 1.

    One row for each vector and component, numbered by falling variance:
    ``whitened``, and the component's share ``explained`` of all variance. ``n``
    counts the vectors, ``deviation`` is the vector's squared distance from the
    mean times n squared (null where it does not fit 64 bits), and
    ``identity_error`` how far the covariance of the result is from the identity.

    Vectors with null, NaN or infinite entries are left out, and so are empty
    ones and those of another length than most (of two equally common lengths
    the longer stays). Repeated rows count each. Without any variance left, a
    component's ``whitened`` is null. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    path = run_dir(spark, "whitening")
    usable_vectors(embeddings).write.parquet(path)
    rows = spark.read.schema("vec_id long, x array<long>").parquet(path)
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], OUTPUT)
    rows = rows.where(F.size("x") == common["size"])
    n = common["count"]
    centre = Centre.of(rows, n)
    vectors, values, trace = leading_directions(rows, centre, components)
    varied = values > 1e-12 * trace
    scaled = vectors[:, varied] / np.sqrt(values[varied])
    kept, count = int(varied.sum()), len(values)
    error = None
    if kept:
        def moments(x: np.ndarray) -> np.ndarray:
            white = centre.centred(x) @ scaled
            return np.column_stack([white.T @ white, white.sum(0)])

        held = summed(rows, moments, kept + 1, "double") / n
        error = float(np.abs(held[:, :-1] - np.outer(held[:, -1], held[:, -1]) - np.eye(kept)).max())
    explained = values / trace if trace > 0 else np.zeros(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            white = np.full((len(x), count), np.nan)
            white[:, :kept] = centre.centred(x) @ scaled
            at, size = pa.array(np.repeat(np.arange(len(x)), count)), len(x) * count
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(at), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, n)), pa.array(centre.deviations(x), pa.int64()).take(at),
                 pa.array(white.ravel(), from_pandas=True), pa.array(np.tile(explained, len(x))),
                 pa.array([error] * size, pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, OUTPUT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight leading directions."""
    return whiten(read_table(spark, root, "embeddings"))
