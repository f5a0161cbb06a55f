"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Entries become integers, so the scatter matrix is exact, however the rows are dealt out.
Spark sums it, and computes its characteristic polynomial modulo many primes in parallel
(Hessenberg reduction); Chinese remaindering gives the polynomial itself.  Its roots are
real, so by Descartes' rule the sign changes of the shifted polynomial tell exactly how
many lie above a point: bisection finds each eigenvalue to any precision, equal ones
included.  Inverse iteration in long decimals then gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import isqrt, log2, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtrip.llm.tables import map_rows, read

COMPONENTS = 8
STEPS = 1024
#: Entries of this size or more would not fit a 64-bit integer once multiplied.
TOO_LARGE = 2.0**52
#: Bits to which eigenvalues are found, as a share of the largest one.
PRECISION = 90
DIGITS = 60
_LIMB = 22


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite and below ``TOO_LARGE``."""
    good = F.forall(vector, lambda v: F.coalesce(F.abs(v.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _integers(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS).astype(np.int64).reshape(-1, dimensions)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in Python's integers, by products of parts small enough for exact floats."""
    parts, shift = [], 0
    while len(x) and np.abs(x).max() >= 1 << _LIMB:
        parts.append(((x & ((1 << _LIMB) - 1)).astype(np.float64), shift))
        x, shift = x >> _LIMB, shift + _LIMB
    parts.append((x.astype(np.float64), shift))
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for a, up in parts:
        for b, more in parts:
            blocks = (a[i : i + 512].T @ b[i : i + 512] for i in range(0, len(x), 512))
            total += sum((block.astype(np.int64) for block in blocks), np.zeros(total.shape, np.int64)).astype(object) * (1 << (up + more))
    return total


def sums_and_products(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of ``vector`` rows, sum of each dimension and sum of each product, exactly."""
    rows, columns = np.triu_indices(dimensions + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
        for batch in batches:
            x = _integers(batch.column("vector"), dimensions)
            total += exact_products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        values = pa.array([Decimal(v) for v in total[rows, columns]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), values], ["i", "j", "value"])

    found = np.zeros((dimensions + 1, dimensions + 1), dtype=object)
    summed = map_rows(vectors, add, "i int, j int, value decimal(38, 0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    for i, j, value in summed.collect():  # a row for each pair of dimensions
        found[i, j] = found[j, i] = int(value)
    return found[-1, -1], found[-1, :-1], found[:-1, :-1]


def primes(n: int) -> list[int]:
    """The ``n`` largest primes below 2^31."""
    found, candidate = [], (1 << 31) - 1
    while len(found) < n:
        # These bases tell primes from other numbers of this size.
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(a, odd, candidate) == 1 or any(pow(a, odd << i, candidate) == candidate - 1 for i in range(twos)) for a in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def polynomials_modulo(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo each prime, lowest power first."""
    size, each = len(matrix), np.arange(len(moduli))
    p = moduli.astype(np.int64)
    h = np.array([(matrix % int(q)).astype(np.int64) for q in p])
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, m, m - 1], p)])
        u = h[:, m + 1 :, m - 1] * inverse[:, None] % p[:, None]
        h[:, m + 1 :] = (h[:, m + 1 :] - u[:, :, None] * h[:, None, m] % p[:, None, None]) % p[:, None, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * u[:, None] % p[:, None, None]).sum(axis=2)) % p[:, None]
    found = np.zeros((size + 1, len(p), size + 1), dtype=np.int64)  # of the leading parts of the matrix
    found[0, :, 0] = 1
    for m in range(1, size + 1):
        found[m, :, 1:] = found[m - 1, :, :-1]
        found[m] -= h[:, m - 1, m - 1, None] * found[m - 1] % p[:, None]
        below = np.ones(len(p), dtype=np.int64)
        for i in range(1, m):
            below = below * h[:, m - i, m - i - 1] % p
            found[m] -= (h[:, m - i - 1, m - 1] * below % p)[:, None] * found[m - i - 1] % p[:, None]
        found[m] %= p[:, None]
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of a positive semi-definite integer matrix, lowest power first.

    The primes are shared out among tasks; together they pass twice the largest coefficient.
    """
    size = len(matrix)
    bits = size * log2(1 + int(np.trace(matrix)) // size + 1) + 2
    moduli = np.array(primes(int(bits / 30.9) + 1))

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("id").to_numpy()
            if len(places):
                rows = polynomials_modulo(matrix, moduli[places])
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(rows.tolist(), pa.list_(pa.int64()))], ["id", "found"])

    tasks = max(1, min(spark.sparkContext.defaultParallelism, len(moduli) // 8))
    rows = map_rows(spark.range(0, len(moduli), 1, tasks), remainders, "id long, found array<long>").collect()
    whole = prod(int(q) for q in moduli)
    total = [0] * (size + 1)
    for place, found in rows:
        q = int(moduli[place])
        others = whole // q
        scale = others * pow(others, -1, q)
        total = [t + scale * int(r) for t, r in zip(total, found)]
    return [(t % whole) - (whole if 2 * (t % whole) > whole else 0) for t in total]


def _roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots above ``point``, with their multiplicity, where all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[Decimal]:
    """The largest positive roots below ``bound``, each to ``PRECISION`` bits of the bound."""
    degree, found = len(polynomial) - 1, []
    scale = max(0, PRECISION - bound.bit_length())
    scaled = [c << scale * (degree - i) for i, c in enumerate(polynomial)]
    tried = {0: _roots_above(scaled, 0)}
    for k in range(1, min(count, tried[0]) + 1):
        low = max(point for point, above in tried.items() if above >= k)
        high = min([point for point, above in tried.items() if above < k], default=bound << scale)
        while high - low > max(1, low >> PRECISION):
            middle = (low + high) // 2
            tried[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if tried[middle] >= k else (low, middle)
        found.append((Decimal(low) + Decimal(high)) / 2 / (1 << scale))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    rows = np.hstack([matrix, right[:, None]])
    for k in range(len(rows)):
        pivot = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or Decimal(10) ** -DIGITS  # the point is a root to the last digit
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    found = np.zeros(len(rows), dtype=object)
    for k in reversed(range(len(rows))):
        found[k] = (rows[k, -1] - (rows[k, k + 1 : -1] * found[k + 1 :]).sum()) / rows[k, k]
    return found


def principal_components(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors (rows) of a symmetric integer matrix for its largest roots."""
    size, found = len(matrix), []
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
    for k, root in enumerate(roots):
        vector = np.array([Decimal(int(v)) for v in np.random.default_rng(k).integers(1, 1000, size)], dtype=object)
        for _ in range(3):
            vector = _solve(exact - np.diag([root] * size), vector)
            for other in found:  # equal roots share a space
                vector = vector - other * (vector * other).sum()
            vector = vector / (vector * vector).sum().sqrt()
        found.append(vector)
    return np.array(found, dtype=object).reshape(len(found), size)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each ``vec_id`` and component of largest variance.

    ``vectors`` has ``vec_id`` and ``embedding``.  An entry c counts as floor(1024 c).  A row
    is left out if its vector is null or empty, holds an entry that is null, not finite or of
    2^52 or more, or has another length than most vectors (the greater length, if tied).
    Repeated rows count each time.  A component without variance can't be scaled to one,
    so equal vectors, a single one or an empty table give no rows.

    Returns ``vec_id``, ``component`` (from 1), ``n`` vectors, ``deviation`` (the sum of the
    squares of n x - S over all dimensions, exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``, how far the covariance of ``whitened`` is
    from the identity.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(usable("vector"))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = lengths["length"]
    good = good.where(F.size("vector") == size)
    n, sums, products = sums_and_products(good.select("vector"), size)
    scatter = n * products - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    with localcontext() as context:
        context.prec = DIGITS
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components, trace + 1)
        axes = principal_components(scatter, roots)
        scaled = np.array([axis / root.sqrt() for axis, root in zip(axes, roots)], dtype=object)
        projection = scaled.astype(np.float64)
        explained = [float(root / trace) for root in roots]
        used = np.array([[Decimal(v) for v in row] for row in projection.tolist()], dtype=object)
        covariance = used @ np.array([[Decimal(int(v)) for v in row] for row in scatter], dtype=object) @ used.T
        error = float(np.abs(covariance - np.eye(len(used), dtype=int).astype(object)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(projection)
        for batch in batches:
            x = _integers(batch.column("vector"), size)
            far = n * (int(np.abs(x).max(initial=0)) + 1) + max(map(abs, sums.tolist()))
            moved = x * n - sums.astype(np.int64) if far < 1 << 62 else x.astype(object) * n - sums
            moved = moved if far <= isqrt((1 << 62) // size) else moved.astype(object)
            squares = (moved * moved).sum(axis=1).tolist()
            deviation = pa.array([Decimal(int(v)) if v < 10**38 else None for v in squares], pa.decimal128(38, 0))
            repeated = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeated), n, np.int64)), deviation.take(pa.array(repeated)),
                    pa.array((moved.astype(np.float64) @ projection.T).ravel()), pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(repeated), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return map_rows(good, project, schema)


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every usable row of ``embeddings``.

    ``deviation`` is null where it passes 64 bits.
    """
    return whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))
