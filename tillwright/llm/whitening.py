"""Whitened principal components of a table of vectors, with exact statistics.

Entries are taken as whole numbers, so sums, the scatter matrix and its characteristic polynomial
are exact. The polynomial is found modulo many primes, each by reducing the matrix to Hessenberg
form, and put together by Chinese remaindering. All its roots are real, so the sign changes of its
shifted coefficients count the roots above any point exactly; halving brings out each root to as
many digits as needed. Inverse iteration in long decimals then gives the component of each root.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal, localcontext
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.session import materialize

#: Entries become floor(SCALE * entry), which is what the statistics are exact about.
SCALE = 1024
#: Bits of a root after the point.
ROOT_BITS = 64
_LIMIT = 2**62
_SUMS = "size int, i int, j int, value decimal(38,0)"


def whole_entries(values: np.ndarray) -> np.ndarray:
    """Entries as whole numbers; those beyond 62 bits count as the nearest number within."""
    return np.clip(np.floor(values * SCALE), -_LIMIT, _LIMIT).astype(np.int64)


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, rows of the batch, their vectors)`` of the usable vectors of each length."""
    column = batch.column(1)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        values = flat.astype(np.float64).reshape(len(rows), size)
        usable = np.isfinite(values).all(axis=1)
        if usable.any():
            yield int(size), rows[usable], whole_entries(values[usable])


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact whole numbers."""
    largest = int(np.abs(x).max(initial=0))
    if largest**2 * len(x) < 2**53:
        wide = x.astype(np.float64)
        return (wide.T @ wide).astype(np.int64)
    wide = x if largest**2 * len(x) < _LIMIT else x.astype(object)
    return wide.T @ wide


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per length of vectors: their products summed, with a 1 put in front of each vector."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, _, x in _vectors(batch):
            products = cross_products(np.hstack([np.ones((len(x), 1), np.int64), x])).astype(object)
            totals[size] = totals[size] + products if size in totals else products
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), values], ["size", "i", "j", "value"])


def _is_prime(n: int) -> bool:
    """Exact for numbers under 3.2 billion."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(base, odd, n) in (1, n - 1) or any(pow(base, odd << k, n) == n - 1 for k in range(1, twos)) for base in (2, 3, 5, 7))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime under 2^31, highest first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        # The same change of basis on the columns keeps the polynomial.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, lowest coefficient first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        total = np.roll(leading[k], 1) - leading[k] * h[k, k] % prime
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % prime
            if not product:
                break
            total = total - leading[i] * (product * int(h[i, k]) % prime) % prime
        leading[k + 1] = total % prime
    return [int(c) for c in leading[size][::-1]]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest first, of a positive semidefinite matrix of whole numbers. The
    primes are worked on side by side; each task holds the matrix."""
    size, trace = len(matrix), int(sum(matrix.diagonal()))
    # No coefficient exceeds (1 + mean root)^size.
    needed = 2 * (trace // size + 2) ** size
    primes, product = [], 1
    for prime in filter(_is_prime, count(2**31 - 1, -2)):
        if product > needed:
            break
        primes.append(prime)
        product *= prime

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"prime": [prime], "coefficients": [polynomial_modulo(matrix, prime)]})

    found = spark.createDataFrame([(p,) for p in primes], "prime long").mapInArrow(rows, "prime long, coefficients array<long>").collect()
    coefficients = [0] * (size + 1)
    for prime, rest in found:
        others = product // prime
        weight = others * pow(others, -1, prime)
        coefficients = [(c + r * weight) % product for c, r in zip(coefficients, rest)]
    return [c - product if 2 * c > product else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots exceed ``point``, with their multiplicity, if all are real: the sign
    changes among the coefficients of the polynomial shifted by ``point``."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], most: int) -> list[int]:
    """Up to ``most`` of the largest roots above zero, falling, in units of 2^-ROOT_BITS and
    rounded up; all roots are real and not negative."""
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(coefficients)]
    high = 1 - min(scaled[1], 0) if len(scaled) > 1 else 1
    # A root in (low, high] has its rank between the counts above both ends.
    found, open_ranges = [], [(0, high, roots_above(scaled, 0), 0)]
    while open_ranges and len(found) < most:
        low, high, above_low, above_high = open_ranges.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:most]


def _solved(matrix: np.ndarray, right: np.ndarray, tiny: Decimal) -> np.ndarray:
    """Solve by elimination with pivots; one that vanishes counts as ``tiny``."""
    a = np.hstack([matrix, right[:, None]])
    size = len(a)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1 :, k:] = a[k + 1 :, k:] - (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
    for k in range(size - 1, -1, -1):
        a[k, size] = (a[k, size] - a[k, k + 1 : size] @ a[k + 1 : size, size]) / a[k, k]
    return a[:, size]


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector of the root's null space per row, at right angles to those before it."""
    found: list[np.ndarray] = []
    with localcontext(Context(prec=100)):
        exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(matrix)
        identity = np.vectorize(Decimal, otypes=[object])(np.eye(len(matrix), dtype=int))
        for root in roots:
            shifted = exact - identity * (Decimal(root) / 2**ROOT_BITS)
            # Any start will do that is not at right angles to the null space.
            v = np.array([Decimal(1) / (3 * k + 7 + len(found) * k * k) for k in range(len(matrix))], object)
            for _ in range(2):
                v = _solved(shifted, v, Decimal(1).scaleb(-40))
                for other in found * 2:
                    v = v - other * (v @ other)
                v = v / (v @ v).sqrt()
            found.append(v * (-1 if v[int(np.argmax(np.abs(v)))] < 0 else 1))
    return np.array(found, dtype=np.float64).reshape(len(found), len(matrix))


def _whitened(size: int, n: int, sums: list[int], directions: np.ndarray):
    """Deviation and whitened values per vector of the fitted length."""
    centre = np.array(sums, object)
    largest_sum = max(map(abs, sums))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, x in _vectors(batch):
                if length != size:
                    continue
                small = n * int(np.abs(x).max()) + largest_sum < _LIMIT
                apart = n * x - centre.astype(np.int64) if small else n * x.astype(object) - centre
                fits = small and size * int(np.abs(apart).max()) ** 2 < _LIMIT
                squares = ((apart if fits else apart.astype(object)) ** 2).sum(axis=1)
                deviation = [int(s) if s < 2**63 else None for s in squares]
                values = (apart / n).astype(np.float64) @ directions.T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(deviation, pa.int64()), pa.array(list(values), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "whitened"],
                )

    return rows


def _identity_error(whitened: DataFrame, size: int) -> Column:
    """The largest absolute entry of the values' covariance minus the identity."""
    value = [F.col("whitened")[k] for k in range(size)]
    entries = [F.abs(F.covar_pop(value[i], value[j]) - F.lit(float(i == j))) for i in range(size) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*entries))).scalar()


def whiten(vectors: DataFrame, most: int = 8, column: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each
    usable vector and each of up to ``most`` principal components, numbered from 1 by falling variance.

    ``whitened`` is the centred vector's part along the component, scaled to variance 1;
    ``explained`` the component's share of the total variance; ``deviation`` the exact sum of
    squares of ``n`` times the vector's distance from the mean, null if it exceeds a long;
    ``identity_error`` how far the whitened values' covariance is from the identity at most.

    Null vectors, empty ones, and those with null, NaN or infinite entries are left out. Where lengths
    differ, only vectors of the most frequent length are taken (the longest of several). Components
    without variance are left out, so equal vectors alone, or none, give no rows.
    """
    spark = vectors.sparkSession
    chosen = vectors.select("vec_id", F.col(column).cast("array<double>").alias("vector"))
    sums = materialize(chosen.mapInArrow(_summed, _SUMS).groupBy("size", "i", "j").agg(F.sum("value").cast("decimal(38,0)").alias("value")), "sums")
    fitted = sums.where("i = 0 and j = 0").orderBy(F.desc("value"), F.desc("size")).limit(1).collect()
    directions, shares, size, n, total = np.empty((0, 0)), [], 0, 1, [0]
    if fitted:
        size, n = fitted[0]["size"], int(fitted[0]["value"])
        products = np.zeros((size + 1, size + 1), object)
        for row in sums.where(F.col("size") == size).collect():
            products[row.i, row.j] = products[row.j, row.i] = int(row.value)
        total = [int(v) for v in products[0, 1:]]
        scatter = n * products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
        roots = largest_roots(characteristic_polynomial(spark, scatter), most)
        # The scatter matrix is n squared times the covariance.
        variances = [root / 2**ROOT_BITS / n**2 for root in roots]
        trace = int(sum(scatter.diagonal()))
        shares = [root / 2**ROOT_BITS / trace for root in roots]
        directions = components(scatter, roots) / np.sqrt(variances)[:, None] if roots else np.empty((0, size))
    schema = T.StructType([vectors.schema["vec_id"], T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    whitened = materialize(chosen.mapInArrow(_whitened(size, n, total, directions), schema), "whitened")
    if not len(shares):
        whitened, error = whitened.limit(0), F.lit(None).cast("double")
    else:
        error = _identity_error(whitened, len(shares))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("_k", "whitened")).select(
        "vec_id",
        (F.col("_k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>"), F.col("_k")).alias("explained"),
        error.alias("identity_error"),
    )
