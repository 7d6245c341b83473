"""Largest eigenvalues and eigenvectors of an integer scatter matrix, without rounding on the way.

The characteristic polynomial has integer coefficients.  It is computed modulo
many primes, in Spark tasks, and put together by the Chinese remainder theorem.
Its roots are all real, so the sign changes of the shifted polynomial count the
roots beyond a point exactly; halving intervals isolates and refines them.  An
eigenvector solves the nearly singular system at its root.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Roots are whole multiples of 2 ** -ROOT_BITS and known to this many leading bits.
ROOT_BITS, KNOWN_BITS = 192, 100
SOLVE_BITS = 320


def _in_tasks(spark: SparkSession, count: int, work: Callable[[int], list[str]]) -> list[list[str]]:
    """Results of ``work(0)``, ``work(1)``... from Spark tasks; numbers travel as text of any length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [work(i) for i in batch["id"]]})

    slices = min(count, spark.sparkContext.defaultParallelism)
    rows = spark.range(0, count, 1, slices).mapInPandas(run, "id long, found array<string>").collect()
    return [r["found"] for r in sorted(rows, key=lambda r: r["id"])]


def _primes() -> Iterator[int]:
    """Primes below 2 ** 31, from the largest."""
    for n in range((1 << 31) - 1, 2, -2):
        if all(pow(base, n - 1, n) == 1 for base in (2, 3, 5, 7)) and all(n % d for d in range(3, 1 << 16, 2)):
            yield n


def polynomial_modulo(matrix: list[list[int]], prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2 ** 31, from the constant one."""
    h = np.array([[v % prime for v in row] for row in matrix], dtype=np.int64)
    size = len(h)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % prime).sum(1)) % prime
    # minors[k] belongs to the first k rows and columns
    minors = np.zeros((size + 1, size + 1), dtype=np.int64)
    minors[0, 0] = 1
    for k in range(size):
        path, weights = 1, np.zeros(k + 1, dtype=np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * path % prime
            path = path * int(h[i, i - 1]) % prime if i else 0
        lower = (weights[:, None] * minors[:k + 1] % prime).sum(0) % prime
        minors[k + 1] = (np.roll(minors[k], 1) - lower) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), from the constant one, for a matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # no elementary symmetric function of the eigenvalues exceeds this
    bound = (2 + trace // size) ** size
    primes = list(islice(_primes(), (2 * bound).bit_length() // 30 + 1))
    found = _in_tasks(spark, len(primes), lambda i: [str(c) for c in polynomial_modulo(matrix, primes[i])])
    product = math.prod(primes)
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    whole = [sum(int(r[k]) * s for r, s in zip(found, shares)) % product for k in range(size + 1)]
    return [c - product if c > product // 2 else c for c in whole]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots times 2 ** ROOT_BITS, repeated as often as they occur."""
    size = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (size - k)) for k, c in enumerate(polynomial)]

    def above(x: int) -> int:
        """Number of roots greater than x: the sign changes of the polynomial shifted by x."""
        shifted = list(scaled)
        for i in range(size):
            for j in range(size - 1, i - 1, -1):
                shifted[j] += x * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    top = -scaled[size - 1] + 1
    open_intervals, roots = [(0, top, above(0), 0)], []
    while open_intervals and len(roots) < count:
        low, high, over_low, over_high = open_intervals.pop()
        if over_low == over_high:
            continue
        if high - low <= max(1, high >> KNOWN_BITS):
            roots += [high] * (over_low - over_high)
        elif over_low - over_high == 1:
            # left of its only root here the polynomial has the other sign
            right = value(high) > 0 if value(high) else over_high % 2 == 0
            while high - low > max(1, high >> KNOWN_BITS):
                middle = (low + high) // 2
                low, high = (low, middle) if (value(middle) > 0) == right else (middle, high)
            roots.append(high)
        else:
            middle = (low + high) // 2
            over = above(middle)
            open_intervals += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return roots[:count]


def _null_vectors(matrix: list[list[int]], root: int, count: int) -> list[np.ndarray]:
    """``count`` orthogonal vectors that the matrix stretches by ``root`` (scaled), one step of inverse iteration."""
    size = len(matrix)
    rows = np.array(matrix, dtype=object) * (1 << ROOT_BITS)
    rows[np.diag_indices(size)] -= root
    starts = np.random.default_rng(size).integers(1, 1 << 30, (size, count)).astype(object) << ROOT_BITS
    rows = np.concatenate([rows, starts], axis=1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1:, k] << SOLVE_BITS) // rows[k, k]
        rows[k + 1:, k:] -= (factor[:, None] * rows[k, k:]) >> SOLVE_BITS
    solved = np.zeros((size, count), dtype=object)
    for k in range(size - 1, -1, -1):
        solved[k] = ((rows[k, size:] << SOLVE_BITS) - rows[k, k + 1:size] @ solved[k + 1:]) // rows[k, k]
    vectors: list[np.ndarray] = []
    for vector in solved.T:
        for earlier in vectors:
            vector = vector - earlier * (vector @ earlier) // (earlier @ earlier)
        vectors.append(vector)
    return vectors


def largest_components(spark: SparkSession, matrix: list[list[int]], count: int) -> list[tuple[float, float, list[float]]]:
    """Eigenvalue, its share of the trace and unit eigenvector of the ``count`` largest components.

    ``matrix`` is symmetric without negative eigenvalues.  Only positive
    eigenvalues are returned, so there can be fewer.
    """
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return []
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    distinct = sorted(set(roots), reverse=True)
    found = _in_tasks(spark, len(distinct), lambda i: [
        str(x) for v in _null_vectors(matrix, distinct[i], roots.count(distinct[i])) for x in v
    ])
    components = []
    for root, numbers in zip(distinct, found):
        for start in range(0, len(numbers), len(matrix)):
            vector = [int(x) for x in numbers[start:start + len(matrix)]]
            length = math.isqrt(sum(x * x for x in vector))
            components.append((root / (1 << ROOT_BITS), root / (trace << ROOT_BITS), [x / length for x in vector]))
    return components
