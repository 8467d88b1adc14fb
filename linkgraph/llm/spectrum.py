"""Eigenvalues and eigenvectors of an integer matrix by its exact characteristic polynomial.

The polynomial is found modulo many primes, each by reduction to Hessenberg form, and put
together by the Chinese remainder theorem.  All its roots are real, since the matrix is
symmetric, so the sign changes of the shifted polynomial count the roots beyond a point
exactly, repeated ones included.  That isolates the roots; each gets its vectors by inverse
iteration on the null space in high precision.  Primes and roots are rows of small
DataFrames, so the work on them is spread over the cluster.
"""

from __future__ import annotations

import decimal
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from linkgraph.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Binary digits after the point to which roots are found; nearer ones count as one repeated root.
ROOT_BITS = 96
#: Rounds of inverse iteration; each brings about as many digits as the root has.
ITERATIONS = 3


def primes_below_2_31(bits: int) -> list[int]:
    """The largest primes under 2**31, as many as their product needs for `bits` binary digits."""
    count, span = bits // 30 + 1, 1 << 12
    small = np.ones(1 << 16, bool)
    small[:2] = False
    for p in range(2, 1 << 8):
        if small[p]:
            small[p * p::p] = False
    found: list[int] = []
    top = 1 << 31
    while len(found) < count:
        low = top - span
        prime = np.ones(span, bool)
        for p in np.flatnonzero(small).tolist():
            prime[-low % p::p] = False
        found += (low + np.flatnonzero(prime)[::-1]).tolist()
        top = low
    return found[:count]


def polynomial_mod(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime `p`, constant term first."""
    h, n = matrix % p, len(matrix)
    for j in range(n - 2):
        below = np.flatnonzero(h[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        times = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - times[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * times % p).sum(1)) % p
    polynomials = np.zeros((n + 1, n + 1), np.int64)  # row k: of the leading k x k part
    polynomials[0, 0] = 1
    for k in range(n):
        falls, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            falls[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        row = -(falls[:, None] * polynomials[:k + 1] % p).sum(0)
        row[1:] += polynomials[k, :-1]
        polynomials[k + 1] = row % p
    return polynomials[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix) for a symmetric matrix of integers without negative eigenvalues."""
    n, trace = len(matrix), int(np.trace(matrix))
    bits = n * (trace // n + 2).bit_length() + 2  # all coefficients together are at most (1 + trace / n) ** n

    def of_each(batches):
        for batch in batches:
            found = [polynomial_mod((matrix % p).astype(np.int64), p) for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    primes = primes_below_2_31(bits)
    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    modulus, total = 1, [0] * (n + 1)
    for p, coefficients in rows.mapInPandas(of_each, "prime long, coefficients array<long>").collect():
        inverse = pow(modulus, -1, p)
        total = [t + modulus * ((c - t) * inverse % p) for t, c in zip(total, coefficients)]
        modulus *= p
    return [t - modulus if 2 * t > modulus else t for t in total]


def roots_beyond(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only are greater than `a`, repeated ones counted each time."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def isolate_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[tuple[int, int, int]]:
    """Intervals (low, high] that each hold one of the `most` greatest positive roots, with its multiplicity.

    Ends are in units of 2**-bits; a root that is simple is isolated, not yet found.
    The greatest root comes first.
    """
    n = len(polynomial) - 1
    fine = [c << bits * (n - i) for i, c in enumerate(polynomial)]
    top = 1 << max(0, (-fine[n - 1]).bit_length())  # the sum of the roots is not less than any of them
    found: list[tuple[int, int, int]] = []
    waiting = [(0, top, 0, roots_beyond(fine, 0))]
    while waiting:
        low, high, above, upto = waiting.pop()
        if above >= min(most, upto):
            continue
        if upto - above == 1 or high - low == 1:
            found.append((low, high, upto - above))
            continue
        middle = (low + high) // 2
        beyond = roots_beyond(fine, middle)
        waiting += [(low, middle, beyond, upto), (middle, high, above, beyond)]
    return found


def refine_root(polynomial: list[int], low: int, high: int, bits: int = ROOT_BITS) -> int:
    """The simple root in (low, high], in units of 2**-bits, by halving."""
    n = len(polynomial) - 1

    def sign(a: int) -> int:
        value = 0
        for i in range(n, -1, -1):
            value = value * a + (polynomial[i] << bits * (n - i))
        return (value > 0) - (value < 0)

    at_high = sign(high)
    while high - low > 1 and at_high:
        middle = (low + high) // 2
        s = sign(middle)
        if s in (0, at_high):
            high, at_high = middle, s
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, root: Decimal, count: int, digits: int) -> np.ndarray:
    """`count` orthonormal eigenvectors of the eigenvalue `root` as columns, rounded to double precision."""
    n = len(matrix)
    with decimal.localcontext(prec=digits) as context:
        tiny = Decimal(10) ** -digits
        shifted = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(matrix)
        shifted[range(n), range(n)] -= root
        start = np.random.default_rng(0).integers(1, 10**6, (n, count))
        found = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(start)
        for _ in range(ITERATIONS):
            a = np.concatenate([shifted, found], 1)
            for j in range(n):
                pivot = j + int(np.argmax(np.abs(a[j:, j])))
                a[[j, pivot]] = a[[pivot, j]]
                a[j, j] = a[j, j] or tiny
                a[j + 1:, j:] -= (a[j + 1:, j] / a[j, j])[:, None] * a[j, j:]
            for j in range(n - 1, -1, -1):
                found[j] = (a[j, n:] - a[j, j + 1:n] @ found[j + 1:]) / a[j, j] if j < n - 1 else a[j, n:] / a[j, j]
            for k in range(count):
                for i in range(k):
                    found[:, k] -= (found[:, i] @ found[:, k]) * found[:, i]
                found[:, k] /= context.sqrt(found[:, k] @ found[:, k])
    return found.astype(float)


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[float], np.ndarray]:
    """Up to `most` greatest positive eigenvalues, falling, and their unit eigenvectors as columns.

    `matrix` holds Python integers, is symmetric and has no negative eigenvalue.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    digits = len(str(int(np.trace(matrix)))) + 2 * ROOT_BITS // 3

    def solve(batches):
        for batch in batches:
            out = []
            for i, low, high, count in zip(batch["i"], batch["low"], batch["high"], batch["n"]):
                root = refine_root(polynomial, int(low), int(high)) if count == 1 else int(high)
                with decimal.localcontext(prec=digits):
                    value = Decimal(root) / (1 << ROOT_BITS)
                out += [(i, float(value), v.tolist()) for v in null_vectors(matrix, value, int(count), digits).T]
            yield pd.DataFrame(out, columns=["i", "value", "vector"])

    roots = [(i, str(low), str(high), n) for i, (low, high, n) in enumerate(isolate_roots(polynomial, most))]
    if not roots:
        return [], np.zeros((len(matrix), 0))
    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame(roots, "i int, low string, high string, n int").repartition(tasks)
    found = sorted(rows.mapInPandas(solve, "i int, value double, vector array<double>").collect(), key=lambda r: r.i)[:most]
    return [r.value for r in found], np.array([r.vector for r in found]).T
