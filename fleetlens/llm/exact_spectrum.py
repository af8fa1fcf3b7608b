"""Eigenvalues and eigenvectors of a symmetric integer matrix from its exact characteristic polynomial.

The polynomial is taken modulo many primes by reduction to Hessenberg form and put
together by Chinese remaindering. All its roots are real, so Descartes' rule of signs
counts the roots above any number exactly; bisection then finds them to any precision.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

#: Roots are found to about so many bits, counted from the largest possible one.
ROOT_BITS = 128


def primes_for(bound: int) -> list[int]:
    """Primes below 2**31 whose product is more than twice ``bound``."""
    count = (2 * bound).bit_length() // 30 + 1
    top, width = 1 << 31, 60 * count + 2000
    low = top - width
    small = np.ones(46342, bool)
    small[:2] = False
    inside = np.ones(width, bool)
    for p in range(2, len(small)):
        if small[p]:
            small[p * p :: p] = False
            inside[-low % p :: p] = False
    found = (low + np.flatnonzero(inside))[::-1].tolist()
    return found[:count]


def polynomial_bound(matrix: np.ndarray) -> int:
    """No coefficient is larger: for roots >= 0 of a given sum, equal ones give the largest."""
    n = len(matrix)
    return (1 + int(np.trace(matrix)) // n + 1) ** n


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime, the constant first."""
    n = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    chain = np.ones(n, np.int64)
    for k in range(1, n + 1):
        if k > 1:
            chain[: k - 1] = chain[: k - 1] * h[k - 1, k - 2] % prime
        terms = h[:k, k - 1] * chain[:k] % prime
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (terms[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[n]


def combined(residues: dict[int, list[int]]) -> list[int]:
    """The coefficients that leave these residues by each prime, the smallest in size."""
    modulus = math.prod(residues)
    weights = {p: modulus // p * pow(modulus // p, -1, p) for p in residues}
    sums = [sum(w * c for w, c in zip(weights.values(), column, strict=True)) % modulus for column in zip(*residues.values(), strict=True)]
    return [c - modulus if 2 * c > modulus else c for c in sums]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots are larger than ``at`` (0 or more), each as often as it occurs."""
    if at:
        powers = np.array([c * at**i for i, c in enumerate(coefficients)], object)[::-1]
        for stop in range(len(powers), 1, -1):
            powers[:stop] = np.add.accumulate(powers[:stop])
        coefficients = powers.tolist()
    signs = [c > 0 for c in coefficients if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def _is_above(coefficients: list[int], at: int) -> bool:
    value = 0
    for c in reversed(coefficients):
        value = value * at + c
    return value > 0


def largest_roots(coefficients: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling, times two to the returned power and rounded up.

    Equal roots, and those closer than the precision, come out as the same number.
    """
    total = -coefficients[-2]
    shift = max(0, ROOT_BITS - total.bit_length())
    degree = len(coefficients) - 1
    scaled = [c << shift * (degree - i) for i, c in enumerate(coefficients)]
    wanted = min(count, _roots_above(scaled, 0))
    found: list[int] = []
    # Stretches with how many roots are above their ends; the highest is split first.
    stretches = [(0, (total << shift) + 1, _roots_above(scaled, 0), 0)]
    while stretches and len(found) < wanted:
        low, high, above_low, above_high = stretches.pop()
        roots = above_low - above_high
        if roots == 1:
            # With a single root inside, the sign changes there and nowhere else.
            upper = _is_above(scaled, high)
            while high - low > 1:
                middle = (low + high) // 2
                if _is_above(scaled, middle) == upper:
                    high = middle
                else:
                    low = middle
        if roots and high - low == 1:
            found += [high] * roots
        elif roots:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            stretches += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:wanted], shift


def null_vectors(matrix: np.ndarray, root: int, count: int, turns: int = 2) -> np.ndarray:
    """``count`` orthonormal vectors that ``matrix - root`` nearly takes to zero, by inverse iteration.

    The system is solved in whole numbers with ``ROOT_BITS`` bits to spare, so that
    neighbouring roots do not blur the result.
    """
    n = len(matrix)
    start = np.random.default_rng(3).integers(1, 1 << 40, (n, count))
    right = start.astype(object) << ROOT_BITS
    for _ in range(turns):
        rows = np.concatenate([matrix - root * np.eye(n, dtype=int).astype(object), right], axis=1)
        for k in range(n):
            pivot = k + max(range(n - k), key=lambda i: abs(rows[k + i, k]))
            rows[[k, pivot]] = rows[[pivot, k]]
            rows[k, k] = rows[k, k] or 1
            factors = (rows[k + 1 :, k] << ROOT_BITS) // rows[k, k]
            rows[k + 1 :, k:] -= (factors[:, None] * rows[k, k:]) >> ROOT_BITS
        right = rows[:, n:]
        for k in reversed(range(n)):
            right[k] = (right[k] << ROOT_BITS) // rows[k, k]
            right[:k] -= (rows[:k, k, None] * right[k]) >> ROOT_BITS
        # Scaled back to a fixed size, so that numbers do not grow from turn to turn.
        sizes = [max(1, max(abs(x) for x in column)) for column in right.T]
        right = np.array([[(x << 2 * ROOT_BITS) // size for x, size in zip(row, sizes, strict=True)] for row in right], object)
    exact = np.array([[x / (1 << 2 * ROOT_BITS) for x in row] for row in right])
    return np.linalg.qr(exact)[0]


def top_components(
    matrix: np.ndarray, count: int, residues: Callable[[list[int]], dict[int, list[int]]] | None = None
) -> tuple[list[float], np.ndarray]:
    """The ``count`` largest positive eigenvalues and their unit vectors, as columns.

    ``matrix`` holds Python integers and has no negative eigenvalue. ``residues`` gives
    the polynomial modulo each of a list of primes; it may spread them over machines.
    """
    primes = primes_for(polynomial_bound(matrix))
    parts = residues(primes) if residues else {p: polynomial_modulo(matrix, p).tolist() for p in primes}
    roots, shift = largest_roots(combined(parts), count)
    scaled = matrix * (1 << shift)
    vectors = [null_vectors(scaled, root, roots.count(root)) for root in dict.fromkeys(roots)]
    columns = np.concatenate(vectors, axis=1) if vectors else np.zeros((len(matrix), 0))
    return [root / (1 << shift) for root in roots], columns
