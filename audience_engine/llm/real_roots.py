"""Exact characteristic polynomials of whole-number matrices, and their real roots.

The polynomial of a symmetric matrix is found modulo many primes and put together by the
Chinese remainder theorem.  All its roots are real, so by Descartes' rule the changes of
sign among the coefficients of ``p(x + a)`` are exactly the number of roots above ``a``:
every root is enclosed with certainty, repeated ones included.
"""

from __future__ import annotations

import numpy as np


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` whose product exceeds ``product``."""
    found, so_far = [], 1
    small = [p for p in range(3, int(limit**0.5) + 1, 2) if all(p % q for q in range(3, int(p**0.5) + 1, 2))]
    divisors = np.array(small, "i8")
    candidate = limit - 1 | 1
    while so_far <= product:
        candidate -= 2
        if (candidate % divisors).all():
            found.append(candidate)
            so_far *= candidate
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(xI - matrix)`` modulo a prime below 2**31, highest power first."""
    h = (matrix % prime).astype("i8")
    size = len(h)
    for k in range(size - 2):  # similar matrix with zeros below the first subdiagonal
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(1)) % prime
    # row m holds the polynomial of the leading m x m block, lowest power first
    leading = np.zeros((size + 1, size + 1), "i8")
    leading[0, 0] = 1
    for m in range(1, size + 1):
        weights = h[:m, m - 1].copy()
        product = 1
        for i in range(m - 2, -1, -1):
            product = product * int(h[i + 1, i]) % prime
            weights[i] = weights[i] * product % prime
        leading[m, 1:] = leading[m - 1, :-1]
        leading[m] = (leading[m] - (weights[:, None] * leading[:m] % prime).sum(0)) % prime
    return leading[size, ::-1]


def combine_residues(residues: list[np.ndarray], primes: list[int]) -> list[int]:
    """Numbers between 0 and the product of the primes that leave these residues."""
    values, modulus = [0] * len(residues[0]), 1
    for row, prime in zip(residues, primes):
        inverse = pow(modulus, -1, prime)
        values = [v + modulus * ((int(r) - v) * inverse % prime) for v, r in zip(values, row)]
        modulus *= prime
    return values


class RealRoots:
    """Encloses the roots of ``sum((-1)**k * e[k] * x**(n - k))``, which are real and not negative.

    Roots are given as whole multiples of ``2**-shift``, rounded down, with a relative error
    below ``2**-bits`` for the smallest root above 0.
    """

    def __init__(self, e: list[int], bits: int = 100):
        while len(e) > 1 and not e[-1]:  # roots at 0
            e = e[:-1]
        self.count = len(e) - 1
        self.shift = 0
        if self.count:
            # the sum of the reciprocals of all roots is e[n - 1] / e[n]
            self.shift = max(0, bits + 1 + e[-2].bit_length() - e[-1].bit_length())
        self.coefficients = [(-1) ** k * c << (self.shift * k) for k, c in enumerate(e)]
        self.end = (e[1] << self.shift) + 1 if self.count else 1

    def above(self, a: int) -> int:
        """How many roots are larger than ``a``."""
        power, scaled = 1, []
        for c in reversed(self.coefficients):
            scaled.append(c * power)
            power *= a
        shifted = np.array(scaled[::-1], object)
        for end in range(len(shifted), 1, -1):  # p(a(x + 1)) has the signs of p(x + a)
            shifted[:end] = np.add.accumulate(shifted[:end])
        signs = [c > 0 for c in shifted if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def _sign(self, a: int) -> int:
        value = 0
        for c in self.coefficients:
            value = value * a + c
        return (value > 0) - (value < 0)

    def largest(self, wanted: int) -> list[int]:
        """The ``wanted`` largest roots, in falling order; fewer if there are no more above 0."""
        roots, known = [], {0: self.count, self.end: 0}
        for place in range(min(wanted, self.count)):
            low = max(a for a, n in known.items() if n > place)
            high = min(a for a, n in known.items() if n <= place)
            while high - low > 1 and known[low] - known[high] > 1:
                # eigenvalues spread over many magnitudes, so halve the exponent first
                middle = 1 << (low.bit_length() + high.bit_length()) // 2 if high > 4 * max(low, 1) else (low + high) // 2
                known[middle] = self.above(middle)
                low, high = (middle, high) if known[middle] > place else (low, middle)
            if high - low > 1:  # a single root lies in between, where the sign changes once
                while high - low > 1:
                    middle = (low + high) // 2
                    low, high = (low, middle) if self._sign(middle) in (0, (-1) ** place) else (middle, high)
            roots.append(low)
        return roots
