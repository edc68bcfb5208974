"""Leading eigenvectors of a symmetric operator that is only known by its products (block Jacobi-Davidson).

Every product may be a pass over a large table, so all wanted pairs move in step: one product serves
the corrections of all of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

SEARCH_VECTORS = 48
INNER_STEPS = 3
EXTRA_PAIRS = 8  # corrected beside the wanted ones: a pass costs the same, and fewer are needed


def without(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The columns of ``block`` less their parts along the orthonormal ``basis``; done twice against rounding."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def orthonormal(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """New directions of ``block`` beside ``basis``, as unit vectors; those without any are left out."""
    out = basis
    for column in block.T:
        size = np.linalg.norm(column)
        rest = without(out, column[:, None] / size) if size else np.zeros((len(column), 1))
        left = np.linalg.norm(rest)
        if left > 1e-10:
            out = np.hstack([out, without(out, rest / left)])
            out[:, -1] /= np.linalg.norm(out[:, -1])
    return out[:, basis.shape[1]:]


def minres(product: Product, shifts: np.ndarray, sides: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """Column i: least-residual solution of (A - shifts[i]) t = sides[i] beside ``known``, after ``steps`` products.

    Each column runs its own Lanczos recurrence; it rests once its right side is used up.
    """
    solution = np.zeros_like(sides)
    size = np.linalg.norm(sides, axis=0)
    last, at = np.zeros_like(sides), sides / np.where(size > 0, size, 1)
    beta, left = np.zeros_like(size), size.copy()
    cos, sin, cos_before, sin_before = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    way, way_before = np.zeros_like(sides), np.zeros_like(sides)
    for _ in range(steps):
        after = without(known, product(at) - shifts * at)
        alpha = (at * after).sum(axis=0)
        after = after - alpha * at - beta * last
        beta_next = np.linalg.norm(after, axis=0)
        # the new column of the tridiagonal matrix under the last two rotations, then its own
        high = sin_before * beta
        middle = cos * cos_before * beta + sin * alpha
        low = cos * alpha - sin * cos_before * beta
        length = np.hypot(low, beta_next)
        works = (length > 1e-14 * np.abs(shifts)) & (np.abs(left) > 0)
        safe = np.where(works, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, low / safe, beta_next / safe
        way, way_before = np.where(works, (at - middle * way - high * way_before) / safe, 0), way
        solution += np.where(works, left * cos, 0) * way
        left = np.where(works, -sin * left, 0)
        more = beta_next > 1e-14 * np.abs(shifts)
        last, at, beta = at, np.where(more, after / np.where(more, beta_next, 1), 0), np.where(more, beta_next, 0)
    return solution


def leading_pairs(product: Product, size: int, wanted: int, tolerance: float = 1e-14,
                  most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair is locked once its residual is at most ``tolerance`` times the largest eigenvalue times the
    root of ``size``; the operator's own rounding must lie below that.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), []
    search = orthonormal(locked, np.random.default_rng(0).normal(size=(size, min(size, 2 * wanted))))
    images = product(search)
    for _ in range(most_rounds):
        small = search.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        search, images = search @ turn, images @ turn
        open_ = wanted - len(values)
        error = images - search * ritz
        error = without(locked, error)
        scale = max([*values, *np.abs(ritz)])
        done = np.linalg.norm(error[:, :open_], axis=0) <= tolerance * scale * np.sqrt(size)
        ready = open_ if done.all() else int(np.argmin(done))  # only leading ones: order is kept
        locked = np.hstack([locked, search[:, :ready]])
        values += ritz[:ready].tolist()
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        search, images, ritz, error = search[:, ready:], images[:, ready:], ritz[ready:], error[:, ready:]
        if search.shape[1] + wanted + EXTRA_PAIRS > SEARCH_VECTORS:
            search, images = search[:, :SEARCH_VECTORS // 2], images[:, :SEARCH_VECTORS // 2]
        wide = min(open_ - ready + EXTRA_PAIRS, search.shape[1])
        known = np.hstack([locked, search[:, :wide]])
        found = minres(product, ritz[:wide], -error[:, :wide], known, INNER_STEPS)
        fresh = orthonormal(np.hstack([locked, search]), found)
        if not fresh.shape[1]:
            fresh = orthonormal(np.hstack([locked, search]), np.random.default_rng(len(values)).normal(size=(size, 1)))
        search, images = np.hstack([search, fresh]), np.hstack([images, product(fresh)])
    raise ArithmeticError(f"{wanted - len(values)} eigenvectors did not reach the tolerance")
