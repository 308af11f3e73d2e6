"""The rod heat-conduction model: a Spark expression and a batched NumPy least-squares fit.

The rod is in water up to ``x_wa`` and in air beyond it.  With ``g = 1e4 q_s / k`` and
``n = sqrt(2 h_w / (k r))``, in water::

    T(x) = T_w + (T_s - T_w) cosh(n x) + g sinh(n x) / n

which is ``T_s + g x`` without a loss to the water.  With ``m = sqrt(2 h_a / (k r))`` and ``z = x - x_wa``
the air side goes on from the temperature ``T`` and the slope ``T'`` reached at ``x_wa``::

    T(x) = T_amb + (T - T_amb) cosh(m z) + T' sinh(m z) / m

continued analytically through ``h_a = 0`` (cos and sin for ``h_a < 0``).

For a fixed ``h_a`` the model is linear in ``T_s`` and ``q_s``, so the fit
minimises a one-dimensional profile of ``h_a`` whose inner problem is a
weighted 2x2 linear solve.  The profile is searched on a grid and refined by
golden-section, vectorised over every row of an Arrow batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rigflow.spec import RIG_MODEL, RodModel

N_SENSORS = 5
# Grid of v = m * z_max, the largest air-side argument: the first half-wave of
# the cosine branch on the negative side, and far into the exponential branch.
_GRID = np.unique(
    np.concatenate([np.linspace(-np.pi * 0.999, 0.0, 24), np.linspace(0.0, 4.0, 24), np.geomspace(4.0, 40.0, 16)])
)
_GOLDEN_STEPS = 40
# The grid doubles its range this often for rows whose best value lies on its edge.
_WIDENINGS = 7


def _fin(square: Column, x: Column) -> tuple[Column, Column]:
    """``cosh(m x)`` and ``sinh(m x) / m`` for ``square`` = m^2 of either sign."""
    pos, neg = F.sqrt(square), F.sqrt(-square)
    return (
        F.when(square > 0, F.cosh(pos * x)).when(square < 0, F.cos(neg * x)).otherwise(F.lit(1.0)),
        F.when(square > 0, F.sinh(pos * x) / pos).when(square < 0, F.sin(neg * x) / neg).otherwise(x),
    )


def model_column(x: Column, t_s: Column, q_s: Column, h_a: Column, k: Column, model: RodModel = RIG_MODEL) -> Column:
    """Model temperature at position ``x`` as a Spark expression."""
    g, x_wa = F.lit(1e4) * q_s / k, F.lit(model.x_wa)

    def water(place: Column) -> tuple[Column, Column]:
        if not model.h_w:
            return t_s + g * place, g
        square = F.lit(2.0 * model.h_w / model.r) / k
        even, odd = _fin(square, place)
        above = t_s - F.lit(model.t_water)
        return F.lit(model.t_water) + above * even + g * odd, above * square * odd + g * even

    reached, slope = water(x_wa)
    even, odd = _fin(F.lit(2.0) * h_a / (k * F.lit(model.r)), x - x_wa)
    air = F.lit(model.t_ambient) + (reached - F.lit(model.t_ambient)) * even + slope * odd
    return F.when(x <= x_wa, water(x)[0]).otherwise(air)


def _basis(x: np.ndarray, k: np.ndarray, lam: np.ndarray, model: RodModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Model as ``a*T_s + b*q_s + c`` at positions ``x`` for ``lam = m^2`` (shapes broadcast)."""
    z = x - model.x_wa
    air = z > 0
    zz = np.where(air, z, 0.0)
    arg2 = lam * (zz * zz)
    t = np.sqrt(np.abs(arg2))
    pos = arg2 >= 0
    neg = ~pos
    cosh_part = np.empty_like(t)
    sinh_t = np.empty_like(t)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        np.cosh(t, out=cosh_part, where=pos)
        np.cos(t, out=cosh_part, where=neg)
        np.sinh(t, out=sinh_t, where=pos)
        np.sin(t, out=sinh_t, where=neg)
        small = t < 1e-4
        ratio = np.divide(sinh_t, t, out=np.ones_like(t), where=~small)
        if small.any():
            ratio = np.where(small, 1.0 + arg2 / 6.0 + arg2 * arg2 / 120.0, ratio)
            cosh_part = np.where(small, 1.0 + arg2 / 2.0 + arg2 * arg2 / 24.0, cosh_part)
    # The water side, up to x or its end: T = T_s even + g odd + T_w (1 - even), with slope T_s square odd + ...
    wet = np.minimum(x, model.x_wa)
    square = 2.0 * model.h_w / (k * model.r)
    root = np.sqrt(square)
    even, odd = (np.cosh(root * wet), np.sinh(root * wet) / root) if model.h_w else (np.ones_like(wet), wet)
    cg = 1e4 / k
    cosh_air, sinh_air = np.where(air, cosh_part, 1.0), np.where(air, zz * ratio, 0.0)
    a = even * cosh_air + square * odd * sinh_air
    b = cg * (odd * cosh_air + even * sinh_air)
    c = model.t_ambient * (1.0 - cosh_air) + model.t_water * ((1.0 - even) * cosh_air - square * odd * sinh_air)
    return a, b, c


def _profile(x, y, w, k, lam, model):
    """Best (T_s, q_s) and weighted sum of squares for each ``lam`` (last axis = sensors)."""
    a, b, c = _basis(x, k, lam, model)
    yy = y - c
    s_aa = np.sum(w * a * a, axis=-1)
    s_ab = np.sum(w * a * b, axis=-1)
    s_bb = np.sum(w * b * b, axis=-1)
    s_ay = np.sum(w * a * yy, axis=-1)
    s_by = np.sum(w * b * yy, axis=-1)
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        det = s_aa * s_bb - s_ab * s_ab
        t_s = (s_bb * s_ay - s_ab * s_by) / det
        q_s = (s_aa * s_by - s_ab * s_ay) / det
        resid = yy - a * t_s[..., None] - b * q_s[..., None]
        sse = np.sum(w * resid * resid, axis=-1)
    sse = np.where(np.isfinite(sse), sse, np.inf)
    return t_s, q_s, sse


def fit_rod_model(
    x: np.ndarray,
    y: np.ndarray,
    w: np.ndarray,
    k: np.ndarray,
    t_value: float | None = None,
    model: RodModel = RIG_MODEL,
) -> dict[str, np.ndarray]:
    """Weighted least-squares fit of ``T_s``, ``q_s``, ``h_a`` for many rows at once.

    ``x``, ``y``, ``w`` have shape (rows, sensors): positions, observed means
    and weights (observation count over variance; 0 or NaN marks an absent
    sensor).  ``k`` has shape (rows,).  Rows with fewer than three distinct
    positions, or whose best ``h_a`` lies at the edge of the searched range
    (no finite minimum), get NaN.  With ``t_value`` the half-widths
    ``t_value * sqrt(diag((J^T W J)^-1))`` are returned as ``*_err``.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    w = np.asarray(w, dtype=float)
    k = np.asarray(k, dtype=float)
    if x.shape[0] == 0:
        names = ["T_s", "q_s", "h_a"] + (["T_s_err", "q_s_err", "h_a_err"] if t_value is not None else [])
        return {n: np.empty(0) for n in names}
    present = np.isfinite(x) & np.isfinite(y) & np.isfinite(w) & (w > 0)
    x0 = np.where(present, x, 0.0)
    y0 = np.where(present, y, 0.0)
    w0 = np.where(present, w, 0.0)
    rows = x.shape[0]

    # Distinct positions among the present sensors.
    distinct = np.zeros(rows, dtype=int)
    for i in range(x.shape[1]):
        seen = np.zeros(rows, dtype=bool)
        for j in range(i):
            seen |= present[:, j] & (x0[:, j] == x0[:, i])
        distinct += (present[:, i] & ~seen).astype(int)
    z_max = np.max(np.where(present, x0 - model.x_wa, 0.0), axis=1)
    ok = (distinct >= 3) & np.isfinite(k) & (k > 0) & (z_max > 0)
    z_scale = np.where(ok, z_max, 1.0)

    def lam_of(v):
        u = v / z_scale[:, None] if np.ndim(v) == 2 else v / z_scale
        return u * np.abs(u)

    # Coarse search of the profile over the grid, widened until the minimum lies inside it.
    lo, hi, interior = np.zeros(rows), np.ones(rows), np.zeros(rows, dtype=bool)
    grid, left = _GRID, np.arange(rows)
    for _ in range(_WIDENINGS):
        u = grid / z_scale[left, None]
        _, _, sse = _profile(x0[left, None, :], y0[left, None, :], w0[left, None, :], k[left, None, None], (u * np.abs(u))[..., None], model)
        best = np.argmin(np.where(np.isfinite(sse), sse, np.inf), axis=1)
        interior[left] = (best > 0) & (best < grid.size - 1) & np.isfinite(sse[np.arange(len(left)), best])
        lo[left], hi[left] = grid[np.maximum(best - 1, 0)], grid[np.minimum(best + 1, grid.size - 1)]
        left = left[ok[left] & ~interior[left]]
        if not len(left):
            break
        below = np.linspace(2 * grid[0], grid[0], int(-grid[0] * 8))
        grid = np.unique(np.concatenate([below, grid, np.geomspace(grid[-1], 2 * grid[-1], 8)]))

    # Golden-section refinement within the neighbouring grid cells.
    ratio = (np.sqrt(5.0) - 1.0) / 2.0
    c1 = hi - ratio * (hi - lo)
    c2 = lo + ratio * (hi - lo)

    def f(v):
        return _profile(x0, y0, w0, k[:, None], lam_of(v)[:, None], model)[2]

    f1, f2 = f(c1), f(c2)
    for _ in range(_GOLDEN_STEPS):
        left = f1 < f2
        hi = np.where(left, c2, hi)
        lo = np.where(left, lo, c1)
        c2n = np.where(left, c1, lo + ratio * (hi - lo))
        c1n = np.where(left, hi - ratio * (hi - lo), c2)
        f_new = f(np.where(left, c1n, c2n))
        f1, f2 = np.where(left, f_new, f2), np.where(left, f1, f_new)
        c1, c2 = c1n, c2n
    v_best = 0.5 * (lo + hi)
    lam = lam_of(v_best)
    t_s, q_s, sse_best = _profile(x0, y0, w0, k[:, None], lam[:, None], model)
    h_a = lam * k * model.r / 2.0
    good = ok & interior & np.isfinite(t_s) & np.isfinite(q_s) & np.isfinite(h_a) & np.isfinite(sse_best)
    out = {
        "T_s": np.where(good, t_s, np.nan),
        "q_s": np.where(good, q_s, np.nan),
        "h_a": np.where(good, h_a, np.nan),
    }
    if t_value is not None:
        errs = _errors(x0, w0, k, t_s, q_s, h_a, model)
        for name, e in zip(["T_s_err", "q_s_err", "h_a_err"], errs):
            out[name] = np.where(good & np.isfinite(e), t_value * e, np.nan)
    return out


def _model_values(x, k, t_s, q_s, h_a, model):
    lam = 2.0 * h_a / (k * model.r)
    a, b, c = _basis(x, k[:, None], lam[:, None], model)
    return a, b, a * t_s[:, None] + b * q_s[:, None] + c


def _errors(x, w, k, t_s, q_s, h_a, model):
    """Square roots of the diagonal of (J^T W J)^-1 at the fitted parameters."""
    with np.errstate(all="ignore"):
        step = 1e-6 * np.maximum(1.0, np.abs(h_a))
        a, b, _ = _model_values(x, k, t_s, q_s, h_a, model)
        _, _, t_plus = _model_values(x, k, t_s, q_s, h_a + step, model)
        _, _, t_minus = _model_values(x, k, t_s, q_s, h_a - step, model)
        d_h = (t_plus - t_minus) / (2.0 * step[:, None])
        jac = np.stack([a, b, d_h], axis=-1)
        jtwj = np.einsum("rs,rsi,rsj->rij", w, jac, jac)
        finite = np.all(np.isfinite(jtwj.reshape(len(w), -1)), axis=1)
        safe = np.where(finite[:, None, None], jtwj, np.eye(3))
        det = np.linalg.det(safe)
        invertible = finite & np.isfinite(det) & (np.abs(det) > 0)
        inv = np.linalg.pinv(np.where(invertible[:, None, None], safe, np.eye(3)))
        diag = np.diagonal(inv, axis1=1, axis2=2)
        err = np.sqrt(np.where(diag >= 0, diag, np.nan))
    err = np.where(invertible[:, None], err, np.nan)
    return err[:, 0], err[:, 1], err[:, 2]
