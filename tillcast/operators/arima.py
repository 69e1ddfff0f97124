"""Seasonal ARIMA fitting for many daily series at once.

Spark builds one daily series per key and shuffles the series by key; a series
is one row per day, so it is small whatever the raw data volume.  Each task
fits its series some dozens at a time in a small NumPy routine:

* the series (and any regressors) are differenced by ``(1-B)^d (1-B^s)^D``;
* regressors enter as a regression with SARIMA errors, their coefficients
  estimated jointly with the ARMA part;
* the ARMA parameters minimise the conditional sum of squares with
  Levenberg-Marquardt steps (a bounded number of iterations), each parameter
  kept inside (-1, 1) through a tanh map so moving-average factors stay
  invertible;
* forecasts run the full levels recursion with future shocks at zero, and
  intervals come from the psi weights of that recursion.

Box and Jenkins (1970) describe the model and the conditional likelihood.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from tillcast.functions.columns import Z95

BOUND = 0.99


@dataclass(frozen=True)
class Order:
    p: int = 1
    d: int = 1
    q: int = 1
    sp: int = 0
    sd: int = 0
    sq: int = 0
    s: int = 7

    @property
    def n_arma(self) -> int:
        return self.p + self.q + self.sp + self.sq

    @property
    def lost(self) -> int:
        """Rows consumed by differencing."""
        return self.d + self.sd * self.s


@dataclass
class Fit:
    ok: bool
    order: Order
    beta: np.ndarray = field(default_factory=lambda: np.zeros(0))
    arma: np.ndarray = field(default_factory=lambda: np.zeros(0))
    const: float = 0.0
    sigma2: float = float("nan")
    sse: float = float("nan")
    n_eff: int = 0
    aic: float = float("nan")
    residuals: np.ndarray = field(default_factory=lambda: np.zeros(0))
    start: int = 0
    message: str = ""


def _difference(x: np.ndarray, o: Order) -> np.ndarray:
    for _ in range(o.d):
        x = x[1:] - x[:-1]
    for _ in range(o.sd):
        x = x[o.s:] - x[:-o.s]
    return x


def _polys(o: Order, arma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expanded AR polynomial ``[1, -a1, -a2, ...]`` and MA polynomial ``[1, m1, ...]``."""
    i = 0
    phi = arma[i:i + o.p]; i += o.p
    theta = arma[i:i + o.q]; i += o.q
    sphi = arma[i:i + o.sp]; i += o.sp
    stheta = arma[i:i + o.sq]
    ar = np.r_[1.0, -phi]
    sar = np.zeros(o.sp * o.s + 1); sar[0] = 1.0
    for k, v in enumerate(sphi, start=1):
        sar[k * o.s] = -v
    ma = np.r_[1.0, theta]
    sma = np.zeros(o.sq * o.s + 1); sma[0] = 1.0
    for k, v in enumerate(stheta, start=1):
        sma[k * o.s] = v
    return np.convolve(ar, sar), np.convolve(ma, sma)


def _multiply(u: np.ndarray, coefs: np.ndarray, lag: int) -> np.ndarray:
    """Each row of ``u`` times its own polynomial in ``B ** lag``, zeros before the first column."""
    out = u.copy()
    for k in range(1, coefs.shape[1]):
        if k * lag < u.shape[1]:
            out[:, k * lag:] += coefs[:, k, None] * u[:, :-k * lag]
    return out


def _divide(u: np.ndarray, coefs: np.ndarray, lag: int) -> np.ndarray:
    """Each row of ``u`` divided by its own invertible polynomial in ``B ** lag``.

    ``1 / c(B)`` is ``c(-B) / (c(B) c(-B))``, and that denominator has even
    powers only.  So the lag doubles with each step, and a few steps on whole arrays
    replace a loop over all dates.  With many rows the loop is faster, as each of its
    steps then has enough to do.
    """
    width = coefs.shape[1]
    if len(u) >= MANY_ROWS:
        dates, falling = np.array(u.T, order="C"), np.ascontiguousarray(coefs.T)
        share = np.empty((lag, len(u)))
        for t in range(lag, len(dates), lag):
            now = dates[t:t + lag]
            for k in range(1, min(width - 1, t // lag) + 1):
                now -= np.multiply(falling[k], dates[t - k * lag:t - k * lag + len(now)], out=share[:len(now)])
        return dates.T
    signs = (-1.0) ** np.arange(width)
    while lag < u.shape[1] and np.max(np.abs(coefs[:, 1:]), initial=0.0) > 1e-17:
        turned, squared = coefs * signs, np.zeros((len(coefs), 2 * width - 1))
        for k in range(width):
            squared[:, k:k + width] += coefs[:, k, None] * turned
        u, coefs, lag = _multiply(u, turned, lag), squared[:, ::2], 2 * lag
    return u


def _residuals(w: np.ndarray, o: Order, arma: np.ndarray, start: int) -> np.ndarray:
    """One-step errors for t >= start of differenced series ``w``, each row with its own ``arma``.

    Values before the first one count as zero, and so do errors before ``start``.
    """
    phi, theta, sphi, stheta = np.split(arma, np.cumsum([o.p, o.q, o.sp]), axis=1)
    one = np.ones((len(arma), 1))
    u = _multiply(_multiply(w, np.hstack([one, -phi]), 1), np.hstack([one, -sphi]), o.s)[:, start:]
    return _divide(_divide(u, np.hstack([one, theta]), 1), np.hstack([one, stheta]), o.s)


def _invertible(partials: np.ndarray) -> np.ndarray:
    """Moving-average coefficients, along the last axis, whose polynomial is invertible as a whole.

    Any partial autocorrelations within 1 give one, and every invertible
    polynomial has them (Monahan, 1984).
    """
    out = partials[..., :0]
    for k in range(partials.shape[-1]):
        r = partials[..., k:k + 1]
        out = np.concatenate([out + r * out[..., ::-1], r], axis=-1)
    return out


def _unpack(theta: np.ndarray, o: Order, n_beta: int, with_const: bool):
    """Coefficients from rows of free parameters: autoregressive ones as they are, moving averages invertible."""
    arma = theta[:, :o.n_arma].copy()
    seasonal = o.p + o.q + o.sp
    for part in (slice(o.p, o.p + o.q), slice(seasonal, seasonal + o.sq)):
        arma[:, part] = _invertible(BOUND * np.tanh(arma[:, part]))
    beta = theta[:, o.n_arma:o.n_arma + n_beta]
    return arma, beta, theta[:, -1:] if with_const else np.zeros((len(theta), 1))


#: Steps after which a fit that has not settled counts as failed.
GIVE_UP = 1000


#: Rows from which on the moving-average part is taken off date by date.
MANY_ROWS = 64
#: Series that take their steps together; as one settles, another takes its place.
TOGETHER = 160


def fit(y: np.ndarray, o: Order, exog: np.ndarray | None = None, **options) -> Fit:
    """Fit one series; see ``fit_many``."""
    return fit_many([y], o, [exog], **options)[0]


def fit_many(series: list[np.ndarray], o: Order, exogs: list[np.ndarray | None] | None = None,
             max_iter: int | None = None, with_const: bool | None = None, condition: int = 0,
             tol: float = 1e-7) -> list[Fit]:
    """Fit SARIMA(p,d,q)(P,D,Q,s) to each series, with optional regressors, by conditional least squares.

    The sum of squares leaves out the first ``condition`` differenced rows.
    Values before the first row count as zero, so short series can be fitted
    and candidates compared by AIC are scored on a common sample.  A fit settles
    when a step improves the sum of squares by less than ``tol`` relative to it.
    With ``max_iter`` it may also stop after as many steps; without, one that
    does not settle has failed.  Series do not influence each other.
    """
    if with_const is None:
        with_const = o.lost == 0
    fits = [Fit(False, o, message="series too short or not finite")] * len(series)
    ready: dict[int, list] = {}
    for i, y in enumerate(series):
        exog = None if exogs is None else exogs[i]
        n_beta = 0 if exog is None else exog.shape[1]
        w = _difference(np.asarray(y, dtype=float), o)
        if len(w) - condition >= o.n_arma + n_beta + with_const + 2 and np.all(np.isfinite(w)):
            z = np.stack([_difference(np.asarray(x, dtype=float), o) for x in exog.T]) if n_beta else np.zeros((0, len(w)))
            ready.setdefault(n_beta, []).append((i, w, z))
    for n_beta, members in ready.items():
        places, ws, zs = zip(*sorted(members, key=lambda m: len(m[1])))
        for i, f in zip(places, _fit_together(ws, zs, o, n_beta, with_const, max_iter, condition, tol)):
            fits[i] = f
    return fits


def _solve(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Solutions of many small systems; 0 for one that has none."""
    try:
        found = np.linalg.solve(h, g[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(h) == 1:
            return np.zeros_like(g)
        return np.concatenate([_solve(h[i:i + 1], g[i:i + 1]) for i in range(len(h))])
    return np.where(np.isfinite(found).all(1, keepdims=True), found, 0.0)


def _fit_together(ws, zs, o: Order, n_beta: int, with_const: bool, max_iter: int | None, condition: int,
                  tol: float) -> list[Fit]:
    """Fits of differenced series with their regressors, by Levenberg-Marquardt steps for many at once.

    Series of like length should follow each other, as those that meet are as wide as the longest.
    """
    n = np.array([len(w) for w in ws])
    w, z = np.zeros((len(ws), n.max())), np.zeros((len(ws), n_beta, n.max()))
    for i, (own, regs) in enumerate(zip(ws, zs)):
        w[i, :n[i]], z[i, :, :n[i]] = own, regs
    inside = np.arange(n.max()) < n[:, None]
    k = o.n_arma + n_beta + with_const
    theta = np.zeros((len(ws), k))
    for i, (own, regs) in enumerate(zip(ws, zs)):
        if n_beta:
            design = np.column_stack([regs.T, np.ones(len(own))]) if with_const else regs.T
            theta[i, o.n_arma:] = np.linalg.lstsq(design, own, rcond=None)[0]
        elif with_const:
            theta[i, -1] = np.mean(own)

    def resid(rows, at, first):
        arma, beta, const = _unpack(rows, o, n_beta, with_const)
        width = n[at].max()
        target = w[at, :width] - const
        if n_beta:
            target -= np.matmul(beta[:, None], z[at, :, :width])[:, 0]
        return _residuals(target, o, arma, first) * inside[at, first:width]

    e = resid(theta, np.arange(len(ws)), condition)
    sse = np.einsum("it,it->i", e, e)
    lam = np.full(len(ws), 1e-3)
    rounds, unsettled = np.zeros(len(ws), int), np.zeros(len(ws), bool)
    moving, waiting = np.split(np.arange(len(ws) if k else 0), [TOGETHER])
    while len(moving):
        width = n[moving].max() - condition
        steps = 1e-6 * np.maximum(1.0, np.abs(theta[moving]))
        moved = (theta[moving, None] + steps[..., None] * np.eye(k)).reshape(-1, k)
        jac = resid(moved, np.repeat(moving, k), condition).reshape(len(moving), k, -1)
        jac = (jac - e[moving, None, :width]) / steps[..., None]
        g = np.matmul(jac, e[moving, :width, None])[..., 0]
        h = np.matmul(jac, jac.transpose(0, 2, 1))
        damping = (np.einsum("ijj->ij", h) + 1e-12)[..., None] * np.eye(k)
        gain, left = np.zeros(len(moving)), np.arange(len(moving))
        for _ in range(10):
            at = moving[left]
            cand = theta[at] + _solve(h[left] + lam[at, None, None] * damping[left], -g[left])
            ec = resid(cand, at, condition)
            sc = np.einsum("it,it->i", ec, ec)
            better = np.isfinite(sc) & (sc < sse[at])
            won = at[better]
            gain[left[better]] = (sse[won] - sc[better]) / np.maximum(sse[won], 1e-300)
            theta[won], e[won, :ec.shape[1]], sse[won] = cand[better], ec[better], sc[better]
            lam[won] = np.maximum(lam[won] / 10, 1e-12)
            lam[at[~better]] *= 10
            left = left[~better]
            if not len(left):
                break
        rounds[moving] += 1
        going = ~(gain < tol)
        spent = going & (rounds[moving] >= (max_iter or GIVE_UP))
        unsettled[moving[spent]] = max_iter is None
        moving = moving[going & ~spent]
        free = TOGETHER - len(moving)
        moving, waiting = np.append(moving, waiting[:free]), waiting[free:]
    # From the first differenced row on, with zeros before it, so that each has a prediction.
    whole = resid(theta, np.arange(len(ws)), 0)
    arma, beta, const = _unpack(theta, o, n_beta, with_const)
    fits = []
    for i in range(len(ws)):
        if unsettled[i] or not np.isfinite(sse[i]):
            fits.append(Fit(False, o, message="fit did not settle"))
            continue
        n_eff = int(n[i]) - condition
        aic = n_eff * math.log(max(sse[i], 1e-300) / n_eff) + 2 * (k + 1)
        fits.append(Fit(True, o, beta[i], arma[i], float(const[i, 0]), float(sse[i]) / max(n_eff - k, 1), float(sse[i]),
                        n_eff, aic, whole[i, :n[i]], 0))
    return fits


def _level_polys(f: Fit) -> tuple[np.ndarray, np.ndarray]:
    ar, ma = _polys(f.order, f.arma)
    diff = np.array([1.0])
    for _ in range(f.order.d):
        diff = np.convolve(diff, [1.0, -1.0])
    for _ in range(f.order.sd):
        seas = np.zeros(f.order.s + 1); seas[0] = 1.0; seas[-1] = -1.0
        diff = np.convolve(diff, seas)
    return np.convolve(ar, diff), ma


def one_step_predictions(y: np.ndarray, f: Fit) -> np.ndarray:
    """In-sample one-step predictions y_t - e_t for the rows after differencing (else NaN)."""
    y = np.asarray(y, dtype=float)
    pred = np.full(len(y), np.nan)
    e = f.residuals
    first = f.order.lost + f.start
    idx = np.arange(first, first + len(e))
    idx = idx[idx < len(y)]
    pred[idx] = y[idx] - e[:len(idx)]
    return pred


def memory(o: Order) -> tuple[int, int]:
    """How many past values and how many past errors a forecast depends on."""
    return o.p + o.d + (o.sp + o.sd) * o.s, o.q + o.sq * o.s


def forecast(y: np.ndarray, f: Fit, horizon: int, exog: np.ndarray | None = None,
             exog_future: np.ndarray | None = None, z: float = Z95):
    """Point forecasts and interval half-widths for ``horizon`` steps after the series."""
    y = np.asarray(y, dtype=float)
    beta = f.beta
    u = y - (exog @ beta if exog is not None and len(beta) else 0.0)
    point, half = extend(f, u, f.residuals, horizon, z)
    if exog_future is not None and len(beta):
        point = point + exog_future @ beta
    return point, half


def extend(f: Fit, levels: np.ndarray, errors: np.ndarray, horizon: int, z: float = Z95):
    """Forecasts after ``levels``, a series without its regressors' share, and its last one-step errors.

    Older values than ``memory`` names do not matter.
    """
    ar_l, ma = _level_polys(f)
    a = -ar_l[1:]
    m = ma[1:]
    reach = max(len(a), len(m))
    hist, shocks = np.zeros(reach + len(levels) + horizon), np.zeros(reach + len(levels) + horizon)
    hist[reach:-horizon] = levels
    errors = np.asarray(errors)[-len(levels):]
    shocks[len(shocks) - horizon - len(errors):-horizon] = errors
    drift = f.const * float(np.sum(ar_l))
    a_back, m_back = a[::-1], m[::-1]
    psi = np.zeros(len(a) + horizon)
    for t in range(len(hist) - horizon, len(hist)):
        hist[t] = drift + a_back @ hist[t - len(a):t] + m_back @ shocks[t - len(m):t]
    psi[len(a)] = 1.0
    for j in range(1, horizon):
        psi[len(a) + j] = (m[j - 1] if j <= len(m) else 0.0) + a_back @ psi[j:len(a) + j]
    psi = psi[len(a):]
    half = z * math.sqrt(max(f.sigma2, 0.0)) * np.sqrt(np.cumsum(psi ** 2))
    return hist[-horizon:], half


def adf_statistic(x: np.ndarray, max_lag: int | None = None) -> tuple[float, int]:
    """Augmented Dickey-Fuller t statistic with a constant; lag picked by AIC on a common sample.

    Returns (statistic, observations used in the final regression).
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    if max_lag is None:
        max_lag = int(math.floor(12 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, (n - 4) // 2))  # the regression needs more rows than terms
    dx = np.diff(x)

    def design(k, start):
        rows = np.arange(start, len(dx))
        cols = [np.ones(len(rows)), x[rows]]
        for i in range(1, k + 1):
            cols.append(dx[rows - i])
        return np.column_stack(cols), dx[rows]

    best_k, best_aic = 0, float("inf")
    for k in range(max_lag + 1):
        X, yv = design(k, max_lag)
        coef, *_ = np.linalg.lstsq(X, yv, rcond=None)
        r = yv - X @ coef
        nobs = len(yv)
        aic = nobs * math.log(max(float(r @ r), 1e-300) / nobs) + 2 * X.shape[1]
        if aic < best_aic:
            best_k, best_aic = k, aic
    X, yv = design(best_k, best_k)
    coef, *_ = np.linalg.lstsq(X, yv, rcond=None)
    r = yv - X @ coef
    dof = max(len(yv) - X.shape[1], 1)
    s2 = float(r @ r) / dof
    try:
        cov = s2 * np.linalg.inv(X.T @ X)
    except np.linalg.LinAlgError:
        return float("nan"), len(yv)
    se = math.sqrt(max(cov[1, 1], 1e-300))
    return float(coef[1] / se), len(yv)


def adf_critical_5pct(nobs: int) -> float:
    """MacKinnon's 5% critical value for the test with a constant."""
    return -2.8621 - 2.738 / nobs - 8.36 / nobs ** 2


def differencing_order(x: np.ndarray) -> tuple[int, float]:
    """0 if the series passes the test, 1 if its first difference does, else 2."""
    x = np.asarray(x, dtype=float)
    stat0 = float("nan")
    for d in (0, 1):
        stat, nobs = adf_statistic(x)
        if d == 0:
            stat0 = stat
        if np.isfinite(stat) and stat < adf_critical_5pct(nobs):
            return d, stat0
        x = np.diff(x)
    return 2, stat0


def fill_mean(dates, values) -> np.ndarray:
    """Values of all days from the first date to the last, missing ones filled by the mean of observed values."""
    days = np.asarray(dates, dtype="datetime64[D]").astype(np.int64)
    full = np.full(days.max() - days.min() + 1, np.nan)
    full[days - days.min()] = values
    return np.where(np.isnan(full), pd.Series(full).mean(), full)
