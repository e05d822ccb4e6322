"""Per-series ARIMA(1,1,1) forecasts, one Spark group per series.

MLlib has no ARIMA. Each series is already a small aggregate (one value per
month), so the fit runs in ``applyInPandas``: Spark shuffles series to
executors and every series is fitted independently with NumPy.

The model is ARIMA(1,1,1) without constant: the first differences ``w`` follow
``w_t = phi w_{t-1} + e_t + theta e_{t-1}``. The parameters maximise the exact
Gaussian likelihood of ``w`` (Kalman filter with a stationary start, variance
concentrated out) over the stationary and invertible region: a vectorised grid
search followed by Nelder-Mead refinement.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.session import ship_to_executors

_LIMIT = 0.995


def _arma11_steps(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Kalman filter of ARMA(1,1) for many (phi, theta) at once.

    Yields, after every observation, the concentrated log-likelihood of those so far and the
    one-step-ahead predicted state, for each candidate.
    """
    phi = np.asarray(phi, dtype=float)
    theta = np.asarray(theta, dtype=float)
    # Stationary covariance of the state [w_t, theta e_t] with unit innovation variance.
    p11 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    p12 = theta * np.ones_like(phi)
    p22 = theta * theta
    a1 = np.zeros_like(phi)
    a2 = np.zeros_like(phi)
    ssq = np.zeros_like(phi)
    logf = np.zeros_like(phi)
    for m, obs in enumerate(w, 1):
        f = p11
        v = obs - a1
        ssq = ssq + v * v / f
        logf = logf + np.log(f)
        k1 = p11 / f
        k2 = p12 / f
        # Update.
        u1 = a1 + k1 * v
        u2 = a2 + k2 * v
        q11 = p11 - k1 * p11
        q12 = p12 - k1 * p12
        q22 = p22 - k2 * p12
        # Predict with T = [[phi, 1], [0, 0]] and R = [1, theta].
        a1 = phi * u1 + u2
        a2 = np.zeros_like(phi)
        p11 = phi * phi * q11 + 2.0 * phi * q12 + q22 + 1.0
        p12 = theta * np.ones_like(phi)
        p22 = theta * theta
        with np.errstate(divide="ignore", invalid="ignore"):
            yield -0.5 * m * np.log(ssq / m) - 0.5 * logf, a1


def _arma11_filter(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """The last of :func:`_arma11_steps`: likelihood of all of ``w`` and the state predicted after it."""
    *_, last = _arma11_steps(w, phi, theta)
    return last


def _arma11_loglik(w: Sequence[float], phi: float, theta: float) -> float:
    """Scalar form of :func:`_arma11_filter`'s likelihood (plain floats, for the refinement)."""
    p11 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi)
    p12 = theta
    p22 = theta * theta
    a1 = 0.0
    ssq = 0.0
    logf = 0.0
    for obs in w:
        f = p11
        if not f > 0.0:
            return float("-inf")
        v = obs - a1
        ssq += v * v / f
        logf += math.log(f)
        k1 = p11 / f
        k2 = p12 / f
        q11 = p11 - k1 * p11
        q12 = p12 - k1 * p12
        q22 = p22 - k2 * p12
        a1 = phi * (a1 + k1 * v) + k2 * v
        p11 = phi * phi * q11 + 2.0 * phi * q12 + q22 + 1.0
        p12 = theta
        p22 = theta * theta
    m = len(w)
    if ssq <= 0.0:
        return float("-inf")
    return -0.5 * m * math.log(ssq / m) - 0.5 * logf


def _nelder_mead(fun, x0: np.ndarray, step: float = 0.1, iters: int = 300, tol: float = 1e-10):
    n = len(x0)
    pts = [np.array(x0, dtype=float)]
    for i in range(n):
        p = np.array(x0, dtype=float)
        p[i] += step
        pts.append(p)
    vals = [fun(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) < tol:
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = fun(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = fun(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = fun(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0] + 0.5 * (p - pts[0]) for p in pts]
                vals = [fun(p) for p in pts]
    best = int(np.argmin(vals))
    return pts[best], vals[best]


_GRID_PHI, _GRID_THETA = (g.ravel() for g in np.meshgrid(*[np.linspace(-0.97, 0.97, 49)] * 2, indexing="ij"))


def _can_fit(w: np.ndarray) -> bool:
    return len(w) >= 2 and bool(np.all(np.isfinite(w))) and not (np.allclose(w, w[0]) and w[0] == 0.0)


def _refined(w: np.ndarray, loglik: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood ``(phi, theta)`` for differences ``w``, searched from the best candidate of the grid."""
    loglik = np.where(np.isfinite(loglik), loglik, -np.inf)
    if not np.isfinite(loglik).any():
        raise ValueError("likelihood not finite")
    best = int(np.argmax(loglik))
    start = np.arctanh(np.array([_GRID_PHI[best], _GRID_THETA[best]]) / _LIMIT)
    scaled = (w / (np.std(w) or 1.0)).tolist()

    def neg(z: np.ndarray) -> float:
        p, t = (_LIMIT * np.tanh(z)).tolist()
        v = _arma11_loglik(scaled, p, t)
        return -v if math.isfinite(v) else 1e300

    z, _ = _nelder_mead(neg, start, step=0.2)
    phi, theta = (_LIMIT * np.tanh(z)).tolist()
    return float(phi), float(theta)


def fit_arima_111(y: Sequence[float]) -> tuple[float, float]:
    """Maximum-likelihood ``(phi, theta)`` of ARIMA(1,1,1) without constant."""
    w = np.diff(np.asarray(y, dtype=float))
    if not _can_fit(w):
        raise ValueError("series too short or flat to fit")
    loglik, _ = _arma11_filter(w / (np.std(w) or 1.0), _GRID_PHI, _GRID_THETA)
    return _refined(w, loglik)


def _ahead(y: np.ndarray, phi: float, theta: float, steps: int) -> float:
    _, a1 = _arma11_filter(np.diff(y), np.array([phi]), np.array([theta]))
    nxt = float(a1[0])
    total = 0.0
    for h in range(steps):
        total += nxt * (phi ** h)
    value = float(y[-1] + total)
    if not np.isfinite(value):
        raise ValueError("forecast not finite")
    return value


def forecast_arima_111(y: Sequence[float], steps: int = 1) -> float:
    """``steps``-ahead forecast of the last value of ``y`` under the fitted model."""
    y = np.asarray(y, dtype=float)
    return _ahead(y, *fit_arima_111(y), steps)


def backtest_arima_111(y: Sequence[float], min_points: int = 6) -> list[float]:
    """For every value of ``y`` but the first, its forecast from the values before it alone.

    Each equals :func:`forecast_arima_111` of those values, or the last of them where they are fewer
    than ``min_points`` or cannot be fitted. The likelihoods of the grid are carried on from one
    origin to the next, so the search over it costs one pass in all.
    """
    y = np.asarray(y, dtype=float)
    w = np.diff(y)
    out = y[:1].tolist() if len(y) > 1 else []
    for m, (loglik, _) in enumerate(_arma11_steps(w[:-1], _GRID_PHI, _GRID_THETA), 1):
        value = float(y[m])
        if m + 1 >= min_points and _can_fit(w[:m]):
            try:
                value = _ahead(y[:m + 1], *_refined(w[:m], loglik), 1)
            except (ValueError, FloatingPointError, np.linalg.LinAlgError):
                pass
        out.append(value)
    return out


def backtest_series(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, min_points: int = 6) -> DataFrame:
    """How :func:`forecast_series` would have done: one row per period of every series except the first.

    Returns ``(*keys, time_col, points, actual, last_value, forecast)``: the number of earlier periods, the
    period's value, the one before it, and the forecast one step ahead from the earlier periods alone.
    """
    ship_to_executors(df.sparkSession)
    keys = list(keys)
    value = df.schema[value_col].dataType
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in (*(df.schema[k] for k in keys), df.schema[time_col])]
        + [T.StructField("points", T.LongType()), T.StructField("actual", value), T.StructField("last_value", value), T.StructField("forecast", T.DoubleType())]
    )

    def test_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col, ignore_index=True)
        out = pdf[[*keys, time_col]].assign(points=range(len(pdf)), actual=pdf[value_col], last_value=pdf[value_col].shift())[1:]
        return out.assign(forecast=backtest_arima_111(pdf[value_col].astype(float), min_points))

    return df.select(*keys, time_col, value_col).groupBy(*keys).applyInPandas(test_group, out_schema)


def forecast_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    steps: int = 1,
    min_points: int = 6,
    fitted_label: str = "ARIMA(1,1,1)",
    short_label: str = "Naive",
    failed_label: str = "Naive",
) -> DataFrame:
    """Forecast every series of ``df`` (one row per key and period) ``steps`` ahead.

    Series with fewer than ``min_points`` periods, or whose fit fails, carry the
    last value forward. Returns ``(*keys, last_period, points, forecast, method)``;
    ``last_period`` has the type of ``time_col``.
    """
    ship_to_executors(df.sparkSession)
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    time_field = df.schema[time_col]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("last_period", time_field.dataType, True),
            T.StructField("points", T.LongType(), True),
            T.StructField("forecast", T.DoubleType(), True),
            T.StructField("method", T.StringType(), True),
        ]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time_col)
        y = pdf[value_col].astype(float).to_numpy()
        last = float(y[-1])
        if len(y) < min_points:
            value, method = last, short_label
        else:
            try:
                value, method = forecast_arima_111(y, steps), fitted_label
            except (ValueError, FloatingPointError, np.linalg.LinAlgError):
                value, method = last, failed_label
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(last_period=pdf[time_col].iloc[-1], points=len(y), forecast=value, method=method)
        return pd.DataFrame([row], columns=[f.name for f in out_schema.fields])

    series = df.select(*keys, time_col, F.col(value_col).cast("double").alias(value_col))
    if not keys:
        series = series.withColumn("_series", F.lit(0))
        return series.groupBy("_series").applyInPandas(
            lambda pdf: fit_group(pdf.drop(columns=["_series"])), out_schema
        )
    return series.groupBy(*keys).applyInPandas(fit_group, out_schema)
