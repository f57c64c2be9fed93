"""Per-series monthly forecast, fit on one group type's aggregated months.

This module depends on numpy and pandas only, so its functions can be
shipped to executors by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def trend_and_season(idx: np.ndarray, moy: np.ndarray, y: np.ndarray):
    """A linear trend kept only when significant, plus shrunken month-of-year effects.

    The slope is dropped unless it exceeds two standard errors. Month-of-year
    means of the residuals are shrunk toward zero by an empirical-Bayes
    factor (signal variance over signal plus noise variance), so a series
    without real seasonality or trend falls back to its mean.
    """
    n = len(y)
    x = np.column_stack([np.ones(n), idx])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    dof = max(n - 2, 1)
    sigma2 = float(resid @ resid) / dof
    sxx = float(((idx - idx.mean()) ** 2).sum())
    slope_se = np.sqrt(sigma2 / sxx) if sxx > 0 else np.inf
    if not abs(coef[1]) > 2 * slope_se:
        coef = np.array([y.mean(), 0.0])
        resid = y - coef[0]
    effects = np.zeros(12)
    counts = np.bincount(moy, minlength=12)
    sums = np.bincount(moy, weights=resid, minlength=12)
    seen = counts > 0
    if seen.sum() > 1:
        means = np.where(seen, sums / np.maximum(counts, 1), 0.0)
        noise = sigma2 / np.maximum(counts, 1)
        signal = max(float(np.var(means[seen]) - np.mean(noise[seen])), 0.0)
        effects = np.where(seen, means * signal / (signal + noise), 0.0)
    return coef, effects


def fitter(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month").reset_index(drop=True)
        months = pd.to_datetime(pdf["month"])
        first = months.iloc[0]
        idx = ((months.dt.year - first.year) * 12 + months.dt.month - first.month).to_numpy(dtype=float)
        moy = (months.dt.month - 1).to_numpy(dtype=int)
        days = months.dt.days_in_month.to_numpy(dtype=float)
        last = int(idx.max())
        future_idx = np.arange(last + 1, last + 1 + horizon, dtype=float)
        future_moy = ((first.month - 1 + future_idx.astype(int)) % 12).astype(int)
        future_months = [first + pd.DateOffset(months=int(i)) for i in future_idx]
        future_days = np.array([m.days_in_month for m in future_months], dtype=float)
        out = {}
        for col in ("claim_rows", "total_amount"):
            # Model the per-day rate so that month length does not pass for seasonality.
            rate = pdf[col].to_numpy(dtype=float) / days
            coef, effects = trend_and_season(idx, moy, rate)
            out[col] = np.maximum(coef[0] + coef[1] * future_idx + effects[future_moy], 0.0) * future_days
        history = pdf.assign(kind="history")[["grp_type", "month", "kind", "claim_rows", "total_amount"]]
        future = pd.DataFrame({
            "grp_type": pdf["grp_type"].iloc[0],
            "month": [m.date() for m in future_months],
            "kind": "forecast",
            "claim_rows": out["claim_rows"],
            "total_amount": out["total_amount"],
        })
        return pd.concat([history, future], ignore_index=True)

    return fit
