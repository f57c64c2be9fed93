"""Cuts a series into levels: the least squared error, with a price for every break."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

LEAST_MONTHS = 6


def levels(values: np.ndarray, least: int = LEAST_MONTHS) -> list[int]:
    """Where new levels begin. Equal costs go to fewer breaks, then to earlier ones."""
    n = len(values)
    if n < 2 * least:
        return []
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()  # keeps squares small
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    slack = 1e-9 * squares[-1]  # what rounding may leave between equal costs
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(least, n + 1):
        for start in (0, *range(least, end - least + 1)):
            error = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = (0.0, []) if start == 0 else (best[start][0] + price, [*best[start][1], start])
            known = best[end]
            equal = known is not None and abs(cost + error - known[0]) <= slack
            if known is None or (equal and (len(cuts), cuts) < (len(known[1]), known[1])) or (not equal and cost + error < known[0]):
                best[end] = cost + error, cuts
    return best[n][1]


def breaks_of(series: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one hospital's months."""
    series = series.sort_values("month")
    values = series["mean"].to_numpy(float)
    cuts = levels(values)
    means = [values[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(values)])]
    return pd.DataFrame(
        {
            "hospital_id": series["hospital_id"].iloc[:1].repeat(len(cuts)).to_numpy(),
            "break_month": series["month"].to_numpy()[cuts],
            "mean_before": means[:-1],
            "mean_after": means[1:],
        }
    )
