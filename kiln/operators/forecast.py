"""Monthly forecasts, each series by the method that would have served it best so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12


def level(history: np.ndarray, ahead: int) -> np.ndarray:
    """The mean of all months."""
    return np.full(ahead, history.mean())


def recent_level(history: np.ndarray, ahead: int) -> np.ndarray:
    """The mean of the last twelve months."""
    return np.full(ahead, history[-YEAR:].mean())


def seasonal(history: np.ndarray, ahead: int) -> np.ndarray:
    """The last year's level times each calendar month's usual share of its year."""
    years = len(history) // YEAR
    whole = history[len(history) - years * YEAR :].reshape(years, YEAR)
    shares = (whole / np.maximum(whole.mean(1, keepdims=True), 1e-12)).mean(0)
    return recent_level(history, 1)[0] * shares[np.arange(ahead) % YEAR]


def trend(history: np.ndarray, ahead: int) -> np.ndarray:
    """The straight line through the last two years, never below zero."""
    last = history[-2 * YEAR :]
    slope, start = np.polyfit(np.arange(len(last)), last, 1)
    return np.maximum(start + slope * (len(last) + np.arange(ahead)), 0)


#: Methods that may replace the mean of all months, and the months that each needs.
METHODS = ((recent_level, YEAR), (seasonal, 2 * YEAR), (trend, 2 * YEAR))
#: ... if their past error is below this share of the mean's; chance alone often makes one a little better.
CLEARLY_BETTER = 0.75


def forecast(history: np.ndarray, ahead: int) -> np.ndarray:
    """The next ``ahead`` values of a monthly series, by the method that would have served it best so far.

    Every method forecasts ``ahead`` months from all earlier ends of the series that
    leave three years before them, and is shown only what came before each end.
    Without history all values are 0.
    """
    if not len(history):
        return np.zeros(ahead)
    ends = range(len(history) - ahead, 3 * YEAR - 1, -ahead)

    def past_error(method) -> float:
        return sum(np.abs(method(history[:end], ahead) - history[end : end + ahead]).sum() for end in ends)

    best, least = level, CLEARLY_BETTER * past_error(level)
    for method, needed in METHODS:
        if ends and len(history) >= needed and (error := past_error(method)) < least:
            best, least = method, error
    return best(history, ahead)


def forecast_and_check(monthly: DataFrame, key: str, held_back: int = 6) -> DataFrame:
    """Forecasts of the last month, still unfinished, and of the ``held_back`` months before it: (key, month, actual, forecast).

    ``monthly`` has the key, month (its first day) and value.  The months held back
    are forecast from those before them all, the last one from all before it.
    Months without a row count as 0, from the first month of any key on.  A series
    is one row per month, so each is handled as a whole.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    key_type = monthly.schema[key].dataType.simpleString()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.date_range(first, last, freq="MS")
        values = pd.Series(rows["value"].to_numpy(float), pd.to_datetime(rows["month"])).reindex(months, fill_value=0.0).to_numpy()
        known = values[:-1]
        tested = min(held_back, len(known))
        made = np.concatenate((forecast(known[: len(known) - tested], tested), forecast(known, 1)))
        return pd.DataFrame({
            key: rows[key].iloc[0], "month": months[len(known) - tested :].date,
            "actual": [*known[len(known) - tested :], None], "forecast": made,
        })

    return monthly.select(key, "month", F.col("value").cast("double").alias("value")).groupBy(key).applyInPandas(run, f"{key} {key_type}, month date, actual double, forecast double")
