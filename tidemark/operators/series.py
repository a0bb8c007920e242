"""Technical indicators of whole price series, computed with NumPy inside Spark tasks.

Spark brings the rows of a series together and into order once; each task then
goes through its series batch by batch and adds any number of indicators in the
same pass.  Every step works on all series of a batch at a time.

Unknown values are NaN here and null in the table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Task functions travel with the task: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = 1e-8


class Prices:
    """Prices of whole series, one after the other; `row` counts from 0 within each series."""

    def __init__(self, price: np.ndarray, row: np.ndarray):
        self.price, self.row = price, row
        self.at = np.arange(len(row))

    def earlier(self, x: np.ndarray, k: int) -> np.ndarray:
        """The value k rows before in the same series."""
        return np.where(self.row >= k, np.roll(x, k), np.nan)

    def mean(self, x: np.ndarray, k: int) -> np.ndarray:
        """Mean of the last k rows."""
        return sum(self.earlier(x, j) for j in reversed(range(k))) / k

    def deviation(self, x: np.ndarray, k: int) -> np.ndarray:
        """Sample standard deviation of the last k rows, by Welford's update, which no outlier upsets."""
        mean, squares = np.zeros(len(x)), np.zeros(len(x))
        for n, j in enumerate(reversed(range(k)), 1):
            off = self.earlier(x, j) - mean
            mean = mean + off / n
            squares = squares + off * (off - off / n)
        return np.sqrt(squares / (k - 1))

    def ema(self, x: np.ndarray, span: int) -> np.ndarray:
        """Exponential average from the first row on; the series are laid side by side and take each step together."""
        alpha, series = 2.0 / (span + 1.0), np.cumsum(self.row == 0) - 1
        grid = np.zeros((self.row.max() + 1, series[-1] + 1))
        grid[self.row, series] = x
        for i in range(1, len(grid)):
            grid[i] = alpha * grid[i] + (1 - alpha) * grid[i - 1]
        return grid[self.row, series]


Indicator = Callable[[Prices], dict[str, np.ndarray]]


def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, unknown where b is 0."""
    return a / np.where(b == 0, np.nan, b)


def averages(windows: tuple[int, ...]) -> Indicator:
    return lambda s: {f"sma_{k}": over(s.mean(s.price, k), s.price) - 1 for k in windows}


def changes(lags: tuple[int, ...]) -> Indicator:
    return lambda s: {f"mom_{k}": over(s.price, s.earlier(s.price, k)) - 1 for k in lags}


def volatility(k: int) -> Indicator:
    def add(s: Prices) -> dict[str, np.ndarray]:
        daily = over(s.price, s.earlier(s.price, 1)) - 1
        return {"daily_return": daily, f"volatility_{k}": s.deviation(daily, k)}

    return add


def trend(s: Prices) -> dict[str, np.ndarray]:
    """direction (flat days inherit, leading flats 0) and signed run length."""
    step = np.nan_to_num(np.sign(s.price - s.earlier(s.price, 1)))
    direction = step[np.maximum.accumulate(np.where((step != 0) | (s.row == 0), s.at, 0))]
    turned = (s.row == 0) | (direction != np.roll(direction, 1))
    run = s.at - np.maximum.accumulate(np.where(turned, s.at, 0)) + 1
    return {"direction": direction.astype(np.int32), "trend_duration": (direction * run).astype(np.int32)}


def strength(k: int) -> Indicator:
    """Simple-mean RSI; the first row's gain and loss are 0."""

    def add(s: Prices) -> dict[str, np.ndarray]:
        delta = np.where(s.row > 0, s.price - s.earlier(s.price, 1), 0.0)
        gain, loss = s.mean(np.maximum(delta, 0.0), k), s.mean(np.maximum(-delta, 0.0), k)
        return {f"rsi_{k}": 100.0 - 100.0 / (1.0 + gain / (loss + EPS))}

    return add


def convergence(spans: tuple[int, int, int]) -> Indicator:
    def add(s: Prices) -> dict[str, np.ndarray]:
        line = s.ema(s.price, spans[0]) - s.ema(s.price, spans[1])
        signal = s.ema(line, spans[2])
        return {"macd": over(line, s.price), "macd_signal": over(signal, s.price), "macd_histogram": over(line - signal, s.price)}

    return add


def bands(k: int, sigmas: float) -> Indicator:
    def add(s: Prices) -> dict[str, np.ndarray]:
        mean, width = s.mean(s.price, k), sigmas * s.deviation(s.price, k)
        return {
            "bb_upper": over(mean + width, s.price) - 1, "bb_middle": over(mean, s.price) - 1, "bb_lower": over(mean - width, s.price) - 1,
            "bb_position": (s.price - (mean - width)) / (2 * width + EPS),
        }

    return add


def whole_series(batches: Iterator[pa.RecordBatch], row: str) -> Iterator[pa.RecordBatch]:
    """Batches cut where a series begins; the last series of each waits for the rows that may follow."""
    waiting: list[pa.RecordBatch] = []
    for b in batches:
        starts = np.flatnonzero(b.column(b.schema.get_field_index(row)).to_numpy() == 0)
        if len(starts):
            waiting.append(b.slice(0, starts[-1]))
            yield pa.concat_batches(waiting)
            waiting = [b.slice(starts[-1])]
        else:
            waiting.append(b)
    if waiting:
        yield pa.concat_batches(waiting)


def along_series(rows: DataFrame, indicators: list[Indicator], row: str = "rn0") -> DataFrame:
    """`rows` with the indicators of `spot_price`, which has no nulls.

    The rows of a series follow each other in order, and `row` counts them from 0.
    """
    sample = {name: v for add in indicators for name, v in add(Prices(np.ones(1), np.zeros(1, np.int64))).items()}
    added = [T.StructField(name, T.IntegerType() if v.dtype == np.int32 else T.DoubleType()) for name, v in sample.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_series(batches, row):
            if b.num_rows:
                column = lambda name: b.column(b.schema.get_field_index(name)).to_numpy()
                series = Prices(column("spot_price"), column(row).astype(np.int64))
                with np.errstate(all="ignore"):
                    found = {name: pa.array(v, from_pandas=True) for add in indicators for name, v in add(series).items()}
                yield pa.RecordBatch.from_arrays([*b.columns, *found.values()], [*b.schema.names, *found])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))
