"""Example module of a trading desk's user-defined functions, registered through a manifest."""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from feedmill.plans.sequential import SequentialFunction

KEPT_SHARE, NEW_SHARE = 0.9, 0.1


def minute_of_day(packed_time: np.ndarray) -> np.ndarray:
    return packed_time // 10_000_000 * 60 + packed_time // 100_000 % 100


def median_by_volume(prices: np.ndarray, volumes: np.ndarray) -> int:
    """Return the volume-weighted median: the lowest price at which cumulative volume reaches half the total."""
    sort_indices = prices.argsort()
    cum_volume = volumes[sort_indices].cumsum()
    return prices[
        sort_indices[cum_volume.searchsorted(cum_volume[-1] - cum_volume[-1] // 2)]
    ]


def _compute_moving_average(
    average: float | None, prices: np.ndarray
) -> tuple[list[float], float]:
    def update_ema(ema: float, price: float) -> float:
        return KEPT_SHARE * ema + NEW_SHARE * price

    running_ema = accumulate(prices.astype(float).tolist(), update_ema, initial=average)
    averages = list(running_ema)[-len(prices) :]
    return averages, averages[-1]


def _summarize_average(prices: np.ndarray) -> tuple[float, float, float]:
    """Return the scale and offset a block applies to the prior EMA, and its first price to seed a missing EMA."""
    weights = NEW_SHARE * KEPT_SHARE ** np.arange(len(prices))[::-1]
    return KEPT_SHARE ** len(prices), float(weights @ prices), float(prices[0])


def _advance_average(
    average: float | None, summary: tuple[float, float, float]
) -> float:
    scale, offset, first_price = summary
    return scale * (first_price if average is None else average) + offset


moving_average = SequentialFunction(
    _compute_moving_average, summarize=_summarize_average, advance=_advance_average
)


def _compute_numbered_average(
    state: tuple[int, float | None], prices: np.ndarray
) -> tuple[list[tuple[int, float]], tuple]:
    numbered = list(
        enumerate(_compute_moving_average(state[1], prices)[0], start=state[0] + 1)
    )
    return numbered, numbered[-1]


# Computes each trade's row number within its series, along with the exponential moving average.
numbered_average = SequentialFunction(
    _compute_numbered_average,
    initial=(0, None),
    summarize=lambda prices: (len(prices), _summarize_average(prices)),
    advance=lambda state, summary: (
        state[0] + summary[0],
        _advance_average(state[1], summary[1]),
    ),
)
