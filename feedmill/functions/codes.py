"""Enum codes and bit flags used in exchange feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.text_forms import is_full_match

MARKETS = {1: "sh", 2: "sz"}

# Order operation codes.
ADD, MODIFY, CANCEL = 0, 1, 2

# Order condition bit flags. An order with the is_buy bit unset is a sell.
CONDITION_BITS = {
    "is_buy": 1,
    "all_or_none": 2,
    "immediate_or_cancel": 4,
    "stop_loss": 8,
    "take_profit": 16,
    "trailing_stop": 32,
    "hidden": 64,
}

# Map market-specific trade initiator characters to a normalized side.
BUY, SELL = 1, 2
INITIATOR_SIDES = {ord("B"): BUY, ord("1"): BUY, ord("S"): SELL, ord("2"): SELL}


def translate(code: Column, mapping: Mapping, default: Column) -> Column:
    """Look up a code in a small static mapping, falling back to ``default``."""
    lookup_map = F.create_map(
        *[F.lit(item) for pair in mapping.items() for item in pair]
    )
    return F.coalesce(lookup_map[code], default)


def enum_name(number: Column, names: Mapping[int, str]) -> Column:
    """Map an enum number to its name. Unknown numbers are cast to string."""
    return translate(number.try_cast("int"), names, number.cast("string"))


def enum_number(name: Column, names: Mapping[int, str]) -> Column:
    """Map an enum name to its number. Inverse of :func:`enum_name`."""
    return translate(
        name, {label: number for number, label in names.items()}, name.try_cast("int")
    )


def market_name(code: Column) -> Column:
    return enum_name(code, MARKETS)


def market_code(name: str) -> int:
    codes = {market: code for code, market in MARKETS.items()}
    if name not in codes:
        raise ValueError(f"unknown market {name!r}; use one of {', '.join(codes)}")
    return codes[name]


def has_any_condition(bits: Column, *names: str) -> Column:
    """Check whether any of the named condition flags is set."""
    return bits.bitwiseAND(sum(CONDITION_BITS[name] for name in names)) != 0


def initiator_side(flag: Column) -> Column:
    """Normalize a trade initiator flag to ``BUY`` or ``SELL``. Unknown flags pass through unchanged."""
    return translate(flag, INITIATOR_SIDES, flag)


def security_code(symbol: Column, min_digits: int = 1, max_digits: int = 9) -> Column:
    """Cast an all-digit symbol of an allowed length to an integer. Any other symbol becomes null."""
    return F.when(
        is_full_match(symbol, f"[0-9]{{{min_digits},{max_digits}}}"),
        symbol.try_cast("int"),
    )
