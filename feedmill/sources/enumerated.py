"""Decode tables whose symbols are dictionary-encoded against a shared symbol file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def decode_symbols(
    df: DataFrame,
    symbols_df: DataFrame,
    code_col: str,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace ``code_col`` with columns looked up in ``symbols_df``.

    ``defaults`` maps column names to fill values for nulls, such as those left by unmatched codes.
    Both join inputs are plain scans, so Spark broadcasts the symbol file when it is small enough and
    otherwise splits partitions skewed by a very common code.
    """
    if conflicting_columns := [
        name for name in symbols_df.columns if name != code_col and name in df.columns
    ]:
        raise ValueError(f"the table already has columns {conflicting_columns}")
    decoded_df = df.join(symbols_df, code_col, "left").drop(code_col)
    return decoded_df.fillna(dict(defaults)) if defaults else decoded_df
