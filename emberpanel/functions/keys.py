"""Unit-code and name expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberpanel.config import CODE_KEYS, CODE_WIDTH, NAME_KEYS


def padded_code(code: Column, width: int = CODE_WIDTH) -> Column:
    """Trim and left-pad with 0 to ``width`` characters; longer codes stay unchanged.

    ``lpad`` alone would cut longer codes, so the target length is the larger of
    ``width`` and the code's own length. The result is text: codes never compare as numbers.
    """
    trimmed = F.trim(code)
    return F.lpad(trimmed, F.greatest(F.lit(width), F.length(trimmed)), "0")


def first_present(properties: Column, keys: Sequence[str]) -> Column:
    """Value of the first key in ``keys`` that the map holds."""
    return F.coalesce(*[properties.getItem(k) for k in keys])


def unit_code(properties: Column) -> Column:
    """Unit code from a feature's properties, padded; NULL when no code key is present."""
    return padded_code(first_present(properties, CODE_KEYS))


def unit_name(properties: Column, code: Column) -> Column:
    """Unit name from a feature's properties, trimmed; the code when no name key is present."""
    return F.coalesce(F.trim(first_present(properties, NAME_KEYS)), code)
