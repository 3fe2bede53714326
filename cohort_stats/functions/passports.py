"""Passport numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Passport text: an optional sign and ASCII digits, padded only by spaces or tabs.
PASSPORT_TEXT_PATTERN = r"^[ \t]*([+-]?[0-9]+)[ \t]*\z"


def passport_from_text(text: Column | str) -> Column:
    """The passport number written in the text, or null when it cannot be read.

    Leading zeros do not change the number. Empty text, words, decimals such
    as ``123.0``, letters and values beyond BIGINT give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(text, PASSPORT_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
