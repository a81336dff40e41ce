"""Cleaning rules for addresses, labels and free text. Trimming removes spaces only."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    lpad,
    regexp_replace,
    translate,
    trim,
    upper,
)

from cartlake.functions.columns import ColumnLike

ZIP_WIDTH = 5

# Maps each accented lower-case Latin letter to its base letter.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def clean_zip(zip_code: ColumnLike) -> Column:
    """Normalize a zip code to five characters by restoring leading zeros or truncating a suffix."""
    return lpad(zip_code, ZIP_WIDTH, "0")


def clean_city(city: ColumnLike) -> Column:
    """Trim and title-case a city name."""
    return initcap(trim(city))


def clean_state(state: ColumnLike) -> Column:
    """Trim and upper-case a state code."""
    return upper(trim(state))


def clean_label(label: ColumnLike) -> Column:
    """Trim and lower-case an order status or a payment type."""
    return lower(trim(label))


def clean_address(prefix: str) -> dict[str, Column]:
    """Return the cleaned zip, city and state columns with this ``prefix``, for ``withColumns``."""
    rules = {"zip_code_prefix": clean_zip, "city": clean_city, "state": clean_state}
    return {
        f"{prefix}_{field}": clean(f"{prefix}_{field}")
        for field, clean in rules.items()
    }


def has_text(text: ColumnLike) -> Column:
    """Return whether the text contains a non-space character; false for null."""
    return coalesce(trim(text) != "", lit(False))


def fold(text: ColumnLike) -> Column:
    """Lower-case text and strip its accents, whether they are composed or decomposed."""
    lowercased = lower(upper(text))
    unaccented = translate(
        lowercased, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    return regexp_replace(unaccented, r"\p{M}+", "")
