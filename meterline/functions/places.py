"""Helpers for location strings formatted as "Borough,Zone" or "Borough,Zone/Street address"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import ColumnOrName, column

# Placeholder borough that meters record when no position is available.
UNKNOWN_BOROUGH = "Unknown"

# Character substitutions required by the geocoding service. Nothing else is escaped.
REQUEST_ESCAPES = {" ": "%20", "/": ","}


def extract_borough(location: ColumnOrName) -> Column:
    """Return the text before the first comma, or the whole string if it has no comma."""
    return F.substring_index(column(location), ",", 1)


def is_known_address(location: ColumnOrName) -> Column:
    """Check whether the location has a known borough and so can be geocoded. Never returns null."""
    return F.coalesce(extract_borough(location) != UNKNOWN_BOROUGH, F.lit(False))


def to_query_text(address: ColumnOrName) -> Column:
    """Escape an address for use in a geocoding request."""
    text = column(address)
    for character, escape in REQUEST_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text
