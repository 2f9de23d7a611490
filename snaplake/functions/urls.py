"""Request URLs built from templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue page endpoint; the server applies the safe-for-work filter.
DEFAULT_PAGE_URL = "https://api.example.net/v4/anime?page=%d&sfw=true"
# Per-title statistics endpoint.
DEFAULT_STATS_URL = "https://api.example.net/v4/anime/%d/statistics"


def request_url(template: str, number: Column) -> Column:
    """The template with its ``%d`` replaced by the number in decimal."""
    return F.format_string(template, number.cast("long"))
