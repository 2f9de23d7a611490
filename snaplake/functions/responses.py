"""Classification of HTTP response statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
RETRY = "retry"
REJECTED = "rejected"

# Status codes the fetchers act on: success, and rate limiting, which is retried.
STATUS_OK = 200
STATUS_RATE_LIMITED = 429


def outcome_of(status: Column) -> Column:
    """'ok' for 200, 'retry' for 429 (rate limited), 'rejected' for any other status."""
    return (
        F.when(status == STATUS_OK, F.lit(OK))
        .when(status == STATUS_RATE_LIMITED, F.lit(RETRY))
        .otherwise(F.lit(REJECTED))
    )
