"""Per-key statistics lookups as a distributed fetch, and fetching in retry rounds.

``lookup_enrich`` spreads the keys over ``partitions`` tasks (``mapInPandas``); each task paces
its requests at ``rate / partitions`` per second so all tasks together stay within the API's
budget, retries 429 answers up to ``max_retries`` times, and stamps the key on every response.
Keys listed twice are looked up twice. Land the result once before using it twice: a second
action on an unlanded DataFrame would fetch again.

``fetch_in_rounds`` is the alternative retry policy: every round requests all keys still
rate-limited after the previous round (attempt = round number), lands the round's responses in
their own folder, and stops when no key is left or the round cap is reached.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake.functions.urls import DEFAULT_STATS_URL
from snaplake.schemas import STATS_DOCUMENT
from snaplake.sources.transports import Pacer, make_transport, ship_with_tasks

LOOKUP_SCHEMA = "key bigint, attempt int, http_status int, fetched_at timestamp, body string"

STATUS_OK = 200
STATUS_RATE_LIMITED = 429


def _fetcher(template: str, transport_spec: str, rate: float, max_retries: int, first_attempt: int):
    def fetch(batches):
        transport = make_transport(transport_spec)
        pacer = Pacer(rate)
        for batch in batches:
            keys = [int(k) for k in batch["key"]]
            transport.prefetch([template % k for k in keys])
            rows = []
            for key in keys:
                url = template % key
                for attempt in range(first_attempt, first_attempt + max_retries + 1):
                    pacer.wait()
                    answer = transport.get(url, attempt)
                    rows.append((key, attempt, answer.status, dt.datetime.now(dt.timezone.utc), answer.body))
                    if answer.status != STATUS_RATE_LIMITED:
                        break
            yield pd.DataFrame(rows, columns=["key", "attempt", "http_status", "fetched_at", "body"])

    return fetch


def lookup_enrich(
    keys: DataFrame,
    key_col: str = "mal_id",
    url_template: str = DEFAULT_STATS_URL,
    transport: str = "http",
    rate: float = 2.0,
    partitions: int = 8,
    max_retries: int = 5,
) -> DataFrame:
    """One row per lookup attempt of every key: (key, attempt, http_status, fetched_at, body)."""
    wanted = keys.select(F.col(key_col).cast("long").alias("key")).where(F.col("key").isNotNull())
    fetch = _fetcher(url_template, transport, rate / max(1, partitions), max_retries, 1)
    spread = wanted.repartition(partitions)
    return spread.mapInPandas(fetch, LOOKUP_SCHEMA)


def parse_lookup_responses(responses: DataFrame, snapshot_date) -> DataFrame:
    """Lookup rows in the statistics-lookups shape (document parsed; NULL unless 200)."""
    body = F.from_json(F.col("body"), f"data {STATS_DOCUMENT.simpleString()}")
    return responses.select(
        F.col("key").alias("mal_id"),
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
        "attempt",
        "http_status",
        "fetched_at",
        F.when(F.col("http_status") == STATUS_OK, body["data"]).alias("data"),
    )


def fetch_in_rounds(
    keys: DataFrame,
    fetch_round: Callable[[DataFrame, int], DataFrame],
    land: Callable[[DataFrame, int], DataFrame],
    max_rounds: int = 5,
) -> list[DataFrame]:
    """Request keys in rounds; a key answered 429 goes to the next round.

    ``fetch_round(keys, attempt)`` returns one response row per key (``key`` and
    ``http_status`` columns at least); ``land(responses, round)`` writes them and returns the
    landed rows, so no request is repeated. Returns the landed rounds in order.
    """
    rounds = []
    pending = keys.select("key")
    for number in range(1, max_rounds + 1):
        landed = land(fetch_round(pending, number), number)
        rounds.append(landed)
        pending = landed.where(F.col("http_status") == STATUS_RATE_LIMITED).select("key")
        if pending.isEmpty():
            break
    return rounds


def single_attempts(url_template: str, transport: str, rate: float, partitions: int):
    """A ``fetch_round`` sending exactly one request per key with the round's attempt number."""

    def fetch_round(keys: DataFrame, attempt: int) -> DataFrame:
        spread = keys.repartition(partitions)
        fetch = _fetcher(url_template, transport, rate / max(1, partitions), 0, attempt)
        return spread.mapInPandas(fetch, LOOKUP_SCHEMA)

    return fetch_round


ship_with_tasks(__name__)
