"""Transports for the HTTP connectors, and request pacing.

A transport answers ``get(url, attempt)`` with a :class:`Response`. The HTTP transport performs the
request; the recorded transport replays responses landed earlier as a Parquet table (columns
``url, attempt, http_status, body``), which lets a run be re-processed, or tested, without the API.
Transports are built inside tasks from a plain string spec, so workers need only this module.
"""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from typing import NamedTuple

from pyspark import cloudpickle

TRY_AGAIN = 429
NO_ANSWER = 0
RECORDED_COLUMNS = ["url", "attempt", "http_status", "body"]


class Response(NamedTuple):
    status: int
    body: str | None


class HttpTransport:
    """GET over HTTP(S); a non-2xx answer is returned as its status with no body.

    A refused, broken or timed-out connection counts as being asked to try again later.
    """

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def prefetch(self, urls) -> None:
        return None

    def get(self, url: str, attempt: int) -> Response:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return Response(answer.status, answer.read().decode("utf-8"))
        except urllib.error.HTTPError as error:
            return Response(error.code, None)
        except (OSError, http.client.HTTPException):
            return Response(TRY_AGAIN, None)


class RecordedTransport:
    """Replays recorded responses: attempt n of a URL gets the recorded attempt n (the last one
    recorded when n goes beyond it); an unrecorded URL gets 404.

    Only the rows of the URLs that come next are held (a filtered Parquet read, which skips most of a
    table that is sorted by URL).
    """

    def __init__(self, path: str):
        self.path = path
        self.table = None
        self.answers: dict[str, list[Response]] = {}

    def prefetch(self, urls) -> None:
        """Load the answers of ``urls``, and let go of all others."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        urls = set(urls)
        self.answers = {url: recorded for url, recorded in self.answers.items() if url in urls}
        wanted = sorted(urls - set(self.answers))
        if not wanted:
            return
        if self.table is None:
            self.table = ds.dataset(_local(self.path), format="parquet")
        url = pc.field("url")
        among = (url >= wanted[0]) & (url <= wanted[-1]) & url.isin(wanted)
        self.answers |= {url: [] for url in wanted}
        if not self.table.count_rows(filter=among):  # reads no bodies
            return
        table = self.table.to_table(columns=RECORDED_COLUMNS, filter=among, batch_readahead=2, fragment_readahead=1)
        rows = sorted(zip(*[table.column(c).to_pylist() for c in RECORDED_COLUMNS]), key=lambda r: (r[0], r[1]))
        for url, _, status, body in rows:
            self.answers[url].append(Response(int(status), body))

    def get(self, url: str, attempt: int) -> Response:
        if url not in self.answers:
            self.prefetch([url])
        recorded = self.answers[url]
        if not recorded:
            return Response(404, None)
        return recorded[min(attempt, len(recorded)) - 1]


class ReplayedTransport(RecordedTransport):
    """Replays each recorded response once: beyond the last one there is no answer (status 0)."""

    def get(self, url: str, attempt: int) -> Response:
        if url not in self.answers:
            self.prefetch([url])
        recorded = self.answers[url]
        return recorded[attempt - 1] if attempt <= len(recorded) else Response(NO_ANSWER, None)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def make_transport(spec: str):
    """``http`` (default), or ``recorded:`` or ``replayed:`` with the path of a recorded-responses table."""
    if not spec or spec == "http":
        return HttpTransport()
    if spec.startswith("recorded:"):
        return RecordedTransport(spec[len("recorded:"):])
    if spec.startswith("replayed:"):
        return ReplayedTransport(spec[len("replayed:"):])
    raise ValueError(f"unknown transport {spec!r}")


class Pacer:
    """Spaces requests so that one task sends at most ``rate`` requests per second."""

    def __init__(self, rate: float):
        self.interval = 1.0 / rate if rate > 0 else 0.0
        self.next_at = 0.0

    def wait(self) -> None:
        now = time.monotonic()
        if now < self.next_at:
            time.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


def ship_with_tasks(module_name: str) -> None:
    """Send a module's code along with the tasks that use it (pickled by value), so executors run
    the connectors even where this library is not installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_with_tasks(__name__)
