"""The paged catalogue API as a Spark data source.

``spark.read.format("paged_catalog")`` counts the pages (from page 1's
``pagination.last_visible_page`` unless ``page_count`` is given), splits pages 1..N into
contiguous ranges, one input partition each, and fetches them in parallel. Each task paces its
requests at ``rate / partitions`` per second, so the whole read stays within the API's budget,
and retries a rate-limited (429) page up to ``max_retries`` times. Every attempt is a row:

    snapshot_date date, page int, attempt int, http_status int, fetched_at timestamp, body string

Options: ``url_template`` (``%d`` is the page; the default asks for safe-for-work titles),
``max_pages`` (a sample run: later pages are never planned), ``page_count``, ``partitions``,
``rate``, ``max_retries``, ``snapshot_date`` (ISO date, default today in UTC) and ``transport``
(``http`` or ``recorded:<path>``).

Responses should be landed once (written) before they are split into outcomes: every action on an
unlanded read would fetch again.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from snaplake.functions.urls import DEFAULT_PAGE_URL
from snaplake.schemas import PAGINATION, TITLE_ELEMENT
from snaplake.sources.transports import Pacer, make_transport, ship_with_tasks

RESPONSE_SCHEMA = (
    "snapshot_date date, page int, attempt int, http_status int, fetched_at timestamp, body string"
)

RESPONSE_FIELDS = ["snapshot_date", "page", "attempt", "http_status", "fetched_at", "body"]

STATUS_OK = 200
STATUS_RATE_LIMITED = 429


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedCatalogDataSource(DataSource):
    """Data source ``paged_catalog``: one row per page fetch attempt."""

    @classmethod
    def name(cls) -> str:
        return "paged_catalog"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedCatalogReader(self.options)


class PagedCatalogReader(DataSourceReader):
    def __init__(self, options):
        self.template = options.get("url_template", DEFAULT_PAGE_URL)
        self.transport = options.get("transport", "http")
        self.partitions_wanted = int(options.get("partitions", "8"))
        self.rate = float(options.get("rate", "2"))
        self.max_retries = int(options.get("max_retries", "5"))
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None
        self.page_count = int(options["page_count"]) if "page_count" in options else None
        day = options.get("snapshot_date")
        self.snapshot_date = dt.date.fromisoformat(day) if day else dt.datetime.now(dt.timezone.utc).date()

    def _count_pages(self) -> int:
        transport = make_transport(self.transport)
        pacer = Pacer(self.rate)
        for attempt in range(1, self.max_retries + 2):
            pacer.wait()
            answer = transport.get(self.template % 1, attempt)
            if answer.status == STATUS_OK and answer.body:
                pagination = json.loads(answer.body).get("pagination") or {}
                return int(pagination.get("last_visible_page") or 0)
            if answer.status != STATUS_RATE_LIMITED:
                raise RuntimeError(f"page count request failed with status {answer.status}")
        raise RuntimeError("page count request still rate limited after retries")

    def partitions(self):
        if self.max_pages is not None and self.max_pages <= 0:
            return []
        count = self.page_count if self.page_count is not None else self._count_pages()
        if self.max_pages is not None:
            count = min(count, self.max_pages)
        if count <= 0:
            return []
        n = max(1, min(self.partitions_wanted, count))
        size = -(-count // n)
        return [PageRange(first, min(first + size - 1, count)) for first in range(1, count + 1, size)]

    def read(self, partition: PageRange | None):
        if partition is None:
            return
        transport = make_transport(self.transport)
        transport.prefetch([self.template % p for p in range(partition.first, partition.last + 1)])
        pacer = Pacer(self.rate / max(1, self.partitions_wanted))
        for page in range(partition.first, partition.last + 1):
            url = self.template % page
            for attempt in range(1, self.max_retries + 2):
                pacer.wait()
                answer = transport.get(url, attempt)
                yield (
                    self.snapshot_date,
                    page,
                    attempt,
                    answer.status,
                    dt.datetime.now(dt.timezone.utc),
                    answer.body,
                )
                if answer.status != STATUS_RATE_LIMITED:
                    break


PAGE_BODY = (
    f"pagination {PAGINATION.simpleString()}, data array<{TITLE_ELEMENT.simpleString()}>"
)


def register(spark) -> None:
    """Make ``spark.read.format("paged_catalog")`` available in this session."""
    spark.dataSource.register(PagedCatalogDataSource)


def parse_page_responses(responses: DataFrame) -> DataFrame:
    """Fetched page rows in the catalogue-pages shape (body parsed; NULL unless 200)."""
    body = F.from_json(F.col("body"), PAGE_BODY)
    ok = F.col("http_status") == STATUS_OK
    return responses.select(
        "snapshot_date",
        "page",
        "attempt",
        "http_status",
        "fetched_at",
        F.when(ok, body["pagination"]).alias("pagination"),
        F.when(ok, body["data"]).alias("data"),
    )


ship_with_tasks(__name__)
