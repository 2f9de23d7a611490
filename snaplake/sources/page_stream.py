"""The paged catalogue API as a stream whose offsets are pages.

``spark.readStream.format("paged_catalog_stream")`` reads the planned pages of one or more days in
order, ``pages_per_batch`` in a micro-batch. The offset is the number of pages read so far, so a
stopped stream goes on at the next page. Each micro-batch is split over ``partitions`` tasks, which
share the request rate; without a rate, large batches are split further.

Options: ``page_counts`` (a JSON object from ISO day to its number of pages, which must stay the same
when a stream is restarted), ``url_template`` (``%d`` is the page, ``{day}`` the ISO day),
``pages_per_batch``, ``most_batches`` (a long plan gets larger batches instead of more), ``partitions``,
``rate`` (0: no pacing), ``max_requests`` (for one page) and ``transport``.
Any answer but a success is asked for again, up to ``max_requests``. Rows are those of
:mod:`snaplake.sources.paged`: one for each answer.
"""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from snaplake.functions.urls import DEFAULT_PAGE_URL
from snaplake.sources.paged import RESPONSE_SCHEMA, STATUS_OK
from snaplake.sources.transports import NO_ANSWER, Pacer, make_transport, ship_with_tasks


PAGES_PER_TASK = 5000  # at most, without a rate
PAGES_AT_ONCE = 1000  # whose answers a task may hold


class PageSpan(InputPartition):
    """The planned pages from number ``first`` up to, not including, ``end``."""

    def __init__(self, first: int, end: int):
        super().__init__((first, end))
        self.first = first
        self.end = end


class PagedCatalogStream(DataSource):
    """Data source ``paged_catalog_stream``: one row per answer to a page request."""

    @classmethod
    def name(cls) -> str:
        return "paged_catalog_stream"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PagedCatalogStreamReader(self.options)


class PagedCatalogStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        counts = sorted(json.loads(options["page_counts"]).items())
        self.days = [day for day, _ in counts]
        self.ends = list(accumulate(pages for _, pages in counts))
        self.template = options.get("url_template", DEFAULT_PAGE_URL)
        self.transport = options.get("transport", "http")
        self.pages_per_batch = int(options.get("pages_per_batch", "200"))
        if "most_batches" in options and self.ends:
            self.pages_per_batch = max(self.pages_per_batch, -(-self.ends[-1] // int(options["most_batches"])))
        self.tasks = int(options.get("partitions", "8"))
        self.rate = float(options.get("rate", "2"))
        self.max_requests = int(options.get("max_requests", "6"))
        self.done = 0

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        return {"pages": min(self.done + self.pages_per_batch, self.ends[-1] if self.ends else 0)}

    def partitions(self, start: dict, end: dict) -> list[PageSpan]:
        # After a restart, Spark plans the last batch again before it asks for a new offset.
        self.done = end["pages"]
        size = max(1, -(-(end["pages"] - start["pages"]) // self.tasks))
        if self.rate <= 0:
            size = min(size, PAGES_PER_TASK)
        return [PageSpan(at, min(at + size, end["pages"])) for at in range(start["pages"], end["pages"], size)]

    def planned(self, number: int) -> tuple[str, int]:
        """The day and page of a planned page's number, counted from 0 over all days."""
        at = bisect_right(self.ends, number)
        return self.days[at], number - (self.ends[at - 1] if at else 0) + 1

    def read(self, partition: PageSpan) -> Iterator[tuple]:
        transport = make_transport(self.transport)
        pacer = Pacer(self.rate / self.tasks)
        for first in range(partition.first, partition.end, PAGES_AT_ONCE):
            yield from self.ask(transport, pacer, first, min(first + PAGES_AT_ONCE, partition.end))

    def ask(self, transport, pacer: Pacer, first: int, end: int) -> Iterator[tuple]:
        """The answers to the requests for the pages from number ``first`` up to ``end``."""
        requests = []
        for number in range(first, end):
            day, page = self.planned(number)
            requests.append((day, page, self.template.replace("{day}", day) % page))
        transport.prefetch([url for _, _, url in requests])
        for day, page, url in requests:
            for attempt in range(1, self.max_requests + 1):
                pacer.wait()
                answer = transport.get(url, attempt)
                if answer.status == NO_ANSWER:
                    break
                yield dt.date.fromisoformat(day), page, attempt, answer.status, dt.datetime.now(dt.timezone.utc), answer.body
                if answer.status == STATUS_OK:
                    break


ship_with_tasks(__name__)
