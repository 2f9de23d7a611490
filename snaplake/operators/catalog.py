"""Catalogue pages to the daily title snapshot, and analyses of the snapshot.

A page can be fetched several times in a run (rate limits, retries, double landing). The snapshot
uses, per (snapshot_date, page), the successful response with the lowest attempt; its titles keep
their file order as (page, pos).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snaplake.functions.ordering import int_part, packed_order, ts_part
from snaplake.functions.responses import STATUS_OK
from snaplake.functions.urls import DEFAULT_PAGE_URL, request_url
from snaplake.operators.nested import LIFTED, explode_positions, select_fields
from snaplake.schemas import RAW_TITLE_COLUMNS, TITLE_ELEMENT, TITLE_FIELDS

SNAPSHOT_KEY = ["snapshot_date", "page", "pos"]


@dataclass
class TitleSnapshot:
    """Shaped elements of the final page responses; ``rows`` and ``quarantined`` split them."""

    shaped: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Snapshot rows: elements with a non-NULL ``aired``."""
        return self.shaped.where(~F.col("_bad")).drop("_bad")

    @property
    def quarantined(self) -> DataFrame:
        """Elements held back for a NULL ``aired``, with page, position and reason."""
        return self.shaped.where(F.col("_bad")).select(
            *SNAPSHOT_KEY, "mal_id", F.lit("null_aired").alias("reason")
        )

    def persist(self) -> TitleSnapshot:
        return TitleSnapshot(self.shaped.persist())

    def unpersist(self) -> None:
        self.shaped.unpersist()


def final_page_responses(pages: DataFrame) -> DataFrame:
    """Per (snapshot_date, page), the status-200 response with the lowest attempt.

    Identical copies count once (ties go to the earliest fetched_at). The filter ``rank == 1``
    lets Spark trim each group map-side before the shuffle, so repeated copies of one page never
    travel whole.
    """
    first = Window.partitionBy("snapshot_date", "page").orderBy("attempt", "fetched_at")
    return (
        pages.where(F.col("http_status") == STATUS_OK)
        .withColumn("_rank", F.row_number().over(first))
        .where("_rank = 1")
        .drop("_rank")
    )


def trim_elements(pages: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only the listed fields of each title element (those the element type has).

    The array is rebuilt from per-field arrays (``data.mal_id``, ...), which Parquet nested-column
    pruning reads without the other fields: long free text such as ``synopsis`` is neither read
    nor shuffled by jobs that do not use it.
    """
    present = [f for f in fields if f in TITLE_ELEMENT.fieldNames()]
    return pages.withColumn("data", F.arrays_zip(*[F.col(f"data.{f}") for f in present]))


def page_elements(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per title element with its 0-based position; element fields as a struct ``e``."""
    return explode_positions(responses, "data", keep or ["snapshot_date", "page"], "e")


def title_snapshot(pages: DataFrame, fields: list[str] = TITLE_FIELDS) -> TitleSnapshot:
    """The daily raw title snapshot from fetched catalogue pages.

    Columns: snapshot_date, page, pos, then the allow-listed fields with ``aired`` lifted into
    aired_from and aired_to, values unchanged. An element whose ``aired`` is NULL is quarantined
    with its page and position rather than aborting the whole batch.
    """
    elements = page_elements(final_page_responses(trim_elements(pages, fields)))
    title_cols = select_fields(F.col("e"), TITLE_ELEMENT, fields, LIFTED)
    shaped = elements.select(
        "snapshot_date", "page", "pos", *title_cols, F.col("e.aired").isNull().alias("_bad")
    )
    return TitleSnapshot(shaped)


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages of a day whose final answer is not 200: (snapshot_date, page, attempts, last_status)."""
    last = packed_order(int_part(F.col("attempt")), ts_part(F.col("fetched_at")))
    per_page = pages.groupBy("snapshot_date", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("http_status") == STATUS_OK).cast("int")).alias("_ok"),
        F.max_by("http_status", last).alias("last_status"),
    )
    return per_page.where("_ok = 0").drop("_ok")


def day_of(df: DataFrame, day=None, column: str = "snapshot_date") -> Column:
    """The given day, or the latest value of ``column``, as a date literal.

    A literal (rather than a subquery) lets a filter on the day prune Parquet row groups and pass
    below windows partitioned by the day.
    """
    if day is None:
        day = df.agg(F.max(column)).first()[0]
    return F.lit(day).cast("date")


def latest_titles(snapshot: DataFrame) -> DataFrame:
    """Each title's record on the latest day listing it (last in (page, pos) that day), with
    first_seen, last_seen and days_seen.

    Two partial aggregations: per (mal_id, day) keep the last record, then per mal_id keep the
    latest day's record and count the days.
    """
    record = F.struct(*[F.col(c) for c in RAW_TITLE_COLUMNS if c != "mal_id"])
    per_day = snapshot.groupBy("mal_id", "snapshot_date").agg(
        F.max_by(record, packed_order(int_part(F.col("page")), int_part(F.col("pos")))).alias("rec")
    )
    per_title = per_day.groupBy("mal_id").agg(
        F.max_by("rec", "snapshot_date").alias("rec"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
    )
    return per_title.select(
        "mal_id",
        *[F.col(f"rec.{c}").alias(c) for c in RAW_TITLE_COLUMNS if c != "mal_id"],
        "first_seen",
        "last_seen",
        "days_seen",
    )


def day_neighbours(days: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Each distinct day with the day before and the day after it in the data, broadcast.

    One row per calendar day present: a size bounded by the calendar, never by the data, so
    broadcasting it is safe and joining per-title rows to it never gathers a day in one task.
    """
    ordered = Window.orderBy(column)
    neighbours = days.select(
        F.col(column).alias("day"),
        F.lag(column).over(ordered).alias("day_before"),
        F.lead(column).over(ordered).alias("day_after"),
    )
    return F.broadcast(neighbours)


def with_presence(per_day: DataFrame, key: str = "mal_id") -> DataFrame:
    """Per-key rows (one per key and day) with the key's previous and next listed day and the
    data's neighbouring days. The per-key window holds at most one row per calendar day."""
    by_key = Window.partitionBy(key).orderBy("snapshot_date")
    days = per_day.select("snapshot_date").distinct()
    listed = per_day.select(
        "*",
        F.lag("snapshot_date").over(by_key).alias("listed_before"),
        F.lead("snapshot_date").over(by_key).alias("listed_after"),
    )
    return listed.join(day_neighbours(days), listed["snapshot_date"] == F.col("day")).drop("day")


def catalog_adds_and_drops(snapshot: DataFrame) -> DataFrame:
    """Titles that joined or left the catalogue between consecutive snapshot days.

    One pass: per title, its listed days in order. A title listed on day d but not on the data's
    previous day p was added on d; a title listed on p but not on the next day d was dropped on d.
    Each listed (day, title) emits its 'added' and 'dropped' rows from the same pass.
    """
    present = with_presence(snapshot.select("snapshot_date", "mal_id").distinct())
    added = F.when(
        F.col("day_before").isNotNull() & ~F.col("listed_before").eqNullSafe(F.col("day_before")),
        F.struct(
            F.col("snapshot_date").alias("snapshot_date"),
            F.col("day_before").alias("previous_date"),
            F.lit("added").alias("change"),
        ),
    )
    dropped = F.when(
        F.col("day_after").isNotNull() & ~F.col("listed_after").eqNullSafe(F.col("day_after")),
        F.struct(
            F.col("day_after").alias("snapshot_date"),
            F.col("snapshot_date").alias("previous_date"),
            F.lit("dropped").alias("change"),
        ),
    )
    changes = present.select("mal_id", F.explode(F.array(added, dropped)).alias("c")).where(
        F.col("c").isNotNull()
    )
    return changes.select("c.snapshot_date", "c.previous_date", "mal_id", "c.change")


def duplicate_catalog_entries(snapshot: DataFrame) -> DataFrame:
    """Titles listed more than once in a day, where they appear and whether the copies agree."""
    values = F.struct(*[F.col(c) for c in RAW_TITLE_COLUMNS if c != "mal_id"])
    per_key = snapshot.groupBy("snapshot_date", "mal_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        (F.count_distinct(values) == 1).alias("same_values"),
    )
    return per_key.where("copies >= 2")


def extract_keys(snapshot: DataFrame) -> DataFrame:
    """The keys of a snapshot to look up: every row's mal_id with its file position, duplicates
    kept (a title listed twice is looked up twice)."""
    return snapshot.select("snapshot_date", "page", "pos", "mal_id")


def first_n_keys(snapshot: DataFrame, day: Column, n: int = 100) -> DataFrame:
    """The first n keys of a day's snapshot in file order, duplicates kept, ranked 1..n.

    A top-n by (page, pos): each task keeps at most n rows before the single final merge.
    """
    if n <= 0:
        return snapshot.sparkSession.createDataFrame([], "rank int, mal_id bigint")
    top = snapshot.where(F.col("snapshot_date") == day).orderBy("page", "pos").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("page", "pos")))
    return ranked.select(F.col("rank").cast("int"), "mal_id")


def limit_pages(pages: DataFrame, n: int = 2) -> DataFrame:
    """Restrict page responses to pages 1..n (the filter reaches the Parquet scan)."""
    return pages.where((F.col("page") >= 1) & (F.col("page") <= F.lit(n)))


def plan_page_requests(pages: DataFrame, template: str = DEFAULT_PAGE_URL) -> DataFrame:
    """One request per page 1..N per day, N from the day's earliest successful response."""
    first = packed_order(
        ts_part(F.col("fetched_at")), int_part(F.col("page")), int_part(F.col("attempt"))
    )
    counts = (
        pages.where(F.col("http_status") == STATUS_OK)
        .groupBy("snapshot_date")
        .agg(F.min_by("pagination.last_visible_page", first).alias("n"))
        .where(F.col("n") >= 1)
    )
    planned = counts.select("snapshot_date", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page"))
    return planned.select("snapshot_date", "page", request_url(template, F.col("page")).alias("url"))


def page_count_check(pages: DataFrame) -> DataFrame:
    """Pages between 1 and the claimed page count that never got a successful response."""
    claimed = (
        pages.where(F.col("http_status") == STATUS_OK)
        .groupBy("snapshot_date")
        .agg(F.max("pagination.last_visible_page").alias("claimed"))
        .where(F.col("claimed") >= 1)
    )
    expected = claimed.select(
        "snapshot_date", F.explode(F.sequence(F.lit(1), F.col("claimed"))).alias("page"), "claimed"
    )
    last = packed_order(int_part(F.col("attempt")), ts_part(F.col("fetched_at")))
    per_page = pages.groupBy("snapshot_date", "page").agg(
        F.max((F.col("http_status") == STATUS_OK).cast("int")).alias("_ok"),
        F.max_by("http_status", last).alias("last_status"),
    )
    checked = expected.join(per_page, ["snapshot_date", "page"], "left")
    return checked.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "snapshot_date", "page", "claimed", "last_status"
    )


def snapshot_keys(pages: DataFrame) -> DataFrame:
    """Distinct (snapshot_date, mal_id) of every element of the final page responses."""
    elements = page_elements(final_page_responses(trim_elements(pages, ["mal_id"])))
    return elements.select("snapshot_date", F.col("e.mal_id").alias("mal_id")).distinct()


def pending_lookups(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Snapshot keys of each day with no successful statistics lookup that day, and the status of
    their latest attempt (NULL when never looked up)."""
    latest = packed_order(
        ts_part(F.col("fetched_at")), int_part(F.col("attempt")), int_part(F.col("http_status"))
    )
    per_key = lookups.groupBy("snapshot_date", "mal_id").agg(
        F.max((F.col("http_status") == STATUS_OK).cast("int")).alias("_ok"),
        F.max_by("http_status", latest).alias("last_status"),
    )
    pending = snapshot_keys(pages).join(per_key, ["snapshot_date", "mal_id"], "left")
    return pending.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "snapshot_date", "mal_id", "last_status"
    )

