"""Read the catalogue page by page, and account for every planned page.

Each micro-batch keeps its answers in its own ``batch_id`` partition, which a replay replaces, so a
read that is stopped anywhere and started again neither skips a page nor lands one twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.ordering import int_part, packed_order, ts_part
from snaplake.functions.responses import STATUS_OK, STATUS_RATE_LIMITED
from snaplake.schemas import CATALOG_PAGES
from snaplake.sources.page_stream import PagedCatalogStream
from snaplake.sources.paged import parse_page_responses

PAGE = ["snapshot_date", "page"]


def recorded_answers(pages: DataFrame, template: str) -> DataFrame:
    """Landed page responses as a table that the recorded transports replay: url, attempt (numbered
    from 1 in the order of attempts), http_status and body. Identical rows are one answer. The rows are
    sorted by URL, so that a task finds its own without reading the others."""
    body = F.when(F.col("http_status") == STATUS_OK, F.to_json(F.struct("pagination", "data"), {"ignoreNullFields": "false"}))
    day, number = F.col("snapshot_date").cast("string"), F.col("page").cast("string")
    url = F.replace(F.replace(F.lit(template), F.lit("{day}"), day), F.lit("%d"), number)
    answers = pages.select(*PAGE, url.alias("url"), "attempt", "fetched_at", "http_status", body.alias("body")).distinct()
    # Few answers share a page, and their bodies stay out of the sort.
    of_page = answers.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("attempt", "fetched_at", "http_status", "body"))).alias("all"))
    return of_page.select("url", F.posexplode("all").alias("pos", "answer")).select(
        "url", (F.col("pos") + 1).alias("attempt"), "answer.http_status", "answer.body"
    ).repartitionByRange("url").sortWithinPartitions("url")


def read_pages(spark: SparkSession, plan: DataFrame, answers: str, checkpoint: str, batches: int | None = None, **options) -> None:
    """Read the pages of ``plan`` (snapshot_date and page, from 1 without gaps) and keep all answers
    under ``answers``. ``options`` are those of the source. With ``batches``, stop after that many
    micro-batches; the next call with the same checkpoint goes on from there."""
    counts = plan.groupBy("snapshot_date").agg(F.max("page").alias("pages")).collect()  # a row per calendar day
    spark.dataSource.register(PagedCatalogStream)
    reader = spark.readStream.format("paged_catalog_stream")
    page_counts = json.dumps({row.snapshot_date.isoformat(): row.pages for row in counts})
    stream = reader.options(page_counts=page_counts, **options).load()
    done = 0

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal done
        (
            parse_page_responses(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(answers)
        )
        done += 1

    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        if batches is None:
            query.processAllAvailable()
        else:
            while done < batches and not query.awaitTermination(0.05):
                pass
    finally:
        query.stop()


def landed_pages(spark: SparkSession, answers: str) -> DataFrame:
    """The successful answers that :func:`read_pages` kept, with their titles."""
    return spark.read.schema(CATALOG_PAGES).parquet(answers).where(F.col("http_status") == STATUS_OK)


def page_outcomes(spark: SparkSession, plan: DataFrame, answers: str) -> DataFrame:
    """How the read of each planned page ended: "landed" with its number of titles, "failed", or
    "unfinished" if it was last told to try again or never got an answer."""
    kept = spark.read.schema(CATALOG_PAGES).parquet(answers)
    ok = F.col("http_status") == STATUS_OK
    latest = packed_order(int_part(F.col("attempt")), ts_part(F.col("fetched_at")))
    per_page = kept.groupBy(*PAGE).agg(
        F.count(F.lit(1)).cast("int").alias("requests"),
        F.max_by("http_status", latest).alias("last_status"),
        F.max(F.when(ok, F.coalesce(F.size(F.col("data.mal_id")), F.lit(0)))).alias("titles"),
    )
    last = F.col("last_status")
    outcome = F.when(last == STATUS_OK, "landed").when(last != STATUS_RATE_LIMITED, "failed").otherwise("unfinished")
    return plan.select(*PAGE).join(per_page, PAGE, "left").select(
        *PAGE, outcome.alias("outcome"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.when(last == STATUS_OK, F.greatest("titles", F.lit(0))).alias("titles"),
    )
