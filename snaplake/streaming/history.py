"""Streaming promotion into the insert-only history tables.

Each micro-batch is promoted against the history table as it stands at that moment: candidates
are deduplicated within the batch (earliest load time first), anti-joined with the stored keys
(re-read every batch, so the file listing is fresh) and appended. The history table is the only
deduplication state, so no state store grows with the keys, and a replayed micro-batch finds its
own rows already stored and adds nothing; rows it held back replace those it held back before.
"First wins" therefore means first to arrive. Other writers may add to the same table meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplake import schemas
from snaplake.functions.dates import utc_wall_clock
from snaplake.functions.responses import STATUS_OK
from snaplake.operators import warehouse as ops
from snaplake.operators.history import insert_if_absent
from snaplake.sources import warehouse as wh_tables
from snaplake.sources.warehouse import Warehouse
from snaplake.streaming.sources import drain, stream_folder, stream_table


def _arrivals(wh: Warehouse, table: tuple[str, str]) -> DataFrame:
    """Rows of a staging table as its files land, where the table is kept."""
    if table in wh.given:
        return stream_table(wh.spark, *wh.given[table])
    return stream_folder(wh.spark, wh.path(table), wh_tables.TABLES[table])


def _append_batch(
    wh: Warehouse,
    promotion: ops.Promotion,
    target: tuple[str, str],
    required: list[str],
    seen: int,
    batch: str,
) -> None:
    promotion = promotion.persist()
    try:
        stored = wh.store_rows(promotion.rows, target, required)
        wh.quarantine(promotion.quarantined.withColumn("batch", F.lit(batch)), target, batch)
    finally:
        promotion.unpersist()
    wh.add_rows(stored, target, seen)


def _batch_name(checkpoint: str, batch_id: int) -> str:
    """The same for each replay of a batch, and different for streams with other checkpoints."""
    return f"stream-{crc32(checkpoint.encode()):08x}-{batch_id}"


def promote_titles_on_arrival(wh: Warehouse, checkpoint: str, clear_staging: bool = True) -> None:
    """Promote title staging to title history as files land. Once all are promoted, clear them."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        seen, name = wh.commits(wh_tables.TITLE_HISTORY).latest(), _batch_name(checkpoint, batch_id)
        promotion = ops.promote_titles(batch.drop("_file"), wh.read(wh_tables.TITLE_HISTORY))
        _append_batch(
            wh, promotion, wh_tables.TITLE_HISTORY, schemas.TITLE_HISTORY_REQUIRED, seen, name,
        )
        if clear_staging:
            wh.note_promoted(wh_tables.TITLE_STAGING, batch, name)

    stream = _arrivals(wh, wh_tables.TITLE_STAGING)
    drain(stream.select("*", F.col("_metadata.file_path").alias("_file")), on_batch, checkpoint)
    if clear_staging:
        wh.clear_promoted(wh_tables.TITLE_STAGING)


def promote_stats_on_arrival(wh: Warehouse, checkpoint: str) -> None:
    """Promote statistics staging to counter history as files land."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        seen, name = wh.commits(wh_tables.COUNTER_HISTORY).latest(), _batch_name(checkpoint, batch_id)
        promotion = ops.promote_stats(batch, wh.read(wh_tables.COUNTER_HISTORY))
        _append_batch(
            wh, promotion, wh_tables.COUNTER_HISTORY, schemas.COUNTER_HISTORY_REQUIRED, seen, name,
        )

    drain(_arrivals(wh, wh_tables.STAT_STAGING), on_batch, checkpoint)


def counter_candidates(lookups: DataFrame) -> DataFrame:
    """Counter states of successful responses with no NULL counter, stamped with fetch time."""
    ok = lookups.where(F.col("http_status") == STATUS_OK)
    complete = F.greatest(*[F.col(f"data.{c}").isNull().cast("int") for c in schemas.COUNTERS]) == 0
    return ok.where(complete).select(
        F.col("mal_id").alias("anime_id"),
        *[F.col(f"data.{c}").alias(c) for c in schemas.COUNTERS],
        utc_wall_clock(F.col("fetched_at")).alias("load_date"),
    )


def bucket_candidates(lookups: DataFrame) -> DataFrame:
    """Bucket states of successful responses with no NULL member, stamped with fetch time."""
    ok = lookups.where(F.col("http_status") == STATUS_OK)
    buckets = ok.select("mal_id", "fetched_at", F.explode("data.scores").alias("b"))
    complete = F.col("b.score").isNotNull() & F.col("b.votes").isNotNull() & F.col("b.percentage").isNotNull()
    return buckets.where(complete).select(
        F.col("mal_id").alias("anime_id"),
        "b.score",
        "b.votes",
        "b.percentage",
        utc_wall_clock(F.col("fetched_at")).alias("load_date"),
    )


def _lookups_into_history(
    wh: Warehouse,
    lookups_folder: str,
    checkpoint: str,
    candidates: Callable[[DataFrame], DataFrame],
    target: tuple[str, str],
    key: list[str],
    required: list[str],
    max_files_per_trigger: int | None,
) -> None:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        seen = wh.commits(target).latest()
        rows = insert_if_absent(candidates(batch), wh.read(target), key)
        wh.add_rows(wh.store_rows(rows, target, required), target, seen)

    stream = stream_table(wh.spark, lookups_folder, "stat_lookups", max_files_per_trigger)
    drain(stream, on_batch, checkpoint)


def lookups_to_counter_history(
    wh: Warehouse, lookups_folder: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each unseen counter state of arriving statistics responses to counter history."""
    _lookups_into_history(
        wh, lookups_folder, checkpoint, counter_candidates, wh_tables.COUNTER_HISTORY,
        schemas.COUNTER_HISTORY_KEY, schemas.COUNTER_HISTORY_REQUIRED, max_files_per_trigger,
    )


def lookups_to_score_history(
    wh: Warehouse, lookups_folder: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append each unseen bucket state of arriving statistics responses to score history."""
    _lookups_into_history(
        wh, lookups_folder, checkpoint, bucket_candidates, wh_tables.SCORE_HISTORY,
        schemas.SCORE_HISTORY_KEY, schemas.SCORE_HISTORY_REQUIRED, max_files_per_trigger,
    )
