"""Fetch responses: triage, run reports, consolidation and the raw statistics snapshot.

Statistics lookups are skewed: one title stuck in a rate-limit loop can own a large share of a
day's rows. Per-key facts are therefore computed with hash aggregates (partial aggregation
map-side) and joined back in a way that lets adaptive execution split a hot key, rather than with
per-key windows that would put its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import utc_day
from snaplake.functions.ordering import int_part, packed_order, ts_part
from snaplake.functions.responses import REJECTED, STATUS_OK, outcome_of
from snaplake.operators.nested import flatten_struct
from snaplake.schemas import COUNTERS


def with_settled(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``settled``: whether the same key has at least one status-200 row.

    The keys are compared as one value, so the aggregate is shuffled once more, a row per key, and
    adaptive execution can split the responses of a hot key.
    """
    settled = df.groupBy(*keys).agg(F.max(F.col("http_status") == STATUS_OK).alias("settled"))
    settled = settled.select(F.struct(*keys).alias("_key"), "settled")
    return df.join(settled, F.struct(*keys) == F.col("_key"), "inner").drop("_key")


def triage_pages(pages: DataFrame) -> DataFrame:
    """Every page response as ok / retry / rejected, with its title count and settled flag."""
    ok = F.col("http_status") == STATUS_OK
    shaped = pages.select(
        "snapshot_date",
        "page",
        "attempt",
        "http_status",
        "fetched_at",
        outcome_of(F.col("http_status")).alias("outcome"),
        F.when(ok & F.col("data").isNotNull(), F.size("data")).alias("n_titles"),
    )
    return with_settled(shaped, ["snapshot_date", "page"]).select(
        "snapshot_date", "page", "attempt", "http_status", "fetched_at", "outcome", "n_titles", "settled"
    )


def triage_lookups(lookups: DataFrame) -> DataFrame:
    """Every lookup response as ok / retry / rejected, with its bucket count and settled flag."""
    ok = F.col("http_status") == STATUS_OK
    scores = F.col("data.scores")
    shaped = lookups.select(
        "mal_id",
        "snapshot_date",
        "attempt",
        "http_status",
        "fetched_at",
        outcome_of(F.col("http_status")).alias("outcome"),
        F.when(ok & scores.isNotNull(), F.size(scores)).alias("n_buckets"),
    )
    return with_settled(shaped, ["snapshot_date", "mal_id"]).select(
        "mal_id", "snapshot_date", "attempt", "http_status", "fetched_at", "outcome", "n_buckets", "settled"
    )


def _attempt_keys(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    return pages.select(
        F.lit("pages").alias("source"),
        "snapshot_date",
        outcome_of(F.col("http_status")).alias("outcome"),
        F.col("page").cast("long").alias("key"),
    ).unionByName(
        lookups.select(
            F.lit("lookups").alias("source"),
            "snapshot_date",
            outcome_of(F.col("http_status")).alias("outcome"),
            F.col("mal_id").alias("key"),
        )
    )


def rows_and_keys(df: DataFrame, groups: list, key: str, rows: str, keys: str) -> DataFrame:
    """Per group: the row count and the number of distinct non-NULL keys.

    Two aggregations instead of ``count(DISTINCT key)`` next to ``count(*)`` (which Spark plans
    by doubling every row): first rows per (group, key), where copies of a hot key combine
    map-side, then per group the sum of those counts and the number of keys.
    """
    per_key = df.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*groups).agg(
        F.sum("_n").cast("long").alias(rows), F.count(key).alias(keys)
    )


def fetch_outcome_counts(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per source, day and outcome: attempts (rows) and distinct keys."""
    return rows_and_keys(
        _attempt_keys(pages, lookups), ["source", "snapshot_date", "outcome"], "key", "attempts", "keys"
    )


def late_fetch_report(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Successful responses that arrived one or more UTC days after their snapshot day."""
    def late(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("http_status") == STATUS_OK).select(
            F.lit(source).alias("source"),
            "snapshot_date",
            F.datediff(utc_day(F.col("fetched_at")), F.col("snapshot_date")).alias("days_late"),
        )

    rows = late(pages, "pages").unionByName(late(lookups, "lookups")).where("days_late >= 1")
    return rows.groupBy("source", "snapshot_date", "days_late").agg(
        F.count(F.lit(1)).alias("responses")
    )


def ok_documents(lookups: DataFrame) -> DataFrame:
    """Every successful lookup's document as columns, copies included (for rules such as "first
    fetched" that copies cannot change; no shuffle, and unused columns are pruned at the scan)."""
    return lookups.where(F.col("http_status") == STATUS_OK).select(
        "snapshot_date",
        "mal_id",
        "fetched_at",
        *[F.col(f"data.{c}").alias(c) for c in COUNTERS],
        F.col("data.scores").alias("scores"),
    )


def stats_snapshot(lookups: DataFrame) -> DataFrame:
    """The daily raw statistics snapshot: one document per successful lookup.

    Identical rows count once (the deduplication aggregates map-side, so copies of the hot title
    collapse before the shuffle); repeated successes of a key are all kept.
    """
    ok = lookups.where(F.col("http_status") == STATUS_OK).dropDuplicates()
    return ok_documents(ok)


def flatten_lookups(lookups: DataFrame) -> DataFrame:
    """Successful lookups with the document flattened to top-level columns (duplicates kept)."""
    ok = lookups.where(F.col("http_status") == STATUS_OK)
    return flatten_struct(ok, "data", keep=["mal_id", "snapshot_date", "attempt", "fetched_at"])


def consolidate_lookups(lookups: DataFrame) -> DataFrame:
    """One document per key and day: the latest successful response, with the attempt count."""
    ok = F.col("http_status") == STATUS_OK
    latest = packed_order(ts_part(F.col("fetched_at")), int_part(F.col("attempt")))
    per_key = lookups.groupBy("snapshot_date", "mal_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(
            F.when(ok, F.struct("fetched_at", "data")), F.when(ok, latest)
        ).alias("best"),
    )
    return per_key.where(F.col("best").isNotNull()).select(
        "snapshot_date",
        "mal_id",
        F.col("best.fetched_at").alias("fetched_at"),
        "attempts",
        *[F.col(f"best.data.{c}").alias(c) for c in COUNTERS],
        F.col("best.data.scores").alias("scores"),
    )


def catalogue_documents(keys: DataFrame, lookups: DataFrame) -> DataFrame:
    """The consolidated statistics document of each catalogue key (snapshot_date, mal_id), once per
    day; keys without a successful lookup have none and are left to a later run."""
    return consolidate_lookups(lookups).join(keys.distinct(), ["snapshot_date", "mal_id"], "left_semi")


def lookup_outcomes(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """How the lookup of each (snapshot_date, mal_id) of ``keys`` ended: "landed" with its first
    document, "failed" if the last answer was final, else "unfinished" (also without an answer)."""
    ok = F.col("http_status") == STATUS_OK
    order = packed_order(ts_part(F.col("fetched_at")), int_part(F.col("attempt")), int_part(F.col("http_status")))
    per_key = answers.groupBy("snapshot_date", "mal_id").agg(
        F.min_by(F.when(ok, F.struct("fetched_at", "data")), F.when(ok, order)).alias("done"),
        F.max_by("http_status", order).alias("last_status"),
    )
    final = F.col("last_status").isNotNull() & (outcome_of(F.col("last_status")) == REJECTED)
    outcome = F.when(F.col("done").isNotNull(), "landed").when(final, "failed").otherwise("unfinished")
    return keys.join(per_key, ["snapshot_date", "mal_id"], "left").select(
        "snapshot_date", "mal_id", outcome.alias("outcome"), "done.fetched_at",
        *[F.col(f"done.data.{c}").alias(c) for c in [*COUNTERS, "scores"]],
    )


def answers_by_round(responses: DataFrame, source: str, key: str, document: Column, max_rounds: int) -> DataFrame:
    """How each requested key of a day ended after at most ``max_rounds`` rounds of requests.

    The attempt number is the round. ``state`` is "done" with the round, fetch time and document of
    the first success, "failed" if the last answer was final, or "unfinished" if it was rate-limited.
    """
    tried = responses.where(F.col("attempt") <= max_rounds)
    ok = F.col("http_status") == STATUS_OK
    order = packed_order(int_part(F.col("attempt")), ts_part(F.col("fetched_at")))
    answer = F.struct(F.col("attempt").alias("round"), "fetched_at", document.alias("document"))
    ended = tried.groupBy("snapshot_date", F.col(key).cast("long").alias("key")).agg(
        F.min_by(F.when(ok, answer), F.when(ok, order)).alias("done"), F.max_by("http_status", order).alias("last_status")
    )
    limited = outcome_of(F.col("last_status")) == "retry"
    state = F.when(F.col("done").isNotNull(), "done").when(limited, "unfinished").otherwise("failed")
    return ended.select(F.lit(source).alias("source"), "snapshot_date", "key", state.alias("state"), "done.*")


def merge_rounds(*rounds: DataFrame) -> DataFrame:
    """Concatenate the results of several fetch rounds, keeping duplicates; columns missing from
    a round are NULL."""
    out = rounds[0]
    for later in rounds[1:]:
        out = out.unionByName(later, allowMissingColumns=True)
    return out
