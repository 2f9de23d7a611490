"""Staging to history: parsing staged rows with the warehouse's casts and building the rows each
history table would gain.

Staged statistics are JSON text. Each document is parsed once into VARIANT; every value then goes
through the strict integer rule (see :mod:`snaplake.functions.json_values`). Rows that fail a rule
are quarantined with a reason instead of aborting the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.dates import iso_date_ok, parse_iso_date
from snaplake.functions.evaluation import evaluate_once
from snaplake.functions.json_values import (
    int_in_range,
    json_double,
    json_int,
    json_member,
    json_rounded,
    parse_document,
)
from snaplake.operators.history import insert_if_absent
from snaplake.schemas import (
    COUNTER_HISTORY,
    COUNTER_HISTORY_KEY,
    COUNTERS,
    SCORE_HISTORY,
    SCORE_HISTORY_KEY,
    TITLE_HISTORY,
    TITLE_HISTORY_KEY,
)

BUCKET_MEMBERS = ["score", "votes", "percentage"]


@dataclass
class Promotion:
    """One promotion of staging into a history table.

    ``checked`` holds every staging row (or bucket element) parsed and typed once, with a
    ``reasons`` array that is empty when the row passes; ``rows`` (what the history table gains)
    and ``quarantined`` (what is held back) are both derived from it, so a job can cache
    ``checked`` and parse the staging once.
    """

    checked: DataFrame
    history: DataFrame
    key: list[str]
    columns: list[str]
    held: list[Column]

    @property
    def rows(self) -> DataFrame:
        valid = self.checked.where(F.size("reasons") == 0).select(*self.columns)
        return insert_if_absent(valid, self.history, self.key).select(*self.columns)

    @property
    def quarantined(self) -> DataFrame:
        return self.checked.where(F.size("reasons") > 0).select(*self.held, "reasons")

    def persist(self) -> Promotion:
        return replace(self, checked=self.checked.persist())

    def unpersist(self) -> None:
        self.checked.unpersist()


def parse_aired_dates(staging: DataFrame) -> DataFrame:
    """Staged aired text with the dates it gives and whether each text passed the date rule."""
    return staging.select(
        "id",
        "load_date",
        F.col("aired_from").alias("aired_from_text"),
        F.col("aired_to").alias("aired_to_text"),
        parse_iso_date(F.col("aired_from")).alias("aired_from"),
        parse_iso_date(F.col("aired_to")).alias("aired_to"),
        iso_date_ok(F.col("aired_from")).alias("from_ok"),
        iso_date_ok(F.col("aired_to")).alias("to_ok"),
    )


def _integer_members(df: DataFrame, source: str, names: list[str], keep: list[str]) -> DataFrame:
    """Read members of a VARIANT object column by the integer rule, one projection per step so
    that each member is extracted and rounded once per row."""
    members = df.select(*keep, *[json_member(F.col(source), n).alias(f"_v_{n}") for n in names])
    rounded = members.select(*keep, *[json_rounded(F.col(f"_v_{n}")).alias(f"_r_{n}") for n in names])
    return rounded.select(*keep, *[int_in_range(F.col(f"_r_{n}")).alias(n) for n in names])


def _counters_with_doc(staging: DataFrame) -> DataFrame:
    parsed = staging.select("anime_id", "load_date", parse_document(F.col("scores")).alias("_doc"))
    flagged = parsed.withColumn("_bad_json", F.col("_doc").isNull())
    values = _integer_members(flagged, "_doc", COUNTERS, ["anime_id", "load_date", "_bad_json"])
    bad = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in COUNTERS]), lambda x: x.isNotNull()
    )
    return evaluate_once(
        values.select("anime_id", "load_date", *COUNTERS, bad.alias("bad"), "_bad_json")
    )


def parse_staged_counters(staging: DataFrame) -> DataFrame:
    """The six counters of each staged document by the integer rule, and the names that failed
    (in counter order; all six for NULL or unparseable text)."""
    return _counters_with_doc(staging).drop("_bad_json")


def _staged_buckets(staging: DataFrame) -> DataFrame:
    """Per staged row: whether the text parsed, and its ``scores`` member as an array of VARIANT
    (NULL when missing or not an array)."""
    doc = parse_document(F.col("scores"))
    parsed = staging.select("anime_id", "load_date", doc.alias("_doc"))
    return evaluate_once(
        parsed.select(
            "anime_id",
            "load_date",
            F.col("_doc").isNull().alias("_bad_json"),
            F.try_variant_get(F.col("_doc"), "$.scores", "array<variant>").alias("_buckets"),
        )
    )


def explode_staged_scores(staging: DataFrame) -> DataFrame:
    """One row per element of each staged document's bucket array, values by the integer rule
    (percentage: any JSON number); failed values are NULL."""
    exploded = _staged_buckets(staging).select(
        "anime_id", "load_date", F.posexplode("_buckets").alias("pos", "_el")
    )
    keep = ["anime_id", "load_date", "pos", "_el"]
    ints = _integer_members(exploded, "_el", ["score", "votes"], keep)
    with_pct = ints.select(
        "anime_id", "load_date", "pos", "score", "votes", json_member(F.col("_el"), "percentage").alias("_p")
    )
    return evaluate_once(
        with_pct.select(
            "anime_id",
            "load_date",
            F.col("pos").cast("int").alias("pos"),
            "score",
            "votes",
            json_double(F.col("_p")).alias("percentage"),
        )
    )


def _checked_titles(staging: DataFrame) -> DataFrame:
    """Staged titles typed for history with the rules each breaks: NULL id, title or airing, or
    aired text failing the date rule."""
    checks = {
        "not_null:id": F.col("id").isNull(),
        "not_null:title": F.col("title").isNull(),
        "not_null:airing": F.col("airing").isNull(),
        "bad_date:aired_from": ~iso_date_ok(F.col("aired_from")),
        "bad_date:aired_to": ~iso_date_ok(F.col("aired_to")),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return evaluate_once(
        staging.select(
            *[
                parse_iso_date(F.col(c)).alias(c) if c in ("aired_from", "aired_to")
                else F.col(c).cast(TITLE_HISTORY[c].dataType).alias(c)
                for c in TITLE_HISTORY.fieldNames()
            ],
            reasons.alias("reasons"),
            F.col("aired_from").alias("_aired_from_text"),
            F.col("aired_to").alias("_aired_to_text"),
        )
    )


def promote_titles(staging: DataFrame, history: DataFrame) -> Promotion:
    """Staged titles whose (id, title, airing) is not in history, earliest staged row winning."""
    held = [
        F.col("id"), F.col("title"), F.col("load_date"), F.col("airing"),
        F.col("_aired_from_text").alias("aired_from"), F.col("_aired_to_text").alias("aired_to"),
    ]
    return Promotion(
        _checked_titles(staging), history, TITLE_HISTORY_KEY, TITLE_HISTORY.fieldNames(), held
    )


def _missing_key() -> Column:
    """['not_null:anime_id'] for a staged document without a key, else an empty array."""
    return F.when(F.col("anime_id").isNull(), F.array(F.lit("not_null:anime_id"))).otherwise(
        F.array().cast("array<string>")
    )


def promote_stats(staging: DataFrame, history: DataFrame) -> Promotion:
    """Unseen counter states of staged documents; documents with a failed counter are held back."""
    parsed = _counters_with_doc(staging)
    value_reasons = F.when(F.col("_bad_json"), F.array(F.lit("bad_json"))).otherwise(
        F.transform("bad", lambda c: F.concat(F.lit("bad_value:"), c))
    )
    checked = parsed.withColumn("reasons", F.concat(_missing_key(), value_reasons))
    held = [F.col("anime_id"), F.col("load_date")]
    return Promotion(checked, history, COUNTER_HISTORY_KEY, COUNTER_HISTORY.fieldNames(), held)


def promote_scores(staging: DataFrame, history: DataFrame) -> Promotion:
    """Unseen bucket states of staged documents.

    Documents with NULL or unparseable text, or without a ``scores`` array, are held back whole
    (one row with a NULL position); elements with a failed member are held back one by one;
    an empty array gives nothing. Counter problems do not matter here.
    """
    docs = _staged_buckets(staging).select(
        "anime_id", "load_date", "_bad_json", "_buckets",
        F.posexplode_outer("_buckets").alias("pos", "_el"),
    ).where(F.col("_buckets").isNull() | F.col("pos").isNotNull())
    keep = ["anime_id", "load_date", "_bad_json", "_buckets", "pos", "_el"]
    ints = _integer_members(docs, "_el", ["score", "votes"], keep)
    values = ints.select(
        *keep[:-1], "score", "votes", json_double(json_member(F.col("_el"), "percentage")).alias("percentage")
    )
    member_failures = F.filter(
        F.array(*[F.when(F.col(m).isNull(), F.lit(f"bad_value:{m}")) for m in BUCKET_MEMBERS]),
        lambda x: x.isNotNull(),
    )
    reasons = F.concat(
        _missing_key(),
        F.when(F.col("_bad_json"), F.array(F.lit("bad_json")))
        .when(F.col("_buckets").isNull(), F.array(F.lit("bad_scores")))
        .otherwise(member_failures),
    )
    checked = evaluate_once(
        values.select(
            "anime_id", "load_date", F.col("pos").cast("int").alias("pos"), "score", "votes",
            "percentage", reasons.alias("reasons"),
        )
    )
    held = [F.col("anime_id"), F.col("load_date"), F.col("pos")]
    return Promotion(checked, history, SCORE_HISTORY_KEY, SCORE_HISTORY.fieldNames(), held)


def _element_rules(element: Column) -> Column:
    """Rule names an element of a bucket array breaks (score and votes by the integer rule,
    percentage as any JSON number)."""
    failures = [
        F.when(json_int(json_member(element, m)).isNull(), F.lit(f"bad_value:{m}"))
        for m in ("score", "votes")
    ] + [F.when(json_double(json_member(element, "percentage")).isNull(), F.lit("bad_value:percentage"))]
    return F.filter(F.array(*failures), lambda x: x.isNotNull())


def constraint_report(title_staging: DataFrame, stat_staging: DataFrame) -> DataFrame:
    """Staging rows (elements for bucket members) that would break a history rule, counted per
    target table and rule; rules without violations are left out.

    Each staged statistics document is parsed once: its counter failures, its document-level
    failure and its elements' failures become one array of (target, rule) per row.
    """
    titles = _checked_titles(title_staging).select(
        F.explode(F.transform("reasons", lambda r: F.struct(F.lit("all_anime").alias("target"), r.alias("rule")))).alias("v")
    )

    parsed = stat_staging.select(
        "anime_id", "load_date", parse_document(F.col("scores")).alias("_doc")
    ).select(
        "anime_id",
        "load_date",
        "_doc",
        F.col("_doc").isNull().alias("_bad_json"),
        F.try_variant_get(F.col("_doc"), "$.scores", "array<variant>").alias("_buckets"),
    )
    values = _integer_members(parsed, "_doc", COUNTERS, ["_bad_json", "_buckets"])

    def tagged(target: str, rules):
        return F.transform(rules, lambda r: F.struct(F.lit(target).alias("target"), r.alias("rule")))

    counter_failures = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"bad_value:{c}")) for c in COUNTERS]),
        lambda x: x.isNotNull(),
    )
    element_failures = F.flatten(F.transform("_buckets", _element_rules))
    rules = F.when(
        F.col("_bad_json"),
        F.array(
            F.struct(F.lit("anime_stats").alias("target"), F.lit("bad_json").alias("rule")),
            F.struct(F.lit("anime_scores").alias("target"), F.lit("bad_json").alias("rule")),
        ),
    ).otherwise(
        F.concat(
            tagged("anime_stats", counter_failures),
            F.when(
                F.col("_buckets").isNull(),
                F.array(F.struct(F.lit("anime_scores").alias("target"), F.lit("bad_scores").alias("rule"))),
            ).otherwise(tagged("anime_scores", element_failures)),
        )
    )
    stats = values.select(F.explode(rules).alias("v"))
    return (
        titles.unionByName(stats)
        .groupBy(F.col("v.target").alias("target"), F.col("v.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
