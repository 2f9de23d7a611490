"""Licence scan: ordered signature rules over the words of a text.

A few hundred regular expressions name licences as people do: an SPDX line, a grant ("licensed under
the ..."), a titled licence or a bare name. Each has a keyword; a rule is tried only on texts that
hold its keyword, and texts without any licence word are not looked at further. Where detections
overlap, one that lies within a detection of higher priority, or within a longer one of the same
priority, is dropped: "lesser general public license" is no plain GPL.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names: label, keyword, and the ways to write the name, in lower-case words. Words are
# regular expressions; one that ends in "?" may be missing. All of an entry's names hold its keyword.
NAMES = [
    ("apache-1.1", "apache", ["apache software? 1 1", "apache licen[cs]e version? 1 1"]),
    ("apache-2.0", "apache", ["apache 2 0?", "apache licen[cs]e version? v?2 0?"]),
    ("apache-2.0", "asl", ["asl 2 0"]),
    ("mit", "mit", ["mit"]),
    ("mit", "expat", ["expat"]),
    ("mit-0", "mit", ["mit 0", "mit no attribution"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "simplified bsd", "freebsd"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "new bsd", "revised bsd", "modified bsd"]),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "original bsd"]),
    ("0bsd", "0bsd", ["0bsd"]),
    ("0bsd", "zero", ["zero clause bsd"]),
    ("isc", "isc", ["isc"]),
    ("zlib", "zlib", ["zlib", "zlib libpng"]),
    ("gpl-1.0", "gpl", ["gpl v?1 0?", "gplv1"]),
    ("gpl-2.0", "gpl", ["gpl version? v?2 0?", "gplv2"]),
    ("gpl-3.0", "gpl", ["gpl version? v?3 0?", "gplv3"]),
    ("gpl-2.0", "general", ["gnu? general public licen[cs]e version? v?2 0?"]),
    ("gpl-3.0", "general", ["gnu? general public licen[cs]e version? v?3 0?"]),
    ("lgpl", "lesser", ["gnu? lesser general public"]),
    ("lgpl", "library", ["gnu? library general public"]),
    ("lgpl-2.1", "lgpl", ["lgpl version? v?2 1"]),
    ("lgpl-3.0", "lgpl", ["lgpl version? v?3 0?", "lgplv3"]),
    ("agpl", "affero", ["gnu? affero general public"]),
    ("agpl-3.0", "agpl", ["agpl version? v?3 0?", "agplv3"]),
    ("gfdl", "documentation", ["gnu? free documentation"]),
    ("mpl-1.1", "mozilla", ["mozilla public licen[cs]e version? 1 1"]),
    ("mpl-2.0", "mozilla", ["mozilla public licen[cs]e version? 2 0"]),
    ("mpl-2.0", "mpl", ["mpl version? v?2 0"]),
    ("epl-2.0", "eclipse", ["eclipse public licen[cs]e version? v?2 0?"]),
    ("epl-1.0", "eclipse", ["eclipse public licen[cs]e version? v?1 0?"]),
    ("cddl", "distribution", ["common development and distribution"]),
    ("eupl", "european", ["european union public"]),
    ("artistic-2.0", "artistic", ["artistic licen[cs]e version? 2 0", "artistic 2 0"]),
    ("boost-1.0", "boost", ["boost software", "boost software licen[cs]e version? 1 0"]),
    ("unlicense", "unlicense", ["unlicense"]),
    ("wtfpl", "wtfpl", ["wtfpl"]),
    ("ofl-1.1", "font", ["sil? open font"]),
    ("odbl", "database", ["open database", "open data commons open database"]),
    ("postgresql", "postgresql", ["postgresql"]),
    ("python-2.0", "python", ["python software foundation"]),
    ("python-2.0", "psf", ["psf"]),
    ("cc0-1.0", "cc0", ["cc0", "cc0 1 0"]),
    ("cc-by-sa", "cc", ["cc by sa [1-4]? [05]?"]),
    ("cc-by-nd", "cc", ["cc by nd [1-4]? [05]?"]),
    ("cc-by-nc", "cc", ["cc by nc [1-4]? [05]?"]),
    ("cc-by-nc-sa", "cc", ["cc by nc sa [1-4]? [05]?"]),
    ("cc-by-nc-nd", "cc", ["cc by nc nd [1-4]? [05]?"]),
    ("cc-by-4.0", "cc", ["cc by 4 0"]),
    ("cc-by", "commons", ["creative commons attribution"]),
    ("cc-by-sa", "commons", ["creative commons attribution share alike", "creative commons attribution sharealike"]),
    ("cc-by-nc", "commons", ["creative commons attribution non commercial", "creative commons attribution noncommercial"]),
]
# What stands around a name, with the rule's priority.
FRAMES = [
    (4, "spdx licen[cs]e identifier {}"),
    (3, "licen[cs]ed under (the|an?)? {} licen[cs]e?"),
    (3, "(released|distributed|published|available) under (the|an?)? {} licen[cs]e?"),
    (3, "under the? (terms|conditions) of the? {} licen[cs]e?"),
    (2, "the? {} licen[cs]e"),
]
# Phrases that count wherever they stand, with their labels; rules of the lowest priority.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
OTHER_PHRASES = [
    ("public-domain", "domain", "(in|into|to) the public domain"),
    ("copyleft", "copyleft", "copyleft"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "permission", "without (the|our)? prior? written permission"),
]
PRIORITIES = 4
CONFIDENCE = [0.3, 0.7, 0.9, 1.0]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Any text that a rule can match has one of these.
GATE = (
    r"(?i)licen[cs]|reserved|copyleft|proprietary|permission|public domain|cc by"
    r"|(?:released|distributed|published|available) under|under (?:the )?(?:terms|conditions) of"
).replace(" ", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def rules() -> list[dict]:
    """All rules: label, keyword, priority and the regular expression over numbered words."""
    found = [
        {"label": label, "keyword": keyword, "priority": priority, "pattern": _pattern(frame.format(name))}
        for label, keyword, names in NAMES for name in names for priority, frame in FRAMES
    ]
    found += [
        {"label": label, "keyword": phrase.split()[0], "priority": 1, "pattern": _pattern(phrase)}
        for phrase, label in PHRASES.items()
    ]
    return found + [
        {"label": label, "keyword": keyword, "priority": 1, "pattern": _pattern(phrase)}
        for label, keyword, phrase in OTHER_PHRASES
    ]


def _pattern(phrase: str) -> str:
    """``phrase`` over words that are each followed by ``#``, their number and a blank."""
    words = [(word.removesuffix("?"), word.endswith("?")) for word in phrase.split()]
    return "(?<= )" + "".join(rf"(?:(?:{word})#\d+ )" + "?" * optional for word, optional in words)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Words are runs of digits, letters and non-ASCII characters, A-Z as a-z. n_base counts the places
    of the basic ``PHRASES``; first_word and last_word are the word numbers, from 0, where the first
    and the last of them start. labels adds those of the other rules. score is how sure the best
    detection is, from 0 (none) to 1 (an SPDX line). NULL texts count as empty: no words, no labels.
    Each row is judged on its own, so repeated rows and ids are kept. Needs no shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    gated = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(GATE), _plain_words(F.col("text"))).alias("words"),
    )
    phrases = {label: f" {phrase} " for phrase, label in PHRASES.items()}
    counts = [F.regexp_count("words", F.lit(f"(?<= ){phrase.strip()}(?= )")) for phrase in phrases.values()]
    firsts = [_words_in(F.substring_index("words", p, 1), p) for p in phrases.values()]
    lasts = [F.col("n_words") - _words_in(F.substring_index("words", p, -1), p) - len(p.split()) for p in phrases.values()]
    held = {label: F.contains("words", F.lit(p)) for label, p in phrases.items()}
    base = F.array_compact(F.array(*(F.when(has, F.lit(label)) for label, has in held.items())))
    nothing = F.from_json(F.lit('{"labels":[],"reach":[],"best":0}'), _STATE)
    found = gated.select(
        "doc_id", "n_words",
        F.coalesce(sum(counts[1:], counts[0]), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(F.when(has, n) for has, n in zip(held.values(), firsts))).cast("long").alias("first_word"),
        F.greatest(*(F.when(has, n) for has, n in zip(held.values(), lasts))).cast("long").alias("last_word"),
        F.coalesce(base, F.array().cast("array<string>")).alias("base"),
        F.coalesce(F.when(F.isnotnull("words"), _detections(F.col("words"))), nothing).alias("found"),
    )
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "found.labels")), ",").alias("labels"),
        F.element_at(F.array(*map(F.lit, [0.0, *CONFIDENCE])), F.col("found.best") + 1).alias("score"),
    )


def _plain_words(text: Column) -> Column:
    """The words in lower case, each between single blanks."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), SEPARATORS, " ")


def _words_in(part: Column, phrase: str) -> Column:
    """How many words a piece before or after ``phrase`` has (such a piece has a blank for each)."""
    return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))


_STATE = "labels array<string>, reach array<struct<end int, start int>>, best int"


def _detections(words: Column) -> Column:
    """The labels of the detections that none of higher priority or greater length covers."""
    split = F.split(F.trim(words), " ")
    numbered = F.concat(F.lit(" "), F.array_join(F.transform(split, lambda word, i: F.concat(word, F.lit("#"), i)), " "), F.lit(" "))
    known = F.from_json(F.lit(json.dumps(rules())), "array<struct<label string, keyword string, priority int, pattern string>>")

    def places(text: Column, rule: Column) -> Column:
        number = lambda match, pattern: F.regexp_extract(match, pattern, 1).cast("int")
        return F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda match: F.struct(
            number(match, r"#(\d+) ").alias("start"), (-number(match, r"#(\d+) $")).alias("minus_end"),
            (-rule["priority"]).alias("minus_priority"), rule["label"].alias("label"),
        ))

    def add(state: Column, place: Column) -> Column:
        # Places come by start, so one before covers this one if it reaches as far.
        end, priority = -place["minus_end"], -place["minus_priority"]
        own = F.element_at(state["reach"], priority)
        longer = (own["end"] > end) | ((own["end"] == end) & (own["start"] < place["start"]))
        higher = F.exists(F.slice(state["reach"], priority + 1, PRIORITIES), lambda reach: reach["end"] >= end)
        here = F.struct(end.alias("end"), place["start"].alias("start"))
        return F.struct(
            F.when(longer | higher, state["labels"])
            .otherwise(F.array_union(state["labels"], F.array(place["label"]))).alias("labels"),
            F.transform(state["reach"], lambda reach, i: F.when((i + 1 == priority) & (end > reach["end"]), here).otherwise(reach)).alias("reach"),
            F.greatest(state["best"], priority).alias("best"),
        )

    start = {"labels": [], "reach": [{"end": -1, "start": -1}] * PRIORITIES, "best": 0}
    # One element, so that the numbered text is made once for all rules.
    return F.transform(F.array(numbered), lambda text: F.aggregate(
        F.array_sort(F.flatten(F.transform(
            F.filter(known, lambda rule: F.contains(text, rule["keyword"])), lambda rule: places(text, rule)
        ))),
        F.from_json(F.lit(json.dumps(start)), _STATE), add,
    ))[0]
