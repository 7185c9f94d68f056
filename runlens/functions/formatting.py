"""Display forms used by the job reports, as native column expressions.

Each function maps columns to a column, so formatting runs inside whole-stage code
generation on the executors and never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"
NO_TAGS = "—"  # em dash shown when a job has no tags

# Status icons printed before a run's status: check mark, cross, stopwatch (with the
# emoji variation selector), no-entry sign, and a question mark for anything else.
STATUS_ICONS = {
    "SUCCESS": "✅",
    "FAILED": "❌",
    "TIMEDOUT": "⏱️",
    "CANCELLED": "\U0001f6ab",
}
UNKNOWN_ICON = "❓"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a lambda variable.

    Inside higher-order functions a referenced expression is evaluated again for every
    element; binding it to a lambda variable first keeps it to one evaluation per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def minute_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` as on the clock, whatever the session's time zone; NULL stays NULL."""
    return F.substring(_c(ts).cast("string"), 1, 16)


def format_timestamp(ts: Column | str, suffix: str = " UTC") -> Column:
    """``yyyy-MM-dd HH:mm UTC``; NULL gives ``N/A``."""
    return F.coalesce(F.concat(minute_text(ts), F.lit(suffix)), F.lit(NA))


def format_duration(seconds: Column | str) -> Column:
    """``1h 0m 5s``, ``2m 3s`` or ``7s``; hours never roll into days; NULL gives ``N/A``."""
    s = _c(seconds).cast("bigint")
    h = F.floor(s / F.lit(3600)).cast("bigint")
    m = F.floor((s % 3600) / F.lit(60)).cast("bigint")
    sec = s % 60
    return (
        F.when(s.isNull(), F.lit(NA))
        .when(h > 0, F.concat(h.cast("string"), F.lit("h "), m.cast("string"), F.lit("m "), sec.cast("string"), F.lit("s")))
        .when(m > 0, F.concat(m.cast("string"), F.lit("m "), sec.cast("string"), F.lit("s")))
        .otherwise(F.concat(sec.cast("string"), F.lit("s")))
    )


def status_icon(status: Column | str) -> Column:
    """The icon printed before a status; unknown or NULL statuses get a question mark."""
    st = _c(status)
    expr = None
    for name, icon in STATUS_ICONS.items():
        expr = F.when(st == name, F.lit(icon)) if expr is None else expr.when(st == name, F.lit(icon))
    return expr.otherwise(F.lit(UNKNOWN_ICON))


def or_default(text: Column | str, default: str = NA) -> Column:
    """Replace NULL and the empty string with ``default``."""
    return F.coalesce(F.nullif(_c(text), F.lit("")), F.lit(default))


def escape_cell(text: Column | str, width: int = 120) -> Column:
    """Backslash-escape ``|`` and then cut to ``width`` characters; NULL gives ''.

    Escaping before cutting is what the reports do, so a cut can leave a lone backslash.
    """
    escaped = F.replace(_c(text), F.lit("|"), F.lit("\\|"))
    return F.coalesce(F.substring(escaped, 1, width), F.lit(""))


def document_name(name: Column | str, job_id: Column | str) -> Column:
    """Report file name: spaces to ``_``, ``/`` to ``-``, lower case, then ``__<id>.md``."""
    safe = F.lower(F.translate(_c(name), " /", "_-"))
    return F.concat(safe, F.lit("__"), _c(job_id).cast("string"), F.lit(".md"))


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(_c(path), r"([^/]*)\z", 1)


# A report file name ends in two underscores, ASCII digits and a lower-case ``.md``.
ID_SUFFIX = r"__([0-9]+)\.md\z"


def parse_document_name(path: Column | str) -> tuple[Column, Column]:
    """Recover ``(job_id, job_name)`` from a report path.

    The id is the digits of a ``__<digits>.md`` ending (NULL without one); the name is the
    rest of the base name with each ``_`` turned into a space. The mapping is lossy, so
    callers join to jobs on the id only.
    """
    base = base_name(path)
    digits = F.regexp_extract(base, ID_SUFFIX, 1)
    job_id = F.when(digits != "", digits).try_cast("bigint")
    stem = F.when(digits != "", F.regexp_replace(base, ID_SUFFIX, "")).otherwise(base)
    return job_id, F.translate(stem, "_", " ")


def snippet(text: Column | str, width: int = 200) -> Column:
    """The first ``width`` characters with each newline turned into a space."""
    return F.translate(F.substring(_c(text), 1, width), "\n", " ")


def parse_tags(tags: Column | str) -> Column:
    """Parse a JSON object text into a string map, tolerating bad input.

    NULL, empty or malformed text and valid JSON that is not an object give an empty map.
    For a repeated key the last value wins and the key keeps its first position, as a JSON
    reader that fills a dictionary would do. Non-string values keep their JSON text.
    """
    # As the only element of an array, so that text after the object makes the whole malformed.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), _c(tags), F.lit("]")), "array<map<string,string>>", strict)
    entries = F.coalesce(F.when(F.size(parsed) == 1, F.map_entries(F.get(parsed, F.lit(0)))), F.array().cast("array<struct<key:string,value:string>>"))

    def dedupe(es: Column) -> Column:
        keys = F.array_distinct(F.transform(es, lambda e: e["key"]))
        values = F.transform(
            keys,
            lambda k: F.coalesce(F.element_at(F.filter(es, lambda e: e["key"] == k), -1)["value"], F.lit("null")),
        )
        return F.map_from_arrays(keys, values)

    return let(entries, dedupe)


def format_tags(tags_map: Column | str) -> Column:
    """Back-ticked ``key:value`` pairs joined by ``, `` in key order; no pairs gives an em dash."""
    entries = F.map_entries(_c(tags_map))
    text = F.array_join(F.transform(entries, lambda e: F.concat(F.lit("`"), e["key"], F.lit(":"), e["value"], F.lit("`"))), ", ")
    return F.when(F.size(entries) > 0, text).otherwise(F.lit(NO_TAGS))
