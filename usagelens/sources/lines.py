"""Parsers for raw text lines: daily readings, hourly page views, keyed export.

Input is a DataFrame of ``(source_file, line_no, value)``, one row per line.
Lines are split on every ``;`` with no quoting, escaping or trimming; the CSV
reader is not used because it honours quotes and, once columns are pruned,
lets lines with the wrong field count through.

Malformed lines are handled by ``on_malformed``:

``"drop"``   keep only well-formed lines (the quarantine functions list the rest)
``"fail"``   stop the job at the first malformed line met, naming file and line

In fail mode the error is raised inside the expression that produces the
field array, so column pruning or filter reordering cannot skip the check;
the job fails with a Spark error whose message starts with ``MalformedLine``
and names the file and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FIELDS = ["status", "station", "field_2", "field_3", "ts", "bikes_available", "field_6"]
PAGEVIEW_FIELDS = ["project", "page", "lang", "views"]

# Signed ASCII integer text; the length check happens in the cast.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Exactly dd-MM-yyyy HH:mm:ss with ASCII digits.
_READING_TS = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Keyed export line: key, TAB, (page,views) where views follows the last comma.  A page
# name may hold any character, line separators such as U+0085 and U+2028 included.
_KEYED_LINE = r"(?s)^([^\t]*)\t\((.*),([+-]?[0-9]+)\)\z"


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")


def strip_one_cr(value: str | Column = "value") -> Column:
    """The line without one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Split on every ``;``; an empty line gives one empty field."""
    return F.split(text, ";", -1)


def parse_int(text: Column, sql_type: str, trim: str = "spaces") -> Column:
    """Integer from text that is, after trimming, an optional sign and ASCII digits.

    Out-of-range values and anything else become null.  ``trim`` is ``"spaces"``
    (only the space character) or ``"whitespace"`` (any white space).
    """
    if trim == "spaces":
        t = F.regexp_replace(text, r"^ +| +$", "")
    else:
        t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(_INTEGER_TEXT), t).try_cast(sql_type)


def parse_reading_ts(text: Column) -> Column:
    """Zone-free timestamp from exactly ``dd-MM-yyyy HH:mm:ss``; null otherwise.

    The text is reordered to ISO form and cast, so impossible dates
    (``31-02-2017``), hour 24 and minute or second 60 become null.
    """
    iso = F.regexp_replace(text, _READING_TS, "$3-$2-$1 $4:$5:$6")
    return F.when(text.rlike(_READING_TS), iso).try_cast("timestamp_ntz")


def _with_fields(lines: DataFrame, n_fields: int, on_malformed: str, what: str,
                 strip_cr: bool) -> DataFrame:
    _check_mode(on_malformed)
    text = strip_one_cr("value") if strip_cr else F.col("value")
    parts = split_fields(text)
    if on_malformed == "fail":
        parts = F.when(F.size(parts) == n_fields, parts).otherwise(
            F.raise_error(F.format_string(
                "MalformedLine: %s line %s of %s has %s fields, expected %s: %s",
                F.lit(what), F.col("line_no").cast("string"), F.col("source_file"),
                F.size(parts).cast("string"), F.lit(str(n_fields)), F.col("value"))))
        return lines.withColumn("_parts", parts)
    return lines.withColumn("_parts", parts).where(F.size("_parts") == n_fields)


def parse_reading_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Typed readings from raw daily-file lines.

    A line is well-formed when, after removing one trailing carriage return,
    it has exactly seven fields.  ``status`` and ``bikes_available`` become
    integers when the space-trimmed text is a signed 32-bit integer, ``ts``
    when it is exactly ``dd-MM-yyyy HH:mm:ss``; otherwise null, never dropping
    the row.  Other fields stay as written.  Result columns: ``source_file``,
    ``line_no``, then the seven typed fields.
    """
    df = _with_fields(lines, 7, on_malformed, "readings", strip_cr=True)
    return df.select("source_file", "line_no", *_reading_columns(F.col("_parts")))


def _reading_columns(p: Column) -> list[Column]:
    return [
        parse_int(F.get(p, 0), "int").alias("status"),
        F.get(p, 1).alias("station"),
        F.get(p, 2).alias("field_2"),
        F.get(p, 3).alias("field_3"),
        parse_reading_ts(F.get(p, 4)).alias("ts"),
        parse_int(F.get(p, 5), "int").alias("bikes_available"),
        F.get(p, 6).alias("field_6"),
    ]


def sort_reading_lines(lines: DataFrame) -> DataFrame:
    """Every raw readings line once, parsed, with ``value``, ``fields`` and ``malformed``.

    Rows with ``malformed`` false are ``parse_reading_lines`` in drop mode, the
    others ``reading_line_quarantine``; their typed columns mean nothing.
    """
    parts = split_fields(strip_one_cr("value"))
    fields = F.size(parts).cast("int")
    return lines.select("source_file", "line_no", *_reading_columns(parts), "value", fields.alias("fields"),
                        (fields != 7).alias("malformed"))


def reading_line_quarantine(lines: DataFrame) -> DataFrame:
    """Raw readings lines that do not split into seven fields, with their field count."""
    n = F.size(split_fields(strip_one_cr("value")))
    return (lines.select("source_file", "line_no", "value", n.cast("int").alias("fields"))
            .where(F.col("fields") != 7))


def reading_line_checks(lines: DataFrame) -> DataFrame:
    """Every raw readings line with its well-formedness and parsed values (nulls where unusable)."""
    parts = split_fields(strip_one_cr("value"))
    ok = F.size(parts) == 7
    return lines.select(
        "source_file", "line_no",
        ok.alias("well_formed"),
        F.when(ok, F.get(parts, 1)).alias("station"),
        F.when(ok, parse_int(F.get(parts, 0), "int")).alias("status"),
        F.when(ok, parse_reading_ts(F.get(parts, 4))).alias("ts"),
        F.when(ok, parse_int(F.get(parts, 5), "int")).alias("bikes_available"),
    )


def _views_ok(text: Column) -> Column:
    return parse_int(text, "bigint", trim="whitespace")


def parse_pageview_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Typed page views from raw hourly-file lines ``project;page;lang;views``.

    Well-formed: exactly four fields and a views field that, trimmed of white
    space, is a signed integer fitting 64 bits.  Text fields are kept byte for
    byte; zero and negative views are kept.
    """
    df = _with_fields(lines, 4, on_malformed, "page-view", strip_cr=False)
    p = F.col("_parts")
    views = _views_ok(F.get(p, 3))
    if on_malformed == "fail":
        views = F.when(views.isNotNull() | F.get(p, 3).isNull(), views).otherwise(
            F.raise_error(F.format_string(
                "MalformedLine: page-view line %s of %s has bad views: %s",
                F.col("line_no").cast("string"), F.col("source_file"), F.col("value"))))
    out = df.select(
        "source_file", "line_no",
        F.get(p, 0).alias("project"),
        F.get(p, 1).alias("page"),
        F.get(p, 2).alias("lang"),
        views.alias("views"),
    )
    if on_malformed == "drop":
        out = out.where(F.col("views").isNotNull())
    return out


def pageview_line_quarantine(lines: DataFrame) -> DataFrame:
    """Raw page-view lines that cannot be loaded, with the reason ``fields`` or ``views``."""
    parts = split_fields(F.col("value"))
    reason = (F.when(F.size(parts) != 4, F.lit("fields"))
              .when(_views_ok(F.get(parts, 3)).isNull(), F.lit("views")))
    return (lines.select("source_file", "line_no", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def sort_pageview_lines(lines: DataFrame) -> DataFrame:
    """Every raw page-view line once, parsed, with ``value``, ``reason`` and ``malformed``.

    Rows with ``malformed`` false are ``parse_pageview_lines`` in drop mode, the
    others ``pageview_line_quarantine``; their typed columns mean nothing.
    """
    parts = split_fields(F.col("value"))
    views = _views_ok(F.get(parts, 3))
    reason = F.when(F.size(parts) != 4, F.lit("fields")).when(views.isNull(), F.lit("views"))
    return lines.select("source_file", "line_no", F.get(parts, 0).alias("project"), F.get(parts, 1).alias("page"),
                        F.get(parts, 2).alias("lang"), views.alias("views"), "value", reason.alias("reason"),
                        reason.isNotNull().alias("malformed"))


def parse_keyed_lines(lines: DataFrame, value: str = "value", on_malformed: str = "fail") -> DataFrame:
    """Parse ``project_lang<TAB>(page,views)`` lines back into columns.

    The key is the text before the first TAB; project is the key up to its
    first ``_`` and lang the rest.  Inside the outer parentheses the page is
    the text before the last comma, so pages holding commas or hyphens
    survive.  Lines that do not match the layout are rejected.
    """
    _check_mode(on_malformed)
    v = F.col(value)
    ok = v.rlike(_KEYED_LINE) & F.substring_index(v, "\t", 1).contains("_")
    if on_malformed == "fail":
        ok = F.when(ok, ok).otherwise(F.raise_error(F.concat(
            F.lit("MalformedLine: keyed line does not match project_lang<TAB>(page,views): "), v)))
    # One regular-expression check per line; the parts are then cut with
    # plain string functions: key before the first TAB, the inside of the
    # outer parentheses, and the views after its last comma.
    key = F.substring_index(v, "\t", 1)
    inner = F.substring(v, F.length(key) + 3, F.length(v) - F.length(key) - 3)
    views = F.substring_index(inner, ",", -1)
    page = F.substring(inner, 1, F.length(inner) - F.length(views) - 1)
    return (lines.where(ok)
            .select(F.substring_index(key, "_", 1).alias("project"),
                    F.substring(key, F.instr(key, "_") + 1, F.length(key)).alias("lang"),
                    page.alias("page"),
                    views.try_cast("bigint").alias("views")))
