"""Credentials inside documents: known patterns, and strings that look random.

Three patterns find assigned passwords and keys, access ids and long hex strings.
Other long tokens are tried with a battery of randomness tests on the alphabet
they seem to be written in: uniform use of the alphabet (chi-squared), the number
of runs, and correlation between neighbours.  A token counts as random unless the
battery rejects it.  Rejections are controlled per length class over all documents
(Benjamini-Hochberg), so that few truly random strings are thrown out, whatever
their length.

All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.arrays import let, overlaps, starts_of
from usagelens.llm.text import checkpointed, documents

_ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = r"(AKIA[A-Z0-9]{14,})"
_HEX = r"([0-9a-f]{16,})"
_TOKEN = r"([A-Za-z0-9+/_-]{20,})"
#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "random")
#: Encodings by the characters that a token may have, in the order of their values; the first that fits is taken.
ENCODINGS = {
    "0123456789abcdef": r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$",
    "abcdefghijklmnopqrstuvwxyz234567": r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+$",
    "0123456789abcdefghijklmnopqrstuvwxyz": r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$",
    "0123456789ABCDEF": r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_": r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9_-]+$",
}
_SPAN = "struct<start:int,kind:int,end:int>"
_CELLS = 8
_STEPS = 20  # steps of the p-value grid per power of ten


def _matches(text: Column, pattern: str, group: int, kind: int, least: int = 0) -> Column:
    """Spans of all matches whose ``group`` has at least ``least`` characters, with the group's text.

    Text between the matches and the matches themselves give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("before"),
                         whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["before"])
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(part["whole"])).alias("end"), part["value"].alias("value"))

    found = let(parts, lambda p: F.zip_with(p, starts_of(F.transform(p, lambda x: F.length(x["before"]) + F.length(x["whole"]))), span))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, good to 0.0002)."""
    return 1 / (1 + F.exp(F.greatest(F.least(z * (1.5976 + 0.07056 * z * z), F.lit(600.0)), F.lit(-600.0))))


def randomness_p_value(token: Column) -> Column:
    """How well a token fits random characters of its inferred encoding; null when no encoding fits.

    The smallest of three p-values, times three: chi-squared over eight parts of
    the alphabet, runs above and below its middle, and lag-one correlation.
    """
    alphabet = reduce(lambda rest, e: F.when(token.rlike(e[1]), F.lit(e[0])).otherwise(rest),
                      reversed(ENCODINGS.items()), F.lit(None).cast("string"))
    chars = F.filter(F.split(token, ""), lambda c: c != "")

    def battery(values: Column, letters: Column) -> Column:
        n = F.size(values).cast("double")
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
        share = lambda c: (F.ceil((c + 1) * letters / _CELLS) - F.ceil(c * letters / _CELLS)) / letters  # of the letters, in part c
        cells = F.transform(F.sequence(F.lit(0), F.lit(_CELLS - 1)), lambda c: F.pow(
            F.size(F.filter(values, lambda v: F.floor(v * _CELLS / letters) == c)), F.lit(2.0)) / share(c))
        freedom = _CELLS - 1
        chi = total(cells) / n - n
        # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
        uniform = (F.cbrt(chi / freedom) - (1 - 2 / (9 * freedom))) / (2 / (9 * freedom)) ** 0.5

        neighbours = F.arrays_zip(F.slice(values, F.lit(1), F.size(values) - 1).alias("a"),
                                  F.slice(values, F.lit(2), F.size(values) - 1).alias("b"))
        upper = F.size(F.filter(values, lambda v: v * 2 >= letters)).cast("double")
        both = 2 * upper * (n - upper)
        runs = 1 + F.size(F.filter(neighbours, lambda p: (p["a"] * 2 >= letters) != (p["b"] * 2 >= letters)))
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
        alternation = F.abs(runs - both / n - 1) / spread

        serial = let(total(values) / n, lambda mean: F.abs(
            total(F.transform(neighbours, lambda p: (p["a"] - mean) * (p["b"] - mean)))
            / F.greatest(total(F.transform(values, lambda v: (v - mean) * (v - mean))), F.lit(1e-9)) + 1 / n) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(_normal_tail(uniform), 2 * _normal_tail(alternation), 2 * _normal_tail(serial)))

    values = lambda letters: F.transform(chars, lambda c: (F.instr(letters, c) - 1).cast("double"))
    return let(alphabet, lambda letters: F.when(letters.isNotNull(), let(
        values(letters), lambda v: battery(v, F.length(letters).cast("double")))))


def _rejection_levels(tokens: DataFrame, rate: float) -> dict[int, float]:
    """Per length class, the p-value up to which tokens are rejected at the false-discovery rate ``rate``.

    P-values are counted on a fixed grid, so a few hundred counts per class settle it.
    """
    level = F.least(F.lit(20 * _STEPS), F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * _STEPS)).cast("int")
    counts = tokens.groupBy("size_class", level.alias("level")).count().collect()
    levels: dict[int, float] = {}
    for size_class in {c.size_class for c in counts}:
        own = sorted(((c.level, c["count"]) for c in counts if c.size_class == size_class), reverse=True)
        total, so_far = sum(n for _, n in own), 0
        for grid, n in own:
            so_far += n
            if 10 ** (-grid / _STEPS) <= rate * so_far / total:
                levels[size_class] = 10 ** (-grid / _STEPS)
    return levels


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Credentials and random-looking strings in each document.

    Returns per row ``doc_id`` and ``spans``: structs of ``start``, ``kind`` (index in
    ``KINDS``) and ``end`` (code points, end exclusive), by start, then kind.  Random
    strings appear only outside the spans of the patterns.  Null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    patterns = [(_ASSIGN, 2, 12), (_ACCESS, 1, 0), (_HEX, 1, 0)]
    by_kind = [plain(_matches(text, pattern, group, kind, least)).cast(f"array<{_SPAN}>").alias(KINDS[kind])
               for kind, (pattern, group, least) in enumerate(patterns)]
    found = docs.select("doc_id", *by_kind, _matches(text, _TOKEN, 1, 3).alias("tokens")).withColumn("base", F.concat(*KINDS[:3]))
    free = F.filter("tokens", lambda t: ~reduce(Column.__or__, (overlaps(F.col(kind), t["start"], t["end"]) for kind in KINDS[:3])))
    tried = F.transform(free, lambda t: F.struct(
        t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end"),
        F.floor(F.log2(F.length(t["value"]))).cast("int").alias("size_class"), randomness_p_value(t["value"]).alias("p")))
    rows = checkpointed(found.select("doc_id", "base", F.filter(tried, lambda t: t["p"].isNotNull()).alias("tokens")))

    levels = _rejection_levels(rows.select(F.inline("tokens")), rate)
    level = F.lit(0.0)
    accepted = lambda t: t["p"] > reduce(lambda rest, c: F.when(t["size_class"] == c[0], F.lit(c[1])).otherwise(rest), levels.items(), level)
    added = plain(F.filter("tokens", accepted)).cast(f"array<{_SPAN}>")
    return rows.select("doc_id", F.array_sort(F.concat("base", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each pattern it holds, and where they and random strings stand."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"))
