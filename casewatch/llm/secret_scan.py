"""Finds credentials in texts by their form and by the entropy of their characters.

Three patterns cover assigned passwords, access keys and hexadecimal digests.
Other long strings are candidates for the entropy rule: a window slides over
the string, and the Shannon entropy inside it follows from character counts
that each step changes by one character in and one out. The entropy that counts
as random depends on the string's class of characters. Everything here is
built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.expressions import let
from casewatch.llm.storage import corpus_table

#: Kinds of findings, in the order in which those with equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: Strings that the entropy rule looks at.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: (class, its strings, least entropy in bits of some window), the first that matches decides.
CLASSES = (("digits", r"^[0-9]+$", 3.2), ("hex", r"^[0-9A-Fa-f]+$", 3.3), ("mixed", r"", 3.8))
#: Long strings that are no secrets: words and numbers, also joined by signs, and UUIDs.
#: The possessive repetition keeps the matcher's stack flat however many parts a string has.
ALLOWED = (r"^[/+=_-]*+(?:(?:[A-Za-z]?[a-z]++|[A-Z]++|[0-9]{1,8})(?:[/+=_-]++|$))*+$",
           r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$")
#: Windows of a string that are judged together; a long string is looked at only up to the first that is random.
STRETCH = 512


def spans_of(text: Column, pattern: str, kind: str, wanted) -> Column:
    """Spans (start, kind, end) of the matches that ``wanted(match, i)`` holds for, in code points.

    The text between matches and the matches themselves add up to positions.
    """
    def place(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

        def step(acc: Column, x: Column) -> Column:
            begin = acc["at"] + F.length(x["gap"])
            end = begin + F.length(x["found"])
            span = F.array(F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
            return F.struct(end.alias("at"), F.when(x["ok"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        steps = let(between, lambda gaps: F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("found"), wanted(m, i).alias("ok"))))
        return F.aggregate(steps, start, step, lambda acc: acc["spans"])

    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, nothing).otherwise(place(found)))


def highest_entropy(codes: Column) -> Column:
    """The highest Shannon entropy, in bits, of WINDOW neighbours among an array of ASCII ``codes``.

    With counts c in a window of w characters it is log2(w) - sum(c log2 c) / w.
    """
    weight = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def step(acc: Column, x: Column) -> Column:
        into, out = x["into"], x["out"]
        counts = F.transform(acc["counts"], lambda c, k: c + F.when(k == into, 1).otherwise(0) - F.when(k == out, 1).otherwise(0))
        # Only the counts of these two characters change; nothing does if they are the same.
        gained = F.get(acc["counts"], into)
        lost = F.get(acc["counts"], out)
        change = F.when(into == out, 0.0).otherwise(
            weight(gained + 1) - weight(gained) + F.when(out >= 0, weight(lost - 1) - weight(lost)).otherwise(0.0))
        total = acc["total"] + change
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(x["full"], F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"))

    moves = F.transform(codes, lambda c, i: F.struct(c.alias("into"), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1)).alias("out"), (i >= WINDOW - 1).alias("full")))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    return F.aggregate(moves, start, step, lambda acc: F.log2(F.lit(float(WINDOW))) - acc["least"] / WINDOW)


def looks_random(string: Column) -> Column:
    """Whether some window of a candidate reaches its class's entropy and no allowed form matches."""
    allowed, least = F.lit(False), F.lit(CLASSES[-1][2])
    for form in ALLOWED:
        allowed = allowed | string.rlike(form)
    for _, form, bits in reversed(CLASSES[:-1]):
        least = F.when(string.rlike(form), bits).otherwise(least)

    def some_stretch(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(codes) - WINDOW + 1, F.lit(1)), F.lit(STRETCH))
        return F.exists(starts, lambda at: let(F.slice(codes, at, STRETCH + WINDOW - 1), highest_entropy) >= least)

    codes = F.transform(F.split(string, ""), F.ascii)
    return F.when(allowed, False).otherwise(let(codes, some_stretch))


def secrets(text: Column) -> Column:
    """All findings of a text as an array of (start, kind, end), ordered; a NULL text has none.

    Pattern findings of different kinds may overlap. An entropy finding stands
    only where no pattern already found something.
    """
    text = F.coalesce(text, F.lit(""))
    values = lambda t: F.regexp_extract_all(t, F.lit(ASSIGN), F.lit(2))
    always = lambda m, i: F.lit(True)

    def by_form(t: Column) -> Column:
        assigned = F.when(t.rlike(ASSIGN), let(values(t), lambda v: spans_of(t, ASSIGN, "assign", lambda m, i: F.length(F.get(v, i)) >= 12)))
        nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        return F.concat(F.coalesce(assigned, nothing), spans_of(t, ACCESS, "access", always), spans_of(t, HEX, "hex", always))

    def add(t: Column) -> Column:
        random = spans_of(t, CANDIDATE, "entropy", lambda m, i: looks_random(m))
        return let(by_form(t), lambda base: F.concat(base, F.filter(random, lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))))

    return F.sort_array(let(text, add))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """``text`` with each finding, or run of overlapping findings, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when((s["start"] >= acc["at"]), gap).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate(found, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings in every document, counted by kind and listed by position."""
    found = corpus_table(spark, source_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
