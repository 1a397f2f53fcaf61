"""Personal data: exact patterns, and identifiers that only their context gives away.

Four patterns find well-formed addresses, network addresses, cards and phone
numbers. These are seeds: the words that stand before them become lexical
patterns. Patterns and the identifiers they introduce form a graph, which is
scored in turns: a pattern is as good as the identifiers that follow it, an
identifier as likely personal as the patterns before it. Identifiers that no
exact pattern accepts but trusted words introduce are added.

Everything is built from Spark SQL functions. The patterns start only where a
run of their characters starts and never backtrack, so long texts take linear
time; this finds the same matches as the plain patterns do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Something that may be an identifier: an address without a dot, or seven digits and more.
CANDIDATE = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+|[+(]?[0-9](?<![0-9][0-9])(?:[ ().-]{0,2}+[0-9]){6,}+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Characters before an identifier in which its context word is looked for.
CONTEXT = 60
# A pattern or identifier is trusted from this score on; a pattern also needs this many trusted identifiers.
TRUSTED, LEAST_SEEDS = 0.8, 3


def running_sums(numbers: Column) -> Column:
    """The sum of an array's numbers up to each, by adding sums of ever longer runs."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(sums, lambda total, at: total + F.coalesce(
        F.get(sums, at - F.call_function("shiftleft", F.lit(1), step)), F.lit(0))))


def located(text: Column, pattern: str) -> Column:
    """(start, end, value, before) of each match, in code points; ``before`` is the text just ahead."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, F.split(text, pattern, -1), lambda v, gap: F.struct(v.alias("value"), gap.alias("gap")))

    def placed(matches: Column) -> Column:
        ends = running_sums(F.transform(matches, lambda m: F.char_length(m["gap"]) + F.char_length(m["value"])))
        return F.zip_with(matches, ends, lambda m, end: F.struct(
            (end - F.char_length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"),
            F.right(m["gap"], F.lit(CONTEXT)).alias("before")))

    # The last gap follows the last match and has no value. Matches are named once, so that they are looked for once.
    matched = F.array(F.filter(pairs, lambda p: p["value"].isNotNull()))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.get(F.transform(matched, placed), F.lit(0))) \
        .otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def overlaps(spans: Column, span: Column) -> Column:
    """Whether one of ``spans``, in order and apart from each other, overlaps ``span``."""
    def halve(low_high: Column, _: Column) -> Column:
        low, high = low_high["low"], low_high["high"]
        middle = F.floor((low + high) / 2).cast("int")
        later = (low < high) & (F.get(spans, middle)["end"] <= span["start"])
        return F.struct(F.when(later, middle + 1).otherwise(low).alias("low"),
                        F.when(later | (low >= high), high).otherwise(middle).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))
    first = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda s: s["low"])
    return F.coalesce(F.get(spans, first)["start"] < span["end"], F.lit(False))


def luhn_holds(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), luhn_holds(digits))
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _exact(rank: int, kind: str) -> Column:
    """(rank, start, end) of the matches in column ``kind`` that pass their check."""
    return F.transform(F.filter(kind, lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end")))


def _discovered(rows: DataFrame) -> DataFrame:
    """(row, found): spans of identifiers that trusted words introduce, from ``rows`` (row, candidates).

    Identifiers that one turn trusts are seeds of the next, until a turn finds no more.
    """
    places = rows.select("row", F.inline("candidates")).where("word <> ''")
    graph = materialize(places.groupBy("word", "value", "kind").agg(F.count("*").alias("n")), "context_graph")
    kinds = range(len(KINDS))
    seeded = [F.when(F.col("kind") == k, 1.0).otherwise(0.0) for k in kinds]
    scored = graph.select("*", *(s.alias(f"s{k}") for k, s in zip(kinds, seeded)))
    highest, known = F.greatest(*(f"v{k}" for k in kinds)), -1
    while True:
        words = scored.groupBy("word").agg(
            *((F.sum(F.col("n") * F.col(f"s{k}")) / (F.sum("n") + 1)).alias(f"w{k}") for k in kinds),
            F.count_if(F.greatest(*(f"s{k}" for k in kinds)) >= TRUSTED).alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
        # Only identifiers without a kind change; a word vouches for as many places as it introduces them.
        unknown = graph.where("kind < 0").join(words, "word", "left").groupBy("value").agg(
            *((F.sum(F.col("n") * F.coalesce(F.col(f"w{k}"), F.lit(0.0))) / F.sum("n")).alias(f"v{k}") for k in kinds))
        unknown = materialize(unknown, "context_scores")
        before, known = known, unknown.where(highest >= TRUSTED).count()
        if known <= before:
            break
        scored = graph.join(unknown, "value", "left").select(
            "word", "value", "kind", "n",
            *(F.when(F.col("kind") >= 0, s).otherwise(F.coalesce(F.col(f"v{k}"), F.lit(0.0))).alias(f"s{k}")
              for k, s in zip(kinds, seeded)))
    best = F.array_max(F.array(*(F.struct(F.col(f"v{k}").alias("score"), F.lit(k).alias("rank")) for k in kinds)))
    trusted = unknown.select("value", best.alias("best")).where(F.col("best.score") >= TRUSTED)
    return places.where("kind < 0").join(trusted, "value").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct((F.col("best.rank") + len(KINDS)).alias("rank"), "start", "end"))).alias("found"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; spans are (rank, start, end), sorted.

    Ranks count in KINDS; an identifier found by its context has the rank of
    its likeliest kind plus the number of kinds. Exact matches are taken from
    the left, do not overlap within a kind, and are dropped if they fail their
    check. Null and empty texts have no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("doc_id"), *(located(body, PATTERNS[k]).alias(k) for k in KINDS),
                        located(body, CANDIDATE).alias("candidate"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "candidate",
                         *(_exact(rank, kind).alias(kind) for rank, kind in enumerate(KINDS)))

    def described(span: Column) -> Column:
        kind = F.coalesce(*(F.when(overlaps(F.col(k), span), rank) for rank, k in enumerate(KINDS)), F.lit(-1))
        word = F.lower(F.regexp_extract(span["before"], r"(\p{L}++)[^\p{L}\s]*+\s*+$", 1))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
                        word.alias("word"), kind.alias("kind"))

    rows = materialize(found.select("row", "doc_id", F.concat(*KINDS).alias("exact"),
                                    F.transform("candidate", described).alias("candidates")), "personal_data")
    more = _discovered(rows.where("size(candidates) > 0").select("row", "candidates"))
    return rows.join(more, "row", "left").select(
        "doc_id", F.concat("exact", F.coalesce("found", F.array().cast("array<struct<rank:int,start:int,end:int>>"))).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, *(f"likely_{k}" for k in KINDS))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
