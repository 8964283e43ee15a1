"""Personal data in text: find it, score it, mask it.

For each kind of data a regular expression proposes spans.  A check then
confirms them: value ranges for IP addresses, Luhn's checksum for payment
cards, the mod-97 checksum for bank accounts, digit counts for phones.  Each
span gets a score from its kind, raised when one of the kind's context words
stands close to it; spans that score under ``MIN_SCORE`` are dropped.  Kinds
that their form alone identifies start at that score; the others need context.

Everything is built from column functions.  Null text has no spans and stays
null when masked; offsets count code points and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables

MIN_SCORE = 0.6
CONTEXT_BONUS = 0.4
#: Characters before and after a span in which a context word counts.
CONTEXT_CHARS = 40
#: Proposed spans have four characters or more, so no more of them lie that close.
NEIGHBOURS = CONTEXT_CHARS // 4

#: Spans whose offsets are summed up together.
BLOCK = 200
SPAN = "struct<start:int,end:int,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _any(_: Column) -> Column:
    return F.lit(True)


def ip_parts_fit(value: Column) -> Column:
    """Every dotted part is at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def luhn(value: Column) -> Column:
    """The digits pass Luhn's checksum: every second one from the right counts
    double, with its own digits summed."""
    def worth(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(_digits(value)), ""), worth)
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(value: Column) -> Column:
    """The account number, its first four characters moved to the end and
    letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        worth = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (rest * F.when(worth > 9, 100).otherwise(10) + worth) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``check`` confirms, ``score`` is the score without
    context and ``context`` the pattern of words that raise it."""

    pattern: str
    context: str
    score: float = MIN_SCORE
    check: Callable[[Column], Column] = _any
    #: A character that every span has; without it there is nothing to search for.
    mark: str = ""

    def in_text(self, text: Column, digits: Column) -> Column:
        return (F.contains(text, F.lit(self.mark)) if self.mark else digits) & text.rlike(self.pattern)


#: Characters of an account number, by the country codes that it starts with.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_numbers() -> str:
    """A pattern that ends each number where its country's do, whatever follows."""
    return "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())


# Looking back keeps a search from starting again inside a run that failed, so
# the time stays in proportion to the length of the text.
KINDS: dict[str, Kind] = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  "e-?mail|contact|write", mark="@"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", check=ip_parts_fit),
    "card": Kind(r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
                 "card|visa|credit|payment", check=luhn),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|tel|mobile|fax", check=phone_length, mark="+"),
    "iban": Kind(rf"(?<![A-Za-z0-9])(?:{_account_numbers()})(?![A-Za-z0-9])",
                 "iban|account|bank", check=mod97),
    "national_id": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"\bssn\b|social security|national id",
                        score=0.3),
    "local_phone": Kind(r"(?<![0-9+.-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
                        "phone|call|tel|mobile|fax", score=0.3),
    "secret": Kind(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
                   r"token|secret|passw|api.?key|credential", score=0.3),
}


def _candidates(text: Column, kind: Kind) -> Column:
    """array<struct<hit, before, after>>: each proposed span with the text
    between it and its neighbours."""
    gaps, hits = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.arrays_zip(hits.alias("hit"), F.slice(gaps, 1, F.size(gaps) - 1).alias("before"),
                        F.slice(gaps, 2, F.size(gaps)).alias("after"))


def _scored(kind: Kind, hits: Column) -> Column:
    """Proposed spans with their score, which is 0 if the check fails.

    The text around a span is put together from its neighbours, as finding it by
    offset would read a long text again for each span.  A word before "]" is no
    context: it may be the name of a kind that was masked.
    """
    def last(text: Column) -> Column:
        return F.substr(text, F.lit(-CONTEXT_CHARS))

    def first(text: Column) -> Column:
        return F.substr(text, F.lit(1), F.lit(CONTEXT_CHARS))

    def scored(hit: Column, i: Column) -> Column:
        earlier = F.slice(hits, F.greatest(i - NEIGHBOURS, F.lit(0)) + 1, F.least(i, F.lit(NEIGHBOURS)))
        before = F.concat(F.array_join(F.transform(earlier, lambda h: F.concat(last(h["before"]), h["hit"])), ""), last(hit["before"]))
        later = F.slice(hits, i + 2, NEIGHBOURS)
        after = F.concat(first(hit["after"]), F.array_join(F.transform(later, lambda h: F.concat(h["hit"], first(h["after"]))), ""))
        near = F.lower(F.concat_ws(" ", last(before), first(after)))
        context = F.when(near.rlike(rf"(?:{kind.context})(?!\])"), CONTEXT_BONUS).otherwise(0.0)
        score = F.when(kind.check(hit["hit"]), F.lit(kind.score) + context).otherwise(0.0)
        return F.struct(hit["hit"].alias("hit"), hit["before"].alias("before"), score.alias("score"))
    return F.transform(hits, scored)


def _located(text: Column, digits: Column, kind: Kind) -> Column:
    """Accepted spans of one kind, by start.

    Offsets are running sums over the proposed spans.  They are taken block by
    block, as each step copies the array that it adds to.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def step(seen: Column, hit: Column) -> Column:
        start = seen["at"] + F.length(hit["before"])
        end = start + F.length(hit["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), hit["score"].alias("score"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def block(seen: Column, hits: Column) -> Column:
        done = F.aggregate(hits, F.struct(seen["at"].alias("at"), none.alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.concat(seen["spans"], F.array(done["spans"])).alias("spans"))

    def spans(hits: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hits), F.lit(BLOCK))
        return F.aggregate(F.transform(starts, lambda i: F.slice(hits, i, BLOCK)),
                           F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("spans")),
                           block, lambda seen: F.filter(F.flatten(seen["spans"]), lambda s: s["score"] >= MIN_SCORE))
    # The one-element array names the proposed spans, so that they are found once.
    found = F.transform(F.transform(F.array(_candidates(text, kind)), lambda hits: _scored(kind, hits)), spans)[0]
    # Most texts hold nothing of a kind: one search then settles it.
    return F.when(kind.in_text(text, digits), found).otherwise(none)


def _masked(text: Column, digits: Column, name: str) -> Column:
    kind, tag = KINDS[name], F.lit(f"[{name.upper()}]")

    def piece(hit: Column) -> Column:
        return F.concat(hit["before"], F.when(hit["score"] >= MIN_SCORE, tag).otherwise(hit["hit"]))
    last = F.element_at(F.split(text, kind.pattern, -1), -1)
    pieces = F.transform(F.array(_candidates(text, kind)), lambda hits: F.transform(_scored(kind, hits), piece))[0]
    masked = F.concat(F.array_join(pieces, ""), last)
    return F.when(kind.in_text(text, digits), masked).otherwise(text)


def find_pii(df: DataFrame, text: str = "text", out: str = "pii") -> DataFrame:
    """Add ``out``: a struct with one array of (start, end, score) per kind.

    Null and empty texts have empty arrays.
    """
    columns = [F.col(f"row.`{c}`") for c in df.columns if c != out]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), whole.alias("text"), whole.rlike("[0-9]").alias("digits"))
    spans = F.struct(*(_located(F.col("text"), F.col("digits"), kind).alias(name) for name, kind in KINDS.items()))
    return rows.select(*columns, spans.alias(out))


def mask_pii(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every accepted span by the name of its kind, like ``[EMAIL]``.

    Kinds are masked one after the other, so that each is searched for in what
    the earlier ones left.  Null text stays null.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    rows = df.select(F.struct(*columns).alias("row"), F.col(f"`{text}`").alias("text"), F.col(f"`{text}`").rlike("[0-9]").alias("digits"))
    for name in KINDS:
        rows = rows.withColumn("text", _masked(F.col("text"), F.col("digits"), name))
    return rows.select(*(F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in df.columns))


def document_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data.

    Counts per common kind, a digest of the spans of these kinds, and all spans
    written as ``kind:start:end``.
    """
    docs = find_pii(tables.read(spark, base_dir, "documents").select("doc_id", "text")).drop("text")

    def written(name: str) -> Column:
        return F.transform(F.col("pii")[name], lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))
    common = list(KINDS)[:4]
    return docs.select(
        "doc_id", *(F.size(F.col("pii")[k]).cast("long").alias(f"n_{k}") for k in common),
        F.sha2(F.array_join(F.concat(*map(written, common)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*map(written, KINDS)), ",").alias("spans"))
