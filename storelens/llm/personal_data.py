"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is built from Spark's own functions. Possessive quantifiers and the
look-behind at the start of a pattern leave the matches as they are, and keep
the search linear and free of recursion on very long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.spans import joined, matches, once, replaced

#: How many letters and digits an account number has, by country; none are issued elsewhere. What follows a number is so never taken for a part of it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_OF_ITS_LENGTH = "|".join(rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_LENGTHS.items())

#: What each kind looks like, in the order in which kinds are listed.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:" + _OF_ITS_LENGTH + r")(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A character that every match of the kind holds; texts without it are not searched.
NEEDS = {"email": "@", "ip": ".", "phone": "+", "national_id": "-"}
#: How sure a confirmed span of each kind is without any context.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
#: Words shortly before a span that make its kind more likely.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|host|server|address",
    "card": "card|credit|debit|visa|pay",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social|security|national|passport",
}
CONTEXT_SCORE = 0.3
BASE = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(each, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces has the remainder 1 that ISO 13616 asks for."""
    turned = F.split(F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), "")
    add = lambda rest, c: F.when(c <= "9", rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(turned, F.lit(0), add) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed span holds what its kind demands."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(F.lit("0"), part)).between(0, 3) & (part.try_cast("bigint") <= 255))
    if kind == "card":
        return once(_digits(value), lambda d: F.when(F.length(d).between(16, 19), passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return passes_mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def spans_of(text: Column, kind: str, threshold: float) -> Column:
    """Confirmed spans of one kind with ``kind``, ``start``, ``end`` and ``score``; base kinds always pass ``threshold``."""
    near = lambda s: F.when(s["before"].rlike(f"(?i)\\b(?:{CONTEXT[kind]})"), CONTEXT_SCORE).otherwise(0.0)
    scored = lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.least(F.lit(1.0), F.lit(SCORES[kind]) + near(s)).alias("score"),
    )
    found = matches(text, PATTERNS[kind])
    if kind in NEEDS:
        found = F.when(F.contains(text, F.lit(NEEDS[kind])), found)
    spans = F.transform(F.filter(found, lambda s: confirmed(kind, s["value"])), scored)
    if kind not in BASE:
        spans = F.filter(spans, lambda s: s["score"] >= threshold)
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score; by kind, then start) of every row of ``docs``.

    Positions count code points, ends exclusive. E-mail addresses, IP
    addresses, payment cards and phone numbers are reported whenever they are
    confirmed. Bank accounts and national identity numbers also need a score of
    ``threshold``, which the latter reach by context words only. A null or
    empty text has no spans; other columns are ignored, rows keep their number.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.concat(*(spans_of(F.col("text"), kind, threshold) for kind in PATTERNS)).alias("spans")
    )


def redact(text: Column, threshold: float = 0.5) -> Column:
    """``text`` with all that :func:`find_personal_data` reports replaced by the name of its kind, as in ``[EMAIL]``; null stays null.

    Where spans overlap, the one that begins first gives the name. A mask can lay
    bare what its surroundings hid, such as a card number right after a bank
    account; kinds that need no context are therefore masked once more.
    """
    plain = [kind for kind in PATTERNS if kind in BASE or SCORES[kind] >= threshold]

    def hidden(value: Column, kinds: Iterable[str], then: Callable[[Column], Column]) -> Column:
        by_start = lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), s["kind"].alias("kind"))
        spans = F.array_sort(F.transform(F.concat(*(spans_of(value, kind, threshold) for kind in kinds)), by_start))
        mask = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return once(spans, lambda found: F.when(F.size(found) > 0, once(replaced(value, found, mask), then)).otherwise(value))

    return once(text, lambda whole: hidden(whole, PATTERNS, lambda rest: hidden(rest, plain, lambda masked: masked)))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and scores of the personal data in the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(joined(of_kind(*BASE)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
