"""Personal data found and masked in small texts; every name and number here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.llm.personal_data import find_personal_data, redact

TEXTS = {
    "write to ann.b@mail.example.org.": [("email", 9, 31)],
    "a@b.co_d@e.fg é x@y": [("email", 0, 6), ("email", 6, 13)],
    "at 10.0.0.255, not 10.0.0.256": [("ip", 3, 13)],
    "card 4111 1111 1111 1111!": [("card", 5, 24)],
    "card 4111 1111 1111 1112": [],
    "🙂 call +49 (30) 1234-5678": [("phone", 7, 25)],
    "+1234567": [],
    "IBAN DE89 3702 0044 0532 0130 00": [],
    "IBAN GB82 WEST 1234 5698 7654 32": [("iban", 5, 32)],
    "IBAN DE89370400440532013000 Thanks": [("iban", 5, 27)],
    "IBAN DE89 3702 0044 0532 0130 00 Thanks": [],
    "IBAN DE89 3704 0044 0532 0130 00 BIC: none": [("iban", 5, 32)],
    "IBAN GB82WEST12345698765432 2 times": [("iban", 5, 27)],
    "IBAN NO93 8601 1117 947 A1, MT84 MALT 0110 0001 2345 MTLC AST0 01S B": [("iban", 5, 23), ("iban", 28, 66)],
    "ssn 123-45-6789": [("national_id", 4, 15)],
    "part 123-45-6789": [],
    "": [],
    None: [],
    "1 " * 40_000: [],
    "a.b@" * 5_000: [("email", 8 * k, 8 * k + 7) for k in range(2_500)],
}


def test_spans_and_masks(spark):
    texts = list(TEXTS)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "y")], "doc_id long, text string, spans string")
    found = find_personal_data(docs).collect()
    assert len(found) == len(docs.collect())
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans] == TEXTS[texts[row.doc_id]], texts[row.doc_id]
    masked = docs.withColumn("text", redact(F.col("text")))
    assert all(not row.spans for row in find_personal_data(masked).collect())
    kept = {r.doc_id: r.text for r in masked.collect()}
    assert kept[0] == "write to [EMAIL]." and kept[texts.index("part 123-45-6789")] == "part 123-45-6789"
    assert kept[texts.index(None)] is None
    assert find_personal_data(docs.limit(0)).count() == 0


def test_masks_cover_what_is_found(spark):
    many = " ".join(f"a{k}@b.co é" for k in range(600))
    texts = {
        "SSN (form 12): 123-45-6789": "SSN (form 12): [NATIONAL_ID]",
        "passport@x.org 123-45-6789, part 123-45-6780": "[EMAIL] [NATIONAL_ID], part 123-45-6780",
        "ssn 123-45-6789@x.org!": "ssn [EMAIL]!",
        "🙂 DE89370400440532013000 4111111111111111.": "🙂 [IBAN] [CARD].",
        f"{many} end": " ".join(["[EMAIL] é"] * 600) + " end",
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    masked = docs.select("text", redact(F.col("text")).alias("masked")).collect()
    assert {r.text: r.masked for r in masked} == texts
