"""Credentials in texts, told apart from copied examples by who else has them.

A password in a tutorial is copied by many owners or into many repositories; one
that stands in few places looks alive. Candidates are therefore counted over the whole corpus: in how
many repositories and for how many owners each value occurs. Everything is
built from Spark's own functions, and only candidates are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.spans import SPANS, joined, matches
from storelens.llm.storage import new_folder, written

#: What each kind looks like, in the order in which kinds are listed. The value is the last group, or else the match.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}+",
}
BASE = ("assign", "access", "hex")
ASSIGNED_LETTERS = 12


def candidates(text: Column) -> Column:
    """All spans that look like a credential, with ``start``, ``rank``, ``kind``, ``end`` and a hash of the value."""

    def of_kind(rank: int, kind: str) -> Column:
        found, value = matches(text, PATTERNS[kind]), lambda s: s["value"]
        if kind == "assign":
            value = lambda s: F.regexp_extract(s["value"], PATTERNS["assign"], 1)
            found = F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), found)
            found = F.filter(found, lambda s: F.length(value(s)) >= ASSIGNED_LETTERS)
        if kind == "access":
            found = F.when(F.contains(text, F.lit("AKIA")), found)
        span = lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            F.unhex(F.sha1(value(s))).alias("value"),
        )
        return F.transform(F.coalesce(found, F.array().cast(SPANS)), span)

    return F.array_sort(F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(PATTERNS))))


def find_credentials(docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 4, example_repositories: int = 20) -> DataFrame:
    """``doc_id``, ``spans`` and ``live`` (arrays of spans) of every row of ``docs``.

    A value that at least ``example_owners`` owners have, or that stands in at
    least ``example_repositories`` repositories of however few owners, is a copied
    example; any other one looks live. Assignments, access keys and hexadecimal strings
    are always in ``spans``; other opaque strings only if they look live.
    Spans hold ``start``, ``end`` (code points, end exclusive) and ``kind``,
    and come by start, then kind. A null owner or repository counts as one of
    its own; a null or empty text has no spans. Rows keep their number.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select(
        "doc_id", text.alias("text"), F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository")
    )
    found = named.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"), candidates(F.col("text")).alias("spans"))
    found = written(found, f"{new_folder(docs.sparkSession, 'credentials')}/candidates")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    holders = each.select("span.value", "owner", "repository").distinct()
    holders = holders.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = each.join(holders.withColumnRenamed("value", "known"), F.col("span.value") == F.col("known"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    judged = judged.select(
        "row",
        F.struct("span.start", "span.rank", "span.kind", "span.end", live.alias("live"), "owners", "repositories").alias("span"),
    )
    judged = judged.where(F.col("span.kind").isin(*BASE) | F.col("span.live"))
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("judged"))
    spans = F.coalesce("judged", F.array().cast(per_row.schema["judged"].dataType))
    return found.select("doc_id", "row").join(per_row, "row", "left").select(
        "doc_id", spans.alias("spans"), F.filter(spans, lambda s: s["live"]).alias("live")
    )


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in the ``documents`` table; each document is a repository of its source."""
    found = find_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(joined(of_kind(*BASE)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        joined(F.col("live")).alias("live_spans"),
    )
