"""Quality and toxicity of documents, from their own text and from where they come from.

A classifier weighs the words and characters of each document. Its evidence is
then combined with what is known of the document's site and of the section
within that site: hierarchical empirical Bayes shrinks the rate of a section to
that of its site, and the rate of a site to that of the corpus, the more so the
fewer documents it has and the less the sites differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import new_folder, written

TARGETS = ("quality", "toxic")
WORD = re.compile(r"\w+")
#: Labelled documents that the classifier learns from at most, and features that it weighs.
TRAINING_ROWS = 20_000
FEATURES = 1000
LEAST_DOCUMENTS = 5


def features(text: str) -> set[str]:
    """Distinct lower-case words, and how common each kind of ASCII mark, capital and digit is, by powers of two."""
    found = set(WORD.findall(text.lower()))
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)[:128]
    counts = {chr(c): octets[c] for c in np.flatnonzero(octets) if not chr(c).isalnum()}
    counts |= {"A-Z": octets[65:91].sum(), "0-9": octets[48:58].sum()}
    found.update(f"{name} {int(np.log2(len(text) / n))}" for name, n in counts.items() if n)
    return found


def _with_features(rows: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                found = pa.array([sorted(features(row.column(2)[0].as_py()))], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), found], [*TARGETS, "features"])

    return rows.select(*TARGETS, "text").mapInArrow(listed, "quality int, toxic int, features array<string>")


def _as_bits(sample: DataFrame, target: str, names: list[str]) -> DataFrame:
    """``target``, and a bit that is always set followed by one for each named feature."""
    place = {name: k + 1 for k, name in enumerate(names)}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in batch.column(1).to_pylist():
                flags = np.zeros(len(names) + 1, bool)
                flags[[0, *(place[f] for f in found if f in place)]] = True
                rows.append(np.packbits(flags).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], [target, "bits"])

    return sample.select(target, "features").mapInArrow(packed, f"{target} int, bits binary")


def fit_weights(x: np.ndarray, target: np.ndarray, penalty: float = 1e-4, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty by accelerated proximal gradient steps: the offset and the weights.

    The first column of ``x`` holds ones; its weight is the offset, which has no penalty.
    """
    target = target.astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # power iteration for the largest curvature
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    step = np.float32(4 * len(target) / (1.05 * np.linalg.norm(probe)))
    shrink = step * np.float32(penalty)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target) / np.float32(len(target))
        moved = ahead - step * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - shrink, 0)
        weights, ahead = moved, moved + np.float32(k / (k + 3)) * (moved - weights)
    return float(weights[0]), weights[1:]


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, tuple[float, dict[str, float]]]:
    """Offset and feature weights for each target, from at most ``training_rows`` labelled documents.

    These are chosen by a hash of ``doc_id``. Rows with a null label are left
    out. Without documents of both classes a target has no weights, and its
    offset is the smoothed share of its class.
    """
    chosen = labels.select("doc_id", *(F.col(t).cast("int") for t in TARGETS)).na.drop().dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(training_rows)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = _with_features(rows.join(F.broadcast(chosen), "doc_id"))  # at most training_rows narrow rows are broadcast
    sample = written(sample, f"{new_folder(docs.sparkSession, 'quality')}/sample")
    totals = sample.agg(F.count("*"), *(F.sum(t) for t in TARGETS)).first()
    counts = sample.select(*TARGETS, F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).where(F.col("n") >= LEAST_DOCUMENTS)
    model = {}
    for target, positive in zip(TARGETS, totals[1:], strict=True):
        rows_in, positive = totals[0], positive or 0
        share = (positive + 1) / (rows_in + 2)
        model[target] = float(np.log(share / (1 - share))), {}
        if 0 < positive < rows_in:
            surprise = F.abs(F.col(target) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
            names = sorted(r.feature for r in counts.orderBy(surprise.desc(), "feature").limit(FEATURES).collect())
            known = _as_bits(sample, target, names).toArrow()
            bits = np.frombuffer(b"".join(known["bits"].to_pylist()), np.uint8).reshape(known.num_rows, -1)
            present = np.unpackbits(bits, axis=1, count=len(names) + 1)
            offset, weights = fit_weights(present.astype(np.float32), known[target].to_numpy())
            model[target] = offset, {name: float(w) for name, w in zip(names, weights, strict=True) if w}
    return model


def text_evidence(docs: DataFrame, model: dict[str, tuple[float, dict[str, float]]], *places: Column) -> DataFrame:
    """``doc_id``, the ``places`` and the log-odds of each target by the text alone, for every row."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds: list[list[float]] = [[] for _ in TARGETS]
            for text in batch.column(batch.num_columns - 1):
                found = features(text.as_py())
                for own, target in zip(odds, TARGETS, strict=True):
                    offset, weights = model[target]
                    own.append(offset + sum(weights[f] for f in weights.keys() & found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, odds)], names=[*batch.schema.names[:-1], *TARGETS])

    rows = docs.select(F.col("doc_id").cast("long"), *places, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scored, f"{schema}, quality double, toxic double")


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _weight_of_prior(rates: DataFrame, n: str, rate: str, mean: float) -> float:
    """How many documents the prior counts for: the beta distribution with the variance between groups, by moments."""
    sums = rates.agg(
        F.sum(n), F.sum(F.col(n) * (F.col(rate) - mean) ** 2), F.count("*"), F.sum(F.col(n) * F.col(n))
    ).first()
    if not sums[0] or sums[2] < 2:
        return 1000.0
    within = mean * (1 - mean)
    between = (sums[1] - (sums[2] - 1) * within) / (sums[0] - sums[3] / sums[0])
    return float(np.clip(within / between - 1 if between > 0 else 1000.0, 1.0, 1000.0))


def posteriors(evidence: DataFrame) -> DataFrame:
    """``doc_id`` and the chance of each target, given the text, its ``section`` and its ``site``.

    The rates of sites and sections are sums over all documents, made before
    anything is shuffled, so a site with a large part of all rows costs no more than others.
    """
    chances = evidence.select("site", "section", *(_chance(F.col(t)).alias(t) for t in TARGETS))
    sections = chances.groupBy("site", "section").agg(F.count("*").alias("n"), *(F.sum(t).alias(t) for t in TARGETS))
    sections = written(sections, f"{new_folder(evidence.sparkSession, 'quality')}/sections")
    sites = sections.groupBy(F.col("site").alias("whole")).agg(F.sum("n").alias("site_n"), *(F.sum(t).alias(f"site_{t}") for t in TARGETS))
    totals = sites.agg(F.sum("site_n"), *(F.sum(f"site_{t}") for t in TARGETS)).first()
    rates = sections.join(sites, F.col("site").eqNullSafe(F.col("whole")))
    prior = {}
    for target, total in zip(TARGETS, totals[1:], strict=True):
        mean = float(np.clip((total or 0.0) / (totals[0] or 1), 1e-6, 1 - 1e-6))
        site = F.col(f"site_{target}")
        of_sites = _weight_of_prior(sites.withColumn("rate", site / F.col("site_n")), "site_n", "rate", mean)
        of_sections = _weight_of_prior(sections.withColumn("rate", F.col(target) / F.col("n")), "n", "rate", mean)
        site_rate = (site + of_sites * mean) / (F.col("site_n") + of_sites)
        rate = (F.col(target) + of_sections * site_rate) / (F.col("n") + of_sections)
        prior[target] = (F.log(rate / (1 - rate)) - float(np.log(mean / (1 - mean)))).alias(f"prior_{target}")
    rates = rates.select(F.col("site").alias("at_site"), F.col("section").alias("at_section"), *prior.values())
    placed = evidence.join(rates, F.col("site").eqNullSafe(F.col("at_site")) & F.col("section").eqNullSafe(F.col("at_section")))
    return placed.select("doc_id", *(_chance(F.col(t) + F.col(f"prior_{t}")).alias(t) for t in TARGETS))


def good_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", least: float = 0.5, most_toxic: float = 0.3) -> DataFrame:
    """The documents worth keeping: ``doc_id``, and their chances to be of good ``quality`` and to be ``toxic``.

    A document is kept if it is good with a chance of at least ``least`` and
    toxic with one below ``most_toxic``. A null text counts as empty; null sites and
    sections form a group of their own. Rows with equal ``doc_id`` are judged one by
    one. Without usable labels all documents share one chance.
    """
    places = F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section")
    evidence = text_evidence(docs, train(docs, labels), *places)
    evidence = written(evidence, f"{new_folder(docs.sparkSession, 'quality')}/evidence")
    return posteriors(evidence).where((F.col("quality") >= least) & (F.col("toxic") < most_toxic))


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``documents`` that are good and not toxic, learnt from ``labels``."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return good_documents(read("documents"), read("labels"))
