"""Severity of toxic language by ordinal regression on the words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import class_sample, stored, text_hash, text_slices
from changeflow.plans.tables import table
from changeflow.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
TRAINING_DOCS = 4_000     # labelled documents of each class to learn from, about
FEATURES = 4_096          # words with a weight
MIN_DOCS = 3              # of a word, to count as a feature
GRADES = 4                # 0: harmless, then three grades of toxic documents
STEPS = 400
DECAY = 1e-4


@dataclass(frozen=True)
class Severity:
    """One weight per word, shared by all thresholds, which are in ascending order.

    ``rarity`` is how many times rarer toxic documents are, against harmless ones, among all
    labelled documents than among those learned from.
    """

    weights: dict[str, float]
    thresholds: np.ndarray
    rarity: float = 1.0


def words(text: str) -> set[str]:
    """The distinct words of a text: runs of letters, in lower case."""
    return set(WORD.findall(text.lower()))


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("toxic"),
             pa.array([list(words(t)) for t in texts], pa.list_(pa.string()))],
            ["doc_id", "toxic", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grade: np.ndarray,
                n_features: int, grades: int = GRADES) -> tuple[np.ndarray, np.ndarray]:
    """Cumulative-link regression: P(grade > k) = sigmoid(score - threshold k).

    ``doc`` and ``feature`` list which document has which feature. Maximises the likelihood of
    the grades by gradient steps of adapted size. The gaps between thresholds are exponentials,
    so the thresholds stay in order.
    """
    n = max(1, len(grade))
    params = np.zeros(n_features + grades - 1)
    params[n_features] = 1.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        w, raw = params[:n_features], params[n_features:]
        cuts = np.cumsum(np.append(raw[:1], np.exp(raw[1:])))
        score = np.bincount(doc, w[feature], minlength=len(grade))
        above = np.hstack([np.ones((len(grade), 1)), _sigmoid(score[:, None] - cuts),
                           np.zeros((len(grade), 1))])
        rows = np.arange(len(grade))
        upper, lower = above[rows, grade], above[rows, grade + 1]
        p = np.maximum(upper - lower, 1e-9)
        by_upper, by_lower = upper * (1 - upper) / p, lower * (1 - lower) / p
        by_cut = np.zeros(grades + 1)
        np.add.at(by_cut, grade, by_upper)
        np.subtract.at(by_cut, grade + 1, by_lower)
        by_cut = by_cut[1:grades]
        tails = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.append(
            -np.bincount(feature, (by_upper - by_lower)[doc], minlength=n_features) / n + DECAY * w,
            np.append(tails[:1], tails[1:] * np.exp(raw[1:])) / n)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    raw = params[n_features:]
    return params[:n_features], np.cumsum(np.append(raw[:1], np.exp(raw[1:])))


def train(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> Severity:
    """Learns from about ``most_docs`` documents of each class of ``toxic`` (0 or 1) in ``labels``.

    They are chosen by the hash of their doc_id before any text is read; a rarer class is taken
    whole. Only the chosen ids, whose number is thus bounded, are sent to the scan of the texts.
    The labels say only whether a document is toxic, so toxic ones are graded first, from 1 to
    3, by how many different words they hold that are typical of toxic documents: thirds of
    the toxic sample. The features are the words that tell the classes apart best. If a class
    is missing, nothing can be learned and every document is harmless.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic IN (0, 1)").selectExpr("doc_id", "CAST(toxic AS INT) AS toxic").distinct()
    chosen, totals = class_sample(known, "toxic", most_docs)
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text")
            .join(F.broadcast(stored(chosen, "training_ids")), "doc_id").select("doc_id", "toxic", "text"))
    sets = stored(rows.mapInArrow(_word_sets, f"doc_id {dict(rows.dtypes)['doc_id']}, toxic int, "
                                    "words array<string>"), "toxicity_sample")
    sizes = {r["toxic"]: r["count"] for r in sets.groupBy("toxic").count().collect()}
    if set(sizes) != {0, 1}:
        return Severity({}, np.array([30.0, 31.0, 32.0]))
    gain = (F.col("bad") / sizes[1] - F.col("good") / sizes[0])
    features = (sets.select("toxic", F.explode("words").alias("word")).groupBy("word")
                .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
                .where(F.col("bad") + F.col("good") >= MIN_DOCS)
                .withColumn("gain", gain)
                .withColumn("evidence", F.col("gain") ** 2
                            / ((F.col("bad") + F.col("good")) / (sizes[0] + sizes[1])))
                .orderBy(F.desc("evidence"), "word").limit(FEATURES)).toPandas()
    number = {w: i for i, w in enumerate(features["word"])}
    typical = ((features["bad"] / sizes[1]) > 10 * (features["good"] / sizes[0])).to_numpy()
    sample = sets.select("toxic", F.array_intersect(
        "words", F.lit(list(number))).alias("words")).toPandas()
    held = [np.array([number[w] for w in ws], np.int64) for ws in sample["words"]]
    toxic = sample["toxic"].to_numpy()
    marks = np.array([typical[h].sum() for h in held])
    thirds = np.quantile(marks[toxic == 1], [1 / 3, 2 / 3])
    grade = np.where(toxic == 1, 1 + (marks[:, None] > thirds).sum(axis=1), 0)
    weights, cuts = fit_ordinal(np.repeat(np.arange(len(held)), [len(h) for h in held]),
                                np.concatenate(held), grade, len(number))
    return Severity(dict(zip(number, weights.tolist())), cuts,
                    totals[0] / sizes[0] / (totals[1] / sizes[1]))


def severities(docs: DataFrame, model: Severity) -> DataFrame:
    """The predicted severity of every row's whole text.

    Returns doc_id, text_hash, severity (the expected grade, 0 to 3), grade (the most likely
    one) and toxic (whether grades above 0 are together more likely than not). Texts that are
    NULL or hold no known word get the score 0. Repeated rows get equal results; an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = shared.value.weights, shared.value.thresholds
        known = weights.keys()
        for part, texts in text_slices(batches):
            score = np.array([sum(weights[w] for w in sorted(known & words(t))) for t in texts])
            above = _sigmoid(score[:, None] - cuts)
            above /= above[:, :1] + (1 - above[:, :1]) * shared.value.rarity
            each = -np.diff(np.hstack([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(above.sum(axis=1)),
                 pa.array(each.argmax(axis=1), pa.int64()), pa.array(above[:, 0] >= 0.5)],
                ["doc_id", "text_hash", "severity", "grade", "toxic"])

    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash bigint, "
                           "severity double, grade bigint, toxic boolean")


def document_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected toxicity grade of every document, learned from the labelled ones."""
    docs = table(spark, base_dir, "documents")
    return severities(docs, train(docs, table(spark, base_dir, "labels"))).drop("text_hash")
