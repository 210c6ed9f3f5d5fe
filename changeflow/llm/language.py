"""Language identification by word, with spans for texts that mix languages."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import class_sample, stored, text_hash, text_slices, without
from changeflow.plans.tables import table
from changeflow.session import ship_package

# First and last code point of the letters of each script; all others form one more script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1
CODE_POINTS = 0x32400      # the last letters end before this one
UNKNOWN = "und"

BUCKETS = 1 << 18          # of hashed character trigrams
TRAINING_DOCS = 5_000      # labelled documents of each language to learn from, about
SWITCH_PENALTY = 8.0       # log-odds that a change of language must win
WORDS_AT_ONCE = 200_000
BYTES_AT_ONCE = 1_000_000  # of text; its arrays take some sixty times that
MIN_LETTERS = 0.01         # of a text's characters but blanks, to be kept for its language
MIN_SCRIPT_SHARE = 0.001   # of a language's words, to count the script as one of its own


@dataclass(frozen=True)
class Model:
    """Log-probabilities of trigrams by language, and each language's scripts."""

    languages: list[str]
    weights: np.ndarray    # (buckets, languages)
    scripts: np.ndarray    # (scripts, languages), whether the language is written in it


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    """For each code point: 0 if it is in no word, else the number of its script."""
    inside = np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(CODE_POINTS)])
    number = np.full(len(inside), OTHER_SCRIPT, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            number[a:b + 1] = k
    return np.where(inside, number, 0).astype(np.uint8)


def word_features(texts: list[str]) -> tuple[np.ndarray, ...]:
    """The words of ``texts``: their text, trigram buckets (with where each word's begin), scripts.

    A word is a run of letters and marks, in lower case, with a blank at either end.
    """
    joined = "\n".join(texts).lower() + "\n"
    if len(joined) != sum(map(len, texts)) + len(texts):  # a letter that grows in lower case
        joined = "".join("".join(c if len(c.lower()) > 1 else c.lower() for c in t) + "\n"
                         for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    scripts = _script_of()[np.minimum(codes, CODE_POINTS - 1)]
    inside = scripts > 0
    edges = np.diff(inside.astype(np.int8), prepend=0)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends_of_text, begin, side="right")
    at = np.flatnonzero(inside)
    c = np.where(inside, codes, 32).astype(np.uint64)
    before = np.where(at > 0, c[at - 1], 32).astype(np.uint64)
    mixed = (before * np.uint64(0x9E3779B1) + c[at] * np.uint64(0x85EBCA77)
             + c[np.minimum(at + 1, len(c) - 1)] * np.uint64(0xC2B2AE3D))
    bucket = ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(BUCKETS)).astype(np.int64)
    first = np.cumsum(end - begin) - (end - begin)
    return owner, bucket, first, scripts[begin], begin, end


def _learn_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language of each trigram bucket, and of each script as -1, -2, ..."""
    counts: dict[str, np.ndarray] = {}
    for part, texts in text_slices(batches, most=BYTES_AT_ONCE):
        langs = part.column("lang").to_pylist()
        for lang in set(langs):
            _, bucket, _, script, _, _ = word_features(
                [t for t, own in zip(texts, langs) if own == lang])
            c = counts.setdefault(lang, np.zeros(BUCKETS + OTHER_SCRIPT + 1, np.int64))
            c[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
            c[BUCKETS:] += np.bincount(script, minlength=OTHER_SCRIPT + 1)
    for lang, c in counts.items():
        at = np.flatnonzero(c)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(c[at])],
            ["lang", "slot", "n"])


def train(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> Model:
    """Learns from rows with text and lang; about ``most_docs`` of each language, chosen by hash.

    Rarer languages are learned from all their rows. No language is favoured for being frequent.
    Tasks count, the driver gets one number per language and bucket. Rows without text or
    language teach nothing; without any rows the model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    chosen, _ = class_sample(rows, "lang", most_docs)
    counts = (chosen.select("text", "lang").mapInArrow(_learn_counts, "lang string, slot long, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    full = np.zeros((BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        full[own["slot"].to_numpy(), k] = own["n"].to_numpy()
    grams, scripts = full[:BUCKETS], full[BUCKETS:]
    weights = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS))
    return Model(languages, weights.astype(np.float32),
                 scripts > MIN_SCRIPT_SHARE * scripts.sum(axis=0))


def word_scores(model: Model, bucket: np.ndarray, first: np.ndarray,
                script: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language; languages not in its script fall away."""
    out = np.empty((len(first), len(model.languages)), np.float32)
    bounds = np.append(first, len(bucket))
    for a in range(0, len(first), WORDS_AT_ONCE):
        b = min(a + WORDS_AT_ONCE, len(first))
        out[a:b] = np.add.reduceat(model.weights[bucket[bounds[a]:bounds[b]]],
                                   bounds[a:b] - bounds[a], axis=0)
    allowed = model.scripts[script]
    return np.where(allowed | ~allowed.any(axis=1, keepdims=True), out, out - np.float32(1e4))


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi: the language of each word, when each change of language costs ``penalty``.

    ``sizes`` has the number of words of each text, one after another in ``scores``. Steps
    through all texts side by side, the longest first.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    ordered = sizes[order]
    stay = np.ones(scores.shape, bool)
    switch_to = np.zeros(len(scores), np.int16)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    most = int(ordered[0]) if len(ordered) else 0
    active = np.searchsorted(-ordered, -np.arange(most), side="left")
    for t in range(most):
        n = active[t]
        at = first[:n] + t
        if t:
            best = total[:n].max(axis=1, keepdims=True)
            switch_to[at] = total[:n].argmax(axis=1)
            stay[at] = total[:n] >= best - penalty
            total[:n] = np.maximum(total[:n], best - penalty)
            total[:n] -= best
        total[:n] += scores[at]
    path = np.zeros(len(scores), np.int16)
    now = total.argmax(axis=1)
    for t in range(most - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        path[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], switch_to[at])
    return path


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    n_lang = len(model.languages)
    for part, texts in text_slices(batches, most=BYTES_AT_ONCE):
        owner, bucket, first, script, begin, end = word_features(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        letters = np.zeros((len(texts), n_lang + 1))
        path = np.full(len(owner), n_lang)
        if n_lang and len(owner):
            path = best_path(word_scores(model, bucket, first, script), sizes)
        np.add.at(letters, (owner, path), end - begin)
        changes = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
        last = np.append(changes[1:], len(owner)) - 1
        begin_of_text = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        spans: list[list[dict]] = [[] for _ in texts]
        for a, b in zip(changes.tolist(), last[:len(changes)].tolist()):
            o = owner[a]
            spans[o].append({"start": int(begin[a] - begin_of_text[o]),
                             "end": int(end[b] - begin_of_text[o]), "lang": names[path[a]]})
        main = np.where(sizes > 0, letters.argmax(axis=1), n_lang)
        n_letters = letters.sum(axis=1)
        few = n_letters < MIN_LETTERS * np.array([len(t) for t in texts])
        for o in np.flatnonzero(few).tolist():
            few[o] = n_letters[o] < MIN_LETTERS * sum(map(len, texts[o].split()))
        for o, text in enumerate(texts):
            if not any(map(str.isalpha, text)):  # marks alone, as in emoji, are no letters
                main[o], sizes[o], spans[o] = n_lang, 0, []
        score = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1) * (main < n_lang)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_hash"), pa.array(names[main], pa.string()),
             pa.array(score), pa.array(sizes), pa.array(few),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                                 ("lang", pa.string())])))],
            ["doc_id", "text_hash", "lang_pred", "score", "n_words", "few_letters",
             "spans"])


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """The main language of every whole text, and the spans of each language in it.

    Each word's script leaves only the languages written in it. The remaining ones are scored
    by the word's letter trigrams, and the best sequence of languages is found in which each
    switch costs a penalty, so that a single odd word does not break a span.

    Returns doc_id, text_hash, lang_pred (the language with most letters), score (its share of
    letters, 0 to 1), n_words, few_letters (whether it has hardly any among its symbols) and spans
    (start, end and lang in code points). A text that is NULL or has no letters, and any text if
    the model knows no language, is ``und`` with score 0. Repeated rows get equal results; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(
        lambda batches: _label(batches, shared.value),
        f"doc_id {kind}, text_hash bigint, lang_pred string, score double, n_words bigint, "
        "few_letters boolean, spans array<struct<start: bigint, end: bigint, lang: string>>")


def drop_without_language(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, without texts in no language or of symbols with hardly a letter.

    Learns from the ``lang`` column of ``docs`` itself. If that names no language, only texts
    without words are dropped.
    """
    model = train(docs)
    found = languages(docs, model)
    none = (F.col("lang_pred") == UNKNOWN) | F.col("few_letters") if model.languages \
        else F.col("n_words") == 0
    return without(docs, stored(found.where(none).select("doc_id", "text_hash").distinct(),
                                "no_language"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                         "n_words", "spans")
