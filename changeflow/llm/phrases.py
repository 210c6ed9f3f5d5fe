"""Phrases whose words occur together more often than by chance, mined from whole texts.

Frequent words are numbered first. Then each word position becomes a suffix: up to five word
numbers, cut at punctuation and at infrequent words, which no frequent phrase holds. Suffixes are
routed by their leading words, so that all occurrences of a phrase meet in one task. There a
multikey three-way quicksort orders pointers to them: it parts them by one word into smaller,
equal and larger ones and goes on with the next word among the equal ones. The size of an equal
part is the phrase's count, and parts smaller than the least count are abandoned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.common import stored
from changeflow.plans.tables import table
from changeflow.session import ship_package

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
NUMBERED = 1 << 18          # most frequent words that have numbers; others are spelled out
ROUTE_WORDS = 1 << 20       # word positions for each route, about
HOT_SHARE = 64              # a word is hot with more than this fraction of all occurrences
TEXT_BYTES = 4_000_000      # of text that a task splits at a time
WORDS_HELD = 200_000        # different words that a task counts before it hands them on
UNKNOWN = "und"
_PIECE_END = b"."
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + _PIECE_END * 9)


def split_words(text: bytes, most: int = TEXT_BYTES) -> Iterator[tuple[list[bytes], int]]:
    """Lower-cased words and piece ends in order, and how many of them start in this part.

    Each part but the last also lists the first words of the next one, so that every phrase
    lies whole in the part in which it starts.
    """
    text = text.translate(_PLAIN).replace(_PIECE_END, b" . ")
    words, start = [], 0
    while True:
        end = text.find(b" ", start + most)
        # Only spaces part words here; other white space has been replaced.
        words += text[start:None if end < 0 else end].split()
        starts = len(words) if end < 0 else max(0, len(words) - MAX_WORDS + 1)
        yield words, starts
        if end < 0:
            return
        words, start = words[starts:], end


def _texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, several at a time with a piece end between them."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if not text.is_valid:
                continue
            data = text.as_buffer().to_pybytes()
            held.setdefault(lang, []).append(data)
            sizes[lang] += len(data)
            if sizes[lang] >= TEXT_BYTES:
                yield lang, b" . ".join(held.pop(lang))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, b" . ".join(texts)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(_PIECE_END, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()),
                 pa.array(list(words), pa.binary()).cast(pa.string()),
                 pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for lang, text in _texts_by_lang(batches):
        for words, starts in split_words(text):
            counts.setdefault(lang, Counter()).update(words[:starts])
        if sum(map(len, counts.values())) > WORDS_HELD:
            yield from flush()
    yield from flush()


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n, the number of its occurrences in all texts of that language."""
    return (_columns(docs).mapInArrow(_counted_words, "lang string, word string, n bigint")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _columns(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")


class _Numbers:
    """Numbers for the most frequent words of each language, hot words first.

    If there are more frequent words than numbers, all other words are spelled out.
    """

    def __init__(self, words: list[tuple[str, str]], hot: int, complete: bool):
        self.words, self.hot, self.complete = words, hot, complete
        self._by_lang: dict[str, dict[bytes, int]] = {}

    def of(self, lang: str, words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Each word's number, -1 for piece ends and infrequent words, and the words spelled out.

        These have the numbers after those of all numbered words.
        """
        if not self._by_lang:
            for i, (name, word) in enumerate(self.words):
                self._by_lang.setdefault(name, {})[word.encode()] = i
        known = self._by_lang.get(lang, {})
        numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
        spelled: dict[bytes, int] = {}
        if not self.complete:
            for i in np.flatnonzero(numbers < 0):
                if words[i] != _PIECE_END:
                    numbers[i] = len(self.words) + spelled.setdefault(words[i], len(spelled))
        return numbers, list(spelled)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_by_lang": {}}


def _suffixes(numbers: np.ndarray, starts: int) -> np.ndarray:
    """Rows of MAX_WORDS numbers, one for each start of a phrase; -1 after the end of a piece."""
    padded = np.append(numbers, np.full(MAX_WORDS, -1, numbers.dtype))
    rows = np.lib.stride_tricks.sliding_window_view(padded, MAX_WORDS)[:starts]
    rows = rows[(rows[:, 0] >= 0) & (rows[:, 1] >= 0)].copy()
    for i in range(2, MAX_WORDS):
        rows[rows[:, i - 1] < 0, i] = -1
    return rows


def _mixed(mix: np.ndarray, column: np.ndarray) -> np.ndarray:
    mix = (mix ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mix ^ (mix >> np.uint64(29))


def _merged(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes and how often each occurs."""
    mix = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        mix = _mixed(mix, column)
    _, first, at = np.unique(mix, return_index=True, return_inverse=True)
    same = (rows == rows[first[at]]).all(axis=1)  # else two suffixes share a mix by chance
    weights = np.append(np.bincount(at[same], minlength=len(first)), np.ones((~same).sum()))
    return np.concatenate([rows[first], rows[~same]]), weights.astype(np.int32)


def _routes(rows: np.ndarray, spelled: list[bytes], numbers: _Numbers, routes: int) -> np.ndarray:
    """Where each suffix goes: by its first two words, and further ones while all before are hot.

    Phrases of hot words only are thus divided, and their counts are added up afterwards.
    """
    known, hot = len(numbers.words), numbers.hot
    names = np.array([xxhash.xxh64_intdigest(w) for w in spelled], np.uint64)
    mix, go_on = np.zeros(len(rows), np.uint64), np.ones(len(rows), bool)
    for i, column in enumerate(rows.T):
        word = column.astype(np.uint64)
        if len(names):
            word = np.where(column < known, word, names[np.maximum(column - known, 0)])
        mix = np.where(go_on, _mixed(mix, word), mix)
        if i:
            go_on &= (rows[:, i - 1] < hot) & (column < hot) & (column >= 0)
    return (mix >> np.uint64(11)) % np.uint64(routes)


def count_phrases(rows: np.ndarray, weights: np.ndarray, hot: int, least: int
                  ) -> list[tuple[np.ndarray, int]]:
    """Phrases of two words or more among the suffixes of one route, with their counts.

    A multikey three-way quicksort of pointers to the suffixes. Parts with fewer than ``least``
    occurrences are abandoned, unless they may hold a phrase of hot words only, of which other
    routes can have more.
    """
    found, parts = [], [(np.arange(len(rows)), 0, True)]
    while parts:
        part, depth, all_hot = parts.pop()
        words = rows[part, depth]
        if weights[part].sum() < least and not (all_hot and words.min() < hot):
            continue
        pivot = words[len(words) // 2]
        parts += [(p, depth, all_hot) for p in (part[words < pivot], part[words > pivot]) if len(p)]
        equal = part[words == pivot]
        size = int(weights[equal].sum())
        all_hot = all_hot and pivot < hot
        if pivot < 0 or (size < least and not all_hot):
            continue
        if depth:
            found.append((rows[equal[0], :depth + 1], size))
        if depth + 1 < MAX_WORDS:
            parts.append((equal, depth + 1, all_hot))
    return found


def _phrase_counts(docs: DataFrame, numbers: _Numbers, routes: int, least: int) -> DataFrame:
    """lang, phrase, n_words and n of all frequent phrases of two to MAX_WORDS words."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_lang(batches):
            for words, starts in split_words(text):
                found, spelled = shared.value.of(lang, words)
                rows, weights = _merged(_suffixes(found, starts))
                to = _routes(rows, spelled, shared.value, routes)
                order = np.argsort(to, kind="stable")
                rows, weights, to = rows[order], weights[order], to[order]
                used, begin = np.unique(to, return_index=True)
                parts = list(zip(begin, np.append(begin[1:], len(to))))
                names = [[]] * len(parts)
                if spelled:
                    known = len(shared.value.words)
                    for i, (a, b) in enumerate(parts):
                        own, at = np.unique(rows[a:b], return_inverse=True)
                        other = own >= known
                        names[i] = [spelled[w - known] for w in own[other]]
                        own[other] = known + np.arange(other.sum())
                        rows[a:b] = own[at].reshape(-1, MAX_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int64()), pa.array([lang] * len(parts), pa.string()),
                     pa.array([rows[a:b].T.tobytes() for a, b in parts], pa.binary()),
                     pa.array([weights[a:b].tobytes() for a, b in parts], pa.binary()),
                     pa.array(names, pa.list_(pa.binary()))],
                    ["route", "lang", "suffixes", "weights", "spelled"])

    def count(blocks: pa.Table) -> pa.Table:
        numbers, others, rows = shared.value, {}, []
        known = len(numbers.words)
        for lang, data, spelled in zip(*[blocks[c].to_pylist() for c in ("lang", "suffixes", "spelled")]):
            block = np.frombuffer(data, np.int32).reshape(MAX_WORDS, -1).T
            if spelled:
                own = np.array([others.setdefault((lang, w), len(others)) for w in spelled]) + known
                block = np.where(block < known, block, own[np.maximum(block - known, 0)])
            rows.append(block)
        found = count_phrases(np.concatenate(rows),
                              np.frombuffer(b"".join(blocks["weights"].to_pylist()), np.int32),
                              numbers.hot, least)
        spelled = [(lang, w.decode()) for lang, w in others]
        named = [[numbers.words[w] if w < known else spelled[w - known] for w in phrase]
                 for phrase, _ in found]
        return pa.table({"lang": pa.array([p[0][0] for p in named], pa.string()),
                         "phrase": pa.array([" ".join(w for _, w in p) for p in named], pa.string()),
                         "n_words": pa.array([len(p) for p in named], pa.int32()),
                         "n": pa.array([n for _, n in found], pa.int64())})

    blocks = _columns(docs).mapInArrow(route, "route bigint, lang string, suffixes binary, "
                                       "weights binary, spelled array<binary>")
    return (blocks.groupBy("route").applyInArrow(count, "lang string, phrase string, n_words int, n bigint")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _scored(phrases: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: l and r are the counts of the two parts."""
    words = F.split("phrase", " ")
    cut = F.explode(F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"),
        F.array_join(F.slice(words, k + 1, F.col("n_words") - k), " ").alias("rest"))))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)),
                         ["lang", part])

    def exact(name: str) -> str:
        return f"CAST({name} AS DECIMAL(19,0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})")
    return (cuts.join(totals, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two to five words that stand out most in each language.

    Words are lower-cased in A-Z and parted by spaces and tabs; no phrase crosses one of
    ``.,;:!?`` or a line end. A phrase is as strong as its weakest cut into two parts: the score is
    1000 times its count a times the number of words n, divided by the counts l and r of the two
    parts and rounded down. Phrases that occur as often inside a longer frequent phrase are left
    out. Returns lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of each language
    by score, count and spelling. Missing languages count as ``und``; NULL and empty texts have no
    words; repeated rows each count; an empty table gives an empty result.
    """
    counts = stored(word_counts(docs), "word_counts")
    totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")), "language_words")
    frequent = counts.where(F.col("n") >= least)
    total, n_frequent = totals.agg(F.sum("n")).first()[0] or 0, frequent.count()
    numbered = frequent.orderBy(F.desc("n"), "lang", "word").limit(NUMBERED).collect()
    numbers = _Numbers([(r["lang"], r["word"]) for r in numbered],
                       sum(r["n"] * HOT_SHARE > total for r in numbered), n_frequent <= NUMBERED)
    phrases = stored(_phrase_counts(docs, numbers, total // ROUTE_WORDS + 1, least), "phrases")
    parts = phrases.select("lang", "phrase", "n").unionAll(
        frequent.select("lang", "word", "n"))
    words = F.split("phrase", " ")
    # A phrase inside a longer one of equal count is also inside one that is a word longer.
    inner = (phrases.where("n_words > 2").select("lang", "n", F.explode(F.array(*[
        F.array_join(F.slice(words, start, F.col("n_words") - 1), " ") for start in (1, 2)])).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("n")))
    scored = _scored(phrases.join(inner, ["lang", "phrase", "n"], "left_anti"), parts, totals)
    best = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near_top = (scored.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", share).orderBy(*best))).where(F.col("place") <= top))
    return (near_top.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(table(spark, base_dir, "documents"))
