"""Packs documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored, text_hash
from changeflow.llm.tokens import WORDS_KEPT, encoded, tokenizer_spec
from changeflow.plans.tables import table
from changeflow.session import ship_package

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 23   # documents are packed together up to this many tokens
LEAST_TOKENS = 1 << 16   # with fewer, a task leaves its short texts to be packed with others'
LATER = 1 << 62          # first sequence_id of what tasks left over
TRIPLES_PER_LENGTH = 4
SWEEPS = 30


def combinations(counts: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Sets of two or three occurring lengths that fill the window exactly.

    Each length enters all its pairs and, as the largest part, a few triples.
    """
    lengths = np.flatnonzero(counts).tolist()
    have = set(lengths)
    found: list[tuple[int, ...]] = [(a, window - a) for a in lengths
                                    if 2 * a <= window and window - a in have]
    for a in reversed(lengths):
        left, n = window - a, 0
        for b in lengths[bisect_left(lengths, (left + 1) // 2):bisect_right(lengths, min(a, left - 1))]:
            if left - b in have:
                found.append((a, b, left - b))
                n += 1
                if n == TRIPLES_PER_LENGTH:
                    break
    return found


def repeat_counts(combos: list[tuple[int, ...]], counts: np.ndarray) -> list[float]:
    """Non-negative least squares: how often to use each combination to meet ``counts``.

    Improves one combination's count at a time, never below zero, in a few sweeps.
    """
    left = counts.astype(float).tolist()
    use = [0.0] * len(combos)
    norms = [sum(c.count(x) for x in c) for c in combos]
    for _ in range(SWEEPS):
        moved = 0.0
        for j, c in enumerate(combos):
            step = max(-use[j], sum(left[x] for x in c) / norms[j])
            if step:
                use[j] += step
                moved = max(moved, abs(step))
                for x in c:
                    left[x] -= step
        if moved < 0.25:
            break
    return use


def pack(sizes: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (text, start, length) that hold every token of texts of these sizes.

    The last tokens of all, too few for a window, form sequences whose lengths are powers of two,
    which need no padding.
    """
    full, rest = fill(sizes, window)
    return full + _powers_of_two(rest)


def fill(sizes: list[int], window: int = WINDOW, least: int = 0) -> tuple[list, list]:
    """Full sequences of pieces (text, start, length), and the pieces left over.

    Full windows are cut from long texts first. The rest of each text goes whole into a
    combination of lengths that fills a window, as often as least squares says. What remains is
    packed greedily, the longest first; a text is cut only where none fits the gap. Too few tokens
    for a window are left over. Texts of under ``least`` tokens together have hardly any lengths
    to combine, so all that is shorter than a window is left over whole.
    """
    out = []
    rests: dict[int, list[tuple[int, int]]] = {}
    for i, n in enumerate(sizes):
        full = n // window * window
        out += [[(i, s, window)] for s in range(0, full, window)]
        if n > full:
            rests.setdefault(n - full, []).append((i, full))
    if sum(sizes) < least:
        return out, [(i, s, n) for n, texts in rests.items() for i, s in texts]
    counts = np.zeros(window + 1, np.int64)
    for n, texts in rests.items():
        counts[n] = len(texts)
    combos = combinations(counts, window)
    for c, use in zip(combos, repeat_counts(combos, counts)):
        for _ in range(min(int(use + 0.5), *(len(rests[x]) // c.count(x) for x in c))):
            out.append([(*rests[x].pop(), x) for x in c])

    pool = sorted((n, i, s) for n, texts in rests.items() for i, s in texts)
    while pool:
        row, gap = [], window
        while pool and gap:
            k = bisect_right(pool, (gap, float("inf"), 0)) - 1
            if k >= 0:
                n, i, s = pool.pop(k)
            else:
                n, i, s = pool.pop(0)
                insort(pool, (n - gap, i, s + gap))
                n = gap
            row.append((i, s, n))
            gap -= n
        if gap:
            return out, row
        out.append(row)
    return out, []


def _powers_of_two(row: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces of one short sequence dealt over sequences of power-of-two lengths."""
    out, left = [], sum(n for _, _, n in row)
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        part = []
        while gap:
            i, s, n = row[0]
            part.append((i, s, min(n, gap)))
            row = row[1:] if n <= gap else [(i, s + gap, n - gap), *row[1:]]
            gap -= min(n, gap)
        out.append(part)
    return out


def _emit(texts: list[tuple], sequences: list[list[tuple[int, int, int]]], first: int | None,
          doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The pieces of the sequences, numbered from ``first``, or not yet if that is None, in batches.

    A text is its doc_id, text_hash, start in the document, doc_tokens and ids.
    """
    rows = [(texts[t], s, n, None if first is None else first + q, o) for q, o, (t, s, n) in (
        (q, o, p) for q, seq in enumerate(sequences)
        for o, p in zip(np.cumsum([0] + [n for *_, n in seq]).tolist(), seq))]
    for k in range(0, len(rows), 2000):
        some = rows[k:k + 2000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t[0] for t, *_ in some], doc_type),
             pa.array([t[1] for t, *_ in some], pa.int64()),
             pa.array([t[2] + s for t, s, *_ in some], pa.int64()),
             pa.array([n for _, _, n, *_ in some], pa.int64()),
             pa.array([t[3] for t, *_ in some], pa.int64()),
             *[pa.array([r[c] for r in some], pa.int64()) for c in (3, 4)],
             pa.array([t[4][s:s + n].astype("<u4").tobytes() for t, s, n, *_ in some], pa.binary())],
            ["doc_id", "text_hash", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def packed_sequences(docs: DataFrame, window: int = WINDOW, end_id: int = END_ID,
                     tokenizer: str | None = None, words_kept: int = WORDS_KEPT) -> DataFrame:
    """All tokens of ``docs``, each document closed by ``end_id``, in sequences of ``window``.

    Every task packs its own documents, in blocks that bound its memory. The result is written
    once; then only what the blocks left over is shuffled and packed together, so that few
    sequences are short, however many partitions there are. A worker remembers the ids of up to
    ``words_kept`` words: fewer take less memory and more time, with equal results.

    One row per piece: doc_id, text_hash, start (in the document), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (unsigned 32-bit little-endian). NULL text
    counts as empty: just ``end_id``. Repeated rows are packed as often as they occur, rows
    without doc_id under NULL. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    spec = tokenizer_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        texts, total, kind = [], 0, pa.int64()

        def packed() -> Iterator[pa.RecordBatch]:
            full, rest = fill([len(t[-1]) for t in texts], window, LEAST_TOKENS)
            yield from _emit(texts, full, first, kind)
            yield from _emit(texts, [rest], None, kind)

        for part, some in encoded(batches, spec, words_kept):
            kind = part.column("doc_id").type
            texts += [(d, h, 0, len(x) + 1, np.append(x, np.uint32(end_id))) for d, h, x in zip(
                part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist(), some)]
            total += sum(len(x) + 1 for x in some)
            if total >= BLOCK_TOKENS:
                yield from packed()
                first += total
                texts, total = [], 0
        yield from packed()

    def run_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, kind = [], pa.int64()
        for part in batches:
            kind = part.column("doc_id").type
            texts += [(*t, np.frombuffer(x, "<u4")) for *t, x in zip(*(part.column(c).to_pylist() for c in (
                "doc_id", "text_hash", "start", "doc_tokens", "ids")))]
        yield from _emit(texts, pack([len(t[-1]) for t in texts], window),
                         LATER + (TaskContext.get().partitionId() << 36), kind)

    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    schema = (f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash bigint, start bigint, length bigint, "
              "doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
    pieces = stored(rows.mapInArrow(run, schema), "packed")
    left = pieces.where("sequence_id IS NULL")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    # Sorted, so that a task that is run again packs the same sequences.
    again = (left.repartition(1 + tokens // BLOCK_TOKENS).sortWithinPartitions("doc_id", "text_hash", "start")
             .mapInArrow(run_again, schema))
    return pieces.where("sequence_id IS NOT NULL").union(again)


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with its ids' checksum."""
    return packed_sequences(table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")
