"""Collocations against a brute-force count over small invented texts."""

from __future__ import annotations

import collections
import random
import re

import pytest

from changeflow.llm import phrases
from tests.llm.rows import documents

_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _by_hand(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for n in range(1, 6):
                    if i + n <= len(words):
                        counts[lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for longer, a in candidates.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    if a >= f[longer[i:i + n]]:
                        inside.add(longer[i:i + n])
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, k)
                                  for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], score))
        for rank, (_, _, p, a, left, right, score) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), a, left, right, total[lang], score))
    return sorted(out)


def _texts():
    rng = random.Random(5)
    words = ["a", "The", "of", "x1", "é", "it's", "new", "york", "Ünder", "\x1f", "word word", "日本"]
    rows = []
    for i in range(120):
        text = [rng.choices(words, [30, 9, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])[0] for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 4)):
            text[rng.randint(0, len(text)):0] = ["New", "York", "city", "hall"]
        rows.append((i, "".join(w + rng.choice([" "] * 9 + ["\t", ", ", ".", "\r\n", "  "]) for w in text),
                     rng.choice(["en", "en", "fr", None, "und"])))
    return rows + [(500, None, "en"), (501, "", "fr"), (502, "a " * 3000, "en"), (None, "?!", "de"),
                   (7, "new york " * 20, "en"), (7, "new york " * 20, "en")]


@pytest.mark.parametrize("numbered, hot_share", [(1 << 18, 64), (4, 5), (2, 1)])
def test_collocations_equal_brute_force(spark, monkeypatch, numbered, hot_share):
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    rows = _texts()
    docs = documents(spark, rows)
    for least, top in ((5, 40), (12, 1000)):
        got = phrases.collocations(docs, least, top).collect()
        assert sorted(tuple(r) for r in got) == _by_hand(rows, least, top)
    assert phrases.collocations(documents(spark, [])).count() == 0


def test_long_texts_are_split_without_losing_phrases():
    text = " ".join(random.Random(6).choices(["one", "two.", "three", "\tfour"], k=5000)).encode()
    whole, = [w[:n] for w, n in phrases.split_words(text)]
    parts = list(phrases.split_words(text, 100))
    assert [w for words, n in parts for w in words[:n]] == whole
    at = 0
    for words, n in parts:
        assert words == whole[at:at + len(words)] and (len(words) >= n + 4 or at + n == len(whole))
        at += n
