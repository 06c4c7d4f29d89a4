"""Phrases against a count of all phrases at once."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from odd_rows import documents
from pricefence.llm import phrases


def best_phrases(rows, top):
    """All phrases counted, scored and ranked in memory."""
    counts = {}
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", [Counter() for _ in range(4)])
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                seen[k].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        kept = []
        for phrase, a in [*seen[2].items(), *seen[3].items()]:
            if a < 10 or any(100 * b >= 50 * a and phrase in (longer[:2], longer[1:]) for longer, b in seen[3].items() if b >= 10):
                continue
            cuts = [(1_000_000 * a * a // (seen[k][phrase[:k]] * seen[len(phrase) - k][phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), seen[k][phrase[:k]], seen[len(phrase) - k][phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sum(seen[1].values()), -score))
    return sorted(found)


def made_up_texts():
    draw = random.Random(11)
    common = ["the", "The", "of", "é", "a\x85b", "to", "in"]
    fixed = ["new york", "new york city", "ping pong", "x\x1cy Z", "rare thing", "of the"]
    piece = lambda: " ".join(draw.choice(draw.choice([common, fixed, [f"w{draw.randint(0, 60)}"]])) for _ in range(draw.randint(1, 12)))
    text = lambda: "".join(piece() + draw.choice([". ", ",", "\n", "\t", "  ", "!?"]) for _ in range(draw.randint(0, 12)))
    return [(draw.choice(["en", "en", "en", "de", None, "fr"]), draw.choice([text(), text(), text(), None])) for _ in range(900)]


@pytest.mark.parametrize("top", [3, 20, 2000])
def test_phrases_equal_a_full_count(spark, top):
    rows = made_up_texts()
    table = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(tuple(r) for r in phrases.mine_phrases(table, top=top).collect())
    assert found == best_phrases(rows, top) and len(found) > 10


def test_steps_do_not_change_counts(monkeypatch):
    text = " ".join(f"w{i * i % 7} b{i % 5}. c" for i in range(400)).encode()

    def count():
        counter, total = phrases.PhraseCounter((1, 2, 3)), Counter()
        for found in (*(counter.add(part) for part in (text, b"", text[::-1], b"one")), counter.counts()):
            for phrase, n in found:
                for key, times in zip(phrase.to_pylist(), n.tolist()):
                    total[key] += times
        return total

    whole = count()
    monkeypatch.setattr(phrases, "_STEP_WORDS", 40)
    monkeypatch.setattr(phrases, "_STEP_BYTES", 100)
    assert count() == whole and whole[b"w1 b1"] > 10


def test_phrases_of_odd_rows(spark):
    assert phrases.mine_phrases(documents(spark).limit(0)).count() == 0
    found = phrases.mine_phrases(documents(spark)).collect()
    assert {r.lang for r in found} == {"en"} and all(r.a >= 10 for r in found)
