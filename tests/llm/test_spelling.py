"""Near words and their forms against a plain comparison of all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tidyload.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, shortest=7, least=2, times=10):
    counts = Counter(w for w in words if w is not None and len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= times * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def sample(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    base = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 11))) for _ in range(25)]
    out: list[str | None] = [None, "", "short", "aaaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaaaaa"] + ["aaaaaab"] * 200 + ["aaaaaaÿ"] * 20 + ["x" * 3_000] * 2 + ["x" * 3_001] * 2
    for _ in range(n):
        word = base[min(rng.randrange(25), rng.randrange(25))]
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1 :]])
        out.append(word)
    return out


def test_groups_equal_brute_force(spark):
    words = sample(5, 4_000)
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert {tuple(r) for r in spelling.group_spellings(rows).collect()} == expected(words)
    assert spelling.group_spellings(rows.limit(0)).count() == 0


def test_files_cut_into_blocks_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    monkeypatch.setattr(spelling, "STEP", 5)
    words = sample(6, 2_000)
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    assert {tuple(r) for r in spelling.group_spellings(rows).collect()} == expected(words)


def test_runs_of_letters(spark):
    row = spark.createDataFrame([("Über-Straße 42 ÉCOLE\nx",)], "text string").select(spelling.letter_runs("text").alias("r")).first()
    assert row.r == ["Über", "straße", "École", "x"]
