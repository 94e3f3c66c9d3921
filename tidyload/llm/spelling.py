"""Group spelling variants by a bit-sliced position index.

The index holds, for every position and letter, one bit per word of the vocabulary. A word is looked up
by running along its letters: one bitset marks the words that equal it so far, three others those
that differ by one replaced, added or missing letter, the last two read at shifted
positions. One machine operation advances 64 words at once.

Words that differ by one letter share their first or their last half, so each word is filed under
both halves and only such files are compared. A file of any size is cut into blocks; every word of it is looked up in each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyload.llm.common import written

# Words that one index should hold, and machine words of a bitset operation.
BLOCK = 8_192
STEP = 1 << 17


def letter_runs(text: str = "text") -> Column:
    """The runs of Latin letters (A to Z, a to z, U+00C0 to U+00FF) of a text; only A to Z are lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lowered, "[^a-zÀ-ÿ]+")


def near_pairs(words: list[str], shorter: int, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(word, other)`` of all pairs that are one edit apart, the shorter of them ``shorter`` long.

    ``words`` have ``shorter`` letters or one more; others are taken from those marked in ``indexed``.
    """
    length = np.array([len(w) for w in words])
    codes = np.array([w.ljust(shorter + 1, "\0") for w in words]).view(np.uint32).reshape(len(words), -1)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), -1)
    others = np.flatnonzero(indexed)
    place = np.arange(len(others))
    width, bit = len(others) // 64 + 1, np.uint64(1) << (place % 64).astype(np.uint64)
    index = np.zeros((shorter + 1, len(letters), width), np.uint64)
    for i in range(shorter + 1):
        np.bitwise_or.at(index[i], (codes[others, i], place // 64), bit)
    of_length = np.zeros((2, width), np.uint64)
    np.bitwise_or.at(of_length, (length[others] - shorter, place // 64), bit)

    found = []
    for size in (shorter, shorter + 1):
        asked = np.flatnonzero(length == size)
        for start in range(0, len(asked), max(1, STEP // width)):
            part = asked[start : start + max(1, STEP // width)]
            equal = np.full((len(part), width), ~np.uint64(0))
            replaced, added, missing = (np.zeros_like(equal) for _ in range(3))
            for i in range(size):
                letter = codes[part, i]
                here = index[i, letter]
                added = (added | equal) & index[i + 1, letter] if i < shorter else np.zeros_like(equal)
                missing = (missing & index[i - 1, letter] if i else missing) | equal
                replaced = (replaced & here) | (equal & ~here)
                equal &= here
            near = replaced & of_length[0] | (added | equal) & of_length[1] if size == shorter else missing & of_length[0]
            row, word = np.nonzero(near)
            bits = np.unpackbits(near[row, word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, offset = np.nonzero(bits)
            found.append((part[row[hit]], others[word[hit] * 64 + offset]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _best_near(block: pd.DataFrame) -> pd.DataFrame:
    """Per word of a block: how many of its near words are here, and the most frequent of them."""
    shorter = int(block["shorter"].iloc[0])
    words, n, half = block["word"].tolist(), block["n"].to_numpy(), shorter // 2
    one, other = near_pairs(words, shorter, block["indexed"].to_numpy())
    file = pd.factorize(block["file"])[0]
    front, at_end = pd.factorize(block["word"].str[:half])[0], block["file"].str.startswith("-").to_numpy()
    # A pair that shares both halves counts only under its first one.
    kept = (file[one] == file[other]) & ~(at_end[one] & (front[one] == front[other]))
    pairs = pd.DataFrame({"row": one[kept], "near": [words[i] for i in other[kept]], "near_n": n[other[kept]]})
    pairs = pairs.sort_values(["row", "near_n", "near"], ascending=[True, False, True])
    best = pairs.groupby("row", sort=True).agg(near=("near", "first"), near_n=("near_n", "first"), n_near=("near", "size")).reset_index()
    near = best["near"].to_numpy(object)
    return pd.DataFrame({"word": np.array(words, object)[best["row"]], "near": near, "near_n": best["near_n"], "n_near": best["n_near"]}).astype({"word": object, "near": object})


def _near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """``word, near, near_n, n_near`` of every word that has near words: how many, and the most frequent of them."""
    files = F.expr(
        "flatten(transform(array(length, length - 1), s -> array(named_struct('shorter', s, 'file', left(word, int(s div 2)) || '-'),"
        " named_struct('shorter', s, 'file', '-' || right(word, int(s div 2))))))"
    )
    filed = vocabulary.withColumn("length", F.length("word")).select("word", "n", F.inline(files)).filter(F.col("shorter") >= shortest)
    filed = written(filed, "spelling-files")
    sizes = filed.groupBy("shorter", "file").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    large = written(sizes.filter("parts > 1"), "spelling-large-files")
    blocks = filed.count() // BLOCK + 1
    parts = F.coalesce("parts", F.lit(1))
    placed = filed.join(large, ["shorter", "file"], "left").withColumn("own", F.pmod(F.xxhash64("word"), parts)).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    block = F.pmod(F.xxhash64("file", "part"), F.lit(blocks)).alias("block")
    rows = placed.select("shorter", block, "file", "word", "n", (F.col("own") == F.col("part")).alias("indexed"))
    found = rows.groupBy("shorter", "block").applyInPandas(_best_near, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(best, F.sum("n_near").alias("n_near")).select("word", "best.near", (-F.col("best.col1")).alias("near_n"), "n_near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms. Each round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct ``word`` of at least ``shortest`` letters that occurs ``least`` times.

    Two words are near if one inserted, deleted or replaced letter makes them equal. A word's ``form`` is its most
    frequent near word, ties going to the first in code point order, if that occurs at least ``times`` as often; else NULL. ``root`` is
    where the chain of forms ends, the word itself if it has none. NULL words and other columns are left out.
    """
    counts = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = written(counts.filter(F.col("n") >= least), "spelling-words")
    form = F.when(F.col("near_n") >= times * F.col("n"), F.struct("near", "near_n"))
    near = vocabulary.join(_near_words(vocabulary, shortest), "word", "left").withColumn("form", form)
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.near").alias("form"), F.col("form.near_n").alias("form_n")), "spelling-near")
    return near.join(_roots(near.filter("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
