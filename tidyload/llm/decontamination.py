"""Find benchmark passages in training documents by spaced-seed hashing.

A spaced seed hashes some words of a window and ignores the rest, so a window still
matches when an ignored word was replaced. Several fixed masks ignore different
places. The seeds of the benchmark and of the documents are joined on their hashes.
A match only shows where to look: each seed carries the words around its window, and
item and document are compared there word by word. An item counts as leaked when the words found
equal around matches that line up are enough of it, whatever was replaced, added or left out between them.
Matches line up when they put the item's beginning at about the same place of the document.
Short items have masks of their own length. The shortest are matched exactly, where they stand alone.

A filter of fixed size, made from the benchmark's hashes, lets a document's task keep
only seeds that can match. Nothing but those is shuffled; a larger benchmark lets
more of them through and loses none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import UNSPACED, bound_batches, hash_words, read, written
from tidyload.operators.joins import join_small

# Word positions that each mask looks at, in a window of nine words. Together they meet nearly every item
# of twelve words or more of which a fifth was replaced.
MASKS = ((0, 4, 5, 6, 7, 8), (0, 1, 2, 3, 5, 8), (0, 1, 3, 4, 7, 8))
# Items with fewer words have masks as long as themselves; together these ignore every word once.
SHORT = 12
# Items with fewer words must be held exactly and stand alone, as a line or sentence does.
TOLERANT = 5
# Words compared before a window's start, and from it on.
BEFORE, AFTER = 16, 25
# Share of an item's words, and their least number, that a document must hold.
SHARE = 0.6
LEAST = 10
FILTER_BITS = 22
# Words of documents hashed together.
BLOCK_WORDS = 200_000
# Matches whose surroundings are gathered together.
BLOCK_MATCHES = 50_000
# Scripts without spaces give one word per character.
WORD = re.compile(f"[{UNSPACED}]|[^\\W_{UNSPACED}]+")
# What separates a line, sentence, quotation or bracket from the words beside it.
BREAK = re.compile(r"[\n.!?:;\"“”«»()\[\]|。！？：；「」]")
# Odd factors that make one number of the words around a match.
MIXERS = np.random.default_rng(1).integers(1 << 62, size=BEFORE + AFTER, dtype=np.uint64) | np.uint64(1)


def _seeds(words: np.ndarray, number: int) -> np.ndarray:
    """The hash of the masked words of every window that starts at a word."""
    mask, length = ALL_MASKS[number]
    n = max(0, len(words) - length + 1)
    out = np.full(n, number, np.uint64)
    for place in mask:
        out = (out ^ words[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the filter."""
    return seeds >> np.uint64(64 - FILTER_BITS), seeds & np.uint64((1 << FILTER_BITS) - 1)


def _around(words: np.ndarray, owner: np.ndarray, starts: np.ndarray, outside: int) -> np.ndarray:
    """A row per window start: 31-bit hashes of the words around it, and ``outside`` beyond the ends of its text."""
    at = starts[:, None] + np.arange(-BEFORE, AFTER)
    inside = (at >= 0) & (at < len(words))
    at = np.where(inside, at, starts[:, None])
    inside &= owner[at] == owner[starts][:, None]
    return np.where(inside, (words[at] >> np.uint64(33)).astype(np.int32) | 2, outside).astype(np.int32)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (BEFORE + AFTER), pa.array(rows.ravel()))


def _short_masks() -> dict[int, list[tuple[int, ...]]]:
    """Masks by length of item. Each leaves out every k-th word, with k as small as leaves five words, or all but one."""
    masks = {n: [tuple(range(n))] for n in range(1, TOLERANT)}
    for n in range(TOLERANT, SHORT):
        k = next((k for k in range(3, n) if n - -(-n // k) >= 5), n)
        masks[n] = [tuple(i for i in range(n) if i % k != left) for left in range(k)]
    return masks


SHORT_MASKS = _short_masks()
# Every mask with the length of its window, and for short items that of the item.
ALL_MASKS = [(m, m[-1] + 1) for m in MASKS] + [(m, n) for n, masks in SHORT_MASKS.items() for m in masks]


def masks_for(length: int) -> list[int]:
    """Numbers of the masks that apply to an item of ``length`` words."""
    if length >= SHORT:
        return list(range(len(MASKS)))
    return [k for k, (_, n) in enumerate(ALL_MASKS) if k >= len(MASKS) and n == length]


def _alone(text: str, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from each of ``starts`` on have a break, or an end of the text, on both sides."""
    spans = [m.span() for m in WORD.finditer(text)]
    ends = [0, *[end for _, end in spans]]
    begins = [*[start for start, _ in spans], len(text)]
    free = lambda i: i in (0, len(spans)) or BREAK.search(text, ends[i], begins[i]) is not None
    return np.array([free(i) and free(i + length) for i in starts.tolist()], bool)


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """``seed, mask, item_id, at, words, item_around`` for every window of every row of ``item_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for item, text in zip(*b.columns, strict=True):
                hashes = hash_words(WORD.findall((text.as_py() or "").lower()))
                for number in masks_for(len(hashes)):
                    seeds = _seeds(hashes, number).view(np.int64)
                    n = len(seeds)
                    around = _around(hashes, np.zeros(len(hashes), np.int8), np.arange(n), 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds), pa.array(np.full(n, number, np.int32)), pa.array([item.as_py()] * n, item.type),
                         pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, len(hashes), np.int32)), _lists(around)],
                        ["seed", "mask", "item_id", "at", "words", "item_around"])

    rows = items.select("item_id", "text")
    return rows.mapInArrow(run, f"seed long, mask int, item_id {rows.schema['item_id'].dataType.simpleString()}, at int, words int, item_around array<int>")


def document_seeds(docs: DataFrame, numbers: list[int], filled: np.ndarray) -> DataFrame:
    """``seed, mask, doc_id, pos, around`` for the windows of rows of ``doc_id, text`` that pass the filter."""

    def matches(ids: list, kind: pa.DataType, texts: list[str], words: list[list[str]]) -> Iterator[pa.RecordBatch]:
        hashes = hash_words([w for own in words for w in own])
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in words])
        first_word = np.searchsorted(owner, np.arange(len(texts)))
        for number in numbers:
            seeds, length = _seeds(hashes, number), ALL_MASKS[number][1]
            first, second = _slots(seeds)
            found = np.flatnonzero(filled[first])
            found = found[filled[second[found]]]
            found = found[owner[found] == owner[found + length - 1]]  # a window ends in the text it starts in
            if length < TOLERANT:
                each = np.split(found, np.flatnonzero(np.diff(owner[found])) + 1) if len(found) else []
                found = np.concatenate([part[_alone(texts[o], part - first_word[o], length)] for part in each for o in [owner[part[0]]]] or [found])
            for start in range(0, len(found), BLOCK_MATCHES):
                part = found[start : start + BLOCK_MATCHES]
                around = _around(hashes, owner, part, 0)
                # A seed with the same words around it proves the same wherever it stands in a document.
                digest = (around.astype(np.uint64) * MIXERS).sum(axis=1, dtype=np.uint64)
                once = np.unique(np.stack([owner[part].astype(np.uint64), seeds[part], digest]), axis=1, return_index=True)[1]
                part, n = part[once], len(once)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[part].view(np.int64)), pa.array(np.full(n, number, np.int32)), pa.array([ids[i] for i in owner[part]], kind),
                     pa.array((part - first_word[owner[part]]).astype(np.int32)), _lists(around[once])],
                    ["seed", "mask", "doc_id", "pos", "around"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts, words, size = [], [], [], 0
            for doc, text in zip(*b.columns, strict=True):
                ids.append(doc.as_py())
                texts.append(text.as_py().lower())
                words.append(WORD.findall(texts[-1]))
                size += len(words[-1])
                if size >= BLOCK_WORDS:
                    yield from matches(ids, doc.type, texts, words)
                    ids, texts, words, size = [], [], [], 0
            if ids:
                yield from matches(ids, b.column(0).type, texts, words)

    rows = docs.select("doc_id", "text").dropna()
    return rows.mapInArrow(run, f"seed long, mask int, doc_id {rows.schema['doc_id'].dataType.simpleString()}, pos int, around array<int>")


def leaked_passages(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, words_found, item_words`` for every item that a document holds.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; words are compared in lower case
    without punctuation, and each character of a script without spaces is a word. An item is held when a document has ``share`` of its words, and ``LEAST`` or
    all of them, at the same places around matching windows, within a stretch about as long as the item. Rows without id or text match nothing; repeated rows count once.
    Of an item under ``SHORT`` words one word may differ. One under ``TOLERANT`` words must be held exactly and
    stand alone between breaks, since so few words also occur in any other sentence. Other columns are left out.
    """
    bound_batches(docs.sparkSession)
    seeds = written(benchmark_seeds(items.filter("item_id is not null").dropDuplicates(["item_id", "text"])), "benchmark-seeds")
    filled = np.zeros(1 << FILTER_BITS, bool)
    low = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1).cast("long"))
    # At most as many rows as the filter has places.
    slots = seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS), low)).alias("slot")).distinct()
    filled[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    numbers = [r["mask"] for r in seeds.select("mask").distinct().collect()]
    found = join_small(document_seeds(docs, numbers, filled), seeds, ["seed", "mask"], "inner")
    equal = F.filter(F.sequence(F.lit(0), F.lit(BEFORE + AFTER - 1)), lambda i: F.get("around", i) == F.get("item_around", i))
    # Where the item would begin, in two grids of the item's length, so that words added or left out in between do not part matches.
    begins = F.col("pos") - F.col("at")
    stretch = F.array(F.floor(2 * begins / F.col("words") / 2) * 2, F.floor((2 * begins / F.col("words") + 1) / 2) * 2 + 1)
    proven = found.select("doc_id", "item_id", "words", "at", F.explode(stretch).alias("stretch"), equal.alias("places"))
    proven = proven.select("doc_id", "item_id", "words", "stretch", "at", F.explode("places").alias("place"))
    proven = proven.select("doc_id", "item_id", "words", "stretch", (F.col("at") + F.col("place")).alias("word")).distinct()
    most = F.col("item_words") - (F.col("item_words") >= TOLERANT).cast("int")
    enough = F.least(most, F.greatest(F.lit(LEAST), F.col("item_words") * share))
    held = proven.groupBy("doc_id", "item_id", "stretch").agg(F.count(F.lit(1)).alias("words_found"), F.max("words").alias("item_words"))
    return (
        held.groupBy("doc_id", "item_id").agg(F.max("words_found").alias("words_found"), F.max("item_words").alias("item_words"))
        .filter(F.col("words_found") >= enough)
    )


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents and items."""
    return leaked_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
