"""Remove passages that repeat across documents.

Texts are cut into units: lines, and the sentences in them. A unit also begins at
every capital letter after white space, so a passage pasted into the middle of a
sentence is cut like its original. Chinese and Japanese sentences end without white space, and
length is also counted in characters where words are not spaced. Units are normalised and hashed, and equal hashes
are grouped over all documents. The earliest unit of each group stays; later ones are
repeats. A run of repeats is removed when it has ``MIN_WORDS`` words and most of them come from one
earlier document, so phrases and short lines that are common anywhere stay, also side by side.

The result states where the removed spans were in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.llm.common import UNSPACED, bound_batches, hash_words, read, written

# Fewest words of a run of repeated units that is removed.
MIN_WORDS = 30
# Units with fewer words are not looked up; they go with the units around them.
UNIT_WORDS = 3
# Characters of scripts without spaces that count as a word.
WORD_CHARACTERS = 2
WIDE = re.compile(f"[{UNSPACED}]")
# White space at a line's end, after a sentence's end, or before a Latin, Greek or Cyrillic capital; after a
# full-width stop also nothing.
BOUNDARY = re.compile(r"\s*\n\s*|(?<=[.!?])\s+|(?<=[。！？｡])\s*|\s+(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def units(text: str) -> list[tuple[int, int, str, int]]:
    """Start, end, normalised text and length in words of each unit; a unit reaches to the start of the next."""
    cuts = [0, *[m.end() for m in BOUNDARY.finditer(text)], len(text)]
    wide = not text.isascii() and WIDE.search(text) is not None
    found = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a < b:
            words = text[a:b].lower().split()
            unit, length = " ".join(words), len(words)
            if wide:
                spaced, characters = WIDE.subn(" ", unit)
                length = len(spaced.split()) + characters // WORD_CHARACTERS if characters else length
            found.append((a, b, unit, length))
    return found


def unit_digests(docs: DataFrame) -> DataFrame:
    """``digest, doc_id, unit`` for the units of every text that are long enough to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                joined, owner, number = [], [], []
                for row, text in enumerate(part.column(1)):
                    for k, (_, _, unit, length) in enumerate(units(text.as_py())):
                        if length >= UNIT_WORDS:
                            joined.append(unit)
                            owner.append(row)
                            number.append(k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hash_words(joined).view(np.int64)), part.column(0).take(pa.array(owner, pa.int64())), pa.array(number, pa.int32())],
                    ["digest", "doc_id", "unit"])

    rows = docs.select("doc_id", "text").dropna()
    return rows.mapInArrow(run, f"digest long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, unit int")


def _copied_parts(run: list[tuple[int, int, int, int | None]], min_words: int) -> Iterator[dict[str, int]]:
    """The parts of a run of repeated units (start, end, words, earlier document) that one document explains.

    A document explains what lies between the first and last unit that it holds, if it has most of the words there.
    """
    total = sum(words for *_, words, _ in run)
    held: dict[int | None, int] = {}
    for *_, words, source in run:
        if source is not None:
            held[source] = held.get(source, 0) + words
    if total >= min_words and 2 * max(held.values()) >= total:
        yield {"start": run[0][0], "end": run[-1][1]}
        return
    done = 0
    for source in held:
        own = [i for i, unit in enumerate(run) if unit[3] == source]
        part = run[own[0] : own[-1] + 1]
        words = sum(unit[2] for unit in part)
        if words >= min_words and 2 * held[source] >= words and part[0][0] >= done:
            done = part[-1][1]
            yield {"start": part[0][0], "end": done}


def removed_spans(text: str, repeated: dict[int, int], min_words: int = MIN_WORDS) -> list[dict[str, int]]:
    """Spans of ``text`` to remove, given its repeated units by number, each with the earlier document that holds it.

    Units too short to be looked up continue a run but do not start one or end it.
    """
    spans, run, waiting = [], [], []
    for k, (a, b, _, length) in enumerate([*units(text), (len(text), len(text), "", UNIT_WORDS)]):
        if k in repeated:
            run += [*waiting, (a, b, length, repeated[k])]
            waiting = []
        elif length < UNIT_WORDS:
            waiting += [(a, b, length, None)] if run else []
        else:
            spans += _copied_parts(run, min_words) if run else []
            run, waiting = [], []
    return spans


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed``: their spans in the original text.

    The occurrence with the smallest ``doc_id``, and in it the first, stays; passages under ``min_words`` words stay everywhere. NULL and empty texts, and rows
    without ``doc_id``, come back as they are. Rows that repeat a ``doc_id`` are taken for one
    document and cut alike. All other columns stay, except one already named ``removed``, which is replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("removed")
    found = written(unit_digests(docs), "passage-units")
    shared = found.groupBy("digest").agg(F.min(F.struct("doc_id", "unit")).alias("first"), F.count(F.lit(1)).alias("n"))
    shared = written(shared.filter("n > 1").select("digest", "first"), "passage-groups")
    later = found.join(shared, "digest").filter(F.struct("doc_id", "unit") > F.col("first"))
    # A document's list is bounded by its own length.
    repeated = later.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("unit", F.xxhash64("first.doc_id").alias("source")))).alias("__repeated"))
    marked = docs.join(repeated, "doc_id", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "__repeated")
    schema = T.StructType([*docs.schema.fields, T.StructField("removed", SPANS)])
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for b in batches:
            texts, spans = [], []
            for text, numbers in zip(b.column(place), b.column(b.num_columns - 1), strict=True):
                text = text.as_py()
                gone = removed_spans(text, dict(numbers.as_py()), min_words) if text and numbers.is_valid else []
                keep = zip([0, *[s["end"] for s in gone]], [*[s["start"] for s in gone], len(text or "")], strict=True)
                texts.append("".join([text[a:z] for a, z in keep]) if gone else text)
                spans.append(gone)
            columns = [*b.columns[:place], pa.array(texts, pa.string()), *b.columns[place + 1 : -1], pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return marked.mapInArrow(run, schema)


def run_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated passages removed, and the removed spans."""
    return remove_repeated_passages(read(spark, folder, "documents")).select("doc_id", "text", "removed")
