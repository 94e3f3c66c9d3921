"""SentencePiece encoding and decoding with a table of distinct chunks.

In a model whose pieces never hold a white-space marker after another character, no
merge can cross from the end of one word into the marker of the next. Each marked
word then has the same ids wherever it stands. Every task keeps a table of the marked
words it has met, asks the library for the ids of each new one once, and joins the
ids of a text's words back by position. The result equals the library's own encoding
of the whole text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyload.llm.common import bound_batches, read

MARKER = "▁"
# Words a task's table may hold before it starts anew; results do not depend on it.
TABLE_WORDS = 300_000
# Packed ids or texts returned in one Arrow batch, in bytes.
BATCH_BYTES = 16 << 20
# Texts encoded together, in characters.
BLOCK_CHARS = 2 << 20


def _load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def words_are_independent(model: bytes) -> bool:
    """Whether words can be encoded one by one: no piece crosses into a marker, and spaces are kept as they are."""
    sp = _load(model)
    crossing = any(MARKER in sp.id_to_piece(i).lstrip(MARKER) for i in range(sp.get_piece_size()))
    probe = "a  b　ﬁ "
    return not crossing and sp.decode(sp.encode(probe)) == probe


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def marked_words(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it but for one, which its marker stands for.

    The library puts one marker before a text that is not empty, so its first word has one too.
    """
    if not text:
        return []
    words = text.replace(MARKER, " ").split(" ")
    if "" not in words:
        return words
    marked, spaces = [], 0
    for word in words[:-1]:
        if word:
            marked.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return [*marked, " " * spaces + words[-1]]


class ChunkTable:
    """Packed ids of the marked words met so far."""

    def __init__(self, sp: sentencepiece.SentencePieceProcessor):
        self.sp = sp
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; words not met before are encoded together."""
        split = [marked_words(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > TABLE_WORDS:
            self.known = {}
            new = list(set().union(*split))
        self.known.update(zip(new, map(_pack, self.sp.encode(new, num_threads=1)), strict=True))
        # An empty word is a marker alone, which the library leaves out of an empty text.
        self.known[""] = _pack([self.sp.piece_to_id(MARKER)])
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in split]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Lists of texts of bounded size; NULL counts as empty."""
    held, size = [], 0
    for t in texts:
        held.append(t.as_py() or "")
        size += len(held[-1])
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _batches(keys: pa.Array, packed: Iterator[bytes], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of keys and packed ids, each of bounded size."""
    start, held, size = 0, [], 0
    for value in packed:
        held.append(value)
        size += len(value)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([keys.slice(start, len(held)), pa.array(held, pa.binary())], names)
            start, held, size = start + len(held), [], 0
    if held:
        yield pa.RecordBatch.from_arrays([keys.slice(start, len(held)), pa.array(held, pa.binary())], names)


def encode(texts: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` for every row: begin id, the text's ids, end id, packed as little-endian 32-bit integers.

    A NULL text counts as empty and gives the begin and end ids only. Other columns are left out.
    """
    if not words_are_independent(model):
        raise ValueError("this model's pieces can cross white space; encode whole texts with the library instead")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _load(model)
        table, begin, end = ChunkTable(sp), _pack([sp.bos_id()]), _pack([sp.eos_id()])
        for b in batches:
            ids = (begin + x + end for texts in _blocks(b.column(1)) for x in table.ids(texts))
            yield from _batches(b.column(0), ids, [key, "ids"])

    bound_batches(texts.sparkSession)
    rows = texts.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids binary")


def decode(tokens: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """All columns of ``tokens`` and the text of its packed ids, decoded by the library.

    NULL ids give an empty text. A column already named as ``into`` is replaced.
    """
    bound_batches(tokens.sparkSession)
    rows = tokens.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _load(model)
        for b in batches:
            texts = [sp.decode(memoryview(x.as_py() or b"").cast("I").tolist()) for x in b.column(ids)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], [*b.schema.names, into])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, T.StringType())]))


def read_model(path: str | None = None) -> bytes:
    """A model file's content, which the driver ships to the tasks.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return a count and digests of both."""
    model = read_model()
    return decode(encode(read(spark, folder, "documents"), model), model).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
