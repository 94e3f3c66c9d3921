"""Link documents whose word shingles are nearly the same, by token-combination prefixes.

Two sets that reach the threshold can differ in few shingles, so when all shingles are
put in one global order, the first few of each set (its prefix) must meet. The order
is by rarity: a document with enough shingles of its own has no partner and drops out
after one count. Where a prefix must go on into frequent shingles it is extended, and
combinations of two frequent shingles are indexed instead of single ones; rare ones
are indexed alone. The extension guarantees that two partners share either a rare
shingle or two frequent ones in the same small group, so the pairs of a prefix stay few.

Candidates are verified on the whole texts. Each document is first compared with the most
central document among those it meets, which joins most of a group of copies without looking at all its
pairs. What is still apart is told apart by the shingles in which each document differs from that centre: two
documents of one centre can only link if they share most of these, and as such shingles are rare, few pairs
meet. Documents of different centres are paired by their prefixes. So no link between two groups is lost.

Only shingles whose hash is under a cut are indexed; the order puts those first, and a set
with too few of them adds its next ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import bound_batches, hash_words, read, written
from tidyload.operators.components import connected_components

# A shingle in more documents than this is frequent and is indexed in pairs.
RARE = 50
# Shingles that the prefix is extended by, as a share of the set's size rounded down to a power of two.
EXTENSION = 16
# Share of all shingles that is indexed, above the share in which partners may differ.
MARGIN = 0.1
FILTER_BITS = 24


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer.

    Only A to Z are lower-cased, and only ASCII white space separates words.
    """
    found = hash_words((text or "").encode().lower().split())
    size = min(words, len(found))
    if not size:
        return np.zeros(0, np.uint64)
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ found[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _signed(hashes: np.ndarray) -> np.ndarray:
    """Unsigned hashes as signed integers in the same order."""
    return (hashes ^ np.uint64(1 << 63)).view(np.int64)


def _groups(size: int, percent: int) -> set[int]:
    """Numbers of groups that frequent shingles are split into: one for the set's size, one for its largest partner's."""
    return {max(1, (1 << (int(n).bit_length() - 1)) // EXTENSION) for n in (size, size * 100 // percent)}


def prefix_length(size: int, percent: int) -> int:
    return size * (100 - percent) // 100 + max(_groups(size, percent)) + 1


def _signatures(tokens: np.ndarray, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Rare shingles of a prefix, and a hash of each two frequent ones in a group."""
    frequent, out = np.sort(tokens[counts > RARE]), [tokens[(counts > 1) & (counts <= RARE)]]
    for groups in _groups(size, percent):
        group = frequent.view(np.uint64) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        members, group = frequent[order].view(np.uint64), group[order]
        for step in range(1, len(members)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            mixed = (members[:-step][same] * np.uint64(0xD6E8FEB86659FD93)) ^ (members[step:][same] + np.uint64(groups))
            out.append((mixed * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
    return np.unique(np.concatenate(out))


def document_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n, digest, parity, tokens``: a set's size, a digest of it, the parities of 256 hash classes, and its indexed shingles."""
    cut = np.uint64(int(((100 - percent) / 100 + MARGIN) * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 1000):
                part, rows = b.slice(start, 1000), []
                for text in part.column(1):
                    found = shingles(text.as_py(), words)
                    n = len(found)
                    kept = found[: max(int(np.searchsorted(found, cut)), prefix_length(n, percent))] if n else found
                    parity = np.packbits(np.bincount((found >> np.uint64(8) & np.uint64(255)).astype(np.int64), minlength=256) & 1 == 1).view(np.int64)
                    rows.append((n, hashlib.blake2b(found.tobytes(), digest_size=16).digest(), parity, _signed(kept)))
                n, digest, parity, tokens = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(digest), pa.array(parity, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64()))],
                    ["doc_id", "n", "digest", "parity", "tokens"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n long, digest binary, parity array<long>, tokens array<long>")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in ``ids``, found with a filter of fixed size so that the other texts are not shuffled."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    filled = np.zeros(1 << FILTER_BITS, bool)
    for part in ids.select((slot / 4096).cast("int").alias("block"), (slot % 4096).cast("int").alias("place")).groupBy("block").agg(F.collect_set("place").alias("places")).toLocalIterator():
        filled[part["block"] * 4096 + np.array(part["places"])] = True
    shipped = docs.sparkSession.sparkContext.broadcast(np.packbits(filled).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(shipped.value, np.uint8)).astype(bool)
        for b in batches:
            yield b.filter(pa.array(bits[b.column(2).to_numpy()])).select(["doc_id", "text"])

    rows = docs.select("doc_id", "text", slot.alias("slot")).filter("doc_id is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text string").dropDuplicates(["doc_id"])


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst, linked, n, other, differing`` of each pair: both sizes, and the shingles that only one of the two has.

    ``differing`` is left empty where it would hold as many shingles as ``src``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                b, rows = whole.slice(start, 100), []
                for one, other in zip(b.column(2), b.column(3), strict=True):
                    x, y = shingles(one.as_py(), words), shingles(other.as_py(), words)
                    differing = np.setxor1d(x, y, assume_unique=True)
                    linked = len(differing) * (100 + percent) <= (len(x) + len(y)) * (100 - percent)
                    rows.append((linked, len(x), len(y), _signed(differing if len(differing) < len(x) else x[:0])))
                linked, n, m, differing = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1), pa.array(linked), pa.array(n, pa.int64()), pa.array(m, pa.int64()), pa.array(differing, pa.list_(pa.int64()))],
                    ["src", "dst", "linked", "n", "other", "differing"])

    first = texts.select(F.col("doc_id").alias("src"), F.col("text").alias("one"))
    second = texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("other"))
    rows = pairs.join(first, "src").join(second, "dst").select("src", "dst", "one", "other")
    kind = rows.schema["src"].dataType.simpleString()
    return rows.mapInArrow(run, f"src {kind}, dst {kind}, linked boolean, n long, other long, differing array<long>")


def _around_centres(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``src, dst`` of documents of one centre that may link although their labels differ.

    The symmetric difference of two documents is that of their differences from the centre, so these must share a number of
    shingles that follows from the sizes. With the rarest first, the first shared one then lies near the front of
    both. Of two documents with different labels, one at least is not linked to the centre; then the
    other's first half is enough, which rarely goes beyond shingles of its own.
    """
    less, more = 100 - percent, 100 + percent
    around = compared.filter(F.size("differing") > 0).join(labels, F.col("src") == F.col("doc_id"), "left")
    around = around.select(F.col("src").alias("doc_id"), F.col("dst").alias("centre"), "linked", "n", "other", F.coalesce("label", "src").alias("label"), F.size("differing").alias("away"), "differing")
    tokens = around.withColumn("token", F.explode("differing")).drop("differing")
    shared = written(tokens.groupBy("centre", "token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "centre-counts")
    ordered = tokens.join(shared, ["centre", "token"], "left").groupBy("doc_id", "centre", "linked", "n", "other", "label", "away").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("df", F.lit(1)).alias("df"), "token"))).alias("t")
    )
    placed = ordered.select("*", F.posexplode("t").alias("pos", "s")).filter("s.df > 1").withColumn("token", F.col("s.token")).drop("t", "s")
    half = 2 * more * F.col("pos") <= more * F.col("away") + less * (F.col("n") - F.col("other")) + 2 * more
    full = percent * F.col("pos") <= less * F.col("n")
    placed = written(placed.withColumns({"asks": half, "answers": ~F.col("linked") & full}).filter("asks or answers"), "centre-differences")
    a, b = placed.filter("asks").alias("a"), placed.filter("answers").alias("b")
    room = less * (F.col("a.n") + F.col("b.n"))
    further = more * (F.col("a.away") - F.col("b.away"))
    fits = (2 * more * F.col("a.pos") <= room + further) & (2 * more * F.col("b.pos") <= room - further)
    met = a.join(b, (F.col("a.centre") == F.col("b.centre")) & (F.col("a.token") == F.col("b.token")) & (F.col("a.label") != F.col("b.label")) & fits)
    return met.select(F.least("a.doc_id", "b.doc_id").alias("src"), F.greatest("a.doc_id", "b.doc_id").alias("dst"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the threshold by their sizes and parities.

    Each class of hashes whose parity differs holds at least one shingle of only one set.
    """
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(4)), F.lit(0))
    return (small * 100 >= large * percent) & (differ * (100 + percent) <= (small + large) * (100 - percent))


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    Documents link when their sets of distinct ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the smallest ``doc_id`` reachable by links, the document included. A text with
    fewer words is one shingle; NULL, empty and blank texts have none and link with nothing. Rows
    that repeat a ``doc_id`` should have one text. A row without ``doc_id`` gets no component. Other columns are left out.
    """
    bound_batches(docs.sparkSession)
    sets = written(document_sets(docs, words, percent), "shingle-sets")
    alike = sets.filter("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    alike = written(alike.filter("first is not null"), "shingle-classes")
    # Unequal sets can only reach the threshold from this size on.
    sized = sets.filter((F.col("n") >= percent // (100 - percent)) & F.col("doc_id").isNotNull())
    spare = F.expr(f"n * {100 - percent} div 100")
    cut = int(((100 - percent) / 100 + MARGIN) * 2**64) - 2**63
    own = (
        sized.select("doc_id", F.explode("tokens").alias("token")).filter(F.col("token") < cut)
        .groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    )
    firsts = alike.select(F.col("first").alias("doc_id"))
    near = sized.join(own, "doc_id", "left").filter(F.coalesce("own", F.lit(0)) <= spare).join(firsts, "doc_id", "left_semi").drop("own", "digest")
    near = written(near.dropDuplicates(["doc_id"]), "shingle-near")

    tokens = near.select("doc_id", "n", F.explode("tokens").alias("token"))
    counts = written(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "shingle-counts")
    ranked = F.struct((F.col("token") >= cut).alias("late"), F.when(F.col("token") < cut, F.coalesce("df", F.lit(1))).alias("rank"), "token", F.coalesce("df", F.lit(1)).alias("df"))
    # A document's list is bounded by its own length.
    ordered = tokens.join(counts, "token", "left").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(ranked)).alias("t"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, n, token, df in zip(*b.columns, strict=True):
                size, df = n.as_py(), df.values.to_numpy()
                first = prefix_length(size, percent)
                found = _signatures(token.values.to_numpy()[:first], df[:first], size, percent)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([doc.as_py()] * len(found), doc.type), pa.array(np.full(len(found), (df == 1).sum()))],
                                                 ["signature", "doc_id", "alone"])

    kind = near.schema["doc_id"].dataType.simpleString()
    signed = ordered.select("doc_id", "n", "t.token", "t.df").mapInArrow(index, f"signature long, doc_id {kind}, alone long")
    signed = written(signed, "shingle-signatures")

    # The document with the fewest shingles of its own is the likeliest origin of the others.
    centre = signed.groupBy("signature").agg(F.min(F.struct("alone", "doc_id")).alias("centre"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    centre = written(centre.select("signature", F.col("centre.doc_id").alias("dst")), "shingle-centres")
    met = signed.join(centre, "signature").filter("doc_id <> dst").groupBy("doc_id", "dst").agg(F.count(F.lit(1)).alias("n"))
    pairs = met.groupBy(F.col("doc_id").alias("src")).agg(F.max_by("dst", F.struct("n", "dst")).alias("dst"))
    texts = written(_texts_of(docs, near), "shingle-texts")
    compared = written(_compared(pairs, texts, words, percent), "shingle-compared")
    links = compared.filter("linked").select("src", "dst")
    joined = connected_components(links).withColumnRenamed("node", "doc_id")

    around = compared.filter(F.size("differing") > 0).select(F.col("src").alias("doc_id"), F.col("dst").alias("centre"))
    known = written(near.select("doc_id", "n", "parity").join(joined, "doc_id", "left").join(around, "doc_id", "left").select(
        "doc_id", "n", "parity", F.coalesce("label", "doc_id").alias("label"), F.coalesce("centre", "doc_id").alias("centre")), "shingle-labels")
    placed = written(signed.select("signature", "doc_id").join(known.drop("n", "parity"), "doc_id"), "shingle-placed")
    mixed = placed.groupBy("signature").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("label", "centre") for f in (F.min, F.max)])
    mixed = written(mixed.filter("min_label <> max_label and min_centre <> max_centre").select("signature"), "shingle-mixed")
    apart = written(placed.join(mixed, "signature", "left_semi").join(known.select("doc_id", "n", "parity"), "doc_id"), "shingle-apart")
    foreign = (F.col("a.label") < F.col("b.label")) & (F.col("a.centre") != F.col("b.centre"))
    rest = apart.alias("a").join(apart.alias("b"), (F.col("a.signature") == F.col("b.signature")) & foreign & _may_link("a", "b", percent))
    rest = rest.select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")).unionByName(_around_centres(compared, joined, percent)).distinct()
    links = links.unionByName(_compared(rest, texts, words, percent).filter("linked").select("src", "dst"))

    final = connected_components(links).withColumnRenamed("node", "first")
    classes = written(alike.join(final, "first", "left").select("digest", F.coalesce("label", "first").alias("component_id")), "shingle-components")
    return sets.select("doc_id", "n", "digest").join(classes, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_near_duplicates(read(spark, folder, "documents"), words=3, percent=90)
