"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text's subwords are the runs of 3 and 4 bytes of its lower-cased form, spaces
included, hashed into a fixed number of buckets. A text is the average of its
buckets' embeddings; a linear softmax turns it into language probabilities. Both are
trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled documents. One fold of the sample sets the softmax temperature and, for each
length of text, the score under which a prediction is rejected: short texts score lower, however clean.

The average and the linear layer commute, so prediction adds up one small score row
per subword, whatever the embeddings' width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import FOLDS, bound_batches, fold, read

BITS = 15
BUCKETS = 2 << BITS  # one half for each subword length
WIDTH = 16
EPOCHS = 8
RATE = 0.5
# Labelled documents drawn per language and bytes of text drawn in all, both in expectation.
SAMPLE = 300
SAMPLE_BYTES = 64 << 20
# Share of right calibration predictions that the rejection score may turn away.
REJECTED = 0.001
# Fewest calibration texts that set a length's lowest score; fewer are joined by those of the next lengths.
ENOUGH = 200
# Beginnings of calibration texts, in bytes, that show how texts of that length score.
BEGINNINGS = [1 << k for k in range(3, 13)]
# Bytes of text hashed at once.
BLOCK = 1 << 18
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row per bucket, a column per language
    bias: np.ndarray
    temperature: float = 1.0
    accept: np.ndarray | float = 0.0  # the lowest accepted score, by ``length_bins``; the last one holds for all longer texts


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of ``texts``, text after text, and where each text's begin.

    A text gives one subword of each length per byte, and a few for the spaces around it.
    """
    joined = np.frombuffer(b"".join([b" " + t + b"   " for t in texts]) + b"   ", np.uint8).astype(np.uint32)
    four = joined[:-3] | joined[1:-2] << 8 | joined[2:-1] << 16 | joined[3:] << 24
    buckets = np.empty((len(four), 2), np.int32)
    buckets[:, 0] = four * np.uint32(2654435761) >> np.uint32(32 - BITS)
    buckets[:, 1] = ((four & np.uint32(0xFFFFFF)) * np.uint32(2246822519) >> np.uint32(32 - BITS)) + np.uint32(1 << BITS)
    starts = np.cumsum([0] + [len(t) + 4 for t in texts[:-1]])
    return buckets, starts


def _blocks(texts: Iterator[str]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for t in texts:
        held.append(t.lower().encode())
        size += len(held[-1])
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def length_bins(sizes: np.ndarray) -> np.ndarray:
    """The number of binary digits of each text's length in bytes."""
    return np.frexp(np.asarray(sizes, float))[1]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, kinds: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Bucket scores and bias from texts given as distinct buckets with their shares."""
    rng = np.random.default_rng(seed)
    emb = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, kinds), np.float32), np.zeros(kinds, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(features)):
            at, share = features[i]
            mean = share @ emb[at]
            error = _softmax((mean @ out + bias)[None])[0]
            error[labels[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # A bucket's share of the mean is small, so its step is taken relative to the largest share.
            emb[at] -= rate * np.outer(share / share.max(), back)
    return emb @ out, bias


def _calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray, sizes: np.ndarray, whole: np.ndarray) -> None:
    """Set the temperature that makes the labels of whole texts likeliest, and the scores under which to reject."""
    if not len(labels):
        return
    own = np.arange(whole.sum())
    grid = np.geomspace(0.25, 20, 60)
    loss = [-np.log(_softmax(logits[whole] / t)[own, labels[whole]] + 1e-9).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(logits / model.temperature)
    right, bins = p.argmax(axis=1) == labels, length_bins(sizes)
    model.accept = np.zeros(bins.max() + 1)
    for k in range(len(model.accept)):
        scores = np.zeros(0)
        # Shorter texts first: they score lower, so no clean text is turned away for them.
        for near in [*range(k, -1, -1), *range(k + 1, len(model.accept))]:
            if len(scores) < ENOUGH:
                scores = np.append(scores, p.max(axis=1)[right & (bins == near)])
        model.accept[k] = np.quantile(scores, REJECTED) if len(scores) else 0.0


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn the values of ``lang`` from ``doc_id, text, lang``, leaving out fold 0.

    About ``SAMPLE`` documents per language are drawn by a hash of their id and used with their whole
    texts; where these would hold more than ``SAMPLE_BYTES``, each language gets an equal part of that. Every language
    gives one document at least. Rows without text or lang are ignored. With nothing
    to learn from, the model knows no language.
    """
    bound_batches(docs.sparkSession)
    usable = docs.select("doc_id", "text", "lang").filter((fold() != 0) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes"), F.min(draw).alias("least")).collect()
    languages = sorted(r["lang"] for r in counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    share = {r["lang"]: min(SAMPLE / r["rows"], SAMPLE_BYTES / len(languages) / max(1, r["bytes"])) for r in counts}
    # Every language gives the document with the smallest draw at least.
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], max(share[r["lang"]], r["least"]))])
    sample = usable.filter(draw <= F.element_at(rates, F.col("lang"))).select("lang", fold().alias("fold"), "text")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lang, part, text in zip(*b.columns, strict=True):
                data = text.as_py().lower().encode()
                for size in [len(data), *[n for n in BEGINNINGS if n < len(data) and part.as_py() == FOLDS - 1]]:
                    at, n = np.unique(subwords([data[:size]])[0], return_counts=True)
                    packed = pa.array([at.astype("<i4").tobytes()]), pa.array([(n / n.sum()).astype("<f4").tobytes()])
                    about = pa.array([lang.as_py()]), pa.array([part.as_py()]), pa.array([size]), pa.array([size == len(data)])
                    yield pa.RecordBatch.from_arrays([*about, *packed], ["lang", "fold", "size", "whole", "at", "share"])

    rows = sample.mapInArrow(featurise, "lang string, fold long, size long, whole boolean, at binary, share binary").collect()
    features = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["share"], "<f4")) for r in rows]
    labels = np.array([languages.index(r["lang"]) for r in rows])
    tuning = np.array([r["fold"] == FOLDS - 1 for r in rows])
    learn = np.flatnonzero(~tuning) if (~tuning).any() else np.flatnonzero([r["whole"] for r in rows])
    model = LanguageModel(languages, *train([features[i] for i in learn], labels[learn], len(languages)))
    logits = np.array([features[i][1].astype(float) @ model.scores[features[i][0]] + model.bias for i in np.flatnonzero(tuning)])
    sizes, whole = (np.array([r[c] for r in rows])[tuning] for c in ("size", "whole"))
    _calibrate(model, logits, labels[tuning], sizes, whole)
    return model


def language_of(text: str, model: LanguageModel) -> Column:
    """A struct ``lang_pred, score, accepted`` for the text in column ``text``.

    Texts that are NULL, empty or without any letter get ``und``, score 0 and are not accepted; the
    others get the likeliest learned language and its probability, accepted from the score on
    that was calibrated for its length.
    Without learned languages every text gets ``und``.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        best, score, done = np.full(len(texts), len(model.languages)), np.zeros(len(texts)), 0
        bars, least = np.atleast_1d(model.accept), np.zeros(len(texts))
        for block in _blocks(texts[int(i)].as_py() for i in known):
            buckets, starts = subwords(block)
            sums = np.add.reduceat(model.scores[buckets[:, 0]] + model.scores[buckets[:, 1]], starts, axis=0, dtype=np.float64)
            sizes = 2 * np.diff([*starts, len(buckets)])
            p = _softmax((sums / sizes[:, None] + model.bias) / model.temperature)
            at = known[done : done + len(block)]
            best[at], score[at] = p.argmax(axis=1), p.max(axis=1)
            least[at] = bars[np.minimum(length_bins([len(t) for t in block]), len(bars) - 1)]
            done += len(block)
        accepted = (best < len(model.languages)) & (score >= least)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["lang_pred", "score", "accepted"])

    return run(F.when(F.col(text).rlike(r"\p{L}") & F.lit(len(model.languages) > 0), F.col(text)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``doc_id, text``, by ``language_of``. Other columns are left out."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", language_of("text", model).alias("found")).select("doc_id", "found.*")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns. No text is shuffled for it.

    A model that knows no language cannot reject any: then all texts with a letter stay.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    bound_batches(docs.sparkSession)
    return docs.filter(language_of("text", model)["accepted"])


def run_language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from labelled documents outside fold 0 and predict the language of every document."""
    docs = read(spark, folder, "documents")
    held_out = (fold() == 0).alias("held_out")
    return predict_languages(docs, fit_languages(docs)).select("doc_id", held_out, "lang_pred", "score", "accepted")
