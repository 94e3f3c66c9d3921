"""Toxicity scores from class-conditional Kneser-Ney language models.

Two character models, one of toxic and one of ordinary documents, predict each letter
of a word from the four before it. Each class backs off to shorter groups of its own and
then to counts that both share, so a rare expression is judged by what is known of its
parts and not by which class happens to be larger.

Most words of a toxic text are ordinary, and an ordinary text may quote a toxic one. Each
kind of text is therefore a mixture of both models, with another share of toxic words. A
text's evidence is the difference of its two log-likelihoods, divided by its number of
words. A logistic curve, fitted on a fold that no count saw, turns it into a probability.

The models are tables that Spark counts, smooths and joins, so they hold every letter
group of the corpus, however many those are. Each different word is judged once, to a tenth.
Most come to nothing at that, so the texts only look up the few others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyload.llm.common import fold, read, written
from tidyload.operators.joins import join_small

ORDER = 5
# Letter groups up to this length are counted for both classes together.
SHARED = 2
# Shares of toxic words that a toxic and an ordinary text are expected to hold.
TOXIC_SHARE, ORDINARY_SHARE = 0.01, 0.002
# Decimals of a word's evidence.
DIGITS = 1
# Rows of labels, letter groups or words that are broadcast; more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Words that a task remembers before it starts anew; results do not depend on it.
MEMORY = 300_000
FILTER_BITS = 22
# The fold that fits the logistic curve, and the width of its bins of evidence.
FITTING_FOLD = 1
BIN = 0.0005
WORD = re.compile(r"[^\W\d_]+")
START, END = "^", "$"


def count_words(docs: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: texts of each label that hold the word, from rows of ``text, toxic``; a NULL label counts for neither."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = {1: Counter(), 0: Counter(), None: Counter()}
            for text, toxic in zip(*b.columns, strict=True):
                words[toxic.as_py()].update(set(WORD.findall(text.as_py().lower())))
            found = list(words[1].keys() | words[0].keys() | words[None].keys())
            counts = [pa.array([words[kind][w] for w in found], pa.int64()) for kind in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *counts], ["word", "toxic", "ordinary"])

    rows = docs.select("text", F.col("toxic").cast("int")).filter("text is not null")
    counted = rows.mapInArrow(run, "word string, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def letter_groups(word: str) -> Column:
    """Each letter of the column ``word``, and its end, with the four letters before it."""
    padded = F.concat(F.lit(START * (ORDER - 1)), F.col(word), F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def _smoothed(n: Column, backoff: Column) -> Column:
    """Discounted share of a group's last letter after its context, plus the discounts spread by ``backoff``.

    A count of one is discounted whole, since a single text proves little, a count of two by 1.5 and a higher one by 2.
    """
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))  # as many rows as there are letters, at most
    discount = F.least(n, (n + 1) / 2, F.lit(2))
    total = F.sum(n).over(context)
    return F.when(total > 0, (n - discount + F.sum(discount).over(context) * backoff) / total).otherwise(backoff)


def group_evidence(words: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood ratio, toxic over ordinary, of the last letter of every group after the others.

    ``words`` has ``word, toxic, ordinary``. Groups that occur only in words of neither class back off to shorter ones.
    """
    seen = words.select(F.explode(letter_groups("word")).alias("gram"), "toxic", "ordinary")
    grams = seen.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    levels = [written(grams.withColumn("either", F.col("toxic") + F.col("ordinary")), "toxicity-groups")]
    # Continuation counts: in how many different longer groups a shorter one occurs.
    for _ in range(ORDER - 1):
        longer = [F.count_if(F.col(c) > 0).alias(c) for c in ("toxic", "ordinary", "either")]
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(*longer))
    letters = levels.pop()
    even = 1 / (F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) + 1)  # one row per letter
    known = letters.select("gram", _smoothed(F.col("either"), even).alias("in_toxic")).withColumn("in_ordinary", F.col("in_toxic"))
    for size in range(2, ORDER + 1):
        lower = written(known.select(F.col("gram").alias("rest"), F.col("in_toxic").alias("t"), F.col("in_ordinary").alias("o")), "toxicity-backoff")
        toxic, ordinary = ("either", "either") if size <= SHARED else ("toxic", "ordinary")
        known = levels.pop().withColumn("rest", F.expr("substring(gram, 2)")).join(lower, "rest").select(
            "gram", _smoothed(F.col(toxic), F.col("t")).alias("in_toxic"), _smoothed(F.col(ordinary), F.col("o")).alias("in_ordinary")
        )
    return known.select("gram", F.log(F.col("in_toxic") / F.col("in_ordinary")).alias("ratio"))


def word_evidence(words: DataFrame, groups: DataFrame) -> DataFrame:
    """``word, value``: how much likelier each word is in a toxic text than in an ordinary one, as a logarithm; words that round to 0 are left out."""
    parts = words.select("word", F.explode(letter_groups("word")).alias("gram"))
    ratios = join_small(parts, groups, ["gram"], "inner", BROADCAST_ROWS).groupBy("word").agg(F.sum("ratio").alias("ratio"))
    times = F.exp(F.least("ratio", F.lit(30.0)))
    within = lambda share: 1 - share + share * times
    value = F.round(F.log(within(TOXIC_SHARE) / within(ORDINARY_SHARE)), DIGITS)
    return ratios.select("word", value.alias("value")).filter("value != 0")


def text_evidence(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """``doc_id, evidence``: the mean evidence of each text's words, 0 for texts without words.

    A filter of fixed size lets through the words that can be in ``evidence``; only those are joined.
    """
    slots = evidence.select(F.crc32("word").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("slot")).distinct()
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[slots.toPandas()["slot"].to_numpy(dtype=np.int64)] = True  # at most as many rows as the filter has places
    shipped = docs.sparkSession.sparkContext.broadcast(filled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Filter(shipped.value)
        for b in batches:
            sizes, found = [], []
            for text in b.column(1):
                words = WORD.findall((text.as_py() or "").lower())
                sizes.append(len(words))
                found.append([w for w in words if known[w]])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["doc_id", "words", "found"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Rows are numbered, since a doc_id may be missing or repeated.
    texts = written(rows.mapInArrow(run, f"doc_id {kind}, words long, found array<string>").withColumn("row", F.monotonically_increasing_id()), "toxicity-words")
    met = join_small(texts.select("row", F.explode("found").alias("word")), evidence, ["word"], "inner", BROADCAST_ROWS)
    sums = written(met.groupBy("row").agg(F.sum("value").alias("value")), "toxicity-sums")
    return texts.select("row", "doc_id", "words").join(sums, "row", "left").select(
        "doc_id", F.coalesce(F.round(F.col("value") / F.col("words"), 9), F.lit(0.0)).alias("evidence")
    )


class _Filter(dict):
    """Whether each word met so far may be evidence."""

    def __init__(self, filled: np.ndarray):
        super().__init__()
        self.filled = filled

    def __missing__(self, word: str) -> bool:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = may = bool(self.filled[crc32(word.encode()) & (len(self.filled) - 1)])
        return may


def fit_curve(bins: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(evidence, toxic, n)`` bins; a flat curve without any bin.

    Newton's method with a slight pull towards a small slope, which keeps separable data finite.
    """
    if not bins:
        return 0.0, -1.0
    x, toxic, n = (np.array(v, float) for v in zip(*bins, strict=True))
    unit = np.sqrt(np.average(x * x, weights=n)) or 1.0
    design = np.stack([x / unit, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    pull = np.array([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (toxic - n * p) - pull * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 20 / (np.abs(step).max() + 1e-9))
    return float(weights[0] / unit), float(weights[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, evidence, score, predicted`` for every row of ``doc_id, text``.

    ``labels`` has ``doc_id, toxic``; values other than 0 and 1 teach nothing, and neither do labels of
    fold 0 or documents labelled both ways. NULL and empty texts have no evidence and score as the curve does at 0. Without
    labels every text scores the same, under 0.5. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    known = known.filter("toxic = most").drop("most")
    teaching = known.filter(~fold().isin(0, FITTING_FOLD))
    words = written(count_words(join_small(docs, teaching, ["doc_id"], "left", BROADCAST_ROWS)), "toxicity-vocabulary")
    groups = written(group_evidence(words), "toxicity-evidence")
    evidence = written(word_evidence(words, groups), "toxicity-expressions")
    scored = written(text_evidence(docs, evidence), "toxicity-texts")
    fitting = scored.filter(fold() == FITTING_FOLD).join(known, "doc_id")
    bins = fitting.groupBy((F.round(F.col("evidence") / BIN) * BIN).alias("x")).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    slope, offset = fit_curve([(r["x"], r["toxic"], r["n"]) for r in bins.collect()])
    score = 1 / (1 + F.exp(-(F.lit(max(slope, 0.0)) * F.col("evidence") + F.lit(offset))))
    return scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from labels outside fold 0 and score every document."""
    scored = score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted", "evidence")
