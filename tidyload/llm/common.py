"""What the corpus operators share: reading tables, training folds and written intermediate tables."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.session import work_dir

FOLDS = 5
# Most bytes of rows that Spark hands a Python task at once.
BATCH_BYTES = 4 << 20
# Letters of scripts written without spaces, as part of a character class: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = (
    "\\u0e01-\\u0e30\\u0e32\\u0e33\\u0e40-\\u0e46\\u0e81-\\u0eb0\\u0eb2\\u0eb3\\u0ebd-\\u0ec6\\u1000-\\u102a\\u1780-\\u17b3"
    "\\u3005-\\u3007\\u3041-\\u3096\\u309d-\\u309f\\u30a1-\\u30fa\\u30fc-\\u30ff\\u3400-\\u4dbf\\u4e00-\\u9fff\\uf900-\\ufaff\\U00020000-\\U0003ffff"
)
BATCH_LIMIT, SPARK_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Hand Python tasks at most ``BATCH_BYTES`` of rows at once, unless the session has a limit of its own.

    A batch is held by the executor and by its Python task, in several copies. Spark's default suits
    short rows; with whole texts, two tasks would take hundreds of megabytes. Results are
    computed after an operator has returned, so the setting stays. No result depends on it.
    """
    if spark.conf.get(BATCH_LIMIT) == SPARK_DEFAULT:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def fold(doc_id: str = "doc_id") -> Column:
    """The fold, 0 to 4, of a document: CRC-32 of its id as text. Fold 0 is held out of all training."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table under the shared folder.

    Later jobs read the table instead of repeating the work, a lost executor loses
    nothing, and joins on it shuffle both sides, so adaptive execution can split a
    key that holds many rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_words(words: list[str] | list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)
