"""Stop words: one word per line, matched case-insensitively.

Lines are not trimmed: ``'and '`` with a trailing space is its own entry,
and an empty line gives ``''``. The effective set is the distinct
lower-cased values.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stop-word list is a small dictionary that every task needs; it is
# shipped to the tasks as a hash set. Lists beyond this size are refused
# rather than pulled onto the driver.
MAX_STOPWORDS = 100_000


def stopword_table(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct lower-cased words as a one-column ``word`` table."""
    return lines.select(F.lower(F.col(word_col)).alias("word")).where(F.col("word").isNotNull()).distinct()


def collect_stopwords(lines: DataFrame, word_col: str = "word",
                      max_words: int = MAX_STOPWORDS) -> list[str]:
    """The effective stop-word set as a sorted list, after checking its size."""
    table = stopword_table(lines, word_col)
    words = [r[0] for r in table.limit(max_words + 1).collect()]
    if len(words) > max_words:
        raise ValueError(f"stop-word list has more than {max_words} distinct words")
    return sorted(words)


def english_stopwords() -> list[str]:
    """Spark's own English list, for callers who have none."""
    return sorted(StopWordsRemover.loadDefaultStopWords("english"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """A plain-text stop-word file as a ``word`` column, lines untrimmed."""
    return spark.read.text(path).withColumnRenamed("value", "word")
