"""JSON Lines corpora: documents ``{title, text}`` and categorised pages
``{title, categories}``.

Lines are parsed with a declared schema (no inference pass). A line is
corrupt unless it is exactly one complete JSON object: cut-short lines,
records glued onto an unfinished one, trailing text after the object and
non-object values are all corrupt. Spark's JSON reader stops after the
first value of a line, so the line is parsed inside a JSON array
(``[line]``) and inside an object (``{"v": line}``): text after the object
breaks at least one of the two. This also keeps ``count()`` after dropping corrupt lines legal, which a
raw ``_corrupt_record`` scan does not allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

CATEGORY_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Strict JSON: no single quotes and no NaN (Spark allows both by default).
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(line: str | Column, fields: T.StructType) -> Column:
    """Parse a line that must hold exactly one JSON object.

    Returns a struct with ``fields`` for a good line, or null for a corrupt
    one. Missing fields and JSON nulls give null fields; unknown fields are
    ignored and field order is free.
    """
    c = F.col(line) if isinstance(line, str) else line
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(fields), _JSON_OPTIONS)
    inside = F.from_json(F.concat(F.lit('{"v": '), c, F.lit("}")),
                         T.StructType([T.StructField("v", fields)]), _JSON_OPTIONS)
    return F.when((F.size(parsed) == 1) & inside["v"].isNotNull(), parsed.getItem(0))


def _split(lines: DataFrame, fields: T.StructType, line_col: str) -> DataFrame:
    return lines.withColumn("_obj", parse_object(line_col, fields))


def parse_lines(lines: DataFrame, fields: T.StructType = DOCUMENT_FIELDS,
                line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Good lines as rows: the ``keep`` columns followed by ``fields``.
    Corrupt lines are dropped."""
    parsed = _split(lines, fields, line_col)
    return (parsed.where(F.col("_obj").isNotNull())
            .select(*keep, *[F.col("_obj")[f.name].alias(f.name) for f in fields.fields]))


def corrupt_lines(lines: DataFrame, fields: T.StructType = DOCUMENT_FIELDS,
                  line_col: str = "line") -> DataFrame:
    """The lines that are not one complete JSON object, unchanged."""
    parsed = _split(lines, fields, line_col)
    return parsed.where(F.col("_obj").isNull()).drop("_obj")


def parse_documents(lines: DataFrame) -> DataFrame:
    """``(line_id, line)`` to ``(line_id, title, text)``; corrupt lines dropped."""
    return parse_lines(lines, DOCUMENT_FIELDS)


def parse_categorized_pages(lines: DataFrame) -> DataFrame:
    """``(line_id, line)`` to ``(line_id, title, categories)``; corrupt lines dropped."""
    return parse_lines(lines, CATEGORY_FIELDS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines text files as ``(line_id, line)``.

    ``line_id`` is unique; it is derived from the split and the position in
    it, so it is the same whenever the same files are read with the same
    split size.
    """
    return (spark.read.text(path).withColumnRenamed("value", "line")
            .select(F.monotonically_increasing_id().alias("line_id"), "line"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents JSON Lines at ``path`` (local, HDFS or object store URI)."""
    return parse_documents(read_lines(spark, path))


def read_categorized_pages(spark: SparkSession, path: str) -> DataFrame:
    return parse_categorized_pages(read_lines(spark, path))


def write_jsonl(df: DataFrame, path: str, mode: str = "ignore") -> bool:
    """Write one JSON object per line. With the default ``mode='ignore'`` an
    existing output folder is left untouched. Returns True when written."""
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    existed = fs.exists(jvm_path)
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return not (existed and mode == "ignore")
