"""Plain-text files: line scans and unquoted line sinks.

Sinks render each row as one unquoted line with ``concat_ws`` (NULL fields as
empty text) and write it with the text writer, never the CSV writer, which would
quote an empty field. Ordering is part of some outputs:

* ``ordered``: a global sort; each part file is sorted and the part files, in
  name order, form one total order.
* ``sink_hash_shards``: exactly the rows of each key in one of ``n`` files
  chosen by hash, each file sorted.
* ``sink_range_shards``: one ``bucket=N`` folder per non-empty bucket, each
  sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("overwrite", "errorifexists")


def scan_text(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``path``, blank lines kept.

    A line ends at LF, CR LF or a lone CR. Invalid UTF-8 bytes are replaced
    rather than failing the read.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(F.make_valid_utf8(F.col("value")).alias("line"))


def render(*fields, sep: str) -> Column:
    """Fields joined by ``sep``; NULL becomes empty text instead of being skipped."""
    return F.concat_ws(sep, *[F.coalesce(F.col(f).cast("string") if isinstance(f, str) else f.cast("string"),
                                         F.lit("")) for f in fields])


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row. ``mode`` 'overwrite' replaces existing output;
    'errorifexists' fails when ``path`` exists."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    df.select(line.alias("value")).write.mode(mode).text(path)


def sink_key_value(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists",
                   ordered: bool = True) -> None:
    """``key<TAB>value`` lines, globally sorted by key when ``ordered``."""
    rows = df.orderBy(F.col(key).asc()) if ordered else df
    write_lines(rows, render(key, value, sep="\t"), path, mode)


def sink_lines(df: DataFrame, fields: list[str], path: str, mode: str = "errorifexists") -> None:
    """Space-joined fields, rows in the order the DataFrame already has."""
    write_lines(df, render(*fields, sep=" "), path, mode)


def sink_delimited(df: DataFrame, fields: list[str], path: str, sep: str = ",",
                   mode: str = "errorifexists") -> None:
    """Headerless, unquoted ``sep``-joined rows, in the DataFrame's order."""
    write_lines(df, render(*fields, sep=sep), path, mode)


def sink_hash_shards(df: DataFrame, key: str, line: Column, path: str, n: int = 2,
                     mode: str = "errorifexists") -> None:
    """Spread rows over ``n`` files by a hash of ``key``; each file sorted by key."""
    (df.repartition(n, F.col(key)).sortWithinPartitions(F.col(key).asc())
       .select(line.alias("value")).write.mode(mode).text(path))


def range_bucket(col: str, bound: int, n: int) -> Column:
    """0 for values below ``bound``, else ``1 % n`` (so all 0 when ``n`` is 1)."""
    return F.when(F.col(col) < bound, F.lit(0)).otherwise(F.lit(1 % n)).cast("int")


def sink_range_shards(df: DataFrame, bucket: str, order: list[Column], line: Column, path: str,
                      mode: str = "errorifexists") -> None:
    """One ``bucket=N`` folder per non-empty bucket, lines in ``order`` within it.

    Rows are range-partitioned on (bucket, order), so a large bucket spans several
    tasks whose part files, in part-number order, continue one another. Each task
    sorts by (bucket, order), which already satisfies the writer's grouping by
    bucket, so the order survives.
    """
    (df.repartitionByRange(F.col(bucket), *order).sortWithinPartitions(F.col(bucket), *order)
       .select(F.col(bucket), line.alias("value"))
       .write.mode(mode).partitionBy(bucket).text(path))


def split_last(value, sep: str) -> tuple[Column, Column]:
    """(text before the last ``sep``, text after it) of a written line."""
    value = F.col(value) if isinstance(value, str) else value
    tail = F.substring_index(value, sep, -1)
    head = value.substr(F.lit(1), F.length(value) - F.length(tail) - F.lit(len(sep)))
    return head, tail


def read_key_value(spark: SparkSession, path: str, key: str, value: str, value_type: str,
                   sep: str = "\t") -> DataFrame:
    """Read ``key<sep>value`` lines back into two typed columns."""
    lines = spark.read.text(path)
    head, tail = split_last("value", sep)
    return lines.select(head.alias(key), tail.cast(value_type).alias(value))
