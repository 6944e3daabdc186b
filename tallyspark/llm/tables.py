"""The corpus tables, read under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``folder``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
