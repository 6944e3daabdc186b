"""Avro files through Spark's Avro data source.

The short name ``avro`` needs the separately packaged connector; the file format
class itself may already be on the classpath, so it is the fallback.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# Record schema of word counts written as key/value pairs.
PAIR_SCHEMA = {
    "type": "record", "name": "Pair", "namespace": "tallyspark",
    "fields": [{"name": "key", "type": "string"}, {"name": "value", "type": "int"}],
}

_SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "float": "float",
                "double": "double", "boolean": "boolean"}

_resolved: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """The first Avro format name this session can load (checked once per session)."""
    key = id(spark.sparkContext)
    if key not in _resolved:
        for name in AVRO_FORMATS:
            try:
                # Loading no paths resolves the source without touching storage.
                spark.read.format(name).schema("x string").load([])
                _resolved[key] = name
                break
            except Exception:
                continue
        else:
            raise RuntimeError("no Avro data source on the classpath")
    return _resolved[key]


def _spark_type(avro_type: str | dict | list) -> str:
    """Spark's name of a primitive Avro type; a nullable one is a union with "null"."""
    if isinstance(avro_type, list):
        (avro_type,) = [t for t in avro_type if t != "null"]
    return _SPARK_TYPES[avro_type["type"] if isinstance(avro_type, dict) else avro_type]


def _fields(avro_schema: str | dict) -> list[dict]:
    return (json.loads(avro_schema) if isinstance(avro_schema, str) else avro_schema)["fields"]


def required_fields(avro_schema: str | dict) -> list[str]:
    """Names of the fields that may not hold NULL."""
    return [f["name"] for f in _fields(avro_schema) if not (isinstance(f["type"], list) and "null" in f["type"])]


def conform_to_schema(df: DataFrame, avro_schema: str | dict) -> DataFrame:
    """Select the schema's fields in order, cast to their Avro types.

    Avro rejects a float in an ``int`` field and NULL in a required field, so rows
    are cast here; rows with a NULL in a required field are an error upstream.
    """
    return df.select(*[F.col(f["name"]).cast(_spark_type(f["type"])).alias(f["name"]) for f in _fields(avro_schema)])


def sink_avro_records(df: DataFrame, avro_schema: str | dict, path: str,
                      mode: str = "errorifexists") -> None:
    """Write ``df`` (already ordered as wanted) as Avro records of ``avro_schema``."""
    schema_json = avro_schema if isinstance(avro_schema, str) else json.dumps(avro_schema)
    spark = df.sparkSession
    (conform_to_schema(df, schema_json).write.mode(mode)
       .format(avro_format(spark)).option("avroSchema", schema_json).save(path))


def sink_avro_pairs(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Key/value Avro records (``key`` string, ``value`` int)."""
    sink_avro_records(df.select(F.col(key).alias("key"), F.col(value).alias("value")),
                      PAIR_SCHEMA, path, mode)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(avro_format(spark)).load(path)


def avro_to_json(spark: SparkSession, path: str, pretty: bool = False) -> DataFrame:
    """One JSON object per Avro record, fields in schema order."""
    records = read_avro(spark, path)
    options = {"pretty": "true"} if pretty else {}
    return records.select(F.to_json(F.struct(*[F.col(c) for c in records.columns]), options).alias("json"))
