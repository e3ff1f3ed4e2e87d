"""Small hand-built frames for unit tests."""

from pyspark.sql.types import StructType


def frame(spark, schema: StructType, rows: list[dict]):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
