"""Appending to a table only when the batch has exactly the table's columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from the target table's."""


def _without_nullability(data_type: T.DataType) -> T.DataType:
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _without_nullability(f.dataType), True) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_without_nullability(data_type.elementType), True)
    if isinstance(data_type, T.MapType):
        return T.MapType(_without_nullability(data_type.keyType), _without_nullability(data_type.valueType), True)
    return data_type


def schema_differences(target: T.StructType, batch: T.StructType) -> list[str]:
    """What keeps ``batch`` from matching ``target``: names compared case-sensitively,
    types compared exactly, column order and nullability ignored."""
    wanted = {f.name: _without_nullability(f.dataType) for f in target.fields}
    given = {f.name: _without_nullability(f.dataType) for f in batch.fields}
    problems = [f"missing column {name}" for name in wanted if name not in given]
    problems += [f"unexpected column {name}" for name in given if name not in wanted]
    problems += [
        f"column {name} is {given[name].simpleString()}, expected {wanted[name].simpleString()}"
        for name in wanted if name in given and given[name] != wanted[name]
    ]
    return problems


def append_matching(spark: SparkSession, batch: DataFrame, path: str, format: str = "parquet") -> None:
    """Append ``batch`` to the table at ``path`` by column name, or refuse it before writing.

    Raises :class:`SchemaMismatch` naming the table and every difference.
    """
    target = spark.read.format(format).load(path).schema
    problems = schema_differences(target, batch.schema)
    if problems:
        raise SchemaMismatch(f"refused append to {path}: " + "; ".join(problems))
    batch.select(*[f.name for f in target.fields]).write.format(format).mode("append").save(path)
