"""Schemas of tables that gain columns in an Arrow function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def schema_with(df: DataFrame, added: str) -> T.StructType:
    """The schema of ``df`` followed by the columns that the DDL string ``added`` declares."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(added).fields])
