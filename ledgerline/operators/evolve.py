"""Schema conformance for landed records whose fields come and go.

Raw history is append-only Parquet, read back with ``mergeSchema``.  That only
works when a column keeps one type in every file, so types are fixed before
the write: declared fields are cast to their declared type (absent ones are
added as typed nulls) and undeclared fields, such as site-specific ``cf_*``
fields, pass through as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _coerce(name: str, actual: T.DataType, wanted: T.DataType) -> Column:
    col = F.col(f"`{name}`")
    if actual == wanted:
        return col
    if isinstance(wanted, (T.StructType, T.ArrayType, T.MapType)):
        if isinstance(actual, T.StringType):
            return F.from_json(col, wanted)
        # Re-shape nested values through JSON so that added or removed fields line up by name.
        return F.from_json(F.to_json(col), wanted)
    if isinstance(actual, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col).cast(wanted) if isinstance(wanted, T.StringType) else F.lit(None).cast(wanted)
    if isinstance(wanted, (T.IntegerType, T.LongType)) and not isinstance(actual, (T.IntegerType, T.LongType)):
        # '1.0' and 1.0 are whole numbers written as floats.
        return col.try_cast("decimal(38,6)").try_cast(wanted)
    return col.try_cast(wanted)


def conform(df: DataFrame, schema: T.StructType, keep_unknown: bool = True) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns in order and type, then unknown ones as text."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in actual:
            cols.append(_coerce(field.name, actual[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_unknown:
        declared = set(schema.fieldNames())
        for name, dtype in actual.items():
            if name in declared:
                continue
            if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
                cols.append(F.to_json(F.col(f"`{name}`")).alias(name))
            else:
                cols.append(F.col(f"`{name}`").cast("string").alias(name))
    return df.select(*cols)


def unknown_columns(df: DataFrame, schema: T.StructType) -> list[str]:
    declared = set(schema.fieldNames())
    return [c for c in df.columns if c not in declared]
