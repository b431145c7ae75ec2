"""Expressions over feature vectors stored as arrays, ML vectors or vector structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_from_struct(c) -> Column:
    """Dense ``array<double>`` from a vector struct (type 1 dense, type 0 sparse).

    Sparse vectors become an array of length ``size`` holding ``values`` at the
    zero-based ``indices`` and 0.0 elsewhere. A null vector stays null.
    """
    v = _col(c)
    values, indices, size = v.getField("values"), v.getField("indices"), v.getField("size")

    def at(i):
        pos = F.array_position(indices, i).cast("int")
        return F.when(pos > 0, F.element_at(values, pos)).otherwise(F.lit(0.0))

    sparse = F.when(size <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(F.sequence(F.lit(0), size - 1), at))
    return (F.when(v.isNull(), F.lit(None).cast("array<double>"))
            .when(v.getField("type") == 1, values.cast("array<double>"))
            .when(v.getField("type") == 0, sparse))


def as_dense_array(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by a dense ``array<double>``, whatever its stored form."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.ArrayType):
        expr = F.col(col).cast("array<double>")
    elif isinstance(dtype, T.StructType):
        expr = dense_from_struct(col)
    elif dtype.typeName() == "vector":
        from pyspark.ml.functions import vector_to_array
        expr = vector_to_array(F.col(col))
    else:
        raise TypeError(f"column {col} of type {dtype} is not a vector")
    return df.withColumn(col, expr)


def as_vector(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Dense ML vector of a numeric array column (as MLlib estimators take it)."""
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out or col, array_to_vector(F.col(col).cast("array<double>")))


def squared_norm(c) -> Column:
    """Sum of squares of an array column (null for a null array)."""
    return F.aggregate(_col(c), F.lit(0.0), lambda acc, x: acc + x * x)


def cosine_distance(a, b) -> Column:
    """``1 - a.b / (|a| |b|)`` of two equal-length arrays; null when a norm is zero."""
    a, b = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    return F.lit(1.0) - F.try_divide(dot, F.sqrt(squared_norm(a)) * F.sqrt(squared_norm(b)))


def is_usable(c, dim: int) -> Column:
    """Non-null, exactly ``dim`` finite values and a non-zero norm."""
    v = _col(c)
    return (v.isNotNull() & (F.size(v) == dim) & ~F.exists(v, lambda x: x.isNull())
            & F.coalesce(squared_norm(v), F.lit(0.0)).between(5e-324, 1.7976931348623157e308))


def stored_dimension(c) -> Column:
    """Number of values of a dense vector struct, ``size`` of a sparse one."""
    v = _col(c)
    return F.when(v.getField("type") == 0, v.getField("size")).otherwise(F.size(v.getField("values")))


def is_all_zero(c) -> Column:
    """Whether every stored value of a vector struct is 0 (true for an empty one)."""
    v = _col(c)
    return F.forall(F.coalesce(v.getField("values"), F.array().cast("array<double>")),
                    lambda x: x == 0)
