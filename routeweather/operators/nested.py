"""Nested documents and undated series."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeweather.functions.dates import date_offset


def explode_stations(df: DataFrame, array_col: str, *, position: str | None = None,
                     alias: str = "station") -> DataFrame:
    """One row per array element; an empty or NULL array gives no rows.

    With `position`, the element index (from 0) is kept in that column.
    """
    keep = [c for c in df.columns if c != array_col]
    if position:
        return df.select(*keep, F.posexplode(array_col).alias(position, alias))
    return df.select(*keep, F.explode(array_col).alias(alias))


Getter = Callable[[Column], Column]


def _leaves(data_type: T.DataType) -> Iterator[tuple[tuple[str, ...], Getter]]:
    """Path and accessor of every leaf, depth first; arrays of structs are descended into."""
    if isinstance(data_type, T.StructType):
        for field in data_type.fields:
            for path, get in _leaves(field.dataType):
                yield (field.name, *path), _within_field(field.name, get)
    elif isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StructType):
        for path, get in _leaves(data_type.elementType):
            yield path, _within_elements(get)
    else:
        yield (), lambda value: value


def _within_field(name: str, get: Getter) -> Getter:
    return lambda value: get(value.getField(name))


def _within_elements(get: Getter) -> Getter:
    return lambda value: F.transform(value, lambda element: get(element))


def flatten_structs(df: DataFrame, naming: str = "leaf") -> DataFrame:
    """Every leaf of the nested columns as a top-level column.

    Leaves are taken depth first.  `naming='leaf'` names each column by its
    last path segment and fails on a collision; `naming='path'` joins the
    segments with '_'.  A leaf under an array of structs becomes an array with
    one value per element, NULL where the element or the value is, so positions
    match across columns and the row count is unchanged.
    """
    if naming not in ("leaf", "path"):
        raise ValueError("naming must be 'leaf' or 'path'")
    cols = []
    seen: dict[str, tuple[str, ...]] = {}
    leaves = [
        ((field.name, *path), get(F.col(f"`{field.name}`")))
        for field in df.schema.fields
        for path, get in _leaves(field.dataType)
    ]
    for path, value in leaves:
        name = path[-1] if naming == "leaf" else "_".join(path)
        if name in seen:
            raise ValueError(
                f"flattened name {name!r} of {'.'.join(path)} collides with "
                f"{'.'.join(seen[name])}; use naming='path'"
            )
        seen[name] = path
        cols.append(value.alias(name))
    return df.select(*cols)


def explode_series(df: DataFrame, array_col: str, *, position: str = "pos",
                   alias: str = "measure") -> DataFrame:
    """One row per series element, with its index in `position`.

    An empty or NULL series keeps one row with NULL index and element.
    """
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, F.posexplode_outer(array_col).alias(position, alias))


def date_series(df: DataFrame, array_col: str, start_col: str, *, date_col: str = "date",
                position: str = "pos", alias: str = "measure") -> DataFrame:
    """Dates each element of an undated daily series as start + its index.

    The index comes from the array itself, so no window or sort is needed;
    an empty series gives one row dated `start`.
    """
    exploded = explode_series(df, array_col, position=position, alias=alias)
    return exploded.withColumn(date_col, date_offset(F.col(start_col), F.col(position)))


def series_row_number(df: DataFrame, position: str = "pos", name: str = "row_id") -> DataFrame:
    """Numbers each station's measurements from 1 in series order.

    Inside one series this is the array index plus one, computed without a
    shuffle.
    """
    return df.withColumn(name, F.coalesce(F.col(position), F.lit(0)) + 1)
