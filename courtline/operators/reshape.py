"""Generic reshaping operators: first row per key, slot stacking, tolerant projection, flattening."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_first(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the row with the smallest ``order``, nulls kept as they are.

    Null keys form one group.  Expressed as ``min_by(struct(row), order)`` so
    the aggregate combines on the map side before the shuffle: a key landed
    many times sends one partial row per map task, not all of its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in columns if c not in keys]
    chosen = F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_row")
    picked = df.groupBy(*keys).agg(chosen)
    return picked.select(*[F.col(k) for k in keys], *[F.col("_row").getField(c).alias(c) for c in payload]).select(
        *columns
    )


def keep_last(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the row with the largest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns) if columns is not None else [c for c in df.columns]
    payload = [c for c in columns if c not in keys]
    chosen = F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("_row")
    picked = df.groupBy(*keys).agg(chosen)
    return picked.select(*[F.col(k) for k in keys], *[F.col("_row").getField(c).alias(c) for c in payload]).select(
        *columns
    )


def stack_slots(df: DataFrame, slots: Sequence[dict[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Stack column groups into rows, one per slot, in a single scan (no union, no shuffle).

    ``slots`` lists, per slot, a mapping of output name -> input column; a
    ``slot`` column (1-based) tells the rows apart.
    """
    names = list(slots[0].keys())
    structs = [
        F.struct(F.lit(i + 1).alias("slot"), *[F.col(s[n]).alias(n) for n in names]) for i, s in enumerate(slots)
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def column_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """``df[name]`` when the column exists, else a typed null column."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def project_tolerant(df: DataFrame, mapping: Iterable[tuple[str, str]], dtype: str = "string") -> DataFrame:
    """Select and rename ``(output, source)`` pairs; absent source columns become typed nulls."""
    return df.select(*[column_or_null(df, src, dtype).alias(out) for out, src in mapping])


def flatten_columns(schema: T.StructType, max_level: int = 2) -> list[tuple[str, list[str], T.DataType]]:
    """Dotted paths of a schema with objects expanded ``max_level`` levels; lists and deeper objects stay whole."""
    out: list[tuple[str, list[str], T.DataType]] = []

    def walk(dtype: T.StructType, path: list[str], level: int) -> None:
        for f in dtype.fields:
            sub = path + [f.name]
            if isinstance(f.dataType, T.StructType) and level < max_level:
                walk(f.dataType, sub, level + 1)
            else:
                out.append((".".join(sub), sub, f.dataType))

    walk(schema, [], 0)
    return out


def flatten(df: DataFrame, max_level: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Expand struct columns into dotted top-level columns, ``max_level`` levels deep.

    ``keep`` columns pass through untouched; other columns are flattened.
    """
    rest = T.StructType([f for f in df.schema.fields if f.name not in keep])
    cols = [F.col(k) for k in keep]
    for name, parts, _ in flatten_columns(rest, max_level):
        c = F.col(f"`{parts[0]}`")
        for p in parts[1:]:
            c = c.getField(p)
        cols.append(c.alias(name))
    return df.select(*cols)


def ordered_names(names: Iterable[str], preferred: Sequence[str]) -> list[str]:
    """Preferred names that exist, in the given order, then all others sorted by code point."""
    names = list(dict.fromkeys(names))
    present = set(names)
    head = [p for p in preferred if p in present]
    tail = sorted(n for n in names if n not in set(head))
    return head + tail


def order_columns(df: DataFrame, preferred: Sequence[str]) -> DataFrame:
    """Reorder columns: preferred first in fixed order, the rest alphabetically."""
    return df.select(*[F.col(f"`{n}`") for n in ordered_names(df.columns, preferred)])
