"""Array expressions over sequence columns, all JVM-side higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill value for positions a sparse sequence does not hold.
NUMERIC_SENTINEL = -1.0
STRING_SENTINEL = "-1"


def gaps_from_sorted(sorted_structs: Column, date_field: str = "date") -> Column:
    """Days between each element's date and the previous one; 0 for the first.

    Equal dates give 0.  Works on an array already sorted by date, so no window
    is needed.
    """
    return F.transform(sorted_structs, lambda e, i: F.when(i == 0, F.lit(0).cast("bigint")).otherwise(
        F.datediff(e[date_field], F.get(sorted_structs, i - 1)[date_field]).cast("bigint")))


def pad_to(values: Column, length: Column, pad) -> Column:
    """Right-pad ``values`` with ``pad`` up to ``length`` elements."""
    missing = F.greatest(length - F.size(values), F.lit(0))
    return F.concat(values, F.array_repeat(F.lit(pad).cast(_element_type_hint(pad)), missing))


def _element_type_hint(pad) -> str:
    if isinstance(pad, str):
        return "string"
    if isinstance(pad, int):
        return "bigint"
    return "double"


def sparse_by_length(values: Column, length: Column) -> Column:
    """Sparse form keeping the first ``length`` entries: struct(indices, values, size)."""
    kept = F.slice(values, 1, length)
    return F.struct(
        F.transform(kept, lambda _v, i: i).alias("indices"),
        kept.alias("values"),
        F.size(values).alias("size"),
    )


def sparse_by_sentinel(values: Column, sentinel=NUMERIC_SENTINEL) -> Column:
    """Sparse form dropping every entry equal to the sentinel."""
    pairs = F.filter(F.transform(values, lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                     lambda p: ~(p["v"] == F.lit(sentinel)))
    return F.struct(
        F.transform(pairs, lambda p: p["i"]).alias("indices"),
        F.transform(pairs, lambda p: p["v"]).alias("values"),
        F.size(values).alias("size"),
    )


def dense_from_sparse(indices: Column, values: Column, size: Column,
                      sentinel=NUMERIC_SENTINEL) -> Column:
    """Dense array of ``size`` with ``values`` at ``indices`` and the sentinel elsewhere.

    An index outside ``0..size-1`` or a repeated index raises an error.
    """
    valid = F.when(
        F.exists(indices, lambda i: (i < 0) | (i >= size)),
        F.raise_error(F.lit("sparse index outside the declared size")),
    ).when(
        F.size(F.array_distinct(indices)) != F.size(indices),
        F.raise_error(F.lit("repeated sparse index")),
    ).otherwise(F.lit(True))
    lookup = F.map_from_arrays(indices, values)
    dense = F.transform(
        F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0))),
        lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(sentinel)),
    )
    empty = F.array().cast(f"array<{_element_type_hint(sentinel)}>")
    return F.when(valid & (size > 0), dense).otherwise(empty)
