"""Rows of one place packed into one row, so that shuffles move lists instead of single rows.

Uploaded returns hold a machine's rows together, and machines of an area list
the same candidates in the same order. Packed, that costs a few bytes a row.
Rows that come in any other order give smaller packs and the same results.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# About so many rows are looked through at once.
ROWS = 1 << 18


def pack(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` as one row, with a list for every other column.

    Only rows that lie near each other are packed, so a key may come in several
    packs and no pack is large. NULL is a key like any other. Packs with the
    same first key follow each other: if they hold similar lists, as those of
    one contest do, the shuffle compresses them well.
    """
    rest = [c for c in rows.columns if c not in keys]
    fields = [rows.schema[c] for c in keys] + [T.StructField(c, T.ArrayType(rows.schema[c].dataType)) for c in rest]

    def chunks(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= ROWS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held).combine_chunks()

    def packed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for chunk in chunks(batches):
            values = {c: chunk.column(c).chunk(0) for c in chunk.column_names}
            group = np.zeros(chunk.num_rows, "int64")
            for key in keys:
                codes = values[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
                # Numbered anew after each key, so that the numbers stay small.
                group = np.unique(group * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            first, order = pa.array(order[starts]), pa.array(order)
            columns = [values[c].take(first) for c in keys]
            columns += [pa.ListArray.from_arrays(offsets, values[c].take(order)) for c in rest]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, *rest])

    return rows.select(*keys, *rest).mapInArrow(packed, T.StructType(fields))


def unpack(packs: DataFrame, lists: list[str]) -> DataFrame:
    """One row for each element of ``lists``, which are equally long; other columns repeat."""
    others = [c for c in packs.columns if c not in lists]
    return packs.select(*others, F.inline(F.arrays_zip(*lists)))
