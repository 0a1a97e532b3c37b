"""Removing byte strings that already occurred earlier in the corpus.

Method: hashes of strings sampled by a difference cover. Positions whose remainder modulo 73
lies in a perfect difference set of nine residues are sampled; for any two positions there is
one distance below 73 at which both are sampled. So two equal long strings hold equal sampled
strings at the same place. The hashes of all sampled strings are compared first, then the
hashes of the whole strings around those that occur again. No suffixes are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pseudolabel.llm.repeated_windows import Letters, Scheme, mark_repeats
from pseudolabel.llm.text_arrays import buffer_of, texts_from

PERIOD = 73
# Every remainder modulo 73 is the difference of two of these.
COVER = (1, 2, 4, 8, 16, 32, 37, 55, 64)


def _bytes(texts: pa.ChunkedArray) -> Letters:
    data, offsets = buffer_of(texts)
    return Letters(data, offsets, ())


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", others: tuple[str, ...] = ()
) -> DataFrame:
    """Cut bytes covered by a ``length``-byte string that also starts earlier.

    Texts are UTF-8 bytes; earlier means a smaller id, or the same document and an earlier
    start. Strings never cross documents and are judged on the input, not on what is left.
    Returns ``id_column``, ``n_bytes``, ``spans`` (start and end of each maximal removed run)
    and ``kept`` (the remaining bytes), one row per input row. Null texts are empty; rows that
    share an id follow one another in the order of their text, so all but one of several
    equal rows are cut; rows without id come last. Columns named in ``others`` are handed through.
    ``length`` must be at least 80, so that sampled strings keep 8 bytes.
    """
    if length < PERIOD + 7:
        raise ValueError(f"length must be at least {PERIOD + 7}")
    sampled = np.isin(np.arange(PERIOD), COVER)
    scheme = Scheme(
        read=_bytes,
        window=length,
        anchor=length - PERIOD + 1,
        probe=lambda place: sampled[place % PERIOD],
        block=lambda place: np.ones(len(place), dtype=bool),
        within_text=True,
        stretches=True,
    )

    def finish(rows: pa.Table, letters: Letters, removed: np.ndarray) -> pa.Table:
        firsts = letters.firsts
        change = np.diff(removed.astype(np.int8), prepend=0)
        begins, ends = change == 1, change == -1
        inner = firsts[firsts < len(removed)]
        begins[inner] = removed[inner]
        after = inner[inner > 0]
        ends[after] = removed[after - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        if len(removed) and removed[-1]:
            ends = np.append(ends, len(removed))
        text_of = np.searchsorted(firsts, begins, side="right") - 1
        pairs = pa.StructArray.from_arrays(
            [pa.array(begins - firsts[text_of], pa.int64()), pa.array(ends - firsts[text_of], pa.int64())], ["start", "end"]
        )
        lists = pa.array(np.searchsorted(begins, firsts), pa.int32())
        left = np.concatenate([[0], np.cumsum(~removed)])
        return pa.table({
            **{name: rows[name] for name in (id_column, *others)},
            "n_bytes": pa.array(np.diff(firsts), pa.int64()),
            "spans": pa.ListArray.from_arrays(lists, pairs),
            "kept": texts_from(letters.values[~removed], left[firsts], pa.binary()),
        })

    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in (id_column, *others))
    schema = f"{kinds}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return mark_repeats(docs.select(id_column, text_column, *others), scheme, finish, schema, id_column, text_column)
