"""Removing word passages that an earlier document already holds.

Method: fixed-block anchors. Every document is indexed by its non-overlapping blocks of
25 words and probed with every rolling window of 25 words. A passage of 50 words always
holds one whole block of the earlier document, so no repeat is missed. Hits are extended
to maximal exact repeats by comparing the full 50-word windows around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pseudolabel.llm.repeated_windows import Letters, Scheme, mark_repeats
from pseudolabel.llm.text_arrays import buffer_of, texts_from, word_bounds, word_hashes


def _words(texts: pa.ChunkedArray) -> Letters:
    data, offsets = buffer_of(texts)
    starts, ends, firsts = word_bounds(data, offsets)
    return Letters(word_hashes(data, starts, ends), firsts, (data, offsets, starts, ends))


def _kept_text(letters: Letters, removed: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank."""
    data, offsets, starts, ends = letters.source
    kept = np.flatnonzero(~removed)
    text_of = np.searchsorted(letters.firsts, kept, side="right") - 1
    joined = np.append(text_of[1:] == text_of[:-1], False)[: len(kept)]  # a blank follows
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[starts[kept]] += 1
    np.subtract.at(edge, ends[kept] + joined, 1)
    mask = np.cumsum(edge[: len(data)], dtype=np.int8) > 0
    blank = data.copy()
    blank[ends[kept[joined]]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(mask)])
    return texts_from(blank[mask], sizes[offsets], pa.string())


def remove_repeated_passages(
    docs: DataFrame, passage_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut words covered by a passage that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged. Passages are judged on
    the input, not on what is left. Returns ``id_column``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one blank), one row per input row. A null or
    empty text has no words; rows that share an id count as one document, so equal rows
    keep their text; rows without id count as one last document. Other columns are ignored.
    """
    block = (passage_words + 1) // 2 if passage_words % 2 else passage_words // 2
    scheme = Scheme(
        read=_words,
        window=passage_words,
        anchor=block,
        probe=lambda place: np.ones(len(place), dtype=bool),
        block=lambda place: place % block == 0,
        within_text=False,
    )

    def finish(rows: pa.Table, letters: Letters, removed: np.ndarray) -> pa.Table:
        gone = np.concatenate([[0], np.cumsum(removed)])[letters.firsts]
        return pa.table({
            id_column: rows[id_column],
            "n_words": pa.array(np.diff(letters.firsts), pa.int64()),
            "n_removed": pa.array(np.diff(gone), pa.int64()),
            "kept_text": _kept_text(letters, removed),
        })

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_words bigint, n_removed bigint, kept_text string"
    return mark_repeats(docs.select(id_column, text_column), scheme, finish, schema, id_column, text_column)
