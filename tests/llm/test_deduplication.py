import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

from texts import SPACE_WORD, ascii_lower, made_up

from pseudolabel.llm.block_anchor_dedup import remove_repeated_passages
from pseudolabel.llm.difference_cover_dedup import remove_repeated_bytes
from pseudolabel.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, n_words string"


def _frame(spark, rows):
    """Rows with an extra column that clashes with an output's name."""
    return spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA)


def test_passages_that_an_earlier_document_holds_are_cut(spark):
    rows, _ = made_up()
    first = {}
    words = {i: SPACE_WORD.findall(text or "") for i, text in rows}
    for i, found in words.items():
        for at in range(len(found) - 49):
            first.setdefault(tuple(found[at : at + 50]), i)
    for row in remove_repeated_passages(_frame(spark, rows)).collect():
        found, gone = words[row.doc_id], set()
        for at in range(len(found) - 49):
            if first[tuple(found[at : at + 50])] < row.doc_id:
                gone.update(range(at, at + 50))
        kept = " ".join(word for at, word in enumerate(found) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(found), len(gone), kept)


def test_strings_that_occur_earlier_are_cut(spark):
    rows, _ = made_up()
    seen = set()
    found = {row.doc_id: row for row in remove_repeated_bytes(_frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            if piece in seen:
                gone.update(range(at, at + 100))
            seen.add(piece)
        assert bytes(found[i].kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert sum(s["end"] - s["start"] for s in found[i].spans) == len(gone)


def test_near_duplicates_are_the_components_of_all_similar_pairs(spark):
    rows, _ = made_up()
    base = [f"w{i}" for i in range(300)]
    rows += [(1000 + k, " ".join(base[k * 5 : k * 5 + 150])) for k in range(20)]  # a chain of neighbours
    sets = {}
    for i, text in rows:
        words = SPACE_WORD.findall(ascii_lower(text))
        sets[i] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    found = near_duplicates(_frame(spark, rows), percent=85, shingle_words=3).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_empty_tables_give_empty_results(spark):
    none = _frame(spark, [])
    for job in (remove_repeated_passages, remove_repeated_bytes, near_duplicates):
        assert job(none).collect() == []


def test_pairs_with_distant_signatures_are_still_compared(spark):
    # each pair shares 8 of 10 words, but 16 or 17 of its 32 minima differ
    rows = [(2 * i + side, " ".join(f"w{i}x{k}" for k in range(side, 9 + side))) for i in (7473, 14708, 45447) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs, percent=80, shingle_words=1).collect()
    assert len(found) == len(rows) and all(row.component_id == row.doc_id // 2 * 2 for row in found)
