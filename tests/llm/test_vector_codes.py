import numpy as np

from pseudolabel.llm.cover_trees import CoverTree, plant, squared_distances
from pseudolabel.llm.vector_codes import compress_vectors


def test_subtrees_go_where_each_of_their_points_would_go():
    draw = np.random.default_rng(3)
    for trial in range(30):
        centres = draw.integers(-300, 300, (6, 4))
        points = (centres[draw.integers(0, 6, 400)] + draw.integers(-trial, trial + 1, (400, 4))).astype(float)
        order, ancestors = plant(points)
        entries = points[draw.integers(0, 400, 9)]  # repeated entries make ties
        chosen, counts, sums = CoverTree(points[order], ancestors).assign(entries)
        wanted = squared_distances(points[order], entries).argmin(axis=1)
        assert (chosen == wanted).all() and (counts == np.bincount(wanted, minlength=9)).all()
        assert all((sums[i] == points[order][wanted == i].sum(axis=0)).all() for i in range(9))


def _plain(rows, entries, rounds):
    rows = sorted((row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])), key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    rows = [row for row in rows if len(row[1]) == len(rows[0][1])]
    whole = np.floor(1024 * np.array([row[1] for row in rows])).astype(int)
    codes, errors, books = [""] * len(rows), np.zeros(len(rows), int), []
    for part in np.split(whole, 4, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book) ** 2).sum(axis=2)
        for _ in range(rounds):
            chosen = nearest().argmin(axis=1)
            for k in set(chosen):
                book[k] = part[chosen == k].sum(axis=0) // (chosen == k).sum()
        gaps = nearest()
        codes = [code + f"{k:02x}" for code, k in zip(codes, gaps.argmin(axis=1))]
        errors += gaps.min(axis=1)
        books.append(book)
    return sorted(((row[0], row[2], code, int(error)) for row, code, error in zip(rows, codes, errors)), key=str), books


def test_codes_equal_those_of_plain_rounds(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(draw.normal(0, 0.2, 8))], i % 3) for i in range(300)]
    rows += [(500 + i, rows[7][1], None) for i in range(150)] + [(7, rows[7][1], 1), (None, rows[8][1], 2)]  # one very common vector
    rows += [(600, None, 1), (601, [], 1), (602, [None] * 8, 1), (603, [float("nan")] * 8, 1), (604, [float("inf")] + [0.0] * 7, 1), (605, [1.0] * 4, 1)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<float>, label int, code string")
    wanted, books = _plain(rows, 16, 3)
    for parts in (1, 7):
        found, codebooks = compress_vectors(frame.repartition(parts), others=["label"], entries=16, rounds=3)
        assert sorted(map(tuple, found.collect()), key=str) == wanted
        assert all((a == b).all() for a, b in zip(codebooks, books))


def test_an_empty_table_has_no_codes(spark):
    found, codebooks = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and codebooks == []
