import os
import random
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))

from texts import SPACE_WORD, ascii_lower, made_up

from pseudolabel.llm import linked_sets
from pseudolabel.llm.near_duplicates import near_duplicates, similar_links
from pseudolabel.llm.prefix_tree_join import join_similar, trie_links


def _roots(count, edges):
    root = list(range(count))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(int(a)), find(int(b))
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


@pytest.mark.parametrize("links", [lambda h, b, p: trie_links(h, b, h % np.uint64(7), p), similar_links])
def test_edges_span_exactly_the_linked_sets(links):
    draw = random.Random(5)
    for _ in range(150):
        percent = draw.choice([50, 80, 90, 100])
        base = [draw.sample(range(60), draw.randint(1, 40)) for _ in range(3)]
        sets = [set(draw.choice(base)) ^ set(draw.sample(range(60), draw.randint(0, 4))) for _ in range(draw.randint(1, 25))]
        sets = [sorted(s) for s in sets if s]
        if not sets:
            continue
        hashes = np.array([x for s in sets for x in s], dtype=np.uint64)
        left, right = links(hashes, np.cumsum([0, *map(len, sets)]), percent)
        near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len({*a} & {*b}) >= percent * len({*a} | {*b})]
        assert _roots(len(sets), zip(left, right)) == _roots(len(sets), near)
        assert len(left) < len(sets)  # a forest, however many pairs are linked


@pytest.mark.parametrize("tile", [4096, 3])
def test_groups_are_the_components_of_all_similar_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(linked_sets, "TILE_NODES", tile)
    monkeypatch.setattr(linked_sets, "TILE_SHINGLES", tile * 300)
    rows, _ = made_up()
    base = [f"w{i}" for i in range(300)]
    rows += [(1000 + k, " ".join(base[k * 3 : k * 3 + 150])) for k in range(20)]  # a chain of neighbours
    rows += [(2000 + k, " ".join(base[:100] + [f"x{k}"] * (k % 5))) for k in range(15)]  # many near copies
    rows += [(None, rows[0][1]), (None, "alone without an id"), (0, rows[0][1])]
    texts = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, component_id string")
    sets = []
    for _, text in rows:
        words = SPACE_WORD.findall(ascii_lower(text))
        sets.append({tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set())
    for job, percent in ((join_similar, 90), (near_duplicates, 85)):
        near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
        roots = _roots(len(sets), near)
        smallest = {}
        for (i, _), root in zip(rows, roots):
            smallest[root] = min((x for x in (smallest.get(root), i) if x is not None), default=None)
        wanted = [(i, len(s), smallest[root] if s else i) for (i, _), s, root in zip(rows, sets, roots)]
        found = [tuple(row) for row in job(texts, percent=percent, shingle_words=3).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)


def test_an_empty_table_has_no_groups(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []
