import hashlib
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from pseudolabel.llm.token_alignment import align_tokenizers
from pseudolabel.llm.token_vocabularies import byte_level, pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
ODD = [
    (1, "a\N{LOWER ONE EIGHTH BLOCK}b c"), (2, None), (3, ""), (4, " "), (5, "  \n\n\t x"), (6, "<|endoftext|> <s> </s> <unk>"), (7, "漢字かな交じり文 😀😀 ﬁ ½ é"),
    (8, "\x00\x01"), (8, "ab " * 50), (None, "xyzzy"), (9, "a" * 3000), (10, " " * 2000 + "." * 999), (11, "The cat's 3rd hat."), (12, "The cat's 3rd hat."), (13, "ÀÉ" * 300),
]


def _plain(rows):
    """The same numbers by loops over single tokens."""
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    first, second = byte_level(f"{FOLDER}/byte_bpe_50k.json"), pieces(f"{FOLDER}/piece_bpe_32k.model")
    spell = lambda v, i: v.letters[v.starts[i] : v.starts[i] + v.sizes[i]].tobytes()
    texts, held = [], Counter()
    for _, text in rows:
        groups = []
        if text:
            a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, second.encode([text])[0]
            if b"".join(spell(first, i) for i in a) == b"".join(spell(second, i) for i in b) == (" " + text).encode():
                left, right, in_a, in_b, ends = list(a), list(b), [], [], [0, 0]
                while left or right:
                    if left and ends[0] <= ends[1]:
                        in_a.append(left.pop(0))
                        ends[0] += len(spell(first, in_a[-1]))
                    else:
                        in_b.append(right.pop(0))
                        ends[1] += len(spell(second, in_b[-1]))
                    if ends[0] == ends[1]:
                        groups.append((in_a, in_b))
                        in_a, in_b = [], []
        links = [(x, y) for some_a, some_b in groups for x in some_a for y in some_b]
        held.update(set(links))
        texts.append((groups, links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = []
    for (i, _), (groups, links) in zip(rows, texts):
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links), listed,
        ))
    return out, held


def test_alignment_equals_loops_over_tokens(spark):
    docs = spark.createDataFrame([(i, text, 0) for i, text in ODD], "doc_id long, text string, n_a int")
    job = lambda **more: align_tokenizers(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model", **more)
    wanted, held = _plain(ODD)
    found, pairs = job(with_groups=True)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    assert {(row.a, row.b): row.n_docs for row in pairs.collect()} == held
    assert pairs.groupBy().sum("n_links").first()[0] == sum(row[4] for row in wanted)
    digests = {row.groups for row in job()[0].collect()}
    assert digests == {hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "" for row in wanted}


def test_an_empty_table_has_no_pairs(spark):
    found, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    assert found.collect() == [] and pairs.collect() == []
