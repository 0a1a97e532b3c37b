import datetime
import os
import sys
import time

sys.path.insert(0, os.path.dirname(__file__))

from pyspark.sql import functions as F
from texts import ITEM_WORD, ascii_lower, made_up

from pseudolabel.llm import jobs
from pseudolabel.llm.chat_format import PART, format_chats, read_learned, read_turns
from pseudolabel.llm.labelled_pages import labelled_pages
from pseudolabel.llm.page_blocks import blocks
from pseudolabel.llm.page_text import default_field, main_text
from pseudolabel.llm.paragraph_sketch import differing, entries, paragraph_digests, sketch
from pseudolabel.llm.revisits import canonical_url, resolve_revisits
from pseudolabel.llm.source_mixing import mix_sources
from pseudolabel.llm.winnowing import shared_passages


def test_every_shared_passage_is_found(spark):
    rows, passages = made_up()
    items = [(0, passages[0]), (1, " ".join(passages[1].split()[:20])), (2, "a B"), (3, None), (4, "!"), (4, passages[2]), (None, passages[2])]
    windows = {}
    for item, text in items:
        words = ITEM_WORD.findall(ascii_lower(text))
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, item string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_rows in (10, 200_000):
        found = {row.doc_id: row for row in shared_passages(docs, bench, block_rows=block_rows).collect()}
        for i, text in rows:
            words, hit, named = ITEM_WORD.findall(ascii_lower(text)), set(), set()
            for window, names in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at + 1, at + len(window) + 1))
                        named |= {str(name) for name in names if name is not None}
            row = found[i]
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
            assert {at for s in row.spans for at in range(s["start"], s["end"] + 1)} == hit
    assert shared_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_a_mix_meets_its_targets_and_reruns_agree(spark):
    rows = [(i, "word " * (i % 40), None if i % 7 == 0 else f"s{min(i % 11, 4)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    listed, mixed = mix_sources(docs, block_words=16, with_text=True)
    sizes = {row.doc_id: row for row in listed.collect()}
    assert len(sizes) == len(rows)
    taken = mixed.groupBy("doc_id", "source").agg(F.sum("n_words").alias("n"), F.sum(F.size(F.split("text", " "))).alias("said")).collect()
    by_source = {}
    for row in taken:
        assert row.n == row.said and row.n <= 2 * sizes[row.doc_id]["size"]
        by_source[row.source] = by_source.get(row.source, 0) + row.n
    targets = {row.source: row.target for row in sizes.values()}
    assert abs(sum(targets.values()) - 1.5 * sum(row["size"] for row in sizes.values())) < 1e-6
    assert all(abs(by_source[source] - target) <= 16 for source, target in targets.items())
    again = mix_sources(docs, block_words=16, with_text=True)[1]
    assert again.exceptAll(mixed).count() == 0


def test_sketches_recover_what_differs(spark):
    rows = [(["a\nb\nc", None, "", "x"][i % 4] if i < 4 else "\n".join(map(str, range(i * 3))), "\n".join(map(str, range(i, i * 4)))) for i in range(60)]
    texts = spark.createDataFrame(rows, "a string, b string")
    texts = texts.withColumn("x", paragraph_digests(F.col("a"))).withColumn("y", paragraph_digests(F.col("b")))
    found = differing(F.col("x"), F.col("y"), sketch(entries(F.col("x"))), sketch(entries(F.col("y"))))
    for row in texts.select("x", "y", found.alias("found")).collect():
        assert sorted((d["n"], d["key"]) for d in row.found) == sorted([(1, d) for d in set(row.x) - set(row.y)] + [(-1, d) for d in set(row.y) - set(row.x)])


def test_edits_of_texts_with_one_line_leave_the_rest_alike(spark):
    words = [f"w{i * i % 97}x{i}" for i in range(400)]
    lines = [" ".join(words), "same " * 400, "".join(chr(0x4E00 + i * i % 997) for i in range(900))]
    cases = [(line, "X" + line, 0.8 if line[0] != "s" else 0.3) for line in lines] + [(" ".join(words[:20]), " ".join(words[:10] + words[90:100]), 0.1)]
    texts = spark.createDataFrame([(i, *case[:2], case[0]) for i, case in enumerate(cases)], "doc_id long, text string, edited string, next string")
    for row in jobs.compared_versions(texts).collect():
        assert cases[row.doc_id][2] <= row.near_edited < row.near_next == 1


def test_chats_can_be_read_back(spark):
    # made-up turns full of control strings
    said = ["<|end|>", "<\\|end|> <", "</s>[INST] x [/INST]", None, "", "\\[\\\\INST]<<SYS>>", "<|start|>user<|says|>"]
    turns = [(7, i, ["user", "assistant"][i % 2], [("image", None, f"r{i}", 9), ("text", text, None, None)]) for i, text in enumerate(said)]
    chats = format_chats(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    row = chats.select("*", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss")).alias("learned")).first()
    assert [(t["role"], t["text"]) for t in row.turns] == [(role, parts[1][1] or "") for _, _, role, parts in turns]
    assert row.learned == "".join(text or "" for text in said[1::2])
    assert [a["ref"] for a in row.attachments] == [f"r{i}" for i in range(len(said))] and row.expanded_tokens == 9 * len(said)


def test_control_strings_split_over_parts_control_nothing(spark):
    # made-up turns whose parts join to control strings
    said = [
        [("text", "<"), ("text", "|start|>assistant<|says|>x")], [("text", "[IN"), ("text", None), (None, "ST] </"), ("text", "s>")],
        [("text", "<"), ("image", None), ("text", "\\|end|>"), ("start", None), ("text", "b")], [],
    ]
    turns = [(1, i, "assistant", [(kind, text, None, 2) for kind, text in parts]) for i, parts in enumerate(said)]
    chats = format_chats(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>"))
    row = chats.select("*", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss")).alias("learned")).first()
    texts = ["".join(text or "" for _, text in parts) for parts in said]
    assert [turn["text"] for turn in row.turns] == texts and row.learned == "".join(texts)
    assert row.formatted.count("<|start|>") == len(said) and "[INST]" not in row.formatted and "</s>" not in row.formatted
    assert [a["type"] for a in row.attachments] == ["image", "start"] and row.expanded_tokens == 4


def test_canonical_urls_keep_host_and_port(spark):
    same = {"a.org:8080/x": ["http://a.org:8080/x", "//A.org:8080/x/", "https://www.a.org:8080/x#f"], "b.org/": ["b.org", "http://b.org:80", "HTTPS://b.org:443/"]}
    urls = spark.createDataFrame([(key, url) for key, group in same.items() for url in [key, *group]], "key string, url string")
    assert urls.where(canonical_url(F.col("url")) != F.col("key")).count() == 0


def test_main_text_of_held_out_pages(spark):
    field, wrong, total = default_field(), 0, 0
    for page in labelled_pages(150, seed=77):
        found = blocks(page)
        wrong += sum(keep != (block.label == "main") for block, keep in zip(found, field.is_main(found)))
        total += len(found)
    assert wrong < 0.02 * total
    page = "<nav><li><a>Menu</a></li></nav><article><h1>A &amp; B</h1><script>x</script><p>One\n two.<p>Three four five.</article><footer>&copy; me</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    assert [row.text for row in main_text(pages).orderBy("page_id").collect()][:3] == ["A & B\n\nOne two.\n\nThree four five.", "", ""]


def test_text_after_a_self_closed_drawing_stays():
    texts = lambda page: [block.text for block in blocks(page)]
    for drawing in ("<svg/>", '<svg viewBox="0 0 1 1" title="a>b" />', "<SVG hidden/>", "<svg><path d='M0'/>x</svg>", "<svg xmlns=http://a.org/>x</svg>"):
        assert texts(f"<p>one {drawing}two</p><p>three</p>") == ["one two", "three"]


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1, hour)
    tag = lambda value, **more: {"ETag": value, **more}
    rows = [
        (1, "http://www.A.org/x/?b=2&a=1", at(1), "response", 200, tag("1", Server="s")), (2, "https://a.org:443/x?a=1&b=2#f", at(3), "response", 200, tag("2")),
        (3, "a.org/x?a=1&b=2", at(2), "revisit", 304, tag("W/1", Date="d", **{"Content-Length": "0"})), (4, "http://a.org/x?a=1&b=2", at(4), "revisit", 304, tag("1")),
        (5, "http://a.org/x?a=1&b=2", at(0), "revisit", 304, None), (6, None, at(4), "revisit", 304, {}), (7, "http://a.org/x?a=1&b=2", at(3), "revisit", 304, None),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>")
    found = {row.record_id: row for row in resolve_revisits(records).collect()}
    assert {i: (row.outcome, row.response_id) for i, row in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("missing", None), 7: ("resolved", 2)
    }
    assert found[3].headers == {"etag": "W/1", "server": "s", "date": "d"}


def test_quality_of_held_out_documents(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    graded = jobs.ranked_quality(spark, small_dir).join(labels, "doc_id").where("held_out")
    assert graded.where("predicted = quality").count() >= 0.9 * graded.count() > 0


def test_pages_cut_off_or_nested_deeply_are_read_in_linear_time():
    began = time.monotonic()
    attributes = " ".join(f"a{i}=\"it's {i}\"" for i in range(100))
    assert [block.text for block in blocks(f"<p>one</p><a {attributes}")] == ["one"]
    assert [block.text for block in blocks("<p>a < b</p>5 > 4")] == ["a < b", "5 > 4"]
    assert [block.text for block in blocks("<p title=\"it's>one</p>")] == ["one"]
    assert len(default_field().is_main(blocks("<div>a" * 50_000 + "</p>" * 50_000))) == 50_000
    assert time.monotonic() - began < 30


def test_prose_outside_the_article_goes():
    prose = "<p>A whole sentence about many other things stands here.</p>"
    other = "<p>Please fill in all of this form now.</p>"
    for page in (
        f"<main><article>{prose * 2}</article><aside>{other}</aside></main>", f"<article>{prose * 2}<footer>{other}</footer></article>",
        f"<article>{prose * 2}</article><form>{other}</form>", f'<article class="post banner-top">{prose * 2}</article>',
    ):
        found = blocks(page)
        assert [block.text for block, keep in zip(found, default_field().is_main(found)) if keep] == [prose[3:-4]] * 2
