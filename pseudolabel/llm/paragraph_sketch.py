"""Fingerprints of documents that tell which passages differ between two versions.

Lines are cut into passages of a few words. The words themselves set the cuts, so text put in or
taken out changes the passages around it and no others, however few lines a text has.

Method: an invertible Bloom lookup sketch. The digest of every passage is added to three
cells, which keep a count and two exclusive ors. Subtracting the cells of two versions cancels
what they share. Cells that hold a single digest then give it away; taking it out of its other
cells frees more of them, until all differing digests are recovered. If that gets stuck, both
versions are sketched again with more cells.

Everything is built from DataFrame functions. Long texts spread their digests over groups with
a sketch each, so the work grows with the text and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pseudolabel.llm.columns import let

# Words end after any character that is no letter; characters of scripts without blanks are words of their own.
_LETTER = r"a-zA-Z\x{AA}-\x{DFF}"
PIECE = rf"[{_LETTER}]*+[^{_LETTER}]|[{_LETTER}]++"
ENDING = 32  # one word in so many ends a stretch
WORD = r"(?:[^ \n]{1,64}+ *+| ++)"
PASSAGE = rf"((?<![^\n]){WORD}{{1,4}}+|{WORD}{{1,16}}+)"
SMALL = 4  # cells in each of the three tables of a fingerprint
GROUP_DIGESTS = 8
WIDTHS = (8, 16, 64)
ROUNDS = 24
_ENTRIES = "array<struct<n:int,key:bigint>>"


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's passages. Null is empty.

    Stretches end with their line or after a word whose hash says so. Their first four words are a
    passage, so short texts have several too, and up to 16 words each further one. Runs of over 64
    characters without a blank count as several words.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), 0)
    ends = lambda word: F.xxhash64(word).bitwiseAND(F.lit(ENDING - 1)) == 0
    lines = F.array_join(F.transform(words, lambda w: F.when(ends(w), F.concat(w, F.lit("\n"))).otherwise(w)), "")
    return F.array_distinct(F.transform(F.regexp_extract_all(lines, F.lit(PASSAGE), 1), lambda p: F.xxhash64(p)))


def entries(digests: Column, n: int = 1) -> Column:
    """Each digest ``n`` times."""
    return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("key")))


def sketch(held: Column, width: int = SMALL) -> Column:
    """Cells of three tables with ``width`` cells each, holding all entries (``n`` times ``key``)."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("check"))

    def add(cell: Column, entry: Column) -> Column:
        key = entry["key"]
        return F.struct(
            (cell["n"] + entry["n"]).alias("n"), cell["key"].bitwiseXOR(key).alias("key"), cell["check"].bitwiseXOR(F.xxhash64(key)).alias("check")
        )

    def table(shift: int) -> Column:
        # each table takes its own bits of the digest
        places = F.sequence(F.lit(0).cast("bigint"), F.lit(width - 1).cast("bigint"))
        here = lambda place: F.filter(held, lambda e: F.shiftright(e["key"], shift).bitwiseAND(F.lit(width - 1)) == place)
        return F.transform(places, lambda place: F.aggregate(here(place), empty, add))

    return F.concat(table(0), table(16), table(32))


def as_text(cells: Column) -> Column:
    """A sketch as a string."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", c["n"].cast("string"), F.hex(c["key"]), F.hex(c["check"]))), ",")


def _less(ours: Column, theirs: Column) -> Column:
    """Cells of one sketch minus those of another."""
    return F.zip_with(ours, theirs, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
    ))


def peeled(cells: Column, width: int = SMALL) -> Column:
    """Entries that the difference of two sketches holds; null if peeling gets stuck."""
    state = F.struct(cells.alias("cells"), F.array().cast(_ENTRIES).alias("found"), F.lit(True).alias("open"))

    def peel(s: Column, _: Column) -> Column:
        single = F.filter(s["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        single = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["key"].alias("key"))))
        freed = lambda ready: F.when(
            F.size(ready) > 0, F.struct(_less(s["cells"], sketch(ready, width)).alias("cells"), F.concat(s["found"], ready).alias("found"), F.lit(True).alias("open"))
        ).otherwise(F.struct(s["cells"], s["found"], F.lit(False).alias("open")))
        return F.when(s["open"], let(single, freed)).otherwise(s)

    left = lambda s: F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state, peel, lambda s: F.when(~left(s), s["found"]))


def recovered(ours: Column, theirs: Column, width: int = SMALL) -> Column:
    """Digests that only one of two sketches holds (``n`` 1: ours, -1: theirs); null if peeling gets stuck."""
    return peeled(_less(ours, theirs), width)


def differing(ours: Column, theirs: Column, our_sketch: Column, their_sketch: Column) -> Column:
    """Digests that only one of two lists holds, recovered from sketches that grow until it works.

    The small sketches of both texts are tried first, then groups of digests with larger ones. A
    group's digests enter one sketch, ours with 1 and theirs with -1, which equals subtracting two.
    If even the largest get stuck, which takes digests that share all their cells at every size,
    the group's lists themselves are compared.
    """

    def retried(held: Column) -> Column:
        own = lambda n: F.transform(F.filter(held, lambda e: e["n"] == n), lambda e: e["key"])
        lists = F.concat(entries(F.array_except(own(1), own(-1))), entries(F.array_except(own(-1), own(1)), -1))
        return F.coalesce(*[peeled(sketch(held, width), width) for width in WIDTHS], lists)

    def grouped(held: Column, parts: Column) -> Column:
        # groups are dealt in two steps of about as many parts, so no step reads all digests once per group
        every = F.sequence(F.lit(0), parts - 1)
        dealt = lambda held, shift, part: F.filter(held, lambda e: F.pmod(F.shiftright(e["key"], shift), parts) == part)
        of_part = lambda held: F.flatten(F.transform(every, lambda group: let(dealt(held, 54, group), retried)))
        return F.flatten(F.transform(every, lambda part: let(dealt(held, 44, part), of_part)))

    def in_groups(held: Column) -> Column:
        return let(F.ceil(F.sqrt(F.size(held) / GROUP_DIGESTS)).cast("int"), lambda parts: grouped(held, parts))

    return F.coalesce(recovered(our_sketch, their_sketch), let(F.concat(entries(ours), entries(theirs, -1)), in_groups))


def likeness(ours: Column, theirs: Column, difference: Column) -> Column:
    """Shared digests as a share of all, from 0 to 1; two empty texts are alike."""
    both = F.size(ours) + F.size(theirs)
    return F.when(both == 0, 1.0).otherwise((both - F.size(difference)) / (both + F.size(difference)))
