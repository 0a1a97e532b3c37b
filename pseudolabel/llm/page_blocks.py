"""Cutting web pages into blocks of text with the elements around them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # an svg tag that closes itself; a slash that ends a bare attribute value belongs to the value
    r"|<svg(?=[\s/])(?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+(?=[\s>])))*/>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # quotes are paired once and never tried another way; a tag whose quotes don't pair ends at the next bracket
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*)(?=>)|[^>]*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LABEL = re.compile(r'data-label="(\w+)"')
_WORD = re.compile(r"[a-z]+")
# Elements whose text runs on in the line around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass(frozen=True)
class Block:
    """A run of text; ``inner`` holds the hints of its element, ``around`` those of all elements around it too."""

    text: str
    around: frozenset[str]
    inner: tuple[str, ...]
    linked: int
    label: str


def blocks(page: str) -> list[Block]:
    """All blocks of text of a page, in order.

    Scripts, styles, comments and other elements that hold no running text are left out. Character
    references are decoded and white space becomes one blank. Elements that are never closed
    end with the element around them. A tag that the end of the page cuts off is left out.
    """
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...], frozenset[str], str]] = [("", (), frozenset(), "")]
    names: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                _, inner, around, label = open_[-1]
                out.append(Block(text, around, inner, linked, label))
            pieces.clear()
        linked = 0

    at = 0
    links = 0
    for found in _TOKEN.finditer(page + ">"):  # so that every tag has an end
        if found.start() > at:
            pieces.append(page[at : found.start()])
            if links:
                linked += found.start() - at
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                links = 0 if found[2] else 1
            continue
        flush()
        links = 0
        if found[2]:
            while names[name]:
                ended = open_.pop()[0]
                names[ended] -= 1
                if ended == name:
                    break
        elif name not in EMPTY:
            if open_[-1][0] == name and name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                names[open_.pop()[0]] -= 1
            hints, (_, _, around, label) = [name], open_[-1]
            if found[4]:
                for value in _HINT.findall(found[4]):
                    hints += _WORD.findall("".join(value).lower())
                if mark := _LABEL.search(found[4]):
                    label = mark[1]
            if not found[4].endswith("/"):
                open_.append((name, tuple(hints), around if around.issuperset(hints) else around.union(hints), label))
                names[name] += 1
    if at < len(page):
        pieces.append(page[at:])
    flush()
    return out
