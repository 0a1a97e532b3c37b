"""Labelled web pages that the main-text model learns from.

The pages are made up: layouts that are common on the web, filled with random words. Every
part of a page says in ``data-label`` whether it is main text.
"""

from __future__ import annotations

import random

# Parts that stand around or inside an article, as (opening tag, kind of text).
OTHER = (
    # elements that never hold main text by themselves, whatever stands in them
    *[(tag, "prose") for tag in ("aside", "form", "footer", "nav")] * 5,
    ("nav", "links"), ("nav class=menu", "links"), ("div class=navbar", "links"), ("ul id=menu", "links"), ("div class=breadcrumb", "links"), ("div role=navigation", "links"),
    ("header", "short"), ("div class=header", "short"), ("div id=masthead", "short"), ("header class=site-header", "links"), ("div role=banner", "short"),
    ("footer", "notice"), ("div class=footer", "notice"), ("div id=footer", "links"), ("div role=contentinfo", "notice"), ("div class=copyright", "notice"),
    ("aside", "prose"), ("aside class=sidebar", "links"), ("div class=sidebar", "prose"), ("div id=sidebar", "short"), ("div class=widget", "short"), ("div role=complementary", "prose"),
    ("div class=cookie-notice", "prose"), ("div class=notice", "prose"), ("div id=cookie-banner", "short"), ("div class=consent", "prose"), ("div class=alert", "short"), ("div class=popup", "short"), ("div class=modal", "prose"), ("dialog", "short"),
    ("div class=ad", "prose"), ("div class=ads", "prose"), ("div class=advert", "short"), ("div class=advertisement", "prose"), ("div class=sponsored", "prose"), ("div class=promo", "prose"), ("div class=banner", "short"),
    ("form", "short"), ("form class=search", "short"), ("div class=newsletter", "prose"), ("div class=subscribe", "short"), ("form id=login", "short"), ("fieldset", "short"), ("button", "short"),
    ("div class=comments", "prose"), ("section id=comments", "prose"), ("div class=comment", "prose"), ("ol class=comment-list", "prose"), ("div id=disqus-thread", "prose"), ("div class=replies", "prose"), ("section class=discussion", "prose"),
    ("div class=share", "links"), ("div class=social", "links"), ("div class=related", "links"), ("div class=recommended", "links"), ("div class=tags", "links"), ("div class=pagination", "links"),
)
MAIN = (
    "article", "article class=post", "main", "div class=content", "div id=content", "div class=article", "div class=article-body", "div class=entry-content",
    "div class=post", "div class=story", "section class=text", "div role=main", "div id=main", "div",
    # articles whose other hints name their looks
    "article class=post banner-top", "div class=post banner-top", "article class=story promo", "div class=article ad-free", "article class=entry notice-bar",
)


def _page(draw: random.Random) -> str:
    words = lambda low, high: " ".join("".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(1, 11))) for _ in range(draw.randint(low, high)))
    sentence = lambda: words(1, 30).capitalize() + draw.choice("....!?") if draw.random() < 0.9 else words(1, 60)

    def wrapped(tag: str, inner: str, label: str) -> str:
        name, _, hint = tag.partition(" ")
        key, _, value = hint.partition("=")
        return f'<{name}{f" {key}=" + chr(34) + value + chr(34) if hint else ""} data-label="{label}">{inner}</{name}>'

    def other(tag: str, kind: str) -> str:
        if kind == "links":
            inner = "<ul>" + "".join(f"<li><a href='#'>{words(1, 4)}</a></li>" for _ in range(draw.randint(1, 7))) + "</ul>"
        elif kind == "notice":
            inner = draw.choice(["&copy; ", "", "&copy; "]) + words(1, 20)
        elif kind == "short":
            inner = draw.choice(["<h2>{}</h2>", "<p>{}</p>", "{}", "<span>{}</span>", "<h1>{}</h1>"]).format(words(1, 5))
        else:
            inner = "".join(draw.choice(["<p>{}</p>", "<div>{}</div>", "{}", "<h3>{}</h3>", "<li>{}</li>"]).format(sentence()) for _ in range(draw.randint(1, 4)))
        return wrapped(tag, inner, "other")

    def prose() -> str:
        kind = draw.random()
        if kind < 0.08:
            return f"<h2>{words(1, 6)}</h2>"
        if kind < 0.14:
            return "<ul>" + "".join(f"<li>{sentence()}</li>" for _ in range(draw.randint(1, 4))) + "</ul>"
        if kind < 0.18:
            return f"<blockquote><p>{sentence()}</p></blockquote>"
        if kind < 0.21:
            return f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>"
        if kind < 0.24:
            return f"<p><a href='#'>{words(1, 8)}</a></p>"
        return "<p>" + " ".join(sentence() for _ in range(draw.choice([1, 1, 2, 5, 12]))) + "</p>"

    title = draw.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", ""]).format(words(1, 12))
    parts = [prose() for _ in range(draw.choice([1, 2, 4, 8, 16]))]
    for _ in range(draw.choice([0, 1, 2, 3])):  # parts that stand inside the article
        parts.insert(draw.randint(0, len(parts)), other(*draw.choice(OTHER)))
    around = lambda most: "".join(other(*draw.choice(OTHER)) for _ in range(draw.randint(0, most)))
    article = wrapped(draw.choice(MAIN), title + "".join(parts), "main")
    if draw.random() < 0.3:
        article = f"<main>{around(1)}{article}{around(1)}</main>"
    return f"<html><body>{around(4)}{article}{around(4)}</body></html>"


def labelled_pages(count: int = 600, seed: int = 1) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    draw = random.Random(seed)
    return [_page(draw) for _ in range(count)]
