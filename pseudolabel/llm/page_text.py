"""Taking the main text out of web pages.

Method: a linear-chain conditional random field over a page's blocks of text. A block is main
text or not; features of its ancestors and its text speak for either, and so does the label of
the block before it. Weights are learned from labelled pages by maximum likelihood, and the
best labels of a page are found with the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pseudolabel.llm.labelled_pages import labelled_pages
from pseudolabel.llm.page_blocks import Block, blocks


def block_features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    found = {f"in {hint}" for hint in block.around} | {f"directly in {hint}" for hint in block.inner}
    size = len(block.text)
    found.add(f"size {min(size.bit_length(), 9)}")
    if size and 2 * block.linked > size:
        found.add("mostly links")
    if block.text[-1:] in ".!?…。":
        found.add("ends a sentence")
    if block.text[:1] in "©" or "©" in block.text[:20]:
        found.add("copyright")
    return sorted(found)


@dataclass(frozen=True)
class BlockField:
    """A trained field: what each feature and each pair of neighbouring labels says for main text."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def is_main(self, page: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        if not page:
            return []
        weight = self.weights.get
        back: list[tuple[bool, bool]] = []
        (a, b), (c, d) = self.steps
        no, yes = 0.0, 0.0
        for place, block in enumerate(page):
            here = sum(weight(name, 0.0) for name in block_features(block)) + self.weights["always"]
            if place:
                back.append((no + a < yes + c, no + b < yes + d))
                no, yes = max(no + a, yes + c), max(no + b, yes + d)
            yes += here
        labels = [yes > no]
        for from_no, from_yes in reversed(back):
            labels.append(from_yes if labels[-1] else from_no)
        return labels[::-1]


def train(pages: list[str], rounds: int = 200, decay: float = 1e-3) -> BlockField:
    """Learn from pages whose elements carry ``data-label="main"`` or ``data-label="other"``.

    An element without the mark has the label of the one around it; text outside any is not main.
    """
    read = [page for page in map(blocks, pages) if page]
    names = ["always", *sorted({name for page in read for block in page for name in block_features(block)})]
    number = {name: i for i, name in enumerate(names)}
    longest = max(map(len, read))
    x = np.zeros((len(read), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(read), longest), dtype=int)
    real = np.zeros((len(read), longest), dtype=bool)
    for i, page in enumerate(read):
        for j, block in enumerate(page):
            x[i, j, [0, *(number[name] for name in block_features(block))]] = 1
            y[i, j] = block.label == "main"
            real[i, j] = True
    pairs = real[:, 1:] & real[:, :-1]
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    for turn in range(1, rounds + 1):
        here = np.stack([np.zeros(real.shape), x @ w], axis=2)
        forward, backward = np.zeros_like(here), np.zeros_like(here)
        forward[:, 0] = here[:, 0]
        for j in range(1, longest):
            new = np.logaddexp.reduce(forward[:, j - 1, :, None] + steps, axis=1) + here[:, j]
            forward[:, j] = np.where(real[:, j, None], new, forward[:, j - 1])
        for j in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(steps + (here[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
            backward[:, j] = np.where(real[:, j + 1, None], new, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None])[:, :, 1]
        both = forward[:, :-1, :, None] + steps + (here + backward)[:, 1:, None, :] - total[:, None, None, None]
        slope = np.concatenate([
            np.einsum("ijk,ij->k", x, np.where(real, y - chance, 0)) / len(read) - decay * w,
            (seen - np.exp(both[pairs]).sum(axis=0)).reshape(-1) / len(read) - decay * steps.reshape(-1),
        ])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        w, steps = w + move[:-4], steps + move[-4:].reshape(2, 2)
    return BlockField(dict(zip(names, map(float, w))), tuple(tuple(map(float, row)) for row in steps))


@cache
def default_field() -> BlockField:
    """The field learned from the library's own labelled pages."""
    return train(labelled_pages())


def main_text(docs: DataFrame, field: BlockField | None = None, html_column: str = "html") -> DataFrame:
    """Replace ``html_column`` by ``text``, the blocks of main text joined by empty lines.

    All other columns stay, except one named ``text``. The text is empty for pages that are null, empty or hold no main text.
    """
    model = field or default_field()
    others = [c for c in docs.columns if c not in (html_column, "text")]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page in batch.pop("_html"):
                found = blocks(page or "")
                texts.append("\n\n".join(block.text for block, keep in zip(found, model.is_main(found)) if keep))
            yield batch.assign(text=texts)

    read = docs.select(*[docs[c] for c in others], docs[html_column].cast("string").alias("_html"))
    return read.mapInPandas(extract, read.drop("_html").schema.add("text", "string"))
