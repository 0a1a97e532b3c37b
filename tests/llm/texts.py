"""Small made-up texts and plain-Python versions of what the operators find."""

import random
import re

SPACE_WORD = re.compile("[^\x20\x09-\x0d]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def made_up(seed=3, count=40):
    """Texts that share passages, copies and repeated lines, with odd rows among them."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 3)))
    passages = [" ".join(word() for _ in range(70)) for _ in range(3)]
    texts = []
    for number in range(count):
        parts = [" ".join(word() for _ in range(draw.randint(0, 60))) for _ in range(3)]
        if number % 3 == 0:
            parts.insert(1, draw.choice(passages))
        texts.append(draw.choice([" ", "\n", "\t "]).join(parts))
    texts += [texts[0], texts[0], texts[3].replace("a", "A", 1), None, "", " \n", "a b", "A  b", "no " * 120, "\N{GRINNING FACE}é" * 60]
    return list(enumerate(texts)), passages
