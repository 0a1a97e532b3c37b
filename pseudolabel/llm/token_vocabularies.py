"""Two public tokenizer formats behind one interface: ids of texts and bytes of ids."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

# how byte-level BPE cuts a text before merging
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """The bytes of every token, laid end to end, and the decimal digits of every id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        width = len(str(len(tokens))) + 1
        self.digits = np.array([list(str(i).encode().ljust(width, b"\0")) for i in range(len(tokens))], dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in order."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.letters[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class ByteLevelTokenizer(Vocabulary):
    """Byte-level BPE from a ``tokenizer.json`` whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        listed = {token: rank for token, rank in content["model"]["vocab"].items() if token not in special}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in plain)}
        ranks = {bytes(map(letters.__getitem__, token)): rank for token, rank in listed.items()}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        super().__init__(tokens)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a blank put in front."""
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer(Vocabulary):
    """A sentencepiece model with byte fallback, which puts the blank in front itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode() for i, p in enumerate(pieces)
        ])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def byte_level(path: str) -> ByteLevelTokenizer:
    """The tokenizer of a file, read once in each process."""
    return ByteLevelTokenizer(path)


@lru_cache(maxsize=4)
def pieces(path: str) -> PieceTokenizer:
    """The tokenizer of a file, read once in each process."""
    return PieceTokenizer(path)
