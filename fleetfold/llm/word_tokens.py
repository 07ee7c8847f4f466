"""Token ids of text for a word-end BPE vocabulary, remembered per piece of text.

The vocabulary drops white space and never merges across it, so a text's ids are those of its
space-separated pieces in a row. Most pieces repeat: each is encoded once per worker.
"""

from __future__ import annotations

import os

import numpy as np
import regex
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"

# What the vocabulary's pre-tokenizer takes as one word.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

# Pieces of these characters have one spelling in every Unicode version and normal form, and
# lower-case letter by letter. Other pieces go through the library's whole pipeline.
_PLAIN = regex.compile(r"[!-~¡-¬®-įı-ňŊ-ž]+")
_REMEMBERED = 3 << 17  # in each half of the memory, at some 200 bytes each


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's content, from ``folder`` or the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class Recent(dict):
    """What was asked for lately, in two halves. A full newer half becomes the older one, whose entries go
    unless they are asked for again. So what comes often stays, and what is rare takes bounded room."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def turn(self) -> bool:
        """Whether the newer half was full and is now empty."""
        if full := len(self) > self.most:
            self.older = dict(self)
            self.clear()
        return full

    def recall(self, keys: set[str]) -> set[str]:
        """Take ``keys`` over from the older half; returns those that have to be learnt."""
        known = keys & self.older.keys()
        self.update(zip(known, map(self.older.__getitem__, known)))
        return keys - known


class PieceEncoder:
    """Ids (as little-endian 32-bit bytes) and decoded text of space-separated pieces."""

    def __init__(self, vocabulary: str, lexicon=None):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = [self.tokenizer.id_to_token(k) for k in range(self.tokenizer.get_vocab_size())]
        self.packed = [k.to_bytes(4, "little") for k in range(len(self.tokens))]
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.lexicon = lexicon
        self.ids = Recent(_REMEMBERED)  # of pieces, and of the lower-cased words in them

    def word_ids(self, word: str) -> bytes:
        """Ids of one lower-cased word, merged by the vocabulary's rules."""
        known = self.ids.get(word)
        if known is None:
            plain = word.isascii() and word.isprintable()  # each byte then stands for itself
            spelled = word if plain else "".join(map(self.letters.__getitem__, word.encode("utf-8")))
            known = self.ids[word] = b"".join([self.packed[token.id] for token in self.merge(spelled)])
        return known

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        split, unusual = {}, []
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                split[piece] = [piece.lower()]
            elif _PLAIN.fullmatch(piece) and "<|" not in piece:
                split[piece] = WORD.findall(piece.lower())
            else:
                unusual.append(piece)
        new = self.ids.recall({w for words in split.values() for w in words if w not in self.ids})
        if self.lexicon is not None:
            self.ids.update(self.lexicon.find(sorted(new)))
        for piece, words in split.items():
            self.ids[piece] = b"".join(map(self.word_ids, words)) if len(words) > 1 else self.word_ids(words[0])
        if unusual:
            for piece, code in zip(unusual, self.tokenizer.encode_batch(unusual, add_special_tokens=False)):
                self.ids[piece] = np.array(code.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        encoded = []
        for text in texts:
            pieces = (text or "").replace("\n", " ").split(" ")
            if new := {p for p in pieces if p not in self.ids}:
                if self.ids.turn():
                    new = set(pieces)
                self._learn(self.ids.recall(new))
            encoded.append(b"".join(map(self.ids.__getitem__, pieces)))
        return encoded


_ENCODERS: dict[int, PieceEncoder] = {}


def shared_encoder(vocabulary: str, name: str = "", lexicon=None) -> PieceEncoder:
    """This worker's encoder, kept between tasks. ``name``: of its lexicon, which the function
    ``lexicon`` opens."""
    key = hash((vocabulary, name))
    if key not in _ENCODERS:
        if len(_ENCODERS) > 1:
            _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(vocabulary, lexicon() if lexicon else None)
    return _ENCODERS[key]
