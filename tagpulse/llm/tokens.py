"""Token ids of whole texts, with one tokenizer call per distinct word instead of per text.

The tokenizer file's own steps never look across a space or a newline, so the ids of a text are
the ids of its space-separated pieces in order.  Each Python worker keeps the ids of the pieces it
has met, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Latin letters that the fast path handles; anything else goes through the whole tokenizer.
_LATIN = "À-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"[!-~{_LATIN}]+")
# The tokenizer's own split pattern, stated for the characters that _PLAIN admits.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[^a-z0-9{_LATIN}]+")


class WordIds(dict):
    """Piece of text to the bytes of its ids; fills itself and starts afresh at ``limit`` pieces."""

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(path)
        self.bpe = self.tokenizer.model.tokenize
        self.fast = self._splits_like_parts()
        byte_level = self.tokenizer.pre_tokenizer
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c) not in "×÷"]
        self.spelling = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters} if self.fast else {}

    def _splits_like_parts(self) -> bool:
        """Whether the word-level fast path gives the whole tokenizer's ids, tried on a probe text."""
        probe = "It's DON'T we'Ll 2024 x9,y. Été--straße! \"q\" 'tis ÀÇ's"
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        byte_level = self.tokenizer.pre_tokenizer
        try:
            spelled = [
                "".join(p for p, _ in byte_level.pre_tokenize_str(part))
                for piece in probe.split(" ")
                for part in _PARTS.findall(piece.lower())
            ]
            return whole == [t.id for part in spelled for t in self.tokenizer.model.tokenize(part)]
        except Exception as error:  # a model that cannot tokenize a lone word
            if type(error) is not Exception:
                raise
            return False

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        # Most new pieces are lone ASCII words, which need no pattern and no respelling.
        word = piece.isalpha()
        if self.fast and (word and piece.isascii() or "<|" not in piece and _PLAIN.fullmatch(piece)):
            low = piece.lower()
            parts = () if word else _PARTS.findall(low)
            if len(parts) > 1:
                value = b"".join([self[p] for p in parts])
            elif low != piece and low in self:
                value = self[low]
            else:
                spelled = low if low.isascii() else low.translate(self.spelling)
                value = array("I", [t.id for t in self.bpe(spelled)]).tobytes()
        else:
            value = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= 64:
            self[piece] = value
        return value

    def encode(self, text: str | None, end_id: int | None = None) -> bytes:
        """Ids of the whole ``text`` (null: empty), then ``end_id``, as little-endian unsigned 32-bit integers."""
        ids = b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
        return ids if end_id is None else ids + end_id.to_bytes(4, "little")


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This worker's table for the tokenizer file at ``path``."""
    return WordIds(path)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    """The word-level BPE file."""
    return tokenizer_file("word_bpe_49k.json")
