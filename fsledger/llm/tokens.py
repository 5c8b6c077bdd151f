"""Token ids of texts by a public word-based BPE vocabulary."""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: So many chunks are remembered by a worker, some 150 MB.
REMEMBERED = 700_000
#: Marks that never join a token with the letter before them.
MARKS = ".,;:!?*$%&#|"
#: The vocabulary writes a visible Latin-1 byte as itself, the others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
HIDDEN = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in VISIBLE)}


def vocabulary(folder: str | None = None) -> str:
    """The BPE vocabulary's file in ``folder``, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class ChunkIds(dict):
    """Ids, as little-endian unsigned 32-bit numbers, of what stands between spaces.

    This vocabulary's tokens are lower case and cross neither white space nor the
    border between a letter and a mark.  So a text's ids are those of its chunks
    in a row, and a chunk met before needs only a lookup.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self[""] = b""
        # Sigma's small form depends on its place for Python alone; special tokens are found before letters are made small.
        word = chunk if "Σ" in chunk or "<|" in chunk else chunk.lower()
        core = word.rstrip(MARKS)
        if core and core != word and core[-1].isalpha():
            out = self[core] + self[word[len(core) :]]
        elif word != chunk:
            out = self[word]
        elif word.isalpha() and is_normalized("NFC", word) and "Σ" not in word:  # nothing to normalise or split
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(HIDDEN)
            out = _bytes([token.id for token in self.model.tokenize(letters)])
        else:
            out = _bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[chunk] = out
        return out

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def _bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's ``ChunkIds``, kept from one task to the next."""
    return ChunkIds(path)
