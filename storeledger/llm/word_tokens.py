"""Whole texts to token ids with a vocabulary of the tokenizers library.

For a vocabulary that drops white space, the ids of a text are the ids of
its space-separated parts in order.  Each part is tokenized by the library
once per Python worker and looked up afterwards.
"""

from __future__ import annotations

import re
from array import array

import numpy as np

from storeledger.llm.memory import ENTRY, held

#: Bytes of memory for parts in a Python worker, and for the words within them. Frequent ones
#: come early; later ones are tokenized each time.
PART_BYTES, STEM_BYTES = 100_000_000, 60_000_000


class PartTokenizer(dict):
    """Maps a part of a text, free of spaces, to its packed ids."""

    #: How the vocabulary's own split pattern cuts a lower-case ASCII part.
    ASCII_CUT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")

    def __init__(self, vocabulary_file: str, part_bytes: int = PART_BYTES):
        from tokenizers import Tokenizer

        super().__init__()
        self.room, self.stem_room = part_bytes, STEM_BYTES
        self.library = Tokenizer.from_file(vocabulary_file)
        size = self.library.get_vocab_size()
        self.code = "H" if size <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.model = self.library.model
        self.stems: dict[str, bytes] = {"": b""}
        # The short way is taken only for a vocabulary that splits and lowers as ASCII_CUT does.
        probe = "It's 42 (Well-Known) x_y we'll!!"
        whole = self.library.encode(probe, add_special_tokens=False).ids
        short = b"".join(map(self._short, probe.split(" ")))
        self.plain = np.frombuffer(short, self.dtype).tolist() == whole

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _short(self, part: str) -> bytes:
        out = b""
        for stem in self.ASCII_CUT.findall(part.lower()):
            ids = self.stems.get(stem)
            if ids is None:
                ids = self._pack([t.id for t in self.model.tokenize(stem)])
                if self.stem_room > 0:
                    self.stem_room -= ENTRY + len(stem) + len(ids)
                    self.stems[stem] = ids
            out += ids
        return out

    def __missing__(self, part: str) -> bytes:
        if self.plain and part.isascii() and part.isprintable() and "<|" not in part:
            ids = self._short(part)
        else:
            ids = self._pack(self.library.encode(part, add_special_tokens=False).ids)
        if (size := ENTRY + len(part) + len(ids)) <= self.room:
            self.room -= size
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, packed as ``dtype``; a null text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def tokenizer(vocabulary_file: str, part_bytes: int = PART_BYTES) -> PartTokenizer:
    """The tokenizer of a vocabulary file that remembers ``part_bytes`` of parts, loaded once per Python worker."""
    return held(("word tokens", vocabulary_file, part_bytes), lambda: PartTokenizer(vocabulary_file, part_bytes))
