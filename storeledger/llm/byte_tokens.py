"""Token ids of whole texts with a byte-level vocabulary of the tokenizers library.

The split pattern of such a vocabulary begins a token at every space that
stands before another character.  A text is therefore encoded in units, each
a space and what follows up to the next one, and a unit met before is looked
up.  Units of common characters are cut by the pattern here, and only the
words within them go to the library's merge table; others go to the library
whole.
"""

from __future__ import annotations

import re
from array import array

import numpy as np

from storeledger.llm.memory import Memory

#: Letters whose class is the same in every Unicode version: Latin and basic Cyrillic.
LETTERS = "A-Za-zÀ-ÖØ-öø-ſА-яЁё"
COMMON = re.compile(f"[\n -~{LETTERS}¡¿«»–—‘’“”„…]*")
CUT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+"
)
UNIT = re.compile(r" (?=\S)")
#: Bytes of memory for units, and for the words within them.
UNIT_BYTES, WORD_BYTES = 160_000_000, 80_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteTokenizer(Memory):
    """Maps what follows a space, up to the next unit, to its packed ids."""

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer

        super().__init__(UNIT_BYTES)
        self.library = Tokenizer.from_file(vocabulary_file)
        self.model = self.library.model
        self.code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.words = Memory(WORD_BYTES)
        self.characters = dict(enumerate(byte_characters()))
        probe = " It's 42 (Well-Known) \n\n x_y naïve we'll!! "
        if np.frombuffer(self._cut(probe), self.dtype).tolist() != self.whole(probe):
            raise ValueError(f"{vocabulary_file} isn't a byte-level vocabulary with the usual split pattern")

    def whole(self, text: str) -> list[int]:
        """Ids of a text as the library gives them."""
        return self.library.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> bytes:
        """Ids of what one match of the split pattern holds."""
        if word.isascii():
            written = word.translate(self.characters) if "\n" in word else word.replace(" ", self.characters[32])
        else:
            written = word.encode().decode("latin-1").translate(self.characters)
        return array(self.code, [t.id for t in self.model.tokenize(written)]).tobytes()

    def _cut(self, unit: str) -> bytes:
        out = b""
        for word in CUT.findall(unit):
            ids = self.words.get(word)
            if ids is None:
                ids = self._word(word)
                self.words.keep(word, ids, len(ids))
            out += ids
        return out

    def _unit(self, unit: str) -> bytes:
        return self._cut(unit) if COMMON.fullmatch(unit) else array(self.code, self.whole(unit)).tobytes()

    def __missing__(self, rest: str) -> bytes:
        if rest.isascii() and rest.isalpha():
            ids = self._word(" " + rest)
        elif rest and not rest[0].isspace():
            ids = self._unit(" " + rest)
        else:
            raise KeyError(rest)  # not a unit
        self.keep(rest, ids, len(ids))
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, packed as ``dtype``; a null text has none."""
        if not text:
            return b""
        if "<|" in text:  # perhaps a special token
            return array(self.code, self.whole(text)).tobytes()
        first, *others = text.split(" ")
        try:
            return self._unit(first) + b"".join(map(self.__getitem__, others))
        except KeyError:  # white space in a row
            first, *others = UNIT.split(text)
            return self._unit(first) + b"".join(map(self.__getitem__, others))
