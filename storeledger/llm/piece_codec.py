"""SentencePiece encoding by an agenda of symbol pairs, and decoding.

A merge-type vocabulary is applied as it was learned: a text starts as
single characters, an agenda holds every adjacent pair that forms a piece,
and the pair with the best score (the leftmost of equals) is merged until
the agenda is empty.  Characters outside the vocabulary become byte pieces.

No piece continues over a space that follows another character, so a text
is encoded word by word, each with the spaces before it, and a word met
before is looked up.  Words new to a task are encoded by the agenda and
compared with the sentencepiece library in the Arrow batch they come in; a
difference stops the job.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import table, vocabulary
from storeledger.llm.memory import ENTRY, held

SPACE = "▁"
#: Bytes of memory for words in a Python worker. Frequent ones come early; later ones are encoded each time.
WORD_BYTES = 300_000_000
#: Bytes of an entry besides its word and ids: it holds a pair of objects, one of them about as long as the word.
PAIR = ENTRY + 150
#: Texts split into words at once.
STEP = 200


class PieceCodec:
    """Encoder and decoder for one merge-type SentencePiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        ids = range(lib.get_piece_size())
        ordinary = [i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in ordinary}
        self.cost = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece of this vocabulary spans two words")
        self.known: dict[str, tuple[bytes, str]] = {}
        self.room = WORD_BYTES

    def encode_word(self, word: str) -> list[int]:
        """Piece ids of one word with its leading spaces."""
        cost, symbols = self.cost, list(word)
        left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        agenda = [
            (cost[a + b], i, a + b)
            for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in cost
        ]
        heapq.heapify(agenda)
        end = len(symbols)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = right[i]
            if not symbols[i] or j == end or symbols[i] + symbols[j] != piece:
                continue  # one of the two was merged elsewhere in the meantime
            symbols[i], symbols[j] = piece, ""
            right[i] = after = right[j]
            if after != end:
                left[after] = i
                if (pair := piece + symbols[after]) in cost:
                    heapq.heappush(agenda, (cost[pair], i, pair))
            if (before := left[i]) >= 0 and (pair := symbols[before] + piece) in cost:
                heapq.heappush(agenda, (cost[pair], before, pair))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out += [self.byte_ids[b] for b in symbol.encode()]
        return out

    def learn(self, words: set[str]) -> None:
        """Encode new words, compare them with the library, and have it decode them."""
        words = list(words)
        encoded = [self.encode_word(w) for w in words]
        expected = self.library.encode([w[1:] for w in words], num_threads=1)
        texts = self.library.decode(encoded, num_threads=1) if words else []
        for word, ours, theirs, text in zip(words, encoded, expected, texts):
            # The library puts one space before a text that isn't empty.
            if ours != theirs and len(word) > 1:
                raise ValueError(f"{word!r} gives {ours}; the library gives {theirs}")
            # Decoding drops the space that encoding put before a text; between words it stays.
            self.known[word] = np.array(ours, "<i4").tobytes(), " " + text

    def round_trip(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as little-endian 32-bit integers, and the text they decode to."""
        packed, decoded = [], []
        find = self.known.__getitem__
        for i in range(0, len(texts), STEP):
            split = [self.words(t) for t in texts[i : i + STEP]]
            new = set(chain.from_iterable(split)).difference(self.known)
            self.learn(new)
            for words in split:
                ids, parts = zip(*map(find, words)) if words else ((), ())
                packed.append(b"".join(ids))
                decoded.append("".join(parts)[1:])
            size = sum(PAIR + len(word) + len(self.known[word][0]) for word in new)
            if size <= self.room:
                self.room -= size
            else:
                for word in new:
                    del self.known[word]
        return packed, decoded

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text, each with the spaces before it written as pieces write them."""
        if not text:
            return []
        text = text.replace(" ", SPACE)
        if SPACE * 2 in text or text[0] == SPACE or text[-1] == SPACE:
            return re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text)
        return [SPACE + w for w in text.split(SPACE)]


def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once per Python worker."""
    return held(("piece codec", model_file), lambda: PieceCodec(model_file))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of piece ids) and ``decoded`` (their text) of every document.

    ``model_file`` must exist on every executor.  A null text counts as
    empty and has no ids; rows are treated one by one, so repeated ids or
    texts give repeated rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            packed, decoded = pieces.round_trip([t or "" for t in batch.column(1).to_pylist()])
            ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            flat = np.frombuffer(b"".join(packed), "<i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    coded = encode_and_decode(table(spark, source_dir, "documents"), model_file or vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
