"""Aligning the tokens of two vocabularies: a byte-level one and a SentencePiece one.

Both libraries say which characters a token covers.  Where a token of each
ends at the same character, the text is cut into groups.  Character spans
can't tell apart tokens that share a character, such as the byte tokens of a
character outside the vocabulary; groups with other than ASCII characters are
therefore cut further by the bytes that their tokens stand for.

Neither vocabulary continues a token over a single space between two words,
so texts are aligned word by word, and a word met before is looked up.

The last two tokens of a group end together: they are linked.  How often two
ids are linked in all texts shows which ids correspond.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.byte_tokens import byte_characters
from storeledger.llm.corpus import stored, table, vocabulary
from storeledger.llm.memory import Memory, held

#: A single space before a word.
WORD = re.compile(r"(?<! ) (?=\S)")
WORD_BYTES = 180_000_000
#: Texts aligned, and rows handed on, at once.
STEP = 200


class Aligner:
    """Aligns the tokens of a tokenizers vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, vocabulary_file: str, model_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(vocabulary_file)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        self.a_bytes = [bytes(byte_of[c] for c in self.a.id_to_token(i) if c in byte_of) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [
            bytes([int(lib.id_to_piece(i)[1:-1], 16)]) if lib.is_byte(i) else lib.id_to_piece(i).replace("▁", " ").encode()
            for i in range(lib.get_piece_size())
        ]
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        #: Ids in decimal with what may follow them: another A id, another B id, B's part of the group, a group or a word.
        self.written = [f"{i}{after}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for after in ", |;\n"]
        self.known = Memory(WORD_BYTES)

    def cuts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A for a space and ``text``, ids of B, and how many of each every group and those before it have.

        Raises ``ValueError`` if the two read different bytes.
        """
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        pieces = self.b.encode(text, return_type="offset_mapping")
        if b"".join(map(self.b_bytes.__getitem__, pieces["ids"])) != f" {text}".encode():
            raise ValueError(text)
        a, b = np.array(encoded.ids, np.int64), np.array(pieces["ids"], np.int64)
        start, end = np.array(encoded.offsets, np.int64).T
        # A token that shares its last character with the next one ends inside it.
        whole = np.append(end[:-1] <= start[1:], True)
        b_start, b_end = np.array(pieces["offsets"], np.int64).T
        # So does a piece without a character of its own; the first one has the space.
        inside = b_start == b_end
        inside[0] = False
        upto = np.zeros(len(text) + 2, np.int64)
        upto[b_end[~inside] + 1] = np.flatnonzero(~inside) + 1
        i = np.flatnonzero(whole & (upto[end] > 0)) + 1
        j = upto[end[i - 1]]
        if inside.any():
            more = [self._by_bytes(a, b, *edges) for edges in self._groups_with(inside, i, j)]
            i, j = np.unique(np.concatenate([np.stack([i, j], 1), *more]), axis=0).T
        return a, b, i, j

    @staticmethod
    def _groups_with(inside: np.ndarray, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Edges in A and B of the groups that hold a marked piece."""
        for g in np.unique(np.searchsorted(j, np.flatnonzero(inside), "right")):
            yield (i[g - 1] if g else 0), i[g], (j[g - 1] if g else 0), j[g]

    def _by_bytes(self, a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> np.ndarray:
        """Pairs of edges in A and B at which tokens of both end at the same byte."""
        ends = [np.cumsum([len(table[x]) for x in ids]) for table, ids in ((self.a_bytes, a[a_from:a_to]), (self.b_bytes, b[b_from:b_to]))]
        _, i, j = np.intersect1d(*ends, return_indices=True)
        return np.stack([a_from + i + 1, b_from + j + 1], 1)

    def write(self, words: list[str]) -> list[str]:
        """The groups of words that a single space may join: ``a1,a2|b1;a3|b2 b3``."""
        a, b, i, j = self.cuts(" ".join(words))
        # A word ends where the bytes up to it do, and there a group ends too.
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        last = np.searchsorted(np.cumsum(self.a_sizes[a])[i - 1], ends)
        # The order of the text: each group's A ids, then its B ids, with the number of what follows each.
        a_place = np.arange(len(a)) + np.append(0, j)[np.repeat(np.arange(len(i)), np.diff(i, prepend=0))]
        b_place = np.arange(len(b)) + i[np.repeat(np.arange(len(j)), np.diff(j, prepend=0))]
        out = np.zeros(len(a) + len(b), np.int64)
        out[a_place], out[b_place] = a * 5, b * 5 + 1
        out[a_place[i - 1]] += 2
        out[b_place[j - 1]] += 2
        out[b_place[j[last] - 1]] += 1
        return "".join(map(self.written.__getitem__, out.tolist())).split("\n")[:-1]

    def learn(self, words: set[str]) -> dict[str, str | None]:
        """The groups of each word as text; none where the two vocabularies read different bytes."""
        out: dict[str, str | None] = {}
        plain = [w for w in words if " " not in w and "▁" not in w]
        try:
            out.update(zip(plain, self.write(plain) if plain else ()))
        except ValueError:
            pass
        for word in words.difference(out):
            try:
                out[word] = self.write([word])[0]
            except ValueError:
                out[word] = None
        for word, groups in out.items():
            self.known.keep(word, groups, len(groups or ""))
        return out

    def align(self, texts: list[str | None]) -> Iterator[str]:
        """The groups of each text as ``write`` has them; empty for texts that the vocabularies read differently."""
        split = []
        for text in texts:
            head, *words = WORD.split(f" {text}") if text else [""]
            split.append([head[1:], *words] if head else words)
        new = self.learn(set(chain.from_iterable(split)).difference(self.known))
        for words in split:
            found = [groups if (groups := self.known.get(w)) else new.get(w) for w in words] if new else list(map(self.known.get, words))
            yield "" if None in found else ";".join(found)

    def links(self, groups: str) -> np.ndarray:
        """The last ids of each group, as one number: the A id times the size of B, plus the B id."""
        text = np.frombuffer(f"{groups};".encode(), np.uint8)
        a, b = (self._numbers_before(np.flatnonzero(text == ord(mark)), text) for mark in "|;")
        return a * len(self.b_bytes) + b

    def _numbers_before(self, at: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The decimal numbers that end before each place."""
        out, inside = np.zeros(len(at), np.int32), np.ones(len(at), bool)
        for back in range(1, len(str(len(self.a_bytes))) + 1):
            digit = text[at - back] - np.uint8(ord("0"))  # before the start, the text's end is read: a semicolon
            inside &= digit < 10
            out += (digit * inside).astype(np.int32) * np.int32(10 ** (back - 1))
        return out.astype(np.int64)


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """How the tokens of each text correspond between the two vocabularies.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens of a space and the text;
    ``n_groups``; ``n_links``; ``n_best``, the links whose ids are linked more
    often in all of ``docs`` than the B id is with any other (ties count);
    ``count_sum``, the sum over the links of how often their ids are linked;
    and ``groups`` as text: ``a1,a2|b1;a3|b2,b3`` with the ids in order.  A
    text that is null, empty or read differently by the vocabularies has no
    tokens.  Rows are treated one by one, so repeated rows count each time.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sizes = held(("aligner", vocabulary_file, model_file), lambda: Aligner(vocabulary_file, model_file))
    n_pieces = len(sizes.b_bytes)
    link_type = "<u4" if len(sizes.a_bytes) * n_pieces <= 1 << 32 else "<i8"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(("aligner", vocabulary_file, model_file), lambda: Aligner(vocabulary_file, model_file))
        for batch in batches:
            for i in range(0, len(batch), STEP):
                part = batch.slice(i, STEP)
                groups = list(aligner.align(part.column(1).to_pylist()))
                n_groups = np.array([g.count("|") for g in groups])
                n_a, n_b = (pa.array(n_groups + [g.count(mark) for g in groups]) for mark in ", ")
                links = [aligner.links(g).astype(link_type).tobytes() if g else b"" for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), n_a, n_b, pa.array(links, pa.binary()), pa.array([g.replace(" ", ",") for g in groups], pa.string())],
                    ["doc_id", "n_a", "n_b", "links", "groups"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = held("link counts", lambda: (np.zeros(0, np.int64), np.zeros(0, np.int64)))  # lets go of the aligner
        for part in (batch.slice(i, 10 * STEP) for batch in batches for i in range(0, len(batch), 10 * STEP)):
            found, n = np.unique(np.frombuffer(b"".join(part.column(0).to_pylist()), link_type), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["link", "n"])

    aligned = stored(
        docs.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, n_a bigint, n_b bigint, links binary, groups string"), "aligned"
    )
    # Of two linked tokens one ends with the other's bytes, so there are at most as many
    # pairs as both vocabularies have bytes: half a million for vocabularies of usual size.
    totals = aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n")).toPandas().sort_values("link")
    keys, counts = totals["link"].to_numpy(np.int64), totals["n"].to_numpy(np.int64)
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, keys % n_pieces, counts)
    known = docs.sparkSession.sparkContext.broadcast((keys.astype(link_type), counts, counts == highest[keys % n_pieces]))

    @F.arrow_udf("struct<n_links: bigint, n_best: bigint, count_sum: bigint>")
    def rate(links: pa.Array) -> pa.Array:
        keys, counts, best = known.value
        rows = []
        for packed in links:
            at = np.searchsorted(keys, np.frombuffer(packed.as_buffer(), link_type))
            rows.append((len(at), best[at].sum(), counts[at].sum()))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("rated", rate("links")).select(
        "doc_id", "n_a", "n_b", F.col("rated.n_links").alias("n_groups"), "rated.*", "groups"
    )


def linked_tokens(spark: SparkSession, source_dir: str, vocabulary_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Counts of tokens, groups and links of every document, with a digest of its groups."""
    aligned = align_tokens(
        table(spark, source_dir, "documents"), vocabulary_file or vocabulary("byte_bpe_50k.json"), model_file or vocabulary("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")
