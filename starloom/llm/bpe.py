"""Byte-level BPE: text to token ids and back, without replaying merges.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
strings can hold the vocabulary.  A piece of text is covered by longest
matches from the left; where two neighbours could not both have come out of
the merge rules, the later one is shortened and, if nothing fits, the earlier
one is taken back.  Whether two tokens can be neighbours depends on them
alone, so the answer is remembered.  A sequence in which all neighbours are
compatible is the one that the merge rules give, and each position is given
up at most once, so the time grows linearly with the text.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.remembered import Remembered
from starloom.sources.tables import read_table

#: Split pattern of the vocabulary's rank files; each match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairEncoder:
    """Encodes by ranks: a token's id is its rank, and lower ranks merge first.

    ``ranks`` numbers the tokens from 0 without gaps and has every single byte.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.bytes_of = [token for token, _ in sorted(ranks.items(), key=itemgetter(1))]
        self.text_of = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self._pieces = Remembered(lambda piece: array("I", self.encode_piece(piece.encode().decode("latin-1"))).tobytes())
        self._pairs = Remembered(lambda pair: self._stay_apart(*pair))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._shorter: dict[int, int | None] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern, given as Latin-1 text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [token for _, token in self.automaton.iter_long(piece)]
        for i, pair in enumerate(zip(longest, longest[1:]), 1):
            if not self._pairs[pair]:
                return self._backtrack(piece, longest[:i], longest[i])
        return longest

    def _backtrack(self, piece: str, tokens: list[int], token: int) -> list[int]:
        """Go on after ``tokens``, which fit, with ``token`` as the first choice."""
        size, text_of = len(piece), self.text_of
        given_up: set[int] = set()
        at = sum(len(text_of[t]) for t in tokens)
        while at < size:
            end = at + len(text_of[token])
            if end not in given_up and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = self._longest(piece, at) if at < size else -1
                continue
            shorter = self.shorter(token)
            if shorter is not None:
                token = shorter
            else:
                given_up.add(at)
                token = tokens.pop()
                at -= len(text_of[token])
        return tokens

    def _longest(self, piece: str, at: int) -> int:
        """The longest token that starts at ``at``; tokens have bounded length."""
        return next(self.automaton.iter_long(piece, at))[1]

    def shorter(self, token: int) -> int | None:
        """The next shorter token that ``token`` begins with."""
        if token not in self._shorter:
            text = self.text_of[token]
            found = (self.ranks.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self._shorter[token] = next((t for t in found if t is not None), None)
        return self._shorter[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the text of both tokens together gives just these two."""
        return self._pairs[left, right]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at the border from the latest back.

        A pair of parts that touch at the border would have merged if their
        merge ranks before the merge that used one of them up (``limit``).
        """
        limit = len(self.text_of) + 1
        while True:
            merged = self.ranks.get(self.text_of[left] + self.text_of[right])
            if merged is not None and merged < limit:
                return False
            left_parts, right_parts = self.halves(left), self.halves(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or left_parts is not None and left > right:
                limit, left = left, left_parts[1]
            else:
                # merges of equal rank run from left to right, so the border's comes first
                limit, right = right + 1, right_parts[0]

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = list(self.text_of[token])
            while len(parts) > 2:
                ranked = [(self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                rank, i = min(ranked)
                if rank >= token:
                    raise ValueError(f"no merges lead to token {token}")
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> BytePairEncoder:
    """The worker's encoder for a rank file, kept between tasks."""
    return BytePairEncoder(read_ranks(vocabulary))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column as packed little-endian 32-bit integers (binary).

    Null counts as empty text and gives empty ids.  A plain UDF hands over a
    hundred rows at a time, which keeps memory small however long texts are.
    """
    return F.udf(lambda value: encoder(vocabulary).encode(value or ""), "binary")(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes that packed ids stand for; null stays null."""
    return F.udf(lambda value: None if value is None else encoder(vocabulary).decode(bytes(value)), "binary")(ids)


def tokenize(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with its packed token ids in a new column ``token_ids``."""
    return docs.withColumn("token_ids", encode(F.col(text), vocabulary))


def default_vocabulary(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every document, decode the ids again and report digests of both.

    One row per row of ``docs``: doc_id, n_tokens, ids_sha256 of the packed
    ids and decoded_sha256 of the decoded bytes.  Null text counts as empty.
    """
    ids = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def token_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return token_round_trip(read_table(spark, root, "documents"), default_vocabulary())
