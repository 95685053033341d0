"""Quality rules: counts that betray junk, and how well a public tokenizer fits the text.

A tokenizer trained on ordinary prose splits ordinary prose into few, long and
varied tokens.  Text that it shreds or that is full of signs (few letters per
token), that it spells out in raw bytes (high byte-fallback share) or covers
with the same few tokens (low entropy) is rarely prose.  What is usual differs between languages and
scripts, so the limits are bands by language, then by script.  Where none is
known, the tokenizer has no say.
"""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.remembered import Remembered
from starloom.llm.words import run_hashes, word_numbers
from starloom.sources.tables import read_table

WORD_BREAKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Band:
    """What passes: limits on characters per token, byte-fallback share and token entropy.

    Characters are letters and digits.  Entropy is relative to ``FULL_ENTROPY``
    bits, or to what a shorter text can reach, so that short texts can be held
    to it as well.
    """

    min_chars_per_token: float = 1.6
    max_chars_per_token: float = 12.0
    max_fallback_share: float = 0.2
    min_entropy: float = 0.6


FULL_ENTROPY = 8.0


@dataclass(frozen=True)
class QualityRules:
    """Parameters of :func:`quality_measures`.

    ``bands`` is looked up by the document's language, then by the script most
    of its letters are in (a Unicode name's first word, such as ``CYRILLIC``),
    where ``""`` stands for texts without letters.  Texts without a band aren't
    judged by the tokenizer.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: dict[str, Band] = field(default_factory=lambda: {
        "": Band(),
        "en": Band(min_chars_per_token=1.7),
        "de": Band(),
        "es": Band(),
        "fr": Band(),
        # languages with many accents, such as Vietnamese and Yoruba, are split into short pieces
        "LATIN": Band(min_chars_per_token=0.6, max_fallback_share=0.3),
        # one character is a word or syllable there
        "CJK": Band(min_chars_per_token=0.1, max_fallback_share=0.9),
        "HIRAGANA": Band(min_chars_per_token=0.2, max_fallback_share=0.8),
        "KATAKANA": Band(min_chars_per_token=0.2, max_fallback_share=0.8),
        "HANGUL": Band(min_chars_per_token=0.1, max_fallback_share=0.9),
        # the vocabulary has few longer pieces of these; single letters have little entropy
        "THAI": Band(min_chars_per_token=0.2, max_fallback_share=0.8, min_entropy=0.4),
        "DEVANAGARI": Band(min_chars_per_token=0.2, max_fallback_share=0.8, min_entropy=0.4),
        "ARABIC": Band(min_chars_per_token=0.5, max_fallback_share=0.5, min_entropy=0.4),
        "HEBREW": Band(min_chars_per_token=0.5, max_fallback_share=0.5, min_entropy=0.4),
        "GREEK": Band(min_chars_per_token=0.7, min_entropy=0.4),
        "CYRILLIC": Band(min_chars_per_token=1.2),
    })


class Fertility:
    """Measures texts with a SentencePiece vocabulary that falls back to bytes.

    Words are encoded one by one and remembered, as most of them recur.
    """

    def __init__(self, model: str):
        self.processor = SentencePieceProcessor(model_file=model)
        size = self.processor.get_piece_size()
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(size)])
        pieces = self.processor.id_to_piece(list(range(size)))
        self.letters = np.where(self.is_byte, 0, [sum(map(str.isalnum, piece)) for piece in pieces])
        self._ids = Remembered(lambda word: np.array(self.processor.encode(word.decode()), np.int32).tobytes())

    def measure(self, words: list[bytes]) -> tuple[float, float, float]:
        """Characters per token, byte-fallback share and relative token entropy.

        A text without tokens has zeros.  Characters spelled out in bytes don't count.
        """
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        entropy = -float((share * np.log2(share)).sum())
        most = min(FULL_ENTROPY, math.log2(len(ids)))
        return float(self.letters[ids].mean()), float(self.is_byte[ids].mean()), entropy / most if most else 1.0


@lru_cache(maxsize=2)
def fertility(model: str) -> Fertility:
    """The worker's measuring vocabulary, kept between tasks."""
    return Fertility(model)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more in the text."""
    numbers = word_numbers(words)
    hashes = run_hashes(numbers.astype(np.uint64), WINDOW)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    windows = [numbers[i:i + len(hashes)] for i in range(WINDOW)]
    if not all((w[order[1:][same]] == w[order[:-1][same]]).all() for w in windows):
        # two unlike windows share a hash, so they are sorted by their words
        order = np.lexsort(windows)
        same = np.logical_and.reduce([w[order[1:]] == w[order[:-1]] for w in windows])
    covered = np.zeros(len(words), bool)
    for starts in (order[1:][same], order[:-1][same]):
        for i in range(WINDOW):
            covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WORD_BREAKS)]
    return len(lines) - len(set(lines))


def main_script(text: str) -> str:
    """The script of most letters among the text's distinct words."""
    letters = Counter(c for word in set(re.findall(r"[^\W\d_]+", text)) for c in word)
    scripts: Counter[str] = Counter()
    for letter, n in letters.items():
        scripts[unicodedata.name(letter, "").partition(" ")[0]] += n
    return min(scripts, key=lambda s: (-scripts[s], s), default="")


MEASURES = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    chars_per_token double, fallback_share double, token_entropy double, base_failed boolean, kept boolean"""


def quality_measures(text: Column, lang: Column, model: str, rules: QualityRules = QualityRules()) -> Column:
    """A struct of counts, tokenizer measures and the verdict ``kept`` for each text.

    Words are parted by ASCII white space.  ``base_failed`` marks texts with
    fewer than ``min_words`` words or with more than ``max_repeat_percent`` of
    their words in repeated windows; others are kept if they lie in the band of
    their language or script.  Null text counts as empty; a null or unknown
    language uses the script's band.
    """

    def measure(value: str | None, language: str | None) -> tuple:
        value = value or ""
        words = value.encode().split()
        n = len(words)
        chars = len(value) - sum(map(value.count, WORD_BREAKS))
        repeats = repeated_words(words)
        per_token, fallback, entropy = fertility(model).measure(words)
        failed = n < rules.min_words or 100 * repeats > rules.max_repeat_percent * n
        band = rules.bands.get(language or "")
        if not language or band is None:
            band = rules.bands.get(main_script(value))
        fits = band is None or (
            band.min_chars_per_token <= per_token <= band.max_chars_per_token
            and fallback <= band.max_fallback_share
            and entropy >= band.min_entropy
        )
        return (n, chars, sum(map(value.count, SYMBOLS)), repeated_lines(value), repeats,
                per_token, fallback, entropy, failed, fits and not failed)

    return F.udf(measure, MEASURES)(text, lang)


def default_model(folder: str | None = None) -> str:
    """The byte-fallback vocabulary in the tokenizer folder (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_report(docs: DataFrame, model: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts, measures and verdict of every document: one row per row of ``docs``."""
    measured = docs.select("doc_id", quality_measures(F.col("text"), F.col("lang"), model, rules).alias("q"))
    return measured.select("doc_id", "q.*")


def drop_low_quality(docs: DataFrame, model: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    return docs.filter(quality_measures(docs["text"], docs["lang"], model, rules)["kept"])


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, tokenizer fertility and verdict of every document."""
    return quality_report(read_table(spark, root, "documents"), default_model())
