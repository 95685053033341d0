"""Token ids against the tiktoken library; quality counts against plain Python."""

import hashlib
import random
from array import array

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from starloom.llm import bpe, quality


def test_ids_equal_tiktoken_and_decode_exactly(spark):
    ranks = bpe.read_ranks(bpe.default_vocabulary())
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    alphabets = ["ab", "the in", "éèñ日本x😀", "0123 ", "\n\t \r", "esitrn'"]
    texts = ["".join(rnd.choices(rnd.choice(alphabets), k=rnd.randrange(80))) for _ in range(3000)] + ["ab" * 5000, "<|endoftext|>"]
    encoder = bpe.encoder(bpe.default_vocabulary())
    for text in texts:
        ids = encoder.encode(text)
        assert ids == array("I", other.encode_ordinary(text)).tobytes()
        assert encoder.decode(ids) == text.encode()
    rows = bpe.token_round_trip(spark.createDataFrame([(1, "a b", 0), (2, None, 0)], "doc_id long, text string, ids int"),
                                bpe.default_vocabulary()).collect()
    assert {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in rows} == {
        (1, 2, hashlib.sha256(b"a b").hexdigest()), (2, 0, hashlib.sha256(b"").hexdigest())}


def test_quality_counts_and_verdict(spark):
    prose = "The committee met on Tuesday to discuss the new library, and most members were in favour of the plan."
    texts = [prose, None, "", "too short", "a b c d e x a b c d e y", "x #1\nx #1\n \n", "$$$ %%% *** " * 8, "same line here\n" * 9]
    docs = spark.createDataFrame([(i, t, "en" if i else None, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, kept int")
    rows = {r.doc_id: r for r in quality.quality_report(docs, quality.default_model()).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert rows[5].n_dup_lines == 1 and rows[5].n_symbols == 2 and rows[7].n_dup_lines == 8
    assert [i for i in rows if rows[i].kept] == [0]
    kept = quality.drop_low_quality(docs, quality.default_model())
    assert kept.columns == docs.columns and [r.doc_id for r in kept.select(F.col("doc_id")).collect()] == [0]


def test_clean_text_passes_in_any_script(spark):
    texts = {
        "vi": "Ủy ban đã họp vào thứ ba để thảo luận về thư viện mới và hầu hết các thành viên đều ủng hộ kế hoạch này.",
        "ka": "კომიტეტი სამშაბათს შეიკრიბა ახალი ბიბლიოთეკის განსახილველად და წევრების უმეტესობა გეგმას ემხრობოდა და ასე დასრულდა.",
        "ta": "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர் அவர்கள் மதிப்பிலும் உரிமைகளிலும் சமமானவர்கள் அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள்",
    }
    docs = spark.createDataFrame([(i, t, lang) for i, (k, t) in enumerate(texts.items()) for lang in (k, None)], "doc_id long, text string, lang string")
    assert quality.drop_low_quality(docs, quality.default_model()).count() == 6


def test_repeated_words_equal_plain_count(monkeypatch):
    rnd = random.Random(2)
    texts = [[b"%d" % rnd.randrange(kinds) for _ in range(rnd.randrange(40))] for kinds in (1, 2, 3, 9) for _ in range(200)]

    def plain(words):
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})

    assert [quality.repeated_words(words) for words in texts] == [plain(words) for words in texts]
    # windows whose hashes clash are told apart by their words
    monkeypatch.setattr(quality, "run_hashes", lambda numbers, length: np.zeros(max(0, len(numbers) - length + 1), np.uint64))
    assert [quality.repeated_words(words) for words in texts] == [plain(words) for words in texts]


def test_long_and_repeated_rows_and_no_rows(spark):
    long = "some words of a very long text " * 200_000
    docs = spark.createDataFrame([(1, long, "en"), (1, long, "en"), (2, "x" * 3_000_000, None)], "doc_id long, text string, lang string")
    found = quality.quality_report(docs, quality.default_model()).collect()
    assert sorted((r.doc_id, r.n_words, r.n_repeat_words) for r in found) == [(1, 1_400_000, 1_400_000)] * 2 + [(2, 1, 0)]
    assert quality.quality_report(docs.limit(0), quality.default_model()).collect() == []
    ids = bpe.token_round_trip(docs, bpe.default_vocabulary()).collect()
    assert len(ids) == 3 and len({tuple(r) for r in ids}) == 2
    assert bpe.token_round_trip(docs.limit(0), bpe.default_vocabulary()).collect() == []
