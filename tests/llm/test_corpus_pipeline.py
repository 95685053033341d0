"""All stages of the corpus pipeline on made-up documents with known results."""

from __future__ import annotations

import random

import corpus_pipeline
from starloom.llm import bpe

SYLLABLES = "ta re mi no la ve su ko di pa ne ro".split()


def prose(chance: random.Random, words: int) -> str:
    """Invented words, a few of them common, as tokenizers and quality rules expect of prose."""
    common = "the and of to in was that for with they".split()
    return " ".join(chance.choice(common) if chance.random() < 0.5 else "".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(words))


def test_each_stage_has_its_effect(spark, tmp_path):
    chance = random.Random(6)
    notice = prose(chance, 30)
    texts = {i: prose(chance, 120) for i in range(10)}
    item = prose(chance, 40)
    near = texts[3].split()
    near[50] = "changed"
    docs = {
        **{i: text for i, text in texts.items()},
        20: texts[2],  # a copy; its only line goes
        21: " ".join(near),  # a near copy; what is left of it equals what is left of 20
        22: f"{texts[4][:300]}\n{notice}\n" + prose(chance, 150),
        23: f"{notice}\n" + prose(chance, 150),  # shares a line with 22
        24: f"{prose(chance, 60)} {item} {prose(chance, 60)}",  # gives a benchmark item away
        25: "$$$ %%% ### " * 30,  # junk
        26: None,
        27: "",
    }
    rows = [(i, text, "en", "web", len(text or "")) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(10), 20, 22, 23}
    assert found[20]["text"] == ""
    assert found[23]["text"] == docs[23].split("\n")[1]
    encoder = bpe.encoder(bpe.default_vocabulary())
    for i, row in found.items():
        assert i in (20, 23) or row["text"] == docs[i]
        assert encoder.decode(bytes(row["token_ids"])).decode() == row["text"]
