"""Language of web pages by fusing all evidence with Bayes' rule.

A page's words say most; the language its markup declares and hints in its
address count as witnesses of known reliability; and pages of one host tend to
share a language.  Priors by host are sums of what the other evidence says,
smoothed towards the host's domain, and that towards the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.html_extract import site
from starloom.llm.links import document_key, saved
from starloom.sources.tables import read_table

#: Labelled documents of each language that the text model learns from, about.
TRAINING_ROWS = 1000
BUCKETS = 1 << 14
#: Letter triples are not independent; all of a text count as this many at most.
WITNESSES = 60

#: How often a declared language or an address hint is right.
MARKUP_RIGHT, ADDRESS_RIGHT = 0.9, 0.8
#: Pages' worth of the wider prior in a narrower one.
SMOOTHING = 5.0

#: Country suffixes whose name differs from the language's code.
SUFFIX_LANGUAGES = {"at": "de", "ch": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "be": "fr", "mx": "es", "ar": "es",
                    "cl": "es", "co": "es", "br": "pt", "jp": "ja", "cn": "zh", "kr": "ko", "cz": "cs", "dk": "da", "se": "sv"}

_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)


def triples(text: str | None) -> np.ndarray:
    """Buckets of the letter triples of a text, in lower case."""
    codes = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le"), np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) % BUCKETS).astype(np.int64)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each triple bucket by language.

    Every language with a labelled document counts.  Learns from about ``rows``
    documents of each, picked by a hash, or from all if there are fewer.  Tasks
    count triples; the driver gets one count per language and bucket.
    """
    labelled = docs.filter("lang IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("text").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, BUCKETS), np.float32)
    shares = F.create_map(*[F.lit(part) for lang in languages for part in (lang, rows / max(rows, sizes[lang]))])
    steps = 1 << 40
    sample = labelled.filter(F.col("text").isNotNull() & (F.pmod(document_key(labelled), F.lit(steps)) < shares[F.col("lang")] * steps))

    def counted(text):
        buckets, n = np.unique(triples(text), return_counts=True)
        return list(zip(buckets.tolist(), n.tolist()))

    found = (sample.select("lang", F.explode(F.udf(counted, "array<struct<bucket int, n long>>")("text")).alias("t"))
             .groupBy("lang", "t.bucket").agg(F.sum("t.n").alias("n")).collect())
    counts = np.full((len(languages), BUCKETS), 0.5)
    for r in found:
        counts[languages.index(r.lang), r.bucket] += r.n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_scores(text: str | None, model: np.ndarray) -> np.ndarray:
    """Log-likelihood of a page's text by language, in the model's order; all zero without text."""
    found = triples(_MARKUP.sub(" ", text or ""))
    if not len(found):
        return np.zeros(len(model))
    mean = model[:, found].mean(axis=1, dtype=np.float64)
    return (mean - mean.max()) * min(len(found), WITNESSES)


def hint_scores(said: str | None, languages: list[str], right: float) -> np.ndarray:
    """Log-likelihood by language of a hint that may name one of them."""
    if said not in languages:
        return np.zeros(len(languages))
    scores = np.full(len(languages), np.log((1 - right) / max(1, len(languages) - 1)))
    scores[languages.index(said)] = np.log(right)
    return scores


def normalised(scores: np.ndarray) -> np.ndarray:
    """Probabilities from log-likelihoods."""
    weights = np.exp(scores - scores.max())
    return weights / weights.sum()


def smoothed_prior(own: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The prior of a page with the probabilities ``own``, from sums over its whole corpus, domain and host.

    What the page itself says is taken out first, so it doesn't count twice.
    """
    prior = np.full(len(own), 1 / len(own))
    for total in levels:
        others = np.maximum(total - own, 0)
        prior = (others + SMOOTHING * prior) / (others.sum() + SMOOTHING)
    return prior


def address_language(url: Column, languages: list[str]) -> Column:
    """A language code as first step of the path, else by the host's country suffix."""
    step = F.regexp_extract(F.lower(url), r"://[^/]*/([a-z]{2})(?:[-_/?#]|$)", 1)
    suffix = F.regexp_extract(site(url), r"\.([a-z]{2})$", 1)
    known = F.create_map(*[F.lit(part) for pair in SUFFIX_LANGUAGES.items() for part in pair])
    return F.when(step.isin(languages), step).otherwise(F.coalesce(known[suffix], suffix))


def page_languages(pages: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(page_id, url, lang, probability, text_lang) of every page.

    ``labelled`` has doc_id, text and lang and names the languages to tell
    apart.  Null html or addresses are no evidence; ties go to the first
    language by name.  Without labelled rows all languages are null.
    """
    languages, model = train(labelled, rows)
    if not languages:
        return pages.select("page_id", "url", *[F.lit(None).cast(t).alias(c) for c, t in
                                                (("lang", "string"), ("probability", "double"), ("text_lang", "string"))])
    markup = F.regexp_extract(F.lower("html"), r"<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)

    def weigh(html: str | None, declared: str | None, hinted: str | None) -> tuple[list[float], list[float], str]:
        text = text_scores(html, model)
        scores = text + hint_scores(declared, languages, MARKUP_RIGHT) + hint_scores(hinted, languages, ADDRESS_RIGHT)
        return scores.tolist(), normalised(scores).tolist(), languages[int(text.argmax())]

    host = site(F.col("url"))
    weighed = F.udf(weigh, "struct<scores array<double>, shares array<double>, text_lang string>")
    evidence = saved(pages.select(
        "page_id", "url", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        weighed("html", markup, address_language(F.col("url"), languages)).alias("e")))

    def sums(*by: str) -> DataFrame:
        """The pages' probabilities summed up by position."""
        each = evidence.select(*by, F.posexplode("e.shares").alias("at", "share")).groupBy(*by, "at").agg(F.sum("share").alias("total"))
        return each.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "total"))), lambda s: s["total"]).alias("_".join(("sums", *by))))

    corpus = [row[0] for row in sums().collect()]

    def decide(e: dict, domain: list[float], of_host: list[float]) -> tuple[str, float]:
        prior = smoothed_prior(np.array(e["shares"]), [np.array(level) for level in (*corpus, domain, of_host)])
        posterior = normalised(np.array(e["scores"]) + np.log(prior))
        return languages[int(posterior.argmax())], float(posterior.max())

    decided = F.udf(decide, "struct<lang string, probability double>")("e", "sums_domain", "sums_host")
    return (evidence.join(sums("domain"), "domain").join(sums("host"), "host")
            .select("page_id", "url", decided.alias("d"), "e.text_lang").select("page_id", "url", "d.lang", "d.probability", "text_lang"))


def page_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, learned from the labelled documents."""
    return page_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
