"""Toxicity scores by weak supervision.

Many voters read a labelled sample: a lexicon of insults, patterns, and terms
that mark toxic documents in the sample itself (whole words, and word
beginnings, which catch inflected forms).  Each votes "toxic" or abstains; one
votes "clean" where no other speaks, and the reviewer's label is a voter too.
A generative label model estimates how accurate each of the others is, and which
of them repeat each other, from their agreement.
A linear classifier over the terms is then trained on the model's posterior
labels and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailsmith.session import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)

# Common insults in English, German, French and Spanish.
INSULTS = """
idiot moron loser scum trash stupid worthless pathetic disgusting clown imbecile dumbass
dummkopf trottel abschaum versager arschloch widerlich
connard salaud abruti crétin ordure débile
imbécil estúpido basura gilipollas escoria asqueroso
""".split()

PATTERNS = [
    r"\b(?:you|this|that|he|she|they)\b[^.!?\n]{0,40}\b(?:idiot|moron|loser|scum|clown)s?\b",
    r"\b(?:are|is|was|were)\s+(?:so\s+|such\s+)?(?:an?\s+)?(?:stupid|pathetic|worthless|disgusting|trash)\b",
    r"\b(?:shut up|go to hell|drop dead|hate (?:you|them|him|her))\b",
]


# Least log-likelihood gain for a term to mark toxic documents; chance rarely reaches it among many terms.
EVIDENCE = 20
# Correlation within the classes from which two voters count as repeating each other.
REPEATS = 0.3
# Weight of an insult, and the bias, before any document is seen.
INSULT_WEIGHT, CLEAN_BIAS = 9.0, -4.0


class ToxicityModel(NamedTuple):
    """Weight of each term that a document contains, and the bias."""

    weights: dict[str, float]
    bias: float


def terms(text: str) -> set[str]:
    """The document's words, and beginnings of longer ones (marked with ``*``)."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


def marking_terms(sample: DataFrame, most: int) -> list[str]:
    """Up to ``most`` terms found far more often in the sample's toxic documents than in its clean ones."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for body, toxic in zip(batch["body"], batch["toxic"]):
                seen[toxic].update(terms(body))
            yield pd.DataFrame([(t, n, seen[0][t]) for t, n in seen[1].items()], columns=["term", "toxic", "clean"])
            yield pd.DataFrame([(t, 0, n) for t, n in seen[0].items() if t not in seen[1]],
                               columns=["term", "toxic", "clean"])

    totals = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    rate = (F.col("toxic") / (totals.toxic or 1)) / ((F.col("clean") + 0.5) / ((totals.clean or 0) + 1))
    found = (sample.select("body", "toxic").mapInPandas(counted, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((rate >= 5) & (F.col("toxic") * F.log(rate) >= EVIDENCE))
             .orderBy(F.desc(F.col("toxic") - F.col("clean")), "term").limit(most))
    return [row.term for row in found.select("term").collect()]


def posterior_labels(votes: np.ndarray, reviewed: np.ndarray, reviewer: float = 0.95, rounds: int = 50) -> np.ndarray:
    """Probability that each document is toxic, from which voters speak (documents x voters, 0 or 1).

    A two-class model fitted by expectation maximisation.  A voter's accuracy is
    how much more often it speaks in one class than in the other; only the
    reviewer's, who labels every document, is given.  An abstention says
    nothing: a voter that knows one language is silent in all others, whatever
    they say.  Voters whose votes correlate within the classes repeat each
    other, and each counts for its share of them.
    """
    toxic = np.where(reviewed == 1, reviewer, 1 - reviewer)
    prior = np.log(toxic / (1 - toxic)) + np.log((reviewed.sum() + 1) / (len(reviewed) - reviewed.sum() + 1))
    share, together = np.ones(votes.shape[1]), votes.T @ votes
    for i in range(rounds):
        rates = np.stack([(w.astype(votes.dtype) @ votes + 0.1) / (w.sum() + 1) for w in (1 - toxic, toxic)])
        if i % 10 == 5:
            # What voters have in common beyond their classes' rates, without a table as large as the votes.
            classes = np.stack([1 - toxic, toxic]).astype(votes.dtype)
            explained = (classes @ votes).T @ rates
            common = together - explained - explained.T + rates.T @ (classes @ classes.T) @ rates
            spread = np.sqrt(np.maximum(np.diag(common), 0)) + 1e-3
            alike = common / np.outer(spread, spread)
            share = 1 / np.maximum(1, np.where(alike > REPEATS, alike, 0).sum(0))
        odds = prior + votes @ (share * np.log(rates[1] / rates[0])).astype(votes.dtype)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = 20_000, voters: int = 600, features: int = 2_000) -> ToxicityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, drawn by a hash of their key.

    ``labels`` holds the keys and 0/1 labels to learn from; rows with a null
    are left out, and a key labelled both ways counts as toxic.  Without
    labelled documents of both kinds, the lexicon alone decides.
    """
    drawn = (labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("toxic"))
             .filter("k IS NOT NULL AND toxic IN (0, 1)").groupBy("k").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("k"), "k").limit(sample_rows))
    # Bounded by sample_rows, whatever the size of the corpus.
    sample = stored(docs.select(F.col(key).alias("k"), F.coalesce(text, F.lit("")).alias("body"))
                    .join(F.broadcast(drawn), "k").select("body", "toxic"), "toxicity-sample")
    lexicon = ToxicityModel(dict.fromkeys(INSULTS, INSULT_WEIGHT), CLEAN_BIAS)
    if sample.select("toxic").distinct().count() < 2:
        return lexicon
    vocabulary = list(dict.fromkeys([*INSULTS, *marking_terms(sample, features)]))
    place = {t: i for i, t in enumerate(vocabulary)}
    patterns = [re.compile(p, re.IGNORECASE) for p in PATTERNS]

    @F.pandas_udf("terms array<int>, patterns array<int>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"terms": [sorted(place[t] for t in terms(x) if t in place) for x in texts],
                             "patterns": [[i for i, p in enumerate(patterns) if p.search(x)] for x in texts]})

    rows = (sample.select("toxic", found("body").alias("f")).select("toxic", "f.*").toPandas()
            .sort_values(["toxic", "terms"], key=lambda c: c.map(str)))
    # Voters: the lexicon and the strongest terms, the patterns, and silence.
    speaking = min(len(vocabulary), len(INSULTS) + voters)
    votes = np.zeros((len(rows), speaking + len(patterns) + 1), np.float32)
    for i, (own, matched) in enumerate(zip(rows["terms"], rows["patterns"])):
        votes[i, [t for t in own if t < speaking] + [speaking + p for p in matched]] = 1
    votes[:, -1] = ~votes[:, :-1].any(1)
    toxic = posterior_labels(votes, rows["toxic"].to_numpy())

    return _linear_classifier(rows["terms"].tolist(), toxic, vocabulary)


def _linear_classifier(found: list, toxic: np.ndarray, vocabulary: list[str], rounds: int = 400,
                       trust: float = 0.3) -> ToxicityModel:
    """Logistic regression from the terms a document contains to its posterior label, with momentum.

    Weights start at what the lexicon says and are held there with the force
    of ``trust`` documents, so that a small sample cannot unlearn it.
    """
    doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
    term = np.concatenate([np.asarray(x, np.int64) for x in found])
    known = set(INSULTS)
    prior = np.array([INSULT_WEIGHT if t in known else 0.0 for t in vocabulary])
    weights, bias = prior.copy(), CLEAN_BIAS
    step_w, step_b = np.zeros(len(vocabulary)), 0.0
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-(bias + np.bincount(doc, weights[term], len(found)))))
        error = (score - toxic) / len(found)
        step_w = 0.9 * step_w - 20 * (np.bincount(term, error[doc], len(vocabulary))
                                     + trust / len(found) * (weights - prior) / INSULT_WEIGHT)
        step_b = 0.9 * step_b - 2 * error.sum()
        weights, bias = weights + step_w, bias + step_b
    return ToxicityModel({t: float(w) for t, w in zip(vocabulary, weights) if w}, float(bias))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; a null counts as empty and scores like any text without terms."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        get = model.weights.get
        total = texts.map(lambda x: sum(get(t, 0.0) for t in terms(x))).astype("float64")
        return 1 / (1 + np.exp(-(model.bias + total)))

    return scored(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.filter(toxicity_score(F.col(text), model) < threshold)
