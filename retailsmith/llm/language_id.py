"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and a binary classifier over character
n-grams predicts each bit: is the text in one of the languages that have a 1
here?  The languages' codewords differ in many bits, so a few wrong bits do not
change which codeword is nearest.  A wrong bit costs more the surer its
classifier is, and classifiers that err often on a language count less for it.
A text about as near to a second codeword is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailsmith.llm.encoders import in_groups
from retailsmith.session import stored

BUCKETS = 1 << 15
SPACE = 32
UNKNOWN = "und"
# Characters looked at together; bounds the memory that long texts take.
WINDOW = 1 << 17
# Neighbouring n-grams share letters, so each counts for a part of the evidence.
EVIDENCE = 0.25


class LanguageModel(NamedTuple):
    """Codewords (languages x bits, -1 or 1), log odds of each bit by n-gram, and trust in each bit by language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; a space for all that are not letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(0x110000)], np.uint32)


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(document number, bucket) of all n-grams of two to four characters, in windows.

    Each letter gives one n-gram of each length.  Whatever stands between words
    is a single space for them, so words' first and last letters are told apart.
    """
    first = 0
    for group in in_groups(texts):
        ends = np.cumsum([len(t) + 1 for t in group])
        points = np.frombuffer("\0".join(["", *group, "", ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        for at in range(0, int(ends[-1]), WINDOW):
            part = _letters()[points[at:at + WINDOW + 3]].astype(np.uint64)
            before, own, after, last = part[:-3], part[1:-2], part[2:-1], part[3:]
            letter = own != SPACE
            two = before[letter] << np.uint64(21) | own[letter]
            three = two ^ after[letter] << np.uint64(42)
            four = three * np.uint64(3) + np.where(after[letter] == SPACE, SPACE, last[letter]).astype(np.uint64)
            doc = first + np.searchsorted(ends, at + np.flatnonzero(letter), side="right")
            for size, grams in enumerate((two, three, four)):
                mixed = (grams + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
                yield doc, (mixed >> np.uint64(64 - 15)).astype(np.int64)
        first += len(group)


def _margins(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of every bit for each text, and the text's number of n-grams."""
    odds, size = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts), np.int64)
    for doc, grams in _ngrams(texts):
        if len(doc):
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            odds[doc[first]] += np.add.reduceat(weights[grams], first, axis=0)
            size[doc[first]] += np.diff(first, append=len(doc))
    return odds * EVIDENCE, size


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 for each language, any two of them far apart.

    Up to six languages take every way to part them in two; more take 16 random even
    splits for each doubling of their number.
    """
    if n_languages <= 6:
        splits = [[1 if (s << 1) >> i & 1 else -1 for i in range(n_languages)] for s in range(1, 1 << (n_languages - 1))]
        return np.array(splits or [[1] * n_languages], np.int8).T
    even = np.where(np.arange(n_languages) % 2, 1, -1)
    draw = np.random.default_rng(seed)
    return np.stack([draw.permutation(even) for _ in range(16 * n_languages.bit_length())], 1).astype(np.int8)


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample_rows: int = 4_000) -> LanguageModel:
    """Fit the model on at most ``sample_rows`` documents of each language, drawn by a hash of their key.

    Rows without a key, text or language are left out; of rows that share key
    and language, one is used.  Without any labelled document the model knows no language.
    """
    named = docs.select(F.col(key).alias("k"), F.col(lang).alias("lang"), F.col(text).alias("body")).dropna()
    drawn = (named.select("k", "lang").distinct()
             .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("k"), "k")))
             .filter(F.col("n") <= sample_rows).drop("n"))
    # Bounded by sample_rows and the number of languages, whatever the size of the corpus.
    sample = stored(named.join(F.broadcast(drawn), ["k", "lang"]).groupBy("k", "lang").agg(F.min("body").alias("body")),
                    "language-sample")
    languages = [r.lang for r in sample.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], *np.zeros((3, 0, 0)))
    place = {name: i for i, name in enumerate(languages)}
    codes = codewords(len(languages))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            own = batch["lang"].map(place).to_numpy()
            for doc, grams in _ngrams(batch["body"].tolist()):
                seen += np.bincount(own[doc] * BUCKETS + grams, minlength=seen.size).reshape(seen.shape)
        where = np.nonzero(seen)
        yield pd.DataFrame({"language": where[0], "gram": where[1], "n": seen[where]})

    found = (sample.mapInPandas(counted, "language long, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    share = np.full((len(languages), BUCKETS), 0.5)
    share[found["language"], found["gram"]] += found["n"]
    share /= share.sum(1, keepdims=True)
    # A bit's languages count alike, however many documents they have.
    ones, zeros = ((codes == bit).astype(float) for bit in (1, -1))
    weights = (np.log((ones.T @ share) / np.maximum(ones.sum(0), 1)[:, None] + 1e-12)
               - np.log((zeros.T @ share) / np.maximum(zeros.sum(0), 1)[:, None] + 1e-12)).T.astype(np.float32)

    def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["lang"].map(place).to_numpy()
            right = _margins(batch["body"].tolist(), weights)[0] * codes[own] > 0
            yield pd.DataFrame({"language": np.repeat(own, codes.shape[1]),
                                "bit": np.tile(np.arange(codes.shape[1]), len(own)), "right": right.ravel().astype(float)})

    checked = (sample.mapInPandas(tried, "language long, bit long, right double")
               .groupBy("language", "bit").agg(F.avg("right").alias("right")).toPandas())
    trust = np.zeros(codes.shape)
    trust[checked["language"], checked["bit"]] = checked["right"]
    return LanguageModel(languages, codes, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-9))


def decode(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Weighted loss between each text's bits and each language's codeword; the least is the nearest."""
    return np.stack([np.logaddexp(0, -margins * code) @ trust for code, trust in zip(model.codes, model.trust)], 1)


def predicted_language(text: Column, model: LanguageModel, clear: float = 0.9) -> Column:
    """(lang, score, ambiguous) of a text.

    ``score`` is the nearest codeword's share of all likelihood, and
    ``ambiguous`` marks texts in which it is below ``clear``.  A null text, or
    one without letters, is of language ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "ambiguous": True}, index=texts.index)
        margins, size = _margins(texts.tolist(), model.weights)
        loss = decode(margins, model)
        best = loss.argmin(1)
        score = 1 / np.exp(loss.min(1, keepdims=True) - loss).sum(1)
        known = size > 0
        return pd.DataFrame({"lang": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
                             "score": np.where(known, score, 0.0), "ambiguous": ~known | (score < clear)})

    return predicted(F.coalesce(text, F.lit("")))
