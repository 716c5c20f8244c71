"""Quality rules whose cutoffs follow the corpus instead of being fixed.

Every document is measured once.  The measures of each language and source go
into quantile sketches; sketches merge, so partial aggregation keeps a large
source out of any single task, and small sources fall back to the merged
sketch of their language, then of the corpus.  A document is rejected where a
measure lies far outside what is usual for its own language and source, or
where it fails the base rule on length and repetition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailsmith.session import stored

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoed_words",
          "n_capitals"]

# Measure: (expression over the counts, least spread). The spread of a uniform
# source can be near zero; the least spread keeps its cutoffs from closing in.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
    "echoed_words": ("n_echoed_words / n_words", 0.05),
    "capitals": ("n_capitals / word_chars", 0.07),
    "word_length": ("word_chars / n_words", 0.6),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more, the first time included."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    # Windows are compared by a 64-bit hash: of a word, then of two, four and eight in a row.
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for span in (1, 2, 4):
        h = h[:-span] * np.uint64(pow(0x9E3779B97F4A7C15, span, 2**64)) + h[span:]
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    # Each window adds what it does not share with the one before.
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW_WORDS), WINDOW_WORDS).sum())


def counts(text: str) -> tuple[int, ...]:
    """The document's ``COUNTS``.  Words end at ASCII white space; lines end at a line feed and hold a word."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(bytes.__eq__, words, words[1:])),
            sum(map(str.isupper, text)))


def quality_counts(text: Column) -> Column:
    """Struct of the text's ``COUNTS`` (null: no words)."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def cutoffs(measured: DataFrame, groups: list[str], far: float = 6.0, enough: int = 200) -> DataFrame:
    """Lowest and highest usual value of each measure, for each combination of ``groups``.

    The usual range is the median plus or minus ``far`` times the spread, twice
    the median distance from the median.  Where values lie evenly about the
    median, that is the width of the middle half; but outliers on one side
    widen it little until they are nearly half of all, so a source with much
    junk still rejects it.  A combination with fewer than ``enough`` documents takes
    the range of its first group alone, or, if that has too few as well, that
    of the whole corpus, however small: the least spreads keep it open.
    """
    sketches = stored(measured.groupBy(*groups, F.lit(True).alias("every")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality-sketches")

    def merged(by: list[str], name: str, needed: int = enough) -> DataFrame:
        own = sketches.groupBy(*by).agg(F.sum("n").alias("n"), F.max("every").alias("all"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
        ranges = []
        for m, (_, least) in MEASURES.items():
            values = F.kll_sketch_get_quantile_double(m, F.array(*(F.lit((i + 0.5) / 100) for i in range(100))))
            middle = values[50]
            # Of the two middle distances the larger counts, so of two equal halves both are usual.
            distances = F.array_sort(F.transform(values, lambda v: F.abs(v - middle)))
            reach = far * F.greatest(2 * distances[50], F.lit(least))
            ranges.append(F.struct((middle - reach).alias("low"), (middle + reach).alias("high")).alias(m))
        return own.select(*by, *(["all"] if name != "first" else []), F.when(F.col("n") >= needed, F.struct(*ranges)).alias(name))

    return (merged(groups, "own").join(merged(groups[:1], "first"), groups[:1])
            .join(merged(["every"], "corpus", 1), "all")
            .select(*groups, F.coalesce("own", "first", "corpus").alias("usual")))


def judge(docs: DataFrame, columns: list[str] | None = None, text: str = "text", groups: tuple[str, ...] = ("lang", "source"),
          min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """(row, counts, base_failed, kept) of every document.

    ``row`` holds the given columns, or all, so that no name can clash.  The
    base rule fails documents with fewer than ``min_words`` words or with more
    than ``max_repeated`` of them in repeated passages; they take no part in
    the cutoffs.  Null texts have no words, null groups count as one group.
    """
    keys = [f"g{i}" for i in range(len(groups))]
    percent = round(100 * max_repeated)
    rows = stored(docs.select(
        F.struct(*(F.col(c) for c in columns or docs.columns)).alias("row"), quality_counts(F.col(text)).alias("counts"),
        *(F.coalesce(F.col(g).cast("string"), F.lit("")).alias(k) for g, k in zip(groups, keys))), "quality-counts")
    failed = (F.col("counts.n_words") < min_words) | (
        100 * F.col("counts.n_repeat_words") > percent * F.col("counts.n_words"))
    rows = rows.withColumn("base_failed", failed)
    passed = rows.filter(~failed).select(*keys, "counts.*")
    usual = stored(cutoffs(passed.select(*keys, *(F.expr(e).alias(m) for m, (e, _) in MEASURES.items())), keys),
                   "quality-cutoffs")
    inside = F.lit(True)
    for m, (e, _) in MEASURES.items():
        value = F.expr(e.replace("n_", "counts.n_").replace("word_chars", "counts.word_chars"))
        inside &= F.coalesce(value.between(F.col(f"usual.{m}.low"), F.col(f"usual.{m}.high")), F.lit(True))
    return (rows.join(usual, keys, "left")
            .select("row", "counts", "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(inside).alias("kept")))


def keep_good_documents(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return judge(docs, text=text, groups=groups).filter("kept").select("row.*")
