"""Token counts of whole texts, most pieces of which never reach the tokenizer.

Before counting, every string of the vocabulary is encoded on its own; those
that come back as one token are proven one-token words.  A text is then cut
into pieces: proven ones count as one, and only the rest are merged by the
library, once per distinct piece and worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from retailsmith.llm.encoders import ID_TYPE, PieceEncoder, in_groups


class TokenCounter:
    """Counts tokens for one tokenizer file that drops white space."""

    def __init__(self, path: str, memory_chars: int = 8_000_000):
        self.encoder = PieceEncoder(path, memory_chars)
        self.library = self.encoder.library
        if self.encoder.keeps_spaces:
            raise ValueError("the one-token shortcut needs a tokenizer that drops white space")
        self.one_token = self._proven()

    def _proven(self) -> frozenset[str]:
        """Plain vocabulary strings that encode alone as exactly one token."""
        words = {w.removesuffix("</w>") for w in self.library.get_vocab() if w.endswith("</w>")}
        plain = sorted(w for w in words if w.isascii() and (w.isalpha() or not any(map(str.isalnum, w))))
        found = self.library.encode_batch_fast(plain, add_special_tokens=False)
        return frozenset(w for w, e in zip(plain, found) if len(e.ids) == 1)

    def count(self, text: str | None) -> int:
        """Tokens of the whole text (None: 0), equal to the library's count."""
        return next(self.count_all([text]))

    def count_all(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Tokens of every text, in order."""
        for group in in_groups(texts):
            whole, pieces, starts = self.encoder.cut(group)
            distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            rest = [i for i, piece in enumerate(distinct) if piece.lstrip(" \n").lower() not in self.one_token]
            merged = [distinct[i] for i in rest]
            self.encoder.learn(merged)
            size = np.ones(len(distinct), np.int64)
            size[rest] = [len(self.encoder.ids[piece]) // ID_TYPE.itemsize for piece in merged]
            before = np.concatenate([[0], np.cumsum(size[pieces.indices.to_numpy()])])
            for i, n in enumerate(np.diff(before[starts]).tolist()):
                yield len(whole[i]) if i in whole else n


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file, kept between batches."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text under a tokenizer file, without special tokens; null counts as empty."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(tokenizer).count_all(texts), dtype="int64")

    return counted(F.coalesce(text, F.lit("")))
