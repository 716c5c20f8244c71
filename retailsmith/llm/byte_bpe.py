"""Byte-level BPE over whole texts as a tree reduction, and decoding.

Encoded texts form a monoid: the ids of ``a + b`` follow from those of ``a``
and ``b`` and a re-encoded window around the seam.  A text is halved down to
leaves, each leaf is encoded, and neighbours are joined on the way up.  The
window grows on both sides of the seam until it ends where a word meets white
space.  The split pattern always cuts there, and neither side's split depends
on the other, so all tokens outside the window are final.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that the rank files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space or line feed after a character that no library takes for white space.
FIRST_SEAM = regex.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \n]")
LAST_SEAM = regex.compile(r"(?r)(?<=[^\s\x1c-\x1f\x85])[ \n]")

# A run of white space too long for the split pattern: all but its last character is one piece, or all at the end.
LONG_SPACE = regex.compile(r"(?<![\s\x1c-\x1f\x85])[ \t-\r]{4096,}(?![\s\x1c-\x1f\x85])")


class TreeEncoder:
    """Encodes and decodes with the merge ranks of one tiktoken file."""

    def __init__(self, ranks_path: str, leaf_chars: int = 4096):
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.merges = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) > self.leaf_chars else ():
            end = run.end() - (run.end() < len(text))
            ids += self._tree(text[at:run.start()]) + self._space(text[run.start():end])
            at = end
        return ids + self._tree(text[at:])

    def _tree(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.merges.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self._tree(left), right, self._tree(right))

    def _space(self, run: str) -> list[int]:
        return self.merges._encode_single_piece(run)

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both."""
        before, after = left[self._last_seam(left):], right[:self._first_seam(right)]
        outside = len(left_ids) - len(self.merges.encode_ordinary(before))
        inside = self.merges.encode_ordinary(before + after)
        return left_ids[:outside] + inside + right_ids[len(self.merges.encode_ordinary(after)):]

    @staticmethod
    def _last_seam(text: str, window: int = 32) -> int:
        while window < len(text):
            if found := LAST_SEAM.search(text, len(text) - window):
                return found.start()
            window *= 2
        found = LAST_SEAM.search(text)
        return found.start() if found else 0

    @staticmethod
    def _first_seam(text: str, window: int = 32) -> int:
        while window < len(text):
            if found := FIRST_SEAM.search(text, 0, window):
                return found.start()
            window *= 2
        found = FIRST_SEAM.search(text)
        return found.start() if found else len(text)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids: both halves decoded and concatenated, up the tree."""
        if len(ids) <= self.leaf_chars:
            return self.merges.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def tree_encoder(ranks_path: str) -> TreeEncoder:
    """The worker's encoder for a rank file, kept between batches."""
    return TreeEncoder(ranks_path)


def bpe_ids(text: Column, ranks_path: str) -> Column:
    """Token ids of a text (null: empty), without special tokens."""
    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(tree_encoder(ranks_path).encode)

    return encoded(F.coalesce(text, F.lit("")))


def bpe_text(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for (null: none)."""
    @F.pandas_udf("binary")
    def decoded(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda a: tree_encoder(ranks_path).decode([] if a is None else list(a)))

    return decoded(ids)


def bpe_round_trip(text: Column, ranks_path: str) -> Column:
    """A text encoded and decoded again, as (n_tokens, ids_sha256, decoded_sha256); null counts as empty.

    One pass, so the ids never leave the worker.  ``ids_sha256`` covers the
    decimal ids joined by commas.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = tree_encoder(ranks_path), []
        for text in texts:
            ids = encoder.encode(text)
            rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(encoder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(F.coalesce(text, F.lit("")))
