"""Token ids of whole texts through the tokenizers library, one distinct piece at a time.

The library's pre-tokenizers never join text across white space, nor a word and
the marks behind it, so a text encodes as the concatenation of its pieces:
words with the space or line feed before them, and their closing marks.
Natural text repeats its pieces, so each worker remembers their ids and asks
the library once for all that are new in many texts.  Texts in which a
piece's neighbours could matter (special-token strings, runs of white space
that is kept) go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

# Stands between pieces while texts are cut.
CUT = "\x1f"
# A letter or digit, then ASCII marks that close the piece.
CLOSING_MARKS = rf"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{{-~]+)({CUT}|$)"
# White space besides the space and the line feed, and its neighbours in a longer run.
OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
LONGER_SPACE = re.compile(rf"\s{OTHER_SPACE.pattern}|{OTHER_SPACE.pattern}(?:\s|\Z)|\A\s")
# Texts are encoded together up to about this many characters.
TOGETHER_CHARS = 1 << 21


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts (None: empty) in lists of about ``TOGETHER_CHARS`` characters or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TOGETHER_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class PieceEncoder:
    """Encodes texts with one tokenizer file; remembers about ``memory_chars`` characters of pieces."""

    def __init__(self, path: str, memory_chars: int = 8_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.keeps_spaces = bool(self.library.encode(" ", add_special_tokens=False).ids)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.memory_chars = memory_chars
        # Two halves of the memory: when the newer is full it becomes the older, and pieces in use are carried over.
        self.remembered = 0
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Tokens with which a piece starts (its space or line feed), or ends where white space is dropped.
        vocabulary = self.library.get_vocab()
        self.edges = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edges[[i for token, i in vocabulary.items()
                    if (token[0] in "\u0120\u010a" if self.keeps_spaces else token.endswith("</w>"))]] = True

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text (None: empty), without added special tokens."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids of every text, in order."""
        for group in in_groups(texts):
            whole, pieces, starts = self.cut(group)
            distinct, place = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
            self.learn(distinct)
            ids = list(map(self.ids.__getitem__, distinct))
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_TYPE.itemsize
            # All texts' ids, one after the other: where each piece's lie among those of the distinct pieces.
            count = size[place]
            shift = np.cumsum(size)[place] - np.cumsum(count)
            found = np.frombuffer(b"".join(ids), ID_TYPE)[np.repeat(shift, count) + np.arange(count.sum())]
            ends = np.concatenate([[0], np.cumsum(count)])[starts].tolist()
            for i, (start, end) in enumerate(zip(ends, ends[1:])):
                # The line feed put before a text is a token of its own.
                yield whole[i] if i in whole else found[start + self.keeps_spaces:end]

    def cut(self, texts: list[str]) -> tuple[dict[int, np.ndarray], pa.DictionaryArray, np.ndarray]:
        """(ids of texts that had to be encoded whole, the pieces of all others, where each text's pieces start)."""
        marked, whole = [], []
        for i, text in enumerate(texts):
            if self._is_clear(text):
                marked.append(f"\n{text}".replace(" ", f"{CUT} ").replace("\n", f"{CUT}\n")[1:])
            else:
                marked.append("\n")
                whole.append(i)
        ids = (np.array(ids, ID_TYPE) for ids in self._library_ids([texts[i] for i in whole]))
        apart = pc.replace_substring_regex(pa.array(marked, pa.large_string()), CLOSING_MARKS, rf"\1{CUT}\2\3")
        pieces = pc.split_pattern(apart, CUT)
        return dict(zip(whole, ids)), pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()

    def _is_clear(self, text: str) -> bool:
        """Whether the text's pieces encode alike on their own."""
        if CUT in text or any(s in text for s in self.specials):
            return False
        if not self.keeps_spaces:
            return True
        # One space or line feed belongs to what follows; of a longer run, the tokens depend on its length.
        return not (any(run in text for run in ("  ", " \n", "\n\n ", "\n\n\n")) or text.startswith(("\n ", "\n\n"))
                    or text.endswith((" ", "\n\n")) or text == "\n"
                    or OTHER_SPACE.search(text) and LONGER_SPACE.search(text))

    def learn(self, pieces: list[str]) -> None:
        """Have the ids of all these pieces in the newer half of the memory."""
        if self.remembered > self.memory_chars // 2:
            self.older, self.ids, self.remembered = self.ids, {}, 0
        known, older, words, others = self.ids, self.older, [], []
        for piece in pieces:
            if piece not in known:
                if (ids := older.get(piece)) is not None:
                    known[piece] = ids
                    self.remembered += len(piece)
                elif piece[:1] in (" ", "\n") and (self.keeps_spaces or piece[1:].isalpha()):
                    words.append(piece)
                else:
                    others.append(piece)
        for learned, ids in ((words, self._word_ids(words)), (others, self._ids_apart(others))):
            known.update(zip(learned, ids))
            self.remembered += sum(map(len, learned))

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def _ids_apart(self, pieces: list[str]) -> list[bytes]:
        return [np.array(ids, ID_TYPE).tobytes() for ids in self._library_ids(pieces)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word; encoded as one text, which costs less and shows in the tokens how to part it."""
        if not words:
            return []
        ids = np.array(self._library_ids(["".join(words)])[0], ID_TYPE)
        edges = np.flatnonzero(self.edges[ids])
        if len(edges) != len(words):
            return self._ids_apart(words)
        ends = ID_TYPE.itemsize * (np.append(edges[1:], len(ids)) if self.keeps_spaces else edges + 1)
        raw, ends = ids.tobytes(), ends.tolist()
        return list(map(raw.__getitem__, map(slice, [0, *ends], ends)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between batches."""
    return PieceEncoder(path)
