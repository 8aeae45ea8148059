"""Token ids of whole texts by a ``tokenizers`` file, remembering the ids of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence
from functools import cache

import numpy as np

#: White space before and after a space, where a tokenizer may join characters across the cut.
_LOOSE_SPACE = re.compile(r"\s (?:\s|\Z)")

#: Marks a piece that no space stands before.
_NO_SPACE = "\0"

#: Marks that a tokenizer splits from the letter before them.
_END_MARKS = frozenset(".,;:!?")

#: Stands between new words that are encoded as one text. Words that hold its control character are encoded alone.
_BETWEEN = " \x01"

#: New words encoded as one text.
_WORDS_AT_ONCE = 100

#: Texts taken apart at a time; their words are in memory together.
_TEXTS_AT_ONCE = 300


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer that joins neither a space nor an end mark to the letter before it.

    Such a tokenizer gives a text the ids of its pieces, cut before each space
    that a word follows. Every distinct piece is encoded once by the
    ``tokenizers`` library and then remembered, up to ``max_words`` pieces, the
    first to come; later ones are encoded as often as a batch has them. A new piece
    like ``word,`` gets the ids of ``word``, often known by then, and of the comma.
    The library takes longer for words one by one than for a text of them, so new
    words are joined to texts, with a mark at which their ids are parted.
    Texts with other runs of white space are encoded whole. Special tokens'
    strings within a text are ordinary text.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._max_words = max_words
        self._marks = dict(zip(_END_MARKS, self._whole(list(_END_MARKS)), strict=True))
        self._between = np.frombuffer(self._whole([_BETWEEN])[0], dtype="<u4")

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; words neither begin nor end with white space."""
        found = []
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = words[at:at + _WORDS_AT_ONCE]
            ids = self._whole([f" {f'{_BETWEEN} '.join(some)}{_BETWEEN}"])[0]
            ends = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == self._between[-1:]) + 1
            if len(ends) == len(some):
                stops = 4 * ends
                starts = [0, *stops[:-1].tolist()]
                found += [ids[a:b] for a, b in zip(starts, (stops - self._between.nbytes).tolist(), strict=True)]
            else:  # this tokenizer has no ids of its own for the mark
                found += self._whole([" " + w for w in some])
        return found

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of pieces that are not known yet."""
        known = self._known
        ended = [w for w in new if w[-1:] in _END_MARKS and w[-2:-1].isalpha()]
        new.difference_update(ended)
        new.update([w[:-1] for w in ended if w[:-1] not in known])
        plain = [w for w in new if w and w[0] != _NO_SPACE and w.strip() == w and _BETWEEN[-1] not in w]
        new.difference_update(plain)
        known.update(zip(plain, self._after_space(plain), strict=True))
        encoded = self._whole([w[1:] if w[:1] == _NO_SPACE else " " + w for w in new])
        known.update(zip(new, encoded, strict=True))
        known.update([(w, known[w[:-1]] + self._marks[w[-1]]) for w in ended])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit little-endian integers; a null text has none."""
        return [ids for at in range(0, len(texts), _TEXTS_AT_ONCE)
                for ids in self._encode(texts[at:at + _TEXTS_AT_ONCE])]

    def _encode(self, texts: Sequence[str | None]) -> list[bytes]:
        pieces: list[list[str] | None] = []
        for text in texts:
            if not text or _NO_SPACE in text or _LOOSE_SPACE.search(text):
                pieces.append(None)
            else:
                words = text.split(" ")
                words[0] = _NO_SPACE + words[0]
                pieces.append(words)
        known = self._known
        before = len(known)
        self._learn(set().union(*filter(None, pieces)).difference(known))
        get = known.__getitem__
        ids = [b"".join(map(get, words)) if words else self._whole([text])[0] if text else b""
               for text, words in zip(texts, pieces, strict=True)]
        if before >= self._max_words:
            while len(known) > before:
                known.popitem()  # the last to come
        return ids


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker, so that later tasks find its words known."""
    return WordTokenizer(path)
