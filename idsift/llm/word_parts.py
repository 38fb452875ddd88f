"""Ids of words from those of their parts: letters, and the punctuation around them."""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idsift.llm.word_memo import WordMemo

UPPER, LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
LETTERS = "".join(chr(c) for c in range(256) if re.match(f"[{UPPER}{LOWER}]", chr(c)))


class SpacedParts:
    """Puts spaces between the parts of a text, so that its ids are those of the parts one after another.

    Punctuation is parted from letters and digits where the vocabulary parts it too, and case is
    dropped only if the vocabulary drops it.  What holds apostrophes, other letters or signs, or one
    of the ``special`` strings stays together up to the next white space."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: Iterable[str]):
        self.special = [s.lower() for s in special]
        marks = [c for c in string.punctuation if c != "'" and not any(c in s for s in self.special)]
        beside = ["", "of", "2"]
        if any(s.isalnum() for s in self.special):
            marks = []
        ids = dict(zip(beside + marks, encode(beside + marks)))
        forms = list(itertools.product(beside, marks, beside))
        wrong = {form[1] for form, found in zip(forms, encode(["".join(f) for f in forms])) if found != b"".join(map(ids.get, form))}
        self.marks = [c for c in marks if c not in wrong]
        as_is, lower = encode([LETTERS, LETTERS.lower()])
        self.drops_case = as_is == lower
        known, mark = f"{UPPER}{LOWER}0-9", re.escape("".join(self.marks))
        if self.marks:
            self.crowded = re.compile(f"[{mark}][^{known} \n]|[^{known} \n][{mark}]").search
            self.parts = re.compile(f"[{known}]++(?![^{mark} \n])|[{mark}]++(?![^{known} \n])|[^ \n]+").findall

    def __call__(self, text: str) -> str:
        if self.drops_case:
            try:
                text.encode("latin-1")  # other letters may have their own rules for case
                lower = text.lower()
                text = text if any(s in lower for s in self.special) else lower
            except UnicodeEncodeError:
                pass
        if self.marks and self.crowded(text):
            return " ".join(self.parts(text))
        for mark in self.marks:
            text = text.replace(mark, f" {mark} ")
        return text.replace("\n", " ")


def ids_by_part(texts: pa.Array, spaced: SpacedParts, memo: WordMemo, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text starts and, last, where they end.

    ``memo`` gives the ids of a part as bytes; each distinct part of the texts is looked up once."""
    split = pc.split_pattern(pa.array([spaced(text) for text in texts.to_pylist()], pa.large_string()), " ")
    parts = pc.dictionary_encode(split.flatten())
    distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = memo.values_of(set(distinct))
    found = [ids[part] for part in distinct]
    sizes = np.array([len(one) for one in found], np.int64) // dtype.itemsize
    # Every part of the texts takes its ids from where the distinct parts have them.
    at = parts.indices.to_numpy()
    taken = sizes[at]
    starts = np.append(0, np.cumsum(taken))
    source = np.repeat((np.cumsum(sizes) - sizes)[at] - starts[:-1], taken) + np.arange(starts[-1])
    return np.frombuffer(b"".join(found), dtype)[source], starts[split.offsets.to_numpy()]
