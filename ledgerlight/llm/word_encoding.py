"""Exact tokenization of whole texts at the cost of their distinct words.

A BPE tokenizer first cuts a text into pieces and never merges across them.
Texts repeat their words, so each worker remembers the ids of every word that
it has seen and asks the tokenizers library only for new ones.  The result
equals encoding the whole text: cuts are made only where the vocabulary's own
split pattern cuts whatever stands on either side.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

from ledgerlight.llm.common import worker_state

#: Words that a worker process remembers; beyond it the memory is emptied, which costs time, not correctness.
REMEMBERED_WORDS = 200_000
#: The same for words with the space before them, of byte-level vocabularies.
REMEMBERED_PIECES = 800_000
#: New words that the library encodes as one text.
JOINED_WORDS = 2_000

#: How byte-level vocabularies write a space.
SPACE = "\u0120"

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Runs of ASCII letters and of common punctuation stand alone in most vocabularies.  Such a run ends only before a character
# that can't belong to it; any other word stays whole.
_WORD_PARTS = re.compile(rb'[A-Za-z]++(?=[.,;:!?()"\s]|\Z)|[.,;:!?()"]++(?=[A-Za-z\s]|\Z)|\S+')


def load_tokenizer(path: str, specials_as_text: bool = False):
    """The tokenizers-library vocabulary at ``path``, loaded once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def load():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = specials_as_text
        return tokenizer

    return worker_state(("tokenizer", path, specials_as_text), load)


class SpacedEncoder:
    """For byte-level vocabularies, whose pieces may start with one space.

    A text may be cut before a single space between two characters that are
    not white space.  ``encode`` returns the ids as packed integers of
    ``typecode`` ("H" for vocabularies below 65,536 ids, else "I").
    """

    def __init__(self, path: str, typecode: str = "H", specials_as_text: bool = False):
        self.tokenizer = load_tokenizer(path, specials_as_text)
        self.typecode = typecode
        self.after_space: dict[str, bytes | None] = {}
        self.verbatim: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_space[[i for piece, i in vocabulary.items() if SPACE in piece]] = True

    def _ids(self, pieces: list[str]) -> list[bytes]:
        return [array(self.typecode, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it; the words hold no space and neither start nor end with white space.

        Many words are encoded as one text, which costs less than as many texts.
        Only the first id of a word holds a space, so these ids part the words again.
        """
        groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        found: list[bytes] = []
        for group, whole in zip(groups, self._ids([" " + " ".join(g) for g in groups])):
            firsts = np.flatnonzero(self.has_space[np.frombuffer(whole, self.typecode)])
            if len(firsts) == len(group):
                cuts = [*(firsts * array(self.typecode).itemsize).tolist(), len(whole)]
                found += [whole[a:b] for a, b in zip(cuts, cuts[1:])]
            else:  # the vocabulary has special strings that take the spaces beside them
                found += self._ids([" " + w for w in group])
        return found

    def _learn(self, words: set[str], starts: set[str]) -> None:
        if len(self.after_space) + len(self.verbatim) > REMEMBERED_PIECES:
            self.after_space, self.verbatim = {}, {}
        new = words.difference(self.after_space)
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.after_space.update(dict.fromkeys(new))
        self.after_space.update(zip(plain, self._spaced_ids(plain)))
        new = [w for w in starts if w not in self.verbatim]
        self.verbatim.update(zip(new, self._ids(new)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        words: set[str] = set()
        for parts in split:
            words.update(parts[1:])
        self._learn(words, {parts[0] for parts in split})
        known, out = self.after_space.__getitem__, []
        for text, parts in zip(texts, split):
            try:
                if parts[0][-1:].isspace() or (len(parts) > 1 and not parts[0]):
                    raise TypeError
                out.append(self.verbatim[parts[0]] + b"".join(map(known, parts[1:])))
            except TypeError:  # white space beside a space: cut only at the safe places
                first, *rest = _SINGLE_SPACE.split(text)
                pieces = [first, *(" " + p for p in rest)]
                new = [p for p in set(pieces) if p not in self.verbatim]
                self.verbatim.update(zip(new, self._ids(new)))
                out.append(b"".join(map(self.verbatim.__getitem__, pieces)))
        return out


def split_words(text: str) -> list[bytes]:
    """A text's words (see ``WORD_PATTERN``) as UTF-8, for vocabularies that drop white space."""
    return text.encode().split()


def split_parts(text: str) -> list[bytes]:
    """As :func:`split_words`, with runs of ASCII letters and of punctuation apart."""
    return _WORD_PARTS.findall(text.encode())


def splitter(tokenizer):
    """The finer of the two ways to split that the vocabulary's own cuts allow."""
    cut = tokenizer.pre_tokenizer
    return split_parts if cut and len(cut.pre_tokenize_str('ab,cd."ef(')) == 6 else split_words


class RecentWords:
    """What a worker has learned about the different words that it met last, about ``size`` at most."""

    def __init__(self, size: int):
        self.size, self.known, self.before = size, {}, {}

    def unknown(self, words: set[bytes]) -> list[bytes]:
        """The words to learn; ``known`` then holds all others."""
        if len(self.known) > self.size // 2:
            self.known, self.before = {}, self.known
        new = [w for w in words if w not in self.known]
        self.known.update((w, self.before[w]) for w in new if w in self.before)
        return [w for w in new if w not in self.before]


def encode_words(tokenizer, words: list[bytes]) -> list[list[int]]:
    """Ids of each word by the library: its own normalisation, merges and special strings."""
    return [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
