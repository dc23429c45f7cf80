"""Token ids of long texts with a word-level BPE tokenizer.

Such a tokenizer never joins text across white space, so a word's ids don't
depend on its neighbours. Each Python worker keeps the ids of the words it has
seen and runs the tokenizer's model only for new ones, which is several times
faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

from array import array

import regex
from tokenizers import Tokenizer

#: Words whose ids a Python worker keeps: the first that it sees, which
#: include all frequent ones.
KEPT = 400_000
#: What the tokenizer's pre-tokenizer splits a normalised text into.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
#: Texts that tell splitting rules apart.
SAMPLES = (
    "It's 3:15, they'll say 'so' -- don't!", "Na\u00efve \u00c9COLE caf\u00e9 x1y22 a_b", "\u4e2d\u6587 \u0663\u0664 \u00bd \U0001f600!",
    " two  spaces\tand\na line ", "MiXed CaSe e.g. http://a.example/b?c=d")
#: Control characters at which str.split() splits, but the tokenizer doesn't.
NOT_SPACE = regex.compile(r"[\x1c-\x1f]")


class _ByteLetters(dict):
    """Code point to the letters that stand for its UTF-8 bytes in the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, point: int) -> str:
        self[point] = letters = "".join(part for part, _ in self.split(chr(point)))
        return letters


class _Ids(dict):
    """Word, or part of one, to its ids. A part is split no further, so both can
    share a table."""

    def __init__(self, tokenizer: Tokenizer):
        self.normal, self.tokenize = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize
        self.letters = _ByteLetters(tokenizer)

    def __missing__(self, word: str) -> bytes:
        normal = word.lower() if word.isascii() else self.normal(word)
        parts = [normal] if normal.isalpha() else PARTS.findall(normal)
        if len(parts) == 1:
            ids = array("I", [t.id for t in self.tokenize(parts[0].translate(self.letters))]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, parts))
        if len(self) < KEPT:
            self[word] = ids
        return ids


class WordTokenizer:
    """A tokenizer whose splitting rules differ from PARTS, as its ids for SAMPLES
    show, encodes whole texts instead."""

    _shared: dict[str, WordTokenizer] = {}

    def __init__(self, file: str):
        self.whole = Tokenizer.from_file(file)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.words = None
        if self.whole.normalizer and self.whole.pre_tokenizer:
            self.words = _Ids(self.whole)
            if any(self.encode(text) != self.encode_whole(text) for text in SAMPLES):
                self.words = None

    @classmethod
    def shared(cls, file: str) -> WordTokenizer:
        """One per file and Python worker, so that tasks share the known words."""
        if file not in cls._shared:
            cls._shared[file] = cls(file)
        return cls._shared[file]

    def encode(self, text: str) -> bytes:
        """The ids of `Tokenizer.encode(text, add_special_tokens=False)`, as
        32-bit numbers in the machine's byte order."""
        if self.words is None or any(s in text for s in self.special) or NOT_SPACE.search(text):
            return self.encode_whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
