"""Token ids of whole texts, with each distinct piece of text tokenized once.

Running a tokenizer over every text costs far more than anything else done
with tokens. Tokenizers that drop white space and never join letters with
punctuation give a text the ids of its pieces one after the other, so a task
cuts its texts into such pieces, looks up the ids of those it has seen and
sends only new ones to the tokenizer. The ids are the same as for the whole
text. A text that spells out a special token goes to the tokenizer as it is.
"""

from __future__ import annotations

import functools
import hashlib
import os
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.words import BETWEEN_SPACES, WordReader

# Pieces whose ids a task remembers; older ones are forgotten and looked up anew.
REMEMBERED = 250_000

_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_MARK[ord("'")] = False  # may open an ending such as 's, which stays with its word


def _letter_meets_mark(data: np.ndarray) -> np.ndarray:
    """Where an ASCII punctuation mark follows or precedes an ASCII letter or
    digit or a Latin-1 letter (two bytes in UTF-8, the first 0xC3)."""
    if len(data) < 2:
        return np.zeros(0, dtype=np.int64)
    latin = np.zeros(len(data) + 1, dtype=bool)  # the second byte of such a letter
    latin[1:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    plain, mark = _PLAIN[data], _MARK[data]
    after = (plain | latin[:-1])[:-1] & mark[1:]
    before = mark[:-1] & (plain[1:] | latin[2:])
    return np.flatnonzero(after | before) + 1


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's content, small enough to travel with the tasks."""
    name: str
    content: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, encoding="utf-8") as file:
            return cls(os.path.basename(path).rsplit(".", 1)[0], file.read())

    @property
    def version(self) -> str:
        """The name with a hash of the content, so a changed file counts as a new version."""
        return f"{self.name}@{hashlib.sha256(self.content.encode()).hexdigest()[:12]}"


class _ByteLetters(dict):
    """How the byte-level vocabulary spells each letter, filled on first use."""

    def __missing__(self, code: int) -> str:
        (spelt, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = spelt
        return spelt


class PieceTokenizer:
    """Tokenizes Arrow string columns piece by piece.

    For byte-level tokenizers whose pre-tokenizer drops white space and ends a
    token where a letter meets a punctuation mark, and which ignore case.
    """

    def __init__(self, file: TokenizerFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(file.content)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.reader = WordReader(BETWEEN_SPACES, _letter_meets_mark)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self.new: dict[int, bytes] = {}
        self.old: dict[int, bytes] = {}

    def _ids(self, text: str) -> bytes:
        # A word that the normalizer leaves as it is goes straight to the model.
        if text.isalpha():
            if text.isascii():
                return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
            if text == text.lower() and unicodedata.is_normalized("NFC", text):
                return array("I", [t.id for t in self.model.tokenize(text.translate(self.letters))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _look_up(self, keys: np.ndarray, content: bytes, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
        found = list(map(self.new.get, keys.tolist()))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.new) + len(missing) > REMEMBERED // 2:
            self.old, self.new = self.new, {}
        for i, key, b, e in zip(missing, keys[missing].tolist(), begin[missing].tolist(), end[missing].tolist(),
                                strict=True):
            ids = self.old.get(key)
            if ids is None:
                ids = self._ids(content[b:e].decode("utf-8", "replace"))
            self.new[key] = found[i] = ids
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Slices of the texts: the first text's number, the ids of its texts
        one after the other, and how many each text has."""
        for words in self.reader.read(texts):
            content = words.data.tobytes()
            if any(s in content for s in self.special):
                ids = [self.tokenizer.encode(t or "", add_special_tokens=False).ids
                       for t in texts.slice(words.first, len(words.counts)).to_pylist()]
                yield (words.first, np.array([i for one in ids for i in one], dtype="<u4"),
                       np.array([len(one) for one in ids], dtype=np.int64))
                continue
            keys, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            found = self._look_up(keys, content, words.begin[at], words.end[at])
            size = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
            pool = np.frombuffer(b"".join(found), dtype="<u4")
            lengths = size[inverse]
            ends = np.cumsum(lengths)
            source = np.repeat((np.cumsum(size) - size)[inverse] - (ends - lengths), lengths)
            ids = pool[source + np.arange(len(source))]
            upto = np.concatenate([[0], ends])
            yield words.first, ids, upto[words.starts + words.counts] - upto[words.starts]


@functools.lru_cache(maxsize=1)
def shared_tokenizer(file: TokenizerFile) -> PieceTokenizer:
    """The process's tokenizer for ``file``: tasks that follow each other in
    one worker go on with the pieces already looked up."""
    return PieceTokenizer(file)
