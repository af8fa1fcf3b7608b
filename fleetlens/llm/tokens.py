"""Token ids of whole texts, with public tokenizer files that every machine holds."""

from __future__ import annotations

import base64
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: The published split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_SIGNS = string.punctuation.encode()
#: Byte-level vocabularies show each byte as a character; those without a visible one follow U+0100.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


@lru_cache(maxsize=2)
def rank_encoding(path: str):
    """A byte-level encoding from a file of base64 tokens and ranks; no special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: The split pattern runs out of stack in longer runs of white space.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def token_count(encoding, text: str) -> int:
    """How many tokens a whole text has, runs of white space of any length included."""
    total = done = 0
    for blank in _LONG_BLANK.finditer(text):
        # The pattern makes a run one piece, but leaves its last character to a word behind it.
        stop = blank.end() - (blank.end() < len(text))
        total += len(encoding.encode_ordinary(text[done : blank.start()]))
        total += len(encoding._encode_single_piece(text[blank.start() : stop]))
        done = stop
    return total + len(encoding.encode_ordinary(text[done:]))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts word by word and remembers frequent words' ids.

    Holds for tokenizers that drop white space and never join text across it:
    the ids of a text are then those of its words, one after another.
    """

    MOST_WORDS, MOST_BYTES = 150_000, 16 << 20

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.direct, self.tails = True, {}
        probe = "Ça, über a ÑO... x!"
        ids = self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.direct = ids == list(chain.from_iterable(self._ids(w) for w in probe.encode().split()))
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.bytes, self.tails = 0, {}
        self.starts, self.lengths, self.ids = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint32)]

    def _ids(self, word: bytes) -> list[int]:
        """Western letters, with or without signs behind them, go to the model without the
        normaliser and splitter, which take most of the time."""
        if self.direct:
            stem = word.rstrip(_SIGNS)
            letters = stem.decode().lower()
            if letters.isalpha() and (stem.isascii() or max(letters) <= "\xff"):
                shown = letters if stem.isascii() else letters.encode().decode("latin-1").translate(_SHOWN)
                ids = [token.id for token in self.model.tokenize(shown)]
                tail = word[len(stem) :]
                if tail and tail not in self.tails:
                    self.tails[tail] = self.tokenizer.encode(tail.decode(), add_special_tokens=False).ids
                return ids + self.tails[tail] if tail else ids
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        ids = [self._ids(word) for word in words]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.bytes += sum(map(len, words))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum())])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if len(self.known) > self.MOST_WORDS or self.bytes > self.MOST_BYTES:
            self._forget()
        words: list[bytes] = []
        ends = []
        for text in texts:
            # Only the names of special tokens, which hold "<|", may depend on case.
            words += (text.lower() if self.direct and b"<|" not in text else text).split()
            ends.append(len(words))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        lengths = self.lengths[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[at] - upto[:-1], lengths) + np.arange(upto[-1])]
        return ids, np.diff(upto[ends], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def text_runs(column: pa.Array, most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts of a column as UTF-8, null as empty, in runs of about ``most`` bytes."""
    run, held = [], 0
    for text in column.cast(pa.large_binary()).to_pylist():
        run.append(text or b"")
        held += len(run[-1])
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run
