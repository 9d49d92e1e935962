"""Token ids of long texts at a fraction of the cost of encoding each text whole.

A tokenizer that drops white space encodes every word on its own, so the ids of a text are those of
its words in order. Words are encoded once and then looked up.
"""

from __future__ import annotations

import array
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# Words kept per worker process; beyond this the memory starts anew.
KNOWN_WORDS = 300_000
# Characters of a text whose words are held at once.
TEXT_BLOCK = 1 << 20


class WordEncoder:
    """Little-endian unsigned 32-bit token ids of texts, without special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            written = f.read()
        self.tokenizer = Tokenizer.from_str(written)
        steps = json.loads(written)
        first = (steps.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
        # Such tokenizers mark where words end and drop what lies between them.
        self.by_word = bool(steps["model"].get("end_of_word_suffix")) and first.get("behavior") == "Removed"
        self.known: dict[str, bytes] = {"": b""}
        self.letters: dict[str, bytes] = {}
        self.as_letters = {b: c for b, c in enumerate(_byte_letters())}
        probes = ["Probe", "élan", "Straßen", "niño", "ПРИВЕТ", "日本語"]
        self.plain_words = self.by_word and all(self._letter_word(w) == self._encode(w) for w in probes)

    def __call__(self, text: str) -> Iterator[bytes]:
        """The ids of a text, in parts."""
        if not self.by_word:
            yield self._encode(text)
            return
        start = 0
        while start < len(text):
            end = start + TEXT_BLOCK
            if end < len(text):
                end = text.find(" ", end)
                end = end if end >= 0 else len(text)
            words = text[start:end].replace("\n", " ").split(" ")
            known = self.known
            try:
                yield b"".join([known[w] for w in words])
            except KeyError:
                yield b"".join([known[w] if w in known else self._learn(w) for w in words])
            if len(known) > KNOWN_WORDS:
                self.known = {"": b""}
            start = end

    def _learn(self, word: str) -> bytes:
        """Encode a word that stands between spaces, mostly letters and then a full stop or comma."""
        letters = word.rstrip(".,")
        if self.plain_words and letters.isalpha() and "Σ" not in letters and unicodedata.is_normalized("NFC", letters):
            ids = self._letter_word(letters)
            if len(letters) < len(word):
                mark = word[len(letters) :]
                if mark not in self.known:
                    self.known[mark] = self._encode(mark)
                ids += self.known[mark]
        else:
            ids = self._encode(word)
        self.known[word] = ids
        return ids

    def _letter_word(self, word: str) -> bytes:
        lower = word.lower()
        ids = self.letters.get(lower)
        if ids is None:
            if not lower.isalpha():
                return self._encode(word)
            if len(self.letters) > KNOWN_WORDS:
                self.letters = {}
            pieces = self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.as_letters))
            ids = self.letters[lower] = array.array("I", [p.id for p in pieces]).tobytes()
        return ids

    def _encode(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    return WordEncoder(path)
