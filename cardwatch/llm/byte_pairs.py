"""Token ids of whole texts by byte-pair encoding, and texts from token ids.

A tokenizer file gives a vocabulary of byte strings and an ordered list of merges. Texts are cut into
words as the file's ``ByteLevel`` step does, and the words of many texts are encoded together: an index
maps each pair of neighbouring tokens to all places where it stands, the pairs are merged in the order of
the list, and each merge enters the new pairs beside it into the index. No text is scanned again for its
next merge.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level tokenizers cut texts: contractions, then letters, digits or signs with a space before.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between two visible characters always begins a word.
SPACE_RUN = re.compile(r"\s \s|\s $")
WORD_START = regex.compile(r"(?<=\S) (?=\S)")
# Characters of text whose new words are indexed together.
TEXT_BLOCK = 1 << 22
# Chunks of text kept per worker process; beyond this the memory starts anew.
KNOWN_CHUNKS = 500_000
# More than any token id, to make one number of two ids.
SPAN = 1 << 24
# Not in UTF-8, so it can stand between words.
BETWEEN = 0xFF


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_path: str | None = None
) -> DataFrame:
    """The token ids of every whole text: ``id`` and ``ids``, as little-endian unsigned 32-bit integers.

    The ids are those that the ``tokenizers`` library gives for the file without special tokens of its
    own; where a text holds the string of an added token, that token stands. Null and empty texts have no
    ids. Rows are encoded one by one, so repeated rows and rows without an id are kept.

    ``tokenizer_path`` names a byte-level file that every executor can read; by default the 50k
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        encoder = pair_encoder(path)
        for batch in batches:
            ids = [encoder.encode(block) for block in _blocks(batch.column(1))]
            column = pa.array([text for block in ids for text in block], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "ids"])

    return source.mapInArrow(run, "id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The texts of token ids as ``encode_documents`` returns them; adds ``text``.

    Bytes that are not UTF-8, as ids cut from the middle of a text may give, become the replacement
    character. Null ids give an empty text, unknown ones fail.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches):
        encoder = pair_encoder(path)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, text string")


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``TEXT_BLOCK`` characters; nulls are empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    yield block


class PairEncoder:
    """Encodes and decodes texts by one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        words, model = steps["pre_tokenizer"] or {}, steps["model"]
        if words.get("type") != "ByteLevel" or words["add_prefix_space"] or not words["use_regex"] or steps["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        vocabulary = model["vocab"]
        self.tokens = {i: bytes(byte_of[letter] for letter in token) for token, i in vocabulary.items()}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        #: By rank: the two tokens of a merge and the one they make.
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        pairs = np.array([a * SPAN + b for a, b, _ in self.merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.of_byte = np.array([vocabulary.get(letter, -1) for letter in _byte_letters()], np.int32)
        self.of_byte[BETWEEN] = -1
        added = {token["content"]: token["id"] for token in steps["added_tokens"]}
        self.added = {content: i.to_bytes(4, "little") for content, i in added.items()}
        self.tokens |= {i: content.encode() for content, i in added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if self.added else lambda text: [text]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the new words of all of them are encoded together."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {}
        known, new = self.known, set()
        for text in texts:
            for part in self.split_added(text)[::2]:
                new.update(self._chunks(part))
        new.difference_update(known)
        self._learn(list(new))
        return [
            b"".join(self.added[part] if k % 2 else b"".join([known[c] for c in self._chunks(part)]) for k, part in enumerate(parts))
            for parts in map(self.split_added, texts)
        ]

    def _chunks(self, text: str) -> list[str]:
        """Pieces of a text whose words don't depend on what is around them.

        A piece stands for itself after a space; only the first has none, and is marked by one.
        """
        chunks = text.split(" ")
        # Within a run of white space, words begin elsewhere than at a space.
        if SPACE_RUN.search(text):
            chunks = WORD_START.split(text)
        chunks[0] = " " + chunks[0]
        return chunks

    def _learn(self, chunks: list[str]) -> None:
        # Most chunks are one word of letters.
        plain = [c for c in chunks if c.isalpha()]
        mixed = {c: split_words(c[1:] if c[:1] == " " else " " + c) for c in chunks if not c.isalpha()}
        ids = self._merge(list({word for own in mixed.values() for word in own}.union([" " + c for c in plain])))
        self.known.update([(c, ids[" " + c]) for c in plain])
        self.known.update([(c, b"".join([ids[word] for word in own])) for c, own in mixed.items()])

    def _merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of different words, by an index of the places of all pairs in them."""
        if not words:
            return {}
        joined = np.frombuffer(b"\xff" + b"\xff".join([w.encode() for w in words]) + b"\xff", np.uint8)
        token = self.of_byte[joined]
        before, after = np.arange(-1, len(token) - 1, dtype=np.int32), np.arange(1, len(token) + 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> None:
            pairs = lefts.astype(np.int64) * SPAN + rights
            found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            merging = self.pairs[found] == pairs
            at, ranks = at[merging], self.pair_ranks[found[merging]]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, low, high in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
                if rank in places:
                    places[rank].append(at[low:high])
                else:
                    places[rank] = [at[low:high]]
                    heapq.heappush(active, rank)

        enter(np.arange(len(token) - 1, dtype=np.int32), token[:-1], token[1:])
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            first = np.concatenate(places.pop(rank))
            if left == right:
                # Between two of the same new tokens, both have entered the pair.
                first = np.unique(first)
            second = after[first]
            # An earlier merge may have taken one of the two.
            both = (token[first] == left) & (token[second] == right)
            if left == right:
                both = _without_overlaps(first, second, both)
            first, second = first[both], second[both]
            token[first], token[second] = merged, -1
            follows = after[second]
            after[first], before[follows] = follows, first
            precedes = before[first]
            new = np.full(len(first), merged, np.int32)
            lefts, rights = (token[precedes], new), (new, token[follows])
            enter(np.concatenate((precedes, first)), np.concatenate(lefts), np.concatenate(rights))
        left_over = token >= 0
        ids = token[left_over].astype("<u4").tobytes()
        ends = np.cumsum(left_over)[joined == BETWEEN].tolist()
        return {word: ids[4 * low : 4 * high] for word, low, high in zip(words, ends, ends[1:])}

    def decode(self, ids: bytes) -> str:
        """The text of the ids."""
        tokens, decoder = self.tokens, codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for at in range(0, len(ids), TEXT_BLOCK):
            block = np.frombuffer(ids[at : at + TEXT_BLOCK], "<u4").tolist()
            parts.append(decoder.decode(b"".join([tokens[i] for i in block])))
        return "".join(parts) + decoder.decode(b"", final=True)


def _without_overlaps(first: np.ndarray, second: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Of pairs of equal tokens that share one, keep the first, the third and so on."""
    taken, kept = -1, both.copy()
    for n in np.flatnonzero(both).tolist():
        kept[n] = first[n] != taken
        taken = second[n] if kept[n] else -1
    return kept


def split_words(text: str) -> list[str]:
    """The words of a text; characters that Unicode gained lately count as signs, as in the library."""
    if text.isascii() or text.isprintable():
        return WORD.findall(text)
    unassigned = "͸"
    words, at = [], 0
    for word in WORD.findall("".join(unassigned if unicodedata.category(c) == "Cn" else c for c in text)):
        words.append(text[at : at + len(word)])
        at += len(word)
    return words


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    return PairEncoder(path)
