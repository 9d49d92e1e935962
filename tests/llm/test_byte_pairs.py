"""Token ids and decoded texts equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm.byte_pairs import PairEncoder, decode_documents, encode_documents

# Made-up pieces of text that are cut into words in unusual ways.
PIECES = [
    " ", "  ", "\n", " \n", "\t", "\x1c", "\x85", "　", "the", "don't", "'s", "'LL", "é", "é", "漢字", "一", "12", "½", "!!", "...",
    "<|endoftext|>", "<|endof", "🙂", "a" * 50, "Hello", "_", "͸", "͸\n", "\r\n", "م", "٣", "",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_all_characters_and_random_texts(path):
    own, library = PairEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(5000)]
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts += [f"a{c}1{c}!{c} {c}" for c in characters[::13]]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = own.encode(texts)
    assert got == [_ids(ids) for ids in expected]
    assert [own.decode(ids) for ids in got] == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_ids_that_are_no_text(path):
    own, library = PairEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(4)
    for _ in range(2000):
        ids = [rng.randrange(50257) for _ in range(rng.randrange(9))]
        assert own.decode(_ids(ids)) == library.decode(ids, skip_special_tokens=False)


def test_documents(spark, path):
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "One two.", "One two.", "word " * 300_000, "x" * 100_000, "a  b\n\n c"]
    docs = spark.createDataFrame([(None if n == 3 else n, t, b"clash") for n, t in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = decode_documents(encode_documents(docs)).collect()
    expected = [(None if n == 3 else n, _ids(library.encode(t or "", add_special_tokens=False).ids), t or "") for n, t in enumerate(texts)]
    assert sorted(map(str, [(r.id, bytes(r.ids), r.text) for r in rows])) == sorted(map(str, expected))
    assert decode_documents(encode_documents(docs.limit(0))).collect() == []


def test_other_kinds_of_tokenizers_are_refused(path):
    with pytest.raises(ValueError, match="byte-level"):
        PairEncoder(path.replace("byte_bpe_50k", "word_bpe_49k"))
