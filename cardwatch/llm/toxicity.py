"""Toxicity of texts by a weighted lexicon.

Texts are folded first: small letters without accents, and look-alike letters and digits turned back
into what they stand for. An Aho-Corasick automaton then finds all terms of the lexicon in one pass.
What it finds inside an exception phrase doesn't count. The weights found are related to the length
of the text, and a logistic curve turns them into a score.

The lexicon and the curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.sinks.staging import stage

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ø": "o", "ß": "ss", "г": "r", "п": "n", "ь": "b",
    "һ": "h", "ӏ": "i", "ԛ": "q", "ԝ": "w", "γ": "y", "η": "n", "σ": "o", "ω": "w", "ո": "n", "օ": "o", "ս": "u",
    "ց": "g", "հ": "h", "ɑ": "a", "ɡ": "g", "ɩ": "i", "ʋ": "v", "đ": "d", "ð": "d", "ħ": "h", "ŧ": "t",
}
# Digits and signs written for letters. A one is an i or an l, so an l counts as an i as well.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i"}
# Signs that stand for an i only inside a word.
INNER_I = re.compile(r"(?<=\w)[!|¡](?=\w)")
SMALL_CAPITAL = "LATIN LETTER SMALL CAPITAL "
# Harmless phrases that hold insulting words.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "idiot proof", "idiot light")

STEM_LETTERS = range(3, 11)


class Lexicon(NamedTuple):
    """Weights of folded word beginnings; one that ends in a space is a whole word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic curve over the two features of ``terms_found``."""

    lexicon: Lexicon
    intercept: float
    slopes: tuple[float, float]


class Folding(dict):
    """What each character becomes: letters lose their accents, signs become spaces.

    Characters are added when they are first met.
    """

    def __missing__(self, code: int) -> str | None:
        self[code] = folded = _folded(chr(code))
        return folded


def _folded(char: str) -> str | None:
    if char in SUBSTITUTES:
        return SUBSTITUTES[char]
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char].replace("l", "i")
    name, kind = unicodedata.name(char, ""), unicodedata.category(char)
    # Invisible characters, accents, and the marks that choose how a sign is drawn.
    if kind == "Cf" or name.startswith(("COMBINING ", "VARIATION SELECTOR")):
        return None
    if kind.startswith("M"):
        return char
    # Full-width, mathematical, circled and joined letters are written out first.
    plain = unicodedata.normalize("NFKC", char).lower()
    if plain != char:
        return "".join(FOLDING[ord(c)] or "" for c in plain).strip() or " "
    if not char.isalpha() and not char.isdecimal():
        return " "
    if name.startswith(SMALL_CAPITAL) and len(name) == len(SMALL_CAPITAL) + 1:
        return FOLDING[ord(name[-1].lower())]
    base = unicodedata.normalize("NFD", char)[0]
    if base != char and (name.startswith("LATIN ") or base in LOOK_ALIKES):
        return FOLDING[ord(base)]
    return char


FOLDING = Folding()


def fold(text: str) -> str:
    """The text in small Latin letters as far as it can be read so, with a space at either end."""
    return f" {INNER_I.sub('i', text.lower()).translate(FOLDING)} "


def stems(text: str) -> set[str]:
    """The beginnings of the words of a text, and its words with a space behind."""
    found = set()
    for word in set(fold(text).split()):
        found.update(word[:n] for n in STEM_LETTERS if n <= len(word))
        found.add(f"{word} ")
    return found


def learn_lexicon(labelled: DataFrame, min_share: float = 0.02, min_ratio: float = 8.0) -> Lexicon:
    """Terms that stand in ``min_share`` of the toxic texts and ``min_ratio`` times as often as in others.

    ``labelled`` has the columns ``text`` and ``toxic`` (0 or 1). A term weighs the logarithm of that
    ratio. Of a word's beginnings only those are kept that say more than a longer one. The number of terms
    is bounded by the shares: a toxic text of average length has few terms that so many others share.
    """

    def run(batches):
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update(stems(text))
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    clean, toxic = F.sum("clean"), F.sum("toxic")
    ratio = (toxic + 0.5) / (sizes[1] + 1) / ((clean + 0.5) / (sizes[0] + 1))
    found = (
        labelled.select("text", F.col("toxic").cast("int"))
        .mapInArrow(run, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(toxic.alias("n"), F.log(ratio).alias("weight"))
        .filter((F.col("n") >= max(3, min_share * sizes[1])) & (F.col("weight") >= math.log(min_ratio)))
        .collect()
    )
    often = {r.term: r.n for r in found}
    longest: Counter = Counter()
    for term, n in often.items():
        longest[term[:-1]] = max(longest[term[:-1]], n)
    kept = [r for r in found if longest[r.term] < 0.9 * r.n]
    return Lexicon({r.term: r.weight for r in kept})


def terms_found(text: Column, lexicon: Lexicon) -> Column:
    """Two features of the lexicon's terms in a text, as an array; null texts count as empty.

    The first is the weight found per word, the second the weight itself, both as logarithms.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in lexicon.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([_features(automaton, fold(t or "")) for t in texts])

    return F.pandas_udf(run, "array<double>")(text)


def _features(automaton: ahocorasick.Automaton, text: str) -> list[float]:
    words: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    for first, last in harmless:
        for start in [s for s in words if first <= s < last]:
            del words[start]
    total = sum(words.values())
    return [math.log1p(1000 * total / (text.count(" ") + 1)), math.log1p(total)]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn lexicon and curve from documents (``id``, ``text``) with a label (``id``, ``toxic``).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. Null labels don't
    count. Without both toxic and other documents, every text scores the share of toxic ones.
    """
    chosen = labels.filter("toxic is not null and id is not null").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.join(F.broadcast(chosen), "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    sample = stage(texts, "toxicity-sample")
    lexicon = learn_lexicon(sample.select("text", "toxic"))
    share = sample.agg(F.avg("toxic")).first()[0]
    if share in (None, 0, 1):
        odds = {None: -20.0, 0: -20.0, 1: 20.0}[share]
        return ToxicityModel(lexicon, odds, (0.0, 0.0))
    features = array_to_vector(terms_found(F.col("text"), lexicon)).alias("features")
    rows = sample.select(F.col("toxic").cast("double").alias("label"), features)
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    return ToxicityModel(lexicon, fitted.intercept, tuple(float(c) for c in fitted.coefficients))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text, from 0 to 1."""
    found = terms_found(text, model.lexicon)
    power = F.aggregate(
        F.zip_with(found, F.array(*map(F.lit, model.slopes)), lambda x, slope: x * slope),
        F.lit(float(model.intercept)),
        lambda total, x: total + x,
    )
    return 1 / (1 + F.exp(-power))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, by the CRC-32 of the id as text; their labels are kept for tests."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def model_of(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from all labels of ``docs`` that are not held out."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic"))
    return train(texts, known.filter(~held_out("id")))


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Score every document by a model of the labelled ones that are not held out.

    Returns one row per input row: ``id``, ``held_out`` and ``score``. Rows without an id are scored too,
    and aren't held out.
    """
    score = toxicity(F.col(text_col), model_of(docs, labels, id_col, text_col, label_col))
    return docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"),
        score.alias("score"),
    )
