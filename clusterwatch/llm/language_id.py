"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram is bound from
its letters' vectors, each permuted (rolled) by its place, and multiplied; a
text bundles (adds) its n-gram vectors.  The sum of a language's texts is its
prototype, and a text belongs to the prototype with the highest cosine.

Training sums vectors inside each task, so one row per task and language is
shuffled, and the model has ``languages x dimensions`` numbers whatever the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 512
GRAM = 3
_BLOCK_CHARS = 2_000_000
_BLOCK_GRAMS = 8192


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(8192)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([7, code]).choice(np.array([-1, 1], np.int8), dimensions)


def bundle(texts: list[str], groups: np.ndarray, size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The sums of the n-gram vectors of the texts of each group 0 .. ``size`` - 1; zeros if it has no letters.

    Letters are lower-cased; other characters between them count as a gap,
    which takes part in n-grams like a letter.  Texts are taken in blocks, so memory
    doesn't grow with their number.
    """
    out = np.zeros((size, dimensions), np.float32)
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (chars == 0 or chars + len(texts[last]) <= _BLOCK_CHARS):
            chars += len(texts[last])
            last += 1
        members, owner = np.unique(groups[first:last], return_inverse=True)
        out[members] += _bundle_block(texts[first:last], owner, len(members), dimensions)
        first = last
    return out


def _bundle_block(texts: list[str], group: np.ndarray, size: int, dimensions: int) -> np.ndarray:
    parts = [np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) for text in texts]
    codes = np.concatenate(parts)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(part) for part in parts])
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of each gap, its first and its last character
    keep[:-1] |= letter[1:]
    codes, text_of = np.where(letter, codes, 32)[keep], text_of[keep]
    present = np.zeros(0x110000, np.int32)
    present[codes] = 1
    alphabet = np.flatnonzero(present)
    present[alphabet] = np.arange(len(alphabet))
    places = present[codes].astype(np.int64)
    n, letters = max(0, len(codes) - GRAM + 1), len(alphabet)
    grams = np.zeros(n, np.int64)
    for i in range(GRAM):
        grams = grams * letters + places[i:n + i]
    whole = text_of[:n] == text_of[len(codes) - n:]
    grams, owner = grams[whole], group[text_of[:n][whole]]
    if letters ** GRAM <= 1 << 22:
        seen = np.zeros(letters ** GRAM, np.int32)
        seen[grams] = 1
        distinct = np.flatnonzero(seen)
        seen[distinct] = np.arange(len(distinct))
        grams = seen[grams]
    else:
        distinct, grams = np.unique(grams, return_inverse=True)
    out = np.zeros((size, dimensions), np.float32)
    table = [_letter_table(tuple(alphabet.tolist()), roll, dimensions) for roll in range(GRAM)]
    for start in range(0, len(distinct), _BLOCK_GRAMS):
        rest = distinct[start:start + _BLOCK_GRAMS]
        width = len(rest)
        vectors = np.ones((width, dimensions), np.float32)
        for letter_vectors in table:
            rest, place = np.divmod(rest, letters)
            vectors *= letter_vectors[place]
        inside = slice(None) if width == len(distinct) else (grams >= start) & (grams < start + width)
        counts = np.bincount(owner[inside] * width + (grams[inside] - start), minlength=size * width)
        out += counts.reshape(size, width).astype(np.float32) @ vectors
    return out


@lru_cache(64)
def _letter_table(alphabet: tuple[int, ...], roll: int, dimensions: int) -> np.ndarray:
    return np.stack([np.roll(_letter_vector(code, dimensions), roll) for code in alphabet] or [np.zeros(dimensions, np.int8)])


def text_vectors(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    out = bundle(texts, np.arange(len(texts)), len(texts), dimensions)
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=out, where=norms > 0)


def fit_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """The unit prototype of every language named in ``docs``; rows without language or letters are skipped."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, group = np.unique(np.array(batch.column(1).to_pylist(), str), return_inverse=True)
            for lang, v in zip(langs.tolist(), bundle(batch.column(0).to_pylist(), group, len(langs), dimensions), strict=True):
                sums[lang] = sums.get(lang, 0) + v.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "v"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    sums = (rows.mapInArrow(add_up, "lang string, v array<double>")
            .select("lang", F.posexplode("v").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x")))
    prototypes: dict[str, np.ndarray] = {}
    for lang, i, x in sums.collect():  # languages x dimensions numbers
        prototypes.setdefault(lang, np.zeros(dimensions))[i] = x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def closest(texts: list[str | None], prototypes: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The language of the closest prototype for each text, and the cosine with it, from 0 to 1."""
    names = [*prototypes, UNDETERMINED]
    matrix = np.stack([*prototypes.values()]).astype(np.float32) if prototypes else np.zeros((0, DIMENSIONS), np.float32)
    vectors = text_vectors([text or "" for text in texts], matrix.shape[1])
    cosines = np.column_stack([vectors @ matrix.T, np.full(len(vectors), -2, np.float32)])
    best = np.where(vectors.any(1), cosines.argmax(1), len(names) - 1)
    return [names[i] for i in best], np.clip(cosines[np.arange(len(best)), best].astype(np.float64), 0, 1)


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language, by :func:`identify`; all columns stay as they are.

    Without prototypes no language can be told apart, and every text with letters stays.
    """
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            if prototypes:
                kept = [lang != UNDETERMINED for lang in closest(texts, prototypes)[0]]
            else:
                kept = [any(map(str.isalpha, text or "")) for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score``, the cosine with that prototype (0 at least).

    ``und`` with score 0 stands for a text that is null or has no letters, and
    for every text when there are no prototypes.  Ties go to the first language
    in alphabetical order.  Other columns of ``docs`` are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, score = closest(batch.column(1).to_pylist(), prototypes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id's text: stable under any partitioning."""
    return F.crc32(F.col(id_col).cast("string")) % folds
