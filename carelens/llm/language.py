"""Language identification by string kernels.

Two texts are alike as far as they share short byte sequences (a blended spectrum of one to
four bytes, each counted as present or absent).  Kernel ridge regression, one language
against the rest, is fitted on a bounded sample with Nystroem landmarks; scoring is a
matrix product per batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 4
SLOTS = 1 << 15
UNKNOWN = "und"
BATCH_TEXTS, BATCH_BYTES = 64, 1 << 20
# Texts that are lower-cased at a time.
ROWS_TOGETHER = 1000
LANGUAGE_PARTS = 16
_FACTORS = np.random.default_rng(31).integers(1, 2**31, LONGEST, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def presence(texts: pa.Array):
    """For every batch of texts: its range of rows and a 0/1 matrix of the byte sequences present."""
    texts = pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    if not len(texts):
        return
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + BATCH_BYTES, side="right")) - 1
        high = min(max(high, low + 1), low + BATCH_TEXTS)
        data = content[offsets[low]:offsets[high]].astype(np.uint32)
        row = np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1]))
        found = np.zeros((high - low, SLOTS), dtype=np.float32)
        code = np.zeros(len(data), dtype=np.uint32)
        for n in range(min(LONGEST, len(data))):
            code = code[:len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
            inside = row[:len(code)] == row[n:]
            slot = (code * _FACTORS[n]) >> np.uint32(17)
            found[row[:len(code)][inside], slot[inside]] = 1
            code = code[:-1] if n + 1 < len(data) else code
        yield low, high, found
        low = high


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of every text."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts) if self.languages else 0, ROWS_TOGETHER):
            self._predict(texts.slice(at, ROWS_TOGETHER), names, scores, at)
        return names, scores

    def _predict(self, texts: pa.Array, names: list[str], scores: np.ndarray, at: int) -> None:
        """Fill in the results of ``texts``, whose first one has place ``at``."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        for low, high, found in presence(texts):
            kernel = _unit(found) @ self.weights
            best = kernel.argmax(1)
            for row in np.flatnonzero(letters[low:high]).tolist():
                names[at + low + row] = self.languages[best[row]]
                scores[at + low + row] = min(max(float(kernel[row, best[row]]), 0.0), 1.0)


def fit_languages(labelled: DataFrame, per_language: int = 400, landmarks: int = 300, ridge: float = 0.1,
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, those with the least text hashes.

    Rows without text or language teach nothing.  Only the sampled texts' presence bits (4 kB
    each) reach the driver.  Without any labelled text the model answers ``und`` to everything.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    drawn = rows.select("lang", F.xxhash64("text").alias("draw")).distinct()
    # Ranking parts of a language first leaves few rows to rank of one that holds most texts.
    for part in (F.pmod("draw", F.lit(LANGUAGE_PARTS)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy("draw")
        drawn = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    sample = (rows.withColumn("draw", F.xxhash64("text")).join(F.broadcast(drawn), ["lang", "draw"])
              .select("lang", "draw", "text").mapInArrow(_presence_bits, "lang string, draw bigint, bits binary")
              .dropDuplicates(["lang", "draw"]).orderBy("draw", "lang").collect())
    if not sample:
        return LanguageModel([], np.zeros((SLOTS, 0), dtype=np.float32))
    languages = sorted({row["lang"] for row in sample})

    def unpacked(some):
        return _unit(np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in some), dtype=np.uint8).reshape(len(some), -1),
                                   axis=1).astype(np.float32))

    # Rows are in the order of their hashes, so the first ones are a random choice.
    marks = unpacked(sample[:landmarks])
    kernel = np.concatenate([unpacked(sample[i:i + 200]) @ marks.T for i in range(0, len(sample), 200)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    root = vectors[:, useful] / np.sqrt(values[useful])
    features = kernel @ root
    wanted = np.array([[row["lang"] == name for name in languages] for row in sample], dtype=np.float64)
    fitted = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ wanted)
    # A text's kernel with the landmarks times their coefficients is one product with this matrix.
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def _presence_bits(batches):
    for batch in batches:
        for low, high, found in presence(batch.column("text")):
            bits = [row.tobytes() for row in np.packbits(found.astype(bool), axis=1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(low, high - low) for c in ("lang", "draw")),
                                              pa.array(bits, pa.binary())], names=["lang", "draw", "bits"])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row; columns of these names are replaced.

    Only the text decides.  A null text or one without any letter is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "lang_score")

    # Only the text crosses to Python; Spark keeps the other columns.
    @F.arrow_udf("lang_pred string, lang_score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "lang_score"])

    return docs.select("*", predicted(text_col).alias("_language")).select(*docs.columns, "_language.*")
