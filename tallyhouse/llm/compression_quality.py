"""Text quality from compression: good text is short to a compressor that has seen good text.

Two zstandard dictionaries are built, one from good and one from bad labelled text. A text is cut
into pieces, each compressed with either dictionary, so that the dictionaries and not the text's
own beginning decide its size. The normalised difference of the two sizes, with the share of the
text that is left, becomes a probability through a logistic curve fitted on labelled texts that
the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.llm.text_arrays import slices

PIECE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
FRAME_BYTES = 7  # a compressed piece's headers, which say nothing about the text
SCORE = "score"


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the curve from sizes to a probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressors(bad: bytes, good: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (bad, good):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=known, level=LEVEL, write_content_size=False,
                                             write_checksum=False, write_dict_id=False))
    return made


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]


def compressed_shares(text: str | None, bad: bytes, good: bytes) -> tuple[float, float]:
    """Normalised size difference (above 0: nearer to good text) and the smaller size's share of the text."""
    pieces = _pieces(text)
    with_bad, with_good = (sum(len(c.compress(p)) - FRAME_BYTES for p in pieces) for c in _compressors(bad, good))
    return ((with_bad - with_good) / (max(with_bad, with_good, 0) + 30),
            min(with_bad, with_good) / (sum(map(len, pieces)) + 30))


def _terms(shares: np.ndarray) -> np.ndarray:
    difference, left = shares[:, 0], shares[:, 1]
    return np.stack([np.ones(len(shares)), difference, difference * np.abs(difference), left, left * left,
                     np.minimum(left, 0.1)], axis=1)


def _fit_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression on the terms, found by Newton's method."""
    terms = _terms(shares)
    middle, spread = terms.mean(axis=0), terms.std(axis=0) + 1e-9
    middle[0], spread[0] = 0, 1
    scaled, weights = (terms - middle) / spread, np.zeros(terms.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-scaled @ weights))
        bend = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, scaled.T @ (labels - chance) - 0.1 * weights)
    plain = weights / spread
    plain[0] -= (weights[1:] * middle[1:] / spread[1:]).sum()
    return tuple(plain)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\x00" * 8


def fit(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id", text: str = "text",
        sample_texts: int = 4000, sample_pieces: int = 20_000) -> QualityModel:
    """Learn from labelled texts (`label` 1 good, 0 bad).

    The sample is bounded: up to `sample_texts` texts for the good dictionary, as many for the bad
    one and twice as many for the curve, drawn by a hash of the id. At most `sample_pieces` pieces
    of each kind reach the driver. Rows with a null label or id teach nothing. Where a class has
    no label at all, every text scores the share of good labels, or 0.5 without any.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).cast("int").alias("_label"))
             .withColumn("_draw", F.xxhash64("_id", F.lit("quality"))))
    for_curve = F.col("_draw") % 2 == 0
    draws = [known.where(~for_curve & (F.col("_label") == kind)).orderBy("_draw").limit(sample_texts) for kind in (0, 1)]
    draws.append(known.where(for_curve).orderBy("_draw").limit(2 * sample_texts))
    drawn = draws[0].unionByName(draws[1]).unionByName(draws[2])
    # The limits above bound the side that is sent to every task.
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(drawn), "_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for one, kind, draw in zip(*(part.column(c).to_pylist() for c in ("text", "_label", "_draw"))):
                pieces = _pieces(one)
                order = np.random.default_rng(draw % 2**63).random(len(pieces))
                yield pa.record_batch({"kind": pa.array([kind] * len(pieces), pa.int32()), "place": pa.array(order),
                                       "piece": pa.array(pieces, pa.binary())})

    pieces = texts.where(~for_curve).select("text", "_label", "_draw").mapInArrow(cut, "kind int, place double, piece binary")
    found = [[bytes(row.piece) for row in pieces.where(F.col("kind") == kind).orderBy("place", "piece").limit(sample_pieces).collect()]
             for kind in (0, 1)]
    bad, good = _dictionary(found[0]), _dictionary(found[1])

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shares = np.array([compressed_shares(one, bad, good) for one in part.column("text").to_pylist()])
            yield pa.record_batch({"kind": part.column("_label"), "difference": pa.array(shares[:, 0]), "rest": pa.array(shares[:, 1])})

    rows = texts.where(for_curve).select("text", "_label").mapInArrow(sizes, "kind int, difference double, rest double").collect()
    kinds = np.array([row.kind for row in rows], float)
    if not (found[0] and found[1] and 0 < kinds.mean() < 1):
        share = known.agg(F.avg("_label")).first()[0]
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return QualityModel(bad, good, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0, 0.0))
    return QualityModel(bad, good, _fit_curve(np.array([[row.difference, row.rest] for row in rows]), kinds))


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` with `score`: the probability from 0 to 1 that a text is good, read from all of it.

    Null and empty texts are scored as texts of no size; repeated rows score alike; a column named
    `score` is replaced, all others are kept.
    """
    docs = docs.drop(SCORE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            shares = np.array([compressed_shares(one, model.bad, model.good) for one in part.column(text).to_pylist()])
            chance = 1 / (1 + np.exp(-(_terms(shares) @ np.array(model.weights))))
            yield part.append_column(SCORE, pa.array(chance))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(SCORE, DoubleType())]))


HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def document_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """Every document's score, learnt from the labels of the documents that are not held out."""
    model = fit(docs, labels.where(f"NOT ({HELD_OUT})"), "quality")
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), SCORE,
                         (F.col(SCORE) >= accept).cast("int").alias("predicted"))
