"""Toxicity scores from a linear model over character n-grams.

Each n-gram counts once per text, scaled by its naive Bayes log-count ratio:
how much likelier it is in toxic than in other texts.  A logistic regression
over the scaled features gives the score.  Ratios and regression are fitted on
different labelled rows, so chance ratios of rare n-grams earn no weight.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus

#: Lengths of the n-grams, in UTF-8 bytes of the lower-cased text.
LENGTHS = (4, 5)
TABLE_BITS = 20
#: Labelled rows used at most: those with the lowest hash of their id.
SAMPLE_ROWS = 16_000
#: One in this many of them fits the regression; the others give the ratios.
REGRESSION_FOLD = 4
#: Pseudo-texts, toxic in the usual proportion, that pull each ratio towards none.
SMOOTHING = 10.0
#: N-grams in fewer texts, or with a smaller ratio, are no features.
LEAST_TEXTS = 4
LEAST_RATIO = 1.0
PENALTY = 1e-3
STEPS = 400
#: Texts whose n-grams are looked up at once hold about this many bytes; each byte takes some fifty more.
TEXT_BYTES = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclasses.dataclass
class Model:
    """Scaled weights by n-gram hash, and the score of a text without any feature."""

    weights: np.ndarray
    bias: float


def _ngrams(data: np.ndarray, offsets: np.ndarray):
    """For each length: the table index of the n-gram at each byte, and whether a text holds all of it."""
    text = _LOWER[data].astype(np.uint64)
    code = text
    for length in range(2, max(LENGTHS) + 1):
        if len(text) < length:
            return
        code = (code[:-1] << np.uint64(8)) | text[length - 1:]
        if length in LENGTHS:
            inside = np.ones(len(code), bool)
            for back in range(1, length):
                cut = offsets - back
                inside[cut[(cut >= 0) & (cut < len(code))]] = False
            yield (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS), inside


def _present(block: pa.RecordBatch, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and table index of each ``wanted`` n-gram present in each text, once."""
    data, offsets = corpus.text_bytes(block.column("text"))
    found = [np.empty(0, np.int64)]
    for index, inside in _ngrams(data, offsets):
        at = np.flatnonzero(wanted[index] & inside)
        rows = np.searchsorted(offsets, at, "right") - 1
        found.append(rows << TABLE_BITS | index[at].astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


def _features(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id``, ``toxic`` and the ``features`` present in each text."""
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def extract(block: pa.RecordBatch) -> pa.RecordBatch:
        row, index = _present(block, np.unpackbits(shared.value).astype(bool))
        ends = np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(index.astype(np.int32)))
        return pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("toxic"), lists],
                                          ["doc_id", "toxic", "features"])

    return corpus.map_blocks(rows.select("doc_id", "toxic", "text"), extract, "doc_id bigint, toxic int, features array<int>", size=TEXT_BYTES)


def _regression(features: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Weights of the scaled features, by gradient descent on the logistic loss.

    Each weight has a step of its own (Adam), as long texts hold thousands of
    features and short ones a few.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns, local = np.unique(np.concatenate([*features, np.empty(0, np.int32)]), return_inverse=True)
    scale = ratios[columns.astype(int)]
    values = scale[local]
    weights = np.append(np.zeros(len(columns)), bias)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, values * weights[local], len(features)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(local, values * error[rows], len(columns)) / len(toxic)
                          + PENALTY * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8) / (1 + step / 100)
    out = np.zeros(len(ratios))
    out[columns.astype(int)] = weights[:-1] * scale
    return out, float(weights[-1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``docs`` that ``labels`` marks ``toxic`` 0 or 1; both need ``doc_id``.

    Rows with a null id or label are ignored, and null texts read as empty.
    Without labels every text scores one half.  At most ``SAMPLE_ROWS`` rows
    are used, and the driver holds one weight per table entry.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(order, "doc_id").limit(SAMPLE_ROWS))
    rows = corpus.stored(corpus.texts(docs).join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(REGRESSION_FOLD)) == 0
    size = 1 << TABLE_BITS
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 1) / (total + 2)
    counts = (_features(rows.where(~fold), np.ones(size, bool)).select("toxic", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
              .where(F.col("n") >= LEAST_TEXTS).toPandas())
    toxic_texts = counts.toxic.to_numpy(float) + SMOOTHING * share
    other_texts = counts.n.to_numpy(float) - counts.toxic.to_numpy(float) + SMOOTHING * (1 - share)
    ratios = np.zeros(size)
    ratios[counts.feature.to_numpy(int)] = np.log(toxic_texts / other_texts) - np.log(share / (1 - share))
    ratios[np.abs(ratios) < LEAST_RATIO] = 0
    fitted = _features(rows.where(fold), ratios != 0).select("toxic", "features").toPandas()
    if not len(fitted):
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    weights, bias = _regression([np.asarray(f) for f in fitted.features], fitted.toxic.to_numpy(float), ratios,
                                float(np.log(share / (1 - share))))
    return Model(weights.astype(np.float32), bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each text, from all of the text.

    Null and empty texts get the score of a text without features; repeated
    rows are scored each.  No row is moved between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(block: pa.RecordBatch) -> pa.RecordBatch:
        weights = shared.value.weights
        row, index = _present(block, weights != 0)
        margin = np.bincount(row, weights[index], block.num_rows) + shared.value.bias
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return corpus.map_blocks(corpus.texts(docs), apply, "doc_id bigint, score double", size=TEXT_BYTES)


def fold(folds: int) -> Column:
    """The fold of a row, by the checksum of its ``doc_id``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text with a model that has not seen the labels of one fold in five."""
    model = train(docs, labels.where(fold(5) != 0))
    return score(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
