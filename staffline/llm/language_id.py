"""Identify the language of texts with a sparse multinomial logistic regression.

Features are character n-grams, hashed to a fixed number of columns and
weighted by TF-IDF with document frequencies of all labelled texts. The model
is trained with follow-the-regularised-leader, whose elastic-net penalties keep
most weights at zero, and its confidence is calibrated with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from staffline.llm.words import U64, slices

COLUMN_BITS = 15
COLUMNS = 1 << COLUMN_BITS
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Columns and counts of the text's n-grams of one to three characters."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64) + U64(1)
    one = c * _FACTORS[0]
    two = one[:-1] + c[1:] * _FACTORS[1]
    three = two[:-1] + c[2:] * _FACTORS[2]
    shift = U64(64 - COLUMN_BITS)
    counts = np.bincount((np.concatenate([one, two, three]) >> shift).astype(np.int64), minlength=COLUMNS)
    columns = np.flatnonzero(counts)
    return columns, counts[columns]


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    columns, counts = _ngram_counts(text)
    values = (1 + np.log(counts)) * idf[columns]
    return columns, values / np.linalg.norm(values)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per column, with the number of texts in one more column."""
    found = np.zeros(COLUMNS + 1, np.int64)
    for batch in slices(batches, "text"):
        for text in batch.column("text").to_pylist():
            found[_ngram_counts(text)[0]] += 1
            found[COLUMNS] += 1
    columns = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(columns), pa.array(found[columns])], names=["column", "n"])


def _sample_features(idf: np.ndarray):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [_tf_idf(text, idf) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([c.astype(np.int32) for c, _ in rows], pa.list_(pa.int32())),
                 pa.array([v.astype(np.float32) for _, v in rows], pa.list_(pa.float32()))],
                names=["lang", "columns", "values"])
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int, l1: float, l2: float,
           rate: float = 1.0, beta: float = 1.0) -> np.ndarray:
    """Weights of each column and class, one row at a time with per-weight learning rates."""
    z, n = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / rate + l2)

    for _ in range(epochs):
        for label, columns, values in rows:
            w = weights(z[columns], n[columns])
            error = _softmax(values @ w)
            error[label] -= 1
            g = np.outer(values, error)
            more = n[columns] + g * g
            z[columns] += g - (np.sqrt(more) - np.sqrt(n[columns])) / rate * w
            n[columns] = more
    return weights(z, n)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels of unseen texts most likely."""
    options = np.geomspace(0.02, 20, 60)
    if not len(labels):
        return 1.0
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


@dataclass
class LanguageClassifier:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def fit(spark: SparkSession, documents: DataFrame, text: str = "text", lang: str = "lang",
        sample_by: str = "doc_id", per_language: int = 600, epochs: int = 3,
        l1: float = 0.01, l2: float = 0.1) -> LanguageClassifier:
    """Train on labelled texts; rows without a label or without letters are left out.

    Document frequencies come from all labelled texts. The weights are trained
    on at most ``per_language`` texts of each language, picked by a hash of the
    column ``sample_by``; every fifth of them serves to calibrate instead.
    """
    labelled = (documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                                 F.xxhash64(sample_by).alias("draw"))
                .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    frequencies = (labelled.select("text").mapInArrow(_document_frequencies, "column bigint, n bigint")
                   .groupBy("column").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(COLUMNS + 1)
    found[frequencies["column"].to_numpy(np.int64)] = frequencies["n"].to_numpy(np.float64)
    idf = np.log((1 + found[COLUMNS]) / (1 + found[:COLUMNS])) + 1

    # Thin out large languages first, so that the ordering never gathers many texts of one.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()
    shares = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], 2.0 * per_language / r["n"])))
    few = labelled.where(F.pmod("draw", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30)) if sizes else labelled
    drawn = Window.partitionBy("lang").orderBy("draw", "text")
    sample = (few.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= per_language)
              .select("lang", "text").mapInArrow(_sample_features(idf),
                                                 "lang string, columns array<int>, values array<float>").toPandas())
    languages = sorted(sample["lang"].unique())
    rows = [(languages.index(a), np.asarray(b), np.asarray(c, np.float64))
            for a, b, c in zip(sample["lang"], sample["columns"], sample["values"], strict=True)]
    # A fixed order that does not depend on how the sample was dealt out, languages mixed.
    rows.sort(key=lambda r: (len(r[1]) * 7919 % 1009, r[0], r[2].sum()))
    weights = _train([r for i, r in enumerate(rows) if i % 5], len(languages), epochs, l1, l2)
    unseen = rows[::5] if len(rows) >= 20 else []
    logits = np.array([v @ weights[c] for _, c, v in unseen])
    return LanguageClassifier(languages, idf, weights, _temperature(logits, np.array([r[0] for r in unseen], int)))


def _with_field(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Batches with a field of one of their structs as the column ``__text``, which shares its memory."""
    column, field = path.split(".", 1)
    for batch in batches:
        yield batch.append_column("__text", batch.column(column).field(field))


def _predict(model, passed: list[tuple[str, pa.DataType]], inside: str | None):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in slices(_with_field(batches, inside) if inside else batches, "__text"):
            names, scores = [], []
            for text in batch.column("__text").to_pylist():
                if not m["languages"] or not _has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                columns, values = _tf_idf(text, m["idf"])
                p = _softmax(values @ m["weights"][columns] / m["temperature"])
                names.append(m["languages"][int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).cast(t) for i, (_, t) in enumerate(passed)), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], names=[*(n for n, _ in passed), "lang_pred", "score"])
    return predict


def predict(spark: SparkSession, model: LanguageClassifier, documents: DataFrame, keep: list[Column],
            text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and its calibrated probability ``score``.

    A null text and one without letters get ``und`` and 0, and so does every
    text if there was nothing to learn from. Only the text decides. If a kept struct
    holds it, name it as ``struct.field``: then tasks get it once, not twice.
    """
    rows = documents.select(*keep)
    kept, inside = rows.schema.fields, text if "." in text else None
    if not inside:
        rows = documents.select(*keep, F.col(text).alias("__text"))
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    passed = [(f.name, to_arrow_type(f.dataType)) for f in kept]
    return rows.mapInArrow(_predict(spark.sparkContext.broadcast(vars(model)), passed, inside), schema)
