"""Fit a small model on a single executor, using a bounded sample of labelled documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from clipshelf.llm.frames import use_small_batches
from clipshelf.operators.joins import lookup

Model = dict[str, np.ndarray]
"""A fitted model as a dict of named arrays. Can be saved with ``numpy.savez``."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the model's arrays in place."""

    def __init__(self, model: Model) -> None:
        self._model = model
        self._means = {name: np.zeros_like(values) for name, values in model.items()}
        self._squares = {name: np.zeros_like(values) for name, values in model.items()}
        self._steps = 0

    def step(self, gradients: Model, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            self._model[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _select_within_budget(sizes: pa.Table, max_bytes: int) -> pa.Table:
    """Greedily select distinct texts in hash order within ``max_bytes``, keeping the highest label of each."""
    selected = {}
    for row in sorted(
        sizes.to_pylist(),
        key=lambda row: (row["text_hash"], -row["label"], row["doc_id"]),
    ):
        if row["size"] <= max_bytes and row["text_hash"] not in selected:
            max_bytes -= row["size"]
            selected[row["text_hash"]] = row
    return pa.Table.from_pylist(list(selected.values()), sizes.schema)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of the labelled documents with the lowest id hashes.

    Selection uses text sizes rather than contents, so at most ``max_bytes`` of text is shuffled to the training task.
    """
    texts = docs.select(
        "doc_id", coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label in (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = (
        lookup(valid_labels, texts.select("doc_id").distinct(), ["doc_id"], "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sizes = texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "label")
    sizes = sizes.agg(
        F.min("text_hash").alias("text_hash"),
        expr("min_by(octet_length(text), text_hash) as size"),
    )
    selected = docs.sparkSession.createDataFrame(
        _select_within_budget(sizes.toArrow(), max_bytes)
    )
    return (
        texts.join(broadcast(selected), ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id"])
        .select("label", "text")
    )


def _read_sample(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct texts of a sorted sample and the first label of each."""
    sample = pa.concat_batches(list(batches))
    _, first_idx = np.unique(
        sample["text"].dictionary_encode().indices, return_index=True
    )
    return sample["text"].take(first_idx), sample["label"].to_numpy()[first_idx].astype(
        bool
    )


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Array, np.ndarray], Model],
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Fit a model on a deterministic sample of at most ``max_rows`` full texts, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, or without a matching document, are
    ignored. Ids and texts are deduplicated, keeping the highest label. The sample always includes the empty text
    with label 0, so a model is returned even when there are no labels.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(*_read_sample(batches))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "name": name,
                    "kind": values.dtype.str,
                    "shape": values.shape,
                    "content": values.tobytes(),
                }
                for name, values in model.items()
            ]
        )

    use_small_batches(docs.sparkSession)
    serialized_arrays = (
        _sample_labelled_docs(docs, labels, max_rows, max_bytes)
        .unionByName(docs.sparkSession.sql("select 0 as label, '' as text"))
        .repartition(1)
        .sortWithinPartitions(xxhash64("text"), desc("label"))
        .mapInArrow(
            fit_partition, "name string, kind string, shape array<long>, content binary"
        )
        .collect()
    )
    return {
        name: np.frombuffer(content, dtype).reshape(shape)
        for name, dtype, shape, content in serialized_arrays
    }
