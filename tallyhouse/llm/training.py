"""Shared text classifier utilities for bounded training samples and DataFrame scoring."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import configure_executors, make_text_udf
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import stage


class Classifier(Protocol):
    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function mapping texts to probabilities of label 1, for use within one task."""


def fit_in_task[Model](
    sample: DataFrame, fit: Callable[[list[str], np.ndarray], Model]
) -> Model:
    """Run ``fit(texts, labels)`` on :func:`sample_labelled_docs` output in one task to save driver memory."""

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        labels = np.array([label for _, _, label in rows], np.int64)
        yield pa.record_batch(
            {"model": [pickle.dumps(fit([text for _, text, _ in rows], labels))]}
        )

    configure_executors(sample.sparkSession)
    model_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit([], np.zeros(0, np.int64))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample with columns ``draw``, untruncated ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Each class gets half of ``max_rows`` and
    ``max_bytes``. Rows are selected by a hash of their id, so sampling is deterministic. Null ids,
    labels and texts are excluded, as are ids with conflicting labels and texts larger than
    ``max_bytes // 16``. Identical texts are deduplicated within each class.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .selectExpr("doc_id", "label", "xxhash64(doc_id) AS draw")
    )
    sampled_labels = union_all(
        [
            valid_labels.filter(f"label = {label}").orderBy("draw").limit(max_rows // 2)
            for label in (0, 1)
        ]
    )
    eligible_docs = docs.select("doc_id", "text").filter(
        f"octet_length(text) <= {max_bytes // 16}"
    )
    texts = stage(
        eligible_docs.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
            "label",
            "draw",
            "xxhash64(text) AS key",
            "octet_length(text) AS bytes",
            "text",
        )
    )
    # Apply the byte limit using only the sizes, so no task holds more text than is returned.
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("draw", "key")
    )
    sizes = texts.groupBy("label", "key", "bytes").agg(F.min("draw").alias("draw"))
    selected_keys = (
        sizes.orderBy("draw", "key")
        .limit(max_rows)
        .withColumn("bytes", cumulative_bytes)
    )
    selected_keys = F.broadcast(selected_keys.filter(f"bytes <= {max_bytes // 2}"))
    sample = texts.join(selected_keys, ["label", "draw", "key"], "semi")
    return sample.select("draw", "text", "label").distinct()


def with_scores(
    docs: DataFrame, model: Classifier, output_col: str = "score"
) -> DataFrame:
    """Add the model's predicted probability for each row's full ``text``, without a shuffle.

    Null text is scored as empty text, duplicate rows get the same score, and other columns pass
    through unchanged. An existing ``output_col`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda: broadcast_model.value.scorer(), "double"
    )
    return docs.withColumn(output_col, score_udf("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
