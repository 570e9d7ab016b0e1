"""Read a corpus directory: Parquet tables of documents, labels, embeddings and raw web pages."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Holdout(NamedTuple):
    """Holdout split of the documents where ``crc32(string(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Check whether the row's ``doc_id`` is in the holdout set. Null ids are never held out."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


@dataclass(frozen=True)
class Corpus:
    """Reader for the ``<table>.parquet`` tables in a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def training_labels(self, label_col: str, holdout: Holdout) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` aliased as ``label``, excluding the holdout set."""
        labels = self._read("labels").filter(~holdout.contains())
        return labels.select("doc_id", F.col(label_col).alias("label"))

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
