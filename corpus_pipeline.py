"""Pipeline that transforms raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, redact PII, resample sources by weight,
and pack the result into sequences. Each stage's output is written as Parquet to the shared
checkpoint directory and read back as the next stage's input.

Every stage accepts nulls in any column and treats null text as empty. Identical rows are handled
as ordinary duplicates. Extra columns, whatever their names, pass through all stages but the last.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs, minhash, mixing, personal_data, settings, toxicity
from tallyhouse.llm.corpus import Corpus
from tallyhouse.operators.staging import release, stage, temporary_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    model = jobs.train_toxicity_from_corpus(Corpus(spark, sf_dir))
    return toxicity.drop_toxic(docs, model, settings.DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster at 80% shingle similarity, plus all with no words."""
    return minhash.drop_near_duplicates(
        docs, minhash.SimilarityConfig(percent=80, width=5)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII from each document. Documents without PII are returned unchanged."""
    return personal_data.sanitize(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving ids and dropping those with no words."""
    return mixing.mix(
        docs, mixing.cyclic_weights(settings.SOURCE_WEIGHTS), settings.MAX_COPIES
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each row's chunks, including copies and empty texts."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces no rows."""
    docs = Corpus(spark, sf_dir).documents()
    for _, transform in STAGES:
        with temporary_stages() as keep:
            staged_df = keep(stage(transform(spark, docs, sf_dir)))
        release(docs)
        docs = staged_df
    return docs
