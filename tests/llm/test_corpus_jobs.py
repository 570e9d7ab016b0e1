"""Tests for all corpus jobs and the pipeline, on a sample corpus and an empty corpus."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import jobs, settings
from tallyhouse.llm.corpus import Corpus
from tallyhouse.operators.staging import stage
from tallyhouse.specs import load_spec
from tests.helpers import assert_rows, get_sample_data_dir
from tests.llm.made_up import documents, split_words
from tests.llm.test_personal_data import find_entities_reference

TABLES = ("documents", "labels", "embeddings", "pages")


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_dir("sf0.01")


def run_query(sql: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    "job", ["embedding_duplicates", "nearest_vectors", "document_duplicates"]
)
def test_job_matches_reference_sql(spark, folder, job):
    assert_rows(getattr(jobs, job)(spark, folder), run_query(load_spec(job), folder))


@pytest.mark.parametrize(
    ("job", "label"), [("quality_scores", "quality"), ("toxicity_scores", "toxic")]
)
def test_predicts_held_out_labels(spark, folder, job, label):
    true_labels = dict(run_query(f"SELECT doc_id, {label} FROM labels", folder))
    held_out = [
        row for row in getattr(jobs, job)(spark, folder).collect() if row.held_out
    ]
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in held_out
            if true_labels.get(row.doc_id) == value
        ]
        assert sum(correct) >= 0.8 * len(correct) > 0


def test_training_excludes_held_out_labels(spark, folder):
    holdout = settings.TOXICITY_HOLDOUT
    assert (
        Corpus(spark, folder)
        .training_labels("toxic", holdout)
        .filter(holdout.contains())
        .isEmpty()
    )


def test_empty_input_produces_empty_output(spark, folder, tmp_path):
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(Path(folder, name)).empty_table(), tmp_path / name
        )
    all_jobs = [
        corpus_pipeline.run,
        jobs.document_duplicates,
        jobs.embedding_duplicates,
        jobs.nearest_vectors,
        jobs.quality_scores,
        jobs.page_texts,
        jobs.source_mix,
        jobs.licence_findings,
        jobs.personal_data_findings,
        jobs.toxicity_scores,
        jobs.packed_pieces,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), all_jobs)
        )


def test_each_pipeline_stage_takes_effect(spark, folder):
    edge_case_df = documents(
        spark, [(None, None), (-1, ""), (-2, "said twice"), (-2, "said twice")]
    )
    docs_df = (
        Corpus(spark, folder)
        .documents()
        .union(edge_case_df)
        .selectExpr("*", "1 AS score", "2 AS row")
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, folder))
        outputs.append(docs_df.collect())
    non_toxic, deduped, redacted, mixed, packed = outputs

    toxic_labels = dict(run_query("SELECT doc_id, toxic FROM labels", folder))
    remaining_labels = [
        toxic_labels[row.doc_id] for row in non_toxic if row.doc_id in toxic_labels
    ]
    assert remaining_labels.count(1) <= 0.15 * sum(toxic_labels.values())
    assert remaining_labels.count(0) >= 0.97 * list(toxic_labels.values()).count(0)
    assert set(deduped) < set(non_toxic) and len({row.text for row in deduped}) == len(
        deduped
    )
    assert {row.text for row in deduped if not find_entities_reference(row.text)} <= {
        row.text for row in redacted
    }
    assert len(redacted) == len(deduped) and not any(
        find_entities_reference(row.text) for row in redacted
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert set(mixed) < set(redacted) and words_after == pytest.approx(
        words_before, rel=0.03
    )
    assert_rows(
        [(row.doc_id,) for row in packed if row.piece == 0],
        [(row.doc_id,) for row in mixed],
    )
