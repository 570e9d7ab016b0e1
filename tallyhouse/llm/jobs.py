"""Jobs that run each operator on a full table in a corpus folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import settings
from tallyhouse.llm.corpus import Corpus, Holdout
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.minhash import SimilarityConfig, near_duplicates
from tallyhouse.llm.mixing import allocate_copies, cyclic_weights
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.personal_data import ENTITY_KINDS, find_personal_data
from tallyhouse.llm.quality import train_quality
from tallyhouse.llm.search import top_k
from tallyhouse.llm.tokenizing import tokenize_documents
from tallyhouse.llm.toxicity import ToxicityClassifier, train_toxicity
from tallyhouse.llm.training import Classifier, with_scores


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors per label at a 0.93 cosine threshold and flag each cluster's representative."""
    clusters = find_near_duplicate_vectors(
        Corpus(spark, folder).embeddings(), min_cosine=0.93
    )
    return clusters.withColumn("kept", F.expr("vec_id <=> component_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, quantizing to 1/64 steps."""
    quantize_expr = (
        "transform(embedding, x -> if(abs(x) < 1e15, floor(64 * double(x)), NULL))"
    )
    vectors = (
        Corpus(spark, folder)
        .embeddings()
        .selectExpr("vec_id", f"{quantize_expr} AS embedding")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    corpus = Corpus(spark, folder)
    labels = corpus.training_labels("quality", settings.QUALITY_HOLDOUT)
    return _predictions(
        corpus, train_quality(corpus.documents(), labels), settings.QUALITY_HOLDOUT
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        Corpus(spark, folder).pages().select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the mix under the production weights."""
    weights = cyclic_weights(settings.SOURCE_WEIGHTS)
    return allocate_copies(
        Corpus(spark, folder).documents(), weights, settings.MAX_COPIES
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% five-word shingle overlap and flag each cluster's representative."""
    clusters = near_duplicates(
        Corpus(spark, folder).documents(), SimilarityConfig(percent=85)
    )
    return clusters.withColumn("kept", F.expr("doc_id <=> component_id"))


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence name positions (the base findings) and all detected licences."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licences(Corpus(spark, folder).documents())
    return scanned.selectExpr(
        "*", "filter(matches, match -> match.verbatim) AS names"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        f"{build_labels_expr('names')} AS base_labels",
        f"{build_labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII entity counts by kind, entity span hash, and all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(Corpus(spark, folder).documents()).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a position in the training sequences."""
    return packing_manifest(Corpus(spark, folder).documents())


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each chunk's token ids with a checksum."""
    length = settings.SEQUENCE_LENGTH
    end_id = settings.END_OF_DOCUMENT
    chunks = tokenize_documents(
        docs, settings.tokenizer_file(), length, end_id, settings.respell
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), length
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    corpus = Corpus(spark, folder)
    return _predictions(
        corpus, train_toxicity_from_corpus(corpus), settings.TOXICITY_HOLDOUT
    )


def train_toxicity_from_corpus(corpus: Corpus) -> ToxicityClassifier:
    """Train a toxicity classifier on the corpus's training labels."""
    labels = corpus.training_labels("toxic", settings.TOXICITY_HOLDOUT)
    return train_toxicity(corpus.documents(), labels)


def _predictions(corpus: Corpus, model: Classifier, holdout: Holdout) -> DataFrame:
    predicted = (F.col("score") >= settings.DECISION_THRESHOLD).cast("int")
    return with_scores(corpus.documents().select("doc_id", "text"), model).select(
        "doc_id",
        holdout.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
