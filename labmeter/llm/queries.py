"""Queries that run the corpus operators, each taking a Spark session and a corpus directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
Each query processes its entire table and returns one auditable row per input row. Intermediate files
are written to the scratch directory.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.llm import exact_dedup, mixing, neighbours, pieces, pii, simhash, toxicity
from labmeter.llm.language import LanguageIdentifier
from labmeter.llm.lattice import Vocabulary
from labmeter.llm.subwords import SubwordModel
from labmeter.llm.token_ids import tokenizer_file
from labmeter.llm.token_store import TokenStore
from labmeter.llm.warc import Archives
from labmeter.storage.scratch import new_scratch_path

NEAR_DEDUP_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=3, seed=42)
TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), budget=1.0, max_repeats=3
)

_WORD_TOKENIZER = "word_bpe_49k.json"
_PIECE_MODEL = "piece_bpe_32k.model"
_END_ID = 2
_AUDITED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_toxicity_model(docs: DataFrame, folder: str) -> SubwordModel:
    """Train a toxicity model on the corpus labels, holding out a quarter for evaluation."""
    train_labels = read_table(docs.sparkSession, folder, "labels").where(
        ~_in_fold(2, of=4)
    )
    return toxicity.train_toxicity_model(docs, train_labels)


def load_piece_vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(_PIECE_MODEL))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    score = toxicity.score_toxicity("text", build_toxicity_model(docs, folder))
    scored = docs.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicate them, and return each page's final record metadata."""
    crawl = Archives.write(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "crawl")
    )
    archives = crawl.deduplicate(
        new_scratch_path(spark, "archives"), min_bytes=100
    ).rescan()
    return archives.resolve().select(
        F.col("capture_id").alias("page_id"),
        "original.payload_bytes",
        F.col("original.payload_sha256").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.capture_id")).alias(
            "refers_to"
        ),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store, then read it back to return each document's offset, length and checksum."""
    docs = read_table(spark, folder, "documents")
    store = TokenStore.write(
        docs,
        new_scratch_path(spark, "tokens"),
        tokenizer_file(_WORD_TOKENIZER),
        _END_ID,
    )
    checksum = F.arrow_udf(_crc32_of_ids, "long")
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained for that group."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(
        read_table(spark, folder, "documents"), NEAR_DEDUP_CONFIG
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text and flag whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageIdentifier.train(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "language.*"
    ).withColumnRenamed("lang", "lang_pred")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one SentencePiece segmentation per document and verify it by decoding."""
    return pieces.sample_segmentations(
        read_table(spark, folder, "documents"), load_piece_vocabulary()
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four unconditionally detected kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _AUDITED_KINDS
        ],
        F.sha2(format_spans(filter_spans(*_AUDITED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's size and target."""
    return mixing.plan_mix(read_table(spark, folder, "documents"), TRAINING_MIX)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so other tools can reproduce the split. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )
