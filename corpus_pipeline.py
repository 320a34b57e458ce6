"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmeter.llm import exact_dedup, mixing, pieces, queries, simhash, toxicity
from labmeter.storage.scratch import new_scratch_path, write_and_reload


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return simhash.drop_near_duplicates(docs, queries.NEAR_DEDUP_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source proportions."""
    return mixing.mix_sources(docs, queries.TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids using subword sampling."""
    return pieces.sample_segmentations(docs, queries.load_piece_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the scratch folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(
            stage(spark, docs, sf_dir), new_scratch_path(spark, name)
        )
    return docs
