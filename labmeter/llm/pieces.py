"""Sample SentencePiece segmentations for subword regularisation, and decode them losslessly.

Encoding and decoding both run on Arrow batches, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.llm.batches import limit_batch_bytes, iter_text_slices
from labmeter.llm.documents import text_or_empty
from labmeter.llm.lattice import Vocabulary

ALPHA = 0.3

_TEXT_BYTES_PER_BATCH = 1 << 20


def decode_pieces(piece_ids: ColumnLike, vocabulary: Vocabulary) -> Column:
    """Decode the piece ids of any segmentation back to the original text, byte for byte.

    Null, control and unknown ids are skipped, and a null list decodes to an empty string.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode(as_column(piece_ids)).cast("string")


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = ALPHA,
    epoch: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, sampled ``piece_ids``, ``n_pieces`` and whether decoding is ``lossless``.

    ``alpha`` sharpens the distribution: at 0 all segmentations of the whole text are equally likely, and
    large values approach the single most probable one. A null or empty text has no pieces.

    The sample depends only on the row's id, its text and ``epoch``, so it is deterministic across reruns,
    retries and repartitioning, and each epoch resamples. Rows with the same id and text get the same sample,
    as do equal texts with a null id. Other columns are ignored, and empty input produces empty output.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                texts = batch["text"][row_slice]
                ids = vocabulary.sample(
                    texts, batch["seed"][row_slice].to_numpy(), alpha
                )
                lossless = pc.equal(vocabulary.decode(ids), texts.cast(pa.binary()))
                columns = [
                    batch["doc_id"][row_slice],
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    lossless,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "piece_ids", "n_pieces", "lossless"]
                )

    limit_batch_bytes(docs.sparkSession)
    seeded_docs = docs.select(
        F.col(id_col).alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
        F.xxhash64(F.lit(epoch), id_col).alias("seed"),
    )
    id_type = seeded_docs.schema["doc_id"].dataType.simpleString()
    return seeded_docs.mapInArrow(
        encode,
        f"doc_id {id_type}, piece_ids array<int>, n_pieces long, lossless boolean",
    )
