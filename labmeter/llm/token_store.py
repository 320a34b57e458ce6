"""ORC storage for a tokenized corpus.

The files contain one row per document, sorted by ascending id. ORC stores the token ids of a stripe as
one run-length encoded integer stream, and stripes can be read in parallel. Row indexes and Bloom
filters on the document id let a lookup skip all but a few hundred rows using only metadata.

Each row stores its token offset within its shard, and the small ``shards`` table stores each shard's
start offset. Global token offsets therefore need neither a second pass nor a global window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.llm.batches import limit_batch_bytes, lengths_to_offsets, iter_text_slices
from labmeter.llm.documents import sanitize_text
from labmeter.llm.token_ids import broadcast_encoder

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"
_TEXT_BYTES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. ``rows_per_index_entry`` is the row group size, the smallest unit a lookup reads."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
            # This format version uses the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int | None,
        layout: OrcLayout = OrcLayout(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenStore:
        """Tokenize each text in full, append ``end_id``, and write the token ids to a new ``folder``.

        Null texts are treated as empty and produce only the end id. Null ids sort first, ties on id are
        broken by text hash, and duplicate rows are preserved. Other columns are ignored, and empty
        input produces an empty store.
        """
        spark = docs.sparkSession
        limit_batch_bytes(spark)
        sort_keys = ["doc_id", F.xxhash64("text")]
        tokens = (
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"),
                sanitize_text(text_col).alias("text"),
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(
                    _encode_shard, broadcast_encoder(spark, tokenizer_path, end_id)
                ),
                _TOKENS_SCHEMA,
            )
        )
        tokens.write.options(**layout.options()).orc(f"{folder}/tokens")

        store = cls(spark, folder)
        shard_sizes = (
            store._tokens()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.select(
            "shard", shard_start.alias("shard_start"), "shard_tokens"
        ).write.orc(f"{folder}/shards")
        return store

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

        Predicates on ``doc_id`` are pushed down to the ORC indexes before any token ids are decoded.
        """
        # There is one shard per write task, so the broadcast size does not grow with the row count.
        shards = F.broadcast(
            self.spark.read.schema(_SHARDS_SCHEMA).orc(f"{self.folder}/shards")
        )
        start = F.col("shard_start") + F.col("shard_offset")
        return (
            self._tokens()
            .join(shards, "shard")
            .select("doc_id", start.alias("start"), "n_tokens", "ids")
        )

    def look_up(self, doc_ids: Iterable[int]) -> DataFrame:
        """Look up documents by id, pruning row groups with min/max statistics and Bloom filters."""
        return self.read().where(F.col("doc_id").isin(list(doc_ids)))

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(f"{self.folder}/tokens")


def _encode_shard(
    encode: Callable[[pa.Array], pa.ListArray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    next_offset = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids = encode(batch["text"][row_slice])
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            offsets = next_offset + lengths_to_offsets(lengths)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": np.full(len(ids), shard, dtype=np.int32),
                    "shard_offset": offsets[:-1],
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )
