"""Language identification with one character model per language.

A text is assigned the language whose model gives the lowest cross-entropy, in bits per character. If that
value is higher than for nearly all held-out texts in the language, the text is *rejected*: it is probably
noise, or in a language that was not in the training data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike
from labmeter.llm.batches import limit_batch_bytes
from labmeter.llm.documents import sanitize_text
from labmeter.llm.entropy import LETTER, StoredModels
from labmeter.llm.kneser_ney import count_ngrams, estimate_ngram_probabilities
from labmeter.storage.scratch import create_local_df, materialize

UNDETERMINED = "und"
MAX_BROADCAST_PROBABILITIES = 4_000_000

_CALIBRATION_FOLDS = 20
_BINS_PER_BIT = 100
_INDEPENDENT_NGRAMS = 4
_MAX_BUFFERED_COUNTS = 1 << 19


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a model and a cross-entropy rejection threshold for each of the sorted ``languages``."""

    models: StoredModels
    thresholds: tuple[float, ...]

    @property
    def languages(self) -> tuple[str, ...]:
        return self.models.names

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        rejection_rate: float = 0.005,
        max_shipped: int = MAX_BROADCAST_PROBABILITIES,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageIdentifier:
        """Train on all n-grams of every labelled row whose text contains a letter, including duplicate rows.

        For calibration, a second set of models is trained with 5% of the texts held out, and each threshold
        is set to reject ``rejection_rate`` of the held-out texts. A language with too few held-out texts
        rejects nothing. ``max_shipped`` limits the probabilities sent to each task and does not affect results.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        limit_batch_bytes(docs.sparkSession)
        labelled_df = (
            docs.select(
                F.col(lang_col).cast("string").alias("lang"),
                sanitize_text(text_col).alias("text"),
            )
            .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
            .withColumn("spare", F.xxhash64("text") % _CALIBRATION_FOLDS == 0)
        )
        complete_flags = F.when(F.col("spare"), F.lit([True])).otherwise(
            F.lit([True, False])
        )
        counts_df = (
            labelled_df.mapInArrow(
                partial(_count_partition_ngrams, order),
                "lang string, spare boolean, gram binary, count long",
            )
            .withColumn("complete", F.explode(complete_flags))
            .groupBy("lang", "complete", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("model", F.struct("lang", "complete"))
        )
        ngrams_df = materialize(
            estimate_ngram_probabilities(counts_df, order).withColumns(
                {"complete": F.col("model.complete"), "model": F.col("model.lang")}
            )
        )
        full_models, calibration_models = (
            StoredModels.of(
                ngrams_df.where(predicate).drop("complete"), order, max_shipped
            )
            for predicate in ("complete", "NOT complete")
        )
        thresholds = _calibrate_rejection_thresholds(
            calibration_models, labelled_df.where("spare"), rejection_rate
        )
        return cls(
            full_models,
            tuple(thresholds.get(lang, math.inf) for lang in full_models.names),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        max_shipped: int = MAX_BROADCAST_PROBABILITIES,
    ) -> LanguageIdentifier:
        order, thresholds = spark.read.parquet(f"{path}/calibration").first()
        return cls(
            StoredModels.of(spark.read.parquet(f"{path}/grams"), order, max_shipped),
            tuple(thresholds),
        )

    def save(self, path: str) -> None:
        """Save the models to a new directory at ``path``, so :meth:`load` can restore them for other corpora."""
        ngrams_df = self.models.grams
        calibration_rows = [(self.models.order, list(self.thresholds))]
        ngrams_df.write.parquet(f"{path}/grams")
        schema = "order int, thresholds array<double>"
        create_local_df(ngrams_df.sparkSession, calibration_rows, schema).write.parquet(
            f"{path}/calibration"
        )

    def identify(
        self,
        docs: DataFrame,
        keep_cols: Sequence[ColumnLike] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Return ``keep_cols`` and the predicted ``language`` of the full text for every row, including duplicates.

        ``language`` is a struct of ``lang``, ``score``, ``cross_entropy`` and ``rejected``, and replaces any kept
        column with the same name. ``score`` is the tempered posterior of ``lang`` over the trained languages.
        Ties resolve to the first language in sorted order. If the text is null or has no letters, or no languages
        were trained, the result is ``und`` and rejected, with a score of 0 and a null cross-entropy.
        """
        texts_df = docs.select(
            F.struct(*keep_cols).alias("row"), sanitize_text(text_col).alias("text")
        )
        row_with_language = F.col("row").withField("language", self._language())
        return (
            self.models.cross_entropies(texts_df)
            .select(row_with_language.alias("row"))
            .select("row.*")
        )

    def _language(self) -> Column:
        min_entropy = F.array_min("cross_entropies")
        best_idx = F.coalesce(
            F.array_position("cross_entropies", min_entropy), F.lit(0)
        ).cast("int")
        # N-grams are highly correlated, so cap the effective sample size to avoid overconfidence on long mixed-language texts.
        sample_size = F.least(
            F.col("characters") / self.models.order, F.lit(_INDEPENDENT_NGRAMS)
        )
        normalizer = F.aggregate(
            "cross_entropies",
            F.lit(0.0),
            lambda acc, entropy: acc
            + F.pow(2.0, (min_entropy - entropy) * sample_size),
        )
        return F.struct(
            F.lit([UNDETERMINED, *self.languages])[best_idx].alias("lang"),
            F.when(best_idx > 0, 1 / normalizer).otherwise(0.0).alias("score"),
            min_entropy.alias("cross_entropy"),
            F.coalesce(
                min_entropy > F.lit([math.inf, *self.thresholds])[best_idx], F.lit(True)
            ).alias("rejected"),
        )


def _calibrate_rejection_thresholds(
    models: StoredModels, holdout_df: DataFrame, rejection_rate: float
) -> dict[str, float]:
    """Compute each language's threshold as a conformal quantile of its held-out cross-entropy histogram."""
    histogram = (
        models.cross_entropies(holdout_df.select(F.col("lang").alias("row"), "text"))
        .select(
            F.col("row").alias("lang"),
            F.ceil(F.array_min("cross_entropies") * _BINS_PER_BIT).alias("bin"),
        )
        .groupBy("lang", "bin")
        .count()
        .toArrow()
        .to_pandas()
    )
    thresholds = {}
    for lang, bins in (
        histogram[histogram["lang"].isin(models.names)]
        .dropna()
        .sort_values("bin")
        .groupby("lang")
    ):
        tail_bins = bins["bin"][
            bins["count"].cumsum() >= (bins["count"].sum() + 1) * (1 - rejection_rate)
        ]
        if len(tail_bins):
            thresholds[lang] = float(tail_bins.iloc[0]) / _BINS_PER_BIT
    return thresholds


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language and fold, pre-aggregating across batches until the buffer is full."""
    buffer = []
    for batch in batches:
        for (lang, is_holdout), group in (
            batch.select(["lang", "spare"]).to_pandas().groupby(["lang", "spare"])
        ):
            for counts in count_ngrams(
                batch["text"].take(group.index.to_numpy()).to_pylist(), order
            ):
                key_cols = {
                    "lang": pa.repeat(lang, len(counts)),
                    "spare": pa.repeat(bool(is_holdout), len(counts)),
                }
                buffer.append(
                    pa.table(
                        key_cols | {"gram": counts["gram"], "count": counts["count"]}
                    )
                )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
    keys = ["lang", "spare", "gram"]
    totals = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return (
        totals.select([*keys, "count_sum"])
        .rename_columns([*keys, "count"])
        .to_batches()
    )
