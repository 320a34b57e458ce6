"""Delivery status per tenant and window, derived from the destination's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.functions.numbers import default_zero
from labmeter.functions.replies import parse_acknowledgement

DELIVERY_KEY = ["run_id", "fqdn", "window_start", "window_end"]


def deliveries(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts by delivery. A delivery succeeds if every chunk was accepted at least once."""
    chunks = (
        receipts.distinct()
        .withColumn("accepted", parse_acknowledgement("body"))
        .groupBy(*DELIVERY_KEY, "chunk")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("accepted").alias("accepted"),
            F.max(F.when(F.col("accepted"), F.col("records"))).alias("records"),
        )
    )
    return chunks.groupBy(*DELIVERY_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("chunks"),
        F.count_if("accepted").alias("accepted_chunks"),
        default_zero(F.sum("records")).alias("records_delivered"),
        F.bool_and("accepted").alias("succeeded"),
    )
