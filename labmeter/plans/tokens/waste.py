"""User rankings by tokens spent on unused reservation time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.numbers import tokens_wasted
from labmeter.operators.ranking import top_n_per_key
from labmeter.plans.tokens.charges import reservation_charges
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.events import USER_KEY


def token_waste_leaders(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return each tenant's top users by wasted reservation tokens, with their share of the tenant total."""
    settings = settings or default_settings()
    waste_by_user = materialize(
        reservation_charges(Lab.open(spark, source), settings)
        .where(F.isnotnull("tokens_charged"))
        .groupBy(USER_KEY)
        .agg(
            F.count("*").alias("reservations"),
            F.count_if(F.col("tokens_used") == 0).alias("idle_reservations"),
            F.sum("tokens_charged").alias("tokens_charged"),
            F.sum("tokens_used").alias("tokens_used"),
        )
        .withColumn("tokens_wasted", tokens_wasted("tokens_charged", "tokens_used"))
        .where(F.col("tokens_wasted") > 0)
    )
    waste_by_tenant = waste_by_user.groupBy("fqdn").agg(
        F.sum("tokens_wasted").alias("tenant_waste")
    )
    share = F.col("tokens_wasted") / F.col("tenant_waste")
    return (
        top_n_per_key(
            waste_by_user, ["fqdn"], [F.desc("tokens_wasted"), "username"], top_n
        )
        .join(waste_by_tenant, "fqdn")
        .select(
            "fqdn",
            "position",
            *waste_by_user.drop("fqdn").columns,
            share.alias("waste_share"),
        )
    )
