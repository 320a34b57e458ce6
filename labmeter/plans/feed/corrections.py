"""Feed corrections: facts to add or withdraw because the logs changed after a day was exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import (
    from_micros,
    to_epoch_micros,
    round_micros_to_second,
    rounded_window,
)
from labmeter.functions.columns import ColumnLike, is_true
from labmeter.functions.numbers import DAY, MILLISECOND, default_zero, div, floor_to
from labmeter.operators.running import (
    after,
    before,
    with_aggregates_at_bounds,
    with_running_aggregates,
    up_to,
)
from labmeter.operators.slicing import Slicing
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import (
    CLOSE,
    DEVICE_KEY,
    events_of_type,
    not_failed,
    valid_sessions,
)
from labmeter.views.reservations import (
    RESERVATION_KEY,
    session_booking_slicing,
    is_live,
    with_slot_span,
)

_FACT_KEY = ["fqdn", "kind", "event_time", "handset_id", "username", "duration_micros"]
_MIN_KNOWN_DAY = -(2**62)
# Days are grouped into blocks of 1, 2^8 and 2^16, so any date range spans at most a few hundred blocks.
_BLOCK_BITS = (0, 8, 16)
_WHOLE_LOG_SENTINEL = -1


def feed_corrections(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Diff the feed computed from the full logs against the feed as it was exported each day.

    Each day's facts were exported at the midnight ending that day, using the device events received and
    reservation rows written before then. Missed facts get the action ``add`` and stale facts get
    ``withdraw``; unused time whose duration changed gets both. Sessions are never withdrawn.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return (
        _session_facts(lab, settings)
        .unionByName(_unused_reservation_facts(lab, settings))
        .groupBy(_FACT_KEY)
        .agg(F.bool_or("holds").alias("holds"), F.bool_or("sent").alias("sent"))
        .where(F.col("holds") != F.col("sent"))
        .select(
            *_FACT_KEY,
            F.when(F.col("holds"), "add").otherwise("withdraw").alias("action"),
        )
    )


def _day_number(epoch_micros: ColumnLike) -> Column:
    return div(floor_to(epoch_micros, DAY), DAY)


def _session_facts(lab: Lab, settings: Settings) -> DataFrame:
    close_micros = round_micros_to_second(to_epoch_micros("event_time"))
    close_events = valid_sessions(lab.device_events).where(
        rounded_window("event_time", settings.report_period)
    )
    return close_events.select(
        *DEVICE_KEY,
        F.lit("Session").alias("kind"),
        from_micros(close_micros).alias("event_time"),
        F.lower("username").alias("username"),
        (F.col("duration_in_millis") * MILLISECOND).alias("duration_micros"),
        F.lit(True).alias("holds"),
        (
            _day_number(to_epoch_micros("received_at")) <= _day_number(close_micros)
        ).alias("sent"),
    )


def _unused_reservation_facts(lab: Lab, settings: Settings) -> DataFrame:
    """Compute each slot's unused time both from the full logs and as of the end of the slot's day."""

    def build_version(
        is_valid: Column, was_sent: Column, used_millis: Column
    ) -> Column:
        unused_micros = F.col("end") - F.col("start") - used_millis * MILLISECOND
        return F.struct(
            is_valid.alias("holds"),
            was_sent.alias("sent"),
            unused_micros.alias("duration_micros"),
        )

    versions = F.array(
        build_version(F.col("is_last"), F.lit(False), F.col("used_millis")),
        build_version(
            F.lit(False), F.col("was_last"), F.col("used_millis") - F.col("late_millis")
        ),
    )
    return (
        _with_used_time(_live_slots(lab.reservation_events, settings), lab)
        .select(
            *DEVICE_KEY,
            F.lit("Unused").alias("kind"),
            from_micros(round_micros_to_second("end")).alias("event_time"),
            "username",
            F.inline(versions),
        )
        .where("(holds OR sent) AND duration_micros > 0")
    )


def _live_slots(events: DataFrame, settings: Settings) -> DataFrame:
    """Return the live rows that are their reservation's latest, either now or as of the end of the slot's ``day``."""
    changes = events.withColumn(
        "written",
        F.coalesce(_day_number(to_epoch_micros("event_time")), F.lit(_MIN_KNOWN_DAY)),
    )
    aggregates = {"replaced": after(F.min, "written")}
    slots = with_slot_span(
        with_running_aggregates(
            changes,
            RESERVATION_KEY,
            "id",
            aggregates,
            Slicing.measure(events, RESERVATION_KEY, "id"),
            [],
        )
    )
    end_day = _day_number(round_micros_to_second("end"))
    return (
        slots.where(
            is_live()
            & rounded_window("end_time", settings.report_period)
            & (F.col("start") <= F.col("end"))
        )
        .select(
            *DEVICE_KEY,
            "username",
            "start",
            "end",
            end_day.alias("day"),
            F.isnull("replaced").alias("is_last"),
            (
                (F.col("written") <= end_day) & ~is_true(F.col("replaced") <= end_day)
            ).alias("was_last"),
        )
        .where("is_last OR was_last")
    )


def _with_used_time(slots: DataFrame, lab: Lab) -> DataFrame:
    """Add each distinct slot's ``used_millis`` (all close events) and ``late_millis`` (those received after its day).

    Both are differences of running sums. A late close event is also added to the day blocks covering its
    arrival delay, and each slot looks up the one block of each size that contains its day.
    """
    close_events = (
        events_of_type(lab.device_events, CLOSE)
        .where(not_failed())
        .dropna(subset="handset_id")
    )
    delay_blocks = _blocks_between(
        _day_number(to_epoch_micros("event_time")),
        _day_number(to_epoch_micros("received_at")),
    )
    whole_log_block = F.array(_block(_WHOLE_LOG_SENTINEL, F.lit(0)))
    points = close_events.select(
        *DEVICE_KEY,
        to_epoch_micros("event_time").alias("at"),
        "duration_in_millis",
        F.inline(F.concat(whole_log_block, delay_blocks)),
    )
    slot_day_blocks = F.array(
        *[_block(bits, F.shiftright("day", bits)) for bits in _BLOCK_BITS]
    )
    probes = slots.select("*", F.inline(F.concat(whole_log_block, slot_day_blocks)))

    running_sums = {
        "before": before(F.sum, "duration_in_millis"),
        "up_to": up_to(F.sum, "duration_in_millis"),
    }
    totals = with_aggregates_at_bounds(
        probes,
        points,
        [*DEVICE_KEY, "bits", "block"],
        running_sums,
        session_booking_slicing(lab),
    )
    millis = default_zero("up_to_at_end") - default_zero("before_at_start")
    is_whole_log = F.col("bits") == _WHOLE_LOG_SENTINEL
    return totals.groupBy(slots.columns).agg(
        F.sum(F.when(is_whole_log, millis)).alias("used_millis"),
        F.sum(F.when(~is_whole_log, millis)).alias("late_millis"),
    )


def _block(bits: int, block_id: Column) -> Column:
    return F.struct(F.lit(bits).alias("bits"), block_id.cast("long").alias("block"))


def _blocks_between(start_day: Column, end_day: Column) -> Column:
    """Return disjoint blocks that cover ``[start_day, end_day)`` and no later days.

    The blocks may start earlier. This is safe because no slot from an earlier day contains a close event
    from ``start_day``.
    """

    def build_blocks(bits: int, parent_bits: int | None) -> Column:
        low = F.shiftright(start_day, bits)
        high = F.shiftright(end_day, bits)
        if parent_bits:
            low = F.greatest(
                low, F.shiftleft(F.shiftright(end_day, parent_bits), parent_bits - bits)
            )
        block_ids = F.when(low < high, F.sequence(low, high - 1)).otherwise(
            F.array().cast("array<bigint>")
        )
        return F.transform(block_ids, lambda block_id: _block(bits, block_id))

    return F.concat(*map(build_blocks, _BLOCK_BITS, [*_BLOCK_BITS[1:], None]))
