"""Structured Streaming jobs that incrementally update tables from incoming logs."""

from labmeter.streaming.automation import DailyTestTotals
from labmeter.streaming.bookings import StandingBookings
from labmeter.streaming.feed import SessionFeed
from labmeter.streaming.opens import UnclosedOpens
from labmeter.streaming.visits import UserVisits

__all__ = [
    "DailyTestTotals",
    "SessionFeed",
    "StandingBookings",
    "UnclosedOpens",
    "UserVisits",
]
