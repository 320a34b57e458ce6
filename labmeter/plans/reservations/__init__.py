"""Reservation history, conflicts and utilization."""
