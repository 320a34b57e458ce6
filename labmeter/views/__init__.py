"""Shared views over the raw tables that define domain entities such as sessions, bookings and customers."""
