"""Session, reservation and token analytics for shared device labs, on Apache Spark."""

from labmeter.session import build_session, register_pickle_by_value
from labmeter.settings import Period, Settings, set_default_settings
from labmeter.sources.lab import Lab

__all__ = ["Lab", "Period", "Settings", "build_session", "set_default_settings"]

register_pickle_by_value(__name__)
