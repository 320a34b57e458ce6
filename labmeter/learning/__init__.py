"""ML models trained on the event logs. Each job trains, scores, and returns predictions for all tenants."""

from labmeter.learning.churn import user_churn_model
from labmeter.learning.no_show import reservation_no_show_model
from labmeter.learning.recommendations import device_model_recommendations
from labmeter.learning.segments import user_segments

__all__ = [
    "device_model_recommendations",
    "reservation_no_show_model",
    "user_churn_model",
    "user_segments",
]
