"""Scalar column functions shared by batch and streaming jobs."""

from shopstream.functions.campaign import (
    CAMPAIGN_PATTERN, campaign_name, register_campaign_function)
from shopstream.functions.messages import encode_message
from shopstream.functions.text import (
    day_area_key, day_key, is_int32_text, split_fields, utc_timestamp_from_text)
from shopstream.functions.time_labels import time_labels

__all__ = [
    "CAMPAIGN_PATTERN", "campaign_name", "register_campaign_function",
    "encode_message", "day_area_key", "day_key", "is_int32_text",
    "split_fields", "utc_timestamp_from_text", "time_labels",
]
