"""Column expressions shared by batch and streaming jobs."""

from clickflow.functions.parsing import (
    is_epoch_millis,
    log_fields,
    reject_reason,
)
from clickflow.functions.time import hour_bucket, hour_label, shifted_date
from clickflow.functions.exposure import exposure_ratio, register_exposure_function

__all__ = [
    "exposure_ratio",
    "hour_bucket",
    "hour_label",
    "is_epoch_millis",
    "log_fields",
    "register_exposure_function",
    "reject_reason",
    "shifted_date",
]
