"""Scalar column expressions shared by the operators."""

from reelflow.functions.labels import (
    completed,
    completion_rate,
    effective_label,
    engaged,
    flag_set,
    valid_duration,
)

__all__ = [
    "completed",
    "completion_rate",
    "effective_label",
    "engaged",
    "flag_set",
    "valid_duration",
]
