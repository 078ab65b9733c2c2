"""Sources: the viewing log, the profile export and the recommendation requests."""

from reelflow.sources.readers import (
    bind_schema,
    read_interactions,
    read_rec_requests,
    read_user_features,
    table_path,
)

__all__ = [
    "bind_schema",
    "read_interactions",
    "read_rec_requests",
    "read_user_features",
    "table_path",
]
