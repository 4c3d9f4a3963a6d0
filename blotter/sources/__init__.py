"""Sources and sinks: raw extracts, headed CSV folders, exported tables."""
from blotter.sources.incidents import (
    RAW_HEADERS,
    read_incident_csv,
    read_table,
    write_incident_csv,
)

__all__ = [
    "RAW_HEADERS",
    "read_incident_csv",
    "read_table",
    "write_incident_csv",
]
