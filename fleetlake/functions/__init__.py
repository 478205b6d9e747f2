"""Column expressions: built-in Spark functions only, so every rule stays inside code generation."""
from fleetlake.functions.rules import (
    has_required_fields,
    rejection_reason,
    speed_in_range,
    temperature_in_range,
    valid_predicate,
)
from fleetlake.functions.timefn import utc_date

__all__ = [
    "has_required_fields",
    "rejection_reason",
    "speed_in_range",
    "temperature_in_range",
    "utc_date",
    "valid_predicate",
]
