"""Column expressions used by the operators and table builders."""

from scorebook.functions.casts import (
    lenient_boolean,
    lenient_date,
    lenient_integer,
    lenient_timestamp,
)
from scorebook.functions.csv_fields import (
    csv_field,
    csv_record,
    csv_tokens,
    strip_line_terminator,
    has_visible_char,
)

__all__ = [
    "lenient_boolean",
    "lenient_date",
    "lenient_integer",
    "lenient_timestamp",
    "csv_field",
    "csv_record",
    "csv_tokens",
    "strip_line_terminator",
    "has_visible_char",
]
