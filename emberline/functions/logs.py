"""Column expressions for Common Log Format lines.

Everything here is a plain Catalyst expression (regex match, extract, cast), so
it runs inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the first "[" up to the next "[" or "]" or the end of the line.
STAMP_PATTERN = r"^[^\[]*\[([^\[\]]*)"

# A timestamp written as dd/MMM/yyyy:HH:mm:ss Z: English month abbreviations with a
# capital initial, day 01-31, hour 00-23, minute and second 00-59, a signed
# four-digit offset.
VALID_STAMP = (
    r"^(0[1-9]|[12][0-9]|3[01])/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/"
    r"[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\z"
)

# The request form: greedy, so the URL is whatever follows the last " /" before
# the last " HTTP", and the status is the digits between the final '" ' and a
# space. (?s) lets "." match every character, line breaks included.
REQUEST_PATTERN = r'(?s)^.*".* /(.*) HTTP.*" ([0-9]+) .*$'


def log_hour(value: Column | str = "value") -> Column:
    """Hour of day as written in the line's bracketed stamp, or -1.

    The hour is read in the line's own offset and never converted, so the
    session time zone does not matter.
    """
    v = F.col(value) if isinstance(value, str) else value
    has_bracket = v.contains("[")
    stamp = F.regexp_extract(v, STAMP_PATTERN, 1)
    ok = has_bracket & stamp.rlike(VALID_STAMP)
    return F.when(ok, F.substring(stamp, 13, 2).cast("int")).otherwise(F.lit(-1)).cast("int")


def stamp_time(value: Column | str = "value") -> Column:
    """Time of the line's bracketed stamp, its offset applied; null when it cannot be read or is no real date."""
    v = F.col(value) if isinstance(value, str) else value
    stamp = F.regexp_extract(v, STAMP_PATTERN, 1)
    return F.when(stamp.rlike(VALID_STAMP), F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def request_status(value: Column | str = "value") -> Column:
    """Status code of a request line as an int.

    Null when the line does not have the request form (the status group can
    never be empty on a match) or when the digits exceed the int range.
    """
    v = F.col(value) if isinstance(value, str) else value
    digits = F.regexp_extract(v, REQUEST_PATTERN, 2)
    return F.nullif(digits, F.lit("")).try_cast("int")


def is_request(value: Column | str = "value") -> Column:
    """True when the whole line has the request form and the status fits an int."""
    return request_status(value).isNotNull()


def request_url(value: Column | str = "value") -> Column:
    """Requested URL without its leading slash ("" for the root)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract(v, REQUEST_PATTERN, 1)
