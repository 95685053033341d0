"""Common Log Format parsing as regular-expression columns.

A line is valid when its start matches :data:`ACCESS_LOG_PATTERN`; trailing
text is allowed.  Each line is matched once, without Python: the match is
replaced by its fields with a separator between them, which is then split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# host identd user [stamp zone] "method endpoint protocol" status size
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
)
# Time stamp layout inside the brackets.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

#: Parts the fields of a matched line.  It is white space, which only the stamp may hold, so that comes last.
SEPARATOR = "\x0b"
FIELDS = {"host": 1, "client_identd": 2, "user_id": 3, "method": 5, "endpoint": 6, "protocol": 7, "status": 8, "size": 9, "stamp": 4}


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed access-log columns; malformed lines kept with ``is_valid`` false.

    ``content_size`` is 0 for ``-``, the number for digits and NULL otherwise;
    ``date_time`` is the stamp as an instant, NULL when it is not a real time.
    """
    parted = "".join(f"{SEPARATOR}${group}" for group in FIELDS.values())
    matched = lines.select(
        F.col(line_col).alias("line"), F.regexp_replace(line_col, ACCESS_LOG_PATTERN + r"[\s\S]*", parted).alias("matched"))
    # no valid line begins with white space, so one that begins with the separator was never replaced
    valid = F.coalesce(F.col("matched").startswith(SEPARATOR) & ~F.col("line").startswith(SEPARATOR), F.lit(False))
    split = matched.select("line", F.when(valid, F.split("matched", SEPARATOR, len(FIELDS) + 1)).alias("fields"))

    def field(name: str) -> Column:
        return F.get("fields", F.lit(1 + list(FIELDS).index(name)))

    size = field("size")
    content_size = (
        F.when(size == "-", F.lit(0).cast("bigint"))
        .when(size.rlike(r"^\d+$"), size.try_cast("bigint"))
    )
    return split.select(
        "line",
        F.col("fields").isNotNull().alias("is_valid"),
        *[field(name).alias(name) for name in ("host", "client_identd", "user_id")],
        F.try_to_timestamp(field("stamp"), F.lit(ACCESS_LOG_TIME_FORMAT)).alias("date_time"),
        *[field(name).alias(name) for name in ("method", "endpoint", "protocol")],
        field("status").cast("int").alias("response_code"),
        content_size.alias("content_size"),
    )
