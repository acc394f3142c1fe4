"""Column expressions for the access-log line format.

A line is nginx's combined format, three ignored fields and optional
billing fields::

    ADDR - USER [dd/MMM/yyyy:HH:mm:ss +hhmm] "METHOD REQUEST PROTOCOL" STATUS BYTES "REFERER" "AGENT" X X X billing:infclen=N billing:token=T

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with the compiled patterns cached per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Syslog's wrapper for a repeated message: "message repeated N times: [ X]".
REPEATED_WRAPPER = r"(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$"

# English month abbreviations as written in the time field, in calendar order.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The combined format. Groups: 1 address, 2 user, 3 day, 4 month name, 5 year,
# 6 hour, 7 minute, 8 second, 9 offset, 10 method, 11 request, 12 protocol,
# 13 status, 14 bytes, 15 referer, 16 agent, 17 everything after the agent.
ACCESS_LINE = (
    r"(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(" + "|".join(MONTH_NAMES) + r")/([0-9]{4}):"
    r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "
    r'"([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$'
)

# Requests for static assets, which are not metered: the request text,
# query string included, ends in one of these extensions (case-sensitive).
STATIC_ASSET = r"\.(gif|jpg|jpeg|tiff|png|js|css|eot|ico|svg)$"

# Optional billing fields after the agent; the first occurrence counts.
BILLING_UNITS = r"(?:^| )billing:infclen=([^ ]*)"
BILLING_TOKEN = r"(?:^| )billing:token=([^ ]*)"
BILLING_ANY = r"(?:^| )billing:"

# The bulk importer's stricter address test: four dot-separated decimal groups.
IPV4_TEXT = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def unwrapped(line: Column) -> Column:
    """The inner line of a syslog 'message repeated' wrapper, else the line."""
    return F.when(line.rlike(REPEATED_WRAPPER),
                  F.regexp_extract(line, REPEATED_WRAPPER, 2)).otherwise(line)


def repeat_count(line: Column) -> Column:
    """N of a wrapped line (informational only), else NULL."""
    return F.when(line.rlike(REPEATED_WRAPPER),
                  F.regexp_extract(line, REPEATED_WRAPPER, 1).try_cast("int"))


ACCESS_GROUPS = 17
_SEP = "\u0000"


def access_fields(text: Column) -> Column:
    """All 17 groups of ACCESS_LINE as an array, from one regex pass.

    The match is rewritten to its groups joined by NUL and split again; the
    last group keeps any further NULs thanks to the split limit. A line that
    itself contains a NUL character takes the exact, slower path of one
    ``regexp_extract`` per group. Only meaningful where the line matches.
    """
    joined = F.regexp_replace(text, ACCESS_LINE, _SEP.join(f"${i}" for i in range(1, ACCESS_GROUPS + 1)))
    fast = F.split(joined, _SEP, ACCESS_GROUPS)
    exact = F.array(*[F.regexp_extract(text, ACCESS_LINE, i) for i in range(1, ACCESS_GROUPS + 1)])
    return F.when(F.instr(text, _SEP) == 0, fast).otherwise(exact)


def field(fields: Column, group: int) -> Column:
    """Group ``group`` (1-based, as in ACCESS_LINE) of an ``access_fields`` array."""
    return fields.getItem(group - 1)


def dash_null(value: Column) -> Column:
    """'-' (nginx's empty value) as NULL."""
    return F.when(value != "-", value)


def wall_clock_time(fields: Column) -> Column:
    """The time field as written, offset dropped; NULL for impossible dates."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), field(fields, 4))
    return F.try_make_timestamp_ntz(
        field(fields, 5).try_cast("int"), month.cast("int"), field(fields, 3).try_cast("int"),
        field(fields, 6).try_cast("int"), field(fields, 7).try_cast("int"),
        field(fields, 8).try_cast("int"))


def billed_units(rest: Column) -> Column:
    """Units from 'billing:infclen=V': V when it is a decimal integer, else 0."""
    value = F.regexp_extract(rest, BILLING_UNITS, 1)
    return F.coalesce(F.when(value.rlike("^[0-9]+$"), value.try_cast("bigint")), F.lit(0).cast("bigint"))


def billed_token(rest: Column) -> Column:
    """Token text from 'billing:token=T', kept exactly; NULL when absent or '-'."""
    value = F.regexp_extract(rest, BILLING_TOKEN, 1)
    return F.when(rest.rlike(BILLING_TOKEN) & (value != "-"), value)


def has_billing(rest: Column) -> Column:
    return rest.rlike(BILLING_ANY)


def line_checksum(line: Column) -> Column:
    """Lower-case hex MD5 of the raw line's UTF-8 bytes, without newline."""
    return F.md5(line.cast("binary"))
