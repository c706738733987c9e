"""Column expressions that read raw ``key=value`` log lines.

A log line is a comma-separated list of ``key=value`` pieces.  The rules are
strict on purpose, so that a damaged line is set aside instead of silently
producing a half-filled record:

* one trailing carriage return belongs to the line end and is removed;
* an empty line is *malformed*;
* trailing commas are ignored; a line made only of commas is *empty*;
* every remaining piece must contain ``=`` directly followed by a character
  other than ``=`` (so ``k``, ``k=``, ``k==`` and a leading or doubled comma
  make the whole line *malformed*);
* otherwise the line is *ok*, and the value of key ``k`` is the text between the
  first and second ``=`` of the last piece starting with ``k=``.

Nothing is trimmed, unquoted, decoded or case-folded.  All expressions are
built-in Spark functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys a log line may carry, in the order the parsed table shows them.
LOG_KEYS = ("ts", "p", "c", "imp", "uid", "userAgent", "eventCode")

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUSES = (STATUS_OK, STATUS_EMPTY, STATUS_MALFORMED)

# A readable epoch-milliseconds value is 1 to 18 decimal digits.
EPOCH_MS_PATTERN = "^[0-9]{1,18}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Remove one trailing ``\\r`` (the rest of a CRLF line end)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def line_body(line: Column | str) -> Column:
    """The line without its line end and without trailing commas."""
    return F.rtrim(strip_line_end(line), F.lit(","))


def marked_body(stripped: Column | str) -> Column:
    """``","`` followed by the body of a line without its line end.

    With the leading comma every piece, the first included, starts right
    after a comma, so ``",k="`` finds exactly the pieces starting with ``k=``
    (values cannot hold commas).
    """
    return F.concat(F.lit(","), F.rtrim(_col(stripped), F.lit(",")))


# One piece holding "=" directly followed by a character other than "=":
# leading non-"=" characters, one or more runs of "=" each followed by
# non-"=" characters, then trailing "=".  Possessive quantifiers keep the match
# linear in the line length, even on long junk lines.
_GOOD_PIECE = "[^,=]*+(?:=++[^,=]++)++=*+"
# A marked body all of whose pieces are good.
GOOD_MARKED_BODY = r"\A(?:," + _GOOD_PIECE + r")++\z"


def status_of(stripped: Column | str, marked: Column | str) -> Column:
    """Status from a line without its line end and its :func:`marked_body`.

    A null line is malformed.
    """
    stripped, marked = _col(stripped), _col(marked)
    return (
        F.when(stripped == "", F.lit(STATUS_MALFORMED))
        .when(marked == ",", F.lit(STATUS_EMPTY))
        .when(marked.rlike(GOOD_MARKED_BODY), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def line_status(line: Column | str) -> Column:
    """``ok``, ``empty`` or ``malformed`` for a raw log line."""
    stripped = strip_line_end(line)
    return status_of(stripped, marked_body(stripped))


def key_value(marked: Column | str, key: str) -> Column:
    """Value of ``key`` in a :func:`marked_body`: last ``key=`` piece, between its first two ``=``.

    Null when no piece starts with ``key=``.  Plain string functions only.
    """
    marked = _col(marked)
    tag = f",{key}="
    rest = F.substring_index(marked, tag, -1)
    piece = F.substring_index(rest, ",", 1)
    return F.when(marked.contains(tag), F.substring_index(piece, "=", 1))


def escape_value_commas(line: Column | str) -> Column:
    """The line with commas inside values written as ``%2C``.

    A comma belongs to a value when the piece after it is non-empty and holds
    no ``=``.  The line end is kept as a single ``\\r``, which parsing removes.
    """
    escaped = F.regexp_replace(strip_line_end(line), r",(?=[^,=]++(?:,|\z))", "%2C")
    return F.concat(escaped, F.lit("\r"))


def is_epoch_ms(ts: Column | str) -> Column:
    """True when ``ts`` is 1 to 18 decimal digits (null stays null)."""
    return _col(ts).rlike(EPOCH_MS_PATTERN)


def epoch_ms(ts: Column | str) -> Column:
    """``ts`` as a bigint of epoch milliseconds, or null when it is not 1 to 18 digits."""
    ts = _col(ts)
    return F.when(is_epoch_ms(ts), ts.cast("bigint"))


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null when the instant is out of range."""
    return F.timestamp_micros(F.try_multiply(_col(ms), F.lit(1000)))


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value, independent of the session time zone.

    Null when the value is outside the timestamp range, like :func:`millis_to_timestamp`.
    """
    ms = _col(ms)
    in_range = F.try_multiply(ms, F.lit(1000)).isNotNull()
    return F.when(in_range, F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")))


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def truncate_millis(ms: Column | str, unit_ms: int) -> Column:
    """Start of the ``unit_ms``-wide interval holding ``ms``, as a timestamp."""
    ms = _col(ms)
    return millis_to_timestamp(ms - F.pmod(ms, F.lit(unit_ms)))


def server_of(log_file: Column | str) -> Column:
    """The path segment after ``logs/`` in a log file path, or null when there is none."""
    log_file = _col(log_file)
    return F.when(log_file.contains("logs/"), F.regexp_extract(log_file, "logs/([^/]*)", 1))
