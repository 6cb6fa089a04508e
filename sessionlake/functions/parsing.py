"""Column expressions that turn raw session text into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so it runs inside whole-stage code generation and gives
the same result whatever the caller's ANSI mode or session time zone is.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields read from the device JSON text, in output order.
DEVICE_FIELDS = ("browser", "operatingSystem", "deviceCategory")

# Fields read from the totals JSON text, in output order.
TOTALS_FIELDS = ("visits", "hits", "pageviews", "bounces", "transactions", "transactionRevenue")

DEVICE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in DEVICE_FIELDS])

TOTALS_SCHEMA = T.StructType([T.StructField(name, T.IntegerType(), True) for name in TOTALS_FIELDS])

# The same keys read as raw text, so that quoted numbers can be accepted.
_TOTALS_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TOTALS_FIELDS])

# Number text accepted by the integer readers: blanks around, a sign, digits and
# an optional fractional part (".5" and "5." included).
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# The same text reduced to its sign and whole digits (" -12.9 " -> "-12", ".5" -> "").
_SIGN_AND_WHOLE = r"^\s*([+-]?)(\d*)(\.\d*)?\s*$"

_SECONDS_PER_DAY = 86400

# Key of the value that marks the end of a JSON text while it is read.
_SEAL = "end_of_text"


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _one_object(text: Column, schema: T.StructType) -> Column:
    """The fields of text that is exactly one JSON object; a struct of NULLs for other text, NULL for NULL.

    The JSON reader stops after the first complete value. So the text is read as the first of two elements of an array,
    and the second must come out as it was put in: a hash of the text, which no text holds by chance.
    """
    seal = F.xxhash64(text)
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":'), seal.cast("string"), F.lit("}]"))
    read = T.StructType([*schema.fields, T.StructField(_SEAL, T.LongType())])
    parsed = F.from_json(sealed, T.ArrayType(read), {"allowSingleQuotes": "false"})
    # Going through a lambda keeps one parse per text although its result is used several times.
    only = F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))[_SEAL] == seal), F.get(found, F.lit(0)).dropFields(_SEAL)))[0]
    nothing = F.struct(*[F.lit(None).cast(field.dataType).alias(field.name) for field in schema.fields])
    return F.when(text.isNotNull(), F.coalesce(only, nothing))


def parse_text_fields(text: Column | str, fields: Sequence[str]) -> Column:
    """The named top-level keys of JSON text as a struct of text, read as :func:`parse_device` reads its keys."""
    return _one_object(_as_column(text), T.StructType([T.StructField(name, T.StringType(), True) for name in fields]))


def parse_device(text: Column | str) -> Column:
    """Device JSON text to ``struct<browser, operatingSystem, deviceCategory>``.

    Keys match case-sensitively and JSON escapes are decoded. Text that is not
    one JSON object gives a struct of NULLs; NULL text gives NULL.
    """
    return _one_object(_as_column(text), DEVICE_SCHEMA)


def parse_totals(text: Column | str) -> Column:
    """Totals JSON text to a struct of six 32-bit integers.

    A field is NULL when its key is absent, quoted, fractional, written with an
    exponent or outside the 32-bit range; other fields of the row are kept.
    Text that is not one JSON object gives a struct of NULLs.
    """
    return _one_object(_as_column(text), TOTALS_SCHEMA)


def parse_totals_lenient(text: Column | str) -> Column:
    """Totals JSON text to a struct of six 64-bit integers.

    Besides JSON integers, a JSON string holding an optional minus sign and
    digits only (``"4"``) is accepted. Fractions, exponents, other text and
    values beyond 64 bits give NULL.
    """
    raw = _one_object(_as_column(text), _TOTALS_TEXT_SCHEMA)
    fields = []
    for name in TOTALS_FIELDS:
        value = raw.getField(name)
        fields.append(F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("long")).alias(name))
    return F.when(raw.isNotNull(), F.struct(*fields))


def read_integer_text(text: Column | str, type_name: str = "long") -> Column:
    """Read number text as an integer, dropping any fraction toward zero.

    Blanks around the number are ignored and a sign is allowed; ``'0.9'`` reads
    0 and ``'1709266097.0'`` reads 1709266097. Other text, or a value outside
    the range of ``type_name`` (``'long'`` or ``'int'``), reads NULL.
    """
    text = _as_column(text)
    whole = F.regexp_replace(text, _SIGN_AND_WHOLE, "$1$2")
    number = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    # Most texts are whole numbers, which need no rewriting.
    return F.when(text.rlike(_NUMBER_TEXT), F.coalesce(text.try_cast(type_name), number.try_cast(type_name)))


def parse_visit_time(text: Column | str) -> Column:
    """``yyyyMMdd`` text to the timestamp of midnight UTC on that day.

    Only exactly eight digits forming a real calendar date are accepted; any
    other text (epoch seconds, ``yyyy-MM-dd``, February 31) gives NULL.
    """
    text = _as_column(text)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 5, 2).try_cast("int")
    day = F.substring(text, 7, 2).try_cast("int")
    midnight = F.try_make_timestamp_ltz(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(text.rlike(r"^[0-9]{8}\z"), midnight)


def parse_visit_time_epoch(text: Column | str) -> Column:
    """Like :func:`parse_visit_time`, also accepting 9 to 11 digits of epoch seconds."""
    text = _as_column(text)
    epoch = F.timestamp_seconds(text.try_cast("long"))
    return F.when(text.rlike(r"^[0-9]{8}\z"), parse_visit_time(text)).when(
        text.rlike(r"^[0-9]{9,11}\z"), epoch
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    seconds = F.unix_seconds(_as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(_SECONDS_PER_DAY)).try_cast("int"))


def utc_midnight_of_epoch(seconds: Column | str) -> Column:
    """Midnight UTC of the day holding an epoch-second count."""
    seconds = _as_column(seconds)
    day_start = F.floor(seconds / F.lit(_SECONDS_PER_DAY)) * F.lit(_SECONDS_PER_DAY)
    return F.timestamp_seconds(day_start)


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as it reads in UTC, whatever the session time zone is."""
    ts = _as_column(ts)
    # A clock time that the session's zone skips cannot be formatted there, so the day and the
    # time of day (on a day without a change of clocks) are formatted apart and put together.
    text = F.lit("")
    for part in re.findall(r"[yMd][yMd/-]*|'[^']*'|[^yMd']+", pattern):
        if part[0] in "yMd":
            text = F.concat(text, F.date_format(utc_date(ts), part))
        elif part[0] == "'":
            text = F.concat(text, F.lit(part[1:-1]))
        else:
            micros = F.pmod(F.unix_micros(ts), F.lit(_SECONDS_PER_DAY * 1_000_000))
            clock = F.to_utc_timestamp(F.timestamp_micros(micros), F.current_timezone())
            text = F.concat(text, F.date_format(clock, part))
    return text
