"""Column expressions used by several jobs.

Everything here composes built-in functions, so it runs inside whole-stage code generation and
Catalyst can push the surrounding filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# Lines holding a character from the General Punctuation block up to the end of the CJK radicals
# (U+2000 to U+2FFF): curly quotes, dashes, zero-width space, ellipsis, trademark sign and more.
# In UTF-8 these are exactly the characters whose encoding starts with byte 0xE2.
HIDDEN_CHAR_REGEX = "[\\x{2000}-\\x{2FFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(*parts, seed: str = "42", buckets: int = 10) -> Column:
    """Repeatable bucket 0..buckets-1 of a row from its key parts.

    The key text is ``seed:part1:part2...``; its MD5 as hex, first 8 hex digits read as an
    unsigned 32-bit integer, modulo ``buckets``. Equal keys always land in the same bucket, and the
    result depends on neither partitioning nor row order (unlike ``randomSplit``).
    """
    text = F.concat_ws(":", F.lit(seed), *[_col(p).cast("string") for p in parts])
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_name(bucket: Column) -> Column:
    """training for buckets 0-5, validation for 6-7, test for 8-9."""
    return (F.when(bucket <= 5, F.lit("training"))
            .when(bucket <= 7, F.lit("validation"))
            .otherwise(F.lit("test")))


def _id_digits(c) -> tuple[Column, Column]:
    """(is all decimal digits after trimming blanks, the digits without leading zeros)."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(r"^[0-9]+\z"), F.lit(False)), F.regexp_replace(t, "^0+", "")


def is_valid_int_id(c) -> Column:
    """True when the text, trimmed of blanks, is decimal digits with value at most 2**31-1
    (leading zeros allowed)."""
    digits, core = _id_digits(c)
    value = F.when(digits & (F.length(core) <= 10), F.when(core == "", F.lit(0)).otherwise(core.cast("bigint")))
    return digits & F.coalesce(value <= F.lit(INT_MAX), F.lit(False))


def trimmed_int_id(c) -> Column:
    """The integer value of a valid text id, NULL otherwise."""
    _, core = _id_digits(c)
    return F.when(is_valid_int_id(c), F.when(core == "", F.lit(0)).otherwise(core.cast("bigint")).cast("int"))


def plain_decimal_text(c) -> Column:
    """Integer as plain decimal text: sign only for negatives, no padding."""
    return _col(c).cast("string")


def normalize_path(c) -> Column:
    """Lower-case a page path and drop one trailing '/', unless the path is just '/'."""
    p = F.lower(_col(c))
    return F.when(p.endswith("/") & (p != F.lit("/")), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)


def unix_hour(seconds) -> Column:
    """Start of the UTC hour of a time in seconds since 1970, as a timestamp."""
    s = _col(seconds).cast("bigint")
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def unix_day(seconds) -> Column:
    """UTC calendar day of a time in seconds since 1970."""
    s = _col(seconds).cast("bigint")
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def month_number(time) -> Column:
    """Months from 1970-01 to the UTC month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_col(time)) / F.lit(86400 * 1000000)).cast("int"))
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(number) -> Column:
    """The first day of the month with this number."""
    n = _col(number)
    return F.make_date((F.floor(n / 12) + 1970).cast("int"), F.pmod(n, F.lit(12)) + 1, F.lit(1))


def referrer_host(c) -> Column:
    """Lower-cased host of a referring URL: text after the first '://' up to '/', '?', '#' or ':'.

    NULL when there is no '://' or the host would be empty.
    """
    ref = _col(c)
    host = F.lower(F.regexp_extract(ref, "(?s)^.*?://([^/?#:]*)", 1))
    return F.when(ref.contains("://") & (host != F.lit("")), host)


def approx_distinct(column, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values: an Apache DataSketches HLL sketch with
    2**lg_config_k buckets (at most a few KB per group, merged map-side). Small groups are kept
    in the sketch's exact list mode, so they are counted nearly exactly; large ones have a
    relative standard error of about 1.04 / sqrt(2**lg_config_k)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)), F.lit(0)).cast("bigint")

