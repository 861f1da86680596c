"""Column expressions shared by the jobs; all are built-in Spark functions (no Python UDFs)."""

from shoplens.functions.columns import (
    approx_distinct,
    hash_bucket,
    is_valid_int_id,
    normalize_path,
    plain_decimal_text,
    referrer_host,
    split_name,
    trimmed_int_id,
    unix_hour,
    unix_day,
)
