"""Declared table layouts, as Spark StructTypes.

Input tables are read with these schemas so a job never depends on inference, and outputs are
cast to them so every writer produces the same column order, names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple) -> T.StructType:
    out = []
    for f in fields:
        name, dtype = f[0], f[1]
        nullable = f[2] if len(f) > 2 else True
        out.append(T.StructField(name, dtype, nullable))
    return T.StructType(out)


INT, LONG, DOUBLE, FLOAT = T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
STRING, TS, BOOL = T.StringType(), T.TimestampType(), T.BooleanType()

# Raw review export of the shop.
REVIEWS = _schema(
    ("review_id", LONG), ("customer_id", INT), ("product_id", INT), ("recommend_level", INT),
    ("review_text", STRING), ("reviewed_at", TS), ("loaded_at", TS),
)

# Shop catalogue.
PRODUCTS = _schema(
    ("product_id", INT), ("maker_id", INT), ("spec_color", STRING), ("product_name", STRING),
    ("category", STRING), ("list_price", DOUBLE), ("listed_at", TS),
)

# Stored recommendations with their creation time.
PRIOR_RECS = _schema(("customer_id", INT), ("product_id", INT), ("prediction", FLOAT), ("created_at", TS))

# Click log of the shop.
USER_BROWSING = _schema(
    ("time", INT), ("td_ip", STRING), ("td_user_agent", STRING), ("td_referrer", STRING),
    ("td_path", STRING), ("td_url", STRING),
)

# Birth records.
NATALITY = _schema(
    ("year", LONG), ("month", LONG), ("state", STRING), ("is_male", BOOL), ("plurality", LONG),
    ("weight_pounds", DOUBLE), ("mother_age", LONG), ("father_age", LONG), ("gestation_weeks", LONG),
    ("weight_gain_pounds", LONG), ("apgar_5min", LONG),
)

# Staged JSON export: one record text per row, keyed by shard file and byte offset.
NATALITY_JSON = _schema(("shard", STRING), ("byte_offset", LONG), ("record", STRING))

# Stays and their ratings; ids are text.
ACCOMMODATIONS = _schema(
    ("id", STRING), ("title", STRING), ("city", STRING), ("nightly_price", DOUBLE), ("capacity", INT),
)
ACCO_RATINGS = _schema(("userId", STRING), ("accoId", STRING), ("rating", DOUBLE), ("rated_at", TS))

# Lines of the yearly baby-name files.
NAME_FILES = _schema(("file_name", STRING), ("line_no", INT), ("line", STRING))

TABLES = {
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "prior_recs": PRIOR_RECS,
    "user_browsing": USER_BROWSING,
    "natality": NATALITY,
    "natality_json": NATALITY_JSON,
    "accommodations": ACCOMMODATIONS,
    "acco_ratings": ACCO_RATINGS,
    "name_files": NAME_FILES,
}

# ---- declared output layouts -------------------------------------------------------------

# Ratings table: (customer, product, level) triples.
RATINGS = _schema(("customer_id", INT), ("product_id", INT), ("recommend_level", INT))

# Headerless ratings files: customer,product,rating.
RATINGS_CSV = _schema(("customer_id", INT), ("product_id", INT), ("rating", INT))

# Recommendations with integer ids, and the string-id layout of the older tables.
RECOMMENDATIONS = _schema(("customer_id", INT), ("product_id", INT), ("prediction", FLOAT))
RECOMMENDATIONS_TEXT_IDS = _schema(("customer_id", STRING), ("product_id", STRING), ("prediction", FLOAT))
STAY_RECOMMENDATIONS = _schema(("userId", STRING), ("accoId", STRING), ("prediction", FLOAT))

# The six regression columns; the label comes first.
REGRESSION_FEATURES = ["mother_age", "father_age", "gestation_weeks", "weight_gain_pounds", "apgar_5min"]
REGRESSION_LABEL = "weight_pounds"
REGRESSION_INPUT = _schema(
    ("weight_pounds", DOUBLE), ("mother_age", LONG), ("father_age", LONG), ("gestation_weeks", LONG),
    ("weight_gain_pounds", LONG), ("apgar_5min", LONG),
)

# Declared click-log tables: time is required and the text columns are varchar(255). The plain
# history has no client columns; the per-user history adds address and browser after time.
PLAIN_BROWSING_HISTORY = _schema(
    ("time", INT, False), ("td_referrer", STRING), ("td_path", STRING), ("td_url", STRING),
)
BROWSING_HISTORY = _schema(
    ("time", INT, False), ("td_ip", STRING), ("td_user_agent", STRING), ("td_referrer", STRING),
    ("td_path", STRING), ("td_url", STRING),
)
BROWSING_MAX_LENGTHS = {"td_referrer": 255, "td_path": 255, "td_url": 255}

# Yearly baby-name rows.
NAMES = _schema(("name", STRING), ("sex", STRING), ("births", INT), ("year", INT))
