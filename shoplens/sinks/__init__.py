"""Writers: new or replaced Parquet tables, typed catalog tables, time-stamped JSON staging."""
