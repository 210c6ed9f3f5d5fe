"""Column expressions used across the jobs. All are built-in Spark expressions."""

from changeflow.functions.columns import (
    coerce_decimal, coerce_int, describe_pair, epoch_day, epoch_hour, format_timestamp,
    json_field, micros_to_ntz, millis_to_ntz, millis_to_ts, ntz_to_micros, order_struct,
    round_price, row_json, text_key, ts_to_millis,
)

__all__ = [
    "coerce_decimal", "coerce_int", "describe_pair", "epoch_day", "epoch_hour",
    "format_timestamp", "json_field", "micros_to_ntz", "millis_to_ntz", "millis_to_ts",
    "ntz_to_micros", "order_struct", "round_price", "row_json", "text_key", "ts_to_millis",
]
