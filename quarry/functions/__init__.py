"""Column expressions built from Spark's own functions (they run inside whole-stage codegen)."""

from quarry.functions.text import (blank_to_null, collapse_spaces, format_key, mask_email, mask_phone,
                                   mask_text, short_code, title_case)
from quarry.functions.time import (epoch_bin, hour_of, local_date, month_start, seconds_between, utc_date,
                                   utc_hour, wall_clock)
from quarry.functions.numeric import exact_mean, money

__all__ = [
    "blank_to_null", "collapse_spaces", "format_key", "mask_email", "mask_phone", "mask_text",
    "short_code", "title_case", "epoch_bin", "hour_of", "local_date", "month_start",
    "seconds_between", "utc_date", "utc_hour", "wall_clock", "exact_mean", "money",
]
