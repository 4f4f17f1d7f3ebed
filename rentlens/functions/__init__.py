"""Column expressions shared by the jobs (all built-in Spark functions)."""

from rentlens.functions.dates import (
    age_in_years, days_late, elapsed_hours, hour_field, kept_hours,
    month_end, month_start, parse_birthday, birthday_is_bad)
from rentlens.functions.text import (
    capitalized_name, group_concat, words)
