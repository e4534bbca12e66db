"""Column expressions: field splitting, unwrapping, typed parsing, titles, cohorts and ratios."""

from tunelens.functions.cohorts import (
    AGE_BANDS,
    GENDERS,
    Cohort,
    age_band,
    gender_exact,
    gender_prefix,
    known_age,
)
from tunelens.functions.numeric import ratio, utc_day, utc_hour_start
from tunelens.functions.text import (
    field,
    is_plain_title,
    join_fields,
    lower_text,
    null_text,
    parse_float,
    parse_int,
    require_nonempty,
    split_all_fields,
    split_fields,
    split_words,
    title_words,
    trim_control,
    unwrap,
)

__all__ = [
    "AGE_BANDS",
    "GENDERS",
    "Cohort",
    "age_band",
    "field",
    "gender_exact",
    "gender_prefix",
    "is_plain_title",
    "join_fields",
    "known_age",
    "lower_text",
    "null_text",
    "parse_float",
    "parse_int",
    "ratio",
    "require_nonempty",
    "split_all_fields",
    "split_fields",
    "split_words",
    "title_words",
    "trim_control",
    "unwrap",
    "utc_day",
    "utc_hour_start",
]
