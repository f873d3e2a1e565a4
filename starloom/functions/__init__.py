"""Column expressions shared by the staging, warehouse and report steps."""

from starloom.functions.dates import lenient_compact_date, lenient_iso_date, strict_iso_date
from starloom.functions.keys import category_key, remove_hyphens, strip_token
from starloom.functions.labels import count_label, full_name, money_label
from starloom.functions.money import cents, from_cents, money, money_sum
from starloom.functions.tokens import NULL_TOKENS, is_null_token, null_tokens

__all__ = [
    "NULL_TOKENS",
    "category_key",
    "count_label",
    "full_name",
    "is_null_token",
    "lenient_compact_date",
    "lenient_iso_date",
    "cents",
    "from_cents",
    "money",
    "money_label",
    "money_sum",
    "null_tokens",
    "remove_hyphens",
    "strict_iso_date",
    "strip_token",
]
