"""Key reconciliation between the CRM and ERP systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the ERP demographics extract puts in front of the CRM customer key.
DEMOGRAPHICS_KEY_TOKEN = "NASA"


def strip_token(c: Column, token: str = DEMOGRAPHICS_KEY_TOKEN) -> Column:
    """Remove every occurrence of ``token`` (case-sensitive, anywhere in the text)."""
    return F.replace(c, F.lit(token), F.lit(""))


def remove_hyphens(c: Column) -> Column:
    """Remove every '-' character, wherever it stands."""
    return F.replace(c, F.lit("-"), F.lit(""))


def matching_key(c: Column, prefixes: tuple[str, ...] = ()) -> Column:
    """A customer key in the form under which both systems' spellings agree.

    Only ASCII letters and digits count, whatever their case, and the first of
    ``prefixes`` that the key begins with is dropped.  A key with nothing left is NULL.
    """
    bare = F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", ""))
    if prefixes:
        bare = F.regexp_replace(bare, f"^(?:{'|'.join(prefixes)})", "")
    return F.nullif(bare, F.lit(""))


def category_key(product_key: Column, tokens: int = 1) -> Column:
    """Category id derived from a product key.

    The key's text before its ``tokens``-th hyphen (the whole key when it has
    fewer), with the remaining hyphens turned into underscores.  ``tokens=1``
    gives the first code only; ``tokens=2`` gives ``CC_SS``, the form the ERP
    category list uses.
    """
    if tokens < 1:
        raise ValueError("tokens must be at least 1")
    head = F.substring_index(product_key, "-", tokens)
    return head if tokens == 1 else F.replace(head, F.lit("-"), F.lit("_"))
