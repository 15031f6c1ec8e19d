"""String normalization used by validation and matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .timecols import col

_EDGE_SPACE = r"^\s+|\s+$"
_INNER_SPACE = r"\s+"


def strip_space(c) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def code(c) -> Column:
    """Ward codes compare trimmed and upper-cased."""
    return F.upper(strip_space(c))


def op(c) -> Column:
    """Edit operations compare trimmed and lower-cased; null stays null."""
    return F.lower(strip_space(c))


def squeeze_space(c) -> Column:
    """Trim, and make inner runs of white space a single space; case and accents kept."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def fold_name(name: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, case-fold and squeeze spaces."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`fold_name`; Spark has no built-in Unicode decomposition."""
    return names.map(fold_name, na_action="ignore")
