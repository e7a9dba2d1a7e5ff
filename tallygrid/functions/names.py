"""Parse and match pipe-delimited name lists from a reporting service: `first|second|third`.

A list that is null or all spaces means "no filter". Any other list is split on `|`, and its tokens
are trimmed of spaces (U+0020 only). Empty tokens are kept, so `|` matches the empty name.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, lower, rtrim

NameList = str | Sequence[str] | None


def parse_names(names: NameList) -> list[str] | None:
    """Return the sorted, distinct names to filter on, or None if there is no filter.

    Items of a Python sequence are not split or trimmed, so use one for names that contain a pipe.
    """
    if isinstance(names, str):
        names = (
            [token.strip(" ") for token in names.split("|")]
            if names.strip(" ")
            else None
        )
    return None if names is None else sorted(set(names))


def trim_name_list(column: str) -> Column:
    """Trim spaces from a name list column, returning null if the result is empty."""
    return expr(f"nullif(trim({column}), '')")


def tokens_sql(column: str) -> str:
    """Return SQL for the distinct tokens of a name list column. A null result means no filter."""
    return rf"array_distinct(transform(split(nullif(trim({column}), ''), r'\|'), t -> trim(t)))"


def folded(name: Column | str) -> Column:
    """Lowercase and right-trim a name to emulate a case-insensitive database collation."""
    return rtrim(lower(name))


def folded_sql(name: str) -> str:
    """Return the SQL equivalent of `folded`. Safe to apply to a whole list before splitting."""
    return f"rtrim(lower({name}))"


def is_listed(column: str, names: Sequence[str], ignore_case: bool = False) -> Column:
    """Check whether the column value is in `names`. Null values never match."""
    if ignore_case:
        return folded(column).isin([folded(lit(name)) for name in names])
    return col(column).isin(list(names))


def is_selectable(column: str) -> Column:
    """Check whether the name can be expressed as a token in a pipe-delimited list."""
    return expr(
        f"coalesce({column} = trim({column}) AND NOT contains({column}, '|'), false)"
    )
