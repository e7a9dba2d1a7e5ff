"""SQL expressions that format report cells from a *year row*.

A year row has the live counts `n1`..`n12` and three month numbers relative to its year, each of
which may fall outside 1..12: `first_in_range`, `last_in_range` and `first_live`.
"""

# Marker shown for a month that ended before the procedure was enabled.
NOT_YET_ENABLED = "ST"

MONTHS = range(1, 13)
COUNT_COLUMNS = [f"n{month}" for month in MONTHS]
CELL_COLUMNS = [f"m{month}" for month in MONTHS]
COUNT_ARRAY = f"array({', '.join(COUNT_COLUMNS)})"


def sum_sql(first_month: int = 1, last_month: int = 12) -> str:
    """Return SQL that sums the counts from `first_month` to `last_month`, inclusive."""
    return " + ".join(COUNT_COLUMNS[first_month - 1 : last_month])


def cell_sql(first_month: int, last_month: int, value_sql: str | None = None) -> str:
    """Return SQL for the cell covering `first_month` to `last_month`, inclusive.

    The cell is null if no month is in range, and `ST` if all in-range months precede enablement.
    Otherwise it is `value_sql`, which defaults to the summed counts cast to a string.
    """
    return f"""
        CASE WHEN {last_month} < first_in_range OR {first_month} > last_in_range THEN NULL
             WHEN least({last_month}, last_in_range) < first_live THEN '{NOT_YET_ENABLED}'
             ELSE {value_sql or f"string({sum_sql(first_month, last_month)})"}
        END"""


def merged_counts_sql() -> list[str]:
    """Return aggregates that merge year rows, keeping each month's lexicographic maximum count.

    `max` over strings would force a sort-based aggregation, so each count is encoded as a number
    with the same ordering as its string: its digits right-padded to 18 places, plus their count.
    """
    return [
        *(
            f"""max(IF({column} < 10, {column} * {10**17}L + 1,
                       bigint(rpad(string({column}), 18, '0')) + length(string({column})))) AS ranked_{column}"""
            for column in COUNT_COLUMNS
        ),
        *(
            f"max({bound}) AS {bound}"
            for bound in ("first_in_range", "last_in_range", "first_live")
        ),
        f"sum({sum_sql()}) AS total",
    ]


def merged_cells_sql() -> list[str]:
    """Return expressions that decode the output of `merged_counts_sql` into cells `m1`..`m12`."""
    return [
        f"{cell_sql(m, m, f'left(string(ranked_n{m} div 100), int(ranked_n{m} % 100))')} AS m{m}"
        for m in MONTHS
    ]
