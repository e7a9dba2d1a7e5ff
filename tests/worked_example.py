"""A synthetic catalog and twelve transactions, small enough to compute the report by hand."""

from datetime import date

from tests.support import at

BLOCKS = [(10, 1, "Permits", True), (20, 2, "Tax", True), (30, 3, "Legacy", False)]

PROCS = [
    (1, 10, 1, "Register", True, None),
    (2, 10, 2, "Renew", True, date(2024, 2, 15)),
    (3, 20, 1, "Refund", True, date(2024, 3, 1)),
    (4, 20, 2, "Old", False, None),
    (5, 30, 1, "Hidden", True, None),
]

_RECORDED_AT = at("2024-05-01")
TX = [
    (1, 1, at("2023-12-05"), True, _RECORDED_AT),
    (2, 1, at("2024-01-31 23:59:59.999999"), True, _RECORDED_AT),
    (3, 1, at("2024-03-10"), False, _RECORDED_AT),
    (
        4,
        2,
        at("2024-01-20"),
        True,
        _RECORDED_AT,
    ),  # before the enablement month: excluded
    (
        5,
        2,
        at("2024-02-01"),
        True,
        _RECORDED_AT,
    ),  # before enablement, but same month: counted
    (6, 2, at("2024-02-20"), True, _RECORDED_AT),
    (7, 3, at("2024-02-29"), True, _RECORDED_AT),
    (8, 3, at("2024-03-31 08:00"), True, _RECORDED_AT),
    (
        9,
        4,
        at("2024-04-02"),
        True,
        _RECORDED_AT,
    ),  # inactive procedure: only extends the date range
    (10, 5, at("2024-01-01"), True, _RECORDED_AT),
    (
        11,
        None,
        at("2023-11-15"),
        True,
        _RECORDED_AT,
    ),  # null proc_id: only extends the date range
    (12, 1, None, True, _RECORDED_AT),
]

TABLES = {"proc_blocks": BLOCKS, "procs": PROCS, "proc_tx": TX}


def report_row(block, proc, year, cells, total):
    """Build a report row. `cells` lists monthly values starting in January, with "-" for null."""
    months = [None if cell == "-" else cell for cell in cells.split()]
    return (*block, *proc, year, *months, *[None] * (12 - len(months)), total)


PERMITS, TAX = (1, "Permits"), (2, "Tax")
REGISTER = (1, "Register")
RENEW = (2, "Renew")
REFUND = (1, "Refund")

FULL_HISTORY = [
    report_row(PERMITS, REGISTER, 2023, "- - - - - - - - - - 0 1", 1),
    report_row(PERMITS, REGISTER, 2024, "1 0 0 0", 1),
    report_row(PERMITS, RENEW, 2023, "- - - - - - - - - - ST ST", 0),
    report_row(PERMITS, RENEW, 2024, "ST 2 0 0", 2),
    report_row(TAX, REFUND, 2023, "- - - - - - - - - - ST ST", 0),
    report_row(TAX, REFUND, 2024, "ST ST 1 0", 1),
]
