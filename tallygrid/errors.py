"""Errors that callers are expected to handle."""

MESSAGES = {
    "RANGE_START_MISSING": "an end date needs a start date",
    "RANGE_END_MISSING": "a start date needs an end date",
    "NO_ACTIVE_TRANSACTIONS": "no active transaction has a time, so there is no history",
    "RANGE_INVERTED": "the start date lies after the end date",
    "RANGE_END_TOO_LATE": "the end date must lie before 9999-12-31",
    "CONTROL_TOTALS_DIFFER": "the report does not add up to the transactions that it should count",
}


class ReportError(ValueError):
    """Raised when a report request cannot be fulfilled. `code` is a key of `MESSAGES`."""

    def __init__(self, code: str):
        super().__init__(code)
        self.code = code

    def __str__(self) -> str:
        return f"{self.code}: {MESSAGES[self.code]}"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""
