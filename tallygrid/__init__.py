"""Spark library for reporting the monthly status history of a procedure catalogue."""

from tallygrid.errors import ReportError, SchemaError
from tallygrid.functions.months import DateRange
from tallygrid.operators.grid import StatusGrid
from tallygrid.operators.report import status_report
from tallygrid.operators.report_function import (
    install_status_report,
    register_status_report,
)
from tallygrid.sources.tables import Tables

__all__ = [
    "DateRange",
    "ReportError",
    "SchemaError",
    "StatusGrid",
    "Tables",
    "install_status_report",
    "register_status_report",
    "status_report",
]
