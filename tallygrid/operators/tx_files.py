"""Deduplicate and audit the offices' transaction files. Later lines supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tallygrid.operators.skew import Lookup
from tallygrid.sources.tx_lines import parse_lines
from tallygrid.sources.workspace import checkpoint


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    """Return the latest valid line for each `tx_id`, determined by file name, then line number."""
    latest = F.max(struct("file_name", "line_no", "proc_id", "ts", "active")).alias(
        "last"
    )
    return (
        parsed.filter("defect IS NULL")
        .groupBy("tx_id")
        .agg(latest)
        .select(
            "tx_id",
            "last.proc_id",
            "last.ts",
            "last.active",
            "last.file_name",
            "last.line_no",
        )
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines, excluding headers, with their rejection `reason`."""
    return parsed.filter("defect != 'HEADER'").selectExpr(
        "file_name", "line_no", "defect AS reason", "raw_line"
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome: LOADED, SUPERSEDED or the rejection reason."""
    parsed = checkpoint(
        parse_lines(lines).select("file_name", "line_no", "tx_id", "defect")
    )
    valid = parsed.filter("defect IS NULL")
    tx_versions = valid.groupBy("tx_id").agg(
        F.max(struct("file_name", "line_no")).alias("last"),
        count("*").alias("versions"),
    )
    duplicates = Lookup.of(tx_versions.filter("versions > 1"), "tx_id")
    classified = duplicates.join(
        valid, "left", spread_by=["file_name", "line_no"]
    ).selectExpr(
        "file_name",
        "line_no",
        "IF(struct(file_name, line_no) < last, 'SUPERSEDED', 'LOADED') AS verdict",
    )
    rejected = parsed.filter("defect IS NOT NULL").selectExpr(
        "file_name", "line_no", "defect AS verdict"
    )
    return (
        classified.unionByName(rejected)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
