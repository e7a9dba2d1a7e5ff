"""Procedures ranked by yearly volume. No block or year is ever sorted in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, row_number

from tallygrid.functions.cells import sum_sql
from tallygrid.operators.grid import build_sparse_year_rows
from tallygrid.operators.skew import Lookup, range_partitioned_window
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint


def _compute_yearly_volumes(tables: Tables) -> DataFrame:
    volumes = build_sparse_year_rows(tables).selectExpr(
        "block_id", "year", "proc_id", f"{sum_sql()} AS n"
    )
    return checkpoint(volumes.filter("n > 0"))


def rank_top_procs_by_block(tables: Tables, places: int = 5) -> DataFrame:
    """Return the top procedures by volume per block and year, with share and prior-year rank.

    Spark limits each task's rows to the top `places` before the shuffle. The prior-year rank is
    unbounded, so it is computed by counting higher-ranked procedures to avoid a full ranking.
    """
    volumes = _compute_yearly_volumes(tables)
    rank_window = Window.partitionBy("block_id", "year").orderBy(desc("n"), "proc_id")
    ranked = volumes.withColumn("place", row_number().over(rank_window))
    top_procs = Lookup.of(ranked.filter(f"place <= {places}"), "proc_id", "year")

    prior_volumes = volumes.selectExpr("block_id", "year + 1 AS year", "proc_id", "n")
    top_procs_prior = Lookup.of(
        prior_volumes.join(top_procs.side, top_procs.key, "left_semi"),
        "block_id",
        "year",
    )
    peer_volumes = prior_volumes.withColumnsRenamed(
        {"proc_id": "rival", "n": "rival_n"}
    )
    prior_ranks = (
        top_procs_prior.join(peer_volumes, "inner", spread_by=["rival"])
        .filter("rival_n > n OR (rival_n = n AND rival <= proc_id)")
        .groupBy("proc_id", "year")
        .agg(expr("int(count(*)) AS prior_place"))
    )
    block_totals = volumes.groupBy("block_id", "year").agg(F.sum("n").alias("block_n"))
    return (
        tables.read("procs", "proc_id", "proc_name")
        .join(top_procs.side, "proc_id")
        .join(block_totals, ["block_id", "year"])
        .join(prior_ranks, ["proc_id", "year"], "left")
        .selectExpr(
            "block_id",
            "year",
            "place",
            "proc_id",
            "proc_name",
            "n",
            "n / block_n AS share",
            "prior_place",
        )
    )


def assign_abc_classes(
    tables: Tables, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each year's procedures by volume and assign them to class A, B or C.

    A procedure is in class A if higher-ranked procedures account for less than `a_percent` of the
    year's volume, in class B if they account for less than `b_percent`, and otherwise in class C.
    """
    volumes = _compute_yearly_volumes(tables).selectExpr(
        "year", "proc_id", "n", "-n AS busiest_first"
    )
    ranked = range_partitioned_window(
        volumes,
        by=["year"],
        order=["busiest_first", "proc_id"],
        sums={"place": "1", "so_far": "n"},
    )
    yearly_totals = volumes.groupBy("year").agg(F.sum("n").alias("year_n"))
    return ranked.join(broadcast(yearly_totals), "year").selectExpr(
        "year",
        "proc_id",
        "n",
        "place",
        "so_far / year_n AS cum_share",
        f"""CASE WHEN (so_far - n) * 100 < year_n * {a_percent} THEN 'A'
                 WHEN (so_far - n) * 100 < year_n * {b_percent} THEN 'B'
                 ELSE 'C'
            END AS volume_class""",
    )
