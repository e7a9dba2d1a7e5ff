"""Fuzzy matching of procedure name variants, which split report rows and are missed by filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallygrid.operators.components import find_connected_components
from tallygrid.operators.skew import Lookup
from tallygrid.sources.workspace import checkpoint

# Deletes the character at 1-based position `gap` from `spelling`; gap 0 leaves it unchanged.
_DELETION_VARIANT_SQL = (
    "IF(gap = 0, spelling, concat(left(spelling, gap - 1), substr(spelling, gap + 1)))"
)


def group_name_variants(procs: DataFrame) -> DataFrame:
    """Group the procedures of a block whose names are linked by chains of one-character edits.

    Names are lowercased and trimmed before comparison. Returns one row per procedure in a group of
    two or more, with `group_id` (the group's minimum `proc_id`) and `group_size`.
    """
    spelling_key = ["block_id", "spelling"]
    normalised_procs = procs.selectExpr(
        "proc_id", "block_id", "proc_name", "trim(lower(proc_name)) AS spelling"
    ).filter("block_id IS NOT NULL AND spelling != ''")
    spellings = checkpoint(
        normalised_procs.groupBy(*spelling_key).agg(
            F.min("proc_id").alias("node"), count("*").alias("n_procs")
        )
    )
    components = find_connected_components(
        _find_one_edit_edges(spellings), "node", "hub"
    )
    grouped = spellings.join(components, "node", "left").selectExpr(
        *spelling_key, "n_procs", "coalesce(root, node) AS group_id"
    )
    group_sizes = grouped.groupBy("group_id").agg(F.sum("n_procs").alias("group_size"))
    groups_lookup = Lookup.of(group_sizes.filter("group_size > 1"), "group_id")
    variants_lookup = Lookup.of(
        groups_lookup.join(grouped, "inner", spread_by=spelling_key), *spelling_key
    )
    return variants_lookup.join(
        normalised_procs, "inner", spread_by=["proc_id"]
    ).select("proc_id", "block_id", "proc_name", "group_id", "group_size")


def _find_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return edges (`node`, `hub`) with the same connected components as all one-edit pairs.

    Two spellings differ by a substitution if deleting the same position from both gives the same
    string, and by an insertion if one is a deletion variant of the other. Spellings that share a
    variant are linked to one hub among them, which avoids enumerating pairs. Group size is bounded
    by the number of one-character insertions into the variant. Hashes only select candidates;
    edges are based on exact string matches.
    """
    hashed = spellings.selectExpr(
        "*", "explode(sequence(0, length(spelling))) AS gap"
    ).selectExpr(
        "node", "gap", f"xxhash64(block_id, {_DELETION_VARIANT_SQL}) AS digest"
    )
    hash_window = Window.partitionBy("digest")
    flagged = hashed.withColumn(
        "shared", F.min("node").over(hash_window) < F.max("node").over(hash_window)
    )
    candidates = (
        flagged.filter("shared")
        .join(spellings, "node")
        .selectExpr("node", "gap", "block_id", f"{_DELETION_VARIANT_SQL} AS remainder")
    )
    variant_window = Window.partitionBy("block_id", "remainder")
    exact_match_node = expr("min(IF(gap = 0, node, NULL))").over(variant_window)
    min_node_at_position = F.min("node").over(
        variant_window.orderBy("gap").rangeBetween(0, 0)
    )
    return candidates.select(
        "node", coalesce(exact_match_node, min_node_at_position).alias("hub")
    )
