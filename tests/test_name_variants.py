import random
from itertools import combinations, pairwise

from tallygrid.operators.components import find_connected_components
from tallygrid.operators.name_variants import group_name_variants
from tests.support import assert_same_rows


def within_one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_groups(procs):
    candidates = [
        (proc_id, block_id, name, name.lower().strip(" "))
        for proc_id, block_id, _, name, *_ in procs
    ]
    candidates = [row for row in candidates if row[1] is not None and row[3]]
    group_by_id = {row[0]: {row[0]} for row in candidates}
    for left, right in combinations(candidates, 2):
        if left[1] == right[1] and within_one_edit(left[3], right[3]):
            merged_group = group_by_id[left[0]] | group_by_id[right[0]]
            group_by_id.update(dict.fromkeys(merged_group, merged_group))
    members = [
        (*row[:3], min(group_by_id[row[0]]), len(group_by_id[row[0]]))
        for row in candidates
    ]
    return [member for member in members if member[-1] > 1]


def test_groups_match_brute_force_pairwise_comparison(make_tables):
    rng = random.Random(1)
    names = ["".join(rng.choices("aAbé😀 ", k=rng.randrange(9))) for _ in range(500)]
    block_ids = [1, 1, 2, 3, None]
    procs = [
        (proc_id, rng.choice(block_ids), 1, name, None, None)
        for proc_id, name in enumerate(names)
    ]
    groups_df = group_name_variants(make_tables(procs=procs).read("procs"))
    assert_same_rows(groups_df, brute_force_groups(procs))


def test_compares_full_names_and_counts_transpositions_as_two_edits(make_tables):
    prefix = "licence " * 300
    names = [
        prefix + "ab",
        prefix + "ba",
        prefix + "xyz",
        prefix + "xy",
        "x" + prefix[1:] + "xy",
    ]
    procs = [(proc_id, 1, 1, name, True, None) for proc_id, name in enumerate(names)]
    groups_df = group_name_variants(make_tables(procs=procs).read("procs"))
    assert_same_rows(groups_df.select("proc_id", "group_id"), [(2, 2), (3, 2), (4, 2)])


def test_connected_components_scales_to_long_chains(spark):
    edges_df = spark.range(50_000).selectExpr("id", "id + 1 AS next")
    components_df = find_connected_components(edges_df, "id", "next")
    assert_same_rows(components_df.groupBy("root").count(), [(0, 50_000)])


def test_shuffled_chain_becomes_one_component(spark):
    nodes = random.Random(2).sample(range(1000), 1000)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (2001, 2000), (3000, 3000)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 1000)] + [(2001, 2000)]
    assert_same_rows(find_connected_components(edges_df, "a", "b"), expected)
