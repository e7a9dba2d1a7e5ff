"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from tallygrid.llm.tasks import ddl_to_arrow_schema
from tallygrid.llm.tokens import read_ranks
from tallygrid.sources.tables import table_path

# Column names that collide with operators' internal columns or need special quoting.
CLASHING_COLUMNS = [
    "row",
    "shard",
    "start",
    "score",
    "kept",
    "items",
    "root",
    "doc",
    "given",
    "a.b c",
]


def make_df(spark, rows, schema):
    """Create a two-partition DataFrame that preserves the order of `rows`."""
    arrow_schema = ddl_to_arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def read_sample_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(table_path(data_dir, table), columns=list(columns))
    return sorted(zip(*(column.to_pylist() for column in arrow_table.columns)))


def generate_text(seed, n_words):
    """Generate random words that are effectively unique to `seed`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(n_words)
    )


def decode_packed_texts(packed_df):
    """Decode each document from its packed chunks, asserting it ends with the end-of-text token."""
    token_by_id = {rank: token for token, rank in read_ranks().items()}
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.token_start):
        assert (chunk.token_start, chunk.n_tokens) == (
            len(token_ids_by_doc[chunk.doc_id]),
            len(chunk.tokens),
        )
        token_ids_by_doc[chunk.doc_id] += chunk.tokens
    assert {token_ids.pop() for token_ids in token_ids_by_doc.values()} == {
        len(token_by_id)
    }
    return {
        doc_id: b"".join(map(token_by_id.get, token_ids)).decode()
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def reference_components(nodes, edges):
    """Map each node to its degree and the smallest node in its connected component."""
    adjacency = {node: set() for node in nodes}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = root
                frontier += adjacency[node]
    return {node: (len(adjacency[node]), component_ids[node]) for node in nodes}
