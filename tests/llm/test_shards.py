from pyspark.sql.functions import col, count, spark_partition_id

from tallygrid.llm.shards import Shards, find_row_positions
from tallygrid.llm.tasks import with_group_totals
from tests.support import assert_same_rows, executed_plan, collect_rows
from tests.test_task_retries import SIZE, flaky_ids


def test_revisit_joins_findings_after_task_failures_without_shuffling_text(spark):
    def attach_text(docs, findings):
        yield {
            "doc_id": findings["doc_id"],
            "text": docs["text"].take(find_row_positions(docs, findings)),
        }

    shards = Shards.of(flaky_ids(spark).toDF("doc_id"), col("doc_id").cast("string"))
    findings = shards.rows.select("row", "doc_id")
    result_df = shards.revisit(findings, attach_text, "doc_id long, text string")
    assert_same_rows(result_df, [(doc_id, str(doc_id)) for doc_id in range(SIZE)])
    assert executed_plan(result_df).count("Exchange") == 1


def test_group_totals_keep_hot_key_distributed_across_partitions(large_spark):
    skewed_df = large_spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, id, -1) AS key"
    )
    totals_df = with_group_totals(skewed_df, "key", "id", n=count("*"))
    actual = collect_rows(totals_df.select("key", "n", spark_partition_id()))
    assert len(actual) == 9000 and all(
        n == (6000 if key == -1 else 1) for key, n, _ in actual
    )
    assert len({partition_id for key, _, partition_id in actual if key == -1}) >= 4
