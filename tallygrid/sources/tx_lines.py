"""The text files that offices send: one `tx_id,proc_id,ts,active` per line, without quoting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallygrid.sources.workspace import checkpoint

HEADER_LINE = "tx_id,proc_id,ts,active"
_FIELDS = HEADER_LINE.split(",")

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)?\z"
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as rows of `file_name`, `line_no` (1-based) and `raw_line`.

    Large files are split into blocks and read in parallel. Line numbers are derived from each
    line's position within its block and the line counts of the preceding blocks.
    """
    lines = checkpoint(
        spark.read.text(folder).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_stats = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("last_line_no", running_line_count)
    )
    return lines.join(block_stats, ["file_name", "block"]).selectExpr(
        "file_name", "last_line_no - (last_serial - serial) AS line_no", "raw_line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each `raw_line`. Malformed lines never fail the job.

    Returns `file_name`, `line_no`, `raw_line`, the four typed fields and `defect`. `defect` is
    null for a valid line, and otherwise the first match among HEADER, FIELD_COUNT, BAD_TX_ID,
    BAD_PROC_ID, BAD_TS and BAD_FLAG. Empty fields and the literal NULL are parsed as null. All
    fields except `tx_id` are nullable.
    """
    raw_fields = lines.selectExpr(
        "*", f"split(raw_line, ',', {len(_FIELDS) + 1}) AS fields"
    ).selectExpr(
        "*",
        *(f"trim(get(fields, {i})) AS {field}_text" for i, field in enumerate(_FIELDS)),
    )
    parsed_df = raw_fields.selectExpr(
        "*",
        f"IF(tx_id_text RLIKE r'{_ID_PATTERN}', try_cast(tx_id_text AS bigint), NULL) AS tx_id",
        f"IF(proc_id_text RLIKE r'{_ID_PATTERN}', try_cast(proc_id_text AS bigint), NULL) AS proc_id",
        f"IF(ts_text RLIKE r'{_TIMESTAMP_PATTERN}', try_cast(ts_text AS timestamp_ntz), NULL) AS ts",
        "CASE active_text WHEN '1' THEN true WHEN '0' THEN false END AS active",
    )
    defect_sql = f"""
        CASE WHEN raw_line = '{HEADER_LINE}' THEN 'HEADER'
             WHEN size(fields) != {len(_FIELDS)} THEN 'FIELD_COUNT'
             WHEN tx_id IS NULL THEN 'BAD_TX_ID'
             WHEN proc_id IS NULL AND proc_id_text NOT IN ('', 'NULL') THEN 'BAD_PROC_ID'
             WHEN ts IS NULL AND ts_text NOT IN ('', 'NULL') THEN 'BAD_TS'
             WHEN active IS NULL AND active_text NOT IN ('', 'NULL') THEN 'BAD_FLAG'
        END AS defect"""
    return parsed_df.selectExpr(
        "file_name", "line_no", "raw_line", *_FIELDS, defect_sql
    )
