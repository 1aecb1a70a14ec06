import pyarrow as pa
from pyspark.sql import functions as F
from wayline.sources.tables import InputTables

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_capped_for_long_lines(spark, tmp_path):
    @F.arrow_udf("long")
    def batch_bytes(lines: pa.Array) -> pa.Array:
        return pa.array([lines.nbytes] * len(lines))

    session = InputTables(spark.newSession(), str(tmp_path)).spark
    lines_df = session.range(0, 2000, 1, 1).selectExpr(
        "array_repeat(double(id), 1000) AS line"
    )
    assert lines_df.select(F.max(batch_bytes("line"))).first()[0] < 3 * 2**20


def test_configured_batch_size_is_not_overridden(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BYTES_CONF, "1000000")
    assert (
        InputTables(session, str(tmp_path)).spark.conf.get(ARROW_MAX_BYTES_CONF)
        == "1000000"
    )


def max_python_workers_per_task(node, parent_count=0):
    """Return the maximum number of Python operators in one task of a physical plan. Each uses its own worker."""
    worker_count = (
        0
        if "Exchange" in node.nodeName()
        else parent_count + ("Python" in node.nodeName())
    )
    children = node.children()
    return max(
        [
            worker_count,
            *(
                max_python_workers_per_task(children.apply(n), worker_count)
                for n in range(children.size())
            ),
        ]
    )
