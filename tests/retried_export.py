"""Run an export in which every task fails once midway. Requires a separate process with task retries enabled."""

import sys

from pyspark import TaskContext
from pyspark.sql.functions import expr, udf

from feltwork.session import build_session
from feltwork.sources.exports import export_parquet

if __name__ == "__main__":
    spark = build_session("local[2,2]", {"spark.sql.files.maxRecordsPerFile": "100"})
    spark.sparkContext.setLogLevel("OFF")
    attempt = udf(lambda _: TaskContext.get().attemptNumber(), "int")
    rows = spark.range(0, 1000, numPartitions=2).withColumn("attempt", attempt("id"))
    dying = expr(
        "if(attempt = 0 AND id % 500 = 250, raise_error('lost on purpose'), id)"
    )
    export_parquet(rows.withColumn("id", dying), sys.argv[1])
