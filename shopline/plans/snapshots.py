"""Writing job outputs as new table snapshots.

Parquet tables are immutable here: a job never updates its input folder.
Tables that only grow (sale, sale_detail, purchase orders, receipts) get the
new rows written as an appendix; tables whose rows change (stock, customers,
points) get a whole new snapshot.  Each run writes into a folder of its own,
which must not exist yet.

The outputs of one job are independent writes, so they are submitted as
concurrent Spark jobs: small snapshots no longer wait behind large ones, and
the scheduler keeps every executor busy across all of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from shopline.session import path_exists

# Upper bound on output tables written at the same time by one job.
MAX_CONCURRENT_WRITES = 4


def write_outputs(out: str, outputs: dict[str, DataFrame]) -> dict[str, str]:
    """Write each DataFrame to `out/<name>`; refuse an existing `out`. Returns the paths."""
    if not outputs:
        return {}
    spark = next(iter(outputs.values())).sparkSession
    out = out.rstrip("/")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    paths = {name: f"{out}/{name}" for name in outputs}

    def write(name: str) -> None:
        outputs[name].write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(outputs))) as pool:
        for future in [pool.submit(write, name) for name in outputs]:
            future.result()
    return paths


def read_output(spark, paths: dict[str, str], name: str) -> DataFrame:
    """Read back one written output."""
    return spark.read.parquet(paths[name])
