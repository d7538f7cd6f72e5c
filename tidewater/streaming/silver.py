"""Bronze stream -> the ten typed tables, incrementally.

Each typed table has its own stream and checkpoint.  A micro-batch keeps
the first copy of each id within the batch (earliest file hour, then
smallest raw text), then drops ids the table already holds, using a
null-safe comparison so the group of events without an id is emitted once
ever.  Ids grow with time, so a batch's ids lie in a few stretches - one for
the latest hours and some for late events - and only stored files that reach
into these are read.  A semi-join driven by the batch's ids then finds those
already stored; AQE broadcasts the batch side when it is small.  Because the
check is against the stored table itself, a replayed batch writes nothing twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.silver import first_copies, refine
from tidewater.schemas import KINDS
from tidewater.session import fresh_folder
from tidewater.sources.files import has_data_files, remove_own_folder
from tidewater.sources.tables import append, read_back
from tidewater.streaming.bronze import run_until_done, stream_bronze


#: How Spark names the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: A batch's ids are looked for in at most this many stretches of the stored ids.
STRETCHES = 16
_CELLS = 1024


def near_ids(rows: DataFrame, key: str = "id", stretches: int = STRETCHES) -> Column:
    """A condition that every ``key`` of ``rows`` meets and few others do: ranges without the widest gaps."""
    ends = rows.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.max(F.col(key).isNull()).alias("unnamed")).first()
    found = [F.col(key).isNull()] if ends["unnamed"] else []
    if ends["low"] is not None:
        # At most about a thousand cells, whatever the size of the batch.
        width = (ends["high"] - ends["low"]) // _CELLS + 1
        cells = (rows.where(F.col(key).isNotNull()).groupBy(F.expr(f"`{key}` div {width}L").alias("cell"))
                 .agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy("low").collect())
        gaps = sorted(range(1, len(cells)), key=lambda i: cells[i - 1]["high"] - cells[i]["low"])[:stretches - 1]
        edges = [0, *sorted(gaps), len(cells)]
        found += [F.col(key).between(cells[a]["low"], cells[b - 1]["high"]) for a, b in zip(edges, edges[1:])]
    return reduce(or_, found, F.lit(False))


def only_new(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Rows of ``rows`` whose id the table at ``table_path`` does not hold
    (NULL ids compare equal)."""
    if not has_data_files(spark, table_path):
        return rows
    return drop_known(rows, spark.read.parquet(table_path).where(near_ids(rows)), ["id"])


def drop_known(rows: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Rows whose key does not occur in ``stored``.  The stored side is
    reduced to the keys of ``rows`` with a semi-join first, so the (large)
    history is scanned once and never shuffled whole."""
    keys = list(keys)
    stored = stored.select(*keys)
    wanted = rows.select(*keys).distinct()
    cond = None
    for k in keys:
        c = stored[k].eqNullSafe(wanted[k])
        cond = c if cond is None else cond & c
    seen = stored.join(wanted, cond, "left_semi")
    seen = seen.select(*[seen[k].alias(f"_seen_{k}") for k in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(seen[f"_seen_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(seen, cond, "left_anti")


def append_typed(rows: DataFrame, kind: str, table_path: str) -> None:
    """Add rows to a typed table.

    Folders are named by a copy of the partition column, because Spark keeps empty
    values in the folder of NULL; the column itself stays in the files.  Rows are in
    order of their ids, so that every part of a file covers a narrow range.
    """
    folders = {f"{c}_folder": F.when(~F.col(c).isin("", NO_VALUE), F.col(c)) for c in KINDS[kind].partition_by}
    append(rows.withColumns(folders).sortWithinPartitions(*folders, "id"), table_path, list(folders))


def create_typed(spark: SparkSession, kind: str, table_path: str) -> bool:
    """Create a typed table without rows unless it exists; says whether it did."""
    if has_data_files(spark, table_path):
        return False
    folders = "".join(f"/{c}_folder={NO_VALUE}" for c in KINDS[kind].partition_by)
    append(spark.createDataFrame([], KINDS[kind].schema), table_path + folders)
    return True


def refine_batch(spark: SparkSession, batch: DataFrame, kind: str, table_path: str) -> None:
    spec = KINDS[kind]
    stage = fresh_folder(spark, f"stage-{kind}")
    firsts = first_copies(batch, ["id"], spec.columns, stage=stage)
    append_typed(only_new(spark, firsts, table_path), kind, table_path)
    remove_own_folder(spark, stage)


def start_refine(spark: SparkSession, kind: str, bronze_path: str, table_path: str,
                 checkpoint: str):
    """Start the stream that appends new events of ``kind`` to its table."""
    rows = refine(stream_bronze(spark, bronze_path), kind)
    return (rows.writeStream
            .foreachBatch(lambda batch, _: refine_batch(spark, batch, kind, table_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def refine_kind(spark: SparkSession, kind: str, bronze_path: str, table_path: str,
                checkpoint: str) -> None:
    run_until_done(start_refine(spark, kind, bronze_path, table_path, checkpoint))


def read_silver(spark: SparkSession, kind: str, table_path: str) -> DataFrame:
    """A typed table with its declared columns and types (empty if never written)."""
    schema = KINDS[kind].schema
    if not has_data_files(spark, table_path):
        return spark.createDataFrame([], schema)
    return read_back(spark, table_path, schema)
