"""Bronze -> typed event rows, and first-copy de-duplication.

``refine`` is a pure projection, so it runs unchanged on a bronze stream or
a bronze snapshot.  ``first_copies`` then keeps one row per key: the copy
from the archive file with the earliest hour, then the smallest raw text.
It is a partial-then-final aggregate, so a hot key (for instance the group
of events without an id) is reduced on the map side and never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_fields import LINE, json_field
from tidewater.functions.time import file_hour
from tidewater.schemas import ENVELOPE, EventKind, KINDS
from tidewater.session import COMPRESSED, fresh_folder


#: Stands for the hour of a file whose name has none.
LAST_HOUR = "9999-12-31 23:00:00"

#: Up to so many hours with ties are named in a condition; with more, all lines are read again.
_LISTED_HOURS = 1000

_IN_HEAD = {(source, path) for _, source, path, _ in ENVELOPE}


def copy_order_columns() -> list:
    """``_hour`` (the archive file's hour) and ``_line`` (the raw text): the
    order in which copies of one event compete."""
    last = F.lit(LAST_HOUR).cast("timestamp")
    return [F.coalesce(file_hour(F.col("source_file")), last).alias("_hour"),
            F.col("line").alias("_line")]


def _of_kinds(bronze: DataFrame, kinds: Iterable[EventKind]) -> DataFrame:
    kinds = list(kinds)
    names = [k.name for k in kinds]
    types = [k.event_type for k in kinds]
    cond = F.col("type").isin(types)
    if "kind" in bronze.columns:
        cond = F.col("kind").isin(names) & cond
    return bronze.where(cond)


def nested_field(bronze: DataFrame, source: str, path: str, sql_type: str):
    """A typed read of ``path`` inside the bronze variant ``source``.

    When the frame still carries the parsed line, the envelope (``_head``) has
    the value, or the full path is read from the line (``_v``) directly, which
    skips building the nested variant.
    """
    if "_head" in bronze.columns and (source, path) in _IN_HEAD:
        return json_field(F.col("_head")[source][path[2:]], "$", sql_type)
    if "_v" in bronze.columns:
        return json_field(F.col("_v"), f"{LINE}.{source}{path[1:]}", sql_type)
    return json_field(F.col(source), path, sql_type)


def envelope_columns(bronze: DataFrame, names: Iterable[str] | None = None) -> list:
    """``id``, ``event_time`` and the envelope columns ``names`` (all by default)."""
    cols = [F.col("id"), F.col("ts_created").alias("event_time")]
    cols += [nested_field(bronze, src, path, t).alias(name) for name, src, path, t in ENVELOPE
             if names is None or name in names]
    return cols


def refine(bronze: DataFrame, kind: str, keep_order: bool = True) -> DataFrame:
    """Typed rows of one kind, one per bronze row (copies not yet removed)."""
    spec = KINDS[kind]
    cols = envelope_columns(bronze)
    cols += [nested_field(bronze, "payload", path, t).alias(name) for name, path, t in spec.fields]
    if keep_order:
        cols += copy_order_columns()
    return _of_kinds(bronze, [spec]).select(*cols)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").options(**COMPRESSED).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(and_, [a[k].eqNullSafe(b[k]) for k in keys])


def first_copies(rows: DataFrame, keys: list[str], columns: list[str],
                 stage: str | None = None) -> DataFrame:
    """One row per ``keys`` value (NULL keys form one group): the first copy,
    from the file with the earliest hour, then with the smallest raw text.

    Exact, without sorting or moving raw text.  Copies that agree in all
    ``columns`` are one row with the earliest of their hours, whatever their
    texts; that leaves a single row of nearly every key.  Only keys whose
    copies differ are looked at again: the earliest hour decides, and where it
    has several different rows, the texts in the files of those hours.  All
    rows are written once, into ``stage`` or a fresh folder, so a report that
    uses them twice doesn't parse the lines again; a long-running stream gives
    a scratch folder that it removes after each bounded batch.
    """
    stage = stage or fresh_folder(rows.sparkSession, "first-copies")
    rest = [c for c in columns if c not in keys]
    stored = _stored(rows.groupBy(*keys, *rest).agg(F.min("_hour").alias("_hour")), f"{stage}/all")
    # Stored by themselves, the few keys show their true size, and no row is shuffled to meet them.
    differing = _stored(stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys), f"{stage}/differing")
    if differing.isEmpty():
        return stored.select(*columns)
    settled = stored.join(differing, _same_keys(stored, differing, keys), "left_anti").select(*columns)
    hourly = (stored.join(differing, _same_keys(stored, differing, keys), "left_semi").groupBy(*keys, "_hour")
              .agg(F.first(F.struct(*rest)).alias("_first"), F.count(F.lit(1)).alias("_n")))
    earliest = _stored(hourly.groupBy(*keys).agg(F.min_by(F.struct("_first", "_n", "_hour"), "_hour").alias("_e"))
                       .select(*keys, "_e.*"), f"{stage}/earliest")
    settled = settled.unionByName(earliest.where("_n = 1").select(*keys, "_first.*").select(*columns))
    ties = earliest.where("_n > 1").select(*keys, F.col("_hour").alias("_tied"))
    hours = [r[0] for r in ties.select(F.unix_seconds("_tied")).distinct().limit(_LISTED_HOURS + 1).collect()]
    if not hours:
        return settled
    tied = _stored(ties, f"{stage}/ties")
    # A plain condition on the file's hour is checked before a line is parsed.
    near = rows.where(F.unix_seconds("_hour").isin(hours)) if len(hours) <= _LISTED_HOURS else rows
    again = near.join(tied, _same_keys(near, tied, keys) & (near["_hour"] == tied["_tied"]), "left_semi")
    exact = _stored(again.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col("_line")).alias("_first")), f"{stage}/exact")
    return settled.unionByName(exact.select(*keys, "_first.*").select(*columns))


def silver(bronze: DataFrame, kind: str) -> DataFrame:
    """The typed, de-duplicated table of one kind from a bronze snapshot."""
    return first_copies(refine(bronze, kind), ["id"], KINDS[kind].columns)


def activity(bronze: DataFrame, kinds: Iterable[str] | None = None,
             extra: Iterable[str] = (), envelope: Iterable[str] | None = None) -> DataFrame:
    """Rows of several typed tables at once, as their union would give them.

    One scan and one shuffle instead of one per table: rows are kept by
    ``(kind, id)``, which is exactly each table's own de-duplication.  The
    envelope columns come with ``kind``; each name in ``extra`` is a payload
    column, NULL for kinds that do not have it.  A report that needs few
    columns names them in ``envelope``, so that only these are read, shuffled
    and stored (``kind``, ``id`` and ``event_time`` always come).
    """
    specs = [KINDS[k] for k in (kinds or KINDS)]
    extra = list(extra)
    cols = [F.col("kind")] + envelope_columns(bronze, envelope)
    for name in extra:
        branches = None
        for spec in specs:
            fields = {c: (p, t) for c, p, t in spec.fields}
            if name in fields:
                p, t = fields[name]
                expr = nested_field(bronze, "payload", p, t)
                cond = F.col("kind") == spec.name
                branches = F.when(cond, expr) if branches is None else branches.when(cond, expr)
        cols.append((branches if branches is not None else F.lit(None)).alias(name))
    rows = _of_kinds(bronze, specs).select(*cols, *copy_order_columns())
    columns = ["kind"] + [c for c in
                          ["id", "event_time"] + [c for c, _, _, _ in ENVELOPE if envelope is None or c in envelope] + extra]
    return first_copies(rows, ["id", "kind"], columns)
