"""Raw lines -> bronze rows.

Each line is parsed once into a variant.  The envelope keys are read from
it; the four nested values stay variants so later jobs can read any path
without touching the text again.  Nothing is filtered: a broken line gives a
row of NULLs with its lineage, so the bronze table accounts for every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json_fields import (
    LINE, json_instant, json_integer, json_value, one_value, parse_line,
)
from tidewater.schemas import BRONZE_COLUMNS, ENVELOPE, KIND_OF_TYPE


def json_text(v: Column) -> Column:
    """``v`` only when it is a JSON string."""
    return F.when(F.to_json(v).startswith('"'), F.try_variant_get(v, F.lit("$"), "string"))


def kind_of(event_type: Column) -> Column:
    """Short kind name for the ten handled types, ``other`` for the rest."""
    mapping = F.create_map(*[x for pair in KIND_OF_TYPE.items() for x in map(F.lit, pair)])
    return F.coalesce(mapping[event_type], F.lit("other"))


def _head_type() -> str:
    """The envelope as nested JSON values: every key that a typed table reads outside the payload."""
    inner = {}
    for _, source, path, _ in ENVELOPE:
        inner.setdefault(source, []).append(f"{path[2:]}: variant")
    nested = [f"{source}: struct<{', '.join(names)}>" for source, names in inner.items()]
    return f"struct<{', '.join(['id: variant', 'type: variant', 'created_at: variant', *nested])}>"


def parse_once(lines: DataFrame, text: str = "value", source: str = "source_file") -> DataFrame:
    """``source_file``, ``line``, ``_v`` (the parsed line) and ``_head`` (its envelope), each line parsed once.

    ``_v`` and ``_head`` are NULL if the line isn't one JSON value.  Both come
    from a one-element ``explode``: a generated column cannot be inlined into
    later filters, so a filter on the event type is evaluated on what was read
    instead of parsing the text again below the projection.  The envelope is
    taken in one walk over the line's keys, not in one search for each field.
    """
    parsed = lines.select(F.col(source).alias("source_file"), F.col(text).alias("line"),
                          F.explode(F.array(parse_line(F.col(text)))).alias("_parsed"))
    head = F.try_variant_get("_parsed", F.lit(LINE), _head_type())
    row = F.when(one_value(F.col("_parsed")), F.struct(F.col("_parsed").alias("_v"), head.alias("_head")))
    return parsed.select("source_file", "line", F.explode(F.array(row)).alias("_row")).select("source_file", "line", "_row.*")


def parse_lines(lines: DataFrame, text: str = "value", source: str = "source_file",
                ingested_at: Column | None = None) -> DataFrame:
    """Parse a frame of raw lines into bronze rows (batch or streaming).

    Output columns: the bronze envelope, then ``line`` (the raw text),
    ``kind`` (the handled kind or ``other``), ``_v`` (the parsed line) and
    ``_head`` (its envelope).  Typed reads use the last two directly; they are
    not stored.
    """
    v, head = F.col("_v"), F.col("_head")
    # Filters and kinds ask for the type again and again; generated, it is read once a line.
    parsed = parse_once(lines, text, source).select("*", F.explode(F.array(json_text(head["type"]))).alias("type"))
    out = parsed.select(
        json_integer(head["id"]).alias("id"),
        "type",
        json_value(v, f"{LINE}.actor").alias("actor"),
        json_value(v, f"{LINE}.repo").alias("repo"),
        json_value(v, f"{LINE}.payload").alias("payload"),
        json_value(v, f"{LINE}.org").alias("org"),
        json_instant(head["created_at"]).alias("ts_created"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
        "source_file",
        "line",
        "_v",
        "_head",
    )
    return out.withColumn("kind", kind_of(F.col("type")))


def bronze_view(bronze: DataFrame) -> DataFrame:
    """The published bronze columns, without the physical helpers."""
    return bronze.select(*BRONZE_COLUMNS)


def line_status(text: Column) -> Column:
    """Classify a raw line: ``object``, ``empty``, ``not_object`` or ``not_json``."""
    is_json = one_value(parse_line(text))
    is_object = is_json & text.rlike(r"^[ \t\r\n]*\{")
    return (F.when(text == "", "empty")
            .when(is_object, "object")
            .when(is_json, "not_object")
            .otherwise("not_json"))
