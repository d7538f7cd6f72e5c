"""Secret scan with multipart credential linking.

Some secrets give themselves away: an assignment to a telling name, an access
key id, a long hexadecimal string.  Others look like any random word or host
and only matter in company.  The scan collects access identifiers, possible
secrets and endpoints of a text, joins them by interval within a scope, and
reports a weak candidate only where a complementary part stands close by.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.tables import read_table

#: What counts as a secret on its own, with the least length of the part that decides.
STRONG = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),  # runs are matched whole, so short ones need no look
}
#: Parts that need company: who logs in, with what, and where.
WEAK = {
    "identifier": re.compile(r"""(?i:\b(?:user(?:name)?|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.A),
    "value": re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9a-z+/_=-]*[A-Z])(?=[0-9A-Z+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])"),
    "endpoint": re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\b(?:\d{1,3}\.){3}\d{1,3}:\d{2,5}\b", re.A),
}
#: Which parts complete each other.  Strong finds play the part in brackets.
COMPLEMENTS = {"identifier": ("value",), "value": ("identifier", "endpoint"), "endpoint": ("value", "identifier")}
_ROLE = {"assign": "value", "access": "identifier", "hex": "value"}
#: Parts belong together when no more than this many characters lie between them.
SCOPE = 200
ORDER = [*STRONG, *WEAK]

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_spans(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """All spans of one text by start, then kind; a weak one only with its complement in scope."""
    strong = [(kind, m.start(), m.end()) for kind, (pattern, group, least) in STRONG.items()
              for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    weak = [(kind, m.start(), m.end()) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    if weak:
        parts: dict[str, list[tuple[int, int]]] = {kind: [] for kind in WEAK}
        for kind, start, end in strong + weak:
            parts[_ROLE.get(kind, kind)].append((start, end))
        index = {kind: _reach(spans) for kind, spans in parts.items()}
        covered = _reach([(s, e) for _, s, e in strong])
        weak = [(kind, start, end) for kind, start, end in weak
                if not _meets(covered, start, end)
                and any(_meets(index[other], start - scope, end + scope) for other in COMPLEMENTS[kind])]
    return sorted(strong + weak, key=lambda x: (x[1], ORDER.index(x[0]), x[2]))


def _reach(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts in order, and the furthest end among the spans up to each."""
    starts, ends, far = [], [], 0
    for start, end in sorted(spans):
        far = max(far, end)
        starts.append(start)
        ends.append(far)
    return starts, ends


def _meets(index: tuple[list[int], list[int]], start: int, end: int) -> bool:
    """Whether any indexed span overlaps ``[start, end)``."""
    at = bisect_left(index[0], end)
    return at > 0 and index[1][at - 1] > start


def scan_secrets(docs: DataFrame, *, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` without the text and with ``spans``: kind, start and end (exclusive) in code points.

    A null text counts as empty and has no spans; an empty table gives an empty
    result; repeated rows are each scanned.  Texts are scanned one by one inside
    the tasks and never leave them.  A column named ``spans`` is replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in (text, "spans")], F.coalesce(text, F.lit("")).alias("_text"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("spans", T.ArrayType(SPAN))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(str(t), scope)]
                     for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, ARROW_SPANS)], [*batch.schema.names[:-1], "spans"])

    return kept.mapInArrow(scan, schema)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of the secrets in every document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
