"""Chat formatting through schema fingerprints.

Conversations arrive as JSON records in many layouts: lists of messages, prompt
and completion, instruction and output.  The nested field paths of a record are
hashed to a fingerprint; each fingerprint is matched once against a list of
declarative layouts, and the chosen layout turns the record into canonical
turns.  A reversible template then writes the turns as one text, with the
stretches to train on.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


class Layout(NamedTuple):
    """A list of turns under ``turns``, or one turn for each of ``fields`` that is present."""

    needs: frozenset[str]
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()


#: Field paths that identify a layout, and where its turns are.  The first match wins.
LAYOUTS = (
    Layout(frozenset({"messages[].role", "messages[].content"}), "messages", "role", "content"),
    Layout(frozenset({"conversations[].from", "conversations[].value"}), "conversations", "from", "value"),
    Layout(frozenset({"instruction", "output"}), fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(frozenset({"prompt", "completion"}), fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
)
#: Names of roles in other layouts.
ROLES = {"human": "user", "gpt": "assistant"}


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; the items of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of every turn, in order; nulls are empty."""
    if layout.turns:
        rows = [(m.get(layout.role), m.get(layout.text)) for m in record[layout.turns]]
        return [(ROLES.get(r, r) if layout.role == "from" else r or "", t or "") for r, t in rows]
    return [(role, record[field] or "") for role, field in layout.fields if field in record]


def escape(text: str) -> str:
    """A backslash goes before every backslash and into every ``<|``, so no marker can occur."""
    return re.sub(r"\\|(?<=<)\|", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def write_turns(turns: list[tuple[str, str]], train_on: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and start and end of each stretch to train on."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text)
        if role == train_on:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``write_turns`` wrote."""
    turns = [one.removeprefix(TURN).split(TEXT) for one in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


FORMATTED = pa.schema([("fingerprint", pa.string()), ("formatted", pa.string()),
                       ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
READ = pa.schema([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                  ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _with_columns(batch: pa.RecordBatch, rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """The batch's key beside one tuple of new values for each row."""
    columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)]
    return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", *schema.names])


def format_chats(records: DataFrame, *, key: str = "conv_id", record: str = "record") -> DataFrame:
    """``(key, fingerprint, formatted, loss)`` for every JSON record.

    A record that is null, is no JSON object or fits no layout keeps its row,
    with ``formatted`` and ``loss`` null; its fingerprint shows which layout to
    declare (null if there is no object).  A list without turns gives no paths
    to match and so counts as unknown.  Null texts and roles are empty.  Repeated
    records are each formatted, and an empty table gives an empty result.
    """
    kind = records.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Layout | None] = {}
        for batch in batches:
            rows = []
            for raw in batch.column(1).to_pylist():
                try:
                    value = json.loads(raw or "null")
                except ValueError:
                    value = None
                if not isinstance(value, dict):
                    rows.append((None, None, None))
                    continue
                paths = field_paths(value)
                mark = fingerprint(paths)
                if mark not in known:
                    known[mark] = next((x for x in LAYOUTS if x.needs <= paths), None)
                if known[mark] is None:
                    rows.append((mark, None, None))
                else:
                    text, loss = write_turns(canonical_turns(value, known[mark]))
                    rows.append((mark, text, [{"start": a, "end": b} for a, b in loss]))
            yield _with_columns(batch, rows, FORMATTED)

    out = (records.selectExpr(f"`{key}` AS key", f"`{record}` AS record")
           .mapInArrow(write, f"key {kind}, fingerprint string, formatted string, loss array<struct<start:int,end:int>>"))
    return out.withColumnRenamed("key", key)


def read_back(formatted: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """Turn count, digests and lengths of formatted conversations, taken from the formatted text alone."""
    kind = formatted.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = read_turns(text)
                said = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), said)]
                rows.append((len(turns), digests[0], len(said), digests[1], len(text)))
            yield _with_columns(batch, rows, READ)

    return (formatted.where("formatted is not null").selectExpr(f"`{key}` AS key", "formatted", "loss")
            .mapInArrow(read, f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("key", key))
