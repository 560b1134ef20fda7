"""Chat formatting: records of many layouts become one canonical list of turns, then one marked-up text.

The nested field paths of a table are hashed; the hash selects a declarative
mapping from its layout to turns of (role, text).  A template marks each turn
and escapes control strings inside the texts, so that the turns can be read
back exactly.  Everything is column expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Layouts by their field paths.  ``list``: the column that holds the turns, with its role and text fields;
#: ``turns``: a fixed sequence of (role, columns), whose texts are joined by a blank line.
LAYOUTS = (
    {"list": ("messages", "role", "content")},
    {"list": ("messages", "role", "text")},
    {"list": ("conversations", "from", "value")},
    {"turns": (("user", ("prompt",)), ("assistant", ("completion",)))},
    {"turns": (("user", ("prompt",)), ("assistant", ("response",)))},
    {"turns": (("user", ("question",)), ("assistant", ("answer",)))},
    {"turns": (("user", ("instruction",)), ("assistant", ("output",)))},
    {"turns": (("user", ("instruction", "input")), ("assistant", ("output",)))},
    {"turns": (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))},
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TRAINED_ROLE = "assistant"

TURN_END = "<|end|>\n"
# Heads of control strings, of this template and of common others: "<|", "|>", "<s>", "</s>", "[INST]", "[/INST]".
# A backslash after the first character breaks them; one that was there before becomes two.
_ESCAPE = r"([<|\[]\\*)(?=[|>]|/?s>|/?INST\])"
_UNESCAPE = r"([<|\[]\\*)\\(?=[|>]|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPE), F.lit(r"$1\\"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_UNESCAPE), F.lit("$1"))


def _paths(layout: dict) -> set[str]:
    if "list" in layout:
        column, role, text = layout["list"]
        return {f"{column}[].{role}", f"{column}[].{text}"}
    return {c for _, columns in layout["turns"] for c in columns}


def _hash(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {_hash(_paths(layout)): layout for layout in LAYOUTS}
_KNOWN = {p for layout in LAYOUTS for p in _paths(layout)}


def field_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaves; ``[]`` marks the elements of an array."""
    if isinstance(schema, T.StructType):
        return {p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)}
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return {prefix}


def fingerprint(schema: T.StructType) -> str:
    """Hash of the field paths that carry turns; keys, metadata and other extra columns don't change it."""
    return _hash(field_paths(schema) & _KNOWN)


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """(key, turns array<struct<role, text>>) of a table in any known layout.

    NULL texts and roles are empty, a NULL list has no turns.  A fixed turn
    whose columns are all NULL is left out.  An unknown layout is an error
    that names its field paths.
    """
    layout = MAPPINGS.get(fingerprint(records.schema))
    if layout is None:
        raise ValueError(f"no mapping for the fields {sorted(field_paths(records.schema))}")

    def turn(role: Column, text: Column) -> Column:
        named = F.coalesce(role.cast("string"), F.lit(""))
        for name, role_of in ROLES.items():
            named = F.when(role == name, F.lit(role_of)).otherwise(named)
        return F.struct(named.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if "list" in layout:
        column, role, text = layout["list"]
        turns = F.transform(F.filter(column, lambda m: m.isNotNull()), lambda m: turn(m[role], m[text]))
        turns = F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))
    else:
        turns = F.array_compact(F.array(*[
            F.when(F.coalesce(*columns).isNotNull(), turn(F.lit(role), F.concat_ws("\n\n", *columns)))
            for role, columns in layout["turns"]
        ]))
    return records.select(key, turns.alias("turns"))


def gathered(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from one row per turn (conv_id, turn, role, text), in the order of ``turn``.

    Rows of the same turn are ordered by role and text; repeated rows stay.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("messages"))


def formatted(turns: DataFrame) -> DataFrame:
    """Adds ``formatted``, and ``loss_spans``: start (from 1) and length, in characters, of every assistant text."""
    def marked(t: Column) -> Column:
        return F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"), escaped(t["text"]), F.lit(TURN_END))

    def place(acc: Column, t: Column) -> Column:
        head = F.length(escaped(t["role"])) + len("<||>\n")
        span = F.struct((acc["at"] + head).alias("start"), F.length(escaped(t["text"])).alias("length"))
        spans = F.when(t["role"] == TRAINED_ROLE, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct((acc["at"] + F.length(marked(t))).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return turns.withColumns({
        "formatted": F.array_join(F.transform("turns", marked), ""),
        "loss_spans": F.aggregate("turns", start, place, lambda acc: acc["spans"]),
    })


def read_back(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(text, F.lit(r"<\|end\|>\n"))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "|>\n", 1)
        return F.struct(unescaped(F.substr(role, F.lit(3))).alias("role"),
                        unescaped(F.substr(part, F.length(role) + 4)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(text, s["start"], s["length"]))), "")


def chat_report(rows: DataFrame) -> DataFrame:
    """Formats conversations given as one row per turn, and digests what can be read back from the output."""
    out = formatted(canonical_turns(gathered(rows), "conv_id")).select("conv_id", "formatted", "loss_spans")
    read = out.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                      read_back(F.col("formatted")).alias("turns"),
                      loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
