"""Conversations in mixed layouts to one chat format with a loss mask.

A record's layout is told by its schema fingerprint: a hash of its nested field
paths.  Each known layout is a declarative mapping from its fields to turns of a
role and a text.  Turns are then written in one template, and the mask marks the
assistant's texts, the parts a model learns from.

All of it is DataFrame functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from usagelens.llm.arrays import cut_out, let, starts_of

_TURNS = "array<struct<role:string,text:string>>"

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow the bracket of a control string of common chat templates (``<|...|>``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``).
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]))"
#: Strict JSON with strings and numbers of any length.
_JSON = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1), "columnNameOfCorruptRecord": "_broken"}
_INSIDE = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
#: Field names, the quotes of texts, and the first digit of long numbers are groups; the rest of what matches says nothing about the schema.
_VALUES = rf'(?s)("{_INSIDE}"(?=\s*+:))|("){_INSIDE}(")|([0-9])[0-9]{{99,}}+'
#: Characters without which a record's bare schema can't be too large for a variant (128 MiB).
_LARGE = 1 << 24


@dataclass(frozen=True)
class Layout:
    """How one layout maps to turns.

    ``fields`` are the record's columns as DDL.  Either ``turns`` names a list and
    ``role`` and ``text`` its fields, or ``fixed`` gives role and field pairs; fields
    that share a role in a row are joined by a blank line.
    """

    name: str
    fields: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()

    def read(self, row: Column) -> Column:
        """The turns of a record given as a struct."""
        if self.turns:
            return F.transform(row[self.turns], lambda t: F.struct(t[self.role].alias("role"), t[self.text].alias("text")))
        turns: list[tuple[str, list[Column]]] = []
        for role, field in self.fixed:
            if turns and turns[-1][0] == role:
                turns[-1][1].append(row[field])
            else:
                turns.append((role, [row[field]]))
        join = lambda texts: F.array_join(F.filter(F.array(*texts), lambda t: t != ""), "\n\n") if len(texts) > 1 else texts[0]
        return F.array(*[F.struct(F.lit(role).alias("role"), join(texts).alias("text")) for role, texts in turns])


LAYOUTS = [
    Layout("turns", "turns array<struct<role:string,text:string>>", "turns", "role", "text"),
    Layout("messages", "messages array<struct<role:string,content:string>>", "messages", "role", "content"),
    Layout("conversations", "conversations array<struct<from:string,value:string>>", "conversations", "from", "value"),
    Layout("instruction", "instruction string, input string, output string",
           fixed=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("instruction_only", "instruction string, output string", fixed=(("user", "instruction"), ("assistant", "output"))),
    Layout("prompt", "prompt string, completion string", fixed=(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt_response", "prompt string, response string", fixed=(("user", "prompt"), ("assistant", "response"))),
]

#: Names under which the same speaker appears.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def schema_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a JSON record; value types don't matter, nor does the order of fields.

    Texts are emptied before the record is parsed, so their length doesn't matter
    either.  A valid record that is too large all the same raises an error.
    """
    valid = F.from_json(record, "_broken string", _JSON)["_broken"].isNull()
    bare = F.when(valid, F.regexp_replace(record, _VALUES, "$1$2$3$4"))
    schema = F.schema_of_variant(F.try_parse_json(bare))
    too_large = F.raise_error(F.lit("a JSON record has too many values to tell its layout")).cast("long")
    return F.when(schema.isNull() & (F.length(bare) > _LARGE), too_large).otherwise(
        F.xxhash64(F.regexp_replace(schema, r": [A-Z]+(\([0-9,]+\))?(?=[,>])", "")))


def _type_fingerprints(df: DataFrame, types: list[DataType]) -> list[int]:
    """The fingerprint of each record type, from an example record that holds all its fields."""
    def example(kind: DataType) -> object:
        if kind.typeName() == "struct":
            return {f.name: example(f.dataType) for f in kind.fields}
        return [example(kind.elementType)] if kind.typeName() == "array" else "x"

    records = [json.dumps(example(kind)) for kind in types]
    return list(df.sparkSession.range(1).select(*[schema_fingerprint(F.lit(r)).alias(f"f{i}") for i, r in enumerate(records)]).first())


def to_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS, roles: dict[str, str] | None = None) -> DataFrame:
    """``records`` with its column ``record``, JSON or a struct, read as ``layout`` (name) and ``turns`` (role and text).

    A record that is null, no JSON or of no known layout has a null layout and
    turns.  Null texts and roles are empty.  ``roles`` renames roles.
    """
    record, kind = F.col("record"), records.schema["record"].dataType
    types = [StructType.fromDDL(layout.fields) for layout in layouts]
    if isinstance(kind, StructType):  # all records have the layout of their type
        own, *marks = _type_fingerprints(records, [kind, *types])
        known = [(m, layout) for m, layout in zip(marks, layouts) if m == own]
        mark, row = F.when(record.isNotNull(), F.lit(own)), lambda layout: record
    else:
        known = list(zip(_type_fingerprints(records, types), layouts))
        mark, row = schema_fingerprint(record), lambda layout: F.from_json(record, layout.fields, _JSON)
    pick = lambda value: reduce(lambda rest, k: F.when(F.col("_mark") == k[0], value(k[1])).otherwise(rest), known, F.lit(None))
    rename = lambda role: reduce(lambda rest, r: F.when(role == r[0], F.lit(r[1])).otherwise(rest), (roles or {}).items(), role)
    marked = records.withColumn("_mark", mark)
    read = marked.withColumn("layout", pick(lambda x: F.lit(x.name)).cast("string")).withColumn(
        "turns", pick(lambda x: x.read(row(x))).cast(_TURNS))
    clean = F.transform("turns", lambda t: F.struct(F.coalesce(rename(t["role"]), F.lit("")).alias("role"),
                                                    F.coalesce(t["text"], F.lit("")).alias("text")))
    return read.withColumn("turns", clean).drop("_mark")


def _replaced(text: Column, pattern: str, by: str) -> Column:
    """A replacement for patterns that begin with a bracket; texts without any are not copied."""
    return let(text, lambda t: F.when(t.contains("<") | t.contains("["), F.regexp_replace(t, pattern, by)).otherwise(t))


def escape(text: Column) -> Column:
    """Put a backslash into anything that reads as a control string, or as one that is escaped already."""
    return _replaced(text, r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return _replaced(text, r"([<\[])\\" + _CONTROL, "$1")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted``, the turns in one text, and ``loss``, the assistant's texts in it.

    ``loss`` holds ``start`` and ``length`` in code points.  Null turns give nulls.
    """
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("text"),
                                                    (t["role"] == "assistant").alias("learn")))
    written = conversations.withColumn("_parts", parts)
    starts = starts_of(F.transform("_parts", lambda p: F.length(p["head"]) + F.length(p["text"]) + len(END)))
    texts = F.zip_with("_parts", starts, lambda p, at: F.struct(
        (at + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length"), p["learn"].alias("learn")))
    loss = F.transform(F.filter(texts, lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"]))
    return (written.withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss", loss).drop("_parts"))


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text."""
    turns = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, F.lit(MIDDLE)) + len(MIDDLE))).alias("text")))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, with nothing between them."""
    return F.array_join(cut_out(formatted, loss, unescape), "")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record per conversation, a struct of its ``turns``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by number, null first; rows that share one, by role, then text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.struct(turns.alias("turns")).alias("record"))


def format_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, read them back, and digest what comes out.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, a
    newline after either), ``loss_chars`` and ``loss_sha256`` (the text under the loss
    mask) and ``formatted_chars``.
    """
    done = format_turns(to_turns(gather_turns(rows))).select("conv_id", "formatted", "loss")
    back = done.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", read_loss_text(F.col("formatted"), F.col("loss")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
