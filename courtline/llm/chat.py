"""Chat formatting with layouts recognised by schema fingerprints.

Conversation records arrive as JSON in many layouts: lists of messages,
prompt and completion pairs, instructions with or without input.  The field
paths of each record are hashed, and the hash selects a declarative mapping
that turns the record into canonical turns of role and text.

Turns are written in one template::

    <|role|>user<|text|>...<|end|>

Control strings of this and other common templates that occur inside a role
or text are escaped with a backslash, so no text can open or close a turn,
and every text reads back unchanged.  The output keeps each conversation in
segments, each marked whether it counts towards the training loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``fields``: the record's field paths as its schema spells them; ``turns``: SQL over the variant ``record``."""

    name: str
    fields: str
    turns: str


def _text(path: str) -> str:
    return f"coalesce(try_variant_get(record, '$.{path}', 'string'), '')"


def _pair(name: str, asks: str, answer: str, *context: str) -> Layout:
    """A user turn followed by an assistant turn, each from one field; ``context`` is appended to the first."""
    question = _text(asks)
    for field in context:
        question = f"concat({question}, if({_text(field)} = '', '', concat('\n\n', {_text(field)})))"
    turns = f"array(named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {_text(answer)}))"
    return Layout(name, f"OBJECT<{', '.join(sorted([asks, answer, *context]))}>", turns)


def _messages(name: str, field: str, role: str, text: str, renamed: str = "m.role") -> Layout:
    items = f"try_variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>')"
    turns = f"transform({items}, x -> named_struct('role', coalesce({renamed.replace('m.role', f'x.{role}')}, ''), 'text', coalesce(x.{text}, '')))"
    return Layout(name, f"OBJECT<{field}: ARRAY<OBJECT<{', '.join(sorted([role, text]))}>>>", turns)


SHARED_NAMES = "case m.role when 'human' then 'user' when 'gpt' then 'assistant' else m.role end"

LAYOUTS = (
    _messages("messages", "messages", "role", "content"),
    _messages("shared conversation", "conversations", "from", "value", SHARED_NAMES),
    _pair("prompt and completion", "prompt", "completion"),
    _pair("prompt and response", "prompt", "response"),
    _pair("question and answer", "question", "answer"),
    _pair("instruction", "instruction", "output"),
    _pair("instruction with input", "instruction", "output", "input"),
)

# Columns for role and text in tables with a row per turn.
ROW_LAYOUTS = (("role", "text"), ("role", "content"), ("from", "value"))

# Openings of control strings; a backslash goes behind the first character.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def field_paths(record: Column) -> Column:
    """Nested field names of a variant, without their types."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<OBJECT|OBJECT)[A-Z]+(\([0-9,]+\))?", "")


def with_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``layout`` (name of the layout found) and ``turns``.

    Text that is no JSON, or whose fields match no layout, gets null in
    both, so that such records can be counted and set aside.
    """
    parsed = records.withColumn("_record", F.try_parse_json(F.col(record_col)))
    marked = parsed.withColumn("_fingerprint", F.xxhash64(field_paths(F.col("_record"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in LAYOUTS:
        found = F.col("_fingerprint") == F.xxhash64(F.lit(known.fields))
        layout = F.when(found, F.lit(known.name)).otherwise(layout)
        turns = F.when(found, F.expr(known.turns.replace("(record,", "(_record,")).cast(TURNS)).otherwise(turns)
    return marked.withColumn("layout", layout).withColumn("turns", turns).drop("_record", "_fingerprint")


def segments(turns: Column) -> Column:
    """The formatted conversation in pieces, ``(text, loss)``; only the assistant's texts count towards the loss."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit("<|role|>"), escaped(t["role"]), F.lit("<|text|>")), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == "assistant"),
                piece(F.lit("<|end|>\n"), F.lit(False)),
            ),
        )
    )


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda s: s["text"]), "")


def loss_text(pieces: Column) -> Column:
    """What the model is trained to write, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda part: part != "")
    return F.transform(
        F.transform(parts, lambda part: F.split(F.substring(part, len("<|role|>") + 1, 2**31 - 1), r"<\|text\|>", 2)),
        lambda both: F.struct(unescaped(both[0]).alias("role"), unescaped(both[1]).alias("text")),
    )


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``layout``, ``segments`` and ``formatted``.  Other columns are kept.

    A record without turns gives an empty text; one of unknown layout gives nulls.
    """
    return (
        with_turns(records, record_col)
        .withColumn("segments", segments(F.col("turns")))
        .withColumn("formatted", formatted_text(F.col("segments")))
        .drop("turns")
    )


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from a table with a row per turn, in order of ``turn``, then role and text.

    Each row is a record of its own and becomes a turn before the rows of a
    conversation meet.  Its fingerprint is taken with the texts emptied, so
    texts and conversations may be longer than a variant can be.  Missing
    roles and texts are empty.  Other columns are ignored.
    """
    role, text = next(names for names in ROW_LAYOUTS if set(names) <= set(rows.columns))
    shape = F.to_variant_object(F.struct(*[F.left(F.col(c).cast("string"), F.lit(0)).alias(c) for c in (role, text)]))
    known = F.xxhash64(field_paths(shape)) == F.xxhash64(F.lit(f"OBJECT<{', '.join(sorted([role, text]))}>"))
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    ordered = rows.select("conv_id", F.when(known, F.struct("turn", *parts)).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats a table of turns and sums up what reads back from the result, one row per conversation.

    ``turns_sha256`` covers role and text of every turn read from the
    formatted text, each followed by a line break; ``loss_chars`` and
    ``loss_sha256`` cover the text under the loss mask.
    """
    done = conversation_turns(rows).withColumn("segments", segments(F.col("turns"))).withColumn("formatted", formatted_text(F.col("segments"))).drop("turns")
    read = done.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", loss_text(F.col("segments")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
