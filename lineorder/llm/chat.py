"""Chat formatting: conversations of any known layout as one template with a loss mask.

Training sets keep conversations as rows of turns, as nested lists of messages, or as prompt and
answer columns. The nested field paths of a table are hashed into a fingerprint, which selects a
declarative mapping to canonical turns. Turns are then written in one template:

    <|im_start|>role
    text<|im_end|>

A control string inside a text can't end a turn, because escaping breaks it up: ``<|`` becomes
``<\\|``, and one backslash more is added where there are some already. Taking one away restores the
text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: in ``listed`` (an array), in rows, or in one column per turn."""

    paths: tuple[str, ...]
    role: str = ""
    text: str = ""
    listed: str = ""
    columns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout(("role", "text", "turn"), "role", "text"),
    Layout(("messages.content", "messages.role"), "role", "content", "messages"),
    Layout(("conversations.from", "conversations.value"), "from", "value", "conversations"),
    Layout(("input", "instruction", "output"), columns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("completion", "prompt"), columns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), columns=(("user", ("prompt",)), ("assistant", ("response",)))),
)
#: Other names for roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaf fields; arrays add nothing to a path."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix)
    if isinstance(kind, StructType):
        return set().union(*(field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".")) for f in kind.fields))
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType) -> Layout:
    """The layout that a table's field paths select; paths that no layout uses don't count."""
    known = {fingerprint(layout.paths): layout for layout in LAYOUTS}
    used = field_paths(schema) & {p for layout in LAYOUTS for p in layout.paths}
    if found := known.get(fingerprint(used)):
        return found
    raise ValueError(f"no layout for the fields {sorted(field_paths(schema))}")


def canonical_turns(table: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Rows (conv_id, turn, role, text) of a table in any known layout.

    Null texts and roles are empty. An empty or null list has no turns. Columns that no layout uses
    are ignored. Raises ValueError if the fields select no layout.
    """
    layout = layout_of(table.schema)
    key = table[conv_id].alias("conv_id")
    if layout.columns:
        def text(names: tuple[str, ...]) -> Column:
            return F.concat_ws("\n", *(F.when(table[n] != "", table[n]) for n in names))

        turns = F.array(*(F.struct(F.lit(role).alias("role"), text(names).alias("text")) for role, names in layout.columns))
        rows = table.select(key, F.posexplode(turns).alias("turn", "t")).select("conv_id", "turn", "t.role", "t.text")
    elif layout.listed:
        rows = table.select(key, F.posexplode(layout.listed).alias("turn", "t")).select("conv_id", "turn", F.col(f"t.{layout.role}").alias("role"), F.col(f"t.{layout.text}").alias("text"))
    else:
        rows = table.select(key, "turn", table[layout.role].alias("role"), table[layout.text].alias("text"))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = F.coalesce("role", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(names[role], role).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """Add to each turn its ``formatted`` text and the part of it that is learned: loss_start, loss_end.

    A conversation's formatted text is that of its turns in order. Both ends of the loss mask count code
    points from the start of the turn, and are equal where nothing is learned. A line break in a role
    is written like a control string.
    """
    role = F.regexp_replace(F.regexp_replace(escaped(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    start = F.char_length(head)
    return turns.select("*", F.concat(head, body, F.lit(END + "\n")).alias("formatted"), start.alias("loss_start"),
                        F.when(F.col("role") == LEARNED_ROLE, start + F.char_length(body)).otherwise(start).alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Take role, text and learned text back out of the formatted turns alone."""
    whole = F.col("formatted")
    head = F.substring_index(whole, "\n", 1)
    shown = F.expr(f"substring(formatted, char_length(substring_index(formatted, '\n', 1)) + 2, char_length(formatted) - char_length(substring_index(formatted, '\n', 1)) - {len(END) + 2})")
    role = F.regexp_replace(F.regexp_replace(F.substring(head, len(START) + 1, 1 << 30), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    learned = F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")
    return formatted.select("conv_id", "turn", unescaped(role).alias("role"), unescaped(shown).alias("text"), unescaped(learned).alias("learned"), F.char_length(whole).alias("chars"))


def plain_text(escaped_text: str) -> str:
    """What :func:`escaped` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", escaped_text)


def split_turns(output: str) -> tuple[list[tuple[str, str]], str]:
    """Cut a conversation's formatted text at its turn marks: role and text of each whole turn, and what is left after them."""
    turns = []
    while (end := output.find(END)) >= 0:
        turn, output = output[:end], output[end + len(END) + 1 :]
        if not turn.startswith(START):
            raise ValueError(f"a turn begins with {turn[:40]!r}")
        role, _, text = turn[len(START) :].partition("\n")
        role = re.sub(r"(?<!\\)((?:\\\\)*)\\n", "\\1\n", role).replace("\\\\", "\\")
        turns.append((plain_text(role), plain_text(text)))
    return turns, output


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row for each conversation: counts and SHA-256 digests of its turns and its learned text.

    All of them are read from the formatted text of the whole conversation, which is cut at its turn marks
    wherever these stand. ``formatted`` has the columns of :func:`format_turns`. A conversation's rows are sorted and then read as a
    stream, so one of any length needs no more memory than an Arrow batch. Equal turn numbers go in the order of role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def row() -> pa.RecordBatch:
            conv, n, said, learned, loss, chars, rest = state
            if rest:
                raise ValueError(f"conversation {conv} ends inside a turn")
            return pa.RecordBatch.from_pylist([dict(zip(names, (conv, n, said.hexdigest(), learned, loss.hexdigest(), chars), strict=True))], schema=schema)

        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            for conv, output, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        yield row()
                    current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, ""]
                turns, state[6] = split_turns(state[6] + output)
                for role, text in turns:
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                learned = plain_text(output[start:end])
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(output)
        if state is not None:
            yield row()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
