"""Chat records of many layouts, written in one template that can be read back exactly.

A record's layout is recognised by its schema: the nested field paths that carry chat, hashed together, select
a declarative mapping into turns of a role and a text. Turns are then marked by control strings. Inside roles
and texts these strings are escaped, so that no text can end its turn or pose as another one, and reading
undoes it. The loss mask lists the characters of the assistant's texts.

Everything here is built-in functions: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

BEGIN, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """The field paths of a layout, and SQL for its turns: an array of (role, text), or none if each row is a turn."""

    paths: frozenset[str]
    turns: str | None


def _layout(paths: str, turns: str | None) -> Layout:
    return Layout(frozenset(paths.split()), turns)


LAYOUTS = (
    _layout("role text turn", None),
    _layout("messages[].role messages[].content", "transform(messages, m -> struct(m.role as role, m.content as text))"),
    _layout(
        "conversations[].from conversations[].value",
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    _layout("prompt response", "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))"),
    _layout("prompt completion", "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
    _layout("instruction output", "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))"),
    _layout(
        "instruction input output",
        "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
    ),
)


def field_paths(kind: DataType, before: str = "") -> set[str]:
    """The paths of all fields that are no structs or arrays themselves, such as `messages[].role`."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{before}[]")
    if isinstance(kind, StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{before}.{f.name}" if before else f.name)}
    return {before}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    """A hash of field paths, whatever their order."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(x.paths): x for x in LAYOUTS}


def known_layout(paths: set[str]) -> Layout | None:
    """The layout with most fields among those that `paths` hold in full; of equal ones the first."""
    fits = [x for mark, x in _BY_FINGERPRINT.items() if fingerprint(x.paths & paths) == mark]
    return max(fits, key=lambda x: len(x.paths), default=None)


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """`key`, `turn`, `role` and `text`, a row for each turn of `records`, whichever known layout they have.

    Further fields are ignored, such as a `prompt` beside `messages`. Raises ValueError for an unknown layout.
    """
    layout = known_layout(field_paths(records.schema) - {key})
    if layout is None:
        raise ValueError(f"no known chat layout: {records.schema.simpleString()}")
    if layout.turns is None:
        return records.select(key, F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = records.select(F.col(key), F.posexplode(F.expr(layout.turns)).alias("turn", "said"))
    return turns.select(key, F.col("turn").cast("long").alias("turn"), "said.role", "said.text")


def escaped(text: Column) -> Column:
    """`text` without control strings: a backslash stands before each backslash, and inside each `<|`."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\n"))  # a line break ends the role


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def formatted_chats(turns: DataFrame, key: str, learns_from: str = "assistant") -> DataFrame:
    """`key`, `formatted` (the whole chat) and `loss_spans` (start and length of each text to learn from).

    Spans count code points from 0. Turns stand in the order of `turn`; ties by role, then text, and equal turns
    stay repeated. A null role or text counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(BEGIN), _escaped_role(role), F.lit("\n")), escaped(text)
    rows = turns.select(key, "turn", role.alias("role"), text.alias("text"), head.alias("head"), body.alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy(key).orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        key,
        F.struct(
            F.coalesce(F.sum(size).over(before), F.lit(0)).alias("at"),
            F.concat("head", "body", F.lit(END)).alias("piece"),
            F.length("head").alias("head"),
            F.length("body").alias("body"),
            (F.col("role") == learns_from).alias("learn"),
        ).alias("said"),
    )
    chats = rows.groupBy(key).agg(F.array_sort(F.collect_list("said")).alias("said"))
    spans = F.transform(F.filter("said", lambda x: x["learn"]), lambda x: F.struct((x["at"] + x["head"]).cast("long").alias("start"), x["body"].cast("long").alias("length")))
    return chats.select(key, F.array_join("said.piece", "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: F.substr(x, F.lit(len(BEGIN) + 1)))
    return F.transform(
        parts,
        lambda x: F.struct(
            _unescaped_role(F.substring_index(x, "\n", 1)).alias("role"),
            unescaped(F.substr(x, F.length(F.substring_index(x, "\n", 1)) + 2)).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    wide = F.encode(formatted, "UTF-32")  # four bytes for each code point, so a span is found without counting from the start
    # The line break before a span is read too, lest a text's own first mark be taken for a byte order mark.
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(F.decode(F.substr(wide, (s["start"] * 4 - 3).cast("int"), (s["length"] * 4 + 4).cast("int")), "UTF-32"), F.lit(2)))), "")


def chat_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format all chats and digest what can be read back from them.

    `n_turns`; `turns_sha256` over role, line break, text and line break of each turn; `loss_chars` and
    `loss_sha256` of all text under the loss mask; `formatted_chars`. Empty tables give no rows.
    """
    chats = formatted_chats(canonical_turns(records, key), key)
    read = chats.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
