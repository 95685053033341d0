"""Chat formatting: conversations of any known layout into one marked-up text.

Records reach this module as JSON, one layout beside another.  The nested
field paths of a record, hashed, are the fingerprint of its layout, and the
fingerprint selects a declared mapping to turns of a role and a text.  All
work is done by SQL functions.

The template puts marks round each turn.  Where a role or text itself holds a
mark, or a control string of another common template, a backslash goes behind
its first character (behind it and any backslashes there), so marks are
unambiguous and :func:`read_back` restores every text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of a control string, as a pattern.
CONTROL_RESTS = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>"

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: an example of its fields, and its turns as a SQL expression.

    ``example`` is JSON that has every field of the layout.  ``turns`` is
    written over ``record``, a VARIANT, and gives the turns in order.
    """

    name: str
    example: str
    turns: str


def _pair(role: str, path: str) -> str:
    return f"struct('{role}' AS role, variant_get(record, '{path}', 'string') AS text)"


def _listed(path: str, role: str, text: str) -> str:
    items = f"variant_get(record, '{path}', 'array<variant>')"
    return (f"transform({items}, m -> struct(variant_get(m, '$.{role}', 'string') AS role, "
            f"variant_get(m, '$.{text}', 'string') AS text))")


LAYOUTS = (
    Layout("turn", '{"role": "", "text": ""}',
           "array(struct(variant_get(record, '$.role', 'string') AS role, variant_get(record, '$.text', 'string') AS text))"),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', _listed("$.messages", "role", "content")),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           _listed("$.conversations", "from", "value")),
    Layout("prompt", '{"prompt": "", "completion": ""}',
           f"array({_pair('user', '$.prompt')}, {_pair('assistant', '$.completion')})"),
    Layout("prompt_response", '{"prompt": "", "response": ""}',
           f"array({_pair('user', '$.prompt')}, {_pair('assistant', '$.response')})"),
    Layout("instruction", '{"instruction": "", "output": ""}',
           f"array({_pair('user', '$.instruction')}, {_pair('assistant', '$.output')})"),
    Layout("instruction_input", '{"instruction": "", "input": "", "output": ""}',
           "array(struct('user' AS role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
           "nullif(variant_get(record, '$.input', 'string'), '')) AS text), "
           f"{_pair('assistant', '$.output')})"),
)

#: Role names of other layouts; names not listed stay as they are.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a VARIANT; the types of values don't matter.

    Spark's description of a variant lists fields in the order of their names.
    """
    shape = F.schema_of_variant(record)
    shape = F.regexp_replace(shape, r": (?:STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\([0-9,]+\))(?=[,>])", ":")
    return F.xxhash64(shape)


def to_turns(records: DataFrame, json: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with a column ``turns`` in place of the JSON column.

    Null, malformed or unknown records have null turns, so a caller can count
    or set them apart.  Role names of other layouts become the usual ones.
    """
    known = F.create_map(*[
        part for layout in layouts
        for part in (fingerprint(F.parse_json(F.lit(layout.example))), F.lit(layout.name))
    ])
    roles = F.create_map(*[F.lit(part) for pair in ROLES.items() for part in pair])
    choice = " ".join(f"WHEN layout = '{layout.name}' THEN {layout.turns}" for layout in layouts)
    rest = [records[c] for c in records.columns if c != json]
    # a struct of its own keeps the names used here apart from the caller's
    parsed = records.select(*rest, F.try_parse_json(records[json]).alias("__record"))
    named = parsed.withColumn("__layout", known[fingerprint(F.col("__record"))])
    turns = F.expr(f"CASE {choice.replace('layout =', '__layout =').replace('(record,', '(__record,')} END")
    turns = F.transform(turns, lambda t: F.struct(
        F.coalesce(roles[t["role"]], t["role"]).alias("role"), t["text"].alias("text")))
    return named.withColumn("turns", turns.cast(TURNS)).drop("__record", "__layout")


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_RESTS})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_RESTS})", r"$1$2")


def format_chats(turns: DataFrame, conversation: str, order: list[str], turn: str = "turn") -> DataFrame:
    """One marked-up text per conversation, with the spans that training learns from.

    ``turns`` has a struct column ``turn`` of role and text; turns of a
    conversation follow each other by ``order``, then by role and text, nulls
    first, and repeated ones all stay.  Null roles and texts count as empty,
    and rows without a conversation id form one conversation.  The result has
    the id, ``formatted`` and ``loss_spans``: start and length, in code points,
    of each assistant text within ``formatted``.
    """
    role, text = F.coalesce(F.col(turn)["role"], F.lit("")), F.coalesce(F.col(turn)["text"], F.lit(""))
    marked = turns.select(
        F.col(conversation).alias("id"),
        F.struct(*order, role.alias("role"), text.alias("text")).alias("place"),
        F.concat(F.lit(START), escape(role), F.lit(SEPARATOR)).alias("head"),
        escape(text).alias("body"),
        (role == "assistant").alias("learned"),
    )
    grouped = marked.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("place", "head", "body", "learned"))).alias("turns"))
    # lengths of what precedes each assistant text, from the end of the previous one
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    gaps = F.transform("turns", lambda t: F.struct(
        F.length(t["head"]).alias("head"), F.length(t["body"]).alias("body"), t["learned"].alias("learned")))
    spans = F.aggregate(
        gaps,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, length int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["body"] + len(END)).alias("at"),
            F.when(t["learned"], F.array_append(done["spans"], F.struct(
                (done["at"] + t["head"]).alias("start"), t["body"].alias("length"))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"],
    )
    return grouped.select(F.col("id").alias(conversation), F.array_join(pieces, "").alias("formatted"),
                          spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a marked-up text, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), SEPARATOR, 1)).alias("role"),
        unescape(F.substr(p, F.locate(SEPARATOR, p) + len(SEPARATOR))).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_report(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what :func:`format_chats` wrote, as read back from its output."""
    turns = chats.select(
        conversation, "formatted",
        read_back(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversations_report(rows: DataFrame) -> DataFrame:
    """Format conversations that come as one row per turn, and report on the output.

    ``rows`` has conv_id, turn, role and text; further columns are ignored.
    """
    records = rows.select(
        "conv_id", "turn",
        F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    turns = to_turns(records).select("conv_id", F.col("turn").alias("place"), F.explode("turns").alias("said"))
    return chat_report(format_chats(turns, "conv_id", ["place"], "said"))
