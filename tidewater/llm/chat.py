"""Format conversations for training, with the spans a model shall learn to write.

Turns are read in order and rendered as they come, so neither a conversation nor its text
has to fit in memory; a long one comes out in several parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from tidewater.llm.templates import compile_template

# Strings that chat tokenizers read as control tokens.
CONTROLS = ("<|turn|>", "<|says|>", "<|end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = """
{%- for m in messages %}<|turn|>{{ m.role | escape }}<|says|>
{%- if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}
{%- else %}{{ m.text | escape }}{% endif %}<|end|>
{%- endfor -%}
"""
PART_CHARS = 1 << 20

# A control string is escaped by a backslash after its first character; where backslashes
# stand there already, one more is added, so that unescaping is exact.
_PLAIN = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_MARK = re.compile(r"<\|(turn|says|end)\|>")


def escape(text: str) -> str:
    """``text`` without any control string; :func:`unescape` restores it."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_conversations(
    turns: DataFrame, template: str = TEMPLATE, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Rows ``conv_id, part, text, spans``: the parts of each conversation, together and in
    order in one partition. ``spans`` are ``start, end`` of generated text within the part.

    Turns are sorted by number, then role and text; nulls come first. Null roles and texts
    are empty, rows that repeat are turns of their own, and rows with a null conversation id
    form one conversation. Other columns are ignored.
    """
    compile_template(template, {"escape": escape})  # fail here rather than in a task
    ordered = (
        turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    schema = StructType([ordered.schema["conv_id"], *StructType.fromDDL("part int, text string, spans array<struct<start:int,end:int>>")])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = compile_template(template, {"escape": escape})
        kind: list[pa.DataType] = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                kind[:] = [batch.column("conv_id").type]
                yield from batch.to_pylist()

        held: list[tuple] = []
        size = 0
        for key, group in groupby(rows(), key=lambda r: r["conv_id"]):
            part, texts, spans, length = 0, [], [], 0
            for piece, generated in draw(messages=({"role": r["role"] or "", "text": r["text"] or ""} for r in group)):
                if generated and piece:
                    spans.append({"start": length, "end": length + len(piece)})
                texts.append(piece)
                length += len(piece)
                if length > PART_CHARS:
                    yield _batch([(key, part, "".join(texts), spans)], kind, schema.names)
                    part, texts, spans, length = part + 1, [], [], 0
            held.append((key, part, "".join(texts), spans))
            size += length
            if size > PART_CHARS or part:
                yield _batch(held, kind, schema.names)
                held, size = [], 0
        if held:
            yield _batch(held, kind, schema.names)

    return ordered.mapInArrow(render, schema)


def _batch(rows: list[tuple], kind: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), [*kind, pa.int32(), pa.string(), span])], names
    )


def read_turns(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, read back from formatted text that may come in pieces."""
    rest, role = "", ""
    for piece in pieces:
        rest += piece
        at = 0
        for m in _MARK.finditer(rest):
            if m[1] == "says":
                role = unescape(rest[at : m.start()])
            elif m[1] == "end":
                yield role, unescape(rest[at : m.start()])
            at = m.end()
            if m[1] == "turn":
                role = ""
        rest = rest[at:]
