"""Chat formatting: turn conversations into training texts with marked turns and a loss mask.

Texts may contain strings that control a model. Those are escaped, reversibly:
a backslash goes after their first character, so that only the template's own
marks control anything, and `unescape` gives the text back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.template import compile_template

TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role|escape|line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}"
    "{% else %}{{ turn.text|escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
# Strings that common chat formats give a meaning to.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")


def _marks(extra: str) -> re.Pattern[str]:
    return re.compile("|".join(rf"(?<={re.escape(c[0])}){extra}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


_OPEN, _CLOSED = _marks(""), _marks(r"\\")


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return _OPEN.sub(lambda m: "\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _CLOSED.sub("", text)


def line(text: str) -> str:
    """Keep a value on one line, reversibly."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    """Undo `line`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": line, "trim": str.strip}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, read back from a text in the default format."""
    return [(unescape(unline(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its turns in order; a null role or text is empty.

    Ties in `turn` are ordered by role and text, and repeated rows are turns of their own.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return rows.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(rows: DataFrame, template: str = TEMPLATE, id_col: str = "conv_id",
                         **settings: Any) -> DataFrame:
    """Render conversations, given as one row per turn: conv_id, text, learned.

    learned lists the places (from, to, in characters) that carry loss. The
    template sees `turns`, each with role and text, and the settings. A
    conversation becomes one text, so it must fit into a task. An empty table
    gives no rows.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, FILTERS)
        places = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        for batch in batches:
            done = [write(turns=turns.as_py(), **settings) for turns in batch.column(1)]
            learned = [[{"from": a, "to": b} for a, b in spans] for _, spans in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array(learned, places)],
                ["conv_id", "text", "learned"])

    whole = conversations(rows, id_col)
    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {kind}, text string, learned array<struct<`from`:bigint,`to`:bigint>>")
