"""Formatting conversations for training, with a mask of what is learned.

Control strings inside the conversations' own texts are escaped, so that the
formatted text can always be read back into the same turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.templates import Template

CONTROLS = ("<turn>", "<text>", "</turn>")
CHAT = (
    "{% for m in messages %}<turn>{{ m.role | escape }}<text>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)

_TO_ESCAPE = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS)]))
_ESCAPED = re.compile(r"\\x([0-9a-f]+);")
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    """``text`` without control strings; backslashes are escaped as well."""
    return _TO_ESCAPE.sub(lambda m: f"\\x{ord(m[0]):x};", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text made with ``CHAT``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_template(source: str = CHAT) -> Template:
    return Template(source, {"escape": escape, "trim": str.strip})


def conversation_rows(turns: DataFrame) -> DataFrame:
    """``conv_id, messages``: one row per conversation with its turns in
    order. Turns with the same number follow by role and text, null roles and
    texts are empty. A conversation is one training example, so its turns do
    come together; nothing else is gathered."""
    message = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))


def format_conversations(turns: DataFrame, template: str = CHAT) -> DataFrame:
    """``conv_id, formatted, loss_spans``: the formatted conversations of
    ``turns`` (``conv_id, turn, role, text``), and where the text to learn
    lies in them, as start and end in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = chat_template(template)
        for batch in batches:
            done = [compiled.render(messages=m.as_py()) for m in batch.column("messages")]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            yield pa.record_batch(
                [batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, _SPANS)],
                ["conv_id", "formatted", "loss_spans"],
            )

    return conversation_rows(turns).mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the learned text that formatted
    conversations give when they are read again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                all_turns = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _digest(all_turns), len(learned), _digest(learned), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
