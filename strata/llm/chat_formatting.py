"""Formatting conversations as training text, with the spans that a model learns to write.

The turns of a conversation are put in order and rendered by a template.  Control strings inside a turn are
escaped, so they cannot pass for markers, and :func:`read_turns` gets back every turn exactly as it was.

Defined results: null roles and texts are empty; turns with equal numbers are ordered by role and text, null numbers
come first; repeated rows are turns of their own; rows without a conversation id form one conversation; other columns
are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.digests import sha256_hex
from strata.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for m in messages %}<|turn|>{{ m.role | escape_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|end|>\n{% endfor %}"
)

#: Strings that chat formats and tokenizers give a meaning.
CONTROL = re.compile(r"\\|<\||<s>|</s>|\[/?INST\]|<</?SYS>>")
_ESCAPED = re.compile(r"\\(.)")
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings with a backslash and a dash; double the backslashes that are there."""
    return CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\-{m[0][1:]}", text)


def escape_line(text: str) -> str:
    """Like :func:`escape`, on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(lambda m: {"\\": "\\", "-": "", "n": "\n"}[m[1]], text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in formatted text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Return ``conv_id``, ``formatted`` and ``spans`` (start and end, in characters) for each conversation."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape, "escape_line": escape_line})
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                done = [render({"messages": [{"role": t["role"] or "", "text": t["text"] or ""} for t in c]}) for c in part["turns"].to_pylist()]
                spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                yield pa.record_batch([part["conv_id"], pa.array([t for t, _ in done], pa.string()), spans], ["conv_id", "formatted", "spans"])

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, spans array<struct<start:int,end:int>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted text holds, read back from it: turns and trained text with their SHA-256 digests."""
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                turns = read_turns(text)
                trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns).encode()), len(trained), sha256_hex(trained.encode()), len(text)))
            n, turns_sha, chars, loss_sha, size = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.record_batch([batch["conv_id"], pa.array(n, pa.int64()), pa.array(turns_sha, pa.string()), pa.array(chars, pa.int64()), pa.array(loss_sha, pa.string()), pa.array(size, pa.int64())],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
