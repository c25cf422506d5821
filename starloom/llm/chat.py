"""Format conversations for training, and find each turn and the loss mask in the result.

A chat template is used as a black box: messages in, one string out.  Successive
prefixes of a conversation are rendered and each output is compared with the one
before.  What was added is the span of the new turn.  If the earlier output is
no longer a prefix, the template rewrites history; this is reported with the
first such turn, and no mask is given, since its spans would be wrong.  Inside
an assistant's turn the text to learn starts where the template's prompt for an
answer ends, and is as much longer than an empty answer as the text is.

The template that comes with the library escapes control strings inside texts,
so no text can end its turn or pose as another role, and the escape is undone
when texts are read back.

Defined results: turns come in the order of turn, role and text, nulls first;
repeated rows are repeated turns.  A null text is empty, a null role has no name,
and line breaks in a role become spaces.  Rows without conv_id stand alone, each
distinct row as its own conversation.  Columns other than the four used are
ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]

_CONTROL = re.compile(r"\\|<(?=/?s>)|<(?=\|)|<(?=</?SYS>>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(\\?)")


def escape(text: str) -> str:
    """A backslash inside every control string, and every backslash doubled."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(4096)
def _turn(role: str, text: str) -> str:
    return f"<s>{escape(' '.join(role.splitlines()))}\n{escape(text)}</s>\n"


def tagged_template(messages: Sequence[Message], ask: bool = False) -> str:
    """Each turn as ``<s>role``, a line break, the text and ``</s>``; ``ask`` opens an assistant's turn."""
    return "".join([_turn(r, t) for r, t in messages]) + ("<s>assistant\n" if ask else "")


def read_turn(turn: str) -> Message:
    """Role and text of one turn of ``tagged_template``."""
    role, _, text = turn.removeprefix("<s>").removesuffix("</s>\n").partition("\n")
    return unescape(role), unescape(text)


def render_incrementally(template: Callable[..., str], messages: Sequence[Message]) -> dict:
    """The formatted conversation, its turns' spans, the spans to learn, and the first turn that rewrote history."""
    before = template([])
    turns, loss, rewritten = [], [], None
    for k, (role, text) in enumerate(messages):
        now = template(messages[: k + 1])
        if rewritten is None and now.startswith(before):
            turns.append({"start": len(before), "end": len(now)})
            if role == "assistant":
                asked = template(messages[:k], ask=True)
                grown = len(now) - len(template([*messages[:k], (role, "")]))
                if now.startswith(asked):
                    loss.append({"start": len(asked), "end": len(asked) + grown})
                else:
                    rewritten = k
        elif rewritten is None:
            rewritten = k
        before = now
    if rewritten is not None:
        turns, loss = [], []
    return {"formatted": before, "turns": turns, "loss": loss, "rewritten_at": rewritten}


def format_conversations(rows: DataFrame, template: Callable[..., str] = tagged_template) -> DataFrame:
    """conv_id, formatted text, spans of turns and of learnt text (code points), and where history was rewritten."""
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    grouped = rows.groupBy("conv_id", alone.alias("alone")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    spans = "array<struct<start: long, end: long>>"
    schema = f"conv_id {id_type}, formatted string, turns {spans}, loss {spans}, rewritten_at long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            ids = batch.column(0)
            for k in range(0, batch.num_rows, 64):
                made = [
                    render_incrementally(template, [(t["role"] or "", t["text"] or "") for t in turns])
                    for turns in batch.column(1).slice(k, 64).to_pylist()
                ]
                columns = {"formatted": pa.string(), "turns": span, "loss": span, "rewritten_at": pa.int64()}
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(k, 64), *(pa.array([m[c] for m in made], t) for c, t in columns.items())], names=["conv_id", *columns]
                )

    return grouped.select("conv_id", "turns").mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text and its spans hold: turns in order, and the text under the loss mask."""
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = [read_turn(text[s["start"] : s["end"]]) for s in row["turns"]]
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss"])
                out.append({
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(learnt),
                    "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(),
                    "formatted_chars": len(text),
                })
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                ]))

    return formatted.select("conv_id", "formatted", "turns", "loss").mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
