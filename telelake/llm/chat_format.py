"""Chat formatting: a state machine over roles checks the turn order and emits segments with loss flags.

A ``ChatTemplate`` declares which role may follow which, how a turn is marked and which roles are
learned. Strings with a meaning to the template or to common tokenizers are escaped inside texts, so
that no text can open or close a turn, and ``read_turns`` gives back roles and texts exactly.

Defined cases: a null role or text is empty; turns that tie on their number are ordered by role and text
(nulls first); repeated rows are repeated turns; a conversation with an order the template doesn't allow
is formatted all the same, with the first offending turn in ``bad_turn``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, allowed successors of each state, and roles under the loss mask."""

    open_turn: str = "<|turn:{role}|>\n"
    close_turn: str = "<|end|>\n"
    control: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()
SEGMENTS = "conv_id long, segments array<struct<text: string, loss: boolean>>, bad_turn int"


def escape(text: str, template: ChatTemplate = DEFAULT_TEMPLATE) -> str:
    """Put a backslash behind the first character of each control string, overlapping ones too, and double those there are."""
    found = "|".join(map(re.escape, template.control))
    return re.sub(f"(?={found})(.)", r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: Iterable[tuple[str, str]], template: ChatTemplate = DEFAULT_TEMPLATE,
                 ) -> tuple[list[tuple[str, bool]], int | None]:
    """Segments ``(text, under loss)`` of one conversation and the position of its first turn out of order."""
    state, bad, out, n = "start", None, [], 0
    for n, (role, text) in enumerate(turns, 1):
        if bad is None and role not in template.moves.get(state, ()):
            bad = n - 1
        state = role
        out += [(template.open_turn.format(role=escape(role, template)), False),
                (escape(text, template), role in template.learned), (template.close_turn, False)]
    if bad is None and state not in template.final:
        bad = n
    return out, bad


def read_turns(formatted: str, template: ChatTemplate = DEFAULT_TEMPLATE) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    head, tail = map(re.escape, template.open_turn.split("{role}"))
    for m in re.finditer(f"{head}(.*?){tail}(.*?){re.escape(template.close_turn)}", formatted, re.S):
        yield unescape(m[1]), unescape(m[2])


def format_conversations(rows: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: its segments in order, and the first turn out of order (null if none)."""
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns(((t["role"], t["text"]) for t in turns), template)
                    for turns in batch.column("turns").to_pylist()]
            segments = [[{"text": text, "loss": loss} for text, loss in out] for out, _ in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"),
                 pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
                 pa.array([bad for _, bad in done], pa.int32())], ["conv_id", "segments", "bad_turn"])

    return turns.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, SEGMENTS)


def read_back(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """What a reader of the formatted text finds: number of turns and digests of turns and of learned text."""
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = "".join(s["text"] for s in row["segments"])
                turns = list(read_turns(text, template))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
                out.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": _digest(whole),
                            "loss_chars": len(learned), "loss_sha256": _digest(learned),
                            "formatted_chars": len(text), "valid": row["bad_turn"] is None})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    return formatted.mapInArrow(run, schema)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
