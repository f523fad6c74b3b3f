"""Renders conversations for training, once from every participant's point of view."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.operators.patterns import numbered_rows

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Speakers whose turns instruct everyone. They take no part in the dialogue themselves.
INSTRUCTING = ("system",)
#: Turns in one row of the result. The rendering of a longer conversation goes on in further rows.
PART = 256
#: Up to this many ids of long conversations are sent to all tasks, so that the texts need not be dealt by id.
SENT = 500_000


def plain(text: str) -> str:
    """``text`` with its marks broken up, so that it can't end a turn or begin another."""
    return text.replace("<|im_", "< |im_")


def render(turns: list[tuple[str | None, str | None]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue of (speaker, text) turns with one speaker as the assistant, and the spans to train on.

    The other participants are users with their names, on one line each. A span holds one of the
    speaker's own texts and the mark that ends it, in characters. Marks inside texts and names are broken up.
    """
    out, spans, at = [], [], 0
    for name, text in turns:
        own = name == speaker
        role = "assistant" if own else name if name in INSTRUCTING else f"user name={plain(' '.join((name or '').split())) or 'unknown'}"
        head, body = f"{BEGIN}{role}\n", f"{plain(text or '')}{END}"
        if own:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}\n")
        at += len(out[-1])
    return "".join(out), spans


def dealt(rows: DataFrame, part_turns: int) -> DataFrame:
    """Deals the turns of ``rows`` (conv_id, turn, speaker, text) to parts of at most ``part_turns``: conv_id, part, said."""
    said = F.struct("turn", "speaker", "text").alias("said")
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    long = rows.groupBy("conv_id").count().where(F.col("count") > part_turns).select(F.col("conv_id").alias("long_id"))
    if long.limit(SENT + 1).count() <= SENT:
        long = F.broadcast(long)
    short = rows.join(long, same, "left_anti").select("conv_id", F.lit(0).cast("long").alias("part"), said)
    placed = numbered_rows(rows.join(long, same, "left_semi").distinct(), "conv_id", ["turn", "speaker", "text"])
    return short.union(placed.select("conv_id", F.floor(F.col("_n") / part_turns).alias("part"), said))


def rotate(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", part_turns: int = PART
) -> DataFrame:
    """One row per conversation, participant and part: conv_id, speaker, part, n_turns, text, trained.

    ``trained`` are the spans of ``text`` that the loss counts, which are the speaker's own turns. No
    conversation has to fit into one row: after each ``part_turns`` turns the rendering goes on in the
    next part. The parts' texts, joined in order, are the whole rendering, so every turn has all turns
    before it as context, however long the conversation. A part in which the speaker is silent has no span.

    Turns are ordered by number, then speaker, then text; those without a number come first. Repeated
    rows are said once, and a null text is an empty one. A null speaker is an unknown user and gets no
    rendering, nor does a conversation without participants. An empty table gives an empty result.
    """
    rows = turns.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        F.col(text_col).cast("string").alias("text"),
    )
    speakers = rows.select("conv_id", "speaker").where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*INSTRUCTING)).distinct()
    parts = dealt(rows, part_turns).groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    # Conversations without an id are one conversation.
    views = parts.alias("p").join(speakers.alias("s"), F.col("p.conv_id").eqNullSafe(F.col("s.conv_id"))).select("p.conv_id", "speaker", "part", "turns")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            said = [[(x["speaker"], x["text"]) for x in row] for row in turns]
            texts, spans = zip(*map(render, said, batch.column("speaker").to_pylist())) if said else ((), ())
            trained = pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            columns = [*batch.columns[:3], pa.array([len(x) for x in said], pa.int32()), pa.array(texts, pa.string()), trained]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "speaker", "part", "n_turns", "text", "trained"])

    kind = views.schema["conv_id"].dataType.simpleString()
    return views.mapInArrow(scan, f"conv_id {kind}, speaker string, part long, n_turns int, text string, trained array<struct<start:int,end:int>>")
