"""Formatting conversations for training a chat model.

A declarative template says which role may follow which, and what is written around
each text. Turn order is checked by a finite-state machine whose state is the role
before, so every turn can be checked by itself once it knows its predecessor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import row_number_within
from .common import own_columns, prepare_workers


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` and ``closing`` surround each text; ``{role}`` stands for the role.

    ``follows`` maps a role to those that may stand before it, None being the start.
    Texts of ``loss_roles`` are what the model learns to write.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str | None, ...]] = field(default_factory=lambda: {
        "system": (None,), "user": (None, "system", "assistant"), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """Control strings start with ``<|``; each ``<``, backslashes, ``|`` in a text gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: conv_id, position, valid, segments (array of text and loss flag).

    Turns go by ``turn``, null first; ties by role and text. ``valid`` says whether the
    turn may follow the one before. Invalid turns are formatted all the same. Null roles
    and texts are empty. Repeated rows are turns of their own. A null conv_id is a
    conversation like any other; extra columns are ignored; no rows give no rows.
    """
    turns = own_columns(conversations, ["conv_id", "turn", "role", "text"]).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = row_number_within(turns, ["conv_id"], ["turn", "role", "text"], "position")
    # The predecessor comes by a join on its position, so a long conversation is many small keys.
    before = placed.select(F.col("conv_id").alias("_conv"), (F.col("position") + 1).alias("_next"), F.col("role").alias("before"))
    joined = placed.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_next")), "left")
    valid = F.lit(False)
    for role, allowed in template.follows.items():
        after = F.when(F.col("before").isNull(), F.lit(None in allowed)).otherwise(
            F.col("before").isin([r for r in allowed if r is not None]))
        valid = valid | ((F.col("role") == role) & after)
    # A line break ends the role, so one inside a role is written as a percent code.
    role = F.replace(F.replace(escape(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head, tail = template.opening.split("{role}")

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.array(segment(F.concat(F.lit(head), role, F.lit(tail)), F.lit(False)),
                       segment(escape(F.col("text")), F.col("role").isin(*template.loss_roles)),
                       segment(F.lit(template.closing), F.lit(False)))
    return joined.select("conv_id", "position", valid.alias("valid"), segments.alias("segments"))


def read_turns(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted turns back: conv_id, position, valid, role, text, learned (the text under the loss flags), n_chars."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    head, tail = template.opening.split("{role}")
    pattern = rf"(?s)\A\Q{head}\E(.*?)\Q{tail}\E(.*)\Q{template.closing}\E\z"
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    role = F.replace(F.replace(F.regexp_extract("whole", pattern, 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    return formatted.withColumn("whole", whole).select(
        "conv_id", "position", "valid", unescape(role).alias("role"), unescape(F.regexp_extract("whole", pattern, 2)).alias("text"),
        unescape(learned).alias("learned"), F.length("whole").cast("long").alias("n_chars"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = object(), None

    def done() -> list:
        conv_id, turns, chars, learned, size, n, invalid = state
        return [conv_id, n, turns.hexdigest(), chars, learned.hexdigest(), size, invalid]

    for batch in batches:
        rows = []
        for conv_id, valid, role, text, learned, n_chars in zip(*[batch[name].to_pylist() for name in ("conv_id", "valid", "role", "text", "learned", "n_chars")]):
            if state is None or conv_id != current:
                if state is not None:
                    rows.append(done())
                current, state = conv_id, [conv_id, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]
            state[1].update(f"{role}\n{text}\n".encode())
            state[3].update(learned.encode())
            state[2] += len(learned)
            state[4] += n_chars
            state[5] += 1
            state[6] += not valid
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(DIGEST_NAMES, row)) for row in rows], DIGEST_ARROW)
    if state is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(DIGEST_NAMES, done()))], DIGEST_ARROW)


DIGEST_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_invalid_turns"]
DIGEST_ARROW = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in DIGEST_NAMES])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation the number of turns and of those out of order, and lengths and SHA-256 of its turns and of what is learned.

    A digest needs its turns one after the other, so each conversation is streamed
    through one task, which holds no more than a batch of turns.
    """
    prepare_workers(turns.sparkSession)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "valid", "role", "text", "learned", "n_chars").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_invalid_turns long")
