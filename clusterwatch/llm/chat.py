"""Chat formatting: reply trees to training conversations.

Messages answer each other in a tree.  Every way from a first message to one
without replies is a path; paths are listed by self-joins whose reach doubles
each time, ranked by the mean score of their messages, and each chosen path is
written as one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

START, END = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"
_SALTS = 64


def escape(text: str) -> str:
    """``text`` without any control string: backslashes double, and one breaks up ``##`` and ``</``."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return "\\".join(part.replace("\\", "") for part in text.split("\\\\"))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the (start, end) of what the model learns to write: each assistant text."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(':', '\\:')}: ", escape(text)
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn[len(START):].split(": ", 1) if "\\:" not in turn else _split_role(turn[len(START):])
        turns.append((unescape(role), unescape(text)))
    return turns


def _split_role(turn: str) -> tuple[str, str]:
    """Split at the first colon that has no backslash of its own before it."""
    at = 0
    while turn[at] != ":":
        at += 2 if turn[at] == "\\" else 1
    return turn[:at], turn[at + 2:]


def as_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """Plain conversations as reply trees without branches, each row answering the one before it.

    Rows go by turn (a null turn first), then by role and text, so repeated rows
    follow each other.
    """
    order = Window.partitionBy("conv").orderBy(turn_col, role_col, text_col)
    rows = turns.select(F.col(conv_col).alias("conv"), turn_col, role_col, text_col)
    place = F.row_number().over(order).cast("long")
    return rows.select("conv", place.alias("message"), F.when(place > 1, place - 1).alias("parent"),
                       F.col(role_col).alias("role"), F.col(text_col).alias("text"), F.lit(0.0).alias("score"))


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``conv`` and ``key``; a null ``conv`` is a conversation like any other."""
    right = right.withColumnsRenamed({"conv": "_conv", key: f"_{key}"})
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col(key) == F.col(f"_{key}"))
    return left.join(right, same, how).drop("_conv", f"_{key}")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(``conv``, ``leaf``, ``message``, ``above``) for each message on each path, ``above`` steps over its leaf.

    A message whose parent is null or missing starts a tree.  Replies that form a
    ring are an error.
    """
    keys = messages.select("conv", "message", "parent")
    known = keys.select("conv", F.col("message").alias("parent"))
    up = stored(_join(keys, known, "parent", "left_semi").select("conv", "message", "parent"), "replies")
    leaves = _join(keys, up.select("conv", F.col("parent").alias("message")), "message", "left_anti")
    paths = leaves.select("conv", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above"))
    reach, most = 1, keys.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    while not up.isEmpty():
        if reach >= most:
            raise ValueError("replies form a ring")
        further = _join(paths, up, "message").select(
            "conv", "leaf", F.col("parent").alias("message"), (F.col("above") + reach).alias("above"))
        paths = stored(paths.unionByName(further), "paths")
        onward = up.select("conv", F.col("message").alias("parent"), F.col("parent").alias("ancestor"))
        up = stored(_join(up, onward, "parent").select("conv", "message", F.col("ancestor").alias("parent")), "replies")
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` paths of each conversation: ``conv``, ``leaf``, ``branch`` (rank from 1), ``formatted`` and ``loss``.

    ``messages`` has ``conv``, ``message``, ``parent``, ``role``, ``text`` and
    ``score``; other columns are ignored.  Of repeated message ids the least row
    counts.  Null roles and texts are empty, null scores 0; ties between paths go
    to the smaller leaf id.  ``loss`` lists the stretches of ``formatted``, in
    code points, that the model learns to write.
    """
    row = F.struct("parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                   F.coalesce("score", F.lit(0.0)).alias("score"))
    unique = messages.groupBy("conv", "message").agg(F.min(row).alias("row")).select("conv", "message", "row.*")
    messages = stored(unique, "messages")
    steps = _join(reply_paths(messages), messages.drop("parent"), "message")
    path = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text")))
    paths = steps.groupBy("conv", "leaf").agg(F.avg("score").alias("score"), path.alias("turns"))
    # The first ranking, within parts of a conversation, keeps the second one small.
    order = [F.desc("score"), "leaf"]
    part = Window.partitionBy("conv", F.pmod(F.xxhash64("leaf"), F.lit(_SALTS))).orderBy(*order)
    ranked = (paths.withColumn("branch", F.row_number().over(part)).where(F.col("branch") <= best)
              .withColumn("branch", F.row_number().over(Window.partitionBy("conv").orderBy(*order)))
              .where(F.col("branch") <= best))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column(3).to_pylist():
                text, loss = format_turns([(turn["role"], turn["text"]) for turn in turns])
                texts.append(text)
                spans.append([{"start": start, "end": end} for start, end in loss])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv", "leaf", "branch", "formatted", "loss"])

    kinds = {name: ranked.schema[name].dataType.simpleString() for name in ("conv", "leaf", "branch")}
    return ranked.select("conv", "leaf", "branch", "turns").mapInArrow(
        write, ", ".join(f"{name} {kind}" for name, kind in kinds.items())
        + ", formatted string, loss array<struct<start:long,end:long>>")
