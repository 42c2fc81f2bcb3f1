"""Conversations from messages that quote each other.

Replies often carry what they answer to as lines that start with ``>``, once more for each older
message. The quoted passages show who answers whom, and then are in the way.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.common import components, staged

_LEVEL = re.compile(r"^(?:[ \t]{0,3}>)+[ \t]?")
_INTRO = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.I)


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text and its passages, each with its quote level, 0 for its own.

    A passage is a run of lines of one level up to an empty line, with white space made one space, so
    that wrapping lines anew changes nothing. A line such as ``Ann wrote:`` before a deeper level belongs to neither.
    """
    lines = []
    for line in text.replace("\r\n", "\n").split("\n"):
        mark = _LEVEL.match(line)
        lines.append((mark[0].count(">"), line[mark.end():]) if mark else (0, line))
    own, passages, run, before = [], [], [], 0

    def end() -> None:
        passage = " ".join(" ".join(run).split())
        if passage:
            passages.append((before, passage))
        run.clear()

    for at, (level, line) in enumerate(lines):
        if level != before or not line.strip():
            end()
        before = level
        following = next((x for x in lines[at + 1:at + 3] if x[1].strip()), (0, ""))
        if following[0] > level and _INTRO.match(line):
            continue
        run.append(line)
        if level == 0:
            own.append(line)
    end()
    return "\n".join(own).strip(), passages


def _levels(passages: list[tuple[int, str]], first: int) -> list[list[str]]:
    """The passages of each quote level from ``first`` on, in lower case; a level between others may be empty."""
    levels = [[] for _ in range(max([first - 1, *(level for level, _ in passages)]) - first + 1)]
    for level, passage in passages:
        if level >= first:
            levels[level - first].append(passage.lower())
    return levels


def match_keys(levels: list[list[str]]) -> list[tuple[int, int, bytes]]:
    """What a message and a quote of it have in common, as ``(rank, size, digest)``; a higher rank says more.

    ``levels`` are a message's own passages and those it quotes, or, of a reply, the quoted ones from the first level on.
    Rank 0 is one passage and 1 the first level as a whole. Rank 2 is a passage together with one of the next level,
    where one of the two is the longest of its level: if a reply leaves out parts of both levels, a key is still shared
    as long as it keeps the longest passage of either. Higher ranks are the first levels as a whole,
    and the highest is all of them. The number of keys grows with that of the passages, not with its square.
    """
    if not any(levels):
        return []
    found = {}

    def add(rank: int, size: int, *parts: str) -> None:
        found[blake2b("\0".join([str(rank), *parts]).encode("utf-8", "replace"), digest_size=16).digest()] = (rank, size)

    own, older = levels[0], levels[1] if len(levels) > 1 else []
    for passage in own:
        add(0, len(passage), passage)
    longest = [max(level, key=lambda p: (len(p), p), default="") for level in (own, older)]
    for one, other in [(p, longest[1]) for p in own or [""]] + [(longest[0], p) for p in older or [""]]:
        add(2, len(one) + len(other), one, other)
    whole, size = blake2b(digest_size=16), 0
    for at, level in enumerate(levels):
        whole.update("\0".join([*level, "\n"]).encode("utf-8", "replace"))
        size += sum(map(len, level))
        if size:
            add(at + 2 if at else 1, size, "whole", whole.hexdigest())
    add(2**30, size, whole.hexdigest())
    return [(rank, size, digest) for digest, (rank, size) in found.items()]


def _parsed(text: Column) -> Column:
    keys = pa.list_(pa.struct([("rank", pa.int32()), ("size", pa.int64()), ("digest", pa.binary())]))

    @F.arrow_udf("own string, written array<struct<rank: int, size: bigint, digest: binary>>, quoted array<struct<rank: int, size: bigint, digest: binary>>")
    def parsed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            own, passages = parse_quotes(text.as_py() or "")
            written, quoted = ([dict(zip(("rank", "size", "digest"), key)) for key in match_keys(_levels(passages, first))] for first in (0, 1))
            rows.append({"own": own, "written": written, "quoted": quoted})
        return pa.array(rows, pa.struct([("own", pa.string()), ("written", keys), ("quoted", keys)]))

    return parsed(text)


def link_conversations(messages: DataFrame) -> DataFrame:
    """Turn ``(message_id, sent_at, role, text)`` into conversations without quotes.

    Returns ``conversation_id, turn, message_id, reply_to, role, text``. A message answers the one whose text, and
    whose own quotes, agree most with what it quotes at the first level and the deeper ones (see ``match_keys``), if that was sent before it.
    Of messages that agree equally, such as equal openings of two conversations, the one sent first counts; ids decide between equal times. ``conversation_id`` is the smallest message id
    that answers lead to, and turns count from 0 in the order of sending, so that every answer comes after
    what it answers. Messages without such a quote start a conversation. Null texts are empty; rows without an id or time
    are each returned, the ones without an id as a conversation that is null. Of rows with one id, the smallest is kept.
    """
    sent = F.struct(F.col("sent_at"), F.col("message_id"))
    parsed = staged(messages.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct("sent_at", "role", "text")).alias("m")).select("message_id", "m.sent_at", "m.role", _parsed(F.col("m.text")).alias("p"))
        .select("message_id", "sent_at", "role", F.col("p.own").alias("text"), F.col("p.written").alias("written"), F.col("p.quoted").alias("quoted")), "messages")
    # Messages that share a key are one source, the first of them, so that a common phrase joins one row and not all.
    written = staged(parsed.select(sent.alias("sent"), F.explode("written.digest").alias("digest"))
                     .groupBy("digest").agg(F.min("sent").alias("source")), "written")
    answers = (parsed.select("message_id", "sent_at", F.explode("quoted").alias("q")).select("message_id", "sent_at", "q.*")
               .join(written, "digest").where(F.col("source") < sent)
               .groupBy("message_id").agg(F.max(F.struct("rank", "size", "source")).alias("best"))
               .select("message_id", F.col("best.source.message_id").alias("reply_to")))
    answers = staged(answers, "answers")
    groups = components(answers.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    rows = (parsed.drop("written", "quoted").join(answers, "message_id", "left").join(groups.withColumnRenamed("id", "message_id"), "message_id", "left")
            .withColumn("conversation_id", F.coalesce("component", "message_id")).drop("component"))
    # Turns: a global sort, then each conversation's rows in earlier partitions plus those before in its own.
    ordered = staged(rows.repartitionByRange("conversation_id", "sent_at", "message_id")
                     .sortWithinPartitions("conversation_id", "sent_at", "message_id")
                     .withColumn("place", F.monotonically_increasing_id()), "turns")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy("conversation_id", part.alias("part")).agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("conversation_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("conversation_id").alias("of"), "part", "start", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    turns = ordered.join(parts, (F.col("conversation_id") == F.col("of")) & (part == F.col("part"))).select(
        "conversation_id", (F.col("place") - F.col("start") + F.col("earlier")).alias("turn"), "message_id", "reply_to", "role", "text")
    lost = messages.where("message_id is null").select(
        F.lit(None).cast("long").alias("conversation_id"), F.lit(0).cast("long").alias("turn"), "message_id",
        F.lit(None).cast("long").alias("reply_to"), "role", _parsed(F.col("text"))["own"].alias("text"))
    return turns.union(lost)
