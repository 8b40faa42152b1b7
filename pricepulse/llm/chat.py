"""Chat conversations as training text, with turns that conversations share written once.

A conversation is a path from its first turn on, so conversations that begin
alike form a prefix tree.  Its nodes are runs of turns between which no
conversation branches off.  The tree's turns are written depth first as one long
text.  Each turn carries the position of its first character within its
conversation; its characters may attend to the turns before it, which are the
stretches of the runs above its own and the beginning of its own run.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts every
``<|`` gets a backslash between its characters (one more where there are some), so
marks never occur there and the change can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.llm.storage import settled

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
DIGEST_BYTES = 16
"""A turn is known by a digest of so many bytes of itself and all turns before it."""

_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


def escaped(text: str) -> str:
    """``text`` without any ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """What :func:`escaped` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of every conversation with a digest of all turns up to it (``node``) and before it (``parent``).

    conv_id, node, parent, depth, position (of its first character), text (formatted),
    loss_start and loss_end (what an assistant's turn teaches, within text).
    Turns stream through in order, so a conversation may have any number of them.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "node", "parent", "depth", "position", "text", "loss_start", "loss_end"]
        current, node, depth, position = (), b"", 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if current != (conv_id,):
                    current, node, depth, position = (conv_id,), b"", 0, 0
                said = escaped(said or "")
                head = TURN + escaped(role or "") + TEXT
                text = head + said + END
                parent, node = node, hashlib.blake2b(node + text.encode("utf-8"), digest_size=DIGEST_BYTES).digest()
                learned = len(said) if role == LEARNED_ROLE else 0
                rows.append((conv_id, node, parent, depth, position, text, len(head), len(head) + learned))
                depth += 1
                position += len(text)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                    names=names)

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(grow, "conv_id long, node binary, parent binary, depth long, position long, text string, "
                                    "loss_start int, loss_end int")


def chat_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of :func:`conversation_turns`: its different turns, and its runs of turns.

    A turn has ``start``, where it begins in the depth-first text, and ``run``,
    where its run begins.  A run has ``run`` and ``attends``, the (start, stop)
    stretches of the runs above it.  Runs are dealt over tasks by ranges of
    their paths (the first turns of all runs down to them), which all differ.
    """
    size = F.char_length("text").cast("long")
    same = [c for c in turns.columns if c not in ("conv_id", "node")]
    once = settled(turns.groupBy("node").agg(F.min(F.struct("conv_id")).alias("one"), *[F.first(c).alias(c) for c in same])
                   .withColumn("size", size), "chat-turns")
    branching = once.groupBy("parent").agg(F.count("*").alias("children")).where("children > 1").select("parent")
    firsts = (once.where("depth = 0").select("node")
              .unionByName(once.where("depth > 0").join(branching, "parent", "left_semi").select("node")))
    # One conversation through each turn tells the runs down to it.
    ways = (turns.select("conv_id", "depth", "node").join(firsts, "node", "left_semi")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("way")))
    down = F.filter("way", lambda first: first["depth"] <= F.col("depth"))
    known = (once.select("node", "depth", "position", "size", F.col("one.conv_id").alias("_id"))
             .join(ways, F.col("_id").eqNullSafe(F.col("conv_id"))).withColumn("first", F.element_at(down, -1)))
    placed = settled(known.select("node", "position", "size", F.col("first.node").alias("first"),
                                  F.when(F.col("first.node") == F.col("node"), down["node"]).alias("path")), "chat-places")
    runs = placed.groupBy("first").agg(F.min("position").alias("begins"), F.sum("size").alias("size"))
    runs = runs.join(placed.where("path is not null").select("first", "path"), "first")
    dealt = settled(runs.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "chat-runs")
    before = (dealt.groupBy("part").agg(F.sum("size").alias("size"))
              .select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before")))
    running = F.sum("size").over(Window.partitionBy("part").orderBy("path")) - F.col("size")
    runs = settled(dealt.withColumn("run", running).join(before, "part")
                   .withColumn("run", F.col("run") + F.col("before")).drop("part", "before"), "chat-runs")
    above = runs.select("run", F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("first"))
    stretches = runs.select("first", F.struct(F.col("run").alias("start"), (F.col("run") + F.col("size")).alias("stop")).alias("s"))
    # Depth-first order puts every run after those above it, so sorting by start restores their order.
    attends = above.join(stretches, "first").groupBy("run").agg(F.sort_array(F.collect_list("s")).alias("attends"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    places = placed.select("node", "first").join(runs.select("first", "run", "begins"), "first").drop("first")
    return (once.drop("one", "parent", "size").join(places, "node")
            .withColumn("start", F.col("run") + F.col("position") - F.col("begins")).drop("begins"),
            runs.select("run").join(attends, "run", "left").withColumn("attends", F.coalesce("attends", none)))


def read_back(tree: DataFrame, runs: DataFrame, last_turns: DataFrame) -> DataFrame:
    """Conversations read from the tree: conv_id, n_turns, digests of turns and loss text, and lengths.

    ``last_turns`` has (conv_id, node).  The text is put together from the
    stretches that its last turn attends to and parsed by the marks alone, turn by turn.
    """
    own = F.struct(F.col("run").alias("start"), (F.col("start") + 1).alias("stop"))
    stretches = (last_turns.join(tree.select("node", "run", "start"), "node").join(runs, "run")
                 .select("conv_id", F.explode(F.concat("attends", F.array(own))).alias("s"))
                 .select("conv_id", F.col("s.start").alias("run"), "s.stop"))
    pieces = (stretches.join(tree.select("run", "start", "text", "loss_start", "loss_end"), "run").where("start < stop")
              .select("conv_id", "start", "text", "loss_start", "loss_end")
              .repartition("conv_id").sortWithinPartitions("conv_id", "start"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            values = (*current, n_turns, said_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), chars)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(values, (
                    pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        current = ()
        for batch in batches:
            done = []
            for conv_id, text, first, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
                if current != (conv_id,):
                    if current:
                        done.append(result())
                    current, rest, n_turns, loss_chars, chars = (conv_id,), "", 0, 0, 0
                    said_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
                learned = unescaped(text[first:last])
                loss_digest.update(learned.encode("utf-8"))
                loss_chars += len(learned)
                chars += len(text)
                rest, end = rest + text, 0
                for turn in _TURN.finditer(rest):
                    said_digest.update(f"{unescaped(turn[1])}\n{unescaped(turn[2])}\n".encode("utf-8"))
                    n_turns, end = n_turns + 1, turn.end()
                rest = rest[end:]
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if current:
            yield result()

    return pieces.mapInArrow(parse, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations as one prefix tree and read each back; see :func:`read_back`.

    Turns come in order of ``turn`` (null first), then role and text; repeated
    rows are repeated turns.  A null role or text counts as empty.
    """
    turns = settled(conversation_turns(conversations), "chat-paths")
    last = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    tree, runs = chat_tree(turns)
    return read_back(settled(tree, "chat-tree"), settled(runs, "chat-tree"), last)
