"""Chat formatting as prefix trees: turns that conversations share are written once.

Conversations are sorted by their turns, so those with the same beginning are neighbours. A task walks through
them depth-first and writes each turn that isn't on the current path yet. The output comes in packs of bounded
size, each with the text of its turns and, for every turn, the position id of its first character, the intervals
of its ancestors (all that its characters may attend to, beside those before them in the turn itself), and the
part under the loss mask. Where a tree is larger than a pack, the next pack repeats the turns on its path. The
unit of all positions is the character.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, with a line break after it.
Inside roles and texts, every ``<|`` gets a backslash in its middle (one more where there are some already),
which reading removes again, so no text can forge a turn.

Results for odd input: null roles and texts count as empty; rows with the same turn number follow each other in
the order of role and text, repeated rows included; equal conversations share all their turns; an empty table
gives no packs. Other columns are ignored.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Turns of these roles are trained on.
LEARNED_ROLES = ("assistant",)

#: A pack is closed when it has this many characters or conversations.
PACK_CHARS = 1_000_000
PACK_CONVERSATIONS = 5_000

SPAN = "struct<begin:bigint,end:bigint>"
TURNS = f"array<struct<begin:bigint,end:bigint,position:bigint,parent:bigint,loss:{SPAN},visible:array<{SPAN}>>>"


def escaped(text: str) -> str:
    """Text in which no control string can stand."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("%", "%25").replace("\n", "%0A"))


class Pack:
    """Turns written one after the other, and the path of the last conversation."""

    def __init__(self):
        self.text, self.size, self.turns, self.conversations = [], 0, [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id, turns: list[tuple[str, str]]) -> None:
        """Write the turns of a conversation that aren't on the path."""
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else None
            visible, position = [], 0
            if parent is not None:
                above = self.turns[parent]
                position = above["position"] + above["end"] - above["begin"]
                visible = [*above["visible"], {"begin": above["begin"], "end": above["end"]}]
                if len(visible) > 1 and visible[-2]["end"] == above["begin"]:
                    visible[-2:] = [{"begin": visible[-2]["begin"], "end": above["end"]}]
            head, body = f"{START}{escaped_role(role)}\n", escaped(text)
            begin, body_begin = self.size, self.size + len(head)
            self.size = body_begin + len(body) + len(END)
            self.text += [head, body, END]
            learned = {"begin": body_begin, "end": body_begin + len(body)} if role in LEARNED_ROLES else None
            self.turns.append({"begin": begin, "end": self.size, "position": position, "parent": parent,
                               "loss": learned, "visible": visible})
            self.path.append(((role, text), len(self.turns) - 1))
        self.conversations.append({"conv_id": conv_id, "last": self.path[-1][1]})

    def full(self) -> bool:
        """Whether the next conversation belongs in another pack."""
        return self.size >= PACK_CHARS or len(self.conversations) >= PACK_CONVERSATIONS

    def row(self) -> dict:
        """The pack as an output row."""
        return {"text": "".join(self.text), "turns": self.turns, "conversations": self.conversations}


def pack_conversations(turns: DataFrame) -> DataFrame:
    """Packs of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``text``; ``turns`` with each one's interval, ``position``, ``parent`` (its number in the pack), ``loss``
    and ``visible`` intervals; and ``conversations`` with the number of each one's ``last`` turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    path = F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = whole.select("conv_id", "said", path.alias("path")).repartitionByRange("path", "conv_id")
    kind = whole.schema["conv_id"].dataType.simpleString()
    schema = f"text string, turns {TURNS}, conversations array<struct<conv_id:{kind},last:bigint>>"
    rows = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def packs(batches):
        pack = Pack()
        for batch in batches:
            for conv_id, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if pack.full():
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=rows)
                    pack = Pack()
                pack.add(conv_id, [(t["role"], t["text"]) for t in said])
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=rows)

    return ordered.sortWithinPartitions("path", "conv_id").select("conv_id", "said").mapInArrow(packs, schema)


def read_conversation(pack: dict, last: int) -> tuple[str, list[dict], list[str]]:
    """A conversation's formatted text, its turns, and the texts under the loss mask."""
    turns, text = pack["turns"], pack["text"]
    own = turns[last]
    formatted = "".join(text[span["begin"] : span["end"]] for span in [*own["visible"], own])
    said = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.removesuffix(END).partition("\n")
        said.append({"role": unescaped(role).replace("%0A", "\n").replace("%25", "%"), "text": unescaped(body)})
    learned, at = [], last
    while at is not None:
        if span := turns[at]["loss"]:
            learned.append(unescaped(text[span["begin"] : span["end"]]))
        at = turns[at]["parent"]
    return formatted, said, learned[::-1]


def unpack_conversations(packs: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text, ``turns`` (role and text) and ``learned`` texts of each conversation in packs."""
    kind = packs.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"
    rows = packs.sparkSession.createDataFrame([], schema).toArrow().schema

    def read(batches):
        for batch in batches:
            for pack in batch.to_pylist():
                found, size = [], 0
                for one in pack["conversations"]:
                    formatted, said, learned = read_conversation(pack, one["last"])
                    found.append({"conv_id": one["conv_id"], "formatted": formatted, "turns": said, "learned": learned})
                    size += len(formatted)
                    if size >= PACK_CHARS:
                        yield pa.RecordBatch.from_pylist(found, schema=rows)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema=rows)

    return packs.select("text", "turns", "conversations").mapInArrow(read, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of every conversation's turns and learned texts, from :func:`unpack_conversations`."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
