"""Byte-level BPE encoding and decoding by merge replay over a vocabulary of distinct pieces.

A text is split into pieces (words with their leading space, digits, punctuation, white space), and each
piece is encoded on its own. Pieces repeat a lot, so every block of documents first reduces to its distinct
pieces, less those that the task knows from earlier blocks. The merges are then replayed over all of them at once, in
rank order: an inverted index leads from a token pair to the positions where it stands, and a merge re-examines only
the neighbours it touched. There is no shuffle, and a task holds one block of bounded size at a time, or one text.

Results for odd input: a null text counts as empty, an empty text has no tokens, and repeated rows are
encoded once each. Other columns of the input are ignored, so their names can't clash.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.llm import hashing

#: The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for "this pair never merges".
NO_MERGE = 2**31 - 1

#: Pieces whose merges are replayed together; the size changes the speed, not the result.
PIECES_PER_REPLAY = 10_000

#: Text that is encoded together, and the size at which a task forgets the pieces it knows, both in bytes.
BLOCK_BYTES = 2_000_000
KNOWN_BYTES = 8_000_000


def default_rank_file() -> str:
    """The 50k rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class MergeTable:
    """Tokens by rank, and the rank that each mergeable pair of tokens gives."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.end = len(tokens)  # stands for the end of a piece, which merges with nothing
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.merges = {}
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[self.pair(left, right)] = rank

    def pair(self, left: int, right: int) -> int:
        """One number for two neighbouring tokens."""
        return left * (self.end + 1) + right

    @classmethod
    def from_file(cls, path: str) -> MergeTable:
        """Read lines of a base64 token and its rank; ranks run from 0 without gaps."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        return cls([token for _, token in ranked])


def encode_one(piece: bytes, table: MergeTable) -> list[int]:
    """Encode one piece by always merging its lowest-ranked pair, leftmost first."""
    ids = table.byte_ranks[np.frombuffer(piece, np.uint8)].tolist()
    while len(ids) > 1:
        merge, at = min((table.merges.get(table.pair(*two), NO_MERGE), i) for i, two in enumerate(pairwise(ids)))
        if merge == NO_MERGE:
            break
        ids[at : at + 2] = [merge]
    return ids


def replay_merges(pieces: Sequence[bytes], table: MergeTable) -> list[bytes]:
    """The token ids of each distinct piece, packed as 32-bit integers."""
    merge_of, width = table.merges.get, table.end + 1
    starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    size = int(starts[-1])
    tokens = table.byte_ranks[np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)]
    tokens[starts[1:] - 1] = table.end
    token, before, after = tokens.tolist(), list(range(-1, size - 1)), list(range(1, size + 1))
    due = [NO_MERGE] * size  # the merge that waits at each position, with its right neighbour
    places = defaultdict(list)
    for at, pair in enumerate((tokens[:-1].astype(np.int64) * width + tokens[1:]).tolist()):
        merge = merge_of(pair)
        if merge is not None:
            due[at] = merge
            places[merge].append(at)

    disordered = set()
    for merge in range(table.end):
        if merge not in places:
            continue
        for at in sorted(places.pop(merge)):
            if due[at] != merge:  # a neighbour has merged in the meantime
                continue
            gone = after[at]
            beyond = after[gone]
            token[at], token[gone] = merge, -1
            due[gone] = NO_MERGE
            after[at] = beyond
            before[beyond] = at
            touched = before[at]
            for changed, pair in ((touched, token[touched] * width + merge), (at, merge * width + token[beyond])):
                due[changed] = next_merge = merge_of(pair, NO_MERGE)
                if next_merge < merge:  # due before merges already made; such pieces are encoded one by one
                    disordered.add(int(np.searchsorted(starts, at, side="right")) - 1)
                elif next_merge != NO_MERGE:
                    places[next_merge].append(changed)

    final = np.array(token, np.int32)
    kept = (final >= 0) & (final != table.end)
    packed = final[kept].astype("<i4").tobytes()
    cuts = (4 * np.concatenate([[0], np.cumsum(kept)])[starts]).tolist()
    ids = [packed[a:b] for a, b in pairwise(cuts)]
    for piece in disordered:
        ids[piece] = np.array(encode_one(pieces[piece], table), "<i4").tobytes()
    return ids


def encode(docs: DataFrame, table: MergeTable, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode each text without special tokens: ``id_col`` and ``token_ids`` (array of int), a row per row."""
    shared = docs.sparkSession.sparkContext.broadcast(table)  # its size is that of the vocabulary

    def blocks(batches):
        split, known, size = regex.compile(pattern).findall, {}, 0
        for batch in hashing.smaller(batches, 1, BLOCK_BYTES):
            words = [split(text or "") for text in batch.column(1).to_pylist()]
            for some in batched(set().union(*words) - known.keys(), PIECES_PER_REPLAY):
                known.update(zip(some, replay_merges([piece.encode() for piece in some], shared.value)))
                size += 5 * sum(map(len, some))  # with their ids
            packed = [b"".join(map(known.__getitem__, w)) for w in words]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=[id_col, "token_ids"])
            if size > KNOWN_BYTES:
                known, size = {}, 0

    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(blocks, f"`{id_col}` {kind}, token_ids array<int>")


def decode(encoded: DataFrame, table: MergeTable) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(table.tokens)

    @F.pandas_udf("binary")
    def joined(ids):
        tokens = shared.value
        return ids.map(lambda row: None if row is None else b"".join([tokens[i] for i in row.tolist()]))

    return encoded.withColumn("decoded", joined("token_ids"))


def document_token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded bytes."""
    table = MergeTable.from_file(rank_file or default_rank_file())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs, table), table).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
