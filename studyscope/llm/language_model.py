"""Language-model scores from a probabilistic suffix tree with word and character contexts.

The symbols are words, and the tree's contexts have variable length. After a word that changes what follows, the
next word is scored in that word's state; elsewhere in the state of the empty context. A state stays in the tree
only if it predicts the words seen after it better than the empty context does, each occurrence being judged by the
others. Words that the training texts hardly have are spelled out: the same kind of tree over characters, with
contexts of up to ``ORDER`` of them, smooths the word distribution. The log-probability of a text is that of its words
and of its end.

Learning reads the texts twice and scoring once. Words, and word pairs for any context, are counted over all training
texts by hash range, so vocabulary and contexts grow with the corpus. What makes up a fixed share of the corpus, of
which there can only be a bounded number, is also known to every task; the rest is looked up by hash range. Words too
rare to be known everywhere count as one symbol after a context, and are told apart by their own counts and spelling.
The character tree, which only tells likely from unlikely spellings, is bounded. Words are identified by 64-bit hashes.

Results for odd input: words are split at white space and A-Z is lower-cased; a null text counts as empty and has
only its end; repeated rows are scored alike, each on its own row, and count as often in learning; without any
training text, scores are those of a uniform model. Other columns are ignored. Rows are numbered as they are read, so
that the table should come from files or a checkpoint, which give the same order again if an executor is lost.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyscope.llm import hashing
from studyscope.session import new_work_folder

#: Longest context, in bytes.
ORDER = 5

#: Shares of the corpus from which on things are known to every task: words (of all words), words as contexts, pairs
#: after those, and character sequences (of all text).
COMMON_WORD_SHARE = 5e-7
FREQUENT_WORD_SHARE = 1e-5
PAIR_SHARE = 1e-6
SEQUENCE_SHARE = 2e-6

#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 5.0

#: Evidence (observations times divergence, in nats) that a context needs to stay.
MIN_DIVERGENCE = 12.0

#: What each word seen after a context leaves to unseen ones, in observations, and the nats that a word must gain as a
#: context to stay.
DISCOUNT = 0.75
MIN_GAIN = 2.0

#: Text for each hash range. A task holds the words and pairs of one range at a time.
RANGE_BYTES = 16_000_000

#: Text that a task takes at a time. Learning forwards one row per distinct word of it, scoring keeps more in memory.
LEARNING_BYTES = 9_000_000
PAIRING_BYTES = 7_000_000
SCORING_BYTES = 3_000_000

SPACE = 32
UNKNOWN_WEIGHT = 0.1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def sequences(words: list[bytes]) -> np.ndarray:
    """For every character of every word and the space after it: the character in the lowest byte, those before it above."""
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint64)
    at = np.arange(len(data))
    begin = np.maximum.accumulate(np.where(data == SPACE, at, 0))
    codes = data[1:].copy()
    for back in range(1, min(ORDER, len(data) - 1) + 1):
        inside = at[1:] - back >= begin[:-1]
        before = np.concatenate([np.zeros(back - 1, np.uint64), data[: len(data) - back]])
        codes |= np.where(inside, before, np.uint64(0)) << np.uint64(8 * back)
    return codes


def by_length(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the sequences of every length, the length in the highest byte."""
    found = []
    for length in range(ORDER + 1, 0, -1):
        codes, counts = summed(codes & np.uint64(2 ** (8 * length) - 1), counts)
        whole = codes >= np.uint64(2 ** (8 * (length - 1)))
        found.append((codes[whole] | np.uint64(length << 56), counts[whole]))
    return tuple(map(np.concatenate, zip(*found)))


class SuffixTree:
    """Retained contexts by length, each with the smoothed probabilities of its next symbols."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        lengths, codes = codes >> np.uint64(56), codes & np.uint64(2**56 - 1)
        self.levels = []  # from the empty context on: sequences, their log-probabilities, contexts, escape weights
        kept = []
        for length in range(ORDER + 1):
            some = lengths == length + 1
            order = np.argsort(codes[some])
            sequence, seen = codes[some][order], counts[some][order].astype(float)
            context, of = np.unique(sequence >> np.uint64(8), return_inverse=True)
            total = np.bincount(of, seen, len(context))
            shorter = 10 ** self.log_probability(sequence & np.uint64(2 ** (8 * length) - 1)) if length else np.full(len(sequence), 1 / 256)
            probability = (seen + SMOOTHING * shorter) / (total[of] + SMOOTHING)
            divergence = np.bincount(of, seen * np.log(seen / total[of] / shorter), len(context))
            self.levels.append((sequence, np.log10(probability), context, np.log10(SMOOTHING / (total + SMOOTHING))))
            kept.append((divergence >= MIN_DIVERGENCE) | (length == 0))
        for length in range(ORDER, 0, -1):  # a context's suffixes stay with it
            sequence, probability, context, escape = self.levels[length]
            if length > 1:
                parents = context[kept[length]] & np.uint64(2 ** (8 * (length - 1)) - 1)
                kept[length - 1] |= np.isin(self.levels[length - 1][2], parents)
            stays = np.isin(sequence >> np.uint64(8), context[kept[length]])
            self.levels[length] = (sequence[stays], probability[stays], context[kept[length]], escape[kept[length]])

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Base-10 log-probability of each code's lowest byte after those above it."""
        total, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for length in range(len(self.levels) - 1, -1, -1):
            sequence, probability, context, escape = self.levels[length]
            if not len(sequence) or not len(open_):
                continue
            code = codes[open_] & np.uint64(2 ** (8 * (length + 1)) - 1)
            whole = code >= np.uint64(2 ** (8 * length)) if length else np.ones(len(code), dtype=bool)
            at = np.minimum(np.searchsorted(sequence, code), len(sequence) - 1)
            hit = whole & (sequence[at] == code)
            total[open_[hit]] += probability[at[hit]]
            open_, code, whole = open_[~hit], code[~hit] >> np.uint64(8), whole[~hit]
            at = np.minimum(np.searchsorted(context, code), len(context) - 1)
            state = whole & (context[at] == code)
            total[open_[state]] += escape[at[state]]
        total[open_] += np.log10(1 / 256)
        return total


def find(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each hash stands in a sorted array, -1 where it doesn't."""
    if not len(among):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(among, hashes), len(among) - 1)
    return np.where(among[at] == hashes, at, -1)


#: A pair's code holds its context in the upper 33 bits and the symbol after it in the others. Frequent contexts are
#: given by their number and this bit; others by half of their hash, as the other half decides on their range.
FREQUENT = 2**31


def context_states(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether contexts with these sums (see ``WordModel.evidence``) stay, and the log-weight of unseen words after them."""
    total, distinct, once, gain, chance = sums
    others = np.maximum(total - 1, 1)
    gain = gain - (total - once) * np.log(others) + once * np.log(DISCOUNT * np.maximum(distinct - 1, 0.5) / others)
    unseen = DISCOUNT * distinct / np.maximum(total, 1) / np.maximum(1 - chance, 1e-9)
    stays = (total > 1) & (gain >= MIN_GAIN)
    return stays, np.where(stays, np.log10(np.maximum(unseen, 1e-9)), 0.0)


def following(codes: np.ndarray) -> np.ndarray:
    """The symbols in pairs' codes."""
    return (codes & np.uint64(FREQUENT - 1)).astype(np.int64) - 1


class WordModel:
    """Probabilities of words: alone, and after frequent words that change them.

    Words known to every task are symbols with a number; all others are the symbol -1.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, n_words: int, n_once: int, n_texts: int):
        self.words, self.counts = words, counts
        self.n_words, self.n_new, self.n_texts = n_words, max(n_once, 1), n_texts
        self.end = min(max(n_texts / max(n_words + n_texts, 1), 1e-9), 0.5)
        self.chance = np.append(counts, n_words - counts.sum() + self.n_new) / (n_words + self.n_new)
        self.is_frequent = np.append(counts >= FREQUENT_WORD_SHARE * n_words, False)
        self.is_state = np.zeros(len(self.chance), dtype=bool)
        self.total, self.unseen = np.ones(len(self.chance)), np.zeros(len(self.chance))
        self.pairs, self.pair_scores = np.empty(0, np.uint64), np.empty(0)

    def alone(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log-probability of rare words with these counts, smoothed by their spelling's."""
        return np.log10((counts + self.n_new * 10**spelled) / (self.n_words + self.n_new))

    def pair_codes(self, contexts: np.ndarray, numbers: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs' codes, and what their ranges follow: rare contexts stay together, frequent ones are spread out."""
        frequent = self.is_frequent[numbers]
        codes = np.where(frequent, numbers.astype(np.uint64), contexts) << np.uint64(32) | (symbols + 1).astype(np.uint64)
        codes |= np.where(frequent, np.uint64(FREQUENT), np.uint64(0))
        return codes, np.where(frequent, hashing.mix(codes), contexts)

    def evidence(self, codes: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The contexts of sorted pairs, which one each pair has, and sums for each.

        These are the words after it, distinct ones, those seen once, the others' gain, and the chance of all.
        """
        contexts, of = np.unique(codes >> np.uint64(31), return_inverse=True)
        symbols, size = following(codes), len(contexts)
        chance, again = self.chance[symbols], seen > 1
        gain = np.where(again, seen * np.log(np.maximum(seen - 1 - DISCOUNT, DISCOUNT / 3) / chance), 0.0)
        return contexts, of, np.array([np.bincount(of, v, size) for v in (seen, np.ones(len(of)), ~again, gain, chance)])

    def add_contexts(self, numbers: np.ndarray, sums: np.ndarray) -> None:
        """Decide on the states of frequent words."""
        self.is_state[numbers], self.unseen[numbers] = context_states(sums)
        self.total[numbers] = sums[0]

    def add_pairs(self, codes: np.ndarray, seen: np.ndarray) -> None:
        """Make frequent pairs known to every task."""
        order = np.argsort(codes)
        self.pairs, seen = codes[order], seen[order]
        numbers = (self.pairs >> np.uint64(32)).astype(np.int64)
        self.pair_scores = self.after(seen, self.total[numbers], following(self.pairs)) - self.unseen[numbers]

    def after(self, seen: np.ndarray, total: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """How much likelier, in log10, symbols are after a context that has them than alone."""
        return np.log10((seen - DISCOUNT) / total / self.chance[symbols])


class Vocabulary:
    """The distinct words of a block of texts."""

    def __init__(self, texts: list[bytes | None], hasher: hashing.WordHasher):
        hashes, starts, ends, data, self.n_words, size = [np.empty(0, np.uint64)], [], [], [], [], 0
        for _, some in hashing.slices(texts):
            found = hasher.locate([text.lower() for text in some])
            hashes.append(hasher.hashes(found))
            starts.append(found.starts + size)
            ends.append(found.ends + size)
            data.append(found.data.tobytes())
            self.n_words += np.diff(found.bounds).tolist()
            size += len(found.data)
        self.hashes, first, self.numbers, self.counts = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True
        )
        text = b"".join(data)
        if len(first):
            starts, ends = np.concatenate(starts)[first].tolist(), np.concatenate(ends)[first].tolist()
            self.words = [text[a:b] for a, b in zip(starts, ends)]
        else:
            self.words = []


def followed(found: Vocabulary) -> np.ndarray:
    """Positions of the block's words that have another one after them in their text."""
    last = np.zeros(len(found.numbers), dtype=bool)
    ends = np.cumsum(found.n_words, dtype=np.int64) - 1
    last[ends[ends >= 0]] = True
    return np.flatnonzero(~last)


def learn(texts: DataFrame, folder: str, n_ranges: int) -> tuple[WordModel, SuffixTree, int]:
    """The models of the ``text`` column and its number of distinct words.

    The counts of words, and of pairs, by hash range are written to ``words`` and ``pairs`` in ``folder``.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("texts")).first()
    least_sequence = SEQUENCE_SHARE * (size["bytes"] or 0) / 10  # counted once per block and distinct word

    def packed(keys: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(keys)
        return hashing.packed_by_range(keys[order], [column[order] for column in columns], n_ranges)

    def counted(batches):
        hasher = hashing.WordHasher()
        for batch in hashing.smaller(batches, 0, LEARNING_BYTES):
            found = Vocabulary(batch.column(0).to_pylist(), hasher)
            if found.words:
                codes = sequences(found.words)
                codes, counts = by_length(codes, np.ones(len(codes), dtype=np.int64))
                yield packed(np.concatenate([found.hashes, hashing.mix(codes)]), [
                    np.concatenate([found.hashes, codes]), np.concatenate([found.counts, counts]).astype(np.int32),
                    np.arange(len(found.hashes) + len(codes)) < len(found.hashes),
                ])

    def added(table):
        keys, counts, word = hashing.unpacked(table, [np.uint64, np.int32, np.bool_])
        words, word_counts = summed(keys[word], counts[word].astype(np.int64))
        codes, code_counts = summed(keys[~word], counts[~word].astype(np.int64))
        frequent = code_counts >= least_sequence
        return pa.table({
            "range": table["range"][:1], "n_distinct": [len(words)], "n_once": [int((word_counts == 1).sum())],
            "n_words": [int(word_counts.sum())], "words": [words.tobytes()], "word_counts": [word_counts.tobytes()],
            "codes": [codes[frequent].tobytes()], "code_counts": [code_counts[frequent].tobytes()],
        })

    def gathered(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        parts = rows.collect()  # bounded: each entry has a fixed share of the corpus
        keys, counts = (np.frombuffer(b"".join(bytes(p[i]) for p in parts), k) for i, k in enumerate((np.uint64, np.int64)))
        order = np.argsort(keys)
        return keys[order], counts[order]

    blocks = texts.select("text").mapInArrow(counted, "range int, c0 binary, c1 binary, c2 binary")
    blocks.groupBy("range").applyInArrow(
        added, "range int, n_distinct bigint, n_once bigint, n_words bigint, words binary, word_counts binary, "
        "codes binary, code_counts binary"
    ).write.parquet(f"{folder}/words")
    ranges = spark.read.parquet(f"{folder}/words")
    total = ranges.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_distinct", "n_once", "n_words")]).first()
    least_word, least_pair = COMMON_WORD_SHARE * total["n_words"], PAIR_SHARE * total["n_words"]

    def common(batches):
        for batch in batches:
            words, counts = (np.frombuffer(b"".join(c.to_pylist()), k) for c, k in zip(batch.columns, (np.uint64, np.int64)))
            some = counts >= least_word
            yield pa.RecordBatch.from_pydict({"words": [words[some].tobytes()], "word_counts": [counts[some].tobytes()]})

    words = gathered(ranges.select("words", "word_counts").mapInArrow(common, "words binary, word_counts binary"))
    model = WordModel(*words, total["n_words"], total["n_once"], size["texts"])
    shared = spark.sparkContext.broadcast(model)

    def paired(batches):
        hasher, model = hashing.WordHasher(), shared.value
        for batch in hashing.smaller(batches, 0, PAIRING_BYTES):
            found = Vocabulary(batch.column(0).to_pylist(), hasher)
            number, at = find(found.hashes, model.words), followed(found)
            before, after = found.numbers[at].astype(np.uint64), number[found.numbers[at + 1]] if len(at) else at
            pairs, counts = np.unique(before << np.uint64(32) | (after + 1).astype(np.uint64), return_counts=True)
            before = (pairs >> np.uint64(32)).astype(np.int64)
            after = (pairs & np.uint64(2**32 - 1)).astype(np.int64) - 1
            codes, keys = model.pair_codes(found.hashes[before], number[before], after)
            yield packed(keys, [codes, counts.astype(np.int32)])

    def judged(table):
        model = shared.value
        codes, seen = hashing.unpacked(table, [np.uint64, np.int32])
        codes, seen = summed(codes, seen.astype(np.int64))
        contexts, of, sums = model.evidence(codes, seen)
        frequent = contexts % np.uint64(2) == 1
        stays = (frequent | context_states(sums)[0])[of]
        often = frequent[of] & (seen >= least_pair)
        arrays = {
            "pairs": codes[stays], "seen": seen[stays],
            "frequent": (contexts[frequent] >> np.uint64(1)).astype(np.int64), "sums": sums[:, frequent].T,
            "often": codes[often], "often_seen": seen[often],
        }
        return pa.table({"range": table["range"][:1], **{name: [array.tobytes()] for name, array in arrays.items()}})

    def per_context(batches):
        for batch in batches:
            contexts, sums = (np.frombuffer(b"".join(c.to_pylist()), k) for c, k in zip(batch.columns, (np.int64, float)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(contexts), *map(pa.array, sums.reshape(-1, 5).T.copy())], names=["context", *"abcde"]
            )

    texts.select("text").mapInArrow(paired, "range int, c0 binary, c1 binary").groupBy("range").applyInArrow(
        judged, "range int, pairs binary, seen binary, frequent binary, sums binary, often binary, often_seen binary"
    ).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    sums = pairs.select("frequent", "sums").mapInArrow(per_context, "context long, a double, b double, c double, d double, e double")
    sums = sums.groupBy("context").agg(*[F.sum(c).alias(c) for c in "abcde"]).toArrow()  # bounded, like the following
    model.add_contexts(sums["context"].to_numpy(), np.array([sums[c].to_numpy() for c in "abcde"]))
    model.add_pairs(*gathered(pairs.select("often", "often_seen")))
    return model, SuffixTree(*gathered(ranges.select("codes", "code_counts"))), total["n_distinct"]


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all of them.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that training texts
    have), ``train_tokens``, ``base_score`` (a smoothed unigram model) and ``score`` (the suffix tree), both as
    base-10 log-probabilities.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "language-model")
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    n_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(hashing.range_count(spark), n_bytes // RANGE_BYTES)
    n_homes = n_bytes // RANGE_BYTES + 1  # ranges of rows, in which their scores are added up
    model, tree, n_distinct = learn(source.where("not held_out").select("text"), folder, n_ranges)
    shared = spark.sparkContext.broadcast((model, tree))
    kind = source.schema["doc_id"].dataType.simpleString()
    result = f"row bigint, doc_id {kind}, held_out boolean, n_words bigint, n_known bigint, known double, score double"
    schema = f"{result}, range int, c0 binary, c1 binary, c2 binary"
    sums = "c0 binary, c1 binary, c2 binary, c3 binary"
    fields = to_arrow_schema(StructType.fromDDL(schema))
    names = fields.names[:7]

    def scored(batches):
        hasher, (model, tree) = hashing.WordHasher(), shared.value
        rows = count(TaskContext.get().partitionId() << 36)
        for batch in hashing.smaller(batches, 2, SCORING_BYTES):
            found = Vocabulary(batch.column(2).to_pylist(), hasher)
            n_words = np.array(found.n_words, dtype=np.int64)
            row = np.array([next(rows) for _ in range(batch.num_rows)], dtype=np.int64)
            text = np.repeat(np.arange(batch.num_rows), n_words)
            spelled = np.empty(0)
            if found.words:
                letters = tree.log_probability(sequences(found.words))
                spelled = np.add.reduceat(letters, np.cumsum([0, *(len(word) + 1 for word in found.words[:-1])]))
            at = find(found.hashes, model.words)
            is_common = at >= 0
            known, alone = np.zeros(len(at)), np.zeros(len(at))
            known[is_common] = np.log10(model.counts[at[is_common]] + UNKNOWN_WEIGHT)
            alone[is_common] = np.log10(model.chance[at[is_common]])

            each = alone[found.numbers]
            place = followed(found)
            before, after = found.numbers[place], at[found.numbers[place + 1]] if len(place) else place
            number = at[before]
            codes, keys = model.pair_codes(found.hashes[before], number, after)
            pair = find(codes, model.pairs)
            hit = (pair >= 0) & model.is_state[number]
            each[place + 1] += model.unseen[number]
            each[place[hit] + 1] += model.pair_scores[pair[hit]]
            open_ = ~hit & (model.is_state[number] | ~model.is_frequent[number])

            def asked(keys, texts, columns):
                order = np.argsort(hashing.ranges_of(keys, n_ranges), kind="stable")  # texts stay in order, which packs well
                packed = hashing.packed_by_range(keys[order], [c[order] for c in (texts.astype(np.int32), *columns)], n_ranges)
                first = pa.array(np.full(packed.num_rows, row[0] if len(row) else 0))
                return {"row": first, **dict(zip(packed.schema.names, packed.columns))}

            rare = ~is_common[found.numbers]
            hashes = found.hashes[found.numbers[rare]]
            lookups = [
                asked(hashes, text[rare], [hashes, spelled[found.numbers[rare]].astype(np.float32)]),
                asked(keys[open_], text[place[open_]], [codes[open_]]),
            ]
            columns = {
                "row": pa.array(row), "doc_id": batch.column(0), "held_out": batch.column(1), "n_words": pa.array(n_words),
                "n_known": pa.array(np.bincount(text, ~rare, batch.num_rows).astype(np.int64)),
                "known": pa.array(np.bincount(text, known[found.numbers], batch.num_rows).astype(float)),
                "score": pa.array(np.bincount(text, each, batch.num_rows) + n_words * np.log10(1 - model.end) + np.log10(model.end)),
            }
            columns["range"] = pa.array(hashing.ranges_of(hashing.mix(row.astype(np.uint64)), n_homes))
            for part in (columns, *lookups):
                size = len(part["range"])
                yield pa.RecordBatch.from_arrays([part.get(f.name, pa.nulls(size, f.type)) for f in fields], schema=fields)

    def more_of_words(hashes, spelled, words, seen):
        at = find(hashes, words)
        found = np.where(at >= 0, seen[at], 0) if len(words) else np.zeros(len(hashes), dtype=np.int64)
        return found > 0, np.log10(found + UNKNOWN_WEIGHT), shared.value[0].alone(found, spelled.astype(float))

    def more_of_pairs(codes, pairs, seen):
        model, order = shared.value[0], np.argsort(pairs)
        pairs, seen = pairs[order], seen[order]
        contexts, of, sums = model.evidence(pairs, seen)
        frequent = contexts % np.uint64(2) == 1  # their sums are over all ranges, and their unseen words already scored
        number = np.where(frequent, contexts >> np.uint64(1), np.uint64(0)).astype(np.int64)
        total = np.where(frequent, model.total[number], sums[0])
        scores = model.after(seen, total[of], following(pairs)) - np.where(frequent, model.unseen[number], 0.0)[of]
        unseen = np.where(frequent, 0.0, context_states(sums)[1])
        pair, context = find(codes, pairs), find(codes >> np.uint64(31), contexts)
        more = np.zeros(len(codes))
        more[context >= 0] = unseen[context[context >= 0]]
        more[pair >= 0] = scores[pair[pair >= 0]]
        return more

    def looked_up(table):
        words, word_counts, pairs, seen = (
            np.frombuffer(b"".join(table[c].drop_null().to_pylist()), k)
            for c, k in (("words", np.uint64), ("word_counts", np.int64), ("pairs", np.uint64), ("seen", np.int64))
        )
        wanted = table.filter(pc.is_valid(table["row"])).select(fields.names)
        is_text, is_word = pc.is_null(wanted["c0"]), pc.is_valid(wanted["c2"])
        found = []
        for some, kinds in ((is_word, [np.int32, np.uint64, np.float32]), (pc.invert(pc.or_(is_text, is_word)), [np.int32, np.uint64])):
            some = wanted.filter(some)
            rows, *columns = hashing.unpacked(some, kinds)
            rows = rows + np.repeat(some["row"].to_numpy(), pc.binary_length(some["c0"]).to_numpy() // 4)
            if len(kinds) == 3:
                n_known, known, score = more_of_words(*columns, words, word_counts)
            else:
                n_known, known, score = np.zeros(len(rows)), np.zeros(len(rows)), more_of_pairs(*columns, pairs, seen)
            found.append((rows, n_known, known, score))
        rows, *values = map(np.concatenate, zip(*found))
        rows, of = np.unique(rows.astype(np.int64), return_inverse=True)
        homes = hashing.mix(rows.astype(np.uint64))
        order = np.argsort(homes)
        sums = [np.bincount(of, v, len(rows)).astype(float)[order] for v in values]
        sums = hashing.packed_by_range(homes[order], [rows[order], *sums], n_homes)
        texts = wanted.filter(is_text).select(["range", *names])
        return pa.concat_tables([texts, pa.Table.from_batches([sums])], promote_options="default")

    def totalled(table):
        is_text = pc.is_null(table["c0"])
        texts = table.filter(is_text).select(names).sort_by("row")
        rows, *more = hashing.unpacked(table.filter(pc.invert(is_text)), [np.int64, float, float, float])
        at = np.searchsorted(texts["row"].to_numpy(), rows)
        for name, values in zip(("n_known", "known", "score"), more):
            total = texts[name].to_numpy() + np.bincount(at, values, len(texts))
            texts = texts.set_column(names.index(name), name, pa.array(total.astype(texts[name].to_numpy().dtype)))
        return texts

    words = spark.read.parquet(f"{folder}/words").select("range", "words", "word_counts")
    pairs = spark.read.parquet(f"{folder}/pairs").select("range", "pairs", "seen")
    counts = words.unionByName(pairs, allowMissingColumns=True)
    scores = source.mapInArrow(scored, schema).unionByName(counts, allowMissingColumns=True)
    scores = scores.groupBy("range").applyInArrow(looked_up, f"range int, {result}, {sums}")
    scores = scores.groupBy("range").applyInArrow(totalled, result)

    n_texts, n_tokens = model.n_texts, model.n_words + model.n_texts
    n_distinct += n_texts > 0  # the end is a token like others
    weight = F.lit(float(np.log10(n_tokens + UNKNOWN_WEIGHT * (n_distinct + 1))))
    return scores.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("known") + float(np.log10(n_texts + UNKNOWN_WEIGHT))
         - (F.col("n_words") + 1) * weight).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth of them, by a checksum of their ids, is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
