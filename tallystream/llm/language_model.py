"""Scoring texts with a smoothed n-gram model, run as a weighted automaton with failure arcs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallystream.llm.text import checkpointed, fold, stored_by, utf8

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = xxhash.xxh64_intdigest(b"\nend") - (1 << 63)  # holds white space, so it equals no word
ORDER = 3  # words of the longest n-grams
DISCOUNT = 0.75  # taken from the count of each single word and left to words never met
PRIOR = 128.0  # occurrences of a context that the next shorter one weighs as much as; best on held-out texts
BLOCK = 1_000_000  # tokens from which the texts read so far form a block
PART = 2_000_000  # tokens for each part that the n-grams are dealt out to
CODE_BITS = 52  # of the code of an n-gram
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, as signed numbers, each computed once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word) - (1 << 63)
        return found

    def tokens(self, text: bytes | None) -> list[int]:
        if len(self) > 500_000:
            self.clear()
        return [*map(self.__getitem__, (text or b"").translate(_LOWER).split()), END]


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte place by byte place."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def n_gram_codes(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Codes of the n-grams that end at each word, a row for each length; 0 where the text is too short.

    ``sizes`` has the number of words of each text. Codes of single words are odd, all others even.
    """
    words = words.view(np.uint64)
    before = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes, code = np.zeros((ORDER, len(words)), np.uint64), words
    short = lambda hashes: (hashes * _MIX >> np.uint64(65 - CODE_BITS)) * np.uint64(2)
    codes[0] = short(words) + np.uint64(1)
    for n in range(1, ORDER):
        code = code[:-1] * _MIX + words[n:]
        codes[n, n:] = np.where(before[n:] >= n, short(code), np.uint64(0))
    return codes


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in order, the place of each code among them, the sorting order and where each begins in it."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    places = np.empty(len(codes), np.int64)
    places[order] = np.cumsum(new) - 1
    return codes[new], places, order, np.flatnonzero(new)


@dataclass
class Automaton:
    """A backoff model: states are contexts of up to two words, arcs the words met after them.

    An arc's weight is the log10-chance of its word, mixed with its chance after the next shorter context.
    A state's failure arc leads to that shorter context and costs the share it has in the mixture.
    ``arcs`` and ``failures`` hold both for the n-grams of some texts, by the n-gram's place in ``codes``:
    the weight of the arc that completes it, zero if it was never met, and the cost of leaving it as a state.
    """

    arcs: np.ndarray
    failures: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, followed: np.ndarray, places: np.ndarray, inside: np.ndarray, tokens: int) -> "Automaton":
        """The part of the automaton that texts can reach.

        ``places`` has, for each word, those of the n-grams that end there, a row for each length, and ``inside``
        says which of these lie within their text. ``counts`` says how often each n-gram occurs in training,
        ``followed`` how often with a word after it.
        """
        chances = np.where(counts > 0, (counts - DISCOUNT) / max(1, tokens), 1.0)  # right for single words
        for n in range(1, len(places)):
            at = np.flatnonzero(inside[n])
            gram, shorter, context = places[n, at], places[n - 1, at], followed[places[n - 1, at - 1]]
            chances[gram] = (counts[gram] + PRIOR * chances[shorter]) / (context + PRIOR)
        return cls(np.where(counts > 0, np.log10(chances), 0.0), np.log10(PRIOR / (followed + PRIOR)))

    def walk(self, places: np.ndarray) -> float:
        """The summed log10-chance of one text, given the places of the n-grams that end at each of its words.

        The text is read once from left to right. The state is the longest context known, here the number
        of its words; words never met cost only the failure arcs that lead to the empty context.
        """
        arcs = self.arcs[places].tolist()
        leave = self.failures[places[:-1, :-1]].tolist()
        total, state = 0.0, 0
        for one, two, three, leave_one, leave_two in zip(*arcs, [0.0, *leave[0]], [0.0, *leave[1]]):
            if state == 2:
                if three:
                    total += three
                    continue
                total += leave_two
                state = 1
            if state == 1:
                if two:
                    total += two
                    state = 2
                    continue
                total += leave_one
            total += one
            state = 1 if one else 0
        return total


@dataclass
class Counts:
    """How often n-grams occur in training, and how often with a word after them; their codes are in order."""

    codes: np.ndarray
    counts: np.ndarray
    followed: np.ndarray
    tokens: int

    def read(self, tokens: list[int]) -> tuple[float, list[int]]:
        """The summed log10-chance of one text, and its words never met, whose own chance is not in it."""
        codes = n_gram_codes(np.array(tokens, np.int64), np.array([len(tokens)]))
        every = np.union1d(self.codes, codes)
        counts, followed = np.zeros(len(every), np.int64), np.zeros(len(every), np.int64)
        known = np.searchsorted(every, self.codes)
        counts[known], followed[known] = self.counts, self.followed
        places = np.searchsorted(every, codes)
        automaton = Automaton.of(counts, followed, places, codes > 0, self.tokens)
        return automaton.walk(places), [w for w, n in zip(tokens, counts[places[0]]) if not n]


def build(common: dict[int, int], n_grams: dict[tuple[int, ...], int], tokens: int) -> Counts:
    """Given counts of single words and of longer n-grams, for ``tokens`` tokens in all."""
    code = lambda gram: int(n_gram_codes(np.array(gram, np.int64), np.array([len(gram)]))[len(gram) - 1, -1])
    counts = {code((word,)): n for word, n in common.items()} | {code(gram): n for gram, n in n_grams.items()}
    followed = dict.fromkeys(counts, 0)
    for gram, n in n_grams.items():
        followed[code(gram[:-1])] = followed.get(code(gram[:-1]), 0) + n
    codes = sorted(followed)
    return Counts(
        np.array(codes, np.uint64), np.array([counts.get(c, 0) for c in codes]), np.array([followed[c] for c in codes]), tokens
    )


def _blocks(schema: pa.Schema, scored: bool):
    """Rows of (doc_id, text, learned) to blocks of texts: their different words, and the texts as numbers of them."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, texts, learned, held = WordHashes(), [], [], [], 0
        block = TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            known, places, _, _ = distinct(np.concatenate(texts).view(np.uint64))
            sizes = np.array([len(t) for t in texts])
            values = (
                block, scored, len(places), packed(np.diff(known, prepend=np.uint64(0))), packed(places), packed(sizes),
                packed(np.array(learned, np.int64)), pa.concat_arrays(ids).to_pylist() if scored else None,
            )
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            begin = 0
            for n, text in enumerate(utf8(batch.column(1))):
                texts.append(np.array(hashes.tokens(text), np.int64))
                learned.append(batch.column(2)[n].as_py())
                held += len(texts[-1])
                if held >= BLOCK:
                    ids.append(batch.column(0)[begin : n + 1])
                    yield row()
                    ids, texts, learned, held, begin, block = [], [], [], 0, n + 1, block + 1
            ids.append(batch.column(0)[begin:])
        if texts:
            yield row()

    return blocks


def _block_codes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram codes of a block's texts and the sizes of the texts."""
    sizes = unpacked(row["sizes"])
    return n_gram_codes(np.cumsum(unpacked(row["known"], np.uint64), dtype=np.uint64)[unpacked(row["places"])], sizes), sizes


def _deal(schema: pa.Schema, parts: int):
    """The distinct n-grams of each block by part, and how often each occurs in learned texts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            codes, sizes = _block_codes(row)
            codes, _, order, begins = distinct(codes.reshape(-1))
            times = np.add.reduceat(np.tile(np.repeat(unpacked(row["learned"]), sizes), ORDER)[order], begins)
            part = ((codes >> np.uint64(CODE_BITS - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            ends = np.searchsorted(part, np.arange(parts + 1))
            rows = [
                (n, row["block"], row["scored"], packed(np.diff(codes[a:b], prepend=np.uint64(0))), packed(times[a:b]))
                for n, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b
            ]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return deal


def _add_up(schema: pa.Schema):
    """The n-grams of one part, from all blocks, to their counts over all blocks, for each block that asks.

    One more row, without a block, tells how many different words and how many tokens the part has.
    """

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        codes = [np.cumsum(unpacked(r["codes"], np.uint64), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(c) for c in codes])
        every, places, order, begins = distinct(np.concatenate(codes))
        counts = np.add.reduceat(np.concatenate([unpacked(r["times"]) for r in rows])[order], begins)
        counts[every == 0] = 0  # stands for n-grams that would begin before their text
        single = counts[(every & np.uint64(1)) > 0]
        found = [
            {"part": r["part"], "block": r["block"], "counts": packed(counts[places[end - len(c) : end]])}
            for r, c, end in zip(rows, codes, ends) if r["scored"]
        ]
        return pa.Table.from_pylist([*found, {"words": int((single > 0).sum()), "tokens": int(single.sum())}], schema)

    return add_up


def _score_block(schema: pa.Schema, tokens: int, words: int):
    """The texts of one block and the counts of their n-grams to scores."""
    unseen = float(np.log10(DISCOUNT * words / tokens)) if tokens else 0.0  # what the discount leaves for all other words
    one_added = float(np.log10(tokens + words + 1))

    def score_block(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        codes, sizes = _block_codes(row)
        inside = codes > 0
        _, places, _, _ = distinct(codes.reshape(-1))
        del codes
        counts = np.concatenate([unpacked(r["counts"]) for r in sorted(found.to_pylist(), key=lambda r: r["part"])])
        places = places.reshape(ORDER, -1)
        # Every text ends with a mark, so each n-gram without it has a word after it.
        automaton = Automaton.of(counts, counts, places, inside, tokens)
        once, ends = counts[places[0]], np.cumsum(sizes)
        total = lambda values: np.add.reduceat(values, ends - sizes)
        scores = np.array([automaton.walk(places[:, end - n : end]) for n, end in zip(sizes, ends)])
        columns = [
            row["ids"], sizes, total((once > 0).astype(np.int64)), np.full(len(sizes), tokens),
            total(np.log10(once + 1) - one_added), scores + unseen * total((once == 0).astype(np.int64)),
        ]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return score_block


def score(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words between ASCII white space with A-Z in lower case, then one end mark per text.
    score is the log10-probability under an n-gram model of all of ``training``; base_score is that
    of single words with one added to every count, n_known how many tokens occur in ``training``.

    The model has every n-gram of up to three words, however rare. Texts are read in blocks; each
    block's distinct n-grams are dealt out by their codes, counted over all blocks, and the counts go
    back to the blocks that use them. So a worker holds the automaton of one block, or one part of the
    n-grams, whatever the corpus. N-grams are told apart by hashes of 52 bits: among ten billion of them,
    about two in a million share one.

    ``training`` is a table with text, or a condition on the rows of ``docs``, which are then read only
    once. ``docs`` needs doc_id and text; other columns are ignored. Null texts count as empty: the end
    mark alone. Repeated rows are returned as often as they occur. With an empty ``training`` every
    token is unknown.
    """
    kind = docs.schema["doc_id"].dataType
    own = isinstance(training, Column)
    rows = [(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)) if own else F.lit(False)), True)]
    if not own:
        rows.append((training.select(F.lit(None).cast(kind), "text", F.lit(True)), False))
    id_type = kind.simpleString()
    texts, dealt, counted, result = (to_arrow_schema(T.StructType.fromDDL(x)) for x in (
        f"block long, scored boolean, size long, known binary, places binary, sizes binary, learned binary, ids array<{id_type}>",
        "part long, block long, scored boolean, codes binary, times binary",
        "part long, block long, counts binary, words long, tokens long",
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ))
    cut = [r.mapInArrow(_blocks(texts, scored), from_arrow_schema(texts)) for r, scored in rows]
    blocks = stored_by(cut[0] if own else cut[0].unionAll(cut[1]), "block", "text_blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_grams = blocks.mapInArrow(_deal(dealt, size // PART + 1), from_arrow_schema(dealt))
    counts = checkpointed(n_grams.groupBy("part").applyInArrow(_add_up(counted), from_arrow_schema(counted)))
    words, tokens = counts.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    return blocks.filter("scored").groupBy("block").cogroup(
        counts.filter("block is not null").select("part", "block", "counts").groupBy("block")
    ).applyInArrow(_score_block(result, tokens, words), from_arrow_schema(result))


def run_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those outside one seventh set aside for tests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, fold("doc_id", 7) != 2).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
