"""Token counts under a unigram segmentation, computed over a trie of the distinct words."""

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallystream.llm.text import utf8

CACHE = 500_000  # words whose counts a worker remembers
SPACE = "▁"  # stands for the white space before a word
BYTE_PENALTY = 10.0  # added to the cost of the rarest piece for each byte spelled out


def piece_costs(path: str) -> dict[str, float]:
    """The pieces of a vocabulary with their costs, the negative logarithm of their chance.

    The files rank pieces by frequency; by Zipf's law the piece at rank r has a chance in proportion
    to 1 / r.
    """
    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = [n for n in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(n) or vocabulary.is_byte(n) or vocabulary.is_unknown(n))]
    pieces.sort(key=vocabulary.get_score, reverse=True)
    norm = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {vocabulary.id_to_piece(n): math.log(rank) + norm for rank, n in enumerate(pieces, 1)}


class TrieCounter:
    """Tokens of the cheapest segmentation of each word; equal costs take the fewer tokens.

    Words are inserted in sorted order, so the path to the last word is the part of the trie that
    the next one shares: its forward scores stay, and only new characters are worked out. The count
    at a word's last character is kept in ``known`` as the word's result.
    """

    def __init__(self, costs: dict[str, float]):
        self.known: dict[bytes, int] = {}
        self.costs, self.longest = costs, max(map(len, costs))
        self.spelled = max(costs.values()) + BYTE_PENALTY

    def insert(self, words: set[bytes]) -> None:
        """Count every word not known yet."""
        words = words.difference(self.known)  # against a plain dict this only looks the words up
        costs, longest, spelled = self.costs, self.longest, self.spelled
        last, best = "", [(0.0, 0)]  # by characters of the path: cost and tokens so far
        for word, text in sorted((w, SPACE + w.decode("utf-8", "replace")) for w in words):
            shared = len(os.path.commonprefix((last, text)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                cost, tokens = best[end - 1]
                found = (cost + spelled * size, tokens + size)
                for start in range(max(0, end - longest), end):
                    piece = costs.get(text[start:end])
                    if piece is not None:
                        cost, tokens = best[start]
                        found = min(found, (cost + piece, tokens + 1))
                best.append(found)
            self.known[word], last = best[-1][1], text

    def total(self, words: list[bytes]) -> int:
        """Tokens of words inserted before."""
        return sum(map(self.known.__getitem__, words))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with n_pre_tokens (words between ASCII white space) and n_tokens.

    Each word, with a mark for the space before it, is split into the pieces with the highest joint
    chance; characters outside the vocabulary cost one token per UTF-8 byte. Whole texts count.
    ``vocabulary_path`` must exist on every executor. ``docs`` needs text and keeps its other
    columns, except that the two results are replaced. Null and empty texts have no tokens. Repeated
    rows get equal counts.
    """

    @F.arrow_udf("n_pre_tokens long, n_tokens long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TrieCounter(piece_costs(vocabulary_path))
        for texts in batches:
            if len(counter.known) > CACHE:
                counter.known.clear()
            split = [(text or b"").split() for text in utf8(texts)]
            counter.insert(set().union(*split))
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, split), pa.int64()), pa.array(map(counter.total, split), pa.int64())],
                ["n_pre_tokens", "n_tokens"],
            )

    return docs.withColumn("_found", count("text")).withColumns(
        {name: F.col(f"_found.{name}") for name in ("n_pre_tokens", "n_tokens")}
    ).drop("_found")


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return count_tokens(docs, path).select("doc_id", "n_pre_tokens", "n_tokens")
