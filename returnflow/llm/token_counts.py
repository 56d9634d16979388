"""Count the tokens of a text under a unigram vocabulary, without making them.

The best segmentation has the highest sum of piece scores.  An Aho-Corasick
automaton lists every vocabulary piece that ends at each character; dynamic
programming carries only the best score and its number of pieces.  As in
unigram tokenizers, of equal scores the one whose last piece is longest wins,
a character without a piece costs 10 less than the lowest score, and such a
character becomes one token per UTF-8 byte.  Spaces belong to the word after
them and pieces do not cross them, so each word is counted once and remembered.
"""

from __future__ import annotations

import os

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import by_batch

SPACE = "▁"
_UNKNOWN_COST = 10.0
_MEMO_WORDS = 300_000


def read_pieces(model_file: str) -> dict[str, float]:
    """Text pieces and scores of a SentencePiece model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    if not any(map(model.is_byte, ids)):
        raise ValueError("the vocabulary has no byte pieces")
    return {model.id_to_piece(i): model.get_score(i) for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}


class TokenCounter(dict):
    """Remembers the number of tokens of each word."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.unknown = min(pieces.values()) - _UNKNOWN_COST
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        value = self[word] = self._best(SPACE + word)
        return value

    def _best(self, word: str) -> int:
        scores, counts = [0.0], [0]
        best, count, single = None, 0, False

        def close():
            """Settle the next character, by its bytes if no piece is that character alone."""
            nonlocal best, count, single
            if not single:
                score = scores[-1] + self.unknown
                if best is None or score > best:
                    best, count = score, counts[-1] + len(word[len(scores) - 1].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
            best, count, single = None, 0, False

        for end, (length, score) in self.automaton.iter(word):  # of one end, longer pieces come first
            while len(scores) <= end:
                close()
            score += scores[end + 1 - length]
            if best is None or score > best:
                best, count = score, counts[end + 1 - length] + 1
            single |= length == 1
        while len(scores) <= len(word):
            close()
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null or empty one."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        return sum(map(self.__getitem__, (text[1:] if text[0] == " " else text).split(" ")))


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens`` of every text.  ``docs`` has ``doc_id`` and ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def make():
        counter = TokenCounter(shared.value)
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([counter.count(t) for t in batch.column(1).to_pylist()], pa.int64())],
            ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(by_batch(make), "doc_id long, n_tokens long")


def document_token_counts(spark, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each of ``documents``; the vocabulary defaults to a model in ``TOKENIZER_DIR``."""
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), pieces)
