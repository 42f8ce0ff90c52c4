"""Token counts and token ids of whole texts, from public tokenizer files.

Most words of a corpus are the same few thousand.  Both classes here therefore
remember what each word gives and ask the tokenizer only for new ones.  That is
exact because neither tokenizer ever joins characters across a space; each
class checks this for its file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm.words import slices

REMEMBERED = 500_000  # words kept in a task's memory; all are forgotten when there are more
SPACE_MARK = "▁"


class TokenCounts(dict):
    """Tokens of each space-separated word, for a sentencepiece BPE model.

    The model writes a space as a mark that starts the next word.  As no
    vocabulary string has that mark after another character, no merge crosses
    a space, and words can be counted one by one.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        pieces = [p.piece for p in spec.pieces]
        if (any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces) or spec.normalizer_spec.name != "identity"
                or spec.normalizer_spec.remove_extra_whitespaces or not spec.normalizer_spec.add_dummy_prefix):
            raise ValueError(f"{path}: words can't be counted one by one with this model")
        words = [p[1:] for p in pieces if p[:1] == SPACE_MARK and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words)) if len(ids) == 1} | {"": 1}  # a text's last space is a token
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        """Merge a word that isn't known to be one token."""
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(self.whole)
        self[word] = n = len(self.model.encode(word))
        return n

    def of(self, text: str) -> int:
        if SPACE_MARK in text:
            text = text.replace(SPACE_MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":  # further spaces belong to the word after them
            return sum(self[w[1:]] for w in re.findall(" +[^ ]*", " " + text))
        return sum(map(self.__getitem__, text.split(" "))) if text else 0


class TokenIds(dict):
    """Token ids of each word as little-endian 32-bit numbers, for a lower-casing BPE with word ends.

    The tokenizer drops white space and splits every word further into letters,
    single digits and other characters.  Printable ASCII words are split here
    and only merged by its model, which is much faster; it takes others whole.
    """

    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.parts: dict[str, list[int]] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        probe = "It's 42 RED-hot, isn't it?"
        if self.tokenizer.encode(probe, add_special_tokens=False).ids != [i for w in probe.split() for i in self.ids(w)]:
            raise ValueError(f"{path}: this tokenizer doesn't lower-case and split words as expected")

    def ids(self, word: str) -> list[int]:
        if word.isascii() and word.isprintable() and not ("<|" in word and any(s in word for s in self.special)):
            return [i for part in self.PARTS.findall(word.lower()) for i in self.parts.get(part) or self.merge(part)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def merge(self, part: str) -> list[int]:
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        self.parts[part] = found = [t.id for t in self.model.tokenize(part)]
        return found

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = array("I", self.ids(word.decode())).tobytes()
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@lru_cache(maxsize=2)
def token_counts(path: str) -> TokenCounts:
    return TokenCounts(path)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, UTF-8 bytes, tokens and whether there are more than `limit`, for every document.

    `model` is the path of a sentencepiece BPE file on every machine.  Counts
    are those of the library without begin, end or other added tokens.  A null
    or empty text has 0 tokens; special strings in a text are ordinary text.
    Rows are counted one by one, so repeated ids stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = token_counts(model)
        for batch in slices(batches):
            n = [counts.of(x.as_py() or "") for x in batch["text"]]
            size = pc.binary_length(batch["text"].fill_null("")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(n, pa.int64()), pa.array([x > limit for x in n])],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
