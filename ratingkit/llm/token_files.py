"""Token ids of whole documents in ORC files ordered by document id.

The files hold ids as integers (run-length encoded by ORC), in stripes that can
be read in parallel.  Row indexes and Bloom filters on ``doc_id`` let a reader
skip stripes and row groups that cannot hold the wanted documents.

Encoding reuses work between documents.  A text is cut before every single
space that stands between two other characters; a byte-level tokenizer always
ends a token there, so the pieces can be encoded on their own and remembered.
Of the pieces in a batch, each different one is looked up once, and the ids of
the texts are gathered from them by NumPy.  A text with any other spacing, or
for another tokenizer, is encoded in one call.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import broadcast_if_small, slices

SCHEMA = "doc_id long, part int, first_token long, n_tokens long, ids array<int>"
CACHED_PIECES = 800_000


#: Latin letters with signs after them: two tokens' worth of text at least, cut between the two.
STEM = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!\"#$%&()*+,./:;<=>?@\[\]^_`{|}~-]*)")
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class Pieces(dict):
    """Ids of text pieces as bytes; ``lead`` is what stands before each piece in its text.

    A piece is kept for good when it comes back; those seen once are forgotten from time to time.
    ``heads`` has the pieces that nothing stands before, which also begin the lines inside a piece.
    """

    def __init__(self, tokenizer, lead: str, heads: Pieces | None = None):
        self.tokenizer, self.model, self.lead, self.seen_once = tokenizer, tokenizer.model, lead, {}
        self.heads = self if heads is None else heads
        self.line_end = self.encoded("\n")

    def encoded(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        found = self.seen_once.pop(piece, None)
        if found is not None:
            if len(self) < CACHED_PIECES:
                self[piece] = found
            return found
        word = STEM.fullmatch(piece)
        if word and word[2]:
            found = self[word[1]] + self.merged(word[2])
        elif word:
            found = self.merged(self.lead + piece)
        elif not piece or piece[0].isspace() or piece[-1].isspace():
            return None  # the cut is not between two tokens for certain
        else:
            first, *lines = piece.split("\n")
            if lines and all(x and not x[0].isspace() and not x[-1].isspace() for x in (first, *lines)):
                found = self.line_end.join([self[first], *map(self.heads.__getitem__, lines)])  # single line ends are tokens
            else:
                found = self.encoded(self.lead + piece)
        if len(self.seen_once) >= CACHED_PIECES // 2:
            self.seen_once.clear()
        self.seen_once[piece] = found
        return found

    def merged(self, text: str) -> bytes:
        """Ids of a text that the tokenizer doesn't cut, straight from its merges."""
        text = text.replace(" ", "Ġ") if text.isascii() else text.encode().decode("latin-1").translate(BYTES)
        return array("i", [token.id for token in self.model.tokenize(text)]).tobytes()


def cuts_at_spaces(vocabulary: str) -> bool:
    """Whether this is a plain byte-level tokenizer, for which pieces may be encoded on their own."""
    parts = json.loads(vocabulary)
    cut = parts["pre_tokenizer"] or {}
    plain = parts["normalizer"] is None and parts["model"]["type"] == "BPE" and not parts["model"].get("dropout")
    own = all(not re.search(r"\s", t["content"]) and not STEM.fullmatch(t["content"]) for t in parts["added_tokens"])
    return plain and own and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")


_ENCODERS: dict[int, tuple] = {}


def encoder(vocabulary: str) -> tuple:
    """The tokenizer and its piece caches, kept for the later tasks of a Python worker."""
    from tokenizers import Tokenizer

    key = zlib.crc32(vocabulary.encode())
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        heads = Pieces(tokenizer, "") if cuts_at_spaces(vocabulary) else None
        _ENCODERS[key] = tokenizer, heads, Pieces(tokenizer, " ", heads) if heads is not None else None
    return _ENCODERS[key]


def encode(texts: pa.Array, end_id: int, tokenizer, heads: Pieces | None, tails: Pieces | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, with ``end_id`` after each, and where each text's ids begin."""
    whole = lambda k: array("i", tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids).tobytes()
    rows = np.arange(len(texts) + 1)
    if heads is None:
        bounds, code, found = rows, rows[:-1], [whole(k) for k in rows[:-1]]
    else:
        split = pc.split_pattern(texts, " ")
        bounds, words = split.offsets.to_numpy().astype(np.int64), split.values.dictionary_encode()
        code = words.indices.to_numpy().astype(np.int64)
        found = [tails[piece] for piece in words.dictionary.to_numpy(zero_copy_only=False)]
        first = [heads[piece] for piece in split.values.take(pa.array(bounds[:-1])).to_pylist()]
        code[bounds[:-1]] = len(found) + rows[:-1]
        found += first
        unsafe = np.fromiter((ids is None for ids in found), bool, len(found))[code]
        for k in np.unique(np.searchsorted(bounds, np.flatnonzero(unsafe), "right") - 1):
            code[bounds[k] : bounds[k + 1]] = len(found)  # no ids, but for the first piece, which stands for the whole text
            code[bounds[k]] = len(found) - len(first) + k
            first[k] = whole(k)
        found[len(found) - len(first) :] = first
        found = [ids or b"" for ids in found] + [b""]
    code = np.insert(code, bounds[1:], len(found))
    found.append(array("i", [end_id]).tobytes())
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begins, n = np.cumsum(sizes) - sizes, sizes[code]
    ends = np.concatenate(([0], np.cumsum(n)))
    at = np.arange(ends[-1]) + np.repeat(begins[code] - ends[:-1], n)
    return np.frombuffer(b"".join(found), np.int32)[at], ends[bounds + rows]


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary, end_id: int) -> Iterator[pa.RecordBatch]:
    parts, part, written = encoder(vocabulary.value), TaskContext.get().partitionId(), 0
    for whole in batches:
        for batch in slices(whole, "text"):
            ids, bounds = encode(batch.column("text").fill_null(""), end_id, *parts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(batch), part, np.int32)),
                    pa.array(written + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
                ],
                ["doc_id", "part", "first_token", "n_tokens", "ids"],
            )
            written += int(bounds[-1])


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, order: Sequence[Column] = ()) -> None:
    """Encode every text and write its ids, with ``end_id`` after each document, in ascending ``doc_id`` order.

    ``path`` must not exist.  A null text is empty and gives the end id alone;
    null ids come first, rows that repeat a ``doc_id`` stand side by side, and
    other columns are ignored.  File ``part`` N holds the N-th range of ids.
    With ``order``, documents are written by these columns instead.
    """
    keys = {f"order_{k}": column for k, column in enumerate(order)} or {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")}
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    (
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(c.alias(name) for name, c in keys.items() if order)
        )
        .repartitionByRange(*(name for name in keys if name != "text"))
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
        .mapInArrow(lambda batches: encode_batches(batches, vocabulary, end_id), SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.stripe.size", 32 << 20)
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of written token files; given ids prune stripes and row groups before any id list is read."""
    tokens = spark.read.schema(SCHEMA).orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
        at = ids.offsets.to_pylist()
        crc = [zlib.crc32(data[4 * lo : 4 * hi]) for lo, hi in zip(at, at[1:])]
        columns = [batch.column(c) for c in ("doc_id", "part", "first_token", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(crc, pa.int64())], [*batch.schema.names[:4], "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's tokens begin in the whole sequence, how many there are, and their checksum.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (CRC-32 of the
    ids as little-endian 32-bit integers), all read from the files.
    """
    tokens = read_token_files(spark, path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        tokens.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    return (
        tokens.mapInArrow(checksums, "doc_id long, part int, first_token long, n_tokens long, ids_crc32 long")
        .join(broadcast_if_small(files), "part")
        .select("doc_id", (F.col("base") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
    )
