"""Aligning the tokens that two tokenizers cut the same text into.

Both tokenizers cover the same bytes, so a document falls apart wherever a
token of each ends at the same byte. Those shared cuts are found by divide and
conquer: the shared end nearest the middle of an interval splits it in two, and
an interval without one is a group that can't be divided. Counted over the
corpus, the tokens that end together tell which entries of the vocabularies
stand for each other, for instance to carry embeddings over.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored
from eventide.sources.tables import read_table

#: How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are encoded in portions of about this many characters, to bound a task's memory.
PORTION_CHARS = 1 << 20

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, linked_a array<int>, linked_b array<int>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file's content."""

    def __init__(self, content: bytes):
        spec, letters = json.loads(content), byte_letters()
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in spec["model"]["vocab"].items() if entry not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model with byte fallback, which puts a space before the text."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)])
            if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _walk(here: np.ndarray, there: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> np.ndarray:
    """From ``here[at]`` on, the nearest end that ``there`` shares in ``[first, last]``; -1 if none.

    Each side in turn jumps by bisection to the other's next end.
    """
    found = np.full(len(at), -1)
    open_ = np.flatnonzero((at >= first) & (at <= last))
    at = at[open_]
    while len(open_):
        ends = here[at]
        if step > 0:
            met = there[np.searchsorted(there, ends)]
            onward = np.searchsorted(here, met)
        else:
            place = np.searchsorted(there, ends, "right") - 1
            met = np.where(place < 0, -1, there[place])
            onward = np.searchsorted(here, met, "right") - 1
        same = met == ends
        found[open_[same]] = at[same]
        going = ~same & (onward >= first[open_]) & (onward <= last[open_])
        open_, at = open_[going], onward[going]
    return found


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``ends_a`` of all ends that ``ends_b`` shares, in order.

    ``last`` holds the place of each text's last end, which both sides share.
    All intervals of one depth are searched together.
    """
    cuts = [last]
    low, high = np.concatenate([[0], last[:-1] + 1]).astype(np.int64), last.astype(np.int64)
    while len(low):
        # An interval's own end, at ``high``, is shared already; only ends before it can split it.
        middle = (low + high - 1) // 2
        found = _walk(ends_a, ends_b, middle, low, high - 1, 1)
        left = np.flatnonzero(found < 0)
        found[left] = _walk(ends_a, ends_b, middle[left] - 1, low[left], high[left] - 1, -1)
        split = found >= 0
        cut, low, high = found[split], low[split], high[split]
        cuts.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        divisible = low < high
        low, high = low[divisible], high[divisible]
    return np.sort(np.concatenate(cuts))


class Aligner:
    """Aligns texts under two vocabularies."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.size_a = np.array([len(piece) for piece in a.pieces])
        self.size_b = np.array([len(piece) for piece in b.pieces])
        # Ids as text: inside a group's side, and closing it.
        sides = [(len(a.pieces), ","), (len(a.pieces), "|"), (len(b.pieces), ","), (len(b.pieces), ";")]
        self.written = np.array([f"{i}{mark}" for count, mark in sides for i in range(count)], object)

    def _tokens(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text; none where either side does not give back its bytes."""
        real = [i for i, text in enumerate(texts) if text]
        known = [texts[i] for i in real]
        all_a, all_b = [[] for _ in texts], [[] for _ in texts]
        for i, text, ids_a, ids_b in zip(real, known, self.a.encode(known), self.b.encode(known)):
            raw = b" " + text.encode()
            if b"".join([self.a.pieces[t] for t in ids_a]) == raw == b"".join([self.b.pieces[t] for t in ids_b]):
                all_a[i], all_b[i] = ids_a, ids_b
        return all_a, all_b

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Per text: token and group counts, the groups as text, and the ids that end together."""
        all_a, all_b = self._tokens(texts)
        count_a, count_b = np.array([len(x) for x in all_a]), np.array([len(x) for x in all_b])
        a = np.array([t for ids in all_a for t in ids], np.int64)
        b = np.array([t for ids in all_b for t in ids], np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        upto_a, upto_b = np.cumsum(count_a), np.cumsum(count_b)
        cut_a = shared_cuts(ends_a, ends_b, upto_a[count_a > 0] - 1)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        upto_groups = np.searchsorted(cut_a, upto_a)

        # Each group's ids of one side stand before those of the other.
        in_a, in_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        closing_a, closing_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closing_a[cut_a], closing_b[cut_b] = True, True
        entry = np.empty(len(a) + len(b), np.int64)
        entry[np.arange(len(a)) + np.repeat(cut_b + 1 - in_b, in_a)] = a + closing_a * len(self.size_a)
        entry[np.arange(len(b)) + np.repeat(cut_a + 1, in_b)] = 2 * len(self.size_a) + b + closing_b * len(self.size_b)
        written = self.written[entry].tolist()
        bounds = np.concatenate([[0], upto_a + upto_b]).tolist()
        offsets = pa.array(np.concatenate([[0], upto_groups]), pa.int32())
        return {
            "n_a": pa.array(count_a, pa.int64()),
            "n_b": pa.array(count_b, pa.int64()),
            "n_groups": pa.array(np.diff(upto_groups, prepend=0), pa.int64()),
            "groups": pa.array(["".join(written[s:e])[:-1] for s, e in zip(bounds, bounds[1:])], pa.string()),
            "linked_a": pa.ListArray.from_arrays(offsets, pa.array(a[cut_a], pa.int32())),
            "linked_b": pa.ListArray.from_arrays(offsets, pa.array(b[cut_b], pa.int32())),
        }


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document.

    ``byte_vocabulary`` and ``piece_model`` are files that the driver reads.
    ``groups`` is written like ``a1,a2|b1;a3|b2,b3``. ``linked_a`` and
    ``linked_b`` hold the ids of the tokens that end at the same byte. ``row``
    tells rows apart. Null and empty texts, and texts that either side does not
    give back byte by byte, have no tokens.
    """
    files = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as file:
            files.append(file.read())
    models = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(models.value[0]), PieceTokens(models.value[1]))
        for batch in batches:
            sizes = np.cumsum([len(text or "") for text in batch["text"].to_pylist()])
            bounds = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(sizes // PORTION_CHARS)) + 1, [batch.num_rows]]))
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                part = batch.slice(start, end - start)
                found = aligner.align(part["text"].to_pylist())
                yield pa.RecordBatch.from_pydict({"row": part["row"], "doc_id": part["doc_id"], **found})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, links, most): how often two ids end together, and the most that any id has with ``b``.

    Of two tokens that end together one is the other's ending, so there are at
    most as many pairs as the vocabularies have bytes, whatever the corpus holds.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("pair"))
    counts = pairs.groupBy(F.col("pair.linked_a").alias("a"), F.col("pair.linked_b").alias("b")).agg(F.count("*").alias("links"))
    return counts.withColumn("most", F.max("links").over(Window.partitionBy("b")))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum``: how usual each document's links are.

    ``n_best`` counts the links that no other partner of the second id beats.
    ``aligned`` must be a stored table, since it is read more than once.
    """
    # Bounded by the vocabularies, see link_counts.
    counts = F.broadcast(stored(link_counts(aligned), "link_counts"))
    pairs = aligned.select("row", F.explode(F.arrays_zip("linked_a", "linked_b")).alias("pair"))
    known = pairs.select("row", F.col("pair.linked_a").alias("a"), F.col("pair.linked_b").alias("b")).join(counts, ["a", "b"])
    sums = known.groupBy("row").agg(
        F.count("*").alias("n_links"), F.count_if(F.col("links") == F.col("most")).alias("n_best"), F.sum("links").alias("count_sum")
    )
    return aligned.join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two public vocabularies' tokens match in every document, with a digest of the groups.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    aligned = align_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = stored(aligned.select(*(c for c in aligned.columns if c != "groups"), digest), "alignments")
    return with_link_counts(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
