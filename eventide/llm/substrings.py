"""Removing passages that repeat across documents, by super-k-mers.

Every window of 13 words has a minimiser, its least run of three words by hash.
Consecutive windows with the same minimiser travel as one packed string to the
minimiser's bucket, where the windows are sorted and equal ones meet. A window
is a repeat if a document with a smaller id has it too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import stretches
from eventide.llm.stretches import Packed, Stretches, least_in_reach, merged, rows_of, send, with_repeated_spans
from eventide.sources.tables import read_table

WINDOW_WORDS = 13
MINIMISER_WORDS = 3

CLEAN = "doc_id long, n_words long, n_removed long, kept binary"

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time.
_SPAN = 1 << 20


@cache
def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, _MIX)]), dtype=np.uint64)


def _word_hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes, from running sums over the whole text."""
    codes, hashes, at = np.frombuffer(joined, np.uint8), np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        span = codes[base : ends[stop - 1]]
        powers = _powers(_SPAN if len(span) <= _SPAN else len(span))
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum((span + np.uint64(1)) * powers[: len(span)], out=sums[1:])
        inside = starts[at:stop] - base
        hashes[at:stop] = (sums[ends[at:stop] - base] - sums[inside]) * powers[_SPAN - inside]
        at = stop
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    count = max(0, len(hashes) - length + 1)
    runs = hashes[:count].copy()
    for k in range(1, length):
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
        runs += hashes[k : k + count]
    return runs


def _word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end that has one space or line end between them."""
    if not joined:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(joined, np.uint8)
    ends = np.append(np.flatnonzero((codes == 32) | (codes == 10)), len(codes))
    return np.concatenate([[0], ends[:-1] + 1]), ends


def _cut_portion(portion: list[tuple], buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of some texts, packed by bucket.

    ``portion`` holds (words joined by spaces, their number, doc_id, twin, place of
    the first word in its document), each with at least ``window`` words.
    """
    texts, *numbers = zip(*portion)
    sizes, docs, twins, shifts = (np.array(column, np.int64) for column in numbers)
    joined = b" ".join(texts)
    starts, ends = _word_bounds(joined)
    least = least_in_reach(_run_hashes(_word_hashes(joined, starts, ends), MINIMISER_WORDS), window - MINIMISER_WORDS + 1)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    # Windows that would run into the next text don't count.
    whole = text_of[: len(least)] == text_of[window - 1 :]
    opens = np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(least)) + window - 2
    first, last = first[whole[first]], last[whole[first]]
    cut = [joined[s:e] for s, e in zip(starts[first].tolist(), ends[last].tolist())]
    own = text_of[first]
    place = first - (np.cumsum(sizes) - sizes)[own] + shifts[own]
    bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
    yield from send(cut, bucket, docs[own], twins[own], place, place + last + 1 - first)


def _cut(batches: Iterator[pa.RecordBatch], buckets: int, window: int, most: int) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of all texts of a task, portion by portion; a long text is dealt over several."""
    portion, size, step = [], 0, max(1, most // 8)
    for batch in batches:
        for doc, twin, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "twin", "text"))):
            words = text.split()
            for start in range(0, len(words) - window + 1, step):
                piece = words[start : start + step + window - 1]
                portion.append((b" ".join(piece), len(piece), doc, twin, start))
                size += len(portion[-1][0])
                if size >= most:
                    yield from _cut_portion(portion, buckets, window)
                    portion, size = [], 0
    if portion:
        yield from _cut_portion(portion, buckets, window)


def _repeats(packed: Packed, settle: bool, window: int) -> Iterator[pa.RecordBatch]:
    """Spans of a bucket's strings whose windows an earlier document has.

    Windows are sorted by hash; those with equal hashes are compared word for word.
    """
    held = Stretches(packed)
    upto = np.cumsum(held.sizes)
    joined = b" ".join([held.text[s:e] for s, e in zip((upto - held.sizes).tolist(), upto.tolist())])
    starts, ends = _word_bounds(joined)
    string_of = np.searchsorted(upto + np.arange(len(upto)), starts, "right")
    at = np.flatnonzero(string_of[: len(starts) - window + 1] == string_of[window - 1 :])
    hashes = _run_hashes(_word_hashes(joined, starts, ends), window)[at]
    owner, starts, ends = string_of[at], starts[at], ends[at + window - 1]
    docs = held.docs[owner]

    def text(i: int) -> bytes:
        return joined[starts[i] : ends[i]]

    order = np.lexsort((docs, hashes))
    same = np.diff(hashes[order]) == 0
    alike = order[np.append(same, False) | np.insert(same, 0, False)]
    first: dict[bytes, int] = {}
    found = zip(alike.tolist(), starts[alike].tolist(), ends[alike].tolist(), docs[alike].tolist())
    repeated = np.zeros(len(at), bool)
    repeated[[i for i, s, e, doc in found if first.setdefault(joined[s:e], doc) < doc]] = True
    opening = np.searchsorted(string_of, np.arange(len(upto)))
    yield from held.report(repeated, owner, at - opening[owner], window, None if settle else text)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of texts without their spans."""
    for batch in batches:
        columns = [[], [], []]
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
            words = (text or b"").split()
            size = len(words)
            for start, stop in reversed(merged(spans)):
                del words[start:stop]
            for column, value in zip(columns, (size, size - len(words), b" ".join(words))):
                column.append(value)
        yield rows_of(CLEAN, doc_id=batch["doc_id"], **dict(zip(("n_words", "n_removed", "kept"), columns)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs``.

    ``kept`` holds the words left, joined by single spaces. Null and empty
    texts have no words. Rows of one ``doc_id`` don't remove each other's
    words; rows without an id neither lose words nor cost others any. Windows
    must have 4 words or more.
    """
    cut = partial(_cut, window=window, most=stretches.PORTION_BYTES)
    clean = with_repeated_spans(docs, cut, partial(_repeats, window=window)).mapInArrow(_clean, CLEAN)
    return clean.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses, and a digest of what it keeps."""
    clean = remove_repeats(read_table(spark, folder, "documents"))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
