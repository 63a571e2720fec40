"""Finding strings that an earlier document has, with no task holding more than a bounded part.

An operator cuts texts into stretches: runs of neighbouring strings that share some
content. Stretches travel packed to the bucket of that content, so equal strings
meet there, and each bucket tells which spans of its stretches are repeats.

A stretch that a smaller document of the same portion has is a repeat already and
isn't sent, so what fills a third of the corpus costs its bucket one stretch per
portion. At the edges of such a passage all stretches differ. A bucket that grows
too large by that is handled in parts, and what no part could settle goes on string
by string, each to where its equals are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.sources.tables import stored

#: Texts are cut in portions of this many bytes.
PORTION_BYTES = 4 << 20

#: There is a bucket for every so many bytes of text.
BUCKET_BYTES = 1 << 20

#: A bucket is handled in parts of about this many bytes of stretches.
MOST_BYTES = 24 << 20

SENT = "bucket long, size long, packed binary, doc_id long, twin long, start long, stop long"
FOUND = "doc_id long, twin long, start long, stop long, string binary"
KINDS = {"long": pa.int64(), "binary": pa.binary()}

Packed = list[tuple[int, bytes]]


def rows_of(schema: str, **columns) -> pa.RecordBatch:
    """A batch of ``schema``'s columns; those not given are null."""
    count = len(next(iter(columns.values())))
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(columns[name], KINDS[kind]) if name in columns else pa.nulls(count, KINDS[kind]) for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` values in a row."""
    least, width = values, 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = reach - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def _in_earlier(texts: list[bytes], docs: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same text."""
    hashes = np.fromiter(map(hash, texts), np.int64, len(texts))
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    alike = order[np.append(same, False) | np.insert(same, 0, False)].tolist() if len(order) else []
    first: dict[bytes, int] = {}
    for i in alike:
        first[texts[i]] = min(first.get(texts[i], docs[i]), docs[i])
    later = np.zeros(len(texts), bool)
    later[[i for i in alike if first[texts[i]] < docs[i]]] = True
    return later


class Stretches:
    """Stretches of text with the document, twin and place that each comes from.

    Places count in the operator's own unit, bytes or words.
    """

    def __init__(self, packed: Packed):
        """Unpack blobs of five parts: lengths, documents, twins, places and the texts."""
        parts = []
        for size, blob in packed:
            raw = pa.decompress(blob, size, "zstd", asbytes=True)
            count = int.from_bytes(raw[:4], "little")
            bounds = np.cumsum([4, 4 * count, 8 * count, 8 * count, 8 * count])
            numbers = [np.frombuffer(raw[s:e], kind) for s, e, kind in zip(bounds, bounds[1:], ("<i4", "<i8", "<i8", "<i8"))]
            parts.append((*numbers, raw[bounds[-1] :]))
        self.sizes, self.docs, self.twins, self.starts = (np.concatenate([part[i] for part in parts]) for i in range(4))
        self.text = b"".join(part[4] for part in parts)

    @staticmethod
    def pack(texts: list[bytes], docs: np.ndarray, twins: np.ndarray, starts: np.ndarray) -> tuple[int, bytes]:
        sizes = np.array([len(text) for text in texts], "<i4")
        raw = b"".join([len(texts).to_bytes(4, "little"), *(x.tobytes() for x in (sizes, docs, twins, starts)), *texts])
        return len(raw), pa.compress(raw, "zstd", asbytes=True)

    def report(
        self, repeated: np.ndarray, owner: np.ndarray, at: np.ndarray, length: int, string: Callable[[int], bytes] | None
    ) -> Iterator[pa.RecordBatch]:
        """Spans of repeated strings; with ``string``, which gives a string's text, also all others.

        Strings come stretch by stretch (``owner``) and in order (``at``).
        """
        joined = owner[1:] == owner[:-1]
        opens = repeated & ~np.concatenate([[False], repeated[:-1] & joined])
        closes = repeated & ~np.concatenate([repeated[1:] & joined, [False]])
        own = owner[opens]
        spans = {"start": at[opens] + self.starts[own], "stop": at[closes] + self.starts[own] + length}
        yield rows_of(FOUND, doc_id=self.docs[own], twin=self.twins[own], **spans)
        if string:
            rest = np.flatnonzero(~repeated)
            for part in np.split(rest, range(10_000, len(rest), 10_000)):
                own, start = owner[part], at[part] + self.starts[owner[part]]
                strings = [string(i) for i in part.tolist()]
                yield rows_of(FOUND, doc_id=self.docs[own], twin=self.twins[own], start=start, stop=start + length, string=strings)


def send(
    texts: list[bytes], bucket: np.ndarray, docs: np.ndarray, twins: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """A portion's stretches, packed by bucket, and the spans known to be repeats already."""
    later = _in_earlier(texts, docs)
    yield rows_of(SENT, bucket=bucket[later], doc_id=docs[later], twin=twins[later], start=starts[later], stop=stops[later])
    order = np.flatnonzero(~later)
    order = order[np.argsort(bucket[order], kind="stable")]
    packed = []
    for members in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
        packed.append((bucket[members[0]], *Stretches.pack([texts[i] for i in members.tolist()], docs[members], twins[members], starts[members])))
    if packed:
        yield rows_of(SENT, **dict(zip(("bucket", "size", "packed"), map(list, zip(*packed)))))


Cut = Callable[[Iterator[pa.RecordBatch], int], Iterator[pa.RecordBatch]]
Repeats = Callable[[Packed, bool], Iterator[pa.RecordBatch]]


def _meet(batches: Iterator[pa.RecordBatch], repeats: Repeats, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeats in each bucket of a task, whose rows come bucket by bucket."""
    current, packed, held, crowded = None, [], 0, False
    for batch in batches:
        known = batch.filter(batch["packed"].is_null())
        if known.num_rows:
            yield rows_of(FOUND, **{name: known[name] for name in ("doc_id", "twin", "start", "stop")})
        sent = batch.filter(batch["packed"].is_valid())
        for bucket, size, blob in zip(*(sent[name].to_pylist() for name in ("bucket", "size", "packed"))):
            crowded = crowded or (bucket == current and held > most_bytes)
            if packed and (bucket != current or held > most_bytes):
                yield from repeats(packed, not crowded)
                packed, held = [], 0
            crowded = crowded and bucket == current
            current = bucket
            packed.append((size, blob))
            held += size
    if packed:
        yield from repeats(packed, not crowded)


def repeated_spans(docs: DataFrame, cut: Cut, repeats: Repeats) -> DataFrame:
    """(doc_id, twin, start, stop) of spans made of strings that an earlier document has.

    ``docs`` has ``doc_id``, ``twin`` and binary ``text``, and no nulls. ``cut``
    gives the stretches of a task's texts for so many buckets. ``repeats`` compares
    those of one bucket, and reports also what it can't settle if told to. Spans may
    overlap.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, most_bytes = max(1, -(-size // BUCKET_BYTES)), MOST_BYTES
    sent = docs.mapInArrow(lambda batches: cut(batches, buckets), SENT)
    dealt = sent.repartition("bucket").sortWithinPartitions("bucket")
    found = stored(dealt.mapInArrow(lambda batches: _meet(batches, repeats, most_bytes), FOUND), "spans")
    # Strings of buckets too large for one task meet their equals here.
    least = F.min("doc_id").over(Window.partitionBy("string"))
    left = found.filter("string IS NOT NULL").withColumn("least", least).filter("least < doc_id")
    names = ("doc_id", "twin", "start", "stop")
    return found.filter("string IS NULL").select(*names).unionByName(left.select(*names))


def with_repeated_spans(docs: DataFrame, cut: Cut, repeats: Repeats) -> DataFrame:
    """(doc_id, text, spans) of every row of ``docs``, the text as bytes; null where there are no spans.

    Rows of one ``doc_id`` don't repeat each other, and rows without an id neither
    have spans nor make those of others repeats.
    """
    # Rows that share an id are told apart by their texts.
    shared = stored(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 AND doc_id IS NOT NULL"), "shared_ids")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.join(shared.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("is_shared")), "doc_id", "left")
    rows = rows.select("doc_id", F.when(F.col("is_shared"), F.xxhash64("text")).otherwise(0).alias("twin"), "text")
    spans = repeated_spans(rows.filter("doc_id IS NOT NULL AND text IS NOT NULL"), cut, repeats)
    by_doc = spans.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return rows.join(by_doc, ["doc_id", "twin"], "left").select("doc_id", "text", "spans")


def merged(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """The spans of a row in order, with those that touch or overlap made one."""
    if not spans.is_valid:
        return []
    start, stop = (spans.values.field(name).to_numpy() for name in ("start", "stop"))
    order = np.argsort(start, kind="stable")
    start, upto = start[order], np.maximum.accumulate(stop[order])
    opens = np.concatenate([[True], start[1:] > upto[:-1]])
    return list(zip(start[opens].tolist(), upto[np.concatenate([opens[1:], [True]])].tolist()))
