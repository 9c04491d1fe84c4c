"""Removal of passages that an earlier document already holds, byte by byte.

Texts are parsed into phrases at triggers: the phrase of a 50-byte string is
named by the least rolling hash of the 8-byte strings inside it, so equal
strings always fall into phrases of the same name, wherever they stand.
Neighbouring phrases overlap by 49 bytes, and every 50-byte string starts in
exactly one.  Phrases that a batch of documents repeats are settled on the
spot; the others travel, compressed, to the bucket of their name.  There each
different phrase enters a dictionary once, the strings of the dictionary are
put in suffix order, and the parse, which tells the documents of each phrase,
gives the earliest document of every string.  As no string crosses a phrase,
the suffixes of the parse need no order of their own.

Some names are so frequent that their phrases would outgrow any one bucket.
They are counted first, and their 50-byte strings travel one by one, as hashes,
to buckets chosen by the string itself.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_table

TRIGGER_BYTES = 8
BYTES_AT_ONCE = 4 << 20
BUCKET_BYTES = 2 << 20
NAME_BYTES = 16 << 20  # phrases of one name that a bucket takes at most
STRINGS_AT_ONCE = 1 << 20
TAG_BITS = 40  # a place is the byte offset below these bits, and a tag of the text above them
FACTOR = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every ``size`` bytes of ``data``, built from hashes of half the length."""
    whole, covered = None, 0
    step, width = BYTE_VALUES[data], 1
    while True:
        if size & width:
            if whole is None:
                whole, covered = step, width
            else:
                shift = np.uint64(pow(FACTOR, width, 1 << 64))
                length = len(data) - covered - width + 1
                whole, covered = whole[:length] * shift + step[covered : covered + length], covered + width
        if width * 2 > size:
            return whole
        shift = np.uint64(pow(FACTOR, width, 1 << 64))
        step, width = step[:-width] * shift + step[width:], width * 2


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    width = 1
    while width * 2 <= count:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    rest = count - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[shift + np.arange(len(shift))]


def text_tag(text: bytes) -> int:
    """Tells apart rows that share a doc_id."""
    return zlib.crc32(text) & 0x7FFFFF


def _packed(owners: np.ndarray, places: np.ndarray, third: np.ndarray, data: bytes = b"") -> bytes:
    """Three long columns and bytes, compressed; equal bytes of a column lie together, owners as steps."""
    columns = np.stack([np.diff(owners, prepend=0), places, third])
    return zstandard.compress(columns.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes() + data, 6)


def _unpacked(blob: bytes, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(blob), dtype=np.uint8)
    columns = raw[: 24 * count].reshape(3, 8, count).transpose(0, 2, 1)
    steps, places, third = np.ascontiguousarray(columns).view(np.int64).reshape(3, count)
    return np.cumsum(steps), places, third, raw[24 * count :]


def _cut(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Bytes of all texts, where each string of ``size`` bytes starts, and the phrases: first string, strings, text, name."""
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    firsts = np.maximum(lengths - size + 1, 0)
    document = np.repeat(np.arange(len(texts)), firsts)
    windows = np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(firsts) - firsts), firsts) + np.arange(len(document))
    if not len(windows):
        return data, windows, windows, windows, document, windows.astype(np.uint64)
    names = _least_of_next(_mixed(rolling_hashes(data, TRIGGER_BYTES)), size - TRIGGER_BYTES + 1)[windows]
    begins = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (document[1:] != document[:-1])])
    return data, windows, begins, np.diff(np.r_[begins, len(windows)]), document[begins], names[begins]


def name_sizes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of some texts, and the bytes of all phrases of each."""
    _, _, _, counts, _, names = _cut(texts, size)
    names, same = np.unique(names, return_inverse=True)
    return names, np.bincount(same, counts + size - 1, len(names)).astype(np.int64)


def _dictionary(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dictionary entry of each phrase of ``data``, and the bytes and lengths of all entries."""
    offsets = np.r_[0, np.cumsum(lengths)]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    encoded = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).dictionary_encode()
    _, offsets, entries = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[: len(encoded.dictionary) + 1]
    return encoded.indices.to_numpy(), np.frombuffer(entries, dtype=np.uint8)[: offsets[-1]], np.diff(offsets)


def least_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For each ``size``-byte string of ``data``, the smallest owner of a string equal to it.

    The strings are put in suffix order by their first 8 bytes, then, among
    strings that agree so far, by as many further bytes as fit one number with
    the place of their group.  Groups of one owner need no further order.
    """
    padded = np.r_[data, np.zeros(8, dtype=np.uint8)].tobytes()
    words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)  # 8 bytes from each place on
    least, order = np.empty(len(starts), dtype=np.int64), np.arange(len(starts))
    keys, done = words[starts], 8
    while len(order):
        ranks = np.argsort(keys)
        order, keys = order[ranks], keys[ranks]
        own = owners[order]
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes, low = np.diff(np.r_[begins, len(order)]), np.minimum.reduceat(own, begins)
        least[order] = np.repeat(low, sizes)
        if done == size:
            break
        several = low != np.maximum.reduceat(own, begins)
        order, groups = order[np.repeat(several, sizes)], int(several.sum())
        more = min((64 - groups.bit_length()) // 8, size - done)
        keys = np.repeat(np.arange(groups, dtype=np.uint64) << np.uint64(8 * more), sizes[several])
        keys |= words[starts[order] + done] >> np.uint64(64 - 8 * more)
        done += more
    return least


def _also_earlier(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether the hash of each string occurs with a smaller owner too."""
    order = np.argsort(hashes)
    hashes, sorted_owners = hashes[order], owners[order]
    groups = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    least = np.repeat(np.minimum.reduceat(sorted_owners, groups), np.diff(np.r_[groups, len(hashes)]))
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = sorted_owners > least
    return repeated


def split_strings(strings: np.ndarray, size: int) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Stretches (doc_id, place, end) of the strings that a smaller doc_id holds too, and the other strings.

    The rows of ``strings`` are doc_id, place and hash.
    """
    repeated = _also_earlier(strings[2], strings[0])
    owners, places = strings[:2, repeated]
    order = np.lexsort((places, owners))
    owners, places = owners[order], places[order]
    apart = (owners[1:] != owners[:-1]) | (places[1:] > places[:-1] + 1)
    begins, lasts = np.r_[True, apart][: len(owners)], np.r_[apart, True][: len(owners)]
    return (owners[begins], places[begins], places[lasts] + size), strings[:, ~repeated]


def parse_texts(
    ids: np.ndarray, texts: list[bytes], size: int, buckets: int, frequent: np.ndarray, spread: int
) -> Iterator[tuple[int, bool, int, bytes]]:
    """Phrases of some texts as rows (bucket, settled, count, packed arrays).

    Settled rows hold removed stretches (doc_id, place, end); the others hold
    phrases (doc_id, place, length, bytes) still to be compared.  Phrases of
    ``frequent`` names become single strings (doc_id, place, hash) in ``spread``
    further buckets.
    """
    order = np.argsort(ids, kind="stable")
    texts = [texts[i] for i in order]
    data, windows, begins, counts, document, names = _cut(texts, size)
    if not len(windows):
        return
    starts, hashes = windows[begins], rolling_hashes(data, size)[windows]
    ends = np.cumsum([len(text) for text in texts])
    lengths = np.diff(ends, prepend=0)
    # A run of one name may be long; its digest then sums the hashes of all its strings.
    whole = np.add.reduceat(_mixed(hashes + (np.arange(len(windows)) - np.repeat(begins, counts)).astype(np.uint64)), begins)
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    ids, tags = ids[order], np.array([text_tag(text) for text in texts], dtype=np.int64)
    places = starts - (ends - lengths)[document] + (tags[document] << TAG_BITS)
    owners = ids[document]
    settled = owners > owners[first[same]]
    copies, raw = np.flatnonzero(settled), data.tobytes()
    spans = zip(starts[copies].tolist(), starts[first[same[copies]]].tolist(), (counts[copies] + size - 1).tolist())
    settled[copies] = [raw[at : at + length] == raw[earlier : earlier + length] for at, earlier, length in spans]
    if settled.any():
        stops = places[settled] + counts[settled] + size - 1
        bucket = int(names[0] % np.uint64(buckets))
        yield bucket, True, int(settled.sum()), _packed(owners[settled], places[settled], stops)
    often = ~settled & np.isin(names, frequent)
    if often.any():
        rows = np.flatnonzero(often)
        phrase = np.repeat(rows, counts[rows])
        string = _gathered(np.arange(len(windows)), begins[rows], counts[rows])
        strings = np.stack([owners[phrase], places[phrase] + string - begins[phrase], hashes[string].view(np.int64)])
        stretches, strings = split_strings(strings, size)
        if len(stretches[0]):
            yield buckets, True, len(stretches[0]), _packed(*stretches)
        bucket = (_mixed(strings[2].view(np.uint64)) % np.uint64(spread)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        strings, bucket = strings[:, by_bucket], bucket[by_bucket]
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        for low, high in zip(cuts, cuts[1:]):
            yield buckets + int(bucket[low]), False, int(high - low), _packed(*strings[:, low:high])
    left = np.flatnonzero(~settled & ~often)
    bucket = (_mixed(names[left]) % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    left, bucket = left[by_bucket], bucket[by_bucket]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(left) else []
    for low, high in zip(cuts, cuts[1:]):
        rows = left[low:high]
        sizes = counts[rows] + size - 1
        phrases = _gathered(data, starts[rows], sizes)
        yield int(bucket[low]), False, len(rows), _packed(owners[rows], places[rows], sizes, phrases.tobytes())


def repeated_stretches(packed: list[tuple[int, bytes]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches (doc_id, place, end) of the phrases of one bucket that start in a smaller doc_id too."""
    parts = [_unpacked(blob, count) for count, blob in packed]
    owners, places, lengths, data = (np.concatenate(column) for column in zip(*parts))
    counts = lengths - size + 1
    entries, known, sizes = _dictionary(data, lengths)
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(least, entries, owners)
    sizes = sizes - size + 1  # strings of each entry
    strings = np.cumsum(sizes) - sizes
    begin = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * (size - 1), sizes)
    least = least_owners(known, begin, np.repeat(least, sizes), size)
    phrase = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = least[np.repeat(strings[entries], counts) + within] < owners[phrase]
    border = np.r_[True, phrase[1:] != phrase[:-1]]
    begins = np.flatnonzero(repeated & (border | ~np.r_[False, repeated[:-1]]))
    lasts = np.flatnonzero(repeated & (np.r_[border[1:], True] | ~np.r_[repeated[1:], False]))
    rows = phrase[begins]
    return owners[rows], places[rows] + within[begins], places[rows] + within[lasts] + size


def repeated_strings(packed: Iterable[tuple[int, bytes]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same for a bucket of single strings; of equal ones, only those of the least doc_id so far are held."""
    held, fresh, waiting = np.zeros((3, 0), dtype=np.int64), [], 0
    for count, blob in packed:
        fresh.append(np.stack(_unpacked(blob, count)[:3]))
        waiting += count
        if waiting > max(STRINGS_AT_ONCE, held.shape[1]):
            stretches, held = split_strings(np.concatenate([held, *fresh], axis=1), size)
            fresh, waiting = [], 0
            yield stretches
    if fresh:
        yield split_strings(np.concatenate([held, *fresh], axis=1), size)[0]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of a few megabytes at a time."""
    for batch in batches:
        if not len(batch):
            continue
        ids, sizes = batch.column(0).to_numpy(), pc.binary_length(batch.column(1)).to_numpy()
        group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for low, high in zip(cuts, cuts[1:]):
            yield ids[low:high], batch.column(1).slice(low, high - low).to_pylist()


def frequent_names(known: DataFrame, size: int, total: int) -> tuple[np.ndarray, int]:
    """All names whose phrases exceed NAME_BYTES, perhaps some of half as much, and the bytes of their phrases.

    Texts leave out names that are rare in them: over all ``total`` bytes of
    text, at most half of NAME_BYTES of a name goes uncounted.
    """
    half = NAME_BYTES // 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _pieces(batches):
            names, sizes = name_sizes(texts, size)
            kept = sizes > half * sum(map(len, texts)) / max(total, 1)
            yield pa.record_batch({"name": names[kept].view(np.int64), "bytes": sizes[kept]})

    sums = known.mapInArrow(count, "name long, bytes long").groupBy("name").agg(F.sum("bytes").alias("bytes"))
    found = sums.where(F.col("bytes") > half).collect()  # at most a few names per NAME_BYTES of text
    return np.array([row["name"] for row in found], dtype=np.int64).view(np.uint64), sum(row["bytes"] for row in found)


def bucketed_phrases(known: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Rows of ``parse_texts`` for all texts, and the bucket from which on buckets hold single strings."""
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    frequent, their_bytes = frequent_names(known, size, total)
    spread = their_bytes // BUCKET_BYTES + 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _pieces(batches):
            if rows := list(parse_texts(ids, texts, size, buckets, frequent, spread)):
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], ["bucket", "settled", "n", "packed"])

    return known.mapInArrow(parse, "bucket long, settled boolean, n long, packed binary"), buckets


def repeated_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, start, stop) of stretches of ``size`` bytes or more that start in a smaller doc_id as well.

    Stretches of one document may overlap.  ``start`` and ``stop`` count bytes
    of UTF-8 and carry the text's tag above 40 bits.  Rows with a null doc_id
    take no part; null texts are empty.
    """
    known = documents.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
    phrases, buckets = bucketed_phrases(known, size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches(bucket: int, settled: bool, packed: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, ...]]:
            if settled:
                return (_unpacked(blob, count)[:3] for count, blob in packed)
            return repeated_strings(packed, size) if bucket >= buckets else iter([repeated_stretches(list(packed), size)])

        rows = (row for batch in batches for row in batch.to_pylist())
        for (bucket, settled), group in groupby(rows, key=lambda row: (row["bucket"], row["settled"])):
            for owners, places, stops in stretches(bucket, settled, ((row["n"], row["packed"]) for row in group)):
                yield pa.record_batch({"doc_id": owners, "start": places, "stop": stops})

    phrases = phrases.repartition("bucket").sortWithinPartitions("bucket", "settled")
    return phrases.mapInArrow(compare, "doc_id long, start long, stop long")


REMOVAL = "kept binary, n_bytes long, n_removed long, n_spans long"


def without_repeats(documents: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row of ``documents``.

    ``kept`` is the text without each byte that lies in a ``size``-byte string
    which also starts in a document with a smaller doc_id, judged on the texts
    as given.  A null text counts as empty.  Rows that share a doc_id don't
    count as earlier to each other; a row with a null doc_id stays whole.
    """

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress((text or "").encode(), 6) for text in texts.to_pylist()], pa.binary())

    @F.arrow_udf(REMOVAL)
    def remove(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for packed, begin, end in zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist()):
            text = zstandard.decompress(packed)
            kept, done, removed, spans = [], 0, 0, 0
            if begin:
                tag = text_tag(text) << TAG_BITS
                own = [(a - tag, b - tag) for a, b in zip(begin, end) if a >> TAG_BITS == tag >> TAG_BITS]
                for a, b in sorted(own):
                    if a > done or not spans:
                        kept.append(text[done:a])
                        spans += 1
                        done = a
                    removed += max(b - done, 0)
                    done = max(done, b)
            rows.append({"kept": b"".join([*kept, text[done:]]), "n_bytes": len(text), "n_removed": removed, "n_spans": spans})
        counts = [(name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")]
        return pa.array(rows, pa.struct([("kept", pa.binary()), *counts]))

    stretches = repeated_passages(documents, size).groupBy("doc_id")
    stretches = stretches.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    texts = documents.select("doc_id", pack("text").alias("packed"))
    joined = texts.join(stretches, "doc_id", "left")
    return joined.select("doc_id", remove("packed", "starts", "stops").alias("r")).select("doc_id", "r.*")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document when passages of 50 bytes from earlier documents go."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
