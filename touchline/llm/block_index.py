"""Index each text's non-overlapping word blocks and probe the index with every rolling window in the corpus.

There is about one probe per word, too many to shuffle as individual rows. The hash space is split into buckets, and
each batch of texts emits one compressed payload (a parcel) per bucket, at about six bytes per probe.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from touchline.llm.resources import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
# A window hash that occurs more than this many times in one batch is treated as a hot key.
_FREQUENT_HASH_THRESHOLD = 4
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A probe is a text's tag and a packed integer: 32 bits of the window's hash, then its position, then these two flags.
_INDEXED, _KNOWN_HIT = 1, 2


def find_anchor_hits(texts: DataFrame, block_words: int) -> DataFrame:
    """Return the ``tag`` and ``position`` of windows that match an indexed block elsewhere, and of those blocks.

    ``texts`` has a long ``tag`` and a binary ``text``. Windows are compared by hash, so there may be false positives
    but no false negatives. The bucket count scales with the corpus to keep bucket size bounded.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(4 * n_tasks, total_bytes // _TEXT_BYTES_PER_BUCKET)
    emit = partial(_emit_probes, block_words=block_words, n_buckets=n_buckets)
    payloads = texts.mapInArrow(
        emit, "bucket int, n_probes long, probes binary"
    ).repartitionById(n_tasks, "bucket")
    return payloads.groupBy("bucket").applyInArrow(
        _probe_bucket, "tag long, position int"
    )


def _emit_probes(
    batches: Iterator[pa.RecordBatch], block_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, positions, hashes = _hash_windows(
            batch["text"].to_pylist(), block_words
        )
        if not len(hashes):
            continue
        tags = batch["tag"].to_numpy()[row_indices]
        flags = np.where(positions % block_words == 0, _INDEXED, 0)
        buckets = (hashes >> 32) % n_buckets

        # A frequent window is a known duplicate. Index one representative and salt the other occurrences across
        # all buckets, so even a passage that makes up a third of the corpus causes no bucket skew.
        frequent_indices = _is_frequent_hash(hashes)
        representative_indices = frequent_indices[
            np.unique(hashes[frequent_indices], return_index=True)[1]
        ]
        salted_indices = np.setdiff1d(frequent_indices, representative_indices)
        flags[frequent_indices] = _KNOWN_HIT
        flags[representative_indices] |= _INDEXED
        buckets[salted_indices] = (buckets[salted_indices] + salted_indices) % n_buckets

        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        probes = np.column_stack([tags, hashes << 32 | positions << 2 | flags]).take(
            order, axis=0
        )
        bucket_ids, counts = np.unique(buckets.astype(np.int32), return_counts=True)
        payloads = [
            _compress(bucket_probes)
            for bucket_probes in np.split(probes, np.cumsum(counts)[:-1])
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "n_probes": counts,
                "probes": pa.array(payloads, pa.binary()),
            }
        )


def _hash_windows(
    texts: list[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and polynomial rolling hash of every window of ``window_size`` words."""
    word_hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    word_counts = np.fromiter(map(len, word_hashes), np.int64)
    row_indices = np.repeat(np.arange(len(texts)), word_counts)
    positions = (
        np.arange(len(row_indices))
        - (np.cumsum(word_counts) - word_counts)[row_indices]
    )
    starts = np.flatnonzero(positions + window_size <= word_counts[row_indices])
    powers = np.cumprod(np.full(len(row_indices), _HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(row_indices), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    zero = np.zeros(1, np.uint64)
    prefix_sums = np.concatenate(
        [zero, np.cumsum(np.concatenate([zero[:0], *word_hashes]) * powers)]
    )
    hashes = (prefix_sums[starts + window_size] - prefix_sums[starts]) * inverses[
        starts
    ]
    return row_indices[starts], positions[starts], hashes.view(np.int64)


def _is_frequent_hash(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return _is_in_index(
        np.unique(
            sorted_hashes[_FREQUENT_HASH_THRESHOLD:][
                sorted_hashes[_FREQUENT_HASH_THRESHOLD:]
                == sorted_hashes[:-_FREQUENT_HASH_THRESHOLD]
            ]
        ),
        hashes,
    )


def _is_in_index(index: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` found in ``index``. A bitmap of the low bits prefilters most misses."""
    bitmap = np.zeros(2**21, bool)
    bitmap[index & (len(bitmap) - 1)] = True
    candidates = np.flatnonzero(bitmap[hashes & (len(bitmap) - 1)])
    return candidates[np.isin(hashes[candidates], index)]


def _probe_bucket(parcels: pa.Table) -> pa.Table:
    decompressed = map(
        _decompress, parcels["probes"].to_pylist(), parcels["n_probes"].to_pylist()
    )
    tags, probes = np.concatenate(list(decompressed)).T
    hashes = probes >> 32
    is_hit = probes & _KNOWN_HIT > 0
    match_indices = _is_in_index(hashes[probes & _INDEXED > 0], hashes)
    # Each block is also a rolling window and matches itself, so a hit requires at least two matches.
    _, block_ids, match_counts = np.unique(
        hashes[match_indices], return_inverse=True, return_counts=True
    )
    is_hit[match_indices[match_counts[block_ids] > 1]] = True
    return pa.table(
        {
            "tag": tags[is_hit],
            "position": (probes[is_hit].astype(np.uint32) >> 2).astype(np.int32),
        }
    )


def _compress(probes: np.ndarray) -> bytes:
    """Delta-encode the tags in place and byte-shuffle the probes to get long runs of zeros, then compress with zstd."""
    probes[:, 0] = np.diff(probes[:, 0], prepend=0)
    return pa.compress(probes.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decompress(parcel: bytes, n_probes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(parcel, 16 * n_probes, "zstd"), np.uint8
    ).reshape(16, n_probes)
    probes = byte_planes.T.copy().view(np.int64)
    probes[:, 0] = np.cumsum(probes[:, 0])
    return probes
