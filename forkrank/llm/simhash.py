"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Two 64-bit fingerprints within ``radius`` bits agree on at least two of
``radius + 2`` slices, so comparing those that share two slices misses none.
Inside such a bucket the fingerprints are stored as vertical bit planes: one
64-bit word holds the same bit of 64 of them.  A fingerprint is compared with
64 others at once by adding the differing bits into carry-save counters, and a
block is abandoned as soon as all its counters have passed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forkrank.config import ensure_checkpoint_dir
from forkrank.llm.arrow import each, small_batches
from forkrank.llm.components import connected_components

BITS = 64
SEED = 42
BUCKET_ROWS = 4096  # larger buckets are cut into parts that are compared pair by pair
CELL_ROWS = 60_000  # buckets are handed to tasks in cells of about so many rows
BLOCKS_AT_ONCE = 50_000


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of one text; 0 if it has no word."""
    words = text.encode().lower().split() if text else []  # on bytes both mean ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of each whole text: words between ASCII white space, A-Z
    lower-cased, in shingles of ``shingle`` words, repeats included."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in each(texts)], pa.int64())

    small_batches()
    return prints(text)


def _bucket_keys(value: Column, radius: int) -> Column:
    """One key for each pair of the fingerprint's slices."""
    ends = [round(BITS * i / (radius + 2)) for i in range(radius + 3)]
    slices = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(ends, ends[1:])]
    return F.array(*[F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(combinations(slices, 2))])


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the sets of ``a[i]`` and ``b[i]``."""
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        roots[np.maximum(a, b)] = np.minimum(a, b)
        while (roots != (further := roots[roots])).any():
            roots = further


def close_roots(values: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one it is linked to, in steps of at most
    ``radius`` bits within its bucket; itself if none.  ``bucket`` is sorted."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    lane = np.arange(len(values)) - np.repeat(starts, sizes) + 64 * np.repeat(first_word, sizes)
    row_at = np.full(64 * int(words.sum()), -1)
    row_at[lane] = np.arange(len(values))
    slots = np.zeros(len(row_at), np.uint64)
    slots[lane] = values
    pack = lambda bits: np.packbits(bits, bitorder="little").view("<u8")
    planes = [pack((slots >> np.uint64(b) & np.uint64(1)).astype(bool)) for b in range(BITS)]
    filled = pack(row_at >= 0)

    roots = np.arange(len(values))
    blocks_of = np.repeat(words, sizes)  # blocks that each fingerprint is compared with
    done = np.cumsum(blocks_of)
    at = 0
    while at < len(values):
        until = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + BLOCKS_AT_ONCE, "right")))
        rows = np.repeat(np.arange(at, until), blocks_of[at:until])
        offset = np.arange(len(rows)) - np.repeat(done[at:until] - blocks_of[at:until] - (done[at - 1] if at else 0), blocks_of[at:until])
        block = np.repeat(np.repeat(first_word, sizes)[at:until], blocks_of[at:until]) + offset
        near = filled[block]
        # Counters start so that they overflow when more than ``radius`` bits differ.
        spare = (1 << radius.bit_length()) - 1 - radius
        counters = [np.full(len(rows), (1 << 64) - 1 if spare >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
        for b in range(BITS):
            carry = planes[b][block] ^ -(values[rows] >> np.uint64(b) & np.uint64(1))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            near = near & ~carry
            if b % 8 == 7 and not (open_blocks := near != 0).all():
                rows, block, near = rows[open_blocks], block[open_blocks], near[open_blocks]
                counters = [c[open_blocks] for c in counters]
        entry, place = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        roots = _join_roots(roots, rows[entry], row_at[64 * block[entry] + place])
        at = until
    return roots


def _links_of_cell(radius: int):
    def links(cell: pa.Table) -> pa.Table:
        columns = {c: cell[c].to_numpy() for c in ("bucket", "part", "fingerprint")}
        order = np.lexsort((columns["fingerprint"], columns["part"], columns["bucket"]))
        bucket, part, values = (columns[c][order] for c in ("bucket", "part", "fingerprint"))
        group = np.cumsum(np.r_[True, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])])
        shared = np.bincount(group)[group] > 1
        values = values[shared]
        if not len(values):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        roots = close_roots(values.view(np.uint64), group[shared], radius)
        moved = roots != np.arange(len(roots))
        return pa.table({"a": values[moved], "b": values[roots[moved]]})

    return links


def link_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``fingerprint``, ``component`` of the distinct fingerprints that are
    linked to another, directly or through others.

    Buckets above ``BUCKET_ROWS`` are cut into parts, and each pair of parts is
    a bucket of its own, so that no task gets more than twice that many rows of
    one bucket.
    """
    distinct = prints.select("fingerprint").distinct()
    keyed = distinct.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    parts = (keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64(F.lit("part"), "fingerprint"), F.col("parts"))
    pairs = (keyed.join(parts, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("part", F.greatest(own, "other") * F.col("parts") + F.least(own, "other")))
    keys_each = (radius + 2) * (radius + 1) // 2
    cells = max(1, distinct.count() * keys_each // CELL_ROWS)
    cell = F.pmod(F.xxhash64("bucket", "part"), F.lit(cells)).alias("cell")
    edges = (pairs.select(cell, "bucket", "part", "fingerprint").groupBy("cell")
             .applyInArrow(_links_of_cell(radius), "a long, b long"))
    return connected_components(edges).withColumnsRenamed({"node": "fingerprint"})


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    the component is the smallest id reachable over links, the document's own
    included.  Texts without a word, null ones too, have fingerprint 0 and are
    linked like others.  Null ids count only where a component has no other.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    prints = documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    linked = link_fingerprints(prints, radius)
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labelled = (least.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(labelled.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the
    smallest id, null ids last, and of several such rows one text by its hash."""
    ensure_checkpoint_dir(documents.sparkSession)
    key = F.xxhash64(text)
    prints = (documents.select(F.col(doc_id).alias("__id"), key.alias("__key"), fingerprint(F.col(text), shingle).alias("fingerprint"))
              .checkpoint())
    group = (prints.join(link_fingerprints(prints, radius), "fingerprint", "left")
             .select("__id", "__key", F.coalesce("component", "fingerprint").alias("component")))
    counted = group.groupBy("component", "__id", "__key").agg(F.count("*").alias("times"))
    least = F.min(F.struct(F.col("__id").isNull().alias("last"), F.col("__id").alias("id"), F.col("__key").alias("key"))).alias("least")
    first = counted.groupBy("component").agg(least).select("component", F.col("least.id").alias("first_id"), F.col("least.key").alias("first_key"))
    ranked = counted.join(first, "component").withColumn(
        "kept", F.col("__id").eqNullSafe(F.col("first_id")) & (F.col("__key") == F.col("first_key")))
    others = ranked.where("not kept or times > 1").select("__id", "__key", "kept").checkpoint()
    same = F.col(doc_id).eqNullSafe(F.col("__id")) & (key == F.col("__key"))
    alone = documents.join(others, same, "left_anti")
    repeated = documents.join(others.where("kept"), same, "left_semi")
    return alone.unionByName(repeated.withColumn("__text", key).dropDuplicates([doc_id, "__text"]).drop("__text"))
