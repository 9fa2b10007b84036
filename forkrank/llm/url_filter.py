"""URL verdicts from a list of canonical URL prefixes.

A URL is covered by the listed entries of its host and the domains above it
whose path begins its own.  All such entries that could exist are looked up
in a blocked Bloom filter of the list: each key touches one block of four
64-bit words and needs two bits in each.  Only possible hits go on to an exact
join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 4
KEYS_PER_BLOCK = 16  # 16 bits a key: about 1 false positive in 1,000
MAX_BLOCKS = 1 << 20  # the filter stays below 50 MB; longer lists only pass more candidates to the exact join
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty if there is no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _masks(key: Column) -> list[Column]:
    """Two bits in each lane, chosen by the key's hash."""
    digest = F.xxhash64(F.lit("bits"), key)

    def bit(at: int) -> Column:
        place = F.shiftright(digest, at).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return [bit(12 * lane).bitwiseOR(bit(12 * lane + 6)) for lane in range(LANES)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))


def build_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The filter's blocks (``block``, ``lane0`` to ``lane3``) and how many there may be."""
    blocks = min(MAX_BLOCKS, max(1, keys.count() // KEYS_PER_BLOCK))
    masks = [m.alias(f"lane{i}") for i, m in enumerate(_masks(F.col(key)))]
    return (keys.select(_block(F.col(key), blocks).alias("block"), *masks)
            .groupBy("block").agg(*[F.bit_or(f"lane{i}").alias(f"lane{i}") for i in range(LANES)])), blocks


def judge_urls(urls: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``.  An entry covers its host
    and all subdomains where the URL's path begins with the entry's; the longest
    entry wins, of equally long ones that with the longer host, then the smaller
    verdict.  URLs that nothing covers get ``default`` and a null rule; so do
    null URLs and those without ``://``.  Columns of ``urls`` named like the
    four results are replaced.
    """
    rules = (listed.dropna().select(F.concat("host", "path").alias("rule"), "host", "path", "verdict")
             .groupBy("host", "path", "rule").agg(F.min("verdict").alias("verdict")))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # few: URL paths are short
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    judged = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})

    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - (deepest - 1)), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
                      lambda p: p.isNotNull())
    places = judged.select("host", "path").distinct()
    candidates = (places.select("host", "path", F.explode(above).alias("above"))
                  .select("host", "path", "above", F.explode(starts).alias("start"))
                  .withColumn("key", F.concat_ws(" ", "above", "start")))

    blocks, size = build_filter(rules.select(F.concat_ws(" ", "host", "path").alias("key")), "key")
    possible = candidates.withColumn("block", _block(F.col("key"), size)).join(F.broadcast(blocks), "block")
    for lane, mask in enumerate(_masks(F.col("key"))):
        possible = possible.where(F.col(f"lane{lane}").bitwiseAND(mask) == mask)
    exact = rules.select(F.col("host").alias("above"), F.col("path").alias("start"), "rule", "verdict")
    best = (possible.join(exact, ["above", "start"])
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), F.length("above").alias("host_length"),
                                "rule", "verdict")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("best"))
