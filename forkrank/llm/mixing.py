"""Mixing overlapping sources to target weights.

Documents with the same set of sources are interchangeable for the mix, so
they are added up to one node of a flow network: words flow from these nodes
to their sources, up to each source's quota.  Taking a document once is free,
every further time costs more, so repeats are spread as evenly as the quotas
allow.  The cheapest flow says how many words to take from each node; seeded
hashes then choose which documents are taken once more than the others.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
_BITS = 12  # documents are chosen by hash in two steps of 4,096 buckets
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Each source's share of the total size by weight, at most ``max_repeats``
    times its own size; what is above goes to the others by weight."""
    targets: dict = {}
    left, total = dict(sizes), float(sum(sizes.values()))
    while left:
        weight = sum(weights[s] for s in left)
        full = [s for s, size in left.items() if total * weights[s] / weight > max_repeats * size]
        if not full:
            return targets | {s: total * weights[s] / weight for s in left}
        for s in full:
            targets[s] = float(max_repeats * left.pop(s))
            total -= targets[s]
    return targets


def cheapest_flow(sizes: dict[tuple, int], quotas: dict, max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each set of sources so that the quotas are filled as
    far as possible at the least cost; the k-th taking of a document costs k - 1.

    Successive cheapest paths over the sets, the sources and the two ends.
    """
    arcs: list[list] = []  # to, room, cost; arc i ^ 1 is its reverse
    out: dict = defaultdict(list)

    def arc(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])

    for members, size in sizes.items():
        for k in range(max_repeats):
            arc("start", ("set", members), size, k)
        for source in members:
            arc(("set", members), ("source", source), max_repeats * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", round(quota), 0)
    while True:
        cost, came, queue, waiting = {"start": 0}, {}, deque(["start"]), {"start"}
        while queue:
            at = queue.popleft()
            waiting.discard(at)
            for i in out[at]:
                to, room, price = arcs[i]
                if room > 0 and cost[at] + price < cost.get(to, float("inf")):
                    cost[to], came[to] = cost[at] + price, i
                    if to not in waiting:
                        queue.append(to)
                        waiting.add(to)
        if "end" not in came:
            break
        path, at = [], "end"
        while at != "start":
            path.append(came[at])
            at = arcs[came[at] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return {members: sum(arcs[i ^ 1][1] for i in out["start"] if arcs[i][0] == ("set", members)) for members in sizes}


def _chosen_below(sizes: DataFrame, extra: Column) -> DataFrame:
    """``members``, ``bucket`` and ``before`` of the bucket that each group's
    ``extra`` words end in; ``sizes`` has a row for each group and bucket."""
    running = F.sum("size").over(Window.partitionBy("members").orderBy("bucket"))
    return (sizes.withColumn("upto", running).where((F.col("upto") > extra) & (F.col("upto") - F.col("size") <= extra))
            .select("members", F.col("bucket").alias("cut"), (F.col("upto") - F.col("size")).alias("before")))


def mix_sources(documents: DataFrame, members: Column, size: Column, targets, seed_columns: list[str],
                max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, dict, dict]:
    """``row`` (all columns of ``documents``), ``members``, ``size`` and ``times`` (0 to
    ``max_repeats``): how often the mix takes each document; and the sources' sizes and targets.

    ``members`` is the sorted array of a document's sources (null may be one).
    ``targets`` maps the sources' sizes to their target sizes.  The choice
    depends only on ``seed_columns``, so reruns agree; rows equal in all of
    them are taken equally often.  The driver gets one row for each set of
    sources that occurs.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])  # the caller's columns cannot clash inside one
    rows = documents.select(row.alias("row"), members.alias("members"), size.alias("size"), F.xxhash64(F.lit("mix"), *seed_columns).alias("draw"))
    bucket = F.shiftrightunsigned("draw", 64 - _BITS).alias("bucket")
    coarse = rows.groupBy("members", bucket).agg(F.sum("size").alias("size")).checkpoint()
    totals = {tuple(r[0]): r[1] for r in coarse.groupBy("members").agg(F.sum("size")).collect()}
    source_sizes: dict = defaultdict(int)
    for sources, n in totals.items():
        for source in sources:
            source_sizes[source] += n
    quotas = targets(dict(source_sizes))
    taken = cheapest_flow(totals, quotas, max_repeats)
    plan = [(list(s), taken[s] // n if n else 0, taken[s] % n if n else 0) for s, n in totals.items()]
    schema = f"members {dict(coarse.dtypes)['members']}, base long, extra long"
    groups = F.broadcast(documents.sparkSession.createDataFrame(plan, schema))  # one row for each set of sources

    cuts = F.broadcast(_chosen_below(coarse.join(groups, "members"), F.col("extra")))
    placed = rows.withColumn("bucket", bucket).join(groups, "members").join(cuts, "members", "left")
    inner = F.shiftrightunsigned("draw", 64 - 2 * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1))
    fine = (placed.where(F.col("bucket") == F.col("cut")).groupBy("members", inner.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("extra").alias("extra"), F.first("before").alias("start")))
    ends = F.sum("size").over(Window.partitionBy("members").orderBy("bucket")) + F.col("start")
    limit = F.broadcast(fine.withColumn("middle", ends - F.col("size") / 2).where(F.col("middle") <= F.col("extra"))
                        .groupBy("members").agg(F.max("bucket").alias("fine_cut")))
    once_more = (F.col("bucket") < F.col("cut")) | ((F.col("bucket") == F.col("cut")) & (inner <= F.col("fine_cut")))
    times = F.least(F.lit(max_repeats), F.col("base") + F.coalesce(once_more, F.lit(False)).cast("long")).cast("int")
    return placed.join(limit, "members", "left").select("row", "members", "size", times.alias("times")), dict(source_sizes), quotas
