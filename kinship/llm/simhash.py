"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Fingerprints within two bits of each other are linked. The 64 bits are divided
into parts of correlated bits, and each part gets its own threshold, so that
two linked fingerprints must agree within the threshold on at least one part.
Dynamic programming picks the thresholds with the fewest expected candidates.

Candidates that agree on a part meet in groups. Most groups are pairs that met by
chance, so in groups of up to ``SMALL_GROUP`` each fingerprint is compared with the
others. Larger ones, as thousands of edited copies make, are never compared in
pairs: two fingerprints differ in at most two bits exactly when some value lies
within one bit of both, so their members are grouped by the 65 values within one
bit of them, of which none has more than 65 members.

Joins are merge joins, as every table here grows with the corpus: a broadcast would
pass it whole through the driver.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.texts import map_texts
from kinship.operators.traversal import component_roots
from kinship.session import stage, tidy

SEED = 42
BITS = 64
# Fingerprints that differ in at most this many bits are linked.
DISTANCE = 2
# Thresholds are chosen for a corpus this many times larger, so that chance candidates stay few as it grows.
GROWTH = 100
# As many rows as a member of a larger group is looked up by.
SMALL_GROUP = BITS + 1


def fingerprint(text: bytes, length: int) -> int:
    """The bits set in over half of the hashes of the text's shingles of ``length`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(length, len(words)) :]
    hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` of every document."""
    return map_texts(docs, lambda texts: {"fingerprint": [fingerprint(t, length) for t in texts]}, {"fingerprint": "long"}, key, text)


def bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together, over all of them."""

    def together(batches):
        total = np.zeros((BITS, BITS))
        n = 0
        for rows in batches:
            hashes = np.ascontiguousarray(rows.column(0).to_numpy(zero_copy_only=False)).astype("<i8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(BITS * BITS + 1), pa.int32()), "n": pa.array([*total.ravel(), n], pa.float64())})

    rows = values.select("fingerprint").mapInArrow(together, "at int, n double").groupBy("at").agg(F.sum("n")).collect()
    counts = np.array([n for _, n in sorted(map(tuple, rows))] or [0.0] * (BITS * BITS + 1))
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, together: np.ndarray, count: int) -> list[list[int]]:
    """Divide the bits into ``count`` parts, each grown from the bit most correlated with it."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = set(range(BITS)), []
    for i in range(count):
        part = [max(left, key=lambda b: (likeness[b, sorted(left)].sum(), -b))]
        left.remove(part[0])
        while len(part) < (BITS + i) // count:
            part.append(max(left, key=lambda b: (likeness[b, part].sum(), -b)))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def allocate(n: int, together: np.ndarray, bits: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Parts and thresholds (0 or 1 differing bits) that find all pairs within ``bits`` with the fewest candidates.

    Parts that all differ by more than their thresholds add up to more than
    ``bits`` when the thresholds plus one sum to ``bits`` + 1. A part may be
    left out. The expected cost of a part is the rows that it probes with and
    the pairs that agree on it by chance.
    """
    p = np.diag(together) / max(n, 1)
    differ = 2 * p * (1 - p)
    m = n * GROWTH
    best: tuple[float, list] = (np.inf, [])
    for count in range(2, bits + 3):
        parts = correlated_parts(n, together, count)
        plans = {0: (0.0, [])}  # by the sum of thresholds plus one
        for part in parts:
            equal = np.prod(1 - differ[part])
            near = equal * (1 + (differ[part] / (1 - differ[part])).sum())
            costs = {0: 0.0, 1: m + m * m * equal, 2: m * (1 + len(part)) + m * m * near}
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for more, extra in costs.items():
                    option = (cost + extra, [*chosen, (part, more - 1)] if more else chosen)
                    if spent + more <= bits + 1 and option[0] < grown.get(spent + more, (np.inf,))[0]:
                        grown[spent + more] = option
            plans = grown
        best = min(best, plans.get(bits + 1, best), key=lambda x: x[0])
    return best[1]


def candidates(values: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``fingerprint``, ``doc`` and ``probe`` where a fingerprint agrees with another one on a part, within its threshold.

    ``size`` is the number of fingerprints that share the probe.
    """
    probes = []
    for i, (part, threshold) in enumerate(parts):
        mask = sum(1 << b for b in part)
        mask -= (mask >> 63) << 64
        own = F.col("fingerprint").bitwiseAND(F.lit(mask))
        flips = [F.lit((1 << b) - ((b == 63) << 64)) for b in part] if threshold else []
        probes += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(flip).alias("value")) for flip in (F.lit(0), *flips)]
    probed = values.select("fingerprint", "doc", F.explode(F.array(*probes)).alias("probe"))
    sizes = probed.groupBy("probe").agg(F.count("*").alias("size")).where("size > 1")
    return probed.join(sizes.hint("merge"), "probe")


def links(met: DataFrame) -> DataFrame:
    """``a, b``: documents of candidates that differ in at most ``DISTANCE`` bits, or that are joined by a chain of such."""
    near = F.expr(
        "flatten(transform(members, x -> transform(filter(members, y -> y.fingerprint > x.fingerprint"
        f" and bit_count(x.fingerprint ^ y.fingerprint) <= {DISTANCE}), y -> struct(x.doc as a, y.doc as b))))"
    )
    small = met.where(F.col("size") <= SMALL_GROUP).groupBy("probe").agg(F.collect_list(F.struct("fingerprint", "doc")).alias("members"))
    compared = small.select(F.explode(near).alias("link")).select("link.*")
    large = met.where(F.col("size") > SMALL_GROUP).select("fingerprint", "doc").distinct()
    flips = F.array(*(F.lit((1 << b) - ((b == 63) << 64)) for b in range(BITS)), F.lit(0))
    reached = large.select("doc", F.explode(F.transform(flips, lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("value"))
    groups = reached.groupBy("value").agg(F.sort_array(F.collect_set("doc")).alias("docs")).where("size(docs) > 1")
    chained = groups.select(F.col("docs")[0].alias("a"), F.explode("docs").alias("b")).where("a != b")
    return compared.unionByName(chained).distinct()


@tidy
def near_duplicates(docs: DataFrame, length: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (the smallest key reachable over links) of every document.

    Texts without words have fingerprint 0 and are linked like any other. A
    row with a null key gets its fingerprint's ``component_id``, null if no
    other row has that fingerprint. Repeated rows stay.
    """
    prints = stage(fingerprints(docs, length, key, text))
    values = stage(prints.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("doc")))
    met = stage(candidates(values, allocate(*bit_statistics(values))))
    roots = component_roots(links(met))
    named = values.join(roots.hint("merge"), F.col("doc") == F.col("node"), "left").select("fingerprint", F.coalesce("root", "doc").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint", "left").select(key, "fingerprint", "component_id")
