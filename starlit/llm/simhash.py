"""Near-duplicate documents by 64-bit SimHash fingerprints and anchor points.

Two fingerprints are linked when they differ in few bits.  To find all such
pairs without comparing everything, the 64 bits are cut into parts, each with a
threshold of its own, such that a linked pair is within the threshold in one
part at least.  Every part has a covering code: a set of anchors of which one
is near to any value.  A fingerprint is at home at its nearest anchor in each
part, and is copied to every anchor within the covering radius plus the
threshold at which a fingerprint within the threshold may be at home.
Fingerprints are then compared per anchor.

The codes are Hamming codes (radius 1), joined with free bits (radius 0).
"""

from __future__ import annotations

from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlit.llm.components import connected_components
from starlit.llm.rows import numbered, packed
from starlit.session import shared_dir


class Part(NamedTuple):
    """``width`` bits from ``start`` on; the lowest ``code`` of them (7, 15 or 31) form a Hamming code."""

    start: int
    width: int
    code: int
    within: int


#: For up to some hundred million different fingerprints: 35 copies each, one in 20,000 of other fingerprints met.
PARTS = (Part(0, 24, 15, 1), Part(24, 24, 15, 1), Part(48, 16, 0, 0))
#: For more: about 210 copies each, one in a million met.
WIDE_PARTS = (Part(0, 31, 31, 1), Part(31, 33, 31, 2))


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 16_384):
        octets = hashes[at : at + 16_384].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def nearest_anchor(values: np.ndarray, code: int) -> np.ndarray:
    """The values with their lowest ``code`` bits moved to the nearest Hamming codeword."""
    wrong = np.zeros_like(values)
    for j in range(code.bit_length()):
        checked = np.uint64(sum(1 << i for i in range(code) if (i + 1) >> j & 1))
        wrong |= (np.bitwise_count(values & checked).astype(np.uint64) & np.uint64(1)) << np.uint64(j)
    return np.where(wrong > 0, values ^ (np.uint64(1) << (np.maximum(wrong, 1) - np.uint64(1))), values)


def anchors(fingerprints: np.ndarray, parts: tuple[Part, ...] = PARTS) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint its home anchor in every part, and all anchors it is copied to (with repeats)."""
    homes, visits = [], []
    for n, part in enumerate(parts):
        values = (fingerprints.view(np.uint64) >> np.uint64(part.start)) & np.uint64((1 << part.width) - 1)
        named = lambda v, p=part, n=n: (nearest_anchor(v, p.code) | np.uint64(n << 60)).view(np.int64)
        homes.append(named(values))
        for flips in range(part.within + 1):
            visits += [named(values ^ np.uint64(sum(1 << b for b in bits))) for bits in combinations(range(part.width), flips)]
    return np.stack(homes, axis=1), np.stack(visits, axis=1)


def _first_near(different: Column, parts: tuple[Part, ...], anchor: Column) -> Column:
    """Whether the anchor's part is the first in which the differing bits are within its threshold."""
    near = [F.bit_count(different.bitwiseAND(F.lit(((1 << p.width) - 1 << p.start) - (1 << 64 if p.start + p.width == 64 else 0)))) <= p.within for p in parts]
    first = F.coalesce(*[F.when(is_near, n) for n, is_near in enumerate(near)])
    return F.shiftrightunsigned(anchor, 60) == first


def linked_fingerprints(fingerprints: DataFrame, distance: int = 4, parts: tuple[Part, ...] = PARTS) -> DataFrame:
    """Each pair ``a < b`` of the distinct ``fingerprint`` values that differ in at most ``distance`` bits, once."""
    if sum(p.within + 1 for p in parts) <= distance:
        raise ValueError("the parts don't cover this distance")

    @F.pandas_udf("homes array<long>, visits array<long>")
    def placed(values: pd.Series) -> pd.DataFrame:
        homes, visits = anchors(values.to_numpy(np.int64), parts)
        return pd.DataFrame({"homes": list(homes), "visits": list(visits)})

    spread = fingerprints.select("fingerprint", placed("fingerprint").alias("at"))
    home = spread.select(F.col("fingerprint").alias("a"), F.explode("at.homes").alias("anchor"))
    visit = spread.select(F.col("fingerprint").alias("b"), F.explode(F.array_distinct("at.visits")).alias("met"))
    different = F.col("a").bitwiseXOR(F.col("b"))
    return home.join(
        visit,
        (F.col("anchor") == F.col("met")) & (F.col("a") < F.col("b")) & (F.bit_count(different) <= distance) & _first_near(different, parts, F.col("anchor")),
    ).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4, parts: tuple[Part, ...] = PARTS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    Documents are in one component when a chain of fingerprints with at most
    ``distance`` differing bits joins them; ``component_id`` is the smallest
    key in it.  A null text or one without words has the fingerprint 0 and is
    linked like any other.  Null keys are never a component's name unless it
    has no other.  Repeated rows come out as often as they went in.  An empty
    input gives an empty result.

    Equal fingerprints are joined into one before the search, so exact copies
    cost nothing there, however many there are.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    utf8 = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    prints = docs.select(F.col(f"`{key}`").alias("doc_id"), hashed(utf8).alias("fingerprint")).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    components = connected_components(linked_fingerprints(groups, distance, parts))
    joined = groups.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    smallest = joined.groupBy(F.col("component").alias("named")).agg(F.min("first").alias("component_id"))
    ids = joined.join(smallest, F.col("component") == F.col("named")).select("of", "component_id")
    return prints.join(ids, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each component: one with the smallest key, or with a null key where there is no other."""
    rows = numbered(packed(docs))
    named = F.col("row").getField(key)
    places = rows.select(F.struct(named.isNull().alias("unnamed"), named.alias("key"), "nth").alias("place"), F.col("row").getField(text).alias("text"))
    others = near_duplicates(places, "place", **options).where("doc_id <> component_id").select(F.col("doc_id.nth").alias("other"))
    return rows.join(others, F.col("nth") == F.col("other"), "left_anti").select("row.*")
