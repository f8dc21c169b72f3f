"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, what most of a text's word
shingles have there, so similar texts differ in few bits.  Fingerprints
within a Hamming radius are linked, and linked documents form groups.

Two fingerprints within radius ``r`` agree on at least one of ``r + 1`` bands
of their bits.  Each band value is a shard, and each shard is searched with a
BK-tree: a node's children are keyed by their distance to it, and a search
follows only the edges within the radius.  Trees are built in the tasks that
search them, so nothing that grows with the data is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.components import connected_components

HASH_SEED = 42
# Shards with more fingerprints are searched tile by tile.
TILE = 20_000
# Pairs of query and tree node compared at once, and shingles counted at once.
STEP = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of lower-cased word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    # bytes.lower and bytes.split know exactly the ASCII letters and blanks.
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, n, STEP):
        upto = min(n, at + STEP)
        last = ends[at + shingle_words - 1 : upto + shingle_words - 1] if len(words) > shingle_words else ends[-1:]
        spans = zip(starts[at:upto].tolist(), last.tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", upto - at)
        for row in range(0, len(hashes), 65_536):
            votes += np.unpackbits(hashes[row : row + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint of each text as a bigint.

    Words are what stands between ASCII blanks, A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; a null or blank text has
    fingerprint 0.
    """

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKTrees:
    """BK-trees of many shards, grown level by level in flat arrays.

    Item ``i`` is also a node: ``edge[i]`` is its distance to its parent, and
    ``first[i]:last[i]`` are its children in ``children``.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray) -> None:
        self.values = values
        n = len(values)
        self.parent = np.full(n, -1)
        self.edge = np.zeros(n, np.int64)
        _, self.roots, of_shard = np.unique(shard, return_index=True, return_inverse=True)
        self.root_of = self.roots[of_shard]
        waiting = np.setdiff1d(np.arange(n), self.roots, assume_unique=True)
        at = self.root_of[waiting]
        while len(waiting):
            edge = _distance(values[waiting], values[at])
            _, first, place = np.unique(at * 65 + edge, return_index=True, return_inverse=True)
            self.parent[waiting[first]] = at[first]
            self.edge[waiting[first]] = edge[first]
            # The first to come under an edge is its child; the others descend to it.
            at = waiting[first][place]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, at = waiting[rest], at[rest]
        self.children = np.argsort(self.parent, kind="stable")
        self.first = np.searchsorted(self.parent[self.children], np.arange(n), "left")
        self.last = np.searchsorted(self.parent[self.children], np.arange(n), "right")

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links (i, j) of all items to nodes of their own shard within the radius."""
        pending = [(np.arange(len(self.values)), self.root_of)]
        while pending:
            query, node = pending.pop()
            if len(query) > STEP:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            far = _distance(self.values[query], self.values[node])
            near = far <= radius
            yield query[near], node[near]
            fan = self.last[node] - self.first[node]
            total = int(fan.sum())
            if total:
                offset = np.arange(total) - np.repeat(np.cumsum(fan) - fan, fan)
                child = self.children[np.repeat(self.first[node], fan) + offset]
                follow = np.abs(self.edge[child] - np.repeat(far, fan)) <= radius
                pending.append((np.repeat(query, fan)[follow], child[follow]))


def _smallest_linked(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest item that each of ``n`` items is linked to, directly or over others."""
    root = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (shorter := root[root]).tolist() != root.tolist():
                root = shorter
    return root


def _links_in_shards(shards: pd.DataFrame, radius: int) -> pd.DataFrame:
    """One link from each fingerprint to the first of those it hangs together with in its shard."""
    codes = shards.groupby(["band", "value", "tile"], sort=False).ngroup().to_numpy()
    values = shards["fp"].to_numpy()
    root = _smallest_linked(len(values), BKTrees(values.view(np.uint64), codes).within(radius))
    linked = root != np.arange(len(values))
    return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})


def _whole_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows of a partition again, cut only between shards."""
    keys, held = ["band", "value", "tile"], []
    for frame in frames:
        if not len(frame):
            continue
        is_last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = int(np.argmax(is_last))
        if held and (cut or (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any()):
            yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
            held = []
        elif cut:
            yield frame.iloc[:cut]
        held.append(frame.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _sharded(fingerprints: DataFrame, radius: int, tile: int) -> DataFrame:
    """Each fingerprint in the shard of each of its bands; crowded shards as pairs of tiles.

    A crowded shard is dealt into parts, and each pair of parts is searched as
    one tile, so all its pairs meet although no task holds the whole shard.
    """
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    bands = [
        F.struct(
            F.lit(i).alias("band"),
            F.expr(f"shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1}L").alias("value"),
        )
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    keyed = fingerprints.select("fp", F.inline(F.array(*bands)))
    crowded = keyed.groupBy("band", "value").count().where(F.col("count") > tile)
    parts = F.ceil(2 * F.col("count") / tile)
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)
    return keyed.join(crowded.select("band", "value", parts.alias("parts")), ["band", "value"], "left").select(
        "fp", "band", "value", F.explode(tiles).alias("tile")
    )


def link_fingerprints(fingerprints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within the Hamming radius, directly or over others."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shards in _whole_shards(frames):
            yield _links_in_shards(shards, radius)

    keys = ["band", "value", "tile"]
    return (
        _sharded(fingerprints, radius, tile)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(search, "a long, b long")
    )


def _roots(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Each row of distinct ``fp`` with the ``root`` of its group."""
    roots = connected_components(link_fingerprints(fingerprints.select("fp"), max_bits))
    joined = fingerprints.join(roots, fingerprints["fp"] == roots["node"], "left")
    return joined.select(*(fingerprints[c] for c in fingerprints.columns), F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: its id, fingerprint (bigint) and the smallest id of its group.

    Equal fingerprints are one node, so a large group of copies costs one
    search.  A null id keeps its row and takes part in linking but never names
    a group; a group without any id has a null name.  Repeated rows stay
    repeated.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    rooted = _roots(distinct, max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_of_each_group(
    docs: DataFrame, order: Column, text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The smallest ``order``, a struct, of each group of near copies, as columns."""
    marked = docs.select(order.alias("first"), simhash(F.col(text), shingle_words).alias("fp"))
    distinct = marked.groupBy("fp").agg(F.min("first").alias("first")).checkpoint()
    return _roots(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.*")
