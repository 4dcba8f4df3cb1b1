"""Link documents whose sets of word n-grams are similar, by an exact set join.

Two sets of high Jaccard similarity share tokens even among their first few in
any common order.  Tokens are ordered with those of many documents last, and
each set is indexed by its first tokens: a rare token alone, a frequent token
only together with another frequent one, for which the prefix is one token
longer.  A passage that thousands of documents quote therefore brings no two of
them together by itself.  Equal sets are one node throughout.

Sets that share an index entry may be similar if their token counts in bins allow
it.  Long texts have more bins, as many tokens in a bin would make any two of them
look alike.  Sets that may be similar are first gathered in groups: with a few members of each entry,
and then with any other member that these leave in another group.  Only then are token
sets fetched, once for each member, and compared exactly within their group.  Both
steps pass on the pairs that connect members and not every pair, so a large group of
near copies gives about one row for each member.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslens.llm.components import connected_components
from campuslens.llm.text import MULTIPLIER, Words, mixed, shingles, text_slices
from campuslens.session import checkpointed

SEEN_IN_TASK = 4
FREQUENT = 64
MOST_FREQUENT = 500_000
PAIRED_SIZE = 1000
LEADERS = 6
BLOCK = 512
BLOCK_TOKENS = 1 << 19
BINS = 256
MOST_BINS = 8192
TOKENS_PER_BIN = 4
TOKEN_BYTES = 6
WANTED_BITS = 1 << 25
PART_BITS = 1 << 15  # of one bitmap made by Spark


def token_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, as sorted hashes."""
    words = Words(texts)
    words.lower()
    hashes = words.hashes()
    return [shingles(hashes[a:b], size) for a, b in
            zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]


def set_key(tokens: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit integer."""
    return int(mixed(mixed(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def packed_tokens(tokens: np.ndarray) -> bytes:
    """A set's tokens cut to their lower 48 bits, for moving it about.

    Two sets of 20,000 tokens hold a false match at odds of one in 700,000.
    """
    return tokens.view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def unpacked_tokens(*packed: bytes) -> np.ndarray:
    """The tokens of packed sets in a row, as numbers."""
    short = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, TOKEN_BYTES)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, :TOKEN_BYTES] = short
    return whole.view(np.uint64).ravel()


def bin_counts(tokens: np.ndarray) -> bytes:
    """How many tokens of a set fall into each bin, up to 255.

    There are ``BINS`` bins, doubled until each has ``TOKENS_PER_BIN`` tokens or less
    on average or there are ``MOST_BINS``.
    """
    bins = BINS
    while bins < MOST_BINS and len(tokens) > TOKENS_PER_BIN * bins:
        bins *= 2
    counts = np.bincount((tokens >> np.uint64(65 - bins.bit_length())).astype(np.int64),
                         minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _summarize(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document (doc_id, key, n, bins) and for tokens often seen in a task."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        tally: Counter[int] = Counter()
        pending: list[np.ndarray] = []

        def settle() -> None:
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *pending]),
                                       return_counts=True)
            often = counts > 1
            tally.update(dict(zip(tokens[often].tolist(), counts[often].tolist(), strict=True)))
            pending.clear()

        held = 0
        for rows, texts in text_slices(batches):
            sets = token_sets(texts, size)
            keys = [set_key(tokens) for tokens in sets]
            for key, tokens in zip(keys, sets, strict=True):
                if key not in seen:
                    seen.add(key)
                    pending.append(tokens)
                    held += len(tokens)
            if held > 4_000_000:
                settle()
                held = 0
            yield pa.record_batch([rows.column("doc_id"), pa.array(keys, pa.int64()),
                                   pa.array([len(x) for x in sets], pa.int64()),
                                   pa.array([bin_counts(x) for x in sets], pa.binary())],
                                  names=["doc_id", "key", "n", "bins"])
        settle()
        often = [(token, count) for token, count in tally.items() if count >= SEEN_IN_TASK]
        tokens = np.array([token for token, _ in often], np.uint64).view(np.int64)
        yield pa.record_batch([pa.nulls(len(often), pa.int64()), pa.array(tokens),
                               pa.array([count for _, count in often], pa.int64()),
                               pa.nulls(len(often), pa.binary())],
                              names=["doc_id", "key", "n", "bins"])

    return docs.select("doc_id", "text").mapInArrow(
        summarize, "doc_id long, key long, n long, bins binary")


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of one set; two similar, unequal sets share at least one.

    ``frequent`` tells which tokens many documents hold.  Sets of more than
    ``PAIRED_SIZE`` tokens would have too many pairs, so they are indexed by
    single tokens throughout; sets little smaller are indexed both ways.
    """
    n = len(tokens)
    prefix = min(n, n - -(-percent * n // 100) + 2)
    order = np.argsort(frequent, kind="stable")[:prefix]
    chosen, often = tokens[order], frequent[order]
    entries = [chosen[~often]]
    if n <= PAIRED_SIZE:
        one, two = np.triu_indices(int(often.sum()), 1)
        pair = chosen[often]
        entries.append(mixed(pair[one] * np.uint64(MULTIPLIER) + pair[two]))
    if n * 100 >= PAIRED_SIZE * percent:
        entries.append(chosen[often])
    return np.concatenate(entries)


def _index(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, texts in text_slices(batches):
            keyed = {set_key(tokens): tokens for tokens in token_sets(texts, size)}
            sets = [tokens for key, tokens in keyed.items() if len(tokens) and key not in seen]
            seen.update(keyed)
            every = np.concatenate([np.zeros(0, np.uint64), *sets])
            at = np.searchsorted(frequent, every)
            often = (np.append(frequent, np.uint64(0))[at] == every) & (at < len(frequent))
            ends = np.cumsum([len(tokens) for tokens in sets])
            entries = [index_entries(tokens, often[end - len(tokens):end], percent)
                       for tokens, end in zip(sets, ends.tolist(), strict=True)]
            counts = [len(x) for x in entries]
            nodes = np.array([set_key(tokens) for tokens in sets], np.int64)
            sizes = np.array([len(tokens) for tokens in sets], np.int64)
            yield pa.record_batch(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *entries]).view(np.int64)),
                 pa.array(np.repeat(nodes, counts)), pa.array(np.repeat(sizes, counts))],
                names=["entry", "node", "n"])

    return docs.select("text").mapInArrow(
        index, "entry long not null, node long not null, n long not null")


def can_be_similar(one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar by the bins of their tokens, row by row.

    Sets share at most the smaller count of each bin; a full bin tells nothing.
    """
    def sums(counts: np.ndarray) -> np.ndarray:
        narrow = counts.shape[1] <= BINS  # 255 in each of 256 bins fit in 16 bits
        return counts.sum(1, dtype=np.uint16 if narrow else np.uint32).astype(np.int64)

    shared = sums(np.minimum(one, two))
    total = sums(one) + sums(two)
    full = (one == 255).any(-1) | (two == 255).any(1)
    return full | (100 * shared >= percent * (total - shared))


def bin_matrix(bins: pa.Array, width: int) -> np.ndarray:
    """The counts of each set in ``width`` bins; those of more bins are summed, up to 255."""
    widths = pc.binary_length(bins).to_numpy()
    matrix = np.empty((len(bins), width), np.uint8)
    for own in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == own)
        counts = np.frombuffer(b"".join(bins.take(pa.array(rows)).to_pylist()), np.uint8)
        if own > width:
            counts = np.minimum(counts.reshape(-1, own // width).sum(1, dtype=np.uint16), 255)
        matrix[rows] = counts.reshape(-1, width)
    return matrix


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar by the bins of their tokens."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch.column("one"), batch.column("two")
            widths = pc.min_element_wise(pc.binary_length(one), pc.binary_length(two)).to_numpy()
            keep = np.zeros(len(batch), bool)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                keep[rows] = can_be_similar(*(bin_matrix(bins.take(pa.array(rows)), width)
                                              for bins in (one, two)), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    one, two = (nodes.select(F.col("node").alias(node), F.col("bins").alias(name))
                for node, name in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(
        bound, "a long, b long")


def _token_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The token sets of the documents in ``wanted``: columns node and tokens.

    A bitmap of the wanted ids, of fixed size, tells each task which texts to
    read, so the other texts stay where they are.  A few more texts than wanted
    pass it, and all do once most bits are set.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_BITS)) + 1
    parts = wanted.select(place.alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    bits = np.zeros((WANTED_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("place").to_numpy() - 1
                yield batch.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))

        for _, texts in text_slices(chosen()):
            sets = token_sets(texts, size)
            yield pa.record_batch([pa.array([set_key(tokens) for tokens in sets], pa.int64()),
                                   pa.array([packed_tokens(tokens) for tokens in sets],
                                            pa.binary())], names=["node", "tokens"])

    return docs.select("text", place.alias("place")).mapInArrow(
        read, "node long, tokens binary").dropDuplicates(["node"])


def _lowest_keys() -> dict[str, Column]:
    """Aggregates for a group's leaders: its lowest node in each of ``LEADERS`` classes."""
    return {f"leader_{k}": F.min(F.when(F.pmod("node", F.lit(LEADERS)) == k, F.col("node")))
            for k in range(LEADERS)}


def _is_leader() -> Column:
    return F.coalesce(F.col("node").isin(*map(F.col, _lowest_keys())), F.lit(False))


def _places(entries: DataFrame) -> DataFrame:
    """The members of each index entry with two or more: entry, node, n and leader.

    Entries of the same members count once.  The leaders are the members of lowest
    key in each of ``LEADERS`` classes, so entries of the same near copies agree on
    them.  Members stay rows, however many an entry has.
    """
    leaders = _lowest_keys()
    groups = entries.groupBy("entry").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("digest"),
        *(key.alias(name) for name, key in leaders.items())).where(
            "members > 1").groupBy("members", "digest", *leaders).agg(F.min("entry").alias("entry"))
    return entries.join(groups, "entry").select(
        "entry", "node", "n", _is_leader().alias("leader"))


def _blocks(places: DataFrame, labels: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Members to compare with each other, in cells of bounded size.

    ``places`` are the members of entries or groups.  Most of a large one is one
    component by now.  That component and the other members are dealt into blocks
    whose weights sum to about ``limit``, and each cell holds two blocks, at least one
    of them of the others.  An entry or group of less weight is one cell.  Adds label,
    block, first and second (the cell's blocks).
    """
    rows = places.join(labels, "node", "left").select(
        "entry", "node", "n", F.coalesce("component", "node").alias("label"))
    sizes = rows.groupBy("entry", "label").agg(F.sum(weight).alias("n")).groupBy("entry").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"),
        F.when(F.sum("n") > limit, F.ceil(F.max("n") / limit)).otherwise(0).alias("main_blocks"),
        F.ceil((F.sum("n") - F.max("n")) / limit).alias("blocks")).where("blocks > 0")
    is_main = (F.col("label") == F.col("main")) & (F.col("main_blocks") > 0)
    block = F.when(is_main, F.col("blocks") + F.pmod(
        F.xxhash64("node"), F.greatest("main_blocks", F.lit(1)))).otherwise(
            F.pmod(F.xxhash64("node"), F.col("blocks")))
    # A block of the main component meets the others' blocks, any other block meets all.
    met = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1 + F.when(is_main, 0).otherwise(
        F.col("main_blocks")))
    return rows.join(sizes, "entry").withColumn("block", block).withColumn(
        "met", F.explode(met)).select(
            "entry", "node", "n", "label", "block", F.least("block", "met").alias("first"),
            F.greatest("block", "met").alias("second"))


def connecting_pairs(n: np.ndarray, label: np.ndarray, block: np.ndarray, percent: int,
                     near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of near members that connect all labels which near members connect.

    Members come by size ``n``; ``near(k, others)`` tells which others are near
    member ``k``.  Members of two blocks are compared across the blocks only.  There
    are fewer pairs than labels, however many members are near each other.
    """
    label, pairs = label.copy(), []
    across = block.min() != block.max()
    ends = np.searchsorted(n, n * 100 // percent, "right")
    for k, end in enumerate(ends.tolist()):
        apart = label[k + 1:end] != label[k]
        if across:
            apart &= block[k + 1:end] != block[k]
        others = np.flatnonzero(apart) + k + 1
        if len(others):
            others = others[near(k, others)]
        if len(others):
            merged, first = np.unique(label[others], return_index=True)
            pairs += [(k, other) for other in others[first].tolist()]
            label[np.isin(label, merged)] = label[k]
    return pairs


def _pair_batch(node: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.sort(node[np.array(pairs, np.int64).reshape(-1, 2)], axis=1)
    return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _near_by_bins(bins: pa.Array, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which later members can be similar to a member; they come by size."""
    widths = pc.binary_length(bins).to_numpy()
    starts = {width: int(np.searchsorted(widths, width)) for width in np.unique(widths).tolist()}
    counts = {width: bin_matrix(bins.slice(start), width) for width, start in starts.items()}

    def near(k: int, others: np.ndarray) -> np.ndarray:
        start, own = starts[int(widths[k])], counts[int(widths[k])]
        return can_be_similar(own[k - start:k - start + 1], own[others - start], percent)

    return near


def _possible_between(places: DataFrame, labels: DataFrame, nodes: DataFrame,
                      percent: int) -> DataFrame:
    """Pairs that connect the labels in an entry whose members can be similar by their bins."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                n, node, label, block = (np.array(members.values.field(k)) for k in range(4))
                order = np.argsort(n, kind="stable")
                n, node, label, block = (x[order] for x in (n, node, label, block))
                near = _near_by_bins(members.values.field(4).take(pa.array(order)), percent)
                yield _pair_batch(node, connecting_pairs(n, label, block, percent, near))

    cells = _blocks(places, labels, F.lit(1), BLOCK).join(
        nodes.select("node", "bins"), "node").groupBy("entry", "first", "second").agg(
            F.collect_list(F.struct("n", "node", "label", "block", "bins")).alias("members"))
    return cells.where(F.size("members") > 1).select("members").mapInArrow(
        pair, "a long, b long").distinct()


def _similar(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect the similar members of each cell, compared token by token."""
    def compare(members: pa.Table) -> pa.Table:
        members = members.sort_by("n")
        n, node, label, block = (members.column(name).to_numpy()
                                 for name in ("n", "node", "label", "block"))
        _, tokens = np.unique(unpacked_tokens(*members.column("tokens").to_pylist()),
                              return_inverse=True)
        parts = np.split(tokens, np.cumsum(n)[:-1])
        own = np.zeros(len(tokens), bool)

        def near(k: int, others: np.ndarray) -> np.ndarray:
            own[parts[k]] = True
            found = own[np.concatenate([parts[other] for other in others.tolist()])]
            own[parts[k]] = False
            starts = np.cumsum(n[others]) - n[others]
            shared = np.add.reduceat(found, starts, dtype=np.int64)
            return 100 * shared >= percent * (n[k] + n[others] - shared)

        return pa.Table.from_batches(
            [_pair_batch(node, connecting_pairs(n, label, block, percent, near))])

    return checkpointed(cells.join(sets, "node").groupBy("entry", "first", "second").applyInArrow(
        compare, "a long, b long"))


def _links(docs: DataFrame, groups: DataFrame, nodes: DataFrame, size: int,
           percent: int) -> DataFrame:
    """Pairs of similar sets that connect all that are linked within the groups.

    A group of many tokens is dealt into blocks.  Each is compared with itself and the
    group's leaders, then with the blocks of what is not connected yet.
    """
    members = groups.join(nodes, "node").select(
        F.col("component").alias("entry"), "node", "n", "doc_id")
    sets = checkpointed(_token_sets(docs, members, size))
    sizes = members.groupBy("entry").agg(
        F.ceil(F.sum("n") / BLOCK_TOKENS).alias("blocks"),
        *(key.alias(name) for name, key in _lowest_keys().items()))
    members = checkpointed(members.join(sizes, "entry").select(
        "entry", "node", "n", "blocks", _is_leader().alias("leader")))
    met = F.when(F.col("leader"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
                 ).otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("blocks"))))
    links = _similar(members.select(
        "entry", "node", "n", F.col("node").alias("label"), F.lit(0).alias("block"),
        F.explode(met).alias("first"), F.lit(0).alias("second")), sets, percent)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    return links.unionAll(_similar(
        _blocks(large, connected_components(links), F.col("n"), BLOCK_TOKENS), sets, percent))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id (unique, long) and text.  A document's set holds its
    distinct runs of ``size`` words, lower-cased in A to Z; fewer words count as
    one run.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links.  Null texts and texts without words have an empty set
    and link with nothing.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summary = checkpointed(_summarize(docs, size))
    frequent = (summary.where("bins is null").groupBy("key").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "key").limit(MOST_FREQUENT)
                .select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    members = summary.where("bins is not null")
    nodes = checkpointed(members.where("n > 0").groupBy(F.col("key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n").alias("n"),
        F.any_value("bins").alias("bins")))

    entries = _index(docs, np.sort(frequent), size, percent).repartition("entry").distinct()
    places = checkpointed(_places(entries))
    leaders = places.where("leader").select("entry", F.col("node").alias("head"),
                                            F.col("n").alias("head_n"))
    stars = places.join(leaders, "entry").where(
        (F.col("head") != F.col("node"))
        & (F.least("head_n", "n") * 100 >= F.greatest("head_n", "n") * percent)).select(
            F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b")).distinct()
    stars = checkpointed(_possible(stars, nodes, percent))

    groups = connected_components(stars)
    rest = checkpointed(_possible_between(places.where("not leader"), groups, nodes, percent))
    if not rest.isEmpty():
        groups = connected_components(stars.unionAll(rest))
    joined = connected_components(_links(docs, groups, nodes, size, percent))

    smallest = (nodes.join(joined, "node").groupBy("component").agg(
        F.min("doc_id").alias("component_id")))
    components = (nodes.join(joined, "node", "left").join(smallest, "component", "left")
                  .select(F.col("node").alias("key"),
                          F.coalesce("component_id", "doc_id").alias("component_id")))
    return members.join(components, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias(
            "component_id"))
