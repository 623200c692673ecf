"""Exact Jaccard join of documents on their word n-grams, by prefix trees.

All n-grams stand in one global order, common ones first. Two sets that are
similar enough must share one of their last (rarest) n-grams, so those find
the pairs to compare. A document is then compared with a block of others at
once: their ordered sets form a prefix tree, n-grams that they share are
counted once, and a subtree is left as soon as the n-grams remaining below
it can't reach the similarity.

The job keeps every link that matters to the components without writing all
pairs of a group of copies. Equal sets are one class. Within the classes that
share an n-gram, each is first compared with one centre; only classes that
are still in different components are compared with each other. Small bitmaps
of the sets tell beforehand which pairs can't be similar, so most sets never move.
Large groups are compared block by block; a pair of blocks returns no more links
than join what it holds, and its pairs are never rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.counters import summed_counters
from rivulet.llm.storage import limit_batches, saved
from rivulet.llm.words import SHINGLE_WORDS, chunks, mix, shingle_sets
from rivulet.sources.tables import read_table

PERCENT = 75
#: Counters of the n-gram frequencies that set the global order.
COUNTERS = 1 << 18
#: Rarest n-grams that one task groups, and documents in one prefix tree.
KEYS_PER_GROUP, TREE_SETS = 200_000, 64
#: Slots of the filter for documents that are compared at all.
SLOTS = 1 << 22
#: Comparisons that one task call holds.
PAIRS_PER_GROUP = 500
#: Members up to which a group is compared by a join; larger ones are cut into blocks of about ``BLOCK``.
SMALL_GROUP, BLOCK = 16, 500
#: Members of blocks that one task call holds.
MEMBERS_PER_GROUP = 1000


def _class_of(found: np.ndarray) -> int:
    """A name for a set of n-grams; equal sets have equal names."""
    if not len(found):
        return 0
    odd = found * np.uint64(0xD6E8FEB86659FD93)
    return int(np.bitwise_xor.reduce(odd ^ (odd >> np.uint64(29))) ^ np.add.reduce(found * (found | np.uint64(1)))) >> 1


def bitmap_of(found: np.ndarray) -> bytes:
    """A set's n-grams as marks in two to four slots for each."""
    marks = np.zeros(64 << max(0, (len(found) - 1) >> 5).bit_length(), bool)
    marks[(found & np.uint64(len(marks) - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def most_shared(a: bytes, a_size: int, b: bytes, b_size: int) -> int:
    """The size that the intersection of two sets can't exceed: each mark that only one has is an n-gram that the other lacks."""
    slots = min(len(a), len(b)) // 8
    x, y = (np.bitwise_or.reduce(np.frombuffer(marks, np.uint64).reshape(-1, slots)) for marks in (a, b))
    return min(a_size - int(np.bitwise_count(x & ~y).sum()), b_size - int(np.bitwise_count(y & ~x).sum()))


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def _profile(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].tolist(), length))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "class": [_class_of(x) for x in sets], "size": [len(x) for x in sets], "bitmap": [bitmap_of(x) for x in sets]})

    return run


def _may_be_similar(percent: int):
    def run(a: pd.Series, a_size: pd.Series, b: pd.Series, b_size: pd.Series) -> pd.Series:
        most = np.array([most_shared(*pair) for pair in zip(a, a_size, b, b_size)], np.int64)
        return pd.Series(most * (100 + percent) >= percent * (a_size + b_size).to_numpy(np.int64))

    return F.pandas_udf(run, "boolean")


def ngram_frequencies(docs: DataFrame, length: int = SHINGLE_WORDS) -> np.ndarray:
    """How many documents hold the n-grams of each of ``COUNTERS`` hash classes; a table of fixed size."""

    def slots(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        texts = batch["text"].tolist()
        for start, end in chunks(texts):
            yield np.concatenate([_counter(found) for found in shingle_sets(texts[start:end], length)])

    return np.minimum(summed_counters(docs.select("text"), COUNTERS, slots), 2**31 - 1).astype(np.int32)


def in_order(found: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """A sorted set in the global order: by falling frequency, then by hash."""
    return found[np.argsort(-frequencies[_counter(found)], kind="stable")]


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


_STAR = np.dtype([("key", "<i8"), ("centre", "<i8"), ("node", "<i8"), ("place", "<i4")])
_STAR_FORM = "key long, centre long, node long, place int"
_KEYS_FORM = "grp long, keys binary, owners binary, places binary, classes binary, stars binary"


def _stars(keys: np.ndarray, nodes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the first node of each key is, and a row for every node of a shared key beside the first, its centre."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
    order, keys, nodes = order[new], keys[new], nodes[new]
    starts = _first_of_runs(keys)
    lengths = np.diff(np.append(starts, len(keys)))
    shared = np.flatnonzero(np.repeat(lengths > 1, lengths))
    found = np.empty(len(shared), _STAR)
    found["key"], found["node"], found["place"] = keys[shared].view(np.int64), nodes[shared], places[order[shared]]
    found["centre"] = nodes[np.repeat(starts, lengths)[shared]]
    return order[starts], found


def _rare_keys(length: int, percent: int, frequencies, groups: int):
    """Rarest n-grams of every document for the tasks that own them, each once per batch; those shared within the batch are joined here.

    A key is named by its task and 32 of its bits, here and there alike. A rare coincidence only adds a pair to compare.
    """

    def flush(held: list) -> pd.DataFrame:
        owners = np.repeat(np.arange(len(held)), [len(keys) for keys, *_ in held])
        keys = np.concatenate([keys for keys, *_ in held])
        places = np.concatenate([np.arange(size - len(keys), size, dtype=np.int32) for keys, size, _ in held])
        classes = np.array([name for *_, name in held], np.int64)
        keys = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32) << np.uint64(32)) | (keys & np.uint64(2**32 - 1))
        firsts, found = _stars(keys, classes[owners], places)
        keys, owners, places = keys[firsts], owners[firsts], places[firsts]
        cuts = np.searchsorted(keys >> np.uint64(32), np.arange(groups + 1, dtype=np.uint64))
        rows = []
        for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                known, local = np.unique(owners[a:b], return_inverse=True)
                rows.append((number, keys[a:b].astype(np.uint32).tobytes(), local.astype(np.uint32).tobytes(), places[a:b].tobytes(), classes[known].tobytes(), None))
        for at in range(0, len(found), KEYS_PER_GROUP // 10):
            # What is joined already may go to any task; names of nodes are hashes and spread it evenly.
            rows.append((int(found["node"][at]) % groups, None, None, None, None, found[at : at + KEYS_PER_GROUP // 10].tobytes()))
        return pd.DataFrame(rows, columns=["grp", "keys", "owners", "places", "classes", "stars"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        order, held, count = frequencies.value, [], 0
        for batch in batches:
            for found in shingle_sets(batch["text"].tolist(), length):
                if size := len(found):
                    rare = size - -(-size * percent // 100) + 1
                    held.append((in_order(found, order)[size - rare :], size, _class_of(found)))
                    count += rare
            if count > 2 * KEYS_PER_GROUP:
                yield flush(held)
                held, count = [], 0
        if held:
            yield flush(held)

    return run


def _join_group(group: pd.DataFrame) -> pd.DataFrame:
    """Join the keys that one task owns; its even share of what was joined before passes through."""
    stars, asked = [np.frombuffer(x, _STAR) for x in group["stars"].dropna()], group.dropna(subset=["keys"])
    if len(asked):
        read = lambda name, kind: [np.frombuffer(x, kind) for x in asked[name]]
        nodes = np.concatenate([classes[owners] for classes, owners in zip(read("classes", np.int64), read("owners", np.uint32))])
        keys = np.concatenate(read("keys", np.uint32)).astype(np.uint64) | np.uint64(int(group["grp"].iloc[0]) << 32)
        stars.append(_stars(keys, nodes, np.concatenate(read("places", np.int32)))[1])
    return pd.DataFrame(np.concatenate(stars))


def tree_overlaps(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> dict[int, int]:
    """Which ``sets`` are similar enough to ``probe``, with the size of their intersection.

    All are in the global order. ``sets`` are walked as a prefix tree: ``depth``
    n-grams are common to the members of a subtree and hold ``overlap`` of the probe's.
    """
    ordered = np.sort(probe)
    inside = []
    for found in sets:
        at = np.minimum(np.searchsorted(ordered, found), len(ordered) - 1)
        inside.append(ordered[at] == found)
    needed = [-(-percent * (len(found) + len(probe)) // (100 + percent)) for found in sets]
    result: dict[int, int] = {}
    subtrees = [(list(range(len(sets))), 0, 0)]
    while subtrees:
        members, depth, overlap = subtrees.pop()
        left = len(probe) - overlap
        members = [m for m in members if overlap + min(left, len(sets[m]) - depth) >= needed[m]]
        if not members:
            continue
        first = sets[members[0]]
        shared = len(first)
        for m in members[1:]:
            end = min(shared, len(sets[m]))
            differ = np.flatnonzero(first[depth:end] != sets[m][depth:end])
            shared = depth + int(differ[0]) if len(differ) else end
        overlap += int(np.count_nonzero(inside[members[0]][depth:shared]))
        children: dict[int, list[int]] = {}
        for m in members:
            if len(sets[m]) > shared:
                children.setdefault(int(sets[m][shared]), []).append(m)
            elif overlap >= needed[m]:
                result[m] = overlap
        subtrees += [(below, shared, overlap) for below in children.values()]
    return result


def _slots(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(SLOTS - 1)).astype(np.int64)


def _taken_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"slot": np.unique(_slots(batch["doc_id"].to_numpy()))})


def _ordered_sets(length: int, frequencies, needed):
    """The ordered sets of the documents that are to be compared, and of the few that share a slot with them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"][needed.value[_slots(batch["doc_id"].to_numpy())]].tolist()
            sets = list(shingle_sets(texts, length))
            yield pd.DataFrame({"node": [_class_of(x) for x in sets], "ngrams": [in_order(x, frequencies.value).tobytes() for x in sets]})

    return run


def _compare(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (a, _), block in group.groupby(["a", "block"]):
            sets = [np.frombuffer(x, np.uint64) for x in block["ngrams"]]
            nodes = block["node"].tolist()
            if a not in nodes:
                continue
            others = [i for i, node in enumerate(nodes) if node != a]
            found += [(a, nodes[others[i]]) for i in tree_overlaps(sets[nodes.index(a)], [sets[i] for i in others], percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough. A much-compared ``a`` has many blocks of about ``TREE_SETS`` others."""
    groups = pairs.count() // PAIRS_PER_GROUP + 1
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
    placed = pairs.join(blocks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    probes = placed.select("a", "block").distinct().select("a", "block", F.col("a").alias("node"))
    rows = placed.select("a", "block", F.col("b").alias("node")).unionByName(probes).join(sets, "node")
    rows = rows.withColumn("grp", F.pmod(F.xxhash64("a", "block"), F.lit(groups)))
    return rows.groupBy("grp").applyInPandas(_compare(percent), "a long, b long")


_CELL = ["key", "low", "high"]
_MEMBER_FORM = "key long, low int, high int, block int, node long, place int, size int, shared long, component long, bitmap binary, rarer array<long>"


def _marks(lists: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each list, one for every value that several lists hold."""
    values, at, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    marks = np.zeros((len(lists), np.count_nonzero(times > 1) // 64 * 64 + 64), bool)
    held = times[at] > 1
    marks[np.repeat(np.arange(len(lists)), [len(x) for x in lists])[held], (np.cumsum(times > 1) - 1)[at[held]]] = True
    return np.packbits(marks, axis=1).view(np.uint64)


def _partners(cell: pd.DataFrame, parts: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For members of two blocks, the later ones that may be similar enough and are in another of ``parts``, which may change meanwhile.

    Two members that meet in several groups are partners only in that of the rarest n-gram.
    """
    place, size, shared, block = (cell[name].to_numpy(np.int64) for name in ("place", "size", "shared", "block"))
    bitmaps = [np.frombuffer(marks, np.uint64) for marks in cell["bitmap"]]
    slots, within = np.array([len(marks) for marks in bitmaps]), cell["low"].iloc[0] == cell["high"].iloc[0]
    rarer = _marks([np.asarray(keys, np.int64) for keys in cell["rarer"]])
    folded = {n: np.array([np.bitwise_or.reduce(x.reshape(-1, n)) if len(x) >= n else np.zeros(n, np.uint64) for x in bitmaps]) for n in np.unique(slots)}
    for i in range(len(cell) - 1):
        both, largest = size[i] + size[i + 1 :], np.maximum(size[i], size[i + 1 :])
        needed = -(-both * percent // (100 + percent))
        fits = (parts[i + 1 :] != parts[i]) & (within | (block[i + 1 :] != block[i])) & ((both - largest) * 100 >= largest * percent)
        fits &= (needed + (-largest * percent // 100) < np.minimum(shared[i], shared[i + 1 :])) & (1 + np.minimum(place[i], place[i + 1 :]) >= needed)
        others = np.flatnonzero(fits) + i + 1
        others = others[~(rarer[others] & rarer[i]).any(axis=1)]
        for n in np.unique(np.minimum(slots[others], slots[i])):
            at = others[np.minimum(slots[others], slots[i]) == n]
            x, y = folded[n][i], folded[n][at]
            most = np.minimum(size[i] - np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64), size[at] - np.bitwise_count(y & ~x).sum(axis=1, dtype=np.int64))
            if len(at := at[most >= needed[at - i - 1]]):
                yield i, at


def _comparable(percent: int):
    """Members of blocks that may be similar enough to one of another component."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in group.groupby(_CELL):
            kept = np.zeros(len(cell), bool)
            for i, others in _partners(cell, cell["component"].to_numpy(), percent):
                kept[i] = kept[others] = True
            found.append(cell[kept])
        return pd.concat(found).drop(columns="grp")

    return run


def _joining_links(percent: int):
    """Links between members of blocks, of which each joins two components."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in group.groupby(_CELL):
            sets, nodes, parts = [np.frombuffer(x, np.uint64) for x in cell["ngrams"]], cell["node"].to_numpy(), cell["component"].to_numpy(copy=True)
            for i, others in _partners(cell, parts, percent):
                while len(others := others[parts[others] != parts[i]]):
                    tried, others = others[:TREE_SETS], others[TREE_SETS:]
                    for j in tried[list(tree_overlaps(sets[i], [sets[j] for j in tried], percent))]:
                        if parts[i] != parts[j]:
                            found.append((nodes[i], nodes[j]))
                            parts[parts == parts[j]] = parts[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of large groups, once for every pair of blocks ``(low, high)`` that theirs is in."""
    blocks = F.ceil(F.col("many") / BLOCK).cast("int")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def _with_rarer(members: DataFrame) -> DataFrame:
    """Add the keys of each member's groups that are rarer than the key of the row."""
    held = members.groupBy("node").agg(F.collect_list(F.struct("place", "key")).alias("held"))
    rarer = F.expr("transform(filter(held, h -> h.place > place), h -> h.key)")
    return members.where(F.col("many") > SMALL_GROUP).join(held, "node").withColumn("rarer", rarer).drop("held")


def _by_blocks(members: DataFrame, count: int, run, form: str) -> DataFrame:
    """Apply ``run`` to ``count`` members with all of a pair of blocks together."""
    grp = F.pmod(F.xxhash64(*_CELL), F.lit(count // MEMBERS_PER_GROUP + 1))
    return members.withColumn("grp", grp).groupBy("grp").applyInPandas(run, form)


def ngram_components(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when their sets of distinct ``length``-word n-grams have a
    Jaccard similarity of at least ``percent`` / 100; components are whatever links
    reach, named by their smallest ``doc_id``. A text of fewer words is one n-gram.
    Null texts and texts without words have no n-gram and are alone. Repeated rows
    are returned as often as they come; rows with a null id link nothing and have a
    null component. Further columns are ignored. No rows give no rows.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    profile = saved(docs.mapInPandas(_profile(length), "doc_id long, class long, size int, bitmap binary"), "ngram-profile")
    frequencies = spark.sparkContext.broadcast(ngram_frequencies(known, length))
    keys = profile.agg(F.sum(F.col("size") * (100 - percent) / 100 + 1)).first()[0] or 0
    groups = int(keys // KEYS_PER_GROUP) + 1
    rare = known.select("text").mapInPandas(_rare_keys(length, percent, frequencies, groups), _KEYS_FORM)
    stars = saved(rare.groupBy("grp").applyInPandas(_join_group, _STAR_FORM), "ngram-stars")

    classes = profile.where("size > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("bitmap").alias("bitmap"))
    nodes = stars.groupBy("node").agg(F.count("*").alias("shared")).join(classes.withColumnRenamed("class", "node"), "node")
    nodes = saved(nodes.select("node", "size", "shared", "doc_id", "bitmap"), "ngram-nodes")

    def ends_of(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("node"))

    def sets_of(ends: DataFrame) -> DataFrame:
        needed = np.zeros(SLOTS, bool)
        slots = nodes.join(ends.distinct(), "node", "left_semi").select("doc_id").mapInPandas(_taken_slots, "slot int").distinct()
        needed[slots.toPandas()["slot"].to_numpy(np.int64)] = True
        run = _ordered_sets(length, frequencies, spark.sparkContext.broadcast(needed))
        return saved(known.mapInPandas(run, "node long, ngrams binary"), "ngram-sets")

    def plausible(pairs: DataFrame) -> DataFrame:
        end = lambda name: nodes.select(F.col("node").alias(name), F.col("bitmap").alias(f"{name}_bitmap"), F.col("size").alias(f"{name}_size"))
        fits = _may_be_similar(percent)("a_bitmap", "a_size", "b_bitmap", "b_size")
        return pairs.join(end("a"), "a").join(end("b"), "b").where(fits).select(pairs.columns)

    # Similar sets differ little in size, and whichever ends its rare n-grams first shares enough of them to make up
    # for what is left; neither shares more than it shares with all documents.
    both, most = "(x.size + y.size)", "greatest(x.size, y.size)"
    similar = f"""least(x.size, y.size) * 100 >= {most} * {percent}
        and ceil({both} * {percent} / {100 + percent}) - ceil({most} * {percent} / 100) < least(x.shared, y.shared)"""

    # First each class against the centre with which it shares most, then against its other centres that this leaves apart.
    pairs = stars.where("centre <> node").groupBy("centre", "node").count().alias("p")
    pairs = pairs.join(nodes.alias("x"), F.expr("p.centre = x.node")).join(nodes.alias("y"), F.expr("p.node = y.node")).where(similar)
    pairs = saved(plausible(pairs.select(F.col("p.centre").alias("a"), F.col("p.node").alias("b"), "count")), "ngram-pairs")
    sets = sets_of(ends_of(pairs))
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")
    links = saved(_links(best, sets, percent), "ngram-links")
    roots = saved(connected_components(links), "ngram-roots")
    for one_each in (True, False):  # between two components one comparison mostly settles it
        root = lambda end: roots.select(F.col("node").alias(end), F.col("component").alias(f"{end}_root"))
        apart = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
        apart = apart.withColumns({"p": F.coalesce("a_root", "a"), "q": F.coalesce("b_root", "b")}).where("p <> q")
        if one_each:
            apart = apart.groupBy(F.least("p", "q"), F.greatest("p", "q")).agg(F.max_by(F.struct("a", "b"), F.struct("count", "a", "b")).alias("pair")).select("pair.*")
        links = saved(links.unionByName(_links(saved(apart.select("a", "b"), "ngram-apart"), sets, percent)), "ngram-links")
        roots = saved(connected_components(links), "ngram-roots")

    # Then what shares a rare n-gram and is still in different components, as no centre stands for it. The rarest
    # n-gram that two sets have in common, at least, leaves room for enough common ones before it.
    reach = f"(1 + least(x.place, y.place)) * {100 + percent} >= {both} * {percent}"
    component = F.coalesce("component", "node").alias("component")
    members = stars.select("key", "node", "place").join(nodes.join(roots, "node", "left").select("node", "size", "shared", component), "node")
    unsettled = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    members = saved(members.join(unsettled, "key").dropDuplicates(["key", "node"]), "ngram-unsettled")
    # A shared passage gives many keys with the same members. One stands for all: the rarest, which allows the most links.
    alike = members.groupBy("key").agg(F.bit_xor(F.xxhash64("node")).alias("who"), F.count("*").alias("many"), F.max("place").alias("place"))
    alike = alike.groupBy("who", "many").agg(F.max_by("key", F.struct("place", "key")).alias("key")).select("key", "many")
    members = saved(members.join(alike, "key"), "ngram-groups")
    small = members.where(F.col("many") <= SMALL_GROUP)
    rest = small.alias("x").join(small.alias("y"), F.expr(f"x.key = y.key and x.component < y.component and {similar} and {reach}"))
    rest = saved(plausible(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()), "ngram-other-pairs")
    large = _in_blocks(_with_rarer(members)).join(nodes.select("node", "bitmap"), "node")
    large = saved(large.select(*[part.split()[0] for part in _MEMBER_FORM.split(", ")]), "ngram-blocks")
    large = saved(_by_blocks(large, large.count(), _comparable(percent), _MEMBER_FORM), "ngram-comparable")
    if not (rest.isEmpty() and large.isEmpty()):
        sets = sets_of(ends_of(rest).unionByName(large.select("node")))
        joined = _by_blocks(large.join(sets, "node"), large.count(), _joining_links(percent), "a long, b long")
        more = saved(_links(rest, sets, percent).unionByName(joined), "ngram-other-links")
        if not more.isEmpty():
            roots = connected_components(links.unionByName(more))

    named = classes.join(roots, F.col("class") == F.col("node"), "left").select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = profile.join(named.join(names, "component").select("class", "component_id"), "class", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by their five-word n-grams."""
    return ngram_components(read_table(spark, folder, "documents"))
