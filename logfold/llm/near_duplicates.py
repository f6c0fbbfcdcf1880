"""Link documents whose word n-grams are nearly the same, by prefix filters under several orders.

Two sets with a Jaccard similarity of at least 0.8 share one of the first 20 %
of their tokens, plus one, under any order of all tokens. The first order puts
frequent n-grams last, so prefixes consist of rare ones. Documents meet at the
prefix tokens they share under it; a pair must then share prefix tokens under
two more orders before its whole sets are compared.

How frequent an n-gram is comes from counts over all documents, in a table of
fixed size that n-grams share.

Only components are wanted, so not every pair of a large group is made. At each
token all documents are first compared with one of them, then with a few others
of about their length, and those not yet in their group with some more. Which others depends on one of a few orders that all
tokens share, so documents with many tokens in common meet the same few again
and again, which adds no pairs. Pairs that still lie in different
components at some shared token follow; a pair within a component could add
nothing.

Documents with equal sets are one node from the start. Each node has a small
histogram of its tokens, and short marks of its prefix tokens under the other
two orders. Histograms can't differ by more than the sets do, so both rule out
most pairs that aren't similar before any text is sent. A node's text is then
sent once for each comparison, and once for every few comparisons if many others
are compared with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm import arrays
from logfold.operators.graph import component_labels
from logfold.operators.records import settled

WORDS = 5
PERCENT = 80
COUNTERS = 1 << 18
ADDED = 16
GROUPS = 16
BINS = 256
PROFILE = ("n", "bins", "second", "third")
SMALL = 1 << 20
NEIGHBOURS = (2, 16, 64)
NODE_ORDERS = 8
MEETING = ["token", "n", "node", "left", "centre_n", "centre", "centre_left"]
MORE_ORDERS = (0x51ED270B27D4EB4F, 0x2545F4914F6CDD1D)


def shingle_sets(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text in ascending order, and each text's first one."""
    data = arrays.LOWER[data]
    s, e, first = arrays.words(data, off, arrays.NOT_SPACE)
    hashes, counts = arrays.range_hashes(data, s, e), np.diff(first)
    grams = arrays.gram_hashes(hashes, WORDS)
    at = np.flatnonzero(np.arange(len(grams)) + WORDS <= np.repeat(first[1:], counts)[:len(grams)])
    owner, grams = np.repeat(np.arange(len(counts)), counts)[at], grams[at]
    for n in range(1, WORDS):  # a shorter text is one n-gram
        short = np.flatnonzero(counts == n)
        whole = np.zeros(len(short), np.uint64)
        for i in range(n):
            whole = arrays.mix(whole + hashes[first[short] + i] + np.uint64(n))
        owner, grams = np.append(owner, short), np.append(grams, whole)
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(off)))


def _node_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(arrays.mix(grams ^ np.uint64(MORE_ORDERS[0])))])
    return arrays.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def histograms(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each set: how many of its tokens fall into each bin, up to 255."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    at = owner * BINS + (arrays.mix(grams) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=n * BINS), 255).astype(np.uint8).reshape(n, BINS)


def prefix_size(n: np.ndarray) -> np.ndarray:
    return n - (n * PERCENT + 99) // 100 + 1


def _column(rows: pa.RecordBatch, name: str) -> pa.Array:
    return rows.column(rows.schema.get_field_index(name))


def _prefix_marks(grams: np.ndarray, first: np.ndarray, order: int) -> list[bytes]:
    """For each set, its first tokens under the order that `order` stands for, as 16-bit marks."""
    key = arrays.mix(grams ^ np.uint64(order))
    n = np.diff(first)
    sorted_keys = key[np.lexsort((key, np.repeat(np.arange(len(n)), n)))]
    off = arrays.offsets(np.where(n > 0, prefix_size(n), 0))
    marks = sorted_keys[arrays.spread(first[:-1], np.diff(off))].astype("<u2")  # the low bits, which say nothing of the place
    return [marks[x:y].tobytes() for x, y in zip(off[:-1], off[1:], strict=True)]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for the task with its counts of n-grams."""
    names, none = ["doc_id", "node", "n", "bins", "second", "third", "counts"], lambda t: pa.nulls(1, t)
    counts = np.zeros(COUNTERS, np.int64)
    for rows, data, off in arrays.text_slices(batches):
        grams, first = shingle_sets(data, off)
        counts += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([
            _column(rows, "doc_id"), pa.array(_node_ids(grams, first)), pa.array(np.diff(first)),
            pa.array([row.tobytes() for row in histograms(grams, first)], pa.binary()),
            *(pa.array(_prefix_marks(grams, first, x), pa.binary()) for x in MORE_ORDERS), pa.nulls(len(rows), pa.binary())], names=names)
    yield pa.RecordBatch.from_arrays([none(pa.int64()), none(pa.int64()), none(pa.int64()), *(none(pa.binary()) for _ in range(3)),
                                      pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())], names=names)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], names=["counts"])


def _ngram_counts(counts: DataFrame) -> np.ndarray:
    """The tasks' counts added up, a few tasks at a time."""
    while (tasks := counts.rdd.getNumPartitions()) > ADDED:
        counts = counts.coalesce(-(-tasks // ADDED)).mapInArrow(_added, "counts binary").checkpoint()
    return sum((np.frombuffer(zlib.decompress(x.counts), np.int64) for x in counts.toLocalIterator()), np.zeros(COUNTERS, np.int64))


def _prefixes(counts: np.ndarray) -> Callable:
    """Each set's first tokens in the order of `counts`, with rare ones first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, off in arrays.text_slices(batches):
            grams, first = shingle_sets(data, off)
            node, n = _node_ids(grams, first), np.diff(first)
            once = np.zeros(len(n), bool)  # equal sets of a slice send their tokens once
            once[np.unique(node, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((arrays.mix(grams), counts[(grams % np.uint64(COUNTERS)).astype(np.int64)], owner))
            place = arrays.spread(first[:-1], np.where(once & (n > 0), prefix_size(n), 0))
            use = order[place]
            yield pa.RecordBatch.from_arrays([pa.array(grams[use].view(np.int64)), pa.array(n[owner[use]]), pa.array(node[owner[use]]),
                                              pa.array(n[owner[use]] - place + first[owner[use]])], names=["token", "n", "node", "left"])
    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of tokens that several nodes have, with the token's first node. Rows come sorted by token, n and node."""
    last: list | None = None  # the latest row, and what its token's first row has
    for batch in batches:
        if not len(batch):
            continue
        rows = [batch.column(i).to_numpy() for i in range(4)]  # token, n, node, left
        token, node = rows[0], rows[2]
        before = np.concatenate([[last[0][0] if last else ~token[0]], token[:-1]])
        new = token != before
        start = np.maximum.accumulate(np.where(new, np.arange(len(token)), -1))
        centre = [np.where(start < 0, last[1][i] if last else 0, rows[i][start]) for i in (1, 2, 3)]
        other = np.flatnonzero((node != centre[1]) & (new | (node != np.concatenate([[last[0][2] if last else 0], node[:-1]]))))
        yield pa.RecordBatch.from_arrays([pa.array(x[other]) for x in (*rows, *centre)], names=MEETING)
        last = [[x[-1] for x in rows], [None, *(x[-1] for x in centre)]]


def _neighbours(ahead: int) -> Callable:
    """Pairs of consecutive nodes of a token, up to `ahead` apart, that are in different components.

    Rows come sorted by token. Pairs that can't be similar if this token is the
    first they share are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, node, label, n, left = (batch.column(i).to_numpy() for i in range(5))
            for by in range(1, min(ahead, len(batch) - 1) + 1):
                near = (100 + PERCENT) * np.minimum(left[by:], left[:-by]) >= PERCENT * (n[by:] + n[:-by])
                i = np.flatnonzero((token[by:] == token[:-by]) & (label[by:] != label[:-by]) & near)
                pair = np.sort(np.stack([node[i], node[i + by]]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], names=["a", "b"])
    return run


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar by their histograms and share first tokens under both other orders.

    Rows come in the order of `_side_by_side`.
    """
    n, bins, whole_marks = np.zeros(1, np.int64), np.zeros((1, BINS), np.int16), [b"", b""]  # the latest own row goes ahead of each batch
    for rows in batches:
        if not len(rows):
            continue
        own = np.append(True, _column(rows, "b").is_null().to_numpy(zero_copy_only=False))
        n = np.append(n, _column(rows, "n").to_numpy())
        new = np.frombuffer(b"".join(_column(rows, "bins").to_pylist()), np.uint8).reshape(-1, BINS)
        bins = np.concatenate([bins, new.astype(np.int16)])
        whole = np.maximum.accumulate(np.where(own, np.arange(len(own)), 0))
        apart = np.abs(bins - bins[whole]).sum(axis=1, dtype=np.int64)  # at most the tokens that only one set has
        near = ~own & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + n[whole]))
        marks = [_column(rows, x) for x in ("second", "third")]
        at = lambda i: whole_marks if i == 0 else [x[i - 1].as_py() for x in marks]
        for i in np.flatnonzero(near):
            near[i] = all(np.isin(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2")).any() for x, y in zip(at(i), at(whole[i]), strict=True))
        yield rows.select(["a", "b"]).filter(pa.array(near[1:]))
        n, bins, whole_marks = n[whole[-1:]], bins[whole[-1:]], at(whole[-1])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that are similar. Rows come in the order of `_side_by_side`."""
    a, whole = None, None
    for rows, data, off in arrays.text_slices(batches):
        grams, first = shingle_sets(data, off)
        left, right = _column(rows, "a").to_numpy(), _column(rows, "b")
        own, right = right.is_null().to_numpy(zero_copy_only=False), right.fill_null(0).to_numpy()
        similar = []
        for i in range(len(rows)):
            tokens = grams[first[i]:first[i + 1]]
            if own[i]:
                a, whole = left[i], tokens
                continue
            if a != left[i]:
                raise ValueError("a document's text is missing among its comparisons")
            both = len(np.intersect1d(whole, tokens, assume_unique=True))
            if 100 * both >= PERCENT * (len(whole) + len(tokens) - both):
                similar.append(i)
        yield pa.RecordBatch.from_arrays([pa.array(left[similar]), pa.array(right[similar])], names=["a", "b"])


def _side_by_side(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """The columns of each pair's `b`, sorted by `a`, whose own row (without `b`) comes ahead of its partners'.

    Up to SMALL pairs of two numbers are sent to the nodes, whose texts are then
    shuffled for their pairs only; more pairs meet the nodes in a shuffle.
    """
    sent = F.broadcast if pairs.count() <= SMALL else lambda x: x
    group = F.pmod("b", F.lit(GROUPS)).cast("int").alias("group")
    partners = nodes.join(sent(pairs), F.col("b") == F.col("node")).select("a", "b", group, *columns)
    own = nodes.join(sent(pairs.select("a", group).distinct()), F.col("a") == F.col("node")).select(
        "a", F.lit(None).cast("bigint").alias("b"), "group", *columns)
    return (partners.unionByName(own).repartition("a", "group").sortWithinPartitions("a", "group", F.col("b").asc_nulls_first())
            .select("a", "b", *columns))


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes that are linked. nodes: node, doc_id and profile of each node."""
    pairs = _side_by_side(pairs.checkpoint(), nodes, *PROFILE).mapInArrow(_maybe_similar, "a bigint, b bigint").checkpoint()
    compared = nodes.select("node", "doc_id").join(pairs.select("a").union(pairs.select("b")).distinct(), F.col("node") == F.col("a"), "left_semi").checkpoint()
    few = F.broadcast(compared) if compared.count() <= SMALL else compared
    return _side_by_side(pairs, texts.join(few, "doc_id").select("node", "text"), "text").mapInArrow(_compare, "a bigint, b bigint").checkpoint()


def _merged(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """node and label of all nodes with a link, after more links. Known components stand in for their nodes."""
    for side in ("a", "b") if labels else ():
        links = (links.join(labels.select(F.col("node").alias(side), "label"), side, "left")
                 .withColumn(side, F.coalesce("label", side)).drop("label"))
    edges = links.select(F.col("b").alias("node"), "a").unionByName(links.select(F.col("a").alias("node"), "a"))
    new = component_labels(edges, "node", "a")
    if not labels:
        return new
    renamed = new.select(F.col("node").alias("label"), F.col("label").alias("merged"))
    known = labels.join(renamed, "label", "left").select("node", F.coalesce("merged", "label").alias("label"))
    return settled(known.unionByName(new.join(labels, "node", "left_anti")))


def _in_several_components(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their labels, of tokens whose nodes aren't all in one component."""
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    return labelled.join(mixed, "token", "left_semi").checkpoint()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document n_shingles and component_id, the smallest doc_id that links lead to.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct five-word n-grams; a text of fewer
    words is one n-gram. Two documents are linked if the intersection has at least
    80 % of the union's size.

    A null or empty text has no n-grams and is linked with nothing. Rows with a
    null doc_id come back with a null component_id and link nothing. Rows that
    share a doc_id must have the same text. Other columns are not read. No rows
    give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    profile = texts.mapInArrow(_profile, "doc_id bigint, node bigint, n bigint, bins binary, second binary, third binary, counts binary").checkpoint()
    documents = profile.where("counts is null").select("doc_id", "node", "n")
    counts = _ngram_counts(profile.where("counts is not null").select("counts"))

    meetings = (texts.where(F.col("doc_id").isNotNull()).mapInArrow(_prefixes(counts), "token bigint, n bigint, node bigint, left bigint")
                .repartition("token").sortWithinPartitions("token", "n", "node")
                .mapInArrow(_meetings, ", ".join(f"{x} bigint" for x in MEETING)).checkpoint())
    nodes = (profile.where("doc_id is not null and n > 0").groupBy("node").agg(F.min(F.struct("doc_id", *PROFILE)).alias("first"))
             .select("node", "first.*").checkpoint())

    def near(*sides: tuple[str, str]) -> Column:
        """Whether two sets can be similar if a token is the first they share: what is left of each must hold the rest."""
        (n, left), (m, other_left) = sides
        return (100 + PERCENT) * F.least(left, other_left) >= PERCENT * (F.col(n) + F.col(m))
    compared = (meetings.where(near(("centre_n", "centre_left"), ("n", "left")))
                .select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct().checkpoint())
    labels = _merged(None, _similar(compared, nodes, texts))

    # where the first node isn't similar to all others, some more comparisons join most of a large group
    members = meetings.select("token", "node", "n", "left").union(meetings.select("token", "centre", "centre_n", "centre_left").distinct())
    for turn, ahead in enumerate(NEIGHBOURS):
        members = _in_several_components(members, labels)
        order = F.xxhash64(F.pmod("token", F.lit(NODE_ORDERS)), F.lit(turn), "node")
        some = (members.select("token", "node", "label", "n", "left").repartition("token").sortWithinPartitions("token", order)
                .mapInArrow(_neighbours(ahead), "a bigint, b bigint").distinct().join(compared, ["a", "b"], "left_anti").checkpoint())
        labels = _merged(labels, _similar(some, nodes, texts))
        compared, members = compared.union(some), members.drop("label")

    # all pairs that are still in different components
    members = _in_several_components(members, labels)
    a, b = (members.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "left", "label"))) for x in "ab")
    across = (a.join(b, "token").where((F.col("label_a") < F.col("label_b")) & near(("n_a", "left_a"), ("n_b", "left_b")))
              .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
              .join(compared, ["a", "b"], "left_anti"))
    labels = _merged(labels, _similar(across, nodes, texts))

    grouped = documents.join(labels, "node", "left").withColumn("label", F.when(F.col("n") > 0, F.coalesce("label", "node")))
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, or any if none has a doc_id.

    Rows with equal doc_id and text are one document, of which one row stays.
    Texts without words are near duplicates of nothing.
    """
    doc_id = F.col("doc_id").cast("bigint")
    key = F.xxhash64(doc_id, "text")  # tells rows apart that share a doc_id or have none
    repeated = docs.groupBy(key.alias("key")).count().where("count > 1").select("key").checkpoint()
    if not repeated.isEmpty():
        again = key == repeated["key"]
        docs = docs.join(repeated, again, "left_anti").unionByName(
            docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])).checkpoint()
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = (docs.select(key.alias("key"), doc_id.alias("doc_id")).join(groups, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select(F.col("first.key").alias("key")))
    return docs.join(first, key == first["key"], "left_semi")
