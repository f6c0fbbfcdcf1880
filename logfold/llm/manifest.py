"""A manifest that commits to every document of a table, and proofs for single documents.

Each document has a digest, its leaf. The leaves of a language, by doc_id, are
hashed in runs of eight, the resulting digests again, and so on up to one
digest for the language. The languages' digests lead to the root in the same
way. Who trusts the root can check any document with the few digests beside its
path.

The manifest stores what each digest stands for: its children's digests. To
prove leaves, requests descend from the root. A leaf's rank, written in base
eight, names the child to follow at each digest, and the children that aren't
followed are kept. Requests with the same first digits go the same way, so they
descend as one until they part: no digest is looked up more often than it
occurs. The kept children, from the leaf upwards, are the proof.

Texts are only read to compute leaves. Everything that is shuffled has digests
in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.session import new_work_dir

DIGIT_BITS = 3  # children of a digest: 1 << DIGIT_BITS
MOST_LEVELS = 20
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(**other: Column) -> Column:
    """A document's digest. `other` gives values for fields that don't come from the column of their name.

    Each field counts with its length, so no two documents are written alike.
    """
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*(written(other.get(name, F.col(name))) for name in FIELDS)))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add `rank`, the place within `tree` from 0 on, and `height`, how many levels lie above the tree's nodes.

    Rows are sorted over all tasks. A running total over the tasks, not over
    rows, then gives each task's first rank in each tree.
    """
    rows = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)).checkpoint())
    runs = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    whole = F.sum("n").over(tree)
    height = sum((F.when(whole > 1 << DIGIT_BITS * level, 1).otherwise(0) for level in range(MOST_LEVELS)), F.lit(0))
    runs = runs.select("tree", "task", height.alias("height"),
                       (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(runs, ["tree", "task"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _write_levels(nodes: DataFrame, path: str) -> DataFrame:
    """Hash the nodes of each tree up to one digest and write all digests with their children.

    nodes: tree, height, rank and digest. Returns tree, height and digest of each
    tree's top.
    """
    spark = nodes.sparkSession
    nodes = nodes.select("tree", "height", "rank", "digest")
    tops = nodes.where("height = 0")
    for level in range(1, _highest(nodes) + 1):
        run = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda x: x.digest)
        (nodes.where(F.col("height") >= level).groupBy("tree", "height", F.shiftright("rank", DIGIT_BITS).alias("run"))
         .agg(run.alias("children")).select("tree", "height", F.col("run").alias("rank"), "children",
                                            digest(F.array_join("children", "")).alias("digest"))
         .write.parquet(f"{path}/level={level}"))
        nodes = spark.read.parquet(f"{path}/level={level}").drop("children")
        tops = tops.unionByName(nodes.where(F.col("height") == level))
    return tops.drop("rank")


def _highest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("height")).first()[0] or 0


def write_manifest(docs: DataFrame, path: str, *kept: str) -> str | None:
    """Write the manifest of a documents table below `path` and return its root.

    kept: columns to store with the leaves, next to doc_id. No documents have no
    root. Null is a language of its own and comes first. Rows with a null doc_id
    come before the others; rows that share a doc_id are ordered by their leaves.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # null sorts ahead of all names
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf().alias("digest"), *kept).checkpoint()
    _ranked(leaves, "doc_id", "digest").write.parquet(f"{path}/leaves")
    tops = _write_levels(spark.read.parquet(f"{path}/leaves"), f"{path}/nodes").withColumnRenamed("tree", "language")
    _ranked(tops.select(F.lit("").alias("tree"), "language", "digest"), "language").write.parquet(f"{path}/languages")
    root = _write_levels(spark.read.parquet(f"{path}/languages"), f"{path}/language_nodes").first()
    return root and root.digest


def _descend(requests: DataFrame, starts: DataFrame, path: str) -> DataFrame:
    """Add `path` to each request: the children not followed on the way from its tree's top, as text before and after.

    requests: tree, height, rank and any more. starts: tree, height, digest and
    path of each tree's top, and columns that its leaves take over.
    """
    spark, highest = requests.sparkSession, _highest(requests)
    starts = starts.withColumn("rank", F.lit(0).cast("bigint"))
    taken_over = [c for c in starts.columns if c not in ("tree", "height", "rank", "digest", "path")]
    done = requests.where("height = 0").join(starts.select("tree", "path", *taken_over), "tree")
    if not highest:
        return done
    # at each level, the children that any request needs
    levels = F.explode(F.sequence(F.lit(1), F.col("height")))
    needed = (requests.where("height > 0").select("tree", "rank", levels.alias("level"))
              .select("tree", "level", F.expr(f"shiftright(rank, {DIGIT_BITS} * (level - 1))").alias("child")).distinct().checkpoint())
    here = starts.where("1 = 0")
    for level in range(highest, 0, -1):
        here = here.unionByName(starts.where(F.col("height") == level))
        # equal runs of leaves have one digest and one record
        records = spark.read.parquet(f"{path}/level={level}").select("digest", "children").dropDuplicates(["digest"])
        follow = (requests.where("height > 0").withColumn("child", F.col("rank")).drop("height") if level == 1 else
                  needed.where(F.col("level") == level).select("tree", "child"))
        digit = F.col("child").bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        beside = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("before"),
                          F.array_join(F.slice("children", digit + 2, 1 << DIGIT_BITS), "").alias("after"))
        known = here.join(records, "digest").withColumnsRenamed({"rank": "run", "digest": "parent", "height": "_height"})
        met = follow.withColumn("run", F.shiftright("child", DIGIT_BITS)).join(known, ["tree", "run"]).withColumn(
            "path", F.array_append("path", beside))
        here = met.select("tree", F.col("_height").alias("height"), F.col("child").alias("rank"),
                          F.get("children", digit).alias("digest"), "path", *taken_over) if level > 1 else met
    return done.unionByName(here.withColumnRenamed("_height", "height").select(*done.columns))


def proofs(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The proof of each leaf of a manifest, or of those that `wanted` names by the columns stored with them.

    Returns doc_id, leaf, the kept columns, subroot (the digest of the leaf's
    language), root and proof. A proof lists, from the leaf upwards, the digests
    that stand before and after the path's own, joined.
    """
    tops = _top(spark, path)
    languages = _descend(spark.read.parquet(f"{path}/languages"), tops, f"{path}/language_nodes")
    subroots = languages.select(F.col("language").alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "path")
    leaves = spark.read.parquet(f"{path}/leaves")
    leaves = leaves if wanted is None else leaves.where(wanted)
    heights = leaves.select("tree", "height").distinct()
    found = _descend(leaves.withColumnRenamed("digest", "leaf"), subroots.join(heights, "tree"), f"{path}/nodes")
    return found.withColumn("proof", F.reverse("path")).drop("tree", "height", "rank", "path")


def _top(spark: SparkSession, path: str) -> DataFrame:
    languages = spark.read.parquet(f"{path}/languages")
    highest = _highest(languages)
    top = spark.read.parquet(f"{path}/language_nodes/level={highest}") if highest else languages
    return top.select("tree", "height", "digest", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, beside: digest(F.concat(beside.before, below, beside.after)))


def proof_digest(proof: Column) -> Column:
    """One digest of all digests of a proof."""
    return digest(F.array_join(F.transform(proof, lambda x: F.concat(x.before, x.after)), ""))


def check_received(docs: DataFrame, received: Column) -> DataFrame:
    """Commit to the documents and check texts that came back from elsewhere against the commitment.

    received: each document's text as it came back. Returns one row for each
    document: doc_id, leaf, subroot, root, proof, folded_root (where the received
    text leads) and verified. Nulls in any field count as values of their own. No
    rows give no rows.
    """
    path = new_work_dir(docs.sparkSession, "manifest")
    docs = docs.select(*FIELDS, received.alias("_received"))
    write_manifest(docs.withColumn("received_leaf", leaf(text=F.col("_received"))), path, "received_leaf")
    folded = fold(F.col("received_leaf"), F.col("proof"))
    return (proofs(docs.sparkSession, path).withColumn("folded_root", folded).drop("received_leaf")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
