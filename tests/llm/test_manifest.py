"""The manifest against plain hashing. All texts are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from logfold.llm import manifest
from logfold.session import new_work_dir


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def beside(tree, place):
    out = []
    for level in tree[:-1]:
        start = place // 8 * 8
        out.append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
        place //= 8
    return out


def plain_proofs(rows):
    """leaf, subroot, root and proof of each row."""
    languages = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))
    members = [sorted((r for r in rows if r.lang == x), key=order) for x in languages]
    trees = [levels([leaf(r) for r in m]) for m in members]
    top = levels([t[-1][0] for t in trees])
    return sorted((leaf(r), trees[i][-1][0], top[-1][0], beside(trees[i], j) + beside(top, i))
                  for i, m in enumerate(members) for j, r in enumerate(m))


def corpus(spark, sizes):
    r = random.Random(3)
    rows = [(r.randrange(1 << 40), r.choice(["Some text é", "", None, "x" * 5000]), lang, r.choice(["a", None]), r.choice([None, 7]))
            for lang, n in sizes.items() for _ in range(n)]
    r.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")


def test_equals_plain_hashing(spark):
    # one to ten languages, with trees of no level, full trees and runs of one
    for sizes in ({"en": 1}, {None: 65, "é": 64, "z": 1, "": 9}, {f"l{i}": i + 1 for i in range(10)}):
        docs = corpus(spark, sizes).selectExpr("*", "1 as rank", "2 as digest", "3 as tree")
        got = manifest.check_received(docs, F.col("text")).collect()
        assert all(x.verified for x in got)
        assert sorted((x.leaf, x.subroot, x.root, [tuple(p) for p in x.proof]) for x in got) == plain_proofs(docs.collect())


def test_changed_texts_are_found(spark):
    docs = corpus(spark, {"en": 30, "de": 20})
    got = manifest.check_received(docs, F.lower("text")).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert all(x.verified == (x.text is None or x.text.islower() or not x.text) for x in got)
    assert 0 < sum(x.verified for x in got) < 50


def test_shared_and_missing_ids(spark):
    docs = corpus(spark, {"en": 9, None: 12})
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("bigint")))
    got = manifest.check_received(docs, F.col("text")).collect()
    assert len(got) == 63 and all(x.verified for x in got)
    assert sorted((x.leaf, x.subroot, x.root, [tuple(p) for p in x.proof]) for x in got) == plain_proofs(docs.collect())
    assert manifest.check_received(docs.limit(0), F.col("text")).collect() == []


def test_proof_of_one_leaf(spark):
    docs = corpus(spark, {"en": 100, "de": 3})
    path, one = new_work_dir(spark, "manifest"), docs.first()
    root = manifest.write_manifest(docs, path)
    got = manifest.proofs(spark, path, F.col("doc_id") == one.doc_id).select("*", manifest.fold(F.col("leaf"), F.col("proof")).alias("top")).collect()
    assert [(x.leaf, x.top, x.root) for x in got] == [(leaf(one), root, root)]
