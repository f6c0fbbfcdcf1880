"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each failed rule. A policy is a set of rules, that is a mask, so
a new version of a policy or the question what one rule changes needs only the
ledger and bitwise operations, not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: A rule's place is its bit. Each condition holds for documents that fail the rule.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "10 * n_capitals > 4 * word_chars",
}
BASE = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {"1": BASE, "2": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The measurements that the rules use, next to the columns named in `keep`.

    n_words, word_chars (code points in words), n_symbols (#*$%&|<>), n_capitals,
    n_lines (with a word), n_dup_lines (of these, equal to an earlier one) and
    n_repeat_words (words inside a three-word window found twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*keep, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    n = F.size("_words")
    # equal windows stand side by side once hashes are sorted together with their places
    window = lambda i: F.struct(F.xxhash64(*(F.get("_words", i + j) for j in range(3))).alias("h"), i.alias("i"))
    sorted_windows = split.withColumn("_windows", F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))))
    same = lambda x, i, j: (j >= 0) & (F.get("_windows", F.greatest(j, F.lit(0)))["h"] == x["h"])
    repeated = F.filter("_windows", lambda x, i: F.coalesce(same(x, i, i - 1) | same(x, i, i + 1), F.lit(False)))
    places = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return sorted_windows.select(
        *keep, n.cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(places)), F.lit(0)).cast("bigint").alias("n_repeat_words"))


def ledger(docs: DataFrame, *keep: str) -> DataFrame:
    """`measure` with `failed`, the bits of the rules that the document fails.

    A null or empty text has no words and fails few_words only. Rows are judged
    one by one, so null and repeated doc_ids stay as they are.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("bigint") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    judged = measure(docs, *keep).withColumn("failed", failed)
    # filters don't cross `inline`; pushed below it, they would repeat the measurements for every word
    return judged.select(*keep, F.inline(F.array(F.struct(*(c for c in judged.columns if c not in keep)))))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would pass without it."""
    failed = F.col("failed").bitwiseAND(mask(POLICIES[policy]))
    counts = [F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(1 << i) != 0).alias("n_failed"),
                       F.count_if(failed == 1 << i).alias("n_only"))
              for i, name in enumerate(RULES) if name in POLICIES[policy]]
    return rows.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def keep_good(docs: DataFrame, policy: str = "2") -> DataFrame:
    """The documents that pass the policy, with their own columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), F.col("text"))
    return ledger(whole, "_doc").where(passes(policy)).select("_doc.*")
