"""Languages of words and documents. All texts are made up for the test."""

import itertools
import random

import numpy as np

from logfold.llm.language_id import fit, forward_backward, language_runs, learn, name_languages

SYLLABLES = {"aa": ["ba", "lo", "mi", "ka", "nu"], "bb": ["sch", "ung", "ei", "tz", "ar"], "cc": ["éa", "ño", "ción", "ue", "ra"]}


def text(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, lang string, text string").selectExpr("*", "1 as count", "2 as draw", "'x' as score")


def test_forward_backward_equals_all_paths():
    r = np.random.default_rng(2)
    for n in (1, 2, 5, 7):
        scores, change, start = r.normal(size=(n, 3)), r.normal(size=(3, 3)), r.normal(size=3)
        first = np.arange(n) % 4 == 0
        likely, changes, total = np.zeros((n, 3)), np.zeros((3, 3)), 0
        for path in itertools.product(range(3), repeat=n):
            score = sum(scores[i, x] + (start[x] if first[i] else change[path[i - 1], x]) for i, x in enumerate(path))
            total += np.exp(score)
            for i, x in enumerate(path):
                likely[i, x] += np.exp(score)
                if not first[i]:
                    changes[path[i - 1], x] += np.exp(score)
        got = forward_backward(scores, first, change, start)
        assert np.allclose(got[0], likely / total) and np.allclose(got[1], changes / total)


def test_held_out_documents(spark):
    r = random.Random(1)
    rows = [(i, lang, text(r, lang, r.randint(2, 60))) for i, lang in enumerate(r.choices(list(SYLLABLES), k=360))]
    model = learn(table(spark, rows[:240]))
    got = {x.doc_id: x for x in name_languages(table(spark, rows[240:]), model).collect()}
    assert sum(got[i].lang_pred == lang for i, lang, _ in rows[240:]) >= 118
    assert all(0 <= x.score <= 1 for x in got.values())


def test_mixed_text_is_cut_where_the_language_changes(spark):
    r = random.Random(3)
    model = fit([(lang, text(r, lang, 80)) for lang in SYLLABLES for _ in range(40)])
    parts = [("aa", text(r, "aa", 12)), ("cc", text(r, "cc", 9)), ("bb", text(r, "bb", 2000))]
    mixed = table(spark, [(1, None, ". ".join(t for _, t in parts)), (2, None, None), (3, None, parts[0][1].upper())])
    got = [(x.doc_id, x.run, x.lang, x.n_words, x.text) for x in language_runs(mixed, model).collect()]
    assert got == [(1, i, lang, len(t.split()), t) for i, (lang, t) in enumerate(parts)] + [(3, 0, "aa", 12, parts[0][1].upper())]


def test_odd_rows(spark):
    r = random.Random(4)
    rows = [(i, "aa" if i % 2 else "bb", text(r, "aa" if i % 2 else "bb", 30)) for i in range(40)] + [(90, None, "x"), (91, "aa", None), (92, "cc", "")]
    model = learn(table(spark, rows))
    odd = [(1, None, None), (2, "aa", ""), (3, "aa", "12 — 3!"), (None, None, "balo kami"), (5, None, "balo kami"), (5, None, "schung"), (6, None, "語")]
    got = [(x.doc_id, x.lang_pred, x.score > 0) for x in name_languages(table(spark, odd), model).collect()]
    assert got[:6] == [(1, "und", False), (2, "und", False), (3, "und", False), (None, "aa", True), (5, "aa", True), (5, "bb", True)]
    assert got[6][1] in model.labels
    nothing = learn(table(spark, rows[40:41]))
    assert nothing is None and name_languages(table(spark, odd[3:4]), nothing).first().lang_pred == "und"
    assert learn(table(spark, [])) is None and name_languages(table(spark, []), model).collect() == []
