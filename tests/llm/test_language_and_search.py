"""Language model, spelling variants and ranked search against brute force. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlit.llm import neural, ranking, spelling

DOCS = "doc_id long, text string, n long, score double"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    heads = ["ba", "ke", "lo", "mi", "su", "ta", "re", "no", "é"] if seed % 2 else ["ta", "zu", "wi", "xo", "vy", "ju", "fe", "go", "hi"]
    return " ".join("".join(r.choices(heads, weights=range(1, 10), k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 30 + 7 * i) for i in range(60)] + [None, "", " \n\t", "x", prose(99, 40_000), "THE the", "ta " * 50]
    rows = [(i, t, 5, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, texts[5], 1, 0.0), (None, None, 1, 0.0)], DOCS).repartition(3)


def test_ranked_search_matches_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_DOCS", 16)  # several blocks in each task; Spark sends the value along
    items = [(1, prose(3, 20)), (2, "ta ta no"), (3, None), (4, "zz"), (5, "The, X!"), (6, prose(99, 500))]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, Counter(t), len(t)) for r in docs.collect() if (t := ranking.terms(r.text))]
    count, length = len(found), sum(f[2] for f in found)
    df = Counter(t for _, c, _ in found for t in c)
    for k in (5, 50):
        expected = []
        for item, text in items:
            scores = []
            for doc, c, n in found:
                m = 50 + 50 * n * count // length
                terms = set(ranking.terms(text)) & set(c)
                scores.append((sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms), doc))
            best = sorted(((s, d) for s, d in scores if s > 0), key=lambda x: (-x[0], -1 if x[1] is None else x[1]))
            expected += [(item, i + 1, d, s) for i, (s, d) in enumerate(best[:k])]
        got = ranking.rank_documents(docs, asked, k).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected
    assert ranking.rank_documents(docs.limit(0), asked).count() == ranking.rank_documents(docs, asked.limit(0)).count() == 0


def test_spelling_variants_match_brute_force(spark):
    r = random.Random(4)
    counts = {}
    for _ in range(150):
        word = "".join(r.choices("abcé", k=r.randint(7, 12)))
        counts[word] = r.choice([40, 900])
        for _ in range(4):
            at = r.randrange(len(word))
            counts.setdefault(r.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :], word + "aa"]), r.randint(2, 5))
    counts |= {"aaaaaaa": 3, "aaaaaaaa": 30, "aaaaaaaaa": 300}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    close = {w: [v for v in counts if v != w and near(v, w)] for w in counts}
    form = {}
    for w, near_ones in close.items():
        best = min(near_ones, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(close[w]), counts.get(form[w])) for w, n in counts.items()}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == expected
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_word_counts_of_odd_texts(docs):
    seen = Counter(w for r in docs.collect() for w in (r.text or "").lower().split() if len(w) >= 7)
    got = spelling.count_words(spelling.word_occurrences(docs))
    assert {(r.word, r.n) for r in got.collect()} == {(w, n) for w, n in seen.items() if n >= 2}


def test_frequency_scores_match_brute_force_and_the_model_beats_them(docs):
    training = docs.where(F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)))

    def read(rows):
        return [(r.doc_id, (r.text or "").lower().split() + [""]) for r in rows.collect()]

    seen = Counter(w for _, found in read(training) for w in found)
    tokens, distinct = sum(seen.values()), len(seen)
    expected = defaultdict(list)
    for doc, found in read(docs):
        base = sum(math.log10((seen[w] + 0.1) / (tokens + 0.1 * (distinct + 1))) for w in found)
        expected[doc].append((len(found), sum(seen[w] > 0 for w in found), tokens, round(base, 4)))
    got, held_out = defaultdict(list), [0.0, 0.0]
    for r in neural.learn_and_score(docs, training).collect():
        got[r.doc_id].append((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)))
        if r.doc_id is not None and r.doc_id % 5 == 0:
            held_out = [held_out[0] + r.base_score, held_out[1] + r.score]
    assert {d: sorted(v) for d, v in got.items()} == {d: sorted(v) for d, v in expected.items()}
    assert held_out[1] > held_out[0]
    assert neural.learn_and_score(docs.limit(0), training).count() == 0
    assert neural.learn_and_score(docs, training.limit(0)).count() == docs.count()


def test_symbol_probabilities_add_up_to_one():
    share = np.random.default_rng(1).dirichlet(np.ones(neural.SYMBOLS))
    model = neural._start(share)
    sums = neural.normalisers(model)
    for far, near in ((0, 0), (5, 900), (1023, 1)):
        scores = (model.before[near] @ model.near + model.before[far] @ model.far) @ model.after.T + model.bias
        assert np.exp(scores - sums[far, near]).sum() == pytest.approx(1, abs=1e-4)
