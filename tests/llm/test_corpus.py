"""The corpus operators against brute force, round trips and odd rows. All texts are made up."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from starlit.llm import chat, decontaminate, language, mixing, quality, secrets, sharding, simhash, warc, wordpiece
from starlit.llm.rows import running_sums

DOCS = "doc_id long, text string, lang string, source string, size long, row string"
VOWELS = ["ba", "ke", "lo", "mi", "su", "ta", "re", "no"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(VOWELS, k=r.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 400)
    texts = [long, long, long.replace(long.split()[9], "zu", 1), prose(2, 90), None, "", " \n\t", "x", prose(3, 5000), "ab " * 60]
    rows = [(i, t, "aa" if i % 2 else None, "s1" if i % 3 else None, i, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS)


def test_near_duplicates_match_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [simhash.fingerprint((t or "").encode()) & (1 << 64) - 1 for _, t in rows]
    component = [d for d, _ in rows]
    for _ in rows:
        component = [min(component[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()))
    assert got == sorted((d, f"{p:016x}", c) for (d, _), p, c in zip(rows, prints, component, strict=True))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [simhash.PARTS, simhash.WIDE_PARTS])
def test_close_fingerprints_meet_at_an_anchor(parts):
    import numpy as np

    r = random.Random(5)
    a = np.array([r.getrandbits(64) for _ in range(200)], np.uint64)
    b = np.array([int(x) ^ sum(1 << i for i in r.sample(range(64), r.randint(0, 4))) for x in a], np.uint64)
    homes, visits = simhash.anchors(a, parts)[0], simhash.anchors(b, parts)[1]
    assert all(set(h) & set(v) for h, v in zip(homes.tolist(), visits.tolist(), strict=True))


def test_token_counts_match_greedy_search(docs):
    pieces = ["▁", "▁ba", "bake", "ke", "▁bakelo", "lomi", "l", "su", "sut", "sutare", "é", "▁z"]

    def greedy(word):
        word, n, known = ("▁" + word).encode(), 0, {p.encode() for p in pieces} | {bytes([b]) for b in range(256)}
        while word:
            word, n = word[max(k for k in range(1, len(word) + 1) if word[:k] in known) :], n + 1
        return n

    expected = {r.doc_id: sum(map(greedy, (r.text or "").split())) for r in docs.collect()}
    got = wordpiece.token_counts(docs, pieces).collect()
    assert len(got) == 11 and all(expected[r.doc_id] == r.n_tokens for r in got)


def test_shards_are_even_and_gapless(spark, docs):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97).alias("size"))
    got = sharding.shard_by_bytes(rows, F.col("size"), ["doc_id"], 7)
    shards = got.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("last")).collect()
    assert len(shards) == 7 and all(s.n == s.d == s["last"] + 1 for s in shards)
    assert max(s.b for s in shards) - min(s.b for s in shards) <= 2 * 97
    assert sharding.shard_by_bytes(docs, F.col("size"), ["doc_id"]).count() == 11
    assert sharding.shard_by_bytes(docs.limit(0), F.col("size"), ["doc_id"]).count() == 0


def test_weak_credentials_count_only_together(spark):
    # Made-up credentials.
    account, key = "ZZID7EXAMPLE0000", "aB3" * 12
    texts = ["password = abcdefghijkl token=short", f"id {account} key {key}", f"id {account} alone", f"{account} {'far ' * 100}{key}", None, "é AKIA" + "A1" * 8]
    found = secrets.secret_summary(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = {r.doc_id: r.spans for r in found.collect()}
    assert spans == {0: "assign:0:23", 1: f"account:3:19,key:24:{24 + len(key)}", 2: "", 3: "", 4: "", 5: "access:2:22"}


def test_archives_give_pages_back(spark, tmp_path):
    page = "<p>é WARC/1.1\r\n\r\nContent-Length: 3\r\n</p>" * 5
    rows = [(3, "http://a/\r\nb", page), (1, None, page), (2, "u", None), (4, "u", "x"), (5, "u", "x")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "a")))
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.capture_summary(captures).collect()}
    size = len(page.encode())
    assert got == {1: (size, "response", None), 2: (0, "response", None), 3: (size, "revisit", 1), 4: (1, "response", None), 5: (1, "response", None)}
    assert bytes(captures.where("url is null").first().response.payload).decode() == page


def test_quality_measures_match_brute_force(docs):
    judged = quality.judge_quality(docs, quality.learn_references(docs)).collect()
    assert len(judged) == 11
    for r in judged:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def speech(seed: int, lang: str, n: int) -> str:
    """A made-up text: a quarter of its words are the 30 common ones of its language, the others are rare."""
    r = random.Random(seed)
    name = lambda k: lang + "".join(VOWELS[int(c)] for c in f"{k:o}")
    return " ".join(name(r.randrange(30) if r.random() < 0.25 else r.randrange(100, 4000)) for _ in range(n))


def test_texts_without_the_common_words_are_rejected(spark):
    own = [(f"own {n} {i}", speech(1000 * n + i, lang, n), lang) for n in (55, 150, 2000) for i in range(20) for lang in ("q", "v")]
    foreign = [(f"foreign {n}", speech(n, "v", n), "q") for n in (55, 80, 150, 400, 2000)]
    docs = spark.createDataFrame(own + foreign, "doc_id string, text string, lang string")
    judged = quality.judge_quality(docs, quality.learn_references(docs.where("doc_id like 'own%'"))).collect()
    assert [r.doc_id for r in judged if r.kept != r.doc_id.startswith("own")] == []


def test_small_languages_are_judged_beside_a_large_one(spark):
    small = [(i, speech(i, "q", 600), "q") for i in range(10)] + [(10, speech(10, "v", 600), "q")]
    large = spark.range(100, 3100).select("id", F.lit(speech(11, "z", 3000)), F.lit("z"))
    docs = spark.createDataFrame(small, "doc_id long, text string, lang string").union(large)
    references = quality.learn_references(docs)
    assert {r.of_lang for r in references.collect()} == {"q", "z"}
    judged = quality.judge_quality(docs.where("lang = 'q'"), references)
    assert "BroadcastHashJoin" in judged._jdf.queryExecution().executedPlan().toString()
    assert [r.doc_id for r in judged.where("not kept").collect()] == [10]


def test_languages_are_told_apart(spark):
    say = lambda seed, of: " ".join(random.Random(seed).choices(of, k=40))
    rows = [(i, say(i, ["the", "and", "with", "thing"]), "en") for i in range(9)] + [(i, say(i, ["der", "und", "nicht", "für"]), "de") for i in range(10, 19)]
    names, table = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "nicht und"), (2, "thing with"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_language(asked, names, table).collect()} == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_sources_reach_their_shares(spark, docs):
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 9 > 0, "big").alias("source"))
    targets = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    n = {r.source: r["count"] for r in mixing.mix_sources(rows, targets).groupBy("source").count().collect()}
    assert all(abs(x - 4500) < 500 for x in n.values()) and len(n) == 2
    assert mixing.mix_sources(docs.limit(0), targets).count() == 0


def test_every_reply_is_one_example(spark):
    # A made-up chat with control strings in its texts.
    turns = [(1, 0, "user", "<|end|> a"), (1, 1, "assistant", r"</s>\ <\|x"), (1, 2, "user", None), (1, 3, "assistant", "[INST]"), (1, 4, "user", "bye"), (None, None, None, None)]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = examples.where("conv_id = 1").select("loss_length", chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert sorted(len(r.turns) for r in read) == [2, 4, 5]
    assert [(t.role, t.text) for t in max(read, key=lambda r: len(r.turns)).turns] == [(r, t or "") for _, _, r, t in turns[:5]]
    assert {r.loss_chars for r in chat.conversation_digests(examples).collect()} == {0, len(r"</s>\ <\|x[INST]")}


def test_benchmark_passages_are_found(spark, docs):
    item = prose(7, 40)
    edited = " ".join(w if i != 20 else "zu" for i, w in enumerate(item.split()))
    rows = [(1, f"{prose(8, 30)} {item.upper()} {prose(9, 30)}"), (2, prose(10, 90)), (3, item), (4, None), (5, f"{edited} {prose(11, 9)}")]
    held = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), held).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.similarity == 1} == {(1, 1, 30), (3, 1, 0)}
    assert all(r.similarity >= 0.8 for r in found) and 2 not in {r.doc_id for r in found}
    assert decontaminate.benchmark_matches(docs, held.limit(0)).count() == 0


def test_rows_are_dropped_whatever_their_keys(spark):
    a, b, c = prose(21, 200), prose(22, 200), prose(23, 200)
    docs = spark.createDataFrame([(1, a), (1, a), (None, a), (2, b), (2, c), (None, b), (None, None)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (2, c), (None, None)])
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, b)], "item_id long, text string"))
    assert Counter(map(tuple, clean.collect())) == Counter([(1, a), (1, a), (None, a), (2, c), (None, None)])


def test_running_sums_match_brute_force(spark):
    lists = [[random.Random(n).randrange(9) for _ in range(n)] for n in (0, 1, 63, 64, 65, 5000)]
    got = spark.createDataFrame([(v,) for v in lists], "v array<long>").select("v", running_sums(F.col("v")).alias("sums")).collect()
    assert all(list(r.sums) == list(accumulate(r.v)) for r in got)


def test_base_secrets_match_brute_force(spark):
    r = random.Random(4)
    # Made-up secrets, in texts with many of them, none, and other alphabets.
    bits = ["token=" + "aZ9" * 4, "API-key: x", 'Secret" = "0123456789abcdef"', "AKIA" + "Q7" * 7, "AKIA1", "deadbeef" * 3, "é😀", "\n", "plain", "apikey:AKIA" + "B" * 20]
    texts = [" ".join(r.choices(bits, k=n)) for n in (0, 1, 5, 40, 3000)] + [None]
    found = secrets.find_secrets(spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")).collect()
    patterns = [(secrets.ASSIGN, 2, 12), (secrets.ACCESS, 0, 18), (secrets.HEX, 0, 16)]
    assert len(found) == len(texts) + 1
    for row in found:
        spans = [(*m.span(), k) for k, (p, g, least) in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id] or "") if len(m[g]) >= least]
        assert sorted((s.start, s.end, s.kind) for s in row.base) == sorted(spans)


def test_a_key_after_a_long_address_is_linked(spark):
    # A made-up signed address and key.
    text = f"https://store.example/{'a-b/' * 90} {'aB3' * 12}"
    assert [len(r.linked) for r in secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()] == [2]


def test_repeated_pages_are_captures_of_their_own(spark, tmp_path):
    page = "<p>again</p>" * 20
    rows = [(1, "u", page), (1, "u", page), (2, "u", page), (None, "u", page), (None, "u", None), (3, "u", "x"), (3, "u", "x")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = warc.capture_summary(warc.assemble_captures(warc.read_records(spark, str(tmp_path / "a")))).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in got)
    assert kinds == {(1, "response", None): 1, (1, "revisit", 1): 1, (2, "revisit", 1): 1, (None, "revisit", 1): 1, (None, "response", None): 1, (3, "response", None): 2}


def test_rows_without_a_key_draw_each_for_themselves(spark):
    rows = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("s").alias("source"), F.lit("c").alias("nth"))
    for seed in (1, 2):
        mixed = mixing.mix_sources(rows, mixing.tempered_targets(rows), seed=seed)
        assert 3700 < mixed.count() < 4300 and mixed.columns == ["doc_id", "source", "nth", "copy"]


def test_matches_at_the_least_similarity_are_found(spark):
    r, items, rows = random.Random(6), [], []
    for i in range(300):
        said = prose(1000 + i, r.randint(45, 120)).split()
        edited = list(said)
        for at in r.sample(range(len(said)), len(said) // 46):
            edited[at] = "zu"
        edited[: r.randint(0, 3)] = []
        items.append((i, " ".join(said)))
        rows.append((i, f"{prose(5000 + i, 30)} {' '.join(edited)} {prose(9000 + i, 30)}"))

    def similarity(a, b):
        a, b = [Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for w in (a, b)]
        return (a & b).total() / (a | b).total()

    def best(item, text):
        return max(similarity(item.split(), text.split()[k : k + len(item.split())]) for k in range(len(text.split()) - len(item.split()) + 1))

    near = {i for (i, item), (_, text) in zip(items, rows, strict=True) if best(item, text) >= 0.8}
    found = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    same = {r.doc_id for r in found if r.doc_id == r.item_id}
    print("matches", len(near), "found", len(near & same))
    assert len(near) > 100 and len(near & same) >= 0.99 * len(near) and same <= near
