"""Corpus operators against brute force, on small rows with odd ones among them."""

import datetime
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import exact, jaccard, languages, lines, mixing, packing, quality, repeats, simhash, url_lists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, count long, id long"


EVERY_LINE = {"sentences": False, "min_chars": 0}


def made_texts() -> list[str | None]:
    """Made-up prose with exact copies, near copies, a shared passage, empty, null and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeghilmnorstuä", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(60)
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    for k in range(6):
        edited = texts[k].split(" ")
        edited[len(edited) // 2] = "edited"
        texts += [texts[k], texts[k].replace(" ", "\n \t", 1), " ".join(edited), f"{prose(20)}\n{shared}\n{prose(20)}"]
    return texts + [None, None, "", " \n", "x", "one<|endoftext|>two", "aa " * 400, prose(9000), "ONE two", "one TWO"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", None, "clash", 1, 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def components(ids, linked):
    found = {i: i for i in ids}
    for a, b in linked:
        x, y = found[a], found[b]
        if x != y:
            found = {i: min(x, y) if c in (x, y) else c for i, c in found.items()}
    return found


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_match_grouping_by_text(docs, texts, weak):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    digest = (lambda body: F.length(body).cast("string").cast("binary")) if weak else exact.sha256
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_copies(docs, digest=digest).collect()}
    assert got == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {r["doc_id"] for r in exact.drop_exact_copies(docs).collect()} == {min(g) for g in groups.values()}


def test_different_texts_under_one_id_all_stay(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "d"), (7, "d"), (8, "c"), (9, "a"), (None, None)]
    got = exact.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, "b"), (7, "c"), (7, "d"), (9, "a"), (None, None)], key=repr)


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 60)])
def test_near_copies_match_all_pairs(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(sets, linked)
    got = jaccard.near_copies(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_texts_that_only_have_common_phrases_between_them_share_no_key():
    rng = np.random.default_rng(5)
    common = np.sort(rng.integers(0, 1 << 63, 200, np.uint64))
    own = [rng.integers(0, 1 << 63, 100, np.uint64) for _ in range(20)]
    keys = [set(jaccard.first_shingles(np.union1d(common, o), 80, common, np.full(200, 9))) for o in own]
    assert all(len(k) == 61 for k in keys) and sum(map(len, keys)) == len(set.union(*keys))
    # A similar text still shares one, whatever was counted.
    for counts in (np.full(200, 9), np.arange(200)):
        for size in (30, 40, 65):
            near = np.union1d(common, own[0])[size // 2 :]
            a, b = (set(jaccard.first_shingles(x, 80, common, counts)) for x in (np.union1d(common, own[0]), near))
            assert a & b
    for size in range(1, 3000, 7):
        a, b = jaccard.size_bytes(size, 80), jaccard.size_bytes(size * 5 // 4, 80)
        assert a & 255 == b & 255 or a >> 8 == b >> 8


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_counting_every_string(docs, texts, keep_first):
    length, seen, count = 60, set(), Counter()
    data = {i: (t or "").encode() for i, t in texts.items()}
    strings = lambda b: (b[p : p + length] for p in range(len(b) - length + 1))
    for b in data.values():
        count.update(strings(b))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length=length, keep_first=keep_first).collect()}
    for i, b in sorted(data.items()):
        covered = np.zeros(len(b), bool)
        for p, s in enumerate(strings(b)):
            if (s in seen) if keep_first else count[s] > 1:
                covered[p : p + length] = True
            seen.add(s)
        assert bytes(got[i]["kept"]) == np.frombuffer(b, np.uint8)[~covered].tobytes()
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == covered.sum()


def test_shared_lines_keep_the_first(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            unit = tuple(line.lower().split())
            if not unit or unit not in seen:
                kept.append(line)
            seen.add(unit)
        expected[i] = None if text is None else "\n".join(kept)
    got = lines.remove_shared_lines(docs, **EVERY_LINE).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all(texts[r["doc_id"]][s["start"] : s["end"]].count("\n") == 0 for r in got for s in r["removed"])


def test_short_and_unspaced_lines_are_shared_too(spark):
    rows = [(1, "Some words\nMIT license.\n\n春眠不覚暁処処聞啼鳥"), (2, "mit  License.\n\nother words\n春眠不覚暁処処聞啼鳥")]
    got = lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), **EVERY_LINE).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "\nother words"}


def test_removed_lines_leave_the_last_line_end(spark):
    texts = {1: "X", 2: "a\nX\n", 3: "b\nX", 4: "X\n", 5: "X\nc\nX\n\n", 6: "X\nX"}
    got = lines.remove_shared_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), **EVERY_LINE).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: "X", 2: "a\n", 3: "b", 4: "", 5: "c\n\n", 6: ""}


def test_long_passages_go_and_chance_repeats_stay(spark):
    # Made-up sentences; the passage starts inside a line and is broken differently.
    passage = "It was copied from one page to the next. Nobody knew who had written it first! Everybody found it useful, and so it stayed where it was, year after year."
    chinese = "春眠不觉晓，处处闻啼鸟。夜来风雨声，花落知多少。" * 7
    texts = {
        1: f"One begins here. {passage} One ends here.\nand.\n{chinese}",
        2: f"Two begins here. {passage.replace(' ', chr(10), 9)} Two ends here.\nand.",
        3: f"Three is in Chinese.\n{chinese}",
        4: "Four is clean.\nand.",
    }
    got = {r["doc_id"]: r for r in lines.remove_shared_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got[2]["text"] == "Two begins here. Two ends here.\nand." and got[3]["text"] == "Three is in Chinese."
    assert got[4]["text"] == texts[4] and [texts[4][s["start"] : s["end"]] for s in got[4]["short_repeats"]] == ["and."]
    assert got[1]["text"].startswith(texts[1][: len(texts[1]) - len(chinese)]) and not got[4]["removed"]


@pytest.mark.parametrize("limits", [{}, {"max_segments": 3, "max_loss": 50}])
def test_packed_tokens_are_those_of_the_tokenizers_library(docs, texts, limits):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_sequences(docs, length=64, **limits).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        joined = np.frombuffer(b"".join(t for _, t in sorted(pieces[i])), "<u4").tolist()
        assert joined == reference.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= limits.get("max_loss", 64)
        assert len(parts) <= limits.get("max_segments", 256)


def test_mix_meets_its_targets(spark, docs):
    share = lambda rows: spark.createDataFrame(rows, "value string, share double")
    targets = {"source": share([("s0", 0.5), ("s1", 0.25), ("s2", 0.25)]), "lang": share([("en", 0.7), ("unknown", 0.3)])}
    plan = mixing.sampling_plan(docs, targets, topic=F.lit(None).cast("string")).toPandas()
    assert len(plan) == docs.count() and plan.probability.between(0, 1).all() and plan.probability.max() == 1
    plan["mass"] = plan.tokens * plan.weight
    assert plan.groupby("lang").mass.sum().to_dict() == pytest.approx({"en": 0.7, "unknown": 0.3}, abs=1e-4)


def test_small_sources_are_repeated_and_large_ones_stay_whole(spark):
    rows = [(i if i % 2 else None, f"text number {i}", "en", "small" if i < 2 else "large") for i in range(402)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    share = lambda small: {"source": spark.createDataFrame([("small", small), ("large", 1 - small)], "value string, share double")}
    mix = mixing.sample_mix(docs, targets=share(0.1)).toPandas()
    counts = mix.groupby("text").size()
    assert list(mix.columns) == docs.columns and len(counts) == 402
    assert set(counts.drop(["text number 0", "text number 1"])) == {1} and set(counts[["text number 0", "text number 1"]]) <= {22, 23}
    bounded = mixing.sample_mix(docs, targets=share(0.9)).toPandas()
    assert len(bounded) == pytest.approx(2 * 402, rel=0.1) and (bounded.source == "small").mean() == pytest.approx(0.9, abs=0.03)


def test_next_ids_go_round(spark):
    ids = [5, -3, 900, 17, 18, 18, None]
    got = simhash.next_ids(spark.createDataFrame([(i,) for i in ids], "id long")).collect()
    assert {r["id"]: r["next"] for r in got} == {900: 18, 18: 17, 17: 5, 5: -3, -3: 900}


def test_near_fingerprints_find_every_pair(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(40)]
    known = base + [x ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5))) for x in base for _ in range(5)]
    table = lambda rows: spark.createDataFrame([(x,) for x in rows], "fingerprint long")
    got = {(r["asked"], r["known"]) for r in simhash.near_fingerprints(table(base), table(known)).collect()}
    assert got == {(a, b) for a in base for b in known if (a ^ b).bit_count() <= 3}


def test_equal_texts_have_equal_fingerprints(docs, texts):
    got = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(docs, ["doc_id"]).collect()}
    assert set(got) == set(texts)
    assert all(got[a] == got[b] for a in texts for b in texts if texts[a] == texts[b])


def test_url_lists_apply_as_of_the_fetch(spark):
    day = lambda k: datetime.datetime(2025, 1, k)
    entries = [("bad.org", True, day(3)), ("bad.org", False, day(6)), ("ok.org/ads", True, day(1)), ("ok.org/a/b/c/d/e", True, day(1)), (None, True, day(1)), ("https://www.Evil2.org/Ads/", True, day(1))]
    captures = [
        (1, "http://www.bad.org/x", day(2)), (2, "https://a.BAD.org/", day(3)), (3, "http://bad.org", day(6)),
        (4, "http://ok.org/ads/1?q", day(9)), (5, "http://ok.org/adsense", day(9)), (6, None, day(9)), (7, "junk", None),
        (8, "http://ok.org/a/b/c/d/e/f", day(9)), (9, "http://ok.org/a/b/c/d", day(9)), (10, "http://sub.evil2.org/Ads/1", day(9)), (11, "http://evil2.org/Ads/1", day(9)),
    ]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "pattern string, listed boolean, dated timestamp"),
    )
    assert {r["page_id"] for r in got.collect() if r["blocked"]} == {2, 4, 8, 11} and got.count() == 11


def test_languages_and_mixtures_are_told_apart(spark):
    # Made-up texts from three small vocabularies stand in for languages.
    rng = random.Random(1)
    stock = {k: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(200)] for k, letters in {"a": "abcdef", "b": "deghij", "c": "xyzäöü"}.items()}
    say = lambda k, n=40: " ".join(rng.choices(stock[k], k=n))
    rows = [(i, say(k), k) for i, k in enumerate("abc" * 60)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = {1: say("a"), 2: say("b"), 3: say("c").upper(), 4: say("a", 60) + " " + say("c", 30), 5: None, 6: "12 !?", 7: ""}
    got = {r["doc_id"]: r for r in languages.identify_languages(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), model).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 8)] == ["a", "b", "c", "a", "und", "und", "und"]
    assert set(got[4]["languages"]) == {"a", "c"} and got[4]["score"] == pytest.approx(2 / 3, abs=0.1)


def test_a_rare_language_is_learnt_from_all_its_texts(spark):
    rows = [(f"common words {i}", "a") for i in range(3000)] + [(f"xyzzy plugh {i}", "b") for i in range(10)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    model = languages.learn_languages(texts, max_texts=20)
    alone = languages.learn_languages(texts.where("lang = 'b'"))
    assert model.languages == ["a", "b"] and np.array_equal(model.table[:, 1], alone.table[:, 0])


def test_a_rare_class_is_learnt_from_all_its_texts(spark):
    # Made-up texts: one in a hundred is bad.
    rows = [(i, f"zzz qqq {i}" if i % 100 == 0 else f"a good text {i}", "en", "s", int(i % 100 > 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    scored = quality.quality_scores(docs, docs.select("doc_id", "quality"), max_labelled=200).toPandas()
    assert set(scored[~scored.accepted].doc_id) == set(range(0, 4000, 100))
    loose = spark.createDataFrame([(None, t, "en", "s", 1) for t in ("zzz qqq 5", "a good text 5")], docs.schema)
    kept = quality.accepted_texts(docs.unionByName(loose), docs.select("doc_id", "quality"))
    assert kept.columns == docs.columns and [r["text"] for r in kept.where("doc_id is null").collect()] == ["a good text 5"]


def test_quality_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = quality.quality_scores(docs, labels.where("doc_id % 4 <> 2"))
    held = scored.join(labels.where("doc_id % 4 = 2"), "doc_id").toPandas()
    assert scored.count() == docs.count()
    assert held[held.quality == 1].accepted.mean() > 0.95 and held[held.quality == 0].accepted.mean() < 0.4
    assert quality.quality_scores(docs, labels.limit(0)).where("not accepted").isEmpty()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for found in (
        exact.exact_copies(none), jaccard.near_copies(none), repeats.remove_repeats(none), lines.remove_shared_lines(none),
        packing.pack_sequences(none), mixing.sampling_plan(none), simhash.fingerprints(none, ["doc_id"]),
        languages.identify_languages(none, languages.learn_languages(none)),
    ):
        assert found.count() == 0
