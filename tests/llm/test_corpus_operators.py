"""Corpus operators on small rows made up for the tests, against plain versions of each rule."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import bpe, chat, decontamination, language_id, ngram_lm, pii, quality, sharding, simhash, suffix_dedup

LONG = "river stone " * 4000
WORDS = "amber birch cedar delta ember flint grove hazel inlet jetty knoll larch marsh north ocean petal quartz ridge slate thorn".split()


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(WORDS, n)) + "."


TEXTS = [None, "", "   \n", "One", prose(1, 80), prose(1, 80), prose(2, 90), prose(2, 90) + " more", LONG, "Ünï çödé\r\nline\n\nline", prose(3, 70)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "KEPT", 0) for i, t in enumerate(TEXTS)] + [(None, prose(4, 60), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, `Score` int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_shards_move_only_to_the_new_one(spark):
    keys = spark.range(3000).withColumn("key", F.when(F.col("id") > 5, F.col("id")))
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    rows = keys.select("id", sharding.shard_of(["key"], weights).alias("shard"), sharding.shard_of(["key"], weights | {3: 1.0}).alias("grown")).collect()
    assert all(r.grown in (r.shard, 3) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] / 3000 - 0.5) < 0.05
    with pytest.raises(ValueError):
        sharding.shard_of(["key"], {0: 0.0})


def test_slots_have_no_gaps(docs, none):
    sharded = docs.unionByName(docs).withColumn("shard", sharding.shard_of(["doc_id"], {0: 1.0, 1: 1.0}))
    rows = sharding.with_slots(sharded, ["doc_id"], ["text"]).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.with_slots(none.withColumn("shard", F.lit(0)), ["doc_id"], ["text"]).count() == 0


def test_very_long_addresses_are_replaced(spark, tmp_path):
    # Made-up addresses and keys.
    text = "write to ann@" + "a." * 100_000 + "org now"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    one, other = (pii.replace_personal_data(spark, docs, str(tmp_path), key).first().text for key in ("k1", "k2"))
    assert len(one) == len(text) and one.startswith("write to ") and one.endswith(".org now")
    assert len({text, one, other}) == 3


def test_surrogates_keep_type_and_identity(spark):
    # All persons, numbers and tokens here are made up for the test.
    texts = [
        "Mrs. Ada Stone wrote to ada.stone@mail.example.org, and Mrs. Stone called +1 (555) 010-7788.",
        "Call 555-010-7788 or 555-010-7789. Mrs. ADA STONE, 4111 1111 1111 1234, 10.20.30.40.",
        "господин Пётр Орлов и госпожа Орлова", "nothing here, 12 apples", None, "", LONG,
    ]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, other int")
    out = {r.doc_id: r.text for r in pii.replace_entities(df, "secret").collect()}
    assert [out[i] for i in (3, 4, 5, 6)] == texts[3:]
    assert not re.search("Stone|STONE|stone|7788|1234|10.20.30.40|Орлов", out[0] + out[1] + out[2])
    name = re.match(r"Mrs\. (\S+) (\S+) wrote to (\S+)@(\S+)\.org, and Mrs\. (\S+) called \+1 \((\d{3})\) (\d{3})-(\d{4})\.$", out[0])
    assert name and name[2] == name[5] and name[1] in pii.GIVEN["given_f_latin"].split()
    phone = f"{name[6]}-{name[7]}-{name[8]}"
    assert out[1].startswith(f"Call {phone} or ") and f"{phone} or {phone}" not in out[1]
    assert f"Mrs. {name[1].upper()} {name[2].upper()}, " in out[1]
    assert re.fullmatch(r"господин \S+ (\S+) и госпожа \1а", out[2])
    assert pii.replace_entities(df.where("false"), "secret").count() == 0
    with pytest.raises(ValueError):
        pii.replace_entities(df.withColumn("__pii_x", F.lit(1)), "secret")


def test_all_names_of_a_person_are_replaced(spark):
    # All persons here are made up for the test.
    texts = ["Mr. John Paul Smith came. Later Smith's friend met SMITH and John.", "Mr Smith and Mr. J. Smith left. Smithson and smith stay."]
    out = {r.doc_id: r.text for r in pii.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "secret").collect()}
    first = re.fullmatch(r"Mr\. (\S+) (\S+) (\S+) came\. Later (\S+)'s friend met (\S+) and (\S+)\.", out[0])
    assert first and first[3] == first[4] and first[5] == first[3].upper() and first[6] == first[1]
    assert not re.search("John|Paul|Smith|SMITH", out[0])
    assert re.fullmatch(rf"Mr {first[3]} and Mr\. \S+ {first[3]} left\. Smithson and smith stay\.", out[1])


def test_phones_and_tokens_of_any_length_are_replaced(spark):
    # All numbers and tokens here are made up for the test.
    entities = ["+33 6 12 34 56 78", "+33612345678", "+49 171 12 34 56 78", "0123456789abcdef" * 10, "sk-" + "aB3" * 40, "ghp_" + "xY7" * 40]
    df = spark.createDataFrame([(i, f"see {e} now") for i, e in enumerate(entities)], "doc_id long, text string")
    out = [r.text for r in pii.replace_entities(df, "secret").orderBy("doc_id").collect()]
    assert re.fullmatch(r"see \+33 \d \d\d \d\d \d\d \d\d now", out[0]) and out[0].replace(" ", "") == out[1].replace(" ", "")
    assert re.fullmatch(r"see \+49 \d{3} \d\d \d\d \d\d \d\d now", out[2])
    for text, entity in zip(out, entities):
        assert len(text) == len(entity) + 8 and entity[-8:] not in text


def test_colliding_draws_become_distinct(spark):
    atoms = spark.createDataFrame([("given_m_latin", f"name{i}") for i in range(120)] + [("local", c) for c in "abcdefghijklmnopqrstuvwxyz"], "kind string, canonical string")
    rows = pii.draw_surrogates(atoms, "k").collect()
    assert len(rows) == 146 and len({(r.kind, r.surrogate) for r in rows}) == 146
    assert not {(r.kind, r.surrogate) for r in rows} & {(r.kind, r.canonical) for r in rows}


def test_chat_turns_are_found_and_read_back(spark):
    # Turns made up for the test; some hold control strings or escapes.
    turns = [(1, 1, "assistant", "a\\</s>[INST]<s>\\"), (1, 0, "user", "</s>hi"), (1, 2, "user", None), (1, 3, "assistant", "<b>"), (None, 0, "user", "x"), (2, None, None, "y")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, extra int")
    formatted = chat.format_conversations(df)
    rows = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert len(rows) == 3
    whole = "user\n</s>hi\nassistant\na\\</s>[INST]<s>\\\nuser\n\nassistant\n<b>\n"
    assert rows[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(b"a\\</s>[INST]<s>\\<b>").hexdigest()
    assert chat.format_conversations(df.where("false")).count() == 0


def test_templates_that_rewrite_history_are_reported():
    def last_only(messages, ask=False):
        return f"({len(messages)})" + "".join(t for _, t in messages[-1:])

    assert chat.render_incrementally(last_only, [("user", "a"), ("assistant", "b")])["rewritten_at"] == 0
    assert chat.render_incrementally(chat.tagged_template, [("user", "a")])["rewritten_at"] is None


def test_benchmark_items_are_found_whole_and_edited(spark, docs, none):
    items = spark.createDataFrame([(1, prose(50, 30) + " " + prose(51, 6)), (2, None), (3, ""), (4, prose(52, 25))], "item_id long, text string")
    item = items.where("item_id = 1").first().text
    edited = item.replace(item.split()[9], "changed", 1)
    leaky = spark.createDataFrame([(100, LONG + item.upper() + LONG), (101, prose(60, 300) + " " + edited), (102, prose(61, 300))], "doc_id long, text string")
    found = decontamination.with_leaks(leaky.unionByName(docs.select("doc_id", "text")), items, keep=["doc_id"]).where("size(leaks) > 0").collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(100, 1), (101, 1)}
    assert decontamination.with_leaks(none, items).count() == 0
    assert decontamination.with_leaks(docs, items.where("false"), keep=["doc_id"]).where("size(leaks) > 0").count() == 0


def test_scores_do_not_depend_on_how_items_are_indexed(spark):
    items = [(k, prose(300 + k, 30) + " " + prose(400 + k, 4)) for k in range(40)]
    texts = [(k, prose(600 + k, 20) + " " + t.replace(t.split()[3], "other", 1)) for k, t in items]
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(texts, "doc_id long, text string")
    found = []
    for size in (1000, 7):
        rows = decontamination.with_leaks(docs, benchmark, ["doc_id"], size).selectExpr("doc_id", "inline(leaks)").collect()
        found.append({(r.doc_id, r.item_id): round(r.score, 6) for r in rows})
    assert found[0] == found[1] and len(found[0]) >= 30


def test_items_are_found_behind_other_punctuation_and_without_spaces(spark):
    # Sentences made up for the test.
    items = [(1, "Who said “to the north” first — and why? The old miller did."), (2, "紫色的猫在哪里睡觉？ 它睡在图书馆的屋顶上。")]
    texts = [(1, 'He asked: who said "to the north" first, and why? The old miller did!'), (2, "今天天气很好，紫色的猫在哪里睡觉？它睡在图书馆的屋顶上。我们回家了。"), (3, "今天天气很好，我们回家了。")]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_leaks(docs, benchmark, ["doc_id"]).selectExpr("doc_id", "inline(leaks)").collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 2)}


def test_search_finds_every_item_above_the_threshold():
    items = [(i, prose(i, 12), prose(i + 500, 4)) for i in range(150)]
    index = decontamination.TestItemIndex(items)
    for k in range(20):
        words, _ = decontamination.word_hashes([prose(900 + k, 14).encode()])
        terms = np.unique(index.terms(words))
        terms = terms[terms < len(index.words)]
        plain = Counter()
        for t in terms.tolist():
            for postings in index.lists[t].values():
                plain.update(dict(postings))
        for threshold in (0.3, 0.5, 0.7):
            assert {i for i, _ in index.search(terms, threshold)} == {i for i, x in plain.items() if x >= threshold - 1e-5}


def test_fingerprints_and_groups_match_brute_force(docs, none):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[1].fingerprint == by_id[2].fingerprint == 0
    parent = {r.doc_id: r.doc_id for r in rows if r.doc_id is not None}

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for a in parent:
        for b in parent:
            if bin((by_id[a].fingerprint ^ by_id[b].fingerprint) & (2**64 - 1)).count("1") <= simhash.RADIUS:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    assert all(by_id[d].component_id == find(d) for d in parent)
    assert simhash.near_duplicate_groups(none).count() == 0


def test_tiles_link_what_all_pairs_link():
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base ^ (np.uint64(1) << random.integers(0, 64, 40).astype(np.uint64)) for _ in range(40)]))
    a, b = simhash.tile_links(prints, 4)
    group = {int(p): int(p) for p in prints}
    group.update(zip(map(int, a), map(int, b)))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    assert all((group[int(prints[i])] == group[int(prints[j])]) for i, j in zip(*np.nonzero(near)))


@pytest.fixture(scope="module")
def tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no folder of public vocabularies")
    return bpe.broadcast_tokenizer(spark)


def test_tokens_match_the_public_library_and_decode(docs, none, tokenizer):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode_texts(bpe.encode_texts(docs, tokenizer), tokenizer).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "")
    assert bpe.encode_texts(none, tokenizer).count() == 0


def test_perfect_hash_fills_every_slot():
    keys = [f"key {i}".encode() for i in range(5000)]
    assert sorted(bpe.MinimalPerfectHash(keys)(keys).tolist()) == list(range(5000))


def test_repeated_passages_match_brute_force(spark, none):
    shared = prose(70, 20)
    texts = [prose(71, 50) + shared, shared + prose(72, 50), None, "", "short", LONG, shared[5:70] + LONG[:3000], prose(71, 50) + shared, "é" * 60, "xé" + "é" * 40]
    df = spark.createDataFrame([(9 - i, t, 0) for i, t in enumerate(texts)] + [(None, shared, 0)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated(df).collect()}
    seen: set[bytes] = set()
    for doc in range(10):
        text, gone = (texts[9 - doc] or "").encode(), set()
        own = [text[k : k + 50] for k in range(len(text) - 49)]
        for k, s in enumerate(own):
            if s in seen:
                gone.update(range(k, k + 50))
        seen.update(own)
        assert got[doc].kept == bytes(c for k, c in enumerate(text) if k not in gone)
        assert got[doc].n_spans == sum(k - 1 not in gone for k in gone)
    assert got[None].kept == shared.encode()
    assert suffix_dedup.remove_repeated(none).count() == 0


def test_a_repeated_doc_id_is_judged_by_each_text(spark):
    old, new = prose(80, 30), prose(81, 30)
    rows = [(1, old), (2, "head " + old), (2, new), (2, new), (3, old + new), (3, "short"), (3, "x" * 40 + old)]
    got = suffix_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, old), (2, "head "), (2, new), (2, new), (3, ""), (3, "short"), (3, "x" * 40)]
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == sorted(expected)


def test_large_shards_are_judged_in_pieces(spark):
    start = "https://library.example.org/"
    texts = [f"{k * 7919 % 300:09d}{start}{k % 280:030d}" for k in range(400)]
    texts += [t[3:] for t in texts[:200]]
    read = []

    def batches():
        for k in range(0, 600, 50):
            read.append(k)
            rows = [[7] * 50, list(range(k, k + 50)), [0] * 50, [64 + 1] * 50, [t[:50].encode() for t in texts[k : k + 50]]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["shard", "doc_id", "digest", "place", "snippet"])

    next(suffix_dedup.judge_shards(batches(), 5000))
    assert len(read) < 4
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeated(df, 1000).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeated(df).collect()}
    assert sum(n for _, n in got.values()) >= 200


def test_language_model_knows_what_it_learnt(spark, docs, none):
    training = spark.createDataFrame([(i, prose(i, 60)) for i in range(200)], "doc_id long, text string")
    scored = {r.doc_id: r for r in ngram_lm.score_texts(docs, training).collect()}
    assert len(scored) == len(TEXTS) + 1
    assert scored[0].n_tokens == scored[1].n_tokens == 1 and scored[0].score == scored[1].score
    assert scored[10].score > scored[10].base_score * 1.05
    assert scored[4].score == scored[5].score and scored[4].n_known == 81
    assert ngram_lm.score_texts(none, training).count() == 0
    assert ngram_lm.score_texts(docs, none).count() == len(TEXTS) + 1


def test_trie_probabilities_add_up(spark):
    training = spark.createDataFrame([(i, prose(i, 60)) for i in range(50)], "doc_id long, text string")
    rows = ngram_lm.count_corpus(training).where(F.col("kind") == ngram_lm.STRING).toPandas()
    codes, n = rows["key"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    model = ngram_lm.MappedModel(ngram_lm.build_trie(ngram_lm.string_levels((codes & np.uint64(0xFFFFFF), n), codes, n))).open()
    for context in (b"amber", b" birc", b"zzzzz"):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert abs((10 ** model.look_up(codes)).sum() - 1) < 0.1


def test_scores_match_plain_counts(spark):
    learnt = [prose(i, 30) for i in range(20)]
    asked = learnt[:3] + [prose(99, 30), "zebra", ""]
    seen = [Counter() for _ in range(7)]
    follow = [Counter() for _ in range(7)]
    kinds = [Counter() for _ in range(7)]
    for text in learnt:
        line = "\n" * 5 + text + "\n"
        for at in range(5, len(line)):
            for k in range(1, 7):
                s = line[at - k + 1 : at + 1]
                kinds[k][s[:-1]] += s not in seen[k]
                seen[k][s] += 1
                follow[k][s[:-1]] += 1

    def chance(s):
        k = len(s)
        if k == 1:
            return (seen[1][s] + 1) / (follow[1][""] + 256)
        if not follow[k][s[:-1]]:
            return chance(s[1:])
        return (max(seen[k][s] - 0.75, 0) + 0.75 * kinds[k][s[:-1]] * chance(s[1:])) / follow[k][s[:-1]]

    docs, training = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (asked, learnt))
    for r in ngram_lm.score_texts(docs, training).collect():
        line = "\n" * 5 + asked[r.doc_id] + "\n"
        assert r.score == pytest.approx(sum(np.log10(chance(line[at - 5 : at + 1])) for at in range(5, len(line))), abs=1e-3)


def test_rare_strings_stay_in_the_model_of_a_large_corpus(spark):
    rare = "quixotic jackdaws vex my big sphinx"
    training = spark.createDataFrame([(1, rare), (2, "river stone " * 900_000)], "doc_id long, text string")
    score = ngram_lm.score_texts(training.where("doc_id = 1"), training).first().score
    assert score > -1.0 * len(rare)


def test_languages_are_told_apart(spark, docs, none):
    german = "und der nicht ein schön über straße weiß für haben werden".split()
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(german if i % 2 else WORDS, 40)), "de" if i % 2 else "en") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(df.where("doc_id < 300"))
    tested = language_id.predict_language(df.where("doc_id >= 300"), model).collect()
    assert sum(r.lang == r.lang_pred for r in tested) >= 98 and all(0 <= r.score <= 1 for r in tested)
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[8] in ("de", "en")
    assert language_id.fit_language_model(none) is None
    assert {r.lang_pred for r in language_id.predict_language(docs, None).collect()} == {"und"}


def test_quality_counts_and_verdicts(spark, docs, none):
    random = np.random.default_rng(2)
    good = [(i, prose(i, 90), 1) for i in range(0, 300, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in random.choice(WORDS, 90)), 0) for i in range(1, 300, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality_model(rows.where("doc_id < 200"), rows.where("doc_id < 200"))
    judged = quality.judge_quality(rows.where("doc_id >= 200"), model).collect()
    assert all(r.kept == (r.quality == 1) for r in judged)
    for r in quality.judge_quality(docs, None).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(words) >= 50 and 2 * len(repeated) <= len(words))
    assert quality.judge_quality(none, None).count() == 0
    assert quality.fit_quality_model(none, rows.where("false")) is None


def test_the_quality_fit_holds_its_training_rows_once(spark):
    rows = spark.createDataFrame([(i, prose(i, 60), i % 2) for i in range(1000)], "doc_id long, text string, quality int")
    tracemalloc.start()
    try:
        assert quality.fit_quality_model(rows, rows) is not None
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.25 * 1000 * 2 * quality.BUCKETS * np.dtype(np.float32).itemsize
