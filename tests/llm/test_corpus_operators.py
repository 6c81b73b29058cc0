"""Language, quality, mixing, archives, fingerprints and scoring on small rows made up for the tests."""

import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, language_id, maxent, mixing, quality_rules, queries, warc

EN = "the of and to in that was with for his this from they have not but what all were when".split()
DE = "der die und den von das mit sich des auf für ist nicht eine als auch werden aus hat dass".split()


def prose(words, n, rng):
    return " ".join(rng.choice(words) + rng.choice(["", rng.choice(words)]) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(lang, prose(words, 40, rng)) for _ in range(60) for lang, words in (("en", EN), ("de", DE))]
    samples = language_id.language_samples(spark.createDataFrame([*rows[:60], (None, "x"), ("en", None)], "lang string, text string"))
    found = spark.createDataFrame([*rows[60:], ("und", None), ("und", ""), ("und", "12 !")], "lang string, text string")
    found = found.select("lang", language_id.language_of(F.col("text"), samples).alias("l")).collect()
    assert all(r["l"]["lang"] == r["lang"] and 0 <= r["l"]["score"] <= 1 for r in found)
    assert [r["l"]["rejected"] for r in found[-3:]] == [True] * 3 and not any(r["l"]["rejected"] for r in found[:-3])
    nothing = spark.range(1).select(language_id.language_of(F.lit("text"), {}).alias("l")).first()["l"]
    assert nothing["lang"] == "und"


def test_copies_take_one_place_in_a_language_sample(spark):
    rows = [("en", f"text {chr(97 + i)}") for i in range(12) for _ in range(30)]
    samples = language_id.language_samples(spark.createDataFrame(rows, "lang string, text string"), texts=12)
    assert sorted(samples["en"].replace(b"text", b"").split()) == [bytes([97 + i]) for i in range(12)]


def test_long_texts_keep_their_margin(spark):
    rng = random.Random(8)
    rows = [(lang, prose(words, 40, rng)) for _ in range(60) for lang, words in (("en", EN), ("de", DE))]
    samples = language_id.language_samples(spark.createDataFrame(rows, "lang string, text string"))
    long = spark.createDataFrame([("en", prose(EN, 400_000, rng)), ("de", prose(DE, 400_000, rng))], "lang string, text string")
    found = long.select("lang", language_id.language_of(F.col("text"), samples).alias("l")).collect()
    assert all(r["l"]["lang"] == r["lang"] and not r["l"]["rejected"] for r in found)


def counts_by_hand(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, seen, lines = word.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if word.search(line):
            lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered)


def test_quality_counts_equal_a_count_by_hand(spark):
    rng = random.Random(2)
    parts = [" ", " ", "\n", "a", "b", "é", "日", "#", " ", "\r\n", "a b c ", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", quality_rules.measure(F.col("text")).alias("m")).collect()
    assert [tuple(r["m"]) for r in found] == [counts_by_hand(r["text"]) for r in found]


def test_cutoffs_hold_their_bound_and_need_enough_texts(spark):
    rng = random.Random(3)
    rows = [(i, "big" if i % 10 else None, rng.random() ** 4, 1) for i in range(6000)]
    measured = spark.createDataFrame(rows, "doc_id long, s string, x double, quality int")
    cutoffs = quality_rules.choose_cutoffs(measured, "s", F.col("quality") == 1, {"x": "x"}, limit=0.05)
    assert set(cutoffs) <= {("big", "x"), (None, "x")} and ("big", "x") in cutoffs
    rejected = [x > cutoffs["big", "x"] for _, s, x, _ in rows if s]
    assert 0.01 < sum(rejected) / len(rejected) < 0.05
    assert quality_rules.choose_cutoffs(measured.limit(20), "s", F.col("quality") == 1, {"x": "x"}) == {}
    assert math.isclose(quality_rules.binomial_tail(1, 3, 0.5), 0.5)


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    sizes = {"a": 30, "b": 400, "c": 60, "d": 0, None: 90}
    rows = [(i, s, rng.randint(0, 50) * (s != "d")) for s, n in sizes.items() for i in range(n + 2)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    placed = mixing.assign_positions(sized, mixing.plan_sources(sized)).collect()
    words = {s: sum(r[2] for r in rows if r[1] == s) for s in sizes}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    left, full = 1.5 * sum(words.values()), {}
    while over := [s for s in words if s not in full and
                   left * weights[s] / sum(weights[t] for t in words if t not in full) > 2 * words[s]]:
        full |= {s: 2 * words[s] for s in over}
        left = 1.5 * sum(words.values()) - sum(full.values())
    open_weight = sum(w for s, w in weights.items() if s not in full)
    for source in sizes:
        own = [r for r in placed if r["source"] == source]
        target = full.get(source, left * weights[source] / open_weight if open_weight else 0)
        assert math.isclose(own[0]["target"], target) and own[0]["source_size"] == words[source]
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert all(0 <= p["position"] <= 1 for r in placed for p in r["passes"])
    assert mixing.assign_positions(sized.limit(0), mixing.plan_sources(sized.limit(0))).collect() == []


def test_positions_follow_the_schedule(spark):
    line = F.array(*[F.struct(F.lit(a).alias("at"), F.lit(w).alias("w")) for a, w in mixing.LATE])
    due = spark.range(11).select((F.col("id") / 10).alias("share"), mixing.moment_due(F.col("id") / 10, line).alias("t"))
    for row in due.collect():
        area = 0.0
        for (a, u), (b, v) in zip(mixing.LATE, mixing.LATE[1:], strict=False):
            x = min(max(row["t"] - a, 0), b - a)
            area += u * x + (v - u) * x * x / (2 * (b - a))
        assert math.isclose(area, row["share"], abs_tol=1e-9)


def test_archives_come_back_whole_and_skip_unwanted_payloads(spark, tmp_dir):
    payloads = [b"", b"x", "é\r\n\r\nWARC/1.1\r\n".encode() * 50, random.Random(5).randbytes(300_000)]
    rows = [(f"<urn:{i}>", "response" if i < 3 else "revisit", f"http://h/{i}", "2024-01-01T00:00:00Z",
             None if i < 3 else "<urn:2>", hashlib.sha1(p).hexdigest(), len(p), p) for i, p in enumerate(payloads)]
    rows[3] = (*rows[3][:7], None)
    rows.append(("<urn:4>", "response", None, "2024", None, hashlib.sha1(payloads[3]).hexdigest(), 300_000, payloads[3]))
    schema = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary")
    warc.write_warc(spark.createDataFrame(rows, schema), f"{tmp_dir}/w", file_bytes=1000)
    warc.register(spark)
    archive = spark.read.format("warc").load(f"{tmp_dir}/w")
    found = sorted(map(tuple, archive.drop("http_headers").collect()))
    assert found == [tuple(r) for r in rows]
    wanted = archive.where("record_type = 'response' and target_uri = 'http://h/1'")
    assert [bytes(r["payload"]) for r in wanted.collect()] == [b"x"]
    heads = spark.read.format("warc").option("payload", "false").load(f"{tmp_dir}/w")
    assert heads.where("payload is not null").count() == 0 and heads.count() == 5


def test_archives_of_repeated_tasks_are_left_out(spark, small_dir, monkeypatch):
    written = warc.write_warc

    def with_leftovers(records, folder, **rest):
        index = written(records, folder, **rest)
        whole = Path(index.first()["file"].removeprefix("file:")).read_bytes()
        # Made up for the test: what a first attempt leaves, once finished and once cut off.
        Path(folder.removeprefix("file:"), "again.warc.gz").write_bytes(whole)
        Path(folder.removeprefix("file:"), "cut.warc.gz").write_bytes(whole[:len(whole) // 2])
        return index

    monkeypatch.setattr(warc, "write_warc", with_leftovers)
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert len(queries.archived_pages(spark, small_dir).collect()) == pages


def test_fingerprints_ignore_order_and_take_changes(spark):
    a, b, c = "One two.\n", "Three four.\n", "Five.\n"
    row = spark.createDataFrame([(a + b + c, c + a + b, a + b, c, None)], "x string, y string, ab string, c string, n string")
    f = {name: fingerprints.fingerprint(F.col(name)) for name in row.columns}
    found = row.select(*[value.alias(name) for name, value in f.items()],
                       fingerprints.insert(f["ab"], f["c"]).alias("put"), fingerprints.delete(f["x"], f["c"]).alias("cut"),
                       fingerprints.likeness(f["x"], f["ab"]).alias("near")).first()
    assert found["x"] == found["y"] == found["put"] and found["cut"] == found["ab"] != found["x"]
    assert 0.6 < found["near"] < 1 and not any(found["n"])


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, prose(EN if i % 2 else DE, 60, rng), i % 10 == 0) for i in range(600)]
    rows += [(None, None, None), (900, "", True), (901, "Neverseen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r for r in maxent.score_texts(docs).collect()}
    held = [r for r in found.values() if r["held_out"] and r["n_tokens"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    learned = [w for _, text, out in rows if not out for w in [*(text or "").lower().split(), None]]
    n, v = len(learned), len(set(learned))
    text = rows[10][1].lower().split()
    expected = sum(math.log10((learned.count(w) + 0.1) / (n + 0.1 * (v + 1))) for w in [*text, None])
    assert math.isclose(found[10]["base_score"], expected, rel_tol=1e-9) and found[10]["train_tokens"] == n
    assert (found[901]["n_tokens"], found[901]["n_known"], found[900]["n_tokens"]) == (2, 1, 1)


def test_every_training_text_moves_weights(spark):
    texts = [f"left{i} right{i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    untrained = maxent.Model(np.zeros(maxent.CLASSES, np.float32), np.full(maxent.CLASSES << maxent.BITS, 0.5),
                             np.zeros(maxent.CLASSES * maxent.ROWS + maxent.HALVES, np.float32))
    weights = maxent.train(docs, untrained).weights[:maxent.CLASSES * maxent.ROWS].reshape(maxent.ROWS, -1)
    found = maxent.tokens(pa.array(texts))
    after_first = maxent.class_rows(maxent.features(found))[2][found.place == 1]
    assert weights[after_first].any(axis=1).all()


def test_words_of_one_class_depend_on_the_words_before(spark):
    rows = [(i, "red onetail" if i % 2 else "blue twotail", False) for i in range(400)]
    rows += [(1000, "red onetail", True), (1001, "red twotail", True), (1002, "blue onetail", True), (1003, "blue twotail", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    score = {r["doc_id"]: r["score"] for r in maxent.score_texts(docs).where("held_out").collect()}
    assert score[1000] > score[1001] + 0.1 and score[1003] > score[1002] + 0.1


def test_chances_of_all_words_of_a_class_add_up():
    rng = np.random.default_rng(7)
    mass = np.zeros(maxent.CLASSES << maxent.BITS)
    leaf = (3 << maxent.BITS) + rng.choice(1 << maxent.BITS, 500, replace=False)
    mass[leaf] = rng.integers(1, 90, 500)
    weights = rng.normal(size=maxent.CLASSES * maxent.ROWS + maxent.HALVES).astype(np.float32)
    model = maxent.Model(np.zeros(maxent.CLASSES, np.float32), maxent.upper_shares(mass), weights)
    history = np.repeat(rng.integers(0, 1 << 60, (3, 1)).astype(np.uint64), 500, axis=1)
    path = np.prod([np.where(upper, share, 1 - share) for _, upper, share in maxent.halvings(leaf, history, model)], axis=0)
    assert math.isclose(path.sum(), 1, rel_tol=1e-6)
