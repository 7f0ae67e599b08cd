"""Text operators against brute force on small, made-up rows.

The rows include nulls, blank and repeated texts, and columns whose names clash
with those that the operators add.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skylark.llm import (decontaminate, mixing, near_duplicates, nearest, quality, repeated_text, sharding,
                         textblocks, token_files, toxicity, transducer)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string"


def invented_texts():
    """Random words, with near copies, repeated passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 90, 200]))) for _ in range(90)]
    for text in texts[:40]:
        changed = text.split()
        for _ in range(rng.choice([0, 1, 1, 3, 8])):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
    texts += [texts[3] + "\n" + texts[60] + " " + texts[61], "it it " * 400, "it it " * 300]
    return [*texts, None, "", " \n\t", None, texts[5], texts[5], "<|endoftext|> I'm don't, 3.5   x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 11 == 0 else f"site{i % 4}", "x", "y")
            for i, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, rows[7], rows[8]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent, block", [(4, 85, 400_000), (2, 50, 300)])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = {r["doc_id"]: shingles(r["text"], size) for r in docs.collect()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(docs, size, percent).distinct().collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(docs, empty):
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(
        r[0] for r in groups.select("component_id").distinct().collect())
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_text_matches_brute_force(docs, length):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    count = Counter(t[p:p + length] for _, t in texts for p in range(len(t) - length + 1))
    expected = set()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - length + 1):
            if count[text[p:p + length]] > 1:
                gone[p:p + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        expected.add((doc_id, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                      hashlib.sha256(kept).hexdigest()))
    found = repeated_text.remove_repeated_text(docs, length)
    assert {tuple(r) for r in found.withColumn("kept", F.sha2("kept", 256)).collect()} == expected


def test_slices_find_the_same_runs(monkeypatch):
    rng = np.random.default_rng(2)
    texts = [rng.integers(97, 107, n).astype(np.uint8) for n in (50_000, 3, 0, 399, 400, 401, 9_000, 1_610, 12)]
    texts.append(texts[0][:20_000])
    bounds = np.cumsum([0, *map(len, texts)])
    block = textblocks.TextBlock(None, np.concatenate(texts), bounds)
    whole = repeated_text.anchor_runs(block, 400)
    monkeypatch.setattr(repeated_text, "SLICE", 1_700)
    assert repeated_text.anchor_runs(block, 400).tolist() == whole.tolist()
    assert (whole[:, 5] - whole[:, 4] + 1).sum() == sum(max(0, len(t) - 399) for t in texts)


def test_a_text_of_30_megabytes(spark):
    text = np.random.default_rng(1).integers(97, 123, 30_000_000).astype(np.uint8)
    text[29_000_000:29_001_000] = text[5_000:6_000]
    table = spark.createDataFrame([(1, text.tobytes().decode()), (2, "short")], "doc_id long, text string")
    found = repeated_text.remove_repeated_text(table).drop("kept").collect()
    assert sorted(map(tuple, found)) == [(1, 30_000_000, 2_000, 2), (2, 5, 0, 0)]


def test_passage_in_many_surroundings_is_not_sorted_by_one_task(spark, monkeypatch):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=200))
    texts = ["".join(rng.choices("abcdefgh", k=90)) + passage + "".join(rng.choices("abcdefgh", k=90)) for _ in range(700)]
    texts += texts[:5]
    sorted_runs, induced = [], repeated_text._induced
    monkeypatch.setattr(repeated_text, "_induced", lambda texts, wanted, length: (
        sorted_runs.append(wanted), induced(texts, wanted, length))[1])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeated_text(table, 60).collect()}
    assert all(r["count"] <= 500 for r in sorted_runs[0].groupBy("name").count().collect())
    seen = Counter(t[a:a + 60] for t in texts for a in range(len(t) - 59))
    for i, text in enumerate(texts):
        gone = {b for a in range(len(text) - 59) if seen[text[a:a + 60]] > 1 for b in range(a, a + 60)}
        assert kept[i].decode() == "".join(c for b, c in enumerate(text) if b not in gone)


def test_reading_kept_digests_sends_no_text_to_python(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = repeated_text.documents_without_repeats(spark, scratch)
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()
    assert kept.count() == docs.count()


def test_shards_follow_the_mixture(docs, empty, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 20)
    rows = sharding.interleave_shards(docs, 7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == docs.count()
    mixture = Counter((r["source"], r["shard"]) for r in rows)
    for source in {r["source"] for r in rows}:
        counts = [mixture[source, s] for s in range(7)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleave_shards(empty, 7).count() == 0


def test_shards_are_ranked_in_small_buckets(spark, monkeypatch):
    counts = []
    monkeypatch.setattr(sharding, "stored", lambda df, purpose: counts.append(df) or df)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"))
    rows = sharding.interleave_shards(docs, 7).orderBy("shard", "slot").select("doc_id")
    assert counts[0].agg(F.max("n")).first()[0] < 4_000
    assert rows.collect() == docs.select("doc_id").orderBy(F.xxhash64(F.lit(17), "doc_id")).collect()


def test_mixture_meets_its_targets(docs, empty, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 20)
    rows = mixing.plan_mixture(docs, mixing.word_count()).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert all(r["taken"] == r["size"] * len(r["shards"]) <= 2 * r["size"] and None not in r["shards"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in rows)
    assert mixing.mixed_documents(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, empty):
    rng = random.Random(3)
    item = [f"w{i}" for i in range(30)]
    edited = [w for i, w in enumerate(item) if i % 9] + ["new"]
    other = rng.sample(item, 30)
    texts = [" ".join(["a", "b", *words, "c"]) for words in (item, edited, other)]
    more = spark.createDataFrame([(1000 + i, t, "en", "s", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "two words"), (None, "")],
                                      "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs.unionByName(more), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000, 1), (1001, 1)}
    assert {r["doc_id"]: (r["score"], r["first_word"], r["last_word"]) for r in found}[1000] == (1.0, 2, 32)
    assert decontaminate.drop_contaminated(docs.unionByName(more), benchmark).count() == docs.count() + 1
    assert decontaminate.find_benchmark_items(empty, benchmark).count() == 0


def test_edited_copies_are_found_however_many_there_are(spark):
    rng = random.Random(8)
    item = [f"word{i}" for i in range(30)]
    copy = [f"other{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    texts = [" ".join([*(f"w{rng.randrange(10**6)}" for _ in range(40)), *copy, f"end{i}"]) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(50))


def plain_alignment(item, text):
    """The best Smith-Waterman score, as a share of a full match."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_every_edited_copy_of_a_plain_search_is_found(spark):
    rng = random.Random(4)
    common = [f"c{i}" for i in range(30)]
    items = [[rng.choice(common) if rng.random() < 0.5 else f"i{n}w{i}" for i in range(rng.randint(9, 60))]
             for n in range(12)]
    texts = []
    for n in range(150):
        copy, rate = [], rng.choice([0.05, 0.15, 0.25, 0.33, 0.4])
        for i, word in enumerate(items[n % 12]):
            edit = rng.choice("sid") if n % 3 and rng.random() < rate else "s" if not n % 3 and i % 3 == n % 2 else ""
            copy += {"s": ["new"], "i": [word, f"n{i}"], "d": [], "": [word]}[edit]
        texts.append([*rng.choices(common, k=rng.randint(0, 40)), *copy, *rng.choices(common, k=rng.randint(0, 40))])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {(i, j): plain_alignment(item, text) for i, text in enumerate(texts) for j, item in enumerate(items)}
    expected = {pair: score for pair, score in expected.items() if score >= 0.5}
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert len(expected) > 80
    assert found == pytest.approx(expected)


def test_tokens_equal_the_library(docs, spark, scratch):
    from tokenizers import Tokenizer
    path = transducer.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    ids = [library.encode(t, add_special_tokens=False).ids for _, t in rows]
    counts = transducer.count_tokens(docs, path).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in counts) == [
        (i, len(t.encode()), len(own)) for (i, t), own in zip(rows, ids, strict=True)]
    token_files.write_token_files(docs, path, 1, f"{scratch}/ids")
    start, expected = 0, []
    for (doc_id, _), own in zip(rows, ids, strict=True):
        expected.append((doc_id, start, len(own) + 1, zlib.crc32(np.array([*own, 1], "<u4").tobytes())))
        start += len(own) + 1
    assert sorted(map(tuple, token_files.read_token_files(spark, f"{scratch}/ids").collect())) == expected


def test_special_strings_are_matched_by_case(spark):
    from tokenizers import Tokenizer
    path = transducer.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made up for the test: a special token's string in several spellings.
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "x<|EndOfText|>y", "x<|endoftext|>y", "X<|endoftext|>Y"]
    for order in (texts, texts[::-1]):
        table = spark.createDataFrame(list(enumerate(order)), "doc_id long, text string").coalesce(1)
        counts = {r["doc_id"]: r["n_tokens"] for r in transducer.count_tokens(table, path).collect()}
        assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(order)}


@pytest.mark.parametrize("size", [0, 1, 511, 512, 3000])
@pytest.mark.parametrize("limit", [1, 300, 2**32])
def test_packed_ids_round_trip(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size, dtype=np.uint32)
    ids[::40] = 2**32 - 1
    assert np.array_equal(token_files.unpack_ids(token_files.pack_ids(ids)), ids)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-9, 9, 8)]) for i in range(300)]
    rows += [(i, rows[4][1]) for i in range(300, 340)]
    table = spark.createDataFrame([*rows, (900, None), (901, []), (902, [1, None]), (903, [5, 5])], "vec_id long, vector array<long>")
    found = nearest.nearest_vectors(table.repartition(4), F.col("vec_id") % 10 == 0, 5).collect()
    expected = set()
    for q, own in rows:
        if q % 10 == 0:
            best = sorted((-int(np.dot(own, v)), i) for i, v in rows if i != q)[:5]
            expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1, 0]), *[(1, [9, 0])] * 7, *[(i, [10 - i, 1]) for i in range(2, 9)]]
    for order in (rows, [*rows[8:], *rows[:8]]):
        table = spark.createDataFrame(order, "vec_id long, vector array<long>").coalesce(1)
        found = nearest.nearest_vectors(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()
        assert [(r["vec_id"], r["score"]) for r in found] == [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5)]


def test_learned_scores_on_held_out_labels(spark, data_root, docs, empty):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = quality.document_quality(spark, tables).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    assert judged.where("keep = (label = 1)").count() > 0.98 * judged.count()
    toxic = toxicity.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id")
    toxic = toxic.join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    for language in ("lang = 'en'", "lang <> 'en'"):
        found = Counter((r.toxic, r.predicted) for r in toxic.where(language).select("toxic", "predicted").collect())
        assert found[1, 1] >= 0.85 * (found[1, 1] + found[1, 0])
        assert found[1, 1] >= 0.85 * (found[1, 1] + found[0, 1])
    for table in (docs, empty):
        assert toxicity.score_toxicity(table, labels).where("score between 0 and 1").count() == table.count()
        assert quality.judge_quality(table, labels).where("quality between 0 and 1").count() == table.count()


def test_shared_counts_match_plain_kneser_ney(spark):
    words = "abcdef zbcdef ybcdef axcdef abcdef cd d bcdefghi".split()
    texts = spark.createDataFrame([(" ".join(words[:5]), None), (" ".join(words[5:]), 1)], "text string, toxic int")
    padded = ["\0" * toxicity.ORDER + " " + w + " " for w in words]
    seen = Counter(w[i - toxicity.ORDER + 1:i + 1] for w in padded for i in range(toxicity.ORDER + 1, len(w)))

    def kinds(end):
        if len(end) > 1 and end[0] in "\0 ":
            return sum(n for gram, n in seen.items() if gram.endswith(end))
        return len({gram[-len(end) - 1] for gram in seen if gram.endswith(end)})

    def chance(end):
        if not end:
            return 1 / 256
        follow = {gram[-1] for gram in seen if gram[:-1].endswith(end[:-1])}
        total = sum(kinds(end[:-1] + last) for last in follow)
        own = max(kinds(end) - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(follow) * chance(end[1:])
        return own / total

    found = toxicity._shared_probability(toxicity._count_grams(texts)).collect()
    assert len(found) == len({gram[1:] for gram in seen})
    for row in found:
        end = row.suffix.to_bytes(toxicity.ORDER - 1, "big").decode()
        assert row.shared == pytest.approx(chance(end))


def test_rare_words_keep_their_evidence(docs, spark, monkeypatch):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    expected = sorted(map(tuple, toxicity.score_toxicity(docs, labels).collect()))
    monkeypatch.setattr(toxicity, "MODEL_GRAMS", 300)
    assert sorted(map(tuple, toxicity.score_toxicity(docs, labels).collect())) == expected


def test_pipeline_keeps_columns_between_stages(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == names
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert {"shard", "slot"} < set(corpus_pipeline.STAGES[-1][1](spark, docs, tables).columns)
