"""Operators that compare texts with each other, against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from conftest import sentence
from twinseek.llm import contamination, jobs, neardup, substrings, treeweight, webarchive


def test_passages_removed_once(docs, no_docs, rows):
    assert substrings.remove_repeats(no_docs).count() == 0
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    seen = set()
    for key, text in rows:
        body = (text or "").encode()
        gone, own = bytearray(len(body)), set()
        for p in range(len(body) - 49):
            own.add(body[p:p + 50])
            if body[p:p + 50] in seen:
                gone[p:p + 50] = b"\1" * 50
        seen |= own
        assert bytes(found[key]["kept_bytes"]) == bytes(c for c, g in zip(body, gone) if not g)
        assert found[key]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))


def test_loser_tree_merges_front_coded_runs():
    random.seed(3)
    runs, every = [], []
    for _ in range(5):
        strings = sorted(bytes(random.choices(b"ab", k=substrings.WIDTH)) if random.random() < 0.7 else b"a" * substrings.WIDTH
                         for _ in range(random.randrange(60)))
        matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, substrings.WIDTH)
        shared, rest = substrings.front_code(matrix)
        assert (substrings.front_decode(shared, rest) == matrix).all()
        runs.append((matrix.view(">u8").tolist(), shared.tolist()))
        every.append(strings)
    order, lengths = substrings.merge_runs(runs)
    streams = [iter(s) for s in every]
    merged = [next(streams[r]) for r in order]
    assert merged == sorted(sum(every, []))
    for i in range(1, len(merged)):
        common = next((k for k, (a, b) in enumerate(zip(merged[i - 1], merged[i])) if a != b), substrings.WIDTH)
        assert lengths[i] == common


def test_near_duplicates_match_brute_force(spark, docs, no_docs, rows):
    assert neardup.near_duplicates(no_docs).count() == 0
    base = sentence(9, 120)
    more = [(100 + i, base.replace(base.split()[3 + 9 * i], f"new{i}", 1)) for i in range(8)] + [(99, base), (None, base), (98, base)]
    every = rows + more
    found = neardup.near_duplicates(spark.createDataFrame(every, "doc_id bigint, text string")).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert len(found) == len(every) and classes[None] == 98
    assert {classes[k] for k, _ in more} == {98}
    assert classes[3] == classes[4] == classes[5] == 3 and classes[0] == classes[1] == classes[2] == 0
    assert all(classes[k] == k for k in (6, 7, 8, 9, 10, 11, 12))


def test_near_duplicates_inside_a_family_of_similar_texts(spark):
    """Texts just below the threshold share buckets, and no pair above it gets lost among them."""
    frame = sentence(9, 300).split()
    texts = []
    for i in range(240):
        words = list(frame)
        for k in range(7):
            words[20 + 40 * k] = f"own{i // 2 if i < 80 and k < 2 else i + 1000}x{k}"
        texts.append((i, " ".join(words)))
    sets = [{tuple(t.split()[j:j + 5]) for j in range(296)} for _, t in texts]
    similar = {(i, j) for i in range(240) for j in range(i) if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8}
    assert similar == {(i + 1, i) for i in range(0, 80, 2)}
    found = neardup.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 if i < 80 else i for i in range(240)}


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64)
    left, right = np.where(elements <= 200, 1.5, 0.0), np.where(elements > 50, 1.5, 0.0)
    chosen = np.concatenate([np.flatnonzero(left), np.flatnonzero(right)])
    rows = np.repeat([0, 1], [np.count_nonzero(left), np.count_nonzero(right)])
    found = neardup.signatures(elements[chosen], rows, 2, np.full(len(rows), 1.5), k=2000)
    assert abs(np.mean(found[0] == found[1]) - 0.5) < 0.05


def test_contamination_equals_exhaustive_search(spark, docs, no_docs):
    items = [(i, sentence(50 + i, 20) + " " + sentence(80 + i, 12)) for i in range(40)] + [(90, None), (91, ""), (92, "one")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert contamination.find_contamination(no_docs, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.where("false")).where(F.size("contamination") > 0).count() == 0
    leaks = [(i, sentence(i, 200) + "\n" + items[i][1].upper() + " " + sentence(300 + i, 90)) for i in range(40)] + [(41, items[3][1][:60]), (42, None)]
    found = contamination.find_contamination(spark.createDataFrame(leaks, "doc_id bigint, text string"), benchmark).collect()
    assert {r["doc_id"]: [h["item"] for h in r["contamination"]] for r in found} == {i: [str(i)] if i < 40 else [] for i, _ in leaks}
    index = contamination.ItemIndex.build([(i, t) for i, t in items if t], 0.6)
    for terms in contamination._pair_lists([items[7][1] + " " + items[8][1][:80], sentence(1, 50)]):
        scores = {}
        for t in set(terms):
            for item, weight in index.postings.get(t, []):
                scores[item] = scores.get(item, 0) + weight
        for threshold in (0.05, 0.3, 0.6):
            assert {i for i, _ in index.search(set(terms), threshold)} == {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_short_answers_count_only_after_their_question(spark):
    items = [(1, "Which far island did the old sailor describe to the children? Zanzibar")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [(1, "Well. " + items[0][1] + "! " + sentence(1)), (2, items[0][1].replace("Zanzibar", "Nobody knows that.") + " But Zanzibar is far.")]
    found = contamination.find_contamination(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark).collect()
    assert {r["doc_id"]: len(r["contamination"]) for r in found} == {1: 1, 2: 0}


def test_scores_do_not_depend_on_the_number_of_parts(spark, monkeypatch):
    items = [(i, sentence(50 + i, 12 + i % 7) + " " + sentence(80 + i, 6)) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(i, sentence(i, 90) + " " + t[:len(t) - i % 9]) for i, t in items], "doc_id bigint, text string")

    def hits():
        rows = contamination.find_contamination(docs, benchmark).collect()
        return {(r["doc_id"], h["item"]): (round(h["score"], 9), h["first_word"]) for r in rows for h in r["contamination"]}

    whole = hits()
    monkeypatch.setattr(contamination, "PART_BYTES", 1000)
    assert len(whole) >= 40 and hits() == whole


def log_chances(counts):
    """Chances of all grams from one tree weighting, and from one that is summed over groups of contexts."""
    keys = np.array(sorted(counts), np.uint64)
    amounts = np.array([counts[k] for k in keys.tolist()], float)
    group = (keys >> np.uint64(8)) % np.uint64(1 << 16) % np.uint64(3)
    parts = [treeweight.summarise_trees(keys[group == g], amounts[group == g]) for g in range(3) if (group == g).any()]
    upper = treeweight.UpperLevels(*(np.concatenate([p[c] for p in parts]) for c in ("slot", "coded", "zeros", "ones")))
    whole = treeweight.UpperLevels(**treeweight.summarise_trees(keys, amounts)).log_chances(keys, amounts)
    for g in range(3):
        assert np.allclose(upper.log_chances(keys[group == g], amounts[group == g]), whole[group == g])
    return dict(zip(keys.tolist(), whole.tolist()))


def test_tree_weighting_is_a_distribution():
    """The chances of all next bytes after a context sum to one, seen or not."""
    text = b"the cat sat on the mat. the dog sat on the log."
    counts = {}
    for i in range(4, len(text)):
        key = int.from_bytes(text[i - 4:i + 1], "big")
        counts[key] = counts.get(key, 0) + 1
    contexts = [b"the ", b" sat", b"zzzz", b"zthe"]
    asked = {int.from_bytes(c + bytes([b]), "big"): 0 for c in contexts for b in range(256)} | counts
    values = log_chances(asked)
    for context in contexts:
        assert math.isclose(sum(10 ** values[int.from_bytes(context + bytes([b]), "big")] for b in range(256)), 1, rel_tol=1e-6)


def test_tree_weighting_uses_six_bytes_of_context():
    counts = [(int.from_bytes(text, "big"), n) for text, n in ((b"1same 1", 50), (b"2same 2", 50), (b"1same 2", 0), (b"3same 1", 0))]
    values = [10 ** value for _, value in sorted(log_chances(dict(counts)).items())]
    assert values[0] > 0.8 and values[1] < 0.2 and values[2] > 0.8 and 0.3 < values[3] < 0.6


def test_scores_learn_from_training_texts(spark, docs, no_docs):
    assert treeweight.score_texts(no_docs, F.lit(False)).count() == 0
    assert treeweight.score_texts(docs, F.lit(True)).where("train_tokens != 0 or isnan(score)").count() == 0
    texts = [(i, sentence(i, 80)) for i in range(60)] + [(60, "Zq#7 xv!9 kj%2 " * 20)]
    found = {r["doc_id"]: r for r in treeweight.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string"), F.col("doc_id") >= 50).collect()}
    rate = {k: -r["score"] / r["n_bytes"] for k, r in found.items()}
    assert max(rate[k] for k in range(50, 60)) < rate[60] / 2
    assert found[0]["n_known"] == found[0]["n_tokens"] == 81


def test_scores_equal_plain_version(spark, docs, rows):
    """Word frequencies and tree weighting against plain Python over all contexts of each text."""
    held = {k for k, _ in rows if k % 3 == 1}
    found = {r["doc_id"]: r for r in treeweight.score_texts(docs, F.col("doc_id") % 3 == 1).collect()}
    bodies = {k: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for k, t in rows}
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t) + [None] for k, t in bodies.items()}
    counts = Counter(w for k, ws in words.items() if k not in held for w in ws)
    total = sum(counts.values())
    grams = {}
    for k, t in bodies.items():
        padded = bytes(6) + t.encode() + b"\xff"
        grams[k] = [int.from_bytes(padded[i:i + 7], "big") for i in range(len(padded) - 6)]
    learned = Counter({g: 0 for gs in grams.values() for g in gs})
    learned.update(g for k, gs in grams.items() if k not in held for g in gs)
    chances = log_chances(learned)
    for k, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (found[k]["n_tokens"], found[k]["n_known"], found[k]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(found[k]["base_score"], base, rel_tol=1e-9)
        assert math.isclose(found[k]["score"], sum(chances[g] for g in grams[k]), rel_tol=1e-3, abs_tol=1e-3 * len(grams[k]))


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"<p>{sentence(i % 30, 50)}</p>") for i in range(80)] + [(80, None, None), (81, "a b\r\nc", "")]
    odd = spark.createDataFrame([(None, "x", "one"), (None, "y", "one"), (5, "z", "one"), (5, "z", "one")], "page_id bigint, url string, html string")
    odd.write.parquet(f"{tmp_path}/pages.parquet")
    back = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or -1, r["record_type"], r["payload_bytes"], r["problem"]) for r in back) == [
        (-1, "response", 3, None)] * 2 + [(5, "response", 3, None)] * 2
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    archives = webarchive.write_archives(table, webarchive.archive_folder(spark))
    found = {int(r["page_id"]): r for r in webarchive.read_archives(archives).collect()}
    last = {}
    for key, _, html in pages:
        last[html or ""] = key
    assert len(found) == len(pages) and all(r["problem"] is None for r in found.values())
    for key, _, html in pages:
        body, row = (html or "").encode(), found[key]
        assert row["payload_digest"] == webarchive.payload_digest(body) and row["payload_bytes"] == len(body)
        if last[html or ""] == key:
            assert row["record_type"] == "response" and bytes(row["payload"]) == body
        else:
            assert row["refers_to"] == str(last[html or ""]) and row["payload"] is None
    assert webarchive.read_archives(webarchive.write_archives(table.where("false"), webarchive.archive_folder(spark))).count() == 0


def test_damaged_records_are_reported():
    record = webarchive.build_record(1, "http://example.com", b"hello", None, "2024-01-01T00:00:00Z")
    assert webarchive.parse_record(record)["problem"] is None
    # Deliberately damaged copies.
    assert webarchive.parse_record(record.replace(b"hello", b"jello"))["problem"] == "payload digest differs"
    assert webarchive.parse_record(record[:-6])["problem"] == "content length differs"
    assert webarchive.parse_record(b"junk")["problem"] == "no WARC header"
