"""Operators on small tables that each test builds, with odd rows, against brute force. All
texts are made up."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillwright.llm import fingerprints, mixing, queries
from tillwright.llm.components import connected_components
from tillwright.llm.decontamination import contained_items
from tillwright.llm.ordering import in_order
from tillwright.llm.quality import classify_quality
from tillwright.llm.repeated_paragraphs import drop_repeated_paragraphs
from tillwright.llm.repeated_passages import cut_repeated_passages
from tillwright.llm.similar_documents import similar_documents

DOCS = "doc_id long, text string, source string, _gone string, node string"


def sentence(pick, words):
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and empty, null and one-word texts."""
    pick = random.Random(5)
    base = [sentence(pick, n) for n in (3, 40, 80, 200)]
    shared = sentence(pick, 60)
    found = [None, "", " \n ", "one", "one", *base, *base[1:]]
    for text in base[1:] * 4:
        words = text.split()
        words[pick.randrange(len(words))] = "changed"
        found.append(" ".join(words))
    found += [f"{sentence(pick, 30)}\n{shared}\n{sentence(pick, 20)}" for _ in range(4)]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i + 1, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def jaccard_components(texts, words, limit):
    sets = {}
    for i, text in texts.items():
        parts = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(parts[k : k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= limit * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_match_brute_force(docs, texts):
    want = jaccard_components({3 * i + 1: t for i, t in enumerate(texts)}, 3, 90)
    got = {r[0]: (r[1], r[2]) for r in similar_documents(docs, "0.9", 3).collect()}
    assert got == want


def test_similar_documents_of_far_apart_sizes_link(spark):
    words = [f"w{i}" for i in range(195)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:129]))], "doc_id long, text string")
    assert {r["component_id"] for r in similar_documents(docs, "0.6", 1).collect()} == {1}


def test_repeated_strings_are_cut_exactly(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(part)
        want[3 * i + 1] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r["doc_id"]: (r["n_bytes"] - r["n_removed"], bytes(r["kept"])) for r in cut_repeated_passages(docs).collect()}
    assert got == {i: (len(k), k) for i, k in want.items()}


def test_passages_inside_longer_lines_stay_once(spark):
    pick = random.Random(11)
    passage = sentence(pick, 60).split()
    changed = [*passage[:25], "changed", *passage[26:]]
    around = [(sentence(pick, 90 + i), sentence(pick, 70)) for i in range(4)]
    inner = [passage, passage, changed, [*passage[:30], "\n", *passage[30:]]]
    rows = [(i, f"{a} {' '.join(p)} {b}\nend") for i, ((a, b), p) in enumerate(zip(around, inner))]
    left = {r["doc_id"]: r["text"] for r in drop_repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {0: rows[0][1]} | {i: f"{around[i][0]} {around[i][1]}\nend" for i in (1, 2, 3)}


def test_benchmark_items_are_found_in_long_documents(spark):
    pick = random.Random(2)
    items = [sentence(pick, n) for n in (15, 30, 59)]
    around = [sentence(pick, 6000) for _ in range(4)]
    rows = [(i, f"{around[i]} {items[i].upper()} {around[i]}") for i in range(3)] + [(3, around[3]), (4, None), (5, "")]
    found = contained_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string"),
    )
    assert {(r[0], r[1]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2)}


def test_mix_reaches_its_targets(docs):
    rows = queries.mixed_documents(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6


def test_fingerprints_keep_what_winnowing_promises(spark):
    pick = random.Random(3)
    shared = sentence(pick, 8 * 2)
    rows = [(f"{sentence(pick, 20)} {shared} {sentence(pick, 9)}", f"{sentence(pick, 7)} {shared}"), ("", None), ("x", "x")]
    kept = [fingerprints.selected_grams(F.col(c)) for c in ("a", "b")]
    hashes = [fingerprints.gram_hashes(k) for k in kept]
    out = spark.createDataFrame(rows, "a string, b string").select(
        F.size(F.array_intersect(*hashes)).alias("common"), fingerprints.likeness(*hashes).alias("like"), fingerprints.as_text(kept[0]).alias("text")
    )
    first, empty, equal = out.collect()
    assert first["common"] >= 1 and 0 < first["like"] < 1
    assert (empty["like"], empty["text"], equal["like"]) == (1.0, "", 1.0)


def test_fingerprints_survive_a_shift_in_text_without_spaces(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(letters, k=1000)) for letters in ([chr(0x4E00 + i) for i in range(800)], "กขคงจฉชซ", "ABCDEFGHIJKLMNOP0123456789+/")]
    rows = [(text, f"{text[0]}{text}", f"{text[::-1]}{text[400:420]}") for text in texts]
    own, shifted, sharing = (fingerprints.gram_hashes(fingerprints.selected_grams(F.col(c))) for c in ("a", "b", "c"))
    out = spark.createDataFrame(rows, "a string, b string, c string")
    for r in out.select(fingerprints.likeness(own, shifted).alias("like"), F.size(F.array_intersect(own, sharing)).alias("common")).collect():
        assert r["like"] > 0.95 and r["common"] >= 1


def test_order_and_components(spark):
    numbers = spark.range(0, 1000, 3).repartition(7).withColumn("v", F.lit(2).cast("long"))
    assert in_order(numbers, [F.col("id")], "v").where("row_no <> id / 3 + 1 or running_total <> 2 * row_no").isEmpty()
    links = [(i, i + 1) for i in range(0, 40) if i % 10 != 9] + [(50, 50), (3, 7)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: i // 10 * 10 for i in range(40)}


def test_classifier_on_held_out_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    shown = labels.where("doc_id % 3 <> 0")
    judged = classify_quality(docs, shown).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = judged.where("keep = (quality = 1 and toxic = 0)").count()
    assert right / judged.count() > 0.95
