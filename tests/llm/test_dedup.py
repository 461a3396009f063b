import hashlib
import random
import re
import string
from collections import Counter

import numpy as np

from ferrule.llm import near_duplicates, repeats
from ferrule.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, base):
    return {r["doc_id"]: r["text"] or "" for r in load(spark, base, "documents").select("doc_id", "text").collect()}


def test_near_duplicate_groups_equal_all_pairs(spark, sf001):
    sets = {}
    for i, text in documents(spark, sf001).items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.document_groups(spark, sf001).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_of_odd_texts(shapes, nothing):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.groups(shapes).collect()}
    assert found == {i: 6 if i == 7 else i for i in range(8)}
    assert near_duplicates.groups(nothing).count() == 0


def test_passages_equal_a_count_of_all_windows(spark, odd):
    texts = {i: WORD.findall(text) for i, text in documents(spark, odd).items()}
    count = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    expected = {}
    for doc, words in texts.items():
        gone = {j for i in range(len(words) - 34) if count[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeats.documents_without_repeats(spark, odd).collect()} == expected


def test_passages_of_odd_texts(shapes, nothing):
    assert {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(shapes).collect()} == dict.fromkeys(range(8), 0)
    assert {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(shapes, width=9, anchor=3).collect()} == dict.fromkeys(range(6), 0) | {6: 9, 7: 9}
    assert repeats.without_repeats(nothing).count() == 0


def test_similar_documents_of_one_template_are_all_linked(spark):
    # Made-up texts: 120 pairs of near copies share 340 words with all others, which keeps unlike ones just below the limit.
    chance = random.Random(4)
    template, rows = [f"t{i}" for i in range(340)], []
    for pair in range(120):
        own = [f"w{chance.randrange(10**9)}" for _ in range(60)]
        rows += [(2 * pair, " ".join(template + own)), (2 * pair + 1, " ".join(template + own[:45] + [f"v{chance.randrange(10**9)}" for _ in range(15)]))]
    found = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), width=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i - i % 2 for i in range(240)}


def test_pairs_that_share_only_common_shingles_are_candidates(spark):
    # Made-up texts of 44 out of 50 words, so that every word stands in most of them.
    rng = np.random.default_rng(6)
    words = [set(rng.permutation(50)[:44].tolist()) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in own)) for i, own in enumerate(words)], "doc_id long, text string")
    unsettled = docs.selectExpr("doc_id AS node", "doc_id AS component")
    found = {tuple(r) for r in near_duplicates.by_rare_shingles(docs, 1, 80)(unsettled).collect()}
    alike = {(a, b) for b in range(60) for a in range(b) if 100 * len(words[a] & words[b]) >= 80 * len(words[a] | words[b])}
    assert alike and alike <= found
