import re
from hashlib import sha256
from itertools import combinations
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferrule.llm import decontamination, language, neighbours, packing, personal_data, quality, secret_scan
from ferrule.sources.tables import load


def test_packing_round_trip(spark, odd):
    tokenizer = Tokenizer.from_file(packing.ranks_path().replace(".tiktoken", ".json"))
    rows = load(spark, odd, "documents").collect()
    # Made-up texts with white space and marks that the tables lack.
    rows = [(r["doc_id"], r["text"]) for r in rows] + [(-1, "a  b \n\n c\t\td "), (-2, " x   y\n"), (-3, "don't 12'3 É,É"), (-4, "end <|endoftext|> <|endoftext|><|endoftext |>a<|endoftext|>"), (-5, "<|endof"), (-6, "text|> b")]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), packing.ranks_path()).toPandas()
    pieces = packed.sort_values("start").groupby("doc_id").tokens.apply(b"".join)
    for (doc, text), encoded in zip(rows, tokenizer.encode_batch([text or "" for _, text in rows], add_special_tokens=False), strict=True):
        assert np.frombuffer(pieces[doc], "<u4").tolist() == [*encoded.ids, 1]
    filled = packed.groupby("sequence_id").length.sum()
    assert filled.max() <= 2048 and filled.sum() > 0.97 * 2048 * len(filled)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()


def test_patterns_meet_the_demand():
    sizes, demand = np.array([3, 5, 7]), np.array([10.0, 20.0, 5.0])
    patterns, use = packing.plan_patterns(sizes, demand, 10, 1e-9)
    assert (patterns @ sizes <= 10).all() and np.allclose(patterns.T @ use, demand)
    assert use.sum() == pytest.approx(50 / 3)  # ten pairs of fives, five sevens with a three each, and five threes by three


def test_known_secrets_equal_the_plain_patterns(spark, odd):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    # Made-up credentials.
    texts = ["token:token:abcdefgh", 'API_KEY" = \'abc123=x', "secret == abcdef password=12345 passwd: 123456", "AKIA" + "A1" * 9, "toKen=abcdefgh", None]
    texts += [r["text"] for r in load(spark, odd, "documents").collect()]
    for text in map(lambda t: t or "", texts):
        expected = [(m.start(), m.end(), 0) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20] + [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s.start, s.end, s.kind) for s in secret_scan.candidates(text)[0]] == sorted(expected, key=lambda s: (s[0], s[2]))


def test_personal_data_equals_the_plain_patterns(spark, shapes):
    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else all(int(p) < 256 for p in value.split(".")))

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    # Made-up addresses and numbers.
    texts = ["a@b.c_x@y.z 1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4", "4111 1111 1111 1111 4111-1111-1111-11112 +1 234 567-8901+44 (0)20 7946 0958.", "9" * 30_000, "é+12345678é ñ.a@b.co", None]
    found = personal_data.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        for kind, pattern in plain.items():
            assert [(s["start"], s["end"]) for s in row[kind]] == [m.span() for m in re.finditer(pattern, texts[row["doc_id"]] or "") if valid(kind, m[0])]
    assert personal_data.scan(shapes).count() == 8


def test_context_reveals_numbers(spark):
    # Made-up phone numbers; the last one has no notation of its own.
    rows = [(i, f"text {i} call +1 (555) 010-{1000 + i} now") for i in range(20)] + [(99, "please call 5550109999 now")]
    found = personal_data.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("size(context) > 0").collect()
    assert [(r["doc_id"], r["context"][0]["value"]) for r in found] == [(99, "5550109999")]


def test_context_reveals_grouped_numbers(spark):
    # Made-up phone numbers, written with notation except in the last rows.
    hidden = {90: "123 45 6789", 91: "(555) 010-1234", 92: "12-34-56"}
    rows = [(i, f"text {i} call +1 (555) 010-{1000 + i} now") for i in range(20)] + [(i, f"please call {value}, or call 12 34 today") for i, value in hidden.items()]
    found = personal_data.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("size(context) > 0").collect()
    assert {r["doc_id"]: [s["value"] for s in r["context"]] for r in found} == {i: [value] for i, value in hidden.items()}


def test_learned_formats_find_credentials_without_notation(spark):
    # Made-up keys of one format: a prefix, then digits and capitals.
    key = lambda i: "key_" + "".join("0123456789ABCDEF"[b % 16] for b in sha256(str(i).encode()).digest()[:24])
    rows = [(i, f"token = {key(i)} and the page /archive/of-old-papers/2024/volume-{i:03}") for i in range(300)]
    rows += [(1000, f"they left {key(1000)} in the mail"), (1001, "see /archive/of-old-papers/2023/volume-999 there"), (1002, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in secret_scan.scan(docs, secret_scan.fit(docs)).collect()}
    assert [(s["value"], s["kind"], s["known"]) for s in found[1000]] == [(key(1000), "assign", False)]
    assert found[1001] == found[1002] == [] and all([s["known"] for s in found[i]] == [True] for i in range(300))


def test_quality_on_held_out_labels(spark, sf01, shapes):
    labels = {r["doc_id"]: r["quality"] for r in load(spark, sf01, "labels").collect()}
    rows = [r for r in quality.document_quality(spark, sf01).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert all(crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    model = quality.fit(shapes, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0 <= r["score"] <= 1 for r in quality.score(shapes, model).collect())


def test_language_on_held_out_texts(spark, sf01, shapes):
    known = {r["doc_id"]: r["lang"] for r in load(spark, sf01, "documents").collect()}
    rows = [r for r in language.document_languages(spark, sf01).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    assert [r["lang_pred"] for r in language.predict(shapes, language.fit(shapes)).orderBy("doc.doc_id").collect()][:4] == ["und"] * 4


def test_leaks_survive_changed_words(spark, shapes):
    # Made-up benchmark item; the copy has two words changed.
    item = "which of the seven rivers named in the old atlas flows north past the ruined mill before it meets the sea"
    copy = item.replace("old", "new").replace("ruined", "empty")
    docs = spark.createDataFrame([(1, f"some words before {copy} and after"), (2, "nothing of the kind is written here, only other plain words"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["end_word"]) for r in decontamination.leaks(docs, benchmark).collect()] == [(1, 7, 3, 24)]
    assert decontamination.leaks(shapes, benchmark).count() == 0
    assert decontamination.leaks(docs, benchmark.where("item_id > 7")).count() == 0


def test_a_seed_fits_every_leak():
    words = decontamination.LEAST_WORDS
    for changed in combinations(range(words), words - ceil(decontamination.SAME * words)):
        assert any(all(mask[i - at] == "0" for i in changed if 0 <= i - at < len(mask)) for mask in decontamination.MASKS for at in range(words - len(mask) + 1))


def test_leaks_of_short_items_and_of_shared_ids(spark):
    # Made-up texts; two rows share an id, and only one of them holds the item.
    docs = spark.createDataFrame([(1, "they asked: Who built the first mill? Nobody knew"), (1, "another text under the same id, which says nothing"), (2, "who built the last mill, they asked"), (3, "who built the")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who built the first mill?"), (8, "who built the")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.leaks(docs, benchmark).collect()] == [(1, 7, 2, 7, 1.0)]


def test_neighbours_against_all_pairs(spark):
    from pyspark.sql import functions as F

    # Made-up vectors: unequal lengths, one that occurs 30 times, and four that take no part.
    vectors = np.random.default_rng(3).normal(size=(400, 8)).round(3)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [None] * 8), (1060, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 400, 20))
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        near = sorted((-float(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:10]
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, [vectors[query] @ vectors[i] for i in own.vec_id])
        hits += len({i for _, i in near} & set(own.vec_id))
    assert hits >= 0.9 * 10 * found.query_id.nunique()


def test_neighbours_of_very_unequal_lengths(spark):
    from pyspark.sql import functions as F

    # Made-up vectors: a few long ones are the nearest of many, and far from them in the graph.
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 32)) * np.exp(1.5 * rng.normal(size=(4000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    near = vectors[::20] @ vectors.T
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    nearest = np.argsort(-near, axis=1)[:, :20]
    assert sum(len(found[20 * i] & set(own.tolist())) for i, own in enumerate(nearest)) >= 0.9 * nearest.size


def nearest_found(edges, x):
    """The share of each vector's ten nearest others that ``edges`` lead to."""
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    linked = np.zeros(near.shape, bool)
    pairs = edges.select("node", "neighbour").toPandas()
    linked[pairs.node, pairs.neighbour] = True
    return np.take_along_axis(linked, np.argsort(-near, axis=1)[:, :10], 1).mean()


@pytest.fixture(scope="module")
def directions(spark):
    """Made-up vectors of one length, as a matrix and as points."""
    x = np.random.default_rng(5).normal(size=(6000, 16))
    x = np.round(127 * x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.int8)
    return x.astype(np.float32), spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(x)], "node long, code binary")


def test_near_vectors_share_one_of_many_blocks(directions, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    x, points = directions
    assert nearest_found(neighbours.first_edges(neighbours.place(points, len(x))), x) >= 0.7


def test_graph_improves_until_it_settles(directions, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "OVERLAP", 2)
    x, points = directions
    assert nearest_found(neighbours.graph(points, len(x)), x) >= 0.95
