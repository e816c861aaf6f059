"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from routeflow.llm import (
    code_secrets,
    contamination,
    jaccard_join,
    languages,
    mixing,
    personal_data,
    queries,
    repeated_text,
    token_files,
    toxicity,
    vector_duplicates,
)
from routeflow.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, size int, node string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(n))


def texts(seed=1):
    """Made-up texts: random ones, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    out = [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    long = sentence(rng, 120)
    out += [long, long, long.upper(), long + " end", long.replace("a", "b", 2), out[3] + " " + long[:300] + "\n" + out[5]]
    return out + [None, "", " ", "x", "ab " * 200, "aaaa", "\x00\x01 é", "line\n" * 50]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts as documents, with columns whose names the operators use themselves."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], i, "n") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_similar_documents_equal_all_pairs(docs, empty):
    sets = {}
    for i, t in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[b] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), smallest[i]) for i, s in sets.items()}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_components_of_chains_hubs_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    hub = [(7, i) for i in range(200, 240)]
    rows = [*chain, *chain[:3], *hub, (5, 240), (230, 5), (300, 300), (401, 400)]
    found = components(spark.createDataFrame(rows, "a long, b long"))
    expected = {i: 100 for i in range(100, 131)} | {i: 5 for i in (5, 7, 240, *range(200, 240))} | {400: 400, 401: 400}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())
    # An earlier result stands for the links it came from.
    joined = components(found.unionAll(spark.createDataFrame([(130, 401)], "a long, b long")))
    assert {r.component for r in joined.collect() if r.node in (100, 130, 400, 401)} == {100}
    assert components(found.where("node < 0")).count() == 0


def test_tree_finds_every_pair_that_may_link():
    rng = np.random.default_rng(1)
    counts = rng.poisson(2, (300, jaccard_join.COORDINATES)).astype(np.int32)
    counts[100:160] = counts[:60]
    size = counts.sum(axis=1)
    order = np.argsort(size, kind="stable")
    counts, size = counts[order], size[order]
    a, b = jaccard_join.PointTree(counts, size, np.arange(300)).pairs(80)
    shared = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    near = np.triu(180 * shared >= 80 * (size[:, None] + size), 1) & (100 * size[:, None] >= 80 * size) & (100 * size >= 80 * size[:, None])
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_finer_points_never_part_linked_sets():
    """Pairs of sets of many sizes: what the finer points rule out has too few shared shingles."""
    rng = np.random.default_rng(4)
    pairs = []
    for n in [1, 2, 9, 100, 500, 520, 5000, 9000]:
        for shared in 0.0, 0.7, 0.85, 0.95, 1.0:
            a = rng.integers(0, 1 << 63, n).astype(np.uint64)
            other = rng.integers(0, 1 << 63, int(n * rng.uniform(0, 0.3))).astype(np.uint64)
            pairs.append((np.unique(a), np.unique(np.r_[a[: int(shared * n)], other])))
    pairs = [(a, b) for a, b in pairs if len(b)]
    points = [pa.array([jaccard_join.places_of(x).tobytes() for x in side]) for side in zip(*pairs)]
    sizes = [np.array([len(x) for x in side]) for side in zip(*pairs)]
    brief = [pa.array([jaccard_join.folded(jaccard_join.places_of(x)) or b"" for x in side]) for side in zip(*pairs)]
    kept = jaccard_join.may_link(*points, *sizes, 80)
    linked = [100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for a, b in pairs]
    assert any(linked) and not kept.all()
    assert kept[np.array(linked)].all()
    assert jaccard_join.may_link(*brief, *sizes, 80)[np.array(linked)].all()


def test_shingles_of_a_few_documents_are_counted():
    passage = "a passage of five words"
    texts = [f"{passage} {i}" for i in range(4)] + [f"other words in text {i}" for i in range(2)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    counted = pa.Table.from_batches(jaccard_join._summaries(5)(iter([batch]))).filter(pa.compute.field("seen").is_valid())
    (shingle,) = next(jaccard_join.shingle_sets(pa.array([passage]), 5)).view(np.int64)
    assert counted.select(["node", "seen"]).to_pylist() == [{"node": shingle, "seen": 4}]


@pytest.mark.parametrize(("most", "kept"), [(1, set()), (2, {3, 4}), (3, {2, 3, 4}), (4, {1, 2, 3, 4})])
def test_most_frequent_shingles_are_bounded_in_number(spark, most, kept):
    counts = spark.createDataFrame([(1, 1), (1, 2), (2, 4), (3, 9), (4, 5), (4, 3)], "node long, seen long")
    found = {r.node: r.seen for r in jaccard_join.most_frequent(counts, most).collect()}
    assert found == {node: {1: 3, 2: 4, 3: 9, 4: 8}[node] for node in kept}


@pytest.mark.parametrize("block", [7, 20_000])
def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "CARRIED", 64)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(90)]
    sets, rows = [], []
    for i in range(150):  # made-up copies with some words changed, near and beyond the limit
        own = [w if rng.random() > 0.01 * (i % 4) else f"x{rng.randint(0, 5)}" for w in words[: rng.choice([62, 66, 90])]]
        rows.append((i, " ".join(own)))
        sets.append({tuple(own[j : j + 5]) for j in range(len(own) - 4)})
    smallest = list(range(len(sets)))
    for _ in range(12):
        for a, b in itertools.permutations(range(len(sets)), 2):
            if smallest[a] < smallest[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[b] = smallest[a]
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(smallest)) and len(set(smallest)) > 3


@pytest.mark.parametrize("group", [1, 25_000])
def test_repeated_text_equals_all_strings(docs, empty, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP_SEGMENTS", group)
    seen, expected = set(), {}
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        hit = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                hit[a : a + 100] = True
            seen.add(data[a : a + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~hit])
        expected[i] = (len(data), int(hit.sum()), hashlib.sha256(kept).hexdigest())
    found = repeated_text.remove_repeated_text(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == expected
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_common_prefixes_equal_compared_suffixes():
    rng = random.Random(2)
    part = bytes(rng.choices(b"ab", k=150))
    data = np.frombuffer(part + b"x" + part[20:] + bytes(rng.choices(b"abc", k=200)) + part[:130], np.uint8)
    order, prefix = repeated_text.common_prefixes(data, 100)
    flat = data.tobytes()
    for a, b, n in zip(order[:-1], order[1:], prefix[1:]):
        assert n == min(100, len(os.path.commonprefix([flat[a:], flat[b:]])))


def test_common_prefixes_of_many_texts():
    for seed in range(60):
        rng = random.Random(seed)
        part = bytes(rng.choices(b"ab\0", k=120))
        flat = b"".join(rng.choice([part, part[: rng.randint(0, 120)], bytes(rng.choices(b"ab", k=30))]) for _ in range(5)) + b"\1"
        order, prefix = repeated_text.common_prefixes(np.frombuffer(flat, np.uint8), 100)
        assert [min(100, len(os.path.commonprefix([flat[a:], flat[b:]]))) for a, b in zip(order[:-1], order[1:])] == prefix[1:].tolist()


@pytest.mark.parametrize("block_bytes", [40, 2 << 20])
def test_contamination_equals_all_windows(spark, docs, empty, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own = texts()
    items = [(1, own[40][30:200]), (2, own[7]), (3, "x"), (4, None), (5, ""), (10, own[40][30:200]), (6, "none of this occurs at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.benchmark_hits(docs, benchmark).collect()}
    for i, t in enumerate(own):
        w, hit, which = words(t), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[j : j + n]) for j in range(len(p) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit |= set(range(j, j + n))
                    which.add(str(item))
        assert (found[i].n_words, found[i]["items"]) == (len(w), sorted(which))
        assert {k for s in found[i].spans for k in range(s.start, s.end)} == hit
    clean = contamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.spans} and clean.columns == docs.columns
    assert contamination.benchmark_hits(docs.unionAll(docs), benchmark).count() == 2 * len(own)
    assert contamination.benchmark_hits(empty, benchmark).count() == 0
    assert all(not r.spans for r in contamination.benchmark_hits(docs, benchmark.limit(0)).collect())


def test_mix_comes_near_its_targets(spark, empty):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), ["b", "a", "c", None][min(3, i % 7)]) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(4000)) and all(r.copies in (0, 1, 2) for r in mixed)
    assert sum({r.source_size: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    for size in {r.source_size for r in mixed}:
        own = [r for r in mixed if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60 and own[0].target <= 2 * size + 1e-6
    again = {r.doc_id: r.copies for r in mixing.mix_sources(table.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}
    assert mixing.mix_sources(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, file)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start, plain = 0, Tokenizer.from_file(file)
    for i, t in enumerate(texts()):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].start == start
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_block_is_told():
    segment = token_files.encode_segment(np.arange(100_000, dtype=np.uint32) % 700)
    table = token_files.Table(segment["symbols"], segment["frequencies"], segment["scale_bits"])
    (block,) = segment["blocks"]
    assert (table.decode(block) == np.arange(100_000) % 700).all()
    words = bytearray(block["words"])
    words[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        table.decode(block | {"words": bytes(words)})


def test_toxic_words_are_found_in_disguise(spark, empty):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 40) + (" grumpf " if i % 4 == 0 else " ") + sentence(rng, 5)) for i in range(400)]
    rows += [(1000, "gr" + "u" * 6 + "mpf " + sentence(rng, 9)), (1001, None), (1002, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[1000] >= 0.5 > scores[1001] == scores[1002]
    kept = toxicity.drop_toxic(table, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_spaced_words_are_told_apart(spark):
    # The sentences and the insult are made up for this test.
    rng = random.Random(8)
    words = "you are a very kind person and i think that this house has one garden with some trees for all of us".split()
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" you are a grumpf " if i % 4 == 0 else " ") + " ".join(rng.choices(words, k=5))) for i in range(400)]
    hidden = ["a grumpf", "you grumpf", "i think you are a grumpf", "grumpf", "a gr0mpf grumpf"]
    rows += [(1000 + i, "this is " + " ".join(x.replace(" ", ""))) for i, x in enumerate(hidden)] + [(2000, "this is " + " ".join("akindperson"))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, labels).collect()}
    assert all(scores[1000 + i] >= 0.5 for i in range(len(hidden))) and scores[2000] < 0.5


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(5)
    parts = {"en": ["the", "ing", "sh", "ou"], "fr": ["eau", "qué", "les", "oi"], "de": ["sch", "ung", "der", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k) for i, k in enumerate(list(parts) * 60)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 — 34", "en"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.predict_languages(table, table.where("doc_id < 90")).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[90:])
    assert all(found[i].lang_pred == "und" for i in (900, 901, 902)) and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in languages.predict_languages(table, empty).collect()} == {"und"}


def test_personal_data_base_spans(spark, empty):
    # The addresses and numbers are made up for this test.
    rows = [
        (1, "é mail a.b@c-d.example.org. or x@y"), (2, "at 10.0.0.256 and 1.2.3.4.5"), (3, "4111 1111 1111 1111 or 4111111111111112"),
        (4, "+1 (555) 010-9999, +12 34"), (5, None), (6, ""), (7, "a@b.c_d@e.f"), (8, "\x01 a@b.c"), (9, "1" * 50_000 + "a" * 50_000),
    ]
    found = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [(0, 7, 26)], 2: [(1, 18, 25)], 3: [(2, 0, 19)], 4: [(3, 0, 17)], 5: [], 6: [], 7: [(0, 0, 5), (0, 5, 11)], 8: [(0, 2, 7)], 9: []}
    assert personal_data.find_personal_data(empty).count() == 0


def plain_personal_data(text):
    """Base spans by the plain patterns, one match after another."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(i, m.start(), m.end()) for i, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]


def test_personal_data_equals_plain_patterns(spark):
    # Random strings of the characters that the patterns are made of, and made-up numbers.
    rng = random.Random(4)
    parts = ["a", "b-", ".", "@", "@b.c", " ", "-", "+", "(", ")", "1", "22", "255", "256", "0", "1.2.3.4", "4111 1111 1111 1111", "+1 555 010 99", "é", "_", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)] + [None, "", "a@b.c", "a@b.c"]
    rows = [(None if i == 3 else i // 2, t, 0, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, row int, added string")
    found = [(r.doc_id, [tuple(s) for s in r.base], [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(table).collect()]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((i, b) for i, b, _ in found), key=key) == sorted(((i, plain_personal_data(t)) for i, t, _, _ in rows), key=key)
    for _, base, spans in found:
        assert set(base) <= set(spans)
        added = sorted((a, b) for k, a, b in set(spans) - set(base))
        assert all(x[1] <= y[0] for x, y in zip(added, added[1:]))


def test_personal_data_columns(spark, tmp_path):
    # The addresses and numbers are made up for this test.
    texts = ["+1 555 010 9999 and é a@b.c", None, "", "1.2.3.4, x@y.z, 4111 1111 1111 1111", "1.2.3.4 1.2.3.5"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.documents_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = plain_personal_data(text)
        listed = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert [rows[i][f"n_{kind}"] for kind in personal_data.KINDS] == [sum(k == j for k, _, _ in base) for j in range(4)]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(rows[i].spans.split(","))


def test_personal_data_of_a_text_with_many_matches(spark):
    # Made-up addresses, plain and disguised, and numbers.
    text = " ".join(f"u{i}@host.org u{i} (at) host (dot) org, 10.0.0.{i % 300}" for i in range(20_000))
    others = [f"mail a{i}@b.org and 10.0.0.{i}" for i in range(300)]
    table = spark.createDataFrame(list(enumerate([text, *others])), "doc_id long, text string")
    row = personal_data.find_personal_data(table).where("doc_id = 0").first()
    assert [tuple(s) for s in row.base] == plain_personal_data(text)


@pytest.mark.parametrize("learned", [10_000, 60])
def test_personal_data_in_loose_forms(spark, monkeypatch, learned):
    monkeypatch.setattr(personal_data, "MAX_LEARNED", learned)
    # All addresses and numbers are made up for this test.
    rng = random.Random(9)
    number = lambda *sizes: " ".join("".join(rng.choices("0123456789", k=k)) for k in sizes)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    cards = [number(4, 4, 4, 4) for _ in range(600)]
    luhn = lambda c: sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(c.replace(" ", ""))) % 10 == 0
    texts = [f"call +1 {number(3, 3, 4)} now" for _ in range(900)] + [f"mail {name()}@{name()}.org now" for _ in range(900)] + [f"card {c} now" for c in cards]
    loose = [f"call {number(3, 3, 4)} now" for _ in range(20)] + [f"mail {name()} (at) {name()} (dot) org now" for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(texts + loose)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(loose, len(texts)):
        assert found[i].base == [] and [tuple(s) for s in found[i].spans] == [(3 if i < len(texts) + 20 else 0, 5, len(text) - 4)]
    assert all(len(found[1800 + i].spans) == luhn(c) for i, c in enumerate(cards))


def test_secrets_and_novel_strings(spark, empty):
    # The credentials are made up for this test.
    rows = [
        (1, "é PassWord = 'abcdefghijkl'"), (2, "AKIA" + "B" * 14 + " token: short"), (3, "x 0123456789abcdef y"),
        (4, "auth key is Zk8sQ1xV9pLm3RtY7uBn"), (5, None), (6, ""), (7, "the key " + "a1" * 20),
    ]
    found = {r.doc_id: r for r in code_secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = lambda rows: [tuple(s) for s in rows]
    assert {i: spans(r.base) for i, r in found.items()} == {1: [(2, 0, 26)], 2: [(0, 1, 18)], 3: [(2, 2, 18)], 4: [], 5: [], 6: [], 7: [(8, 2, 48)]}
    assert spans(found[4].spans) == [(12, 3, 32)] and all(spans(found[i].spans) == spans(found[i].base) for i in (1, 2, 3, 5, 6))
    assert code_secrets.find_secrets(empty).count() == 0


def test_secrets_written_more_than_once():
    # The keys are made up for this test.
    key, other = "Zk8sQ1xV9pLm3RtY7uBnW2cD5eFg6HjK", "q7WmX2vB9nRt4LkP8sZy3CdF6gHj1TuE"
    novelty = code_secrets.Novelty(b"")
    for text in (f"auth key {key} and auth key {key}", f"the key {key}\n" + "word " * 79 + f"\nthe key {key}",
                 f"auth settings\nmain={other}\nspare={other}", f"key {key}, " + "far away " * 20 + key):
        found = code_secrets.novel_spans(text, [], novelty)
        assert len(found) == 2 and all(text[a:b].endswith((key, other)) for a, _, b in found)


@pytest.mark.parametrize("length", [32, 128, 512, 2048])
def test_long_secrets(length):
    rng = random.Random(length)
    novelty = code_secrets.Novelty(b"")
    for letters in ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
        keys = ["".join(rng.choices(letters, k=length)) for _ in range(50)]  # made up for this test
        assert sum(len(code_secrets.novel_spans(f"auth key {key}", [], novelty)) for key in keys) >= 48


def test_long_paths_are_no_secrets():
    path = "/".join(random.Random(1).choices(["routes", "common", "links2", "network", "reader", "tables"], k=60))
    assert code_secrets.novel_spans(f"auth key {path}", [], code_secrets.Novelty(b"")) == []


def pairs_at(cosine, n, width=64):
    """Random unit vectors, and for each another one at this cosine."""
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(2, n, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    return x, cosine * x + (1 - cosine**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)


def linked_pairs(spark, x, y):
    """Whether the vectors of each pair are found to be linked."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_duplicates.similar_vectors(table).collect()}
    return np.array([links[i] == 1 for i in range(len(x))])


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + 0.1 * rng.normal(size=24)).tolist()) for i in range(200)]
    rows += [(300 + i, rows[0][1]) for i in range(5)]
    odd = [(400, None), (401, []), (402, [0.0] * 24), (403, [float("nan")] * 24), (404, [None] * 24), (405, [1.0, 2.0])]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    links = sum(found[i][0] for i, _ in rows)
    assert 0.9 * near.sum() <= links <= near.sum()
    assert all(found[i][1] == i % 20 for i in range(200)) and all(found[i] == (0, i) for i, _ in odd)


def test_vectors_meet_in_any_shared_bucket(spark, monkeypatch):
    # With one table, pairs that share only their second closest axis are not found elsewhere.
    monkeypatch.setattr(vector_duplicates, "TABLES", 1)
    x, y = pairs_at(0.9001, 400)
    closest = [vector_duplicates.closest_axes(v, 0, 1)[:, 0] for v in (x, y)]
    second = (closest[0][:, 1] == closest[1][:, 1]) & (closest[0][:, 0] != closest[1][:, 0])
    assert second.any() and linked_pairs(spark, x, y)[second].all()


@pytest.mark.parametrize("axes", [2, 3])
def test_vector_links_are_found_with_small_buckets(spark, monkeypatch, axes):
    x, y = pairs_at(0.9001, 200)
    monkeypatch.setattr(vector_duplicates, "BUCKET_POINTS", 400 / 128**axes)
    assert linked_pairs(spark, x, y).mean() >= 0.99


def test_a_long_token_is_restored_whole():
    # A made-up token of a million characters, as encoded files have.
    model = np.full((27, 27, 27), -3.0)
    token = "ab1cd0" * 170_000
    assert toxicity.restore(token, model) in ("abicdo" * 170_000, "ablcdo" * 170_000)
