"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from setpoint.llm import decontamination, likelihood, near_documents, pieces, repeats, vectors
from setpoint.llm.byte_dedup import remove_repeated_bytes
from setpoint.llm.components import connected_components
from setpoint.llm.decontamination import contaminated
from setpoint.llm.language import identify
from setpoint.llm.likelihood import score_documents
from setpoint.llm.near_documents import near_duplicates
from setpoint.llm.pieces import encode_documents
from setpoint.llm.sharding import even_cuts, shard_by_bytes, smallest_capacity
from setpoint.llm.suffixes import suffix_array
from setpoint.llm.token_counts import count_tokens
from setpoint.llm.vectors import near_duplicate_vectors
from setpoint.llm.word_dedup import remove_repeated_words

VOCABULARY = ["amber", "brook", "cedar", "delta", "ember", "fjord", "Grove", "heath", "inlet", "jetty", "knoll", "lagoon"]
OPERATORS = [count_tokens, encode_documents, shard_by_bytes, remove_repeated_bytes, remove_repeated_words,
             near_duplicates, identify, score_documents]


def made_up_texts(n: int = 60) -> list[tuple[int, str | None]]:
    """Random word sequences that share passages, with nulls, blanks, repeats and one very long text."""
    rng = random.Random(5)
    passages = [" ".join(rng.choices(VOCABULARY, k=rng.randint(3, 30))) for _ in range(12)]
    texts = [rng.choice(["\n", " ", "  "]).join(rng.choices(passages, k=rng.randint(1, 4))) for _ in range(n)]
    texts[3:8] = [None, "", " \t\n", "amber", texts[0]]
    texts[9] = "brook " * 3000
    texts[10] = texts[0] + " é▁漢\U0001f642\x00 <|endoftext|>"
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The columns of a documents table, and more whose names the operators use themselves."""
    rows = [(i, t, "en", 7, "clash", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, component string, runs int").repartition(3)


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_and_repeated_rows(spark, docs, operator):
    assert operator(spark, docs.limit(0)).count() == 0
    assert operator(spark, docs.union(docs.where("doc_id < 12"))).count() == docs.count() + 12


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        symbols = rng.integers(0, rng.integers(1, 4), rng.integers(0, 30))
        text = symbols.tolist()
        assert suffix_array(symbols).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("key_runs", [5_000, 1])
def test_repeated_bytes(spark, docs, texts, monkeypatch, key_runs):
    monkeypatch.setattr(repeats, "KEY_RUNS", key_runs)
    size, counts, raw = 40, {}, {i: (t or "").encode() for i, t in texts}
    for text in raw.values():
        for at in range(len(text) - size + 1):
            counts[text[at:at + size]] = counts.get(text[at:at + size], 0) + 1
    for row in remove_repeated_bytes(spark, docs, size).collect():
        text, gone = raw[row.doc_id], bytearray(len(raw[row.doc_id]))
        for at in range(len(text) - size + 1):
            if counts[text[at:at + size]] > 1:
                gone[at:at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.kept) == (len(text), sum(gone), kept)
        assert (row.n_spans, row.kept_sha256) == (len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("key_runs", [5_000, 1])
def test_repeated_words(spark, docs, texts, monkeypatch, key_runs):
    monkeypatch.setattr(repeats, "KEY_RUNS", key_runs)
    size, seen, expected = 8, set(), {}
    for i, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            if (window := tuple(words[at:at + size])) in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        expected[i] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)
    for row in remove_repeated_words(spark, docs, size).collect():
        n, removed, kept = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (n, removed, hashlib.sha256(kept).hexdigest())
        assert b" ".join((row.kept_text or "").encode().split()) == kept


@pytest.mark.parametrize("limits", [(200, 1_000), (2, 2)])
def test_near_duplicates(spark, docs, texts, monkeypatch, limits):
    monkeypatch.setattr(near_documents, "NODE_DOCUMENTS", limits[0])
    monkeypatch.setattr(near_documents, "PART_DOCUMENTS", limits[1])
    sets = {}
    for i, text in texts:
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "").encode().split()
        sets[i] = {tuple(words[a:a + 4]) for a in range(max(len(words) - 4, 0) + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, docs, 4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("broadcast", [0, 1_000])
def test_groups_larger_than_a_task(spark, monkeypatch, broadcast):
    """Chains of edits whose ends are not alike, all proposed as one group and cut into many parts."""
    monkeypatch.setattr(near_documents, "PART_DOCUMENTS", 5)
    monkeypatch.setattr(near_documents, "BROADCAST_MEMBERS", broadcast)
    rng = random.Random(8)
    texts, text = [], rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)
    for i in range(90):
        text = rng.choices("abcdefghijklmnopqrstuvwxyz", k=60) if i == 45 else text[:]
        text[rng.randrange(60)] = f"new{i}" if i % 7 else text[0]
        texts.append(" ".join(text))
    order = rng.sample(range(90), 90)
    docs = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = {order[i]: {tuple(t.split()[a:a + 2]) for a in range(59)} for i, t in enumerate(texts)}
    expected = {i: i for i in sets}
    for _ in range(90):
        for a, b in itertools.combinations(sets, 2):
            if expected[a] != expected[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                expected[a] = expected[b] = min(expected[a], expected[b])
    one_group = spark.createDataFrame([(i, 0) for i in range(1, 90)], "id long, component long")
    linked = connected_components(spark, near_documents.confirm(spark, docs, one_group, 2, 80))
    assert {i: i for i in sets} | {r.id: r.component for r in linked.collect()} == expected
    assert 1 < len(set(expected.values())) < 80


def test_hardly_any_pair_at_the_threshold_is_missed():
    """Chances that no tree joins a pair of 80 % similarity in crowded nodes, and that its signatures look too different."""
    n, least = near_documents.SIGNATURE, (0.8 - near_documents.SLACK) * near_documents.SIGNATURE
    assert (1 - 0.8 ** near_documents.TREE_TOKENS) ** near_documents.TREES < 1e-7
    assert sum(math.comb(n, k) * 0.8 ** k * 0.2 ** (n - k) for k in range(math.ceil(least))) < 1e-7


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)}


@pytest.mark.parametrize("cell_rows, part_rows, products", [(2_000, 8_192, 1 << 20), (10, 7, 50)])
def test_near_duplicate_vectors(spark, monkeypatch, cell_rows, part_rows, products):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    monkeypatch.setattr(vectors, "BLOCK_PRODUCTS", products)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 8))
    rows = [(i, (base[i % 20] + rng.normal(scale=0.05, size=8)).tolist(), i % 2) for i in range(200)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [None] * 8, 1), (204, [], 1),
             (205, rows[0][1], None), (206, rows[0][1], 0), (207, [1.0, 2.0], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark, spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, cell int")).collect()}
    usable = [r for r in rows[:200] + [rows[206]]]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels, ids = np.array([r[2] for r in usable]), np.array([r[0] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(linked.astype(float), 32) > 0
    for i, vec in enumerate(ids):
        assert (got[vec].n_links, got[vec].component_id) == (linked[i].sum() - 1, ids[reach[i]].min())
    assert all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203, 204, 205, 207))
    assert len(got) == len(rows)


def test_repeated_vectors_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [0.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(spark, table).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert near_duplicate_vectors(spark, table.limit(0)).count() == 0


def test_cells_grow_with_the_table():
    assert [vectors.cell_count(n) for n in (0, 10_000, 500_000, 1_000_000, 4_000_000, 10 ** 9)] == [2, 5, 250, 500, 2_000, 5_000]


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, texts):
    rows = shard_by_bytes(spark, docs, 4).collect()
    by_text, sizes = {}, {}
    for r in rows:
        text = dict(texts)[r.doc_id]
        assert r.size == len((text or "").encode()) + 1
        assert r.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        by_text.setdefault(text, set()).add(r.shard)
        sizes.setdefault(r.shard, []).append((r.slot, r.size))
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in sizes.values())


def test_smallest_capacity_matches_all_partitions():
    sizes = np.array([7, 2, 5, 10, 8, 1, 4])
    cuts = [(a, b) for a in range(8) for b in range(a, 8)]
    assert smallest_capacity(sizes, 3) == min(max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum()) for a, b in cuts)


@pytest.mark.parametrize("place", range(0, 40, 13))
def test_a_very_large_text_leaves_no_shard_empty(spark, place):
    """One text holds 30 % of the bytes, wherever it stands among the others in the order of hashes."""
    texts = [f"{place} {i} " + "x" * 90 for i in range(300)]
    texts[place] = "y" * 13_000
    rows = shard_by_bytes(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sizes = [0] * 16
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes) == 13_001
    others = sorted(sizes)[:-1]
    assert others[0] > 0.6 * sum(others) / 15 and others[-1] < 1.7 * sum(others) / 15


def test_cuts_are_even_and_within_the_smallest_capacity():
    rng = np.random.default_rng(4)
    for _ in range(500):
        sizes = rng.integers(1, rng.integers(2, 200), rng.integers(1, 10))
        sizes[rng.integers(len(sizes))] *= rng.integers(1, 30)
        n, shards = len(sizes), int(rng.integers(1, 6))
        every = [[int(sizes[a:b].sum()) for a, b in zip([0, *cuts], [*cuts, n])]
                 for cuts in itertools.combinations(range(1, n), min(shards, n) - 1)]
        cuts = [0, *even_cuts(sizes, shards)]
        held = [int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:])]
        assert len(held) == shards and sum(held) == sizes.sum()
        held = [h for h in held if h]
        assert (max(held), min(held)) == max((max(h), min(h)) for h in every if max(h) == min(map(max, every)))


def test_token_counts_equal_the_library(spark, docs, texts):
    import os

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    rows = count_tokens(spark, docs).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.over_limit == (r.n_tokens > 2048) and r.n_bytes == len((dict(texts)[r.doc_id] or "").encode()) for r in rows)


def test_pieces_decode_to_the_text(spark, docs, texts):
    import os

    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in encode_documents(spark, docs).collect():
        assert row.restored and row.n_pieces == len(row.pieces)
        assert library.decode(list(row.pieces)) == (dict(texts)[row.doc_id] or "")


@pytest.mark.parametrize("characters", [pieces.BATCH_CHARACTERS, 5])
def test_pieces_are_the_likeliest(monkeypatch, characters):
    """The score of each segmentation equals that of a plain loop over all last pieces."""
    import os

    monkeypatch.setattr(pieces, "BATCH_CHARACTERS", characters)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = pieces.PieceModel(file.read())
    score = {model.pieces[i].decode(): s for i, s in zip(model.ids, model.scores)}
    by_id = dict(zip(model.ids.tolist(), model.scores))
    rng = random.Random(7)
    for word in [" " + "".join(rng.choices("thermalising漢é", k=rng.randint(1, 40))) for _ in range(60)]:
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[at] + score.get(word[at:end], model.byte_score if end - at == 1 else -np.inf) for at in range(end)))
        ids = np.frombuffer(model.segment([word])[0], dtype="<i4").tolist()
        assert b"".join(model.pieces[i] for i in ids).decode() == word
        unknown = sum(c not in score for c in word)
        assert sum(by_id.get(i, 0.0) for i in ids) + unknown * model.byte_score == pytest.approx(best[-1])


def made_up_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.mark.parametrize("items_per_pass, characters", [(20_000, 16_000_000), (3, 16_000_000), (20_000, 100)])
def test_benchmark_items_equal_brute_force(spark, monkeypatch, items_per_pass, characters):
    """Items of all lengths, whole, damaged and scattered, against a comparison of every pair."""
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", items_per_pass)
    monkeypatch.setattr(decontamination, "CHARACTERS_PER_PASS", characters)
    rng = random.Random(3)
    items = [(k, made_up_words(rng, k)) for k in (1, 2, 3, 4, 5, 6, 9, 20, 33, 60)]
    items += [(90, None), (91, ""), (92, items[2][1].upper()), (93, " ?! "), (None, items[5][1])]
    docs = [(k, f"{made_up_words(rng, 4000)} {t.upper()}! {made_up_words(rng, 3000)}") for k, t in items[:10]]
    for k, text in items[7:10]:
        words = text.split()
        docs.append((100 + k, " ".join([made_up_words(rng, 500), *words[:-k // 8], made_up_words(rng, 500)])))
        docs.append((200 + k, " ".join([*words[:k // 2], made_up_words(rng, 900), *words[k // 2:]])))
        docs.append((300 + k, " ".join(words[:k // 2])))
    docs += [(400, made_up_words(rng, 5000)), (401, None), (402, ""), (403, items[1][1]), (404, items[3][1] + "."), (404, items[3][1])]
    docs += [(None, items[6][1]), (405, items[3][1].split()[0]), (406, f"{items[1][1].split()[0]} x {items[1][1].split()[1]}")]

    def shingles(text, size):
        words = re.findall("[a-z0-9]+", (text or "").lower())
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    expected = []
    for doc, text in docs:
        for item, sought in items:
            size = min(5, len(re.findall("[a-z0-9]+", (sought or "").lower())))
            own = shingles(sought, size) if size and item is not None else set()
            common = len(own & shingles(text, size))
            if own and 100 * common >= 80 * len(own):
                expected.append((str(doc), item, common, common / len(own)))
    got = contaminated(spark, spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int"),
                       spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"))
    assert sorted((str(r.doc_id), r.item_id, r.n_shared, r.containment) for r in got.collect()) == sorted(expected)


def test_no_benchmark_or_no_documents(spark, docs):
    items = spark.createDataFrame([(1, "amber brook")], "item_id long, text string")
    assert contaminated(spark, docs, items.limit(0)).count() == 0
    assert contaminated(spark, docs.limit(0), items).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ta", "ra", "ka"], "bb": ["to", "ro", "ko"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa"), (501, "123 !", "aa"), (502, "tara", None)]
    got = {r.doc_id: r for r in identify(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows[:120])
    assert [got[i].lang_pred for i in (500, 501, 502)] == ["und", "und", "aa"]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())


def test_likelihood_prefers_text_like_the_corpus(spark):
    usual = "amber brook cedar delta ember fjord " * 40
    shuffled = " ".join(random.Random(1).sample(usual.split(), len(usual.split())))
    rows = [(i, usual) for i in range(60)] + [(100, shuffled), (101, None)]
    got = {r.doc_id: r for r in score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].mean_log_probability > got[100].mean_log_probability + 0.5
    assert (got[101].n_words, got[101].log_probability, got[101].mean_log_probability) == (0, 0.0, None)


@pytest.mark.parametrize("rare", [likelihood.RARE, 8])
def test_likelihood_tells_words_with_equal_endings_apart(spark, monkeypatch, rare):
    """Documents that differ in one word only: their scores differ by how often the corpus has each."""
    monkeypatch.setattr(likelihood, "RARE", rare)
    frame = "amber brook {} cedar delta"
    rows = [(i, frame.format("walking")) for i in range(12)] + [(i, frame.format("sorting")) for i in range(20, 23)]
    rows += [(30, frame.format("qzxking")), (40, " ".join(f"usual{k}" for k in range(likelihood.OWN_SYMBOLS + 9) for _ in range(20)))]
    got = {r.doc_id: r for r in score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == 17
    assert got[0].log_probability - got[20].log_probability == pytest.approx(np.log(12 / 3), abs=1e-4)
    assert got[0].log_probability - got[30].log_probability == pytest.approx(np.log(12 / 1), abs=1e-4)


def test_likelihood_learns_every_column_of_a_table(spark):
    """Rows of eight words: all of them get easier to predict than a guess among the eight."""
    rows = [(i, "amber brook cedar delta ember fjord heath inlet\n" * 500) for i in range(60)]
    got = score_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert got.n_words == 4000 and got.mean_log_probability > -np.log(8)


def run_pipeline(spark, folder, rows, item):
    import corpus_pipeline

    spark.createDataFrame([(i, t, "xx", "web", 0) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    item, clean, two = made_up_words(rng, 30), made_up_words(rng, 200), [made_up_words(rng, 70), made_up_words(rng, 70)]
    rows = [(0, clean), (1, clean + " end"), (2, made_up_words(rng, 80) + " " + item), (3, "12345"), (4, None), (5, made_up_words(rng, 90))]
    rows += [(6, two[0]), (6, two[1]), (7, rows[5][1][:300] + " " + made_up_words(rng, 300)), (None, made_up_words(rng, 50))]
    rows += [(8, made_up_words(rng, 60))] * 3
    got = run_pipeline(spark, tmp_path, rows, item).where(F.col("restored")).collect()
    assert sorted(r.doc_id for r in got) == [0, 5, 6, 7, 8]


def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], "amber brook cedar delta ember").count() == 0


def test_first_text_of_a_repeated_document_stays(spark):
    import corpus_pipeline

    rng = random.Random(9)
    texts = sorted(made_up_words(rng, 40) for _ in range(12))
    for _ in range(2):
        rng.shuffle(rows := [(1, t, k) for k, t in enumerate(texts)])
        kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, n long"), "")
        assert [tuple(r) for r in kept.collect()] == [(1, texts[0], 0)]
