"""Packing, alignment and spelling variants against plain loops on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from setpoint.llm import alignment, packing
from setpoint.llm.alignment import align_documents
from setpoint.llm.packing import assign, pack_documents, sequence_lengths
from setpoint.llm.spelling import spelling_variants

#: Strings that vocabularies treat in special ways, put together at random to make odd texts.
ODD = [" ", "  ", "   ", "\n", "\t", "\r", "\x1c", "\xa0", "　", "▁", "\x00", "<|endoftext|>", "<s>", "<0x41>", "it's",
       "don't", "1234", "!!", "...", "};\r", "漢字", "é", "é", "\U0001f642", "ß", "internationalisation", "the", "The", "x", "aaaa"]


def odd_texts() -> list[tuple[int, str | None]]:
    rng = random.Random(8)
    texts = ["".join(rng.choices(ODD, k=rng.randint(1, 25))) for _ in range(300)]
    texts += [" ".join(rng.choices([w for w in ODD if w.isalpha()], k=60)) for _ in range(40)]
    texts[3:9] = [None, "", " ", "  ", "\n", texts[0]]
    texts += ["amber brook " * 4000, "漢字" * 3000, " " * 2500 + "x"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(i, t, 7, "clash", 1, "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, word string, row int, pair string").repartition(3)


@pytest.mark.parametrize("operator", [pack_documents, align_documents, spelling_variants], ids=lambda f: f.__name__)
def test_empty_tables(spark, docs, operator):
    assert operator(spark, docs.limit(0)).count() == 0
    assert operator(spark, docs.where("text is null")).count() == (0 if operator is spelling_variants else 1)


@pytest.fixture(scope="module")
def byte_pairs():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("block", [packing.BLOCK_SEQUENCES, 3])
def test_every_token_is_packed_once_without_padding(spark, docs, texts, byte_pairs, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_SEQUENCES", block)
    byte_pairs.encode_special_tokens = False
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark, docs.union(docs.where("doc_id = 0").withColumn("doc_id", docs.doc_id - 1)), longest=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {i for i, _ in texts} | {-1}
    for i, text in [*texts, (-1, texts[0][1])]:
        ids = np.array([*byte_pairs.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            own = ids[at:at + r.length]
            assert (r.start, r.doc_tokens, r.ids_crc32, r.ids) == (at, len(ids), zlib.crc32(own.tobytes()), own.tolist())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_pieces_go_to_the_cheapest_sequence_with_room():
    lengths = np.random.default_rng(3).integers(1, 65, 200)
    sizes = sequence_lengths(int(lengths.sum()), 64)
    cost, room = [0.0] * len(sizes), list(sizes)
    found = list(assign(lengths, 64))
    firsts = [lengths[f[0]] for f in found if f[1] == 0]
    assert firsts == sorted(firsts, reverse=True) and len(firsts) == 200
    for piece, start, n, sequence, offset in found:
        left = lengths[piece] - start
        able = [k for k in range(len(sizes)) if room[k] >= left] or [k for k in range(len(sizes)) if room[k]]
        assert cost[sequence] == min(cost[k] for k in able) and offset == sizes[sequence] - room[sequence]
        room[sequence] -= n
        cost[sequence] += n + n * n / packing.EVEN_LENGTH
    assert not any(room)


def byte_table(byte_pairs: Tokenizer) -> dict[int, bytes]:
    """Bytes of each byte-level token: printable bytes stand for themselves, the others for 256 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {i: bytes(byte_of[c] for c in t) for t, i in byte_pairs.get_vocab(with_added_tokens=False).items()}


@pytest.mark.parametrize("known", [alignment.KNOWN_PAIRS, 20])
def test_alignment_equals_a_plain_loop(spark, docs, texts, byte_pairs, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known)
    byte_pairs.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a_bytes = byte_table(byte_pairs)
    b_bytes = {i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())}
    found, count = {}, Counter()
    for doc, text in texts:
        a = byte_pairs.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if not text or not b"".join(map(a_bytes.get, a)) == b"".join(map(b_bytes.get, b)) == f" {text}".encode():
            found[doc] = 0, 0, [], Counter()
            continue
        groups, links, i, j = [], Counter(), 0, 0
        while i < len(a):
            own_a, own_b = [a[i]], [b[j]]
            size = len(a_bytes[a[i]]) - len(b_bytes[b[j]])
            i, j = i + 1, j + 1
            while size:
                if size < 0:
                    own_a.append(a[i])
                    size, i = size + len(a_bytes[a[i]]), i + 1
                else:
                    own_b.append(b[j])
                    size, j = size - len(b_bytes[b[j]]), j + 1
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            links.update((x, y) for x in own_a for y in own_b)
        found[doc] = len(a), len(b), groups, links
        count.update(set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    rows = align_documents(spark, docs).collect()
    assert len(rows) == len(texts) and sum(r.n_a > 0 for r in rows) > 200
    assert {r.doc_id: r.n_a for r in rows} == {i: f[0] for i, f in found.items()}
    for r in rows:
        n_a, n_b, groups, links = found[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), links.total())
        assert r.n_best == sum(n for pair, n in links.items() if count[pair] == best[pair[0]])
        assert r.count_sum == sum(n * count[pair] for pair, n in links.items())
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_a_plain_loop(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(260)]
    words += ["harbour", "harbor", "harbours", "Harbour", "xharbor", "harbo×r", "çharbor"]
    texts = [rng.choice([" ", "-", "1", "\n"]).join(rng.choices(words, weights=[(i + 1) ** -1.3 for i in range(len(words))], k=90))
             for _ in range(200)]
    texts += ["harbour " * 3000, "harbor " * 500, "harbo×r " * 90, None, "", "a" * 100_000, "short words do not count"]
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((o for o in n if one_edit(w, o)), key=lambda o: (-n[o], o)) for w in n}
    form = {w: o[0] if o and n[o[0]] >= 5 * n[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {r.word: tuple(r) for r in spelling_variants(spark, table).collect()}
    assert got == {w: (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(f is not None for f in form.values()) > 20 and any(root(w) != f for w, f in form.items() if f)
