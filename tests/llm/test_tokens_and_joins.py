"""Token encoding, packing, token files and the Jaccard join against plain versions (all texts made up)."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordertide.llm import ngram_join, token_ids
from ordertide.llm.ngram_join import one_of_each_class, similar_documents
from ordertide.llm.pattern_packing import pack_documents, packed_sequences, plan_packing
from ordertide.llm.text_batches import Texts
from ordertide.llm.token_files import read_token_files, write_token_files
from ordertide.llm.token_ids import END_ID, encoder, tokenizer_path

TEXTS = [
    "a b  a", "", None, "é  x\n", " a ", "  ", "x\n  b  <|endoftext|> it's  they 've", "日本 語 　テ   z", "12 34,5 !! \r\n\t q",
    "\n a\n  b \n", "word " * 3000, "a b  a",
]
DOCS = "doc_id long, text string, offset string, node string"


PLAIN_TOKENIZER = Tokenizer.from_file(tokenizer_path())


def ids_of(text):
    return PLAIN_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [END_ID]


def test_ids_equal_whole_text_encoding():
    r = random.Random(3)
    texts = TEXTS + ["".join(r.choice([" ", "  ", "\n", "\t", "ab", "é", " ", "9", "!", "the"]) for _ in range(40)) for _ in range(300)]
    parts = [" ", "  ", "\n", "\t", "ab", "9", "the", "<|endoftext|>", "<|end"]
    texts += ["".join(r.choice(parts) for _ in range(40)) for _ in range(300)]
    own = encoder(tokenizer_path())
    for a in range(0, len(texts), 100):  # later slices find known pieces
        ids, offsets = own.encode(Texts(pa.array(texts[a : a + 100], pa.string())))
        assert [ids[x:y].tolist() for x, y in zip(offsets, offsets[1:])] == [ids_of(t) for t in texts[a : a + 100]]


def test_ids_stay_right_when_known_pieces_are_dropped(monkeypatch):
    monkeypatch.setattr(token_ids, "KNOWN_PIECES", 50)
    monkeypatch.setattr(token_ids, "KNOWN_BYTES", 900)
    own = token_ids.Encoder(tokenizer_path())
    for i in range(30):
        texts = [" ".join(f"w{j * i % 97}" for j in range(40)), "x" * 50 * i]
        ids, offsets = own.encode(Texts(pa.array(texts, pa.string())))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(t) for t in texts]


@pytest.mark.parametrize("n", [1, 40, 30_000])
def test_plan_uses_each_piece_once_and_packs_tightly(n):
    histogram = np.bincount(np.random.default_rng(n).integers(1, 257, n), minlength=257)
    used = np.zeros(257, int)
    for lengths, times in (plan := plan_packing(histogram)):
        assert sum(lengths) <= 256 and times > 0
        for length in lengths:
            used[length] += times
    assert (used == histogram).all()
    assert sum(t for _, t in plan) <= np.ceil((histogram @ np.arange(257)) / 256) * 1.02 + 3


def test_packed_sequences_hold_all_documents(spark):
    docs = spark.createDataFrame([(i % 11, t, "x", "y") for i, t in enumerate(TEXTS)], DOCS)
    packed = pack_documents(docs, tokenizer_path(), length=64).cache()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packed_sequences(packed).collect()}
    assert all(len(s) <= 64 for s in sequences.values())
    assert sum(map(len, sequences.values())) == sum(len(ids_of(t)) for t in TEXTS)
    for r in packed.collect():
        part = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert part.tobytes() == bytes(r.ids) and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


@pytest.mark.parametrize("copies", [1, 30])
def test_token_files_round_trip(spark, scratch_dir, copies):
    rows = [(k * 100 + i, t, "x", "y") for k in range(copies) for i, t in enumerate(TEXTS)]
    random.Random(4).shuffle(rows)
    write_token_files(spark.createDataFrame(rows, DOCS), f"{scratch_dir}/t", tokenizer_path())
    start = 0
    for r, (doc_id, text, *_) in zip(read_token_files(spark, f"{scratch_dir}/t").orderBy("id").collect(), sorted(rows, key=lambda x: x[0])):
        want = ids_of(text)
        assert (r.id, r.start, r.n_tokens) == (doc_id, start, len(want)) and np.frombuffer(r.tokens, "<u4").tolist() == want
        start += len(want)
    assert [r.id for r in read_token_files(spark, f"{scratch_dir}/t", [3]).collect()] == [3]


def brute_links(rows):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {()})
    return [[j for j in range(len(rows)) if j != i and len(a & sets[j]) / len(a | sets[j]) >= 0.8] for i, a in enumerate(sets)]


def test_join_finds_every_link(spark):
    r, rows = random.Random(5), []
    for group in range(30):
        base = [f"w{r.randrange(5000)}" for _ in range(r.choice([3, 12, 60, 400]))]
        for _ in range(r.choice([1, 2, 12])):
            words = list(base)
            for _ in range(r.randrange(1 + len(words) // 40)):
                words[r.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words), "x", "y"))
    rows += [(len(rows) + i, t, "x", "y") for i, t in enumerate([None, "", " \n", "alone", "alone"])]
    found = {x.doc_id: x for x in similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    links = brute_links(rows)
    assert [found[i].n_links for i in range(len(rows))] == [len(x) for x in links]
    assert all(found[i].class_id == found[j].class_id for i, x in enumerate(links) for j in x)
    kept = one_of_each_class(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "offset", "node"]
    assert sorted(x.doc_id for x in kept.collect()) == sorted({x.class_id for x in found.values()})


@pytest.mark.parametrize("shared", [8, 16, 40])
def test_short_texts_meet_as_often_as_long_ones(shared):
    n, size = 20_000, shared * 9 // 8
    sets = np.random.default_rng(shared).integers(0, 2**64, (n, shared * 10 // 8), dtype=np.uint64)
    values = ngram_join.BANDS * ngram_join.band_length(0.8, ngram_join.BANDS, ngram_join.LONGEST_BAND, ngram_join.RECALL)
    a, b = (
        ngram_join.band_keys(ngram_join.minhash(x.ravel(), np.arange(n + 1) * size, values))
        for x in (sets[:, :size], np.concatenate([sets[:, :shared], sets[:, size:]], axis=1))
    )
    assert (a != b).all(axis=1).sum() <= 8


def test_links_do_not_depend_on_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    texts = [" ".join(f"w{g}x{i}" for i in range(80 + more)) for g in range(12) for more in (0, 2)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    assert [x.n_links for x in similar_documents(docs).collect()] == [1] * 24


def test_join_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", "x", "y"), (None, "a b", "x", "y"), (None, "c", "x", "y"), (4, "d " * 9000, "x", "y")], DOCS)
    assert sorted(x.n_links for x in similar_documents(docs).collect()) == [0, 0, 1, 1]
    assert one_of_each_class(docs).count() == 3
    assert similar_documents(docs.limit(0)).count() == 0
