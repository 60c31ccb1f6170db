"""Packing, manifests and phrases against plain recomputation. All texts here are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prodlens.llm import jobs, merkle, packing, phrases


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, spark, data_root):
    """A data folder and its documents as plain rows."""
    folder = f"{data_root}/{request.param}"
    return folder, spark.read.parquet(f"{folder}/documents.parquet").collect()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_every_token_lies_in_one_sequence(spark, corpus):
    folder, docs = corpus
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    whole = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        ids = np.array(whole[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.ids_crc32 == crc32(ids.tobytes()) and r.doc_tokens == len(whole[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, sizes in ((pieces, {k: len(v) for k, v in whole.items()}), (sequences, None)):
        for name, found in spans.items():
            found.sort()
            ends = np.cumsum([length for _, length in found])
            assert [start for start, _ in found] == [0, *ends[:-1].tolist()]
            assert sizes is None or ends[-1] == sizes[name]
            assert sizes or (ends[-1] <= 4096 and ends[-1] & (ends[-1] - 1) == 0)
    assert len(pieces) == len(whole)


def folded(node: str, proof: list[str]) -> str:
    for beside in proof:
        node = digest(beside[1:] + node if beside.startswith("<") else node + beside[1:])
    return node


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each node's siblings, level by level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, a in enumerate(at):
            proofs[i] += nodes[a ^ 1:(a ^ 1) + 1]
        nodes, at = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [a // 2 for a in at]
    return nodes[0], proofs


def leaf(r, more: int = 0) -> str:
    values = [r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("height", [1, 2, 10])
def test_manifest_equals_whole_trees(spark, corpus, height):
    folder, docs = corpus
    if height < 10:  # few rows, as small blocks make many levels
        docs = docs[:45]
    groups = defaultdict(list)
    for r in docs:
        groups[(r.lang is not None, (r.lang or "").encode())].append(r)
    order = sorted(groups)
    trees = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: r.doc_id)]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    expected = {}
    for g, upper in zip(order, above):
        for r, proof in zip(sorted(groups[g], key=lambda r: r.doc_id), trees[g][1]):
            expected[r.doc_id] = [leaf(r), trees[g][0], root, digest("".join(proof + upper))]
    rows = spark.createDataFrame(docs, spark.read.parquet(f"{folder}/documents.parquet").schema)
    new = {r.doc_id: leaf(r, 5) for r in docs}
    found = merkle.manifest(rows, ["doc_id", "source", "lang", "n_chars", "text"], changes={"n_chars": F.col("n_chars") + 5}, changed=F.col("doc_id") % 2 == 0, height=height)
    for r in found.collect():
        assert [r.leaf, r.subroot, r.root, digest("".join(p[1:] for p in r.proof))] == expected.pop(r.doc_id)
        assert folded(r.leaf, r.proof) == root
        assert r.folded == folded(new[r.doc_id] if r.doc_id % 2 == 0 else r.leaf, r.proof)
        assert (r.copied is None) == (r.doc_id % 2 == 1)
        assert r.copied is None or (r.copied[0] == new[r.doc_id] and r.copied[-1] == folded(new[r.doc_id], r.proof))
    assert not expected


def test_a_wrong_proof_of_an_unchanged_row_leads_to_another_root():
    """A block whose siblings above are wrong (made up) must not pass for its claimed root."""
    leaves = [digest(t) for t in "abc"]
    top = merkle.grow(leaves, 3, 2)[-1][0]
    block = pa.table({"key": [1, 2, 3], "at": [0, 1, 2], "total": [3] * 3, "digest": leaves, "changed": pa.array([None] * 3, pa.string())})
    for path, root, holds in ([], top, True), ([">" + digest("x")], top, False):
        above = pa.table({"path": pa.array([path], pa.list_(pa.string())), "subroot": [top], "root": [root]})
        found = merkle.leaf_rows(block, above, 2).to_pylist()
        assert [r["folded"] == r["root"] for r in found] == [holds] * 3


def plain_phrases(docs) -> dict:
    counts, total = defaultdict(Counter), Counter()
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for r in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[r.lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[r.lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        rows = []
        longer = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= 10:
                for q in (p[:2], p[1:]):
                    longer[q] = max(longer[q], a)
        for p, a in f.items():
            if len(p) > 1 and a >= 10 and 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:2000], 1):
            out[lang, rank] = (p.decode(), -a, l, r, total[lang], -score)
    return out


@pytest.mark.parametrize("size", [phrases.PHRASES, 150])
def test_phrases_equal_counting_all(spark, corpus, size, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASES", size)  # 150: sent on in many small lots
    folder, docs = corpus
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in jobs.corpus_phrases(spark, folder).collect()}
    assert found == plain_phrases(docs)


def test_phrases_read_the_texts_once_for_each_length(spark, monkeypatch):
    """However many phrases are frequent, the texts are read for their size and then once for 1, 2 and 3 words."""
    monkeypatch.setattr(phrases, "PHRASES", 50)
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("en", " ".join(f"w{i % 20}x{k}" for k in range(30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").mapInArrow(watch, "lang string, text string")
    assert phrases.count_phrases(docs).where("size = 3").count() == 20 * 28
    assert read.value == 4 * len(rows)


def test_empty_tables_and_clashing_names(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long, tree string, at long, key string, ids string"
    empty = spark.createDataFrame([], kind)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    for found in (packing.pack(empty), merkle.manifest(empty, columns), phrases.collocations(empty)):
        assert found.collect() == []
    rows = spark.createDataFrame([(i, t, "en", "s", 1, "x", 7, "y", "z") for i, t in enumerate([None, "", " , ", *["So it is."] * 12, "w " * 9000])], kind)
    assert packing.pack(rows).agg(F.sum("length")).first()[0] == 16 + 1 + 12 * 4 + 9000
    assert merkle.manifest(rows.unionAll(rows), columns).where("root is not null").count() == 32
    best = {r.phrase: (r.a, r.l, r.r, r.score) for r in phrases.collocations(rows).collect()}
    assert best == {"so it is": (12, 12, 12, 1_000_000), "w w w": (8998, 9000, 8999, 8998 ** 2 * 10 ** 6 // (9000 * 8999))}


def test_instruction_examples_keep_all_limits(spark):
    """Whole examples with masked prompts; only those that no sequence can hold are cut."""
    rows = [(i, "w " * (i * 37 % 90), "p " * (i * 53 % 60)) for i in range(700)] + [(700, "w " * 400, "p " * 150)]
    limits = packing.Limits(tokens=128, segments=4, loss=70)
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, prompt string").coalesce(2), prompt="prompt", limits=limits, cut=False)
    totals = found.groupBy("sequence_id").agg(F.sum("length").alias("t"), F.count("*").alias("s"), F.sum("loss_tokens").alias("l")).collect()
    assert all(r.t <= 128 and r.s <= 4 and r.l <= 70 for r in totals)
    by_doc = {r.doc_id: r for r in found.groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("length").alias("t"), F.sum("loss_tokens").alias("l")).collect()}
    for i, text, prompt in rows:
        loss, masked = len(text) // 2 + 1, len(prompt) // 2
        assert (by_doc[i].t, by_doc[i].l) == (loss + masked, loss)
        assert by_doc[i].n == 1 or loss > 70 or loss + masked > 128
    assert len(totals) < 1.15 * max(sum(r.t for r in totals) / 128, sum(r.l for r in totals) / 70, len(rows) / 4)
