import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from samples import prose

from visitflow.llm import fingerprints, ngram_join, repeated_passages
from visitflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(texts):
    """Group number of each text by comparing all pairs."""
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return sets, group


def test_linked_documents_match_all_pairs(odd_docs, work):
    rows = odd_docs.select("doc_id", "text").collect()
    sets, group = linked_groups([r.text for r in rows])
    least = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            least[g] = min(least.get(g, r.doc_id), r.doc_id)
    want = Counter((r.doc_id, len(s), least.get(g) if s else r.doc_id) for r, s, g in zip(rows, sets, group))
    got = ngram_join.link_similar(odd_docs, work, 4).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == want


def test_large_groups_are_compared_in_blocks(spark, work, monkeypatch):

    base, texts = prose(7, 200).split(), []
    for i in range(40):  # near copies with ever more changed words
        words = list(base)
        for k in range(i // 4):
            words[(i * 37 + k * 23) % 200] = f"w{i}k{k}"
        texts.append(" ".join(words[: 200 - i]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 8)
    got = {r.doc_id: r.component_id for r in ngram_join.link_similar(docs, work, 4).collect()}
    assert [got[i] for i in range(40)] == linked_groups(texts)[1]


def test_near_copies_are_not_compared_pair_by_pair(spark, work, monkeypatch):
    base, texts = prose(11, 200).split(), []
    for i in range(400):
        words = list(base)
        words[i % 200] = f"w{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    compared = []
    for name in ("_cells", "_visits"):

        def counted(*args, run=getattr(ngram_join, name, None)):
            rows = run(*args)
            compared.append(rows.count())
            return rows

        monkeypatch.setattr(ngram_join, name, counted, raising=False)
    got = ngram_join.link_similar(docs, work, 4).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared) < 2 * len(texts)


def test_texts_with_common_passages_do_not_meet(spark, work, monkeypatch):
    passages = [" ".join(f"p{i}w{k}" for k in range(175)) for i in range(200)]
    texts = []
    for i in range(200):  # two copies of a text that shares a passage with the text before and after
        own = " ".join(f"t{i}w{k}" for k in range(350))
        texts += [f"{own} {passages[i]} {passages[(i + 1) % 200]} {end}" for end in ("one", "two")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    largest = []

    def spied(sets, work, run=ngram_join._link_groups):
        largest.append(sets.groupBy("component").count().agg({"count": "max"}).first()[0])
        return run(sets, work)

    monkeypatch.setattr(ngram_join, "_link_groups", spied)
    got = {r.doc_id: r.component_id for r in ngram_join.link_similar(docs, work, 4).collect()}
    assert got == {i: i - i % 2 for i in range(400)}
    assert largest == [2]


def test_one_document_of_each_group_stays(odd_docs, no_docs, work):
    clashing = odd_docs.withColumnRenamed("lang", "row").withColumnRenamed("source", "set_id")
    kept = ngram_join.keep_one_of_each(clashing, work, 4)
    assert kept.columns == clashing.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and not {1, 2, 3} - {3} & set(ids) and ids[5] == ids[6] == 1
    assert ngram_join.link_similar(no_docs, work, 4).count() == 0


def test_components_of_a_long_chain(spark, work):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, work, "chain").collect()}
    assert got == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_repeated_passages_match_every_200_byte_string(odd_docs, no_docs, work):
    rows = odd_docs.select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[(r.doc_id, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest())] += 1
    got = repeated_passages.remove_repeats(odd_docs, work, 4).drop("kept").collect()
    assert Counter(map(tuple, got)) == want
    assert repeated_passages.remove_repeats(no_docs, work, 4).count() == 0


def test_a_passage_in_many_documents_is_spread_over_fragments(spark, work, monkeypatch):
    passage = prose(20, 80)
    texts = [f"{prose(100 + i, 60)} {passage} {prose(9000 + i, 60)}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def limited(run):
        def checked(table):
            if table.nbytes > 80_000:
                raise MemoryError(f"{table.nbytes} bytes in one group")
            return run(table)

        return checked

    for name in ("_compare", "_in_two_chunks"):
        monkeypatch.setattr(repeated_passages, name, limited(getattr(repeated_passages, name, None)), raising=False)
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    repeats = [[i for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1] for t in texts]
    want = {k: len({i + j for i in found for j in range(200)}) for k, found in enumerate(repeats)}
    got = repeated_passages.remove_repeats(docs, work, 32).collect()
    assert {r.doc_id: r.n_removed for r in got} == want and min(want.values()) >= len(passage)


def test_fingerprints_of_equal_texts_and_their_edits(odd_docs, no_docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(odd_docs.where("doc_id <> 9 and doc_id <> 3"), 4).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[5].fingerprint == "" and rows[5].near_edited == 1
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect() if r.doc_id not in (3, 9, None)}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - cut] + texts[after][:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[12].near_edited > 0.5 > rows[12].near_next
    assert fingerprints.compare_with_edits(no_docs, 4).count() == 0


def test_containment_of_a_part_in_a_much_larger_text():
    part, rest = prose(8, 2_000), prose(9, 40_000)
    a, b, both = fingerprints.sketch_all([part, rest, part + rest])
    runs = [{t[i : i + 16] for i in range(len(t) - 15)} for t in (part, rest)]
    assert fingerprints.containment(a, both) > 0.97
    assert fingerprints.containment(a, b) == pytest.approx(len(runs[0] & runs[1]) / len(runs[0]), abs=0.05)
    assert len(set(fingerprints.merged(a, b)) ^ set(both)) < 5
    assert (fingerprints.from_text(fingerprints.to_text(a)) == a).all()


def test_long_sets_that_just_meet_the_threshold_link():
    one = np.arange(116_679, dtype=np.uint64)
    other = np.arange(116_679 - 100_011, 116_680 + 116_679 - 100_011, dtype=np.uint64)
    assert ngram_join._link_block([one, other], 0) == [(0, 1)]
    assert ngram_join._link_block([one[1:], other], 0) == [(0, 1)]
    assert ngram_join._link_block([one[:-1], other], 0) == []
