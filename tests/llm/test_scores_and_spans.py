import os
import random
import re
import time

import pytest
import sentencepiece

from samples import prose
from visitflow.llm import (
    personal_data,
    quality_classifier,
    quality_rules,
    secret_ledger,
    source_mixing,
    toxicity,
)
from visitflow.llm.documents import span_text
from visitflow.llm.sentencepiece_codec import SentencePieceCodec, encode_texts


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up labelled texts: bad ones shout in symbols, toxic ones call the reader a grobnik."""
    rows, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        words = prose(1000 + i, 60).split()
        if bad:
            words = [f"{w}###" for w in words]
        if toxic:
            words[10] = words[30] = "Grobnik,"
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(None, 1, 1), (3, None, None), (9999, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int").cache()


def test_quality_scores_on_held_out_rows(labelled, odd_docs):
    docs, labels = labelled
    weights = quality_classifier.fit_quality(docs, labels, where="doc_id % 3 <> 0")
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, weights, ["doc_id"]).collect()}
    held = range(0, 400, 3)
    assert sum((got[i] > 0.5) == (i % 4 != 0) for i in held) / len(held) > 0.97
    odd = quality_classifier.score_quality(odd_docs, weights, ["doc_id"]).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)


def test_toxic_spans_on_held_out_rows(labelled, odd_docs):
    docs, labels = labelled
    tagger = toxicity.fit_tagger(docs, labels, where="doc_id % 3 <> 0")
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in toxicity.tag_toxic(docs, tagger, ["doc_id"]).collect():
        assert (r.score > 0.5) == (r.doc_id % 5 == 0)
        assert [text[r.doc_id][s.start : s.end] for s in r.spans] == ["Grobnik"] * (2 * (r.doc_id % 5 == 0))
    odd = toxicity.tag_toxic(odd_docs, tagger, ["doc_id"]).collect()
    assert len(odd) == odd_docs.count() and all(r.score < 0.3 and not r.spans for r in odd)


def test_models_without_labels(labelled, no_docs):
    docs, labels = labelled
    none = labels.limit(0)
    assert toxicity.tag_toxic(docs, toxicity.fit_tagger(docs, none), ["doc_id"]).where("score > 0.01").count() == 0
    assert quality_rules.fit_rules(docs, none).rules == ()
    assert quality_classifier.score_quality(no_docs, quality_classifier.fit_quality(docs, none), ["doc_id"]).count() == 0


def test_learned_rules_reject_bad_texts_only(labelled, odd_docs):
    docs, labels = labelled
    rules = quality_rules.fit_rules(docs, labels)
    assert 1 <= len(rules.rules) <= 3
    kept = {r.doc_id for r in quality_rules.keep_good(docs, rules).collect()}
    assert kept == {i for i in range(400) if i % 4}
    clashing = odd_docs.withColumnRenamed("lang", "n_words").withColumnRenamed("source", "kept")
    good = quality_rules.keep_good(clashing, rules)
    assert good.columns == clashing.columns and {r.doc_id for r in good.collect()} >= {0, 1, 12}


def test_text_statistics_by_hand(spark):
    text = "a b c d e\n#a b\n\n#a b\n \nx a b c d e y é|"
    row = quality_rules.with_statistics(spark.createDataFrame([(text,)], "text string"), []).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (17, 20, 3, 1, 10)


def test_personal_data_formats_and_additions(spark, odd_docs):
    # Addresses and numbers are made up for the test.
    card, rows = "4111111111111111", []
    for i in range(120):
        parts = [f"u{i}@mail.example", f"10.0.{i}.7", card, f"+1 (499) 555-6{i:03}"]
        rows.append((i, f"{prose(i, 9)} {parts[i % 4]} {prose(i + 500, 9)} {i * 7919 + 10**8}"))
    rows.append((500, f"pay {card} {card} now"))
    rows.append((501, "ask u7 (at) mail [dot] example today, or meet @ noon. Then go"))
    rows.append((502, "x" * 300_000 + " @ " + "1" * 300_000 + ".2.3 " + "0" * 5_000 + ".0.0.1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    detector = personal_data.fit_detector(docs)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, detector, ["doc_id"]).collect()}
    assert [[s.kind for s in got[i].strict] for i in range(4)] == [["email"], ["ip"], ["card"], ["phone"]]
    assert not any(r.added for i, r in got.items() if i < 500)
    assert got[500].strict == [] and [(s.kind, s.start, s.end) for s in got[500].added] == [("card", 4, 20), ("card", 21, 37)]
    assert got[501].strict == [] and [(s.kind, s.start, s.end) for s in got[501].added] == [("email", 4, 30)]
    assert [s.kind for s in got[502].strict] == ["ip"] and got[502].added == []
    odd = personal_data.find_personal_data(odd_docs, detector, ["doc_id"]).collect()
    assert len(odd) == odd_docs.count() and not any(r.strict or r.added for r in odd)


def test_phones_without_country_code_and_many_spelled_out_addresses(spark):
    # Addresses and numbers are made up for the test.
    rows = []
    for i in range(300):
        part = [f"+1 (499) 555-6{i:03}", f"u{i} (at) mail [dot] example", f"u{i} (at) mail [dot] example", f"u{i}@mail.example"][i % 4]
        rows.append((i, f"{prose(i, 9)} {part} {prose(i + 500, 9)} {i * 7919 + 10**8}"))
    rows.append((500, "call (017) 555-7713 today"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(docs), ["doc_id"]).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.added] for r in found}
    assert got[500] == [("phone", 5, 19)]
    assert all([kind for kind, _, _ in got[i]] == ["email"] * (i % 4 in (1, 2)) for i in range(300))


def test_ledger_scans_each_text_and_rule_version_once(spark, odd_docs, work):
    key = "f33e61083db5dbdf4bd2369d2f80176e57f7fda2"  # made up for the test
    rows = [(1, f"é Token = '{key}' x"), (2, f"é Token = '{key}' x"), (3, "password: short"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_ledger.find_secrets(docs, work, ["doc_id"]).select("doc_id", span_text("found").alias("s"))
    want = {1: "assign:2:51,hex:11:51", 2: "assign:2:51,hex:11:51", 3: "", 4: ""}
    assert {r.doc_id: r.s for r in found.collect()} == want
    assert work.read(secret_ledger.LEDGER).count() == 3
    secret_ledger.scan_new(docs, work)
    assert work.read(secret_ledger.LEDGER).count() == 3
    newer = (secret_ledger.Rule("hex", "[0-9a-f]{50,}", version=2), *secret_ledger.RULES[:2])
    again = secret_ledger.find_secrets(docs, work, ["doc_id"], newer).collect()
    assert {r.doc_id: [s.kind for s in r.found] for r in again} == {1: ["assign"], 2: ["assign"], 3: [], 4: []}
    assert {tuple(r.rules) for r in work.read(secret_ledger.LEDGER).collect()} >= {("hex@2",)}
    clean = secret_ledger.redact_secrets(docs.withColumnRenamed("doc_id", "found"), work)
    assert {r.found: r.text for r in clean.collect()} == {1: "é [SECRET]' x", 2: "é [SECRET]' x", 3: "password: short", 4: None}
    assert secret_ledger.redact_secrets(odd_docs, work).count() == odd_docs.count()


def test_copies_are_dropped_and_scanned_in_one_python_step(spark):
    key = "0123456789abcdef" * 2  # made up for the test
    todo = spark.createDataFrame([(b"a", key, ["hex@1"])] * 3, "blob binary, text string, rules array<string>").coalesce(1)
    scanned = secret_ledger.scan_blobs(todo)
    assert [(s.start, s.end) for s in scanned.collect()[0].found] == [(0, 32)] and scanned.count() == 1
    assert scanned._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs, work):
    rng = random.Random(5)
    rows = [(i, f"s{i % 4}" if i % 9 else None, rng.randint(0, 200)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = source_mixing.draw_copies(sizes, work, ["doc_id"], group_rows=64).toPandas()
    assert len(got) == 3000 and got["copies"].between(0, 2).all()
    got["taken"] = got["copies"] * got["size"]
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), own=("size", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 200).all() and (by["target"] <= 2 * by["own"]).all()
    assert by["target"].sum() == pytest.approx(1.5 * by["own"].sum())
    again = source_mixing.draw_copies(sizes.repartition(5), work, ["doc_id"], group_rows=64).toPandas()
    assert again.set_index("doc_id")["copies"].sort_index().equals(got.set_index("doc_id")["copies"].sort_index())
    mixed = source_mixing.mix_documents(odd_docs, work)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert source_mixing.mix_documents(no_docs, work).count() == 0


def test_codec_agrees_with_the_library(spark, odd_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, codec, rng = sentencepiece.SentencePieceProcessor(model_file=model), SentencePieceCodec(model), random.Random(3)
    rows = [("".join(rng.choice("abething \n\t.é漢😀▁09_") for _ in range(rng.randint(0, 40))),) for _ in range(800)]
    docs = spark.createDataFrame(rows, "text string").union(odd_docs.select("text"))
    for r in encode_texts(docs, codec, ["text"]).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.decoded == library.decode(r.ids)


def test_word_pattern_counts_like_spark(odd_docs):
    for r in odd_docs.select("text", source_mixing.word_count().alias("n")).collect():
        assert r.n == len(re.findall(source_mixing.WORD, r.text or ""))


def test_web_tokens_are_found_in_linear_time():
    """The token is made up, and so is the text that only looks like many of them."""
    scanner = secret_ledger.Scanner()
    token = "eyJhbGciOiJ9.eyJzdWIiOiIx.c2lnbmF0dXJl"
    (found,) = scanner.scan(f"Bearer {token} end", ["jwt@2"])
    assert (found["start"], found["end"]) == (7, 7 + len(token))
    start = time.process_time()
    assert scanner.scan("eyJ" * 200_000, ["jwt@2"]) == []
    assert time.process_time() - start < 5


def test_numbers_in_many_groups_are_proposed_whole():
    card = "41 11 11 11 11 11 11 11"  # made up for the test
    assert (5, 2, 5 + len(card)) in personal_data.candidates(f"card {card}, thanks")
    assert all(sum(map(str.isdigit, ("1 " * 500)[a:b])) <= 19 for a, _, b in personal_data.candidates("1 " * 500))
