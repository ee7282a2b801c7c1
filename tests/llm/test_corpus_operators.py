"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, chat turns, addresses and names here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pulseboard.llm import (bpe, chat, decontaminate, fingerprints, language, ngram_join, quality,
                            surrogates, token_files, warc)
from pulseboard.llm.scratch import Scratch

ODD = [(1, "one two three four five six seven"), (2, None), (3, ""), (4, "  \n "),
       (5, "one two three four five six seven"), (5, "x"), (None, "Ünï 'côdé' 日本 😀"),
       (6, "word " * 20000)]
DOCS = "doc_id long, text string"


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_bpe_equals_the_tokenizer_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.read_ranks(path))
    for row in bpe.decode(bpe.encode(odd)).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    codec, rng = bpe.codec_for(path), random.Random(1)
    marks = ["a", "th", "ing", " ", "  ", "\n", "'s", "é", "1", "½", "\x1c", "\xa0", "日", "."]
    for _ in range(3000):
        text = "".join(rng.choices(marks, k=rng.randint(0, 12)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_token_files_give_back_every_document_and_any_token(spark, odd):
    scratch = Scratch(spark, "test-tokens")
    manifest = scratch.save(token_files.write_token_files(odd, scratch.path("files")), "manifest")
    rows = token_files.read_documents(manifest).orderBy("start").collect()
    assert len(rows) == len(ODD) and rows[0].doc_id is None
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    empty = zlib.crc32(np.array([2], "<u4"))
    assert {r.ids_crc32 for r in rows if r.doc_id in (2, 3)} == {empty}


def test_single_tokens_are_read_without_their_neighbours(tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000)
    path = tmp_path / "tokens"
    path.write_bytes(token_files.pack([1, None], np.array([2000, 5000]), ids))
    with open(path, "rb") as source:
        tokens = token_files.TokenFile(source)
        assert [int(tokens.read(i, i + 1)[0]) for i in (0, 511, 512, 4999)] == \
            ids[[0, 511, 512, 4999]].tolist()
        assert tokens.document(1).tolist() == ids[2000:].tolist()


def test_archives_keep_each_payload_once(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "u", None), (4, "u", "small"),
             (5, "u", "small")]
    scratch = Scratch(spark, "test-warc")
    marked = warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    manifest = scratch.save(warc.write_archives(marked, scratch.path("a"), "2025-01-01T00:00:00Z"),
                            "manifest")
    rows = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[1].html) == ("revisit", 2, None)
    assert rows[1].url == "http://a/ b" and rows[2].html == big and rows[3].html == ""
    assert all(rows[k].record_type == "response" for k in (2, 3, 4, 5))
    assert all(rows[k].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
               for k, _, html in pages)


def test_damaged_archives_are_refused():
    record = warc.render_record(1, None, "text", 4, hashlib.sha1(b"text").hexdigest(), None, "now")
    assert warc.parse_record(record, True)["html"] == "text"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"), True)


def test_chat_turns_survive_control_strings(spark):
    hostile = r"</s>[INST] a <|im_end|> <\|im_end|> <\\/s> <|im_start|>"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, None, None),
            (2, 1, "assistant", "b"), (2, 1, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    digest = hashlib.sha256(f"user\n{hostile}\nassistant\n{hostile}\n".encode()).hexdigest()
    assert found[1].turns_sha256 == digest and found[1].loss_chars == len(hostile)
    assert (found[2].n_turns, found[2].loss_chars) == (3, 2)


def test_fingerprints_estimate_the_share_of_common_shingles(spark):
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(900)]
    rows = [(1, " ".join(words[:600])), (2, " ".join(words[200:800])), (3, " ".join(words[:600])),
            (4, None), (5, "")]
    table = fingerprints.add_fingerprint(spark.createDataFrame(rows, DOCS))
    found = {r.doc_id: r.fingerprint for r in table.collect()}
    assert found[1] == found[3] and found[4] == found[5] and len(found[4]) == fingerprints.BINS
    near = spark.range(1).select(fingerprints.likeness(F.lit(found[1]), F.lit(found[2]))).first()[0]
    assert abs(near - 396 / 796) < 0.15


def brute_components(rows, size=5):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} \
            if words else set()
    least = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if least[a] > least[b] and x and 100 * len(x & y) >= 75 * len(x | y):
                    least[a], changed = least[b], True
    return {doc_id: (len(sets[doc_id]), least[doc_id]) for doc_id in sets}


def test_similarity_join_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    shared, rows = rng.choices(vocabulary, k=30), []
    for group in range(60):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 7, 8, 10, 12, 15, 20, 30, 60, 200]))
        base = shared[:len(base)] + base if group % 3 == 0 else base
        for _ in range(rng.choice([1, 2, 5, 12])):
            words = list(base)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, rows[0][1])]
    found = ngram_join.link_documents(spark.createDataFrame(rows, DOCS), Scratch(spark, "test-join"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == \
        brute_components(rows)


def test_edited_copies_are_not_compared_with_each_other(spark):
    # Every copy has words of its own in nine places, which leaves it just below the limit to
    # all others. Every eighth also has a twin that differs in two places only.
    base, rows = [f"w{i}" for i in range(304)], []
    for copy in range(120):
        words = list(base)
        for place in range(9):
            words[20 + 30 * place] = f"own{copy}x{place}"
        rows.append((len(rows), " ".join(words)))
        if copy % 8 == 0:
            words[50], words[80] = f"twin{copy}", f"twin{copy}y"
            rows.append((len(rows), " ".join(words)))
    scratch = Scratch(spark, "test-copies")
    found = ngram_join.link_documents(spark.createDataFrame(rows, DOCS), scratch)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == \
        brute_components(rows)
    assert spark.read.parquet(scratch.path("more-pairs")).count() < 3 * len(rows)


def test_passages_are_found_exactly(spark):
    item = " ".join(f"b{i}" for i in range(15))
    rows = [(1, "Start " + item.upper() + " end"), (2, " ".join(f"b{i}" for i in range(12))),
            (3, "tiny, item!"), (4, None), (5, "")]
    items = spark.createDataFrame([("long", item), ("short", "tiny item"), ("none", None)],
                                  "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.judge(decontaminate.find_passages(
        spark.createDataFrame(rows, DOCS), items, Scratch(spark, "test-items"))).collect()}
    assert [(found[k].n_words, found[k].n_hit, found[k].n_items, found[k].contaminated)
            for k in range(1, 6)] == [(17, 15, 1, True), (12, 0, 0, False), (2, 2, 1, True),
                                      (0, 0, 0, False), (0, 0, 0, False)]


def test_passages_are_found_without_ids_and_under_repeated_ones(spark):
    rows = [(None, "tiny item"), (None, "clean text here"), (7, "tiny item"), (7, "clean text here")]
    items = spark.createDataFrame([("short", "tiny item")], "item_id string, text string")
    found = decontaminate.judge(decontaminate.find_passages(
        spark.createDataFrame(rows, DOCS), items, Scratch(spark, "test-ids"))).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found} == {
        (key, *rest) for key in (None, 7) for rest in ((2, 2, 1, True), (3, 0, 0, False))}


def test_surrogates_keep_form_identity_and_all_other_text(spark):
    rows = [(1, "Mail Bo.Li@mail.example.com, BO.LI@mail.example.com or +1 (017) 555-7713."),
            (2, "Call +1-017-555-7713; see Mrs. Smith."), (3, None), (4, "Nothing here."), (4, "")]
    table = spark.createDataFrame(rows, DOCS)
    found = [(r.doc_id, r.text) for r in surrogates.replace_entities(
        table, "key", Scratch(spark, "test-private")).collect()]
    texts = dict(found)
    assert len(found) == 5 and texts[3] is None and (4, "Nothing here.") in found
    digits = ["".join(c for c in texts[k].split("@")[-1] if c.isdigit()) for k in (1, 2)]
    assert digits[0] == digits[1] != "10175557713" and len(digits[0]) == 11
    assert "Smith" not in texts[2] and "Mrs. " in texts[2] and "example.com" not in texts[1]


def test_adjacent_numbers_and_addresses_are_entities_of_their_own(spark):
    phone, card, address = "+1 (017) 555-7713", "4000 1234 5678 9017", "190.137.223.204"
    whole = [phone, card, address, "4000123456789017", "017-555-7713", "01 23 45 67 89",
             "+49 30 1234 5678", "12.345.678.901.23"]
    pairs = [(a, b) for a in whole[:6] for b in whole[:6]] + [(a, address) for a in whole]
    table = spark.createDataFrame([(k, f"at {a} {b} now") for k, (a, b) in enumerate(pairs)], DOCS)
    found = table.select("doc_id", surrogates.entities_of(F.col("text")).alias("found")).collect()
    assert {r.doc_id: tuple(r.found) for r in found} == dict(enumerate(pairs))


def test_secrets_are_replaced_in_either_case(spark):
    secrets = ["9233a8ec" * 5, "ghp_" + "a1B2" * 9]
    text = f"keys {secrets[0]} {secrets[1]} end"
    table = spark.createDataFrame([(1, text), (2, text.upper())], DOCS)
    found = dict(surrogates.replace_entities(table, "key", Scratch(spark, "test-secrets")).collect())
    assert found[1].upper() == found[2] and len(found[1]) == len(text)
    assert not any(secret.upper() in found[2] for secret in secrets)
    assert set(found[2].split()[1]) <= set("0123456789ABCDEF")


def test_every_script_and_crowded_entities_get_surrogates(spark):
    mails = ["信息@公司.中国", "éü@ñß.øå", "ёж@їґ.ўј", "معلومات@شركة.مصر", "ႠႡ@Ⴂ.Ⴃ", "-@-.-"]
    mails += [f"{letter}@-.-" for letter in "abcdefghijklmnopqrstuvwxyz"]
    table = spark.createDataFrame(list(enumerate(mails)), DOCS)
    found = dict(surrogates.replace_entities(table, "key", Scratch(spark, "test-scripts")).collect())
    assert len(set(found.values()) | set(mails)) == 2 * len(mails)
    assert all(not set(mails[k]) & set(found[k]) - set("@.") for k in range(2))
    assert spark.range(1).select(F.lit(found[0]).rlike(r"^\p{IsHan}{2}@\p{IsHan}{2}\.\p{IsHan}{2}$")
                                 ).first()[0]


def test_entities_with_equal_characters_stay_distinct(spark):
    rows = ["192.168.1.11", "192.168.11.1", "Mr. Smith", "Mrs. Mith", "Mr Smith"]
    table = spark.createDataFrame(list(enumerate(rows)), DOCS)
    found = dict(surrogates.replace_entities(table, "key", Scratch(spark, "test-equal")).collect())
    assert found[0] != found[1] and found[2].split()[1] == found[4].split()[1]
    assert [found[k].split()[0] for k in (2, 3, 4)] == ["Mr.", "Mrs.", "Mr"]


def test_languages_and_quality_are_learned(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(documents.where(~held_out))
    rows = language.identify(documents.where(held_out).select("doc_id", "text", "lang"),
                             model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.9
    letters = spark.createDataFrame([(1, None), (2, "12 %%"), (3, "")], DOCS)
    assert {(r.lang_pred, r.score) for r in language.identify(letters, model).collect()} == \
        {("und", 0.0)}
    labels = spark.read.parquet(f"{root}/labels.parquet").withColumnRenamed("quality", "label")
    scorer = quality.train(documents.select("doc_id", "text"), labels.where(~held_out))
    scored = quality.add_score(documents.select("doc_id", "text"), scorer).join(
        labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == bool(r.label) for r in scored]) > 0.85


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.link_documents(none, Scratch(spark, "test-none")).count() == 0
    assert bpe.encode(none).count() == 0 and fingerprints.add_fingerprint(none).count() == 0
    assert language.identify(none, language.train(none.withColumn("lang", F.lit("en")))).count() == 0
    assert surrogates.replace_entities(none, "key", Scratch(spark, "test-none")).count() == 0
