"""Defined results of corpus operators for odd texts, columns and tables, all made up for the tests."""

from pyspark.sql import functions as F

from pulseboard.llm import (bpe, chat, decontaminate, fingerprints, language, quality, surrogates,
                            token_files, warc)
from pulseboard.llm.scratch import Scratch

DOCS = "doc_id long, text string"


def replaced(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = dict(surrogates.replace_entities(table, "key", Scratch(spark, "test-odd")).collect())
    return [found[k] for k in range(len(texts))]


def test_ordinary_numbers_are_left_alone(spark):
    texts = ["on 2024-01-15 12:30", "1990 1991 1992 1993", "1998-1999 2000-2001", "1 234 567 890 people",
             "ISBN 978-3-16-148410-0", "ISBN 9783161484100", "at 20240115123000", "v 1.22.3.4.5"]
    assert replaced(spark, texts) == texts


def test_people_keep_their_surname_and_title(spark):
    text = "Mr. John Smith met Mrs Ann Jones. Mr. Smith and John Smith left; John Smithson stayed."
    new, doctor = replaced(spark, [text, "Dr. Alice Jones"])
    words = new.replace(".", "").replace(";", "").split()
    first, last = words[1:3]
    assert {first, last}.isdisjoint({"John", "Smith"}) and new.startswith(f"Mr. {first} {last} met Mrs ")
    assert f"Mr. {last} and {first} {last} left; John Smithson stayed." in new
    assert doctor.startswith("Dr. ") and "Jones" not in doctor and "Alice" not in doctor


def test_secrets_keep_their_prefix(spark):
    secrets = ["ghp_" + "a1B2" * 9, "sk-proj-" + "Zz09" * 8, "AKIA" + "Q7" * 8]
    for secret, new in zip(secrets, replaced(spark, secrets)):
        assert new != secret and len(new) == len(secret) and new[:4] == secret[:4]


def test_unrelated_short_texts_are_not_alike(spark):
    table = spark.createDataFrame([(k, f"word{k} only{k}") for k in range(200)], DOCS)
    marked = fingerprints.add_fingerprint(table)
    assert marked.select("fingerprint").distinct().count() == 200
    after = marked.select((F.col("doc_id") + 1).alias("doc_id"), F.col("fingerprint").alias("other"))
    near = marked.join(after, "doc_id").agg(F.max(fingerprints.likeness(
        F.col("fingerprint"), F.col("other")))).first()[0]
    assert near < 0.2


def test_any_single_bin_fills_all_others(spark):
    one = F.transform(F.sequence(F.lit(0), F.lit(fingerprints.BINS - 1)), lambda i: F.when(
        i == F.col("id"), F.lit(7).cast("long")).otherwise(F.lit(fingerprints.EMPTY).cast("long")))
    filled = spark.range(fingerprints.BINS).select(fingerprints.fill(one).alias("bins"))
    assert filled.where(F.array_contains("bins", F.lit(fingerprints.EMPTY).cast("long"))).count() == 0


def test_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["½ ²", "① 12", "", "_ 3"]))
    assert all(map(language.has_letter, ["1 é", "日", "x"]))


def test_columns_with_the_names_of_results_are_replaced(spark):
    names = ["lang_pred", "score", "token_ids", "fingerprint", "found", "mark", "row", "new", "names"]
    table = spark.createDataFrame([(1, "some words and Mr. Smith", *names)],
                                  DOCS + "".join(f", {name} string" for name in names))
    model = language.train(table.limit(0).withColumn("lang", F.lit("en")))
    assert language.identify(table, model).first().lang_pred == "und"
    assert len(bpe.encode(table).first().token_ids) > 3
    assert len(fingerprints.add_fingerprint(table).first().fingerprint) == fingerprints.BINS
    private = surrogates.replace_entities(table, "key", Scratch(spark, "test-clash"))
    assert private.columns == table.columns
    row = private.first()
    assert list(row)[2:] == names and "Smith" not in row.text


def test_empty_tables(spark):
    none, scratch = spark.createDataFrame([], DOCS), Scratch(spark, "test-empty")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.read_back(chat.format_conversations(turns)).count() == 0
    items = spark.createDataFrame([("a", "tiny item")], "item_id string, text string")
    for documents, benchmark in ((none, items), (none, items.limit(0))):
        assert decontaminate.judge(decontaminate.find_passages(
            documents, benchmark, Scratch(spark, "test-empty"))).count() == 0
    manifest = scratch.save(token_files.write_token_files(none, scratch.path("tokens")), "manifest")
    assert token_files.read_documents(manifest).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = scratch.save(warc.write_archives(warc.mark_revisits(pages), scratch.path("warc"),
                                                "2025-01-01T00:00:00Z"), "archives")
    assert warc.read_archives(archives).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.add_score(none, quality.train(none, labels)).count() == 0


def test_very_long_texts(spark):
    table = spark.createDataFrame([(1, "Mr. Smith " + "ordinary words " * 10_000), (2, "x")], DOCS)
    found = surrogates.replace_entities(table, "key", Scratch(spark, "test-long")).collect()
    assert len(found) == 2 and not any("Smith" in r.text for r in found)
    marked = fingerprints.add_fingerprint(table).collect()
    assert [len(r.fingerprint) for r in marked] == [fingerprints.BINS] * 2
