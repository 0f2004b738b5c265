"""The quality and language models, leak search and pseudonyms, on rows made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reportflow.llm import language_id, pseudonyms, quality_model, template_leaks

SYLLABLES = {"aa": ["the", "ing", "and", "tion", "ly", "er"], "bb": ["que", "ción", "los", "mente", "do", "ra"], "cc": ["schl", "ung", "keit", "der", "ein", "ü"]}


def _prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = []
    for k in range(400):
        good = _prose(rng, "aa", rng.randint(30, 200))
        junk = good.upper().replace(" ", "!! ") if k % 4 == 0 else " ".join(w for w in good.split() for _ in range(4))
        rows.append((k, junk if k % 2 else good, 1 - k % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (None, "a text", None)], docs.schema)
    learned = quality_model.training_rows(docs.where("doc_id < 300").select("doc_id", "text"), docs.select("doc_id", "quality"))
    weights = quality_model.train(learned)
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs.unionByName(odd), weights).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[k] >= 0.5) == bool(label) for k, _, label in rows if k >= 300]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert (quality_model.train(learned) == weights).all()


def test_language_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(k, _prose(rng, lang, rng.randint(8, 80)), lang) for k, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language_id.sample_dictionaries(docs.where("doc_id < 90"))
    assert set(dictionaries) == set(SYLLABLES)
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "12 + 3", "aa")], docs.schema)
    every = docs.unionByName(odd)
    found = {r.doc_id: r for r in language_id.identify_languages(every, dictionaries).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows if k >= 90) >= 0.95 * 90
    assert all(found[k].lang_pred == "und" and found[k].rejected and found[k].score == 0 for k in (1000, 1001, 1002))
    kept = language_id.keep_identified(every, dictionaries)
    assert kept.columns == every.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if not r.rejected}
    assert {r.lang_pred for r in language_id.identify_languages(every, {}).collect()} == {"und"}


def test_long_texts_are_identified_as_surely_as_short_ones(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(k, _prose(rng, lang, 80), lang) for k, lang in enumerate(sorted(SYLLABLES) * 30)], "doc_id long, text string, lang string")
    dictionaries = language_id.sample_dictionaries(docs)
    long = spark.createDataFrame([(k, _prose(rng, lang, 400_000), lang) for k, lang in enumerate(sorted(SYLLABLES))], docs.schema)
    assert all(r.lang_pred == r.lang and not r.rejected for r in language_id.identify_languages(long, dictionaries).join(long, "doc_id").collect())
    assert language_id.keep_identified(long, dictionaries).count() == len(SYLLABLES)


def test_few_documents_fill_a_dictionary(spark):
    rng = random.Random(6)
    opening = _prose(rng, "aa", 100)
    rows = [(k, f"{opening} {_prose(rng, 'aa', 1500)}", "aa") for k in range(20)] + [(100 + k, None, "aa") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionary = language_id.sample_dictionaries(docs)["aa"]
    assert len(dictionary) > 0.9 * language_id.DICTIONARY_BYTES
    assert dictionary.count(opening.encode()) < 10
    assert language_id.sample_dictionaries(docs)["aa"] == dictionary


QUESTION = "A train leaves Springfield at 40 km per hour and meets Alice after 3 hours. How far did the train travel before it met her"


def test_leaks_with_new_values(spark):
    around = " ".join(f"filler{'abcdefgh'[k % 8]}{'xyz'[k % 3]}" for k in range(50))
    changed = QUESTION.replace("40", "65").replace("3 hours", "7 hours").replace("Alice", "Robert")
    rows = [
        (1, f"{around}. {QUESTION}? {around}"),
        (2, f"{around}. {changed}? {around}"),
        (3, f"{around}.\n{QUESTION.upper()}?"),
        (4, around),
        (5, " ".join(str(k) for k in range(100))),
        (6, None),
        (None, QUESTION),
        (7, ""),
    ]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").withColumn("item", F.lit("extra"))
    benchmark = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None), (1, QUESTION), (None, " ".join("9" * 20))], "item_id long, text string")
    leaks = {r.doc_id: r for r in template_leaks.find_leaks(docs, benchmark).collect()}
    assert {k for k in leaks} == {1, 2, 3, None}
    assert not leaks[1].reworded and leaks[2].reworded and leaks[1].n_slots >= 4
    clean = template_leaks.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7]
    assert template_leaks.find_leaks(docs.limit(0), benchmark).count() == 0
    assert template_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_a_chance_likeness_is_not_a_leak(spark):
    # The question uses one number twice; a text with two different ones there asks something else.
    question = "take 5 red balls and put 5 blue balls into the same large wooden box today"
    docs = spark.createDataFrame([(1, question.replace("5", "8")), (2, question.replace("5 red", "6 red"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [r.doc_id for r in template_leaks.find_leaks(docs, benchmark).collect()] == [1]


def test_leaks_with_values_of_other_lengths(spark):
    around = "nothing of this belongs to any question at all"
    half = " ".join(QUESTION.split()[:17])
    twice = "Then Bob counts 5 red balls and puts them into the old wooden box while the others look for Bob near the lake"
    rows = [
        (1, QUESTION.replace("Alice", "Mary Ann"), 1),
        (2, QUESTION.replace("Springfield", "New South Haven").replace("40", "65").replace("Alice", "Mary Ann Lee"), 1),
        (3, QUESTION.replace("did the train", "did the old train"), 1),
        (4, half + " " + around, 1),
        (5, twice.replace("while the", "while all the"), 2),
        (6, twice.replace("look for Bob", "search for Carol"), 2),
        (7, QUESTION.replace("40", "50") + "? " + QUESTION.replace("40", "60"), 1),
        (8, twice.replace("Bob counts", "Mary Ann counts").replace("for Bob", "for Mary"), 2),
    ]
    docs = spark.createDataFrame([(k, f"{around}. {text}. {around}") for k, text, _ in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, QUESTION), (2, twice)], "item_id long, text string")
    leaks = template_leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(k, item) for k, _, item in rows}
    assert {r.doc_id for r in leaks if r.reworded} == {1, 2, 7, 8}


def test_short_questions_and_arithmetic_are_found_as_written(spark):
    sums = "What is 12 + 7 + 30 + 4 + 5 + 61 + 8?"
    rows = [(1, "He asked: who wrote   Hamlet? Nobody knew."), (2, "Who wrote it? Hamlet did."), (3, f"Quiz. {sums} Easy."), (4, sums.replace("+ 7", "- 7")), (5, sums.replace("61", "62")), (6, None), (None, "WHO WROTE HAMLET")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, sums), (3, "?!"), (4, ""), (5, QUESTION)], "item_id long, text string")
    leaks = template_leaks.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share, r.reworded) for r in leaks} == {(1, 1, 1.0, False), (None, 1, 1.0, False), (3, 2, 1.0, False)}


def _luhn(number: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", number)][::-1]
    return sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(digits)) % 10 == 0


# All personal data below is made up for the test.
VALUES = ["+1 (988) 555-2485", "4111 1111 1111 1111", "4012888888881881", "42.144.35.254", "1984-02-29", "2001-12-31", "some.one42@mail8.example.com", "555-123-4567"]


def test_pseudonyms_keep_format_and_stay_linked(spark):
    rows = [(k, f"before {v} between {v}, after") for k, v in enumerate(VALUES)]
    plain = ["", None, "no data", "number 1234567890123456 and 2001-02-30 and 300.1.1.1 and version 3.2"]
    docs = spark.createDataFrame([*rows, *((100 + k, t) for k, t in enumerate(plain))], "doc_id long, text string").withColumn("_x", F.lit(1))
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    shape = lambda s: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", s)))
    for k, value in enumerate(VALUES):
        first, second = re.fullmatch(r"before (.*) between (.*), after", found[k].text).groups()
        assert first == second != value and found[k].n_replaced == 2
        if value.count(".") == 3 and "@" not in value:
            assert all(0 <= int(b) <= 255 for b in first.split("."))
        else:
            assert shape(first) == shape(value)
    assert _luhn(found[0 + 1].text[7:26]) and _luhn(found[2].text[7:23])
    assert [found[100 + k].text for k in range(len(plain))] == plain
    other = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "other key").collect()}
    assert all(other[k] != found[k].text for k in range(len(VALUES)))


def test_the_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.format_string("555-%03d-4567", "id").alias("number"), F.format_string("10.0.%d.%d", F.floor(F.col("id") / 250), F.col("id") % 250).alias("ip"))
    for column in ("number", "ip"):
        assert numbers.select(pseudonyms.pseudonym(F.col(column), "key")).distinct().count() == 1000
