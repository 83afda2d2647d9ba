"""Operators on texts against plain per-row versions. All texts here are made up for the tests."""

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.llm import bpe, html_text, language_id, mixing, quality_classifier, quality_rules, surrogates
from ticksmith.llm.byte_cnn import some_windows, windows
from ticksmith.llm.queries import rank_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \t\n", "one", "don't stop me 12 34\r\n\x0bnow  ", "déjà vu 東京 です。" * 9,
         "a b c a b c\n\na b c\n x \nx\n x \n#$ < |", "word " * 70, "ABC def! " * 60, "x" * 130_000,
         "long text, " * 12_000, " " * 60_000 + "end", "東京。" * 40_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "a" if k % 3 else None, "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, source string, score string")


def test_token_ids_equal_those_of_the_library_and_decode_to_the_text(documents):
    encoding = bpe.encoding_of(open(rank_path(), "rb").read())
    for row in bpe.token_digests(documents, rank_path()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if len(text) < 200_000 and row.doc_id != 9:
            ids = encoding.encode_ordinary(text)
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_chunked_encoding_cuts_only_where_no_match_crosses():
    encoding = bpe.encoding_of(open(rank_path(), "rb").read())
    for text in TEXTS[4:9] + ["it's 'tis we'll; 12a b3 ...\n\n  x's"] * 1:
        assert bpe.encode_text(encoding, text * 3, chunk_chars=5) == encoding.encode_ordinary(text * 3)


def test_rule_statistics_equal_a_plain_count(documents):
    for row in quality_rules.measure(documents).collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + n for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1
                    for n in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def _prose(random, words=120):
    return " ".join(random.choice(["the", "of", "river", "stone", "walking", "under", "quiet"], words)
                    + random.choice(list("abcdefgh"), words))


@pytest.fixture(scope="module")
def labelled(spark):
    random = np.random.default_rng(1)
    rows = [(k, _prose(random) if k % 5 else _prose(random).replace(" ", "### "), int(k % 5 > 0))
            for k in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_isolation_forest_drops_odd_documents_and_keeps_others(labelled):
    right = quality_rules.judge(labelled, labelled).join(labelled, "doc_id").where(
        F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 390


def test_every_labelled_document_counts_for_the_forest(spark):
    """Made-up statistics: 30,000 alike texts labelled good and one labelled bad, which alone sets the range."""
    rows = spark.range(30_001).selectExpr(
        "id as doc_id", "100L as n_words", "500L as word_chars", "if(id = 77, 250L, id % 3) as n_symbols",
        "0L as n_dup_lines", "0L as n_repeat_words", "10L as n_lines", "5L as n_capitals", "2L as n_marks")
    labels = rows.selectExpr("doc_id", "if(doc_id = 77, 0, 1) as quality")
    forest, threshold = quality_rules.fit(rows, labels)
    points = quality_rules.features({name: np.array([row[name] for row in rows.where("doc_id in (76, 77, 78)").orderBy(
        "doc_id").collect()]) for name in quality_rules.STATISTICS})
    assert (forest.path_lengths(points) >= threshold).tolist() == [True, False, True]


def test_forest_without_labels_applies_the_base_rules(documents, labelled):
    verdicts = quality_rules.judge(documents, labelled.limit(0)).collect()
    assert len(verdicts) == documents.count()
    assert all(row.kept != row.base_failed for row in verdicts)


def test_quality_classifier_on_held_out_documents_and_odd_texts(documents, labelled):
    model = quality_classifier.fit(labelled, labelled.where("doc_id % 4 > 0"))
    tested = quality_classifier.classify(labelled.where("doc_id % 4 = 0"), model)
    assert tested.where("predicted = quality").count() >= 0.95 * tested.count()
    scored = quality_classifier.classify(documents, model).collect()
    assert len(scored) == documents.count() and all(0 <= row.score <= 1 for row in scored)
    assert quality_classifier.fit(labelled, labelled.where("quality = 1")) is None
    assert quality_classifier.classify(documents, None).where("score = 0.5").count() == documents.count()


def test_languages_of_held_out_texts(spark, documents):
    random = np.random.default_rng(2)
    words = {"one": ["the", "and", "thing", "where"], "two": ["der", "schlicht", "und", "ueber"]}
    rows = [(k, " ".join(random.choice(words[lang], 40)), lang) for k in range(300) for lang in words]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network, names = language_id.fit(texts.where("doc_id % 4 > 0"))
    found = language_id.identify(texts.where("doc_id % 4 = 0"), network, names).select("doc_id", "lang_pred")
    right = found.join(texts, "doc_id").where("lang_pred = lang").count()
    assert right == 150
    unknown = {row.doc_id for row in language_id.identify(documents, network, names).collect()
               if row.lang_pred == "und"}
    assert unknown == {0, 1, 2}
    assert language_id.fit(texts.limit(0)) == (None, [])


def test_rare_languages_are_learnt(spark):
    rare = {f"rare{k}": f"{letter * 3} {letter * 5} " for k, letter in enumerate("qxzjv")}
    rows = [(k, f"the thing and where {k}", "common") for k in range(4_000)]
    rows += [(5_000 + k, words * 9 + str(k), lang) for lang, words in rare.items() for k in range(12)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    _, names = language_id.fit(texts, sample_rows=60)
    assert names == ["common", *rare]


def test_budget_is_met_exactly_where_sizes_allow():
    random = np.random.default_rng(3)
    counts = {int(size): int(n) for size, n in zip(random.integers(1, 900, 300), random.integers(1, 9, 300))}
    total = sum(size * n for size, n in counts.items())
    for budget in (0, 1, total // 3, total // 2 + 1, total):
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= n <= counts[size] for size, n in taken.items())
        assert abs(sum(size * n for size, n in taken.items()) - budget) <= (min(counts) if budget < 9 else 0)
    assert mixing.fit_budget({10: 3}, 25) == {10: 2}
    assert mixing.fit_budget({0: 5}, 0) == {}


def test_targets_stop_at_three_times_a_source_and_share_the_excess():
    assert mixing.targets({"a": 600, "b": 600, None: 600}) == {"a": 300, "b": 600, None: 900}
    assert mixing.targets({"a": 900, "b": 90, None: 10}) == pytest.approx({"a": 700, "b": 270, None: 30})
    assert mixing.targets({}) == {}


def test_mix_meets_its_targets_and_repeats_itself(spark, documents):
    random = np.random.default_rng(4)
    rows = [(k, "w " * int(random.integers(0, 60)) if k % 3 else "same size here", f"s{k % 4 if k % 2 else 0}")
            for k in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(table)
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                           F.sum("size").alias("size"), F.first("source_size").alias("told")
                                           ).collect():
        assert row.told == row.size and abs(row.taken - row.target) <= 1
    assert mixed.where("taken > 3 * size").count() == 0
    assert mixed.exceptAll(mixing.mix(table)).isEmpty()
    assert mixing.mix(documents).count() == documents.count()
    assert mixing.mix(documents.limit(0)).count() == 0


def test_surrogates_keep_form_and_coreference(spark):
    rows = [(1, "Ask kim.lee@mail.example.com or KIM.LEE@MAIL.EXAMPLE.COM at +1 (017) 555-7713.", "x"),
            (2, "Card 9807915762804490, again 9807 9157 6280 4490; from 97.51.17.173", "x"),
            (3, 'key = "04dbebab91ab85687d33eeaaf9ac699e1188f962" Version 2.0, 30 items', "x"),
            (4, "Mrs. Anna Miller and Ms Miller met Herr Kurt Schmidt and Госпожа Анна Иванова", "x"),
            (5, None, "x"), (6, "", "x"), (None, "mail a@b.org", "x"), (None, "mail a@b.org", "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, n_entities string")
    out = surrogates.replace_personal_data(texts, "test key").collect()
    by_id = {row.doc_id: row.text for row in out}
    first, second = re.findall(r"\S+@\S+", by_id[1])
    assert first.upper() == second and first.endswith(".com") and "kim" not in first
    assert re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\.$", by_id[1]) and "555-7713" not in by_id[1]
    one, other = re.findall(r"\d{16}|\d{4} \d{4} \d{4} \d{4}", by_id[2])
    assert one == other.replace(" ", "") != "9807915762804490"
    assert all(int(part) < 256 for part in re.search(r"[\d.]+$", by_id[2])[0].split("."))
    assert re.search(r'"[0-9a-f]{40}" Version 2.0, 30 items$', by_id[3]) and "04dbeb" not in by_id[3]
    people = re.match(r"Mrs\. (\w+) (\w+) and Ms (\w+) met Herr (\w+) (\w+) and Госпожа ([А-я]+) ([А-я]+)$",
                      by_id[4]).groups()
    assert people[1] == people[2] and people[0] in surrogates.GIVEN_NAMES["Latin", "female"]
    assert people[3] in surrogates.GIVEN_NAMES["Latin", "male"]
    assert by_id[5] is None and by_id[6] == "" and len(out) == len(rows)


def test_people_who_share_a_surname_stay_different(spark):
    people = [f"Mr. {first}{rest} Smith" for first in "BCDFG" for rest in ("ob", "al", "enno", "urt")]
    texts = spark.createDataFrame(list(enumerate(people + people)), "doc_id long, text string")
    found = {row.doc_id: row.text for row in surrogates.replace_personal_data(texts, "k").collect()}
    assert len(set(found.values())) == len(people)
    assert all(found[k] == found[k + len(people)] for k in range(len(people)))
    assert len({text.split()[-1] for text in found.values()}) == 1


def test_later_mentions_without_a_title_agree(spark):
    # Made-up people; the third text names nobody with a title.
    rows = [(1, "Mrs. Anna Miller came. Miller said so. Anna Miller's friend, Mr O'Brien, left. O'Brien and Bob: a@b.org."),
            (2, "Said Miller to Dr. Miller: millers Mill"), (3, "Miller and Anna, a@b.org")]
    found = {row.doc_id: row for row in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    match = re.fullmatch(r"Mrs\. (\w+) (\w+) came\. (\w+) said so\. (\w+) (\w+)'s friend, Mr (\w+), left\. "
                         r"(\w+) and Bob: \w@\w\.org\.", found[1].text)
    anna, miller, again, anna_again, third, brien, brien_again = match.groups()
    assert miller == again == third != "Miller" and anna == anna_again != "Anna" and brien == brien_again
    assert found[1].n_entities == 3
    assert found[2].text == f"Said {miller} to Dr. {miller}: millers Mill"
    assert found[3].text.startswith("Miller and Anna, ")


def test_formats_of_phone_numbers_and_addresses(spark):
    # All numbers and addresses are made up for the test.
    private = ["+14155550123", "06 12 34 56 78", "+33 6 12 34 56 78", "0612345678", "0033 6 12 34 56 78",
               "030 1234567", "612 34 56 78", "91 123 45 67", "+49 (0)30 123456", "2001:db8::8a2e:370:7334",
               "2001:0DB8:0:0:0:0:0:1", "::1", "fe80::", "::ffff:192.0.2.1"]
    plain = ["at 12:30:45", "std::vector", "60 70 80 90", "in 2024, 1500 of 20000", "a::b"]
    texts = spark.createDataFrame(list(enumerate(f"x {part}, y" for part in private + plain)),
                                  "doc_id long, text string")
    found = {row.doc_id: row for row in surrogates.replace_personal_data(texts, "k").collect()}
    for k, part in enumerate(private):
        assert found[k].n_entities == 1 and part not in found[k].text, part
        assert re.fullmatch(r"x [+()/ .:0-9A-Fa-f-]+, y", found[k].text), found[k].text
    assert [found[len(private) + k].text for k in range(len(plain))] == [f"x {part}, y" for part in plain]


def test_entities_whose_surrogates_collide_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"Latin": ("bd", "a"), "Cyrillic": ("б", "а"), "Greek": ("β", "α")})
    people = [f"Mr. {first}{second}er" for first in "BCDFG" for second in "aei"]
    texts = spark.createDataFrame(list(enumerate(people)), "doc_id long, text string")
    assert surrogates.replace_personal_data(texts, "k").select("text").distinct().count() == len(people)


def test_visible_text_of_a_page(spark):
    page = ("<title>no</title><h1>A &amp; B</h1><p>one<p>two <b>bold</b>  x<br>next<ul><li>a<li>b<ol start=3>"
            "<li>c<li>d</ol></ul><div hidden>no</div><table><tr><th>k<th>value<tr><td>long cell<td>1</table>end"
            '<pre>  a\n   b</pre><span style="display: none">no</span>z<script>"</p>"</script>')
    wanted = ("A & B\n\none\n\ntwo bold x\nnext\n\n- a\n- b\n  3. c\n  4. d\n\nk          value\nlong cell  1\n\n"
              "end\n\n  a\n   b\n\nz")
    pages = [page, None, "", "plain < text", "<div>" * 5_000 + "deep", "<ul><li>" * 2_000 + "x", "</p></table>", "<p"]
    found = html_text.extract_text(spark.createDataFrame(
        list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit("clash")))
    texts = {row.page_id: row.text for row in found.collect()}
    assert [texts[k] for k in range(5)] == [wanted, None, "", "plain < text", "deep"]
    assert texts[5].endswith("x") and texts[6] == ""


def test_rank_file_is_a_parameter():
    assert os.path.isfile(rank_path())


def _text(page):
    return html_text.render(html_text.parse(page))


def test_hidden_elements_stay_hidden_at_any_depth():
    page = "<div>" * 300 + "a<div hidden>no<b>no</b></div><i>b</i>c" + "</div>" * 300 + "d"
    assert "".join(_text(page).split()) == "abcd"


def test_cells_keep_to_their_columns():
    page = ("<div>A<table><tr><th colspan=2>both<th>c<tr><td rowspan=2>tall<td>b</div><td>1<tr><td>long b<td>2"
            "</table></div>B")
    assert _text(page) == "A\n\nboth          c\ntall  b       1\n      long b  2\n\nB"


@pytest.mark.parametrize("part", ["<a ", '<a x="', "<", "<a b='>", "<!-", "<b></i>"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    _text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_short_addresses_never_run_out_of_surrogates(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.org" for a in letters for b in letters]
    texts = spark.createDataFrame([(k, address) for k, address in enumerate(addresses)], "doc_id long, text string")
    found = {row.text for row in surrogates.replace_personal_data(texts, "k").collect()}
    assert len(found) == len(addresses) and not found & set(addresses)


def test_whole_names_are_replaced_however_long(spark):
    names = ["Señor Juan Carlos García López", "Frau Ursula von der Leyen", "Dr. Smith", "Mr Peter de la Cruz y Soto"]
    texts = spark.createDataFrame([(k, f"then {name}, again") for k, name in enumerate(names)],
                                  "doc_id long, text string")
    for row in surrogates.replace_personal_data(texts, "k").collect():
        assert row.n_entities == 1 and row.text.startswith("then ") and row.text.endswith(", again")
        assert not set(names[row.doc_id].split()[1:]) & set(row.text.replace(",", "").split())


def test_numbers_are_no_letters(spark, documents):
    network, known = language_id.fit(spark.createDataFrame(
        [(k, "some words here", "en") for k in range(9)], "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "½ ② Ⅳ _ 12"), (2, "½ é")], "doc_id long, text string")
    found = {row.doc_id: row.lang_pred for row in language_id.identify(texts, network, known).collect()}
    assert found == {1: "und", 2: "en"}


def test_networks_learn_from_all_over_a_text():
    text = bytes(range(256)) * 200
    parts = some_windows(text, 256, 256, 8)
    whole = windows(text + b"end", 256, 256)
    assert parts.shape == (8, 256) and (parts == some_windows(text, 256, 256, 8)).all()
    assert len(some_windows(b"end", 256, 256, 8)) == 1 and len(some_windows(text + b"end", 256, 256, 999)) == len(whole)
