"""Operators on texts, each against a plain version, with null, empty, repeated and very long texts made up for the test."""

import os
import random
import re
import textwrap
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from watchmetrics.llm import (bpe, languages, licenses, mixing, nearest_vectors, personal_data, quality_rules, similar_texts,
                              site_quality, toxicity)
from watchmetrics.llm.tables import stored

WORDS = "river stone house green little walks under bright seven morning paper window garden slow bird".split()


@pytest.fixture(scope="module")
def tokenizers_dir():
    return Path(os.environ["TOKENIZER_DIR"])


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Texts with ids, and further columns whose names the operators also use."""
    rows = [(i, t, "en", f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, node string")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path = tokenizers_dir / "byte_bpe_50k.json"
    rng = random.Random(1)
    odd = [*"ab '\n\t  \r\x1c\x85\xa0　²٣ñß漢😀.,!", "<|endoftext|>", "'re", "  ", " \n"]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 30))) for _ in range(400)] + ["", None, "a" * 30_000, " " * 500 + "x"]
    docs = documents(spark, texts)
    ids = bpe.encode(F.col("text"), path.read_text())
    got = docs.select("doc_id", ids.alias("ids"), bpe.round_trip(F.col("text"), path.read_text()).alias("r")).collect()
    library = Tokenizer.from_file(str(path))
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert list(memoryview(bytes(row["ids"])).cast("I")) == library.encode(text, add_special_tokens=False).ids
        assert row["r"]["decoded_sha256"] == sha256(text.encode()).hexdigest()
        assert row["r"]["ids_sha256"] == sha256(bytes(row["ids"])).hexdigest()
    back = docs.select("text", bpe.decode(ids, path.read_text()).alias("back")).collect()
    assert all((r["text"] or "") == r["back"] for r in back)


def plain_components(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    up = list(range(len(sets)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                up[max(root(i), root(j))] = min(root(i), root(j))
    return [len(s) for s in sets], [root(i) for i in range(len(sets))]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_texts_equal_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A B\nC D"]
    for _ in range(25):
        base = [f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(rng.choice([6, 12, 40, 90, 300]))]
        for _ in range(rng.randint(1, 7)):
            copy = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            texts.append(" ".join(copy[rng.randint(0, 1):]))
    got = similar_texts.near_duplicate_components(spark, documents(spark, texts), words=words, percent=percent).orderBy("doc_id").collect()
    sizes, components = plain_components(texts, words, percent)
    assert [r["n_shingles"] for r in got] == sizes
    assert [r["component_id"] for r in got] == components


def test_similar_texts_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_NODES", 3)
    monkeypatch.setattr(similar_texts, "BLOCK_NGRAMS", 500)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(30):
        copy = base[:]
        copy[rng.randrange(120)] = f"x{i}"
        texts.append(" ".join(copy))
    got = similar_texts.near_duplicate_components(spark, documents(spark, texts), words=4, percent=85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == plain_components(texts, 4, 85)[1]
    assert similar_texts.one_of_each_group(spark, documents(spark, texts + texts[:3])).count() == 1
    assert similar_texts.near_duplicate_components(spark, documents(spark, texts).limit(0)).count() == 0


def test_long_texts_that_differ_are_told_apart_by_cells():
    rng = np.random.default_rng(12)
    for n in (60, 2_000, 20_000):
        sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for _ in range(40)]
        sets.append(np.unique(np.r_[sets[0][:-n // 20], rng.integers(0, 2**63, n // 20, dtype=np.uint64)]))  # a near copy
        cells = [similar_texts.odd_cells(s, 80) for s in sets]
        first = similar_texts.near_by_cells(np.zeros(41, np.int64), np.full(41, n), similar_texts.folded(cells, len(cells[0])), 80)
        assert first.tolist() == [*range(40), 0]


def test_good_texts_are_measured_once(spark, tokenizers_dir):
    rng, seen = random.Random(5), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        seen.add(1)
        return text

    docs = documents(spark, [sentence(rng, 80) for _ in range(30)]).withColumn("text", read.asNondeterministic()("text"))
    assert quality_rules.good_texts(docs, (tokenizers_dir / "piece_bpe_32k.model").read_bytes()).count() > 20
    assert seen.value == 30


def test_different_texts_of_one_id_all_stay(spark):
    rng = random.Random(10)
    texts = [sentence(rng, 60) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = similar_texts.one_of_each_group(spark, docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, texts[0]), (1, texts[1]), (3, texts[2]), (0, texts[2])])


def test_personal_data_equals_plain_patterns_and_masks_secrets(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sure(text):
        found = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text):
                d = [int(c) for c in m[0] if c.isdigit()]
                luhn = sum(x * (1 + i % 2) - 9 * (x * (1 + i % 2) > 9) for i, x in enumerate(reversed(d))) % 10 == 0
                if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                        "card": 14 <= len(d) <= 19 and luhn, "phone": 10 <= len(d) <= 15}[kind]:
                    found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        return ",".join(x[2] for x in sorted(found))

    rng = random.Random(2)
    parts = [*"aZ09.%+-_@ ()1234é漢😀\n", "@a.b", "+1 555 123 4567", "1.2.3.4", "4111111111111111", "4111-1111 1111-1111", "256.1.1.1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(800)] + [None, "", "1" * 20_000, "a" * 20_000 + "@x.y"]
    # Made-up credentials in many sentences, so that the labelers can be judged.
    texts += [f'{sentence(rng, 6)} token = "{sha256(str(i).encode()).hexdigest()[:40]}" {sentence(rng, 3)}' for i in range(40)]
    texts += [f'{sentence(rng, 6)} commit {sha256(str(-i).encode()).hexdigest()[:40]} {sentence(rng, 3)}' for i in range(160)]
    docs = documents(spark, texts)
    found = stored(personal_data.find_spans(docs), "spans")
    base = F.filter("spans", lambda s: s["kind_order"] < 4)
    for r in found.select("text", personal_data.listed(base).alias("spans")).collect():
        assert r["spans"] == sure(r["text"] or "")
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert all('"<secret>"' in clean[i] for i in range(len(texts) - 200, len(texts) - 160))
    assert all(clean[i] == texts[i] for i in range(len(texts) - 160, len(texts)))  # commits are no secrets
    assert personal_data.without_personal_data(docs).columns == docs.columns


def test_a_text_with_very_many_numbers(spark):
    text = " and ".join(f"card 4111 1111 1111 1111, {k}" for k in range(2_000))
    found = personal_data.without_personal_data(documents(spark, [text, "1.2.3.4" * 2])).orderBy("doc_id").collect()
    assert found[0]["text"] == text.replace("4111 1111 1111 1111", "<card>")


def test_quality_measures_and_verdict(spark, tokenizers_dir):
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    rng = random.Random(4)
    good = [sentence(rng, rng.randint(60, 120)) for _ in range(60)]
    texts = good + [None, "", "too short", "one two three four five six seven eight " * 9, "\n".join(["same line here"] * 3 + good[:1]), "#$% " * 50]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["m"] for r in docs.select("doc_id", quality_rules.text_measures(F.col("text"), model).alias("m")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        inside = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
    kept = {r["doc_id"] for r in quality_rules.good_texts(docs, model).collect()}
    assert len(kept & set(range(60))) >= 58
    assert not kept & {60, 61, 62, 63, 65}


def test_junk_of_one_source_does_not_widen_the_bands(spark, tokenizers_dir):
    rng = random.Random(9)
    # Made-up junk: words of random letters and signs.
    junk = lambda n: " ".join("".join(rng.choices("qxzvkwj&%", k=6)) for _ in range(n))
    rows = [(i, sentence(rng, 100), "en", f"s{i % 8}") for i in range(240)] + [(i, junk(100), "en", "hot") for i in range(240, 480)]
    rows.append((480, junk(5_000), "en", "s1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.good_texts(docs, (tokenizers_dir / "piece_bpe_32k.model").read_bytes()).collect()}
    assert len(kept & set(range(240))) >= 235
    assert not kept & set(range(240, 481))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    made_up = {"aa": ["tak", "mira", "solu", "kesta"], "bb": ["wrong", "thing", "shell", "grith"]}
    rows = [(i, " ".join(rng.choice(made_up[k]) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "123 !", "bb"), (92, "tak", None)], "doc_id long, text string, lang string")
    profiles = languages.learn_profiles(docs.filter("doc_id < 40 or doc_id >= 90"), "text", "lang")
    got = {r["doc_id"]: r["r"] for r in docs.select("doc_id", languages.identify(F.col("text"), profiles).alias("r")).collect()}
    assert all(got[i]["lang_pred"] == k and 0 < got[i]["score"] <= 1 for i, _, k in rows)
    assert {got[i]["lang_pred"] for i in (90, 91)} == {"und"}
    assert languages.learn_profiles(docs.limit(0), "text", "lang") == {}


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(6)
    clean = [". ".join(sentence(rng, 7) for _ in range(6)) for _ in range(200)]
    # Made-up insults in one sentence of every second text.
    texts = [t.replace(". ", f". you {rng.choice(['grumbler', 'blockhead'])} ", 1) if i % 2 else t for i, t in enumerate(clean)]
    model = toxicity.train([(t, i % 2) for i, t in enumerate(texts[:150])])
    got = documents(spark, [*texts[150:], "", None]).select("doc_id", toxicity.score(F.col("text"), model).alias("r")).orderBy("doc_id").collect()
    assert all((r["r"]["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in got[:-2])
    assert all(r["r"]["score"] == 0 for r in got[-2:])
    start, end = map(int, got[1]["r"]["sentences"].split(":"))
    assert re.search("grumbler|blockhead", texts[151][start:end])


def test_toxicity_learns_from_two_thousand_texts_of_each_label(spark):
    docs = spark.range(4_200).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    labels = [y for _, y in toxicity.training_sample(docs.drop("toxic"), docs.drop("text"), "text", "toxic", "doc_id")]
    assert labels.count(0) == labels.count(1) == 2_000


def test_sites_with_few_documents_are_drawn_to_the_rest(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 40) if i % 4 else "### $$$ " * 20, "big" if i < 190 else None, "en", None if i % 3 == 0 else int(i % 4 > 0)) for i in range(200)]
    docs = spark.createDataFrame(rows + [(500, None, "tiny", None, None)], "doc_id long, text string, source string, lang string, quality int")
    banded = stored(docs.withColumn("bands", site_quality.text_bands(F.col("text"))), "bands")
    got = {r["doc_id"]: r for r in site_quality.site_posteriors(banded, "bands", "quality", "source", "lang").collect()}
    assert len(got) == 201
    assert all((got[i]["probability"] > 0.5) == bool(i % 4) for i in range(200))
    assert abs(got[500]["section_rate"] - 0.75) < 0.25


def test_licences_in_any_spelling(spark):
    mit = licenses.KNOWN[8][1]
    texts = ["Some text.\nlicensed under the APACHE licence  version 2.0\nmore", "Copyright (c) 2020 Someone\n" + mit.replace("\n\n", "\n \n").upper(),
             "Not Licensed under the Apache License, Version 2.0.", None, "", "Released under the MIT License."]
    got = {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in licenses.scan(documents(spark, texts), licenses.known_digests(spark)).collect()}
    assert got == {0: (["Apache-2.0"], False), 1: (["MIT"], True), 5: (["MIT"], True)}


def test_complete_licences_inside_longer_texts(spark):
    header = """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at

            http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and
        limitations under the License."""
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as\n"
           "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    texts = ["import os\n# " + header.replace("\n", "\n# ") + "\nprint()", f"/* {gpl}\n\nIt comes without any warranty. */", header,
             header.replace("express or implied", "express"), header + " Or not."]
    expected = {0: (["Apache-2.0"], False), 1: (["GPL-2.0"], False), 2: (["Apache-2.0"], True)}
    # Complete texts as Debian installs them.
    for name, file in {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "LGPL-3.0": "LGPL-3",
                       "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD-3-Clause": "BSD"}.items():
        path = Path("/usr/share/common-licenses", file)
        if path.exists():
            expected |= {len(texts): ([name], True), len(texts) + 1: ([name], False)}
            texts += [path.read_text(), f"A chapter on licences.\n{path.read_text()}\nThe next chapter."]
    found = licenses.scan(documents(spark, texts), licenses.common_licenses(spark)).collect()
    assert {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in found} == expected


def test_copyright_lines_do_not_matter(spark):
    title, *terms = licenses.KNOWN[8][1].split("\n\n")
    wrapped = "\n\n".join(textwrap.fill(t, 70) for t in terms)
    # Made-up names.
    lines = ["(c) 2020 Name", "© 2020 Name", "Copyright Name and others", "Copyright (c) The Authors", " * Copyright 2020 Name"]
    texts = [f"{title}\n\n{line}\n{wrapped}" for line in lines]
    found = licenses.scan(documents(spark, texts), licenses.known_digests(spark)).collect()
    assert {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in found} == {i: (["MIT"], True) for i in range(len(texts))}


def test_mix_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "big" if i < 900 else None if i < 950 else "small", 10) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    mixed = mixing.mix(docs, "source", "n_tokens", "doc_id", max_repeats=1.5, block_tokens=100)
    counts = {r["source"]: (r["n"], r["u"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("u")).collect()}
    assert counts["big"] == (900, 900)
    assert counts["small"][1] == 50 and counts[None][1] == 50
    assert abs(counts["small"][0] - 75) <= 10 and abs(counts[None][0] - 75) <= 10
    tokens = {"a": 1000, "b": 10}
    assert abs(mixing.entropy(mixing.weights(tokens, mixing.find_exponent(tokens, target_entropy=0.9))) - 0.9) < 1e-6
    assert mixing.mix(docs.limit(0), "source", "n_tokens", "doc_id").count() == 0


def test_mixed_documents_lie_in_the_order_of_the_mix(spark):
    rows = [(i, "word " * 10, "en", "big" if i % 10 else f"small{i % 3}") for i in range(600)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "mix-order")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    got = [r["doc_id"] for r in mixed.collect()]
    counted = docs.withColumn("n_tokens", F.lit(10).cast("long"))
    places = mixing.mix(counted, "source", "n_tokens", "doc_id", max_repeats=2.0).orderBy("mix_pass", "mix_place", "doc_id").collect()
    assert len(got) > 600 and got == [r["doc_id"] for r in places]


def test_mix_joins_documents_where_they_are(spark):
    docs = stored(spark.range(50).selectExpr("id as doc_id", "concat('s', id % 3) as source", "10L as n_tokens"), "mix-joins")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no table counts as small by its size
    try:
        mixed = mixing.mix(docs, "source", "n_tokens", "doc_id")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert mixed.select("doc_id").distinct().count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stored_texts_take_less_room_than_by_default(spark, tmp_path):
    rng = random.Random(12)
    docs = documents(spark, [sentence(rng, 200) for _ in range(300)]).coalesce(1)
    size = lambda df: sum(Path(f.removeprefix("file://")).stat().st_size for f in df.inputFiles())
    docs.write.parquet(str(tmp_path / "plain"))
    kept = stored(docs, "texts")
    assert sorted(kept.collect()) == sorted(docs.collect())
    assert size(kept) < 0.8 * size(spark.read.parquet(str(tmp_path / "plain")))


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 40)).round(2)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [float("nan")] * 40), (402, [None] + [1.0] * 39), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.search(table, table.filter("vec_id % 20 = 0"), "vec_id", "embedding", 7).collect()
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        assert [(r["vec_id"], r["score"]) for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == [(i, scores[i]) for i in order]
    assert {r["query_id"] for r in got} == set(range(0, 300, 20))


def test_mix_meets_entropies_on_both_sides_of_the_natural_one():
    tokens = {"a": 1000, "b": 900, "c": 0}
    for target in (0.3, 0.5, 0.9, 0.9999):
        exponent = mixing.find_exponent(tokens, target_entropy=target)
        assert abs(mixing.entropy(mixing.weights(tokens, exponent)) - target) < 1e-6
    exponent = mixing.find_exponent(tokens, target_entropy=0.5, max_repeats=1.5)
    assert exponent > 1 and abs(max(mixing.repeats(tokens, exponent).values()) - 1.5) < 1e-6
    assert mixing.find_exponent({"a": 5, "b": 5}, target_entropy=0.1) == mixing.MOST


def test_near_duplicates_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "some text of five words", 7), (2, "some text of five words", 8), (None, "x", 9)],
                                 "doc_id long, text string, text_key long")
    assert sorted(similar_texts.one_of_each_group(spark, docs).select("text_key").collect()) == [(7,), (9,)]
    with pytest.raises(ValueError):
        similar_texts.near_duplicate_components(spark, docs, percent=40)


def test_unspaced_text_equals_the_library(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path, rng = tokenizers_dir / "byte_bpe_50k.json", random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(rng.choice([22, 40, 300]))) + "。" for _ in range(200)]
    got = documents(spark, texts).select("doc_id", bpe.encode(F.col("text"), path.read_text()).alias("ids")).collect()
    library = Tokenizer.from_file(str(path))
    for r in got:
        assert list(memoryview(bytes(r["ids"])).cast("I")) == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
