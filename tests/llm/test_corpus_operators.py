"""The corpus operators against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import language_model, licences, minhash, mixing, packing, quality, repeats, secrets, sharding, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"
WORDS = ["tree", "River", "ö", "stone", "cloud", "a", "of", "lampé", "seven", "x1"]


def made_up(seed: int = 1) -> list[tuple]:
    rnd = random.Random(seed)
    say = lambda n: "".join(rnd.choice(WORDS) + rnd.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))
    passage = say(60)
    texts = [say(rnd.randint(1, 150)) + rnd.choice(["", passage]) + say(20) for _ in range(60)]
    rows = [(i, t, rnd.choice(["en", "fr", None]), rnd.choice(["src0", "b", None]), len(t), "other") for i, t in enumerate(texts)]
    rows += [(100, None, None, None, None, None), (101, "", "en", "b", 0, None), (102, texts[3], "en", "b", 1, None), (103, "one", "en", "b", 3, None)]
    # Repeated rows, a row without an id, and a secret and a licence made up for the test.
    return rows + [rows[5], rows[5], (None, texts[7] + " more", "en", "src0", 1, None), (104, "key: password = 'abc123xyz' ok\nReleased under the MIT License.", "en", "b", 1, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint() if spark.sparkContext.getCheckpointDir() else spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_slots_are_shared_evenly_and_few_move():
    slots = sharding.fill_slots(["a", "b", "c", "d"], 1009)
    assert set(collections.Counter(slots).values()) <= {252, 253}
    moved = sum(x != y for x, y in zip(slots, sharding.fill_slots(["a", "b", "c"], 1009), strict=True) if x != 3)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], 1000)


def test_equal_keys_share_a_shard(docs, none, rows):
    placed = sharding.place(docs, F.col("doc_id"), F.col("text")).select("doc.*", "slot", "shard").collect()
    assert len(placed) == len(rows)
    assert len({r.shard for r in placed if r.doc_id == 5}) == 1
    assert sharding.place(none, F.col("doc_id"), F.col("text")).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, none, rows):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [(r[0], simhash.text_fingerprint(r[1])) for r in rows]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p[1] ^ q[1]).bit_count() <= 3) for p in prints]
    for (doc, bits), g in zip(prints, group, strict=True):
        want = min(p[0] for p, other in zip(prints, group, strict=True) if other == g and p[0] is not None)
        assert got[doc, bits - 2**64 if bits >> 63 else bits] == want
    assert simhash.near_duplicate_groups(none).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_large_groups_are_split_without_losing_links():
    near = np.array([5 ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)], np.uint64)
    some = np.unique(np.concatenate([near, np.random.default_rng(1).integers(0, 2**63, 4000, dtype=np.uint64)]))
    links = simhash.close_links(some, 3)
    assert len({x for link in links for x in link} & set(near.tolist())) == len(near)


def test_quality_measures(docs, none, rows):
    def measures(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    got = quality.measure(docs, F.col("text"), F.col("source"), [F.col("doc_id")]).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], *measures(r[1])) for r in rows), key=key)
    assert quality.filter_documents(none).count() == 0


def test_lines_of_many_documents_go_but_copies_stay(spark):
    footer, body = "all rights and menus", lambda i: "\n".join(f"line {i} {k} " + "word " * 9 + str(i * k) for k in range(9))
    texts = [f"{body(i)}\n{footer}" for i in range(12)] + [body(99)] * 12
    df = spark.createDataFrame([(i, t, "en", "b", len(t)) for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string, n_chars bigint")
    judged = quality.judge(quality.measure(df, F.col("text"), F.col("source"), [F.col("doc_id")]).checkpoint(), max_documents=5)
    assert {r.doc_id: len(r.removed or []) for r in judged.collect()} == {i: int(i < 12) for i in range(24)}


def test_pages_made_mostly_of_shared_lines_lose_them(spark):
    menu = [f"menu entry {k} " + "word " * 9 for k in range(30)]
    texts = ["\n".join([*menu, *(f"own line {i} {k}" for k in range(3))]) for i in range(20)]
    df = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    judged = quality.judge(quality.measure(df, F.col("text"), F.col("source"), [F.col("doc_id")]).checkpoint(), max_documents=10)
    assert [(len(r.removed or []), r.kept) for r in judged.collect()] == [(30, False)] * 20


def test_secret_positions_and_redaction(docs, none):
    found = secrets.judged_spans(secrets.candidates(docs, F.col("text"), F.col("source"), F.col("lang"), [F.col("doc_id")])).where("size(spans) > 0").collect()
    assert [(r.doc_id, [(s.start, s.end) for s in r.spans]) for r in found] == [(104, [(5, 26)])]
    texts = {r.doc_id: r.text for r in secrets.redact_documents(docs).collect()}
    assert texts[104].startswith("key: [SECRET]' ok") and texts[100] is None
    assert secrets.redact_documents(none).count() == 0


def test_private_keys_of_many_owners_are_found_and_removed_whole(spark):
    # Random base64 lines made up for the test, no real keys.
    rnd = random.Random(3)
    line = lambda n: "".join(rnd.choices("ABCDEFGHabcdefgh0123+/", k=n))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = [[begin, *(line(64) for _ in range(24)), line(22) + "==", end] for _ in range(8)]
    encrypted = [begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", *keys[5][1:]]
    copied = "\n".join([begin, line(64), line(10), end])
    written = ["\n".join(k) for k in keys[:4]] + ["\\n".join(keys[4]), "\n".join(encrypted), "\n".join(keys[6][:-1]), "\n".join(encrypted[:4] + keys[7][1:-1])]
    rows = [(i, f"before\n{k}\n\nand after", f"owner{i}") for i, k in enumerate(written)] + [(20 + i, f"see {copied}", f"owner{i}") for i in range(4)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in secrets.redact_documents(df, repository_cols=("source",)).collect()}
    assert got == {i: "before\n[SECRET]\n\nand after" for i in range(8)} | {20 + i: f"see {copied}" for i in range(4)}
    long = spark.createDataFrame([(1, begin + "\n" + "ab\n-c " * 200_000, "b")], "doc_id int, text string, source string")
    assert secrets.redact_documents(long, repository_cols=("source",)).count() == 1


def test_mix_redistributes_among_siblings_first(spark):
    leaves = spark.createDataFrame([(["a", "x"], 10), (["a", "y"], 100), (["b", "z"], 1000)], "path array<string>, tokens bigint")
    got = {tuple(r.path): r.budget for r in mixing.budgets(leaves, 2, 120.0, {("a",): 1.0, ("b",): 1.0}, 1).collect()}
    assert got == {("a", "x"): 10.0, ("a", "y"): 50.0, ("b", "z"): 60.0}


def test_mix_keeps_its_budget(docs, none):
    total = docs.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    mixed = mixing.mix_documents(docs, budget=total / 2)
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert mixed.columns == docs.columns and 0.2 * total < words <= total / 2
    assert mixing.mix_documents(none).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_places_everything_once(seed):
    rnd = random.Random(seed)
    size = rnd.choice([8, 64, 512])
    histogram = {rnd.randint(1, size): rnd.randint(1, 10 ** rnd.randint(0, 4)) for _ in range(rnd.randint(0, 80))}
    runs, placed = packing.plan(histogram, size), collections.Counter()
    for run in runs:
        placed[run.length] += run.sequences * run.copies
    assert placed == histogram
    for sequence in {r.sequence for r in runs}:
        spans = sorted((r.offset, r.offset + r.copies * r.length) for r in runs if r.sequence <= sequence < r.sequence + r.sequences)
        assert spans[0][0] == 0 and spans[-1][1] <= size and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_packed_sequences_give_the_texts_back(docs, rows):
    packed = packing.pack_documents(docs, size=64, with_ids=True).checkpoint()
    encoder = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = "".join(encoder.decode(list(r.ids)) for r in packed.where("doc_id = 1").orderBy("piece").collect())
    assert texts[:-1] == rows[1][1]
    assert packing.sequences(packed).agg(F.max(F.size("ids"))).first()[0] <= 64


def test_language_model_is_a_distribution_and_beats_word_frequencies(docs, rows):
    model = language_model.train(docs)
    known = sorted({w.lower() for r in rows for w in (r[1] or "").split(" ") if w.strip() == w and w})
    one = lambda texts: 10 ** language_model.score_texts(pa.array(texts, pa.large_string()), model)[3]
    assert all(0 < p < 1 for p in one([*known[:5], "", None, "never-seen words"]))
    scores = language_model.score(docs, model, ["doc_id"]).agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert scores[0] > scores[1] and scores[2] == len(rows)


def test_repeats_match_every_string_compared(docs, rows, none):
    seen, want = set(), collections.defaultdict(set)
    unique = {r[0]: r for r in rows if r[0] is not None}
    for doc in sorted(unique):
        data = (unique[doc][1] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(data[s : s + 100])
        want[doc] = hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()
    own = docs.where("doc_id is not null")
    got = repeats.cut_repeats(own, repeats.build_index(own)).select("doc_id", F.sha2("kept", 256)).collect()
    assert dict(map(tuple, got)) == want
    assert repeats.cut_repeats(none, repeats.build_index(none)).count() == 0


def test_strings_after_a_common_passage_spread_over_the_parts(spark):
    rnd = random.Random(5)
    passage = "".join(rnd.choices("abcdefgh ", k=150))
    texts = [passage + "".join(rnd.choices("abcdefgh ", k=40)) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id bigint, text string")
    index = repeats.build_index(df)
    stored = [len(np.load(f"{index.folder}/block-{part}.npy")) for part in range(index.parts)]
    assert sum(stored) > 600 and max(stored) < 1.5 * min(stored)


def test_similar_texts_are_classed_together(spark):
    words = [f"w{i}" for i in range(200)]
    near, far = [*words[:100], "new", *words[101:]], words[::-1]
    df = spark.createDataFrame([(" ".join(t),) for t in (words, near, far, far)] + [(None,), ("",)], "text string")
    classes = {r.node: r.component for r in minhash.near_duplicate_texts(df).collect()}
    keys = [r[0] for r in df.select(minhash.text_key(F.col("text"))).collect()]
    assert classes[keys[0]] == classes[keys[1]] and keys[2] not in classes


def test_classes_of_many_near_copies_match_all_pairs_compared(spark):
    rnd = random.Random(4)
    start, texts = [f"w{i}" for i in range(80)], []
    for _ in range(150):
        words = list(start)
        for _ in range(rnd.randint(0, 6)):
            at = rnd.randrange(len(words))
            words[at : at + 1] = rnd.choice([[], [f"new{rnd.randrange(40)}"], [words[at], "more"]])
        texts.append(" ".join(words))
    texts = sorted({*texts, " ".join(start[:70]), "", " "})
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(len(t.split()) - 4, min(len(t.split()), 1)))} for t in texts]
    prints = minhash.signatures(pa.array(texts, pa.large_string())).reshape(len(texts), minhash.BANDS, minhash.ROWS)
    group = {i: {i} for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (prints[i] == prints[j]).all(axis=1).any() and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and group[i] is not group[j]:
            group[i] |= group[j]
            group.update(dict.fromkeys(group[j], group[i]))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.node: r.component for r in minhash.near_duplicate_texts(df).collect()}
    of_text = dict(df.select("text", minhash.text_key(F.col("text"))).collect())
    got = collections.defaultdict(set)
    for i, t in enumerate(texts):
        got[found.get(of_text[t], of_text[t])].add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, {id(g): g for g in group.values()}.values()))
    assert 1 < len(got) < len(texts)


def test_licences_on_held_out_paragraphs():
    ordinary = [" ".join(random.Random(i).choices(WORDS, k=30)) for i in range(400)]
    classifier = licences.train(ordinary)
    texts, labels = licences.examples(ordinary, seed=99)
    own, first, _ = licences.features(pa.array(texts, pa.large_string()))
    assert (licences.probabilities(classifier, own, first).argmax(axis=1) == labels).mean() > 0.97


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
}


def test_wrapped_licence_texts_get_their_family(spark):
    ordinary = [" ".join(random.Random(i).choices(WORDS, k=30)) for i in range(400)]
    filler = "\n".join(ordinary[:20])
    texts, want = [None, "", filler], [[], [], []]
    for family, notice in WRAPPED.items():
        for mark in ("", "# ", " * ", "//"):
            texts.append("\n".join(mark + line for line in ["Copyright someone", "", *notice.split("\n")]) + "\n\ncode()")
            want.append([(1, family)])
        texts.append(f"{filler}\n{notice}\n{filler}")
        want.append([(0, family)])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licences.find_notices(df, licences.train(ordinary)).orderBy("doc_id").collect()
    assert [[(n.paragraph, n.family) for n in r.notices] for r in found] == want
