"""Ids of any size, special tokens, hot groups, clashing column names and close licences."""

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import licences, minhash, packing, secrets, sharding, simhash
from rowsmith.session import new_dir


def test_document_fingerprints_with_ids_of_any_size(spark):
    rnd = random.Random(4)
    ids = [rnd.randrange(2**61, 2**62) for _ in range(150)] + [-rnd.randrange(2**62) for _ in range(40)] + [0, 1, 5, None]
    words = ["tree", "River", "ö", "stone", "cloud", "of", "lampé", "seven", "x1", "😀", "dust", "mill"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 60))) for _ in ids]
    texts[3:6] = [texts[2], None, texts[2] + " end"]
    rows = list(zip(ids, texts, strict=True))
    rnd.shuffle(rows)
    got = minhash.fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    texts = [t for _, t in order]
    edited = minhash.edited_texts([*texts, texts[0]])
    prints, other = (minhash.signatures(pa.array(t, pa.large_string())) for t in (texts, edited))
    told = lambda p: p.astype("<u2").tobytes().hex()

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((order[i][0] for i in range(len(order)) if group[i] == g and order[i][0] is not None), default=None) for g in group}
    want = {
        i: (i, len(t), hashlib.sha256(e.encode()).hexdigest(), told(p), told(o), (p == o).mean(), (p == n).mean(), least[g])
        for (i, t), e, p, o, n, g in zip(order, edited, prints, other, np.roll(prints, -1, axis=0), group, strict=True)
    }
    assert {r.doc_id: tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizers")
def test_token_ids_equal_those_of_the_vocabulary_file(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", " x\n\n  y\t", "", "Ünï 😀 it's 12345", "don't  stop"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = packing.tokenise(df, os.path.join(folder, packing.VOCABULARY), with_ids=True).orderBy("doc_id").collect()
    assert [list(p.ids) for p in pieces] == [[*whole.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_hot_groups_of_fingerprints_get_further_keys_and_lose_no_link(spark):
    rnd = random.Random(2)
    prints = {rnd.getrandbits(20) for _ in range(700)} | {rnd.getrandbits(64) for _ in range(300)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")

    def classes(links):
        group = {p: p for p in signed}
        root = lambda p: p if group[p] == p else root(group[p])
        for a, b in links:
            group[max(root(a), root(b))] = min(root(a), root(b))
        return {p: root(p) for p in signed}

    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    for largest in (4096, 20):
        links = [tuple(r) for r in simhash.link_fingerprints(df, 3, largest).collect()]
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
        assert classes(links) == classes(near)


def test_columns_may_have_any_name(spark):
    rows = [(i, f"text number {i % 5} of a few", "en", "s", 1, 2, 3, 4) for i in range(10)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, slot string, shard int, _of int, _rank int, copies int")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns and kept.count() <= 5
    path = new_dir(spark, "test")
    sharding.write_shards(df, path, F.col("doc_id"), F.col("text"))
    stored = spark.read.parquet(path)
    assert sorted(r.doc_id for r in stored.collect()) == list(range(10))
    assert {r.slot for r in stored.collect()} == {"s"} and {r.shard_ for r in stored.collect()} == {1}


def test_many_secrets_in_one_text(spark):
    """Credentials made up for the test, some overlapping in two kinds."""
    text = "é".join(f' token = "{i:030x}" ' if i % 3 else f" {i:040x} " for i in range(1000))
    df = spark.createDataFrame([(1, text, "en", "s", len(text))], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = secrets.redact_documents(df).first()
    want = "é".join(" [SECRET]\" " if i % 3 else " [SECRET] " for i in range(1000))
    assert got.text == want and got.n_chars == len(want)


RELATED = {
    "Licensed under the GNU Affero General Public License, version 3 or later.": "agpl",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "lgpl",
    "This file is part of Foo. Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.": "gpl",
    "This work is licensed under CC BY-SA 4.0.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
    "Content is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "My driving license was renewed by the public office.": None,
}


def test_close_licences_are_told_apart(spark):
    words = ["tree", "river", "stone", "cloud", "a", "of", "seven", "and", "the"]
    classifier = licences.train([" ".join(random.Random(i).choices(words, k=30)) for i in range(400)])
    df = spark.createDataFrame(list(enumerate(RELATED)), "doc_id bigint, text string")
    got = {r.doc_id: [n.family for n in r.notices] for r in licences.find_notices(df, classifier).collect()}
    assert got == {i: [f] if f else [] for i, f in enumerate(RELATED.values())}
