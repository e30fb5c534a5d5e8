"""Find licence notices: a trained classifier for paragraphs, confirmed against templates.

A paragraph is a run of lines that aren't blank; comment marks in front of a line don't
count, so a notice in a source file is one paragraph however it is wrapped. Paragraphs
are read in overlapping windows of ``WIDTH`` words, so that a long one doesn't drown a
notice. A window's words and pairs of words, hashed, are the features of a multinomial
logistic regression over licence families and ``none``. It learns from the templates
below, shortened and mixed with ordinary text, and from a sample of ordinary lines of
the corpus, at most ``SAMPLE_DOCUMENTS`` documents. A part that isn't learned from
calibrates it: a temperature makes its probabilities match, and a threshold keeps
ordinary text out. A window above the threshold belongs to its family if enough of one
of the family's templates stands in and around it, is ``unknown`` if less does, and is
ordinary text if nothing does. A paragraph has one notice for each family found in it,
or else at most one that is ``unknown``.

Every paragraph of every text is scored. Null and empty texts have no notices, equal
texts equal ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.common import slices
from rowsmith.llm.words import item_hashes, lowered, prefix_sums, span_hashes, text_bytes, words
from rowsmith.session import ship_library
from rowsmith.sources.tables import read_table

#: Notices by family: the name as texts call it, its identifier, and the usual wording at the top of files.
TEMPLATES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License v3.", "SPDX-License-Identifier: AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-only",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "SPDX-License-Identifier: CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "SPDX-License-Identifier: CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "SPDX-License-Identifier: CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "isc": [
        "Licensed under the ISC License.", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License v3.", "SPDX-License-Identifier: LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-3.0-or-later",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "mit": [
        "Released under the MIT License.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    "unlicense": ["SPDX-License-Identifier: Unlicense", "This is free and unencumbered software released into the public domain."],
}
#: Words that tell close families apart: a notice belongs to a family only if it has the same ones as the family's templates.
TELLING = {
    "affero": {"affero", "agpl"}, "lesser": {"lesser", "lgpl"},
    "nc": {"noncommercial", "-nc"}, "nd": {"noderivatives", "noderivs", "-nd"}, "sa": {"sharealike", "-sa"},
}
#: Sentences with a notice's words that aren't notices.
NOT_NOTICES = [
    "She renewed her driving license under the new rules.", "The license fee was released in version 2.0 of the budget.",
    "The general public was free to use the work.", "Permission to enter was granted to any person with a ticket.",
]
FAMILIES = [*TEMPLATES, "none"]
#: Ordinary text is learned from a sample: so many different documents, and of them so many characters each and so many
#: lines of up to so many characters in all. Notices are looked for in every text as a whole.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, SAMPLE_LINES, SAMPLE_LINE = 500, 20_000, 5_000, 1_000
#: A feature needs so many examples to get a weight.
MIN_EXAMPLES = 40
#: The share of a template's words, in runs of two, that has to stand in a paragraph.
MIN_TEMPLATE = 0.7
#: Words of a window, from one window to the next, and on each side of it where the rest of a template may stand.
WIDTH, STEP, AROUND = 16, 8, 32
_BITS, _ROUNDS = 16, 100
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Classifier(NamedTuple):
    weights: np.ndarray  # features by families
    bias: np.ndarray
    temperature: float
    threshold: float


class Windows(NamedTuple):
    """Windows of words: the features of all words (two each), the words' bytes, and of each window its text, the
    paragraph's number in it, its first and past-the-end word, and those of its paragraph."""

    own: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    paragraph: np.ndarray
    first: np.ndarray
    end: np.ndarray
    paragraph_first: np.ndarray
    paragraph_end: np.ndarray

    def around(self, window: int, more: int) -> str:
        """The window with up to ``more`` words of its paragraph on each side."""
        first = max(self.first[window] - more, self.paragraph_first[window])
        end = min(self.end[window] + more, self.paragraph_end[window])
        return self.data[self.starts[first] : self.ends[end - 1]].tobytes().decode()


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two features for each word: itself, and with the next one of its part. Parts begin at the words ``first``."""
    hashes = span_hashes(prefix_sums(lowered(data)), starts, ends)
    at, last = np.arange(len(hashes)), np.repeat(first[1:], np.diff(first))
    pairs = item_hashes(hashes, at, np.minimum(at + 2, last))
    return (np.stack([hashes, pairs], axis=1).ravel() >> np.uint64(64 - _BITS)).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line: the features of all of them, each one's first (n + 1 values), and the text it is in."""
    data, offsets = text_bytes(texts)
    lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    starts, ends = words(data, offsets)
    first = np.searchsorted(starts, lines)
    return _word_features(data, starts, ends, first), 2 * first, np.searchsorted(offsets, lines[:-1], side="right") - 1


def windows(texts: pa.Array) -> Windows:
    """The windows of every paragraph of the texts."""
    data, offsets = text_bytes(texts)
    lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
    # What stands before the first letter of a line is space, indent and comment marks.
    before = (letters[1:] == np.repeat(letters[lines[:-1]], np.diff(lines)))
    data = np.where(before, np.uint8(32), data)
    starts, ends = words(data, offsets)
    worded = letters[ends] > letters[starts]
    starts, ends = starts[worded], ends[worded]
    filled, of = np.diff(letters[lines]) > 0, np.searchsorted(offsets, lines[:-1], side="right") - 1
    new = filled.copy()
    new[1:] &= ~filled[:-1] | (of[1:] != of[:-1])
    first = np.append(np.searchsorted(starts, lines[:-1][new]), len(starts))
    size, of = np.diff(first), of[new]
    number = np.arange(len(of)) - np.searchsorted(of, of)
    counts = 1 + np.maximum(size - WIDTH + STEP - 1, 0) // STEP
    each = np.repeat(np.arange(len(of)), counts)
    begin = first[each] + STEP * (np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts))
    end = np.minimum(begin + WIDTH, first[each + 1])
    return Windows(_word_features(data, starts, ends, first), data, starts, ends, of[each], number[each], begin, end, first[each], first[each + 1])


def probabilities(classifier: Classifier, own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each paragraph, a column for each family. A paragraph without words is ``none``."""
    out = np.zeros((len(first) - 1, len(FAMILIES)))
    some = np.flatnonzero(np.diff(first))
    if len(some):
        scores = (np.add.reduceat(classifier.weights[own], first[some], axis=0) + classifier.bias) / classifier.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        out[some] = scores / scores.sum(axis=1, keepdims=True)
    out[np.diff(first) == 0, -1] = 1
    return out


def window_probabilities(classifier: Classifier, found: Windows) -> np.ndarray:
    """A row for each window, a column for each family."""
    sums = np.zeros((len(found.own) + 1, len(FAMILIES)))
    np.cumsum(classifier.weights[found.own], axis=0, dtype=np.float64, out=sums[1:])
    scores = (sums[2 * found.end] - sums[2 * found.first] + classifier.bias) / classifier.temperature
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _learn(own: np.ndarray, first: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by adaptive gradient steps over all examples. Features of few examples get no weight, or chance
    neighbours of a notice would count as signs of one."""
    weights, bias, bias_seen = np.zeros((1 << _BITS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES)), 1e-6
    seen, of, target = np.full_like(weights, 1e-6), np.repeat(np.arange(len(labels)), np.diff(first)), np.eye(len(FAMILIES))[labels]
    different, at = np.unique(own, return_inverse=True)
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], np.arange(len(different)))
    common = (np.diff(np.append(cuts, len(order))) >= MIN_EXAMPLES)[:, None]
    for _ in range(_ROUNDS):
        wrong = (probabilities(Classifier(weights, bias, 1.0, 0.0), own, first) - target) / len(labels)
        slope = (np.add.reduceat(wrong[of[order]], cuts, axis=0) + 1e-5 * weights[different]) * common
        seen[different] += slope**2
        weights[different] -= 0.3 * slope / np.sqrt(seen[different])
        bias_seen = bias_seen + wrong.sum(axis=0) ** 2
        bias = bias - 0.3 * wrong.sum(axis=0) / np.sqrt(bias_seen)
    return weights, bias


def _runs(text: str) -> set[tuple[str, str]]:
    """Runs of two words; marks around them don't count."""
    found = re.findall(r"\w(?:[\w.-]*\w)?", text.lower())
    return set(zip(found, found[1:], strict=False))


def telling(text: str) -> frozenset[str]:
    """Which of the telling words a text has. Short ones count only in names such as BY-NC."""
    text = text.lower()
    own = {*re.findall(r"[a-z]+", text), *re.findall("-[a-z]+", " ".join(re.findall(r"\bby(?:-(?:nc|nd|sa))+", text)))}
    return frozenset(name for name, forms in TELLING.items() if own & forms)


_TEMPLATE_RUNS = {family: [_runs(t) for t in templates] for family, templates in TEMPLATES.items()}
_TOLD = {family: telling(" ".join(templates)) for family, templates in TEMPLATES.items()}


def template_share(paragraph: str, family: str) -> float:
    """The largest share of one of the family's templates that stands in the paragraph, in runs of two words."""
    own = _runs(paragraph)
    return max(len(own & t) / len(t) for t in _TEMPLATE_RUNS[family])


def confirmed(near: str, around: str, likely: str) -> tuple[str, float] | None:
    """The family whose template stands in the text ``around`` a window, ``likely`` if it is as good as any; ``unknown`` if
    too little of one does, and nothing if the window ``near`` has no two words in a row of the likely family's."""
    own, told = _runs(around), telling(around)
    shares = {f: max(len(own & t) / len(t) for t in _TEMPLATE_RUNS[f]) for f in TEMPLATES if _TOLD[f] == told}
    best = max(shares, key=lambda f: (shares[f], f == likely), default=likely)
    if shares.get(best, 0) >= MIN_TEMPLATE and template_share(near, best):
        return best, shares[best]
    return ("unknown", template_share(around, likely)) if template_share(near, likely) else None


def examples(ordinary: list[str], seed: int = 7) -> tuple[list[str], np.ndarray]:
    """Paragraphs and their labels: notices with words left out and ordinary text around them, and ordinary ones. Telling
    words stay, as without them a notice would be another family's."""
    random, texts, labels = np.random.default_rng(seed), [], []
    filler = ordinary or ["and so on"]
    for label, family in enumerate(FAMILIES[:-1]):
        for template in TEMPLATES[family]:
            for _ in range(150):
                own = template.split()
                left = [w for w in own if random.random() > 0.05 or len(own) < 4 or telling(w)]
                around = [filler[random.integers(len(filler))] if random.random() < 0.5 else "" for _ in range(2)]
                texts.append(" ".join([around[0][-200:], *left, around[1][:400]]))
                labels.append(label)
    texts += ordinary + NOT_NOTICES * 25
    return texts, np.array(labels + [len(FAMILIES) - 1] * (len(texts) - len(labels)))


def train(ordinary: list[str]) -> Classifier:
    """Learn from three quarters of the examples and calibrate by the others."""
    texts, labels = examples([" ".join(t.split()) for t in ordinary])
    kept = np.arange(len(texts)) % 4 > 0
    own, first, _ = features(pa.array([t for t, k in zip(texts, kept, strict=True) if k], pa.large_string()))
    learned = _learn(own, first, labels[kept])
    own, first, _ = features(pa.array([t for t, k in zip(texts, kept, strict=True) if not k], pa.large_string()))
    true = labels[~kept]
    loss = lambda t: -np.log(probabilities(Classifier(*learned, t, 0), own, first)[np.arange(len(true)), true] + 1e-12).mean()
    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    notice = 1 - probabilities(Classifier(*learned, temperature, 0), own, first)[:, -1]
    return Classifier(*learned, temperature, float(np.clip(np.quantile(notice[true == len(FAMILIES) - 1], 0.999), 0.2, 0.8)))


def ordinary_paragraphs(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Lines without notices from the documents whose hashes come first, within the bounds of the sample. The hashes are
    found first, so only the sample itself goes to the driver."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    first = [r[0] for r in texts.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).collect()]
    chosen = texts.where(F.col("hash") <= max(first, default=0)).select("hash", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    rows = chosen.groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    lines = [line[:SAMPLE_LINE] for row in rows for line in row["text"].split("\n") if line.split()]
    return [line for line in lines if "licen" not in line.lower()][:SAMPLE_LINES]


def find_notices(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and notices for every row: paragraph (from 0), family, probability, and the share of a template found in it."""
    ship_library(docs.sparkSession)
    notice = "array<struct<paragraph: int, family: string, probability: double, template_share: double>>"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"paragraph": pa.int32(), "family": pa.string(), "probability": pa.float64(), "template_share": pa.float64()}))
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                read = windows(texts)
                chances = window_probabilities(classifier, read)
                best: dict[tuple[int, int], dict[str, dict]] = {}
                for window in np.flatnonzero(1 - chances[:, -1] > classifier.threshold).tolist():
                    family = FAMILIES[int(chances[window, :-1].argmax())]
                    notice = confirmed(read.around(window, 0), read.around(window, AROUND), family)
                    if notice is None:
                        continue
                    name, share = notice
                    chance = float(1 - chances[window, -1])
                    number = int(read.paragraph[window])
                    names = best.setdefault((int(read.text[window]), number), {})
                    if name not in names or (share, chance) > (names[name]["template_share"], names[name]["probability"]):
                        names[name] = {"paragraph": number, "family": name, "probability": chance, "template_share": share}
                found: list[list[dict]] = [[] for _ in range(len(texts))]
                for (text, _), names in best.items():
                    found[text] += [n for name, n in names.items() if name != "unknown" or len(names) == 1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(found, kind)], [id_col, "notices"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(task, f"`{id_col}` {id_type}, notices {notice}")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document in table ``documents``; ``family`` is that of the surest one, if any."""
    docs = read_table(spark, base, "documents")
    found = find_notices(docs, train(ordinary_paragraphs(docs)))
    surest = F.array_max(F.transform("notices", lambda n: F.struct(n["family"] != "unknown", n["probability"], n["family"].alias("family"))))
    return found.select("doc_id", surest["family"].alias("family"), F.size("notices").alias("n_notices"), "notices")
