"""Finding licence notices in documents by the word pairs they share with templates.

A passage and a template are compared by the Dice coefficient of their distinct
word bigrams, ``2 * shared / (passage + template)``.  Passages are runs of words
of about the template's length anywhere in the text, across line breaks, so
wrapped notices and those inside a paragraph are found.  To reach a coefficient
``t``, a passage may have at most ``(2 - t) / t`` times the bigrams of the
template.  The same bound says how many of a template's bigrams a match may
lack: one more than those must include a bigram of the match, so texts without a
word of them are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_DICE = 0.8
#: Templates are sent to every task, so their number is bounded.
MAX_TEMPLATES = 2_000

# Notices by SPDX identifier, as licences ask for them to be worded or as they are commonly put.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template_id int, license string, template string")


def _words(text):
    """Lower-case words of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def _pairs(words, pair):
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), pair)


def _bigrams(words):
    pairs = _pairs(words, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda pair: pair.isNotNull())


def telling_words(bigrams: list[list[str]], min_dice: float) -> list[str]:
    """Words of which every passage that matches one of the templates has at least one."""
    found = set()
    for own in bigrams:
        lacking = len(own) - math.ceil(len(own) * min_dice / (2 - min_dice) - 1e-9)
        # Long words are rarer, so they leave fewer passages.
        longest = sorted((max(pair.split(" "), key=lambda w: (len(w), w)) for pair in own), key=lambda w: (-len(w), w))
        found.update(longest[: lacking + 1])
    return sorted(found)


def _best_stop(hits, start, line, room, size):
    """``dice, stop`` of the closest passage from ``start`` to one of the ``hits``, which are in order.

    A passage counts as long as the template at least, so that a part of a
    notice is no match; only a line of its own may be shorter.  Words that the
    template lacks count each time they stand.
    """

    def step(state, hit):
        # A bigram that stood in the passage before is not counted again.
        repeated = F.coalesce(hit["before"] >= start, F.lit(False)).cast("int")
        shared, again = state["shared"] + 1 - repeated, state["again"] + repeated
        least = F.when(hit["last_line"] == line, F.least(room, size)).otherwise(size)
        dice = 2 * shared / (F.greatest(hit["pos"] - start + 1 - again, least) + size)
        best = F.when(dice > state["best"]["dice"], F.struct(dice.alias("dice"), hit["pos"].alias("stop"))).otherwise(state["best"])
        return F.struct(shared.alias("shared"), again.alias("again"), best.alias("best"))

    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("stop"))
    return F.aggregate(hits, F.struct(F.lit(0).alias("shared"), F.lit(0).alias("again"), none.alias("best")), step, lambda state: state["best"])


def _apart(found):
    """Of passages in order of preference, those that overlap none preferred to them."""

    def add(kept, new):
        overlaps = F.exists(kept, lambda old: (old["start"] <= new["stop"]) & (new["start"] <= old["stop"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def license_notices(docs: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``doc_id, line, license, dice``: passages that match a licence template, with the closest one.

    ``line`` is where the passage begins, from 1; a line can hold several.
    Templates (``template_id, license, template``) are a list made by hand; of
    templates equally close the longest is taken, then the first.  Null and
    empty texts match nothing; a text of one word has no bigrams.  Repeated rows
    give repeated results.
    """
    templates = default_templates(docs.sparkSession) if templates is None else templates
    ordered = templates.select("template_id", "license", _bigrams(_words("template")).alias("ordered"))
    known = ordered.select("template_id", "license", F.array_distinct("ordered").alias("bigrams"), F.size("ordered").alias("length")).withColumn("size", F.size("bigrams"))
    ratio = (2 - min_dice) / min_dice
    rows = known.where("size > 0").select("bigrams").limit(MAX_TEMPLATES + 1).collect()
    if not 0 < len(rows) <= MAX_TEMPLATES:
        raise ValueError(f"there must be from 1 to {MAX_TEMPLATES} templates of two words or more")
    telling = F.array(*map(F.lit, telling_words([r["bigrams"] for r in rows], min_dice)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"))
    likely = texts.where(F.arrays_overlap(F.split(F.lower("text"), "[^a-z0-9]+"), telling))
    lines = likely.select("doc_id", "row", F.transform(F.split("text", "\n"), _words).alias("lines"))
    placed = F.flatten(F.transform("lines", lambda words, line: F.transform(words, lambda word: F.struct(word.alias("word"), line.alias("line"), (F.size(words) - 1).alias("room")))))
    words = lines.select("doc_id", "row", placed.alias("words"))
    pair = _pairs(F.col("words"), lambda a, b: F.struct(F.concat(a["word"], F.lit(" "), b["word"]).alias("bigram"), a["line"].alias("line"), b["line"].alias("last_line"), a["room"].alias("room")))
    # An outer explode, because a plain one would build every text's bigrams before the filter above.
    pairs = words.select("doc_id", "row", F.posexplode_outer(pair).alias("pos", "pair")).select("doc_id", "row", "pos", "pair.*")
    wanted = known.select("template_id", "license", "size", F.ceil(F.col("length") * ratio).alias("reach"), F.explode("bigrams").alias("bigram"))
    hits = pairs.join(F.broadcast(wanted), "bigram").repartition("row", "template_id")
    place = Window.partitionBy("row", "template_id")
    hits = hits.withColumn("before", F.lag("pos").over(Window.partitionBy("row", "template_id", "bigram").orderBy("pos")))
    # The hits that a passage from here can reach.
    ahead = place.orderBy(F.col("pos") / F.col("reach")).rangeBetween(0, 1)
    near = hits.withColumn("hits", F.collect_list(F.struct("pos", "before", "last_line")).over(ahead)).where(F.size("hits") >= F.col("size") / ratio - 1e-9)
    best = _best_stop(F.col("hits"), F.col("pos"), F.col("line"), F.col("room"), F.col("size"))
    scored = near.select("doc_id", "row", "pos", "line", "template_id", "license", "size", best.alias("best")).where(F.col("best.dice") >= min_dice)
    passage = F.struct((-F.col("best.dice")).alias("order"), (-F.col("size")).alias("shorter"), "template_id", F.col("pos").alias("start"), "best.stop", "line", "license", "best.dice")
    found = scored.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(passage)).alias("found"))
    notices = found.select("doc_id", F.explode(_apart(F.col("found"))).alias("notice"))
    return notices.select("doc_id", (F.col("notice.line") + 1).alias("line"), "notice.license", "notice.dice")
