"""Find licence notices in documents.

Short notices of each licence are templates, and each has a key phrase. A small
positional index maps the rarest words of every notice and of its key phrase, by
their inverse document frequency in the whole corpus, to the places where
templates have them. A document looks up those of every template whose key phrase
it may have. Each occurrence votes for an alignment of a template with the
document; an alignment with enough votes is a match when the template's key
phrase stands at its place, word for word. Wherever a key phrase stands, its own
words give enough votes. The score then tells how much of the notice, weighted by
the rarity of its words, stands around the phrase. Everything runs as built-in
expressions on one row at a time.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, wherever they stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, notice, and the phrase of it that must be there.
TEMPLATES = (
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the "
            "free software foundation", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "public domain under cc0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "distribute this software for any purpose with or without fee"),
    ("epl", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("cddl", "subject to the terms of the common development and distribution license", "common development and distribution license"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
             "in no event will the authors be held liable"),
    ("ofl", "this font software is licensed under the sil open font license version 1 1", "sil open font license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
             "gnu free documentation license"),
)

#: Votes an alignment needs, and so the words of a key phrase that are looked up.
MIN_VOTES = 2
#: Rarest words of the whole notice that are looked up besides.
NOTICE_WORDS = 4
#: Words that may stand between those of a notice without lowering the score.
SLACK = 4


def _array(values, kind: str = "string") -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``_words``, the text's words with A-Z lower-cased."""
    # lower() also changes other letters, which no phrase has. The Kelvin sign
    # alone would turn into an ASCII letter.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("K"), F.lit("é")))
    return docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def licence_word_weights(docs: DataFrame, templates=TEMPLATES) -> dict[str, float]:
    """Inverse document frequency, over all documents, of every template word."""
    vocabulary = sorted({w for _, notice, _ in templates for w in notice.split()})
    present = F.array_intersect("_words", _array(vocabulary))
    counted = with_words(docs.select("text")).select(F.explode(F.array_append(present, F.lit(""))).alias("word"))
    df = {r.word: r.n for r in counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a word
    n = df.pop("", 0)
    return {w: math.log((n + 1) / (df.get(w, 0) + 0.5)) for w in vocabulary}


def _base_places(words: Column) -> Column:
    """(word number, label) of every place of a base phrase."""

    def here(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("struct<at:int,label:string>")
        for phrase, label in BASE_PHRASES.items():
            first, *rest = phrase.split()
            fits = word == first
            for k, w in enumerate(rest, 1):
                fits &= F.get(words, i + k) == w
            found = F.when(fits, F.struct(i.alias("at"), F.lit(label).alias("label"))).otherwise(found)
        return found

    return F.filter(F.transform(words, here), lambda p: p.isNotNull())


def with_alignments(docs: DataFrame, weights: dict[str, float], templates, min_votes: int) -> DataFrame:
    """Add ``_aligned``: (template, first word) of alignments with enough votes.

    Each step is a column of its own, since a later step reads it once for
    every element.
    """
    places: dict[str, list[tuple[int, int]]] = {}
    looked_up = []
    for t, (_, notice, phrase) in enumerate(templates):
        needed = sorted(set(phrase.split()), key=lambda w: (-weights[w], w))[:min_votes]
        # A phrase with too few words of its own needs votes from the rest of its notice.
        rare = sorted(set(notice.split()), key=lambda w: (-weights[w], w))
        voting = sorted({*needed, *(rare[:NOTICE_WORDS] if len(needed) == min_votes else rare)})
        looked_up.append((needed, voting))
        for at, word in enumerate(notice.split()):
            if word in voting:
                places.setdefault(word, []).append((t, at))
    pair = "array<struct<t:int,at:int>>"
    postings = F.map_from_entries(F.array(*[
        F.struct(F.lit(word), F.array(*[F.struct(F.lit(t).alias("t"), F.lit(at).alias("at")) for t, at in where]).cast(pair))
        for word, where in places.items()
    ]))
    sought = F.array_distinct(F.flatten(F.array(*[
        F.when(reduce(and_, [F.array_contains("_present", w) for w in needed]), _array(voting)).otherwise(_array([]))
        for needed, voting in looked_up
    ])))
    hits = F.filter(
        F.transform("_words", lambda w, i: F.when(F.array_contains("_sought", w), F.struct(w.alias("w"), i.alias("i")))),
        lambda h: h.isNotNull(),
    )
    votes = F.array_sort(F.flatten(F.transform(
        "_hits", lambda h: F.transform(postings[h.w], lambda p: F.struct(p.t.alias("t"), (h.i - p.at).alias("at")))
    )))
    # Equal votes are neighbours: keep the first of each run that is long enough.
    runs = F.filter(
        "_votes",
        lambda v, i: F.coalesce(F.get("_votes", i + (min_votes - 1)) == v, F.lit(False))
        & ((i == 0) | (F.get("_votes", i - 1) != v)),
    )
    return (
        docs.withColumn("_present", F.array_intersect(_array(sorted(places)), F.col("_words")))
        .withColumn("_sought", sought)
        .withColumn("_hits", F.when(F.size("_sought") >= 1, hits))
        .withColumn("_votes", F.when(F.size("_hits") >= min_votes, votes))
        .withColumn("_aligned", F.coalesce(runs, F.array().cast(pair)))
        .drop("_present", "_sought", "_hits", "_votes")
    )


def _matches(words: Column, aligned: Column, templates, weights: dict[str, float]) -> Column:
    """(label, share) of the templates whose key phrase stands where an alignment puts it.

    The share is that of the notice's distinct words, by weight, that stand
    where the notice would.
    """

    def match(a: Column) -> Column:
        found = F.lit(None).cast("struct<label:string,share:double>")
        for t, (name, notice, phrase) in enumerate(templates):
            key, own = phrase.split(), sorted(set(notice.split()))
            offset = len(re.split(rf"\b{re.escape(phrase)}\b", notice)[0].split())
            at = a["at"] + offset
            there = F.when(at >= 0, F.slice(words, at + 1, len(key)) == _array(key))
            start = F.greatest(a["at"] - SLACK, F.lit(0))
            around = F.slice(words, start + 1, a["at"] + len(notice.split()) + SLACK - start)
            # Words that every document has weigh a little too, so no share is 0 / 0.
            weight = {w: max(weights[w], 0.0) + 0.01 for w in own}
            stands = sum((F.when(F.array_contains(around, w), weight[w]).otherwise(0.0) for w in own), F.lit(0.0))
            share = F.least(stands / sum(weight.values()), F.lit(1.0))
            found = F.when((a["t"] == t) & there, F.struct(F.lit(name).alias("label"), share.alias("share"))).otherwise(found)
        return found

    return F.filter(F.transform(aligned, match), lambda x: x.isNotNull())


def scan_licences(docs: DataFrame, templates=TEMPLATES, min_votes: int = MIN_VOTES) -> DataFrame:
    """Add what licence notices every document has.

    Adds ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, null without any),
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined) and
    ``score``: 0 without a label, else a half plus half the share of its notice
    that stands there, for the label with the most. A null or empty text has no
    words and no labels.
    Existing columns of those names are replaced.
    """
    weights = licence_word_weights(docs, templates)
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    words = F.col("_words")
    none = F.array().cast("array<struct<at:int,label:string>>")
    based = with_words(docs.drop(*columns)).withColumn(
        "_base", F.when(F.array_contains(words, "license"), _base_places(words)).otherwise(none)
    )
    found = (
        with_alignments(based, weights, templates, min_votes)
        .withColumn("_matches", F.when(F.size("_aligned") > 0, _matches(words, F.col("_aligned"), templates, weights)))
        .withColumn("_named", F.array_distinct("_base.label"))
        .withColumn("_labels", F.array_union("_named", F.coalesce("_matches.label", F.array().cast("array<string>"))))
    )
    return found.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_base": F.size("_base").cast("bigint"),
        "first_word": F.array_min("_base.at").cast("bigint"),
        "last_word": F.array_max("_base.at").cast("bigint"),
        "base_labels": F.array_join(F.array_sort("_named"), ","),
        "labels": F.array_join(F.array_sort("_labels"), ","),
        "score": F.when(F.size("_labels") > 0, 0.5 + 0.5 * F.coalesce(F.array_max("_matches.share"), F.lit(0.0))).otherwise(0.0),
    }).drop("_words", "_base", "_aligned", "_matches", "_named", "_labels")
