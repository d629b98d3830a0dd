"""Finds licence notices in documents by diagonal voting.

Rolling word k-grams of a document are joined to the positions of the same
k-grams in the notice templates.  A match votes for its diagonal: the document
position minus the template position.  A verbatim notice puts all its votes on
one diagonal; words added or left out move the rest to a neighbouring one, so
neighbours are merged before the span is verified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgermatch.llm.words import word_positions, words_of

#: Short phrases that mark a licence wherever they stand, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening or central sentences of common licence notices, with their labels.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                  "in compliance with the License. You may obtain a copy of the License at",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "boost": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
           "this work",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike International License",
    "cc-by": "This work is licensed under a Creative Commons Attribution License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
    "cc": "This work is licensed under a Creative Commons License",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software",
}

#: What follows the words "creative commons" where a notice names its licence: the terms, spelled out or short.
CREATIVE_TERMS = (r"^(attribution|by)( non ?commercial| nc| no ?deriv(ative|atives|s)?( works)?| nd| share ?alike| sa)*"
                  r"(?= |$)")

GRAM_WORDS = 3
#: Diagonals at most this many words apart belong to one notice.
DIAGONAL_GAP = 4
#: Share of a notice's k-grams that must be found in its span.
NOTICE_COVERAGE = 0.6


def template_grams(spark: SparkSession) -> DataFrame:
    """(template, label, exact, n_grams, offset, gram, tokens): as many rows as the templates have words."""
    rows = [(i, label, exact, text) for i, (text, label, exact) in enumerate(
        [(p, label, True) for p, label in PHRASES.items()] + [(t, label, False) for label, t in NOTICES.items()])]
    size = F.least(F.size("words"), F.lit(GRAM_WORDS))
    return (spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
            .withColumn("words", words_of(F.col("text"))).withColumn("size", size)
            .withColumn("n_grams", F.size("words") - F.col("size") + 1)
            .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)))
            .withColumn("tokens", F.slice("words", F.col("offset") + 1, F.col("size")))
            .select("template", "label", "exact", "n_grams", "offset", "tokens", F.xxhash64("tokens").alias("gram")))


def _creative_label(following: Column) -> Column:
    """The label of the Creative Commons licence whose name goes on with the words ``following``."""
    terms = F.regexp_extract(F.array_join(following, " "), CREATIVE_TERMS, 0)
    part = lambda pattern, label: F.when(terms.rlike(pattern), label).otherwise("")
    return F.when(terms == "", "cc").otherwise(F.concat(
        F.lit("cc-by"), part("commercial| nc", "-nc"), part("deriv| nd", "-nd"), part("alike| sa", "-sa")))


def _gnu_label(following: Column) -> Column:
    """The label of the GNU licence whose name goes on with the words ``following``."""
    first = F.get(following, F.lit(0))
    return F.when(first.isin("lesser", "library"), "lgpl").when(first == "affero", "agpl").otherwise("gpl")


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with the licence marks found in it.

    Returns doc_id, n_words, places (sorted structs of start, end, label, exact
    and score; end exclusive, in words from 0).  ``exact`` places are whole
    phrases; the others are notices with the share of their k-grams found.
    The notices of Creative Commons and of GNU licences differ in few words, so
    theirs must name the very licence of the label; ``cc`` stands for those that name none.
    Null and empty texts have no words and no places.  Repeated rows each get a
    result row, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    sizes = sorted({min(len(p.split()), GRAM_WORDS) for p in PHRASES} | {GRAM_WORDS})
    # The templates are the fixed texts above, a few hundred rows.
    rows = word_positions(texts, sizes, first=-1).join(F.broadcast(template_grams(spark)), "gram", "left")
    same = F.slice("words", F.greatest(F.col("pos"), F.lit(0)) + 1, F.size("tokens")) == F.col("tokens")
    # Whether a k-gram holds the word before the licence's name, and the words after it tell that licence.
    def names(word: str, label_of: Callable[[Column], Column]) -> Column:
        at = F.array_position("tokens", word).cast("int")
        following = F.slice("words", F.greatest(F.col("pos"), F.lit(0)) + at + 1, 8)
        return (at > 0) & (label_of(following) == F.col("label"))

    named = (F.when(F.col("exact"), True).when(F.col("label").rlike("^cc(-|$)"), names("commons", _creative_label))
             .when(F.col("label").isin("gpl", "lgpl", "agpl"), names("gnu", _gnu_label)).otherwise(True))
    votes = rows.filter((F.col("pos") == -1) | same).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "template", "label", "exact", "n_grams",
        "offset", "pos", F.size("tokens").alias("size"), (F.col("pos") - F.col("offset")).alias("diagonal"),
        named.alias("named"))

    key = ["doc_id", "text_hash"]
    diagonals = votes.groupBy(*key, "template", "label", "exact", "n_grams", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.count("*").cast("int").alias("votes"),
        F.collect_set("offset").alias("offsets"), F.bool_or("named").alias("named"), F.min("pos").alias("first"),
        F.max(F.col("pos") + F.col("size")).alias("end"))
    along = W.partitionBy(*key, "template").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("exact"), 0).otherwise(DIAGONAL_GAP)
    spans = (diagonals.withColumn("band", F.coalesce(far, F.lit(True)).cast("int"))
             .withColumn("band", F.sum("band").over(along))
             .groupBy(*key, "template", "label", "exact", "n_grams", "band")
             .agg(F.max("n_words").alias("n_words"), F.sum("votes").cast("int").alias("copies"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("covered"),
                  F.bool_or("named").alias("named"), F.min("first").alias("start"), F.max("end").alias("end")))
    score = F.col("covered") / F.col("n_grams")
    place = F.struct(F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
                     "label", "exact", score.alias("score"))
    return (spans.groupBy(*key)
            .agg(F.max("n_words").alias("n_words"),
                 F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"),
                 F.array_sort(F.collect_list(F.when(
                     F.col("named") & (score >= F.when(F.col("exact"), 1.0).otherwise(NOTICE_COVERAGE)), place)))
                 .alias("places"))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc_id", "n_words", "places"))
