"""Find license names and license texts in documents by diagonal voting.

Every pair of neighbouring words of a document is joined to its places in the templates.  A
match at word i of the document and word j of a template votes for the diagonal i - j: a
whole copy has all its votes on one diagonal, an edited copy on a few close ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names: all words have to stand side by side.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of license texts: found in edited copies too.
PASSAGES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction, including without "
                "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                "copies of the Software",
    "apache-text": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "cc-by-text": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

#: Votes that a diagonal of a passage needs before it is looked at.
LEAST_VOTES = 3
#: Diagonals of one copy lie at most so many words apart, as do their matches.
NEAR = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, ASCII in lower case: runs of digits, ASCII letters and all
    characters beyond ASCII.  Null and empty texts have none."""
    pieces = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(pieces, "")


def _templates(spark: SparkSession, names: dict[str, str], passages: dict[str, str]) -> DataFrame:
    """A row for each pair of words of each template: template, label, whole (all votes are
    needed), pairs (how many there are), at, first, second, pair (hash)."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(whole).alias("whole"),
                     words(F.lit(text)).alias("words"))
            for i, (text, label, whole) in enumerate([*((t, n, True) for t, n in names.items()),
                                                      *((t, n, False) for n, t in passages.items())])]
    return (spark.range(1).select(F.inline(F.array(*rows)))
            .select("template", "label", "whole", (F.size("words") - 1).alias("pairs"), "words",
                    F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("at"))
            .withColumns({"first": F.col("words")[F.col("at")], "second": F.col("words")[F.col("at") + 1]})
            .withColumn("pair", F.xxhash64("first", "second")).drop("words"))


def find_licenses(docs: DataFrame, names: dict[str, str] | None = None, passages: dict[str, str] | None = None,
                  coverage: float = 0.6) -> DataFrame:
    """Scan every whole text for license names (phrase: label) and passages (label: text).

    A name counts at each place where all its words follow each other.  A passage counts
    where at least the share ``coverage`` of its word pairs is found in order and close
    together; a pair that is found again adds nothing.  Templates need two words at least.  Only doc_id and text are read.  Rows that
    share a doc_id are one document with the words of each; a null doc_id is one document too.

    Returns doc_id, n_words, n_base (places of names), first_word and last_word (their
    smallest and largest start, else null), base_labels and labels (names only, names and
    passages: distinct, sorted, comma-joined) and score (the best coverage found, 1 for a name, 0 without any).
    """
    spark = docs.sparkSession
    names, passages = NAMES if names is None else names, PASSAGES if passages is None else passages
    # Place -1 stands for the document itself, so that one without matches keeps a row.
    places = (docs.select("doc_id", words(F.col("text")).alias("words"))
              .select("doc_id", "words", F.explode_outer(F.sequence(F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))).alias("i"))
              .withColumn("hash", F.when(F.col("i") >= 0, F.xxhash64(F.col("words")[F.col("i")], F.col("words")[F.col("i") + 1]))))
    # Found places of a template are bits of a few numbers, 64 in each: sets would be spilled with
    # all words of their text.  A word and the sign after it take two characters at least.
    found = [f"found_{i}" for i in range(max(map(len, [*names, *passages.values()])) // 128 + 1)]
    # The templates are a few hundred rows, whatever the documents are.
    matches = (places.join(F.broadcast(_templates(spark, names, passages)), F.col("hash") == F.col("pair"), "left")
               .where((F.col("i") < 0) | (F.col("first") == F.col("words")[F.col("i")])
                      & (F.col("second") == F.col("words")[F.col("i") + 1])))
    diagonals = (matches.groupBy("doc_id", "template", "label", "whole", "pairs", (F.col("i") - F.col("at")).alias("diagonal"))
                 .agg(F.count(F.lit(1)).alias("votes"), F.min("i").alias("start"), F.max("i").alias("stop"),
                      F.sum(F.when(F.col("i") < 0, F.size("words"))).alias("n_words"),
                      *[F.expr(f"bit_or(if(at div 64 = {i}, shiftleft(1L, at), 0L))").alias(c) for i, c in enumerate(found)])
                 .where("whole is null or votes >= if(whole, pairs, least(pairs, {}))".format(LEAST_VOTES)))
    by_start = Window.partitionBy("doc_id", "template").orderBy("start", "diagonal")
    apart = (F.col("whole") | F.lag("diagonal").over(by_start).isNull()
             | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_start)) > NEAR)
             | (F.col("start") - F.lag("stop").over(by_start) > NEAR))
    copies = (diagonals.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_start))
              .groupBy("doc_id", "template", "label", "whole", "pairs", "copy")
              .agg(*[F.bit_or(c).alias(c) for c in found], F.min("start").alias("start"), F.max("stop").alias("stop"),
                   F.sum("n_words").alias("n_words"))
              .withColumn("share", sum(F.bit_count(c) for c in found) / F.col("pairs"))
              .where(F.col("whole").isNull() | F.col("whole") | (F.col("share") >= coverage)
                     & (F.col("stop") - F.col("start") < 2 * F.col("pairs"))))
    label, name = F.col("label"), F.when(F.col("whole"), F.col("label"))
    joined = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    return copies.groupBy("doc_id").agg(
        F.sum("n_words").cast("long").alias("n_words"), F.count(name).alias("n_base"),
        F.min(F.when(F.col("whole"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("whole"), F.col("start"))).cast("long").alias("last_word"),
        joined(name).alias("base_labels"), joined(label).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
