"""Finding licence notices in texts by voting on diagonals.

Every run of three words of every text is joined to the places where it occurs
in known notices. Matches of one copy of a notice lie on one diagonal, the
difference between text and notice position; a word put in or left out moves
the rest to a neighbouring diagonal, so close ones are merged before the share
of the notice that was found is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.words import ALPHANUMERIC, Words, keyed, map_batches, split_texts, window_hashes, word_hashes
from vitrine.session import new_run_dir

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices and short licence texts by label.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution 4 0 international"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software the software is provided as is without warranty of any kind express or implied including "
        "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the "
        "authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies the software is provided as is and the author "
        "disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no "
        "event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting "
        "from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in "
        "connection with the use or performance of this software",
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any "
        "damages arising from the use of this software permission is granted to anyone to use this software for any purpose including "
        "commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    ),
)
WINDOW = (0, 1, 2)
#: Words that may be put into or left out of a notice at one place.
SHIFT = 2
LONG, LABELS = pa.int64(), pa.list_(pa.string())
SCANNED = (
    "row long, doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels array<string>, position long, gram long"
)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts, keys = window_hashes(words, word_hashes(words.vocabulary), WINDOW)
    return starts, keys.view(np.int64)


def notice_grams(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """(notice, label, size, place, gram): the runs of words of every notice; as many rows as notices have words."""
    rows = []
    for number, (label, notice) in enumerate(notices):
        places, grams = _grams(split_texts(pa.array([notice]), ALPHANUMERIC))
        rows += [(number, label, len(places), int(p), int(g)) for p, g in zip(places, grams, strict=True)]
    return spark.createDataFrame(rows, "notice int, label string, size int, place long, gram long")


def phrase_places(words: Words, phrase: str) -> np.ndarray:
    """Where the words of a phrase stand in a row within one text."""
    codes = [pc.index(words.vocabulary, w).as_py() for w in phrase.split()]
    at = np.flatnonzero(words.codes[: len(words.codes) - len(codes) + 1] == codes[0]) if min(codes) >= 0 else np.array([], int)
    for i, code in enumerate(codes):
        at = at[words.codes[at + i] == code]
    text = np.searchsorted(words.starts, at, "right")
    return at[text == np.searchsorted(words.starts, at + len(codes) - 1, "right")]


def _scan(batch: pa.RecordBatch) -> dict:
    """A row for each text with its phrases, then a row for each run of words."""
    words = split_texts(batch.column("text"), ALPHANUMERIC)
    number = batch.num_rows
    found = [(label, phrase_places(words, phrase)) for phrase, label in PHRASES.items()]
    first, last, count = np.full(number, np.iinfo(np.int64).max), np.full(number, -1), np.zeros(number, np.int64)
    labels: list[set] = [set() for _ in range(number)]
    for label, at in found:
        text = np.searchsorted(words.starts, at, "right") - 1
        np.minimum.at(first, text, at - words.starts[text])
        np.maximum.at(last, text, at - words.starts[text])
        np.add.at(count, text, 1)
        for i in set(text.tolist()):
            labels[i].add(label)
    at, grams = _grams(words)
    owner = words.owners()[at]
    none = count == 0

    def column(of_text: pa.Array | None, of_run: pa.Array | None, kind: pa.DataType = LONG) -> pa.Array:
        parts = (of_text, number), (of_run, len(at))
        return pa.concat_arrays([pa.nulls(size, kind) if part is None else part for part, size in parts])

    return {
        "row": column(batch.column("row"), batch.column("row").take(pa.array(owner))),
        "doc_id": column(batch.column("doc_id"), None),
        "n_words": column(pa.array(np.diff(words.starts), LONG), None),
        "n_base": column(pa.array(count, LONG), None),
        "first_word": column(pa.array(first, LONG, mask=none), None),
        "last_word": column(pa.array(last, LONG, mask=none), None),
        "base_labels": column(pa.array([sorted(x) for x in labels], LABELS), None, LABELS),
        "position": column(None, pa.array(at - words.starts[owner], LONG)),
        "gram": column(None, pa.array(grams, LONG)),
    }


def find_licenses(docs: DataFrame, least: float = 0.6, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The licence phrases and notices in every row's whole text.

    ``notices`` are pairs of a label and a text of any length, lower-case words
    without punctuation; every task holds all of them.

    Returns doc_id, n_words (runs of ASCII letters, digits and characters
    beyond ASCII), n_base (places of ``PHRASES``), first_word and last_word
    (their first and last start, null without any), base_labels, labels (also
    those of notices of which at least the share ``least`` was found) and
    score, the largest such share, 1 for a phrase, 0 if nothing was found.
    Labels are sorted and joined by commas. A null text counts as empty; rows
    are scanned each for itself; other columns are ignored; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    scanned = map_batches(keyed(docs).withColumn("row", F.monotonically_increasing_id()), _scan, SCANNED)
    # The notices don't grow with the input, so broadcasting them is safe at any size of it.
    matched = scanned.join(F.broadcast(notice_grams(spark, notices)), "gram", "left").filter("gram is null or notice is not null")
    folder = new_run_dir(spark, "licenses")
    matched.write.parquet(folder)
    matched = spark.read.parquet(folder)

    # The places found are the bits of one number for each 64 places of a notice.
    notice, block = ("row", "notice", "label", "size"), F.expr("place div 64").alias("block")
    diagonals = (
        matched.filter("notice is not null")
        .groupBy(*notice, block, (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("places"))
    )
    along = Window.partitionBy("row", "notice").orderBy("diagonal", "block")
    apart = F.when(F.col("diagonal") - F.lag("diagonal").over(along) <= SHIFT, 0).otherwise(1)
    copies = diagonals.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(along))
    blocks = copies.groupBy(*notice, "copy", "block").agg(F.bit_count(F.bit_or("places")).alias("n"))
    verified = blocks.groupBy(*notice, "copy").agg((F.sum("n") / F.col("size")).alias("share")).filter(F.col("share") >= least)
    found = verified.groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))

    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return (
        matched.filter("gram is null")
        .join(found, "row", "left")
        .select(
            *("doc_id", "n_words", "n_base", "first_word", "last_word"),
            F.array_join("base_labels", ",").alias("base_labels"),
            F.array_join(labels, ",").alias("labels"),
            F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
