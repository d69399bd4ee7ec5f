"""Find license names and notices in texts by diagonal voting, with DataFrame functions only.

Every rolling word k-gram of a text that also occurs in a template is a hit on a diagonal: its
position in the text minus its position in the template. An exact copy of the template has all its
hits on one diagonal, while a few inserted or deleted words spread them over neighbouring ones. Only
hits are shuffled, and a group of hits never spans more than one document.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.frames import (
    join_annotations,
    document_key,
    let,
    create_literal_table,
    extract_words,
)
from labtally.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator. Java matches single characters with
# a lookup table, which is several times faster than testing character ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
LICENSE_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Limit the total template size because the templates' k-grams are broadcast.
MAX_TEMPLATE_WORDS = 500_000


class LicenseTemplate(NamedTuple):
    """A license text to search for. If `verbatim`, all its words must match consecutively."""

    label: str
    text: str
    verbatim: bool = False


# The names by which the four most common licenses are cited.
LICENSE_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("apache", "Apache License", verbatim=True),
    LicenseTemplate("cc-by", "CC BY", verbatim=True),
    LicenseTemplate("mit", "MIT License", verbatim=True),
)

# Versions and restrictions, and the opening sentences of standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", verbatim=True),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", verbatim=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", verbatim=True),
    LicenseTemplate(
        "apache-notice",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAME_TEMPLATES + NOTICE_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 5,
    min_score: float = 0.7,
) -> DataFrame:
    """Add `licenses`: the spans of `text` that match a template, ordered by start position.

    A span has `first_word` and `last_word` (zero-based), `label` and `score`. Punctuation and ASCII
    case are ignored. Diagonals up to `max_drift` words apart are merged into one span. Its score is
    the number of words matched in template order, divided by the greater of the span and template
    lengths, and must be at least `min_score`. Overlapping matches are all reported.

    A null or empty text has no spans. Empty input returns no rows.
    """
    lengths = [
        len(re.findall(LICENSE_WORD_PATTERN, template.text)) for template in templates
    ]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates need a word each and at most {MAX_TEMPLATE_WORDS} together"
        )
    widths = sorted({min(length, gram_words) for length in lengths})
    templates_df = create_literal_table(
        docs.sparkSession,
        [
            (index, *template, lengths[index])
            for index, template in enumerate(templates)
        ],
        "number int, label string, text string, verbatim boolean, length int",
    ).withColumn("width", F.least("length", F.lit(gram_words)))
    template_kgrams = (
        _extract_kgrams(
            templates_df,
            F.struct("number", "label", "verbatim", "length", "width"),
            widths,
        )
        .toDF("template", "template_at", "template_gram", "gram_hash")
        .filter(F.size("template_gram") == F.col("template.width"))
    )
    hits = (
        _extract_kgrams(docs, document_key(), widths)
        .toDF("key", "at", "gram", "gram_hash")
        .join(F.broadcast(template_kgrams), "gram_hash")
    )
    spans = _verify_matches(_merge_diagonals(hits, max_drift), min_score)
    doc_licenses = spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("licenses")
    )
    return join_annotations(docs, document_key(), materialize(doc_licenses)).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _extract_kgrams(df: DataFrame, key: Column, widths: list[int]) -> DataFrame:
    """Return the key, position, words and hash of every k-gram of `text`, for each k in `widths`."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    field_names = [f"word_{offset}" for offset in range(widths[-1])]

    def build_sliding_windows(words: Column) -> Column:
        shifted = [
            F.slice(words, offset + 1, F.size(words))
            for offset in range(len(field_names))
        ]
        return F.arrays_zip(
            *[column.alias(name) for column, name in zip(shifted, field_names)]
        )

    def build_kgram(width: int) -> Column:
        words = [F.col("window")[name] for name in field_names[:width]]
        return F.when(words[-1].isNotNull(), F.array(*words))

    exploded_windows = F.posexplode(
        let(extract_words(lowered, LICENSE_WORD_PATTERN), build_sliding_windows)
    )
    return (
        df.select(key.alias("owner"), "text")
        .select("owner", exploded_windows.alias("at", "window"))
        .select(
            "owner", "at", F.explode(F.array(*map(build_kgram, widths))).alias("gram")
        )
        .filter(F.col("gram").isNotNull())
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Return one row per run of neighbouring diagonals, with its hits (`votes`) in text order."""
    is_exact_match = (F.col("gram") == F.col("template_gram")).alias("genuine")
    diagonals = hits.groupBy(
        "key", "template", (F.col("at") - F.col("template_at")).alias("diagonal")
    ).agg(F.collect_set(F.struct("at", "template_at", is_exact_match)).alias("votes"))
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens", F.col("template.verbatim") | (gap > max_drift))
        .withColumn("run", F.count_if("opens").over(diagonal_window))
        .groupBy("key", "template", "run")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_matches(runs: DataFrame, min_score: float) -> DataFrame:
    """Keep the runs whose k-grams, compared word by word, cover enough of the template in order."""
    width = F.col("template.width")

    def build_chain(start: Column, last_hit: Column, word_count: Column) -> Column:
        return F.struct(
            start.alias("first"), last_hit.alias("last"), word_count.alias("words")
        )

    def extend_chain(acc: Column, hit: Column) -> Column:
        step = F.least(
            *[hit[field] - acc["last"][field] for field in ("at", "template_at")]
        )
        extended = build_chain(acc["first"], hit, acc["words"] + F.least(step, width))
        return F.when(step > 0, extended).otherwise(acc)

    def chain_hits(hits: Column) -> Column:
        first_hit = F.get(hits, 0)
        return F.aggregate(
            hits, build_chain(first_hit["at"], first_hit, width), extend_chain
        )

    first_word = F.col("chain.first")
    last_word = F.col("chain.last.at") + width - 1
    score = F.col("chain.words") / F.greatest(
        "template.length", last_word - first_word + 1
    )
    threshold = F.when(F.col("template.verbatim"), 1.0).otherwise(min_score)
    span = F.struct(
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        F.col("template.label").alias("label"),
        score.alias("score"),
    )
    return (
        runs.withColumn(
            "chain", let(F.filter("votes", lambda hit: hit["genuine"]), chain_hits)
        )
        .filter(first_word.isNotNull() & (score >= threshold))
        .select("key", span.alias("span"))
    )
