"""Detects license notices by diagonal voting, using only built-in Spark functions.

Each document's word n-grams are joined to their positions in the templates. A match votes for its
diagonal: document position minus template position. A verbatim notice puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged into a candidate span, which is then verified against the template
by word-level edit distance.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvigil.llm.corpus import select_id_and_text, row_key
from logvigil.llm.words import (
    WORD_PATTERN,
    grams,
    index_range,
    evaluate_once,
    extract_words,
)
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.sources.tables import constant_table

_MAX_NGRAM_SIZE = 3
# Each template word is encoded as one character so that Spark's levenshtein counts word edits.
_FIRST_CODE_POINT = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"


@dataclass(frozen=True)
class Template:
    """A notice to search for. ``tolerance`` is the fraction of its words that may be edited."""

    label: str
    text: str
    tolerance: float = 0.0

    def __post_init__(self):
        if not self.words or not 0 <= self.tolerance < 1:
            raise ValueError("a template needs words, and a tolerance in [0, 1)")

    @property
    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    @property
    def edits(self) -> int:
        return int(self.tolerance * len(self.words))

    @property
    def gram_size(self) -> int:
        """N-gram size small enough that the allowed edits always leave one n-gram intact."""
        return min(_MAX_NGRAM_SIZE, len(self.words) // (self.edits + 1))

    @property
    def least_votes(self) -> int:
        """Minimum votes for a match, given that an edit breaks at most ``gram_size`` n-grams."""
        return len(self.words) + 1 - self.gram_size * (self.edits + 1)


# Phrases that flag a document wherever they appear.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Names of common licenses and the opening text of their standard notices.
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", 0.25),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.2,
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gpl",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.2,
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.2,
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        0.2,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.2,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.2,
    ),
)


def find_notices(
    docs: DataFrame, templates: Sequence[Template] = BASE_PHRASES + LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``notices`` (sorted by template and position).

    A notice has the ``template`` index, the template's ``label``, the word range from ``start`` to
    ``end`` (exclusive), and a ``similarity``: one minus the edits per template word. Templates with
    zero tolerance are reported at every occurrence, including overlapping ones. Null and empty
    texts have no words and no notices. Rows with null or duplicate ids are scanned like any other.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    keyed_docs = select_id_and_text(docs).select("*", row_key())
    spans = _merge_diagonals(_count_diagonal_votes(keyed_docs, templates), templates)
    # A document has at most one span per word and template, so these lists are bounded by its size.
    spans_by_row = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    scanned = lookup_join(keyed_docs, spans_by_row, ["row_key"], "left").select(
        "doc_id",
        evaluate_once(
            extract_words(F.col("text")), lambda words: _verify_spans(words, templates)
        ).alias("scan"),
    )
    return scanned.select("doc_id", "scan.*")


def _count_diagonal_votes(
    keyed_docs: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Count the votes per diagonal and record the first and last matching template positions."""
    sizes = sorted({template.gram_size for template in templates})
    ngrams = evaluate_once(
        extract_words(F.col("text")),
        lambda words: F.array(*(grams(words, n) for n in sizes)),
    )
    doc_ngrams = keyed_docs.select(
        "row_key", F.explode_outer(ngrams).alias("grams")
    ).select("row_key", F.posexplode_outer("grams").alias("position", "gram"))
    template_ngrams = _template_ngrams(keyed_docs.sparkSession, templates)
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    position_bounds = [F.min("place").alias("head"), F.max("place").alias("tail")]
    return (
        lookup_join(
            doc_ngrams,
            template_ngrams,
            ["gram"],
            size=estimate_table_bytes(template_ngrams),
        )
        .groupBy("row_key", "template", diagonal)
        .agg(F.count("*").alias("votes"), *position_bounds)
    )


def _template_ngrams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    rows = [
        (i, template.gram_size, template.words) for i, template in enumerate(templates)
    ]
    table = constant_table(spark, rows, "template int, size int, words array<string>")
    by_size = F.array(
        *(grams(F.col("words"), size + 1) for size in range(_MAX_NGRAM_SIZE))
    )
    return table.select(
        "template", F.posexplode(by_size[F.col("size") - 1]).alias("place", "gram")
    )


def _merge_diagonals(votes: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Build candidate spans by summing votes over bands of diagonals within the edit limit.

    Within a band, the diagonal matching the template's earliest n-gram determines the span's start,
    and the one matching its latest n-gram determines the end.
    """

    def lookup_by_template(values: list[int]) -> Column:
        return F.lit(values)[F.col("template")]

    max_edits = [template.edits for template in templates]
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    neighbors = F.collect_list(F.struct("diagonal", "votes", "head", "tail"))
    with_neighbors = votes.withColumn(
        "pool", neighbors.over(window.rangeBetween(0, max(max_edits)))
    )
    band = F.filter(
        "pool",
        lambda x: x.diagonal - F.col("diagonal") <= lookup_by_template(max_edits),
    )
    total_votes = F.aggregate(band, F.lit(0).cast("long"), lambda acc, x: acc + x.votes)
    first = F.array_min(F.transform(band, lambda x: F.struct(x.head, x.diagonal)))
    last = F.array_max(F.transform(band, lambda x: F.struct(x.tail, x.diagonal)))
    length = lookup_by_template([len(template.words) for template in templates])
    span = F.struct(
        "template", first.diagonal.alias("start"), (last.diagonal + length).alias("end")
    )
    min_votes = lookup_by_template([template.least_votes for template in templates])
    return with_neighbors.filter(total_votes >= min_votes).select(
        "row_key", span.alias("span")
    )


def _verify_spans(words: Column, templates: Sequence[Template]) -> Column:
    """Return ``n_words`` and ``notices``, the ``spans`` within their template's edit limit."""
    encoded_templates = F.array(*map(_encode_template, templates))

    def score_span(span: Column) -> Column:
        template = encoded_templates[span.template]
        start = F.greatest(span.start, F.lit(0))
        end = F.least(span.end, F.size(words))
        symbols = F.transform(
            index_range(start, end), lambda i: template.letters[words[i]]
        )
        edits = F.levenshtein(
            F.array_join(symbols, "", _UNKNOWN_WORD_SYMBOL), template.spelling
        )
        return F.struct(
            span.template, start.alias("start"), end.alias("end"), edits.alias("edits")
        )

    def build_notice(span: Column) -> Column:
        template = encoded_templates[span.template]
        similarity = 1 - span.edits / F.length(template.spelling)
        return F.struct(
            span.template,
            template.label,
            span.start,
            span.end,
            similarity.alias("similarity"),
        )

    def deduplicate_matches(matches: Column) -> Column:
        """Keep the best match when overlapping bands report one notice at nearby positions."""
        radius = 2 * max(template.edits for template in templates) + 1

        def outranks(other_idx: Column, idx: Column) -> Column:
            other, span = matches[other_idx], matches[idx]
            is_near = (
                F.abs(other.start - span.start)
                <= encoded_templates[span.template].edits
            )
            is_better = (other.edits < span.edits) | (
                (other.edits == span.edits) & (other_idx < idx)
            )
            return (other.template == span.template) & is_near & is_better

        def is_best_match(_: Column, idx: Column) -> Column:
            low = F.greatest(idx - radius, F.lit(0))
            high = F.least(idx + radius, F.size(matches))
            return ~F.exists(
                index_range(low, high), lambda other_idx: outranks(other_idx, idx)
            )

        return F.filter(matches, is_best_match)

    spans = F.transform(F.coalesce("spans", F.array()), score_span)
    verified = F.filter(
        spans, lambda span: span.edits <= encoded_templates[span.template].edits
    )
    notices = F.transform(evaluate_once(verified, deduplicate_matches), build_notice)
    return F.struct(
        F.size(words).cast("long").alias("n_words"), notices.alias("notices")
    )


def _encode_template(template: Template) -> Column:
    words = template.words
    symbols = {
        word: chr(_FIRST_CODE_POINT + i) for i, word in enumerate(dict.fromkeys(words))
    }
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(template.edits).alias("edits"),
        F.lit("".join(map(symbols.get, words))).alias("spelling"),
        F.str_to_map(F.lit(",".join(map(":".join, symbols.items())))).alias("letters"),
    )
