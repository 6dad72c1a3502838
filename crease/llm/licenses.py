"""Find license statements and license texts by diagonal voting.

Spark joins the hashes of all runs of three words with the places of the same runs in
the license templates. Each match votes for a diagonal: its place in the document less
its place in the template. A full set of votes on one diagonal is a verbatim copy. For
long texts, votes on neighbouring diagonals are joined first, since an inserted or
dropped word moves the rest of a copy by one, and enough of the text must be there.

Only the template table is broadcast; its size is fixed by the templates passed in.
Null and empty texts have no words. Every input row gives one result row, also when
ids repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.words import FOLDED, blocks

GRAM = 3
DRIFT = 4


@dataclass(frozen=True)
class Template:
    """A label and its wording; ``share`` is the part of the wording that must be there.

    ``stated`` marks short statements, of which every place is reported.
    """

    label: str
    text: str
    share: float = 1.0
    stated: bool = False


#: Short statements, then statements by further names, then opening passages of the license texts.
TEMPLATES = (
    Template("mit", "under the mit license", stated=True),
    Template("apache-2", "apache license version 2", stated=True),
    Template("cc-by-nc", "cc by nc", stated=True),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "cc by 4 0"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        share=0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        share=0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        share=0.7,
    ),
)


def _grams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for b in blocks(texts, FOLDED):
        at, code = b.windows(GRAM)
        row = b.documents(at)
        yield b.rows, b.n_words(), row, at - b.first[row], code.view(np.int64)


def license_votes(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Votes by document (``row``), template and diagonal, with the first and last word that voted.

    ``docs`` has the columns row, id and text. Each document also has one entry without
    a template, which holds its id and, as ``last``, its number of words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "id", "at", "code"]
        for batch in batches:
            rows, ids = batch.column(0).to_numpy(), batch.column(1)
            for part, n_words, row, at, code in _grams(batch.column(2)):
                own = rows[part]
                own_ids = ids[part.start : part.stop]
                yield pa.RecordBatch.from_arrays([pa.array(own), own_ids, pa.array(n_words), pa.nulls(len(own), pa.int64())], names)
                yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.nulls(len(row), ids.type), pa.array(at), pa.array(code)], names)

    places = []
    for part, _, row, at, code in _grams(pa.array([t.text for t in templates])):
        places += zip(code.tolist(), (row + part.start).tolist(), at.tolist())
    known = docs.sparkSession.createDataFrame(places, "code long, template int, template_at long")
    id_type = docs.schema["id"].dataType.simpleString()
    grams = docs.select("row", "id", "text").mapInArrow(run, f"row long, id {id_type}, at long, code long")
    votes = grams.join(F.broadcast(known), "code", "left").filter("template is not null or code is null")
    return votes.groupBy("row", "template", (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("id").alias("id")
    )


def find_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: its id, ``n_words`` and ``spans``, an array of what was found where.

    A span has the template's label, whether it is a short statement, its first word
    (from 0) and the share of the template's wording that is there.
    """
    own = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    votes = license_votes(own, templates)
    grams = [len(code) for t in templates for *_, code in _grams(pa.array([t.text]))]
    facts = F.array(*(F.expr(f"named_struct('label', '{t.label}', 'share', {t.share}D, 'stated', {str(t.stated).lower()}, 'grams', {n})") for t, n in zip(templates, grams)))
    fact = F.get(facts, F.col("template"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    joins = (fact["share"] < 1) & (F.col("diagonal") - F.lag("diagonal").over(along) <= DRIFT)
    spans = votes.withColumn("opens", F.when(joins, 0).otherwise(1)).withColumn("span", F.sum("opens").over(along))
    spans = spans.groupBy("row", "template", "span").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("id").alias("id")
    )
    share = F.least(F.lit(1.0), F.col("votes") / fact["grams"])
    holds = (share >= fact["share"]) & (F.col("last") - F.col("first") < 1.5 * fact["grams"])
    found = F.struct(fact["label"].alias("label"), fact["stated"].alias("stated"), F.col("first").alias("word"), share.alias("share"))
    return (
        spans.groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max(F.when(F.col("template").isNull(), F.col("last"))).alias("n_words"),
            F.array_sort(F.collect_list(F.when(holds, found))).alias("spans"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look for all license templates in every document."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    stated = F.filter("spans", lambda s: s["stated"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    word = F.transform(stated, lambda s: s["word"])
    return found.select(
        "doc_id", "n_words", F.size(stated).cast("long").alias("n_base"), F.array_min(word).alias("first_word"), F.array_max(word).alias("last_word"),
        labels(stated).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"), "spans",
    )
