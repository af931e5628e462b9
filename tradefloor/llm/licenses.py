"""Licences named or quoted in texts, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences; each has
one identifier or more.  Indentation, comment marks and the width of the lines
don't matter.  The sequence of a text's identifiers is then compared with
licence rules in a fixed order, most specific first.  A rule takes the
identifiers it matches, so a later, more general rule can't use them again.
All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.sources.tables import read_table

GNU_TERMS = "you can redistribute it and or modify it under the terms of the gnu {} public license"
GNU_PUBLISHER = " as published by the free software foundation"
# Identifier, name and versions of each GNU licence.
GNU_LICENCES = {"gpl": ("general", ["2", "3"]), "lgpl": ("lesser general", ["2.1", "3"]), "lgpl_library": ("library general", ["2"]), "agpl": ("affero general", ["3"])}


def _gnu_sentences() -> dict[str, str]:
    """The notices of the GNU licences; their version stands in the same sentence or, after a semicolon, in the next."""
    out = {}
    for licence, (name, versions) in GNU_LICENCES.items():
        terms = GNU_TERMS.format(name)
        out[terms + GNU_PUBLISHER] = f"{licence}_terms"
        for version in versions:
            number, short = version.replace(".", " "), version.replace(".", "")
            later = f"either version {number} of the license or at your option any later version"
            out[later] = f"gpl{short}_or_later"
            out[f"version {number} of the license"] = f"gpl{short}_alone"
            out[f"{terms}{GNU_PUBLISHER} {later}"] = f"{licence}_terms gpl{short}_or_later"
            for only in (f"{GNU_PUBLISHER} version {number} of the license", f"{GNU_PUBLISHER} version {number}", f" version {number}{GNU_PUBLISHER}"):
                out[terms + only] = f"{licence}_terms gpl{short}_alone"
    return out


def _gnu_rules() -> list[tuple[str, list[str]]]:
    names = {"gpl": "GPL", "lgpl": "LGPL", "lgpl_library": "LGPL", "agpl": "AGPL"}
    return [
        (f"{names[licence]}-{version if '.' in version else version + '.0'}-{suffix}", [*start, f"{licence}_terms", f"gpl{version.replace('.', '')}_{kind}"])
        for start in (["gpl_free"], [])
        for licence, (_, versions) in GNU_LICENCES.items()
        for version in versions
        for suffix, kind in (("or-later", "or_later"), ("only", "alone"))
    ]


# Known sentences in normal form: lower case, runs of other characters than letters and digits as one space.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache2",
    "licensed under the apache license version 2 0 the license": "apache2",
    "you may not use this file except in compliance with the license": "apache2_comply",
    "you may obtain a copy of the license at": "license_at",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "this project is licensed under the mit license": "mit",
    "the mit license": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "this work is licensed under the gnu general public license version 3": "gpl3",
    "licensed under the gnu general public license version 3": "gpl3",
    "licensed under the gnu general public license version 2": "gpl2",
    "licensed under the gnu lesser general public license version 3": "lgpl3",
    "licensed under the gnu lesser general public license version 2 1": "lgpl21",
    "licensed under the gnu affero general public license version 3": "agpl3",
    **{f"this {work} is free software": "gpl_free" for work in ("program", "library", "file", "software")},
    **_gnu_sentences(),
    "this source code form is subject to the terms of the mozilla public license v": "mpl2",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2",
    "this source code form is subject to the terms of the mozilla public license version 2 0": "mpl2",
    "licensed under the mozilla public license version 2 0": "mpl2",
    **{
        f"permission to use copy modify and {either}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc_grant"
        for either in ("", "or ")
    },
    "licensed under the isc license": "isc",
    "the isc license": "isc",
    "isc license": "isc",
    "licensed under cc by nc 4 0": "cc_by_nc4",
    "licensed under cc by 4 0": "cc_by4",
    "licensed under cc by sa 4 0": "cc_by_sa4",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc_by4",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_names",
    "all rights reserved": "reserved",
}

# Licence and the identifiers that must follow one another; earlier rules go first.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit", "mit_grant", "mit_notice"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    *_gnu_rules(),
    ("ISC", ["isc", "isc_grant"]),
    ("ISC", ["isc_grant"]),
    ("MPL-2.0", ["mpl2"]),
    ("Apache-2.0", ["apache2", "apache2_comply", "license_at"]),
    ("Apache-2.0", ["apache2"]),
    ("MIT", ["mit"]),
    ("GPL-3.0-only", ["gpl3"]),
    ("GPL-2.0-only", ["gpl2"]),
    ("LGPL-3.0-only", ["lgpl3"]),
    ("LGPL-2.1-only", ["lgpl21"]),
    ("AGPL-3.0-only", ["agpl3"]),
    ("ISC", ["isc"]),
    ("CC-BY-NC-4.0", ["cc_by_nc4"]),
    ("CC-BY-SA-4.0", ["cc_by_sa4"]),
    ("CC-BY-4.0", ["cc_by4"]),
    ("all-rights-reserved", ["reserved"]),
]

# A sentence ends at its mark before white space, or at a line without letters and digits.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n[^\p{L}\p{N}]*\n"
# It may also end or go on at a line whose successor doesn't start in lower case: that may be a new sentence, an indented line or a comment's.
OPEN_LINE = r"\n(?![a-z])"
# The holder's name in the BSD licence's last clause.
HOLDER = r"neither[ \n]the[ \n]names?[ \n]of[ \n][\s\S]{1,200}?[ \n](?=nor[ \n]the[ \n]names)"


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's known licence sentences, in order; empty for a null text."""
    known = F.create_map(*(x for sentence, ids in SENTENCES.items() for x in (F.lit(sentence), F.array(*map(F.lit, ids.split())))))
    longest_first = "|".join(s.replace(" ", "[ \n]") for s in sorted(SENTENCES, key=len, reverse=True))
    sentence = F.lit(rf"(?<![^\n])(?:(?:\d\d?|[a-z]) )?({longest_first})(?![^\n])")  # perhaps after a clause's number

    def normal(s: Column) -> Column:
        """Lower case with one space between words, or a line break where a sentence may end."""
        words = F.regexp_replace(F.lower(F.regexp_replace(F.regexp_replace(s, OPEN_LINE, "\0"), "\n", " ")), r"[^\p{L}\p{N}\x00]+", " ")
        return F.regexp_replace(F.trim(F.regexp_replace(words, r" ?\x00[ \x00]*", "\n")), HOLDER, "")

    candidates = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike("(?i)licen[sc]e|copyright|permi|redistribut|free software|reserved"))
    found = F.flatten(F.transform(candidates, lambda s: F.regexp_extract_all(normal(s), sentence, F.lit(1))))
    return F.coalesce(F.flatten(F.transform(found, lambda s: F.element_at(known, F.translate(s, "\n", " ")))), F.array().cast("array<string>"))


def matched_licences(ids: Column) -> Column:
    """Struct of the licences that the rules find in a sequence of identifiers, and of the identifiers left over."""
    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(f",{',,'.join(ids)},").alias("ids")) for name, ids in RULES))
    start = F.struct(F.concat(F.lit(","), F.array_join(ids, ",,"), F.lit(",")).alias("left"), F.array().cast("array<string>").alias("licences"))
    apply = lambda state, rule: F.when(
        F.contains(state["left"], rule["ids"]),
        F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"), F.array_append(state["licences"], rule["licence"]).alias("licences")),
    ).otherwise(state)
    finish = lambda state: F.struct(
        F.array_distinct(state["licences"]).alias("licences"), F.regexp_extract_all(state["left"], F.lit("([a-z0-9_]+)")).alias("unmatched")
    )
    return F.reduce(rules, start, apply, finish)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, sentence_ids, licences and unmatched identifiers.

    Licences stand in the order of their rules, each once.  Null, empty and
    unlicensed texts get empty lists.  Repeated rows are scanned alike and
    other columns ignored; an empty table gives no rows.
    """
    found = docs.select("doc_id", sentence_ids(F.col("text").cast("string")).alias("sentence_ids"))
    return found.withColumn("_found", matched_licences(F.col("sentence_ids"))).select("doc_id", "sentence_ids", "_found.*")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences named in every document."""
    return license_scan(read_table(spark, sf_dir, "documents"))
