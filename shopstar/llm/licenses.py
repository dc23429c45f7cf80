"""Recognise licences by their sentences.

A text's sentences are normalised and looked up among known licence sentences,
which turns the text into a short sequence of sentence identifiers. Ordered
rules then match parts of this sequence, the most specific first, and each
match names a licence and is taken out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import documents

#: Identifier and the names by which texts call a licence, separated by commas.
#: "version", "license", "gnu" and the like are left out on both sides, and so is ".0".
NAMES: list[tuple[str, str]] = [
    ("mit-name", "mit, expat"),
    ("apache2-name", "apache 2, apache software 2, asl 2"),
    ("bsd3-name", "bsd 3 clause, 3 clause bsd, new bsd, modified bsd"),
    ("bsd2-name", "bsd 2 clause, 2 clause bsd, simplified bsd"),
    ("isc-name", "isc"),
    ("gpl3-name", "gpl 3, general public 3"),
    ("gpl2-name", "gpl 2, general public 2"),
    ("gpl3-later-name", "gpl 3+, general public 3+"),
    ("gpl2-later-name", "gpl 2+, general public 2+"),
    ("lgpl3-name", "lgpl 3, lesser general public 3"),
    ("lgpl2.1-name", "lgpl 2.1, lesser general public 2.1"),
    ("lgpl3-later-name", "lgpl 3+, lesser general public 3+"),
    ("lgpl2.1-later-name", "lgpl 2.1+, lesser general public 2.1+"),
    ("agpl3-name", "agpl 3, affero general public 3"),
    ("agpl3-later-name", "agpl 3+, affero general public 3+"),
    ("mpl2-name", "mpl 2, mozilla public 2"),
    ("cc-by-nc-name", "cc by nc 4, creative commons attribution noncommercial 4, creative commons attribution non commercial 4"),
    ("cc-by-sa-name", "cc by sa 4, creative commons attribution sharealike 4, creative commons attribution share alike 4"),
    ("cc-by-name", "cc by 4, creative commons attribution 4"),
    ("cc0-name", "cc0 1, cc0, creative commons zero 1"),
    ("unlicense", "unlicense"),
]

#: The GNU notices grant the same for each of these licences and versions.
GNU = {"gpl": ("gnu general public license", ("2", "3")), "lgpl": ("gnu lesser general public license", ("2.1", "3")),
       "agpl": ("gnu affero general public license", ("3",))}
GNU_TERMS = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
LATER = "either version {} of the license or at your option any later version"

#: Identifier and sentence. Sentences are compared in lower case, with runs of
#: anything but letters, digits, "+" and "." as one space, and no full stop or
#: leading list number. They are listed as a text is split: one ends at "v", where
#: "v. 2.0" splits, and the GNU notices split at colons and semicolons.
SENTENCES: list[tuple[str, str]] = [
    *[(name, f"licensed under {called}") for name, names in NAMES for called in names.split(", ")],
    *[(f"{kind}-terms", GNU_TERMS.format(name)) for kind, (name, _) in GNU.items()],
    *[(f"{kind}{version}-later", start + GNU_TERMS.format(name) + " " + LATER.format(version))
      for kind, (name, versions) in GNU.items() for version in versions
      for start in ("", "this program is free software ", "this library is free software ")],
    *[(f"version{version}-later", LATER.format(version)) for version in ("2", "2.1", "3")],
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("notice-kept", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-comply", "you may not use this file except in compliance with the license"),
    ("no-warranty-gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("no-warranty-gpl", "this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("no-warranty-gpl", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("no-warranty-gpl", "this library is distributed in the hope that it will be useful but without any warranty"),
    ("no-warranty-gpl", "without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-names", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("mpl2-name", "this source code form is subject to the terms of the mozilla public license v"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("all-rights", "all rights reserved"),
]

#: Licence, what it allows, and the identifiers that show it one after another.
#: The first rule that matches wins; "?" marks an identifier that may be absent.
RULES: list[tuple[str, str, str]] = [
    ("MIT", "permissive", "mit-name? mit-grant notice-kept?"),
    ("BSD-3-Clause", "permissive", "bsd3-name? all-rights? bsd-grant bsd-source bsd-binary bsd-names"),
    ("BSD-2-Clause", "permissive", "bsd2-name? all-rights? bsd-grant bsd-source bsd-binary"),
    *[(f"{kind.upper()}-{float(version)}-or-later", "copyleft", rule.format(kind=kind, version=version))
      for kind, (_, versions) in GNU.items() for version in versions
      for rule in ("{kind}{version}-later no-warranty-gpl? no-warranty-gpl?",
                   "{kind}-terms version{version}-later no-warranty-gpl? no-warranty-gpl?", "{kind}{version}-later-name")],
    *[(f"{kind.upper()}-{float(version)}", "copyleft", f"{kind}{version}-name")
      for kind, (_, versions) in GNU.items() for version in versions],
    ("Apache-2.0", "permissive", "apache2-name apache-comply?"),
    ("ISC", "permissive", "isc-name? isc-grant"),
    ("MIT", "permissive", "mit-name"),
    ("BSD-3-Clause", "permissive", "bsd3-name"),
    ("BSD-2-Clause", "permissive", "bsd2-name"),
    ("ISC", "permissive", "isc-name"),
    ("CC-BY-NC-4.0", "non-commercial", "cc-by-nc-name"),
    ("CC-BY-SA-4.0", "copyleft", "cc-by-sa-name"),
    ("CC-BY-4.0", "permissive", "cc-by-name"),
    ("CC0-1.0", "permissive", "cc0-name"),
    ("MPL-2.0", "copyleft", "mpl2-name"),
    ("Unlicense", "permissive", "unlicense"),
    ("All-rights-reserved", "restricted", "all-rights"),
]

#: A normalised sentence that states a licence by name: a tag such as
#: "SPDX-License-Identifier: MIT", or "this project is licensed under the MIT license, see ...".
STATED = (
    r"^(?:(?:spdx )?license(?: identifier)? |(?:(?:\S+ ){1,5}(?:is|are) )?(?:dual |also )?"
    r"(?:licensed|released|distributed|published|available|provided) under (?:either (?:of )?)?(?:the )?(?:terms of )?)"
    r"(.+?)(?: the license)?(?: at your option)?(?: see .*| for (?:more )?details.*)?$")
#: What may follow a version number to allow later ones.
OR_LATER = r"(?:(?<=\d)\.0|(?<=\d))(?: license)?(?:\+| or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)"
#: Words that don't tell licences apart, the "v" of a version and a final ".0".
NO_NAME = r"\b(?:the|a|gnu|licensed?|version|only|international)\b|(?:\b|(?<=gpl))v(?=\d)|(?<=\d)\.0(?![\d.])"

#: Every known sentence has one of these words, and so has any other that speaks of a licence.
ABOUT = r"(?i)licen[cs]|GPL|permi[st]|redistribut|copyright|warranty|public domain|rights reserved"
#: A sentence ends at a full stop, colon or the like before white space, or at an
#: empty line. The colon of a tag that names a licence on the same line ends none.
SENTENCE_END = (
    r"(?<=[.!?:;])(?<!Identifier:)(?<!(?m:^)\W{0,5}Licen[cs]e:)\s+|(?<=:)[ \t]{0,99}\r?\n\s*|\n\s{0,99}\n")


def normalised(sentence: Column) -> Column:
    unnumbered = F.regexp_replace(F.lower(sentence), r"^[^\p{L}\p{N}]*\d{1,2}[.)]\s", "")
    plain = F.regexp_replace(unnumbered, r"[^\p{L}\p{N}+.]+|\.(?=\s|$)", " ")
    return F.trim(F.replace(F.regexp_replace(plain, r"\s+", " "), F.lit("licence"), F.lit("license")))


def stated_names(sentence: Column) -> Column:
    """The licences that a normalised sentence states by name, as SENTENCES lists
    them. "MIT or Apache 2.0" names two. An array with "" if it states none."""
    later = F.regexp_replace(F.regexp_extract(sentence, STATED, 1), OR_LATER, "+")
    name = lambda n: F.trim(F.regexp_replace(F.regexp_replace(n, NO_NAME, " "), r"(?<=[a-z])(?=[23]\b|[23]\+)|\s+", " "))
    return F.transform(F.split(later, " (?:or|and) "), lambda n: F.concat(F.lit("licensed under "), name(n)))


def sentence_ids(text: Column) -> Column:
    """The identifiers of the sentences of a text that speak of licences, in
    order. "unknown" stands for one that isn't known, "" for other text.

    A sentence may run over several lines. If it isn't known as a whole, each
    of its lines is looked up, for notices below text without a full stop.
    What has no letter, such as the number of a list item, is no sentence.
    """
    known = F.create_map(*[F.lit(x) for name, sentence in dict(map(reversed, SENTENCES)).items() for x in (name, sentence)])
    find = lambda n: F.element_at(known, n)

    def ids(s: Column) -> Column:
        """Of a sentence or line; null if it isn't known."""
        names = lambda n: F.transform(stated_names(n), find)
        whole = lambda n: F.coalesce(
            F.when(find(n).isNotNull(), F.array(find(n))), F.get(F.filter(F.array(names(n)), lambda i: ~F.exists(i, F.isnull)), F.lit(0)))
        return F.transform(F.array(normalised(s)), whole)[0]

    line_ids = lambda line: F.when(line.rlike(ABOUT), F.coalesce(ids(line), F.array(F.lit("unknown")))).otherwise(F.array(F.lit("")))
    each = lambda s: F.when(~s.rlike(ABOUT), F.array(F.lit(""))).otherwise(
        F.coalesce(ids(s), F.flatten(F.transform(F.split(s, "\n"), line_ids))))
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(r"\p{L}"))
    return F.flatten(F.transform(sentences, each))


def _pattern(rule: str) -> str:
    return "".join(rf"(?:{re.escape(i[:-1])} )?" if i.endswith("?") else f"{re.escape(i)} " for i in rule.split())


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, licenses (names in order of the rules), uses (what they allow),
    n_sentences (known ones) and n_unknown of each row.

    A text without a word about licences, a null or an empty one has no
    licences. Only doc_id and text are read.
    """
    about = F.col("text").rlike(ABOUT)
    rows = docs.select("doc_id", F.when(about, sentence_ids(F.col("text"))).alias("ids"))
    # other text between two sentences is one gap, so that a rule can't reach across it
    left = F.concat(F.lit(" "), F.regexp_replace(F.array_join(F.transform("ids", lambda i: F.when(
        i == "", F.lit("-")).otherwise(i)), " "), r"-( -)+", "-"), F.lit(" "))
    rows = rows.withColumn("left", left)
    for n, (_, _, rule) in enumerate(RULES):
        pattern = rf"(?<= ){_pattern(rule)}"
        rows = rows.withColumns({
            f"r{n}": F.coalesce(F.col("left").rlike(pattern), F.lit(False)), "left": F.regexp_replace("left", pattern, "- ")})
    named = lambda i: F.array_distinct(F.array_compact(F.array(
        *[F.when(F.col(f"r{n}"), F.lit(rule[i])) for n, rule in enumerate(RULES)])))
    count = lambda test: F.coalesce(F.size(F.filter("ids", test)), F.lit(0))
    return rows.select(
        "doc_id", named(0).alias("licenses"), named(1).alias("uses"),
        F.greatest(count(lambda i: ~i.isin("", "unknown")), F.lit(0)).alias("n_sentences"),
        F.greatest(count(lambda i: i == "unknown"), F.lit(0)).alias("n_unknown"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, and what they allow."""
    return scan(documents(spark, root))
