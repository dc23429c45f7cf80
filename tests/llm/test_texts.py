"""Quality rules, classifier, personal data and licences. All addresses,
numbers and disguises in these texts are made up for the tests."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm import byte_cnn, licenses, personal_data, quality_rules


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines, seen = 0, []
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.append(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(seen), lines, len(repeated)


def test_counts_match_brute_force():
    r = random.Random(4)
    for _ in range(3000):
        text = "".join(r.choice("ab \n#|[]<\x1c\xa0") for _ in range(r.randint(0, 60)))
        assert quality_rules.text_counts(text)[:6] == brute_counts(text), text
    assert quality_rules.text_counts(None) == (0,) * 8
    assert quality_rules.text_counts("Äb CÖ 1")[6:] == (3, 4)


def test_binomial_bound():
    exact = sum(comb(200, i) * 0.05**i * 0.95 ** (200 - i) for i in range(4))
    assert quality_rules.binomial_cdf(3, 200, 0.05) == pytest.approx(exact)
    assert quality_rules.certified_slack([0, 0, 0, 1, 2, 60], 200, 0.01) == 1.25
    assert quality_rules.certified_slack([0] * 6, 20, 0.01) is None


def test_a_lowest_cutoff_is_as_loose_as_certified(spark):
    # bad texts have 2 % symbols; one in ten good ones of the holdout has 1.7 %, which only a slack of 2 spares
    rows = [(2 * i, 0 if i % 2 else 1, 0 if i % 2 == 0 else 20) for i in range(200)]
    rows += [(2 * i + 1, 1, 17 if i % 10 == 0 else 0) for i in range(300)]
    made = spark.createDataFrame(rows, "text_key long, quality int, n_symbols long")
    labelled = made.selectExpr(
        "'en' as stratum", "text_key", "quality", """named_struct('n_words', 200L, 'word_chars', 1000L, 'n_symbols', n_symbols,
        'n_lines', 1L, 'n_dup_lines', 0L, 'n_repeat_words', 0L, 'n_upper', 0L, 'n_letters', 900L) as c""")
    cutoffs = quality_rules.choose_cutoffs(labelled)
    assert cutoffs == {("en", "symbols"): pytest.approx(0.02)}
    kept = labelled.where(quality_rules.verdict(cutoffs, F.col("stratum")))
    assert kept.where("quality = 1").count() == 400


def test_rules_reject_junk_and_keep_good(table, spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    rows = [(i, " ".join(word() + ("***" if i % 5 == 0 else "") for _ in range(60))) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 1000, 2)], "doc_id long, quality int")
    docs = table([*rows, (-1, None), (-2, "")])
    kept = quality_rules.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [i for i in range(1000) if i % 5]
    other = docs.withColumn("lang", F.lit(None).cast("string"))
    assert quality_rules.drop_low_quality(other.limit(0), labels).count() == 0
    assert quality_rules.drop_low_quality(other, labels.limit(0)).count() == 1000  # nothing is certified


def test_rules_take_odd_rows(odd_table, spark):
    labels = spark.createDataFrame([(None, 1), (7, None), (7, 0), (9, 1)], "doc_id long, quality int")
    rows = quality_rules.measured(odd_table)
    assert rows.count() == odd_table.count()
    assert quality_rules.cutoffs_for(rows, labels) == {}
    quality_rules.drop_low_quality(odd_table, labels).collect()


def test_classifier_on_held_out_texts():
    r = random.Random(6)

    def text(good):
        return " ".join("".join(r.choice("aeioubcdf") for _ in range(6)) + ("" if good else "$$") for _ in range(r.randint(5, 300)))

    labels = np.array([i % 2 for i in range(400)])
    model = byte_cnn.fit([byte_cnn.chunks(text(y)) for y in labels], labels, np.ones(len(labels)))
    right = [(model.score(text(i % 2)) >= 0.5) == i % 2 for i in range(200)]
    assert sum(right) >= 190
    assert 0 <= model.score(None) == model.score("") <= 1


def test_chunks_cover_every_byte(monkeypatch):
    for n in (0, 1, 255, 256, 257, 504, 505, 5000):
        data = np.frombuffer(bytes(i % 251 + 1 for i in range(n)), np.uint8)
        rows = byte_cnn.chunks(bytes(data).decode("latin1").encode("latin1").decode("latin1")[:0] or "a" * n)
        covered = (len(rows) - 1) * byte_cnn.HOP + byte_cnn.CHUNK
        assert covered >= n and (len(rows) == 1 or covered - byte_cnn.HOP < n)
        assert int((rows[-1] != 0).sum()) == n - (len(rows) - 1) * byte_cnn.HOP
    model = byte_cnn.ByteCnn.random()
    text = "some words " * 2000
    whole = model.score(text)
    monkeypatch.setattr(byte_cnn, "BLOCK", 3)
    assert model.score(text) == pytest.approx(whole)


def test_responses_match_a_plain_convolution():
    """Every filter at every byte, also across the border of two chunks."""
    model, text = byte_cnn.ByteCnn.random(3), "".join(random.Random(8).choice("abcdé ") for _ in range(400))
    data = text.encode()
    top = model.responses(byte_cnn.chunks(text))[0]
    for f in range(byte_cnn.FILTERS):
        at = [sum(float(model.filters[j, data[i + j], f]) for j in range(byte_cnn.WIDTH)) for i in range(len(data) - byte_cnn.WIDTH + 1)]
        assert np.tanh(max(at)) <= top[:, f].max() + 1e-5
        assert top[0, f] == pytest.approx(np.tanh(max(at[: byte_cnn.CHUNK - byte_cnn.WIDTH + 1])), abs=1e-5)


def test_training_reads_texts_to_their_end(spark):
    """Texts made up for the test differ only after 20,000 characters."""
    start = "the same words again and again " * 650
    end = ["good and useful prose " * 200, "%% buy $$ now %% " * 250]
    table = spark.createDataFrame([(start + f"{i} " + end[i % 2], 1 - i % 2) for i in range(60)], "text string, label int")
    model = byte_cnn.fit_on(table)
    assert model.score(end[0]) > 0.5 > model.score(end[1])
    assert sum(map(len, byte_cnn.parts(start))) == len(byte_cnn.chunks(start))


def test_without_both_labels_every_score_is_one_half(spark, odd_table):
    for rows in ([], [("only good texts", 1)] * 3):
        model = byte_cnn.fit_on(spark.createDataFrame(rows, "text string, label int"))
        assert {row.score for row in byte_cnn.score(odd_table, model).collect()} <= {0.5}


def test_scores_of_odd_rows(odd_table):
    scored = byte_cnn.score(odd_table, byte_cnn.ByteCnn.random()).collect()
    assert len(scored) == odd_table.count() and all(0 <= row.score <= 1 for row in scored)


def brute_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(part) <= 255 for part in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and personal_data.luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found)


@pytest.mark.parametrize("letters", ["ab@.-_1 ", "0123456789 -.+()", "12.05 ", "a@b.c@d1+2"])
def test_plain_spans_match_the_patterns(letters):
    r = random.Random(7)
    for _ in range(5000):
        text = "".join(r.choice(letters) for _ in range(r.randint(0, 40)))
        assert personal_data.plain_spans(text) == brute_spans(text), text


@pytest.mark.parametrize("kind, hidden", [
    ("email", "ann.lee [at] mail3 [dot] example [dot] com"), ("email", "ann at mail dot example dot org"),
    ("email", "ann.lee7 at example.com"), ("email", "j\N{CYRILLIC SMALL LETTER O}hn@example.com"),
    ("email", "a\N{ZERO WIDTH SPACE}nn@ex\N{ZERO WIDTH SPACE}ample.com"), ("email", "bob(at)mail.com"),
    ("phone", "plus four nine one five one two three four five six seven"),
    ("phone", "+\N{FULLWIDTH DIGIT FOUR}9 151 234567"), ("ip", "one nine two dot one six eight dot zero dot one"),
    ("card", "4111 one one one one 1111 1111"), ("phone", "+49 151 two 345678"), ("phone", "+49 (151) two 345678"),
    ("card", "4111 111 one 1111 1111"), ("card", "4111 one one\none one 1111 1111"), ("card", "4111\none one one one\t1111 1111"),
    ("phone", "+49 151 two\n345678"), ("phone", "plus\nfour nine one five one\r\ntwo three four\n  five six seven"),
    ("ip", "one nine two dot one six\neight dot\nzero dot one"), ("email", "ann at\nmail dot example\n  dot\torg"),
    ("email", "ann.lee7\nat example.com"), ("email", "INFO@EXAMPLE.\N{CYRILLIC CAPITAL LETTER ES}OM"),
    ("email", "ann&#64;example.com"), ("email", "ann&#X40;example&period;com"), ("email", "&#97;&#110;n&commat;example.com"),
    ("email", "info at example dot com"), ("email", "ANN AT EXAMPLE DOT COM")])
def test_disguises_lead_back_to_the_source(kind, hidden):
    text = f"\N{FULLWIDTH LATIN SMALL LETTER A}\N{SOFT HYPHEN} see: {hidden}, ok"
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in personal_data.spans_of(text) if not s["plain"]]
    assert found == [(kind, hidden)]


@pytest.mark.parametrize("script, letters", [
    ("CYRILLIC CAPITAL", "A:A VE:B IE:E DZE:S BYELORUSSIAN-UKRAINIAN_I:I JE:J KA:K EM:M EN:H O:O ER:P ES:C TE:T U:Y HA:X QA:Q WE:W"),
    ("CYRILLIC SMALL", "A:a IE:e O:o ER:p ES:c HA:x U:y BYELORUSSIAN-UKRAINIAN_I:i JE:j DZE:s KOMI_DE:d SHHA:h QA:q WE:w KA:k GHE:r IZHITSA:v"),
    ("GREEK CAPITAL", "ALPHA:A BETA:B EPSILON:E ZETA:Z ETA:H IOTA:I KAPPA:K MU:M NU:N OMICRON:O RHO:P TAU:T UPSILON:Y CHI:X"),
    ("GREEK SMALL", "ALPHA:a OMICRON:o NU:v IOTA:i RHO:p UPSILON:u GAMMA:y KAPPA:k SIGMA:o")])
def test_every_lookalike_letter_is_read_as_latin(script, letters):
    for name, latin in (pair.split(":") for pair in letters.split()):
        letter = unicodedata.lookup(f"{script} LETTER {name.replace('_', ' ')}")
        assert personal_data.LOOKALIKES[letter] == latin
        hidden = f"{letter}nn@ex{letter}mple.c{letter}m"
        found = [hidden for s in personal_data.spans_of(hidden) if not s["plain"] and (s["start"], s["end"]) == (0, len(hidden))]
        assert found == [hidden], name


def test_a_number_on_the_next_line_hides_nothing():
    phone = "plus four nine one five one two three four five six seven"
    text = f"{phone}\n12345 Berlin"
    assert (0, len(phone)) in [(s["start"], s["end"]) for s in personal_data.spans_of(text)]


@pytest.mark.parametrize("letter", personal_data.LOOKALIKES)
def test_an_address_with_a_lookalike_is_found_whole(letter):
    hidden = f"ann@example.c{letter}m"
    assert [(s["kind"], s["end"]) for s in personal_data.spans_of(hidden) if not s["plain"]] == [("email", len(hidden))]


def test_ordinary_text_has_no_spans():
    assert personal_data.spans_of("Look at example.com: one, two dots at noon. Ein Punkt, un point, 1.2.3 and +1.") == []
    assert personal_data.spans_of("Meet me at noon dot Then we left. Lunch at noon dot Then we left.") == []
    assert personal_data.spans_of("They looked at example dot com &amp; &#8211; nothing else.") == []
    assert personal_data.spans_of(None) == []


def test_spans_of_odd_rows(odd_table):
    rows = odd_table.select(personal_data.personal_data(F.col("text")).alias("found"))
    assert rows.where("size(found) > 0").count() == 0 and rows.count() == odd_table.count()


GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


@pytest.mark.parametrize("text, names", [
    (GRANT, ["MIT"]), ("MIT License\n\nReleased under the MIT License.\n" + GRANT, ["MIT"]),
    ("no full stop here\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Text. This work is licensed under the GNU General Public License, version 3. More text.", ["GPL-3.0"]),
    ("Licensed under CC BY-NC 4.0.\nall rights reserved", ["CC-BY-NC-4.0", "All-rights-reserved"]),
    ("Drivers need a license.", []), ("Plain text.", []), ("", []), (None, [])])
def test_licenses(table, text, names):
    row = licenses.scan(table([(1, text)])).first()
    assert row.licenses == names
    assert (row.n_unknown > 0) == bool(text and ("need a license" in text or text.startswith("MIT")))


def test_every_license_rule_can_match(table):
    sentence = dict(reversed(licenses.SENTENCES))
    rules = [(name, ". ".join(sentence[i.strip("?")] for i in rule.split()) + ".") for name, _, rule in licenses.RULES]
    found = {r.doc_id: r.licenses for r in licenses.scan(table([(i, text) for i, (_, text) in enumerate(rules)])).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(rules)}


GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD_2 = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
NOTICES = [
    ("MIT", "MIT License\n\nCopyright (c) 2020 The Authors\n\n" + GRANT), ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3), ("BSD-3-Clause", re.sub(r"(\d)\. ", r"\1) ", BSD_3)),
    ("BSD-3-Clause", re.sub("^", " * ", BSD_3, flags=re.MULTILINE)),
    ("GPL-3.0-or-later", GPL.format(":", ",", 3)), ("GPL-3.0-or-later", GPL.format(";", ";", 3)),
    ("GPL-2.0-or-later", GPL.format(";", ";", 2)), ("GPL-2.0-or-later", GPL.format(";", ",", 2)),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC-BY-NC-4.0", CC.format("-NonCommercial")), ("CC-BY-SA-4.0", CC.format("-ShareAlike")), ("CC-BY-4.0", CC.format("")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("All-rights-reserved", "Copyright (c) 2020 The Authors. All rights reserved."),
    *[(f"{short}-{version}-or-later", GPL.replace("GNU General", f"GNU {name} General").replace("program", "library").format(";", ";", v))
      for short, name, v, version in (("LGPL", "Lesser", "2.1", "2.1"), ("LGPL", "Lesser", "3", "3.0"), ("AGPL", "Affero", "3", "3.0"))],
    ("MIT", "/* SPDX-License-Identifier: MIT */\nint main() { return 0; }"), ("MIT", "# SPDX-License-Identifier: MIT"),
    ("MIT", "This project is licensed under the MIT License - see the\n[LICENSE](LICENSE) file for details."),
    ("MIT", "Distributed under the MIT license."), ("MIT", "Name: tool\nLicense: MIT\nVersion: 1"), ("MIT", "Distributed under the MIT licence."),
    ("Apache-2.0", "This program is licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "The code and data are released under the Apache 2.0 license."),
    ("GPL-3.0-or-later", "// SPDX-License-Identifier: GPL-3.0-or-later"), ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-3.0", "Available under GPLv3."), ("GPL-2.0-or-later", "Released under the GNU GPL, version 2 or any later version."),
    ("LGPL-2.1", "Licensed under the LGPL v2.1"), ("LGPL-3.0", "SPDX-License-Identifier: LGPL-3.0"),
    ("AGPL-3.0", "This server is distributed under the GNU Affero General Public License, version 3.0."),
    ("ISC", "License: ISC"), ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."), ("BSD-2-Clause", "License: BSD-2-Clause"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"), ("MPL-2.0", "Licensed under the Mozilla Public License 2.0"),
]


def test_official_notices_name_their_license(table):
    assert {name for name, _ in NOTICES} == {name for name, _, _ in licenses.RULES}
    found = {r.doc_id: r.licenses for r in licenses.scan(table([(i, text) for i, (_, text) in enumerate(NOTICES)])).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(NOTICES)}


def test_several_stated_licenses(table):
    texts = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This is not licensed under the MIT license.": [], "Licensed under the Sunshine License.": [],
        "Licensed under MIT or the Sunshine License.": []}
    found = {r.doc_id: r.licenses for r in licenses.scan(table(list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(texts.values()))


def brute_licenses(text):
    """Sentence by sentence and rule by rule, without regular expressions for the rules."""
    known = {sentence: name for name, sentence in licenses.SENTENCES}

    def ids(s):
        s = re.sub(r"^[\W_]*\d{1,2}[.)]\s", "", s.lower())
        s = " ".join(re.sub(r"[^\w+.]+|_+|\.(?=\s|$)", " ", s).split()).replace("licence", "license")
        if s in known:
            return [known[s]]
        stated = re.match(licenses.STATED, s)
        if not stated:
            return None
        names = re.sub(licenses.OR_LATER, "+", stated[1])
        names = [re.sub(r"(?<=[a-z])(?=[23](?:\b|\+))", " ", re.sub(licenses.NO_NAME, " ", n)) for n in re.split(" (?:or|and) ", names)]
        found = [known.get("licensed under " + " ".join(n.split())) for n in names]
        return found if all(found) else None

    left = []
    joined = re.sub(r"(Identifier:|^\W{0,5}License:) ", "\\1\0", text, flags=re.MULTILINE)
    for s in re.split(r"(?<=[.!?:;])\s+|\n\s*\n", joined):
        s = s.replace("\0", " ")
        if re.search("[^\\W\\d_]", s):
            about = lambda part: re.search(licenses.ABOUT, part)
            left += (ids(s) or [i for line in s.split("\n") for i in (ids(line) or ["?"] if about(line) else [""])]) if about(s) else [""]
    names = []
    for name, _, rule in licenses.RULES:
        at = 0
        while at < len(left):
            end = at
            for part in rule.split():
                if end < len(left) and left[end] == part.strip("?"):
                    end += 1
                elif not part.endswith("?"):
                    end = at
                    break
            if end > at:
                left[at:end] = [""]
                names += [name] * (name not in names)
            at += 1
    return names


def test_licenses_match_a_plain_matcher(table):
    r = random.Random(9)
    parts = [text for _, text in NOTICES] + ["Plain text.", "Drivers need a license.", "no full stop"]
    texts = [text for _, text in NOTICES] + ["\n\n".join(r.sample(parts, 4)) for _ in range(150)]
    found = {row.doc_id: row.licenses for row in licenses.scan(table(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert found[i] == brute_licenses(text), text


def test_licenses_of_odd_rows(odd_table):
    assert licenses.scan(odd_table).count() == odd_table.count()
