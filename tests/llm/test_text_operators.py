"""Chat text, packing, fingerprints, licences, mixing and secrets."""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxlake.llm.automata import FormatAutomaton
from fxlake.llm.chat import format_conversations, learned_text, read_turns
from fxlake.llm.fingerprints import add_fingerprint, fingerprint_position, likeness
from fxlake.llm.jobs import tokenizer_file
from fxlake.llm import secrets
from fxlake.llm.licenses import HINTS, SENTENCES, license_scan
from fxlake.llm.mixing import document_copies, mix_documents
from fxlake.llm.packing import WordTokenizer, best_fit_decreasing, cut_pieces, fill_loose_windows, pack_documents
from fxlake.llm.secrets import known_spans, learn_secrets, mask_secrets, secret_spans, uncovered

DOCS = "doc_id bigint, text string, source string, n_chars bigint"


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold control strings of this and other templates.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "a<\\|next|>b", "<\\\\/s>", "[\\INST]", "<", "", "é\n\\", None]
    roles = ["user", "assistant", "assistant", "system", None, "<|end|>"]
    turns = [(c, t, roles[(c + t // 2) % 6], texts[(c * t + t) % 9]) for c in range(9) for t in range(9)]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = formatted.select("conv_id", read_turns(F.col("text")).alias("turns"), learned_text(F.col("parts")).alias("learned")).collect()
    assert len(rows) == 9
    for row in rows:
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.learned == "".join(t for r, t in own if r == "assistant")


def test_packing_keeps_every_token_once(spark):
    definition = open(tokenizer_file(), encoding="utf-8").read()
    texts = ["short", None, "", "Word, word; it's ~ fine\n" * 900, "~~ a~b", "é " * 5000] + [f"text {i} " * (i % 60) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = pack_documents(docs, tokenizer_file(), 2, capacity=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids)))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
    tokenizer = WordTokenizer(definition)
    for i, text in enumerate(texts):
        ids = [x for start, part, _ in sorted(pieces[i]) for x in part]
        assert ids == tokenizer._ids([text or ""])[0] + [2]
        assert all(n == len(ids) for _, _, n in pieces[i])
    used = []
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        used.append(sum(n for _, n in parts))
    assert max(used) <= 512
    assert sum(512 - n for n in used if n & (n - 1)) < 0.02 * sum(used)


def test_added_tokens_keep_their_one_id():
    definition = open(tokenizer_file(), encoding="utf-8").read()
    # Made-up texts that hold the vocabulary's added tokens, alone, inside words and in capitals.
    texts = ["<|endoftext|>", "a <|startoftext|> b", "x<|endoftext|>, y<|startoftext|>.\n(<|endoftext|>)", "<|ENDOFTEXT|> text| end|>"]
    plain = Tokenizer.from_str(definition)
    encoded = [ids.tolist() for ids in WordTokenizer(definition).encode(texts)]
    assert encoded == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoded[0] == [plain.token_to_id("<|endoftext|>")]


def test_best_fit_takes_the_tightest_window():
    window, offset = best_fit_decreasing(np.array([6, 5, 4, 5, 10]), 10)
    assert offset[4] == 0 and sorted(np.bincount(window, [6, 5, 4, 5, 10])) == [10, 10, 10]


@pytest.mark.parametrize(("shortest", "longest", "kept_whole"), [(1, 5, 1), (100, 1500, 0.98), (2100, 4000, 0.7), (1, 20000, 0.95)])
@pytest.mark.parametrize("documents", [1, 2, 3, 2000])
def test_few_documents_are_cut_to_fill_windows(shortest, longest, kept_whole, documents):
    capacity = 4096
    lengths = np.random.default_rng(documents).integers(shortest, longest, documents)
    document, start, size = cut_pieces(lengths, capacity)
    pieces, window, offset = fill_loose_windows(np.column_stack([document, start, size]), *best_fit_decreasing(size, capacity), capacity)
    for owner, first, total in ((pieces[:, 0], pieces[:, 1], lengths), (window, offset, None)):
        order = np.lexsort((first, owner))
        ends = (first + pieces[:, 2])[order]
        new = np.append(True, np.diff(owner[order]) != 0)
        assert (first[order] == np.where(new, 0, np.append(0, ends[:-1]))).all()
        if total is not None:
            assert (ends[np.append(new[1:], True)] == total).all()
    used = np.bincount(window, pieces[:, 2]).astype(int)
    assert used.max() <= capacity and (capacity - used)[used & (used - 1) != 0].sum() <= lengths.sum() / 64
    if documents > 3:
        assert np.mean(np.bincount(pieces[:, 0]) == -(-lengths // capacity)) >= kept_whole


def test_whole_texts_are_encoded_where_spaces_count(spark):
    other = WordTokenizer(open(os.path.join(os.path.dirname(tokenizer_file()), "byte_bpe_50k.json"), encoding="utf-8").read())
    assert other.encode(["a b\n c"])[0].tolist() == other._ids(["a b\n c"])[0]


def test_shared_passages_share_a_fingerprint_hash(spark):
    passage = "six words that both texts share"
    rows = [(f"{'left ' * i}alpha beta {passage} gamma", f"delta {passage} epsilon zeta{' right' * i}") for i in range(20)]
    pairs = add_fingerprint(add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    assert pairs.where(likeness(F.col("x"), F.col("y")) > 0).count() == 20
    odd = add_fingerprint(spark.createDataFrame([(None,), ("",), ("One",), ("one",), ("z" * 99,)], "text string")).collect()
    assert odd[0].fingerprint == odd[1].fingerprint == [] and odd[2].fingerprint == odd[3].fingerprint and odd[4].fingerprint


def test_unspaced_passages_share_hashes_at_any_offset(spark):
    def unspaced(start: int, n: int) -> str:
        return "".join(chr(0x4E00 + (start + i) * 7919 % 20000) for i in range(n))

    # The shortest passage that is always found, and a long text with one character put in.
    shared, text = unspaced(9000, 21), unspaced(0, 3000)
    rows = [(unspaced(100, 40) + shared + unspaced(200, 30), unspaced(300, 40 + i) + shared + unspaced(400, 9)) for i in range(17)]
    rows.append((text, text[:5] + "x" + text[5:]))
    pairs = add_fingerprint(add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    found = [r.alike for r in pairs.select(likeness(F.col("x"), F.col("y")).alias("alike")).collect()]
    assert min(found) > 0 and found[-1] > 0.98


def test_equal_hashes_take_the_rightmost_position(spark):
    row = add_fingerprint(spark.createDataFrame([("a a a a a a a a",)], "text string")).select(
        F.transform("fingerprint", fingerprint_position).alias("at")
    )
    assert row.first()["at"] == [3, 4, 5]


def test_licences(spark):
    texts = [
        "Code.\nReleased under the MIT License.\nMore text. Licensed under the Apache License, Version 2.0.",
        "Permission of the author is required.", None, "This work is licensed under the GNU General Public\n license, version 3.",
    ]
    rows = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT", "Apache-2.0"], [], [], ["GPL-3.0-only"]]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
GPL3 = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
NOTICES = {
    "MIT": [MIT, "Released under the MIT License."],
    "Apache-2.0": [APACHE],
    "GPL-3.0-or-later": [GPL3],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}


def test_each_licence_notice_is_known_plain_and_in_comments(spark):
    rows = []
    for name, notices in NOTICES.items():
        for notice in notices:
            for width in (30, 72, 500):
                lines = [line for part in notice.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
                for first, mark, last in [("", "", ""), ("", "# ", ""), ("", "// ", ""), ("/*\n", " * ", "\n */")]:
                    rows.append((name, f"Some code.\n\n{first}" + "\n".join(mark + x for x in lines) + f"{last}\nmore = 1"))
    found = license_scan(spark.createDataFrame(rows, "name string, text string"), "name").collect()
    assert [(r.name, r.licenses) for r in found if r.licenses != [r.name]] == []


@pytest.fixture(scope="module")
def named_licences():
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
   in the documentation and/or other materials provided with the distribution."""
    endorse = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
   from this software without specific prior written permission."""
    gnu = """# {0} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {1}General Public
# License as published by the Free Software Foundation; either
# version {2} of the License, or (at your option) any later version."""
    return [
        (bsd, ["BSD-2-Clause"]), (bsd + endorse, ["BSD-3-Clause"]),
        (gnu.format("This program", "", "2"), ["GPL-2.0-or-later"]), (gnu.format("This library", "Lesser ", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("Foo", "Affero ", "3"), ["AGPL-3.0-or-later"]), (gnu.format("Foo", "", "3"), ["GPL-3.0-or-later"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
         "that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not", ["MPL-2.0"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", ["MIT", "Apache-2.0"]), ("# SPDX-License-Identifier: GPL-2.0-only\n", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]), ("License: LGPL-3.0-or-later", ["LGPL-3.0-or-later"]),
        ("name: foo\nlicense: MIT\nsize: 3", ["MIT"]), ("x = 1; /* SPDX-License-Identifier: ISC */", ["ISC"]),
        ("This file is released under the MIT License", ["MIT"]), ("Foo is licensed under the GPLv3.", ["GPL-3.0-only"]),
        ("This project is distributed under the terms of the GNU\nGeneral Public License, version 2 or later.", ["GPL-2.0-or-later"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("This code is licensed under the MIT license found in the LICENSE file in the root.", ["MIT"]),
        ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", ["BSD"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]), ("MIT License\n\nCopyright (c) 2020 Foo", ["MIT"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0-only"]), ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Foo is not licensed under the MIT License.", []), ("The matter is subject to the terms of trade.", []), ("A driving license: none.", []),
    ]


def test_common_licences_are_known_by_notice_and_name(spark, named_licences):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(named_licences)], "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in license_scan(docs).collect()}
    assert [(text, found[i]) for i, (text, want) in enumerate(named_licences) if found[i] != want] == []


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7919 % 40), [None, "a", "b", "b"][i % 4], 0) for i in range(4000)] + [(4000, None, "a", 0), (4001, "", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    copies = document_copies(docs)
    got = copies.collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2}
    assert sorted(map(str, got)) == sorted(map(str, document_copies(docs.repartition(5)).collect()))
    total = sum(r.size for r in got)
    by_source = defaultdict(int)
    for r in got:
        by_source[r.source, r.source_size, r.target] += r.copies * r.size
    assert abs(sum(t for _, _, t in by_source) - 1.5 * total) < 1e-3
    assert all(abs(taken - target) <= 20 for (_, _, target), taken in by_source.items())
    # "a" weighs 5, "b" 2, null 1: "a" stops at twice its size, the others share the rest.
    targets = {s: (size, t) for s, size, t in by_source}
    rest = 1.5 * total - 2 * targets["a"][0]
    assert targets["a"][1] == 2 * targets["a"][0] and abs(targets["b"][1] - rest * 2 / 3) < 1e-3
    assert mix_documents(docs).count() == sum(r.copies for r in got)
    assert document_copies(docs.limit(0)).count() == 0


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    digits = [f"{i * 7919 ** 9:032x}"[-32:] for i in range(1, 60)]
    rows = [(i, f'é text token = "{d}" end', "s", 0) for i, d in enumerate(digits)]
    rows += [(100, f"bare {digits[5][:24]} here", "s", 0), (101, "password: short api_key=12345678 AKIA" + "A1" * 6, "s", 0)]
    rows += [(102, None, "s", 0), (103, "a perfectly ordinaryandveryverylongword here", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_spans(docs).collect()}
    assert found[0] == [("assign", 7, 48), ("hex", 16, 48)]
    assert found[100] == [("format", 5, 29)]
    assert [k for k, *_ in found[101]] == ["assign", "access"] and found[102] == found[103] == []
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[0].text == 'é text token = "[SECRET]" end' and masked[0].n_chars == len(masked[0].text)
    assert masked[103].text == rows[-1][1] and masked[102].text is None


def test_known_forms_drop_short_matches():
    assert known_spans("token=abc") == [] and known_spans("AKIA12345") == [] and known_spans("f" * 31) == []
    assert known_spans("Secret: 'abcdefgh'") == [(0, 0, 17, 9)]


@pytest.mark.parametrize("other", ["zzzzzzzz", "ABC-123-999"])
def test_automaton_prefers_its_format(other):
    automaton = FormatAutomaton([f"AB-{i * 37 % 1000:03d}" for i in range(200)])
    assert automaton.states < 20
    assert automaton.log_likelihood("AB-555") > automaton.log_likelihood(other) + 5


def test_no_licence_is_passed_over_and_long_runs_of_spaces_are_read_fast(spark):
    assert all(any(hint in sentence for hint in HINTS) for sentence in SENTENCES)
    rows = [
        (1, "This file is subject to the MPL 2.0."),
        (2, "The code is governed by the GPLv3."),
        (3, "All rights\nreserved."),
        (4, "x" + " " * 500_000 + "\nThe code is released under the MIT License.\n" + "* " * 200_000),
    ]
    started = time.monotonic()
    got = {r.doc_id: r.licenses for r in license_scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert time.monotonic() - started < 30
    assert got == {1: ["MPL-2.0"], 2: ["GPL-3.0-only"], 3: ["all-rights-reserved"], 4: ["MIT"]}


def test_known_spans_and_candidates_match_a_plain_search():
    # Made-up texts of parts that look like credentials.
    rng = random.Random(6)
    parts = ["password", "API_KEY", "=", ": ", '"', "AKIA", "ABCD0123", "0123456789abcdef", " ", "\n", "/x+y=", "é", "token='"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        want = []
        assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        for place, pattern, size in ((0, assign, 8), (1, r"AKIA[A-Z0-9]+", 16), (2, r"[0-9a-f]+", 32)):
            want += [(m.start(), place, m.end()) for m in re.finditer(pattern, text) if len(m[2] if place == 0 else m[0]) >= size]
        spans = known_spans(text)
        assert [s[:3] for s in spans] == sorted(want)
        free = [m.span() for m in secrets.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b, _ in spans)]
        assert [m.span() for m in uncovered(text, spans)] == free


def test_long_credentials_are_learned_whole_and_long_lists_read_fast(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(secrets, "SecretFinder", lambda credentials, ordinary: learned.append(credentials))
    long_value = "0123456789abcdef" * 30
    learn_secrets(spark.createDataFrame([(long_value,), ("f" * 50_000,), (None,)], "text string"))
    assert learned == [{"hex": [long_value]}]
    text = " ".join(f"{i:040x}" for i in range(100_000))
    started = time.monotonic()
    assert len(known_spans(text)) == 100_000 and not list(uncovered(text, known_spans(text)))
    assert time.monotonic() - started < 10


def test_own_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h", "s", 7, "w", "g")], "doc_id int, text string, source string, copy_number int, fingerprint_words string, fingerprint_grams string")
    assert mix_documents(docs).columns == docs.columns
    assert add_fingerprint(docs).select(*docs.columns).collect() == docs.collect()


def test_repeated_rows_are_rounded_apart(spark):
    docs = spark.createDataFrame([(None, "one two", "s")] * 700 + [(5, "one two", "t")] * 300, "doc_id bigint, text string, source string")
    copies = document_copies(docs).collect()
    assert len(copies) == 1000
    for source in "st":
        own = [r for r in copies if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2
