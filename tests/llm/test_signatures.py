"""License rules and forms of credentials against plain re-statements, also on texts with very many matches."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tickframe.llm import credentials, licenses
from tickframe.llm.arrays import BLOCK, earlier_sums

STATED = {
    "GNU Lesser General Public License version 3": "lgpl-3",
    "GNU Affero General Public License": "agpl-3",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "SPDX-License-Identifier: AGPL-3.0": "agpl-3",
    "SPDX-License-Identifier: EPL-2.0": "epl-2",
    "licensed under the GPL": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that conditions are met. Neither the name of the holder may be used": "bsd-3",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2": "gpl-2",
    "a general public with a license to gpl nothing": "",
}


def standing_labels(text):
    """Labels of all rules' matches that no other match covers, by comparing each two."""
    words = " " + " ".join(re.findall(licenses.WORD, text.lower())) + " "
    found = [
        (words[: m.start()].count(" "), words[: m.end()].count(" "), priority, label)
        for priority, _, keyword, pattern, label in licenses.signature_rules()
        if keyword in words
        for m in re.finditer(pattern, words, re.ASCII)
    ]
    return {
        x[3] for x in found
        if not any(
            y[0] <= x[0] and x[1] <= y[1] and (y[2] < x[2] or (y[2] == x[2] and y[1] - y[0] > x[1] - x[0])) for y in found
        )
    } | {x[3] for x in found if x[2] == 0}


def test_only_uncovered_licenses_stand(spark):
    rng = random.Random(3)
    parts = "under the terms of gnu lesser affero general public license version 2 3 1 0 mit bsd clause cc by nc sa gpl apache licensed spdx identifier".split()
    texts = list(STATED) + [" ".join(rng.choices(parts, k=60)) for _ in range(150)]
    texts += [" ".join(rng.choices(list(STATED), k=5)) for _ in range(50)]
    got = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {texts[r["doc_id"]]: r["labels"] for r in got if r["doc_id"] < len(STATED)} == STATED
    for r in got:
        assert r["labels"] == ",".join(sorted(standing_labels(texts[r["doc_id"]]))), texts[r["doc_id"]]


def test_licenses_of_a_very_long_text(spark):
    df = spark.createDataFrame([(1, "released under the mit license and more " * 100_000)], "doc_id long, text string")
    row = licenses.license_labels(df).first()
    assert (row["n_base"], row["first_word"], row["last_word"], row["labels"]) == (100_000, 1, 699_994, "mit")


@pytest.mark.parametrize("size", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK + 3])
def test_sums_of_earlier_elements(spark, size):
    numbers = [(7 * i) % 11 for i in range(size)]
    got = spark.createDataFrame([(numbers,)], "x array<int>").select(earlier_sums(F.col("x"))).first()[0]
    assert got == [0, *itertools.accumulate(numbers)][:size]


def test_assigned_values_are_candidates_whatever_their_form(spark):
    # Passwords and keys made up for the test.
    made = {
        'password = "hunter2"': ["hunter2"],
        "pwd: Tr0ub4dor&3, next": ["Tr0ub4dor&3"],
        "passphrase='correct horse-battery staple'": ["correct horse-battery staple"],
        '{"api_key": "abcdefghijklmnop"}': ["abcdefghijklmnop"],
        "my_secret2_token_password: x": ["x"],
        "card 4000000000001234 and ghp_0a1b2c3d4e": ["4000000000001234", "ghp_0a1b2c3d4e"],
        "the password is long, the token is not": [],
    }
    texts = list(made)
    rows = [(i, text, "a") for i, text in enumerate(texts)] + [(99, None, None), (100, "", "a")]
    got = credentials.candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for i, text in enumerate(texts):
        found = sorted((r["start"], r["secret"]) for r in got if r["id"] == i)
        assert [secret for _, secret in found] == made[text]
        assert all(text[start:].startswith(secret) for start, secret in found)
    assert {r["id"] for r in got} <= set(range(len(texts)))


def test_candidates_of_a_very_long_text(spark):
    text = "".join(f"some key{i:09d}x words here " for i in range(100_000))
    df = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    got = credentials.candidates(df).select("start", "secret").toPandas().sort_values("start")
    assert got.start.tolist() == [m.start() for m in re.finditer("key", text)] and got.secret.nunique() == 100_000
