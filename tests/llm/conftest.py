"""Rows that no operator may trip over."""

from __future__ import annotations

import os

import pytest

#: Made up for these tests, credentials included.
KEY = "AKIA" + "Q7" * 8
LONG = " ".join(f"w{i % 997} x{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = " ".join(f"word{i}" for i in range(200))
    near = base.replace("word77 ", "changed ")
    rows = [
        (1, None, "en"), (2, "", None), (3, " \n\t", "en"), (4, "One", "en"), (5, "one", None), (6, LONG, "en"), (6, LONG, "en"),
        (7, base, "de"), (8, base.upper(), "de"), (9, near, "de"), (10, near + " tail", "de"), (None, "orphan words with no id at all", "en"),
        (11, f'Password = "hunter2hunter2" and {KEY} é {"0af9" * 10} token: short', "en"),
        (12, "Released under the MIT License. Licensed under the Apache License, Version 2.0; CC BY-NC 4.0.", "en"),
        (13, "x" * 70_000, "en"), (14, "naïve ſecret=longenough12 Ärger Key 日本語 😀 text", "xx"), (15, "a\x00b" * 30, "en"),
        (16, "-----BEGIN RSA PRIVATE KEY----- https://me:pass99@host.example/", "en"),
    ]
    # The clashing names must not matter.
    return spark.createDataFrame([(*r, -1, "?", 0) for r in rows], "doc_id long, text string, lang string, row long, key string, node long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pairs(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x if x is not None else 0) for x in r))
