"""Ids put together from remembered chunks equal those of the whole text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fsledger.llm.tokens import chunk_ids, vocabulary

TOKENIZER = Tokenizer.from_file(vocabulary())
PARTS = ["don't", "it's", "İstanbul", "ΟΔΟΣ", "ΣΑΣ ", "...", "a.b", "x,", "!?", "'s", "’s", "é", "́", "ß", "ÇA", "日本", "한국", "😀", " ", " ", "\t", "\r\n", "\n\n", " ", "  ", "3rd", "12", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>a", "</w>", "#*$", "&amp;", "﻿", "\x00", "\x85", "ﬁ", "Å", "_", "-", "d'", "'", "…", "word", "The", "UPPER"]


def expected(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def found(text: str) -> list[int]:
    return np.frombuffer(chunk_ids(vocabulary()).of(text), "<u4").tolist()


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6), st.text("abcXYZ.,;:!?*$%&#|'é \n", max_size=12)), max_size=8).map("".join))
def test_any_text(text):
    assert found(text) == expected(text)


@pytest.mark.parametrize("text", ["", " ", "\n", *PARTS])
def test_parts(text):
    assert found(text) == expected(text)


def test_documents(data_dir):
    texts = ds.dataset(os.path.join(data_dir, "sf0.01", "documents.parquet")).to_table(columns=["text"]).column(0).to_pylist()
    assert all(found(t) == expected(t) for t in texts)


def test_null():
    assert chunk_ids(vocabulary()).of(None) == b""
