"""Blocks, word splitting and hashing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratasnap.llm import texts
from stratasnap.llm.words import BETWEEN_SPACES, LETTERS_DIGITS, ngrams, split_words


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB9é ,.\n\x1c\u00a0", max_size=30)),
                max_size=6))
def test_words_match_their_pattern(values):
    data, offsets = texts.utf8_bytes(pa.array(values, pa.string()))
    for classes, pattern in ((BETWEEN_SPACES, rb"[^\x20\x09-\x0D]+"),
                             (LETTERS_DIGITS, rb"[0-9A-Za-z\x80-\xff]+")):
        words = split_words(data, offsets, classes)
        found = [data[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)]
        expected = [re.findall(pattern, (v or "").encode()) for v in values]
        assert found == [w for own in expected for w in own]
        assert words.counts.tolist() == [len(own) for own in expected]
        assert len(set(zip(found, words.hash.tolist(), strict=True))) == len(set(found))


def test_long_words_and_ngrams_stay_in_their_text():
    data, offsets = texts.utf8_bytes(pa.array(["x" * 400_000 + " y", "x" * 400_000, "a b c", "b c"]))
    words = split_words(data, offsets, BETWEEN_SPACES)
    assert words.hash[0] == words.hash[2]
    pairs, at = ngrams(words, 2)
    assert words.doc[at].tolist() == [0, 2, 2, 3]
    assert pairs[2] == pairs[3]


def test_blocks_cover_a_batch_in_order():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 50, "", "cc"])], ["text"])
    blocks = list(texts.text_blocks(batch, "text", 10))
    assert [x for b in blocks for x in b.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert max(np.sum([len(x or "") for x in b.column(0).to_pylist()]) for b in blocks) == 50
