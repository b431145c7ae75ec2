from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pomona.llm.words import distinct_within, find_words, hash_spans, lower_case, text_slices, windows
from tests.llm import plain


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbB é\n\t\x0b1", max_size=30)), min_size=1, max_size=6),
       st.integers(1, 4))
def test_words_and_windows_match_plain_python(texts, size):
    part = next(text_slices(pa.array(texts, pa.string())))
    found = find_words(part)
    hashes = hash_spans(lower_case(part.data), found.starts, found.ends)
    expected = [plain.words(plain.lower(t)) for t in texts]
    flat = [w for ws in expected for w in ws]
    assert found.counts.tolist() == [len(w) for w in expected]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))
    grams, counts = windows(hashes, found.counts, size)
    assert distinct_within(grams, counts)[1].tolist() == [len(plain.grams(t, size)) for t in texts]


def test_long_texts_keep_together():
    texts = ["a b", "c " * 100, None, "d"]
    parts = list(text_slices(pa.array(texts), limit=10))
    assert sum(len(p) for p in parts) == 4
    assert np.concatenate([find_words(p).counts for p in parts]).tolist() == [2, 100, 0, 1]
