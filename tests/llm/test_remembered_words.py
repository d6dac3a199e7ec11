"""Tests that the encoder's word cache has low memory overhead."""

import pyarrow as pa
import pytest

from cinderline.llm.tokens import Encoder, tokenizer_path

# Buffers may outlive a test, so the pool that tracks their allocations must too.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture
def encoder():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return Encoder(file.read())


def test_encoding_short_text_does_not_rehash_word_cache(encoder):
    list(encoder.encode([pa.array([" ".join(map(str, range(100_000)))])]))
    text = "77 unseen 12345 77"
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(COUNTING_POOL)
    try:
        ((ids, _),) = encoder.encode([pa.array([text])])
    finally:
        pa.set_memory_pool(original_pool)
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert COUNTING_POOL.max_memory() < 3 * encoder.words.nbytes
