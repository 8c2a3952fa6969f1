import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicforge.llm.byte_pairs import library_tokenizer, piece_encoder

FILES = [("byte_bpe_50k.json", True), ("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]
BOTH = {(name, special): (piece_encoder(path := os.path.join(os.environ["TOKENIZER_DIR"], name), special),
                          library_tokenizer(path)) for name, special in FILES}


def _same(name, special, pieces):
    encode, library = BOTH[name, special]
    library.encode_special_tokens = not special
    assert encode(pieces) == [x.ids for x in library.encode_batch(pieces, add_special_tokens=False)]


@pytest.mark.parametrize("name, special", FILES)
def test_every_token_encodes_as_in_the_library(name, special):
    library = BOTH[name, special][1]
    tokens = [library.decode([i]) for i in range(library.get_vocab_size())]
    _same(name, special, tokens)
    _same(name, special, [f" The {x},{y}" for x, y in zip(tokens, tokens[7:])])


TEXT = st.lists(st.one_of(st.text(max_size=6), st.text(st.characters(max_codepoint=0x17F), max_size=8), st.sampled_from(
    ["Don't", "<|endoftext|>", "<|ENDoftext|>", "\n", "  ", " word", "É²½ß", "x\0y", "ǅ", "'S", "123", "İ", "\x1c", "\xa0"])),
    max_size=6).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, max_size=8))
def test_pieces_encode_as_in_the_library(pieces):
    for name, special in FILES:
        _same(name, special, pieces)
